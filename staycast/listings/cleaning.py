"""Transform raw listings into the prepared table.

Cleaning has two phases. `fit_cleaning` computes the few table-wide statistics, shuffling only narrow projections.
`clean_listings` then applies them in a single pass, the only one that shuffles full rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from staycast.functions.parsing import parse_flag
from staycast.functions.sql import quote
from staycast.functions.text import strip_markup
from staycast.listings import rules
from staycast.listings.identity import (
    get_dedup_key,
    select_distinct_rows,
    get_earliest_per_listing,
    get_provenance_columns,
    deduplicate_rows,
)
from staycast.operators.columns import map_columns, rename_if_present, with_columns
from staycast.operators.encoding import collect_distinct_tokens, multi_hot_encode
from staycast.operators.imputation import fill_gaps, collect_fill_values
from staycast.operators.joins import lookup_join
from staycast.operators.profiling import null_shares
from staycast.runtime import run_concurrently
from staycast.schemas import FEATURES, ID, LISTING_TYPES, TARGET


@dataclass(frozen=True)
class ColumnLayout:
    """The data-dependent part of the prepared table's schema, and the number of rows it was inferred from."""

    sparse_columns: Sequence[str]
    flag_names: Sequence[str]
    n_distinct_rows: int

    @property
    def columns(self) -> list[str]:
        """The prepared table's columns in order."""
        excluded = {"id", *self.sparse_columns, *rules.DISCARDED_COLUMNS}
        return [
            ID,
            *(name for name in LISTING_TYPES if name not in excluded),
            *self.flag_names,
            "log_price",
            TARGET,
        ]


@dataclass(frozen=True)
class CleaningModel:
    """The column layout and fill values fitted on the full raw table."""

    layout: ColumnLayout
    fill_values: Mapping[str, float | str | None]


def fit_cleaning(
    raw_df: DataFrame, features: Sequence[str] = FEATURES
) -> CleaningModel:
    """Fit the column layout and the fill values.

    Fill values are computed over all distinct rows, before invalid rows are dropped and before the train/test split,
    so there is minor leakage from the test set.
    """
    layout, fill_values = run_concurrently(
        lambda: fit_layout(raw_df, features),
        lambda: compute_fill_values(raw_df, list(rules.FILL_STRATEGIES)),
    )
    return CleaningModel(layout, fill_values)


def fit_layout(raw_df: DataFrame, features: Sequence[str] = FEATURES) -> ColumnLayout:
    """Find the mostly null columns (excluding `features`) and the host verification flags present in valid rows."""
    verifications_df = (
        raw_df.filter(rules.IS_USABLE).select("host_verifications").distinct()
    )
    null_profile, flag_names = run_concurrently(
        profile_nulls(raw_df).collect,
        lambda: collect_distinct_tokens(verifications_df, rules.VERIFICATION_FLAGS),
    )
    sparse_columns = sorted(
        row.column_name
        for row in null_profile
        if row.dropped and row.column_name not in features
    )
    return ColumnLayout(
        sparse_columns, flag_names, n_distinct_rows=null_profile[0].n_rows
    )


def clean_listings(
    raw_df: DataFrame, rates: DataFrame, model: CleaningModel
) -> DataFrame:
    """Build the prepared table: filter, deduplicate, impute, strip markup, convert prices and add the target.

    Flag names may differ only by case, so build and write the result under `session.case_sensitive`.
    """
    valid_df = deduplicate_rows(raw_df.filter(rules.IS_USABLE))
    cleaned_df = apply_rules(
        valid_df, rates, model.fill_values, wanted=model.layout.columns
    )
    encoded_df = multi_hot_encode(
        cleaned_df, rules.VERIFICATION_FLAGS, model.layout.flag_names
    )
    return encoded_df.selectExpr(
        *map(quote, model.layout.columns), *get_provenance_columns(raw_df)
    )


def clean_features(
    raw_df: DataFrame, rates: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the keys, `features` and target of each listing's earliest prepared row, reading only required columns."""
    fill_values = compute_fill_values(
        raw_df, [name for name in features if name in rules.FILL_STRATEGIES]
    )
    earliest_df = get_earliest_per_listing(raw_df.filter(rules.IS_USABLE), key="id")
    cleaned_df = apply_rules(earliest_df, rates, fill_values, wanted=features)
    return cleaned_df.selectExpr(
        ID, "scrape_id", *features, TARGET, *get_provenance_columns(raw_df)
    )


def profile_nulls(raw_df: DataFrame) -> DataFrame:
    """Profile nulls per raw column, including missing-value markers and unparseable numbers. See `null_shares`."""
    parsed_df = raw_df.selectExpr(
        *(f"{rules.parse_column(name)} AS {name}" for name in LISTING_TYPES),
        *get_provenance_columns(raw_df),
    )
    return null_shares(parsed_df, list(LISTING_TYPES), identity=get_dedup_key(raw_df))


def parse_and_fill_rows(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the keys and parsed `columns` of each distinct row, filling nulls with row-level fallbacks."""
    return select_distinct_rows(
        raw_df, *(f"{rules.parse_and_fill_column(name)} AS {name}" for name in columns)
    )


def impute_rows(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply `parse_and_fill_rows`, then impute the remaining nulls with each column's median, mean or mode."""
    return fill_gaps(
        parse_and_fill_rows(raw_df, columns), compute_fill_values(raw_df, columns)
    )


def polish(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip markup from the given text columns and convert any flag columns among them to 0 or 1."""
    flag_exprs = {
        name: parse_flag(name) for name in columns if name in rules.FLAG_COLUMNS
    }
    return with_columns(map_columns(rows, columns, strip_markup), flag_exprs)


def in_dollars(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Divide the numeric `price` by the city's exchange `rate` (default 1), and add `local_price` and `log_price`."""
    rate = "coalesce(rate, 1D)"
    return with_columns(
        lookup_join(rows, rates.select("city", "rate"), ["city"], "left"),
        {
            "local_price": "price",
            "rate": rate,
            "price": f"price / {rate}",
            "log_price": f"log1p(price / {rate})",
        },
    )


def compute_fill_values(
    raw_df: DataFrame, columns: Sequence[str]
) -> dict[str, float | str | None]:
    """Compute the median, mean or mode of each of `columns` over the distinct rows."""
    strategies = {name: rules.FILL_STRATEGIES[name] for name in columns}
    return (
        collect_fill_values(parse_and_fill_rows(raw_df, columns), strategies)
        if columns
        else {}
    )


def apply_rules(
    raw_df: DataFrame,
    rates: DataFrame,
    fill_values: Mapping[str, float | str | None],
    wanted: Sequence[str],
) -> DataFrame:
    """Apply the row-level cleaning rules with `fill_values`. Only `city` and `wanted` text columns are normalized."""
    return (
        raw_df.selectExpr(
            *(
                f"{rules.parse_and_fill_column(name)} AS {name}"
                for name in LISTING_TYPES
            ),
            *get_provenance_columns(raw_df),
        )
        .transform(fill_gaps, fill_values)
        .transform(
            polish, [name for name in rules.TEXT_COLUMNS if name in ("city", *wanted)]
        )
        .transform(in_dollars, rates)
        .transform(with_columns, {TARGET: rules.HIGH_OCCUPANCY})
        .transform(rename_if_present, "id", ID)
    )
