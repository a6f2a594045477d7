"""Missing value imputation using a column's exact median, mean or mode."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from staycast.functions.sql import literal, quote
from staycast.operators.columns import aggregate, union_all, with_columns
from staycast.operators.ordering import add_running_totals
from staycast.runtime import create_local_df, materialize

MEDIAN, MEAN, MODE = "median", "mean", "mode"

# Decimal sums are order-independent, so the mean is bit-for-bit identical regardless of partitioning.
# Sums outside the decimal range fall back to floating point.
_WEIGHTED_SUM_SQL = """
    CASE WHEN sum(abs(number * n)) < 1e17D
         THEN CAST(try_sum(try_cast(number * n AS DECIMAL(38, 20))) AS DOUBLE)
         ELSE sum(number * n) END"""


def fit_fill_values(rows: DataFrame, strategies: Mapping[str, str]) -> DataFrame:
    """Return one row per column with `column_name`, `strategy`, `number_value` or `text_value`, and `n_missing`.

    `strategies` maps numeric columns to `MEDIAN` or `MEAN` and string columns to `MODE`. All statistics are derived
    from value counts computed in a single pass. Ties for the mode resolve to the smallest value.
    """
    if unknown := set(strategies.values()) - {MEDIAN, MEAN, MODE}:
        raise ValueError(f"unknown strategies: {sorted(unknown)}")
    unpivoted_df = rows.selectExpr(
        f"inline(array({', '.join(_imputation_struct_expr(*item) for item in strategies.items())}))"
    )
    value_counts = materialize(
        aggregate(unpivoted_df, unpivoted_df.columns, "count(*) AS n")
    )
    zero_counts = (
        {"column_name": name, "strategy": strategy, "n": 0}
        for name, strategy in strategies.items()
    )
    statistics = aggregate(
        union_all(
            [
                value_counts,
                create_local_df(
                    rows.sparkSession,
                    zero_counts,
                    "column_name string, strategy string, n bigint",
                ),
            ]
        ),
        ["column_name", "strategy"],
        f"{_WEIGHTED_SUM_SQL} / sum(n) FILTER (WHERE number IS NOT NULL) AS mean",
        "(min(struct(-n, text)) FILTER (WHERE text IS NOT NULL)).text AS text_value",
        "sum(IF(number IS NULL AND text IS NULL, n, 0)) AS n_missing",
    )
    return statistics.join(
        _compute_medians(value_counts), "column_name", "left"
    ).selectExpr(
        "column_name",
        "strategy",
        f"IF(strategy = '{MEAN}', mean, median) AS number_value",
        "text_value",
        "n_missing",
    )


def collect_fill_values(
    rows: DataFrame, strategies: Mapping[str, str]
) -> dict[str, float | str | None]:
    """Collect the result of `fit_fill_values` into a dict keyed by column name, for use with `fill_gaps`."""
    return {
        row.column_name: row.text_value if row.strategy == MODE else row.number_value
        for row in fit_fill_values(rows, strategies).collect()
    }


def fill_gaps(rows: DataFrame, values: Mapping[str, float | str | None]) -> DataFrame:
    """Replace nulls in each named column with its fill value; a value of None leaves them unchanged."""
    return with_columns(
        rows,
        {
            name: f"coalesce({quote(name)}, {literal(value)})"
            for name, value in values.items()
        },
    )


def _imputation_struct_expr(name: str, strategy: str) -> str:
    number_expr, text_expr = (
        ("NULL", quote(name)) if strategy == MODE else (quote(name), "NULL")
    )
    return (
        f"struct({literal(name)} AS column_name, '{strategy}' AS strategy, "
        f"CAST({number_expr} AS DOUBLE) AS number, CAST({text_expr} AS STRING) AS text)"
    )


def _compute_medians(value_counts: DataFrame) -> DataFrame:
    values = value_counts.filter(
        f"strategy = '{MEDIAN}' AND number IS NOT NULL"
    ).select("column_name", "number", "n")
    ranked_df = add_running_totals(values, ["column_name"], ["number"], ["n"])
    middle_df = ranked_df.filter(
        "n_before <= n_total DIV 2 AND n_before + n > (n_total - 1) DIV 2"
    )
    return aggregate(
        middle_df, ["column_name"], "min(number) / 2 + max(number) / 2 AS median"
    )
