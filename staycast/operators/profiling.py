"""Column profiling: null counts, type inference, distinct categories and content checksums."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from staycast.functions.parsing import INTEGER, NUMBER, matches
from staycast.functions.sql import literal, quote, quote_all, text_array
from staycast.operators.columns import aggregate, stack_columns, with_columns
from staycast.operators.ordering import add_row_numbers

MAX_NULL_FRACTION = 0.9
# 2^14 registers give a standard error of 0.8% in 16 KB.
_SKETCH_BITS = 14
# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def null_shares(
    df: DataFrame,
    columns: Sequence[str],
    identity: Sequence[str],
    max_null_fraction: float = MAX_NULL_FRACTION,
) -> DataFrame:
    """Return `n_null`, `n_rows` and `null_share` per column, with `dropped` set above `max_null_fraction`.

    Rows are deduplicated on `identity` and their null mask, so only those are shuffled rather than the full row.
    For empty input, `null_share` is null and no column is flagged as dropped.
    """
    null_mask_expr = (
        "concat("
        + ", ".join(f"IF({quote(name)} IS NULL, '1', '0')" for name in columns)
        + ")"
    )
    deduplicated_df = df.selectExpr(*identity, f"{null_mask_expr} AS gaps").distinct()
    mask_counts_df = aggregate(deduplicated_df, ["gaps"], "count(*) AS n").union(
        df.sparkSession.sql("SELECT '', 0L")
    )
    exploded_df = mask_counts_df.selectExpr(
        "gaps", "n", f"posexplode({text_array(columns)}) AS (position, column_name)"
    )
    counts_df = aggregate(
        exploded_df,
        ["column_name"],
        "sum(IF(substring(gaps, position + 1, 1) = '1', n, 0)) AS n_null",
        "sum(n) AS n_rows",
    )
    fractions_df = counts_df.selectExpr("*", "try_divide(n_null, n_rows) AS null_share")
    return fractions_df.selectExpr(
        "*", f"coalesce(null_share > {literal(max_null_fraction)}, false) AS dropped"
    )


def infer_text_column_types(unpivoted_df: DataFrame) -> DataFrame:
    """Infer each column's type from all its (`column_name`, `value`) rows: `empty`, `integer`, `decimal` or `text`."""
    counts_df = aggregate(
        unpivoted_df,
        ["column_name"],
        "count(value) AS n_values",
        f"count_if(NOT {matches('value', NUMBER)}) AS n_not_numeric",
        f"bool_and({matches('value', INTEGER)}) AS whole",
    )
    return counts_df.selectExpr(
        "column_name",
        "n_values",
        "n_not_numeric",
        """CASE WHEN n_values = 0 THEN 'empty' WHEN n_not_numeric > 0 THEN 'text'
                WHEN whole THEN 'integer' ELSE 'decimal' END AS kind""",
    )


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each string column to bigint if all its values are integers, or else to double if all are numeric.

    To avoid data loss, a column stays a string if any value is non-numeric or overflows the target type.
    """
    type_checks_df = aggregate(
        stack_columns(
            df, [], {name: quote(name) for name in columns}, "name", "value"
        ).filter("value IS NOT NULL"),
        ["name"],
        f"bool_and({matches('value', INTEGER)}) AS whole",
        "bool_and(try_cast(value AS BIGINT) IS NOT NULL) AS fit_bigint",
        f"bool_and({matches('value', NUMBER)} AND abs(try_cast(value AS DOUBLE)) < double('inf')) AS fit_double",
    )
    castable_columns = type_checks_df.filter(
        "IF(whole, fit_bigint, fit_double)"
    ).collect()
    target_types = {
        row.name: "BIGINT" if row.whole else "DOUBLE" for row in castable_columns
    }
    return with_columns(
        df,
        {
            name: f"CAST({quote(name)} AS {sql_type})"
            for name, sql_type in target_types.items()
        },
    )


def distinct_categories(
    df: DataFrame,
    columns: Sequence[str],
    clean: Callable[[str], str] = lambda expr: expr,
) -> DataFrame:
    """Return the distinct (`column_name`, `category`) pairs after applying `clean` to the non-null values."""
    unpivoted_df = stack_columns(
        df, [], {name: quote(name) for name in columns}, "column_name", "value"
    )
    return (
        unpivoted_df.filter("value IS NOT NULL")
        .selectExpr("column_name", f"{clean('value')} AS category")
        .distinct()
    )


def build_category_dictionary(
    df: DataFrame,
    columns: Sequence[str],
    clean: Callable[[str], str] = lambda expr: expr,
) -> DataFrame:
    """Return `distinct_categories` with a zero-based `category_no` per column, in code point order."""
    return add_row_numbers(
        distinct_categories(df, columns, clean),
        ["column_name"],
        ["category"],
        "category_no",
    )


def approximate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n_values` (exact) and `approx_distinct` per string column in one pass, shuffling only sketches."""
    sketches_df = _aggregate_per_column(
        df,
        columns,
        f"count({{0}}) AS n_values, hll_sketch_agg({{0}}, {_SKETCH_BITS}) AS sketch",
    )
    # Union each sketch with itself: the estimate of an unmerged sketch depends on input order.
    return sketches_df.selectExpr(
        "* EXCEPT (sketch)",
        "hll_sketch_estimate(hll_union(sketch, sketch)) AS approx_distinct",
    )


def approximate_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact count `n` and `approx_median` per numeric column in one pass, shuffling only sketches."""
    median_template = (
        f"percentile_approx(CAST({{0}} AS DOUBLE), 0.5, {QUANTILE_ACCURACY})"
    )
    return _aggregate_per_column(
        df, columns, f"count({{0}}) AS n, {median_template} AS approx_median"
    )


def row_hash(columns: Sequence[str]) -> str:
    """Build a 64-bit row hash expression. It includes a null mask because Spark's hash skips nulls."""
    null_flags = ", ".join(f"{quote(name)} IS NULL" for name in columns)
    return f"xxhash64({quote_all(columns)}, array({null_flags}))"


def content_digest(columns: Sequence[str]) -> str:
    """Build an aggregate expression that checksums all values, independent of row order and partitioning."""
    hash_sum_expr = f"sum(CAST({row_hash(columns)} AS DECIMAL(28, 0)))"
    return f"md5(concat_ws(':', CAST(count(*) AS STRING), CAST({hash_sum_expr} AS STRING)))"


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], agg_template: str
) -> DataFrame:
    """Return one row per `column_name` with the aggregates in `agg_template`, where `{0}` is the column placeholder."""
    struct_exprs = ", ".join(
        f"struct({literal(name)} AS column_name, {agg_template.format(quote(name))})"
        for name in columns
    )
    return df.selectExpr(f"array({struct_exprs}) AS results").selectExpr(
        "inline(results)"
    )
