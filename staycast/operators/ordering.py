"""Running totals and row numbers over groups of any size.

A plain window processes each group in a single task. These operators split the sort order into slices instead:
they aggregate each slice, accumulate the slice totals, and use those as offsets for the running sum in each slice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staycast.functions.sql import partition_by, quote, quote_all
from staycast.operators.columns import aggregate, union_all
from staycast.operators.joins import lookup_join
from staycast.runtime import materialize

SLICES_PER_PARTITION = 8


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add `<col>_before` (sum of the group's preceding rows) and `<col>_total` (group sum) for each of `sum_cols`.

    `order` must be unique within a group. Range boundaries are sampled from the data, so slices are balanced for
    any distribution. The slices are materialized because resampling would produce different boundaries.
    """
    # Sorting by `order` alone is much cheaper than the window's sort and leaves large groups presorted for it.
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*order)
    sliced_df = materialize(sorted_df.selectExpr("*", "spark_partition_id() AS _slice"))
    with_offsets_df = _add_offset_rows(sliced_df, keys, sum_cols).repartitionById(
        max(sliced_df.rdd.getNumPartitions(), 1), "_slice"
    )
    return _compute_prefix_sums(with_offsets_df, df.columns, keys, order, sum_cols)


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, a zero-based bigint row number within each group sorted by `order`. Shuffles the rows once."""
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    sliced_df = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        )
    )
    # Wrap the keys in a struct to make the join null-safe.
    join_key_expr = f"struct({quote_all(['_slice', *keys])}) AS _part"
    slice_sizes_df = aggregate(
        sliced_df, ["_slice", *keys], "count(*) AS _size", "min(_serial) AS _first"
    )
    preceding_count_expr = (
        f"sum(_size) OVER ({partition_by(keys)} ORDER BY _slice) - _size"
    )
    offsets_df = slice_sizes_df.selectExpr(
        join_key_expr, f"{preceding_count_expr} - _first AS _shift"
    )
    joined_df = lookup_join(
        sliced_df.selectExpr("*", join_key_expr), materialize(offsets_df), ["_part"]
    )
    return joined_df.selectExpr(
        *map(quote, df.columns), f"_serial + _shift AS {output_col}"
    )


def add_random_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    random_expr: str,
    tiebreaker: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, a zero-based bigint row number within each group sorted by `random_expr`.

    `random_expr` must be a SQL expression uniformly distributed over the bigint range, so its high bits define
    balanced slices without sampling the data. Row numbers do not depend on the number of slices.
    """
    n_slices = SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    slice_expr = f"shiftright(_draw, {64 - n_slices.bit_length()})"
    sliced_df = df.selectExpr("*", f"{random_expr} AS _draw", "1L AS _rows").selectExpr(
        "*", f"{slice_expr} AS _slice"
    )
    with_offsets_df = _add_offset_rows(sliced_df, keys, ["_rows"])
    numbered_df = _compute_prefix_sums(
        with_offsets_df, df.columns, keys, ["_draw", tiebreaker], ["_rows"]
    )
    return numbered_df.withColumnRenamed("_rows_before", output_col).drop("_rows_total")


def add_report_rank(df: DataFrame, order: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add a one-based `rank_no`. Intended for small reports whose groups have at most one row per table column."""
    return df.selectExpr(
        "*", f"row_number() OVER ({partition_by(keys)} ORDER BY {order}) AS rank_no"
    )


def _add_offset_rows(
    sliced_df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add one offset row per group and slice, holding the sums of the group's preceding slices and its totals."""
    partition_clause = partition_by(keys)
    offsets_df = aggregate(
        sliced_df, ["_slice", *keys], *(f"sum({name}) AS {name}" for name in sum_cols)
    ).selectExpr(
        "_slice",
        *keys,
        "true AS _opens",
        *(
            f"sum({name}) OVER ({partition_clause} ORDER BY _slice) - {name} AS {name}"
            for name in sum_cols
        ),
        *(
            f"sum({name}) OVER ({partition_clause}) AS {name}_total"
            for name in sum_cols
        ),
    )
    return union_all([offsets_df, sliced_df])


def _compute_prefix_sums(
    with_offsets_df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    order: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    partition_clause = partition_by(["_slice", *keys])
    window_spec = f"{partition_clause} ORDER BY _opens NULLS LAST, {quote_all(order)} ROWS UNBOUNDED PRECEDING"
    prefix_sums_df = with_offsets_df.selectExpr(
        "_opens",
        *map(quote, columns),
        *(
            f"sum({name}) OVER ({window_spec}) - {name} AS {name}_before"
            for name in sum_cols
        ),
        *(
            f"max({name}_total) OVER ({window_spec}) AS {name}_total"
            for name in sum_cols
        ),
    )
    return prefix_sums_df.filter("_opens IS NULL").drop("_opens")
