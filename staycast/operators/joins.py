"""Lookup joins that handle skewed keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    NumericType,
    StringType,
    StructField,
)

from staycast.functions.sql import quote, quote_all
from staycast.operators.columns import aggregate
from staycast.runtime import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 500_000


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the columns of `lookup_df` to `rows` using an inner or left join.

    `lookup_df` is scanned first to estimate its size, so it should be cheap to read twice. A small table is broadcast.
    Otherwise both sides are shuffled, with the hot keys of `rows` salted in proportion to their row counts.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
    if can_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(join_keys), how)
    return _salted_join(rows, lookup_df, list(join_keys), how)


def can_broadcast(df: DataFrame) -> bool:
    """Scan `df` and return whether its estimated size is within `MAX_BROADCAST_BYTES`."""
    row_size_expr = " + ".join(map(_field_size_expr, df.schema))
    return (
        df.selectExpr(f"coalesce(sum(8L + {row_size_expr}), 0)").collect()[0][0]
        <= MAX_BROADCAST_BYTES
    )


def _field_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return f"8 + coalesce(octet_length({quote(field.name)}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8"
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        return f"24 + 8L * coalesce(array_size({quote(field.name)}), 0)"
    return f"8 + coalesce(4L * octet_length(to_json({quote(field.name)})), 0)"


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join with salting on up to `MAX_HOT_KEYS` of the most frequent keys.

    Any key beyond that limit accounts for less than 1/`MAX_HOT_KEYS` of the rows and is not salted.
    """
    salt_counts = aggregate(
        rows, join_keys, f"ceil(count(*) / {ROWS_PER_SALT}) AS _n_salts"
    ).filter("_n_salts > 1")
    hot_keys = broadcast(
        materialize(salt_counts.orderBy(desc("_n_salts")).limit(MAX_HOT_KEYS))
    )
    # Hashing row values spreads a key confined to one partition; hashing the partition ID spreads identical rows.
    hash_columns = quote_all(
        field.name
        for field in rows.schema
        if isinstance(field.dataType, NumericType | StringType)
    )
    salt_expr = f"pmod(xxhash64(spark_partition_id(), struct({hash_columns})), nvl(_n_salts, 1)) AS _salt"
    salted_df = rows.join(hot_keys, join_keys, "left").selectExpr("*", salt_expr)
    replicated_df = lookup_df.join(hot_keys, join_keys, "left").selectExpr(
        "*", "explode(sequence(0, nvl(_n_salts, 1) - 1)) AS _salt"
    )
    return (
        salted_df.drop("_n_salts")
        .join(replicated_df.drop("_n_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
