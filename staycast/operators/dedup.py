"""Key-based deduplication and upserts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from staycast.functions.sql import quote_all
from staycast.operators.joins import can_broadcast


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key by `order` (SQL sort expressions), or an arbitrary row if no order is given.

    Spark applies the one-row limit within each input partition before the shuffle, so even a heavily skewed key
    shuffles only one row per partition.
    """
    window_spec = (
        f"PARTITION BY {quote_all(keys)} ORDER BY {', '.join(order) or quote_all(keys)}"
    )
    return (
        df.selectExpr("*", f"row_number() OVER ({window_spec}) AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge `updates_df` into `target_df`, which has unique keys; `deduplicate` must return one row per key.

    When the updated keys are small enough to broadcast, unmatched target rows bypass the shuffle.
    """
    updated_keys = updates_df.select(*keys)
    if not can_broadcast(updated_keys):
        return deduplicate(target_df.unionByName(updates_df))
    matched_df = target_df.join(broadcast(updated_keys), list(keys), "left_semi")
    unmatched_df = target_df.join(broadcast(updated_keys), list(keys), "left_anti")
    return unmatched_df.unionByName(deduplicate(matched_df.unionByName(updates_df)))
