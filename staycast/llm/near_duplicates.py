"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Documents that share a locality-sensitive hashing (LSH) bucket are candidates. Each candidate pair is either compared
exactly or skipped because it cannot affect the result. The pairs themselves are never materialized:

1. Deduplicate documents with identical shingle sets.
2. Shuffle each candidate once, to the tile of its pivot: the smallest id it shares a bucket with. Large clusters are
   split across many tiles, and the pivot is replicated to each one to keep them connected.
3. Treat a bucket as resolved if its members were compared in one tile or are all connected. In the remaining buckets,
   prune documents that share too few shingles with other groups, such as those that only share boilerplate.
4. Pool the unresolved buckets by their smallest group label, since near-duplicates co-occur in many buckets. Compare
   the blocks of each pool pairwise, skipping block pairs within its largest group.

For joins on potentially skewed keys, the other side has one row per key and is materialized first. This lets adaptive
query execution split a hot key across several tasks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from staycast.llm.blocks import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    map_blocks,
    to_struct_array,
    sanitize_text,
)
from staycast.llm.components import connected_components
from staycast.llm.overlaps import label_tiles
from staycast.llm.similarity_sketch import (
    compute_band_keys,
    compute_band_count,
    sketch_sets,
)
from staycast.llm.words import build_shingle_sets
from staycast.operators.columns import aggregate
from staycast.operators.joins import lookup_join
from staycast.runtime import materialize


@dataclass(frozen=True)
class SimilarityParams:
    """Near-duplicate detection settings. Two documents match if their Jaccard similarity is at least `percent`%.

    `miss_chance` is the probability that LSH misses a pair exactly at the threshold. A block (half a tile) holds about
    `block_documents` documents or `block_shingles` shingles, whichever limit is reached first. Block sizes do not
    affect the results.
    """

    percent: int = 80
    shingle_words: int = 5
    band_size: int = 7
    miss_chance: float = 1e-6
    block_documents: int = 512
    block_shingles: int = 2**19

    def sketch(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(texts, self.shingle_words)
        n_bands = compute_band_count(
            self.percent / 100, self.band_size, self.miss_chance
        )
        buckets = compute_band_keys(
            sketch_sets(shingles, offsets, n_bands * self.band_size), self.band_size
        )
        return to_struct_array(
            n_shingles=np.diff(offsets),
            digest=pa.array(
                map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1])),
                pa.binary(),
            ),
            buckets=to_list_array(buckets.ravel(), np.arange(len(offsets)) * n_bands),
        )

    def packed_sets(self, texts: pa.Array) -> pa.Array:
        return to_binary_array(*build_shingle_sets(texts, self.shingle_words))

    def block_share(self, n_shingles: Column) -> Column:
        """Return the fraction of a block's capacity that a document uses."""
        return least(
            greatest(n_shingles / self.block_shingles, lit(1 / self.block_documents)),
            lit(1.0),
        )


def find_near_duplicates(
    docs_df: DataFrame, params: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the component's smallest id) and `kept` (true for that id).

    The full text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle yields a single
    shingle, and a null or blank text yields none. Rows with no shingles or a null id never match. Produces one row per
    input row; rows with the same id are treated as one node. Columns other than `doc_id` and `text` are ignored.
    """
    texts_df = docs_df.select(col("doc_id").cast("bigint"), "text")
    sketch = map_blocks(
        params.sketch,
        sanitize_text(),
        "n_shingles bigint, digest binary, buckets array<bigint>",
    )
    sketches_df = materialize(
        texts_df.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    )
    valid_df = sketches_df.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_df = materialize(
        aggregate(
            valid_df,
            ["digest", "n_shingles", "buckets"],
            "min(doc_id) AS doc_id",
            "count(*) AS n",
        )
    )
    duplicate_digests_df = distinct_df.filter("n > 1").select(
        "digest", col("doc_id").alias("label")
    )
    exact_edges_df = (
        valid_df.select("digest", "doc_id")
        .join(duplicate_digests_df, "digest")
        .select("doc_id", "label")
    )

    roots_df = connected_components(
        exact_edges_df.union(_find_similarity_links(texts_df, distinct_df, params))
    )
    joined_df = sketches_df.select("doc_id", "n_shingles").join(
        roots_df.toDF("doc_id", "root"), "doc_id", "left"
    )
    return joined_df.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs_df: DataFrame, params: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns. Repeated rows are deduplicated."""
    flags_df = (
        find_near_duplicates(docs_df, params)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates_df = materialize(flags_df.filter("NOT kept OR count > 1").drop("count"))
    flagged_df = lookup_join(
        docs_df.select("doc_id", struct("*").alias("row")),
        duplicates_df,
        ["doc_id"],
        "left",
    )
    unaffected_df = flagged_df.filter("kept IS NULL").select("row.*")
    if duplicates_df.filter("kept").isEmpty():
        return unaffected_df
    return unaffected_df.union(
        flagged_df.filter("kept").select("row.*").dropDuplicates(["doc_id", "text"])
    )


def _find_similarity_links(
    texts_df: DataFrame, distinct_df: DataFrame, params: SimilarityParams
) -> DataFrame:
    """Return (`doc_id`, `label`) edges with the same connected components as the verified candidate pairs."""
    members_df = _assign_lsh_buckets(distinct_df, params)
    candidates_df = lookup_join(
        texts_df, materialize(_assign_pivot_tiles(members_df)), ["doc_id"]
    )
    packed_shingles = map_blocks(params.packed_sets, sanitize_text(), "binary")
    sets_df = materialize(
        candidates_df.select("doc_id", "tiles", packed_shingles.alias("shingles"))
    )
    tiled_df = sets_df.selectExpr("*", "inline(tiles)").selectExpr(
        "*", "explode(sequence(low, high)) AS block"
    )
    labels_df = materialize(label_tiles(tiled_df, ["home", "block"], params.percent))
    edges_df = labels_df.select("doc_id", "label")

    doc_labels_df = aggregate(
        labels_df, ["doc_id"], "min(label) AS label", "min(struct(home, block)) AS tile"
    )
    unresolved_df = _filter_unresolved_buckets(
        members_df.drop("pivot").join(doc_labels_df, "doc_id")
    )
    if unresolved_df.isEmpty():
        return edges_df
    remaining_sets_df = _prune_candidate_sets(
        sets_df.drop("tiles"), unresolved_df, params.percent
    )
    unresolved_df = _filter_unresolved_buckets(
        unresolved_df.join(remaining_sets_df.select("doc_id"), "doc_id", "semi")
    )
    tiled_df = remaining_sets_df.join(_assign_block_pairs(unresolved_df), "doc_id")
    tiled_df = tiled_df.selectExpr(
        "*", "explode(sequence(0L, n_partners - 1)) AS partner"
    ).selectExpr(
        "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
    )
    second_pass_edges_df = label_tiles(
        tiled_df, ["pool", "low", "high"], params.percent
    ).filter("doc_id != label")
    return edges_df.union(materialize(second_pass_edges_df.select("doc_id", "label")))


def _assign_lsh_buckets(distinct_df: DataFrame, params: SimilarityParams) -> DataFrame:
    """Return the members of non-singleton buckets with their `pivot` (the bucket's smallest id) and block `share`."""
    exploded_df = distinct_df.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    bucket_stats_df = exploded_df.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("n")
    )
    members_df = exploded_df.join(
        materialize(bucket_stats_df.filter("n > 1").drop("n")), "bucket"
    )
    return materialize(
        members_df.withColumn("share", params.block_share(col("n_shingles"))).drop(
            "n_shingles"
        )
    )


def _assign_pivot_tiles(members_df: DataFrame) -> DataFrame:
    """Return each candidate's `tiles` as a pivot id (`home`) and a block range (`low` to `high`).

    Each candidate is hashed to one block of its smallest pivot, and each pivot is replicated to all of its blocks.
    """
    doc_pivots_df = materialize(
        members_df.groupBy("doc_id").agg(
            F.min("pivot").alias("home"), F.max("share").alias("share")
        )
    )
    block_counts_df = materialize(
        doc_pivots_df.groupBy("home").agg(ceil(F.sum("share")).alias("n_blocks"))
    )
    member_tiles_df = (
        doc_pivots_df.filter("doc_id != home")
        .join(block_counts_df, "home")
        .withColumn("low", _hash_block_id(col("n_blocks")))
    )
    pivot_tiles_df = block_counts_df.selectExpr(
        "home AS doc_id", "home", "0L AS low", "n_blocks - 1 AS high"
    )
    tiles_df = pivot_tiles_df.union(
        member_tiles_df.select("doc_id", "home", "low", "low")
    )
    return tiles_df.groupBy("doc_id").agg(
        collect_list(struct("home", "low", "high")).alias("tiles")
    )


def _filter_unresolved_buckets(members_df: DataFrame) -> DataFrame:
    members_df = materialize(members_df)
    is_mixed = expr(
        "min(label) != max(label) AND min(xxhash64(tile)) != max(xxhash64(tile)) AS is_mixed"
    )
    unresolved_df = materialize(
        members_df.groupBy("bucket").agg(is_mixed).filter("is_mixed")
    )
    return materialize(members_df.join(unresolved_df, "bucket", "semi"))


def _prune_candidate_sets(
    sets: DataFrame, members_df: DataFrame, percent: int
) -> DataFrame:
    """Keep the sets of members that share at least `percent`% of their shingles with differently labelled members."""
    labelled_df = materialize(
        sets.join(members_df.select("doc_id", "label").distinct(), "doc_id")
    )
    shingle = explode_outer(
        map_blocks(_unpack_shingles, col("shingles"), "array<bigint>")
    )
    sized_df = labelled_df.selectExpr("*", "length(shingles) DIV 8 AS size")
    exploded_df = sized_df.select("doc_id", "label", "size", shingle.alias("shingle"))
    cross_label_df = (
        exploded_df.groupBy("shingle")
        .agg(expr("min(label) != max(label) AS crosses"))
        .filter("crosses")
    )
    shared_counts_df = (
        exploded_df.join(materialize(cross_label_df), "shingle", "semi")
        .groupBy("doc_id", "size")
        .count()
    )
    eligible_df = shared_counts_df.filter(100 * col("count") >= col("size") * percent)
    return materialize(labelled_df.drop("label").join(eligible_df, "doc_id", "semi"))


def _assign_block_pairs(members_df: DataFrame) -> DataFrame:
    """Assign each member a `block` per `pool`, to be compared with blocks 0 to `n_partners` - 1.

    Blocks of the largest label group are numbered last and do not need to be compared with each other.
    """
    pools_df = materialize(aggregate(members_df, ["bucket"], "min(label) AS pool"))
    pooled_df = materialize(
        members_df.join(pools_df, "bucket")
        .select("pool", "doc_id", "label", "share")
        .distinct()
    )
    layout_df = aggregate(
        aggregate(pooled_df, ["pool", "label"], "sum(share) AS share"),
        ["pool"],
        "max(struct(share, label)).label AS main",
        "ceil(max(share)) AS n_main",
        "ceil(sum(share) - max(share)) AS n_other",
    )
    is_main = col("label") == col("main")
    n_main = col("n_main")
    n_other = col("n_other")
    return pooled_df.join(materialize(layout_df), "pool").select(
        "doc_id",
        "pool",
        when(is_main, n_other + _hash_block_id(n_main))
        .otherwise(_hash_block_id(n_other))
        .alias("block"),
        when(is_main, n_other).otherwise(n_other + n_main).alias("n_partners"),
    )


def _hash_block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)


def _unpack_shingles(sets: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(sets)
    return to_list_array(data.view(np.int64), offsets // 8)
