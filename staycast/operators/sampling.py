"""Exact-size splits, folds, samples and permutations that are deterministic and independent of partitioning."""

import math
from collections import Counter
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from staycast.config import SEED
from staycast.functions.randomness import random_long
from staycast.functions.sql import literal
from staycast.operators.columns import aggregate
from staycast.operators.ordering import add_random_row_numbers
from staycast.runtime import collect_bounded

MAX_CLASSES = 100
MAX_SAMPLE_SIZE = 10_000
_BUCKET_BITS = 12


def count_by_class(rows: DataFrame, label: str) -> dict[int, int]:
    """Return the row count of each class present in the data."""
    return dict(
        collect_bounded(rows.groupBy(label).count(), MAX_CLASSES, f"classes in {label}")
    )


def class_balance(rows: DataFrame, label: str) -> DataFrame:
    """Return the row count `n` and `percent` of all rows for each class, including null."""
    return aggregate(rows, [label], "count(*) AS n").selectExpr(
        "*", "100D * n / sum(n) OVER () AS percent"
    )


def with_class_weights(
    rows: DataFrame, label: str, class_counts: Mapping[int, int]
) -> DataFrame:
    """Add a `weight` column that gives each class in `class_counts` equal total weight, preserving the overall total."""
    weights = {
        class_label: sum(class_counts.values()) / (len(class_counts) * n)
        for class_label, n in class_counts.items()
    }
    return rows.selectExpr(
        "*", f"CAST({_case_by_class_expr(label, weights)} AS DOUBLE) AS weight"
    )


def stratified_split(
    rows: DataFrame, key: str, label: str, test_share: float, seed: int = SEED
) -> DataFrame:
    """Add a stratified `split` column with exactly ceil(`test_share` * n) rows in `test` and the rest in `train`.

    The rows with the lowest random values in each class form the test set. A histogram locates the bucket that
    contains each class's cutoff, and only that bucket is sorted, which avoids shuffling the full rows. The input is
    scanned three times. `key` must be unique.
    """
    random_expr = random_long("split", seed, key)
    bucketed_df = rows.selectExpr(
        f"{key} AS id",
        f"{label} AS label",
        f"{random_expr} AS draw",
        f"shiftright({random_expr}, {64 - _BUCKET_BITS}) AS bucket",
    )
    test_predicates = [
        f"({label} <=> {literal(cutoff.label)} AND ({random_expr} < {cutoff.draw} "
        f"OR {random_expr} = {cutoff.draw} AND {key} <= {literal(cutoff.id)}))"
        for cutoff in _find_test_cutoffs(bucketed_df, test_share)
    ]
    return rows.selectExpr(
        "*", f"IF({' OR '.join(test_predicates) or 'false'}, 'test', 'train') AS split"
    )


def stratified_folds(
    rows: DataFrame, key: str, label: str, n_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a zero-based `fold` column. Fold sizes differ by at most one, both within each class and overall.

    Each class is randomly ordered and assigned round-robin, continuing from where the previous class ended.
    """
    class_counts = count_by_class(rows, label)
    classes = sorted(class_counts, key=str)
    offsets = dict(
        zip(
            classes,
            accumulate(
                (class_counts[class_label] for class_label in classes), initial=0
            ),
            strict=False,
        )
    )
    numbered_df = add_random_row_numbers(
        rows, [label], random_long("folds", seed, key), key, "_position"
    )
    fold_expr = f"CAST((_position + {_case_by_class_expr(label, offsets)}) % {n_folds} AS INT) AS fold"
    return numbered_df.selectExpr("*", fold_expr).drop("_position")


def pair_with_donors(
    rows: DataFrame, key: str, column: str, n_repeats: int, seed: int = SEED
) -> DataFrame:
    """Permute `column` over all rows, independently for each `repeat_no`.

    Each row is returned once per repeat, with the `donor_id` and `donor_value` of the row at the same position in
    another random ordering.
    """
    recipients_df = add_random_row_numbers(
        rows, [], random_long("receivers", seed, key), key, "_position"
    )
    repeated_df = rows.selectExpr(
        f"explode(sequence(0, {n_repeats - 1})) AS repeat_no",
        f"{key} AS donor_id",
        f"{column} AS donor_value",
    )
    random_expr = random_long("donors", seed, "repeat_no", "donor_id")
    donors_df = add_random_row_numbers(
        repeated_df, ["repeat_no"], random_expr, "donor_id", "_position"
    )
    return recipients_df.join(donors_df, "_position").drop("_position")


def sample_ids(
    rows: DataFrame, key: str, limit: int = 500, shuffle: bool = True, seed: int = SEED
) -> DataFrame:
    """Return up to `limit` distinct IDs with a `sample_no`: a uniform sample if `shuffle`, otherwise the smallest."""
    if not 1 <= limit <= MAX_SAMPLE_SIZE:
        raise ValueError(f"limit must lie between 1 and {MAX_SAMPLE_SIZE}, not {limit}")
    sort_expr = random_long("sample", seed, key) if shuffle else key
    ids_df = rows.filter(f"{key} IS NOT NULL").select(key).distinct()
    sampled_df = ids_df.orderBy(expr(sort_expr), key).limit(limit)
    return sampled_df.selectExpr(
        f"row_number() OVER (ORDER BY {sort_expr}, {key}) AS sample_no", key
    )


def sample_bottom_k(
    rows: DataFrame, n_rows: int, random_expr: str, sample_size: int
) -> DataFrame:
    """Return the `sample_size` rows with the lowest `random_expr` from an input of `n_rows` rows.

    `random_expr` must be a SQL expression uniformly distributed over the bigint range. Prefiltering to about twice
    the sample size avoids having every partition of a large table send its own bottom k rows.
    """
    threshold = (
        min((2 * sample_size + 100) * 2**64 // max(n_rows, 1), 2**64 - 1) - 2**63
    )
    return (
        rows.filter(expr(random_expr) <= threshold)
        .orderBy(expr(random_expr))
        .limit(sample_size)
    )


def allocate_class_quotas(
    class_counts: Mapping[int, int], fraction: float
) -> dict[int, int]:
    """Allocate ceil(`fraction` * n) rows across classes by the largest remainder method, using exact arithmetic."""
    total = sum(class_counts.values())
    sample_size = math.ceil(Fraction(str(fraction)) * total)
    quotas = {
        class_label: sample_size * n // total for class_label, n in class_counts.items()
    }
    by_remainder = sorted(
        class_counts,
        key=lambda class_label: (
            -(sample_size * class_counts[class_label] % total),
            str(class_label),
        ),
    )
    for class_label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[class_label] += 1
    return quotas


def _find_test_cutoffs(bucketed_df: DataFrame, test_share: float) -> list[Row]:
    """Return the last test row, ordered by `draw` and `id`, for each class with a nonzero quota."""
    bucket_counts_df = aggregate(bucketed_df, ["label", "bucket"], "count(*) AS n")
    histogram = collect_bounded(
        bucket_counts_df, MAX_CLASSES << _BUCKET_BITS, "buckets of classes"
    )
    class_counts: Counter[int] = Counter()
    for row in histogram:
        class_counts[row.label] += row.n

    remaining_quotas = allocate_class_quotas(class_counts, test_share)
    cutoff_buckets, cutoff_ranks = {}, {}
    for row in sorted(histogram, key=lambda row: row.bucket):
        if 0 < remaining_quotas[row.label] <= row.n:
            cutoff_buckets[row.label], cutoff_ranks[row.label] = (
                row.bucket,
                remaining_quotas[row.label],
            )
        remaining_quotas[row.label] -= row.n

    boundary_df = bucketed_df.filter(
        f"bucket = {_case_by_class_expr('label', cutoff_buckets)}"
    )
    ranked_df = boundary_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY label, bucket ORDER BY draw, id) AS place"
    )
    return ranked_df.filter(
        f"place = {_case_by_class_expr('label', cutoff_ranks)}"
    ).collect()


def _case_by_class_expr(label: str, values_by_class: Mapping[int, float]) -> str:
    when_clauses = " ".join(
        f"WHEN {label} <=> {literal(class_label)} THEN {literal(value)}"
        for class_label, value in values_by_class.items()
    )
    return f"CASE {when_clauses} END" if when_clauses else "NULL"
