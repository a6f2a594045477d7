"""Tests for fingerprint set reconciliation, checking the peeling decoder against exact set differences."""

import pytest
from pyspark.sql.functions import col

from staycast.llm.fingerprints import (
    WIDTH,
    as_fingerprint,
    compare_fingerprints,
    compare_versions,
    fingerprint_documents,
    reconcile,
    sketch_text,
)
from staycast.runtime import create_local_df
from tests.llm.corpus import (
    PLAIN_TEXT,
    check_and_index_by_id,
    make_documents_df,
    make_edge_case_documents,
)

# Paragraph counts (shared, removed, added) between the old and new versions of a document.
CHANGES = [
    (0, 0, 0),
    (5, 0, 0),
    (0, 1, 0),
    (0, 0, 1),
    (0, 4, 4),
    (30_000, 2, 1),
    (10, 3000, 2000),
]
CHANGES += [(20, n, n // 2) for n in range(1, 60)]


def make_paragraphs(prefix, n):
    return [f"{prefix} paragraph {index}" for index in range(n)]


@pytest.fixture(scope="module")
def compared(spark):
    rows = [
        {
            "old": "\n".join(
                make_paragraphs("shared", n_shared)
                + make_paragraphs("old", n_removed) * 2
            ),
            "new": "\r\n\r\n".join(
                make_paragraphs("new", n_added)
                + make_paragraphs("shared", n_shared)[::-1]
            ),
        }
        for n_shared, n_removed, n_added in CHANGES
    ]
    texts_df = create_local_df(spark, rows, "old string, new string")
    sketches_df = texts_df.select(
        *(sketch_text(col(name)).alias(name) for name in texts_df.columns)
    )
    old_sketch = col("old")
    new_sketch = col("new")
    fingerprint_diff = compare_fingerprints(
        as_fingerprint(old_sketch), as_fingerprint(new_sketch)
    )
    return sketches_df.select(
        "*",
        reconcile(old_sketch, new_sketch).alias("changes"),
        fingerprint_diff.alias("stored"),
    ).collect()


def test_reconcile_matches_exact_set_differences(compared):
    for row, (n_shared, n_removed, n_added) in zip(compared, CHANGES, strict=True):
        old_digests = set(row.old.digests)
        new_digests = set(row.new.digests)
        assert (row.changes.removed, row.changes.added) == (
            sorted(old_digests - new_digests),
            sorted(new_digests - old_digests),
        )
        assert row.changes.likeness == (
            n_shared / (n_shared + n_removed + n_added)
            if old_digests | new_digests
            else 1
        )


def test_stored_fingerprints_decode_small_diffs_and_return_null_otherwise(compared):
    assert all(
        row.stored == (row.changes if row.changes.width == WIDTH else None)
        for row in compared
    )
    assert compared[5].changes.width == WIDTH < 2000 < compared[6].changes.width


def test_edge_case_rows_get_bounded_length_fingerprints(spark):
    rows_by_id = check_and_index_by_id(
        fingerprint_documents(make_edge_case_documents(spark))
    )
    assert {rows_by_id[doc_id].fingerprint for doc_id in (1, 2, 3)} == {"0"}
    assert (
        rows_by_id[4].fingerprint
        == rows_by_id[None].fingerprint
        != rows_by_id[2**63 - 1].fingerprint
    )
    assert len(rows_by_id[2**63 - 1].fingerprint) < 1000
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []


def test_snapshots_are_compared_by_id(spark):
    old_df = make_edge_case_documents(spark).filter(
        "doc_id IN (1, 4) OR doc_id IS NULL"
    )
    new_df = make_documents_df(
        spark, [(1, ""), (4, f"{PLAIN_TEXT}\nOne more."), (7, "Brand new.")]
    )
    diff_rows = compare_versions(old_df, new_df).collect()
    changes = {
        row.doc_id: (len(row.removed), len(row.added), row.likeness)
        for row in diff_rows
    }
    assert changes == {1: (0, 0, 1), 4: (0, 1, 0.75), 7: (0, 1, 0), None: (3, 0, 0)}
