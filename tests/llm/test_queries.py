"""Tests for the built-in queries on the sample tables: held-out accuracy and physical plans."""

import re
import zlib

import numpy as np
import pytest

from staycast.llm import queries
from staycast.llm.fingerprints import fingerprint_documents
from staycast.llm.licenses import scan_licenses
from staycast.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from staycast.llm.sentence_pieces import PieceCodec, encode_and_decode
from staycast.llm.token_ids import resolve_tokenizer_path
from staycast.sources.tables import read_table
from tests.support import assert_matches_sql, read_table_records, override_tables


def get_plan_operators(df, capsys):
    df.explain("formatted")
    return re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, tables_dir, tmp_path, capsys, query, label
):
    flip_expr = f"IF(crc32(string(doc_id)) % 5 = 0, 1 - {label}, {label}) AS {label}"
    flipped_labels_df = read_table(spark, tables_dir, "labels").selectExpr(
        "doc_id", flip_expr
    )
    result_df = query(spark, tables_dir)
    assert get_plan_operators(result_df, capsys).count("ArrowEvalPython") == 1
    scored = {row.doc_id: row for row in result_df.collect()}
    flipped_result_df = query(
        spark, override_tables(tables_dir, tmp_path, labels=flipped_labels_df)
    )
    assert scored == {row.doc_id: row for row in flipped_result_df.collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    held_out = [
        row
        for row in read_table_records(tables_dir, "labels")
        if scored[row["doc_id"]].held_out
    ]
    for value in (0, 1):
        assert (
            np.mean(
                [
                    scored[row["doc_id"]].predicted == value
                    for row in held_out
                    if row[label] == value
                ]
            )
            > 0.8
        )


def test_predicts_held_out_languages(spark, tables_dir):
    languages = {
        row["doc_id"]: row["lang"]
        for row in read_table_records(tables_dir, "documents")
    }
    predictions = queries.document_languages(spark, tables_dir).collect()
    assert len(predictions) == len(languages)
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_near_duplicate_groups_match_sql(spark, tables_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, tables_dir),
        NEAR_DUPLICATE_GROUPS,
        tables_dir,
    )


def test_row_wise_operators_are_single_pass_and_fingerprints_avoid_python_udfs(
    spark, tiny_tables_dir, capsys
):
    docs_df = read_table(spark, tiny_tables_dir, "documents")
    for result_df in (
        scan_licenses(docs_df),
        encode_and_decode(
            docs_df, PieceCodec(resolve_tokenizer_path(queries.PIECE_MODEL))
        ),
    ):
        operators = get_plan_operators(result_df, capsys)
        assert operators.count("ArrowEvalPython") == 1 and "Exchange" not in operators
    assert set(get_plan_operators(fingerprint_documents(docs_df), capsys)) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
    }
