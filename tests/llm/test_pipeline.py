"""Tests for the corpus pipeline, using edge cases and injected toxic, low-quality and duplicate documents."""

import random

import pytest

import corpus_pipeline
from staycast.runtime import create_local_df
from tests.llm.corpus import (
    make_documents_df,
    make_low_quality_text,
    make_edge_case_documents,
    generate_text,
    insert_toxic_words,
)

N_REGULAR_DOCS = 500


def is_toxic(doc_id):
    return doc_id % 7 == 1


def is_junk(doc_id):
    return doc_id % 7 == 2


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(11)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [generate_text(rng, rng.randint(60, 250)) for _ in range(N_REGULAR_DOCS)]
    texts = [
        insert_toxic_words(rng, text) if is_toxic(doc_id) else text
        for doc_id, text in enumerate(texts)
    ]
    texts = [
        make_low_quality_text(rng, text) if is_junk(doc_id) else text
        for doc_id, text in enumerate(texts)
    ]
    make_documents_df(
        spark, [*texts, texts[0], f"{texts[3]} Kalo.", texts[1]]
    ).write.parquet(str(data_dir / "documents.parquet"))
    labels = (
        {
            "doc_id": doc_id,
            "quality": int(not is_junk(doc_id)),
            "toxic": int(is_toxic(doc_id)),
        }
        for doc_id in range(300)
    )
    create_local_df(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_stages_filter_expected_documents_and_pack_the_rest(
    spark, corpus_dir, tmp_path
):
    packed_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    stage_dfs = (
        spark.read.parquet(f"{tmp_path}/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES
    )
    ids_by_stage = [{row.doc_id for row in df.collect()} for df in stage_dfs]
    assert ids_by_stage[0] == {
        doc_id for doc_id in range(N_REGULAR_DOCS) if not is_toxic(doc_id)
    } | {N_REGULAR_DOCS, N_REGULAR_DOCS + 1}
    assert ids_by_stage[1] == ids_by_stage[0] - set(
        filter(is_junk, range(N_REGULAR_DOCS))
    )
    assert (
        ids_by_stage[2]
        == ids_by_stage[1] - {N_REGULAR_DOCS, N_REGULAR_DOCS + 1}
        == {row.doc_id for row in packed_df.collect()}
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, corpus_dir, name, stage):
    docs_df = make_edge_case_documents(spark)
    result_df = stage(spark, docs_df, corpus_dir)
    assert {4, None} <= {row.doc_id for row in result_df.collect()}
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.limit(0), corpus_dir).collect() == []
