"""Tests for streaming queries across restarts: late data, duplicates and partially failed micro-batches."""

from pathlib import Path

import pytest

from staycast.models.store import ModelStore
from staycast.runtime import materialize
from staycast.serving.predictions import predict_encoded
from staycast.sources.outputs import JsonDocument, LogTable
from staycast.sources.tables import read_table
from staycast.streaming.arrivals import read_parquet_stream
from staycast.streaming.listings import (
    LatestListings,
    clean_listing_stream,
    ingest_files,
)
from staycast.streaming.scoring import serve_lookup_stream, score_feature_stream
from tests.support import (
    assert_same_records,
    create_listing_files_df,
    make_listing,
    collect_records,
    stopping_at,
    create_input_df,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes each DataFrame as one file and streams all files, one per micro-batch."""

    def write_batches(*batch_dfs):
        for batch_df in batch_dfs:
            batch_df.coalesce(1).write.mode("append").parquet(
                str(tmp_path / "arrivals")
            )
        return read_parquet_stream(
            spark, str(tmp_path / "arrivals"), batch_dfs[0].schema, files_per_batch=1
        )

    return write_batches


@pytest.fixture(scope="module")
def champion(spark, tiny_tables_dir):
    return ModelStore.over_tables(spark, tiny_tables_dir).resolve()


def fail_before_report_write():
    return stopping_at(
        LogTable, "append", lambda log, *_: "/reports/" in log.location.path
    )


@pytest.mark.usefixtures("either_forest_size")
def test_rows_are_scored_exactly_once_and_failed_batch_is_not_committed(
    spark, workspace, deliver, champion, tiny_tables_dir
):
    encoded_df = read_table(spark, tiny_tables_dir, "encoded_rows")
    train_df = encoded_df.filter("split = 'train'")
    test_df = encoded_df.filter("split = 'test'")
    stream_df = deliver(train_df)
    assert score_feature_stream(stream_df, None, workspace).isEmpty()
    score_feature_stream(stream_df, champion, workspace)

    with pytest.raises(Exception, match="broken row"):
        score_feature_stream(
            deliver(test_df).filter("assert_true(price < 0, 'broken row') IS NULL"),
            champion,
            workspace,
        )
    assert score_feature_stream(stream_df, None, workspace).count() == train_df.count()

    scored_df = score_feature_stream(stream_df, champion, workspace)
    assert_same_records(
        collect_records(scored_df),
        collect_records(
            predict_encoded(encoded_df, champion).select(scored_df.columns)
        ),
    )
    assert list(
        Path(workspace.root.path).glob("streamed_predictions/ts=????????_??????")
    )


def test_duplicate_lookup_requests_are_served_exactly_once(
    spark, workspace, deliver, champion, tiny_tables_dir
):
    def create_requests_df(bodies):
        rows = [
            {"request_id": request_id, "request_kind": "ids", "body": body}
            for request_id, body in bodies.items()
        ]
        return create_input_df(spark, "api_requests", rows)

    encoded_df = read_table(spark, tiny_tables_dir, "encoded_rows")
    known_id = encoded_df.first().listing_id
    # The truncated request body is synthetic test data.
    initial_bodies = {
        1: f'{{"ids": [{known_id}, "{known_id}", 5, "x"]}}',
        2: '{"ids": [',
    }
    with fail_before_report_write():
        serve_lookup_stream(
            deliver(create_requests_df(initial_bodies)), encoded_df, champion, workspace
        )
    responses = serve_lookup_stream(
        deliver(create_requests_df(initial_bodies | {3: '{"ids": [5]}'})),
        encoded_df,
        champion,
        workspace,
    ).collect()

    assert sorted(row[:3] for row in responses) == [
        (1, 5, False),
        (1, known_id, True),
        (3, 5, False),
    ]
    assert all(
        (row.score is not None) == (row.prediction is not None) == row.found
        for row in responses
    )
    assert workspace.log("reports/malformed_lookups").read().collect() == [
        (2, "malformed_json")
    ]


def test_each_file_is_ingested_exactly_once(spark, workspace, deliver):
    csv_text = "id,name\n1,a\n1,a\n2,b,surplus\n"
    with fail_before_report_write():
        ingest_files(
            deliver(create_listing_files_df(spark, {1: csv_text, 2: None})), workspace
        )
    raw_df = ingest_files(
        deliver(create_listing_files_df(spark, {3: csv_text})), workspace
    )

    assert len(raw_df.columns) == 81
    assert sorted(raw_df.select("file_id", "id").collect()) == [
        (1, 1),
        (1, 1),
        (3, 1),
        (3, 1),
    ]
    problems_df = (
        workspace.log("reports/ingest_problems").read().select("file_id", "problem")
    )
    assert sorted(problems_df.collect()) == [
        (1, "overlong_record"),
        (2, "empty_download"),
        (3, "overlong_record"),
    ]


def test_cleaning_deduplicates_across_batches_and_restarts(spark, workspace, deliver):
    rates_df = create_input_df(
        spark, "exchange_rates", [{"city": "Lakeside", "rate": 4.0}]
    )
    initial_rows = [
        make_listing(1, 7, description="<b>Nice</b>"),
        make_listing(2, price=None),
    ]
    with fail_before_report_write():
        clean_listing_stream(
            deliver(create_input_df(spark, "listings", initial_rows)),
            rates_df,
            workspace,
        )
    late_df = create_input_df(
        spark, "listings", [*initial_rows, make_listing(1, 3, city="Elsewhere")]
    )
    cleaned_df = clean_listing_stream(deliver(late_df), rates_df, workspace)

    assert sorted(cleaned_df.select("scrape_id", "description", "price").collect()) == [
        (3, "", 10.0),
        (7, "Nice", 2.5),
    ]
    assert workspace.log("reports/dropped_rows").read().selectExpr(
        "sum(n_kept)", "sum(n_dropped)"
    ).first() == (2, 1)


def test_latest_listings_handles_late_data_and_interrupted_compaction(
    spark, workspace, deliver
):
    def create_batch_df(*records):
        return create_input_df(spark, "listings", records)

    latest_listings = LatestListings(workspace, batches_per_rewrite=2)
    with stopping_at(JsonDocument, "merge"):
        latest_listings.follow(
            deliver(
                create_batch_df(
                    make_listing(1, 5, name="five"), make_listing(2, 5, name="five")
                ),
                create_batch_df(make_listing(3, 5)),
            )
        )
    latest_df = latest_listings.follow(
        deliver(
            create_batch_df(
                make_listing(1, 2, name="late"),
                make_listing(2, 8),
                make_listing(2, 8),
                make_listing(4, 1),
            )
        )
    )

    rows = latest_df.select(
        "listing_id", "scrape_id", "first_scrape_id", "name"
    ).collect()
    assert sorted(rows) == [
        (1, 5, 2, "five"),
        (2, 8, 5, None),
        (3, 5, 5, None),
        (4, 1, 1, None),
    ]
    assert workspace.table("latest_listings/merged").read().count() == 3


def test_lookup_batch_scores_only_requested_listings(
    spark, workspace, deliver, champion
):
    # Listing 2 has a deliberately unparseable price, so scoring it would fail the batch.
    encoded_df = materialize(
        spark.sql(
            "SELECT * FROM VALUES (1L, '0.5'), (2L, 'dear') AS encoded(listing_id, price)"
        )
    )
    request_df = create_input_df(
        spark,
        "api_requests",
        [{"request_id": 1, "request_kind": "ids", "body": '{"ids": [1]}'}],
    )
    responses = serve_lookup_stream(
        deliver(request_df), encoded_df, champion, workspace
    ).collect()
    assert [row[:3] for row in responses] == [(1, 1, True)]
