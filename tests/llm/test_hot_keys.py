"""Tests that joins on skewed keys are split across tasks and still return complete results."""

import random
import re

import pytest

from staycast.llm import components, near_duplicates
from staycast.operators import joins
from staycast.runtime import materialize
from staycast.session import scoped_settings
from tests.llm.corpus import make_documents_df, generate_text

# AQE skew join thresholds, scaled down from hundreds of megabytes to suit the test data.
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def split_keys(spark, many_partitions, monkeypatch):
    """Disable broadcast joins and yield a set that collects the key columns of skew-optimized joins."""
    skewed_keys = set()

    def materialize_and_record_skew(df):
        materialized_df = materialize(df)
        skewed_keys.update(
            re.findall(
                r"Join\(skew=true\) \[(\w+)#",
                df._jdf.queryExecution().executedPlan().toString(),
            )
        )
        return materialized_df

    for module in (components, near_duplicates):
        monkeypatch.setattr(module, "materialize", materialize_and_record_skew)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    with scoped_settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        yield skewed_keys


def test_high_degree_node_triggers_skew_join(spark, split_keys):
    edges_df = spark.range(20_000, numPartitions=8).selectExpr("id", "1L AS hub")
    assert components.connected_components(edges_df).groupBy(
        "root"
    ).count().collect() == [(0, 19_999)]
    assert "root" in split_keys


def test_large_exact_and_near_duplicate_groups_trigger_skew_joins(spark, split_keys):
    rng = random.Random(8)
    duplicate_text = generate_text(rng, 40)
    base_text = generate_text(rng, 200)
    texts = (
        [duplicate_text] * 1000
        + [f"{base_text} {n}" for n in range(1000)]
        + [generate_text(rng, 20) for _ in range(1000)]
    )
    # A duplicate group has one LSH bucket per band, so skew requires fewer bands than partitions, as on a cluster.
    two_band_params = near_duplicates.SimilarityParams(band_size=1, miss_chance=0.05)
    deduplicated_df = near_duplicates.drop_near_duplicates(
        make_documents_df(spark, texts).repartition(8), two_band_params
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        1000,
        *range(2000, 3000),
    ]
    assert {"digest", "bucket", "home"} <= split_keys
