"""Test the physical plan properties that queries need to scale to large tables."""

import re

import pytest

from staycast.functions.text import strip_markup
from staycast.operators.encoding import Encoder
from staycast.queries import cleaning, features, metrics, predictions


@pytest.fixture
def plan_of(spark, tiny_tables_dir, capsys):
    def explain(query):
        query(spark, tiny_tables_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def extract_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_scans_prune_unused_columns(plan_of):
    required_columns = {
        "id",
        "scrape_id",
        "price",
        "host_name",
        "picture_url",
        "availability_60",
    }
    assert extract_scanned_columns(plan_of(features.class_balance)) == required_columns
    assert extract_scanned_columns(plan_of(predictions.sample_available_ids)) == {
        "listing_id"
    }


def test_train_filter_is_pushed_down(plan_of):
    assert "EqualTo(split,train)" in plan_of(features.scaler_statistics)


def test_scoring_does_not_shuffle(plan_of):
    operators = extract_operators(plan_of(predictions.listing_map_points))
    assert operators.count("ArrowEvalPython") == 1 and "Exchange" not in operators


def test_null_profile_does_not_shuffle_listing_text(plan_of):
    shuffle_column_counts = re.findall(
        r"\) Exchange\nInput \[(\d+)\]", plan_of(cleaning.null_profile)
    )
    assert shuffle_column_counts and max(map(int, shuffle_column_counts)) <= 3


@pytest.mark.usefixtures("many_partitions")
def test_price_conversion_broadcasts_exchange_rates(plan_of):
    operators = extract_operators(plan_of(cleaning.convert_prices))
    assert "BroadcastHashJoin" in operators and operators.count("Exchange") == 1


def test_strip_markup_uses_only_two_regex_operations(spark, capsys):
    spark.range(1).selectExpr(f"{strip_markup('string(id)')} AS text").explain()
    assert len(re.findall("regexp_replace|RLIKE", capsys.readouterr().out)) == 2


def test_one_hot_encoding_uses_codegen(spark, capsys):
    encoder = Encoder({}, {}, {"room": ["a", "b", "c"], "city": ["a"]})
    df = spark.range(5).selectExpr(
        "get(array('a', 'b', 'c', 'unseen'), int(id)) AS room", "room AS city"
    )
    encoded_df = encoder.to_array(df, [])
    encoded_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out
    assert [row.features for row in encoded_df.collect()] == [
        [0, 0],
        [1, 0],
        [0, 1],
        [0, 0],
        [0, 0],
    ]


def test_request_body_is_parsed_once(plan_of):
    assert plan_of(predictions.validate_records).count("parseJson") == 1


@pytest.mark.parametrize(
    "query",
    [
        cleaning.verification_flags,
        cleaning.strip_listing_markup,
        metrics.threshold_sweep,
        metrics.roc_auc_gini,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, query):
    assert not [
        operator
        for operator in extract_operators(plan_of(query))
        if re.search("Cartesian|NestedLoop|Python|Arrow", operator)
    ]
