"""Build training sequences from raw documents: filter toxic and low-quality text, remove near-duplicates, then pack.

Each stage takes the Spark session, the previous stage's output, and the input table directory, from which the
classifiers read their labelled training data.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from staycast.llm.near_duplicates import drop_near_duplicates
from staycast.llm.quality import drop_low_quality
from staycast.llm.queries import quality_model, build_sequence_layout, toxicity_model
from staycast.llm.toxicity import drop_toxic
from staycast.runtime import new_scratch_path, ensure_min_partitions
from staycast.session import build_session
from staycast.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the non-toxic rows unchanged, including duplicates and rows with null or empty text."""
    return drop_toxic(ensure_min_partitions(docs), toxicity_model(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the high-quality rows unchanged. Null text is treated as empty, and duplicates get the same result."""
    return drop_low_quality(ensure_min_partitions(docs), quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group. Rows with no words or no id are never grouped."""
    return drop_near_duplicates(ensure_min_partitions(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's chunks into sequences. Null or empty text counts as one token; extra columns are ignored."""
    return build_sequence_layout(ensure_min_partitions(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result to Parquet and reading it back.

    Stage outputs go to `output_dir`, which must be a new directory and defaults to the cluster's shared scratch
    space. Empty input produces an empty result.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, df, sf_dir)
        result_df.write.parquet(f"{output_dir}/{name}.parquet")
        df = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}.parquet")
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="folder of the tables documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the table of each stage"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
