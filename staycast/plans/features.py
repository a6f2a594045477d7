"""Feature job: build the prepared, split and encoded tables from downloads and the raw store."""

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Observation

from staycast.clock import DOCUMENT_FORMAT, utc_now
from staycast.config import Config
from staycast.functions.sql import literal
from staycast.listings.cleaning import ColumnLayout, clean_listings, fit_cleaning
from staycast.listings.identity import (
    get_earliest_per_listing,
    get_provenance_columns,
    append_downloads,
)
from staycast.listings.reports import (
    content_stat_columns,
    describe_columns,
    build_lineage_records,
    compute_raw_stats,
)
from staycast.models.examples import TRAIN
from staycast.operators.columns import numeric_columns, text_columns
from staycast.operators.encoding import Encoder, fit_encoder
from staycast.operators.profiling import distinct_categories
from staycast.operators.relevance import (
    binned_mutual_information,
    compute_label_correlation,
)
from staycast.operators.sampling import class_balance, count_by_class, stratified_split
from staycast.operators.vectors import input_columns
from staycast.plans.raw_store import RawStore
from staycast.runtime import run_concurrently, create_local_df, materialize
from staycast.schemas import ID, PASS_THROUGH_COLUMNS, TABLE_SCHEMAS, TARGET
from staycast.session import (
    case_sensitive,
    limit_codegen_method_size,
    disable_whole_stage_codegen,
)
from staycast.sources.tables import read_table, table_path
from staycast.sources.workspace import Workspace

logger = logging.getLogger(__name__)

_CATEGORIES_KEY = "categories_values_per_categorical"


def build_features(
    workspace: Workspace, tables_dir: str, config: Config, run_key: str
) -> None:
    """Run the stages not yet completed for `run_key`. Stored listings are read in place and never copied."""
    spark = workspace.spark
    source_paths = list(config.city_files.values())
    raw_df, files_df = create_local_df(spark, [], TABLE_SCHEMAS["listings"]), None
    if config.read_stored:
        raw_df = read_table(spark, tables_dir, "listings")
        source_paths.append(table_path(tables_dir, "listings"))
    if config.read_downloads:
        files_df = read_table(spark, tables_dir, "listing_files")
        source_paths.append(table_path(tables_dir, "listing_files"))
    if config.read_downloads or config.city_files:
        store = RawStore(workspace)
        workspace.run_once(
            run_key, "collect", lambda: store.add(run_key, files_df, config.city_files)
        )
        raw_df = append_downloads(raw_df, store.listings())
    source = ", ".join(source_paths)
    rates_df = read_table(spark, tables_dir, "exchange_rates")
    with limit_codegen_method_size(spark):
        workspace.run_once(
            run_key,
            "prepare",
            lambda: prepare(workspace, raw_df, rates_df, source, config, run_key),
        )
        workspace.run_once(
            run_key,
            "split",
            lambda: split(workspace, _read_prepared(workspace, raw_df, config), config),
        )
        workspace.run_once(
            run_key,
            "encode",
            lambda: encode(workspace, workspace.table("features").read(), config),
        )
        workspace.run_once(
            run_key, "profile", lambda: profile_train_set(workspace, config)
        )


def prepare(
    workspace: Workspace,
    raw_df: DataFrame,
    rates_df: DataFrame,
    source: str,
    config: Config,
    run_key: str,
) -> None:
    """Write the cleaned listings to `prepared` and record its metadata, lineage, dropped columns and dropped row count."""
    cleaning_params, raw_stats = run_concurrently(
        lambda: fit_cleaning(raw_df, config.features), lambda: compute_raw_stats(raw_df)
    )
    table = workspace.table("prepared")
    observation = Observation()
    with case_sensitive(workspace.spark):
        with disable_whole_stage_codegen(workspace.spark):
            cleaned_df = clean_listings(raw_df, rates_df, cleaning_params)
            table.replace(
                cleaned_df.observe(observation, *content_stat_columns(cleaned_df))
            )
        prepared_df = table.read()
        text_cols = text_columns(cleaned_df)
        lineage_df = build_lineage_records(
            raw_df, raw_stats, prepared_df, observation.get, source, config.target
        )
        run_concurrently(
            lambda: store_categories(
                workspace, distinct_categories(prepared_df, text_cols), text_cols
            ),
            lambda: workspace.log("lineage").append(run_key, lineage_df),
        )
    n_prepared = observation.get["n_rows"]
    drop_stats = {
        "dropped_columns": cleaning_params.layout.sparse_columns,
        "n_dropped_rows": cleaning_params.layout.n_distinct_rows - n_prepared,
    }
    logger.info("prepared %d rows; %s", n_prepared, drop_stats)
    fitted_metadata = {
        "columns_dtypes": dict(prepared_df.dtypes),
        "numeric_columns": numeric_columns(prepared_df),
        "fill_values": cleaning_params.fill_values,
    }
    workspace.document("metadata").merge(
        build_schema_metadata(cleaning_params.layout, config)
        | fitted_metadata
        | drop_stats
    )


def split(workspace: Workspace, prepared_df: DataFrame, config: Config) -> DataFrame:
    """Write `features` and `targets`, partitioned into train and test, and return the listings with their `split`."""
    columns = [
        ID,
        "scrape_id",
        *config.features,
        "latitude AS lat",
        "longitude AS lon",
        config.target,
    ]
    listings_df = materialize(
        get_earliest_per_listing(prepared_df).selectExpr(*columns)
    )
    split_df = stratified_split(
        listings_df, ID, config.target, config.test_share, config.seed
    )
    features_df = split_df.selectExpr(ID, *config.features, "lat", "lon", "split")
    targets_df = split_df.selectExpr(ID, "scrape_id", config.target, "split")
    run_concurrently(
        lambda: workspace.table("features").replace(
            features_df, partition_by=["split"]
        ),
        lambda: workspace.table("targets").replace(targets_df, partition_by=["split"]),
    )
    return split_df


def encode(workspace: Workspace, features: DataFrame, config: Config) -> None:
    """Fit the encoder on the training set, save it, and write `encoded`. The input is unchanged, so reruns are safe."""
    encoder = fit_encoder(
        features.filter(TRAIN),
        config.numeric_features,
        config.categorical_features,
        config.slug_indicators,
    )
    with case_sensitive(workspace.spark):
        encoded_df = encoder.to_columns(features, PASS_THROUGH_COLUMNS)
        split_counts, _ = run_concurrently(
            lambda: count_by_class(features, "split"),
            lambda: workspace.table("encoded").replace(
                encoded_df, partition_by=["split"]
            ),
        )
    save_encoder(workspace, encoder)
    workspace.document("metadata").merge(
        {
            "standard_scaler_features": list(encoder.means),
            "standard_scaler_mean": list(encoder.means.values()),
            "standard_scaler_std": list(encoder.scales.values()),
            "one_hot_categories": encoder.categories,
            "input_names": encoder.input_names,
            "n_train": split_counts.get("train", 0),
            "n_test": split_counts.get("test", 0),
        }
    )


def profile_train_set(workspace: Workspace, config: Config) -> None:
    """Write the target correlation, information gain and class balance reports for the encoded training set."""
    with case_sensitive(workspace.spark):
        encoded_df = workspace.table("encoded").read().filter(TRAIN)
        input_cols = input_columns(encoded_df)
        train_df = materialize(encoded_df.join(read_labels(workspace, config), ID))
        run_concurrently(
            lambda: workspace.table("reports/correlation").replace(
                compute_label_correlation(train_df, input_cols, TARGET)
            ),
            lambda: workspace.table("reports/information_gain").replace(
                binned_mutual_information(train_df, input_cols, TARGET)
            ),
            lambda: workspace.table("reports/class_balance").replace(
                class_balance(train_df, TARGET)
            ),
        )


def save_encoder(workspace: Workspace, encoder: Encoder) -> None:
    workspace.document("encoder").merge(asdict(encoder))


def load_encoder(workspace: Workspace) -> Encoder:
    return Encoder(**workspace.document("encoder").read())


def load_fill_values(workspace: Workspace) -> dict[str, float | str | None]:
    return workspace.document("metadata").read()["fill_values"]


def read_labels(workspace: Workspace, config: Config) -> DataFrame:
    """Read each listing's configured target, aliased to the column name that training expects. Nulls are dropped."""
    return (
        workspace.table("targets")
        .read()
        .selectExpr(ID, f"{config.target} AS {TARGET}")
        .dropna()
    )


def read_encoded_listings(workspace: Workspace, keep: Sequence[str]) -> DataFrame:
    """Join the stored features and targets, and return the `keep` columns plus the encoded `features` array."""
    listings_df = (
        workspace.table("features")
        .read()
        .join(workspace.table("targets").read().drop("split"), ID)
    )
    return load_encoder(workspace).to_array(listings_df, keep)


def store_categories(
    workspace: Workspace, categories: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Write all (`column_name`, `category`) rows to the metadata document and return the stored rows.

    Spark writes JSON part files partitioned by column name. The main document maps each of `columns` to its
    partition directory, or to null if the column has no values.
    """
    document = workspace.document("metadata")
    categories_table = document.parts(_CATEGORIES_KEY)
    categories_table.replace(
        categories, partition_by=["column_name"], file_format="json"
    )
    version_dir = categories_table.current()
    partition_paths = {
        name.removeprefix("column_name="): (version_dir / name).path
        for name in version_dir.names()
    }
    document.merge(
        {_CATEGORIES_KEY: {name: partition_paths.get(name) for name in columns}}
    )
    return categories_table.read()


def read_categories(workspace: Workspace, column: str) -> DataFrame:
    """Read the categories that `store_categories` wrote for one column."""
    return (
        workspace.document("metadata")
        .parts(_CATEGORIES_KEY)
        .read()
        .filter(f"column_name = {literal(column)}")
    )


def build_schema_metadata(layout: ColumnLayout, config: Config) -> dict:
    """Build the metadata fields that describe the schema of the prepared table."""
    columns = describe_columns(layout, config.features, config.target)
    return {
        "columns": [
            column["column_name"]
            for column in columns
            if column["column_role"] != "target"
        ],
        "categorical_columns": [
            column["column_name"] for column in columns if column["kind"] == "text"
        ],
        "column_descriptions": columns,
        "target_col": config.target,
        "id_column": ID,
        "lat_column": "latitude",
        "lon_column": "longitude",
        "feature_cols_raw": list(config.features),
        "date": utc_now().strftime(DOCUMENT_FORMAT),
    }


def _read_prepared(
    workspace: Workspace, raw_df: DataFrame, config: Config
) -> DataFrame:
    required_cols = [
        ID,
        "scrape_id",
        "latitude",
        "longitude",
        *config.features,
        config.target,
        *get_provenance_columns(raw_df),
    ]
    return workspace.table("prepared").read(list(dict.fromkeys(required_cols)))
