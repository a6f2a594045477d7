"""Queries for the raw listing cleaning pipeline and its individual steps."""

from pyspark.sql import DataFrame, SparkSession

from staycast.clock import new_run_key
from staycast.config import Config
from staycast.listings import cleaning, reports, rules
from staycast.listings.identity import select_distinct_rows, summarize_first_scrapes
from staycast.operators.encoding import collect_distinct_tokens, multi_hot_encode
from staycast.operators.imputation import fit_fill_values
from staycast.operators.profiling import approximate_medians
from staycast.plans.features import prepare
from staycast.runtime import materialize
from staycast.schemas import FEATURES, ID, TARGET
from staycast.session import case_sensitive
from staycast.sources.tables import read_table, table_path
from staycast.sources.workspace import Workspace


def prepare_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full cleaning job, including metadata and lineage, and return the written keys, features and target."""
    workspace = Workspace.scratch(spark)
    raw_df = read_table(spark, tables_dir, "listings")
    rates_df = read_table(spark, tables_dir, "exchange_rates")
    prepare(
        workspace,
        raw_df,
        rates_df,
        table_path(tables_dir, "listings"),
        Config(),
        new_run_key(),
    )
    return workspace.table("prepared").read(
        [ID, "scrape_id", *FEATURES, "log_price", TARGET]
    )


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each raw column's null fraction and whether it exceeds the threshold for dropping the column."""
    return cleaning.profile_nulls(read_table(spark, tables_dir, "listings")).drop(
        "n_rows"
    )


def cleaning_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the duplicate, unusable and retained rows per city."""
    return reports.reconcile_row_counts(read_table(spark, tables_dir, "listings"))


def imputation_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each imputed column's fill value (median, mean or mode) and null count."""
    parsed_df = cleaning.parse_and_fill_rows(
        read_table(spark, tables_dir, "listings"), list(rules.FILL_STRATEGIES)
    )
    return fit_fill_values(parsed_df, rules.FILL_STRATEGIES)


def approx_imputation_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median room counts with a quantile sketch, to within 0.01% rank error."""
    parsed_df = cleaning.parse_and_fill_rows(
        read_table(spark, tables_dir, "listings"), rules.MEDIAN_COLUMNS
    )
    return approximate_medians(parsed_df, rules.MEDIAN_COLUMNS)


def impute_numeric_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute missing room counts, host rates and review metrics in each distinct row with the median or mean."""
    return cleaning.impute_rows(
        read_table(spark, tables_dir, "listings"),
        rules.MEDIAN_COLUMNS + rules.MEAN_COLUMNS,
    )


def impute_text_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute missing host and bathroom text values in each distinct row with the column's mode."""
    return cleaning.impute_rows(
        read_table(spark, tables_dir, "listings"), rules.MODE_COLUMNS
    )


def fill_listing_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing review dates and `has_availability` from the same row, and convert boolean flags to 0/1."""
    flag_columns = [
        name for name in rules.FLAG_COLUMNS if name not in rules.FILL_STRATEGIES
    ]
    raw_df = read_table(spark, tables_dir, "listings")
    parsed_df = cleaning.parse_and_fill_rows(
        raw_df, [*rules.REVIEW_DATES, "has_availability", *flag_columns]
    )
    return cleaning.polish(parsed_df, flag_columns)


def strip_listing_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strip HTML tags, non-ASCII characters and extra whitespace from each distinct row's names and free text."""
    text_columns = ["name", "host_name", *rules.FREE_TEXT_COLUMNS]
    parsed_df = cleaning.parse_and_fill_rows(
        read_table(spark, tables_dir, "listings"), text_columns
    )
    return cleaning.polish(parsed_df, text_columns)


def verification_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a 0/1 flag per distinct row and host verification type, and also write the flags in wide format."""
    flags_df = materialize(
        reports.extract_verification_flags(read_table(spark, tables_dir, "listings"))
    )
    flag_names = collect_distinct_tokens(flags_df, "flags")
    with case_sensitive(spark):
        Workspace.scratch(spark).table("verification_flags").replace(
            multi_hot_encode(flags_df, "flags", flag_names).drop("flags")
        )
    return reports.unpivot_flags(flags_df, flag_names)


def tokenize_amenities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each distinct row's amenities as an array of normalized tokens."""
    return reports.extract_amenity_tokens(read_table(spark, tables_dir, "listings"))


def amenity_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the sorted amenity vocabulary with the listing count for each token."""
    return reports.build_amenity_dictionary(read_table(spark, tables_dir, "listings"))


def convert_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each distinct row's price in local currency and in USD."""
    prices_df = select_distinct_rows(
        read_table(spark, tables_dir, "listings"),
        "city",
        f"{rules.parse_column('price')} AS price",
    )
    converted_df = cleaning.in_dollars(
        prices_df, read_table(spark, tables_dir, "exchange_rates")
    )
    return converted_df.selectExpr(
        ID, "scrape_id", "city", "local_price", "rate", "price", "log_price"
    )


def first_listing_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate listings by ID, keeping the earliest scrape and counting the rows removed."""
    return summarize_first_scrapes(read_table(spark, tables_dir, "listings"))
