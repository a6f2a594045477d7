"""DuckDB reference SQL for the cleaning queries."""

from collections.abc import Callable, Iterable

from staycast.listings.rules import (
    FREE_TEXT_COLUMNS,
    MEAN_COLUMNS,
    MEDIAN_COLUMNS,
    MODE_COLUMNS,
    STRING_COLUMNS,
)
from staycast.schemas import LISTING_TYPES, REVIEW_SCORES


def build_select_list(columns: Iterable[str], build_expr: Callable[[str], str]) -> str:
    """Build a SELECT list that applies `build_expr` to each column and aliases the result to the column's name."""
    return ", ".join(f"{build_expr(name)} AS {name}" for name in columns)


def unmarked(text: str) -> str:
    return f"CASE WHEN {text} IN ('', '.', '-', 'N/A') THEN NULL ELSE {text} END"


def plain(text: str) -> str:
    without_tags = rf"regexp_replace({text}, '<[^\n]*?>', ' ', 'g')"
    ascii_only = rf"regexp_replace({without_tags}, '[^\x00-\x7F]+', ' ', 'g')"
    return rf"trim(regexp_replace({ascii_only}, '[ \t-\r]+', ' ', 'g'), ' ')"


def _parse_amount_sql(text: str, symbols: str) -> str:
    stripped = f"regexp_replace({text}, '[{symbols}]', '', 'g')"
    return rf"CASE WHEN regexp_full_match({stripped}, '[0-9]+(\.[0-9]+)?') THEN {stripped}::DOUBLE END"


def _parse_flag_sql(text: str) -> str:
    return f"CASE {plain(text)} WHEN 't' THEN 1 WHEN 'f' THEN 0 END"


def _mode_sql(name: str) -> str:
    return f"(SELECT {name} FROM gappy WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def _fill_values_sql(
    columns: Iterable[str], strategy: str, values_template: str
) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, '{strategy}' AS strategy, {values_template.format(name)}, "
        f"(SELECT count(*) - count({name}) FROM gappy) AS n_missing FROM fills"
        for name in columns
    )


LISTING_CLEANING_CTES = rf"""
unmarked AS (SELECT * REPLACE ({build_select_list(STRING_COLUMNS, unmarked)}) FROM (SELECT DISTINCT * FROM listings)),
parsed AS (
    SELECT * REPLACE ({_parse_amount_sql("price", "$,")} AS price,
                      {_parse_amount_sql("host_response_rate", "%")} / 100 AS host_response_rate,
                      {_parse_amount_sql("host_acceptance_rate", "%")} / 100 AS host_acceptance_rate)
    FROM unmarked),
kept AS (SELECT * FROM parsed WHERE price IS NOT NULL AND host_name IS NOT NULL AND picture_url IS NOT NULL)"""

_IMPUTATION_CTES = f"""
gappy AS (
    SELECT * REPLACE (coalesce(bathrooms, nullif(regexp_extract(bathrooms_text, '[0-9]+'), '')::DOUBLE) AS bathrooms)
    FROM parsed),
fills AS (
    SELECT {build_select_list(MEDIAN_COLUMNS, "median({})".format)}, {build_select_list(MEAN_COLUMNS, "avg({})".format)},
           {build_select_list(MODE_COLUMNS, _mode_sql)}
    FROM gappy),
filled AS (
    SELECT * REPLACE (
        {build_select_list(MEDIAN_COLUMNS + MEAN_COLUMNS + MODE_COLUMNS, "coalesce({0}, (SELECT {0} FROM fills))".format)})
    FROM gappy)"""

VERIFICATION_CTES = rf"""
verifications AS (
    SELECT DISTINCT id, scrape_id, 'verif_' || replace(trim(token), ' ', '_') AS flag_name
    FROM (SELECT id, scrape_id,
                 unnest(string_split(regexp_replace({plain("host_verifications")}, '[\[\]''"]', '', 'g'), ',')) AS token
          FROM parsed)
    WHERE trim(token) <> '')"""

_AMENITY_CTES = f"""
letters AS (SELECT id, scrape_id, regexp_replace({plain("amenities")}, '[^a-zA-Z ,]', '', 'g') AS text FROM parsed),
tokenised AS (
    SELECT id, scrape_id,
           coalesce([trim(t) FOR t IN string_split(trim(regexp_replace(text, ' +', ' ', 'g')), ', ') IF trim(t) <> ''],
                    []) AS tokens
    FROM letters)"""

PREPARED_LISTINGS = f"""
WITH {LISTING_CLEANING_CTES}, {_IMPUTATION_CTES},
tidy AS (
    SELECT * REPLACE ({build_select_list(["property_type", "room_type", "city"], plain)},
                      {build_select_list(["instant_bookable", "host_is_superhost"], _parse_flag_sql)})
    FROM filled SEMI JOIN kept USING (id, scrape_id))
SELECT id AS listing_id, scrape_id, latitude, longitude, property_type, room_type, accommodates, bedrooms, beds,
       tidy.price / coalesce(rate, 1) AS price, minimum_nights, maximum_nights, number_of_reviews,
       {", ".join(REVIEW_SCORES)}, instant_bookable, host_is_superhost, host_listings_count, host_total_listings_count,
       city, ln(1 + tidy.price / coalesce(rate, 1)) AS log_price,
       CASE WHEN availability_60 <= 12 THEN 1 ELSE 0 END AS high_occupancy
FROM tidy LEFT JOIN exchange_rates USING (city)"""

NULL_FRACTIONS = f"""
WITH {LISTING_CLEANING_CTES},
gaps AS (SELECT count(*) AS n_rows, {build_select_list(LISTING_TYPES, "count(*) - count({})".format)} FROM parsed)
SELECT column_name, n_null, n_null / n_rows AS null_share, 10 * n_null > 9 * n_rows AS dropped
FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_null)"""

ROWS_REMOVED_PER_CITY = f"""
WITH {LISTING_CLEANING_CTES},
marked AS (SELECT l.city, id, scrape_id, kept.id IS NOT NULL AS is_kept
           FROM listings l LEFT JOIN kept USING (id, scrape_id))
SELECT city, count(*) AS n_raw, count(*) - count(DISTINCT (id, scrape_id)) AS n_repeated,
       count(DISTINCT (id, scrape_id)) FILTER (NOT is_kept) AS n_dropped,
       count(DISTINCT (id, scrape_id)) FILTER (is_kept) AS n_kept, count(DISTINCT id) FILTER (is_kept) AS n_listings
FROM marked GROUP BY city"""

FILL_VALUES = f"""
WITH {LISTING_CLEANING_CTES}, {_IMPUTATION_CTES}
{_fill_values_sql(MEDIAN_COLUMNS, "median", "{} AS number_value, NULL::VARCHAR AS text_value")}
UNION ALL {_fill_values_sql(MEAN_COLUMNS, "mean", "{}, NULL")}
UNION ALL {_fill_values_sql(MODE_COLUMNS, "mode", "NULL, {}")}"""

IMPUTED_NUMERIC_VALUES = f"""
WITH {LISTING_CLEANING_CTES}, {_IMPUTATION_CTES}
SELECT id AS listing_id, scrape_id, {", ".join(MEDIAN_COLUMNS + MEAN_COLUMNS)} FROM filled"""

IMPUTED_TEXT_VALUES = f"""
WITH {LISTING_CLEANING_CTES}, {_IMPUTATION_CTES}
SELECT id AS listing_id, scrape_id, {", ".join(MODE_COLUMNS)} FROM filled"""

ROW_DEFAULTS = f"""
WITH {LISTING_CLEANING_CTES}
SELECT id AS listing_id, scrape_id,
       coalesce(first_review, host_since) AS first_review, coalesce(last_review, host_since) AS last_review,
       coalesce(has_availability,
                CASE WHEN availability_30 = 0 AND availability_60 = 0 AND availability_90 = 0 AND availability_365 = 0
                     THEN 'f' ELSE 't' END) AS has_availability,
       {build_select_list(["host_has_profile_pic", "host_identity_verified", "instant_bookable"], _parse_flag_sql)}
FROM parsed"""

NORMALIZED_TEXTS = f"""
WITH {LISTING_CLEANING_CTES}
SELECT id AS listing_id, scrape_id, {build_select_list(["name", "host_name", *FREE_TEXT_COLUMNS], plain)}
FROM (SELECT * REPLACE ({build_select_list(FREE_TEXT_COLUMNS, "coalesce({}, '')".format)}) FROM parsed)"""

VERIFICATION_FLAGS = f"""
WITH {LISTING_CLEANING_CTES}, {VERIFICATION_CTES},
grid AS (SELECT id, scrape_id, unnest((SELECT list(DISTINCT flag_name) FROM verifications)) AS flag_name FROM parsed)
SELECT id AS listing_id, scrape_id, flag_name, (verifications.id IS NOT NULL)::INT AS flag
FROM grid LEFT JOIN verifications USING (id, scrape_id, flag_name)"""

AMENITY_TOKENS = f"""
WITH {LISTING_CLEANING_CTES}, {_AMENITY_CTES}
SELECT id AS listing_id, scrape_id, tokens, len(tokens)::INT AS n_tokens FROM tokenised"""

AMENITY_VOCABULARY = f"""
WITH {LISTING_CLEANING_CTES}, {_AMENITY_CTES}
SELECT token, row_number() OVER (ORDER BY token) - 1 AS token_no, count(DISTINCT id) AS n_listings
FROM (SELECT id, unnest(tokens) AS token FROM tokenised) GROUP BY token"""

USD_PRICES = f"""
WITH priced AS (
    SELECT id, scrape_id, city, {_parse_amount_sql("price", "$,")} AS local_price, coalesce(rate, 1) AS rate
    FROM (SELECT DISTINCT * FROM listings) LEFT JOIN exchange_rates USING (city))
SELECT id AS listing_id, scrape_id, city, local_price, rate, local_price / rate AS price,
       ln(1 + local_price / rate) AS log_price
FROM priced"""

FIRST_SCRAPES = """
SELECT id AS listing_id, scrape_id, last_scraped, host_id, city, name, price, availability_60,
       count(*) OVER (PARTITION BY id) - 1 AS n_removed
FROM listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id) = 1"""
