"""DuckDB reference SQL for the prediction and validation queries."""

from staycast.queries.features_sql import UNPIVOTED_INPUTS_CTE, SCALER_CTES
from staycast.schemas import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from staycast.serving.validation import RANGES, ROOM_TYPES


def forest_score_ctes(alias: str, row_keys_sql: str, inputs_sql: str) -> str:
    """Build recursive CTEs that score rows with the aliased forest, ending in `<alias>_scores`.

    `row_keys_sql` selects the `row_key` of each row to score. `inputs_sql` selects their features in long format,
    as `row_key`, `input_name`, `x`.
    """
    return f"""
{alias} AS (SELECT * FROM model_versions WHERE model_name = 'occupancy_prod' AND model_alias = '{alias}'),
{alias}_nodes AS MATERIALIZED (SELECT * FROM forest_nodes SEMI JOIN {alias} USING (run_id)),
{alias}_inputs AS MATERIALIZED (FROM ({inputs_sql}) WHERE input_name IN (SELECT unnest(input_names) FROM {alias})),
{alias}_walks AS (
    SELECT row_key, unnest((SELECT list(DISTINCT tree_no) FROM {alias}_nodes)) AS tree_no, 0::BIGINT AS node_no
    FROM ({row_keys_sql})
    UNION ALL
    SELECT row_key, tree_no, CASE WHEN coalesce(x, 0) <= threshold THEN left_node ELSE right_node END
    FROM {alias}_walks JOIN {alias}_nodes USING (tree_no, node_no) LEFT JOIN {alias}_inputs USING (row_key, input_name)
    WHERE left_node <> -1),
{alias}_scores AS (
    SELECT row_key, avg(n_high / n_rows) AS score, (score >= 0.5)::INT AS prediction,
           CASE WHEN score >= 0.5 THEN 'High Occupancy' ELSE 'Low Occupancy' END AS occupancy_level,
           (SELECT model_version FROM {alias}) AS model_version
    FROM {alias}_walks JOIN {alias}_nodes USING (tree_no, node_no) WHERE left_node = -1 GROUP BY row_key)"""


def listing_score_ctes(alias: str) -> str:
    """Build `forest_score_ctes` for all encoded rows, keyed by listing ID. Requires `UNPIVOTED_INPUTS_CTE`."""
    inputs_sql = "SELECT listing_id AS row_key, input_name, x FROM input_cells"
    return forest_score_ctes(
        alias, "SELECT listing_id AS row_key FROM encoded_rows", inputs_sql
    )


def _parse_json_number_sql(expr: str) -> str:
    return rf"""CASE WHEN json_type({expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       OR json_type({expr}) = 'VARCHAR' AND regexp_full_match({expr} ->> '$', '[+-]?\d+(\.\d+)?')
                     THEN TRY_CAST({expr} ->> '$' AS DOUBLE) END"""


_REQUEST_CTES = """
requests AS MATERIALIZED (
    SELECT DISTINCT request_id, request_kind, CASE WHEN json_valid(body) THEN body END AS body FROM api_requests)"""

SCORED_LISTINGS_WITH_CLAUSE = f"""
WITH RECURSIVE {UNPIVOTED_INPUTS_CTE}, {listing_score_ctes("champion")},
scored AS (SELECT * FROM encoded_rows JOIN champion_scores ON row_key = listing_id)"""

REQUESTED_ID_CTES = f"""{_REQUEST_CTES},
entries AS (SELECT request_id, unnest(body -> '$.ids[*]') AS entry FROM requests WHERE request_kind = 'ids'),
asked AS (
    SELECT DISTINCT request_id, TRY_CAST(entry ->> '$' AS BIGINT) AS listing_id FROM entries
    WHERE regexp_full_match(entry ->> '$', ' *[0-9]+ *') AND listing_id IS NOT NULL)"""

_VALIDATION_CTES = f"""{_REQUEST_CTES},
submitted AS (SELECT *, json_type(body) IS NOT DISTINCT FROM 'OBJECT' AS is_object
              FROM requests WHERE request_kind = 'listing'),
ranges (field_name, low, high, whole) AS (VALUES {", ".join(str((name, *rule)) for name, rule in RANGES.items())}),
fields AS (
    SELECT request_id, field_name, json_extract(body, '$.' || field_name) AS sent, {_parse_json_number_sql("sent")} AS x,
           CASE WHEN json_type(sent) = 'VARCHAR' THEN sent ->> '$' END AS text
    FROM (SELECT *, unnest({list(FEATURES)}) AS field_name FROM submitted WHERE is_object)),
violations AS (
    SELECT request_id, field_name,
           CASE WHEN coalesce(json_type(sent), 'NULL') = 'NULL' THEN 'missing'
                WHEN field_name = 'city' AND text = 'Buenos Aires' OR field_name = 'room_type' AND text IN {ROOM_TYPES}
                  OR field_name = 'property_type'
                     AND text IN (SELECT property_type FROM feature_rows WHERE split = 'train') THEN NULL
                WHEN low IS NULL THEN 'enum' WHEN x IS NULL OR whole AND x <> floor(x) THEN 'type'
                WHEN x < low THEN 'greater_equal' WHEN x > high THEN 'less_equal' END AS error_type
    FROM fields LEFT JOIN ranges USING (field_name)
    UNION ALL SELECT request_id, 'body', 'json_invalid' FROM submitted WHERE NOT is_object)"""

TEST_PREDICTIONS = f"""{SCORED_LISTINGS_WITH_CLAUSE}
SELECT listing_id, prediction, score, model_version FROM scored WHERE split = 'test'"""

MAP_POINTS = f"""{SCORED_LISTINGS_WITH_CLAUSE}
SELECT listing_id, (lat BETWEEN -1 AND 1 AND lon BETWEEN -1 AND 1) IS TRUE AS looks_scaled,
       CASE WHEN looks_scaled OR lat + lon IS NULL THEN -34.6037 ELSE lat END AS center_lat,
       CASE WHEN looks_scaled OR lat + lon IS NULL THEN -58.3816 ELSE lon END AS center_lon,
       'https://stays.example/rooms/' || listing_id AS link, score, occupancy_level
FROM scored"""

LOOKUP_PREDICTIONS = f"""{SCORED_LISTINGS_WITH_CLAUSE}, {REQUESTED_ID_CTES}
SELECT request_id, listing_id, prediction, score, lat, lon, model_version FROM asked JOIN scored USING (listing_id)"""

RECORD_PREDICTIONS = f"""
WITH RECURSIVE {_REQUEST_CTES},
records AS (
    SELECT *, [request_id, record_no] AS row_key
    FROM (SELECT request_id, unnest(body -> '$.records[*]') AS record,
                 unnest(range(json_array_length(body, '$.records')::BIGINT)) AS record_no
          FROM requests WHERE request_kind = 'records')),
members AS (
    SELECT *, {_parse_json_number_sql("sent")} AS x
    FROM (SELECT request_id, row_key, unnest(json_keys(record)) AS input_name, unnest(record -> '$.*') AS sent
          FROM records)),
{forest_score_ctes("champion", "SELECT row_key FROM records", "SELECT row_key, input_name, x FROM members")},
rejected AS (
    SELECT request_id FROM records WHERE json_type(record) IS DISTINCT FROM 'OBJECT'
    UNION
    SELECT request_id FROM members
    WHERE x IS NULL AND json_type(sent) <> 'NULL' AND input_name IN (SELECT unnest(input_names) FROM champion))
SELECT request_id, record_no::INT AS record_no,
       CASE WHEN request_id NOT IN (SELECT request_id FROM members WHERE input_name = 'listing_id') THEN record_no
            WHEN json_type(record, '$.listing_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(record ->> '$.listing_id' AS BIGINT) END AS listing_id,
       prediction, score
FROM records ANTI JOIN rejected USING (request_id) JOIN champion_scores USING (row_key)"""

FAILED_FIELDS = f"""
WITH {_VALIDATION_CTES}
SELECT request_id, count(error_type) = 0 AS is_valid,
       coalesce(list(field_name ORDER BY field_name) FILTER (error_type IS NOT NULL), []) AS failed_fields
FROM violations GROUP BY request_id"""

VIOLATION_COUNTS = f"""
WITH {_VALIDATION_CTES}
SELECT field_name, error_type, count(*) AS n_requests, count(*) / (SELECT count(*) FROM submitted) AS request_share
FROM violations WHERE error_type IS NOT NULL GROUP BY 1, 2"""

VALID_LISTING_PREDICTIONS = f"""
WITH RECURSIVE {_VALIDATION_CTES}, {SCALER_CTES},
accepted AS (SELECT request_id AS row_key FROM violations GROUP BY 1 HAVING count(error_type) = 0),
encoded AS (
    SELECT request_id AS row_key, feature AS input_name, (x - mean) / scale AS x
    FROM fields JOIN scalers ON feature = field_name
    UNION ALL
    SELECT request_id, field_name || '_' || regexp_replace(lower(text), '[^a-z0-9]+', '_', 'g'), 1
    FROM fields ANTI JOIN ranges USING (field_name)),
{forest_score_ctes("champion", "FROM accepted", "FROM encoded")}
SELECT row_key AS request_id, prediction, score, occupancy_level FROM champion_scores"""

PRICE_ADVICE = f"""
WITH RECURSIVE {SCALER_CTES},
tries AS MATERIALIZED (
    SELECT * REPLACE (CASE WHEN change = 0 THEN price ELSE price * (100 + change) / 100 END AS price),
           price AS own_price, row_number() OVER () AS row_key
    FROM (SELECT *, unnest(range(-50, 51, 5))::INT AS change FROM feature_rows)),
encoded AS (
    SELECT row_key, feature AS input_name, (x - mean) / scale AS x
    FROM (UNPIVOT tries ON {", ".join(NUMERIC_FEATURES)} INTO NAME feature VALUE x) JOIN scalers USING (feature)
    UNION ALL
    SELECT row_key, feature || '_' || regexp_replace(lower(category), '[^a-z0-9]+', '_', 'g'), 1
    FROM (UNPIVOT tries ON {", ".join(CATEGORICAL_FEATURES)} INTO NAME feature VALUE category)),
{forest_score_ctes("champion", "SELECT row_key FROM tries", "FROM encoded")}
SELECT listing_id, own_price AS price, max(score) FILTER (change = 0) AS score,
       max(change) FILTER (prediction = 1) AS change_pct,
       arg_max(tries.price, change) FILTER (prediction = 1) AS recommended_price,
       arg_max(score, change) FILTER (prediction = 1) AS recommended_score
FROM tries JOIN champion_scores USING (row_key) GROUP BY listing_id, own_price"""
