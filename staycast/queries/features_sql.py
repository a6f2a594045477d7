"""DuckDB reference SQL for the feature encoding and relevance queries."""

from staycast.queries.cleaning_sql import LISTING_CLEANING_CTES, build_select_list
from staycast.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

SCALER_CTES = f"""
numbers AS (
    SELECT * FROM (SELECT listing_id, split, {build_select_list(NUMERIC_FEATURES, "{}::DOUBLE".format)} FROM feature_rows)
    UNPIVOT INCLUDE NULLS (x FOR feature IN ({", ".join(NUMERIC_FEATURES)}))),
scalers AS (
    SELECT feature, count(x) AS n, avg(x) AS mean, CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_pop(x) END AS std,
           CASE WHEN std = 0 THEN 1 ELSE std END AS scale
    FROM numbers WHERE split = 'train' GROUP BY feature)"""

UNPIVOTED_INPUTS_CTE = """
input_cells AS (
    SELECT listing_id, split, input_name, x FROM encoded_rows
    UNPIVOT INCLUDE NULLS (x FOR input_name IN (COLUMNS(* EXCLUDE (listing_id, split, lat, lon)))))"""

_UNPIVOTED_TRAIN_CTES = f"""{UNPIVOTED_INPUTS_CTE},
cells AS (SELECT input_name, x, high_occupancy AS y
          FROM input_cells JOIN occupancy_labels USING (listing_id) WHERE split = 'train')"""

CLASS_BALANCE = f"""
WITH {LISTING_CLEANING_CTES}
SELECT CASE WHEN availability_60 <= 12 THEN 1 ELSE 0 END AS high_occupancy, count(*) AS n,
       100 * count(*) / (sum(count(*)) OVER ())::DOUBLE AS percent
FROM (SELECT * FROM kept QUALIFY scrape_id = min(scrape_id) OVER (PARTITION BY id)) GROUP BY 1"""

SCALER_STATISTICS = f"WITH {SCALER_CTES} SELECT * FROM scalers"

CATEGORY_ENCODING_SUMMARY = f"""
WITH counts AS (
    SELECT feature, category, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
    FROM feature_rows UNPIVOT (category FOR feature IN ({", ".join(CATEGORICAL_FEATURES)})) GROUP BY ALL),
treated AS (
    SELECT *, CASE WHEN n_train = 0 THEN 'unseen'
                   WHEN category = min(category) FILTER (n_train > 0) OVER (PARTITION BY feature) THEN 'dropped'
                   ELSE 'encoded' END AS treatment
    FROM counts)
SELECT *, CASE WHEN treatment = 'encoded' THEN feature || '_' || category END AS indicator_name,
       CASE WHEN treatment = 'encoded' THEN row_number() OVER (
           PARTITION BY treatment ORDER BY list_position({list(CATEGORICAL_FEATURES)}, feature), category)::INT - 1
       END AS indicator_no
FROM treated"""

ENCODED_FEATURES = f"""
WITH {SCALER_CTES},
scaled AS (
    SELECT listing_id, list((x - mean) / scale ORDER BY list_position({list(NUMERIC_FEATURES)}, feature)) AS scaled
    FROM numbers LEFT JOIN scalers USING (feature) GROUP BY listing_id),
indicators AS (
    SELECT list(indicator_name ORDER BY indicator_no) AS names FROM ({CATEGORY_ENCODING_SUMMARY}) WHERE treatment = 'encoded')
SELECT listing_id, split, lat, lon,
       list_concat(scaled, [
           CASE WHEN name IN ('property_type_' || property_type, 'room_type_' || room_type, 'city_' || city)
                THEN 1e0 ELSE 0e0 END FOR name IN names]) AS features
FROM (SELECT *, (SELECT names FROM indicators) AS names FROM feature_rows) JOIN scaled USING (listing_id)"""

UNMATCHED_LISTINGS = """
SELECT listing_id, 'no_label' AS problem, split, NULL::INT AS high_occupancy
FROM encoded_rows ANTI JOIN occupancy_labels USING (listing_id)
UNION ALL
SELECT listing_id, 'no_features', NULL, high_occupancy
FROM occupancy_labels ANTI JOIN encoded_rows USING (listing_id)"""

ALIGNED_FEATURES = f"""
WITH {UNPIVOTED_INPUTS_CTE},
named AS (
    SELECT listing_id, map(list(input_name), list(x)) AS inputs,
           (SELECT input_names FROM model_versions
            WHERE model_name = 'occupancy_prod' AND model_alias = 'champion') AS expected
    FROM input_cells GROUP BY listing_id)
SELECT listing_id, [coalesce(inputs[name], 0) FOR name IN expected] AS features FROM named WHERE expected IS NOT NULL"""

TARGET_CORRELATIONS = f"""
WITH {_UNPIVOTED_TRAIN_CTES}
SELECT input_name, count(x) AS n,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
            THEN corr(x, y) END AS correlation,
       row_number() OVER (ORDER BY round(correlation, 9) NULLS LAST, input_name)::INT AS rank_no
FROM cells GROUP BY input_name"""

BINNED_MUTUAL_INFORMATION = f"""
WITH {_UNPIVOTED_TRAIN_CTES},
sorted AS (
    SELECT input_name, count(DISTINCT x) AS n_distinct, list(x ORDER BY x) FILTER (x IS NOT NULL) AS xs
    FROM cells GROUP BY input_name),
cuts AS (SELECT input_name, n_distinct, [xs[(len(xs) - 1) * k // 10 + 1] FOR k IN range(1, 10)] AS edges FROM sorted),
pairs AS (
    SELECT input_name, y, count(*) AS n,
           CASE WHEN x IS NULL OR n_distinct <= 10 THEN x ELSE len([e FOR e IN edges IF e <= x]) END AS bin
    FROM cells JOIN cuts USING (input_name) GROUP BY input_name, y, bin),
shares AS (
    SELECT *, n / sum(n) OVER whole AS p, sum(n) OVER (PARTITION BY input_name, bin) / sum(n) OVER whole AS p_bin,
           sum(n) OVER (PARTITION BY input_name, y) / sum(n) OVER whole AS p_label
    FROM pairs WINDOW whole AS (PARTITION BY input_name))
SELECT input_name, count(DISTINCT [bin])::INT AS n_bins, greatest(sum(p * ln(p / (p_bin * p_label))), 0) AS gain
FROM shares GROUP BY input_name"""
