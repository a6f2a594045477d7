"""DuckDB reference SQL for the category dictionary and schema queries."""

from staycast.listings.rules import FLAG_COLUMNS, TEXT_COLUMNS
from staycast.queries.cleaning_sql import (
    LISTING_CLEANING_CTES,
    NULL_FRACTIONS,
    VERIFICATION_CTES,
    plain,
)
from staycast.schemas import FEATURES, LISTING_TYPES

CATEGORY_DICTIONARY = f"""
WITH {LISTING_CLEANING_CTES},
cells AS (UNPIVOT (SELECT {", ".join(TEXT_COLUMNS)} FROM kept) ON COLUMNS(*) INTO NAME column_name VALUE cell)
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS category_no
FROM (SELECT DISTINCT column_name, {plain("cell")} AS category FROM cells)"""

PREPARED_COLUMNS = f"""
WITH {LISTING_CLEANING_CTES}, {VERIFICATION_CTES},
names AS (
    SELECT column_name, list_position({list(LISTING_TYPES)}, column_name) AS place
    FROM ({NULL_FRACTIONS})
    WHERE column_name NOT IN ('id', 'neighbourhood', 'amenities', 'host_verifications')
      AND (NOT dropped OR column_name IN {FEATURES})
    UNION SELECT flag_name, 1000 FROM verifications SEMI JOIN kept USING (id, scrape_id)
    UNION VALUES ('listing_id', 0), ('log_price', 1001), ('high_occupancy', 1002))
SELECT column_name, (row_number() OVER (ORDER BY place, column_name) - 1)::INT AS column_no,
       CASE WHEN column_name IN {TEXT_COLUMNS} AND column_name NOT IN {FLAG_COLUMNS}
            THEN 'text' ELSE 'numeric' END AS kind,
       CASE WHEN column_name = 'listing_id' THEN 'id' WHEN column_name = 'high_occupancy' THEN 'target'
            WHEN column_name IN {FEATURES} THEN 'feature' ELSE 'other' END AS column_role
FROM names"""
