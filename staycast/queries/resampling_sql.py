"""DuckDB reference SQL for class weights, the only resampling query that involves no randomness."""

BALANCED_CLASS_WEIGHTS = """
SELECT listing_id, high_occupancy,
       count(*) OVER ()
           / (count(DISTINCT high_occupancy) OVER () * count(*) OVER (PARTITION BY high_occupancy)) AS weight
FROM encoded_rows JOIN occupancy_labels USING (listing_id) WHERE split = 'train'"""
