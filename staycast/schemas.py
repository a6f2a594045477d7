"""Column lists and the declared schemas of the input tables."""

ID = "listing_id"
TARGET = "high_occupancy"

# Raw listing columns and their types, in source file order; `city` is added at load time.
LISTING_TYPES = {
    "id": "bigint",
    "listing_url": "string",
    "scrape_id": "bigint",
    "last_scraped": "string",
    "source": "string",
    "name": "string",
    "description": "string",
    "neighborhood_overview": "string",
    "picture_url": "string",
    "host_id": "bigint",
    "host_url": "string",
    "host_name": "string",
    "host_since": "string",
    "host_location": "string",
    "host_about": "string",
    "host_response_time": "string",
    "host_response_rate": "string",
    "host_acceptance_rate": "string",
    "host_is_superhost": "string",
    "host_thumbnail_url": "string",
    "host_picture_url": "string",
    "host_neighbourhood": "string",
    "host_listings_count": "double",
    "host_total_listings_count": "double",
    "host_verifications": "string",
    "host_has_profile_pic": "string",
    "host_identity_verified": "string",
    "neighbourhood": "string",
    "neighbourhood_cleansed": "string",
    "neighbourhood_group_cleansed": "double",
    "latitude": "double",
    "longitude": "double",
    "property_type": "string",
    "room_type": "string",
    "accommodates": "bigint",
    "bathrooms": "double",
    "bathrooms_text": "string",
    "bedrooms": "double",
    "beds": "double",
    "amenities": "string",
    "price": "string",
    "minimum_nights": "bigint",
    "maximum_nights": "bigint",
    "minimum_minimum_nights": "bigint",
    "maximum_minimum_nights": "bigint",
    "minimum_maximum_nights": "bigint",
    "maximum_maximum_nights": "bigint",
    "minimum_nights_avg_ntm": "double",
    "maximum_nights_avg_ntm": "double",
    "calendar_updated": "double",
    "has_availability": "string",
    "availability_30": "bigint",
    "availability_60": "bigint",
    "availability_90": "bigint",
    "availability_365": "bigint",
    "calendar_last_scraped": "string",
    "number_of_reviews": "bigint",
    "number_of_reviews_ltm": "bigint",
    "number_of_reviews_l30d": "bigint",
    "availability_eoy": "bigint",
    "number_of_reviews_ly": "bigint",
    "estimated_occupancy_l365d": "bigint",
    "estimated_revenue_l365d": "double",
    "first_review": "string",
    "last_review": "string",
    "review_scores_rating": "double",
    "review_scores_accuracy": "double",
    "review_scores_cleanliness": "double",
    "review_scores_checkin": "double",
    "review_scores_communication": "double",
    "review_scores_location": "double",
    "review_scores_value": "double",
    "license": "string",
    "instant_bookable": "string",
    "calculated_host_listings_count": "bigint",
    "calculated_host_listings_count_entire_homes": "bigint",
    "calculated_host_listings_count_private_rooms": "bigint",
    "calculated_host_listings_count_shared_rooms": "bigint",
    "reviews_per_month": "double",
    "city": "string",
}

REVIEW_SCORES = (
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_location",
    "review_scores_value",
)

# Occupancy model features in table order, followed by the categorical and numeric subsets.
FEATURES = (
    "latitude",
    "longitude",
    "property_type",
    "room_type",
    "accommodates",
    "bedrooms",
    "beds",
    "price",
    "minimum_nights",
    "maximum_nights",
    "number_of_reviews",
    *REVIEW_SCORES,
    "instant_bookable",
    "host_is_superhost",
    "host_listings_count",
    "host_total_listings_count",
    "city",
)
CATEGORICAL_FEATURES = ("property_type", "room_type", "city")
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)

# Identifying columns retained in encoded rows but never used as model inputs.
PASS_THROUGH_COLUMNS = (ID, "split", "lat", "lon")

FOREST_PARAMS_TYPE = (
    "struct<n_estimators: int, max_depth: int, min_samples_split: int, min_samples_leaf: int, "
    "max_features: string, bootstrap: boolean, class_weight: string>"
)

# Feature tables are omitted: their schemas depend on the configuration and are inferred from their files.
TABLE_SCHEMAS = {
    "listings": ", ".join(f"{name} {dtype}" for name, dtype in LISTING_TYPES.items()),
    "listing_files": "file_id bigint, city string, fetched_at timestamp_ntz, csv_text string",
    "exchange_rates": "city string, currency string, rate double",
    "occupancy_labels": "listing_id bigint, high_occupancy int",
    "model_scores": (
        "run_id string, split string, listing_id bigint, y_true int, y_score double, scored_at timestamp_ntz"
    ),
    "api_requests": "request_id bigint, received_at timestamp_ntz, request_kind string, body string",
    "training_runs": (
        "run_id string, model_name string, run_kind string, parent_run_id string, trial_number bigint, "
        f"run_status string, started_at timestamp_ntz, params {FOREST_PARAMS_TYPE}, cv_auc double, test_auc double"
    ),
    "model_versions": (
        "model_name string, model_version bigint, run_id string, model_alias string, created_at timestamp_ntz, "
        "input_names array<string>"
    ),
    # Counts are doubles, as class weights make them fractional.
    "forest_nodes": (
        "run_id string, tree_no bigint, node_no bigint, input_name string, threshold double, left_node bigint, "
        "right_node bigint, n_rows double, n_high double"
    ),
    "dataset_info": "update_id bigint, dataset_name string, written_at timestamp_ntz, info_json string",
}
