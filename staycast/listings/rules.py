"""Row-level cleaning rules for raw listings, as SQL expressions."""

from staycast.functions.parsing import first_digits, parse_money, parse_percent
from staycast.functions.text import list_tokens, null_if_missing, word_tokens
from staycast.operators.imputation import MEAN, MEDIAN, MODE
from staycast.schemas import LISTING_TYPES, REVIEW_SCORES

# Columns grouped by cleaning rule.
PERCENT_COLUMNS = ("host_response_rate", "host_acceptance_rate")
REQUIRED_COLUMNS = ("price", "host_name", "picture_url")
FREE_TEXT_COLUMNS = ("description", "neighborhood_overview", "host_about")
REVIEW_DATES = ("first_review", "last_review")
AVAILABILITY_COLUMNS = (
    "availability_30",
    "availability_60",
    "availability_90",
    "availability_365",
)
FLAG_COLUMNS = (
    "host_is_superhost",
    "host_has_profile_pic",
    "host_identity_verified",
    "instant_bookable",
)
DISCARDED_COLUMNS = ("neighbourhood", "amenities", "host_verifications")
MEDIAN_COLUMNS = ("bathrooms", "bedrooms", "beds")
MEAN_COLUMNS = (*PERCENT_COLUMNS, *REVIEW_SCORES, "reviews_per_month")
MODE_COLUMNS = (
    "host_location",
    "host_neighbourhood",
    "host_response_time",
    "host_is_superhost",
    "bathrooms_text",
)

FILL_STRATEGIES = (
    dict.fromkeys(MEDIAN_COLUMNS, MEDIAN)
    | dict.fromkeys(MEAN_COLUMNS, MEAN)
    | dict.fromkeys(MODE_COLUMNS, MODE)
)
STRING_COLUMNS = tuple(
    name for name, data_type in LISTING_TYPES.items() if data_type == "string"
)
TEXT_COLUMNS = tuple(
    name
    for name in STRING_COLUMNS
    if name not in ("price", *PERCENT_COLUMNS, *DISCARDED_COLUMNS)
)

# A listing has high occupancy when at least 80% of the next 60 nights are unavailable.
HIGH_OCCUPANCY = "IF(1 - availability_60 / 60 >= 0.8D, 1, 0)"


def parse_column(name: str) -> str:
    """Parse a raw column, converting prices and percentages to numbers and missing-value markers to null."""
    if name == "price":
        return parse_money(name)
    if name in PERCENT_COLUMNS:
        return parse_percent(name)
    return null_if_missing(name) if name in STRING_COLUMNS else name


def parse_and_fill_column(name: str) -> str:
    """Apply `parse_column`, then fill nulls with the column's row-level fallback, if it has one."""
    if name == "bathrooms":
        fallback = first_digits("bathrooms_text")
    elif name == "has_availability":
        is_unavailable = " AND ".join(
            f"{column} = 0" for column in AVAILABILITY_COLUMNS
        )
        fallback = f"IF({is_unavailable}, 'f', 't')"
    elif name in REVIEW_DATES:
        fallback = parse_column("host_since")
    elif name in FREE_TEXT_COLUMNS:
        fallback = "''"
    else:
        return parse_column(name)
    return f"coalesce({parse_column(name)}, {fallback})"


IS_USABLE = " AND ".join(
    f"{parse_column(name)} IS NOT NULL" for name in REQUIRED_COLUMNS
)
AMENITY_TOKENS = word_tokens(parse_column("amenities"))
VERIFICATION_FLAGS = f"transform({list_tokens(parse_column('host_verifications'))}, token -> concat('verif_', replace(token, ' ', '_')))"
