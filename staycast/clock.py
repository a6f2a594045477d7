"""UTC run timestamps, timestamp formats and run keys."""

import uuid
from datetime import UTC, datetime

# Timestamp formats for prediction partitions, run names and the metadata document.
PARTITION_FORMAT = "%Y%m%d_%H%M%S"
RUN_NAME_FORMAT = "%Y-%m-%dT%H:%M:%S"
DOCUMENT_FORMAT = "%Y/%m/%d-%H:%M:%S"

# SQL equivalent of `utc_now`, independent of the session time zone.
UTC_NOW_SQL = "convert_timezone('UTC', localtimestamp())"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store it."""
    return datetime.now(UTC).replace(tzinfo=None)


def new_run_key() -> str:
    """Generate a unique key for a new (not resumed) run."""
    return f"{utc_now().strftime(PARTITION_FORMAT)}-{uuid.uuid4().hex[:8]}"
