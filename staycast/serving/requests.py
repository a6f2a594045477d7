"""Filter and deduplicate requests from the request log."""

from pyspark.sql import DataFrame

from staycast.functions.sql import literal


def deduplicate_requests(requests: DataFrame, request_kind: str) -> DataFrame:
    """Return deduplicated `request_id` and `body` rows for `request_kind`. Streaming state stores only the ids."""
    bodies = requests.filter(f"request_kind = {literal(request_kind)}").select(
        "request_id", "body"
    )
    return (
        bodies.dropDuplicates(["request_id"])
        if requests.isStreaming
        else bodies.distinct()
    )


def get_rejected_requests(parsed: DataFrame) -> DataFrame:
    """Return the id and rejection reason of each invalid request."""
    return parsed.filter("problem IS NOT NULL").select("request_id", "problem")
