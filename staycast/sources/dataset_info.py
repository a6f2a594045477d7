"""Build per-dataset metadata documents from a log of partial updates."""

import json
from typing import Any, NoReturn

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, pandas_udf

from staycast.operators.columns import aggregate
from staycast.operators.dedup import deduplicate_by_key
from staycast.sources.workspace import Workspace


def explode_json_members(updates: DataFrame) -> DataFrame:
    """Return one row per top-level member of each update, skipping updates that are not JSON objects.

    Parsing runs in Python because Spark's JSON functions reorder nested members or reformat numbers.
    """

    @pandas_udf("array<struct<member_name: string, member_json: string>>")
    def parse_members_udf(json_strings: pd.Series) -> pd.Series:
        return json_strings.map(_parse_json_members)

    return updates.select(
        "dataset_name",
        inline(parse_members_udf("info_json")),
        "update_id",
        "written_at",
    )


def get_latest_members(members: DataFrame) -> DataFrame:
    """Return the latest value of each dataset member by write time, regardless of arrival order."""
    return deduplicate_by_key(
        members, ["dataset_name", "member_name"], ["written_at DESC", "update_id DESC"]
    )


def build_json_documents(members: DataFrame) -> DataFrame:
    """Aggregate members into one JSON object per dataset, in the `document` column."""
    quoted_name_expr = "btrim(to_json(array(member_name)), '[]')"
    entries_expr = (
        f"sort_array(collect_list(concat({quoted_name_expr}, ':', member_json)))"
    )
    return aggregate(
        members,
        ["dataset_name"],
        f"concat('{{', array_join({entries_expr}, ','), '}}') AS document",
    )


def merge_writes(workspace: Workspace, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the members table, write one JSON file per dataset, and return the merged members."""
    members_table = workspace.table("dataset_members")
    members = explode_json_members(updates)
    members_table.replace(
        get_latest_members(
            members.unionByName(members_table.read())
            if members_table.exists()
            else members
        )
    )
    merged = members_table.read()
    workspace.table("dataset_documents").replace(
        build_json_documents(merged), ["dataset_name"], file_format="text"
    )
    return merged


class _RawJsonNumber(str):
    """A JSON number that preserves its original text representation."""


def _parse_json_members(text: str | None) -> list[dict[str, str]]:
    try:
        document = json.loads(
            text or "",
            parse_int=_RawJsonNumber,
            parse_float=_RawJsonNumber,
            parse_constant=_reject_json_constant,
        )
        members = document.items() if isinstance(document, dict) else []
        return [
            {
                "member_name": _escape_lone_surrogates(name),
                "member_json": _escape_lone_surrogates(_to_compact_json(value)),
            }
            for name, value in members
        ]
    except (ValueError, RecursionError):
        return []


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


def _to_compact_json(value: Any) -> str:
    if isinstance(value, _RawJsonNumber):
        return value
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(name)}:{_to_compact_json(item)}"
                for name, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_compact_json, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _escape_lone_surrogates(text: str) -> str:
    """Backslash-escape unpaired surrogates, which cannot be encoded as UTF-8."""
    return text.encode(errors="backslashreplace").decode()
