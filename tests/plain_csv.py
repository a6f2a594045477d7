"""Reference parser for listing downloads, built on Python's csv module."""

import csv
import io

from staycast.schemas import LISTING_TYPES
from staycast.sources.downloads import NULL_VALUES
from tests.support import read_table_records


def parse_reference_csv(text):
    """Return the header and (record number, dict of strings) pairs, skipping rows with too many fields."""
    header, *rows = list(
        filter(None, csv.reader(io.StringIO(text or "", newline="")))
    ) or [[]]
    return header, [
        (
            record_no,
            {
                name: value
                for name, value in zip(header, row, strict=False)
                if value not in NULL_VALUES
            },
        )
        for record_no, row in enumerate(rows)
        if len(row) <= len(header)
    ]


def _try_cast(value, dtype):
    try:
        return (
            value
            if dtype == "string"
            else {"bigint": int, "double": float}[dtype](value)
        )
    except (TypeError, ValueError):
        return None


def read_downloaded_records(tables_dir):
    """Parse all downloads with Python's CSV reader and return the valid records as typed raw listings."""
    return [
        {
            name: _try_cast(record.get(name), dtype)
            for name, dtype in LISTING_TYPES.items()
        }
        | {"file_id": file["file_id"], "record_no": record_no, "city": file["city"]}
        for file in read_table_records(tables_dir, "listing_files")
        for record_no, record in parse_reference_csv(file["csv_text"])[1]
    ]
