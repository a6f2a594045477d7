"""Assemble the `features` array from named columns and convert it to a NumPy matrix within a task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staycast.functions.sql import quote
from staycast.schemas import PASS_THROUGH_COLUMNS


def input_columns(encoded_df: DataFrame) -> list[str]:
    """Return the model input columns of an encoded table, in schema order."""
    return [name for name in encoded_df.columns if name not in PASS_THROUGH_COLUMNS]


def input_array(encoded_df: DataFrame, expected_cols: Sequence[str]) -> str:
    """Build a SQL array of `expected_cols`, matched by exact name. Missing columns and nulls default to 0."""
    available_cols = set(input_columns(encoded_df))
    value_exprs = (
        (
            f"coalesce(CAST({quote(name)} AS DOUBLE), 0D)"
            if name in available_cols
            else "0D"
        )
        for name in expected_cols
    )
    return f"CAST(array({', '.join(value_exprs)}) AS array<double>)"


def align_inputs(encoded_df: DataFrame, expected_cols: Sequence[str]) -> DataFrame:
    """Replace all input columns with a single `features` column built by `input_array`."""
    pass_through_cols = [
        name for name in encoded_df.columns if name in PASS_THROUGH_COLUMNS
    ]
    return encoded_df.selectExpr(
        *pass_through_cols, f"{input_array(encoded_df, expected_cols)} AS features"
    )


def to_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    combined = (
        features.combine_chunks() if isinstance(features, pa.ChunkedArray) else features
    )
    return combined.flatten().to_numpy(zero_copy_only=False).reshape(len(combined), -1)
