"""Helpers for selecting, transforming and reshaping columns."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from staycast.functions.sql import literal, quote, quote_all


def text_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def numeric_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def rename_if_present(rows: DataFrame, old: str, new: str) -> DataFrame:
    """Rename column `old` to `new`, unless `old` is missing or `new` already exists."""
    return rows if new in rows.columns else rows.withColumnRenamed(old, new)


def unique_name(name: str, existing_names: Sequence[str]) -> str:
    """Prefix `name` with underscores until it does not collide with `existing_names`."""
    return unique_name(f"_{name}", existing_names) if name in existing_names else name


def with_columns(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or add columns, given as SQL expressions, in one projection."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def map_columns(
    rows: DataFrame, columns: Sequence[str], build_expr: Callable[[str], str]
) -> DataFrame:
    """Apply the SQL expression from `build_expr` to several columns of the same type.

    The expression appears in the plan once rather than once per column, which keeps the generated code small.
    """
    mapped_df = rows.selectExpr(
        "*",
        f"transform(array({quote_all(columns)}), cell -> {build_expr('cell')}) AS _mapped",
    )
    return with_columns(
        mapped_df, {name: f"_mapped[{index}]" for index, name in enumerate(columns)}
    ).drop("_mapped")


def aggregate(rows: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Compute SQL aggregate expressions grouped by `keys`, or globally if `keys` is empty."""
    return rows.groupBy(*[F.expr(key) for key in keys]).agg(
        *[F.expr(agg_expr) for agg_expr in agg_exprs]
    )


def stack_columns(
    rows: DataFrame,
    id_columns: Sequence[str],
    value_exprs: Mapping[str, str],
    name_column: str,
    value_column: str,
) -> DataFrame:
    """Unpivot to one row per input row and named SQL expression, including nulls.

    A single generator keeps the generated code small, whereas `unpivot` repeats the projection for every column.
    """
    structs = ", ".join(
        f"named_struct('{name_column}', {literal(name)}, '{value_column}', {expr})"
        for name, expr in value_exprs.items()
    )
    return rows.selectExpr(*map(quote, id_columns), f"inline(array({structs}))")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
