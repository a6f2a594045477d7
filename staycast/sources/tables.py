"""Read input tables, each stored as a Parquet file or directory named after the table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staycast.schemas import TABLE_SCHEMAS

# Tables whose files may store bigints in columns declared as double. The Parquet reader does not widen these types.
_WIDENED_TABLES = ("forest_nodes",)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if none is declared."""
    if name in _WIDENED_TABLES:
        return spark.read.parquet(table_path(tables_dir, name)).to(
            StructType.fromDDL(TABLE_SCHEMAS[name])
        )
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(tables_dir, name))
