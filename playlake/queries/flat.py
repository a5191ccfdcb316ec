"""Flatten query results for output."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType


def flatten_array_columns(df: DataFrame) -> DataFrame:
    """Convert each array column to a pipe-delimited string. Null arrays remain null."""
    return df.selectExpr(
        *(
            (
                f"array_join(CAST({field.name} AS array<string>), '|') AS {field.name}"
                if isinstance(field.dataType, ArrayType)
                else field.name
            )
            for field in df.schema
        )
    )
