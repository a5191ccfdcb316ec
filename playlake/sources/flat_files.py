"""CSV table storage with lossless round trips.

A record is always one line, so the files stay splittable. In string fields, backslash, line feed,
carriage return and NUL are escaped as \\\\, \\n, \\r and \\0. Null is \\N and an empty string is "".
Booleans are written as Yes or No, arrays as ['a', 'b'], and a null array as None.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, lit, replace, split, transform, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from playlake.functions.labels import decode_list, encode_list
from playlake.sources.store import TableStore

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": r"\N",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CONTROL_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}
_BACKSLASH, _ESCAPED_BACKSLASH = "\\", "\\\\"


class FlatFileStore(TableStore):
    """A table store backed by CSV files with headers."""

    def _write_files(self, df: DataFrame, path: str) -> None:
        flat_df = df.select(
            [_serialize_column(field).alias(field.name) for field in df.schema]
        )
        flat_df.write.options(**_CSV_OPTIONS).csv(path)

    def _read_files(self, paths: list[str], schema: StructType) -> DataFrame:
        flat_schema = StructType([_to_flat_field(field) for field in schema])
        reader = self.spark.read.schema(flat_schema).options(
            **_CSV_OPTIONS, mode="FAILFAST"
        )
        return reader.csv(paths).select(
            [_deserialize_column(field).alias(field.name) for field in schema]
        )


def _to_flat_field(field: StructField) -> StructField:
    stored_as_string = isinstance(field.dataType, (ArrayType, BooleanType))
    return StructField(field.name, StringType() if stored_as_string else field.dataType)


def _serialize_column(field: StructField) -> Column:
    value = col(field.name)
    match field.dataType:
        case ArrayType():
            return encode_list(value)
        case BooleanType():
            return when(value, "Yes").when(~value, "No")
        case StringType():
            for character, escape in {
                _BACKSLASH: _ESCAPED_BACKSLASH,
                **_CONTROL_ESCAPES,
            }.items():
                value = replace(value, lit(character), lit(escape))
    return value


def _deserialize_column(field: StructField) -> Column:
    value = col(field.name)
    match field.dataType:
        case ArrayType():
            return decode_list(value)
        case BooleanType():
            return value == "Yes"
        case StringType():
            # After splitting on escaped backslashes, any backslash left starts a control escape.
            parts = transform(split(value, r"\\\\"), _unescape_controls)
            unescaped = array_join(parts, _BACKSLASH)
            return when(value.contains(_BACKSLASH), unescaped).otherwise(value)
    return value


def _unescape_controls(text: Column) -> Column:
    for character, escape in _CONTROL_ESCAPES.items():
        text = replace(text, lit(escape), lit(character))
    return text
