"""Parse and validate flat dumps of legacy single-account databases, and compare them with ours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, isnull, struct, when
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from playlake.functions.labels import decode_list, list_state
from playlake.skew import skew_join, union_all
from playlake.sources.schemas import STORED_SCHEMAS

# Not-null rules and per-account unique keys, by table.
_NOT_NULL_RULES = {
    "steam_library": {"null_id": "steam_appid", "null_title": "title"},
    "steam_wishlist": {"null_id": "steam_appid", "null_title": "title"},
    "ps_played_titles": {"null_id": "ps_np_title_id"},
}
_UNIQUE_KEYS = {
    "steam_library": "steam_appid",
    "steam_wishlist": "steam_appid",
    "igdb_data": "igdb_id",
}

_EPOCH_SECONDS_PATTERN = r"^[0-9]++(\.[0-9]++)?\z"
_GROUP_KEY = ("table_name", "account_id", "row_key")
_SIDES = ("loaded", "rejected", "refresh")


def validate_dump(table: str, dump_df: DataFrame) -> DataFrame:
    """Return each dump row's `original` and `typed` values, with any rejection `reasons`.

    A reason is either a violated rule of the stored table or `malformed_<column>` for a value that
    cannot be parsed. All rows with a duplicate id are rejected, regardless of other violations.
    """
    target_schema = StructType.fromDDL(STORED_SCHEMAS[table])
    typed_columns = {column: col(column) for column in dump_df.columns}
    violations = {
        rule: isnull(column) for rule, column in _NOT_NULL_RULES.get(table, {}).items()
    }
    for field in target_schema:
        if field.dataType != dump_df.schema[field.name].dataType:
            parsed = _parse_text_value(col(field.name), field.dataType)
            typed_columns[field.name], violations[f"malformed_{field.name}"] = parsed
    df = dump_df
    if table in _UNIQUE_KEYS:
        keys = ["account_id", _UNIQUE_KEYS[table]]
        df = skew_join(
            dump_df, dump_df.groupBy(keys).count().filter("count > 1"), *keys
        )
        violations["duplicate_id"] = col("count").isNotNull()
    return df.select(
        struct(*dump_df.columns).alias("original"),
        struct(*(value.alias(column) for column, value in typed_columns.items())).alias(
            "typed"
        ),
        array_compact(
            array(*(when(condition, rule) for rule, condition in violations.items()))
        ).alias("reasons"),
    )


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, cast to the stored table's types."""
    return validated_df.filter("size(reasons) = 0").select("typed.*")


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their original values and `reasons`."""
    return validated_df.filter("size(reasons) > 0").select("original.*", "reasons")


def compare_dump(
    table: str, validated_df: DataFrame, refreshed_df: DataFrame
) -> DataFrame:
    """Return each account's ids whose dump rows were rejected or differ from the refreshed rows.

    When both sides have rows, `changed_columns` lists the columns whose value sets differ. Values
    are grouped and counted rather than collected, so an id can have any number of rows.
    """
    _, key_column, *value_columns = validated_df.select("typed.*").columns
    combined = union_all(
        [
            validated_df.selectExpr(
                "typed.*", "IF(size(reasons) = 0, 'loaded', 'rejected') AS side"
            ),
            refreshed_df.selectExpr("*", "'refresh' AS side"),
        ]
    )
    unpivoted = combined.selectExpr(
        f"'{table}' AS table_name",
        "account_id",
        f"coalesce(string({key_column}), '(none)') AS row_key",
        "side",
        "'' AS counted",
        *(f"to_json(array({column})) AS {column}" for column in value_columns),
    ).unpivot([*_GROUP_KEY, "side"], None, "field", "value")
    return (
        unpivoted.groupBy(*_GROUP_KEY, "field", "value")
        .agg(*(expr(f"count_if(side = '{side}') AS {side}") for side in _SIDES))
        .groupBy(*_GROUP_KEY)
        .agg(
            *(
                expr(f"sum(IF(field = 'counted', {side}, 0)) AS {side}_rows")
                for side in _SIDES
            ),
            expr(
                "collect_set(IF((loaded > 0) != (refresh > 0), field, NULL)) AS fields"
            ),
        )
        .selectExpr(
            "* EXCEPT (fields)",
            "IF(least(loaded_rows, refresh_rows) > 0, sort_array(fields), array()) changed_columns",
        )
        .filter(
            "rejected_rows > 0 OR size(changed_columns) > 0 OR loaded_rows != refresh_rows"
        )
    )


def _parse_text_value(text: Column, data_type: DataType) -> tuple[Column, Column]:
    """Parse a string column as `data_type`, returning the value and whether it is malformed."""
    match data_type:
        case ArrayType():
            return decode_list(text), list_state(text) == "malformed"
        case BooleanType():
            return text == "Yes", ~text.isin("Yes", "No")
    return text.try_cast(data_type), ~text.rlike(_EPOCH_SECONDS_PATTERN)
