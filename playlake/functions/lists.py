"""Operations on array columns within a single row."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def dedupe_by_field_sql(items: str, field: str, *order_by: str) -> str:
    """Build SQL that deduplicates an array of structs by `field`, keeping the first occurrence.

    Most arrays have no duplicates and are returned unchanged. The rest are sorted by value and
    position, so the element to keep comes first in its group. Neither case needs a shuffle or
    pairwise comparison. Order is not preserved, and nulls may be dropped. If `order_by` is given
    (SQL expressions over `item`), the element that sorts first by it is kept.
    """
    sort_keys = ", ".join([f"item.{field}", *order_by, "place"])
    sorted_sql = (
        f"sort_array(transform({items}, (item, place) -> struct({sort_keys}, item)))"
    )
    deduped_sql = (
        f"filter(runs, (entry, i) -> NOT entry.{field} <=> get(runs, i - 1).{field})"
    )
    return f"""IF(size(array_distinct({items}.{field})) = size({items}),
        {items},
        transform(array({sorted_sql}), runs -> {deduped_sql})[0].item)"""


def pushdown_barrier_sql(expr: str, alias: str) -> str:
    """Build SQL for a column that blocks predicate pushdown, so filters don't recompute it.

    Spark inlines a column's expression into every filter pushed past it, but cannot push a filter
    past the generator that produces the column.
    """
    return f"explode(array({expr})) AS {alias}"


def collection_literal(value: list | dict, schema: str) -> Column:
    """Build an array or map literal, passing it to Spark in one call instead of one per element."""
    return from_json(lit(json.dumps(value)), schema)
