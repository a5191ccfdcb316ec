"""Sparse feature vectors over a vocabulary that stays in a table, and so may be of any size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, lit, struct, to_json
from pyspark.sql.types import StructField, StructType

from playlake.operators.ordering import with_index
from playlake.skew import skew_join


@dataclass(frozen=True)
class Vocabulary:
    """A `table` that gives each of `size` distinct `feature`s a dimension of its own, `index`."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, entries: DataFrame) -> "Vocabulary":
        """Every `feature` of the entries, however rare, numbered in name order."""
        table = with_index(
            entries.select("feature").dropna().distinct(), ["feature"], "index"
        )
        return cls(table.selectExpr("feature", "int(index)"), table.count())

    def cells(
        self, entries: DataFrame, keys: Sequence[str], value: str = "1D"
    ) -> DataFrame:
        """One row per key, with the sorted (`index`, `value`) `cells` of its known features."""
        cell = f"IF(index IS NULL, NULL, struct(index, double({value}) AS value))"
        return (
            skew_join(entries, self.table, "feature")
            .groupBy(*keys)
            .agg(expr(f"sort_array(collect_list({cell})) AS cells"))
        )


def sparse_vector(cells: Column, size: int) -> Column:
    """The MLlib vector of sorted (`index`, `value`) cells.

    No SQL function builds a vector, but the JSON reader does, without leaving the JVM.
    """
    stored = struct(
        lit(0).alias("type"),
        lit(max(size, 1)).alias("size"),
        cells["index"].alias("indices"),
        cells["value"].alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(stored.alias("vector"))), schema)["vector"]
