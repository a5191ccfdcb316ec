"""Deleting the later copies of repeated runs of lines, in built-in functions only.

The corpus is read as one sequence of line ids, documents in the order of their ids. Its suffix
array gives every maximal run of lines that has occurred before, however long, and those runs are
cut out. A run never crosses from one document into the next.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    least,
    lit,
    lpad,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    xxhash64,
)

from playlake.llm.suffix_array import (
    build_prefix_doubling_levels,
    longest_previous_matches,
    filter_maximal_matches,
)
from playlake.llm.text import word_count
from playlake.operators.ordering import with_index
from playlake.skew import skew_join
from playlake.sources.scratch import release_materialized, materialize

# A position is the document's number above this many bits of line number.
_LINE_BITS = 27


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_words: int = 1,
    min_lines: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """For every row: `doc_id`, the remaining `text`, `n_lines`, `n_removed` and the deleted `runs`.

    A run of lines goes if it has `min_words` words or `min_lines` lines with a word, and the same
    run starts earlier: in a document with a smaller id, or further up in the same one. By default
    every later copy goes, unless it is blank; raise both numbers to spare short ones. Lines end at
    "\\n" and must be identical. Each of `runs` is maximal, and has its first `line` counted from 0,
    its `length`, and the `source_id` and `source_line` at which it first occurs.

    A null text stays null and has no lines; an empty one has one empty line. Texts of up to 2^27
    lines are read whole. A null id comes first. Rows equal in id and text are one document, and
    all get its result; rows that share only the id are ordered by a hash of their texts. Other
    columns are ignored; no rows give no rows.
    """
    text = col(text_column)
    rows = docs.select(
        struct(col(id_column).alias("id"), xxhash64(text).alias("version")).alias(
            "key"
        ),
        text.alias("text"),
    )
    lines = split("text", "\n")
    hashed = rows.filter("text IS NOT NULL").select(
        "key", transform(lines, _hash_line).alias("ids")
    )
    sequences = with_index(hashed.distinct(), ["key"], "document")
    symbols = sequences.select(
        "document", posexplode("ids").alias("line", "symbol")
    ).select(
        (shiftleft("document", _LINE_BITS) + col("line")).alias("position"), "symbol"
    )

    levels = build_prefix_doubling_levels(symbols)
    nothing = symbols.selectExpr(
        "position", "0L AS length", "position AS first"
    ).filter("false")
    repeats = (
        filter_maximal_matches(longest_previous_matches(levels)) if levels else nothing
    )
    release_materialized(*levels)
    by_document = materialize(
        _collect_runs_by_document(repeats, sequences.select("document", "key"))
    )
    return _cut(skew_join(rows, by_document, "key"), min_words, min_lines)


def _hash_line(line: Column) -> Column:
    """128 bits of hash, so that no two of a trillion different lines are likely to share an id."""
    halves = (lpad(F.hex(xxhash64(lit(seed), line)), 16, "0") for seed in (1, 2))
    return unhex(concat(*halves))


def _collect_runs_by_document(repeats: DataFrame, keys: DataFrame) -> DataFrame:
    """The `runs` of each document `key` that has any: one per line at most."""
    line_mask = (1 << _LINE_BITS) - 1
    placed = repeats.select(
        shiftright("position", _LINE_BITS).alias("document"),
        col("position").bitwiseAND(line_mask).cast("int").alias("line"),
        col("length").cast("int"),
        shiftright("first", _LINE_BITS).alias("source"),
        col("first").bitwiseAND(line_mask).cast("int").alias("source_line"),
    )
    sources = keys.selectExpr("document AS source", "key.id AS source_id")
    runs = sort_array(
        collect_list(struct("line", "length", "source_id", "source_line"))
    )
    gathered = (
        skew_join(placed, sources, "source").groupBy("document").agg(runs.alias("runs"))
    )
    return gathered.join(keys, "document").select("key", "runs")


def _cut(rows: DataFrame, min_words: int, min_lines: int) -> DataFrame:
    lines = col("lines")
    runs = col("runs")
    kept = col("kept")

    def long_enough(run: Column) -> Column:
        words = transform(F.slice(lines, run["line"] + 1, run["length"]), word_count)
        return aggregate(
            words,
            array(lit(0), lit(0)).cast("array<long>"),
            lambda totals, count: array(
                totals[0] + count, totals[1] + least(count, lit(1))
            ),
            lambda totals: (totals[0] >= min_words) | (totals[1] >= min_lines),
        )

    no_runs = array().cast(rows.schema["runs"].dataType)
    covered = transform(
        runs, lambda run: sequence(run["line"], run["line"] + run["length"] - 1)
    )
    cut = (
        rows.withColumn("lines", split("text", "\n"))
        .withColumn("runs", coalesce(F.filter(runs, long_enough), no_runs))
        .withColumn(
            "kept", array_except(transform(lines, lambda _, i: i), flatten(covered))
        )
    )
    return cut.select(
        col("key.id").alias("doc_id"),
        array_join(transform(kept, lambda line: lines[line]), "\n").alias("text"),
        coalesce(array_size(lines), lit(0)).alias("n_lines"),
        coalesce(array_size(lines) - array_size(kept), lit(0)).alias("n_removed"),
        "runs",
    )
