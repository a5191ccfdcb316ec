"""Mixing sources by weights that change over training, in built-in functions only.

A source's schedule gives its weight at evenly spaced moments from the start of training to the
end, and is linear in between. The schedule's integral sets the source's share of the words, and
its running integral says how many of them training has demanded at each moment. A source serves
its documents in a seeded random order, epoch after epoch, so inverting that demand at a document's
place in the stream gives the moment at which it is due. A range sort then interleaves the sources.

Sources stay in a table, so there may be any number of them; only totals are collected.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    coalesce,
    col,
    count,
    element_at,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from playlake.llm.text import text_or_empty, row_as_struct, word_count
from playlake.operators.ordering import running_sum
from playlake.skew import broadcast_if_small, skew_join
from playlake.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class MixConfig:
    """How many words to take, as a multiple of the corpus, and of any one source at most."""

    budget: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"


def plan_curriculum(
    docs: DataFrame, schedules: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """When each row is trained on, sorted by its first position; rows never taken come last.

    `schedules` has one row per `source`, with its `weights`: equally long arrays of two or more
    numbers, none negative. Returns `doc_id`, `source`, `size` in words, `source_size`, the
    source's `target`, the words `taken`, and one of `positions` per copy: the number of words that
    training is due to have seen at the copy's middle.

    Targets stop at `max_epochs` times the source's size, and the excess is shared out again by
    weight. Documents are taken whole, however long, so a source misses its target by half a
    document at most. A null source is a source, and a null id an id. Null and empty texts, and
    sources without a schedule, are never taken. Rows equal in id, source and text all count, and
    are taken together. Other columns are ignored; no rows give no rows. Reruns agree.
    """
    plan = _plan_positions(docs, schedules, mix).withColumn(
        "_", explode(sequence(lit(1), "rows"))
    )
    taken = (col("size") * F.size("positions")).alias("taken")
    report = plan.select(
        "doc_id", "source", "size", "source_size", "target", taken, "positions"
    )
    return report.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def order_by_curriculum(
    docs: DataFrame, schedules: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """The training stream: every copy that `plan_curriculum` takes, range-sorted by position.

    The rows keep exactly the columns of `docs`, whatever their names.
    """
    plan = _plan_positions(docs, schedules, mix).filter("size(positions) > 0")
    plan, found = materialize_with_metrics(
        plan.select("doc_id", "version", "positions"),
        copies="coalesce(sum(size(positions)), 0)",
    )
    plan = plan.selectExpr("struct(doc_id, version) AS key", "positions")
    rows = docs.select(row_as_struct(), struct(*_plan_join_keys(mix)).alias("key"))
    copies = rows.join(broadcast_if_small(plan, found["copies"]), "key").select(
        "row", "key.doc_id", explode("positions").alias("position")
    )
    return copies.orderBy("position", "doc_id").select("row.*")


def _plan_join_keys(mix: MixConfig) -> list[Column]:
    """What ties a row to its plan: its id, and a hash that tells apart rows which share it."""
    version = xxhash64(mix.source_column, isnull(mix.source_column), mix.text_column)
    return [col(mix.id_column).alias("doc_id"), version.alias("version")]


def _plan_positions(docs: DataFrame, schedules: DataFrame, mix: MixConfig) -> DataFrame:
    """The positions of each distinct (id, source, text), which `rows` input rows have."""
    size = word_count(text_or_empty(mix.text_column)).alias("size")
    alike = docs.groupBy(
        *_plan_join_keys(mix), col(mix.source_column).alias("source"), size
    )
    distinct = materialize(alike.agg(count("*").alias("rows")))
    # Wrapped in a struct, the null source joins like any other.
    sized = distinct.selectExpr("*", "struct(source) AS stream", "size * rows AS words")
    sources, total_demand = _source_demand(sized, schedules, mix)

    # A source of n documents is ordered in about sqrt(n) spans, so no task sorts a hot one whole.
    draw = xxhash64(lit(mix.seed), "doc_id", "version")
    drawn = skew_join(
        sized, sources.select("stream", "documents"), "stream"
    ).withColumn("draw", struct(draw.alias("hash"), "doc_id", "version"))
    span = floor(col("draw.hash") / 2.0**64 * sqrt("documents"))
    placed = running_sum(drawn, ["stream"], "draw", span, "words", "before")

    middles = transform(
        sequence(lit(0), lit(max(ceil(mix.max_epochs), 1) - 1)),
        lambda epoch: epoch * col("source_size") + col("before") + col("words") / 2,
    )
    demanded = F.filter(
        middles, lambda middle: (middle < col("target")) & (col("size") > 0)
    )
    rates = array(*map(lit, total_demand))
    moments = transform(
        demanded, lambda words: _invert_demand(col("rates"), col("demand"), words)
    )
    positions = transform(
        moments, lambda moment: _demand_at(rates, _cumulative_demand(rates), moment)
    )
    return skew_join(placed, sources.drop("documents"), "stream").withColumn(
        "positions", positions
    )


def _source_demand(
    sized: DataFrame, schedules: DataFrame, mix: MixConfig
) -> tuple[DataFrame, list[float]]:
    """Each source's `target`, and its `rates` and running `demand` in words; and all rates' sum."""
    totals = sized.groupBy("stream").agg(
        F.sum("words").alias("source_size"), count("*").alias("documents")
    )
    weights = schedules.selectExpr(
        "struct(source) AS stream", "CAST(weights AS array<double>)"
    )
    sources, found = materialize_with_metrics(
        totals.join(weights, "stream", "left").withColumns(
            {
                "weight": coalesce(
                    try_element_at(_cumulative_demand("weights"), lit(-1)), lit(0)
                ),
                "ceiling": col("source_size") * float(mix.max_epochs),
            }
        ),
        words="coalesce(sum(source_size), 0)",
        knots="coalesce(max(array_size(weights)), 2)",
        fewest_knots="coalesce(min(array_size(weights)), 2)",
        unusable="count_if(exists(weights, w -> w IS NULL OR w < 0 OR isnan(w - w)))",
    )
    if found["unusable"] or not 2 <= found["fewest_knots"] == found["knots"]:
        raise ValueError(
            "Schedules must be equally long arrays of two or more weights, all >= 0."
        )
    level = _solve_water_filling(sources, mix.budget * found["words"])
    scale = try_divide("target", "weight")
    sources = (
        sources.withColumn("target", least(col("weight") * level, "ceiling"))
        .withColumn("rates", transform("weights", lambda weight: weight * scale))
        .withColumn("demand", _cumulative_demand("rates"))
    )
    # Summed as decimals, the totals do not depend on the order of the rows.
    rates = (F.sum(_to_decimal(get("rates", knot))) for knot in range(found["knots"]))
    return sources, [float(rate or 0) for rate in sources.agg(*rates).first()]


def _solve_water_filling(sources: DataFrame, budget: float) -> float:
    """The words per unit of weight at which the capped targets use up the budget, or all fill."""
    level = 0.0
    while True:
        full = col("weight") * level >= col("ceiling")
        spent, weight = sources.agg(
            F.sum(when(full, _to_decimal(col("ceiling")))),
            F.sum(when(~full, _to_decimal(col("weight")))),
        ).first()
        raised = (budget - float(spent or 0)) / float(weight) if weight else level
        if raised <= level:
            return level
        level = raised


def _to_decimal(number: Column) -> Column:
    return number.cast("decimal(38, 18)")


def _cumulative_demand(rates: Column | str) -> Column:
    """The integral of a schedule up to each of its knots, which lie one unit of time apart."""
    return aggregate(
        sequence(lit(1), array_size(rates) - 1),
        array(lit(0.0)),
        lambda sums, knot: array_append(
            sums, element_at(sums, -1) + (get(rates, knot - 1) + get(rates, knot)) / 2
        ),
    )


def _demand_at(rates: Column, demand: Column, moment: Column) -> Column:
    """The integral of a schedule up to any moment."""
    knot = least(floor(moment).cast("int"), array_size(rates) - 2)
    rate, since = get(rates, knot), moment - knot
    return get(demand, knot) + since * (
        rate + since * (get(rates, knot + 1) - rate) / 2
    )


def _invert_demand(rates: Column, demand: Column, words: Column) -> Column:
    """The moment at which a schedule has demanded `words`, above 0: the root of a quadratic."""
    passed = array_size(F.filter(demand, lambda reached: reached < words))
    knot = least(passed, array_size(rates) - 1) - 1
    rate = get(rates, knot)
    rest = words - get(demand, knot)
    root = sqrt(
        greatest(rate * rate + 2 * (get(rates, knot + 1) - rate) * rest, lit(0.0))
    )
    return knot + coalesce(try_divide(2 * rest, rate + root), lit(0.0))
