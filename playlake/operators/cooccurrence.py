"""Compute exact item co-occurrence counts across baskets without shuffling a row per pair.

Items are hashed into groups, and each pair of groups defines a tile of the symmetric co-occurrence
matrix. Identical baskets are merged first. Small baskets are then pre-aggregated map-side (the
"stripes" approach of Lin and Dyer, 2010), and each task emits partial counts per tile as packed
arrays. Large baskets generate too many pairs for that (5,000 apps yield 12 million), so each tile
receives only the basket's items in the tile's two groups. Each tile aggregates both inputs and
emits only the qualifying pairs.

Popular items span many tiles and are aggregated before the shuffle, so they do not cause skew.
"""

from collections.abc import Iterable, Iterator
from math import ceil, isqrt, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, size, sort_array

from playlake.skew import skew_join, disable_broadcast, spread, top_n_per_key, union_all
from playlake.sources.scratch import materialize, materialize_with_metrics

# Target tile width in items. A tile holds at most about TILE_ITEMS ** 2 distinct pairs.
TILE_ITEMS = 1024

# Baskets with more items than this are sliced by tile instead of being pre-aggregated.
COLLECTOR_ITEMS = 128

_PAIR_BATCH_SIZE = 1 << 20

_PAIR_COLUMNS = ("item", "item_count", "partner", "partner_count")
_TILE_KEY = ("item_group", "partner_group")


def count_cooccurrences(
    baskets: DataFrame,
    min_shared: int,
    top: int | None = None,
    tile_items: int = TILE_ITEMS,
    collector_items: int = COLLECTOR_ITEMS,
) -> DataFrame:
    """Return the item pairs that co-occur in at least `min_shared` baskets.

    Args:
        baskets: One row per `basket`, with its distinct `items`.
        min_shared: The minimum number of shared baskets for a pair to be returned.
        top: If set, return only each item's top N partners by Jaccard similarity, with their
            `rank`. Ties are broken by ascending partner.
        tile_items: The target tile width in items. Does not affect the result.
        collector_items: The size above which a basket is sliced by tile. Does not affect the result.

    Returns:
        `item`, `partner`, their co-occurrence count (`shared`), their individual basket counts
        (`item_count`, `partner_count`), `jaccard`, and `lift` computed over non-empty baskets.
        Without `top`, every pair appears in both directions.
    """
    grouped_baskets = baskets.filter("size(items) > 0").groupBy(
        sort_array("items").alias("items")
    )
    distinct_baskets, basket_metrics = materialize_with_metrics(
        grouped_baskets.agg(expr("min(basket) AS basket"), expr("count(*) AS copies")),
        baskets="coalesce(sum(copies), 0)",
        pairs="coalesce(sum(pow(size(items), 2)), 0)",
    )
    entries = distinct_baskets.selectExpr("basket", "copies", "explode(items) AS item")
    item_counts = entries.groupBy("item").agg(expr("sum(copies) AS count"))
    frequent_items, item_metrics = materialize_with_metrics(
        item_counts.filter(f"count >= {min_shared:d}"), n="count(*)"
    )
    parallelism = baskets.sparkSession.sparkContext.defaultParallelism
    num_groups = max(
        ceil(min(item_metrics["n"], sqrt(basket_metrics["pairs"])) / tile_items),
        isqrt(2 * parallelism),
    )
    entry_expr = f"struct(pmod(hash(item), {num_groups}) AS group, item, count)"
    basket_entries = materialize(
        spread(
            skew_join(disable_broadcast(entries), frequent_items, "item", how="inner"),
            "basket",
        )
        .groupBy("basket", "copies")
        .agg(expr(f"sort_array(collect_list({entry_expr})) AS entries"))
    )

    def aggregate_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _filter_top_pairs(
            _count_tile_pairs(batches, min_shared), min_shared, top
        ).to_batches()

    item_type = frequent_items.schema["item"].dataType.simpleString()
    fields = dict(
        zip(
            (*_PAIR_COLUMNS, "shared"),
            (item_type, "bigint", item_type, "bigint", "bigint"),
        )
    )
    is_large = size("entries") > collector_items
    tile_inputs = [
        _partial_pair_counts(basket_entries.filter(~is_large), fields),
        _slice_baskets_by_tile(basket_entries.filter(is_large)),
    ]
    pairs = (
        spread(union_all(tile_inputs), *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .applyInArrow(aggregate_tile, ", ".join(map(" ".join, fields.items())))
        .selectExpr(
            "*",
            "shared / (item_count + partner_count - shared) AS jaccard",
            f"shared * {basket_metrics['baskets']}D / (double(item_count) * partner_count) AS lift",
        )
    )
    if top is None:
        return pairs
    return top_n_per_key(pairs, ["item"], [desc("jaccard"), "partner"], top)


def _partial_pair_counts(baskets: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Pre-aggregate `shared` counts per pair within each task and pack them into arrays per tile."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = (
            chunk
            for batch in batches
            for chunk in _generate_pairs(pa.table(batch), within=True)
        )
        for pair_counts in _accumulate_pair_counts(pairs, flush_at=_PAIR_BATCH_SIZE):
            tiles = pair_counts.group_by(_TILE_KEY, use_threads=False)
            packed = tiles.aggregate([(name, "list") for name in fields])
            yield from packed.rename_columns([*_TILE_KEY, *fields]).to_batches()

    output_fields = [
        *(f"{name} int" for name in _TILE_KEY),
        *(f"{name} array<{dtype}>" for name, dtype in fields.items()),
    ]
    pair_inputs = baskets.selectExpr(
        "copies",
        *_pair_side_exprs("item"),
        *_pair_side_exprs("partner"),
        *(f"entries.group AS {name}" for name in _TILE_KEY),
    )
    return pair_inputs.mapInArrow(aggregate_partition, ", ".join(output_fields))


def _slice_baskets_by_tile(baskets: DataFrame) -> DataFrame:
    """Return one row per basket and tile, with `copies` and the items in the tile's two groups."""
    by_group = (
        baskets.selectExpr("basket", "copies", "explode(entries) AS entry")
        .groupBy("basket", "copies", "entry.group")
        .agg(expr("sort_array(collect_list(entry)) AS entries"))
    )
    items, partners = (
        by_group.selectExpr(
            "basket", "copies", f"group AS {side}_group", *_pair_side_exprs(side)
        )
        for side in ("item", "partner")
    )
    joined = skew_join(
        items, disable_broadcast(partners.drop("copies")), "basket", how="inner"
    )
    return joined.filter("item_group <= partner_group").drop("basket")


def _pair_side_exprs(side: str) -> list[str]:
    return [f"entries.item AS {side}", f"entries.count AS {side}_count"]


def _count_tile_pairs(batches: Iterator[pa.RecordBatch], min_shared: int) -> pa.Table:
    """Aggregate the pair counts for one tile.

    A basket with fewer than `min_shared` copies cannot qualify a pair on its own, so it only matters
    for pairs found in other baskets. The largest such basket is therefore applied with a membership
    test instead of being expanded into pairs, making its cost linear in its size.
    """
    deferred = []

    def iter_pair_chunks() -> Iterator[pa.Table]:
        for table in map(pa.table, batches):
            partial_counts = table.filter(table["copies"].is_null())
            yield pa.table(
                {
                    name: pc.list_flatten(partial_counts[name])
                    for name in (*_PAIR_COLUMNS, "shared")
                }
            )
            slices = pa.concat_tables(
                [*deferred, table.select([*_PAIR_COLUMNS, "copies"]).drop_null()]
            )
            num_pairs = _lengths(slices["item"]) * _lengths(slices["partner"])
            num_pairs *= slices["copies"].to_numpy() < min_shared
            if num_pairs.any():
                is_largest = np.arange(len(num_pairs)) == num_pairs.argmax()
                deferred[:], slices = [slices.filter(is_largest)], slices.filter(
                    ~is_largest
                )
            yield from _generate_pairs(
                slices, within=table[_TILE_KEY[0]][0] == table[_TILE_KEY[1]][0]
            )

    (pair_counts,) = _accumulate_pair_counts(iter_pair_chunks())
    for basket in deferred:
        in_basket = (
            pc.is_in(pair_counts[side], basket[side][0].values)
            for side in ("item", "partner")
        )
        shared = pc.add(
            pair_counts["shared"],
            pc.if_else(pc.and_(*in_basket), basket["copies"][0], 0),
        )
        pair_counts = pair_counts.drop_columns("shared").append_column("shared", shared)
    return pair_counts


def _generate_pairs(baskets: pa.Table, within: bool) -> Iterator[pa.Table]:
    """Yield the Cartesian product of each row's items and partners in chunks.

    If `within` is set, both sides are the same list and each item is paired only with later ones.
    """
    flattened = {
        name: pc.list_flatten(baskets[name])
        for name in baskets.column_names
        if name != "copies"
    }
    row_idx = np.repeat(np.arange(len(baskets)), _lengths(baskets["item"]))
    partner_lengths = _lengths(baskets["partner"])
    end_offsets = np.cumsum(partner_lengths)[row_idx]
    stripe_sizes = (
        end_offsets - np.arange(1, len(row_idx) + 1)
        if within
        else partner_lengths[row_idx]
    )
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(stripe_sizes) // _PAIR_BATCH_SIZE)) + 1
    )
    for chunk in np.split(np.arange(len(row_idx)), split_points):
        item_idx = np.repeat(chunk, stripe_sizes[chunk])
        partner_idx = np.repeat(
            end_offsets[chunk] - np.cumsum(stripe_sizes[chunk]), stripe_sizes[chunk]
        )
        partner_idx += np.arange(len(item_idx))
        columns = {
            name: values.take(item_idx if name.startswith("item") else partner_idx)
            for name, values in flattened.items()
        }
        yield pa.table({**columns, "shared": baskets["copies"].take(row_idx[item_idx])})


def _accumulate_pair_counts(
    chunks: Iterable[pa.Table], flush_at: float = np.inf
) -> Iterator[pa.Table]:
    """Incrementally sum `shared` per pair, flushing when a merge yields at least `flush_at` pairs."""

    def merge_buffer() -> pa.Table:
        table = pa.concat_tables(buffer)
        keys = table.column_names[:-1]
        pair_counts = table.group_by(keys, use_threads=False).aggregate(
            [("shared", "sum")]
        )
        return pair_counts.rename_columns(table.column_names)

    buffer, unmerged_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        unmerged_rows += len(chunk)
        if unmerged_rows >= _PAIR_BATCH_SIZE:
            buffer, unmerged_rows = [merge_buffer()], 0
            if len(buffer[0]) >= flush_at:
                yield buffer.pop()
    if buffer:
        yield merge_buffer()


def _filter_top_pairs(
    pair_counts: pa.Table, min_shared: int, top: int | None
) -> pa.Table:
    """Return a tile's pairs meeting `min_shared` in both directions, up to `top` per item if set."""
    pair_counts = pair_counts.filter(pc.field("shared") >= min_shared)
    reversed_pairs = pair_counts.select(
        [*_PAIR_COLUMNS[2:], *_PAIR_COLUMNS[:2], "shared"]
    ).rename_columns(pair_counts.column_names)
    pairs = pa.concat_tables([pair_counts, reversed_pairs]).combine_chunks()
    if top is None:
        return pairs
    shared, item_count, partner_count = (
        pairs[name].to_numpy() for name in ("shared", *_PAIR_COLUMNS[1::2])
    )
    item_rank, partner_rank = (
        pc.rank(pairs[side], tiebreaker="min").to_numpy() for side in _PAIR_COLUMNS[::2]
    )
    order = np.lexsort(
        (partner_rank, -shared / (item_count + partner_count - shared), item_rank)
    )
    return pairs.take(order[np.arange(len(order)) + 1 < item_rank[order] + top])


def _lengths(list_column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(list_column).to_numpy().astype(np.int64)
