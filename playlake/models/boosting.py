"""Resumable gradient-boosted regression trees over sparse examples.

The examples are encoded once, as blocks on shared storage that the executors cache. Each tree level
then takes one read-only pass, in which each task builds sparse histograms of its blocks (see
`histograms`). These are merged, siblings are derived by subtraction from their parents, and each
node takes its best split. Small histograms are collected to the driver; large ones are shuffled by
split candidate (`fact`), and only their best splits are collected. Data that fits in one task needs
no merging, so that task trains many trees in a row. All strategies produce bit-identical trees.
"""

import hashlib
import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from copy import copy
from dataclasses import astuple, dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    rint,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playlake.functions.lists import collection_literal
from playlake.models.features import SEED
from playlake.models.forest import Forest
from playlake.models.histograms import (
    NONE,
    HISTOGRAM_STATS,
    ExampleBlock,
    Histogram,
    TreeParams,
    TreeBuilder,
    Split,
    Tree,
    quantization_unit,
    quantize,
)
from playlake.models.vectors import Vocabulary
from playlake.operators.ordering import running_sum
from playlake.session import run_concurrently
from playlake.sources.files import HadoopPath
from playlake.sources.scratch import release_materialized, materialize

# Cells a task can hold at once. An example has one cell per indicator and numeric feature, plus one.
MAX_TASK_CELLS = 2_000_000

# Maximum number of equal-weight bins per numeric feature.
BINS = 256

# With `patience` set, one in this many examples is held out for early stopping.
HOLDOUT_ONE_IN = 5

# Trees per checkpoint in single-task training. Distributed training checkpoints every tree.
_TREES_PER_TASK = 25

# Cells per partition: enough to justify scheduling a task, but few enough to cache as a whole.
_MIN_PASS_CELLS = 2_000_000
_MAX_PASS_CELLS = 16_000_000

# Maximum histogram entries (32 bytes each) collected to the driver per level, across all tasks.
_MAX_COLLECTED_ENTRIES = 3_000_000

# Trees between cache refreshes. In between, each pass applies the pending trees on read.
_TREES_PER_CACHE = 3

# Rebuild the cache from the materialized blocks after this many trees to truncate its lineage.
_TREES_PER_LINEAGE = 25

# A vocabulary with up to this many bytes of names is shipped to the tasks. A larger one is joined.
_MAX_SENT_NAME_BYTES = 4 << 20

_BLOCK_ROWS = 8192
_CACHED_BLOCK_ROWS = 1 << 16
_BLOCK_SCHEMA = pa.schema(
    {"watched": pa.bool_(), "examples": pa.int64()}
    | dict.fromkeys(ExampleBlock.FIELDS, pa.binary())
)

# Python objects are cached serialized at any storage level. This one avoids extra compression.
_CACHE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters. A leaf needs `min_leaf` examples regardless of data size.

    Setting `patience` enables early stopping on a random 20% holdout set (`watched`). Training
    stops once that many consecutive trees fail to lower the holdout error, and drops those trees.
    """

    trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    min_leaf: int = 2
    patience: int | None = None
    seed: int = SEED


class BoostingRound(NamedTuple):
    """A trained tree and the weighted absolute error on the holdout set after adding it."""

    tree: Tree
    error: float


class BoostingCheckpoint:
    """The completed rounds of one fit, persisted to `folder` (if given) to survive restarts."""

    def __init__(self, examples: DataFrame, folder: str | None):
        self._spark = examples.sparkSession
        self._folder = folder
        self.rounds: list[BoostingRound] = []
        while folder and self._next_file().exists():
            self.rounds += _parse_rounds(self._next_file().read_text())

    def extend(self, rounds: list[BoostingRound]) -> None:
        if self._folder:
            self._next_file().create_text(json.dumps(rounds))
        self.rounds += rounds

    def finished(
        self, settings: BoostingParams, early_stopping: bool
    ) -> list[Tree] | None:
        """Return the final model's trees, or None if more rounds are needed."""
        trees = [round_.tree for round_ in self.rounds[: settings.trees]]
        best = 0
        for i in range(len(trees) if early_stopping else 0):
            best = i if self.rounds[i].error < self.rounds[best].error else best
            if i - best >= settings.patience or i + 1 == settings.trees:
                return trees[: best + 1]
        return trees if len(trees) == settings.trees else None

    def _next_file(self) -> HadoopPath:
        return HadoopPath(
            self._spark, f"{self._folder}/from-{len(self.rounds):06d}.json"
        )


class _FitState(NamedTuple):
    """Training state for one hyperparameter combination in a grid."""

    settings: BoostingParams
    rule: TreeParams
    saved: BoostingCheckpoint

    @property
    def grown(self) -> list[Tree]:
        return [round_.tree for round_ in self.saved.rounds]


def fit_boosted_trees(
    examples: DataFrame,
    numeric_features: Sequence[str],
    settings: BoostingParams = BoostingParams(),
    progress: str | None = None,
    max_task_cells: int = MAX_TASK_CELLS,
) -> tuple[Forest, Vocabulary] | None:
    """Fit gradient-boosted trees that minimize the weighted squared error.

    Args:
        examples: A materialized DataFrame with a unique `key`, finite `target`, `weight` and
            `numbers`, and distinct `indicators`. Indicators have no minimum frequency. Examples
            without a positive weight are filtered out.
        numeric_features: The names of the features in `numbers`.
        settings: The boosting hyperparameters.
        progress: A checkpoint directory. A later fit on the same examples, with the same settings
            or more trees, resumes from it and gives the same result as an uninterrupted fit.
        max_task_cells: Controls how the work is distributed. Does not affect the trees.

    Returns:
        The forest and the vocabulary of all candidate indicators, or None if there are no examples.
    """
    return fit_boosted_trees_grid(
        examples, numeric_features, [settings], progress, max_task_cells
    )[0]


def fit_boosted_trees_grid(
    examples: DataFrame,
    numeric_features: Sequence[str],
    grid: Sequence[BoostingParams],
    progress: str | None = None,
    max_task_cells: int = MAX_TASK_CELLS,
) -> list[tuple[Forest, Vocabulary] | None]:
    """Fit a model per grid entry as in `fit_boosted_trees`, sharing the encoding and every pass.

    Raises:
        ValueError: The settings differ in `trees`, `patience` or `seed`.
    """
    if not grid:
        return []
    if (
        len({(settings.trees, settings.patience, settings.seed) for settings in grid})
        > 1
    ):
        raise ValueError(
            "Settings that are fitted together need equal trees, patience and seed."
        )
    examples = examples.where("weight > 0")
    is_holdout = (
        pmod(xxhash64(lit("watched"), lit(grid[0].seed), "key"), HOLDOUT_ONE_IN) == 0
    )
    stats = examples.agg(
        count("*").alias("examples"),
        count_if(is_holdout).alias("drawn"),
        expr("sum(1 + size(numbers) + size(indicators)) AS cells"),
        expr("count(*) * max(weight) AS weight"),
        expr("2 * max(abs(target)) AS span"),
        expr(
            "bit_xor(xxhash64(key, target, weight, numbers, indicators)) AS fingerprint"
        ),
    ).first()
    if stats.examples == 0:
        return [None] * len(grid)
    early_stopping = grid[0].patience is not None and 0 < stats.drawn < stats.examples
    unit = quantization_unit(stats.weight)
    examples = examples.withColumns(
        {
            "weight": rint(col("weight") / unit) * unit,
            "watched": is_holdout & lit(early_stopping),
        }
    )
    vocabulary, bin_edges, mean = _compute_training_stats(
        examples.where("NOT watched"), len(numeric_features), stats
    )

    def init_fit(settings: BoostingParams) -> _FitState:
        tree_args = (
            settings.max_depth,
            settings.min_leaf,
            settings.learning_rate,
            tuple(map(len, bin_edges)),
        )
        params = TreeParams(*tree_args, stats.weight, stats.span)
        fit_key = repr(
            (
                stats.examples,
                stats.fingerprint,
                astuple(params),
                early_stopping,
                settings.seed,
            )
        )
        folder = (
            progress
            and f"{progress}/{hashlib.sha256(fit_key.encode()).hexdigest()[:24]}"
        )
        return _FitState(settings, params, BoostingCheckpoint(examples, folder))

    def get_final_trees(fit: _FitState) -> list[Tree] | None:
        return fit.saved.finished(fit.settings, early_stopping)

    fits = {settings: init_fit(settings) for settings in grid}
    # The blocks depend only on the quantization units and bin edges, which all fits share.
    params = fits[grid[0]].rule
    base = float(quantize(mean, params.step_unit))
    if None in map(get_final_trees, fits.values()):
        blocks = _encode_blocks(examples, vocabulary, bin_edges, base, params)
        is_small = stats.cells <= max_task_cells
        with closing(
            _SingleTaskTrainer(blocks)
            if is_small
            else _DistributedTrainer(blocks, stats.cells)
        ) as trainer:
            while unfinished := [
                fit for fit in fits.values() if get_final_trees(fit) is None
            ]:
                for fit, rounds in zip(unfinished, trainer.go_on(unfinished)):
                    fit.saved.extend(rounds)
    forests = (
        _build_forest(
            base,
            get_final_trees(fits[s]),
            list(numeric_features),
            bin_edges,
            vocabulary,
        )
        for s in grid
    )
    return [(forest, vocabulary) for forest in forests]


def compute_bin_edges(
    examples: DataFrame, num_features: int, bins: int = BINS
) -> list[list[float]]:
    """Return the ascending edges of equal-weight bins for each numeric feature.

    The quantiles are exact, so they do not depend on row order. Each value is binned by its
    midrank. Distinct values are sorted only within narrow log-scale buckets.
    """
    values = (
        examples.selectExpr("weight", "posexplode(numbers) AS (number, value)")
        .groupBy("number", "value")
        .agg(F.sum("weight").alias("weight"))
    )
    log_bucket = expr("floor(signum(value) * 1024 * log1p(abs(value)))")
    ranked = running_sum(values, ["number"], "value", log_bucket, "weight", "below")
    quantile = expr("below + weight / 2") / examples.agg(F.sum("weight")).scalar()
    bin_maxima = ranked.groupBy(
        "number", least(floor(quantile * bins), lit(bins - 1))
    ).max("value")
    bin_edges = [[] for _ in range(num_features)]
    for feature_index, _, upper_edge in sorted(bin_maxima.collect()):
        bin_edges[feature_index].append(upper_edge)
    return [edges[:-1] for edges in bin_edges]


class _SingleTaskTrainer:
    """Trains trees when all blocks fit in a single task."""

    def __init__(self, blocks: DataFrame):
        self._stored = blocks

    def go_on(self, fits: list[_FitState]) -> list[list[BoostingRound]]:
        return run_concurrently(self._stored.sparkSession, self._further_rounds, fits)

    def close(self) -> None:
        release_materialized(self._stored)

    def _further_rounds(self, fit: _FitState) -> list[BoostingRound]:
        params = fit.rule
        existing_trees = fit.grown
        num_remaining = fit.settings.trees - len(fit.grown)

        def train_rounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table, rounds = pa.Table.from_batches(batches), []
            train_block = ExampleBlock(
                table.filter(pc.invert(table["watched"])), params
            )
            holdout_block = ExampleBlock(table.filter(table["watched"]), params)
            for tree in existing_trees:
                train_block.add(tree)
                holdout_block.add(tree)
            for _ in range(min(num_remaining, _TREES_PER_TASK)):
                holdout_block.add(tree := train_block.grow())
                rounds.append(BoostingRound(tree, holdout_block.absolute_error()))
            yield pa.record_batch({"rounds": [json.dumps(rounds)]})

        (result,) = (
            self._stored.coalesce(1).mapInArrow(train_rounds, "rounds string").collect()
        )
        return _parse_rounds(result.rounds)


class _DistributedTrainer:
    """Trains one tree per fit, with one shared pass over the cached blocks per tree level.

    Fits are keyed by their `TreeParams`. Each cached record holds a holdout flag and one block per
    fit; these blocks share everything except their predictions, which may lag by a few trees.
    The pass that evaluates a tree also builds the next tree's root histogram. Lost cache
    partitions are recomputed from the materialized blocks and the trees.
    """

    def __init__(self, blocks: DataFrame, num_cells: int):
        cores = blocks.sparkSession.sparkContext.defaultParallelism
        waves = math.ceil(num_cells / (cores * _MAX_PASS_CELLS))
        num_partitions = min(cores * waves, math.ceil(num_cells / _MIN_PASS_CELLS))
        self._stored = blocks
        self._rows = blocks.repartition(num_partitions).rdd
        self._cached: list[RDD] = []
        self._levels: list[RDD] = []

    def go_on(self, fits: list[_FitState]) -> list[list[BoostingRound]]:
        if not self._cached:
            self._load({fit.rule: fit.grown for fit in fits})
            self._wide = (
                self._most_entries([fit.rule for fit in fits]) > _MAX_COLLECTED_ENTRIES
            )
            self._take_stock([fit.rule for fit in fits])
        builders = {
            fit.rule: TreeBuilder(self._stocks[fit.rule].totals.tolist())
            for fit in fits
        }
        active, histograms, depth = builders, None, 0
        while active := {
            p: b for p, b in active.items() if b.tallied and depth < p.max_depth
        }:
            histograms, splits = (self._shuffled if self._wide else self._collected)(
                active, histograms
            )
            for params, builder in active.items():
                builder.split(splits[params])
            depth += 1
        trees = {params: builder.finish(params) for params, builder in builders.items()}
        self._lineage += 1
        self._lacking = {
            params: [*self._lacking[params], tree] for params, tree in trees.items()
        }
        if self._lineage > _TREES_PER_LINEAGE:
            self._load({fit.rule: [*fit.grown, trees[fit.rule]] for fit in fits})
        elif self._lineage % _TREES_PER_CACHE == 0:
            self._cache(self._cached[-1], self._lacking)
        self._take_stock(list(trees))
        return [
            [BoostingRound(tree, self._stocks[params].error)]
            for params, tree in trees.items()
        ]

    def close(self) -> None:
        self._release(keep=0)
        release_materialized(self._stored)

    def _load(self, trees: dict[TreeParams, list[Tree]]) -> None:
        param_grid, self._lineage = list(trees), 0
        self._cache(
            self._rows.mapPartitions(lambda rows: _coalesce_blocks(rows, param_grid)),
            trees,
        )

    def _cache(self, blocks: RDD, trees: dict[TreeParams, list[Tree]]) -> None:
        """Apply each fit's trees to its blocks and cache the result for subsequent passes."""
        self._cached.append(_with_trees(blocks, trees).persist(_CACHE_STORAGE_LEVEL))
        self._lacking = {params: [] for params in trees}

    def _blocks(self) -> RDD:
        """Return the cached blocks with all pending trees applied to their predictions."""
        return _with_trees(self._cached[-1], self._lacking)

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while self._levels:
            self._levels.pop().unpersist()

    def _most_entries(self, param_grid: list[TreeParams]) -> float:
        """Return an upper bound on the histogram entries per level, across all tasks and fits."""
        # Per task, a split candidate has at most one entry per aggregated node or matching example.
        max_nodes = np.array(
            [[2.0 ** max(params.max_depth - 2, 0)] for params in param_grid]
        )
        roots = self._tallies({param_grid[0]: TreeBuilder((0, 0, 0))})
        return roots.map(
            lambda root: np.minimum(root[param_grid[0]].sums[0], max_nodes).sum()
        ).sum()

    def _take_stock(self, param_grid: list[TreeParams]) -> None:
        """Populate the latest cache, compute each fit's `_Stock`, and unpersist older RDDs."""
        build_root = not self._wide

        def summarize_partition(
            records: Iterable[tuple[bool, dict]],
        ) -> Iterator[list[tuple]]:
            block_stats = [
                {p: _Stock.of(by_fit[p], watched, build_root) for p in by_fit}
                for watched, by_fit in records
            ]
            yield [
                stats.bare()
                for stats in _combine_per_fit(
                    param_grid, _Stock.total, block_stats
                ).values()
            ]

        collected = self._blocks().mapPartitions(summarize_partition).collect()
        partition_stats = [
            dict(zip(param_grid, map(_Stock._make, partial))) for partial in collected
        ]
        self._stocks = _combine_per_fit(param_grid, _Stock.total, partition_stats)
        self._release(keep=1)

    def _tallies(self, builders: dict[TreeParams, TreeBuilder]) -> RDD:
        """Build per-partition histograms of each builder's `tallied` nodes, skipping holdout blocks."""

        def build_histogram(block: ExampleBlock, builder: TreeBuilder) -> Histogram:
            return block.tally(block.leaves(builder), block.terms(), builder)

        def aggregate_partition(
            records: Iterable[tuple[bool, dict]],
        ) -> Iterator[dict[TreeParams, Histogram]]:
            partials = [
                _combine_per_fit(builders, build_histogram, [by_fit, builders])
                for _, by_fit in records
            ]
            yield _combine_per_fit(builders, Histogram.total, partials)

        train_blocks = self._cached[-1].filter(lambda record: not record[0])
        return _with_trees(train_blocks, self._lacking).mapPartitions(
            aggregate_partition
        )

    def _collected(
        self, builders: dict[TreeParams, TreeBuilder], parents: dict | None
    ) -> tuple[dict, dict]:
        """Return each builder's current-level histogram and best splits, merged on the driver."""
        if parents is None:
            histograms = {params: self._stocks[params].root for params in builders}
        else:
            # Collect plain arrays, because this package's objects are pickled with their class code.
            collected = (
                self._tallies(builders)
                .map(lambda by_fit: list(map(tuple, by_fit.values())))
                .collect()
            )
            merged = {
                params: Histogram.total(*parts)
                for params, *parts in zip(builders, *collected)
            }
            histograms = _combine_per_fit(
                builders, Histogram.with_siblings, [merged, parents, builders]
            )
        return histograms, _find_best_splits(histograms, builders)

    def _shuffled(
        self, builders: dict[TreeParams, TreeBuilder], parents: RDD | None
    ) -> tuple[RDD, dict]:
        """Like `_collected`, but keep histograms on the executors, partitioned by split candidate."""
        num_partitions = self._rows.getNumPartitions()

        def shard_histograms(
            by_fit: dict[TreeParams, Histogram],
        ) -> Iterator[tuple[int, dict]]:
            shards = zip(
                *(histogram.dealt(num_partitions) for histogram in by_fit.values())
            )
            return enumerate(dict(zip(by_fit, shard)) for shard in shards)

        def merge_histograms(
            grouped: tuple[Iterable[dict], Iterable[dict]],
        ) -> dict[TreeParams, Histogram]:
            merged = _combine_per_fit(builders, Histogram.total, list(grouped[0]))
            for parent_shard in grouped[1]:
                merged = _combine_per_fit(
                    builders, Histogram.with_siblings, [merged, parent_shard, builders]
                )
            return merged

        partials = self._tallies(builders).flatMap(shard_histograms)
        if parents is None:
            grouped = partials.groupByKey(num_partitions).mapValues(
                lambda parts: (parts, ())
            )
        else:
            grouped = partials.cogroup(parents, num_partitions)
        self._levels.append(
            histograms := grouped.mapValues(merge_histograms).persist(
                _CACHE_STORAGE_LEVEL
            )
        )
        shard_splits = (
            histograms.values()
            .map(lambda shard: _find_best_splits(shard, builders))
            .collect()
        )
        return histograms, _combine_per_fit(builders, _merge_best_splits, shard_splits)


class _Stock(NamedTuple):
    """Per-round statistics: the holdout error, and the training set's totals and root histogram."""

    error: float
    totals: np.ndarray
    root: Histogram

    @classmethod
    def of(cls, block: ExampleBlock, watched: bool, build_root: bool) -> "_Stock":
        if watched:
            return cls.total()._replace(error=block.absolute_error())
        terms = block.terms()
        builder = TreeBuilder((0, 0, 0))
        root = (
            block.tally(block.leaves(builder), terms, builder)
            if build_root
            else Histogram.total()
        )
        return cls(0.0, terms.sum(axis=1), root)

    @classmethod
    def total(cls, *parts: "_Stock") -> "_Stock":
        totals = sum((part.totals for part in parts), np.zeros(len(HISTOGRAM_STATS)))
        root = Histogram.total(*(part.root for part in parts))
        return cls(math.fsum(part.error for part in parts), totals, root)

    def bare(self) -> tuple:
        """Return the fields as plain values, which serialize without any class code."""
        return self.error, self.totals, tuple(self.root)


def _combine_per_fit(
    param_grid: Iterable[TreeParams], combine: Callable, arguments: list[dict]
) -> dict:
    """Call `combine` once per fit, passing that fit's value from each dict in `arguments`."""
    return {
        params: combine(*(argument[params] for argument in arguments))
        for params in param_grid
    }


def _with_trees(blocks: RDD, trees: dict[TreeParams, list[Tree]]) -> RDD:
    """Return the blocks of the given fits, with each fit's trees applied to the predictions."""

    def apply_trees(
        by_fit: dict[TreeParams, ExampleBlock],
    ) -> dict[TreeParams, ExampleBlock]:
        for params, new_trees in trees.items():
            for tree in new_trees:
                by_fit[params].add(tree)
        return {params: by_fit[params] for params in trees}

    return blocks.mapValues(apply_trees)


def _find_best_splits(
    histograms: dict[TreeParams, Histogram], builders: dict[TreeParams, TreeBuilder]
) -> dict:
    return {
        params: histograms[params].best_splits(builder, params)
        for params, builder in builders.items()
    }


def _merge_best_splits(*offers: list[Split]) -> list[Split]:
    """Return the highest-gain split for each node, breaking ties by the lowest `fact` index."""
    sorted_splits = sorted(chain(*offers), key=lambda split: (split.gain, -split.fact))
    return list({split.node: split for split in sorted_splits}.values())


def _coalesce_blocks(
    rows: Iterable[Row], param_grid: list[TreeParams]
) -> Iterator[tuple[bool, dict[TreeParams, ExampleBlock]]]:
    """Merge stored blocks into larger ones, yielding each one's holdout flag and a copy per fit."""

    def flush(watched: bool) -> tuple[bool, dict[TreeParams, ExampleBlock]]:
        table = pa.Table.from_pylist(
            [row.asDict() for row in buffers.pop(watched)], _BLOCK_SCHEMA
        )
        block = ExampleBlock(table, param_grid[0])
        return watched, {params: copy(block) for params in param_grid}

    buffers: dict[bool, list[Row]] = {}
    for row in rows:
        num_buffered = sum(
            buffered.examples for buffered in buffers.get(row.watched, ())
        )
        if num_buffered and num_buffered + row.examples > _CACHED_BLOCK_ROWS:
            yield flush(row.watched)
        buffers.setdefault(row.watched, []).append(row)
    yield from map(flush, list(buffers))


def _compute_training_stats(
    train: DataFrame, num_features: int, stats
) -> tuple[Vocabulary, list, float]:
    """Compute the indicator vocabulary, numeric bin edges and weighted target mean concurrently."""
    unit = quantization_unit(stats.weight * stats.span)
    mean = F.sum(rint(expr("weight * target") / unit)) * unit / F.sum("weight")
    jobs = (
        lambda: Vocabulary.of(train.selectExpr("explode(indicators) AS feature")),
        lambda: compute_bin_edges(train, num_features),
        lambda: train.agg(mean).first()[0],
    )
    return tuple(run_concurrently(train.sparkSession, lambda job: job(), jobs))


def _encode_blocks(
    examples: DataFrame,
    vocabulary: Vocabulary,
    bin_edges: list[list[float]],
    base: float,
    params: TreeParams,
) -> DataFrame:
    """Encode the examples as materialized blocks with predictions initialized to `base`.

    A large vocabulary is joined rather than collected.
    """

    def encode_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.concat_batches(
            [encode_block(rows, watched) for watched in (False, True)]
        )

    def encode_block(rows: pa.RecordBatch, watched: bool) -> pa.RecordBatch:
        rows = rows.filter(pc.equal(rows["watched"], watched))
        numeric_values = (
            rows["numbers"].flatten().to_numpy().reshape(len(rows), len(bin_edges))
        )
        indices = (
            rows["indices"]
            if names is None
            else _names_to_indices(names, rows["indicators"])
        )
        fields = {
            "target": rows["target"],
            "weight": rows["weight"],
            "pred": np.full(len(rows), base),
            "bins": np.transpose(
                list(map(np.searchsorted, bin_edges, numeric_values.T))
            ),
            "lengths": pc.list_value_length(indices),
            "facts": indices.flatten().to_numpy() + params.first_cuts[-1],
        }
        packed = {
            n: [np.asarray(fields[n], dtype).tobytes()]
            for n, dtype in ExampleBlock.FIELDS.items()
        }
        record = {"watched": [watched], "examples": [len(rows)]} | packed
        return pa.record_batch(record, _BLOCK_SCHEMA)[: len(rows)]

    passthrough_cols, names = ["key", "watched", "target", "weight", "numbers"], None
    (name_bytes,) = vocabulary.table.selectExpr(
        "coalesce(sum(octet_length(feature)), 0)"
    ).first()
    if name_bytes <= _MAX_SENT_NAME_BYTES:
        names = vocabulary.table.toArrow().sort_by("index")["feature"].combine_chunks()
        rows = examples.select(*passthrough_cols[1:], "indicators")
    else:
        exploded = examples.selectExpr(
            *passthrough_cols, "explode_outer(indicators) AS feature"
        )
        rows = vocabulary.cells(exploded, passthrough_cols).selectExpr(
            *passthrough_cols[1:], "cells.index AS indices"
        )
    return materialize(_map_in_batches(rows, encode_batch, _BLOCK_ROWS, _BLOCK_SCHEMA))


def _names_to_indices(names: pa.Array, name_lists: pa.Array) -> pa.Array:
    """Replace each name in `name_lists` with its index in `names`, dropping unknown names."""
    indices = pc.index_in(name_lists.flatten(), names.cast(name_lists.type.value_type))
    valid_cumsum = np.append(
        0, np.cumsum(indices.is_valid().to_numpy(zero_copy_only=False))
    )
    offsets = np.append(
        0, np.cumsum(pc.list_value_length(name_lists).fill_null(0).to_numpy())
    )
    return pa.ListArray.from_arrays(
        valid_cumsum[offsets].astype(np.int32), indices.drop_null()
    )


def _map_in_batches(
    rows: DataFrame, transform: Callable, batch_size: int, schema: pa.Schema
) -> DataFrame:
    """Apply `transform` to Arrow batches of at most `batch_size` rows."""

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                yield transform(batch.slice(start, batch_size))

    return rows.mapInArrow(transform_partition, from_arrow_schema(schema))


def _parse_rounds(text: str) -> list[BoostingRound]:
    return [BoostingRound(Tree(*tree), error) for tree, error in json.loads(text)]


def _build_forest(
    base: float,
    trees: list[Tree],
    numeric_features: list[str],
    bin_edges: list,
    vocabulary: Vocabulary,
) -> Forest:
    """Build a `Forest` by resolving the trees' split candidate IDs to features and thresholds."""
    conditions = dict(
        enumerate(
            (column, edge) for column, edges in enumerate(bin_edges) for edge in edges
        )
    )
    split_ids = [split_id for tree in trees for split_id in tree.facts]
    offset = len(conditions)
    used_indices = collection_literal(
        sorted({i - offset for i in split_ids if i >= offset}), "array<int>"
    )
    used_indices_df = vocabulary.table.sparkSession.range(1).select(
        explode(used_indices).alias("index")
    )
    indicators = sorted(
        vocabulary.table.join(broadcast(used_indices_df), "index").collect()
    )
    for column, (index, _) in enumerate(indicators, start=len(numeric_features)):
        conditions[offset + index] = column, 0.0
    conditions[NONE] = NONE, np.inf
    roots = np.cumsum([0, *(len(tree.facts) for tree in trees)])[:-1]
    return Forest(
        base,
        numeric_features,
        [name for _, name in indicators],
        roots,
        columns=np.array([conditions[split_id][0] for split_id in split_ids], int),
        thresholds=np.array([conditions[split_id][1] for split_id in split_ids]),
        children=np.array(
            [r + child for r, t in zip(roots, trees) for child in t.children], int
        ),
        gains=np.array([gain for tree in trees for gain in tree.gains]),
        steps=np.array([step for tree in trees for step in tree.steps]),
    )
