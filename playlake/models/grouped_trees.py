"""Least-squares boosted trees, one model per account, all fitted in one job.

One job per model does not scale to millions of accounts. A game is represented by its active binary
features (`facts`), and each node splits on one feature. An account's trees are fitted in a single
task or, if the account is too large, with distributed aggregations. Both implementations use the
same split criterion. Ratings and leaf values are multiples of a power of two, so their sums are
exact in any order and the two implementations produce identical models.

The input has `account_id`, `igdb_id`, `split`, `personal_rating` and `facts`. Both implementations
return the games with their `pred`, plus one row per tree split with its `fact` and `gain`.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, expr, rint, when
from pyspark.sql.pandas.types import from_arrow_schema

from playlake.models.boosting import BoostingParams
from playlake.skew import skew_join, disable_broadcast, spread, union_all
from playlake.sources.scratch import release_materialized, materialize

_FIXED_POINT_SCALE = 2.0**16

SCORED_COLUMNS = ("account_id", "igdb_id", "split", "personal_rating", "pred")
_FIT_RESULT_SCHEMA = pa.schema(
    {
        "account_id": pa.int64(),
        "igdb_id": pa.int64(),
        "split": pa.string(),
        "personal_rating": pa.float64(),
        "pred": pa.float64(),
        "fact": pa.string(),
        "gain": pa.float64(),
    }
)


def fit_trees_per_task(games: DataFrame, params: BoostingParams) -> DataFrame:
    """Fit each account's trees in a single task that receives all of its games."""
    by_account = spread(games, "account_id").groupBy("account_id")
    return by_account.applyInArrow(
        lambda group: _fit_account_trees(group, params),
        from_arrow_schema(_FIT_RESULT_SCHEMA),
    )


def fit_trees_distributed(games: DataFrame, params: BoostingParams) -> DataFrame:
    """Fit all accounts' trees in parallel, with one pass over the games per tree level."""
    rating = when(
        col("split") == "train", rint(col("personal_rating") * _FIXED_POINT_SCALE)
    )
    games = materialize(games.withColumn("target", rating))
    means = games.groupBy("account_id").agg(rint(avg("target")).alias("pred"))
    state = skew_join(games, means, "account_id")
    level_splits = []
    for _ in range(params.trees):
        assigned = state.selectExpr("*", "target - pred AS residual", "0L AS node")
        for _ in range(params.max_depth):
            level_splits.append(
                materialize(_find_best_splits(assigned, params.min_leaf))
            )
            branch = "int(array_contains(facts, fact) IS TRUE)"
            assigned = skew_join(assigned, level_splits[-1], "account_id", "node")
            assigned = assigned.withColumn("node", expr(f"2 * node + {branch}")).drop(
                "fact", "gain"
            )
        leaf_value = _leaf_value(F.sum("residual"), F.count("residual"), params)
        leaf_values = assigned.groupBy("account_id", "node").agg(
            rint(leaf_value).alias("step")
        )
        updated = skew_join(assigned, leaf_values, "account_id", "node").withColumn(
            "pred", expr("pred + coalesce(step, 0)")
        )
        state = materialize(updated.select(*state.columns))
        release_materialized(games)
        games = state
    scored = state.withColumn("pred", col("pred") / _FIXED_POINT_SCALE).select(
        *SCORED_COLUMNS
    )
    return union_all([scored, *(splits.drop("node") for splits in level_splits)])


def _split_gain(n_right, right_sum, count, total):
    """Return a split's reduction in squared error, regularizing each leaf with a pseudo-count of 1."""
    left_sum = total - right_sum
    score = right_sum * right_sum / (n_right + 1) + left_sum * left_sum / (
        count - n_right + 1
    )
    return score - total * total / (count + 1)


def _leaf_value(total, count, params: BoostingParams) -> Column | np.ndarray:
    return total / (count + 1) * params.learning_rate


def _find_best_splits(assigned: DataFrame, min_leaf: int) -> DataFrame:
    """Return the `fact` with the highest positive `gain` per node, if any. Ties break by name."""
    train = assigned.where("residual IS NOT NULL")
    node_keys = ["account_id", "node"]

    def agg_residuals(df: DataFrame, keys: list[str], *output_cols: str) -> DataFrame:
        return (
            df.groupBy(keys)
            .agg(F.count("*"), F.sum("residual"))
            .toDF(*keys, *output_cols)
        )

    exploded = train.withColumn("fact", explode("facts"))
    by_feature = agg_residuals(exploded, [*node_keys, "fact"], "yes", "yes_total")
    return (
        skew_join(
            disable_broadcast(by_feature),
            agg_residuals(train, node_keys, "size", "total"),
            *node_keys,
        )
        .withColumn(
            "gain", _split_gain(*map(col, ("yes", "yes_total", "size", "total")))
        )
        .where(f"gain > 0 AND least(yes, size - yes) >= {min_leaf:d}")
        .groupBy(node_keys)
        .agg(expr("min(struct(-gain, fact)).fact AS fact"), expr("max(gain) AS gain"))
    )


def _fit_account_trees(games: pa.Table, params: BoostingParams) -> pa.Table:
    feature_lists = games["facts"].combine_chunks()
    features = feature_lists.flatten()
    rows = pc.list_parent_indices(feature_lists).to_numpy()
    # Index 0 is an empty sentinel feature that no game has. Nodes use it when no split helps.
    names = pa.concat_arrays([pa.array([""], features.type), features.unique().sort()])
    codes = pc.index_in(features, names).to_numpy()
    is_train = pc.equal(games["split"], "train").to_numpy()
    target = np.rint(games["personal_rating"].to_numpy() * _FIXED_POINT_SCALE)
    pred = np.full(len(games), np.rint(target[is_train].mean()))
    level_splits = []
    for _ in range(params.trees):
        weights, node = (is_train, np.where(is_train, target - pred, 0)), np.zeros(
            len(games), int
        )
        for n_nodes in 2 ** np.arange(params.max_depth):
            bin_idx, n_bins = node[rows] * len(names) + codes, n_nodes * len(names)
            histograms = [np.bincount(bin_idx, w[rows], n_bins) for w in weights]
            n_right, right_sum = np.reshape(histograms, (2, n_nodes, len(names)))
            count, total = (np.bincount(node, w, n_nodes)[:, None] for w in weights)
            is_valid = np.minimum(n_right, count - n_right) >= params.min_leaf
            gain = _split_gain(n_right, right_sum, count, total) * is_valid
            best = gain.argmax(axis=1)
            level_splits.append((best, gain.max(axis=1)))
            node = 2 * node + np.bincount(
                rows[codes == best[node[rows]]], minlength=len(games)
            )
        count, total = (np.bincount(node, w) for w in weights)
        pred += np.rint(_leaf_value(total, count, params))[node]
    best, gain = map(np.concatenate, zip(*level_splits))
    account_ids = pa.repeat(games["account_id"][0], len(best))
    splits = pa.table(
        {"account_id": account_ids, "fact": names.take(best), "gain": gain}
    )
    scored = games.append_column("pred", [pred / _FIXED_POINT_SCALE]).select(
        SCORED_COLUMNS
    )
    tables = [_FIT_RESULT_SCHEMA.empty_table(), scored, splits.filter(gain > 0)]
    return pa.concat_tables(tables, promote_options="default")
