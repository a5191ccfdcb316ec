"""Splitting ratings into the overall mean, each rater's harshness and each game's merit.

The offsets minimize the squared error of `mean + account offset + game offset` plus a penalty on
the squared offsets, which pulls small samples towards the mean. There is one unknown per account
and game, so all of them stay in DataFrames; only a few sums per step come back from the cluster.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from playlake.skew import skew_join
from playlake.sources.scratch import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)

L2_PENALTY = 5.0
TOLERANCE = 1e-7


@dataclass(frozen=True)
class RatingOffsets:
    """The ratings' mean and range, and the `offset` of every rated game and rating account."""

    mean: float
    lowest: float | None
    highest: float | None
    games: DataFrame
    accounts: DataFrame


def fit_offsets(
    ratings: DataFrame, penalty: float = L2_PENALTY, tolerance: float = TOLERANCE
) -> RatingOffsets:
    """Fit the offsets until every game's is provably within `tolerance` of the minimum.

    Given the games' offsets, the best ones for the accounts follow directly. Substituting them
    leaves a positive definite system in the games alone, which conjugate gradients solve in far
    fewer passes over the ratings than alternating between accounts and games would take.
    """
    ratings, totals = materialize_with_metrics(
        ratings.select("account_id", "igdb_id", "personal_rating"),
        mean="coalesce(avg(personal_rating), 0)",
        lowest="min(personal_rating)",
        highest="max(personal_rating)",
    )
    ratings = ratings.withColumn("centred", col("personal_rating") - totals["mean"])

    def account_means(rows: DataFrame, value: str) -> DataFrame:
        shrunk = F.sum(expr(value)) / (count("*") + penalty)
        return rows.groupBy("account_id").agg(shrunk.alias("offset"))

    def absorbed(game_values: DataFrame) -> DataFrame:
        """Per rating, how much of the games' values its account's offset would take over."""
        spread = skew_join(ratings, game_values, "igdb_id", how="inner")
        return skew_join(
            ratings, account_means(spread, "value"), "account_id", how="inner"
        )

    games = (
        skew_join(ratings, account_means(ratings, "centred"), "account_id", how="inner")
        .groupBy("igdb_id")
        .agg(
            (count("*") + penalty).alias("diagonal"),
            expr("sum(centred - offset) AS residual"),
        )
    )
    # Each row's diagonal exceeds the rest of the row by at least the penalty, so no offset is
    # further from the solution than the largest residual divided by the penalty.
    solution = _solve_conjugate_gradient(
        games, absorbed, max_residual=tolerance * penalty
    )
    plain = ratings.groupBy("igdb_id").agg(
        expr("count(*) AS rating_count"), expr("avg(personal_rating) AS mean_rating")
    )
    accounts = account_means(
        skew_join(ratings, solution, "igdb_id"), "centred - offset"
    )
    return RatingOffsets(
        **totals, games=plain.join(solution, "igdb_id"), accounts=accounts
    )


def _solve_conjugate_gradient(
    games: DataFrame, absorbed: Callable[[DataFrame], DataFrame], max_residual: float
) -> DataFrame:
    """Solve for each game's `offset`, with the diagonal as preconditioner.

    In the arrangement of Chronopoulos and Gear (1989) both inner products of a step are known at
    the same time, so a step is a single job.
    """
    stored = materialize(games)
    state = stored.selectExpr("*", "0D AS offset", "0D AS direction", "0D AS image")
    step = previous_energy = None
    while True:
        values = state.selectExpr("igdb_id", "residual / diagonal AS value")
        coupling = (
            absorbed(values).groupBy("igdb_id").agg(expr("sum(offset) AS coupling"))
        )
        state, sums = materialize_with_metrics(
            state.join(coupling, "igdb_id"),
            worst="max(abs(residual))",
            energy="sum(residual * residual / diagonal)",
            curvature="sum((residual - coupling) * residual / diagonal)",
        )
        release_materialized(stored)
        stored = state
        if not (sums["worst"] or 0.0) > max_residual:
            return state.select("igdb_id", "offset")
        energy = sums["energy"]
        curvature = sums["curvature"]
        momentum = energy / previous_energy if step else 0.0
        step = energy / (curvature - momentum * energy / step if step else curvature)
        previous_energy = energy
        state = state.selectExpr(
            "igdb_id",
            "diagonal",
            "offset",
            "residual",
            f"residual / diagonal + {momentum!r}D * direction AS direction",
            f"residual - coupling + {momentum!r}D * image AS image",
        ).withColumns(
            {
                "offset": expr(f"offset + {step!r}D * direction"),
                "residual": expr(f"residual - {step!r}D * image"),
            }
        )
