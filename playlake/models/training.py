"""Shared training utilities for iterative MLlib estimators."""

import math
from collections.abc import Sequence
from typing import TypeVar

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

Fitted = TypeVar("Fitted", bound=Model)

# Estimators make many short passes over the data. Partitions should be large enough to justify
# the task scheduling overhead, and small enough to fit in memory.
_MIN_TASK_ROWS = 3_000
_MAX_TASK_ROWS = 250_000


def fit(
    estimator: Estimator[Fitted],
    examples: DataFrame,
    num_examples: int,
    keys: Sequence[str],
) -> Fitted:
    """Fit the estimator, partitioning and sorting by `keys` so that training is deterministic.

    Estimators scan their input several times before iterating, so it is cached during the fit.
    """
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(parallelism, math.ceil(num_examples / _MIN_TASK_ROWS))
    num_partitions = max(min_partitions, num_examples // _MAX_TASK_ROWS)
    examples = (
        examples.repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    try:
        return estimator.fit(examples)
    finally:
        examples.unpersist()
