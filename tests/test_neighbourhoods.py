"""Choosing balls for a long batch of queries."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from playlake.models import neighbourhoods
from playlake.models.neighbourhoods import BallIndex


@pytest.mark.parametrize(
    ("choose", "arguments"), [(BallIndex.first, 2), (BallIndex.further, 3)]
)
def test_a_long_batch_of_queries_needs_little_memory(choose, arguments):
    chance, size = np.random.default_rng(3), 10_000
    balls = BallIndex(
        chance.normal(size=(1024, 8)), chance.random(1024), np.full(1024, 24)
    )
    columns = (
        chance.normal(size=(size, 8)),
        chance.integers(1, 200, size),
        9 + chance.random(size),
    )
    columns = [pa.array(column.tolist()) for column in columns[:arguments]]
    # Without its decorator, the function runs here and not in a task.
    with patch.object(
        neighbourhoods.F, "arrow_udf", lambda _: lambda function: function
    ):
        tracemalloc.start()
        try:
            chosen, (_, peak) = choose(balls, *columns), tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        for row in (0, 255, 256, 5000, size - 1):
            assert (
                choose(balls, *(column[row : row + 1] for column in columns))[0]
                == chosen[row]
            )
    assert len(chosen) == size and len(chosen.flatten()) > size and peak < 32 << 20
