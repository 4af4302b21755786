"""Test the shared task execution helpers."""

import numpy as np

from martwright.llm.frames import VECTOR_CHUNK_SIZE, sum_vectors


def test_sum_vectors_with_multilevel_tree_aggregation(spark):
    size = VECTOR_CHUNK_SIZE + 5

    def compute_histogram(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % size, minlength=size)
            for batch in batches
        )

    df = spark.range(0, 3 * size + 1, 1, 5)
    assert sum_vectors(df, compute_histogram, size, fan_in=2).tolist() == [4] + [3] * (
        size - 1
    )
