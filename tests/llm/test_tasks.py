"""Tests for the helpers that run NumPy inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyhouse.llm import tasks


def test_slice_texts_limits_size_without_splitting_texts():
    texts = ["a" * 5_000, None, *["b" * 100] * 20]
    batches = [
        batch.to_pylist() for batch in tasks.slice_texts(pa.array(texts), size=4_096)
    ]
    assert (
        sum(batches, []) == [text or "" for text in texts]
        and max(map(len, batches)) <= 4
    )


def test_tree_aggregation_counts_each_partition_once(spark, monkeypatch):
    monkeypatch.setattr(tasks, "SUM_FAN_IN", 2)
    size = tasks.SUM_BLOCK + 5

    def compute_histogram(batches) -> np.ndarray:
        return sum(
            np.bincount(batch["id"].to_numpy() % size, minlength=size)
            for batch in batches
        )

    assert (
        tasks.sum_over_partitions(
            spark.range(0, 3 * size, 1, 7), 7, compute_histogram, like=np.empty(size)
        )
        == 3
    ).all()
