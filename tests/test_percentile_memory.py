"""Tests that percentile estimation keeps only one copy of a group's scores and weights in memory."""

import numpy as np
import pyarrow as pa

from crosswave.estimation import percentiles


def test_arrow_batches_are_released_as_they_are_consumed():
    retained_batch_counts = []
    baseline_bytes = pa.total_allocated_bytes()

    def generate_batches():
        for i in range(20):
            row = {
                "students": 2000,
                "scores": [float(i)] * 5,
                "weights": [None, *[i + 0.5] * 80],
            }
            batch = pa.RecordBatch.from_pylist([row] * 100)
            retained_batch_counts.append(
                (pa.total_allocated_bytes() - baseline_bytes) / batch.nbytes
            )
            yield batch

    scores, weights = percentiles._batches_to_matrices(generate_batches())
    np.testing.assert_array_equal(scores, [np.repeat(np.arange(20), 100)] * 5)
    np.testing.assert_array_equal(weights, [np.zeros(2000), *[scores[0] + 0.5] * 80])
    assert max(retained_batch_counts) < 6
