"""Sums that are too wide for column aggregates, computed with NumPy on Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def sum_over_batches(
    df: DataFrame, aggregate_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``aggregate_fn`` to each batch, passed as a matrix with NaN for null, and sum the results element-wise.

    The result must have the same shape for any batch size. Each partition yields a partial sum, which Spark combines.
    ``aggregate_fn`` should be a closure that depends only on NumPy, so executors do not need this package installed.
    """
    zero_value = aggregate_fn(np.empty((0, len(df.columns))))

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(
            (aggregate_fn(batch.to_numpy(float)) for batch in batches), zero_value
        )
        yield pd.DataFrame({"cell": np.arange(total.size), "total": total.ravel()})

    totals = dict(
        df.mapInPandas(aggregate_partition, "cell long, total double")
        .groupBy("cell")
        .sum("total")
        .collect()
    )
    return np.reshape(
        [totals.get(cell, 0.0) for cell in range(zero_value.size)], zero_value.shape
    )
