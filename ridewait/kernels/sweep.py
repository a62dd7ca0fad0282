"""Sweep-line wait statistics for a short block of consecutive time buckets in one zone."""

import numpy as np
import pandas as pd


def sweep_block(waits: pd.DataFrame, quantile: float) -> pd.DataFrame:
    """Compute the count, mean and a percentile of remaining waits (in buckets) per ``time_bucket``.

    Each input row counts the ``pickups`` in bucket ``end`` whose riders are waiting from bucket
    ``first`` through bucket ``last`` of this block.
    """
    first, last, pickups = (
        waits[name].to_numpy() for name in ("first", "last", "pickups")
    )
    buckets = np.arange(first.min(), last.max() + 2)
    end_buckets, end_indices = np.unique(waits["end"], return_inverse=True)

    deltas = np.zeros((len(buckets), len(end_buckets)), dtype=np.int64)
    np.add.at(deltas, (first - buckets[0], end_indices), pickups)
    np.add.at(deltas, (last + 1 - buckets[0], end_indices), -pickups)
    riders = deltas.cumsum(axis=0)
    has_riders = riders.any(axis=1)
    buckets, riders = buckets[has_riders], riders[has_riders]

    cumulative_riders = riders.cumsum(axis=1)
    count = cumulative_riders[:, -1]
    rank = quantile * (count - 1)
    lower, upper = (
        end_buckets[(cumulative_riders <= round_fn(rank)[:, None]).sum(axis=1)]
        - buckets
        for round_fn in (np.floor, np.ceil)
    )
    return pd.DataFrame(
        {
            "time_bucket": buckets,
            "ride_count": count,
            "mean": (riders @ end_buckets - count * buckets) / count,
            "percentile": lower + (upper - lower) * (rank % 1),
        }
    )
