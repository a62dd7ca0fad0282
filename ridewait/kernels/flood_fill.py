"""Flood fill for imputing the empty cells of a single map."""

import numpy as np
import pandas as pd


def fill_map(observed: pd.DataFrame, num_rows: int, num_cols: int) -> pd.DataFrame:
    """Fill in ``avg_eta`` for every zone, breadth-first from the ``observed`` zones.

    An empty zone gets the mean of the filled zones that share an edge with it. ``fill_round``
    is its Manhattan distance from the nearest observed zone.
    """
    values = np.zeros((num_rows, num_cols))
    distance = np.full((num_rows, num_cols), -1)
    cells = np.divmod(observed["zone"].to_numpy(), num_cols)
    values[cells], distance[cells] = observed["avg_eta"], 0

    for step in range(1, num_rows + num_cols):
        filled_neighbours = _sum_of_neighbours((distance >= 0).astype(int))
        frontier = (distance < 0) & (filled_neighbours > 0)
        if not frontier.any():
            break
        values[frontier] = (
            _sum_of_neighbours(values)[frontier] / filled_neighbours[frontier]
        )
        distance[frontier] = step
    return pd.DataFrame(
        {
            "zone": np.arange(values.size),
            "avg_eta": values.ravel(),
            "fill_round": distance.ravel(),
        }
    )


def _sum_of_neighbours(cells: np.ndarray) -> np.ndarray:
    padded = np.pad(cells, 1)
    return padded[:-2, 1:-1] + padded[2:, 1:-1] + padded[1:-1, :-2] + padded[1:-1, 2:]
