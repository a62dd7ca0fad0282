"""Minimum-cost rebalancing of cars between the zones of a single map."""

import numpy as np
import pandas as pd

_NO_PREDECESSOR = -1


def plan_moves(balances: pd.DataFrame, num_cols: int) -> pd.DataFrame:
    """Return the moves (``zone``, ``to_zone``, ``cars``) that bring every ``balance`` to zero.

    The balances must sum to zero. The plan minimizes the total Manhattan distance driven.
    """
    balances = balances.sort_values("zone")
    zones = balances["zone"].to_numpy()
    balance = balances["balance"].to_numpy()
    sources = zones[balance > 0]
    sinks = zones[balance < 0]
    row_distance = np.abs(sources[:, None] // num_cols - sinks // num_cols)
    col_distance = np.abs(sources[:, None] % num_cols - sinks % num_cols)

    flow = _min_cost_flow(
        balance[balance > 0], -balance[balance < 0], row_distance + col_distance
    )
    source_idx, sink_idx = flow.nonzero()
    return pd.DataFrame(
        {
            "zone": sources[source_idx],
            "to_zone": sinks[sink_idx],
            "cars": flow[source_idx, sink_idx],
        }
    )


def _min_cost_flow(
    supply: np.ndarray, demand: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Solve the transportation problem by successive shortest paths."""
    supply, demand = supply.copy(), demand.copy()
    flow = np.zeros(cost.shape, dtype=np.int64)
    while supply.any() and demand.any():
        distance, prev_source, prev_sink = _shortest_paths(supply > 0, flow > 0, cost)
        for sink in sorted(demand.nonzero()[0], key=distance.__getitem__):
            forward_edges, reverse_edges = [(prev_source[sink], sink)], []
            while (via_sink := prev_sink[forward_edges[-1][0]]) != _NO_PREDECESSOR:
                reverse_edges.append((forward_edges[-1][0], via_sink))
                forward_edges.append((prev_source[via_sink], via_sink))
            origin = forward_edges[-1][0]
            cars = min(
                supply[origin], demand[sink], *(flow[edge] for edge in reverse_edges)
            )
            supply[origin] -= cars
            demand[sink] -= cars
            for edge in forward_edges:
                flow[edge] += cars
            for edge in reverse_edges:
                flow[edge] -= cars
    return flow


def _shortest_paths(
    has_supply: np.ndarray, has_flow: np.ndarray, cost: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Bellman-Ford on the residual graph from all sources with remaining supply.

    Edges that carry flow can be traversed in reverse at negative cost. Returns the distance to each
    sink, each sink's predecessor source and each source's predecessor sink.
    """
    source_dist = np.where(has_supply, 0.0, np.inf)
    sink_dist = np.full(cost.shape[1], np.inf)
    prev_sink, prev_source = (np.full(size, _NO_PREDECESSOR) for size in cost.shape)
    reverse_cost = np.where(has_flow, -cost, np.inf)
    while _relax(sink_dist, prev_source, cost.T + source_dist):
        _relax(source_dist, prev_sink, reverse_cost + sink_dist)
    return sink_dist, prev_source, prev_sink


def _relax(
    distance: np.ndarray, predecessors: np.ndarray, candidates: np.ndarray
) -> bool:
    """Relax each node's incoming edges in place and return whether any distance improved."""
    best = candidates.min(axis=1)
    improved = best < distance
    distance[improved] = best[improved]
    predecessors[improved] = candidates[improved].argmin(axis=1)
    return bool(improved.any())
