"""Shortest paths between zones, weighted by travel time."""

import numpy as np
import pandas as pd


def fastest_chains(links: pd.DataFrame) -> pd.DataFrame:
    """Compute the shortest time from each origin in the group's ``share`` to other reachable zones.

    Uses Bellman-Ford: iteration *n* finds the shortest paths of at most *n* links, so the last
    iteration that improves a zone's time gives the minimum link count among its fastest paths.
    """
    zones, endpoints = np.unique(
        links[["from_zone", "to_zone"]].to_numpy(), return_inverse=True
    )
    src, dst = endpoints.reshape(-1, 2).T
    costs = links["p50_seconds"].to_numpy()
    origins = np.arange(links["share"].iat[0], len(zones), links["shares"].iat[0])
    seconds = np.full((len(origins), len(zones)), np.inf)
    link_counts = np.zeros(seconds.shape, np.int32)

    for origin, dist, hops in zip(origins, seconds, link_counts):
        dist[origin], path_length = 0, 0
        improved = dist == 0
        while len(active_links := np.flatnonzero(improved[src])):
            prev_dist = dist.copy()
            path_length = path_length + 1
            np.minimum.at(
                dist,
                dst[active_links],
                prev_dist[src[active_links]] + costs[active_links],
            )
            improved = dist < prev_dist
            hops[improved] = path_length

    reachable = np.nonzero(link_counts)
    return pd.DataFrame(
        {
            "from_zone": zones[origins[reachable[0]]],
            "to_zone": zones[reachable[1]],
            "fastest_seconds": seconds[reachable],
            "link_count": link_counts[reachable],
        }
    )
