"""Union-find for the connected components of one block of a graph."""

import pandas as pd


def smallest_connected(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node (``member``) in ``edges`` to the ``smallest`` id in its component."""
    parent: dict[int, int] = {}

    def find_root(member: int) -> int:
        while parent.setdefault(member, member) != member:
            parent[member] = parent[parent[member]]
            member = parent[member]
        return member

    for left, right in zip(edges["left"].tolist(), edges["right"].tolist()):
        min_root, max_root = sorted((find_root(left), find_root(right)))
        parent[max_root] = min_root
    members = list(parent)
    return pd.DataFrame(
        {"member": members, "smallest": [find_root(member) for member in members]}
    )
