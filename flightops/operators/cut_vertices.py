"""Vertices whose loss splits a graph."""

from __future__ import annotations

import numpy as np


def cut_vertices(one: np.ndarray, two: np.ndarray) -> dict[int, int]:
    """For each vertex that holds its component together, how many vertices its loss cuts off.

    Edge i joins ``one[i]`` and ``two[i]``; edges are undirected and distinct. Without the
    vertex the rest of its component falls into parts; all but the largest are cut off.

    One depth-first walk finds, for each vertex, the earliest vertex that the part below it
    reaches by an edge. If that is no earlier than the parent, only the parent joins the
    part to the rest.
    """
    names, ends = np.unique(np.concatenate((one, two)), return_inverse=True)
    n, half = len(names), len(one)
    source, target = ends, np.concatenate((ends[half:], ends[:half]))
    order = np.argsort(source, kind="stable")
    target, first = target[order].tolist(), np.searchsorted(source[order], np.arange(n + 1)).tolist()
    seen, reach, size, parent = [-1] * n, [0] * n, [1] * n, [-1] * n
    following, parts, result, clock = first[:-1], {}, {}, 0
    for root in range(n):
        if seen[root] >= 0:
            continue
        seen[root] = reach[root] = clock
        clock += 1
        path, component = [root], [root]
        while path:
            at = path[-1]
            if following[at] < first[at + 1]:
                to = target[following[at]]
                following[at] += 1
                if seen[to] < 0:
                    parent[to], seen[to], reach[to] = at, clock, clock
                    clock += 1
                    path.append(to)
                    component.append(to)
                elif to != parent[at]:
                    reach[at] = min(reach[at], seen[to])
                continue
            path.pop()
            up = parent[at]
            if up >= 0:
                size[up] += size[at]
                reach[up] = min(reach[up], reach[at])
                if reach[at] >= seen[up]:
                    parts.setdefault(up, []).append(size[at])
        for vertex in component:
            below = parts.get(vertex, [])
            rest = len(component) - 1 - sum(below)
            pieces = [*below, rest] if rest else below
            if len(pieces) > 1:
                result[int(names[vertex])] = sum(pieces) - max(pieces)
    return result
