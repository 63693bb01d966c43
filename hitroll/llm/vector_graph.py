"""A graph over unit vectors for approximate nearest-neighbour search.

Every vector is a node with directed edges to near and diverse others (Subramanya et
al., "DiskANN", NeurIPS 2019). A new node's neighbours are proposed by a greedy search
of the graph so far. Relaxed pruning then keeps the nearest of them and drops those
that an already kept one is clearly nearer to. A query walks the graph from one entry
node with a beam of the best nodes seen. All steps work on many vectors at a time.
"""

from __future__ import annotations

import numpy as np

#: Edges a pruned node keeps, and those it may gather before it is pruned again.
DEGREE, MOST_EDGES = 32, 48
#: A neighbour is dropped if a kept one is nearer to it by this factor than the node is.
RELAXED = 1.2
#: Nodes that a search keeps in view, and those it opens in one step.
BEAM, OPENED = 64, 4
#: Vectors searched for or added at a time.
TOGETHER = 256


def beam_search(x: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """For each query the nodes in view at the end, nearest first (-1 where there are fewer), and their squared distances."""
    n, rows = len(x), np.arange(len(queries))
    ids = np.full((len(queries), beam), -1)
    far = np.full(ids.shape, np.inf, np.float32)
    opened = np.ones(ids.shape, bool)
    seen = np.zeros((len(queries), n), bool)
    ids[:, 0], opened[:, 0], seen[:, entry] = entry, False, True
    far[:, 0] = 2 - 2 * queries @ x[entry]
    while True:
        fresh = ~opened
        fresh &= np.cumsum(fresh, axis=1) <= OPENED
        row, at = np.nonzero(fresh)
        if not len(row):
            return ids, far
        opened[row, at] = True
        near = edges[ids[row, at]]
        cell = (row[:, None] * n + near)[near >= 0]
        cell = np.unique(cell[~seen.ravel()[cell]])
        seen.ravel()[cell] = True
        row, node = cell // n, cell % n
        count = np.bincount(row, minlength=len(rows))
        width = int(count.max(initial=0))
        if not width:
            continue
        place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        new_ids = np.full((len(rows), width), -1)
        new_far = np.full(new_ids.shape, np.inf, np.float32)
        new_ids[row, place] = node
        new_far[row, place] = 2 - 2 * np.einsum("ij,ij->i", x[node], queries[row])
        both = np.concatenate((far, new_far), axis=1)
        best = np.argsort(both, axis=1, kind="stable")[:, :beam]
        far = np.take_along_axis(both, best, 1)
        ids = np.take_along_axis(np.concatenate((ids, new_ids), axis=1), best, 1)
        opened = np.take_along_axis(np.concatenate((opened, new_ids < 0), axis=1), best, 1)


def prune(x: np.ndarray, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
    """For each node ``DEGREE`` diverse ones of its candidates ``near`` (-1: none), nearest first."""
    vectors = x[near]
    far = 2 - 2 * np.einsum("bcd,bd->bc", vectors, x[nodes])
    far[(near < 0) | (near == nodes[:, None])] = np.inf
    order = np.argsort(far, axis=1)
    near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
    vectors = x[near]
    between = 2 - 2 * vectors @ vectors.transpose(0, 2, 1)
    open_ = np.isfinite(far)
    out = np.full((len(nodes), DEGREE), -1)
    rows = np.arange(len(nodes))
    for k in range(DEGREE):
        first = open_.argmax(axis=1)
        some = open_[rows, first]
        if not some.any():
            break
        out[some, k] = near[some, first[some]]
        open_ &= RELAXED**2 * between[rows, first] > far
        open_[rows, first] = False
    return out


def _link_back(x: np.ndarray, edges: np.ndarray, degree: np.ndarray, nodes: np.ndarray, chosen: np.ndarray) -> None:
    """Give every chosen neighbour an edge to the node that chose it; prune those that have too many."""
    source, target = np.repeat(nodes, DEGREE), chosen.ravel()
    order = np.argsort(target, kind="stable")[(target < 0).sum() :]
    source, target = source[order], target[order]
    to, start, count = np.unique(target, return_index=True, return_counts=True)
    nth = np.arange(len(target)) - np.repeat(start, count)
    fits = np.repeat(degree[to] + count <= MOST_EDGES, count)
    edges[target[fits], degree[target[fits]] + nth[fits]] = source[fits]
    over = degree[to] + count > MOST_EDGES
    degree[to[~over]] += count[~over]
    full, first, more = to[over], start[over], count[over]
    # Nodes with about as many new edges are pruned together, so that rows are about as wide.
    by_size = np.argsort(more)
    for i in range(0, len(full), TOGETHER):
        some = by_size[i : i + TOGETHER]
        widest = int(more[some].max())
        at = first[some][:, None] + np.arange(widest)
        new = np.where(np.arange(widest) < more[some][:, None], source[np.minimum(at, len(source) - 1)], -1)
        kept = prune(x, full[some], np.concatenate((edges[full[some]], new), axis=1))
        edges[full[some]] = -1
        edges[full[some], :DEGREE] = kept
        degree[full[some]] = (kept >= 0).sum(axis=1)


def build(x: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges (-1: none) and entry node of a graph over distinct unit vectors ``x``."""
    n = len(x)
    edges, degree = np.full((n, MOST_EDGES), -1), np.zeros(n, int)
    entry = int((x @ x.mean(axis=0)).argmax())
    order = np.random.default_rng(0).permutation(n)
    order = np.concatenate(([entry], order[order != entry]))
    done = 1
    while done < n:
        # Early steps are small, as nodes that are added together don't see each other.
        nodes = order[done : done + min(TOGETHER, done)]
        near, _ = beam_search(x, edges, entry, x[nodes])
        chosen = prune(x, nodes, near)
        edges[nodes, :DEGREE] = chosen
        degree[nodes] = (chosen >= 0).sum(axis=1)
        _link_back(x, edges, degree, nodes, chosen)
        done += len(nodes)
    return edges, entry
