"""Robust-pruned search graphs over the vectors of one shard.

Each node keeps edges to near neighbours in different directions: a candidate is dropped when a kept
neighbour is closer to it than the node itself, by a factor ``RELAXED``. Greedy search from the most
central node then reaches the neighbourhood of any query. Many queries walk the graph in step, so
that the work is done in whole arrays. Distances are squared Euclidean ones.
"""

from __future__ import annotations

import numpy as np

DEGREE = 32  # edges of a node
BEAM = 64  # best nodes that a search keeps
RELAXED = 1.2
SPREAD = 2.0  # a range search follows nodes up to this many times its squared radius
TOGETHER = 256  # queries that walk in step
FIRST = 128  # nodes that are linked by comparing all of them

NONE = -1


def medoid(points: np.ndarray) -> int:
    """The point nearest to the mean."""
    return int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())


def beam_search(points: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, beam: int = BEAM):
    """The nodes found nearest to each query, nearest first, and their distances."""
    found, near = [], []
    for at in range(0, len(queries), TOGETHER):
        nodes, distances = _search_together(points, edges, entry, queries[at:at + TOGETHER], beam)
        found.append(nodes)
        near.append(distances)
    return np.concatenate(found), np.concatenate(near)


def _search_together(points, edges, entry, queries, beam):
    n = len(queries)
    nodes = np.full((n, beam), NONE, np.int32)
    distances = np.full((n, beam), np.inf, np.float32)
    walked = np.ones((n, beam), bool)  # nodes whose edges were followed, and empty places
    seen = np.zeros((n, len(points)), bool)
    nodes[:, 0], walked[:, 0], seen[:, entry] = entry, False, True
    distances[:, 0] = ((queries - points[entry]) ** 2).sum(axis=1)
    active = np.arange(n)
    while len(active):
        place = (~walked[active]).argmax(axis=1)  # the beam is sorted, so the first is the nearest
        walked[active, place] = True
        reached = edges[nodes[active, place]]
        new = (reached != NONE) & ~seen[active[:, None], reached]
        row, column = np.nonzero(new)
        target = reached[row, column]
        seen[active[row], target] = True
        step = np.full(reached.shape, np.inf, np.float32)
        step[row, column] = ((points[target] - queries[active[row]]) ** 2).sum(axis=1)
        every = np.concatenate([distances[active], step], axis=1)
        order = np.argsort(every, axis=1, kind="stable")[:, :beam]
        distances[active] = np.take_along_axis(every, order, axis=1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], reached], axis=1), order, axis=1)
        walked[active] = np.take_along_axis(np.concatenate([walked[active], ~new], axis=1), order, axis=1)
        active = active[~walked[active].all(axis=1)]
    nodes[np.isinf(distances)] = NONE
    return nodes, distances


def prune(points: np.ndarray, of: np.ndarray, candidates: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """Edges for the nodes ``of``, chosen among the candidates in each one's row."""
    out = np.full((len(of), degree), NONE, np.int32)
    for at in range(0, len(of), TOGETHER):
        rows = slice(at, at + TOGETHER)
        nodes, own = candidates[rows], of[rows]
        place = np.arange(len(own))
        vectors = points[nodes]
        distances = ((vectors - points[own][:, None]) ** 2).sum(axis=2)
        distances[(nodes == NONE) | (nodes == own[:, None])] = np.inf
        left = distances.copy()
        for k in range(degree):
            best = left.argmin(axis=1)
            live = np.isfinite(left[place, best])
            if not live.any():
                break
            out[rows][live, k] = nodes[place, best][live]
            between = ((vectors - vectors[place, best][:, None]) ** 2).sum(axis=2)
            left[RELAXED * between <= distances] = np.inf
            left[nodes == nodes[place, best][:, None]] = np.inf
    return out


def build(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM, seed: int = 0) -> tuple[np.ndarray, int]:
    """Edges of each point, and the point where searches enter.

    Points join in batches that double in size. Each searches the graph so far for its neighbours,
    and the nodes it chose link back to it. Of points that coincide only the first joins; the others
    hang on it in a tree, since pruning would leave some of them without an edge to them.
    """
    points = np.ascontiguousarray(points, np.float32)
    _, first, same = np.unique(points + np.float32(0), axis=0, return_index=True, return_inverse=True)
    if len(first) < len(points):
        first = np.sort(first).astype(np.int32)
        inner, entry = build(points[first], degree, beam, seed)
        edges = np.full((len(points), degree), NONE, np.int32)
        edges[first] = np.where(inner != NONE, first[inner], NONE)
        return np.concatenate([edges, trees(same.ravel())], axis=1), int(first[entry])
    n, entry = len(points), medoid(points)
    edges = np.full((n, degree), NONE, np.int32)
    order = np.random.default_rng(seed).permutation(n).astype(np.int32)
    order = np.concatenate([[entry], order[order != entry]]).astype(np.int32)
    first = order[:FIRST]
    edges[first] = prune(points, first, np.tile(first, (len(first), 1)), degree)
    done = len(first)
    while done < n:
        batch = order[done:2 * done]
        found, _ = beam_search(points, edges, entry, points[batch], beam)
        edges[batch] = prune(points, batch, found, degree)
        link_back(points, edges, batch)
        done += len(batch)
    return edges, entry


def trees(groups: np.ndarray) -> np.ndarray:
    """Edges of each node to its parent and two children in a binary tree of its group.

    The first node of a group is the root.
    """
    order = np.argsort(groups, kind="stable").astype(np.int32)
    _, start, count = np.unique(groups[order], return_index=True, return_counts=True)
    start, count = np.repeat(start, count), np.repeat(count, count)
    place = np.arange(len(order)) - start
    out = np.full((len(order), 3), NONE, np.int32)
    for k, other in enumerate(((place + 1) // 2 - 1, 2 * place + 1, 2 * place + 2)):
        there = (other >= 0) & (other < count)
        out[order[there], k] = order[(start + other)[there]]
    return out


def link_back(points: np.ndarray, edges: np.ndarray, batch: np.ndarray) -> None:
    """Add edges to the batch from the nodes it has edges to, and prune those with too many."""
    degree = edges.shape[1]
    row, column = np.nonzero(edges[batch] != NONE)
    target, source = edges[batch][row, column], batch[row]
    order = np.argsort(target, kind="stable")
    target, source = target[order], source[order]
    nodes, start, count = np.unique(target, return_index=True, return_counts=True)
    for lo in range(0, len(nodes), TOGETHER):
        part = slice(lo, lo + TOGETHER)
        wide = np.full((len(nodes[part]), count[part].max()), NONE, np.int32)
        which = np.repeat(np.arange(len(wide)), count[part])
        place = np.arange(count[part].sum()) - np.repeat(np.cumsum(count[part]) - count[part], count[part])
        wide[which, place] = source[np.repeat(start[part], count[part]) + place]
        edges[nodes[part]] = prune(points, nodes[part], np.concatenate([edges[nodes[part]], wide], axis=1), degree)


def in_range(points: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, radius: float,
             beam: int = BEAM // 2):
    """All nodes found within ``radius`` (squared) of each query, as pairs ``(query, node)`` in batches.

    A beam search reaches the query's surroundings. From there the search spreads along the edges
    of every node within ``SPREAD`` times the range, until it meets no new one.
    """
    for at in range(0, len(queries), TOGETHER):
        some = queries[at:at + TOGETHER]
        nodes, distances = _search_together(points, edges, entry, some, beam)
        seen = np.zeros((len(some), len(points)), bool)
        row, column = np.nonzero(distances <= SPREAD * radius)
        node, near = nodes[row, column], distances[row, column] <= radius
        seen[row, node] = True
        pairs = [(row[near], node[near])]
        while len(row):
            reached = edges[node]
            again = np.repeat(row, edges.shape[1])
            flat = reached.ravel()
            new = flat != NONE
            new[new] = ~seen[again[new], flat[new]]
            key = np.unique(again[new].astype(np.int64) * len(points) + flat[new])
            row, node = key // len(points), key % len(points)
            seen[row, node] = True
            distance = ((points[node] - some[row]) ** 2).sum(axis=1)
            near, spread = distance <= radius, distance <= SPREAD * radius
            pairs.append((row[near], node[near]))
            row, node = row[spread], node[spread]
        yield np.concatenate([r for r, _ in pairs]) + at, np.concatenate([x for _, x in pairs])
