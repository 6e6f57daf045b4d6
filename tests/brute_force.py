"""Brute-force reference implementations of the graph algorithms, for small inputs."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import permutations

import numpy as np

Graph = dict[int, set[int]]


def build_directed_graph(friend_lists: Sequence[tuple]) -> Graph:
    """Return the outgoing neighbours of every list owner and listed friend, excluding self-loops."""
    graph = defaultdict(set)
    for owner, friends in friend_lists:
        ids = set(friends or []) - {None}
        graph[owner] |= ids - {owner}
        for friend in ids:
            graph.setdefault(friend, set())
    return dict(graph)


def build_friendship_graph(friend_lists: Sequence[tuple]) -> Graph:
    graph = build_directed_graph(friend_lists)
    for user, friends in build_directed_graph(friend_lists).items():
        for friend in friends:
            graph[friend].add(user)
    return graph


def candidate_counts(friend_lists: Sequence[tuple]) -> dict[int, Counter]:
    graph = build_directed_graph(friend_lists)
    counts = defaultdict(Counter)
    for _, friends in friend_lists:
        for user, candidate in permutations(set(friends or []) - {None}, 2):
            if candidate not in graph[user]:
                counts[user][candidate] += 1
    return dict(counts)


def search(graph: Graph, source: int) -> tuple[dict[int, int], Counter]:
    """Return the distance and shortest-path count from ``source`` to each reachable user, in BFS order."""
    distances = {source: 0}
    path_counts = Counter({source: 1})
    queue = [source]
    for user in queue:
        for friend in graph.get(user, ()):
            if friend not in distances:
                distances[friend] = distances[user] + 1
                queue.append(friend)
            if distances[friend] == distances[user] + 1:
                path_counts[friend] += path_counts[user]
    return distances, path_counts


def components(graph: Graph) -> dict[int, int]:
    component_ids = {}
    for user in sorted(graph):
        if user not in component_ids:
            component_ids |= dict.fromkeys(search(graph, user)[0], user)
    return component_ids


def find_shortest_path(graph: Graph, start: int, end: int) -> tuple:
    distances, path_counts = search(graph, end)
    if start not in distances:
        return None, 0, None
    path = [start]
    while path[-1] != end:
        path.append(
            min(
                friend
                for friend in graph[path[-1]]
                if distances[friend] < distances[path[-1]]
            )
        )
    return distances[start], path_counts[start], ",".join(map(str, path))


def _all_pairs_bfs(graph: Graph) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the adjacency, distance (-1 if unreachable) and shortest-path count matrices."""
    index = {user: i for i, user in enumerate(graph)}
    adjacency = np.zeros((len(graph), len(graph)))
    for user, friends in graph.items():
        adjacency[index[user], [index[friend] for friend in friends]] = 1
    frontier = path_counts = np.eye(len(graph))
    distances = path_counts.astype(int) - 1
    while frontier.any():
        frontier = (frontier @ adjacency) * (distances < 0)
        distances[frontier > 0] = distances.max() + 1
        path_counts = path_counts + frontier
    return adjacency, distances, path_counts


def count_users_by_distance(graph: Graph) -> dict[int, Counter]:
    return {
        user: Counter(row.tolist())
        for user, row in zip(graph, _all_pairs_bfs(graph)[1], strict=True)
    }


def betweenness(graph: Graph) -> dict[int, float]:
    adjacency, distances, path_counts = _all_pairs_bfs(graph)
    dependencies = np.zeros_like(path_counts)
    for distance in range(distances.max(), 1, -1):
        contributions = (
            (distances == distance) * (1 + dependencies) / np.maximum(path_counts, 1)
        )
        dependencies += (
            (distances == distance - 1) * path_counts * (contributions @ adjacency)
        )
    return dict(
        zip(
            graph,
            dependencies.sum(axis=0) / (len(graph) * (len(graph) - 1)),
            strict=True,
        )
    )


def sparse_betweenness(graph: Graph) -> dict[int, float]:
    """Compute betweenness in single precision, 64 BFS sources at a time, for graphs too large for a dense matrix."""
    users = sorted(graph, key=lambda user: -len(graph[user]))
    index = {user: i for i, user in enumerate(users)}
    adjacency_lists = [[index[friend] for friend in graph[user]] for user in users]
    nth_friends = [
        np.array([friends[n] for friends in adjacency_lists if len(friends) > n])
        for n in range(len(adjacency_lists[0]))
    ]

    def sum_over_neighbours(values: np.ndarray) -> np.ndarray:
        sums = np.zeros_like(values)
        for friends in nth_friends:
            sums[: len(friends)] += values.take(friends, axis=0)
        return sums

    def accumulate_dependencies(first_source: int) -> np.ndarray:
        levels = [np.eye(len(users), 64, -first_source, np.float32)]
        is_unvisited = levels[0] == 0
        while (frontier := sum_over_neighbours(levels[-1]) * is_unvisited).any():
            is_unvisited &= frontier == 0
            levels.append(frontier)
        dependencies = np.zeros_like(frontier)
        for child_level, parent_level in zip(levels[:1:-1], levels[-2:0:-1]):
            dependencies += parent_level * sum_over_neighbours(
                (child_level > 0) * (1 + dependencies) / np.maximum(child_level, 1)
            )
        return dependencies.sum(axis=1, dtype=float)

    with ThreadPoolExecutor(8) as pool:
        totals = sum(pool.map(accumulate_dependencies, range(0, len(users), 64)))
    return dict(zip(users, totals / (len(users) * (len(users) - 1)), strict=True))


def core_numbers(graph: Graph) -> dict[int, int]:
    cores, remaining, k = {}, set(graph), 0
    while remaining:
        low_degree_users = {
            user for user in remaining if len(graph[user] & remaining) <= k
        }
        cores |= dict.fromkeys(low_degree_users, k)
        remaining -= low_degree_users
        k += not low_degree_users
    return cores


def truss(graph: Graph) -> list[tuple]:
    while True:
        pruned_graph = {
            a: {b for b in graph[a] if len(graph[a] & graph[b]) >= 2} for a in graph
        }
        if pruned_graph == graph:
            return sorted(
                (a, b, len(graph[a] & graph[b]))
                for a in graph
                for b in graph[a]
                if a < b
            )
        graph = pruned_graph


def propagate_labels(graph: Graph) -> dict[int, int]:
    labels = {user: user for user in graph}
    for _ in range(10):
        previous = dict(labels)
        for user, friends in graph.items():
            votes = Counter({previous[user]: 1})
            for friend in friends:
                votes[previous[friend]] += 1 + len(friends & graph[friend])
            labels[user] = min((-count, label) for label, count in votes.items())[1]
    return labels


def modularity(graph: Graph, community: dict[int, int]) -> float:
    total_degree = sum(map(len, graph.values()))
    internal_degree = sum(community[a] == community[b] for a in graph for b in graph[a])
    volumes = Counter(community[a] for a in graph for _ in graph[a])
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def _propagate_scores(graph: Graph, scores: dict[int, float]) -> dict[int, float]:
    incoming_scores = dict.fromkeys(graph, 0.0)
    for user, score in scores.items():
        for friend in graph[user]:
            incoming_scores[friend] += 0.85 * score / len(graph[user])
    return incoming_scores


def page_rank(graph: Graph) -> dict[int, float]:
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(20):
        teleport_mass = 0.15 + 0.85 * sum(
            scores[user] for user in graph if not graph[user]
        )
        scores = {
            user: score + teleport_mass / len(graph)
            for user, score in _propagate_scores(graph, scores).items()
        }
    return scores


def random_walk_scores(graph: Graph, source: int) -> dict[int, float]:
    scores = {source: 1.0}
    for _ in range(10):
        scores = _propagate_scores(graph, scores)
        scores[source] += 0.15
    return scores
