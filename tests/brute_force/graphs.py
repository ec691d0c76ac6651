"""Brute-force reference implementations of the term graph jobs."""

import itertools
from collections import defaultdict, deque
from functools import cached_property

import numpy as np

from tests.brute_force.findings import count_paths
from tests.brute_force.text import KINDS, group_by_key


def build_cooccurrence_edges(paragraphs):
    """Map each pair of nodes of different kinds to the paragraphs in which they co-occur."""
    return group_by_key(
        ((a, b), key)
        for key, nodes in paragraphs.items()
        for a, b in itertools.permutations(nodes, 2)
        if KINDS.index(a[0]) < KINDS.index(b[0])
    )


def build_adjacency(weighted_edges):
    graph = defaultdict(dict)
    for a, b, weight in weighted_edges:
        graph[a][b] = graph[b][a] = weight
    return dict(graph)


def shortest_path_lengths(graph, source):
    distances, queue = {source: 0}, deque([source])
    while queue:
        node = queue.popleft()
        for neighbour in graph[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def find_indirect_links(paragraphs):
    graph = build_adjacency(
        (a, b, count_paths(keys))
        for (a, b), keys in build_cooccurrence_edges(paragraphs).items()
    )
    intermediates = group_by_key(
        (
            (chemical[1], disease[1]),
            (-min(neighbours[chemical], neighbours[disease]), protein[1]),
        )
        for protein, neighbours in graph.items()
        if protein[0] == "protein"
        for chemical in neighbours
        if chemical[0] == "chemical"
        for disease in neighbours
        if disease[0] == "disease" and disease not in graph[chemical]
    )
    return [
        (*pair, len(group), -sum(weight for weight, _ in group), min(group)[1])
        for pair, group in intermediates.items()
    ]


class GraphJobs:
    @cached_property
    def term_pair_association(self):
        doc_freq = {
            node: count_paths(locations) for node, locations in self.places.items()
        }
        rows = []
        for (a, b), locations in build_cooccurrence_edges(self.nodes_by(2)).items():
            support = count_paths(locations)
            lift = support * len(self.year) / (doc_freq[a] * doc_freq[b])
            is_strong = support >= 2 and 50 * support >= doc_freq[a] + doc_freq[b]
            rows.append(
                (
                    *a,
                    *b,
                    len(locations),
                    support,
                    doc_freq[a],
                    doc_freq[b],
                    lift,
                    is_strong,
                )
            )
        return rows

    @cached_property
    def strong_graph(self):
        return build_adjacency(
            (row[:2], row[2:4], row[5]) for row in self.term_pair_association if row[9]
        )

    @cached_property
    def strong_distances(self):
        return {
            node: shortest_path_lengths(self.strong_graph, node)
            for node in self.strong_graph
        }

    @cached_property
    def hidden_links(self):
        return find_indirect_links(self.nodes_by(2))

    @cached_property
    def future_links(self):
        dated = {
            key: nodes
            for key, nodes in self.nodes_by(2).items()
            if self.year[key[0]] is not None
        }
        earlier = {
            key: nodes for key, nodes in dated.items() if self.year[key[0]] <= 2011
        }
        later_edges = build_cooccurrence_edges(
            {key: nodes for key, nodes in dated.items() if key not in earlier}
        )
        return [
            (c, d, n_proteins, (("chemical", c), ("disease", d)) in later_edges)
            for c, d, n_proteins, _, _ in find_indirect_links(earlier)
        ]

    @cached_property
    def term_triangles(self):
        graph = self.strong_graph
        return [
            (
                c[1],
                p[1],
                d[1],
                graph[c][p],
                graph[p][d],
                graph[c][d],
                self.articles_with_all[c[1], p[1], d[1]],
            )
            for c in graph
            for p, d in itertools.permutations(graph[c], 2)
            if (c[0], p[0], d[0]) == KINDS and d in graph[p]
        ]

    @cached_property
    def term_components(self):
        return [
            (
                *node,
                min(map(":".join, members)),
                len(members),
                len(self.strong_graph[node]),
            )
            for node, members in self.strong_distances.items()
        ]

    @cached_property
    def discovery_paths(self):
        graph = self.strong_graph
        distances = self.strong_distances
        return [
            (
                c[1],
                d[1],
                hops,
                min(
                    ":".join(next_hop)
                    for next_hop in graph[c]
                    if distances[next_hop][d] == hops - 1
                ),
            )
            for c in graph
            for d, hops in distances[c].items()
            if (c[0], d[0]) == ("chemical", "disease")
        ]

    @cached_property
    def term_pagerank(self):
        graph = build_adjacency(
            (row[:2], row[2:4], row[5]) for row in self.term_pair_association
        )
        index = {node: i for i, node in enumerate(graph)}
        weights = np.zeros((len(graph), len(graph)))
        for node, neighbours in graph.items():
            weights[index[node], [index[neighbour] for neighbour in neighbours]] = list(
                neighbours.values()
            )
        transition_matrix, scores = weights / weights.sum(axis=0), np.ones(
            len(graph)
        ) / len(graph)
        for _ in range(200 if graph else 0):
            scores = 0.15 / len(graph) + 0.85 * (transition_matrix @ scores)
        return [(*node, len(graph[node]), float(scores[index[node]])) for node in graph]
