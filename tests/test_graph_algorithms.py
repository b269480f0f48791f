"""Compare the graph algorithms with reference implementations in plain Python."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from stayflow.graph import communities, structure, walks
from stayflow.graph.model import Graph
from stayflow.queries import graph as graph_jobs
from stayflow.queries.inputs_sql import CURRENT_CTES
from stayflow.scratch import materialize
from tests.comparison import assert_same_rows, rows_of, sql_rows
from tests.samples import make_df, make_links_df, generate_random_edges


def build_adjacency(edges) -> dict:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    return dict(neighbours)


def distances(neighbours: dict, start) -> dict:
    hops, queue = {start: 0}, [start]
    for vertex in queue:
        for neighbour in neighbours[vertex]:
            if neighbour not in hops:
                hops[neighbour] = hops[vertex] + 1
                queue.append(neighbour)
    return hops


def is_listing(vertex) -> bool:
    return isinstance(vertex, int)


def label_vertex(vertex) -> tuple[str, str]:
    return (
        vertex
        if isinstance(vertex, tuple)
        else ("Listing" if is_listing(vertex) else "Guest", str(vertex))
    )


def expected_components(links) -> list[tuple]:
    neighbours, component_stats = build_adjacency(links), {}
    for start in filter(is_listing, neighbours):
        if start not in component_stats:
            reachable = distances(neighbours, start)
            listings = list(filter(is_listing, reachable))
            component_stats |= dict.fromkeys(
                listings, (min(listings), len(listings), len(reachable) - len(listings))
            )
    return [(listing, *stats) for listing, stats in component_stats.items()]


def expected_hops(links, listing_hosts, start) -> list[tuple]:
    neighbours = build_adjacency(
        [*links, *((listing, ("Host", str(host))) for listing, host in listing_hosts)]
    )
    hops = distances(neighbours, start) if start in neighbours else {}
    return [(*label_vertex(vertex), hops.get(vertex)) for vertex in neighbours]


def expected_k_core(links, k: int) -> list[tuple]:
    neighbours = build_adjacency(links)
    core = set(neighbours)
    while low_degree_vertices := {
        vertex for vertex in core if len(neighbours[vertex] & core) < k
    }:
        core -= low_degree_vertices
    return [
        (*label_vertex(vertex), len(neighbours[vertex] & core), len(neighbours[vertex]))
        for vertex in core
    ]


def compute_random_walk_scores(
    neighbours: dict, restart_weights: dict, steps: int
) -> dict:
    scores = restart_weights
    for _ in range(steps):
        contributions = {
            vertex: scores.get(vertex, 0.0) / len(adjacent)
            for vertex, adjacent in neighbours.items()
        }
        scores = {
            vertex: 0.15 * restart_weights.get(vertex, 0.0)
            + 0.85 * sum(map(contributions.get, adjacent))
            for vertex, adjacent in neighbours.items()
        }
    return {vertex: score for vertex, score in scores.items() if is_listing(vertex)}


def expected_pagerank(links, steps: int) -> list[tuple]:
    neighbours = build_adjacency(links)
    scores = compute_random_walk_scores(
        neighbours, dict.fromkeys(neighbours, 1 / len(neighbours)), steps
    )
    return [
        (listing, len(neighbours[listing]), score) for listing, score in scores.items()
    ]


def expected_random_walk(links, target: int, steps: int) -> list[tuple]:
    neighbours = build_adjacency(links)
    scores = compute_random_walk_scores(neighbours, {target: 1.0}, steps)
    hops = distances(neighbours, target)
    return [
        (listing, score, len(neighbours[listing] & neighbours[target]))
        for listing, score in scores.items()
        if 0 < hops.get(listing, 0) <= steps
    ]


def build_chain_edges(listings: list[int]) -> set[tuple[str, int]]:
    return {
        (f"after {src}", listing)
        for src, dst in zip(listings, listings[1:])
        for listing in (src, dst)
    }


def compute_modularity(weights: dict, membership: dict) -> float:
    total_weight = sum(weights.values())
    volumes = Counter()
    for pair, weight in weights.items():
        for listing in pair:
            volumes[membership[listing]] += weight
    internal_weight = sum(
        weight
        for (src, dst), weight in weights.items()
        if membership[src] == membership[dst]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


@pytest.fixture(scope="module")
def market(small_dir):
    """Return the guest-listing links, listing-host pairs and busiest listing ID from the marketplace tables."""
    queries = (
        "FROM links",
        "SELECT DISTINCT listing_id, host_id FROM wide WHERE host_id NOT NULL",
        "FROM busiest",
    )
    links, listing_hosts, [(busiest_id,)] = (
        sql_rows(f"{CURRENT_CTES} {query}", small_dir) for query in queries
    )
    return links, listing_hosts, busiest_id


def test_components_job(spark, small_dir, market):
    assert_same_rows(
        rows_of(graph_jobs.graph_components(spark, small_dir)),
        expected_components(market[0]),
    )


def test_hop_distances_job(spark, small_dir, market):
    assert_same_rows(
        rows_of(graph_jobs.graph_hop_distances(spark, small_dir)),
        expected_hops(*market),
    )


def test_dense_core_job(spark, small_dir, market):
    assert_same_rows(
        rows_of(graph_jobs.graph_dense_core(spark, small_dir)),
        expected_k_core(market[0], 5),
    )


def test_pagerank_job(spark, small_dir, market):
    assert_same_rows(
        rows_of(graph_jobs.listing_pagerank(spark, small_dir)),
        expected_pagerank(market[0], 20),
    )


def test_random_walk_job(spark, small_dir, market):
    links, _, busiest_id = market
    assert_same_rows(
        rows_of(graph_jobs.recommend_by_random_walk(spark, small_dir)),
        expected_random_walk(links, busiest_id, 20),
    )


def test_components_handle_long_paths_and_isolated_listings(spark):
    links = (
        build_chain_edges(list(range(100, 160)))
        | build_chain_edges([-1, 2**63 - 1, -(2**63)])
        | {
            ("", 0),
            ("alone", 0),
            ("third", 0),
            ("7", 7),
        }
    )
    assert_same_rows(
        rows_of(structure.components(make_links_df(spark, links))),
        expected_components(links),
    )


@pytest.mark.parametrize("start", [1, 404])
def test_hop_distances_traverse_hosts_and_distinguish_vertex_labels(spark, start):
    links = {("1", 1), ("1", 2), ("3", 3), ("9", 9)}
    listing_hosts = [(2, 1), (3, 1), (9, 3)]
    graph = Graph(
        None,
        None,
        None,
        make_links_df(spark, links),
        make_df(spark, listing_hosts, "listing_id long, host_id long"),
    )
    assert_same_rows(
        rows_of(structure.compute_hop_distances(graph, start)),
        expected_hops(links, listing_hosts, start),
    )


@pytest.mark.parametrize("k", [1, 2, 50])
def test_k_core_iteratively_prunes_low_degree_vertices(spark, k):
    links = (
        build_chain_edges([1, 2, 3, 1])
        | {("tail", 3), ("tail", 4)}
        | build_chain_edges([4, 5, 6])
    )
    assert_same_rows(
        rows_of(structure.compute_k_core(make_links_df(spark, links), k)),
        expected_k_core(links, k),
    )


@pytest.mark.parametrize("steps", [3, 4])
def test_random_walks_match_reference_with_split_adjacency_lists(spark, steps):
    links = (
        generate_random_edges(seed=1)
        | build_chain_edges([5, 101, 102, 103])
        | {("islander", 200)}
    )
    links_df = materialize(make_links_df(spark, links))
    assert_same_rows(
        rows_of(walks.listing_pagerank(links_df, steps, edges_per_slice=4)),
        expected_pagerank(links, steps),
    )
    assert_same_rows(
        rows_of(
            walks.find_related_by_random_walk(links_df, 5, steps, edges_per_slice=4)
        ),
        expected_random_walk(links, 5, steps),
    )


def test_planted_communities_are_recovered_regardless_of_partitioning(spark):
    ids = random.Random(0).sample(range(1000), 32)
    cliques = [ids[start : start + 8] for start in range(0, 32, 8)]
    links = {
        (f"{clique[0]} {guest}", listing)
        for clique in cliques
        for guest in range(3)
        for listing in clique
    }
    links |= {
        (guest, clique[0])
        for guest in ("bridge", "second bridge")
        for clique in cliques[:2]
    }
    links |= {("once", 2000), ("once", ids[0])}
    links_df = materialize(make_links_df(spark, links).repartition(5))
    result_df = communities.listing_communities(links_df).select(
        "listing_id", "community_id", "community_size"
    )
    assert_same_rows(
        rows_of(result_df),
        [(listing, min(clique), 8) for clique in cliques for listing in clique],
    )


def test_communities_merge_until_modularity_stops_improving(spark):
    # On a path graph, the optimal community size is about sqrt(n), and each level can only merge close neighbours.
    ids = random.Random(0).sample(range(10**6), 2500)
    weights = {tuple(sorted(pair)): 2 for pair in zip(ids, ids[1:])}
    links = {
        (f"{pair} {guest}", listing)
        for pair in weights
        for guest in range(2)
        for listing in pair
    }
    result_df = communities.listing_communities(
        materialize(make_links_df(spark, links))
    )
    max_modularity = 1 - 2 / 50
    assert (
        compute_modularity(
            weights, dict(rows_of(result_df.select("listing_id", "community_id")))
        )
        > max_modularity - 0.005
    )


def test_marketplace_communities_have_high_modularity(spark, medium_dir):
    baskets = build_adjacency(sql_rows(f"{CURRENT_CTES} FROM links", medium_dir))
    pair_counts = Counter(
        pair
        for guest, basket in baskets.items()
        if not is_listing(guest)
        for pair in combinations(sorted(basket), 2)
    )
    weights = {pair: count for pair, count in pair_counts.items() if count >= 2}
    neighbours = build_adjacency(weights)

    rows = rows_of(graph_jobs.listing_communities(spark, medium_dir))
    membership = {listing: community_id for listing, community_id, _, _ in rows}
    assert len(rows) == len(neighbours)
    assert compute_modularity(weights, membership) > 0.7
    reachable = {
        community_id: distances(neighbours, community_id)
        for community_id in set(membership.values())
    }
    sizes = Counter(membership.values())
    for listing, community_id, size, link_weight in rows:
        assert (
            membership[community_id] == community_id <= listing
            and listing in reachable[community_id]
            and size == sizes[community_id]
        )
        assert link_weight == sum(
            weights[min(listing, other), max(listing, other)]
            for other in neighbours[listing]
        )
