"""Test network jobs against brute force, with and without events too large to expand into pairs."""

import random
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations, product

import numpy as np
import pytest

from fundlens.models.recommendations import best, generate_candidates
from fundlens.network import queries, reach
from fundlens.network.communities import detect_communities, publish_communities
from fundlens.network.graph import CoInvestmentGraph
from fundlens.network.influence import pagerank
from fundlens.network.overlap import similar_portfolios
from fundlens.session import temporary_settings
from fundlens.sources.store import Store
from tests.brute_force import find_connected_components, count_shared_events
from tests.comparison import assert_rows
from tests.samples import SCHEMAS, read_rows, make_stored_rows, table


def make_deals_from_events(events) -> list[dict]:
    """Build deal rows with one company and one funding event per list of investors."""
    return make_stored_rows(
        {"company_name": f"Company {i}", "investor": investor}
        for i, investors in enumerate(events)
        for investor in investors
    )


def names(prefix: str, numbers) -> list[str]:
    return [f"{prefix}{number}" for number in numbers]


MARKET = make_deals_from_events(
    [
        *(["hub", spoke] for spoke in names("spoke", range(30))),
        *(names("chain", (n, n + 1)) for n in range(18)),
        names("crowd", range(12)),
        names("crowd", range(12)),
        names("crowd", range(9, 20)),
        names("island", range(7)),
        ["spoke0", "chain0"],
        ["spoke1", "crowd0", "crowd0", None],
        ["crowd0", "crowd1", "crowd19"],
        ["pair0", "pair1"],
        ["alone"],
    ]
)


def reference_pagerank(deals) -> dict[str, tuple]:
    partners = count_shared_events(deals)
    weights = np.array([[partners[src][dst] for dst in partners] for src in partners])
    num_nodes = len(partners)
    coefficients = np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(num_nodes, 0.15 / num_nodes))
    return {
        name: (len(partners[name]), pytest.approx(score, rel=1e-3))
        for name, score in zip(partners, scores, strict=True)
    }


def reference_hops(deals, source) -> dict[str, tuple]:
    partners = count_shared_events(deals)
    visited = {source: (0, None)}
    frontier = [source]
    while frontier:
        next_frontier = []
        for investor in sorted(frontier):
            for partner in partners.get(investor, {}).keys() - visited.keys():
                visited[partner] = (visited[investor][0] + 1, investor)
                next_frontier.append(partner)
        frontier = next_frontier
    return visited


def index_by_investor(df) -> dict[str, tuple]:
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


@pytest.mark.parametrize("crowd_size", [5, 64])
def test_pagerank_matches_exact_solution(spark, no_broadcast, crowd_size):
    graph = CoInvestmentGraph(table(spark, SCHEMAS["companies"], MARKET), crowd_size)
    assert index_by_investor(pagerank(graph)) == reference_pagerank(MARKET)


def test_pagerank_on_sample_data(spark, medium_dir):
    expected = reference_pagerank(read_rows(medium_dir, "companies"))
    assert index_by_investor(queries.investor_pagerank(spark, medium_dir)) == expected


def test_large_event_is_not_expanded_into_pairwise_edges(spark):
    deals = table(
        spark,
        SCHEMAS["companies"],
        make_deals_from_events([names("backer", range(20_000))]),
    )
    graph = CoInvestmentGraph(deals)
    assert (graph.links.count(), graph.crowds.count()) == (0, 20_000)
    assert_rows(graph.partner_counts().select("partners").distinct(), [(19_999,)])
    assert_rows(graph.strengths().select("strength").distinct(), [(19_999,)])
    assert graph.meetings.count() == 1
    assert generate_candidates(deals, 5).count() == 0


def test_communities_are_independent_of_large_event_threshold(spark):
    def get_communities(crowd_size: int) -> dict:
        return index_by_investor(
            detect_communities(CoInvestmentGraph(deals, crowd_size), min_gain=0.15)
        )

    deals = table(spark, SCHEMAS["companies"], MARKET[90:])
    with ThreadPoolExecutor() as pool:
        pairwise, with_large_events = pool.map(get_communities, [10_000, 5])
    assert pairwise == with_large_events


def test_recommendations_are_independent_of_large_event_threshold(spark):
    deals = table(spark, SCHEMAS["companies"], MARKET)
    pairwise = best(
        generate_candidates(deals, 5, crowd_size=10_000), "score", 5
    ).collect()
    assert_rows(
        best(generate_candidates(deals, 5, crowd_size=5), "score", 5),
        map(tuple, pairwise),
    )


def test_hops_traverse_long_chains_and_large_events(spark):
    graph = CoInvestmentGraph(table(spark, SCHEMAS["companies"], MARKET), crowd_size=5)
    reached = reach.hops_from(graph, table(spark, "investor string", [("hub",)]))
    assert index_by_investor(reached) == reference_hops(MARKET, "hub")


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_hops_from_most_active_investor(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    deals = read_rows(data_dir, "companies")
    deal_counts = Counter(
        deal["investor"] for deal in deals if deal["investor"] is not None
    )
    source = min(deal_counts, key=lambda name: (-deal_counts[name], name))
    expected = dict.fromkeys(deal_counts, (None, None)) | reference_hops(deals, source)
    assert index_by_investor(queries.investor_hops(spark, data_dir)) == expected


def test_networks_distinguish_investors_and_companies_with_same_name(spark, small_dir):
    edge_cases = [
        {"company_name": "hub", "investor": "Company 0"},
        {"company_name": None},
    ]
    deals = [*MARKET, *make_stored_rows(edge_cases), *read_rows(small_dir, "companies")]
    edges = [
        (("investor", deal["investor"]), ("company", deal["company_name"]))
        for deal in deals
        if None not in (deal["investor"], deal["company_name"])
    ]
    expected = {}
    for component in find_connected_components(edges):
        investors = [name for node_type, name in component if node_type == "investor"]
        summary = (min(investors), len(investors), len(component) - len(investors))
        expected.update(dict.fromkeys(investors, summary))
    networks = reach.find_investor_networks(table(spark, SCHEMAS["companies"], deals))
    assert index_by_investor(networks) == expected


def test_detects_planted_communities_despite_hub_node(spark, tmp_path):
    rng = random.Random(5)
    planted = [names(f"{letter}-", range(10)) for letter in "abcdefghijkl"]
    extras = ["hub"] * 40 + [None] * 80 + [community[0] for community in planted]
    events = [
        [*rng.sample(rng.choice(planted), 3), rng.choice(extras)] for _ in range(900)
    ]
    deals = table(spark, SCHEMAS["companies"], make_deals_from_events(events))

    store = Store(spark, str(tmp_path))
    rows = publish_communities(CoInvestmentGraph(deals), store).collect()
    partners = count_shared_events(make_deals_from_events(events))
    members = defaultdict(set)
    for row in rows:
        members[row.community].add(row.investor)
    without_hub = {frozenset(community - {"hub"}) for community in members.values()}
    assert without_hub >= set(map(frozenset, planted))
    for row in rows:
        assert row.community in members[row.community]
        assert row.community_investors == len(members[row.community])
        internal_weight = sum(
            partners[row.investor][member] for member in members[row.community]
        )
        assert row.inside_share == internal_weight / partners[row.investor].total()
    total_weight = sum(weights.total() for weights in partners.values())
    excess_weight = sum(
        partners[src][dst]
        - partners[src].total() * partners[dst].total() / total_weight
        for community in members.values()
        for src, dst in product(community, repeat=2)
    )
    assert store.read("metrics").first().modularity == pytest.approx(
        excess_weight / total_weight
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows(
            detect_communities(CoInvestmentGraph(deals.repartition(3))),
            map(tuple, rows),
        )


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_similar_portfolios_matches_brute_force(spark, threshold):
    rng = random.Random(6)
    portfolios = {
        investor: {
            "everyone's darling",
            *names("c", rng.sample(range(14), rng.randrange(2, 13))),
        }
        for investor in names("fund", range(80))
    }
    expected = [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(sorted(portfolios.items()), 2)
        if min(len(left), len(right)) >= 5
        and len(left & right) / len(left | right) >= threshold
    ]
    rows = [
        (investor, company)
        for investor, holdings in portfolios.items()
        for company in holdings
    ]
    deals = table(
        spark, "investor string, company_name string", [*rows, *rows[:50], (None, "c1")]
    )
    assert_rows(similar_portfolios(deals, threshold), expected)
