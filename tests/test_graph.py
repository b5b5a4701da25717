import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest

from taxotrend.core import graph
from taxotrend.operators import network
from taxotrend.queries import documents, sql
from tests.support import make_fact, make_df, to_sorted_rows, run_sql, validated


def group_members(memberships):
    groups = defaultdict(set)
    for member, group in memberships:
        groups[group].add(member)
    return sorted(map(sorted, groups.values()))


def build_cooccurrence_matrix(data_dir):
    """Return a matrix of shared document counts per theme pair, with a zero diagonal."""
    query = f"""WITH {sql.FACTS_CTE} SELECT DISTINCT filename, s1 || ':' || s2 AS tid FROM facts
        WHERE tot > 0 AND filename IS NOT NULL AND s2 IS NOT NULL"""
    document_themes = run_sql(query, data_dir).to_pandas()
    incidence = pd.crosstab(document_themes["filename"], document_themes["tid"]).astype(
        float
    )
    cooccurrence = incidence.T @ incidence
    return cooccurrence - np.diag(np.diag(cooccurrence))


def compute_exact_page_rank(weights):
    num_nodes = len(weights)
    weighted_degrees = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        weighted_degrees > 0, weights / np.maximum(weighted_degrees, 1), 1 / num_nodes
    )
    return np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )


def test_connected_components_finds_long_chain_star_and_pair(spark):
    chain = random.Random(0).sample(range(100), 100)
    star = [(100, leaf) for leaf in range(101, 150)]
    edges = [*pairwise(chain), *star, (200, 201), (201, 200), (300, 300)]
    components_df = graph.connected_components(
        make_df(spark, edges, "node int, neighbour int")
    )
    assert group_members(to_sorted_rows(components_df)) == [
        list(range(100)),
        list(range(100, 150)),
        [200, 201],
    ]


def test_page_rank_handles_disconnected_components_isolated_node_and_skewed_weights(
    spark,
):
    edges = [
        (0, 1, 1_000_000),
        (1, 2, 1),
        (2, 3, 5),
        (3, 4, 1),
        (5, 6, 2),
        (5, 7, 1),
        (5, 8, 1),
    ]
    weights = np.zeros((10, 10))
    for src, dst, weight in edges:
        weights[src, dst] = weights[dst, src] = weight
    groups = [([src, dst], weight) for src, dst, weight in edges] + [([9], 1)]
    ranks_df = graph.page_rank(
        make_df(spark, groups, "members array<int>, weight bigint")
    )
    _, neighbour_counts, centralities = zip(*to_sorted_rows(ranks_df))
    assert list(neighbour_counts) == list((weights > 0).sum(axis=1))
    assert centralities == pytest.approx(compute_exact_page_rank(weights), rel=2e-5)


def test_theme_centrality_matches_exact_page_rank(spark, data_dir):
    cooccurrence = build_cooccurrence_matrix(data_dir)
    result_pdf = (
        documents.theme_centrality(spark, data_dir)
        .toPandas()
        .set_index("tid")
        .sort_index()
    )
    assert list(result_pdf.index) == list(cooccurrence.index)
    assert list(result_pdf["neighbour_count"]) == list((cooccurrence > 0).sum())
    assert result_pdf["centrality"].values == pytest.approx(
        compute_exact_page_rank(cooccurrence.values), rel=2e-5
    )


def test_cooccurrence_counts_document_with_many_rare_themes(spark):
    facts = [
        make_fact(tid, 1, filename=name) for tid in ("AA:1", "AB:2") for name in "abcde"
    ]
    rare_themes_df = spark.range(100_000).selectExpr(
        "'a' AS filename", "'X:' || id AS tid", "1 AS tot"
    )
    facts_df = (
        validated(spark, facts).select(*rare_themes_df.columns).union(rare_themes_df)
    )
    result_df = network.compute_cooccurrence(network.build_theme_network(facts_df))
    assert result_df.collect() == [("AA:1", "AB:2", 5, 5, 5, 1.0)]


def test_large_document_is_not_exploded_into_theme_pairs(spark):
    num_themes = 50_000
    facts = [make_fact(tid, 1, filename="small") for tid in ("X:0", "AA:1")]
    facts += [make_fact(tid, 1, filename="apart") for tid in ("AB:1", "AB:2")]
    large_doc_df = spark.range(num_themes).selectExpr(
        "'huge' AS filename", "'X:' || id AS tid", "1 AS tot"
    )
    theme_network = network.build_theme_network(
        validated(spark, facts).select(*large_doc_df.columns).union(large_doc_df)
    )

    # Solve PageRank for the shared hub theme, any other theme in the large document, and the leaf.
    transitions = np.array(
        [
            [0, 1, 1],
            [1 / num_themes, (num_themes - 2) / (num_themes - 1), 0],
            [1 / num_themes, 0, 0],
        ]
    )
    hub_rank, other_rank, leaf_rank = np.linalg.solve(
        np.eye(3) - 0.85 * transitions, np.full(3, 0.15 / (num_themes + 3))
    )
    metrics_by_tid = {
        row.tid: row[1:] for row in network.compute_centrality(theme_network).collect()
    }
    for tid, degree, rank in (
        ("X:0", num_themes, hub_rank),
        ("X:9", num_themes - 1, other_rank),
        ("AA:1", 1, leaf_rank),
    ):
        assert metrics_by_tid[tid] == (degree, pytest.approx(rank, rel=2e-5))

    communities = dict(
        network.communities(theme_network).select("tid", "community").collect()
    )
    assert (
        len(communities) == num_themes + 3 and communities["AB:1"] != communities["X:0"]
    )


def test_detects_planted_communities_across_roots(spark):
    planted_communities = [
        [f"{root}:{number}" for root in ("AA", "AB", "AC", "AD")] for number in range(3)
    ]
    document_themes = [
        pair for themes in planted_communities for pair in combinations(themes, 2)
    ] * 3
    document_themes += [
        ("AA:0", "AB:1"),
        ("AA:1", "AB:2"),
        ("ZZ:8", "ZZ:9"),
        ("ZZ:1",),
        ("short", None),
    ]
    facts = [
        make_fact(tid, 1, filename=f"d{n}")
        for n, themes in enumerate(document_themes)
        for tid in themes
    ]
    result_rows = network.communities(
        network.build_theme_network(validated(spark, facts))
    ).collect()
    assert group_members(row[:2] for row in result_rows) == [
        *planted_communities,
        ["ZZ:1"],
        ["ZZ:8", "ZZ:9"],
    ]
    assert {(row.community_size, row.root_count) for row in result_rows} == {
        (4, 4),
        (2, 1),
        (1, 1),
    }


def test_theme_communities_have_higher_modularity_than_root_grouping(spark, sample_dir):
    cooccurrence = build_cooccurrence_matrix(sample_dir)
    edge_fractions = cooccurrence.values / cooccurrence.values.sum()
    modularity_matrix = edge_fractions - np.outer(
        edge_fractions.sum(axis=0), edge_fractions.sum(axis=0)
    )

    def compute_modularity(labels):
        return modularity_matrix[
            np.equal.outer(np.array(labels), np.array(labels))
        ].sum()

    result_pdf = (
        documents.theme_communities(spark, sample_dir)
        .toPandas()
        .set_index("tid")
        .sort_index()
    )
    assert list(result_pdf.index) == list(cooccurrence.index)
    root_modularity = compute_modularity(
        [theme.split(":")[0] for theme in cooccurrence.index]
    )
    assert compute_modularity(result_pdf["community"]) > max(0.025, 3 * root_modularity)
