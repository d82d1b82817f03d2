"""Tests for candidate clustering against brute-force comparison within each bucket."""

import random

import pytest
from pyspark.sql import functions as F

from rankdrift.llm import groups
from rankdrift.operators.components import component_labels
from tests.comparison import collect_sorted_rows
from tests.feeds import make_df
from tests.llm.corpus import brute_force_components


def partition(labels: dict, num_nodes: int) -> list[int]:
    node_labels = [labels.get(node, node) for node in range(num_nodes)]
    return [node_labels.index(label) for label in node_labels]


def group_by_distance(spark, values, memberships, components) -> tuple[list[int], int]:
    """Link values that differ by at most 1; return component labels and the comparison count."""
    values_df = make_df(spark, enumerate(values), "node BIGINT, summary BIGINT")
    pair_counts = []

    def verify_pairs(pairs):
        pair_counts.append(pairs.count())
        return (
            groups.with_pair_values(pairs, values_df)
            .filter("abs(of_a - of_b) <= 1")
            .select("a", "b")
        )

    members = [
        (bucket, node) for node, buckets in enumerate(memberships) for bucket in buckets
    ]
    labels = groups.cluster_candidates(
        groups.find_shared_buckets(
            make_df(spark, members, "bucket BIGINT, node BIGINT")
        ),
        confirm=verify_pairs,
        describe=lambda nodes: values_df.join(nodes, "node", "semi"),
        may_link=lambda a, b: F.abs(a - b) <= 2,
        components=components,
    )
    return partition(dict(collect_sorted_rows(labels)), len(values)), sum(pair_counts)


def test_contraction_handles_long_chains_and_hubs(spark):
    edges = (
        [(n, n + 1) for n in range(149)]
        + [(150, n) for n in range(151, 450)]
        + [(450, 450)]
    )
    labels = groups.contracted_components(
        make_df(spark, edges * 2, "a BIGINT, b BIGINT")
    )
    assert partition(dict(collect_sorted_rows(labels)), 451) == [0] * 150 + [
        150
    ] * 300 + [450]


@pytest.mark.parametrize("components", [groups.contracted_components, component_labels])
def test_finds_edges_between_non_leader_nodes(spark, components):
    rng = random.Random(1)
    items = [(rng.randrange(150), set(rng.sample(range(8), 2))) for _ in range(150)]
    labels, _ = group_by_distance(spark, *zip(*items), components)
    assert labels == brute_force_components(
        items, lambda a, b: abs(a[0] - b[0]) <= 1 and a[1] & b[1]
    )


def test_large_group_needs_one_comparison_per_member(spark):
    values = [99] + [7] * 2_000
    memberships = [{1, 2}] * 2_001
    labels, num_comparisons = group_by_distance(
        spark, values, memberships, component_labels
    )
    assert labels == [0] + [1] * 2_000
    assert num_comparisons == 2_000


def test_candidate_pairs_are_deduplicated_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(groups, "_SLICE_ITEMS", 8)
    values = [0, 1, *range(10, 390, 10)]
    values_df = make_df(spark, enumerate(values), "node BIGINT, summary BIGINT")
    members = [(bucket, node) for node in range(len(values)) for bucket in range(6)]
    pair_counts = []

    def count_and_reject_pairs(pairs):
        pair_counts.append(pairs.count())
        return pairs.limit(0)

    def run_clustering(**predicates):
        return groups.cluster_candidates(
            groups.find_shared_buckets(
                make_df(spark, members, "bucket BIGINT, node BIGINT")
            ),
            confirm=count_and_reject_pairs,
            describe=lambda nodes: values_df,
            may_link=lambda a, b: a != b,
            components=component_labels,
            **predicates,
        )

    run_clustering()
    assert pair_counts == [39, 39 * 38 // 2]
    labels = dict(
        collect_sorted_rows(run_clustering(is_link=lambda a, b: F.abs(a - b) <= 1))
    )
    assert partition(labels, 40) == [0, 0, *range(2, 40)]
    assert pair_counts[2:] == [39]
