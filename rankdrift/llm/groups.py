"""Cluster similar items from hash buckets into connected components using only DataFrame operations.

Enumerating all pairs in a bucket is quadratic, and a skewed bucket may hold a third of all items.
Each member is therefore first compared with its bucket's leader, which connects most of a cluster.
After that, only pairs that could still merge two *different* components are compared. The result
is identical to an all-pairs comparison within every bucket.

The remaining comparisons are still quadratic when many items fall just short of matching. Each
runs once, in the condition of a salted join that spreads the bucket across tasks, so non-matching
pairs are never materialized.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from rankdrift.llm.frames import store

Transform = Callable[[DataFrame], DataFrame]
PairPredicate = Callable[[Column, Column], Column]

# Each bucket is salted into ceil(sqrt(remaining pairs) / _SLICE_ITEMS) slices.
_SLICE_ITEMS = 256


def find_shared_buckets(members: DataFrame) -> DataFrame:
    """Filter distinct ``bucket``, ``node`` rows to multi-member buckets and add each one's leader.

    The ``leader`` is the member whose buckets have the largest total size. Among many variants of
    one original, this is the original or its closest variant.
    """
    bucket_sizes = store(members.groupBy("bucket").count().filter(col("count") > 1))
    total_size = F.sum("count").over(Window.partitionBy("node")).alias("company")
    shared_buckets = store(
        members.join(bucket_sizes, "bucket").select("bucket", "node", total_size)
    )
    leader = F.max(struct("company", "node"))["node"].alias("leader")
    leaders = store(shared_buckets.groupBy("bucket").agg(leader))
    return store(
        shared_buckets.join(leaders, "bucket").select("bucket", "node", "leader")
    )


def cluster_candidates(
    buckets: DataFrame,
    *,
    confirm: Transform,
    describe: Transform,
    may_link: PairPredicate,
    components: Transform,
    is_link: PairPredicate | None = None,
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has a confirmed link.

    ``buckets`` is the output of :func:`find_shared_buckets`. ``confirm`` filters candidate pairs
    ``a``, ``b`` to true links, and ``components`` labels their nodes. ``describe`` receives the
    ``node`` and ``component`` of members whose bucket still spans multiple components after the
    leader pass. It returns a compact ``summary`` for each ``node`` that could still link to another
    component. ``may_link`` is a prefilter on summaries and must accept every such link. If the
    summaries alone are enough to verify a pair, pass ``is_link`` to check the prefiltered pairs
    instead of ``confirm``.
    """
    followers = buckets.filter(col("node") != col("leader"))
    initial_labels = components(
        confirm(followers.select("node", "leader").toDF("a", "b").distinct())
    )
    unresolved = _find_multi_component_buckets(
        _with_component_labels(followers.select("bucket", "node"), initial_labels)
    )
    if unresolved.isEmpty():
        return initial_labels
    memberships = sort_array(
        collect_list(struct("bucket", "outsider", "slices"))
    ).alias("seats")
    node_buckets = store(unresolved.groupBy("node", "component").agg(memberships))
    nodes = node_buckets.drop("seats")
    candidates = _find_cross_component_pairs(
        store(node_buckets.join(describe(nodes), "node")), may_link, is_link
    )
    if is_link:
        links = (
            candidates.select("a.component", "b.component").toDF("a", "b").distinct()
        )
    else:
        links = _relabel_edges(
            confirm(candidates.select("a.node", "b.node").toDF("a", "b")), nodes
        )
    return _compose_labels(
        initial_labels.unionByName(nodes).distinct(), components(links)
    )


def with_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join a two-column (node, value) lookup to both sides of each pair as ``of_a`` and ``of_b``."""
    return pairs.join(values.toDF("a", "of_a"), "a").join(values.toDF("b", "of_b"), "b")


def contracted_components(links: DataFrame, depth: int = 0) -> DataFrame:
    """Label each ``node`` in the edges ``a``, ``b`` with its ``component``, a representative node.

    Uses local contraction (Lacki, Mirrokni and Wlodarczyk, 2018): each node merges into the
    lowest-hash node within two hops, and the contracted graph is solved recursively with a new
    hash. Stars collapse in one pass and chains in a logarithmic number of passes. Every aggregate
    supports partial aggregation, so a high-degree node costs no more than its edges.
    """
    links = store(links.filter(col("a") != col("b")))
    directed_edges = links.toDF("node", "component").union(links.select("b", "a"))
    if links.isEmpty():
        return directed_edges.limit(0)

    def select_min_hash_label(candidates: DataFrame) -> DataFrame:
        min_label = min_by("component", xxhash64("component", lit(depth)))
        return store(candidates.groupBy("node").agg(min_label.alias("component")))

    one_hop_labels = select_min_hash_label(
        directed_edges.union(directed_edges.select("node", "node"))
    )
    propagated = directed_edges.toDF("node", "via").join(
        one_hop_labels.toDF("via", "component"), "via"
    )
    labels = select_min_hash_label(propagated.select("node", "component"))
    return _compose_labels(
        labels, contracted_components(_relabel_edges(links, labels), depth + 1)
    )


def _with_component_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    joined = rows.join(labels, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _relabel_edges(links: DataFrame, labels: DataFrame) -> DataFrame:
    cross_edges = with_pair_values(links, labels).filter(col("of_a") != col("of_b"))
    return cross_edges.select("of_a", "of_b").toDF("a", "b").distinct()


def _compose_labels(labels: DataFrame, component_mapping: DataFrame) -> DataFrame:
    """Remap node ``labels`` to the merged components given by ``component_mapping``."""
    if component_mapping.isEmpty():
        return labels
    joined = labels.join(
        component_mapping.toDF("component", "merged"), "component", "left"
    )
    return store(
        joined.select("node", coalesce("merged", "component").alias("component"))
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    ``outsider`` flags members outside the bucket's largest component. ``slices`` is the number of
    salt values used to distribute the bucket's comparisons.
    """
    largest_component = F.max(struct("count", "component"))["component"].alias(
        "largest"
    )
    remaining_pairs = (F.sum("count") - F.max("count")).cast("double") * F.sum("count")
    num_slices = ceil(sqrt(remaining_pairs) / _SLICE_ITEMS).alias("slices")
    bucket_stats = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest_component, num_slices)
        .filter(col("slices") > 0)
    )
    is_outside_largest = (col("component") != col("largest")).alias("outsider")
    joined = members.join(store(bucket_stats), "bucket")
    return store(
        joined.select("bucket", "node", "component", is_outside_largest, "slices")
    )


def _find_cross_component_pairs(
    nodes: DataFrame, may_link: PairPredicate, is_link: PairPredicate | None
) -> DataFrame:
    """Return unique candidate pairs ``a``, ``b`` that share a bucket but not a component.

    Uses a salted self-join: every member is hashed to one slice of its bucket, and members outside
    the largest component are replicated to all slices.
    """
    buckets = col("seats.bucket").alias("buckets")
    members = nodes.select("node", "component", "summary", buckets, inline("seats"))
    member = struct(
        "bucket", "slice", "node", "component", "outsider", "buckets", "summary"
    )
    replicated = members.filter("outsider").withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    )
    salted = members.withColumn("slice", pmod(xxhash64("node"), col("slices")))
    a, b = col("a"), col("b")
    keys_match = (a.bucket == b.bucket) & (a.slice == b.slice)
    is_cross_component = ~b.outsider | (a.component < b.component)
    # Near-duplicates share many buckets. Pick one by hashing the pair so it is compared only once.
    pair_hash = xxhash64(a.node.bitwiseXOR(b.node))
    is_assigned_bucket = exists(
        array(array_intersect(a.buckets, b.buckets)),
        lambda shared: shared[pmod(pair_hash, size(shared)).cast("int")] == a.bucket,
    )
    # Evaluate the predicates in the join condition so rejected pairs are never materialized.
    join_condition = (
        keys_match
        & is_cross_component
        & may_link(a.summary, b.summary)
        & is_assigned_bucket
    )
    if is_link:
        join_condition &= is_link(a.summary, b.summary)
    return replicated.select(member.alias("a")).join(
        salted.select(member.alias("b")).hint("merge"), join_condition
    )
