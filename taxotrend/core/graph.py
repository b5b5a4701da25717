"""Iterative graph algorithms built on joins and aggregations.

An edge list has the columns ``node`` and ``neighbour``. A groups table has a ``members`` array and
an integer ``weight``. It represents a graph in which each group adds its weight to the edge between
every pair of its members. Those edges are never materialised, so groups can be arbitrarily large.

Every loop checkpoints its state, which keeps query plans small and limits recomputation after an
executor failure to one iteration.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxotrend.core.joins import join_strategy
from taxotrend.core.partitions import repartition_by_row_count
from taxotrend.core.scratch import cached, checkpoint, materialise

# Maximum number of candidate community labels that a group contributes per iteration.
MAX_CANDIDATE_LABELS = 16


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    endpoints = F.stack(F.lit(2), "node", "neighbour", "neighbour", "node").alias(
        "node", "neighbour"
    )
    return edges.select(endpoints, *edges.drop("node", "neighbour").columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign every non-isolated node a ``component``, identified by one of its members.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the minimum
    of itself and its neighbours under a reseeded hash, which shrinks any graph geometrically.
    Alternate iterations order by node id, which collapses a star centred on its smallest node.
    """
    edges = materialise(_simplify_edges(edges))
    mappings = [edges.limit(0).toDF("node", "component")]
    for iteration in count():
        if edges.isEmpty():
            break
        endpoints = (F.col("node"), F.col("neighbour"))
        use_hash = iteration % 2
        sort_keys = (
            F.struct(use_hash * F.xxhash64(col, F.lit(iteration)), col.alias("to"))
            for col in endpoints
        )
        representative = F.min(F.least(*sort_keys))["to"].alias("component")
        mapping = materialise(
            symmetrise_edges(edges).groupBy("node").agg(representative)
        )
        contracted = edges.join(mapping, "node").join(
            mapping.toDF("neighbour", "other"), "neighbour"
        )
        edges = materialise(
            _simplify_edges(
                contracted.select("component", "other").toDF(*edges.columns)
            )
        )
        mappings.append(mapping)

    components = mappings.pop()
    for mapping in reversed(mappings[1:]):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def page_rank(
    groups: DataFrame, damping: float = 0.85, tolerance: float = 1e-5
) -> DataFrame:
    """Compute ``neighbour_count`` and PageRank ``centrality`` for every ``node`` in the groups.

    Centrality is the normalised solution of ``visits = 1 + damping * inflow``. Iteration stops when
    no residual exceeds ``tolerance``, which also bounds the relative error in visits for every
    node, including the least central.
    """
    with _cache_memberships(groups) as graph:
        solution = _solve_visits(graph, damping, tolerance).join(
            _neighbour_counts(graph), "node"
        )
        node_visits = checkpoint(
            graph.nodes.join(solution, "node", "left").fillna(
                {"neighbour_count": 0, "visits": 1.0}
            )
        )
    centrality = F.col("visits") / node_visits.agg(F.sum("visits")).scalar()
    return node_visits.select(
        F.col("name").alias("node"), "neighbour_count", centrality.alias("centrality")
    )


def detect_communities(groups: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Assign a community ``label`` to every ``node`` in the groups using label propagation.

    Nodes start as singletons and repeatedly move to the candidate community with the highest
    modularity gain (Barber and Clark, 2009), until the total available gain is below ``tolerance``.
    Each iteration freezes a quarter of the nodes, chosen by hash, to prevent label oscillation.
    """
    with _cache_memberships(groups) as graph:
        (total_weight,) = graph.nodes.agg(F.sum("strength")).first()
        state = graph.linked.withColumn("label", F.col("node"))
        for seed in count():
            best_moves = checkpoint(_find_best_moves(graph, state, total_weight, seed))
            (total_gain,) = best_moves.agg(F.sum("gain")).first()
            if not total_gain or total_gain < tolerance:
                break
            is_frozen = F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(4)) == 0
            label = F.when(is_frozen, F.col("label")).otherwise(F.col("best_label"))
            state = best_moves.select("node", "strength", label.alias("label"))
    labelled = graph.nodes.join(best_moves.select("node", "label"), "node", "left")
    return labelled.select("name", F.coalesce("label", "node")).toDF("node", "label")


@dataclass(frozen=True)
class _Memberships:
    """One row per ``group`` and ``node`` id, plus each node's ``name`` and ``strength``."""

    rows: DataFrame
    nodes: DataFrame
    node_join_strategy: str

    @property
    def linked(self) -> DataFrame:
        """The non-isolated nodes and their strength (weighted degree)."""
        return self.nodes.filter(F.col("strength") > 0).select("node", "strength")

    def with_state(self, state: DataFrame) -> DataFrame:
        """Join the membership rows to a narrow table of per-node state."""
        return self.rows.join(state.hint(self.node_join_strategy), "node")


@contextmanager
def _cache_memberships(groups: DataFrame) -> Iterator[_Memberships]:
    """Cache memberships partitioned by group, to avoid shuffling them when nodes are broadcast."""
    other_member_count = F.col("others")
    memberships = materialise(
        groups.withColumn("group", F.monotonically_increasing_id())
    ).select(
        "group",
        "weight",
        (F.size("members") - 1).alias("others"),
        F.explode("members").alias("name"),
    )
    # Assign ids by descending strength. This unpartitioned window has only one row per node.
    node_id = F.row_number().over(Window.orderBy(F.desc("strength"), "name"))
    nodes = checkpoint(
        memberships.groupBy("name")
        .agg(
            F.sum(F.col("weight") * other_member_count).alias("strength"),
            F.count("*").alias("groups"),
        )
        .withColumn("node", node_id)
    )
    strategy = join_strategy(nodes)
    indexed = memberships.filter(other_member_count > 0).join(
        nodes.select("name", "node").hint(strategy), "name"
    )
    # Spark does not resize cached partitions, and each one adds overhead to every iteration.
    (row_count,) = nodes.agg(F.zeroifnull(F.sum("groups"))).first()
    partitioned = repartition_by_row_count(indexed, row_count, "group")
    with cached(
        partitioned.select("group", "weight", "node").sortWithinPartitions("group")
    ) as cached_df:
        cached_df.count()
        yield _Memberships(cached_df, nodes, strategy)


def _neighbour_counts(graph: _Memberships) -> DataFrame:
    """Count each node's distinct neighbours by merging its groups' bitmaps, bucket by bucket."""
    bit_position = F.bitmap_bit_position("node")
    used_bytes = F.floor(F.max(bit_position) / 8).cast("int") + 1
    bitmaps = graph.rows.groupBy(
        "group", F.bitmap_bucket_number("node").alias("block")
    ).agg(
        F.substring(F.bitmap_construct_agg(bit_position), 1, used_bytes).alias("bitmap")
    )
    return (
        graph.rows.join(bitmaps.hint("merge"), "group")
        .groupBy("node", "block")
        .agg(F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("reached"))
        .groupBy("node")
        .agg((F.sum("reached") - 1).alias("neighbour_count"))
    )


def _solve_visits(graph: _Memberships, damping: float, tolerance: float) -> DataFrame:
    """Solve for ``visits`` by single-reduction conjugate gradients (Chronopoulos and Gear, 1989).

    The system is symmetric because edges are undirected. A nearly disconnected cluster of nodes
    adds one iteration with this method, compared with sixty for power iteration.
    """
    residual = F.col("residual")
    residual_matvec = F.col("effect")
    inflow = F.col("inflow")
    zero = F.lit(0.0)
    state = graph.linked.withColumns(
        {
            "visits": zero,
            "residual": F.lit(1.0),
            "direction": zero,
            "direction_effect": zero,
        }
    )
    outflow = residual / F.col("strength")
    neighbour_outflow = F.sum("outflow").over(Window.partitionBy("group")) - F.col(
        "outflow"
    )
    prev_norm_sq = alpha = math.inf
    while True:
        inflows = (
            graph.with_state(state.select("node", outflow.alias("outflow")))
            .withColumn("received", F.col("weight") * neighbour_outflow)
            .groupBy("node")
            .agg(F.sum("received").alias("inflow"))
        )
        joined = state.join(inflows, "node")
        state = checkpoint(
            joined.withColumn("effect", residual - damping * inflow).drop("inflow")
        )
        max_residual, norm_sq, curvature = state.agg(
            F.max(F.abs(residual)),
            F.sum(outflow * residual),
            F.sum(outflow * residual_matvec),
        ).first()
        if not max_residual or max_residual <= tolerance:
            return state.select("node", "visits")
        beta = norm_sq / prev_norm_sq
        prev_norm_sq = norm_sq
        alpha = norm_sq / (curvature - beta * norm_sq / alpha)
        direction = residual + beta * F.col("direction")
        direction_matvec = residual_matvec + beta * F.col("direction_effect")
        state = state.withColumns(
            {
                "visits": F.col("visits") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
                "direction": direction,
                "direction_effect": direction_matvec,
            }
        )


def _find_best_moves(
    graph: _Memberships, state: DataFrame, total_weight: int | None, seed: int
) -> DataFrame:
    """Return each node's current label, best candidate label and modularity ``gain`` from moving.

    Candidates are each group's most frequent labels. A node's edge weight to its own community is
    exact and its weight to any other is a lower bound, so the gain is never overestimated.
    """
    group_window = Window.partitionBy("group")
    volumes = state.withColumn(
        "volume", F.sum("strength").over(Window.partitionBy("label"))
    )
    frequency_window = group_window.orderBy(
        F.desc("alike"), F.xxhash64("label", "size", F.lit(seed))
    )
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidate = F.struct("label", "volume", "alike")
    is_own_label = F.col("option.label") == F.col("label")
    label_count = F.count("*").over(Window.partitionBy("group", "label"))
    with_own_label = F.when(
        F.col("proposal").isNull(), F.array_append("proposals", candidate)
    )
    candidates = (
        graph.with_state(volumes)
        .withColumns({"size": F.count("*").over(group_window), "alike": label_count})
        .withColumn(
            "proposal",
            F.when(
                F.dense_rank().over(frequency_window) <= MAX_CANDIDATE_LABELS, candidate
            ),
        )
        .withColumn("proposals", F.collect_set("proposal").over(unbounded_window))
        .withColumn("option", F.explode(F.coalesce(with_own_label, "proposals")))
        .groupBy(
            "node",
            "strength",
            "label",
            F.col("option.label").alias("to"),
            "option.volume",
        )
        .agg(
            F.sum(
                F.col("weight") * (F.col("option.alike") - is_own_label.cast("int"))
            ).alias("weight")
        )
    )
    is_unchanged = F.col("to") == F.col("label")
    strength = F.col("strength")
    total = total_weight or 1
    volume_without_node = F.col("volume") - F.when(is_unchanged, strength).otherwise(0)
    score = 2 * (F.col("weight") - strength / total * volume_without_node) / total
    return candidates.groupBy("node", "strength", "label").agg(
        F.min(F.struct(-score, ~is_unchanged, "to"))["to"].alias("best_label"),
        (F.max(score) - F.max(F.when(is_unchanged, score))).alias("gain"),
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate the edges, ignoring direction."""
    endpoints = ("node", "neighbour")
    non_loop_edges = edges.filter(F.col("node") != F.col("neighbour"))
    return (
        non_loop_edges.select(F.least(*endpoints), F.greatest(*endpoints))
        .toDF(*endpoints)
        .distinct()
    )
