"""Build and analyse the network of themes that co-occur in documents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxotrend.core.graph import detect_communities, page_rank
from taxotrend.core.joins import join_lookup, join_strategy
from taxotrend.core.matrices import count_cooccurrences
from taxotrend.core.partitions import repartition_by_row_count
from taxotrend.core.scratch import checkpoint, materialise
from taxotrend.functions.codes import code_at
from taxotrend.operators.sittings import ROOT_DEPTH, THEME_DEPTH

# Above this many themes in a document, pruning the infrequent ones is worth an extra join.
LARGE_DOCUMENT_THRESHOLD = 1024
# Use integer weights so that summation order cannot affect community assignment.
_UNIT_WEIGHT = 1 << 16


@dataclass(frozen=True)
class ThemeNetwork:
    """The theme set (``items``) per document and the document count (``documents``) per theme."""

    sets: DataFrame
    themes: DataFrame
    document_count: int
    largest_set: int
    item_count: int

    def groups(self) -> DataFrame:
        """Return each distinct theme set (``members``) with its document count (``weight``)."""
        theme_sets = self.sets.select(F.sort_array("items").alias("members"))
        repartitioned = repartition_by_row_count(theme_sets, self.item_count, "members")
        return repartitioned.groupBy("members").agg(F.count("*").alias("weight"))

    def pairs(self, min_shared: int) -> DataFrame:
        """Return theme pairs ``a`` < ``b`` that co-occur in at least ``min_shared`` documents.

        The ``shared`` counts come from matrix products, so each document contributes one row
        rather than one row per pair.
        """
        theme_sets = self.sets
        if min_shared > 1 and self.largest_set > LARGE_DOCUMENT_THRESHOLD:
            # Safe to prune: a theme in fewer than min_shared documents has no qualifying pair.
            frequent_themes = self.themes.filter(
                F.col("documents") >= min_shared
            ).select("tid")
            is_large = F.size("items") > LARGE_DOCUMENT_THRESHOLD
            document_themes = theme_sets.filter(is_large).select(
                "filename", F.explode("items").alias("tid")
            )
            pruned_sets = _collect_theme_sets(
                join_lookup(document_themes, frequent_themes, ["tid"]), self.item_count
            )
            theme_sets = theme_sets.filter(~is_large).union(pruned_sets)
        return count_cooccurrences(theme_sets).filter(F.col("shared") >= min_shared)


def build_theme_network(facts: DataFrame, depth: int = THEME_DEPTH) -> ThemeNetwork:
    """Build the network, linking a document to each theme that has a row with a positive count."""
    document_themes = facts.filter(F.col("tot") > 0).select(
        "filename", code_at("tid", depth).alias("tid")
    )
    theme_sets = materialise(
        _collect_theme_sets(document_themes.dropna(), facts.count())
    )
    by_theme = theme_sets.select(F.explode("items").alias("tid")).groupBy("tid")
    theme_counts = checkpoint(by_theme.agg(F.count("*").alias("documents")))
    set_size = F.size("items")
    document_count, max_set_size, item_count = theme_sets.agg(
        F.count("*"), F.max(set_size), F.sum(set_size)
    ).first()
    return ThemeNetwork(
        theme_sets, theme_counts, document_count, max_set_size or 0, item_count or 0
    )


def compute_cooccurrence(network: ThemeNetwork, min_shared: int = 5) -> DataFrame:
    """Compute ``lift`` for the theme pairs that co-occur in at least ``min_shared`` documents."""
    themes = network.themes.hint(join_strategy(network.themes))
    pairs = (
        network.pairs(min_shared)
        .toDF("tid_a", "tid_b", "shared_documents")
        .join(themes.toDF("tid_a", "documents_a"), "tid_a")
        .join(themes.toDF("tid_b", "documents_b"), "tid_b")
    )
    expected_count = (
        F.col("documents_a") / network.document_count * F.col("documents_b")
    )
    lift = (F.col("shared_documents") / expected_count).alias("lift")
    return pairs.select(
        "tid_a", "tid_b", "shared_documents", "documents_a", "documents_b", lift
    )


def compute_centrality(network: ThemeNetwork, damping: float = 0.85) -> DataFrame:
    """Compute each theme's PageRank, with edges weighted by shared document count."""
    return page_rank(network.groups(), damping).withColumnRenamed("node", "tid")


def communities(network: ThemeNetwork) -> DataFrame:
    """Detect communities of themes that co-occur more often than their frequencies predict.

    Each community is named after its most frequent theme, and ``root_count`` is the number of root
    codes it spans. An isolated theme forms a singleton community. Each document gives each of its
    themes one unit of weight, split across the other themes (Newman, 2001), so very large
    documents cannot dominate.
    """
    theme_sets = network.groups()
    edge_weight = F.ceil(_UNIT_WEIGHT / F.greatest(F.size("members") - 1, F.lit(1)))
    labels = detect_communities(
        theme_sets.withColumn("weight", F.col("weight") * edge_weight)
    )
    members = checkpoint(network.themes.join(labels.toDF("tid", "label"), "tid"))
    community_stats = members.groupBy("label").agg(
        F.min(F.struct(-F.col("documents"), "tid"))["tid"].alias("community"),
        F.count("*").alias("community_size"),
        F.count_distinct(code_at("tid", ROOT_DEPTH)).alias("root_count"),
    )
    return members.join(community_stats, "label").select(
        "tid", "community", "community_size", "root_count", "documents"
    )


def _collect_theme_sets(document_themes: DataFrame, row_count: int) -> DataFrame:
    """Collect each document's theme set, deduplicating first so tasks do not buffer duplicates."""
    deduplicated = repartition_by_row_count(
        document_themes, row_count, "filename"
    ).distinct()
    return deduplicated.groupBy("filename").agg(F.collect_list("tid").alias("items"))
