"""Near-duplicate document detection using an inverted index join on MinHash signatures.

1. Documents with identical shingle sets collapse into one node, which is indexed under each
   (coordinate, value) pair of its signature. Nodes that share enough posting lists are candidates.
2. Prefix filtering: with each node's lists sorted by ascending length, a candidate pair must share
   a list in both prefixes. Only prefix postings are kept, which excludes most boilerplate.
3. The most central node in each list is its leader, and lists with the same leader form a
   neighbourhood. A task merges a neighbourhood's lists, counts collisions and verifies candidates
   against their full shingle sets. It skips nodes that are already connected and emits one edge per
   node rather than every matching pair.
4. Large neighbourhoods are split into blocks, with the leader replicated to each. Nodes still not
   connected to the leader are then compared against every block, so splitting loses no matches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxotrend.core.joins import materialise_with_join_hint
from taxotrend.core.ranking import top_k_per_group
from taxotrend.core.scratch import ScratchTable
from taxotrend.llm.arrays import matrix_to_list_array, text_slices
from taxotrend.llm.batches import limit_arrow_batch_size
from taxotrend.llm.keys import (
    join_groups_salted,
    salt_bitmask,
    unpack_row,
    row_key,
    pack_row,
    with_component_ids,
)
from taxotrend.llm.minhash_tile import TileJoin
from taxotrend.llm.shingles import compute_digests, build_shingle_sets, signatures
from taxotrend.llm.tiles import explode_blocks, assign_block, assign_tiles

BLOCK_SHINGLES = 1 << 19
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle Jaccard similarity is at least ``percent``.

    ``coordinates`` is the signature length. ``miss_probability`` bounds the false negative rate for
    pairs exactly at the threshold; the rate is far lower for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    coordinates: int = 128
    miss_probability: float = 1e-7

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or self.shingle_words < 1
            or self.min_collisions() < 1
        ):
            raise ValueError(f"No number of collisions gives this: {self}")

    def min_collisions(self) -> int:
        """Return the candidate threshold, a binomial quantile of the signature collision count."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.miss_probability for probability in cdf)


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each input row.

    Near-duplicates are grouped into connected components. Each component is identified by its
    minimum id, and rows with that id are marked as kept. ``block_shingles`` limits memory per task
    and does not affect the result.

    Texts that are null or contain no words have no shingles and never match. Duplicate input rows
    each produce an output row. Rows with a null id are matched normally but never kept. Other
    columns are ignored, and empty input produces empty output.
    """
    clusters = _cluster_documents(
        documents, similarity, block_shingles, id_column, text_column
    )
    return clusters.select(
        F.col("key.id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the full rows kept by ``find_near_duplicates``, deduplicated by id and text."""
    kept_keys = _cluster_documents(
        documents, similarity, block_shingles, id_column, text_column
    ).filter("kept")
    rows = documents.select(
        pack_row(documents), row_key(id_column, text_column).alias("key")
    )
    kept_rows = rows.join(kept_keys.hint("merge"), "key", "left_semi")
    return unpack_row(top_k_per_group(kept_rows, ["key"], 1, "key"))


def _cluster_documents(
    documents: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    limit_arrow_batch_size(documents.sparkSession)
    key = row_key(id_column, text_column).alias("key")
    texts = documents.select(key, F.col(text_column).alias("text"))
    component_id = F.coalesce("component_id", "key.id")
    is_kept = F.coalesce(F.col("key.id") == component_id, F.lit(False))
    with _build_sketch_table(texts, similarity) as sketches, _build_node_table(
        sketches
    ) as nodes:
        with _build_prefix_postings(nodes, similarity) as prefixes:
            members = _build_neighbourhoods(prefixes, similarity, block_shingles)
        with _build_candidate_details(texts, nodes, members) as details:
            components = _find_components(
                nodes, members, details, similarity, block_shingles
            )
        clusters = join_groups_salted(
            sketches, components, ["digest"], "key", "left"
        ).select(
            "key",
            "n_shingles",
            component_id.alias("component_id"),
            is_kept.alias("kept"),
        )
        return ScratchTable(clusters).rows


def _build_sketch_table(texts: DataFrame, similarity: SimilarityConfig) -> ScratchTable:
    """Compute the size, ``digest`` and MinHash ``signature`` of each row's shingle set."""
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, n_shingles long, digest binary, signature array<long>"
    return ScratchTable(
        texts.mapInArrow(partial(_sketch_batches, similarity=similarity), schema)
    )


def _build_node_table(sketches: DataFrame) -> ScratchTable:
    """Assign each distinct shingle set a ``node`` id and the ``key`` of a representative row."""
    by_digest = sketches.filter(F.col("n_shingles") > 0).groupBy("digest")
    representative = F.min(F.struct("key", "n_shingles", "signature")).alias("example")
    nodes = by_digest.agg(
        F.min("key.id").alias("first_id"), representative, salt_bitmask("key")
    )
    node_id = F.monotonically_increasing_id().alias("node")
    return ScratchTable(
        nodes.select(node_id, "digest", "first_id", "lanes", "example.*")
    )


def _build_candidate_details(
    texts: DataFrame, nodes: DataFrame, members: DataFrame
) -> ScratchTable:
    """Look up the ``text`` and ``signature`` of each node that belongs to a neighbourhood."""
    candidates = nodes.join(members.hint("merge"), "node", "left_semi")
    candidate_texts = texts.join(
        materialise_with_join_hint(candidates.select("key", "node")), "key"
    )
    deduplicated = top_k_per_group(candidate_texts, ["node"], 1, "node").select(
        "node", "text"
    )
    return ScratchTable(
        deduplicated.join(candidates.select("node", "signature").hint("merge"), "node")
    )


def _find_components(
    nodes: DataFrame,
    members: DataFrame,
    details: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Find connected components, returning ``digest``, ``lanes`` and ``component_id`` per node."""
    settings = (
        similarity.shingle_words,
        similarity.min_collisions(),
        similarity.percent,
    )

    def find_tile_edges(rows: pa.Table) -> pa.Table:
        return TileJoin(rows, *settings).spanning_edges()

    def find_edges(tiles: DataFrame) -> DataFrame:
        enriched = tiles.join(details.hint("merge"), "node")
        grouped = enriched.groupBy("leader", "left_block", "right_block")
        return ScratchTable(
            grouped.applyInArrow(find_tile_edges, "node long, neighbour long")
        ).rows

    node_keys = nodes.select("node", "first_id", "digest", "lanes")
    edges = find_edges(_build_leader_tiles(members))
    components = ScratchTable(with_component_ids(node_keys, edges)).rows
    extra_edges = find_edges(
        _build_unmatched_tiles(members, components, similarity, block_shingles)
    )
    return (
        components
        if extra_edges.isEmpty()
        else with_component_ids(node_keys, edges.union(extra_edges))
    )


def _build_prefix_postings(
    nodes: DataFrame, similarity: SimilarityConfig
) -> ScratchTable:
    """Build each node's prefix postings and ``centrality``, excluding singleton posting lists."""
    postings = nodes.select("node", F.posexplode("signature")).select(
        "node", F.xxhash64("pos", "col").alias("list")
    )
    lengths = postings.groupBy("list").agg(
        F.count("*").alias("length"), salt_bitmask("node")
    )
    lists_by_length = F.sort_array(F.collect_list(F.struct("length", "list")))["list"]
    max_mismatches = F.size("lists") - similarity.min_collisions()
    return ScratchTable(
        join_groups_salted(
            postings, lengths.filter(F.col("length") > 1), ["list"], "node"
        )
        .repartition("node")
        .groupBy("node")
        .agg(lists_by_length.alias("lists"), F.sum("length").alias("centrality"))
        .filter(max_mismatches >= 0)
        .join(nodes.select("node", "n_shingles").hint("merge"), "node")
        .select(
            "node",
            "n_shingles",
            "centrality",
            F.explode(F.slice("lists", 1, max_mismatches + 1)).alias("list"),
        )
    )


def _build_neighbourhoods(
    prefixes: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return each ``leader``'s nodes, their shared ``lists`` and the block count, ``blocks``."""
    leaders = (
        prefixes.groupBy("list")
        .agg(
            F.max(F.struct("centrality", "node"))["node"].alias("leader"),
            F.count("*").alias("length"),
            salt_bitmask("node"),
        )
        .filter(F.col("length") > 1)
    )
    with_leaders = join_groups_salted(prefixes, leaders, ["list"], "node")
    lists = F.collect_list("list").alias("lists")
    with ScratchTable(
        with_leaders.groupBy("leader", "node", "n_shingles").agg(lists)
    ) as members:
        n_blocks = _block_count(F.lit(True), similarity, block_shingles).alias("blocks")
        block_counts = members.groupBy("leader").agg(n_blocks, salt_bitmask("node"))
        return ScratchTable(
            join_groups_salted(members, block_counts, ["leader"], "node")
        ).rows


def _block_count(
    condition: Column, similarity: SimilarityConfig, block_shingles: int
) -> Column:
    total_size = F.sum(F.when(condition, F.col("n_shingles") + similarity.coordinates))
    return F.least(F.ceil(total_size / block_shingles), F.count_if(condition))


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Build one self-join tile per block, including the leader, with all nodes unconnected."""
    is_leader = F.col("node") == F.col("leader")
    n_blocks = F.col("blocks")
    non_leaders = members.filter(~is_leader).withColumn(
        "left_block", assign_block("node", n_blocks)
    )
    leaders = members.filter(is_leader).withColumn(
        "left_block", explode_blocks(n_blocks)
    )
    return non_leaders.union(leaders).withColumns(
        {
            "right_block": F.col("left_block"),
            "label": F.col("node"),
            "probes": F.lit(True),
            "listed": F.lit(True),
        }
    )


def _build_unmatched_tiles(
    members: DataFrame,
    components: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Pair nodes outside the leader's component with every block of a multi-block neighbourhood."""
    label = F.xxhash64(
        "component_id", F.when(F.col("component_id").isNull(), F.col("digest"))
    )
    labels = components.select("node", label.alias("label"))
    multi_block_members = members.filter(F.col("blocks") > 1).join(
        labels.hint("merge"), "node"
    )
    leader_label = F.max(
        F.when(F.col("node") == F.col("leader"), F.col("label"))
    ).alias("inside")
    leader_labels = multi_block_members.groupBy("leader").agg(
        leader_label, salt_bitmask("node")
    )
    labelled = ScratchTable(
        join_groups_salted(multi_block_members, leader_labels, ["leader"], "node")
    ).rows
    is_unmatched = F.col("label") != F.col("inside")
    unmatched_blocks = _block_count(is_unmatched, similarity, block_shingles).alias(
        "outside_blocks"
    )
    block_counts = labelled.groupBy("leader").agg(
        unmatched_blocks, salt_bitmask("node")
    )
    candidates = join_groups_salted(
        labelled, block_counts.filter(F.col("outside_blocks") > 0), ["leader"], "node"
    )
    probe_side, build_side = assign_tiles(
        candidates.filter(is_unmatched),
        candidates,
        "node",
        F.col("outside_blocks"),
        F.col("blocks"),
    )
    return (
        probe_side.withColumn("probes", F.lit(True))
        .unionByName(build_side.withColumn("probes", F.lit(False)))
        .withColumn("listed", ~F.col("probes"))
    )


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"], _SLICE_BYTES):
            shingle_sets = build_shingle_sets(
                batch["text"][row_slice], similarity.shingle_words
            )
            signature_matrix = signatures(shingle_sets, similarity.coordinates).view(
                np.int64
            )
            yield pa.record_batch(
                {
                    "key": batch["key"][row_slice],
                    "n_shingles": np.diff(shingle_sets.offsets),
                    "digest": compute_digests(shingle_sets),
                    "signature": matrix_to_list_array(signature_matrix),
                }
            )
