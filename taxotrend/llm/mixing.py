"""Weighted source mixing using Sainte-Lague (Webster) apportionment of fixed-size token blocks.

Each source's documents are concatenated in seeded random order into a circular token sequence,
which is split into equal blocks. Each shard is allocated a whole number of blocks from every
source. Shards read consecutive blocks from a seeded random starting block, so no token repeats
until all of its source's tokens have been used, and few documents are split.

Unpartitioned windows process only one row per source. Documents are sorted only within small hash
buckets (the ``lane`` column).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxotrend.core.scratch import checkpoint
from taxotrend.functions.columns import ColumnOrName, as_column
from taxotrend.llm.keys import unpack_row, pack_row

MAX_BLOCK_SIZE = 1024
# If no block size is configured, it is reduced until the smallest target spans this many blocks.
MIN_BLOCKS = 128
_BUCKETS_PER_SOURCE = 4096


@dataclass(frozen=True)
class MixRule:
    """Settings to sample ``total_ratio`` times the total tokens, up to ``max_epochs`` per source."""

    total_ratio: float = 1.0
    max_epochs: int = 1
    shards: int = 64
    block_tokens: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        counts = [
            n
            for n in (self.max_epochs, self.shards, self.block_tokens)
            if n is not None
        ]
        if self.total_ratio < 0 or min(counts) < 1:
            raise ValueError(
                f"The ratio may not be negative, nor a count below 1: {self}"
            )


def word_count(text: ColumnOrName) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign a ``weight`` to each ``source`` round-robin, in code point order with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = documents.select(F.col(source_column).alias("source")).distinct()
    return sources.withColumn(
        "weight", F.lit(list(weight_cycle))[source_index % len(weight_cycle)]
    )


class SourceMix:
    """A source-weighted mix of documents, where ``size`` is each document's token count.

    ``weights`` has ``source`` and ``weight`` columns; weights for duplicate sources are summed.
    Null is treated as a regular source. Sources without a positive weight contribute no tokens, and
    null or negative sizes count as 0. Every row counts as a document, including duplicates and rows
    with a null id. If all sources reach ``max_epochs``, the mix is smaller than requested. The mix
    is deterministic for a given input and seed, regardless of partitioning. Empty input produces an
    empty mix.

    ``quotas`` holds the number of ``blocks`` allocated to each ``shard`` from each ``source``.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame,
        size: ColumnOrName,
        rule: MixRule = MixRule(),
        id_column: str = "doc_id",
        source_column: str = "source",
    ) -> None:
        rows = documents.select(
            pack_row(documents),
            _source_key(source_column),
            F.greatest(as_column(size).cast("long"), F.lit(0)).alias("size"),
            F.xxhash64(F.lit(rule.seed), id_column).alias("draw"),
        ).withColumn("lane", F.pmod("draw", F.lit(_BUCKETS_PER_SOURCE)))
        buckets = checkpoint(
            rows.groupBy("key", "lane").agg(F.sum("size").alias("lane_size"))
        )
        source_sizes = buckets.groupBy("key").agg(
            F.sum("lane_size").alias("source_size")
        )
        targets = checkpoint(_compute_targets(source_sizes, weights, rule))
        total_target, min_target, n_sources = (
            targets.filter(F.col("target") > 0)
            .agg(
                F.zeroifnull(F.sum("target")),
                F.zeroifnull(F.min("target")),
                F.count("*"),
            )
            .first()
        )
        default_block_size = min(MAX_BLOCK_SIZE, max(1, int(min_target / MIN_BLOCKS)))
        self.block_tokens = rule.block_tokens or default_block_size
        n_blocks = round(round(total_target, 3) / self.block_tokens)
        self._shards = rule.shards
        self._quotas = checkpoint(
            _apportion_blocks(targets, total_target, n_sources, n_blocks, rule.shards)
        )
        self._placed = _assign_ranges(
            rows, buckets, self._selections(targets, rule), rule
        )
        self.quotas = self._quotas.select("shard", "key.source", "blocks")

    def documents(self) -> DataFrame:
        """Return every row with token counts ``size``, ``source_size``, ``target`` and ``taken``.

        ``target`` applies to the row's source, and ``taken`` is the number sampled from the row.
        As in ``whole_documents`` and ``pieces``, other columns pass through unless an output column
        has the same name.
        """
        names = ("size", "source_size", "target", "taken")
        return unpack_row(self._placed, **{name: F.col(name) for name in names})

    def whole_documents(self) -> DataFrame:
        """Repeat each row by the number of times it is sampled, rounded to the nearest integer."""
        n_copies = F.zeroifnull(F.round(F.try_divide("taken", "size"))).cast("int")
        return unpack_row(
            self._placed.select("row", F.explode(F.array_repeat(F.lit(0), n_copies)))
        )

    def pieces(self) -> DataFrame:
        """Return document slices per ``shard``, with 0-based ``first_token`` and length ``tokens``."""
        # Binned range join: split the sampled tokens into bins about the size of one shard's quota.
        bin_size = F.ceil(F.col("source_blocks") / self._shards) * self.block_tokens

        def explode_bins(start: Column, end: Column) -> Column:
            first_bin, last_bin = (
                F.floor(offset / bin_size) for offset in (start, end - 1)
            )
            return F.explode(F.sequence(first_bin, last_bin)).alias("stretch")

        start = F.col("range.start")
        end = F.col("range.end")
        quota_start = F.col("blocks_before") * self.block_tokens
        quota_end = quota_start + F.col("blocks") * self.block_tokens
        quotas = (
            self._quotas.filter(F.col("blocks") > 0)
            .withColumn(
                "source_blocks", F.sum("blocks").over(Window.partitionBy("key"))
            )
            .select(
                "key",
                "shard",
                "blocks",
                "blocks_before",
                explode_bins(quota_start, quota_end),
            )
        )
        overlap_start = F.greatest(start, quota_start)
        overlap_end = F.least(end, quota_end)
        overlaps = (
            self._placed.withColumn("range", F.explode("ranges"))
            .select("*", explode_bins(start, end))
            .join(quotas, ["key", "stretch"])
            .filter(
                (overlap_start < overlap_end)
                & (F.floor(overlap_start / bin_size) == F.col("stretch"))
            )
        )
        first_token = overlap_start - F.col("range.origin")
        return unpack_row(
            overlaps,
            shard=F.col("shard"),
            first_token=first_token,
            tokens=overlap_end - overlap_start,
        )

    def _selections(self, targets: DataFrame, rule: MixRule) -> DataFrame:
        """Compute the token offset (``begin``) and ``length`` of each source's sampled range."""
        block_counts = self._quotas.groupBy("key").agg(
            F.sum("blocks").alias("source_blocks")
        )
        size = F.col("source_size")
        blocks_per_epoch = F.greatest(F.floor(size / self.block_tokens), F.lit(1))
        start_offset = (
            F.pmod(F.xxhash64(F.lit(rule.seed), "key"), blocks_per_epoch)
            * self.block_tokens
        )
        length = F.least(
            F.zeroifnull("source_blocks") * self.block_tokens, rule.max_epochs * size
        )
        return targets.join(block_counts, "key", "left").withColumns(
            {"begin": start_offset, "length": length}
        )


def _source_key(source_column: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(source_column).alias("source")).alias("key")


def _compute_targets(
    source_sizes: DataFrame, weights: DataFrame, rule: MixRule
) -> DataFrame:
    """Split the token budget by source weight, redistributing any excess over a source's cap.

    Uses water-filling: sources saturate in ascending order of cap / weight. For each source,
    assuming all earlier ones are saturated gives a candidate level in tokens per unit weight.
    The actual level is the maximum of these candidates.
    """
    weight = F.col("weight")
    cap = rule.max_epochs * F.col("source_size")
    source_weights = weights.groupBy(_source_key("source")).agg(
        F.sum(weight.cast("double")).alias("weight")
    )
    valid_weights = source_weights.filter((weight > 0) & (weight < float("inf")))
    saturation_order = Window.orderBy(F.asc_nulls_last(cap / weight), "key")
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    budget = rule.total_ratio * F.sum("source_size").over(full_window)
    remaining_weight = F.sum(weight).over(full_window) - F.zeroifnull(
        F.sum(weight).over(preceding_window)
    )
    level = F.try_divide(
        budget - F.zeroifnull(F.sum(cap).over(preceding_window)), remaining_weight
    )
    target = F.least(cap, F.zeroifnull(weight * F.max("level").over(full_window)))
    return (
        source_sizes.join(valid_weights, "key", "left")
        .withColumn("level", F.when(weight.isNotNull(), level))
        .select("key", "source_size", target.cast("double").alias("target"))
    )


def _apportion_blocks(
    targets: DataFrame,
    total_target: float,
    n_sources: int,
    n_blocks: int,
    n_shards: int,
) -> DataFrame:
    """Allocate ``blocks`` per shard and source, with the running offset in ``blocks_before``.

    Blocks go to the highest quotients ``target / (2 * block + 1)``. Each shard gets the difference
    between the cumulative allocations at its end and its start, so rounding errors do not
    accumulate across shards. The cutoff divisor is known to within half a block per source, so only
    the few quotients within that margin are ranked.
    """
    shard_number = (F.col("shard") + 1).cast("long")
    cumulative_blocks = shard_number * (n_blocks // n_shards) + F.least(
        shard_number, F.lit(n_blocks % n_shards)
    )

    def estimate_allocation(margin: float) -> Column:
        return F.floor(
            F.greatest(cumulative_blocks + margin, F.lit(0))
            * F.col("target")
            / (total_target or 1)
            + 0.5
        )

    shard_window = Window.partitionBy("shard")
    candidates = (
        targets.filter(F.col("target") > 0)
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
        .withColumn("certain", estimate_allocation(-n_sources / 2 - 1))
        .withColumn("open", cumulative_blocks - F.sum("certain").over(shard_window))
        .withColumn(
            "block",
            F.explode(F.sequence("certain", estimate_allocation(n_sources / 2 + 1))),
        )
    )
    quotient = F.col("target") / (2 * F.col("block") + 1)
    is_allocated = F.row_number().over(
        shard_window.orderBy(quotient.desc(), "key")
    ) <= F.col("open")
    blocks_before = F.lag("seats", 1, 0).over(
        Window.partitionBy("key").orderBy("shard")
    )
    return (
        candidates.withColumn("won", is_allocated)
        .groupBy("shard", "key")
        .agg((F.max("certain") + F.count_if("won")).alias("seats"))
        .withColumn("blocks_before", blocks_before)
        .withColumn("blocks", F.col("seats") - F.col("blocks_before"))
        .drop("seats")
    )


def _assign_ranges(
    rows: DataFrame, buckets: DataFrame, selections: DataFrame, rule: MixRule
) -> DataFrame:
    """Add each row's token ``ranges`` in its source's sample and their total length, ``taken``."""

    def sum_preceding(name: str, window: Window) -> Column:
        return F.zeroifnull(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    def build_epoch_range(epoch: Column) -> Column:
        origin = F.col("offset") + epoch * F.col("source_size") - F.col("begin")
        start = F.greatest(origin, F.lit(0))
        end = F.least(origin + F.col("size"), F.col("length"))
        return F.struct(origin.alias("origin"), start.alias("start"), end.alias("end"))

    bucket_offset = sum_preceding(
        "lane_size", Window.partitionBy("key").orderBy("lane")
    )
    buckets = buckets.withColumn("lane_offset", bucket_offset).join(selections, "key")
    offset_in_bucket = sum_preceding(
        "size", Window.partitionBy("key", "lane").orderBy("draw", "size")
    )
    epoch_ranges = F.transform(
        F.sequence(F.lit(0), F.lit(rule.max_epochs)), build_epoch_range
    )
    sampled_tokens = F.aggregate(
        "ranges", F.lit(0).cast("long"), lambda acc, r: acc + r["end"] - r["start"]
    )
    return (
        rows.join(buckets.hint("merge"), ["key", "lane"])
        .withColumn("offset", F.col("lane_offset") + offset_in_bucket)
        .withColumn("ranges", F.filter(epoch_ranges, lambda r: r["start"] < r["end"]))
        .withColumn("taken", sampled_tokens)
    )
