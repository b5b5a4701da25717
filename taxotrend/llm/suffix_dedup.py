"""Exact substring deduplication across documents using a suffix array (Lee et al., 2022).

Suffixes are sorted using a difference cover. Adjacent suffixes with the same leading window form a
run, and a suffix is a duplicate if its run contains one from an earlier document.

Three lossless steps shrink the input to the sort. Exact duplicates of a whole text are handled
separately. Windows with a unique anchor (minimizer) are pruned, since identical windows share an
anchor. Finally, identical windows within a block are sorted as a single suffix.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxotrend.core.joins import materialise_with_join_hint
from taxotrend.core.scratch import ScratchTable
from taxotrend.llm.arrays import (
    binary_array,
    flatten_binary,
    list_array,
    odd_multipliers,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    text_slices,
    find_true_runs,
)
from taxotrend.llm.batches import limit_arrow_batch_size
from taxotrend.llm.block_sort import RANGE_RECORDS, BlockSorter, Ordering, Combiner
from taxotrend.llm.byte_records import (
    dense_ranks,
    gather_windows,
    to_bytes,
    to_numbers,
    byte_width,
)
from taxotrend.llm.difference_cover import suffix_order
from taxotrend.llm.keys import join_groups_salted, salt_bitmask, unpack_row, pack_row
from taxotrend.llm.text_blocks import (
    BLOCK_BYTES,
    BLOCK_WRITE_OPTIONS,
    Block,
    block_to_record_batch,
    iter_blocks,
    extract_covered_pieces,
    pack_blocks,
    window_offsets,
    window_starts,
)

MIN_BYTES = 50
_KEY_COLUMNS = ["id", "digest"]
_ANCHOR_BYTES = 7
# Candidate windows at most this far apart are grouped, so near-duplicates land in the same block.
_STRETCH_GAP = 256
_PIECES_SCHEMA = "id long, digest long, start long, text binary, stretch long"
_SPANS_SCHEMA = "id long, digest long, start long, end long"
_RESULT_SCHEMA = "removed array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    range_records: int = RANGE_RECORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate substrings, adding the UTF-8 byte spans ``removed`` and the bytes ``kept``.

    A byte is removed if it is part of a ``min_bytes``-long substring that also occurs in the
    original text of a document with a smaller integer id. Spans are maximal and sorted, with a
    ``start`` and an exclusive ``end``. They may split a multi-byte character. ``block_bytes`` and
    ``range_records`` bound per-task memory and do not affect the result.

    A null text is treated as empty. Duplicates within a document, or between rows with the same id,
    are retained. Rows with a null id are excluded from matching. Other columns pass through unless
    overwritten by an output column. Empty input gives empty output.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be at least 1, not {min_bytes}")
    limit_arrow_batch_size(documents.sparkSession)
    text = F.coalesce(text_column, F.lit("")).cast("binary")
    doc_id = F.col(id_column).cast("long").alias("id")
    rows = documents.select(
        pack_row(documents),
        doc_id,
        F.xxhash64(text).alias("digest"),
        text.alias("text"),
    )
    texts = rows.drop("row").filter(
        F.col("id").isNotNull() & (F.length("text") >= min_bytes)
    )

    exact_duplicates = _find_exact_duplicate_spans(texts)
    originals = texts.join(
        materialise_with_join_hint(exact_duplicates.select(*_KEY_COLUMNS)),
        _KEY_COLUMNS,
        "left_anti",
    )
    whole_texts = originals.withColumn("start", F.lit(0))
    with ScratchTable(
        pack_blocks(whole_texts, min_bytes, block_bytes), BLOCK_WRITE_OPTIONS
    ) as blocks:
        candidates = _find_candidate_pieces(blocks, min_bytes, range_records)
    with candidates as pieces:
        clustered = pieces.repartitionByRange(
            "stretch", "id", "start"
        ).sortWithinPartitions("stretch")
        packed = ScratchTable(
            pack_blocks(clustered, min_bytes, block_bytes), BLOCK_WRITE_OPTIONS
        )
    with packed as blocks:
        repeated_spans = _find_repeated_spans(blocks, min_bytes, range_records)

    spans_agg = F.collect_set(F.struct("start", "end")).alias("spans")
    spans = (
        repeated_spans.union(exact_duplicates)
        .repartition(*_KEY_COLUMNS)
        .groupBy(*_KEY_COLUMNS)
        .agg(spans_agg)
    )
    original_text = F.coalesce(F.col("row").getField(text_column), F.lit("")).cast(
        "binary"
    )
    result = rows.drop("text").join(spans.hint("merge"), _KEY_COLUMNS, "left")
    result = result.withColumn(
        "cut",
        F.arrow_udf(_remove_spans, _RESULT_SCHEMA)(
            original_text, F.coalesce("spans", F.array())
        ),
    )
    return unpack_row(result, removed=F.col("cut.removed"), kept=F.col("cut.kept"))


def _find_exact_duplicate_spans(texts: DataFrame) -> DataFrame:
    """Return a full-text span for each exact duplicate of a document with a smaller id."""
    content_hash = F.unhex(F.sha2("text", 256)).alias("content")
    start = F.lit(0).cast("long").alias("start")
    end = F.length("text").cast("long").alias("end")
    with ScratchTable(texts.select(*_KEY_COLUMNS, content_hash, end)) as rows:
        first_ids = rows.groupBy("content").agg(
            F.min("id").alias("first_id"), salt_bitmask("id")
        )
        duplicates = join_groups_salted(rows, first_ids, ["content"], "id").filter(
            F.col("id") > F.col("first_id")
        )
        return ScratchTable(
            duplicates.select(*_KEY_COLUMNS, start, "end").distinct()
        ).rows


def _find_candidate_pieces(
    blocks: DataFrame, window: int, range_records: int
) -> ScratchTable:
    """Find the pieces of text whose windows have an anchor that occurs more than once."""

    def build_records(block: Block) -> np.ndarray:
        anchors, _ = _compute_anchors(block, window)
        return to_bytes(anchors << 8 | 1, _ANCHOR_BYTES + 1)

    def extract_pieces(block: Block, occurrences: np.ndarray) -> pa.RecordBatch:
        anchors, bounds = _compute_anchors(block, window)
        piece_starts = np.searchsorted(bounds, window_offsets(block, window))
        run_starts, run_ends = find_true_runs(occurrences > 1, piece_starts)
        pieces = extract_covered_pieces(
            block, bounds[run_starts], bounds[run_ends], window
        )
        gaps = bounds[run_starts] - np.roll(bounds[run_ends], 1)
        is_group_start = (gaps > _STRETCH_GAP) | (
            pieces["ids"] != np.roll(pieces["ids"], 1)
        )
        is_group_start[:1] = True
        max_anchors = np.maximum.reduceat(
            anchors * (occurrences > 1), run_starts[is_group_start]
        )
        return pa.record_batch(
            {
                "id": pieces["ids"],
                "digest": pieces["digests"],
                "start": pieces["starts"],
                "text": binary_array(
                    pieces["text"], lengths_to_offsets(pieces["lengths"])
                ),
                "stretch": mix64(max_anchors).view(np.int64)[
                    np.cumsum(is_group_start) - 1
                ],
            }
        )

    sorter = BlockSorter.fitted_to(blocks, range_records)
    return sorter.with_totals(
        blocks,
        Ordering(build_records, _ANCHOR_BYTES),
        Combiner(np.add, 1),
        blocks,
        extract_pieces,
        _PIECES_SCHEMA,
    )


def _compute_anchors(block: Block, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the run-length encoded window anchors: one anchor per run, and the run offsets.

    A window's anchor is the minimum hash of its fixed-length substrings (Schleimer et al., 2003).
    """
    doublings = max(2 * window // 3, 1).bit_length() - 1
    hashes = block["text"].astype(np.uint64)
    for step, factor in enumerate(odd_multipliers(doublings)):
        scaled = hashes[: -(1 << step)] * factor
        hashes = np.add(scaled, hashes[1 << step :], out=scaled)
    num_covered = 1
    num_substrings = window - (1 << doublings) + 1
    while num_covered < num_substrings:
        step = min(num_covered, num_substrings - num_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_covered = num_covered + step

    positions = window_starts(block, window)
    offsets = window_offsets(block, window)
    min_hashes = hashes[positions]
    is_boundary = np.r_[True, min_hashes[1:] != min_hashes[:-1], True]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return mix64(min_hashes[bounds[:-1]]), bounds


def _find_repeated_spans(
    blocks: DataFrame, window: int, range_records: int
) -> DataFrame:
    """Find spans covered by windows that also occur in an earlier document. Spans may overlap."""
    id_bounds = (F.min(F.array_min("ids")), F.max(F.array_max("ids")))
    min_id, max_id = blocks.agg(*map(F.zeroifnull, id_bounds)).first()
    min_id_combiner = Combiner(np.minimum, byte_width(max_id - min_id))

    def get_window_doc_ids(block: Block) -> np.ndarray:
        return np.repeat(
            (block["ids"] - min_id).view(np.uint64), block["lengths"] - window + 1
        )

    def extract_spans(block: Block, earliest_ids: np.ndarray) -> pa.RecordBatch:
        is_duplicate = earliest_ids[
            np.cumsum(block["steps"].view(np.int32))
        ] < get_window_doc_ids(block)
        pieces = extract_covered_pieces(
            block, *find_true_runs(is_duplicate, window_offsets(block, window)), window
        )
        ends = pieces["starts"] + pieces["lengths"]
        columns = [pieces["ids"], pieces["digests"], pieces["starts"], ends]
        return pa.record_batch(columns, [*_KEY_COLUMNS, "start", "end"])

    schema = (
        "block long, text binary, lengths array<long>, ids array<long>, steps binary"
    )
    deduplicated = blocks.mapInArrow(
        partial(_deduplicate_windows, window=window), schema
    )
    with ScratchTable(deduplicated, BLOCK_WRITE_OPTIONS) as distinct:
        sorter = BlockSorter.fitted_to(distinct, range_records)
        target_blocks = blocks.join(
            distinct.select("block", "steps").hint("merge"), "block"
        )
        with suffix_order(distinct.drop("steps"), sorter, window) as (
            prepared,
            suffixes,
        ):

            def build_records(block: Block) -> np.ndarray:
                ids = to_bytes(get_window_doc_ids(block), min_id_combiner.width)
                return np.hstack([suffixes.records(block), ids])

            ordering = Ordering(build_records, suffixes.width, suffixes.rank)
            spans = sorter.with_totals(
                prepared,
                ordering,
                min_id_combiner,
                target_blocks,
                extract_spans,
                _SPANS_SCHEMA,
            )
    return spans.rows


def _deduplicate_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate the windows of each block, keeping the earliest occurrence.

    ``steps`` is delta-encoded: its cumulative sum maps each original window to the retained one.
    """
    for batch in batches:
        for block in iter_blocks(batch):
            positions = window_starts(block, window)
            offsets = window_offsets(block, window)
            piece_order = np.argsort(block["ids"], kind="stable")
            window_order = concat_ranges(
                offsets[piece_order], np.diff(offsets)[piece_order]
            )
            earliest = window_order[
                _find_first_occurrences(block["text"], positions[window_order], window)
            ]
            keep_mask = np.zeros(len(positions), bool)
            keep_mask[earliest] = True
            inverse_indices = np.empty(len(positions), np.int32)
            inverse_indices[window_order] = lengths_to_offsets(keep_mask)[earliest]
            pieces = extract_covered_pieces(
                block, *find_true_runs(keep_mask, offsets), window
            )
            deltas = np.diff(inverse_indices, prepend=np.int32(0)).view(np.uint8)
            piece_columns = {name: pieces[name] for name in ("text", "lengths", "ids")}
            yield block_to_record_batch(
                {"block": block["block"], **piece_columns, "steps": deltas}
            )


def _find_first_occurrences(
    text: np.ndarray, positions: np.ndarray, window: int
) -> np.ndarray:
    """Map each window to the first one with the same hash, or to itself if their bytes differ."""
    word_size = min(8, window)
    indices = np.arange(len(positions))
    words = to_numbers(
        gather_windows(text[:, None], np.arange(len(text) - word_size + 1), word_size)
    )
    shifted = [
        words[shift:]
        for shift in (*range(0, window - word_size, word_size), window - word_size)
    ]
    hashes = np.zeros(len(shifted[-1]), np.uint64)
    for part, factor in zip(shifted, odd_multipliers(len(shifted))):
        hashes ^= hashes >> 32
        hashes += part[: len(hashes)]
        hashes *= factor
    ranks = dense_ranks(to_bytes(hashes[positions] >> 24, 5))
    first_by_rank = np.full(len(positions), len(positions))
    np.minimum.at(first_by_rank, ranks, indices)
    first_indices = first_by_rank[ranks]
    first_positions = positions[first_indices]
    is_equal = np.ones(len(positions), bool)
    for part in shifted:
        is_equal &= part[positions] == part[first_positions]
    return np.where(is_equal, first_indices, indices)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans, and return them with each text's remaining bytes."""
    chunks = text_slices(texts, BLOCK_BYTES)
    return pa.concat_arrays(
        [_remove_spans_from_slice(texts[chunk], spans[chunk]) for chunk in chunks]
    )


def _remove_spans_from_slice(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    data, offsets = flatten_binary(texts)
    text_indices = np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy())
    starts, ends = (
        offsets[text_indices] + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    is_removed = np.zeros(len(data), bool)
    for start, end in zip(starts.tolist(), ends.tolist()):
        is_removed[start:end] = True
    starts, ends = find_true_runs(is_removed, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    base_offsets = np.repeat(offsets[:-1], np.diff(span_offsets))
    removed = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    remaining = binary_array(
        data[~is_removed], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    return pa.StructArray.from_arrays(
        [list_array(removed, span_offsets), remaining], ["removed", "kept"]
    )
