"""Read raw CSV records with their source ``file`` and sortable position in it (``place``)."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxotrend.core.scratch import ScratchTable, checkpoint
from taxotrend.functions.text import has_unpaired_quote

# Record terminator for files restored from a table, whose records may contain line breaks.
RECORD_SEPARATOR = "\x1e\x00\x1f\n"

_FRAGMENT_SCHEMA = (
    "file string, block long, read_order long, line_text string, part_of long"
)


def read_delimited_records(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read records delimited by ``separator`` from a file, or recursively from a folder."""
    position = F.struct(
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("read_order"),
    )
    return spark.read.text(path, lineSep=separator, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        position.alias("place"),
        F.col("value").alias("line_text"),
    )


def read_quoted_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV records with RFC 4180 quoting, including multiline quoted fields.

    Lines with an unpaired quote alternately open and close multiline records, so counting them
    per block allows a large file to be read in parallel. Each task merges its own lines, and only
    records that cross a block or batch boundary are shuffled. The result is materialized.
    Raises ``ValueError`` if a file ends inside a quoted field.
    """
    block_keys = ["file", "block"]
    quote_toggle = has_unpaired_quote("line_text").cast("long")
    lines_df = read_delimited_records(spark, path, "\n").select(
        "file", "place.*", "line_text", quote_toggle.alias("turn")
    )
    file_window = Window.partitionBy("file").orderBy("block")
    blocks_df = checkpoint(
        lines_df.groupBy(*block_keys)
        .agg(F.sum("turn").alias("turns"))
        .withColumn("turns_before", F.sum("turns").over(file_window) - F.col("turns"))
    )
    file_totals_df = blocks_df.groupBy("file").agg(F.sum("turns").alias("turns"))
    for file, _ in file_totals_df.filter(F.col("turns") % 2 == 1).take(1):
        raise ValueError(f"A quoted field of {file} is never closed")

    # Only the later blocks of large files match this filter. A broadcast join preserves line order.
    later_blocks_df = F.broadcast(
        blocks_df.filter(F.col("turns_before") > 0).drop("turns")
    )
    lines_df = lines_df.join(later_blocks_df, block_keys, "left")
    fragments_df = ScratchTable(
        lines_df.mapInArrow(_iter_record_fragments, _FRAGMENT_SCHEMA)
    ).rows
    fragments_df = fragments_df.withColumn("place", F.struct("block", "read_order"))
    is_complete = F.col("part_of").isNull()
    sorted_texts = F.sort_array(F.collect_list(F.struct("place", "line_text")))[
        "line_text"
    ]
    merged_df = ScratchTable(
        fragments_df.filter(~is_complete)
        .groupBy("file", "part_of")
        .agg(
            F.min("place").alias("place"),
            F.array_join(sorted_texts, "\n").alias("line_text"),
        )
    ).rows
    columns = ["file", "place", "line_text"]
    records_df = (
        fragments_df.filter(is_complete)
        .select(*columns)
        .union(merged_df.select(*columns))
    )
    return records_df.withColumn("line_text", F.rtrim("line_text", F.lit("\r")))


def _iter_record_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield record fragments by merging each record's lines within a single block and batch."""
    block_key, quote_count = None, 0
    for batch in filter(len, batches):
        change_masks = (
            pc.not_equal(batch[key][1:], batch[key][:-1]) for key in ("file", "block")
        )
        change_indices = pc.indices_nonzero(pc.or_(*change_masks)).to_pylist()
        for start, end in pairwise(
            [0, *(index + 1 for index in change_indices), len(batch)]
        ):
            lines = batch[start:end]
            if block_key != (
                current_key := (lines["file"][0].as_py(), lines["block"][0].as_py())
            ):
                block_key = current_key
                quote_count = lines["turns_before"][0].as_py() or 0
            cumulative_counts = np.cumsum(np.r_[quote_count, lines["turn"].to_numpy()])
            quote_count = cumulative_counts[-1]
            yield _merge_record_lines(lines, cumulative_counts)


def _merge_record_lines(
    lines: pa.RecordBatch, quote_counts: np.ndarray
) -> pa.RecordBatch:
    """Merge consecutive lines into records.

    ``quote_counts`` is the file's cumulative count of unpaired quotes before each line and after
    the last. For an incomplete record, ``part_of`` is its index among the file's multiline records.
    """
    in_quotes = quote_counts % 2 == 1
    offsets = np.flatnonzero(np.r_[True, ~in_quotes[1:-1], True]).astype(np.int32)
    starts, ends = offsets[:-1], offsets[1:]
    texts = lines["line_text"]
    merged = pc.binary_join(
        pa.ListArray.from_arrays(offsets, texts), pa.scalar("\n", texts.type)
    )
    record_ids = pa.array(
        quote_counts[starts] // 2, mask=~(in_quotes[starts] | in_quotes[ends])
    )
    start_positions = lines.select(["file", "block", "read_order"]).take(starts)
    return start_positions.append_column("line_text", merged).append_column(
        "part_of", record_ids
    )
