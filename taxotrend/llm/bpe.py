"""Byte-pair encoding and decoding using joins against word and token lookup tables."""

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from taxotrend.core.scratch import ScratchTable
from taxotrend.llm.arrays import (
    binary_array,
    flatten_binary,
    list_array,
    lengths_to_offsets,
    text_slices,
)
from taxotrend.llm.batches import limit_arrow_batch_size
from taxotrend.llm.keys import unpack_row, pack_row

# Limits on the broadcast table of common words: row count, and bytes per word including its ids.
MAX_COMMON_WORDS = 1 << 19
MAX_COMMON_WORD_BYTES = 64
# Transferring a row to Python costs far more than joining it, so pack several items per row.
_ITEMS_PER_ROW = 16
_ROWS_PER_REGROUPING = 1 << 14
_WORD_BYTES_PER_CALL = 1 << 13
_BYTES_PER_SPLICE = 1 << 18
# Bytes that a byte-level vocabulary maps to themselves. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Vocabulary:
    """A BPE vocabulary from a ``tokenizers`` file; relative paths resolve under ``$TOKENIZER_DIR``.

    Tokens must not span a word and its trailing whitespace. The decoder must be byte-level or
    absent. Any truncation and padding configured in the file are disabled.
    """

    def __init__(self, path: str) -> None:
        tokenizer_dir = os.environ.get("TOKENIZER_DIR", "")
        self._tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.definition = self._tokenizer.to_str()
        config = json.loads(self.definition)
        self._decoder = (config["decoder"] or {}).get("type")
        if config["model"]["type"] != "BPE" or self._decoder not in (None, "ByteLevel"):
            raise ValueError(
                f"Not a BPE vocabulary with a byte-level decoder or none: {path}"
            )
        self.separator = b"" if self._decoder else b" "
        # The narrowest dtype that fits every id and leaves its maximum value free as a sentinel.
        self.id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()) + 1)

    def words(self, text: Column) -> Column:
        """Split text into one or more words at boundaries that no token crosses."""
        if self._tokenizer.encode(" \n ", add_special_tokens=False).ids:
            return F.split(text, r"(?U)(?<=\S)(?=\s)")
        return F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " ")

    def pieces(self, spark: SparkSession) -> DataFrame:
        """Return a lookup from token ``id`` to ``piece``, its separator-prefixed decoded bytes."""
        token_to_id = self._tokenizer.get_vocab()
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {
            chr(0x100 + index): byte for index, byte in enumerate(unprintable)
        }

        def decode_token(token: str) -> bytes:
            if self._decoder and char_to_byte.keys() >= set(token):
                return bytes(map(char_to_byte.get, token))
            return self.separator + token.encode()

        ids = pa.array(token_to_id.values(), pa.int32())
        table = pa.table({"id": ids, "piece": list(map(decode_token, token_to_id))})
        return ScratchTable(spark.createDataFrame(table)).rows


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    common_words: int = MAX_COMMON_WORDS,
    with_bytes: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace each row's text with the token ``ids`` of the full text.

    The ids match those of the ``tokenizers`` library, with no special tokens added. Each distinct
    word in the corpus is encoded once. Up to ``common_words`` of the most frequent are broadcast
    joined to avoid shuffling hot keys. The rest get placeholders, which are filled in position
    order after a shuffle join. ``common_words`` does not affect the result.
    ``with_bytes`` adds ``id_bytes``: the ids as little-endian unsigned 32-bit integers.

    Null and empty texts produce no ids. Duplicate rows and rows with duplicate or null ids are all
    encoded. Other columns pass through unless an output column replaces them. Empty input gives
    empty output.
    """
    limit_arrow_batch_size(documents.sparkSession)
    text = F.coalesce(text_column, F.lit(""))
    join_keys = ["id_hash", "text_hash"]
    texts = documents.select(
        pack_row(documents.drop(text_column)),
        F.hash(id_column).alias("id_hash"),
        F.xxhash64(text).alias("text_hash"),
        vocabulary.words(text).alias("words"),
    )
    words = texts.select(
        *join_keys, F.posexplode_outer("words").alias("position", "word")
    )
    common_lookup, rare_lookup = _build_token_lookups(
        words, join_keys, vocabulary, common_words
    )

    placeholder = b"\xff" * vocabulary.id_type.itemsize
    joined = _join_in_order(
        texts, F.struct("row", *join_keys), "words", common_lookup, placeholder
    )
    schema = _schema_with(texts.select("row", *join_keys), outline="binary")
    partial_encodings = joined.mapInArrow(_compress_partial_encodings, schema)
    output_types = {"ids": "array<int>"} | (
        {"id_bytes": "binary"} if with_bytes else {}
    )
    fill_placeholders = partial(
        _fill_missing_tokens, id_type=vocabulary.id_type, with_bytes=with_bytes
    )
    encoded = (
        partial_encodings.join(rare_lookup.hint("merge"), join_keys, "left")
        .select("row", "outline", F.coalesce("fillings", F.array()).alias("fillings"))
        .mapInArrow(
            fill_placeholders, _schema_with(texts.select("row"), **output_types)
        )
    )
    return unpack_row(encoded, **{name: F.col(name) for name in output_types})


def decode(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Replace each row's token ids with the decoded text, including special tokens.

    The vocabulary lookup is broadcast to avoid a shuffle. Null and unknown ids are skipped, a null
    or empty array decodes to an empty string, and invalid UTF-8 bytes become U+FFFD. Other columns
    pass through unless the text column replaces one.
    """
    limit_arrow_batch_size(encoded.sparkSession)
    rows = encoded.select(
        pack_row(encoded.drop(ids_column)), F.col(ids_column).alias("ids")
    )
    pieces = _join_in_order(
        rows, F.struct("row"), "ids", vocabulary.pieces(rows.sparkSession), b""
    )
    decoded = pieces.mapInArrow(
        _concat_pieces, _schema_with(rows.select("row"), pieces="binary")
    )
    text = F.substr("pieces", F.lit(1 + len(vocabulary.separator))).cast("string")
    return unpack_row(decoded, **{text_column: F.make_valid_utf8(text)})


def _build_token_lookups(
    words: DataFrame, join_keys: list[str], vocabulary: Vocabulary, common_words: int
) -> tuple[DataFrame, DataFrame]:
    """Build two lookups: ``ids`` per common word, and rare-word ids (``fillings``) per document."""
    encoder = partial(
        _encode_words, definition=vocabulary.definition, id_type=vocabulary.id_type
    )
    word_counts = words.groupBy("word").count()
    with ScratchTable(
        word_counts.mapInArrow(encoder, "word string, count long, ids binary")
    ) as encoded_words:
        is_common = _is_common(encoded_words, common_words)
        common_lookup = ScratchTable(encoded_words.filter(is_common).drop("count")).rows
        rare_words = ScratchTable(
            words.join(F.broadcast(common_lookup), "word", "left_anti")
            .join(encoded_words.filter(~is_common).hint("merge"), "word")
            .select(*join_keys, "position", "ids")
        )
    ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"].alias(
        "fillings"
    )
    with rare_words as occurrences:
        return (
            common_lookup,
            ScratchTable(
                occurrences.repartition(*join_keys).groupBy(*join_keys).agg(ordered_ids)
            ).rows,
        )


def _is_common(encoded_words: DataFrame, limit: int) -> Column:
    """Return a predicate matching at most ``limit`` of the most frequent short words."""
    is_short = F.octet_length("word") + F.octet_length("ids") <= MAX_COMMON_WORD_BYTES
    bucket = F.floor(8 * F.log2("count"))
    histogram = sorted(
        encoded_words.filter(is_short).groupBy(bucket).agg(F.count("*")).collect(),
        reverse=True,
    )
    running_totals = accumulate(count for _, count in histogram)
    cutoff = next(
        (
            bucket_id
            for (bucket_id, _), total in zip(histogram, running_totals)
            if total > limit
        ),
        -1,
    )
    return is_short & (bucket > cutoff)


def _schema_with(rows: DataFrame, **types: str) -> StructType:
    return rows.withColumns(
        {name: F.lit(None).cast(data_type) for name, data_type in types.items()}
    ).schema


def _join_in_order(
    rows: DataFrame,
    header: Column,
    array_column: str,
    lookup: DataFrame,
    default: bytes,
) -> DataFrame:
    """Broadcast join array items to a size-bounded lookup of their bytes, for ``_regroup``.

    Each output row holds the bytes of several items in ``part``. Only a document's first row
    carries the header, in ``head``.
    """
    start = F.col("start")
    last_index = F.greatest(F.array_size(array_column) - 1, F.lit(0))
    starts = F.explode_outer(
        F.sequence(F.lit(0), last_index, F.lit(_ITEMS_PER_ROW))
    ).alias("start")
    item_columns = {
        f"item_{offset}": F.get(array_column, start + offset)
        for offset in range(_ITEMS_PER_ROW)
    }
    # Use an empty array, not null: Spark's Arrow writer backfills nulls again for every later row.
    first_row_header = F.when(start == 0, F.array(header)).otherwise(F.array())
    joined = (
        rows.select("*", starts)
        .withColumns(item_columns | {"head": first_row_header})
        .select("head", *item_columns)
    )
    for item in item_columns:
        joined = joined.join(
            F.broadcast(lookup.toDF(item, f"{item}_bytes")), item, "left"
        )
    parts = (
        F.coalesce(f"{name}_bytes", F.nvl2(name, F.lit(default), F.lit(b"")))
        for name in item_columns
    )
    return joined.select("head", F.concat(*parts).alias("part"))


def _regroup(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Regroup exploded rows by document, yielding headers, concatenated bytes and offsets.

    A broadcast join preserves row order, so the parts of a document are still consecutive.
    """
    pending, row_count = [], 0
    for batch in batches:
        if row_count >= _ROWS_PER_REGROUPING and len(
            header_rows := _find_header_rows(batch)
        ):
            yield _assemble_documents([*pending, batch[: header_rows[0]]])
            pending = []
            row_count = 0
            batch = batch[header_rows[0] :]
        pending.append(batch)
        row_count += batch.num_rows
    if row_count:
        yield _assemble_documents(pending)


def _assemble_documents(
    batches: list[pa.RecordBatch],
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    table = pa.Table.from_batches(batches)
    headers = pa.concat_arrays([chunk.flatten() for chunk in table["head"].chunks])
    data, offsets = flatten_binary(table["part"])
    return (
        pa.RecordBatch.from_struct_array(headers),
        data,
        offsets[np.append(_find_header_rows(table), -1)],
    )


def _find_header_rows(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.flatnonzero(pc.list_value_length(rows["head"]).to_numpy())


def _uncached_tokenizer(definition: str) -> Tokenizer:
    """Create a tokenizer with its word cache disabled to avoid leaking memory in Python workers.

    The ``tokenizers`` library never frees the word cache of a dropped tokenizer. Spark reuses its
    workers, so with the cache enabled they would grow by megabytes with every task.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.model._resize_cache(0)
    return tokenizer


def _encode_words(
    batches: Iterator[pa.RecordBatch], definition: str, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    tokenizer = None
    for batch in batches:
        tokenizer = tokenizer or _uncached_tokenizer(definition)
        ids, lengths = [], []
        for row_slice in text_slices(batch["word"], _WORD_BYTES_PER_CALL):
            words = batch["word"][row_slice].to_pylist()
            encoding = tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, id_type))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(words))
            )
        offsets = lengths_to_offsets(np.concatenate(lengths)) * id_type.itemsize
        yield batch.append_column("ids", binary_array(np.concatenate(ids), offsets))


def _compress_partial_encodings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compress each document's token ids and placeholders ahead of their only shuffle."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for headers, data, offsets in _regroup(batches):
        compressed = [compress(data[start:end]) for start, end in pairwise(offsets)]
        yield headers.append_column("outline", pa.array(compressed, pa.binary()))


def _fill_missing_tokens(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype, with_bytes: bool
) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    placeholder = np.iinfo(id_type).max
    for input_batch in batches:
        for row_slice in text_slices(input_batch["outline"], _BYTES_PER_SPLICE):
            batch = input_batch[row_slice]
            partial_encodings = list(map(decompress, batch["outline"].to_pylist()))
            partial_ids = np.frombuffer(b"".join(partial_encodings), id_type)
            rare_ids, rare_offsets = flatten_binary(batch["fillings"].flatten())
            repeats = np.ones(len(partial_ids), np.int64)
            repeats[partial_ids == placeholder] = (
                np.diff(rare_offsets) // id_type.itemsize
            )
            ids = np.repeat(partial_ids, repeats)
            ids[ids == placeholder] = rare_ids.view(id_type)
            starts = (
                lengths_to_offsets(list(map(len, partial_encodings)))
                // id_type.itemsize
            )
            ids = ids.astype("<i4")
            offsets = lengths_to_offsets(repeats)[starts]
            columns = {"row": batch["row"], "ids": list_array(ids, offsets)}
            if with_bytes:
                columns["id_bytes"] = binary_array(ids, offsets * ids.itemsize)
            yield pa.record_batch(columns)


def _concat_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for headers, data, offsets in _regroup(batches):
        yield headers.append_column("pieces", binary_array(data, offsets))
