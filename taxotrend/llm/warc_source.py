"""The ``warc`` data source, for any file system that PyArrow supports: local, HDFS, S3 or GCS."""

import operator
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from io import BufferedReader

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taxotrend.llm.arrays import slices_by_size
from taxotrend.llm.warc_records import (
    build_gzip_member,
    join_http,
    scan_records,
    serialise_record,
    split_http,
)

# WARC headers exposed as dedicated columns.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
COLUMN_TYPES = dict.fromkeys(HEADER_COLUMNS, "string") | {
    "content_length": "long",
    "headers": "map<string, string>",
    "http_head": "string",
    "payload": "binary",
    "file": "string",
}
PARTITION_BYTES = 128 << 20
_FILTERABLE = {*HEADER_COLUMNS, "content_length", "file"}
_SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")
_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 16
_ROW_OVERHEAD_BYTES = 512
_ROWS_PER_CONVERSION = 256
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, options: value in options
    or (None if None in options else False),
}


class WarcDataSource(ds.DataSource):
    """Data source with one row per WARC record. The schema may be a subset of ``COLUMN_TYPES``.

    ``headers`` holds the headers that have no dedicated column, keyed by lower-case name. An HTTP
    block is split into ``http_head`` and ``payload``; any other block goes entirely in ``payload``.

    The read option is ``partitionBytes``. The write options are ``fileBytes`` and ``level`` (gzip
    compression level, or 0 for uncompressed files). Only the ``append`` write mode is supported.

    Spark 4.1 leaks pushed-down filters between queries on the same loaded DataFrame. Reload for
    each query, or use ``warc.read_records``, which works around this.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
        )

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partitionBytes", PARTITION_BYTES))
        return WarcReader(self.options["path"], schema, partition_bytes)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append, or write to a new folder"
            )
        file_bytes = int(self.options.get("fileBytes", PARTITION_BYTES))
        return WarcWriter(
            self.options["path"], file_bytes, int(self.options.get("level", 1))
        )


class WarcReader(ds.DataSourceReader):
    """Reads whole files per task, with filter pushdown and column pruning.

    A block is decoded only if its headers match the filters and the schema requires it.
    """

    def __init__(self, location: str, schema: StructType, partition_bytes: int) -> None:
        self._location = location
        self._schema = schema
        self._partition_bytes = partition_bytes
        self._tests: list[Callable[[dict], bool | None]] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        predicates = list(map(_build_header_predicate, filters))
        self._tests = [predicate for predicate in predicates if predicate]
        return [
            condition
            for condition, predicate in zip(filters, predicates)
            if not predicate
        ]

    def partitions(self) -> list[ds.InputPartition]:
        file_system, path = fs.FileSystem.from_uri(self._location)
        files = [file_system.get_file_info(path)]
        if not files[0].is_file:
            entries = file_system.get_file_info(fs.FileSelector(path, recursive=True))
            archives = (
                file
                for file in entries
                if file.is_file and file.path.endswith(_SUFFIXES)
            )
            files = sorted(archives, key=lambda file: file.path)
        file_slices = slices_by_size(
            np.array([file.size for file in files]), self._partition_bytes
        )
        path_groups = [
            [file.path for file in files[file_slice]] for file_slice in file_slices
        ]
        return [ds.InputPartition(paths) for paths in path_groups or [[]]]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows, batch_bytes = [], 0
        for path in partition.value:
            for row in self._rows(path):
                rows.append(row)
                batch_bytes += _ROW_OVERHEAD_BYTES + len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, path: str) -> Iterator[dict]:
        file_system, _ = fs.FileSystem.from_uri(self._location)
        needs_block = not {"http_head", "payload"}.isdisjoint(self._schema.names)
        header_names = {
            column: header.lower() for column, header in HEADER_COLUMNS.items()
        }
        with BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES) as stream:
            try:
                for headers, read_block in scan_records(stream):
                    row = {
                        column: headers.pop(name, None)
                        for column, name in header_names.items()
                    }
                    row.update(
                        content_length=int(headers.pop("content-length")),
                        headers=headers,
                        file=path,
                    )
                    if all(predicate(row) for predicate in self._tests):
                        yield (
                            row | _parse_block_columns(row, read_block())
                            if needs_block
                            else row
                        )
            except (ValueError, EOFError, OSError, zlib.error) as error:
                raise ValueError(f"Cannot read the archive {path}: {error}") from error


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    """The final paths that a task's staging files are renamed to on job commit."""

    paths: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes staging files and renames them on job commit, so task retries add no duplicates."""

    def __init__(self, location: str, file_bytes: int, level: int) -> None:
        self._location = location
        self._file_bytes = file_bytes
        self._level = level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        file_system, output_dir = fs.FileSystem.from_uri(self._location)
        records, paths = self._records(iterator), []
        for first_record in records:
            file_system.create_dir(output_dir)
            paths.append(
                f"{output_dir}/{uuid.uuid4().hex}.warc" + (".gz" if self._level else "")
            )
            with file_system.open_output_stream(
                _get_staging_path(paths[-1]), None, _BUFFER_BYTES
            ) as stream:
                bytes_written = stream.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += stream.write(record)
        return _WarcCommitMessage(paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        file_system, output_dir = fs.FileSystem.from_uri(self._location)
        file_system.create_dir(output_dir)
        for message in messages:
            for path in message.paths:
                file_system.move(_get_staging_path(path), path)

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        file_system, _ = fs.FileSystem.from_uri(self._location)
        for message in filter(None, messages):
            for path in message.paths:
                file_system.delete_file(_get_staging_path(path))

    def _records(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_CONVERSION):
                for row in batch.slice(start, _ROWS_PER_CONVERSION).to_pylist():
                    record = _serialise_row(row, now)
                    yield (
                        build_gzip_member(record, self._level)
                        if self._level
                        else record
                    )


def _get_staging_path(path: str) -> str:
    return f"{path}.draft"


def _serialise_row(row: dict, now: str) -> bytes:
    """Serialise a row as a WARC record, using defaults for missing mandatory headers."""
    row["record_type"] = row.get("record_type") or "resource"
    row["record_id"] = row.get("record_id") or f"<{uuid.uuid4().urn}>"
    row["date"] = row.get("date") or now
    headers = {header: row.get(column) for column, header in HEADER_COLUMNS.items()}
    head = row.get("http_head")
    payload = row.get("payload") or b""
    block = payload if head is None else join_http(head.encode(), payload)
    return serialise_record(headers | dict(row.get("headers") or ()), block)


def _parse_block_columns(row: dict, block: bytes) -> dict:
    if not (row["content_type"] or "").startswith("application/http"):
        return {"payload": block}
    head, payload = split_http(block)
    return {"http_head": head.decode(errors="replace"), "payload": payload}


def _build_header_predicate(
    condition: ds.Filter,
) -> Callable[[dict], bool | None] | None:
    """Convert a filter to a header predicate using three-valued logic, or None if unsupported."""
    if isinstance(condition, ds.Not):
        predicate = _build_header_predicate(condition.child)
        return predicate and (
            lambda row: None if (matches := predicate(row)) is None else not matches
        )
    column = ".".join(getattr(condition, "attribute", ()))
    if column not in _FILTERABLE:
        return None
    if isinstance(condition, (ds.IsNull, ds.IsNotNull)):
        return lambda row: (row[column] is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return lambda row: row[column] == condition.value
    compare = _COMPARISONS.get(type(condition))
    return compare and (
        lambda row: (
            None if row[column] is None else compare(row[column], condition.value)
        )
    )
