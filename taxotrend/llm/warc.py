"""Read and write web archives (WARC), and archive pages with payload deduplication."""

import re
from collections.abc import Sequence
from string import ascii_uppercase, digits
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxotrend.core.files import qualify_path, stored_bytes
from taxotrend.core.scratch import ScratchTable
from taxotrend.llm.keys import join_groups_salted, salt_bitmask
from taxotrend.llm.warc_source import COLUMN_TYPES, PARTITION_BYTES, WarcDataSource

PAGE_ID_HEADER = "page-id"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def register(spark: SparkSession) -> None:
    """Register the ``warc`` data source with the session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_records(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    where: Column | None = None,
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Read records from an archive or a directory tree; see ``WarcDataSource`` for the schema.

    Predicates in ``where`` on header columns are applied before a block is decoded, and blocks are
    decoded only if ``columns`` includes ``payload`` or ``http_head``. A corrupt archive fails the
    job with an error that names the file.
    """
    register(spark)
    schema = ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)
    reader = (
        spark.read.format("warc")
        .schema(schema)
        .option("partitionBytes", partition_bytes)
    )
    records = reader.load(_to_pyarrow_uri(spark, path))
    filtered = records if where is None else records.filter(where)
    # Spark 4.1 leaks filters pushed into a Python source into the next query on the same DataFrame.
    # The generator acts as a pushdown barrier, so only ``where`` is ever pushed down.
    return filtered.select(F.inline(F.array(F.struct(*columns))))


def write_records(
    records: DataFrame, path: str, file_bytes: int = PARTITION_BYTES, level: int = 1
) -> None:
    """Append records to a directory in files of about ``file_bytes``, ignoring non-WARC columns."""
    spark = records.sparkSession
    register(spark)
    writer = records.select(
        *(name for name in records.columns if name in COLUMN_TYPES)
    ).write
    writer.save(
        _to_pyarrow_uri(spark, path),
        "warc",
        "append",
        fileBytes=file_bytes,
        level=level,
    )


def page_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` to a record for ``write_records``.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id gets a response record, and its duplicates get
    revisit records that refer to it and store no payload. Smaller payloads are always stored as
    responses. The ``page-id`` header identifies each record's page.

    Null HTML is treated as empty, a null URL becomes ``about:blank``, and a null id sorts lowest.
    Rows with the same id and payload get the same record type and record id. Other columns are
    ignored, and empty input produces no records.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    duplicate_groups = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.max("page_id").alias("stored_page"),
            F.count("*").alias("pages"),
            salt_bitmask("page_id"),
        )
        .filter(F.col("pages") > 1)
    )
    page_id = F.col("page_id")
    stored_page_id = F.col("stored_page")
    is_revisit = stored_page_id.isNotNull() & ~page_id.eqNullSafe(stored_page_id)
    headers = {
        PAGE_ID_HEADER: page_id.cast("string"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
    }
    return join_groups_salted(
        hashed_pages, duplicate_groups, ["sha1"], "page_id", "left"
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _build_record_id(page_id).alias("record_id"),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))).alias("payload_digest"),
        F.when(is_revisit, _build_record_id(stored_page_id)).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.concat(F.lit(_HTTP_HEAD), F.length("payload").cast("string")).alias(
            "http_head"
        ),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def read_page_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Read per-page metadata from archives of ``page_records`` in a single scan.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and, for revisits,
    the referenced page id as ``refers_to``. Size and digest are computed from the stored payload,
    so they are null for a revisit whose response is missing.
    """
    columns = ["record_type", "record_id", "refers_to", "headers", "payload"]
    is_response = F.col("record_type") == "response"
    is_page = F.col("record_type").isin("response", "revisit")
    parallelism = spark.sparkContext.defaultParallelism
    partition_bytes = min(PARTITION_BYTES, 1 + stored_bytes(spark, path) // parallelism)
    records = ScratchTable(
        read_records(spark, path, columns, is_page, partition_bytes).select(
            F.col("headers")[PAGE_ID_HEADER].cast("long").alias("page_id"),
            "record_type",
            F.when(is_response, F.col("record_id"))
            .otherwise(F.col("refers_to"))
            .alias("holder"),
            F.when(is_response, F.length("payload").cast("long")).alias("own_bytes"),
            F.when(is_response, F.sha1("payload")).alias("own_sha1"),
        )
    ).rows
    response = F.max(F.when(is_response, F.struct("page_id", "own_bytes", "own_sha1")))
    response_lookup = records.groupBy("holder").agg(
        response.alias("response"), salt_bitmask("page_id")
    )
    return join_groups_salted(
        records, response_lookup, ["holder"], "page_id", "left"
    ).select(
        "page_id",
        F.col("response.own_bytes").alias("payload_bytes"),
        _hex_to_base32(F.col("response.own_sha1")).alias("payload_digest"),
        "record_type",
        F.when(~is_response, F.col("response.page_id")).alias("refers_to"),
    )


def _to_pyarrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified URI that PyArrow accepts."""
    return quote(re.sub("^s3[an]:", "s3:", qualify_path(spark, path)), safe="/:@")


def _hex_to_base32(hex_digest: Column) -> Column:
    """Convert a 40-digit hex digest to base32, ten digits at a time."""
    groups = (
        F.conv(F.substring(hex_digest, start, 10), 16, 32) for start in range(1, 40, 10)
    )
    base32hex = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    return F.translate(
        base32hex, (digits + ascii_uppercase)[:32], ascii_uppercase + "234567"
    )


def _build_record_id(page_id: Column) -> Column:
    digest = F.md5(F.concat_ws(" ", "sha1", page_id.cast("string")))
    groups = (F.substring(digest, start, length) for start, length in _UUID_GROUPS)
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *groups), F.lit(">"))
