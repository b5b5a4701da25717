import base64
import gzip
import hashlib

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxotrend.llm import warc, warc_records
from taxotrend.llm.warc_source import WarcReader, WarcWriter
from tests.llm.corpus import generate_text, add_colliding_columns
from tests.support import make_arrow_table, assert_same_rows, get_final_plan, make_df

SCHEMA = StructType().add("target_uri", "string").add("payload", "binary")


def make_warc_record(record_type, uri, block):
    return warc_records.serialise_record(
        {"WARC-Type": record_type, "WARC-Target-URI": uri}, block
    )


RECORDS = [
    make_warc_record("warcinfo", None, b""),
    make_warc_record(
        "resource", "a", make_warc_record("resource", "nested", b"\r\n\r\n")
    ),
    make_warc_record("metadata", "b", generate_text(0, 9_000).encode()),
    make_warc_record("resource", "c" * 2_000, b"\x00\xff"),
]


def read(path, *filters, schema=SCHEMA):
    reader = WarcReader(str(path), schema, partition_bytes=1)
    assert reader.pushFilters(list(filters)) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize(
    "content",
    [
        b"".join(RECORDS),
        gzip.compress(b"".join(RECORDS)),
        b"".join(map(gzip.compress, RECORDS)),
        b"".join(warc_records.build_gzip_member(record, 6) for record in RECORDS),
    ],
    ids=["plain", "one member", "members", "sized members"],
)
def test_reader_filters_records_and_rejects_truncated_files(tmp_path, content):
    (tmp_path / "a.warc.gz").write_bytes(content)
    expected = [
        ("a", make_warc_record("resource", "nested", b"\r\n\r\n")),
        ("c" * 2_000, b"\x00\xff"),
    ]
    assert read(tmp_path, ds.EqualTo(("record_type",), "resource")) == expected
    (tmp_path / "a.warc.gz").write_bytes(content[:-30])
    with pytest.raises(ValueError, match="a.warc.gz"):
        read(tmp_path)


def test_filter_pushdown_and_column_pruning_skip_payload_decompression(tmp_path):
    members = [warc_records.build_gzip_member(record, 6) for record in RECORDS]
    # Corrupt one payload so that decompressing it fails.
    members[2] = members[2][:2_000].ljust(len(members[2]), b"\xff")
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    assert len(read(tmp_path, ds.Not(ds.EqualTo(("target_uri",), "b")))) == 2
    assert len(read(tmp_path, ds.LessThan(("content_length",), 999))) == 3
    assert len(read(tmp_path, schema=StructType().add("record_type", "string"))) == 4
    with pytest.raises(ValueError, match="Cannot read"):
        read(tmp_path)


def test_only_committed_attempts_are_visible(tmp_path):
    writer = WarcWriter(str(tmp_path), file_bytes=1, level=1)
    batches = make_arrow_table(
        [("a", b"1"), ("b\r\nWARC-Type: forged", None)], SCHEMA
    ).to_batches()
    writer.write(iter(batches))
    second_attempt = writer.write(iter(batches))
    assert read(tmp_path) == []
    writer.commit([second_attempt])
    assert sorted(read(tmp_path)) == [("a", b"1"), ("b%0D%0AWARC-Type: forged", b"")]
    assert [gzip.decompress(p.read_bytes())[:8] for p in tmp_path.glob("*.gz")] == [
        b"WARC/1.1"
    ] * 2


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    output_dir, long_page = str(tmp_path / "a 100% odd#name"), generate_text(1, 200_000)
    pages = [
        (1, "http://a.example/", "<p>é\r\n\r\n😀", "revisit", 9),
        (9, None, "<p>é\r\n\r\n😀", "response", None),
        (None, "u", "<p>é\r\n\r\n😀", "revisit", 9),
        (2, "u", None, "response", None),
        (3, "u", "", "response", None),
        (4, "u", long_page, "response", None),
        (4, "u", long_page, "response", None),
    ]
    pages_df = make_df(
        spark, [page[:3] for page in pages], "page_id long, url string, html string"
    )
    warc.write_records(
        warc.page_records(add_colliding_columns(pages_df), min_revisit_bytes=1),
        output_dir,
    )

    def compute_length_and_digest(html):
        payload = (html or "").encode()
        return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()

    expected = [
        (page_id, *compute_length_and_digest(html), *rest)
        for page_id, _, html, *rest in pages
    ]
    assert_same_rows(warc.read_page_inventory(spark, output_dir), expected)

    revisits_df = warc.read_records(
        spark, output_dir, where=F.col("record_type") == "revisit"
    )
    result_df = revisits_df.select(
        "payload_digest", "payload", F.col("headers")["warc-profile"]
    )
    assert_same_rows(
        result_df, [(f"sha1:{expected[0][2]}", b"", warc.REVISIT_PROFILE)] * 2
    )
    assert "Filter (" not in get_final_plan(result_df)


def test_filters_do_not_leak_between_queries(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(RECORDS))
    records_df = warc.read_records(spark, str(tmp_path))
    assert records_df.filter("record_type = 'resource'").count() == 2
    assert records_df.count() == 4
