import csv
import io
from dataclasses import replace
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from taxotrend.plans import ingest
from taxotrend.schemas import FACT_COLUMNS, HEADING_LINES_SCHEMA
from taxotrend.sources import exports, headings
from taxotrend.sources.exports import Dialect
from taxotrend.streaming.exports import (
    REJECTED_LINES_TABLE,
    read_ingested,
    start_export_ingest,
)
from taxotrend.streaming.runner import await_all
from tests.support import assert_same_rows, make_df, measure_shuffle_bytes, write_csv

LINES = "export_name string, line_text string"

texts = st.none() | st.text(
    st.sampled_from('"",,\\ \t#\'aNULé𝔸;\x00\ufeff'), max_size=6
)
ints = st.none() | st.integers(-(2**31), 2**31 - 1)
longs = st.none() | st.integers(-(2**63), 2**63 - 1)
records = st.tuples(longs, texts, texts, ints, texts, ints, texts, longs)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(records, min_size=40, max_size=60), st.booleans())
def test_csv_writer_output_round_trips(spark, rows, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(rows)
    lines_df = make_df(
        spark, [("a", line) for line in buffer.getvalue().split("\r\n")], LINES
    )
    expected = [
        tuple(None if value in ("", "NULL") else value for value in row) for row in rows
    ]
    assert_same_rows(
        exports.get_accepted_facts(exports.classify_lines(lines_df)), expected
    )


def test_quote_and_comma_combinations_round_trip(spark):
    values = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product('",\\a', repeat=length)
    ]
    rows = [
        (1, value, value, 2, value, 3, value, 4) for value in [*values, '",' * 50_000]
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    lines_df = make_df(
        spark, [("a", line) for line in buffer.getvalue().splitlines()], LINES
    )
    assert_same_rows(exports.get_accepted_facts(exports.classify_lines(lines_df)), rows)


def test_classify_lines_assigns_first_matching_class(spark):
    # Includes synthetic malformed lines.
    expected = [
        ("", "empty"),
        ("id,filename,house,year,mon,day,tid,tot", "header"),
        ("x,f,h,2001,jan,1,AA,1,", "long"),
        ("," * 30_000, "long"),
        ("export interrupted", "bad_number"),
        ("1,f,h,2001,jan,3rd,AA,1", "bad_number"),
        ("1,f,h,2001,jan,1,AA,2.5", "bad_number"),
        ("1,f,h,2001,jan,1,AA,1 ", "bad_number"),
        ("9223372036854775808,f,h,2001,jan,1,AA,1", "bad_number"),
        ("1,f,h,2147483648,jan,1,AA,1", "bad_number"),
        ('1,"cut short', "broken_quote"),
        ('1,"a\r\nb",h,2001,jan,1,AA,1', "accepted"),
        ('1,"a,b,c",h,2001,Jan,99,not a code,-1', "accepted"),
        ("1,f", "accepted"),
    ]
    lines_df = make_df(spark, [("a", line) for line, _ in expected], LINES)
    classified_df = exports.classify_lines(lines_df)
    assert_same_rows(classified_df.select("line_text", "line_class"), expected)
    expected_rejected = [
        ("a", *row) for row in expected if row[1] in exports.REJECTED_CLASSES
    ]
    assert_same_rows(exports.rejected_lines(classified_df), expected_rejected)


def test_null_tokens_are_configurable(spark):
    lines_df = make_df(spark, [("a", "N/A,NULL,N/A")], LINES)
    classified_df = exports.classify_lines(
        lines_df, replace(exports.EXPORT_LAYOUT, null_tokens=["N/A"])
    )
    assert_same_rows(
        exports.get_accepted_facts(classified_df), [(None, "NULL", *[None] * 6)]
    )


def test_malformed_quoting_does_not_affect_other_lines(spark):
    # The first two lines are synthetic malformed input.
    lines = ['1,"open,h,2001,jan,1,AA,1', '2,a"b"c,"h"x,2001', "3,f,h,2001,jan,1,AA,1"]
    classified_df = exports.classify_lines(
        make_df(spark, [("a", line) for line in lines], LINES)
    )
    assert classified_df.count() == 3
    assert_same_rows(
        exports.get_accepted_facts(classified_df).filter("id = 3"),
        [(3, "f", "h", 2001, "jan", 1, "AA", 1)],
    )


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    header = ["tot", "line_text", *FACT_COLUMNS[:-1]]
    path = write_csv(
        tmp_path / "a.csv", header, [(5, "x", 1, "f", "h", 2001, "jan", 2, "04:10")]
    )
    result_df = exports.get_accepted_facts(
        exports.classify_exports(spark, path, Dialect.BY_HEADER)
    )
    assert_same_rows(result_df, [(1, "f", "h", 2001, "jan", 2, "04:10", 5)])


def test_reads_per_file_headers_and_multiline_records_across_splits(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "300"})
    names = ["plain"] * 20 + [
        "a\rb",
        "\n",
        ' "x"\r\n',
        "long\n" * 200,
        '\n""\n1,2\n',
        "end\r",
    ]
    rows = [
        (n, name, "Upper", 2001, "jan", 5, "AA", 7) for n, name in enumerate(names * 2)
    ]
    write_csv(tmp_path / "a.csv", FACT_COLUMNS, rows)
    write_csv(tmp_path / "b.csv", FACT_COLUMNS[::-1], [row[::-1] for row in rows])
    write_csv(
        tmp_path / "c.csv",
        ["two\nlines", *FACT_COLUMNS],
        [("x", *row) for row in rows[:1]],
    )
    classified_df = exports.classify_exports(spark, str(tmp_path), Dialect.BY_HEADER)
    assert_same_rows(exports.get_accepted_facts(classified_df), rows * 2 + rows[:1])


def test_multiline_records_are_reassembled_with_minimal_shuffle(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "400k"})
    rows = [
        (n, f'a\n"{n}"\nb\rc', "Upper", 2001, "jan", 5, "AA", 7) for n in range(30_000)
    ]
    path = write_csv(tmp_path / "a.csv", FACT_COLUMNS, rows)

    def read_and_verify():
        classified_df = exports.classify_exports(spark, path, Dialect.BY_HEADER)
        assert_same_rows(exports.get_accepted_facts(classified_df), rows)

    assert measure_shuffle_bytes(spark, read_and_verify) < len(rows)


@pytest.mark.parametrize(
    ("dialect", "content", "message"),
    [
        (
            Dialect.BY_HEADER,
            "id,filename,house,year,mon,day,tot\n",
            r"b\.csv lacks the column tid",
        ),
        (
            Dialect.BY_HEADER,
            ",".join(FACT_COLUMNS) + '\n1,"open\n',
            r"b\.csv is never closed",
        ),
        (Dialect.LINES, "id,filename,house,year,mon,day,tot\n", r"header of \S+b\.csv"),
        (Dialect.LINES, ",".join(FACT_COLUMNS) + ",ninth\n", r"header of \S+b\.csv"),
    ],
)
def test_invalid_file_raises_with_filename_and_leaves_table_unchanged(
    warehouse, tmp_path, dialect, content, message
):
    warehouse.validated.overwrite(warehouse.spark.range(1))
    write_csv(tmp_path / "exports" / "a.csv", FACT_COLUMNS, [(1,)])
    (tmp_path / "exports" / "b.csv").write_text(content)
    with pytest.raises(Exception, match=message):
        ingest.load_exports(warehouse, str(tmp_path / "exports"), dialect)
    assert_same_rows(warehouse.validated.read(), [(0,)])


def test_batch_stream_and_audit_classify_restored_lines_consistently(
    spark, warehouse, tmp_path
):
    # Includes synthetic nonstandard headers and malformed lines.
    raw_lines = [
        ",".join(FACT_COLUMNS) + ",ninth",
        "1,f,Upper,2001,jan,5,AA,7,ninth",
        "id,filename,house,year,mon,tot,tid,day",
        '2,"a\rb\nc",Upper,2001,jan,5,AA,7',
    ]
    lines_df = make_df(spark, [("a", line) for line in raw_lines], LINES)
    path = str(tmp_path / "exports")
    exports.write_export_files(lines_df, path)
    batch_df = exports.classify_exports(spark, path, Dialect.RESTORED)
    await_all(
        start_export_ingest(
            exports.stream_export_lines(spark, path, Dialect.RESTORED), warehouse
        )
    )

    for accepted_df in (
        exports.get_accepted_facts(batch_df),
        read_ingested(warehouse).select(*FACT_COLUMNS),
    ):
        assert_same_rows(
            accepted_df, [(2, "a\rb\nc", "Upper", 2001, "jan", 5, "AA", 7)]
        )
    for rejected_df in (
        exports.rejected_lines(batch_df),
        read_ingested(warehouse, REJECTED_LINES_TABLE),
    ):
        assert_same_rows(
            rejected_df.drop("export_name"),
            zip(raw_lines, ["long", "long", "bad_number"]),
        )
    assert_same_rows(
        exports.count_lines_by_class(exports.classify_lines(lines_df)),
        [("a", 4, 0, 0, 2, 1, 1, 0)],
    )


def test_reads_multiline_headings(spark, tmp_path):
    expected = [(2, "AA", None, None, None, None, "The earth\nand\rsea")]
    path = write_csv(tmp_path / "a.csv", headings.HEADING_FIELDS, [expected[0][1:]])
    assert_same_rows(headings.read_headings(spark, path), expected)
    lines = [(1, headings.HEADING_LAYOUT.header), (2, 'AA,,,,,"The earth\nand\rsea"')]
    headings.write_heading_file(
        make_df(spark, lines, HEADING_LINES_SCHEMA), str(tmp_path / "restored")
    )
    assert_same_rows(
        headings.read_restored_headings(spark, str(tmp_path / "restored")), expected
    )


def test_headings_preserve_text_and_are_numbered_across_part_files(spark, tmp_path):
    header = ["thematicheading", "s1", "s2", "s3", "s4", "s5"]
    write_csv(tmp_path / "part-1.csv", header, [(' a, "b" ', "NA", "01")])
    write_csv(
        tmp_path / "part-2.csv", header, [(), ("a longer file", "NULL", "", "007")]
    )
    expected = [
        (2, "NA", "01", None, None, None, ' a, "b" '),
        (5, None, None, "007", None, None, "a longer file"),
    ]
    assert_same_rows(headings.read_headings(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("read", [exports.read_export_lines, headings.read_headings])
def test_missing_file_raises_with_filename(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read(spark, str(tmp_path / "absent.csv"))
