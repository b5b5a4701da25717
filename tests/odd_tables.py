"""Small input tables of edge-case rows. All values, including the corrupted text, are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta

from taxotrend.functions.dates import MONTHS

HOUSES = ["Upper", "Lower"]
COMMON_CODES = [
    "AA",
    "AA:01",
    "AA:01:a",
    "AA:01:a:01:b",
    "AA:01:a:01:b:09:z",
    "AA:02:b",
    "AB:01",
    "AB::c",
    "AB:03:",
    "AC:01:a",
    "AD:04",
    "AE:01",
    "AF:07",
    "NA:01",
    "NULL:01",
    ":05",
    "ZA01",
    "04:10",
]
# The last two sort differently by UTF-16 code units than by UTF-8 bytes.
EDGE_CASE_CODES = [
    None,
    "",
    "NULL",
    "null",
    ":",
    "::",
    "aa:01",
    "AA:01\n",
    " AA",
    "AA:1",
    "Ａ:1",
    "𝔸:1",
]
EDGE_CASE_HOUSES = [None, "", "upper", "Upper ", "NULL", 'Cour "haute", é']
EDGE_CASE_DATES = [
    (None, "jan", 1),
    (2015, None, 1),
    (2015, "jan", None),
    (2015, "feb", 29),
    (2012, "feb", 29),
    (2015, "apr", 31),
    (2015, "Mar", 2),
    (2015, "sept", 2),
    (2015, "jan", 0),
    (2015, "jan", -3),
    (0, "jan", 1),
    (10_000, "jan", 1),
    (1, "jan", 8),
    (1582, "oct", 10),
]
EDGE_CASE_FILENAMES = [None, "", "NULL", 'a,"b".xml', "back\\slash é.xml"]
EDGE_CASE_COUNTS = [None, 0, -2, 4000]

EXPORT_HEADER = "id,filename,house,year,mon,day,tid,tot"
MALFORMED_LINES = [
    "",
    " ",
    ",",
    ",,,,,,,",
    ",,,,,,,,",
    "# stray text",
    EXPORT_HEADER,
    '"id","filename","house","year","mon","day","tid","tot"',
    "7",
    "+7,f,Upper,+2015,jan,005,AA,-0",
    '"8","","NULL","2015","jan","5","NULL","3"',
    '9,"""",Upper,2015,jan,5,"AA,01",3',
    '9,"a ""b"", c\\", Upper ,2015,jan,5,NA,3',
    "9,f,Upper,2015,jan,5,AA,3,",
    "9,f,Upper,2015,jan,5,AA, 3",
    "9,f,Upper,2015,jan,5,AA,2.0",
    "9,f,Upper,2015,jan,5,AA,1e3",
    "9,f,Upper,2015,jan,5,AA,٣",
    "9,f,Upper,2015,jan,5,AA,-",
    '9,f,Upper,2015,jan,5,AA,"1,204"',
    "9,f,Upper,2147483647,jan,-2147483648,AA,1",
    "9,f,Upper,2147483648,jan,5,AA,1",
    "9223372036854775807,f,Upper,2015,jan,5,AA,1",
    "9223372036854775808,f,Upper,2015,jan,5,AA,1",
    "00000000000000000000009,f,Upper,2015,jan,5,AA,1",
]

HEADINGS = [
    (1, "AA", None, None, None, None, "First"),
    (2, "AA", "01", "", None, None, "Overridden"),
    (9, "AA", "01", None, None, None, 'Said "so" \\ é 𝔸\n'),
    (3, "AA", "01", "a", "01", "b", "No parent"),
    (4, "AA", None, "b", None, None, "After a gap"),
    (5, "AA", "1", None, None, None, ""),
    (6, "AA0", "1", None, None, None, "Same flat key"),
    (7, None, "", None, None, None, "No code"),
    (8, "AB", None, None, None, None, "Then null"),
    (20, "AB", None, None, None, None, None),
    (-1, "04:10", None, None, None, None, " padded "),
    (11, "AC", "01:a:b", "c", "d", "e:", "Deeper than five"),
    (12, None, "AD", None, None, None, "null"),
    (13, "NA", "01", None, None, None, "{}"),
    (14, "AE", None, None, None, None, "%s"),
    (15, "AF", "07", None, None, None, "Dropped later"),
    (16, "ZA01", None, None, None, None, "Procedure"),
    (17, 'Q"x', "a.b", None, None, None, "Unused"),
]
HEADING_LINES = [
    "s1,s2,s3,s4,s5,thematicheading,remark",
    "AA,,,,,First,",
    'AA,01,,,,"Now, ""new"" \\",why,extra',
    "",
    "AA,1,NULL,,,,",
    "AB,,,,,Named again",
    "NA,01",
    ",,,,,No code,",
    "s1,s2,s3,s4,s5,thematicheading,remark",
    '"AG","007","",,, spaced ,',
    "AG,007,,,,Later entry,",
]


def facts(seed: int, days: list[date], first_id: int) -> list[tuple]:
    """Generate baseline facts with spikes, gaps, a hot key, zero-count days, duplicates and edge cases."""
    rng = random.Random(seed)
    rows = []
    for day_index, day in enumerate(days):
        date_parts = (day.year, MONTHS[day.month - 1], day.day)
        for house in HOUSES:
            codes = rng.sample(COMMON_CODES, 14) + ["AA:01:a"] * 8
            for code in codes:
                count = rng.randint(1, 5) * (15 if rng.random() < 0.05 else 1)
                filename = f"{day}-{house}-{rng.randint(1, 2)}"
                rows.append(
                    [filename, house, *date_parts, code, 0 if day_index == 3 else count]
                )
            if day_index not in (3, 7):
                rows.append([f"{day}-{house}-1", house, *date_parts, "ZC:01", 20])
    for row in rng.choices(rows, k=len(rows) // 6):
        edge_case_row = list(row)
        match rng.randrange(5):
            case 0:
                edge_case_row[0] = rng.choice(EDGE_CASE_FILENAMES)
            case 1:
                edge_case_row[1] = rng.choice(EDGE_CASE_HOUSES)
            case 2:
                edge_case_row[2:5] = rng.choice(EDGE_CASE_DATES)
            case 3:
                edge_case_row[5] = rng.choice(EDGE_CASE_CODES)
            case 4:
                edge_case_row[6] = rng.choice(EDGE_CASE_COUNTS) if row[6] else None
        rows.append(edge_case_row)
    ids = (rng.choice([None, first_id] + [first_id + n] * 40) for n in range(len(rows)))
    rows_with_ids = [(fact_id, *row) for fact_id, row in zip(ids, rows)]
    rows_with_ids += rng.choices(rows_with_ids, k=40)
    rng.shuffle(rows_with_ids)
    return rows_with_ids


def _generate_dates(start_date: date, count: int) -> list[date]:
    return [start_date + timedelta(days=3 * n + n % 2) for n in range(count)]


def archive() -> list[tuple]:
    return facts(1, _generate_dates(date(2015, 6, 1), 90), 5_000_000_000)


def feed() -> list[tuple]:
    """Generate feed records that arrive late, duplicated, 30 minutes apart or in a DST gap."""
    rng = random.Random(2)
    feed_facts = facts(3, _generate_dates(date(2016, 2, 15), 16), 6_000_000_000)
    feed_facts += rng.choices(feed_facts, k=60)
    feed_facts += [
        (1, "same", "Upper", 2016, "mar", 1, code, 2) for code in (None, "", "NULL")
    ]
    delays = [timedelta(minutes=30 * n) for n in range(3)] * 3
    delays += [
        timedelta(minutes=90, microseconds=1),
        timedelta(days=7),
        timedelta(days=8),
    ]
    rows = []
    for fact in feed_facts:
        _, _, _, year, mon, day, _, _ = fact
        has_regular_date = year == 2016
        sent_at = (
            datetime(2016, MONTHS.index(mon) + 1, day, 23, 10)
            if has_regular_date
            else None
        )
        rows.append(
            (*fact, (sent_at or datetime(2016, 3, 13, 1, 45)) + rng.choice(delays))
        )
    return rows


def corrections() -> list[tuple]:
    """Generate a change log with timestamp ties, reinserts after deletes, unknown ids and duplicates.

    Also includes changes that make a zero-count day active and an active day inactive.
    """
    rng = random.Random(4)
    existing_rows = [row for row in archive() if row[0] is not None]
    target_ids = [row[0] for row in rng.sample(existing_rows, 60)] + [
        5_000_000_000,
        1,
        2,
        3,
    ]
    changes = []
    for _ in range(150):
        new_values = rng.choice(
            [(None,) * 7, *(row[1:] for row in rng.sample(existing_rows, 3))]
        )
        changes.append((not any(new_values), rng.choice(target_ids), *new_values))
    changes.append((False, 10, "woken", "Upper", 2015, "jun", 11, "QQ:01", 5))
    changes.append((False, 11, "silenced", None, 2015, "jun", 7, "QQ", -100_000))
    change_log = [
        (n, datetime(2016, 5, rng.randint(1, 3)), *change)
        for n, change in enumerate(changes)
    ]
    change_log += rng.choices(change_log, k=20)
    rng.shuffle(change_log)
    return change_log


def make_export_lines() -> list[tuple]:
    rows = facts(5, _generate_dates(date(2015, 1, 5), 25), 7_000_000_000)
    quoting_by_file = {
        "plain.csv": csv.QUOTE_MINIMAL,
        "all quoted, 100%.csv": csv.QUOTE_ALL,
    }
    lines = [("damaged.csv", line) for line in [EXPORT_HEADER, *MALFORMED_LINES]]
    for file_index, (filename, quoting) in enumerate(quoting_by_file.items()):
        buffer = io.StringIO()
        records = (row for row in rows[file_index::2] if "\n" not in (row[6] or ""))
        csv.writer(buffer, quoting=quoting).writerows(records)
        lines += [
            (filename, line)
            for line in [EXPORT_HEADER, *buffer.getvalue().splitlines()]
        ]
    return [(line_number, *line) for line_number, line in enumerate(lines)][::-1]


def make_all_tables() -> dict[str, list[tuple]]:
    return {
        "tag_counts": archive(),
        "tag_feed": feed(),
        "tag_corrections": corrections(),
        "tag_export_lines": make_export_lines(),
        "theme_headings": HEADINGS,
        "heading_export_lines": [(3 * n, line) for n, line in enumerate(HEADING_LINES)][
            ::-1
        ],
    }
