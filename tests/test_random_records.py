"""Fuzz tests comparing the file readers with Python reference parsing on synthetic, partly malformed records."""

import datetime as dt
import json
import random
import re
from collections import Counter

from starmill.plans.ingest import (
    business_json_ingest,
    feed_quarantine,
    json_schema_discovery,
    tip_csv_ingest,
)
from tests.support import make_line_records, assert_same_rows, write_tables

STRINGS = [
    '""',
    '" a "',
    '"caf\\u00e9"',
    '"\\ud83d\\ude00"',
    '"\U0001f600\u2028\x85"',
    '"\\"\\\\\\n\\u0000"',
    '"}]}"',
]
INTEGERS = ["0", "-7", "75001", "9223372036854775807", "1" + "0" * 40]
NUMBERS = [
    *INTEGERS,
    "4.5",
    "-0.0",
    "1E+2",
    '"4.5"',
    '"7"',
    '""',
    '"NaN"',
    "true",
    "[1]",
    '{"a": 1}',
]
JSON_VALUES = {
    "business_id": [*STRINGS, *STRINGS, "7", "true", '["a"]', '{"a": 1, "a": 2}'],
    "name": [*STRINGS, *INTEGERS],
    "stars": NUMBERS,
    "review_count": NUMBERS,
    "hours": [
        "{}",
        '"None"',
        '""',
        "7",
        "[]",
        '[{"Monday": "x"}]',
        *(f'{{"Monday": {text}}}' for text in STRINGS),
    ],
    "Name": STRINGS,
    "items": [
        '[{"business_id": "inner"}]',
        '{"a": 1, "a": 2}',
        "1e999",
        "NaN",
        "01",
        "'a'",
        '"\t"',
        '"\\x"',
    ],
}

CSV_TEXTS = [
    "",
    "NULL",
    "null",
    " ",
    " a ",
    "a,b",
    'say "hi"',
    '"',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#",
    "é",
]
CSV_COUNTS = [
    "",
    "NULL",
    "0",
    "-7",
    "007",
    "2147483647",
    "2147483648",
    "1.0",
    "1,000",
    " 1",
    "many",
]
CSV_DATES = [
    "",
    "NULL",
    "2024-02-29",
    "2024-02-29 23:59:59",
    "2023-02-29",
    "2024-02-29 ",
    "2024-02-29T10:00:00",
]


def random_json_line(rng: random.Random) -> str:
    keys = [
        key
        for key in rng.sample(list(JSON_VALUES), len(JSON_VALUES))
        if rng.random() < 0.8
    ]
    colon, comma = rng.choice([(":", ","), (": ", ", "), ("\t: ", " ,\r")])
    fields = (
        f'"{key}"{colon}{rng.choice(["null", *JSON_VALUES[key]])}' for key in keys
    )
    line = "{" + comma.join(fields) + "}"
    malformed_lines = [
        line[: rng.randrange(len(line))],
        line[rng.randrange(len(line)) :],
        line + rng.choice("}],x"),
        line * 2,
    ]
    return rng.choice([*[line] * 8, f" {line}\r", *malformed_lines])


def parse_json_object(line: str) -> dict:
    """Parse a line as a single JSON object, or return an empty dict if it is not one.

    `parse_constant=int` rejects NaN, which Python's parser accepts by default.
    """
    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        return {}
    return record if isinstance(record, dict) else {}


def expected_business(line: str) -> tuple | None:
    record = parse_json_object(line)
    if not isinstance(record.get("business_id"), str) or not record["business_id"]:
        return None
    name, stars, review_count, hours = map(
        record.get, ("name", "stars", "review_count", "hours")
    )
    return (
        record["business_id"],
        None if name is None else str(name),
        float(stars) if type(stars) in (int, float) else None,
        review_count if type(review_count) is int and review_count < 2**63 else None,
        hours.get("Monday") if isinstance(hours, dict) else None,
    )


def random_tip(rng: random.Random) -> tuple[str, tuple]:
    """Generate a random CSV tip record and its expected parsed row."""
    choices = [CSV_TEXTS, CSV_COUNTS, CSV_DATES, CSV_TEXTS, CSV_TEXTS, CSV_TEXTS][
        : rng.choice([2, 4, 5, 5, 5, 5, 6])
    ]
    texts = [rng.choice(values) for values in choices]
    quoted = [bool(re.search('[,"\r\n]', text)) or rng.random() < 0.3 for text in texts]
    fields = [
        '"' + text.replace('"', '""') + '"' if q else text
        for text, q in zip(texts, quoted, strict=True)
    ]

    values = [
        None if text == "NULL" or not field else text
        for text, field in zip(texts, fields, strict=True)
    ]
    business_id, raw_count, raw_date, text, user_id = [*values, None, None, None][:5]
    count = int(raw_count) if raw_count in CSV_COUNTS[2:6] else None
    date = dt.date(2024, 2, 29) if raw_date in CSV_DATES[2:4] else None
    is_malformed = (
        len(fields) != 5
        or bool(raw_count and count is None)
        or bool(raw_date and date is None)
    )
    return ",".join(fields), (business_id, count, date, text, user_id, is_malformed)


def test_ingests_random_json_lines(spark, tmp_path):
    rng = random.Random(6)
    lines = [random_json_line(rng) for _ in range(6_000)]
    data_dir = write_tables(tmp_path, business_lines=make_line_records(lines))
    expected = list(map(expected_business, lines))

    expected_rejected = [
        (line,)
        for line, row in zip(lines, expected, strict=True)
        if line.strip() and not row
    ]
    assert_same_rows(feed_quarantine(spark, data_dir).select("line"), expected_rejected)
    valid_df = business_json_ingest(spark, data_dir).select(
        "business_id", "name", "stars", "review_count", "monday"
    )
    assert_same_rows(valid_df, list(filter(None, expected)))


def test_discovers_schema_of_random_json_lines(spark, tmp_path):
    rng = random.Random(8)
    lines = [random_json_line(rng) for _ in range(6_000)]
    type_names = {
        str: "string",
        int: "integer",
        float: "decimal",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    fields = [field for line in lines for field in parse_json_object(line).items()]
    fields += [
        (f"{key}.{name}", value[name])
        for key, value in fields
        if isinstance(value, dict)
        for name in value
    ]
    expected = Counter(
        ("business_lines", path, type_names.get(type(value), "null"))
        for path, value in fields
    )

    schema_df = json_schema_discovery(
        spark, write_tables(tmp_path, business_lines=make_line_records(lines))
    )
    assert_same_rows(schema_df, [(*key, count) for key, count in expected.items()])


def test_ingests_random_csv_records(spark, tmp_path):
    rng = random.Random(7)
    tips = [random_tip(rng) for _ in range(6_000)]
    data_dir = write_tables(
        tmp_path, tip_lines=make_line_records([record for record, _ in tips])
    )

    assert_same_rows(tip_csv_ingest(spark, data_dir), [row for _, row in tips])
    assert_same_rows(
        feed_quarantine(spark, data_dir).select("line"),
        [(record,) for record, row in tips if row[-1]],
    )
