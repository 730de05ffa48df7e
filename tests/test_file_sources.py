"""Tests for the CSV and JSON Lines readers. All records, including malformed ones, are synthetic."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql.types import StructType

from starmill.plans.ingest import (
    business_json_ingest,
    checkin_json_ingest,
    feed_quarantine,
    json_inferred_load,
    tip_csv_ingest,
)
from starmill.schemas import TIP_SCHEMA
from starmill.sources.csv_files import CsvDialect, read_csv, read_csv_records
from starmill.sources.json_lines import (
    discover_schema,
    parse_json_lines,
    read_json,
    read_lines,
)
from starmill.sources.records import filter_rejected_records, filter_valid_records
from tests.support import (
    make_line_records,
    assert_same_rows,
    frame,
    select,
    settings,
    to_tuples,
    write_tables,
)

DAY = dt.date(2023, 3, 1)
RECORD_SCHEMA = "id string, zip string, stars double, hours struct<Monday: string>"


@pytest.fixture
def file_of(tmp_path):
    def write_file(text: str) -> str:
        (tmp_path / "delivery").write_bytes(text.encode())
        return str(tmp_path / "delivery")

    return write_file


def test_csv_fields_map_to_columns_by_position(spark, file_of):
    path = file_of(
        'user_id,text\nb,1,2023-03-01,"say ""hi"",\nok\\",u\nNULL,x,soon,"",\nshort\n'
    )
    expected = [
        ("b", 1, DAY, 'say "hi",\nok\\', "u"),
        (None, None, None, "", None),
        ("short", None, None, None, None),
    ]
    assert to_tuples(read_csv(spark, path, TIP_SCHEMA)) == expected


def test_reader_options_override_dialect(spark, file_of):
    assert to_tuples(
        read_csv(spark, file_of("b,1,2023-03-01,t,u\n"), TIP_SCHEMA, header="false")
    ) == [("b", 1, DAY, "t", "u")]


def test_reads_custom_csv_dialect(spark, file_of):
    dialect = CsvDialect(
        separator=";", null_token="-", date_pattern="dd/MM/yyyy", line_end="\r\n"
    )
    path = file_of("b;-;01/03/2023;NULL, really;-\r\nb;1;2023-03-01;t;u\r\n")
    valid_row, rejected_row = to_tuples(
        read_csv_records(spark, path, TIP_SCHEMA, dialect)
    )
    assert valid_row == ("b", None, DAY, "NULL, really", None, None, None)
    assert rejected_row == ("b", 1, None, "t", "u", "b;1;2023-03-01;t;u", "bad_date")


def test_tip_ingest_keeps_records_after_unclosed_quote(spark, tmp_path):
    lines = make_line_records(['b1,1,2023-03-01,"cut off', "b2,2,2023-03-01,whole,u"])
    assert ("b2", 2, DAY, "whole", "u", False) in to_tuples(
        tip_csv_ingest(spark, write_tables(tmp_path, tip_lines=lines))
    )


@pytest.mark.parametrize("line_ends", [["\n"], ["\r\n"], ["\r\n", "\n"]])
def test_line_endings_do_not_affect_parsed_rows(spark, file_of, line_ends):
    records = [
        ",".join(TIP_SCHEMA.names),
        "b,1,2023-03-01,t,u1",
        "",
        "b,2,,t,NULL",
        'b,3,,"a\r\nb\rc","u\r"',
        "b,4,,t,",
    ]
    path = file_of(
        "".join(
            record + line_ends[i % len(line_ends)] for i, record in enumerate(records)
        )
    )
    expected = [
        ("b", 1, DAY, "t", "u1"),
        ("b", 2, None, "t", None),
        ("b", 3, None, "a\r\nb\rc", "u\r"),
    ]
    parsed_df = read_csv_records(spark, path, TIP_SCHEMA)
    assert to_tuples(filter_valid_records(parsed_df)) == [
        *expected,
        ("b", 4, None, "t", None),
    ]
    assert to_tuples(filter_rejected_records(parsed_df)) == []


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("written", ["plain", '"say ""hi"", ok"', '"two\nlines"', '""'])
def test_csv_reader_recovers_after_unclosed_quote(spark, file_of, line_end, written):
    truncated = ['b,0,2023-03-01,"cut off', 'b,0,2023-03-01,whole,"cut']
    valid = [f"b,{i},2023-03-01,{written},u" for i in range(1_000)]
    parsed_df = read_csv_records(
        spark,
        file_of(
            line_end.join([truncated[0], *valid[:500], truncated[1], *valid[500:]])
        ),
        TIP_SCHEMA,
    )
    text = written.strip('"').replace('""', '"')
    assert to_tuples(filter_valid_records(parsed_df)) == [
        ("b", i, DAY, text, "u") for i in range(1_000)
    ]
    assert to_tuples(filter_rejected_records(parsed_df)) == [
        ("open_quote", line) for line in truncated
    ]


@pytest.mark.parametrize("multi_line", [False, True])
def test_large_csv_is_split_into_partitions_unless_multiline(
    spark, file_of, multi_line
):
    path = file_of("".join(f'b,{i},2023-03-01,"é, {i}",u\r\n' for i in range(80_000)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "256k"}):
        valid_df = filter_valid_records(
            read_csv_records(spark, path, TIP_SCHEMA, CsvDialect(multi_line=multi_line))
        )
        assert (
            valid_df.selectExpr("spark_partition_id()").distinct().count() == 1
        ) == multi_line
        assert_same_rows(
            valid_df, [("b", i, DAY, f"é, {i}", "u") for i in range(80_000)]
        )


def test_long_csv_records_are_not_truncated(spark, tmp_path, warehouse):
    text = "long,\n" * 400_000
    records = [f'b,{count},2023-03-01,"{text}",u' for count in ("1", "many")]
    tips_df = tip_csv_ingest(
        spark, write_tables(tmp_path, tip_lines=make_line_records(records)), warehouse
    )
    assert_same_rows(
        tips_df, [("b", 1, DAY, text, "u", False), ("b", None, DAY, text, "u", True)]
    )
    assert_same_rows(warehouse.read("tip_quarantine"), [("bad_count", records[1])])


def test_reads_json_with_explicit_or_inferred_schema(spark, file_of):
    path = file_of('{"id": "a", "stars": 4}\n')
    assert to_tuples(read_json(spark, path, StructType.fromDDL(RECORD_SCHEMA))) == [
        ("a", None, 4.0, None)
    ]
    assert read_json(spark, path).dtypes == [("id", "string"), ("stars", "bigint")]


def test_read_lines_splits_only_on_line_feeds(spark, file_of):
    assert to_tuples(read_lines(spark, file_of("a\rb\n\nc"))) == [
        ("a\rb",),
        ("",),
        ("c",),
    ]


def test_json_type_mismatch_does_not_affect_other_fields(spark):
    line = '{"stars": "4.5", "hours": "None", "zip": 75001, "id": "caf\\u00e9"}'
    parsed_df = parse_json_lines(
        frame(spark, "line string", [(line,)]), StructType.fromDDL(RECORD_SCHEMA), "id"
    )
    assert to_tuples(parsed_df) == [(line, "café", "75001", None, None, None)]


def test_json_line_must_be_single_object_with_id(spark):
    expected_reasons = {
        ' {"id": "a"} ': None,
        " \t": "skipped",
        **dict.fromkeys(
            ['{"id": "a"', '{"id": "a"} x', '{"id": "a"},{}', '[{"id": "a"}]', "null"],
            "not_an_object",
        ),
        **dict.fromkeys(
            ["{}", '{"id": ""}', '{"id": null}', '{"id": 7}', '{"ID": "a"}'], "no_id"
        ),
    }
    lines_df = frame(spark, "line string", [(line,) for line in expected_reasons])
    parsed_df = parse_json_lines(lines_df, StructType.fromDDL(RECORD_SCHEMA), "id")
    assert dict(to_tuples(parsed_df.select("line", "reason"))) == expected_reasons


def test_schema_discovery_handles_long_and_truncated_lines_in_linear_time(spark):
    line = json.dumps({"text": 'say "hi", ' * 300_000, "last": 1})
    lines_df = frame(spark, "line string", [(line,), (line[:-20],)])
    assert_same_rows(
        discover_schema(lines_df), [("text", "string", 1), ("last", "integer", 1)]
    )


def test_ingest_quarantine_tables_match_audit(spark, awkward_dir, warehouse, reported):
    audit_df = feed_quarantine(spark, awkward_dir, warehouse)
    jobs = {
        "business": business_json_ingest,
        "checkin": checkin_json_ingest,
        "tip": tip_csv_ingest,
    }
    for feed, ingest in jobs.items():
        ingest(spark, awkward_dir, warehouse)
        expected_df = audit_df.where(audit_df.source == f"{feed}_lines").select(
            "reason", "line"
        )
        assert_same_rows(warehouse.read(f"{feed}_quarantine"), expected_df)

    tip_report_df = warehouse.read("delivery_report").where("source = 'tip_lines'")
    line_counts = select(
        awkward_dir, "SELECT file_name, count(*) FROM tip_lines GROUP BY file_name"
    )
    assert_same_rows(
        tip_report_df.selectExpr("file_name", "n_good + n_skipped + n_bad"), line_counts
    )
    assert reported("delivery_report")["n_bad"] == audit_df.count()


def test_schema_inference_preserves_rare_keys_and_mixed_type_values(
    spark, tmp_path, warehouse
):
    lines = [
        '{"business_id": "a", "n": 1, "x": 1, "mixed": 4.50, "blank": 7, "on": true, "a.b": {"": [[1], [null, 2]]}}',
        '{"n": -2, "x": 1e3, "mixed": " caf\\u00e9 \\": ", "blank": "", "on": null,'
        ' "list": [{"k": false}], "N": "big"} \r',
        '{"business_id": "a", "mixed": true, "none": null, "empty": {}}',
        *[
            "",
            "  ",
            '{"n": "torn',
            '[{"n": "in a list"}]',
            '{"n": "first"} {"n": "second"}',
        ],
    ]
    values_df = json_inferred_load(
        spark,
        write_tables(tmp_path / "raw", business_lines=make_line_records(lines)),
        warehouse,
    )
    numbers = [
        ("a", "n", "bigint", 1),
        (None, "n", "bigint", -2),
        ("a", "x", "double", 1),
        (None, "x", "double", 1000),
    ]
    numbers += [("a", "a.b.", "bigint", 1), ("a", "a.b.", "bigint", 2)]
    strings = [("a", "business_id", "a")] * 2 + [
        ("a", "mixed", "4.50"),
        (None, "mixed", ' café ": '),
    ]
    strings += [
        ("a", "mixed", "true"),
        ("a", "blank", "7"),
        (None, "blank", ""),
        (None, "N_", "big"),
    ]
    booleans = [
        ("a", "on", "boolean", "true", None),
        (None, "list.k", "boolean", "false", None),
    ]
    expected = [(*row[:3], None, row[3]) for row in numbers] + [
        (*row[:2], "string", row[2], None) for row in strings
    ]
    assert_same_rows(values_df.drop("source"), expected + booleans)
    assert_same_rows(
        warehouse.read("business_lines_rejected"),
        [("not_an_object", line) for line in lines[-3:]],
    )


def test_inferred_load_preserves_all_leaf_values(spark, small_dir):
    def flatten(value, path: str) -> list[tuple]:
        if isinstance(value, dict):
            return [
                leaf
                for key, child in value.items()
                for leaf in flatten(child, f"{path}.{key}")
            ]
        if isinstance(value, list):
            return [leaf for child in value for leaf in flatten(child, path)]
        if isinstance(value, bool):
            return [(path[1:], "boolean", json.dumps(value))]
        return (
            []
            if value is None
            else [
                (path[1:], *(value if isinstance(value, tuple) else ("string", value)))
            ]
        )

    leaves, types_by_field = [], defaultdict(set)
    for source, line in select(
        small_dir, "SELECT source, object FROM json_lines WHERE object NOTNULL"
    ):
        record = json.loads(
            line,
            parse_int=lambda text: ("bigint", text),
            parse_float=lambda text: ("double", text),
        )
        for path, data_type, text in flatten(record, ""):
            leaves.append((source, record.get("business_id"), path, text))
            types_by_field[source, path].add(data_type)

    def build_expected_row(
        source: str, business_id: str, path: str, text: str
    ) -> tuple:
        field_types = types_by_field[source, path]
        if field_types <= {"bigint", "double"}:
            return source, business_id, path, max(field_types), None, float(text)
        return (
            source,
            business_id,
            path,
            "boolean" if field_types == {"boolean"} else "string",
            text,
            None,
        )

    assert_same_rows(
        json_inferred_load(spark, small_dir),
        [build_expected_row(*leaf) for leaf in leaves],
    )
