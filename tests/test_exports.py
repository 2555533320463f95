"""Tests for raw CSV export ingestion. The malformed lines are synthetic."""

from pathlib import Path

from fareline.jobs.intake import ingest_exports, ingest_lines, screen_requests
from fareline.operators.csv_lines import classify_lines
from fareline.operators.requests import WEATHER_STATS
from fareline.sources import schemas
from fareline.sources.exports import read_export_lines, unpack_exports
from tests.comparing import sort_rows, collect_sorted_rows
from tests.samples import (
    CSV_HEADER,
    make_tool_call,
    make_csv_line,
    make_export_rows,
    create_df,
    enumerate_strings,
    write_file,
)


def create_lines_df(spark, files):
    return create_df(spark, make_export_rows(files), schemas.CSV_LINES_SCHEMA)


def test_classifies_lines_by_error_type(spark):
    expected = {
        make_csv_line(): "ok",
        make_csv_line(trip_distance='" -1.5e0 "', passenger_count='""'): "ok",
        "," * 14: "ok",
        CSV_HEADER: "header",
        "  ": "blank",
        make_csv_line() + ",": "field_count",
        make_csv_line()[:-1]: "field_count",
        make_csv_line() * 5000: "field_count",
        make_csv_line(payment_type='"1'): "field_count",
        make_csv_line(store_and_fwd_flag='a"b'): "field_count",
        make_csv_line(passenger_count='1"2"3'): "bad_number",
        make_csv_line(passenger_count="two"): "bad_number",
        make_csv_line(passenger_count="1.0"): "bad_number",
        make_csv_line(passenger_count=str(2**31)): "bad_number",
        make_csv_line(total_amount='"1,204.4"'): "bad_number",
        make_csv_line(total_amount="NaN"): "bad_number",
        make_csv_line(total_amount="1e999"): "bad_number",
        make_csv_line(total_amount=" "): "bad_number",
    }
    assert (
        dict(
            collect_sorted_rows(
                classify_lines(create_lines_df(spark, {"a": list(expected)})),
                "line_text",
                "status",
            )
        )
        == expected
    )


def test_text_fields_are_unquoted_and_otherwise_unchanged(spark):
    texts = enumerate_strings('a,"\\ \t#\0\ufeff')
    quoted = {'"' + text.replace('"', '""') + '"': text for text in texts}
    unquoted = {
        text: text
        for text in [*texts, 'a"b"c']
        if "," not in text and text[:1] != '"' and text.count('"') % 2 == 0
    }
    expected = {
        make_csv_line(store_and_fwd_flag=field): text or None
        for field, text in (quoted | unquoted).items()
    }
    parsed = classify_lines(create_lines_df(spark, {"a": list(expected)})).collect()
    assert {(row.status, row.total_amount) for row in parsed} == {("ok", 10.0)}
    assert {row.line_text: row.store_and_fwd_flag for row in parsed} == expected


def test_quarantine_records_file_line_text_and_reason(spark, tmp_path):
    output = str(tmp_path / "intake")
    ingest_lines(
        create_lines_df(spark, {"old.csv": [make_csv_line(), "stale"]}), output
    )
    ingest_lines(
        create_lines_df(spark, {"new.csv": [CSV_HEADER, "cut short", make_csv_line()]}),
        output,
    )
    quarantined_df = spark.read.parquet(f"{output}/outcome=quarantined")
    assert collect_sorted_rows(
        quarantined_df, "file_name", "line_no", "line_text", "status"
    ) == [("new.csv", 2, "cut short", "field_count")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/outcome=accepted"), "line_no", "total_amount"
    ) == [(3, 10.0)]


def test_unclosed_quote_does_not_consume_next_line(spark, tmp_path):
    (tmp_path / "in").mkdir()
    lines = [CSV_HEADER, make_csv_line(store_and_fwd_flag='"N'), make_csv_line()]
    (tmp_path / "in" / "march + april.csv").write_bytes("\r\n".join(lines).encode())
    ingested_df = ingest_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert collect_sorted_rows(ingested_df, "file_name", "status") == [
        ("march + april.csv", "field_count"),
        ("march + april.csv", "ok"),
    ]


def test_unpack_exports_preserves_file_names_and_line_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    files = {
        "big.csv": [str(number) for number in range(500)],
        "a b+c%41=é/#.csv": [" x", "", '"y'],
    }
    export_dir = str(tmp_path / "exports")
    unpack_exports(create_lines_df(spark, files).repartition(3), export_dir)
    part_files = sorted(Path(export_dir, "file_name=big.csv").glob("part-*"))
    assert len(part_files) > 1
    assert (
        "".join(part.read_text() for part in part_files).splitlines()
        == files["big.csv"]
    )
    expected = sort_rows(
        (name, line) for name, lines in files.items() for line in lines
    )
    assert collect_sorted_rows(read_export_lines(spark.read, export_dir)) == expected


def test_quarantined_line_numbers_are_correct_across_file_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines = [
        (
            f"damaged {line_no}"
            if line_no % 37 == 0
            else make_csv_line() if line_no % 5 else ""
        )
        for line_no in range(1, 300)
    ]
    unpack_exports(create_lines_df(spark, {"parted.csv": lines}), str(tmp_path / "in"))
    (tmp_path / "in" / "whole.csv").write_text("\n".join(lines))
    quarantined_df = ingest_exports(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).filter("outcome = 'quarantined'")
    expected = [
        (name, line_no, f"damaged {line_no}")
        for name in ("parted.csv", "whole.csv")
        for line_no in range(37, 300, 37)
    ]
    assert collect_sorted_rows(
        quarantined_df, "file_name", "line_no", "line_text"
    ) == sort_rows(expected)


def test_screen_requests_separates_accepted_and_quarantined(spark, tmp_path):
    requests_path = write_file(
        tmp_path / "calls.parquet",
        [make_tool_call(1, WEATHER_STATS), make_tool_call(2, "teleport")],
        schemas.REQUESTS_SCHEMA,
    )
    screened_df = screen_requests(spark, requests_path, str(tmp_path / "out"))
    assert collect_sorted_rows(screened_df, "request_id", "outcome") == [
        (1, "accepted"),
        (2, "quarantined"),
    ]
