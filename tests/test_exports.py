"""Tests for reading CSV exports. Input lines are synthetic, and some are intentionally malformed."""

import csv
import gzip
from itertools import product

import pytest

from clickloom.functions.text import split_csv_line, unquote_csv_field
from clickloom.jobs.ingest import ingest_exports, read_rejected_lines
from clickloom.jobs.training import TrainingTable
from clickloom.operators.sessions import PROTOTYPE
from clickloom.schemas import EVENT, EXPORT_LINES, Schema
from clickloom.session import session_settings
from clickloom.sources.exports import Exports, read_exports
from tests.support import timestamp_at, collect_sorted_rows, table

HEADER = ",".join(EVENT)
LINE = "2019-10-01 00:00:05 UTC,view,11,a.phone,acme,9.5,7,s1"
PARSED_ROW = (timestamp_at(5), "view", 11, "a.phone", "acme", 9.5, 7, "s1")


def make_single_file_export(spark, *lines) -> Exports:
    numbered_lines = [
        ("f", line_no, line) for line_no, line in enumerate([HEADER, *lines], 1)
    ]
    return Exports.from_lines(table(spark, EXPORT_LINES, numbered_lines))


def test_columns_are_mapped_by_per_file_header(spark, tmp_path):
    reordered_lines = [
        ",".join(f'"{field}"' for field in reversed(line.split(",")))
        for line in (HEADER, LINE)
    ]
    (tmp_path / "plain.csv").write_text(f"{HEADER}\n{LINE}")
    (tmp_path / "extra column.csv").write_bytes(
        f"\ufeff{HEADER},category_id\r\n{LINE},5\r\n\r\n".encode()
    )
    (tmp_path / "reversed.csv.gz").write_bytes(
        gzip.compress("\n".join(reordered_lines).encode())
    )
    assert (
        collect_sorted_rows(read_exports(spark, str(tmp_path)).events(), *EVENT)
        == [PARSED_ROW] * 3
    )


def test_large_file_is_read_in_splits_and_only_first_header_is_dropped(spark, tmp_path):
    (tmp_path / "large.csv").write_text("\n".join([HEADER, *[LINE] * 2_000, HEADER]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        exports = read_exports(spark, str(tmp_path))
        assert exports.lines.rdd.getNumPartitions() > 8
        assert dict(exports.events().groupBy("user_session").count().collect()) == {
            "s1": 2_000,
            "user_session": 1,
        }


def test_raw_lines_are_read_verbatim(spark, tmp_path):
    lines = [
        "",
        "  padded  ",
        '"open quote',
        "#comment",
        "back\\",
        'a"b,"c""d"',
        "tab\tand\x00nul",
        "x" * 100_000,
    ]
    (tmp_path / "odd.csv").write_text("\n".join([HEADER, *lines]))
    assert [
        row.line_text for row in read_exports(spark, str(tmp_path)).lines.collect()
    ] == lines


def test_quoting_rules(spark):
    valid_brands = {
        '"a,b"': "a,b",
        '"say ""hi"""': 'say "hi"',
        '""': "",
        '""""': '"',
        '"ends\\"': "ends\\",
        " padded ": " padded ",
        '"' + 'x""' * 200_000 + '"': 'x"' * 200_000,
    }
    malformed_brands = {
        'a"b': "bad_quoting",
        '"a"b': "bad_quoting",
        ' "a"': "bad_quoting",
        "a,b": "wrong_field_count",
    }
    records_df = make_single_file_export(
        spark,
        *(LINE.replace("acme", brand) for brand in valid_brands | malformed_brands),
        None,
        "",
    ).records()
    actual = [
        (row.brand, row.reason) for row in records_df.orderBy("line_no").collect()
    ]
    reasons = [*malformed_brands.values(), "no_text", "wrong_field_count"]
    assert actual == [(brand, None) for brand in valid_brands.values()] + [
        (None, reason) for reason in reasons
    ]


def test_split_csv_line_matches_strict_parser_on_all_short_lines(spark):
    def parse_strict_csv(line: str) -> list[str] | None:
        fields = next(csv.reader([line])) or [""]
        encodings = (
            [f'"{text.replace('"', '""')}"'] + [text] * (not set(text) & set('",'))
            for text in fields
        )
        return fields if line in map(",".join, product(*encodings)) else None

    lines = [
        "".join(characters)
        for length in range(9)
        for characters in product('a,"', repeat=length)
    ]
    df = table(spark, Schema(line="string"), zip(lines))
    actual = collect_sorted_rows(
        df,
        "line",
        f"transform({split_csv_line('line')}, it -> {unquote_csv_field('it')})",
    )
    assert dict(actual) == {line: parse_strict_csv(line) for line in lines}


@pytest.mark.parametrize(
    ("column", "readings"),
    [
        (
            "product_id",
            {
                "007": 7,
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
                "-1": None,
                "1.0": None,
                "٣": None,
            },
        ),
        (
            "price",
            {
                "-2.50": -2.5,
                "3": 3.0,
                "": 0.0,
                ".5": 0.0,
                "1e3": 0.0,
                "NaN": 0.0,
                "4 ": 0.0,
            },
        ),
        ("price", {"0" * 400 + "7.5": 7.5, "1" + "0" * 308: 1e308, "9" * 400: 0.0}),
        (
            "event_time",
            {
                "2019-10-01 00:01:00 UTC": timestamp_at(60),
                "2019-10-01 00:01:00": None,
                "2019-02-29 00:00:00 UTC": None,
                "2019-10-01 24:00:00 UTC": None,
                "2019-10-01 00:00:60 UTC": None,
                "2019-10-1 00:00:00 UTC": None,
            },
        ),
    ],
)
def test_typed_fields_are_parsed_strictly(spark, column, readings):
    fields = dict(zip(EVENT, LINE.split(",")))
    exports = make_single_file_export(
        spark, *(",".join((fields | {column: text}).values()) for text in readings)
    )
    assert exports.typed_records().orderBy("line_no").toArrow()[
        column
    ].to_pylist() == list(readings.values())


def test_ingest_is_idempotent_and_appends_new_files(spark, tmp_path):
    (tmp_path / "first.csv").write_text(f"{HEADER}\n{LINE}\n{LINE}\ncut,off")
    (tmp_path / "second.csv").write_text(f"{HEADER}\n{LINE}")
    output_dir = tmp_path / "out"
    file_names = ("first.csv", "first.csv", "second.csv")
    reports = [
        ingest_exports(spark, str(tmp_path / name), str(output_dir)).report
        for name in file_names
    ]
    assert [report["events"] for report in reports] == [2, 2, 3]
    assert (output_dir / "table=events" / "event_date=2019-10-01").is_dir()
    assert collect_sorted_rows(
        read_rejected_lines(spark, str(output_dir)), "line_text", "reason"
    ) == [("cut,off", "wrong_field_count")]


def test_reingesting_corrected_file_via_equivalent_paths_overwrites_its_rows(
    spark, tmp_path
):
    exports_dir = tmp_path / "exports"
    output_dir = str(tmp_path / "out")
    exports_dir.mkdir()
    (exports_dir / "a.csv").write_text(
        f"{HEADER}\n{LINE}\n{LINE.replace('10-01', '10-09')}\ncut,off"
    )
    (exports_dir / "b.csv").write_text(f"{HEADER}\n{LINE.replace('s1', 'other')}")
    assert ingest_exports(spark, str(exports_dir), output_dir).report == {
        "events": 3,
        "quarantined": 1,
    }
    (exports_dir / "a.csv").write_text(f"{HEADER}\n{LINE.replace('10-01', '10-02')}")
    for input_path in (
        f"{exports_dir}/../exports/a.csv",
        f"file://{exports_dir}/*.csv",
    ):
        events_df, report = ingest_exports(spark, input_path, output_dir)
        assert report == {"events": 2, "quarantined": 0}
        assert collect_sorted_rows(events_df, "user_session", "day(event_date)") == [
            ("other", 1),
            ("s1", 2),
        ]


@pytest.mark.parametrize("brand", ["acme", "event_time"])
def test_prototype_features_follow_file_and_line_order_across_splits(
    spark, tmp_path, brand
):
    view = LINE
    purchase = LINE.replace("view", "purchase").replace("acme", brand)
    padding_lines = [view.replace("s1", "filling")] * 500
    lines = [
        purchase.replace("s1", "opens"),
        view,
        *padding_lines,
        view.replace("s1", "opens"),
        purchase,
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, *lines, purchase.replace("s1", "spans")])
    )
    (tmp_path / "b.csv").write_text(
        "\n".join([HEADER, view.replace("s1", "spans"), purchase.replace("s1", "lone")])
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        features_df = TrainingTable.from_exports(
            spark, str(tmp_path), PROTOTYPE
        ).features
    assert dict(collect_sorted_rows(features_df, "user_session", "n")) == {
        "filling": 500,
        "lone": 0,
        "opens": 1,
        "s1": 2,
        "spans": 1,
    }
