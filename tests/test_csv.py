"""Tests for CSV export and ingestion. The malformed lines and edge-case strings are synthetic."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import csv_line, make_df, make_raw_row
from tests.comparing import assert_rows, collect_rows
from wardscore import schemas
from wardscore.plans.ingest import load_multiline_csv, load_scores_csv, load_survey_csv
from wardscore.plans.statistics import hospital_ranks
from wardscore.sources import csv_files, deliveries
from wardscore.sources.deliveries import HEADER, QUARANTINE_TABLE
from wardscore.sources.scratch import Scratch
from wardscore.sources.store import Store

VALID_LINE = csv_line(make_raw_row())
LINE_TEXTS = st.text(' \t\r",\\#;\x00a0é\U0001f3e5', max_size=5)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.text(' \t\r\n",\\#\x00a0é', max_size=6), min_size=300, max_size=300))
def test_csv_export_round_trips_arbitrary_text(spark, texts):
    rows = [
        (first, 2**63 - 1, 0.1 + 0.2, second)
        for first, second in zip(texts, reversed(texts))
    ] + [(None,) * 4]
    exported_df = Store(spark).export_csv(
        "texts",
        make_df(spark, "first string, id long, value double, last string", rows),
    )
    assert_rows(exported_df, [tuple(value or None for value in row) for row in rows])


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(LINE_TEXTS | st.just("NULL"), min_size=23, max_size=23),
        min_size=20,
        max_size=20,
    )
)
def test_parses_well_formed_lines_into_fields(spark, records):
    lines = [
        csv_line(dict(zip(schemas.RAW_COLUMNS, fields)), quoted)
        for fields in records
        for quoted in (False, True)
    ]
    lines_df = make_df(
        spark,
        schemas.CSV_LINES,
        [("a.csv", *line) for line in enumerate([HEADER, *lines], 1)],
    )
    expected = [
        ("a.csv", *(None if field in ("", "NULL") else field for field in fields))
        for fields in records
    ]
    assert_rows(
        deliveries.get_valid_records(deliveries.validate_archive(lines_df)),
        expected * 2,
    )


def write_files(directory, files):
    directory.mkdir()
    for name, text in files.items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def test_every_input_line_is_loaded_or_quarantined(spark, tmp_path):
    long_footnote = '1 - "' * 20_000
    long_line = csv_line(make_raw_row(answer_percent_footnote=long_footnote))
    files = {
        "mixed 100%+.csv": "\n".join(
            [
                HEADER,
                VALID_LINE[:-3],
                VALID_LINE,
                "  ",
                HEADER,
                VALID_LINE + ",",
                long_line,
            ]
        ),
        "windows.csv": f"{HEADER}\r\n{VALID_LINE}\r\n",
        "marked.csv": f"\ufeff{HEADER}\r\n{VALID_LINE}\r\n",
        "other.csv": f"{HEADER.upper()}\n{VALID_LINE}\n",
        "empty.csv": "",
    }
    raw_df = load_survey_csv(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )

    assert_rows(
        raw_df,
        [
            tuple(make_raw_row(answer_percent_footnote=note).values())
            for note in (None, None, long_footnote)
        ],
    )
    assert_rows(
        Store(spark, str(tmp_path / "out")).scan(QUARANTINE_TABLE),
        [
            ("mixed 100%+.csv", 2, "bad_quoting", VALID_LINE[:-3]),
            ("mixed 100%+.csv", 4, "blank", "  "),
            ("mixed 100%+.csv", 5, "repeated_header", HEADER),
            ("mixed 100%+.csv", 6, "field_count", VALID_LINE + ","),
            ("marked.csv", 1, "bad_header", f"\ufeff{HEADER}"),
            ("marked.csv", 2, "bad_header", VALID_LINE),
            ("other.csv", 1, "bad_header", HEADER.upper()),
            ("other.csv", 2, "bad_header", VALID_LINE),
        ],
    )


def test_preserves_line_numbers_across_splits_and_part_files(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [HEADER, *map(str, range(2, 1001))]
    files = {
        "whole.csv": "\n".join(lines),
        "file_name=parts.csv/part-0": "\n".join(lines[:400]),
        "file_name=parts.csv/part-1": "\n".join(lines[400:]),
    }
    delivery_df = deliveries.read_delivery(
        spark.read, write_files(tmp_path / "in", files)
    )
    assert delivery_df.select("path", "split_start").distinct().count() > 6
    expected = [
        (name, line_no, text, True)
        for name in ("whole.csv", "parts.csv")
        for line_no, text in enumerate(lines, 1)
    ]
    assert_rows(
        deliveries.validate_delivery(delivery_df, Scratch(spark)).drop("reason"),
        expected,
    )


def test_rejected_file_is_quarantined_verbatim(spark, tmp_path):
    edge_case_row = make_raw_row(hospital_name='THE "ELM", EAST', city="")
    lines = [csv_line(edge_case_row, quoted) for quoted in (False, True)] + [
        "," * 22,
        VALID_LINE + ",",
        '"cut',
    ]
    files = {"headless.csv": "\n".join(lines), "good.csv": "\n".join([HEADER, *lines])}
    delivery_df = deliveries.read_delivery(
        spark.read, write_files(tmp_path / "in", files)
    )
    validated_df = deliveries.validate_delivery(delivery_df, Scratch(spark))

    rejected_df = deliveries.get_rejected_lines(validated_df).filter(
        "reason = 'bad_header'"
    )
    assert_rows(rejected_df.select("line_no", "line_text"), list(enumerate(lines, 1)))
    assert_rows(
        deliveries.get_valid_records(validated_df).select("hospital_name"),
        [('THE "ELM", EAST',)] * 2 + [(None,)],
    )


@pytest.mark.parametrize("keep_fields", [False, True])
@pytest.mark.parametrize("mark", ["", "\ufeff"])
def test_eager_and_deferred_parsing_return_same_records(
    spark, tmp_path, keep_fields, mark
):
    quoted_line = csv_line(make_raw_row(provider_id="200"), quote_all=True)
    oversized_line = "," * 30_000
    files = {
        "file_name=a.csv/part-0": "\n".join(
            [HEADER, "," * 22, "," * 22, oversized_line, ""]
        ),
        "file_name=a.csv/part-1": f"{mark}{VALID_LINE}\n",
        "file_name=a.csv/part-2": f"{mark}{quoted_line}\n",
        "file_name=a.csv/part-3": f"{mark}{HEADER}\n",
    }
    delivery_df = deliveries.read_delivery(
        spark.read, write_files(tmp_path / "in", files)
    )
    validated_df = deliveries.validate_delivery(
        delivery_df, Scratch(spark), keep_fields
    )

    provider_ids = [None, None, "100", "Provider ID" if mark else "200"]
    rejected_row = (
        (6, "bad_quoting", mark + quoted_line)
        if mark
        else (7, "repeated_header", HEADER)
    )
    assert_rows(
        deliveries.get_valid_records(validated_df).select("provider_id"),
        [(provider_id,) for provider_id in provider_ids],
    )
    assert_rows(
        deliveries.get_rejected_lines(validated_df).drop("file_name"),
        [(4, "field_count", oversized_line), rejected_row],
    )


@pytest.mark.parametrize("keep_fields", [False, True])
def test_empty_delivery_returns_no_records(spark, tmp_path, keep_fields):
    delivery_df = deliveries.read_delivery(
        spark.read, write_files(tmp_path / "in", {"empty.csv": ""})
    )
    assert_rows(
        deliveries.get_valid_records(
            deliveries.validate_delivery(delivery_df, Scratch(spark), keep_fields)
        ),
        [],
    )


def test_load_is_idempotent(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": f"{HEADER}\n{VALID_LINE}\n{VALID_LINE}\n"}
    )
    for _ in range(2):
        load_survey_csv(spark, input_dir, str(tmp_path / "out"))
    assert Store(spark, str(tmp_path / "out")).scan("survey_raw").count() == 2


def test_multiline_load_preserves_embedded_newlines(spark, tmp_path):
    row = make_raw_row(
        hospital_name='say "hi",\nok', address="C:\\", county_name="NULL"
    )
    input_dir = write_files(
        tmp_path / "in", {"a.csv": f"{HEADER}\n{csv_line(row, quote_all=True)}\n"}
    )
    assert collect_rows(load_multiline_csv(spark, input_dir)) == [
        tuple({**row, "county_name": None}.values())
    ]


@pytest.mark.parametrize(
    "text",
    [f"{HEADER.replace('City,State', 'State,City')}\n{VALID_LINE}", f"{HEADER}\n1,2,3"],
)
def test_read_survey_csv_fails_on_malformed_files(spark, tmp_path, text):
    with pytest.raises(Exception, match="a.csv"):
        csv_files.read_survey_csv(
            spark, write_files(tmp_path / "in", {"a.csv": text})
        ).collect()


def write_scores_file(tmp_path, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return write_files(tmp_path / "scores", {"scores.csv": buffer.getvalue()})


def test_numeric_names_and_zip_codes_are_read_as_strings(spark, tmp_path):
    rows = [
        schemas.HOSPITAL_SCORES.names,
        [1, "007", "501", "1", 80, "NaN", *[""] * 8],
        [2, "8", "012345", "2", 81, 1.5, *[""] * 8],
    ]
    scores_df = csv_files.read_scores_csv(spark, write_scores_file(tmp_path, rows))
    assert scores_df.schema == schemas.HOSPITAL_SCORES
    assert_rows(
        scores_df,
        [
            (1, "007", "00501", "1", 80.0, *[None] * 9),
            (2, "8", "012345", "2", 81.0, 1.5, *[None] * 8),
        ],
    )


def test_loads_scorecard_with_spreadsheet_headers_into_score_table(spark, tmp_path):
    headers = [
        "hospital_id",
        "ZipCode",
        "Beds",
        *(score.replace("_", " ").title() for score in schemas.SCORES),
    ]
    input_dir = write_scores_file(
        tmp_path, [headers, [1, 501, 40, *[80] * 10], [2, 502, 90, *[90] * 10]]
    )
    scores_df = load_scores_csv(spark, input_dir, str(tmp_path / "out"))
    assert_rows(
        scores_df,
        [
            (1, None, "00501", None, *[80.0] * 10),
            (2, None, "00502", None, *[90.0] * 10),
        ],
    )
    assert_rows(
        hospital_ranks(spark, str(tmp_path / "out")).select(
            "hospital_id", "national_rank"
        ),
        [(1, 2), (2, 1)],
    )


def test_reads_labelled_matrix(spark, tmp_path):
    matrix_df = csv_files.read_scores_csv(
        spark, write_scores_file(tmp_path, [["", "a"], ["a", 1]]), scores=["a"]
    )
    assert collect_rows(matrix_df) == [("a", 1.0)]


@pytest.mark.parametrize(
    ("scores", "message"),
    [(["a", "b"], "must be numeric: b"), (["a", "c"], "Missing columns: c")],
)
def test_scores_must_be_present_and_numeric(spark, tmp_path, scores, message):
    with pytest.raises(ValueError, match=message):
        csv_files.read_scores_csv(
            spark,
            write_scores_file(tmp_path, [["a", "b"], [1, "Not Available"]]),
            scores,
        )
