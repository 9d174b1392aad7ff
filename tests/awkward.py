"""A small edge-case dataset with nulls, duplicates, orphaned foreign keys, ties and malformed values.

All values, including the deliberately corrupted text, are synthetic test data.
"""

import math
from datetime import date
from pathlib import Path
from random import Random

from tests.building import (
    csv_line,
    question,
    make_raw_row,
    make_score_matrix,
    make_score_rows,
    make_update_row,
    write_tables,
)
from wardscore import schemas
from wardscore.sources.deliveries import HEADER

NUMBER_EDGE_CASES = [
    *[
        "Not Available",
        "Not Applicable",
        "not available",
        " Not Available",
        "NaN",
        "Infinity",
        "1e2",
        "0x10",
        "12d",
    ],
    *[
        "27%",
        "1,204",
        "+5",
        ".5",
        "5.",
        "- 5",
        "12\t",
        "12\n",
        "١٢",
        "1234567890",
        "300 or more",
    ],
    *[
        "0",
        "-1",
        "-2.5",
        "104",
        " 25 ",
        "007",
        "3.0",
        "24.125",
        "33.335",
        "999999999",
        "5",
        "1",
    ],
]
DATE_EDGE_CASES = [
    *[
        "07/01/2022",
        " 07/01/22 ",
        "06/30/23",
        "02/29/24",
        "02/29/23",
        "13/01/22",
        "00/10/22",
        "7/1/22",
    ],
    *[
        "07/01/022",
        "2022-07-01",
        "07/01/22\n",
        "01/01/0000",
        "12/31/99",
        "10/10/1582",
        "Not Available",
    ],
]
TEXT_EDGE_CASES = [
    "",
    " ",
    "NULL",
    "é",
    "é",
    "￮",
    "\U0001f3e5",
    'say "hi", ok',
    "back\\slash\\",
    "two\nlines",
    "a\rb",
]
QUESTION_EDGE_CASES = [
    *map(question, schemas.SCORES),
    "OLD FORM: " + question("nurse_score").upper(),
    question("quiet_score") + " and " + question("overall_score"),
    "Meals - linear mean score",
    "Parking, Linear Mean",
    "Summary STAR RATING",
    "star  rating",
    None,
]
LOCATION_EDGE_CASES = [
    "A (1,2) ",
    "A ( -90 , 180.0 )",
    "A (90.1, 2)",
    "A (1, -181)",
    "A (1, 2",
    "A (1, 2) B",
    "A (1., 2)",
]
EDGE_CASES_BY_COLUMN = {
    **dict.fromkeys(schemas.NUMBER_TYPES, NUMBER_EDGE_CASES),
    **dict.fromkeys(schemas.PERIOD, DATE_EDGE_CASES),
    "provider_id": ["0101", "101 ", "101R", "-101", "999"],
    "hospital_name": ["HOSPITAL 1", "hospital 1"],
    "city": ["VELMORRA", "Velmorra", " VELMORRA"],
    "state": ["qa", "QA ", "All States Average"],
    "zip_code": ["1", "1231", "01231", " 123", "12a", "012345", "01231-0001"],
    "phone_number": ["5550000101", "5550000102"],
    "source_measure_id": [
        "PX_A_P1",
        "PX_A_P2",
        "PX_A_P12",
        "_P3",
        "px_a_p1",
        "PX_A_P1\n",
        "PX_ALL_STAR",
    ],
    "survey_question": QUESTION_EDGE_CASES,
    "patient_survey_star_rating_footnote": ["5 - none", "15 - too few"],
    "location": LOCATION_EDGE_CASES,
}
N_HOSPITALS = 24


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    rng = Random(seed)
    return write_tables(
        data_dir,
        survey_raw=_with_duplicates(rng, _make_survey_rows(rng, 0.08)),
        survey_updates=_make_update_rows(rng),
        survey_csv_lines=_make_csv_lines(rng),
        hospital_scores=_make_score_rows(rng),
        **_make_star_tables(rng),
    )


def _make_hospital(index: int) -> dict:
    return {
        "provider_id": str(100 + index),
        "hospital_name": f"HOSPITAL {index // 2}",
        "city": ["VELMORRA", "ELMTON", "OAKBY"][index // 4 % 3],
        "state": ["QA", "QB", "QC", "QD", "QE"][index % 5],
        "zip_code": f"0123{index % 3}",
        "phone_number": f"5550000{100 + index}",
        "location": f"{index} ELM ROAD ({index}.5, -80)",
    }


def _make_survey_rows(rng: Random, corruption_rate: float) -> list[dict]:
    rows = []
    for hospital_index in range(N_HOSPITALS):
        for year in (21, 22, 23):
            submission = {
                **_make_hospital(hospital_index),
                "measure_start_date": f"07/01/{year}",
                "measure_end_date": f"06/30/20{year + 1}",
                schemas.SURVEYS: rng.choice(["2", "50", "100", "300"]),
                schemas.RATE: rng.choice(["20", "20.01", "24.5", "Not Available"]),
            }
            for score in schemas.SCORES:
                value = str(rng.randrange(7000, 9500) / 100)
                measure = {
                    "source_measure_id": score,
                    "survey_question": question(score),
                }
                rows.append(
                    make_raw_row(**submission, **measure, linear_mean_value=value)
                )
            for answer, percent in enumerate(
                ["33.1", "33.3", rng.choice(["32.5", "32.6", "34.6", "34.7"])], 1
            ):
                measure = {
                    "source_measure_id": f"PX_A_P{answer}",
                    "survey_question": "A?",
                }
                rows.append(
                    make_raw_row(**submission, **measure, answer_percent=percent)
                )
    for row in rows:
        for column in row:
            if rng.random() < corruption_rate:
                row[column] = rng.choice(
                    rng.choice(
                        [
                            [None],
                            TEXT_EDGE_CASES,
                            EDGE_CASES_BY_COLUMN.get(column, TEXT_EDGE_CASES),
                        ]
                    )
                )
    return rows


def _with_duplicates(rng: Random, rows: list) -> list:
    all_rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(all_rows)
    return all_rows


def _make_update_rows(rng: Random) -> list[dict]:
    rows = rng.choices(_make_survey_rows(rng, 0.03)[:400], k=1200)
    hours = [None, 0, 23.999, 24, 30, 30, 500]
    delays = [0, 24, 24.0001, 480]
    return _with_duplicates(
        rng,
        [
            make_update_row(n, rng.choice(hours), rng.choice(delays), **row)
            for n, row in enumerate(rows)
        ],
    )


def _make_csv_lines(rng: Random) -> list[tuple]:
    records = [
        csv_line(row, rng.random() < 0.3).replace("\n", " ")
        for row in _make_survey_rows(rng, 0.03)
    ]
    valid_line = csv_line(make_raw_row())
    malformed_lines = [
        "",
        "   ",
        "\t",
        HEADER,
        valid_line[:50],
        valid_line[:-3],
        valid_line + ",",
        valid_line.replace(",", ";"),
        'a"b' + valid_line,
        '"' + valid_line,
    ]
    files = {
        "a.csv": [HEADER, *_with_duplicates(rng, records[:600] + malformed_lines)],
        "b é+%20=.csv": [HEADER, *records[600:], "," * 22],
        "header only.csv": [HEADER],
        "other header.csv": [HEADER.lower(), HEADER, valid_line, ""],
    }
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    lines += [("cut.csv", 2, HEADER), ("cut.csv", 5, valid_line)]
    rng.shuffle(lines)
    return lines


def _make_score_rows(rng: Random) -> list[tuple]:
    rows = []
    for hospital_id, _, _, state, *scores in make_score_rows(
        make_score_matrix(160, missing_share=0.04), ["QA", "QA", "qa", "", None]
    ):
        scores = [
            rng.choice([None, math.nan]) if score is None else score for score in scores
        ]
        zip_code = rng.choice([None, "", "501", "00501", "012345", "99999"])
        rows.append(
            (
                hospital_id - 20,
                rng.choice([None, " ST. MARY'S ", *TEXT_EDGE_CASES]),
                zip_code,
                state,
                *scores,
            )
        )
    rows += [(2**62, "ALONE", "1", "QL", *[0.0] * 10), (2**62 + 1, "EMPTY", "2", "QM")]
    return rows + [(1000 + i, "CONSTANT", "3", "QK", *[84.33] * 10) for i in range(7)]


def _make_star_tables(rng: Random) -> dict[str, list]:
    def maybe_corrupt(value, *replacements):
        return rng.choice([None, *replacements]) if rng.random() < 0.1 else value

    hospitals = [_make_hospital(i % N_HOSPITALS) for i in range(2, 30)]
    periods = [(date(year, 7, 1), date(year + 1, 6, 30)) for year in (2020, 2021, 2021)]
    measures = [(score, *period) for period in periods for score in schemas.SCORES]
    facts = []
    for _ in range(1500):
        hospital_id = rng.randrange(len(hospitals) - 3)
        measure_id = rng.randrange(len(measures) - 1)
        facts.append(
            (
                maybe_corrupt(hospital_id, 99, 0),
                maybe_corrupt(hospital_id, 99, 2**62),
                maybe_corrupt(measure_id, 99),
                maybe_corrupt(
                    measure_id % 10, 99, *range(10, len(QUESTION_EDGE_CASES))
                ),
                maybe_corrupt([0, 2, 50, 300][hospital_id % 4], 0, -5),
                maybe_corrupt(None, *TEXT_EDGE_CASES),
                maybe_corrupt(rng.choice([20.0, 20.01, 24.5]), 0.0, -1.0),
                maybe_corrupt(None, *TEXT_EDGE_CASES),
                maybe_corrupt(rng.choice([84.16, 84.17, 90.0]), 0.0, -3.0),
                maybe_corrupt(None, 0.0, 61.5, 1e-7),
                maybe_corrupt(None, 0, 1, 4, 5, 9),
                maybe_corrupt(None, 0.0, 20.0, 31.5),
            )
        )
    return {
        "stored_geography": [
            (
                i,
                "USA",
                maybe_corrupt(h["state"], "", "qa"),
                maybe_corrupt(h["city"], *EDGE_CASES_BY_COLUMN["city"]),
                maybe_corrupt(h["zip_code"]),
            )
            for i, h in enumerate(hospitals)
        ],
        "stored_hospital": [
            (
                i,
                rng.choice(
                    [h["provider_id"]] * 12
                    + [
                        "0" + h["provider_id"],
                        None,
                        *EDGE_CASES_BY_COLUMN["provider_id"],
                    ]
                ),
                maybe_corrupt(i, 99),
                maybe_corrupt(h["hospital_name"], *TEXT_EDGE_CASES),
                maybe_corrupt(h["city"]),
                (
                    LOCATION_EDGE_CASES[i]
                    if i < len(LOCATION_EDGE_CASES)
                    else maybe_corrupt(h["location"])
                ),
            )
            for i, h in enumerate(hospitals)
        ],
        "stored_measure": [
            (
                i,
                maybe_corrupt(code),
                maybe_corrupt(start),
                maybe_corrupt(end),
                maybe_corrupt(11.0),
            )
            for i, (code, start, end) in enumerate(measures)
        ],
        "stored_survey": [
            (i, text, maybe_corrupt("Mean"), maybe_corrupt(None, "5 - none"))
            for i, text in enumerate(QUESTION_EDGE_CASES * 2)
        ],
        "stored_fact": _with_duplicates(rng, facts),
    }
