"""Tests for parsing cell values and file paths."""

from datetime import datetime
from decimal import Decimal

import pytest

from doselake.functions import cells, layout, paths
from tests.building import make_df
from tests.comparing import assert_rows_equal

PARSE_CASES = {
    cells.as_number: {
        " 10,5 ": Decimal("10.5"),
        "-0.001": Decimal("-0.001"),
        "999999999.999": Decimal("999999999.999"),
        **dict.fromkeys(
            ["1234567890", "1.2345", "1e3", "+5", ".5", "5.", "NaN", "\t5", "٣", None]
        ),
    },
    cells.as_counter: {
        " 007 ": 7,
        "9" * 18: 10**18 - 1,
        "9" * 19: None,
        "-1": None,
        "1.0": None,
    },
    cells.as_time: {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        " 29.02.2024 23:59:59.999 ": datetime(2024, 2, 29, 23, 59, 59, 999000),
        "1970-01-01 00:00:00": datetime(1970, 1, 1),
        **dict.fromkeys(
            ["29.02.2023 10:00:00", "2024-03-04 24:00:00", "2100-01-01 00:00:00"]
        ),
        **dict.fromkeys(
            ["2024-03-04", "2024-03-04 10:00:00.5", "2024-03-04 10:00:00\u2028"]
        ),
    },
    cells.as_code: {
        " nok ": "NOK",
        "Düse ß": "DüSE ß",
        "\tok": "\tOK",
        "  ": None,
        None: None,
    },
    cells.as_verdict: {"ok ": False, "Nok": True, "WAIT": None, None: None},
    layout.cells_of: {
        "": [],
        "a": [],
        ";": [""],
        '"a;b";tail': ['"a', 'b"'],
        " ;;": [" ", ""],
    },
    layout.group_width: {
        **{";a;b;;a;b;": 3, ";a;b;": 3, "a;b": 2, "": 1, ";;a": 1},
        **dict.fromkeys([";", ";;"]),
    },
    paths.kind: {
        "d/Line0001_BALogFile/MasterPrgLog1.txt": "malfunction",
        "d/Line0001/MasterPrgLog_DosKonfigLog": "config",
        "d/Line0001/balogfile.txt": None,
    },
    paths.line_number: {"d/Line0012_door/x": "0012", "d/Line001/x": None, "x": None},
    paths.doser: {
        "d/f/MasterPrgLog12.a.txt": "12",
        "d/f/MasterPrgLog.txt": "",
        "d/f/Copy of MasterPrgLog1.txt": "erPrgLog1",
        **dict.fromkeys(
            ["d/f/MasterPrgLog3", "d/f/a.MasterPrgLog3.txt", "d/f/BALogFile1234.txt"]
        ),
    },
}


@pytest.mark.parametrize("read", PARSE_CASES, ids=lambda parser: parser.__name__)
def test_parses_text_as_documented(spark, read):
    input_df = make_df(spark, [(text,) for text in PARSE_CASES[read]], "text string")
    assert_rows_equal(input_df.select("text", read("text")), PARSE_CASES[read].items())


def test_safe_ratio_is_identical_for_equivalent_fractions(spark):
    input_df = make_df(
        spark, [("0.1", "0.3"), ("0.7", "2.1"), ("1.1", "3.3")], "a string, b string"
    )
    parsed_df = input_df.select(
        cells.as_number("a").alias("a"), cells.as_number("b").alias("b")
    )
    assert parsed_df.select(cells.safe_ratio("a", "b")).distinct().collect() == [
        (1 / 3,)
    ]
