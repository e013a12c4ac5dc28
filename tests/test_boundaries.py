"""Boundary tests for the reports, using small synthetic inputs and hand-computed results."""

from datetime import date
from decimal import Decimal

from tests.building import (
    MALFUNCTION_HEADER,
    PROGRAM_HEADER,
    SEAM_HEADER,
    make_timestamp,
    make_cell_timestamp,
    change,
    message,
    seam,
    make_naive_timestamp,
)
from tests.comparing import assert_rows_equal

TICK, HOUR, DAY = 0.001, 3600, 86_400
DOSER_KEY = ("0001", "1")
SETTING_KEY = (*DOSER_KEY, "Pump", "Speed")


def test_episode_continues_across_exact_ten_minute_gap_and_midnight(run):
    rows = [
        message(time=make_cell_timestamp(-300), number=10, text="tenth"),
        message(time=make_cell_timestamp(-300), number=9, type="info", text=None),
        *[message(time=make_cell_timestamp(300))] * 2,
        message(time=make_cell_timestamp(900 + TICK), type=None, text="later"),
    ]
    first = (
        *DOSER_KEY,
        make_naive_timestamp(-300),
        make_naive_timestamp(300),
        3,
        2,
        None,
        "tenth",
    )
    second = (
        *DOSER_KEY,
        make_naive_timestamp(900 + TICK),
        make_naive_timestamp(900 + TICK),
        1,
        0,
        "later",
        None,
    )
    assert_rows_equal(
        run("malfunction_episodes", malfunction_history=rows), [first, second]
    )


def test_follow_ups_include_equal_timestamps_and_exact_ten_minute_gap(run):
    events = [(0, "a"), (0, "b"), (600, " A"), (1200, "a"), (1800 + TICK, "b")]
    rows = [
        message(number=n, time=make_cell_timestamp(s), text=text)
        for n, (s, text) in enumerate(events)
    ]
    expected = [
        ("A", "B", 1, 1, 0.5, 0),
        ("B", "A", 1, 1, 1, 600),
        ("A", "A", 1, 1, 0.5, 600),
    ]
    assert_rows_equal(run("message_follow_ups", malfunction_history=rows), expected)


def test_restart_must_be_strictly_after_breakdown(run):
    faults = [
        message(time=make_cell_timestamp(second)) for second in (0, 600, 1200 + TICK)
    ]
    seams = [
        seam(time=make_cell_timestamp(second)) for second in (0, 30.5, 1200 + TICK)
    ]
    result_df = run("doser_reliability", malfunction_history=faults, seam_history=seams)
    assert_rows_equal(result_df, [(*DOSER_KEY, 2, 1200 + TICK, 1, 30.5)])


def test_six_hour_fault_lookback_includes_start_and_excludes_end(run):
    peaks = {
        -6 * HOUR - TICK: "1",
        -6 * HOUR: "10,5",
        -1: "n/a",
        -TICK: "20.5",
        0: "99",
    }
    seams = [
        seam(time=make_cell_timestamp(s), peak=peak, status=" nok")
        for s, peak in peaks.items()
    ] * 2
    faults = [message(), message(doser="2")]
    result_df = run(
        "seams_before_faults", malfunction_history=faults, seam_history=seams
    )
    unmatched_fault = ("0001", "2", make_naive_timestamp(0), 0, 0, None, None)
    expected = [
        (*DOSER_KEY, make_naive_timestamp(0), 3, 3, 15.5, Decimal("20.5")),
        unmatched_fault,
    ]
    assert_rows_equal(result_df, expected)


def test_pareto_breaks_ties_by_message_text(run):
    texts = ["b", " B", "a", "a ", "a  b", None]
    rows = [message(number=n, text=text) for n, text in enumerate(texts)] + [
        message(type="Info")
    ]
    expected = [("A", 2, 1, 0.4, 0.4), ("B", 2, 2, 0.4, 0.8), ("A  B", 1, 3, 0.2, 1)]
    result_df = run("malfunction_pareto", malfunction_history=rows * 2)
    assert_rows_equal(result_df.drop("line_number"), expected)


def test_revert_window_includes_exactly_one_day(run):
    rows = [
        change(old="10,5", new="12"),
        change(time=make_cell_timestamp(DAY), old="12", new="10.50", user=None),
        change(time=make_cell_timestamp(2 * DAY + TICK), old="10.5", new="12"),
    ]
    expected = [
        (
            *SETTING_KEY,
            make_naive_timestamp(0),
            make_naive_timestamp(DAY),
            "10,5",
            "12",
            "op1",
            None,
        )
    ]
    assert_rows_equal(run("reverted_changes", config_history=rows), expected)


def test_parameter_versions_break_timestamp_ties_by_highest_change_number(run):
    rows = [
        change(number=10, new="a"),
        change(number=9),
        change(time=make_cell_timestamp(1), new=None),
    ]
    expected = [
        (make_naive_timestamp(0), make_naive_timestamp(1), 1, "a", "op1", False),
        (make_naive_timestamp(1), None, 2, None, "op1", True),
    ]
    assert_rows_equal(
        run("parameter_versions", config_history=rows),
        [(*SETTING_KEY, *r) for r in expected],
    )


def test_unlogged_changes_ignore_amendments_formatting_and_nulls(run):
    values = [
        (1, "1", "2"),
        (1, "1", "3"),
        (2, "3,0", "on"),
        (3, "ON ", None),
        (4, "x", "5"),
    ]
    values.append((5, "6", "7"))
    rows = [
        change(time=make_cell_timestamp(s), number=n, old=old, new=new)
        for s, (n, old, new) in enumerate(values)
    ]
    expected = [
        (*SETTING_KEY, make_naive_timestamp(4), make_naive_timestamp(5), "5", "6")
    ]
    assert_rows_equal(run("unlogged_parameter_changes", config_history=rows), expected)


def test_run_at_change_timestamp_counts_as_after_change(run):
    statuses = {
        -DAY - TICK: "NOK",
        -DAY: "OK",
        -1: None,
        0: "NOK",
        DAY - TICK: "OK",
        DAY: "NOK",
    }
    seams = [
        seam(time=make_cell_timestamp(s), program_status=status)
        for s, status in statuses.items()
    ]
    changes = [change(number=9), change(number=10, new="5")]
    tables = {"seam_history": seams, "config_history": changes}
    assert_rows_equal(
        run("change_impact_on_rejects", **tables),
        [(*DOSER_KEY, make_naive_timestamp(0), 2, 1, 2, 0, 0.5)],
    )
    last_change_df = run("runs_with_last_change", **tables).select(
        "run_time", "new_value"
    )
    assert_rows_equal(
        last_change_df,
        [
            (make_naive_timestamp(second), "5" if second >= 0 else None)
            for second in statuses
        ],
    )


def test_null_run_status_ends_reject_streak(run):
    statuses = ["NOK", "NOK", None, "nok", "NOK", " NOK", "OK"]
    rows = [
        seam(time=make_cell_timestamp(n * DAY), program_status=status, seam=number)
        for n, status in enumerate(statuses)
        for number in (1, 2)
    ]
    expected = [
        (*DOSER_KEY, 4, 3, make_naive_timestamp(3 * DAY), make_naive_timestamp(5 * DAY))
    ]
    assert_rows_equal(run("reject_streaks", seam_history=rows), expected)


def test_yield_groups_runs_by_utc_date_and_excludes_unknown_status_from_ratio(run):
    rows = [
        seam(),
        seam(seam=2),
        seam(time=make_cell_timestamp(DAY - TICK), program_status="nok"),
    ]
    rows += [
        seam(time=make_cell_timestamp(second), program_status="?")
        for second in (1, DAY)
    ]
    expected = [(date(2024, 3, 4), 3, 1, 1, 0.5), (date(2024, 3, 5), 1, 0, 0, None)]
    result_df = run("daily_program_yield", seam_history=rows)
    assert_rows_equal(result_df, [(*DOSER_KEY, "7", *row) for row in expected])


def test_volume_balance_counts_amended_seams_but_ignores_exact_duplicates(run):
    rows = [seam(), seam(), seam(program="8"), seam(program="8", actual="0,001")]
    rows += [seam(program="9", actual="3"), seam(program="9", actual="n/a")]
    expected = [
        (
            *DOSER_KEY,
            "8",
            make_naive_timestamp(0),
            2,
            Decimal(10),
            Decimal("10.001"),
            Decimal("-0.001"),
        )
    ]
    assert_rows_equal(run("run_volume_balance", seam_history=rows), expected)


def test_pressure_equal_to_limit_is_not_a_breach(run):
    rows = [
        seam(peak="200,0", lowest="20"),
        seam(peak="200.001", lowest="18"),
        seam(peak="1e3"),
    ]
    expected = [(*DOSER_KEY, "7", "1", 2, 1, 1, 1, Decimal(2))]
    assert_rows_equal(run("pressure_limit_breaches", seam_history=rows), expected)


def test_spacers_and_leading_zeros_do_not_create_sequence_gaps(run):
    numbers = ["1", " 003", "5", "9" * 18, "9" * 19, "-7", None]
    rows = [message(number=number) for number in numbers] + [
        message(line="0001*", number=2)
    ]
    gaps = [(4, 4, 1), (6, 10**18 - 2, 10**18 - 7)]
    result_df = run("message_number_gaps", malfunction_history=rows)
    assert_rows_equal(result_df, [("malfunction", "0001", *gap) for gap in gaps])


def test_merge_inserts_amended_message_once_and_keeps_existing_duplicates(run):
    existing_row = ("0001", "1", "t", None, "Fault", "Leak", None)
    lines = [";1;t;;Fault;Leak;;", ";1;t;;Fault;leak;;", ";1;t;;Fault;leak;;"]
    tree = {"d/Line0001/BALogFile": [MALFUNCTION_HEADER, *lines]}
    result_df = run(
        "merge_new_malfunctions",
        tree,
        malfunction_history=[(*existing_row, make_timestamp())] * 2,
    )
    assert_rows_equal(
        result_df,
        [
            (*existing_row, False),
            (*existing_row, False),
            (*existing_row[:5], "leak", None, True),
        ],
    )


def test_upsert_uses_entire_last_incoming_row_and_latest_history_load(run):
    def make_log_lines(*seams: tuple) -> list[str]:
        lines = (";".join([*(cell or "" for cell in row[2:-1]), ""]) for row in seams)
        return [PROGRAM_HEADER + SEAM_HEADER, *lines]

    kept_row = seam(seam=1, peak="1", loaded_at=make_timestamp(1))
    updated_row = seam(seam=3, peak=None)
    tree = {
        "z/Line0001/MasterPrgLog1.txt": make_log_lines(
            seam(seam=2), seam(seam=3, peak="9"), seam(seam=4)
        ),
        "a/Line0001/MasterPrgLog1.txt": make_log_lines(
            seam(seam=3, peak="8"), updated_row
        ),
    }
    history = [
        *(seam(seam=n) for n in (1, 2, 3)),
        kept_row,
        seam(seam=1, peak=None, loaded_at=make_timestamp(1)),
    ]
    expected_by_action = dict(
        kept=kept_row,
        unchanged=seam(seam=2),
        updated=updated_row,
        inserted=seam(seam=4),
    )
    result_df = run("upsert_production_seams", tree, seam_history=history)
    assert_rows_equal(
        result_df, [(*row[:-1], action) for action, row in expected_by_action.items()]
    )


def test_duplicate_files_must_match_on_log_kind_and_ordered_lines(run):
    tree = {
        "z/Line0001/BALogFile": ["h", "1", "2"],
        "a/x/BALogFile": ["h", "1", "2"],
        "b/Line0001/BALogFile": ["h", "2", "1"],
        "c/Line0001/DosKonfigLog": ["h", "1", "2"],
    }
    original_path, duplicate_path, *_ = tree
    expected = [
        (original_path, original_path, 2, 3),
        (duplicate_path, original_path, 2, 3),
    ]
    assert_rows_equal(run("duplicate_log_files", tree), expected)


def test_reverting_to_earlier_header_is_drift_but_not_flagged_as_new(run):
    headers = ["a;", "a;", "a;b;", "a;"]
    tree = {f"{day}/Line0001/BALogFile": [header] for day, header in enumerate(headers)}
    result_df = run("header_drift", tree).select(
        "file_path", "n_cells", "previous_n_cells", "is_new"
    )
    *_, third_path, fourth_path = tree
    assert_rows_equal(result_df, [(third_path, 2, 1, True), (fourth_path, 1, 2, False)])


def test_validation_flags_files_off_by_one_character_or_cell(run):
    seam_line = "7;1;1;OK;t;1;OK;1;1;1;1;1;1"
    tree = {
        "d/Line0001/MasterPrgLog.": [PROGRAM_HEADER + SEAM_HEADER, seam_line + ";"],
        "d/Line001/MasterPrgLog1": [
            PROGRAM_HEADER + SEAM_HEADER,
            "",
            seam_line,
            seam_line,
        ],
        "d/Line0001/BALogFile.blank": [";a;b;", ";;;"],
        "d/Line0001/BALogFile.filled": [";a;b;", ";; ;"],
        "d/Line0001/BALogFile.bare": [";"],
    }
    expected = [
        ("d/Line001/MasterPrgLog1", "short_folder", None, None),
        ("d/Line001/MasterPrgLog1", "bad_name", None, None),
        ("d/Line001/MasterPrgLog1", "cut_seam", 2, 3),
        ("d/Line0001/BALogFile.filled", "bad_width", 1, 2),
        ("d/Line0001/BALogFile.bare", "bad_header", None, None),
    ]
    assert_rows_equal(run("validate_landing_tree", tree).drop("kind"), expected)
