"""Test audits and daily reports on small synthetic datasets against hand-calculated results."""

import math
from datetime import date
from decimal import Decimal

from tests.building import (
    MALFUNCTION_HEADER,
    PROGRAM_HEADER,
    SEAM_HEADER,
    BASE_TIME,
    make_timestamp,
    make_cell_timestamp,
    change,
    message,
    make_landing_line_rows,
    seam,
    make_naive_timestamp,
)
from tests.comparing import assert_rows_equal

TICK, HOUR = 0.001, 3600
DOSER_KEY = ("0001", "1")
POSITION_KEY = (*DOSER_KEY, "7", "1")
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)

FLAT_LOG = "d/Line0001/BALogFile"
PRODUCTION_LOG = "d/Line0001/MasterPrgLog1.txt"
GROUP = ";1;t;1;Info;x;u;"
PROGRAM = "7;1;1;OK;t;"
SEAM = "1;OK;1;1;1;1;1;1;"
NO_GROUP = ";" * 7
NO_PROGRAM = ";" * 5
NO_SEAM = ";" * 8

# The first seam slot precedes any program; the other two belong to the only program slot.
LOSSY_TREE = {
    FLAT_LOG: [
        MALFUNCTION_HEADER,
        GROUP + NO_GROUP + "; ;x",
        MALFUNCTION_HEADER,
        "",
        " " + NO_GROUP,
    ],
    PRODUCTION_LOG: [
        SEAM_HEADER + PROGRAM_HEADER + SEAM_HEADER * 2,
        SEAM + PROGRAM + SEAM + NO_SEAM,
        NO_SEAM + NO_PROGRAM + SEAM + "2;",
        NO_SEAM + PROGRAM,
        "",
    ],
}


def test_silent_loss_audit_reports_count_and_first_line_per_loss_type(run):
    expected = [
        (FLAT_LOG, "tail", 1, 2),
        (FLAT_LOG, "partial_group", 1, 2),
        (PRODUCTION_LOG, "unowned_seam", 1, 2),
        (PRODUCTION_LOG, "seam_of_empty_program", 2, 3),
        (PRODUCTION_LOG, "program_without_seam", 1, 4),
    ]
    assert_rows_equal(run("silent_loss_audit", LOSSY_TREE), expected)


def test_group_counts_treat_whitespace_as_non_empty_and_exclude_partial_groups(run):
    expected = [(FLAT_LOG, "malfunction", 7, 1, 3, 3, 1, 2)]
    assert_rows_equal(run("count_empty_groups", LOSSY_TREE), expected)


def test_slots_past_end_of_line_count_as_empty(run):
    assert_rows_equal(
        run("count_empty_programs", LOSSY_TREE), [(PRODUCTION_LOG, 4, 4, 2, 4, 3, 1)]
    )


def test_empty_seam_report_distinguishes_skipped_from_unused_slots(run):
    expected = [
        (*DOSER_KEY, "7", 1, 2, 1, 1, False),
        (*DOSER_KEY, "7", 2, 2, 2, 1, True),
    ]
    assert_rows_equal(run("empty_seams_by_slot", LOSSY_TREE), expected)


def test_leading_and_trailing_header_seams_have_no_parent_program(run):
    header = "Seam number;Program number;seam number;Seam number;Program number;Seam number;;"
    result_df = run("production_log_layouts", {PRODUCTION_LOG: [header]}).drop(
        "file_path", "label"
    )
    assert_rows_equal(
        result_df,
        [(0, None, None), (1, 1, None), (3, 1, 1), (4, 2, None), (5, None, None)],
    )


def test_flags_deliveries_two_days_late_and_gaps_up_to_latest_date_across_sources(run):
    # The files arrive on the 4th, 5th and 6th of March.
    paths = ("2024-03-02/Line0001", "2024-03-04/Line0001", "2024-03-05/Line0002")
    result_df = run(
        "missing_deliveries",
        {f"{path}/BALogFile": [MALFUNCTION_HEADER] for path in paths},
    )
    flagged_days = [(2, "late", 2), (3, "missing", None), (5, "missing", None)]
    expected = [
        ("0001", "malfunction", "", date(2024, 3, day), *rest)
        for day, *rest in flagged_days
    ]
    assert_rows_equal(result_df, expected)


def test_column_profile_counts_duplicates_and_format_variants_and_includes_empty_tables(
    run,
):
    texts = [
        "1,5",
        "1,5",
        " 1,5",
        "1e3",
        None,
        "04.03.2024 00:00:00",
        "2024-02-30 00:00:00",
    ]
    result_df = run(
        "history_column_profile", malfunction_history=[message(text=t) for t in texts]
    )
    assert result_df.count() == 32
    filtered_df = result_df.where(
        "column_name IN ('prod_doser_malf_mesg_txt', 'prod_seam_num')"
    )
    expected = [(7, 1, 5, 3, 1, 19), (0, 0, 0, 0, 0, None)]
    assert_rows_equal(filtered_df.drop("table_name", "column_name"), expected)


def test_load_completeness_joins_loads_and_reports_on_timestamp_date(run):
    epoch_ms = int(BASE_TIME.timestamp() * 1000)
    format_details = "Program Details:::\t7\t:::---{}\tempty seams detected".format
    reports = {
        f"d_Line0001_a_seamLog{epoch_ms}": [
            format_details(2),
            format_details(3),
            "Number of Empty Programs:\t9",
        ],
        f"d_Line0001_b_seamLog{epoch_ms}": [
            format_details(1),
            format_details(50) + " ",
        ],
        f"d_Line0001_c_seamLog{epoch_ms - 1}": [""],
        f"d_Line0001_d_BALog{epoch_ms}": [format_details(70)],
    }
    seams = [
        seam(),
        seam(),
        seam(),
        seam(loaded_at=make_timestamp(1)),
        seam(loaded_at=make_timestamp(days=1)),
    ]
    tables = {"seam_history": seams, "report_history": make_landing_line_rows(reports)}
    expected = [
        ("0001", date(2024, 3, 3), 0, 0, 1, 0, 0, None),
        ("0001", MONDAY, 2, 4, 2, 1, 6, 0.4),
        ("0001", TUESDAY, 1, 1, 0, 0, 0, None),
    ]
    assert_rows_equal(run("daily_load_completeness", **tables), expected)


def test_underdose_does_not_offset_overdose(run):
    rows = [
        *[seam(actual="12,5")] * 2,
        seam(actual="-1", time=make_cell_timestamp(days=1)),
    ]
    rows += [seam(doser=None), seam(time="never"), seam(actual="n/a")]
    totals = (2, 20, Decimal("11.5"), Decimal("2.5"))
    expected = [
        ("day", *DOSER_KEY, MONDAY, 1, 10, Decimal("12.5"), Decimal("2.5")),
        ("day", *DOSER_KEY, TUESDAY, 1, 10, -1, 0),
        ("doser", *DOSER_KEY, None, *totals),
        ("line", "0001", None, None, *totals),
        ("plant", None, None, None, *totals),
    ]
    assert_rows_equal(run("material_use_rollup", seam_history=rows), expected)


def test_material_rollup_is_empty_without_valid_seams(run):
    assert run("material_use_rollup", seam_history=[seam(set=None)]).isEmpty()


def test_stop_requires_gap_over_three_cycles_and_counts_faults_in_half_open_interval(
    run,
):
    seams = [
        seam(time=make_cell_timestamp(second))
        for second in (0, 10, 20, 30, 60, 90 + TICK)
    ]
    seams.append(seam(time="04.03.2024 00:00:10"))
    faults = [
        message(time=make_cell_timestamp(second))
        for second in (60 - TICK, 60, 60, 90, 90 + TICK)
    ]
    result_df = run("production_stops", seam_history=seams, malfunction_history=faults)
    assert_rows_equal(
        result_df,
        [
            (
                *DOSER_KEY,
                make_naive_timestamp(60),
                make_naive_timestamp(90 + TICK),
                30 + TICK,
                10,
                2,
            )
        ],
    )


def test_daily_health_counts_are_not_inflated_by_join_fan_out(run):
    tables = {
        "seam_history": [
            seam(),
            seam(),
            seam(seam=2, status="nok"),
            seam(program_status=" NOK"),
        ],
        "malfunction_history": [
            message(),
            message(),
            message(number=2),
            message(type="warning"),
        ],
        "config_history": [
            change(),
            change(new=12),
            change(time=make_cell_timestamp(days=1)),
        ],
    }
    expected = [
        (*DOSER_KEY, MONDAY, 2, 1, 3, 1, 2, 1, 2),
        (*DOSER_KEY, TUESDAY, 0, 0, 0, 0, 0, 0, 1),
    ]
    assert_rows_equal(run("doser_daily_health", **tables), expected)


def test_median_ratio_is_interpolated_for_even_row_count(run):
    rows = [seam(actual=volume) for volume in (0, 0, 10, 20, 90)]
    rows += [seam(set=0), seam(seam=2, time=None)]
    expected = [
        (*POSITION_KEY, 4, 3, math.sqrt(50 / 3), 1.5),
        (*DOSER_KEY, "7", "2", 1, 1, None, 1),
    ]
    assert_rows_equal(run("seam_volume_spread", seam_history=rows), expected)


def test_control_chart_baseline_requires_twenty_records_in_preceding_seven_days(run):
    rows = [seam(time=make_cell_timestamp(second)) for second in range(20)]
    rows += [
        seam(seam=2, time=make_cell_timestamp(second % 19)) for second in range(20)
    ]
    rows += [
        seam(seam=n, actual=11, time=make_cell_timestamp(days=day))
        for n in (1, 2)
        for day in (7, 8)
    ]
    expected = [(*POSITION_KEY, make_naive_timestamp(7 * 24 * HOUR), 11, 20, 10, 0)]
    assert_rows_equal(run("seam_control_chart", seam_history=rows), expected)


def test_user_activity_normalizes_user_case_and_deduplicates_dosers_across_tables(run):
    messages = [
        *[message(user=" OP1")] * 2,
        message(user="op1", doser=None),
        message(user=" "),
    ]
    changes = [
        change(time=make_cell_timestamp(5)),
        change(line="0002"),
        change(time=None),
    ]
    result_df = run(
        "user_activity", malfunction_history=messages, config_history=changes
    )
    assert_rows_equal(
        result_df,
        [("OP1", MONDAY, 2, 2, 2, make_naive_timestamp(0), make_naive_timestamp(5))],
    )


def test_frequent_alarm_sets_require_cooccurrence_in_five_hourly_buckets(run):
    def make_alarms(
        text: str, offset_seconds: float, n_hours: int, type_: str = "Fault"
    ) -> list[tuple]:
        timestamps = (
            make_cell_timestamp(2 * HOUR * i + offset_seconds) for i in range(n_hours)
        )
        return [
            message(text=text, time=timestamp, type=type_) for timestamp in timestamps
        ]

    rows = (
        make_alarms("a", 0, 5)
        + make_alarms(" B", HOUR - TICK, 5, "Warning")
        + make_alarms("c", 1, 4) * 2
    )
    rows += make_alarms("next hour", HOUR, 5) + make_alarms("no alarm", 2, 5, "Info")
    assert_rows_equal(
        run("frequent_alarm_sets", malfunction_history=rows), [("A;B", 2, 5, 0.5)]
    )
