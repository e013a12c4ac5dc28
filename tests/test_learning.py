"""Tests for the ML models: accuracy on held-out days and behavior on synthetic edge cases."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import coalesce, col, crc32, regexp_replace, when

from doselake.formats import CONFIG, MALFUNCTION, PRODUCTION
from doselake.learning import (
    forecast,
    layouts,
    predictions,
    recommendations,
    salvage,
    states,
    templates,
)
from doselake.operators.logs import LogSet
from doselake.sources.tables import read_landing_lines
from tests.building import (
    MALFUNCTION_HEADER,
    PROGRAM_HEADER,
    SEAM_HEADER,
    make_cell_timestamp,
    change,
    make_df,
    make_lines_df,
    message,
    seam,
    write_tables,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows, get_sample_dir

SEAM_READINGS = "OK;15.50;15.98;190.0;162.2;20.0;25.7"


def area_under_curve(scored_pdf: pd.DataFrame, label_col: str) -> float:
    labeled_pdf = scored_pdf.dropna(subset=[label_col])
    is_positive = labeled_pdf[label_col].astype(bool)
    mean_rank = labeled_pdf["score"].rank()[is_positive].mean()
    return (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()


def test_seam_classifier_meets_auc_threshold_on_holdout(spark):
    scored_pdf = predictions.predict_seam_reject(
        spark, get_sample_dir("sf0.01")
    ).toPandas()
    assert scored_pdf["score"].between(0, 1).all()
    assert area_under_curve(scored_pdf, "rejected") >= 0.8


def test_seam_classifier_returns_constant_score_when_trained_without_rejects(
    spark, tmp_path
):
    holdout_rows = [
        seam(time=make_cell_timestamp(days=26), status=s, set="0", seam=s)
        for s in ("NOK", "?")
    ]
    data_dir = write_tables(
        tmp_path, seam_history=[seam(), seam(peak="n/a"), *holdout_rows, *holdout_rows]
    )
    scored_df = predictions.predict_seam_reject(spark, data_dir)
    assert_rows_equal(scored_df.select("rejected", "score"), [(True, 0.5), (None, 0.5)])


def test_seam_classifier_learns_threshold_far_from_setpoint(spark, tmp_path):
    rng = random.Random(2)
    volumes = [(day, rng.uniform(12.1, 15)) for day in (0, 26) for _ in range(300)]
    rows = [
        seam(
            time=make_cell_timestamp(n, day),
            actual=volume,
            status="NOK" if volume > 13.5 else "OK",
        )
        for n, (day, volume) in enumerate(volumes)
    ]
    scored_df = predictions.predict_seam_reject(
        spark, write_tables(tmp_path, seam_history=rows)
    )
    assert area_under_curve(scored_df.toPandas(), "rejected") >= 0.98


@pytest.mark.parametrize("period", [{}, {"cutoff": date(2024, 3, 23), "days": 8}])
def test_fault_classifier_meets_auc_threshold_on_holdout(spark, period):
    scored_pdf = predictions.predict_next_day_fault(
        spark, get_sample_dir("sf0.01"), **period
    ).toPandas()
    assert area_under_curve(scored_pdf, "fault_next_day") >= 0.7


def test_fault_scores_ignore_future_rows_and_duplicates(spark, tmp_path):
    def compute_scores(n_days: int, copies: int) -> list[tuple]:
        rng, seams, faults = random.Random(1), [], []
        for day, doser in np.ndindex(n_days, 4):
            wear = rng.randrange(20)
            time = make_cell_timestamp(days=day)
            seams.append(seam(doser=doser, time=time, peak=170 + wear))
            faults += [message(doser=doser, time=make_cell_timestamp(days=day + 1))] * (
                wear > 12
            )
        observed_faults = [
            row for row in faults if row[2] < make_cell_timestamp(days=n_days)
        ]
        tables = {
            "seam_history": seams * copies,
            "malfunction_history": observed_faults * copies,
        }
        data_dir = write_tables(tmp_path / str(n_days), **tables)
        scored_df = predictions.predict_next_day_fault(spark, data_dir, days=1)
        return collect_sorted_rows(scored_df.drop("fault_next_day"))

    baseline_scores = compute_scores(25, copies=1)
    assert len({row[-1] for row in baseline_scores}) > 1
    assert compute_scores(40, copies=2) == baseline_scores


def test_type_classifier_meets_accuracy_threshold_on_holdout(spark):
    predicted_pdf = predictions.classify_message_type(
        spark, get_sample_dir("sf0.01")
    ).toPandas()
    labeled_pdf = predicted_pdf.dropna(subset=["known_type"])
    assert predicted_pdf["predicted_type"].isin(predictions.MESSAGE_TYPES).all()
    assert (labeled_pdf["predicted_type"] == labeled_pdf["known_type"]).mean() >= 0.9


def test_type_classifier_handles_missing_class_and_unseen_text(spark):
    rows = [
        message(text="Drive E17 overload"),
        message(text="Level low", type="warning"),
    ]
    train_df = predictions.build_message_examples(
        make_df(spark, rows, "malfunction_history")
    )
    test_df = make_df(
        spark,
        [("DRIVE E99 OVERLOAD",), ("LEVEL VERY LOW",), ("胶桶",)],
        "message string",
    )
    predicted_df = predictions.with_predicted_type(
        predictions.train_type_classifier(train_df), test_df
    )
    overload_type, level_type, unseen_type = (
        row[1] for row in collect_sorted_rows(predicted_df)
    )
    assert (overload_type, level_type) == (
        "FAULT",
        "WARNING",
    ) and unseen_type in predictions.MESSAGE_TYPES


def test_operating_state_clusters_match_nearest_centroid_and_have_low_inertia(spark):
    clustered_pdf = states.cluster_doser_days(
        spark, get_sample_dir("sf0.01")
    ).toPandas()
    features = clustered_pdf[list(states.FEATURE_COLUMNS)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(clustered_pdf["cluster"]).mean().to_numpy()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == clustered_pdf["cluster"]).mean() >= 0.95
    assert (
        sq_distances[clustered_pdf.index, clustered_pdf["cluster"]].sum()
        <= 0.6 * (scaled**2).sum().sum()
    )


def test_forecast_error_is_within_tolerance_on_holdout(spark):
    forecast_pdf = (
        forecast.forecast_material_use(spark, get_sample_dir("sf0.01"))
        .dropna()
        .toPandas()
    )
    actual = forecast_pdf["actual_volume"].astype(float)
    assert (forecast_pdf["forecast"] - actual).abs().sum() <= 0.25 * actual.sum()


def test_forecast_follows_weekly_seasonality_and_ignores_outliers_and_future_rows(
    spark, tmp_path
):
    volume_by_weekday = [10, 10, 10, 10, 10, 6, 4]
    rows = [
        seam(time=make_cell_timestamp(days=day), actual=volume_by_weekday[day % 7])
        for day in range(26)
    ]
    rows += [
        seam(time="2000-01-01 00:00:00", actual=1),
        seam(time=make_cell_timestamp(days=26), actual=19),
    ]
    rows += [seam(actual=21), seam(line="new", actual=20), seam(line="idle", actual=0)]
    forecast_df = forecast.forecast_material_use(
        spark, write_tables(tmp_path, seam_history=rows)
    )
    expected = [
        ("0001", 19, 6.0),
        ("0001", None, 4.0),
        ("new", None, 12.0),
        ("new", None, 8.0),
    ]
    assert_rows_equal(
        forecast_df.drop("run_date"), expected + [("idle", None, 0.0)] * 2
    )


def test_forecast_uses_history_of_weekday_last_active_months_ago(spark, tmp_path):
    weekdays = [day for day in range(-140, 26) if day % 7 < 5]
    rows = [
        seam(line=line, time=make_cell_timestamp(days=day))
        for line in "ab"
        for day in weekdays
    ]
    rows += [
        seam(line="a", time=make_cell_timestamp(days=day), actual=3)
        for day in range(-135, -60, 7)
    ]
    forecast_df = forecast.forecast_material_use(
        spark, write_tables(tmp_path, seam_history=rows), days=1
    )
    assert_rows_equal(
        forecast_df.select("line_number", "forecast"), [("a", 3.0), ("b", 3.0)]
    )


def test_templates_preserve_labels_and_states_and_correct_multiple_typos(spark):
    state_words = ("high", "low", "missing", "unstable", "normal")
    variants_by_template = {
        "error:<*>": ["Error:E12", "Error:E7"],
        "pressure=<*>": ["Pressure=5bar", "Pressure=-0,5bar"],
        "temp=<*>": ["Temp=80C"],
        **{
            f"drive current {state}": [f"Drive current {state}"] * 10
            for state in state_words
        },
        "nozzle blocked": ["Nozzle blocked"] * 20
        + ["Nozle blokced", "Blocked nozzle!"],
        "barrel level low": ["Barrel level low"] * 20
        + ["Barel level low", "Barrellevel low"] * 5,
    }
    texts = [text for variants in variants_by_template.values() for text in variants]
    rows = [message(number=n, text=text) for n, text in enumerate(texts)]
    for state, type_ in zip(
        state_words, ("Warning", "Warning", "Fault", "Warning", "Info")
    ):
        variants_by_template[f"pump speed {state}"] = [f"Pump speed {state}"]
        rows.append(message(text=f"Pump speed {state}", type=type_))
    templates_df = templates.mine_templates(make_df(spark, rows, "malfunction_history"))
    expected = {
        (text, template)
        for template, variants in variants_by_template.items()
        for text in variants
    }
    assert_rows_equal(templates_df.select("text", "template"), expected)


def test_templates_merge_abbreviations_and_typos_but_not_distinct_words(spark):
    names = [
        f"{a}{b}{a}{b}n"
        for a in ("ka", "lo", "mi", "nu", "pe", "ry")
        for b in "bdfgstvz"
    ]
    variants_by_template = {
        "drive current low": ["Drive current low"] * 10
        + ["Drive curent low", "Drive crrnet lfw"],
        "drive current high": ["Drive current high"] * 40
        + ["Driv current high", "Drive cur. high"],
        "drive current off": ["Drive current off"],
        "inlet valve stuck": ["Inlet valve stuck"] * 10
        + ["Inlet valve stuk", "Inle tvalvv stuck"],
        "outlet valve stuck": ["Outlet valve stuck"],
        "maximum speed": ["Maximum speed"] * 10,
        "minimum speed": ["Minimum speed"],
        "seam too thin": ["Seam too thin"] * 200,
        "seal kit swapped by <*>": [
            f"Seal kit swapped by {name}" for name in names[1:]
        ],
        "wiper swapped by <*>": [f"Wiper swapped by {names[0]}"],
    }
    texts = [text for variants in variants_by_template.values() for text in variants]
    rows = [message(number=n, text=text) for n, text in enumerate(texts)]
    templates_df = templates.mine_templates(make_df(spark, rows, "malfunction_history"))
    expected = {
        (text, template)
        for template, variants in variants_by_template.items()
        for text in variants
    }
    assert_rows_equal(templates_df.select("text", "template"), expected)


def test_templates_drop_common_filler_words_unless_they_change_message_type(spark):
    parts = "mixer nozzle piston gripper camera barrel filter gearbox wiper coupling".split()
    patterns = [("{} ready", "Info")] * 9 + [("{} ready - please check", "Info")]
    patterns += [("still {} ready", "Info"), ("{} not ready", "Fault")]
    messages = [
        (part, pattern.format(part), type_)
        for part in parts
        for pattern, type_ in patterns
    ]
    rows = [
        message(number=n, text=text, type=type_)
        for n, (_, text, type_) in enumerate(messages)
    ]
    templates_df = templates.mine_templates(make_df(spark, rows, "malfunction_history"))
    expected = {
        (text, text if " not " in text else f"{part} ready")
        for part, text, _ in messages
    }
    assert_rows_equal(templates_df.select("text", "template"), expected)


def test_templates_normalize_numbers_spelling_and_variables_but_preserve_meaning(spark):
    tools = ("brush", "needle", "scraper", "wiper", "gauge")
    variants_by_template = {
        "zone <*> is <*> °c off": ["Zone 1 is 3,5 °C off", " ZONE  12 is -4 °C OFF"],
        "dump: <*>": [
            "Dump: r1=ff",
            "Dump: " + " ".join(f"r{n}=ab" for n in range(3000)),
        ],
        "nozzle blocked": ["Nozzle blocked"] * 10 + ["Nozle blocked", "Nozzle blokced"],
        "tool <*> is worn": [f"Tool {tool} is worn" for tool in tools],
        "heater on": ["Heater on"] * 10,
        "heater off": ["Heater off"],
        "drive current high": ["Drive current high"] * 10,
        "drive current low": ["Drive current low"],
    }
    texts = [text for variants in variants_by_template.values() for text in variants]
    rows = [message(number=n, text=text) for n, text in enumerate([*texts, " ", None])]
    templates_df = templates.mine_templates(make_df(spark, rows, "malfunction_history"))
    expected = {
        (text, template)
        for template, variants in variants_by_template.items()
        for text in variants
    }
    assert_rows_equal(templates_df.select("text", "template"), expected)


@pytest.fixture(scope="module")
def damaged_logs(spark) -> LogSet:
    """Return the sample logs plus synthetic line 0900 logs with invalid headers or truncated lines."""

    def make_log(row_template: str) -> list[str]:
        return [
            "?",
            *(
                row_template.format(n=824150 + n, t=make_cell_timestamp(n * 977)) * 2
                for n in range(5)
            ),
        ]

    program_template = "45;55.80;55.71;OK;{t};" + "".join(
        f"{n};{SEAM_READINGS};" for n in (1, 2)
    )
    extra_column_log = make_log(";{n};{t};1;Info;Purge finished;system;#x#;")
    tree = {
        "BALogFile.extra": [
            *extra_column_log,
            MALFUNCTION_HEADER,
            ";" * 16,
            ";824199;",
            ";;;;Info;Done;me;",
        ],
        "DosKonfigLog.short": make_log(
            ";{n};{t};1;Pump;Feed pressure;90.0;94.0;op0100a;"
        ),
        "MasterPrgLog3.BALogFile": make_log(program_template),
        "MasterPrgLog4.cut": [
            PROGRAM_HEADER + SEAM_HEADER * 2,
            program_template.format(t="t")[:-9],
        ],
    }
    lines_df = make_lines_df(
        spark, {f"d/Line0900/{name}": lines for name, lines in tree.items()}
    )
    return LogSet.read(
        read_landing_lines(spark, get_sample_dir("sf0.01")).union(lines_df)
    )


def test_infers_layouts_from_content_only(damaged_logs):
    layout_rows = (
        layouts.infer_unknown_layouts(damaged_logs).orderBy("position").collect()
    )

    def get_columns(suffix: str) -> list[str]:
        return [
            row.column_name for row in layout_rows if row.file_path.endswith(suffix)
        ]

    assert get_columns(".extra") == [*MALFUNCTION.columns, None] * 2
    assert get_columns(".short") == [*CONFIG.columns[:-1]] * 2
    assert (
        get_columns(".BALogFile")
        == [*PRODUCTION.columns[2:], *PRODUCTION.columns[7:]] * 2
    )


@pytest.mark.parametrize(
    ("labels", "instead"),
    [
        (".+", ""),
        ("^(.+)Seam number", "$1Seam no"),
        ("^(.+)Program number", "$1Programm Nr"),
    ],
)
def test_infers_layouts_of_sample_logs_with_corrupt_headers(spark, labels, instead):
    lines_df = read_landing_lines(spark, get_sample_dir("sf0.01"))
    should_corrupt = (col("place") == 1) & (crc32("file_path") % 3 == 0)
    corrupt_header = when(should_corrupt, regexp_replace("line_text", labels, instead))
    changed_df = lines_df.where(corrupt_header != col("line_text"))
    expected = {}
    for log in (
        LogSet.read(lines_df, [PRODUCTION]).sound().only(changed_df).logs.collect()
    ):
        for program in log.programs if log.n_lines > 1 else []:
            blocks = [
                (program.position, 2, 7),
                *((seam_position, 7, 15) for seam_position in program.seams),
            ]
            for offset, start, stop in blocks:
                columns = enumerate(PRODUCTION.columns[start:stop], offset)
                expected |= {
                    (log.file_path, position): name for position, name in columns
                }

    logs = LogSet.read(
        lines_df.withColumn("line_text", coalesce(corrupt_header, "line_text"))
    )
    layout_rows = layouts.infer_unknown_layouts(logs).where("n_filled > 0").collect()
    actual = {(row.file_path, row.position): row.column_name for row in layout_rows}
    assert set() < {path for path, _ in expected} <= {path for path, _ in actual}
    assert (
        np.mean(
            [actual[key] == expected[key] for key in expected.keys() & actual.keys()]
        )
        >= 0.95
    )


def test_salvages_exactly_the_complete_records_from_rejected_logs(damaged_logs):
    row_templates = [
        "0900;{n};{t};1;Info;Purge finished;system",
        "0900;{n};{t};1;Pump;Feed pressure;90.0;94.0;op0100a;",
        *(
            f"0900;3;45;55.80;55.71;OK;{{t}};{number};{SEAM_READINGS}"
            for number in (1, 2)
        ),
    ]
    inferred_rows = (
        row.format(n=824150 + n, t=make_cell_timestamp(n * 977))
        for row in row_templates * 2
        for n in range(5)
    )
    row_read_by_header = ("header", f"0900;4;45;55.80;55.71;OK;t;1;{SEAM_READINGS}")
    salvaged_df = salvage.salvage_rows(damaged_logs).where(
        "file_path LIKE 'd/Line0900/%'"
    )
    unflagged_df = salvaged_df.where("NOT may_be_header").select("read_by", "row_text")
    assert_rows_equal(
        unflagged_df, [row_read_by_header, *(("content", r) for r in inferred_rows)]
    )
    flagged_rows = [("0900;;;;Info;Done;me",), ("0900;No;Time;Doser;Type;Text;User",)]
    assert_rows_equal(
        salvaged_df.where("may_be_header").select("row_text"), flagged_rows
    )


def test_recommends_value_with_lower_reject_rate_and_ignores_outliers(spark):
    values = ["10,0", "12", "10.00", "12.0"] * 6 + ["9999.9", "12"]
    changes = [
        change(time=make_cell_timestamp(days=day), new=value)
        for day, value in enumerate(values)
    ]
    rejects_by_prefix = {"10": 1, "12": 6, "99": 0}
    seams = [
        seam(
            time=make_cell_timestamp(n, day),
            status="NOK" if n < rejects_by_prefix[value[:2]] else "OK",
        )
        for day, value in enumerate(values)
        for n in range(60)
    ]
    outcomes_df = recommendations.compute_outcomes_by_value(
        make_df(spark, changes, "config_history"), make_df(spark, seams, "seam_history")
    )
    counts_df = outcomes_df.select("value", "n_judged", "n_rejected")
    assert_rows_equal(
        counts_df, [("10.0", 720, 12), ("12.0", 780, 78), ("9999.9", 60, 0)]
    )
    (recommendation,) = recommendations.select_best_values(outcomes_df).collect()
    assert (recommendation.recommended_value, recommendation.current_value) == (
        "10.0",
        "12.0",
    )
    assert recommendation.change_advised
    assert recommendation.expected_reject_share == pytest.approx(1 / 60, rel=0.2)


def test_recommendations_cover_every_setting_and_allow_rare_negative_and_text_values(
    spark,
):
    values_by_doser = {
        "rare": ["28", "30"] * 12 + ["32", "28"],
        "negative": [f"-{number}" for number in range(26)],
        "worded": [f"mode {letter}" for letter in "abcdefghijklmnopqrstuvwxyz"],
    }
    changes = [change(doser="idle"), change(doser="blank", new=None)]
    changes.append(change(doser="untimed", time=""))
    seams = []
    for doser, values in values_by_doser.items():
        for day, value in enumerate(values):
            changes.append(
                change(doser=doser, time=make_cell_timestamp(days=day), new=value)
            )
            statuses = ["OK"] * 200 if day == 24 else ["NOK"] * 30 + ["OK"] * 170
            for second, status in enumerate(statuses):
                seams.append(
                    seam(
                        doser=doser,
                        time=make_cell_timestamp(second, day),
                        status=status,
                    )
                )
    tables = make_df(spark, changes, "config_history"), make_df(
        spark, seams, "seam_history"
    )
    result_df = recommendations.build_recommendations(*tables).select(
        "doser", "recommended_value", "change_advised"
    )
    expected_changed = [
        ("rare", "32.0", True),
        ("negative", "-24.0", True),
        ("worded", "MODE Y", True),
    ]
    expected_unchanged = [
        ("idle", "11.0", False),
        ("blank", None, False),
        ("untimed", None, False),
    ]
    assert_rows_equal(result_df, expected_changed + expected_unchanged)
