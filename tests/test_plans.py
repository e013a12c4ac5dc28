"""Test the physical plan properties that determine whether the jobs scale."""

import pytest

from doselake import workspace
from doselake.analytics.output import daily_program_yield
from doselake.analytics.quality import worst_seams_per_line
from doselake.formats import PRODUCTION
from doselake.operators.logs import LogSet
from doselake.operators.quality import Inspection
from doselake.plans.rehearsals import load_config_log
from doselake.plans.stages import file_header
from tests.building import MALFUNCTION_HEADER, PROGRAM_HEADER, SEAM_HEADER, write_tree
from tests.comparing import get_sample_dir

LOG_LINES = [PROGRAM_HEADER + SEAM_HEADER, "7;1;1;OK;t;1;OK;1;1;1;1;1;1;"]


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_parsing_avoids_shuffles_python_udfs_and_unrelated_files(
    spark, tmp_path, plan_of
):
    unrelated_path = "d/Line0001/BALogFile.txt"
    tree = {
        "d/Line0001/MasterPrgLog1.txt": LOG_LINES,
        unrelated_path: [MALFUNCTION_HEADER],
    }
    write_tree(tmp_path / "source", tree)
    logs = LogSet.open(spark, str(tmp_path / "source"))
    production_df = Inspection.of(logs).sound_logs().rows(PRODUCTION)
    plan = plan_of(production_df)
    assert "BroadcastHashJoin" in plan
    assert not any(
        keyword in plan for keyword in ("hashpartitioning", "Python", "Arrow", "lambda")
    )
    # Move the malfunction log so that the scan fails if it tries to open it.
    (tmp_path / "source" / unrelated_path).rename(tmp_path / "elsewhere")
    assert production_df.count() == 1


def test_job_count_does_not_grow_with_file_count(spark, tmp_path):
    def count_jobs(n_files: int) -> int:
        root = tmp_path / str(n_files)
        write_tree(
            root, {f"d/Line0001/MasterPrgLog{n}.txt": LOG_LINES for n in range(n_files)}
        )
        spark.sparkContext.setJobGroup(str(root), "inspection")
        Inspection.of(LogSet.open(spark, str(root)))
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(root)))

    assert count_jobs(200) <= count_jobs(2) + 1


def test_file_header_uses_predicate_pushdown_without_sort_or_shuffle(spark, plan_of):
    plan = plan_of(file_header(spark, get_sample_dir("sf0.001")))
    assert (
        "EqualTo(line_no,1)" in plan and "Sort" not in plan and "Exchange" not in plan
    )


def test_loading_one_flat_log_kind_has_bounded_job_count(spark):
    spark.sparkContext.setJobGroup("config load", "config load")
    load_config_log(spark, get_sample_dir("sf0.001")).collect()
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("config load")) <= 19
    )


def test_reports_prune_columns_and_parse_each_field_once(spark, plan_of):
    plan = plan_of(daily_program_yield(spark, get_sample_dir("sf0.001")))
    assert "prod_seam_presu" not in plan and "loaded_at" not in plan
    assert "IsNotNull(prod_doser_id)" in plan
    assert plan.count("RLIKE(prod_seam_dt") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, plan_of):
    assert "row_number(), 5, Partial" in plan_of(
        worst_seams_per_line(spark, get_sample_dir("sf0.001"))
    )


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.create_local_shared_folder("yarn")
