"""Test the physical plans and fault tolerance of the corpus operators."""

import random

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from doselake.llm import token_files
from doselake.llm.decontamination import remove_contaminated_documents
from doselake.llm.huffman import HuffmanCode
from doselake.llm.quality import FEATURES, QualityModel
from doselake.llm.queries import get_tokenizer_path
from doselake.llm.sharding import assign_shards
from doselake.llm.surrogates import find_mentions, replace_personal_data
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_documents_df, table, words


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def docs(spark):
    return spark.range(5).selectExpr("id AS doc_id", "'some text' AS text")


def test_sharding_and_pseudonymization_use_no_python_udfs(docs, plan_of):
    mentions_df = find_mentions(docs.withColumn("digest", col("text")))
    for df in (
        assign_shards(docs, "doc_id", 3),
        mentions_df,
        replace_personal_data(docs, "key"),
    ):
        plan = plan_of(df)
        assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def test_filters_evaluate_udf_once_without_shuffle(spark, docs, plan_of):
    model = QualityModel(dict.fromkeys(FEATURES, 1.0), cut=0.0, pass_score=0.7)
    benchmark_df = table(spark, [(1, "an item")], "item_id long, text string")
    for df in (model.passing(docs), remove_contaminated_documents(docs, benchmark_df)):
        plan = plan_of(df)
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_invalid_utf8_does_not_fail_task(spark, tmp_path):
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    token_files.write_token_files(
        malformed_df, get_tokenizer_path(), str(tmp_path), end_id=2
    )
    assert token_files.read_token_files(spark, str(tmp_path)).count() == 1


def test_token_files_are_identical_after_encoding_task_retry(
    spark, tmp_path, monkeypatch
):
    original_encode = HuffmanCode.encode
    failure_marker = tmp_path / "a task died"

    def fail_on_first_attempt(*args):
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("executor lost")
        return original_encode(*args)

    def write_and_read(name: str) -> pa.Table:
        token_files.write_token_files(
            docs_df, get_tokenizer_path(), f"{tmp_path}/{name}", end_id=2
        )
        return token_files.read_token_files(spark, f"{tmp_path}/{name}").toArrow()

    rng = random.Random(0)
    docs_df = make_documents_df(
        spark, [(i, " ".join(words(rng, 20))) for i in range(100)]
    )
    baseline = write_and_read("first")
    monkeypatch.setattr(HuffmanCode, "encode", fail_on_first_attempt)
    assert (
        collect_sorted_rows(write_and_read("second")) == collect_sorted_rows(baseline)
        and failure_marker.exists()
    )
