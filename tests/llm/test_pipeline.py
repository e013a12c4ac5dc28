"""Test the corpus pipeline end to end on a synthetic corpus with one case for each stage."""

import hashlib
import random

import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from doselake.llm.queries import get_tokenizer_path
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import make_documents_df, table, words

CLEAN_DOC_IDS = list(range(40))


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(0)

    def make_text(n_words: int) -> str:
        return " ".join(words(rng, n_words))

    rows = [(i, make_text(150)) for i in CLEAN_DOC_IDS]
    benchmark_text = make_text(30)
    rows += [(i, make_text(150).upper().replace(" ", "!! ")) for i in range(40, 50)]
    rows += [
        (50, None),
        (51, ""),
        rows[2],
        (60, rows[0][1]),
        (61, rows[1][1] + " more"),
    ]
    # The email address is fictitious.
    rows += [
        (70, f"{make_text(60)} {benchmark_text} {make_text(60)}"),
        (80, f"{make_text(150)} kim@mail.test"),
    ]
    extra_columns = {"n_chars": length("text").cast("long"), "n_replaced": lit("extra")}
    tables = {
        "documents": make_documents_df(spark, rows).withColumns(extra_columns),
        "labels": table(
            spark, [(i, int(i < 40)) for i in range(50)], "doc_id long, quality int"
        ),
        "benchmark": table(spark, [(1, benchmark_text)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_applies_all_stages_and_skips_completed_stages_on_rerun(
    spark, corpus_dir, tmp_path, monkeypatch
):
    tokenized_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    source_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.schema == source_df.schema for df in stage_dfs)
    assert [
        [doc_id for (doc_id,) in collect_sorted_rows(df.select("doc_id"))]
        for df in stage_dfs
    ] == [
        sorted([*CLEAN_DOC_IDS, 2, 60, 61, 70, 80]),
        [*CLEAN_DOC_IDS, 70, 80],
        [*CLEAN_DOC_IDS, 80],
        [*CLEAN_DOC_IDS, 80],
    ]
    (changed_row,) = set(stage_dfs[-1].collect()) - set(source_df.collect())
    assert changed_row.doc_id == 80 and "kim@" not in changed_row.text
    assert (
        changed_row.n_chars == len(changed_row.text)
        and changed_row.n_replaced == "extra"
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    token_ids_by_doc = {
        row.doc_id: tokenizer.encode(row.text).ids for row in stage_dfs[-1].collect()
    }
    expected = [
        (
            doc_id,
            token_ids,
            len(token_ids),
            hashlib.sha256(tokenizer.decode(token_ids).encode()).hexdigest(),
        )
        for doc_id, token_ids in token_ids_by_doc.items()
    ]
    assert_rows_equal(tokenized_df, expected)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert_rows_equal(corpus_pipeline.run(spark, corpus_dir, str(tmp_path)), expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_table(spark, corpus_dir, name, stage):
    assert stage(spark, make_documents_df(spark, []), corpus_dir).isEmpty()


def test_stage_sets_small_batch_defaults_without_overriding_user_config(
    spark, corpus_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", "77")
    corpus_pipeline.tokenize(
        session, make_documents_df(session, [(1, "a text")]), corpus_dir
    )
    assert session.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "77"
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == str(
        3 * 2**20
    )
