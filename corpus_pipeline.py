"""From raw documents to token ids: filter, deduplicate, decontaminate, pseudonymize and encode.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
but the last preserve the input columns, regardless of their names. Only near-duplicate detection
uses document ids; the others process each row by its text. All stages accept empty input.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, size, struct, when

from doselake import folders
from doselake.llm.bpe import encode_documents
from doselake.llm.decontamination import remove_contaminated_documents
from doselake.llm.jaccard_join import group_similar_documents
from doselake.llm.quality import fit_model, extract_text_features
from doselake.llm.queries import is_held_out, get_surrogate_key, get_tokenizer_path
from doselake.llm.surrogates import replace_personal_data
from doselake.llm.tables import deduplicate_by_doc_id, read_table, without
from doselake.session import build_session, defaults, set_defaults
from doselake.workspace import new_temp_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Spark's default batch sizes assume small rows. A batch of thousands of full documents needs
# buffers of tens of megabytes each, and executors do not release that memory afterwards.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(3 * 1024 * 1024),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def in_small_batches(stage: Stage) -> Stage:
    """Decorate a stage to apply ``SMALL_BATCH_CONF``, left set because evaluation is lazy."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        set_defaults(spark, SMALL_BATCH_CONF)
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank documents and those rejected by a model trained on the corpus labels."""
    features = extract_text_features(read_table(spark, sf_dir, "documents"))
    labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    return fit_model(features, labels).passing(docs)


@in_small_batches
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of near duplicates, choosing the lowest document id.

    Rows sharing an id count as the same document. Blank texts and rows without an id are all kept.
    """
    clusters = group_similar_documents(docs, n_words=5, threshold=0.8)
    return deduplicate_by_doc_id(
        without(docs, clusters.where("doc_id <> component_id"))
    )


@in_small_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and blank texts are kept."""
    return remove_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


@in_small_batches
def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with surrogates and recompute ``n_chars`` where the text changed."""
    packed = docs.select(struct("*").withField("text", lit("")).alias("row"), "text")
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        new_length = when(col("n_replaced") > 0, length("text"))
        row = row.withField("n_chars", new_length.otherwise(col("row.n_chars")))
    replaced = replace_personal_data(packed, get_surrogate_key(spark))
    return replaced.select(row.alias("row")).select("row.*")


@in_small_batches
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and SHA-256 digest of the decoded text.

    Null or blank texts produce no tokens.
    """
    encoded = encode_documents(docs, get_tokenizer_path(), with_decoded=True)
    n_tokens = size("ids").cast("long")
    digest = sha2("decoded", 256)
    return encoded.withColumns({"n_tokens": n_tokens, "decoded_sha256": digest}).drop(
        "decoded"
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", pseudonymize),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to ``out_dir`` under the stage name, then read back.
    Passing the ``out_dir`` of an interrupted run resumes after its last completed stage.
    """
    out_dir = out_dir or new_temp_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        target = f"{out_dir}/{name}"
        if not folders.exists(spark, target):
            with defaults(spark, SMALL_BATCH_CONF):
                folders.publish_atomically(
                    spark, target, stage(spark, docs, sf_dir).write.parquet
                )
        docs = spark.read.parquet(folders.literal(target))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.corpus_dir, options.out_dir)
