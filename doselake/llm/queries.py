"""Queries that run each corpus operator with production settings on a corpus's full tables."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat_ws,
    count,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from doselake.llm.bpe import encode_documents
from doselake.llm.decontamination import find_benchmark_items
from doselake.llm.embedding_dedup import link_similar_vectors
from doselake.llm.jaccard_join import group_similar_documents
from doselake.llm.quality import score_documents
from doselake.llm.sharding import assign_shards, shard_for_key
from doselake.llm.surrogates import replace_personal_data
from doselake.llm.tables import read_table, select_texts
from doselake.llm.token_files import read_token_files, write_token_files
from doselake.llm.url_filter import ALLOW, BLOCK, classify_urls
from doselake.workspace import new_temp_path

log = logging.getLogger(__name__)

N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

SURROGATE_KEY_SETTING = "spark.doselake.surrogateSecret"
DEMO_SURROGATE_KEY = "for trials only"


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key. If unset, warn and fall back to the public demo key."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if key is None:
        log.warning(
            "Set %s before publishing a corpus; using a public key.",
            SURROGATE_KEY_SETTING,
        )
    return key or DEMO_SURROGATE_KEY


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set used to evaluate the model."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _aggregate_per_document(
    docs: DataFrame, matches: DataFrame, **aggregates: Column
) -> DataFrame:
    """Aggregate ``matches`` by document. Unmatched documents are aggregated over a row of nulls."""
    combined = (
        select_texts(docs)
        .select("doc_id")
        .unionByName(matches, allowMissingColumns=True)
    )
    return combined.groupBy("doc_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with cosine similarity >= 0.9 and keep the first per connected component."""
    return link_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards, and add its shard after scaling to 41."""
    doc_stats = select_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (octet_length("text").cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32("text").alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(doc_stats, "doc_id", N_SHARDS)
    return sharded.withColumn("grown_shard", shard_for_key("doc_id", N_SHARDS + 1))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to the URL models."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    return group_similar_documents(
        read_table(spark, data_dir, "documents"), n_words=4, threshold=0.85
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list each match as item:start:end."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    passage = when(col("start").isNotNull(), struct("start", "end", "item_id"))
    passages = transform(
        sort_array(collect_set(passage)),
        lambda span: concat_ws(":", span["item_id"], span["start"], span["end"]),
    )
    return _aggregate_per_document(
        docs,
        matches,
        contaminated=count("start") > 0,
        n_items=size(collect_set("item_id")).cast("long"),
        min_distance=F.min("distance"),
        passages=array_join(passages, ","),
    )


def coded_token_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write Huffman-coded token files to ``out_dir``, then read them back and checksum the ids."""
    token_dir = out_dir or new_temp_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(),
        token_dir,
        EOS_TOKEN_ID,
    )
    tokens = read_token_files(spark, token_dir, packed=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates, and count the replacements."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_key(spark))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(docs, get_tokenizer_path(), with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on 75% of the labels."""
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    scores = score_documents(
        read_table(spark, data_dir, "documents"), train_labels, pass_score=0.7
    )
    predicted = col("is_kept").cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
