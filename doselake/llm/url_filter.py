"""Rule-based URL filtering, with a fallback classifier trained on the rule-labeled URLs.

One character n-gram model is trained on allowed URLs and another on blocked URLs. Each is a Markov
chain with Witten-Bell interpolation, which weights longer contexts by how often they were
observed. A URL's score is the difference of its two per-character log-likelihoods, calibrated to a
probability on a holdout set of rule-labeled URLs. The models are tables that grow with the corpus,
so all counting and scoring is done with joins.
"""

import string
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    left,
    length,
    lit,
    log,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    rint,
    sequence,
    struct,
    translate,
    try_divide,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from doselake.llm.logistic import fit_logistic
from doselake.operators.joins import Lookup
from doselake.workspace import materialize_as_parquet

ALLOW, BLOCK = VERDICTS = ("allow", "block")

START, END = "\x02", "\x03"
ALPHABET_SIZE = 128
CALIBRATION_FOLDS = 5
CALIBRATION_PENALTY = 1e-4

# Sum log-likelihoods as fixed-point integers so that results do not depend on row order.
UNITS_PER_NAT = 10**6
# Calibration uses score bins of width 0.01. The score range only grows with log(counts).
BINS_PER_NAT = 100


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the lowercased host and the path after the first ``://``; empty if missing."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return lower_ascii(host), path


def longest_matching_rule(
    host: Column, path: Column, rules: Mapping[str, str]
) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``. Ties go to the longer host."""
    if set(rules.values()) - set(VERDICTS):
        raise ValueError(f"A rule's verdict must be one of {VERDICTS}.")
    matches = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    ):
        domain, slash, path_prefix = rule.partition("/")
        host_matches = (host == domain) | host.endswith(f".{domain}")
        rule_struct = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        matches.append(
            when(host_matches & path.startswith(slash + path_prefix), rule_struct)
        )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    order: int = 4,
    min_probability: float = 0.5,
) -> DataFrame:
    """Classify each page (``page_id``, ``url``) as allowed or blocked.

    ``rules`` maps a lowercase host and path prefix, such as ``example.com/en/``, to allow or block.
    A rule matches that prefix on its host and all subdomains. A URL with no matching rule is
    allowed if the models, which use ``order`` characters of context, predict a probability of at
    least ``min_probability``. The probability is 0.5 unless the rules label URLs of both classes.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``p_allow``
    for each row. Null URLs are treated as empty, and URLs are deduplicated for training. Null and
    duplicate ids pass through, other columns are ignored, and empty input returns no rows.
    """

    def apply_rules(df: DataFrame) -> DataFrame:
        parsed = df.withColumns(
            dict(zip(("host", "path"), parse_host_and_path(col("url"))))
        )
        return parsed.withColumn(
            "ruling", longest_matching_rule(col("host"), col("path"), rules)
        )

    url = coalesce(col("url").cast("string"), lit(""))
    page_urls = pages.select(
        "page_id", url.alias("url"), unhex(md5(url)).alias("digest")
    )
    is_held_out = pmod(xxhash64("url"), lit(CALIBRATION_FOLDS)) == 0
    urls = materialize_as_parquet(
        apply_rules(page_urls.groupBy("digest", "url").count()).select(
            "digest",
            "url",
            "count",
            when(~is_held_out, col("ruling.verdict")).alias("teaches"),
            when(is_held_out, col("ruling.verdict")).alias("calibrates"),
        )
    )
    scores = urls.select("digest", "count", "calibrates").join(
        compute_log_ratios(urls, order), "digest"
    )
    score_lookup = Lookup.large(scores, ["digest"], "count")
    slope, intercept = _calibrate(score_lookup.table)

    probability = 1 / (1 + exp(-slope * col("log_ratio") - intercept))
    model_verdict = when(probability >= min_probability, ALLOW).otherwise(BLOCK)
    return apply_rules(score_lookup.attach(page_urls)).select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        coalesce("ruling.verdict", model_verdict).alias("verdict"),
        "log_ratio",
        probability.alias("p_allow"),
    )


def compute_log_ratios(urls: DataFrame, order: int) -> DataFrame:
    """Score distinct URLs (``digest``, ``url``) with models trained on the ``teaches`` labels.

    ``log_ratio`` is the log-likelihood ratio of the allow model to the block model, averaged over
    a URL's characters and end marker. It is 0 unless the training labels include both classes.
    """
    if urls.where("teaches IS NOT NULL").select("teaches").distinct().count() < len(
        VERDICTS
    ):
        return urls.select("digest", lit(0.0).alias("log_ratio"))
    padded = concat(lit(START * order), lower_ascii(col("url")), lit(END))
    ngram_array = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."))
    ngrams = urls.select("digest", "teaches", explode(ngram_array).alias("gram"))
    label_counts = (
        count_if(col("teaches") == verdict).alias(verdict) for verdict in VERDICTS
    )
    counts = materialize_as_parquet(
        ngrams.groupBy("gram").agg(count("*").alias("count"), *label_counts)
    )
    ratio_lookup = Lookup.of(
        _compute_ngram_log_ratios(counts, order), ["gram"], "count"
    )
    mean = F.sum("units") / count("*") / UNITS_PER_NAT
    return ratio_lookup.attach(ngrams).groupBy("digest").agg(mean.alias("log_ratio"))


def _compute_ngram_log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Compute the allow/block log-ratio of each n-gram's last character as fixed-point ``units``."""
    suffixes = counts.withColumn(
        "depth", explode(sequence(lit(0), lit(order)))
    ).withColumn("suffix", right("gram", col("depth") + 1))
    # Each context has at most one row per character, so window partitions stay small.
    context_window = Window.partitionBy(left("suffix", length("suffix") - 1))
    terms = []
    for verdict in VERDICTS:
        n_distinct = count_if(col(verdict) > 0).over(context_window)
        denominator = F.sum(verdict).over(context_window) + n_distinct
        terms.append(
            zeroifnull(try_divide(verdict, denominator)).alias(f"{verdict}_own")
        )
        terms.append(
            coalesce(try_divide(n_distinct, denominator), lit(1)).alias(
                f"{verdict}_rest"
            )
        )
    sums = (F.sum(verdict).alias(verdict) for verdict in VERDICTS)
    model = suffixes.groupBy("suffix").agg(count("*").alias("n_grams"), *sums)
    term_lookup = Lookup.large(
        model.select("suffix", "n_grams", *terms), ["suffix"], "n_grams"
    )

    def log_probability(verdict: str) -> Column:
        probability = lit(1 / ALPHABET_SIZE)
        for depth in range(order + 1):
            discounted_probability, backoff_weight = (
                F.max(when(col("depth") == depth, col(f"{verdict}_{term}")))
                for term in ("own", "rest")
            )
            probability = discounted_probability + backoff_weight * probability
        return log(probability)

    scaled_ratio = rint(
        (log_probability(ALLOW) - log_probability(BLOCK)) * UNITS_PER_NAT
    )
    return (
        term_lookup.attach(suffixes)
        .groupBy("gram", "count")
        .agg(scaled_ratio.cast("long").alias("units"))
    )


def _calibrate(scores: DataFrame) -> tuple[float, float]:
    """Fit class-balanced Platt scaling on the holdout URLs and return the slope and intercept.

    If the holdout set lacks either class, the log-ratio is used directly as the log-odds.
    """
    binned_score = rint(col("log_ratio") * BINS_PER_NAT) / BINS_PER_NAT
    label = when(col("calibrates") == ALLOW, 1.0).otherwise(-1.0)
    bins = (
        scores.where("calibrates IS NOT NULL")
        .groupBy(label, binned_score)
        .count()
        .collect()
    )
    labels, bin_scores, counts = np.array(sorted(bins)).reshape(-1, 3).T
    if len(set(labels)) < len(VERDICTS):
        return 1.0, 0.0
    weights = counts / np.where(
        labels > 0, counts[labels > 0].sum(), counts[labels < 0].sum()
    )
    examples = np.column_stack([labels * bin_scores, labels])
    slope, intercept = fit_logistic(examples, weights, CALIBRATION_PENALTY)
    return float(slope), float(intercept)
