"""Test URL rule matching, and the character n-gram models against a pure-Python reference. All URLs are fictitious."""

import math
import random
from collections import Counter, defaultdict

from doselake import session
from doselake.llm.queries import URL_RULES, url_verdicts
from doselake.llm.url_filter import classify_urls, compute_log_ratios
from tests.comparing import assert_rows_equal, collect_sorted_rows, get_sample_dir
from tests.llm.corpus import NO_BROADCAST_SETTINGS, sample, table, words

SCHEMA = "page_id long, url string"


def mean_log_likelihood(url: str, training_urls: list[str], order: int) -> float:
    def extract_ngrams(text: str) -> list[str]:
        padded = "\x02" * order + text + "\x03"
        return [padded[i : i + order + 1] for i in range(len(text) + 1)]

    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for text in training_urls for ngram in extract_ngrams(text)):
        for context_len in range(order + 1):
            counts_by_context[ngram[order - context_len : order]][ngram[-1]] += 1
    log_likelihood = 0.0
    for ngram in extract_ngrams(url):
        probability = 1 / 128
        for context_len in range(order + 1):
            if char_counts := counts_by_context[ngram[order - context_len : order]]:
                smoothed_count = char_counts[ngram[-1]] + len(char_counts) * probability
                probability = smoothed_count / (char_counts.total() + len(char_counts))
        log_likelihood += math.log(probability)
    return log_likelihood / len(extract_ngrams(url))


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.com/en/a?x#y",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        ("http://awww.example.com/en/", "awww.example.com", "/en/", "example.com/en/"),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://example.com?u=http://a.net/es/", "example.com", "", None),
        ("x://net/fr/\n" + "é" * 50_000, "net", "/fr/\n" + "é" * 50_000, "net/fr/"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None),
        ("example.com/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    page_ids = [*range(len(cases) - 1), None]
    pages_df = table(
        spark, [(i, case[0]) for i, case in zip(page_ids, cases)] * 2, SCHEMA
    )
    actual = classify_urls(pages_df, URL_RULES).toArrow()
    assert_rows_equal(
        actual.select(range(4)),
        [(i, *case[1:]) for i, case in zip(page_ids, cases)] * 2,
    )
    for *_, rule, verdict, _, p_allow in collect_sorted_rows(actual):
        assert verdict == URL_RULES.get(rule, "allow" if p_allow >= 0.5 else "block")


def test_scores_match_reference_witten_bell_model(spark):
    rng = random.Random(0)
    urls = {
        "/".join(words(rng, 3)) + rng.choice(["", "😀", "\n"]) for _ in range(80)
    } | {""}
    rows = [(url, url, rng.choice(["allow", "block", None])) for url in sorted(urls)]
    allowed, blocked = (
        [url for url, _, label in rows if label == verdict]
        for verdict in ("allow", "block")
    )
    urls_df = spark.createDataFrame(rows, "digest string, url string, teaches string")
    with session.defaults(spark, NO_BROADCAST_SETTINGS):
        scores = dict(collect_sorted_rows(compute_log_ratios(urls_df, order=3)))
    assert scores.keys() == urls
    for url, score in scores.items():
        expected = mean_log_likelihood(url, allowed, 3) - mean_log_likelihood(
            url, blocked, 3
        )
        assert math.isclose(score, expected, abs_tol=1e-6)


def test_model_generalizes_to_hosts_without_a_rule(spark):
    rng = random.Random(1)

    def make_url(is_spam: bool, domain: str) -> str:
        spam_url = (
            f"win-{rng.getrandbits(30)}.{domain}/click.php?aff={rng.getrandbits(20)}"
        )
        return "https://" + (
            spam_url if is_spam else f"{domain}/wiki/" + "_".join(words(rng, 3))
        )

    # Blocked examples are rare; the class imbalance must not shift the decision threshold.
    matched_rows = [
        (None, make_url(i < 60, "bad.test" if i < 60 else "good.test"))
        for i in range(600)
    ]
    unmatched_rows = [(i, make_url(i % 2, f"site{i}.example")) for i in range(200)]
    rules = {"good.test/": "allow", "bad.test/": "block"}
    result_df = classify_urls(
        table(spark, matched_rows + unmatched_rows, SCHEMA), rules
    ).where("rule IS NULL")
    verdicts = collect_sorted_rows(result_df.select("page_id", "verdict"))
    assert sum(verdict == ("allow", "block")[i % 2] for i, verdict in verdicts) >= 190


def test_handles_empty_training_data(spark):
    assert classify_urls(table(spark, [], SCHEMA), URL_RULES).isEmpty()
    result_df = classify_urls(table(spark, [(1, "http://a.org/")], SCHEMA), {})
    assert_rows_equal(result_df, [(1, "a.org", "/", None, "allow", 0.0, 0.5)])


def test_url_verdicts_query(spark):
    actual = collect_sorted_rows(url_verdicts(spark, get_sample_dir("sf0.01")))
    assert [row[:1] for row in actual] == sample("pages", "page_id")
    assert {row[4] for row in actual if row[3] is None} == {"allow", "block"}
