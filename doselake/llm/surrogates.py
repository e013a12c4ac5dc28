"""PII pseudonymization with synthetic values of the same type, using built-in Spark functions.

Unlike masking, surrogates keep the text natural to read. The mapping is one-to-one across the
corpus: each entity gets one surrogate regardless of its formatting, and no two entities share one.
Surrogates are derived from a secret key, so reruns are deterministic and a guess at an original
value cannot be verified without the key.
"""

import hashlib
import itertools
import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    nvl2,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    unhex,
    when,
    zeroifnull,
)

from doselake.llm import entities
from doselake.llm.entities import (
    UPPERCASE_WORD,
    GIVEN_NAMES,
    NAME_INTRO_PHRASES,
    PII_TYPES,
    NAME_PII_TYPE,
    NAME_WORD,
    SURNAME_PARTICLES,
    PII_HINT_CHARS,
    TITLES,
    UNSPACED_SCRIPT_RANGES,
    PiiType,
)
from doselake.operators.joins import Lookup
from doselake.workspace import materialize_as_parquet

GivenNames = Mapping[tuple[str, str], Sequence[str]]

# After this many collisions, assume the format's value space is full and lengthen the surrogate.
ATTEMPTS_PER_LENGTH = 6

# Texts with this many copies are listed even without PII, so the join can handle them as hot keys.
HOT_TEXT_MIN_COPIES = 1000

# A mention cannot start or end inside a word, or start in the fractional part of a number.
# The first lookbehind is implied by the second, but rejects most positions far more cheaply.
LEFT_BOUNDARY = rf"(?<![a-z])(?<![\p{{L}}\p{{N}}](?<![{UNSPACED_SCRIPT_RANGES}]))(?<![0-9]\.(?=[0-9]))"
RIGHT_BOUNDARY = rf"(?![\p{{L}}\p{{N}}](?<![{UNSPACED_SCRIPT_RANGES}]))"


def replace_personal_data(
    docs: DataFrame, secret_key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Replace the PII in each document's ``text`` and count the replacements in ``n_replaced``.

    The supported types are listed in ``entities.PII_TYPES``. Card and account numbers are detected
    by format alone, since a mistyped number is still PII. A person is detected by a title, an
    introductory phrase or one of the ``given_names``, followed by up to three more names. Each of
    those names is then replaced throughout the document, even if it appears alone or in uppercase.

    All other text is unchanged, as are null and empty texts. All rows and other columns are
    preserved, except that an existing ``n_replaced`` is overwritten. No id column is required:
    identical texts get identical results. Empty input returns no rows.
    """
    text = col("row.text").cast("string")
    packed = docs.select(struct("*").alias("row")).withColumn(
        "digest", unhex(sha2(text, 256))
    )
    scan_results = materialize_as_parquet(
        find_mentions(packed.select("digest", text.alias("text")), given_names)
    )
    mentions = scan_results.where("place IS NOT NULL")

    distinct_entities = mentions.groupBy("kind", "value").agg(
        count("*").alias("n_mentions")
    )
    surrogates = choose_surrogates(distinct_entities, secret_key, given_names)
    formatted_surrogate = _dispatch_by_kind(
        lambda pii_type: pii_type.spelling.like(col("body"), col("surrogate"))
    )
    replacement = struct("place", concat("lead", formatted_surrogate).alias("new"))
    sorted_replacements = sort_array(collect_list(replacement))
    edits = (
        Lookup.large(surrogates, ["kind", "value"], "n_mentions")
        .attach(mentions)
        .groupBy("digest")
        .agg(
            sorted_replacements["new"].alias("replacements"),
            F.max("names").alias("names"),
            F.max("n_copies").alias("n_copies"),
        )
        .unionByName(
            scan_results.where("place IS NULL").select("digest", "n_copies"), True
        )
    )

    non_pii_segments = split(text, _mention_pattern(col("names")))
    rewritten = nvl2(
        "replacements", entities.interleave(non_pii_segments, col("replacements")), text
    )
    n_replaced = zeroifnull(array_size("replacements")).cast("long")
    row = col("row").withField("text", rewritten).withField("n_replaced", n_replaced)
    joined = Lookup.of(edits, ["digest"], "n_copies").attach(packed, "left")
    return joined.select(row.alias("row")).select("row.*")


def find_mentions(texts: DataFrame, given_names: GivenNames = GIVEN_NAMES) -> DataFrame:
    """Return one row per PII mention in each distinct text (``digest``, ``text``).

    Each row has the mention's index in the text (``place``), its PII type (``kind``), the prefix to
    preserve (``lead``), the part to replace (``body``), the normalized body (``value``) and the
    text's ``n_copies``. The first mention also carries the text's ``names``. A heavily duplicated
    text with no mentions gets one row with a null ``place``.
    """
    full_names = array_join(
        regexp_extract_all("text", lit(_person_pattern(given_names)), 0), " "
    )
    capitalized_words = regexp_extract_all(
        full_names, lit(f"{NAME_WORD}|{UPPERCASE_WORD}"), 0
    )
    name_words = array_except(capitalized_words, lit(TITLES))
    may_contain_pii = (col("names") != "") | col("text").rlike(PII_HINT_CHARS)
    matches = when(
        may_contain_pii, regexp_extract_all("text", _mention_pattern(col("names")), 0)
    )
    mentions = (
        texts.select("digest", "text", array_join(name_words, "|").alias("names"))
        .select("digest", "names", posexplode_outer(matches).alias("place", "mention"))
        .withColumn("names", when(col("place") == 0, col("names")))
        .groupBy("digest", "names", "place", "mention")
        .agg(count("*").alias("n_copies"))
        .where(isnotnull("place") | (col("n_copies") >= HOT_TEXT_MIN_COPIES))
    )
    mention = col("mention")
    type_cases = (
        when(mention.rlike(f"^(?:{pii_type.pattern})$"), name)
        for name, pii_type in PII_TYPES.items()
    )
    return (
        mentions.withColumn("kind", coalesce(*type_cases))
        .withColumn(
            "lead",
            _dispatch_by_kind(
                lambda pii_type: regexp_extract(mention, f"^{pii_type.lead}", 0)
            ),
        )
        .withColumn("body", substr(mention, length("lead") + 1))
        .withColumn(
            "value",
            _dispatch_by_kind(lambda pii_type: pii_type.spelling.value_of(col("body"))),
        )
        .drop("mention")
    )


def choose_surrogates(
    distinct_entities: DataFrame, secret_key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Add a unique ``surrogate`` to each distinct entity (``kind``, ``value``).

    Each entity gets a candidate derived from the secret key. A candidate is rejected if it matches
    a real entity in the corpus or is already assigned. If several entities get the same candidate,
    the lowest value keeps it. Unassigned entities are retried. The pool of given names is too small
    for this approach, so they are permuted within their script and gender instead.
    """
    distinct_entities = materialize_as_parquet(distinct_entities)
    key_digest = hashlib.sha256(secret_key.encode()).hexdigest()
    name_mapping = entities.build_given_name_mapping(given_names, secret_key)
    old_names, new_names = (
        lit(list(names)).cast("array<string>")
        for names in (name_mapping, name_mapping.values())
    )
    mapped_name = when(
        col("kind") == NAME_PII_TYPE,
        map_from_arrays(old_names, new_names)[col("value")],
    )
    assigned = distinct_entities.withColumn("surrogate", mapped_name).where(
        "surrogate IS NOT NULL"
    )
    pending = distinct_entities.where(mapped_name.isNull())

    for attempt in itertools.count():
        seed = sha2(concat_ws(":", lit(key_digest), lit(attempt), "kind", "value"), 256)
        extra_length = lit(attempt // ATTEMPTS_PER_LENGTH)
        seeded = pending.withColumns({"seed": seed, "extra": extra_length})
        candidate = _dispatch_by_kind(
            lambda pii_type: pii_type.invent(*map(col, ("value", "seed", "extra")))
        )
        candidates = materialize_as_parquet(
            seeded.withColumn("surrogate", candidate).drop("seed", "extra")
        )
        # The empty string sorts first, so real and already assigned values win every collision.
        reserved = assigned.select("kind", "surrogate").union(
            distinct_entities.select("kind", "value")
        )
        claims = candidates.select("kind", "surrogate", "value").union(
            reserved.select("*", lit(""))
        )
        winners = claims.groupBy("kind", "surrogate").agg(
            F.min("value").alias("winner")
        )
        with_winners = materialize_as_parquet(
            candidates.join(winners, ["kind", "surrogate"])
        )
        assigned = assigned.unionByName(
            with_winners.where("value = winner").drop("winner")
        )
        pending = with_winners.where("value <> winner").select(
            distinct_entities.columns
        )
        if pending.isEmpty():
            return assigned


def _regex_alternation(literals: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, literals)) or '(?!)'})"


def _person_pattern(given_names: GivenNames) -> str:
    """Build the regex for a person's full name, from the titles to the last surname."""
    given_name = _regex_alternation(itertools.chain(*given_names.values()))
    name_prefix = rf"(?:{_regex_alternation(TITLES)}\.?|(?:{NAME_WORD}-)?{given_name}(?:-{NAME_WORD})?) "
    intro_lookbehind = f"(?<=(?iu:{_regex_alternation(NAME_INTRO_PHRASES)}) )"
    initials_and_particle = (
        rf"(?:\p{{Lu}}\. ?){{0,3}}(?:{_regex_alternation(SURNAME_PARTICLES)} )?"
    )
    name = f"{NAME_WORD}(?:-{NAME_WORD})?"
    # In a list of people, do not consume the next person's title or given name.
    additional_name = rf" (?!{name_prefix}\p{{Lu}}){initials_and_particle}{name}"
    return (
        rf"(?=\p{{Lu}}){LEFT_BOUNDARY}(?:(?:{name_prefix}){{1,5}}|(?<=\p{{Ll}} ){intro_lookbehind})"
        f"{initials_and_particle}(?:{name}|{UPPERCASE_WORD})(?:{additional_name}){{0,2}}{RIGHT_BOUNDARY}"
    )


def _mention_pattern(names: Column) -> Column:
    """Build the regex for any PII mention in a text, given its pipe-separated ``names``."""
    format_patterns = "|".join(
        pii_type.pattern
        for name, pii_type in PII_TYPES.items()
        if name != NAME_PII_TYPE
    )
    names_pattern = when(names != "", concat(lit(r"|(?=\p{Lu})(?iu:"), names, lit(")")))
    return concat_ws(
        "",
        lit(f"{LEFT_BOUNDARY}(?:{format_patterns}"),
        names_pattern,
        lit(f"){RIGHT_BOUNDARY}"),
    )


def _dispatch_by_kind(build_expr: Callable[[PiiType], Column]) -> Column:
    """Return the expression that ``build_expr`` builds for each row's PII type (``kind``)."""
    cases = (
        when(col("kind") == name, build_expr(pii_type))
        for name, pii_type in PII_TYPES.items()
    )
    return coalesce(*cases)
