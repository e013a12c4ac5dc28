"""The templates behind free-text messages, such as ``zone <*> is <*> °c off target``.

Case, spacing and closing punctuation are evened out, and figures and codes are masked. The rest is
learned from the data, always by grouping on keys and never by comparing all texts:

1. A pattern gives way to a clearly commoner one that is the same once rare words are respelt as
   common ones, or that has the same letters apart from spacing, word order or one slip.
2. Where otherwise equal patterns of one message type have many different rare words in the same
   place, that place is a variable. So is one after two words that very many rare words follow.
3. A few words that are now and then added to many different patterns, without changing their
   message type, are padding.
4. A pattern that still has rare words, because they are shortened or hold several slips, gives way
   to the nearest one of its type that people are known to misspell.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    exists,
    explode,
    forall,
    get,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    lower,
    map_from_entries,
    overlay,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    rtrim,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from doselake.operators.joins import Lookup, with_group_aggregates
from doselake.operators.records import FAULT, MESSAGES_VIEW, WARNING
from doselake.sinks.versioned import replace_table
from doselake.sources.tables import read_table
from doselake.workspace import materialize, new_temp_path

WILDCARD = "<*>"
COUNT_COLUMNS = ("n_records", "n_warnings", "n_faults")

# A misspelling must be this many times rarer than its correction. Below the length range, a single
# edit may change the meaning; above it, typos are detected word by word.
TYPO_FREQUENCY_RATIO = 3
TYPO_LENGTH_RANGE = (4, 80)

# Stricter ratio for treating a regularly used word as a typo when no other pattern confirms it.
UNCONFIRMED_FREQUENCY_RATIO = 100

# A position is a variable if it has enough effective variants (inverse Simpson index) and enough
# fixed words around it. Below MANY_VARIANTS, most variants must also be rare across all messages:
# a small set of frequent words usually represents signal states or machine parts.
MIN_VARIANTS = 5
MANY_VARIANTS = 25
RARE_RECORD_THRESHOLD = 5
MIN_FIXED_WORDS = 2

# Padding is a short phrase, such as "please check", that is added to many patterns. It only occurs
# in manual input, so patterns longer than TYPED_WORDS are skipped as controller dumps.
MAX_PADDING_WORDS = 3
MIN_PADDED_PATTERNS = 10
TYPED_WORDS = 40

# For each of its trigrams, a garbled pattern is compared with this many of the most frequent
# patterns containing it. The length limit allows for typos but rules out a dropped "not".
PATTERNS_PER_TRIGRAM = 16
MAX_LENGTH_CHANGE = 3


def mask_variables(text: Column | str) -> Column:
    """Lowercase the text, collapse whitespace and mask each run of numbers and codes as ``<*>``.

    A label joined to a number by punctuation, as in ``pressure=5bar``, is preserved.
    """
    normalized = trim(regexp_replace(lower(text), r"\s+", " "))
    number_regex = r"(?<![\p{L}\p{N}])[+-]?[a-z]*+[0-9][^ )\]]*|[0-9][0-9.,]*"
    masked = regexp_replace(normalized, number_regex, WILDCARD)
    return regexp_replace(masked, rf"(?<=\Q{WILDCARD}\E) \Q{WILDCARD}\E", "")


def _to_initial_pattern(text: str) -> Column:
    return regexp_replace(mask_variables(text), "(?<=[^.!? ])[.!? ]++$", "")


def _build_deletion_keys(text: Column) -> Column:
    """Return the text and its one-character deletions. Texts one edit apart share a key."""
    positions = when(
        length(text).between(*TYPO_LENGTH_RANGE), sequence(lit(1), length(text))
    )
    deletions = transform(positions, lambda pos: overlay(text, lit(""), pos, lit(1)))
    return array_union(array(text), coalesce(deletions, array()))


def _build_correction_lookup(
    df: DataFrame,
    value_col: str,
    keys: Column,
    min_ratio: Column | int = TYPO_FREQUENCY_RATIO,
) -> Lookup:
    """Map each value to a much more frequent one (``meant``) that shares a key with it."""
    keyed_df = materialize(
        df.select(value_col, "n_records", explode(keys).alias("key"))
    )
    most_frequent = F.max(struct("n_records", value_col))
    rare_df = with_group_aggregates(keyed_df, ["key"], usual=most_frequent).where(
        col("n_records") * min_ratio <= col("usual.n_records")
    )
    corrections_df = rare_df.groupBy(value_col).agg(
        F.max("usual")[value_col].alias("meant"), F.max("n_records").alias("weight")
    )
    return Lookup.of(corrections_df, [value_col], "weight")


def _aggregate_patterns(texts_df: DataFrame) -> DataFrame:
    counts_df = texts_df.groupBy("pattern").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    derived_cols = {"pattern_id": sha2("pattern", 256), "words": split("pattern", " ")}
    majority_flags = (
        2 * col(name) > col("n_records") for name in ("n_warnings", "n_faults")
    )
    return materialize(
        counts_df.withColumns(derived_cols | {"usual_type": array(*majority_flags)})
    )


def _apply_word_edits(patterns_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Apply replacements (``pattern_id``, ``at``, ``meant``) to each pattern's ``words``."""
    edit_map = map_from_entries(collect_list(struct("at", "meant")))
    edit_maps_df = edits_df.groupBy("pattern_id").agg(edit_map.alias("edits"))
    edited_words = transform(
        "words", lambda word, pos: coalesce(col("edits")[pos], word)
    )
    return patterns_df.join(edit_maps_df, "pattern_id", "left").withColumn(
        "words", edited_words
    )


def _explode_words(patterns_df: DataFrame) -> DataFrame:
    """Explode to one row per ``word``, with its position ``at`` and prior bigram hash ``before``."""
    bigram_hash = xxhash64(*(get("words", col("at") - lag) for lag in (1, 2)))
    words_df = patterns_df.select("*", posexplode("words").alias("at", "word"))
    return words_df.withColumn("before", bigram_hash).drop("pattern", "words")


def _with_corrected_words(
    patterns_df: DataFrame, min_ratio: Column | int = TYPO_FREQUENCY_RATIO
) -> DataFrame:
    """Correct each entry of ``words`` that is one typo away from a more frequent word."""
    word_counts_df = (
        _explode_words(patterns_df)
        .groupBy("word")
        .agg(F.sum("n_records").alias("n_records"))
    )
    corrections = _build_correction_lookup(
        word_counts_df, "word", _build_deletion_keys(col("word")), min_ratio
    )
    return _apply_word_edits(
        patterns_df, corrections.attach(_explode_words(patterns_df))
    ).drop("edits")


def _correct_spelling(texts_df: DataFrame) -> DataFrame:
    """Replace each misspelled ``pattern`` with its correction."""
    # The corrected words only form a blocking key. A pattern changes only if another confirms it.
    unspaced = replace("pattern", lit(" "), lit(""))
    keys = array_append(
        _build_deletion_keys(unspaced), array_join(sort_array("words"), " ")
    )
    return _apply_corrections(
        texts_df,
        _build_correction_lookup(
            _with_corrected_words(_aggregate_patterns(texts_df)), "pattern", keys
        ),
    )


def _strip_padding(texts_df: DataFrame) -> DataFrame:
    """Replace each padded ``pattern`` with its unpadded form, if that is much more frequent."""
    patterns_df = _aggregate_patterns(texts_df)
    words = col("words")
    pos = col("at")
    n_words = col("n_words")
    remaining = concat(
        F.slice(words, 1, pos - 1), F.slice(words, pos + n_words, size(words))
    )
    shortened_df = (
        patterns_df.where(size(words) <= TYPED_WORDS)
        .withColumn("at", explode(sequence(lit(1), size(words))))
        .withColumn("n_words", explode(sequence(lit(1), lit(MAX_PADDING_WORDS))))
        .withColumns(
            {"added": F.slice(words, pos, n_words), "meant": array_join(remaining, " ")}
        )
    )
    targets_df = patterns_df.selectExpr(
        "pattern AS meant", "usual_type", "n_records AS n_meant"
    )
    candidates_df = materialize(
        Lookup.of(targets_df, ["meant", "usual_type"], "n_meant")
        .attach(shortened_df)
        .where(col("n_records") * TYPO_FREQUENCY_RATIO <= col("n_meant"))
    )
    padded_df = with_group_aggregates(
        candidates_df, ["added"], n_padded=count_distinct("meant")
    )
    by_pattern = padded_df.where(col("n_padded") >= MIN_PADDED_PATTERNS).groupBy(
        "pattern"
    )
    most_frequent = F.max(struct("n_meant", "meant"))["meant"]
    corrections_df = by_pattern.agg(
        most_frequent.alias("meant"), F.max("n_records").alias("weight")
    )
    return _apply_corrections(
        texts_df, Lookup.of(corrections_df, ["pattern"], "weight")
    )


def _correct_garbled_patterns(texts_df: DataFrame) -> DataFrame:
    """Replace each ``pattern`` that has rare words with the nearest fuzzy match that has none."""
    eligible_df = texts_df.where(length("pattern").between(*TYPO_LENGTH_RANGE))
    patterns_df = _aggregate_patterns(eligible_df)
    words_df = with_group_aggregates(
        _explode_words(patterns_df), ["word"], n_anywhere=F.sum("n_records")
    )
    is_suspect = (col("n_anywhere") <= RARE_RECORD_THRESHOLD) | col("word").endswith(
        "."
    )
    suspects_df = (
        words_df.where(is_suspect)
        .groupBy("pattern_id")
        .agg(collect_set("word").alias("odd"))
    )
    corrected_df = (
        eligible_df.where(_to_initial_pattern("text") != col("pattern"))
        .select("pattern")
        .distinct()
    )
    targets_df = patterns_df.join(suspects_df, "pattern_id", "left_anti").join(
        corrected_df, "pattern"
    )

    def explode_trigrams(df: DataFrame, trigram_regex: str) -> DataFrame:
        trigrams = array_distinct(regexp_extract_all("pattern", lit(trigram_regex)))
        return df.withColumn("trigram", explode(trigrams))

    blocking_key = ["usual_type", "trigram"]
    rank = row_number().over(
        Window.partitionBy(*blocking_key).orderBy(desc("n_records"), "pattern")
    )
    candidate = struct(col("pattern").alias("meant"), col("n_records").alias("n_meant"))
    blocks_df = (
        explode_trigrams(targets_df, "(?=(...)).")
        .withColumn("rank", rank)
        .where(col("rank") <= PATTERNS_PER_TRIGRAM)
        .groupBy(*blocking_key)
        .agg(
            collect_list(candidate).alias("candidates"),
            F.sum("n_records").alias("weight"),
        )
    )
    nearest = F.min(struct("distance", -col("n_meant"), "meant"))["meant"]
    corrections_df = (
        Lookup.of(blocks_df, blocking_key, "weight")
        .attach(explode_trigrams(patterns_df.join(suspects_df, "pattern_id"), "(...)"))
        .select("pattern", "odd", "n_records", inline("candidates"))
        .where(col("n_records") * TYPO_FREQUENCY_RATIO <= col("n_meant"))
        .distinct()
        .withColumn(
            "distance",
            _typo_distance(split("pattern", " "), split("meant", " "), "odd"),
        )
        .where("distance IS NOT NULL")
        .groupBy("pattern")
        .agg(nearest.alias("meant"), F.max("n_records").alias("weight"))
    )
    return _apply_corrections(
        texts_df, Lookup.of(corrections_df, ["pattern"], "weight")
    )


def _typo_distance(words: Column, meant: Column, suspects_col: str) -> Column:
    """Return the edit distance from ``words`` to ``meant``, or null if typos cannot explain it.

    A word in ``suspects_col`` may match a wildcard or be an abbreviation ending in a period. Among
    the words that still differ, most characters must match, and a word that is in regular use
    elsewhere may be at most one edit away.
    """

    def resolve_word(word: Column, target: Column) -> Column:
        is_abbreviation = word.rlike(r"\p{L}\.$") & target.startswith(
            rtrim(word, lit("."))
        )
        matches_target = array_contains(suspects_col, word) & (
            is_abbreviation | (target == WILDCARD)
        )
        return when(matches_target, target).otherwise(word)

    def is_possible_typo(word: Column) -> Column:
        return array_contains(suspects_col, word) | exists(
            missing, lambda w: levenshtein(word, w) <= 1
        )

    aligned = when(size(words) == size(meant), zip_with(words, meant, resolve_word))
    words = coalesce(aligned, words)
    extra = array_except(words, meant)
    missing = array_except(meant, words)
    actual = array_join(extra, " ")
    expected = array_join(missing, " ")
    distance = levenshtein(actual, expected)
    is_close = 2 * distance < greatest(length(expected), lit(1))
    has_similar_length = F.abs(length(actual) - length(expected)) <= MAX_LENGTH_CHANGE
    return when(
        has_similar_length & is_close & forall(extra, is_possible_typo), distance
    )


def _apply_corrections(texts_df: DataFrame, meant: Lookup) -> DataFrame:
    corrected_df = meant.attach(texts_df, "left").withColumn(
        "pattern", coalesce("meant", "pattern")
    )
    return materialize(corrected_df.select(texts_df.columns))


def _find_variable_positions(patterns_df: DataFrame) -> DataFrame:
    """Return the ``pattern_id`` and position (``at``) of every word that is a variable."""
    word_hashes = transform("words", lambda word, pos: xxhash64(pos, word))
    pattern_hash = aggregate(
        word_hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    n_fixed = size(array_remove("words", WILDCARD))
    words_df = materialize(
        _explode_words(
            patterns_df.withColumns({"whole": pattern_hash, "n_fixed": n_fixed})
        )
    )
    # Rows share a context hash when all their other words and their majority type match.
    context_hash = xxhash64(
        "at", col("whole").bitwiseXOR(xxhash64("at", "word")), "usual_type"
    )
    candidates_df = (
        with_group_aggregates(words_df, ["word"], n_anywhere=F.sum("n_records"))
        .where(
            col("n_fixed") - (col("word") != WILDCARD).cast("int") >= MIN_FIXED_WORDS
        )
        .withColumn("context", context_hash)
    )
    diversity = F.pow(F.sum("n_records"), 2) / F.sum(F.pow("n_records", 2))
    is_rare = col("n_anywhere") <= RARE_RECORD_THRESHOLD
    is_mostly_rare = avg(is_rare.cast("int")) > 0.5
    is_variable = (diversity >= MANY_VARIANTS) | (
        (diversity >= MIN_VARIANTS) & is_mostly_rare
    )
    context_vars_df = with_group_aggregates(
        candidates_df, ["context"], varies=is_variable
    ).where("varies")
    bigram_vars_df = with_group_aggregates(
        candidates_df.where("at >= 2"),
        ["before"],
        varies=(diversity >= MANY_VARIANTS) & is_mostly_rare,
    ).where(col("varies") & is_rare)
    return (
        context_vars_df.unionByName(bigram_vars_df)
        .select("pattern_id", "at")
        .distinct()
    )


def with_template(texts_df: DataFrame) -> DataFrame:
    """Add a ``template`` to each distinct ``text``, given its record, warning and fault counts."""
    corrected_df = _correct_spelling(
        materialize(texts_df.withColumn("pattern", _to_initial_pattern("text")))
    )
    # A misspelled pattern containing a variable has no exact match to confirm the correction, so
    # rely on word frequencies alone.
    is_rare = col("n_records") <= RARE_RECORD_THRESHOLD
    min_ratio = when(is_rare, TYPO_FREQUENCY_RATIO).otherwise(
        UNCONFIRMED_FREQUENCY_RATIO
    )
    patterns_df = materialize(
        _with_corrected_words(_aggregate_patterns(corrected_df), min_ratio)
    )
    variables_df = _find_variable_positions(patterns_df).withColumn(
        "meant", lit(WILDCARD)
    )
    masked_df = _apply_word_edits(patterns_df, variables_df).where("edits IS NOT NULL")
    templates_df = masked_df.select(
        "pattern", "n_records", mask_variables(array_join("words", " "))
    )
    lookup = Lookup.of(
        templates_df.toDF("pattern", "weight", "general"), ["pattern"], "weight"
    )
    pattern = coalesce("general", "pattern").alias("pattern")
    # A second pass resolves chained corrections (a misspelling of a misspelling).
    resolved_df = _correct_spelling(
        lookup.attach(corrected_df, "left").select(*texts_df.columns, pattern)
    )
    return _correct_garbled_patterns(_strip_padding(resolved_df)).withColumnRenamed(
        "pattern", "template"
    )


def mine_templates(messages_df: DataFrame) -> DataFrame:
    """Return one row per distinct message text, with its counts and template."""
    texts_df = (
        MESSAGES_VIEW.records(messages_df, need=["message"], keep=["text", "type"])
        .groupBy("text")
        .agg(
            count("*").alias("n_records"),
            count_if(col("type") == WARNING).alias("n_warnings"),
            count_if(col("type") == FAULT).alias("n_faults"),
        )
    )
    return with_template(texts_df)


def count_messages_by_template(messages_df: DataFrame, out_dir: str) -> DataFrame:
    """Count messages per template and write the text-to-template mapping to ``out_dir``."""
    return (
        replace_table(mine_templates(messages_df), out_dir)
        .groupBy("template")
        .agg(
            count("*").alias("n_texts"),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
            F.max(struct("n_records", "text"))["text"].alias("commonest_text"),
        )
    )


def message_templates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count controller messages per template and write each text's template to ``out_dir``."""
    messages_df = read_table(spark, data_dir, "malfunction_history")
    return count_messages_by_template(
        messages_df, out_dir or new_temp_path(spark, "templates")
    )


def manual_message_templates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count manually entered messages per template, merging spelling variants."""
    messages_df = read_table(spark, data_dir, "manual_malfunctions")
    return count_messages_by_template(
        messages_df, out_dir or new_temp_path(spark, "templates")
    )
