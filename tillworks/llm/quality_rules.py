"""Quality rules with adaptive thresholds per language and source, using only built-in Spark functions.

Fixed thresholds do not generalise: noise in news is normal in source code, and German words are
longer than English ones. Each metric's thresholds are therefore Tukey's fences around the quartiles
of the document's language and source. The quartiles come from KLL sketches (Karnin, Lang and
Liberty, 2016), merged across tasks and then across sources as a fallback for small sources.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.documents import text_or_empty, unique_column_name, with_fields
from tillworks.llm.runtime import stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

# A sketch is exact up to this many values. Above that, rank error is about 0.2% and size stays below 50 kB.
SKETCH_SIZE = 2048
# Number of salt buckets for the first stage of merging a group's per-task sketches.
MERGE_PARTS = 256


class Rule(NamedTuple):
    """A quality rule on the ratio of two counts, ``count`` / ``per``.

    Most documents have no symbols or repeats, so these metrics have an interquartile range of zero.
    ``least_spread`` sets a minimum range, so that a single symbol does not make a document an outlier.
    """

    count: str
    per: str
    least_spread: float
    has_lower_limit: bool = False


RULES = {
    "word_length": Rule("word_chars", "n_words", 0.6, has_lower_limit=True),
    "symbols": Rule("n_symbols", "n_words", 0.04),
    "repeated_lines": Rule("n_dup_lines", "n_lines", 0.18),
    "repeated_words": Rule("n_repeat_words", "n_words", 0.14),
}


def evaluate_quality(
    docs: DataFrame,
    iqr_multiplier: float = 3.0,
    min_documents: int = 50,
    keep_text: bool = True,
) -> DataFrame:
    """Add each document's counts, a ``base_failed`` flag, the names of its ``broken_rules`` and a ``kept`` flag.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in a repeated
    trigram). A document fails the base rules if it is too short or mostly repetition.
    The remaining documents determine the thresholds, ``iqr_multiplier`` interquartile ranges beyond
    the quartiles, and must fall within them (inclusive). A source with fewer than ``min_documents``
    such documents in a language falls back to the language-wide thresholds. If ``keep_text`` is
    false, the text column is dropped, which avoids materialising it with the intermediate counts.

    Every row is returned, duplicate rows each count, and ids are ignored. A null or empty text has
    no words and fails. Long texts are not truncated. A null ``lang`` or ``source`` forms its own
    group. Empty input gives an empty result. Extra columns pass through unless their names collide
    with an output column.
    """
    evaluated_df, result_col = _with_quality_result(
        docs, iqr_multiplier, min_documents, keep_text
    )
    return with_fields(evaluated_df, F.col(result_col)).drop(result_col)


def without_low_quality(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    evaluated_df, result_col = _with_quality_result(
        docs, iqr_multiplier, min_documents, keep_text=True
    )
    return evaluated_df.filter(F.col(result_col)["kept"]).drop(result_col)


def _with_quality_result(
    docs: DataFrame, iqr_multiplier: float, min_documents: int, keep_text: bool
) -> tuple[DataFrame, str]:
    """Add a struct column of counts and rule results, and return the DataFrame and that column's name."""
    counts_col = unique_column_name(docs, "quality")
    counts_df = docs.withColumn(counts_col, text_counts(text_or_empty()))
    counts_df = stored(
        counts_df if keep_text else counts_df.drop("text"), "text-counts"
    )
    counts = counts_df[counts_col]
    thresholds_df = compute_adaptive_thresholds(
        counts_df.select("lang", "source", counts.alias("counts")),
        iqr_multiplier,
        min_documents,
    )
    # Materialise the thresholds so that Spark knows their size and broadcasts them only if they are small.
    thresholds_df = stored(thresholds_df, "quality-limits")

    failed_rules = F.array_compact(
        F.array(
            *(
                F.when(
                    ~_signal(counts, rule).between(
                        thresholds_df[rule_name]["low"],
                        thresholds_df[rule_name]["high"],
                    ),
                    rule_name,
                )
                for rule_name, rule in RULES.items()
            )
        )
    )
    result = counts.withField("base_failed", _fails_base_rules(counts)).withField(
        "broken_rules", failed_rules
    )
    result = result.withField(
        "kept", ~_fails_base_rules(counts) & (F.size(failed_rules) == 0)
    )
    join_condition = counts_df["lang"].eqNullSafe(thresholds_df["lang"]) & counts_df[
        "source"
    ].eqNullSafe(thresholds_df["source"])
    result_col = unique_column_name(counts_df, "verdict")
    return (
        counts_df.join(thresholds_df, join_condition, "left")
        .select(counts_df["*"], result.alias(result_col))
        .drop(counts_col),
        result_col,
    )


def compute_adaptive_thresholds(
    counts_df: DataFrame, iqr_multiplier: float, min_documents: int
) -> DataFrame:
    """Compute each metric's ``low`` and ``high`` thresholds per ``lang`` and ``source`` from the ``counts`` column."""
    counts = F.col("counts")
    sketch_aggs = [
        F.kll_sketch_agg_double(_signal(counts, rule), SKETCH_SIZE).alias(name)
        for name, rule in RULES.items()
    ]
    merge_aggs = [
        F.kll_merge_agg_double(name, SKETCH_SIZE).alias(name) for name in RULES
    ]
    partial_sketches = (
        counts_df.filter(~_fails_base_rules(counts))
        .withColumn("part", F.spark_partition_id() % MERGE_PARTS)
        .groupBy("lang", "source", "part")
        .agg(F.count("*").alias("documents"), *sketch_aggs)
    )
    source_sketches = partial_sketches.groupBy("lang", "source").agg(
        F.sum("documents").alias("documents"), *merge_aggs
    )
    language_sketches = (
        partial_sketches.groupBy("lang", "part")
        .agg(*merge_aggs)
        .groupBy("lang")
        .agg(*merge_aggs)
    )

    def compute_tukey_fences(name: str, rule: Rule) -> Column:
        q1, q3 = (
            F.kll_sketch_get_quantile_double(name, F.lit(rank)) for rank in (0.25, 0.75)
        )
        margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(rule.least_spread))
        low = q1 - margin if rule.has_lower_limit else F.lit(0.0)
        return F.struct(low.alias("low"), (q3 + margin).alias("high")).alias(name)

    thresholds = F.struct(
        *(compute_tukey_fences(name, rule) for name, rule in RULES.items())
    )
    source_thresholds = source_sketches.select(
        "lang",
        "source",
        F.when(F.col("documents") >= min_documents, thresholds).alias("own"),
    )
    language_thresholds = language_sketches.select(
        F.col("lang").alias("language"), thresholds.alias("pooled")
    )
    joined_df = source_thresholds.join(
        language_thresholds, F.col("lang").eqNullSafe(F.col("language"))
    )
    return joined_df.withColumn("limits", F.coalesce("own", "pooled")).select(
        "lang", "source", "limits.*"
    )


def _signal(counts: Column, rule: Rule) -> Column:
    return F.try_divide(counts[rule.count], counts[rule.per])


def _fails_base_rules(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def text_counts(text: Column) -> Column:
    """Return a struct of word, symbol, line and repetition counts. ``text`` must not be null."""
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting integers is much cheaper than sorting strings, so n-grams are first sorted by a packed key
    (hash in the high bits, position in the low bits). Only those sharing a hash are then sorted by text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def unpack_start(key: Column) -> Column:
        return key.bitwiseAND(2**31 - 1).cast("int")

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    keys = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 31) + start
    )
    candidates = F.transform(
        _filter_duplicates_by_prefix(keys, lambda key: F.shiftright(key, 31)),
        lambda key: F.struct(
            F.concat_ws(" ", *get_ngram(unpack_start(key))).alias("words"),
            unpack_start(key).alias("start"),
        ),
    )
    duplicate_starts = _filter_duplicates_by_prefix(
        candidates, lambda candidate: candidate["words"]
    )["start"]
    covered_positions = F.transform(
        duplicate_starts,
        lambda start: F.array(*(start + offset for offset in range(REPEAT_WINDOW))),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_duplicates_by_prefix(
    items: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the items that share their sort prefix with another item."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def matches_neighbour(item: Column, index: Column) -> Column:
            prev_prefix, next_prefix = (
                get_prefix(F.get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (get_prefix(item) == prev_prefix) | (get_prefix(item) == next_prefix)

        return F.filter(sorted_items, matches_neighbour)

    return _evaluate_once(F.sort_array(items), filter_adjacent_duplicates)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in a higher-order function, it would run per element."""
    return F.transform(F.array(value), func)[0]
