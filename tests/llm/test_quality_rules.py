import random
import re
from collections import Counter

import pyarrow as pa

from tests.llm import brute_force, samples
from tests.support import physical_plan
from tillworks.llm.documents import text_or_empty
from tillworks.llm.quality_rules import (
    evaluate_quality,
    text_counts,
    without_low_quality,
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def create_ungrouped_df(spark, docs):
    return samples.create_documents_df(spark, docs).selectExpr(
        "*", "string(NULL) AS lang", "NULL AS source"
    )


def test_counts_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    passage = " ".join(f"w{i}" for i in range(25))
    docs = [
        *samples.make_edge_case_corpus(),
        (1, samples.random_text(rng, 60_000)),
        (2, "a a a a"),
        (3, "x\n \n \nx\nx \n<#>"),
    ]
    docs += [
        (4, f"{passage} {passage} " + " ".join(map(str, range(count))))
        for count in (49, 50)
    ]
    counts = [brute_force.text_counts(text) for _, text in docs]

    result = evaluate_quality(create_ungrouped_df(spark, docs))

    expected = Counter((*row, row[0] < 50 or 2 * row[4] > row[0]) for row in counts)
    assert samples.counted(result, *COUNTS, "base_failed") == expected
    assert samples.counted(result.filter("base_failed"), "kept").keys() == {(False,)}


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(spark):
    rng = random.Random(1)

    def make_rows(count, lang, source, n_symbols):
        texts = (
            re.sub(r"\w", "#", samples.random_text(rng, 90), count=n_symbols)
            for _ in range(count)
        )
        return [{"lang": lang, "source": source, "text": text} for text in texts]

    rows = [
        *make_rows(300, "en", "news", 1),
        *make_rows(3, "en", "news", 3),
        *make_rows(4, "en", "news", 40),
    ]
    rows += [
        *make_rows(60, "en", "code", 40),
        *make_rows(2, "en", "code", 80),
        *make_rows(5, "en", "tiny", 40),
    ]
    rows += [*make_rows(5, None, None, 40)]

    result = evaluate_quality(
        spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(5),
        keep_text=False,
    )

    assert samples.counted(
        result.filter("NOT kept"), "source", "n_symbols", "broken_rules"
    ) == {
        ("news", 40, ("symbols",)): 4,
        ("code", 80, ("symbols",)): 2,
        ("tiny", 40, ("symbols",)): 5,
    }
    assert "text" not in result.columns


def test_quality_predictions_agree_with_labels(spark, large):
    result = evaluate_quality(
        spark.read.parquet(f"{large}/documents.parquet"), keep_text=False
    ).filter("NOT base_failed")

    confusion = samples.counted(
        result.join(spark.read.parquet(f"{large}/labels.parquet"), "doc_id"),
        "quality",
        "kept",
    )

    assert confusion[1, False] <= 0.002 * confusion[1, True]
    assert confusion[0, True] <= 0.01 * confusion[0, False]


def test_filter_preserves_passing_rows_and_input_columns(spark):
    good_text = samples.random_text(random.Random(2), 80)
    docs = samples.with_conflicting_columns(
        create_ungrouped_df(
            spark, [(1, good_text), (1, good_text), (None, good_text), (2, "short")]
        )
    )

    result = without_low_quality(
        docs.selectExpr("*", "'mine' AS kept", "'mine' AS symbols")
    )

    assert samples.counted(result, "doc_id", "kept", "symbols") == {
        (1, "mine", "mine"): 2,
        (None, "mine", "mine"): 1,
    }
    samples.assert_conflicting_columns_preserved(result)


def test_empty_table(spark):
    assert evaluate_quality(create_ungrouped_df(spark, [])).collect() == []


def test_physical_plans_have_no_python_udfs(spark):
    docs = create_ungrouped_df(spark, [(1, "a")])

    plans = physical_plan(docs.select(text_counts(text_or_empty()))) + physical_plan(
        evaluate_quality(docs)
    )

    assert "Python" not in plans and "Arrow" not in plans
