"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    "\n\nlead and trail\n\n",
    "nul\x00byte and\x1cseparators\x85and spaces that  　 are no ASCII ",
    "ÀÉÎ Straße İstanbul ΟΔΟΣ é ́ 漢字かな 🙂👍🏽 \U0001d7d8՘",
    "it's I'LL they've 'tis 12,345.67 <|endoftext|>x <|startoftext|> <|ENDOFTEXT|>  ",
]


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate random text in which word sequences rarely repeat."""
    syllables = [
        "ka",
        "lo",
        "mi",
        "ré",
        "su",
        "ten",
        "Bra",
        "ö",
        "pil",
        "nu",
        "x",
        "do",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_corpus(seed: int = 0) -> list[Document]:
    """Build a corpus with shared passages and lines, null/extreme/duplicate ids, duplicate rows and edge-case texts."""
    rng = random.Random(seed)
    passages = [random_text(rng, rng.randint(3, 70)) for _ in range(8)]

    def make_text() -> str:
        parts = [
            (
                rng.choice(passages)
                if rng.random() < 0.5
                else random_text(rng, rng.randint(1, 30))
            )
            for _ in range(5)
        ]
        return "".join(
            part + rng.choice(["\n", "\n", " \r\n", " ", "\t\n\n"]) for part in parts
        )

    texts = [
        *(make_text() for _ in range(40)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab " * 200,
        "ab " * 90,
        "=" * 300,
        "=" * 51,
    ]
    docs: list[Document] = list(
        zip(rng.sample(range(-20, 200), len(texts)), texts, strict=True)
    )
    same_id_text = random_text(rng, 60)
    docs += [
        (-(2**63), passages[0]),
        (2**63 - 1, texts[0]),
        (None, texts[1]),
        (None, None),
    ]
    docs += [
        docs[2],
        docs[2],
        (docs[3][0], texts[4]),
        (500, same_id_text),
        (500, f"{same_id_text} more"),
        (500, same_id_text),
    ]
    rng.shuffle(docs)
    return docs


def documents_table(docs: list[Document]) -> pa.Table:
    ids = [doc_id for doc_id, _ in docs]
    texts = [text for _, text in docs]
    return pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


def create_documents_df(spark: SparkSession, docs: list[Document]) -> DataFrame:
    return spark.createDataFrame(documents_table(docs)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, plus one that needs quoting."""
    names = "record spans spans_found text_key keep_bitmap_found fingerprint_found first overlap Quality verdict a.b"
    return df.select("*", *(F.lit(name).alias(name) for name in names.split()))


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    expected_columns = with_conflicting_columns(result.sparkSession.range(1)).columns[
        1:
    ]
    table = result.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    assert all(set(table[name].to_pylist()) == {name} for name in expected_columns)


def counted(df: DataFrame, *columns: str) -> Counter:
    """Count rows by their values in the given columns. Arrays and structs are converted to tuples."""

    def to_hashable(value):
        if isinstance(value, dict):
            value = list(value.values())
        return tuple(map(to_hashable, value)) if isinstance(value, list) else value

    return Counter(map(to_hashable, df.select(*columns).toArrow().to_pylist()))


def positions_to_spans(positions: set[int]) -> tuple[tuple[int, int], ...]:
    starts = sorted(position for position in positions if position - 1 not in positions)
    ends = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return tuple(zip(starts, ends, strict=True))


def read_documents(source_dir: Path | str) -> list[Document]:
    table = pq.read_table(f"{source_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
