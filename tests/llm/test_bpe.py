import json
import random
import string
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm import samples
from tillworks.llm import arrays, bpe
from tillworks.llm.reports import BYTE_TOKENIZER, WORD_TOKENIZER
from tillworks.llm.vocabularies import PieceCache, read_tokenizer, tokenizer_path

FRAGMENTS = [
    *"   \n\t'aas.!19é漢  \u0085\x1c🙂",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
    "\r\n",
]


@pytest.fixture(scope="module")
def file():
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(file):
    return Tokenizer.from_file(file)


@pytest.fixture(scope="module")
def assert_encoded_alike(file, library):
    merge_table = bpe.BpeMergeTable(read_tokenizer(file))
    cache = PieceCache(merge_table.encode, max_bytes=2000)

    def check(texts):
        ids = arrays.build_list_array(
            *cache.encode(*merge_table.cut(pa.array(texts, pa.string())))
        )
        assert ids.to_pylist() == [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]

    return check


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)
        | st.text(max_size=20),
        max_size=5,
    )
)
def test_encoding_matches_reference_on_arbitrary_texts(assert_encoded_alike, texts):
    assert_encoded_alike(texts)


def test_encoding_matches_reference_on_very_long_words(assert_encoded_alike):
    rng = random.Random(0)
    texts = [
        "".join(rng.choice(chars) * rng.randint(1, 700) for _ in range(60))
        for chars in ("=-.*", "aelo", "019")
    ]

    assert_encoded_alike(
        [
            "".join(rng.choices(string.ascii_lowercase, k=200_000)),
            "a" * 50_001,
            " " * 9999,
            *texts,
        ]
    )


def test_character_classes_match_reference_across_unicode_planes(assert_encoded_alike):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 7),
        *range(0xE000, 0x34000, 11),
    ]

    assert_encoded_alike(
        [
            "".join(
                f"{chr(code_point)}'s {chr(code_point)}  " for code_point in code_points
            )
        ]
    )


def test_space_merges_before_special_token_match_reference(spark, file, tmp_path):
    # Replace the public vocabulary's last merge with a two-space merge, as found in tokenizers for source code.
    definition = json.loads(read_tokenizer(file))
    modified_path = tmp_path / "indented.json"
    vocab = definition["model"]["vocab"]
    merges = definition["model"]["merges"]
    last_merge = merges.pop()
    vocab["ĠĠ"] = vocab.pop("".join(last_merge).replace(" ", ""))
    merges.append("Ġ Ġ" if isinstance(last_merge, str) else ["Ġ", "Ġ"])
    modified_path.write_text(json.dumps(definition))
    docs = list(enumerate(["a  <|endoftext|>  b", "a    <|endoftext|>", "a   <b>"]))

    result = bpe.encode_documents(
        samples.create_documents_df(spark, docs), str(modified_path)
    )

    encode = Tokenizer.from_file(str(modified_path)).encode
    assert samples.counted(result, "doc_id", "token_ids") == Counter(
        (i, tuple(encode(text).ids)) for i, text in docs
    )


def test_encode_decode_round_trip_on_edge_cases(spark, file, library):
    docs = samples.make_edge_case_corpus()
    df = samples.with_conflicting_columns(
        samples.create_documents_df(spark, docs).selectExpr("*", "'old' AS token_ids")
    )

    result = bpe.encode_documents(df, file).withColumn(
        "again", bpe.decode_tokens(spark, F.col("token_ids"), file)
    )

    expected = Counter(
        (doc_id, tuple(library.encode(text or "").ids), text or "")
        for doc_id, text in docs
    )
    assert samples.counted(result, "doc_id", "token_ids", "again") == expected
    samples.assert_conflicting_columns_preserved(result)
    assert (
        bpe.encode_documents(samples.create_documents_df(spark, []), file).collect()
        == []
    )


def test_decoding_matches_reference_on_arbitrary_ids(spark, file, library):
    rng = random.Random(1)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(30)]
        for _ in range(50)
    ]
    df = spark.createDataFrame(
        pa.table(
            {"ids": pa.array([*id_lists, None, [None, -1, 64]], pa.list_(pa.int32()))}
        )
    )

    texts = [
        row[0]
        for row in df.select(bpe.decode_tokens(spark, F.col("ids"), file)).collect()
    ]

    assert texts == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BpeMergeTable(read_tokenizer(tokenizer_path(WORD_TOKENIZER)))
