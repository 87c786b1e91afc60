import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm import samples
from tests.support import physical_plan
from tillworks.llm import arrays
from tillworks.llm.reports import BYTE_TOKENIZER, WORD_TOKENIZER
from tillworks.llm.token_store import (
    Layout,
    WordEncoder,
    read_token_range,
    read_token_store,
    write_token_store,
)
from tillworks.llm.vocabularies import read_tokenizer, tokenizer_path

FRAGMENTS = [*"  \n\t'aAs.1ΣİJ̌́ \x1c\x00", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    rng = random.Random(0)
    path = str(tmp_path_factory.mktemp("tokens") / "store")
    docs_df = samples.create_documents_df(
        spark, [(doc_id, samples.random_text(rng, 200)) for doc_id in range(400)]
    )
    layout = Layout(row_group_bytes=64 * 1024, page_rows=20)
    write_token_store(
        docs_df, path, tokenizer_path(WORD_TOKENIZER), 2, by_word=True, layout=layout
    )
    return path


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = read_tokenizer(tokenizer_path(WORD_TOKENIZER))
    return WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_TOKENIZER, True), (BYTE_TOKENIZER, False)]
)
def test_edge_case_rows_are_stored_in_order(
    spark, many_partitions, target, name, by_word
):
    docs = [
        *samples.make_edge_case_corpus(),
        (300, samples.random_text(random.Random(1), 40_000)),
        (301, "x" * 5000),
    ]
    docs_df = samples.create_documents_df(spark, docs).selectExpr(
        "*", "'mine' AS shard", "0 AS split", "0 AS token_ids"
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))

    write_token_store(
        docs_df, target, tokenizer_path(name), 2, metadata=["shard"], by_word=by_word
    )

    rows = sorted(read_token_store(spark, target).collect(), key=lambda row: row.start)
    expected = Counter(
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        for doc_id, text in docs
    )
    assert Counter((row.doc_id, *row.token_ids) for row in rows) == expected
    assert [row.doc_id for row in rows] == [
        *sorted(doc_id for doc_id, _ in docs if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.token_ids) for row in rows[:-1]),
    ]
    assert all(
        row.n_tokens == len(row.token_ids) and row.metadata.shard == "mine"
        for row in rows
    )
    assert len(list(Path(target).glob("tokens/*.parquet"))) > 4


@hypothesis_settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)
        | st.text(max_size=20),
        max_size=4,
    )
)
def test_word_encoder_matches_reference_tokenizer(encoders, texts):
    word_encoder, tokenizer = encoders

    ids = arrays.build_list_array(
        *word_encoder.encode(pa.array(texts, pa.string()))
    ).to_pylist()

    assert ids == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_files_have_expected_encodings_row_groups_and_page_indexes(store):
    (file,) = Path(store).glob("tokens/*.parquet")
    metadata = pq.read_metadata(file)
    chunks = map(metadata.row_group(0).column, range(metadata.num_columns))
    columns = {chunk.path_in_schema: chunk for chunk in chunks}

    assert metadata.num_row_groups > 2
    assert "RLE_DICTIONARY" in columns["token_ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert all(
        chunk.has_column_index and chunk.has_offset_index for chunk in columns.values()
    )


def test_reads_use_predicate_pushdown_and_column_pruning(spark, settings, store):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    metadata_df = read_token_store(spark, store).select("doc_id", "start", "n_tokens")
    start_offsets = sorted(row.start for row in metadata_df.collect())

    range_df = read_token_range(
        spark, store, start_offsets[100] + 1, start_offsets[103]
    )

    assert sorted(row.doc_id for row in range_df.collect()) == [100, 101, 102]
    assert f"GreaterThan(shard_end,{start_offsets[100] + 1})" in physical_plan(range_df)
    assert "token_ids" not in physical_plan(metadata_df)
    assert read_token_range(spark, store, 10**9, 10**10).collect() == []


def test_empty_input_writes_empty_store_and_overwrite_is_rejected(spark, target):
    args = (
        samples.create_documents_df(spark, []),
        target,
        tokenizer_path(WORD_TOKENIZER),
        2,
    )

    write_token_store(*args)

    assert read_token_store(spark, target).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(*args)


def test_by_word_rejects_tokenizer_that_encodes_whitespace(spark, target):
    with pytest.raises(ValueError, match="white space"):
        write_token_store(
            samples.create_documents_df(spark, []),
            target,
            tokenizer_path(BYTE_TOKENIZER),
            2,
            by_word=True,
        )
