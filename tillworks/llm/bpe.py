"""Byte-level BPE encoding and decoding in numpy (Sennrich et al., 2016; Radford et al., 2019).

The symbols of many words are stored in one flat array. Each iteration looks up the ranks of adjacent
pairs by binary search over the sorted pair keys, and merges the lowest-ranked pairs of all words at once.
"""

import json
import re
import sys
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from tokenizers import Regex, normalizers

from tillworks.llm import arrays
from tillworks.llm.documents import text_bytes
from tillworks.llm.runtime import make_arrow_udf
from tillworks.llm.vocabularies import PieceCache, read_tokenizer

NO_MERGE = np.iinfo(np.int32).max
# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 onwards.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Possible first bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids``, matching the tokenizers library's byte-level BPE output with no special tokens inserted.

    Special tokens that appear literally in a text are encoded as their ids. Rows are encoded independently,
    without truncation or deduplication, regardless of id. Null or empty text yields no ids, and empty input
    yields an empty result. Other columns pass through; an existing ``token_ids`` column is overwritten.
    """
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        BpeMergeTable(read_tokenizer(tokenizer_file))
    )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece_cache = PieceCache(broadcast_table.value.encode)
        for texts in batches:
            yield arrays.build_list_array(
                *piece_cache.encode(*broadcast_table.value.cut(texts))
            )

    return docs.withColumn(
        "token_ids",
        make_arrow_udf(docs.sparkSession, encode, "array<int>")(text_bytes()),
    )


def decode_tokens(
    spark: SparkSession, token_ids: Column, tokenizer_file: str
) -> Column:
    """Decode each list of token ids to text, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    broadcast_vocab = spark.sparkContext.broadcast(
        _token_bytes(json.loads(read_tokenizer(tokenizer_file)))
    )

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        unk_id = len(broadcast_vocab.value) - 1
        data, byte_offsets = arrays.flatten_strings(
            broadcast_vocab.value.take(
                np.where((ids < 0) | (ids > unk_id), unk_id, ids)
            )
        )
        texts = arrays.build_string_array(data, byte_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return make_arrow_udf(spark, decode, "string")(token_ids)


class BpeMergeTable:
    """The merge table of a byte-level BPE tokenizer, sorted by pair key."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = json.loads(tokenizer_json)
        _require_plain_byte_level(tokenizer)
        vocab = tokenizer["model"]["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in tokenizer["model"]["merges"]
        ]
        left, right, self.merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        ).T
        ranks = np.arange(len(pairs))
        rank_by_token = np.full(max(vocab.values()) + 1, -1)
        np.maximum.at(rank_by_token, self.merged, ranks)
        if (np.maximum(rank_by_token[left], rank_by_token[right]) >= ranks).any():
            raise ValueError(
                "every merge must rank after the merges that make its two parts"
            )

        keys = _pair_keys(left, right)
        self.ranks = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.ranks]
        self.byte_ids = np.array(
            [vocab[char] for char in _byte_level_alphabet()], np.int32
        )
        self.longest_token = max(map(len, vocab))
        self.specials = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.word_pattern = _word_pattern()

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts before each space guaranteed to start a word, so the pieces can be encoded independently.

        A space followed by more whitespace or a special token may belong to the preceding whitespace run.
        """
        starts_word = np.ones(0x100, bool)
        starts_word[
            [
                *WHITESPACE_LEAD_BYTES,
                *(special.encode()[0] for special in self.specials),
            ]
        ] = False
        data, offsets = arrays.flatten_strings(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[starts_word[data[spaces + 1]]]] = True
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.build_string_array(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each binary text as a list of token ids."""
        word_lists = [
            self._words(text.decode(errors="replace")) for text in texts.to_pylist()
        ]
        words = pa.array(chain.from_iterable(word_lists), pa.large_string())
        data, offsets = arrays.flatten_strings(words)
        symbols = self.byte_ids[data]
        word_ids = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))

        # Collapse each special token to a single symbol before merging.
        specials = (
            pc.index_in(words, pa.array(self.specials, pa.large_string()))
            .fill_null(-1)
            .to_numpy()
        )
        is_symbol = (specials < 0)[word_ids]
        starts = offsets[:-1][specials >= 0]
        is_symbol[starts], symbols[starts] = (
            True,
            np.array([*self.specials.values()])[specials[specials >= 0]],
        )

        ids, word_ids = self._merge(symbols[is_symbol], word_ids[is_symbol])
        word_offsets = arrays.lengths_to_offsets(
            np.fromiter(map(len, word_lists), np.int64)
        )
        return arrays.build_list_array(ids, np.searchsorted(word_ids, word_offsets))

    def _words(self, text: str) -> list[str]:
        words = []
        for i, part in enumerate(self.special_pattern.split(text)):
            words += [part] if i % 2 else self.word_pattern.findall(part)
        return words

    def _merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each word until no mergeable pair remains. ``word_ids`` must be in ascending order."""
        finished = [(symbols[:0], word_ids[:0])]
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, word_ids)
        while len(symbols):
            word_starts = np.flatnonzero(arrays.run_start_mask(word_ids))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(ranks)),
            )
            is_active = min_ranks != NO_MERGE
            finished.append((symbols[~is_active], word_ids[~is_active]))

            left_idx = self._due(ranks, min_ranks)
            symbols[left_idx], is_active[left_idx + 1] = (
                self.merged[ranks[left_idx]],
                False,
            )
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            word_ids = word_ids[active_idx]
            ranks = ranks[active_idx]
            merged_idx = np.searchsorted(active_idx, left_idx)
            changed_idx = np.concatenate([merged_idx, np.maximum(merged_idx - 1, 0)])
            ranks[changed_idx] = self._ranks_at(changed_idx, symbols, word_ids)
        symbols, word_ids = map(np.concatenate, zip(*finished, strict=True))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def _ranks_at(
        self, left_idx: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each index, or ``NO_MERGE`` if it has none."""
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        keys = _pair_keys(symbols[left_idx], symbols[right_idx])
        key_idx = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        can_merge = (
            (self.keys[key_idx] == keys)
            & (word_ids[left_idx] == word_ids[right_idx])
            & (left_idx < right_idx)
        )
        return np.where(can_merge, self.ranks[key_idx], NO_MERGE)

    def _due(self, ranks: np.ndarray, word_min: np.ndarray) -> np.ndarray:
        """Return the start indices of the pairs to merge in this iteration.

        Only a merge within the maximum token length can consume one of a pair's symbols. A pair with the
        lowest rank within that distance is therefore also safe to merge, so very long words merge at many
        positions per iteration.
        """
        block_min = np.minimum.reduceat(
            ranks, np.arange(0, len(ranks), self.longest_token)
        )
        local_min = arrays.window_minima(np.pad(block_min, 1, "edge"), 3).repeat(
            self.longest_token
        )[: len(ranks)]
        candidates = np.flatnonzero(
            (ranks == np.maximum(word_min, local_min)) & (ranks != NO_MERGE)
        )
        # Pairs overlap in a run of identical symbols. Merge every other pair, counting from the start of the run.
        run_starts = np.maximum.accumulate(
            np.where(np.diff(candidates, prepend=-2) > 1, candidates, 0)
        )
        is_run_aligned = (run_starts == 0) | (
            ranks[run_starts - 1] != ranks[run_starts]
        )
        return candidates[is_run_aligned & ((candidates - run_starts) % 2 == 0)]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right


def _require_plain_byte_level(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in tokenizer["added_tokens"]:
        unsupported += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            " " in token["content"],
        ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _byte_level_alphabet() -> list[str]:
    """Return the vocabulary character for each byte value."""
    spare_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in PRINTABLE_BYTES else next(spare_code_points))
        for byte in range(0x100)
    ]


def _token_bytes(tokenizer: dict) -> pa.Array:
    """Build a lookup array from token id to bytes, with a trailing empty entry for unknown ids."""
    _require_plain_byte_level(tokenizer)
    to_byte = {ord(char): byte for byte, char in enumerate(_byte_level_alphabet())}
    tokens = {
        id_: token.translate(to_byte).encode("latin-1")
        for token, id_ in tokenizer["model"]["vocab"].items()
    }
    tokens |= {
        token["id"]: token["content"].encode() for token in tokenizer["added_tokens"]
    }
    return pa.array(
        [tokens.get(id_, b"") for id_ in range(max(tokens) + 2)], pa.large_binary()
    )


@cache
def _word_pattern() -> re.Pattern:
    """Compile the byte-level BPE pre-tokenization regex, which splits text into words."""
    letter, number, space = map(_character_class, (r"\p{L}", r"\p{N}", r"\s"))
    words = f" ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d|{words}|[{space}]+(?![^{space}])|[{space}]+"
    )


def _character_class(name: str) -> str:
    """Return regex ranges for a Unicode class as defined by tokenizers, since classes vary by Unicode version."""
    keep_members = normalizers.Replace(Regex(f"[^{name}]+"), "").normalize_str
    planes = np.arange(sys.maxunicode + 1, dtype="<u4").reshape(-1, 0x10000)
    members = "".join(
        keep_members(plane.tobytes().decode("utf-32-le", "ignore")) for plane in planes
    )
    code_points = np.frombuffer(members.encode("utf-32-le"), "<i4")
    is_start = arrays.run_start_mask(code_points - np.arange(len(code_points)))
    return "".join(
        map(
            r"\U{:08x}-\U{:08x}".format,
            code_points[is_start],
            code_points[np.roll(is_start, -1)],
        )
    )
