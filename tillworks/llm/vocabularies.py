"""Tokenizer file loading, and a cache that avoids re-encoding repeated pieces of text."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm import arrays

# Size limit for broadcasting a tokenizer. The largest public ones are about half this size.
MAX_TOKENIZER_BYTES = 64 * 1024**2
CACHE_BYTES = 64 * 1024**2


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition. The file only needs to exist on the driver."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    return Path(path).read_text(encoding="utf-8")


class PieceCache:
    """Encodes each distinct piece in a batch once, and caches the results up to ``max_bytes``.

    Frequent pieces appear early, so a full cache stays effective without eviction.
    """

    def __init__(
        self, encode_fn: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ) -> None:
        self._encode = encode_fn
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, pieces: pa.Array, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all pieces in order, and each source text's offset into them."""
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary
        # Probe the batch with the cached pieces, since the batch's hash table is cheaper to build.
        batch_indices = pc.index_in(self._pieces, distinct).fill_null(-1).to_numpy()
        hits = np.flatnonzero(batch_indices >= 0)
        gather_indices = np.full(len(distinct), -1)
        gather_indices[batch_indices[hits]] = np.arange(len(hits))
        misses = np.flatnonzero(gather_indices < 0)
        gather_indices[misses] = len(hits) + np.arange(len(misses))

        new_pieces = distinct.take(misses)
        new_ids = self._encode(new_pieces) if len(misses) else self._ids[:0]
        ids_by_piece = pa.concat_arrays([self._ids.take(hits), new_ids]).take(
            gather_indices
        )
        if (
            self._pieces.nbytes + self._ids.nbytes + new_pieces.nbytes + new_ids.nbytes
            <= self._max_bytes
        ):
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        ids, piece_offsets = arrays.flatten_lists(
            ids_by_piece.take(dict_encoded.indices)
        )
        return ids, piece_offsets[text_offsets]
