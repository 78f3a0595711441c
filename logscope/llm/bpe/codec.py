"""Batch encoding and decoding of Arrow text arrays."""

import re
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logscope.llm.bpe.backtracking import BacktrackingEncoder
from logscope.llm.bpe.pieces import find_piece_boundaries
from logscope.llm.bpe.vocabulary import Vocabulary
from logscope.llm.common.ragged import lengths_to_offsets


class Codec:
    """A BPE codec whose lookup tables are built lazily in the process that uses them."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._id_of_rank = np.array(vocabulary.ids, dtype=np.int32)
        longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts to token ids. Each distinct piece is encoded only once."""
        pieces, first_piece_indices = self._pieces(texts)
        distinct = pieces.dictionary_encode()
        content, offsets = _to_flat_buffer(
            self._packed_ids(distinct.dictionary).take(distinct.indices)
        )
        ids = content.view(np.int32)
        return pa.ListArray.from_arrays(
            offsets[first_piece_indices] // ids.itemsize, ids
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode id lists to text, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        unk_id = len(self._offset_table) - 1
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        token_bytes = self._offset_table.take(
            np.where((ids < 0) | (ids > unk_id), unk_id, ids)
        )
        content, offsets = _to_flat_buffer(token_bytes)
        bounds = offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        texts = [
            text.decode(errors="replace")
            for text in _from_flat_buffer(content, bounds).to_pylist()
        ]
        return pa.array(texts, pa.string())

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pieces and each text's first piece index. Special tokens are not split."""
        content, text_offsets = _to_flat_buffer(texts)
        special_spans = [
            match.span()
            for start, stop in pairwise(text_offsets.tolist())
            for match in self._special.finditer(content.data, start, stop)
        ]
        is_boundary = find_piece_boundaries(
            content, np.append(text_offsets, special_spans).astype(np.int64)
        )
        for start, stop in special_spans:
            is_boundary[start + 1 : stop] = False
        boundaries = np.flatnonzero(is_boundary)
        return _from_flat_buffer(content, boundaries), np.searchsorted(
            boundaries, text_offsets
        )

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece to a binary value of packed int32 token ids."""
        ranks, offsets = self._encoder.encode(*_to_flat_buffer(pieces))
        ids = self._id_of_rank[ranks]
        specials = self._vocabulary.special_ids
        special_ids = pa.array(
            [np.int32(id_).tobytes() for id_ in specials.values()], pa.binary()
        )
        indices = pc.index_in(pieces, pa.array(list(specials), pa.binary()))
        return pc.coalesce(
            special_ids.take(indices), _from_flat_buffer(ids, offsets * ids.itemsize)
        )

    @cached_property
    def _encoder(self) -> BacktrackingEncoder:
        return BacktrackingEncoder(self._vocabulary)

    @cached_property
    def _offset_table(self) -> pa.BinaryArray:
        """Token bytes in one buffer, indexed by id, with a trailing empty entry for unknown ids."""
        by_id = dict(zip(self._vocabulary.ids, self._vocabulary.tokens))
        by_id |= {id_: special for special, id_ in self._vocabulary.special_ids.items()}
        return pa.array(
            [by_id.get(id_, b"") for id_ in range(max(by_id) + 2)], pa.binary()
        )


def _to_flat_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array, and its value offsets."""
    _, offset_buffer, content_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    content = np.frombuffer(content_buffer or b"", np.uint8)
    return content[offsets[0] : offsets[-1]], offsets - offsets[0]


def _from_flat_buffer(content: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a buffer and offsets. The inverse of `_to_flat_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
