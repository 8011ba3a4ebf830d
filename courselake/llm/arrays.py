"""Ragged arrays stored as flat NumPy arrays with offsets: segment ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' bytes, along with their offsets."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array with one value per segment, without copying the data."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(
    lists: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and the list offsets."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Each code indexes a vocabulary of distinct words."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.StringArray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.values.dictionary_encode()
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return EncodedWords(
        encoded.indices.to_numpy()[is_word],
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
        encoded.dictionary,
    )
