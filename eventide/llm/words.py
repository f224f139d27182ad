"""Words of many texts as flat arrays, so that per-word work runs in vectorized steps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        x = (x ^ (x >> np.uint64(29))) * MIX
        return x ^ (x >> np.uint64(32))


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text of ``words``, from its bytes and their places."""
    start, letters = bytes_of(words)
    with np.errstate(over="ignore"):
        place = np.arange(start[-1]) - np.repeat(start[:-1], np.diff(start))
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(letters * MIX + place.astype(np.uint64)))))
        return mix(total[start[1:]] - total[start[:-1]])


def bytes_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text begins among the bytes of all, and those bytes plus 1."""
    if words.offset:
        words = pa.concat_arrays([words.slice(0, 0), words])
    _, offsets, data = words.buffers()
    start = np.frombuffer(offsets, np.int32)[: len(words) + 1].astype(np.int64) if len(words) else np.zeros(1, np.int64)
    letters = np.frombuffer(data, np.uint8)[: start[-1]] if start[-1] else np.zeros(0, np.uint8)
    return start, letters.astype(np.uint64) + np.uint64(1)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words between runs of white space: the place of each word among the distinct words, those
    words, and each text's first word (one more entry than texts). Null texts have none."""
    parts = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    offsets = np.asarray(parts.offsets).astype(np.int64)
    flat = parts.values.slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]
    filled = np.asarray(pc.not_equal(flat, ""))
    if not filled.all():  # white space at the ends of a text leaves empty pieces
        offsets = np.concatenate(([0], np.cumsum(filled)))[offsets]
        flat = flat.filter(pa.array(filled))
    coded = flat.dictionary_encode()
    return np.asarray(coded.indices), coded.dictionary, offsets


def chunks(texts: pa.Array, most: int = 4_000_000) -> Iterator[pa.Array]:
    """Runs of whole texts of about `most` bytes, so that memory follows a chunk and its longest
    text rather than the batch."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
    ends = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield texts.slice(a, b - a)
