"""Words of Arrow text columns as 64-bit hashes, computed for many texts at once.

Texts arrive as UTF-8 bytes. A word is a run of word bytes; since every byte of
a non-ASCII character is 0x80 or more, byte classes describe words exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4_000_000

# Texts whose words are hashed at once.
SLICE_BYTES = 1_000_000

# a-z, A-Z (lower-cased below), 0-9 and all non-ASCII characters form words.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[48:58] = _IS_WORD[65:91] = _IS_WORD[97:123] = _IS_WORD[128:] = True

_BYTE_VALUE = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)[_LOWER]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * _SPREAD
    h = (h ^ (h >> np.uint64(32))) * _SPREAD
    return h ^ (h >> np.uint64(32))


def blocks(batches: Iterator[pa.RecordBatch], column: str, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece take at most ``block_bytes``, or the piece is one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, first = np.cumsum(sizes, dtype=np.int64), 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + block_bytes, side="right")))
            yield batch.slice(first, last - first)
            first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each text begins (one more entry: the end). Null reads as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values; a run never crosses from one text into the next."""
    size = len(inside)
    border = np.zeros(size + 1, dtype=bool)
    border[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | border[1:size]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | border[1:size]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def hash_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash of each run of ``values`` (64-bit numbers, the runs one after another, none empty)."""
    if not len(lengths):
        return np.zeros(0, dtype=np.uint64)
    first = np.cumsum(lengths) - lengths
    powers = np.full(int(lengths.max()), _STEP)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    place = np.arange(len(values)) - np.repeat(first, lengths)
    return mix(np.add.reduceat(values * powers[place], first) + lengths.astype(np.uint64))


@dataclass(frozen=True)
class Words:
    """The words of some texts: hashes, and where they start and end in ``data``, the texts' bytes.

    ``first`` is the number of each text's first word, ``begins`` its first byte;
    both have one more entry, for the end.
    """

    data: np.ndarray
    begins: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(texts: pa.Array) -> Words:
    data, begins = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(data, begins, none.astype(np.uint64), none, none, np.zeros(len(begins), dtype=np.int64))
    inside = _IS_WORD[data]
    starts, ends = runs(inside, begins)
    hashes = hash_runs(_BYTE_VALUE[data[inside]], ends - starts)
    return Words(data, begins, hashes, starts, ends, np.searchsorted(starts, begins))


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of each text's first word (one more entry: the total).

    Hashing takes many times the memory of its texts, so they are hashed a slice at a time.
    """
    hashes, counts = [np.zeros(0, dtype=np.uint64)], [np.zeros(1, dtype=np.int64)]
    for rows in blocks(pa.table({"text": texts}).to_batches(), "text", SLICE_BYTES):
        found = find_words(rows.column("text"))
        hashes.append(found.hashes)
        counts.append(np.diff(found.first))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def word_parts(words: Words, chosen: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` bytes in the ``chosen`` words, each word with a mark at both ends.

    Returns for each run the place of its word in ``chosen``, in order, and its hash. Case doesn't count.
    """
    lengths = words.ends[chosen] - words.starts[chosen] + 2
    word = np.repeat(np.arange(len(chosen)), lengths)
    place = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    inner = (place > 0) & (place < lengths[word] - 1)
    values = np.full(len(word), _STEP)
    values[inner] = _BYTE_VALUE[words.data[words.starts[chosen][word[inner]] + place[inner] - 1]]
    begin = np.flatnonzero(place + size <= lengths[word])
    parts = values[begin]
    for step in range(1, size):
        parts = mix(parts) + values[begin + step]
    return word[begin], mix(parts)
