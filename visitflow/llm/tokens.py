"""Byte-level BPE token ids of many texts at once.

Texts are cut into words, numbers, punctuation and white space as the
tokenizer does before it merges bytes. The mark for the end of a text is a token
of its own wherever a text spells it out. Each distinct piece of a block of texts
is encoded once, and all texts take their ids from there.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from visitflow.llm.words import hash_runs, text_bytes

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The vocabulary has this mark as an added token, with the id after all others.
END_MARK = "<|endoftext|>"

# A worker forgets its pieces beyond this many, to bound its memory.
MOST_PIECES = 3_000_000

_LETTER, _NUMBER, _SPACE = 1, 2, 3


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point: letter, number, white space, or 0 for all others."""
    every = "".join(map(chr, range(0x110000)))
    kinds = np.zeros(0x110000, dtype=np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}"), (_SPACE, r"\s")):
        kinds[[m.start() for m in regex.finditer(pattern, every)]] = kind
    return kinds


@lru_cache(maxsize=1)
def _code_values() -> np.ndarray:
    return np.random.default_rng(21).integers(0, 2**64, 0x110000, dtype=np.uint64)


def piece_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where the pieces of texts begin that follow one another in ``codes``; ``first`` marks each text's first code point."""
    kind = _classes()[codes]
    starts = first.copy()
    starts[1:] |= kind[1:] != kind[:-1]
    # The last white space before anything else stands alone; a plain blank joins what follows.
    follows = np.flatnonzero((kind[1:] != _SPACE) & (kind[:-1] == _SPACE) & ~first[1:]) + 1
    starts[follows - 1] = True
    starts[follows[codes[follows - 1] == 32]] = False
    # An apostrophe that begins a piece takes the ending of a contraction with it.
    limit = np.append(np.flatnonzero(first), len(codes))
    for mark in np.flatnonzero((codes == 39) & starts):
        end = limit[np.searchsorted(limit, mark, side="right")]
        ending = "".join(map(chr, codes[mark + 1 : min(mark + 3, end)]))
        size = 1 if ending[:1] in ("s", "t", "m", "d") else 2 if ending in ("re", "ve", "ll") else 0
        if size:
            starts[mark + 1 : mark + 1 + size] = False
            if mark + 1 + size < end:
                starts[mark + 1 + size] = True
    return np.flatnonzero(starts)


class PieceTokenizer:
    """Token ids for texts; remembers the pieces it has encoded, up to ``MOST_PIECES``."""

    def __init__(self, path: str):
        """``path``: a rank file, with one token in base64 and its id per line."""
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={END_MARK: len(ranks)})
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted hashes of pieces
        self.at = self.size = np.zeros(0, np.int64)  # where in ids those of each piece are
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str], blank: np.ndarray) -> None:
        """Encode new pieces, given in the order of their hashes.

        Pieces that aren't white space are encoded together, one per line.
        """
        line_end = self.encoding.encode_ordinary("\n")[0]
        words = np.flatnonzero(~blank)
        ids = np.array(self.encoding.encode("\n".join([pieces[i] for i in words]), allowed_special="all"), dtype=np.uint32)
        ends = np.append(np.flatnonzero(ids == line_end), len(ids))
        at, size = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        if len(words):
            at[words] = np.append(0, ends[:-1] + 1)
            size[words] = ends - at[words]
        parts, upto = [self.ids, ids], len(ids)
        for i in np.flatnonzero(blank):
            parts.append(np.array(self.encoding.encode_ordinary(pieces[i]), dtype=np.uint32))
            at[i], size[i] = upto, len(parts[-1])
            upto += size[i]
        place = np.searchsorted(self.known, hashes)
        self.at = np.insert(self.at, place, at + len(self.ids))
        self.size = np.insert(self.size, place, size)
        self.known = np.insert(self.known, place, hashes)
        self.ids = np.concatenate(parts)

    def token_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text begins (one more entry: the end). Null is empty."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        text = data.tobytes().decode("utf-8")
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]  # code points before each text
        first = np.zeros(len(codes), dtype=bool)
        first[begins[:-1][begins[:-1] < begins[1:]]] = True
        # Text before and after a mark is cut as if it stood alone.
        marks = [m.start() for m in regex.finditer(regex.escape(END_MARK), text) if not first[m.start() + 1 : m.end()].any()]
        alone, inner = first.copy(), np.zeros(len(codes), dtype=bool)
        for mark in marks:
            alone[[mark, *([mark + len(END_MARK)] if mark + len(END_MARK) < len(codes) else [])]] = True
            inner[mark + 1 : mark + len(END_MARK)] = True
        starts = piece_starts(codes, alone)
        starts = starts[~inner[starts]]
        ends = np.append(starts[1:], len(codes))
        hashes, sample, piece = np.unique(hash_runs(_code_values()[codes], ends - starts), return_index=True, return_inverse=True)
        if len(self.known) > MOST_PIECES:
            self._forget()
        new = ~np.isin(hashes, self.known, assume_unique=True)
        if new.any():
            a, b = starts[sample[new]], ends[sample[new]]
            self._learn(hashes[new], [text[x:y] for x, y in zip(a.tolist(), b.tolist())], _classes()[codes[b - 1]] == _SPACE)
        place = np.searchsorted(self.known, hashes)
        sizes = self.size[place][piece]
        upto = np.cumsum(sizes)
        ids = self.ids[np.arange(upto[-1]) + np.repeat(self.at[place][piece] - (upto - sizes), sizes)]
        return ids, np.append(0, upto)[np.searchsorted(starts, begins)]


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer per worker process, kept between batches."""
    return PieceTokenizer(path)
