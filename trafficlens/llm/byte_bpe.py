"""Byte-level BPE encoding and decoding of texts with a given vocabulary.

For every prefix of a piece of text exactly one token can come last in the prefix's encoding:
the one whose border to the last token before it no merge would cross. Storing that token for
each prefix gives the encoding by walking back from the end. Appended bytes leave all stored
tokens as they are, and after an edit only those nearby are worked out anew.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column

from trafficlens.llm.lookup import KeyIndex
from trafficlens.llm.words import Numbers, WordValues, slices, text_udf

#: How the texts for this vocabulary are cut into pieces, each encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SIGN = rf"(?:_|[^\w{_SPACE}])"
#: White space, signs, then letters and digits. No piece goes on past their end, so equal runs have equal tokens.
_RUNS = re.compile(rf"[{_SPACE}]*{_SIGN}*[^\W_]+|[{_SPACE}]*{_SIGN}+|[{_SPACE}]+")
#: Longer pieces are encoded one by one, not as rows of an array.
LONG_PIECE = 48
#: Distinct runs whose tokens are kept.
KEPT_RUNS = 300_000
_BASE = 0x9E3779B97F4A7C15
_NEVER = np.iinfo(np.int64).max


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE, np.uint64)], dtype=np.uint64)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of each range, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


class ByteBpe:
    """A vocabulary of byte strings, in the order in which BPE merges them."""

    def __init__(self, tokens: dict[bytes, int]):
        self.ids, self.longest = tokens, max(map(len, tokens))
        self.bytes_of = {i: t for t, i in tokens.items()}
        size = max(self.bytes_of) + 1
        lengths = np.array([len(self.bytes_of.get(i, b"")) for i in range(size)])
        self.starts, self.lengths = np.cumsum(lengths) - lengths, lengths
        self.all_bytes = np.frombuffer(b"".join(self.bytes_of.get(i, b"") for i in range(size)), np.uint8)
        #: The two tokens that merge into each token; -1 for single bytes.
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        for token, i in tokens.items():
            if len(token) > 1:
                self.left[i], self.right[i] = self._last_merge(token, i)
        merged = np.flatnonzero(self.left >= 0)
        self.merges, self.merged = KeyIndex(self.left[merged] * size + self.right[merged]), np.append(merged, _NEVER)
        known = np.array(sorted(self.bytes_of))
        sums = self._hash_sums(self.all_bytes)
        self.words = KeyIndex(self._hashes(sums, self.starts[known], self.lengths[known]))
        self.word_ids = np.append(known, -1)
        #: For each length up to ``LONG_PIECE``, the pairs of bytes that tokens of that length end with.
        self.endings = np.zeros((LONG_PIECE + 1, 1 << 16), bool)
        for token in tokens:
            if 1 < len(token) <= LONG_PIECE:
                self.endings[len(token), token[-2] << 8 | token[-1]] = True

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Read lines of a base64 token and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int]:
        """The two tokens that are left of a token's bytes when all earlier merges are done."""
        parts = [bytes([b]) for b in token]
        while len(parts) > 2:
            ranks = [self.ids.get(a + b, rank) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return self.ids[parts[0]], self.ids[parts[1]]

    @staticmethod
    def _hash_sums(values: np.ndarray) -> np.ndarray:
        """Sums of ``(byte + 1) * base ** -place``, from which every substring's hash follows."""
        inverse = np.uint64(pow(_BASE, -1, 1 << 64))
        powers = np.cumprod(np.r_[np.uint64(1), np.full(len(values), inverse, np.uint64)], dtype=np.uint64)
        mixed = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        return np.concatenate([[np.uint64(0)], np.cumsum((mixed ^ (mixed >> np.uint64(29))) * powers[:-1], dtype=np.uint64)])

    def _hashes(self, sums: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """The hash of each substring; it doesn't depend on where the substring lies."""
        powers = _powers(len(sums)) if len(sums) != getattr(self, "_cached", (0,))[0] else self._cached[1]
        self._cached = (len(sums), powers)
        return ((sums[starts + lengths] - sums[starts]) * powers[starts]).view(np.int64)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_cached"}

    def keeps_border(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether BPE leaves each pair of neighbouring tokens as two.

        Undoes the merges beside the border, latest first. Before each, the tokens at the border must not
        have had an earlier merge of their own; among equal merges the leftmost comes first.
        """
        keeps, open_ = np.ones(len(left), bool), np.arange(len(left))
        until = np.full(len(left), _NEVER)
        while len(open_):
            crossing = self.merged[self.merges.find(left * len(self.lengths) + right)] < until
            keeps[open_[crossing]] = False
            born_left = np.where(self.left[left] < 0, -1, left)
            born_right = np.where(self.left[right] < 0, -1, right)
            undo_left = born_left > born_right
            until = np.where(undo_left, left, right + 1)
            more = ~crossing & (np.maximum(born_left, born_right) >= 0)
            left, right = np.where(undo_left, self.right[left], left), np.where(undo_left, right, self.left[right])
            left, right, until, open_ = left[more], right[more], until[more], open_[more]
        return keeps

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all pieces one after the other, and the number of each piece's tokens."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(-lengths, kind="stable")
        long = int((lengths > LONG_PIECE).sum())
        short = order[long:]
        flat = np.frombuffer(b"".join(pieces[k] for k in short.tolist()), np.uint8)
        n, sums = lengths[short], self._hash_sums(flat)
        starts = np.cumsum(n) - n
        pairs = np.r_[np.uint16(0), flat[:-1].astype(np.uint16) << 8 | flat[1:]]
        last = np.full((len(short), int(n.max(initial=0)) + 1), -1, np.int32)
        for end in range(1, last.shape[1]):
            open_ = np.arange(np.searchsorted(-n, -end, "right"))
            pair = pairs[starts[open_] + end - 1]
            for size in range(min(end, self.longest), 0, -1):
                maybe = np.flatnonzero(self.endings[size, pair]) if size > 1 else np.arange(len(open_))
                if not len(maybe):
                    continue
                rows = open_[maybe]
                token = self.word_ids[self.words.find(self._hashes(sums, starts[rows] + end - size, size))]
                fits = token >= 0
                if size < end:
                    known = np.flatnonzero(fits)
                    before = last[rows[known], end - size].astype(np.int64)
                    fits[known] = self.keeps_border(before, token[known])
                last[rows[fits], end] = token[fits]
                open_, pair = np.delete(open_, maybe[fits]), np.delete(pair, maybe[fits])
        # Walk back from the end of every piece at once.
        steps, rows, at = [], np.arange(len(short)), n.copy()
        while len(rows := rows[at[rows] > 0]):
            token = last[rows, at[rows]]
            steps.append((rows, token))
            at[rows] -= self.lengths[token]
        counts = np.zeros(len(pieces), np.int64)
        for rows, _ in steps:
            counts[short[rows]] += 1
        by_hand = {k: PrefixTokens(self).append(pieces[k]).tokens() for k in order[:long].tolist()}
        for k, tokens in by_hand.items():
            counts[k] = len(tokens)
        ends = np.cumsum(counts)
        ids = np.empty(int(counts.sum()), np.int32)
        for back, (rows, token) in enumerate(steps, 1):
            ids[ends[short[rows]] - back] = token
        for k, tokens in by_hand.items():
            ids[ends[k] - len(tokens):ends[k]] = tokens
        return ids, counts

    def encode(self, text: Column) -> Column:
        """The token ids of each whole text; an empty array for null and empty texts."""

        @text_udf("array<int>")
        def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _Encoder(self)
            for texts in batches:
                yield encoder.encode(texts)

        return compute(text)

    def decode(self, ids: Column) -> Column:
        """The bytes of each array of token ids; null stays null, an id outside the vocabulary is an error."""

        @text_udf("binary")
        def compute(arrays: pa.Array) -> pa.Array:
            return self.decode_arrays(arrays)

        return compute(ids)

    def round_trip(self, text: Column) -> Column:
        """``ids`` as by ``encode`` and ``bytes``, what they decode to, in one pass over the texts."""

        @text_udf("ids array<int>, bytes binary")
        def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _Encoder(self)
            for texts in batches:
                ids = encoder.encode(texts)
                yield pa.StructArray.from_arrays([ids, self.decode_arrays(ids)], ["ids", "bytes"])

        return compute(text)

    def decode_arrays(self, arrays: pa.Array) -> pa.Array:
        """The bytes of each array of ids."""
        tokens, sizes = arrays.flatten(), arrays.value_lengths().to_numpy(zero_copy_only=False)
        ends = np.cumsum(np.nan_to_num(sizes)).astype(np.int64).tolist()
        texts = (b"".join(map(self.bytes_of.__getitem__, tokens[a:b].to_numpy(zero_copy_only=False).tolist()))
                 for a, b in zip([0, *ends], ends))
        return pa.array([t if known else None for t, known in zip(texts, arrays.is_valid().to_pylist())], pa.binary())


class _Encoder:
    """Encodes texts, with the tokens of each distinct run of white space and word worked out once."""

    def __init__(self, bpe: ByteBpe):
        self.bpe, self.pattern = bpe, regex.compile(PATTERN)
        self._forget()

    def _forget(self) -> None:
        self.values, self.ids = WordValues(self._encode_runs, limit=1 << 62), np.empty(0, np.int32)

    def _encode_runs(self, runs: list[str]) -> np.ndarray:
        """Where each run's ids start in ``self.ids`` and how many there are."""
        cut = [[run] if run.removeprefix(" ").isalpha() else self.pattern.findall(run) for run in runs]
        numbers = Numbers()
        used = np.fromiter(map(numbers.__getitem__, chain.from_iterable(cut)), np.int64)
        ids, counts = self.bpe.encode_pieces([piece.encode() for piece in numbers])
        found = ids[_spread((np.cumsum(counts) - counts)[used], counts[used])]
        pieces = np.fromiter(map(len, cut), np.int64, len(cut))
        sizes = np.diff(np.r_[0, np.cumsum(counts[used])][np.r_[0, np.cumsum(pieces)]])
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, found])
        return np.stack([starts, sizes], 1)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text."""
        ids, counts = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
        for run in slices(texts):
            found, sizes = self(run)
            ids.append(found)
            counts.append(sizes)
        offsets = np.cumsum(np.concatenate(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and the number of each text's ids."""
        if len(self.values.numbers) > KEPT_RUNS:
            self._forget()
        rows, starts = self.values([_RUNS.findall(t or "") for t in texts])
        return self.ids[_spread(rows[:, 0], rows[:, 1])], np.diff(np.r_[0, np.cumsum(rows[:, 1])][starts])


class PrefixTokens:
    """One piece of text with the last token of every prefix, kept up to date under appends and edits."""

    def __init__(self, bpe: ByteBpe):
        self.bpe, self.piece, self.last = bpe, b"", [-1]

    def _last_token(self, end: int) -> int:
        for size in range(min(end, self.bpe.longest), 0, -1):
            token = self.bpe.ids.get(self.piece[end - size:end])
            if token is not None and (size == end or self._keeps_border(self.last[end - size], token)):
                return token
        raise ValueError("the vocabulary lacks a single byte")

    def _keeps_border(self, left: int, right: int) -> bool:
        return bool(self.bpe.keeps_border(np.array([left]), np.array([right]))[0])

    def append(self, more: bytes) -> PrefixTokens:
        """Add bytes at the end; stored tokens stay."""
        return self.replace(len(self.piece), len(self.piece), more)

    def replace(self, start: int, end: int, new: bytes) -> PrefixTokens:
        """Put ``new`` in the place of the bytes from ``start`` to ``end``.

        Tokens after the edit are worked out anew until as many as the longest token has bytes are as before;
        from there on nothing changes.
        """
        old, shift = self.last, len(new) - (end - start)
        self.piece = self.piece[:start] + new + self.piece[end:]
        self.last, same = old[:start + 1], 0
        for at in range(start + 1, len(self.piece) + 1):
            self.last.append(self._last_token(at))
            same = same + 1 if at > start + len(new) and self.last[at] == old[at - shift] else 0
            if same >= self.bpe.longest:
                self.last += old[at - shift + 1:]
                break
        return self

    def tokens(self) -> list[int]:
        """The encoding of the piece."""
        out, at = [], len(self.piece)
        while at:
            out.append(self.last[at])
            at -= len(self.bpe.bytes_of[out[-1]])
        return out[::-1]
