"""Token counts of texts for a SentencePiece BPE vocabulary.

Only the number of tokens is wanted, so no token is ever built: many distinct words lie side by
side in one array of symbols, every round merges the lowest-ranked pair of each word at once, and
the symbols that survive are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column

from trafficlens.llm.lookup import KeyIndex
from trafficlens.llm.words import WordValues, slices, text_udf

#: Stands for a space in the vocabulary, and before every text.
SPACE = "▁"
_NEVER = np.iinfo(np.int64).max


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right.astype(np.int64)


class PieceCounter:
    """The merges of a vocabulary, and how many tokens each symbol stands for in the end."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        normal = [i for i in range(model.vocab_size())
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i): model.get_score(i) for i in normal}
        symbols = {s: k for k, s in enumerate(sorted(pieces.keys() | {c for p in pieces for c in p}))}
        # A symbol outside the vocabulary ends up as one token for each of its bytes.
        self.tokens = np.array([1 if s in pieces else len(s.encode()) for s in symbols])
        chars = [s for s in symbols if len(s) == 1]
        self.chars, self.char_symbols = KeyIndex(np.array([ord(c) for c in chars])), np.array([symbols[c] for c in chars] + [-1])
        scores = {s: k for k, s in enumerate(sorted(set(pieces.values()), reverse=True))}
        merges = [(symbols[p[:k]], symbols[p[k:]], symbols[p], scores[pieces[p]]) for p in pieces
                  for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols]
        left, right, merged, rank = np.array(merges).T
        self.merges, self.merged, self.rank = KeyIndex(_pairs(left, right)), merged, np.append(rank, _NEVER)
        inside = {(ord(a), ord(b)) for p in pieces for a, b in zip(p, p[1:])}
        self.inside = KeyIndex(np.array([a << 32 | b for a, b in inside]))

    def count(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word; a word begins where no token can begin before it."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        word = np.repeat(np.arange(len(words)), lengths)
        found = self.chars.find(chars.astype(np.int64))
        symbol = self.char_symbols[found]
        total = np.zeros(len(words), np.int64)
        unknown = symbol < 0
        sizes = 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)
        np.add.at(total, word[unknown], sizes[unknown])
        # A sequence ends where no piece has its last character and the next side by side.
        joined = (word[1:] == word[:-1]) & (self.inside.find(_pairs(chars[:-1], chars[1:])) >= 0)
        sequence = np.cumsum(np.r_[0, ~joined]) if len(chars) else np.empty(0, np.int64)
        symbol, sequence, word = symbol[~unknown], sequence[~unknown], word[~unknown]
        while len(symbol):
            same = sequence[1:] == sequence[:-1]
            merge = np.full(len(symbol), -1)
            merge[:-1][same] = self.merges.find(_pairs(symbol[:-1][same], symbol[1:][same]))
            rank = self.rank[merge]
            starts = np.flatnonzero(np.r_[True, ~same])
            lowest = np.minimum.reduceat(rank, starts)
            size = np.diff(np.r_[starts, len(symbol)])
            done = np.repeat(lowest == _NEVER, size)
            np.add.at(total, word[done], self.tokens[symbol[done]])
            best = np.flatnonzero((rank == np.repeat(lowest, size)) & ~done)
            first = best[np.r_[True, sequence[best][1:] != sequence[best][:-1]]] if len(best) else best
            symbol[first] = self.merged[merge[first]]
            keep = ~done
            keep[first + 1] = False
            symbol, sequence, word = symbol[keep], sequence[keep], word[keep]
        return total

    def counts(self, text: Column) -> Column:
        """The number of tokens of each whole text, without begin and end; 0 for null and empty texts."""

        @text_udf("long")
        def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            values = WordValues(self.count)
            for texts in batches:
                found = [np.empty(0, np.int64)]
                for run in slices(texts):
                    rows, starts = values([self.words(t) for t in run])
                    found.append(np.diff(np.r_[0, np.cumsum(rows)][starts]))
                yield pa.array(np.concatenate(found))

        return compute(text)

    @staticmethod
    def words(text: str | None) -> list[str]:
        """A text cut before each run of spaces, with the spaces as the vocabulary has them."""
        if not text:
            return []
        words = text.replace(SPACE, " ").split(" ")
        if "" not in words:
            return [SPACE + w for w in words]
        out, spaces = [], ""
        for w in words:
            spaces += SPACE
            if w:
                out.append(spaces + w)
                spaces = ""
        return [*out, spaces] if spaces else out
