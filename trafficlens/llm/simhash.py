"""SimHash fingerprints of word shingles.

A fingerprint has one bit for each bit of the shingles' 64-bit hashes: 1 where more
than half of the hashes have it. Texts that share most of their shingles get
fingerprints that differ in few bits.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens.llm.words import slices, text_udf

HASH_SEED = 42
#: Hashes whose bits are counted at a time, so that a very long text needs little memory.
BLOCK = 1 << 16

_LOWER = bytes(range(256)).lower()
_hash = xxhash.xxh64_intdigest


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, split at ASCII white space, with A-Z in lower case."""
    return text.translate(_LOWER).split()


def shingle_hashes(words: list[bytes], shingle: int) -> np.ndarray:
    """XXH64 of each run of ``shingle`` words joined by one space, repeats included.

    Fewer words than that are one shingle; no word gives no hash.
    """
    if not words:
        return np.empty(0, np.uint64)
    line = b" ".join(words)
    if len(words) <= shingle:
        return np.array([_hash(line, HASH_SEED)], np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    n = len(words) - shingle + 1
    spans = zip(starts[:n].tolist(), ends[shingle - 1:].tolist())
    return np.fromiter((_hash(line[a:b], HASH_SEED) for a, b in spans), np.uint64, n)


def hash_bits(hashes: np.ndarray) -> np.ndarray:
    """One row for each hash with its 64 bits, lowest first."""
    return np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """The inverse of ``hash_bits``."""
    return np.packbits(bits, axis=-1, bitorder="little").view("<u8").reshape(bits.shape[:-1])


def fingerprint(hashes: np.ndarray) -> int:
    """Bits that are set in over half of the hashes; 0 without hashes."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        ones += hash_bits(hashes[at:at + BLOCK]).sum(axis=0, dtype=np.int64)
    return int(pack_bits(2 * ones > len(hashes)))


def simhash(text: Column, shingle: int = 4) -> Column:
    """The fingerprint of each text as a signed long with the same 64 bits; null and empty texts give 0."""

    @text_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        values = chain.from_iterable(slices(texts.cast(pa.binary())))
        out = (fingerprint(shingle_hashes(words_of(t or b""), shingle)) for t in values)
        return pa.array(np.fromiter(out, np.uint64, len(texts)).view(np.int64))

    return compute(text)


def fingerprint_hex(code: Column) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(code), 16, "0"))
