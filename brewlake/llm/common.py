"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.sources.lake import ensure_checkpoint_dir

#: Odd multiplier of the polynomial that joins word hashes into window hashes.
WINDOW_BASE = 0x9E3779B97F4A7C15
#: ASCII capitals become small; other ASCII characters than letters and digits part words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def session(df: DataFrame) -> SparkSession:
    return df.sparkSession


def settled(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and cut its lineage there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_remainder(id_col: str, modulus: int) -> Column:
    """crc32 of the identifier's decimal text, modulo ``modulus``: a fixed split of the rows."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(0)) % modulus


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: letters, digits and all that isn't ASCII, with A-Z made small."""
    return text.translate(WORD_BYTES).split()


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """The 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int, base: int = WINDOW_BASE) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive words, from the words' own hashes.

    The sum of word hash times a power of an odd base, modulo 2**64, then mixed so that
    every bit depends on every word.  Shorter texts have no window.
    """
    count = len(hashes) - width + 1
    if count < 1:
        return np.empty(0, np.uint64)
    total, power = np.zeros(count, np.uint64), 1
    for i in range(width):
        total += hashes[i : i + count] * np.uint64(power)
        power = power * base % 2**64
    total ^= total >> np.uint64(31)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(29))
