"""Bloom filter that separates out rows that cannot match a join key, without shuffling them.

The filter is stored as a table: each key sets three bits in one of a fixed number of 64-bit words,
so it can be broadcast regardless of the key count. There are no false negatives. The false positive
rate is about 1% at four million keys and rises beyond that, so possible matches must still be
compared by key. A saturated filter affects only performance.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.operators.joins import MAX_BROADCAST_ROWS
from tickwatch.session import materialize_scratch_table

WORDS = MAX_BROADCAST_ROWS


def _word(key_hash: Column) -> Column:
    return F.pmod(F.shiftright(key_hash, 18), WORDS)


def _bits(key_hash: Column) -> Column:
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first, second, third = (
        F.call_function("shiftleft", F.expr("1L"), pos) for pos in positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter over values of the `key` column. Null is treated as a regular value."""

    key: str
    words: DataFrame

    @classmethod
    def of_keys(cls, rows: DataFrame, key: str) -> "Sieve":
        """Build a filter from all keys in `rows`."""
        return cls._of_hashes(rows.select(F.xxhash64(key).alias("_hash")), key)

    @classmethod
    def of_repeated_keys(cls, rows: DataFrame, key: str) -> "Sieve":
        """Build a filter from the duplicate keys in `rows`. Only key hashes are shuffled."""
        counts = rows.groupBy(F.xxhash64(key).alias("_hash")).count()
        return cls._of_hashes(counts.filter("count > 1"), key)

    @classmethod
    def _of_hashes(cls, hashes: DataFrame, key: str) -> "Sieve":
        key_hash = F.col("_hash")
        by_word = hashes.groupBy(_word(key_hash).alias("_word"))
        return cls(
            key,
            materialize_scratch_table(
                by_word.agg(F.bit_or(_bits(key_hash)).alias("_bits"))
            ),
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches.

        The `key` column must have the same type as the one used to build the filter.
        """
        key_hash = F.xxhash64(self.key)
        mask = _bits(key_hash)
        words = F.broadcast(self.words)
        might_match = (_word(key_hash) == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return rows.join(words, might_match, "left_semi"), rows.join(
            words, might_match, "left_anti"
        )
