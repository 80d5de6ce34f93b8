"""A Bloom filter usable in any Spark SQL expression, including higher-order array functions.

It prefilters rows that cannot match a join, so they are never widened or shuffled. Each hash sets
two bits in a size-limited bitmap, which is sent to tasks as a binary literal in the query plan.
"""

import struct
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At this size, a filter holding three million hashes has a false positive rate of 1%.
MAX_BYTES = 8 << 20

# The high bit is unused because SQL can only read a byte efficiently as an ASCII character.
_USABLE_BITS_PER_BYTE = 7


@dataclass(frozen=True)
class Sieve:
    """Bloom filter over hashes, with no false negatives and a low false positive rate."""

    bits: bytes

    @classmethod
    def of(cls, rows: DataFrame, hash_col: Column) -> "Sieve":
        """Build a filter from a 64-bit hash of each row. Scans the input twice and ignores nulls.

        The size is capped at ``MAX_BYTES``. Beyond that the false positive rate rises, but there
        are still no false negatives.
        """
        hashes = rows.select(hash_col.alias("hash")).dropna()
        words = [0] * min(hashes.count() + 1, MAX_BYTES // 8)
        positions = (
            8 * byte + bit
            for byte, bit in _probe_positions(F.col("hash"), 8 * len(words))
        )
        bits_df = hashes.select(F.explode(F.array(*positions)).alias("at"))
        words_df = bits_df.groupBy(F.expr("at DIV 64")).agg(
            F.expr("bit_or(shiftleft(1L, at % 64))")
        )
        for index, word in words_df.collect():
            words[index] = word
        return cls(struct.pack(f"<{len(words)}q", *words))

    def passes(self, hash_col: Column) -> Column:
        """Return false if the hash is definitely absent. Evaluates the hash up to four times."""

        def is_set(byte: Column, bit: Column) -> Column:
            character = F.substring(F.lit(self.bits), byte + 1, 1).cast("string")
            return F.getbit(F.ascii(character), bit) == 1

        first, second = (
            is_set(*probe) for probe in _probe_positions(hash_col, len(self.bits))
        )
        return first & second


def _probe_positions(hash_col: Column, n_bytes: int) -> list[tuple[Column, Column]]:
    """Return the two (byte index, bit index) probe positions for a hash."""
    return [
        (
            F.pmod(probe_hash, F.lit(n_bytes)).cast("int"),
            F.pmod(F.shiftright(probe_hash, 40), F.lit(_USABLE_BITS_PER_BYTE)).cast(
                "int"
            ),
        )
        for probe_hash in (hash_col, F.xxhash64(hash_col))
    ]
