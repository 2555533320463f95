"""A size-bounded Bloom filter that lets tasks discard non-matching hashes before a join."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.sources.workspace import materialize

MAX_BITS = 1 << 27


@dataclass(frozen=True)
class BitFilter:
    """A single-hash Bloom filter. It has no false negatives, and few false positives until it saturates."""

    words: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, hash_col: str) -> "BitFilter":
        """Build a filter from a column of 64-bit hashes, collecting at most ``MAX_BITS`` bits for any row count."""
        num_bits = min(64 << rows.count().bit_length(), MAX_BITS)
        slots_df = rows.select(F.col(hash_col).bitwiseAND(num_bits - 1).alias("slot"))
        set_bits = F.expr("bit_or(shiftleft(1L, int(slot % 64)))")
        nonzero_words = (
            slots_df.groupBy(F.shiftright("slot", 6).alias("word"))
            .agg(set_bits.alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    @property
    def fill(self) -> float:
        """The fraction of bits that are set, which is also the false positive rate."""
        return np.bitwise_count(self.words.view(np.uint64)).mean() / 64

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether the filter might contain each signed 64-bit hash."""
        return (
            self.words.take(hashes >> 6 & len(self.words) - 1) >> (hashes & 63) & 1
        ).astype(bool)

    def condition(self, spark: SparkSession, hashes: Column) -> Column:
        """Return ``passes`` as a Spark SQL predicate. The bitset is materialized to keep it out of the query plan."""
        bitset_table = pa.table(
            {"words": pa.ListArray.from_arrays([0, len(self.words)], self.words)}
        )
        words = materialize(spark.createDataFrame(bitset_table), "bit-filter").scalar()
        word = F.get(
            words, F.shiftright(hashes, 6).bitwiseAND(len(self.words) - 1).cast("int")
        )
        return F.getbit(word, hashes.bitwiseAND(63).cast("int")) == 1
