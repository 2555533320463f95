"""Join documents to a lookup table that covers a subset of them, shuffling as little text as possible."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.bit_filter import BitFilter
from fareline.sources.workspace import broadcast_if_small

# Above this fill ratio, the filter prunes too few rows to justify a second scan.
MAX_FILL_RATIO = 0.5


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: Literal["inner", "left", "left_semi", "left_anti"],
) -> DataFrame:
    """Compute ``df.join(lookup, key, how)``, optimized for wide rows and a materialized lookup covering a subset of them.

    A small lookup is broadcast. For a larger one, only a bit filter of its join keys is broadcast, and only rows that
    pass the filter are shuffled; adaptive query execution handles skewed keys. The remaining rows cannot match. If the
    join type retains them, a second scan adds them back without a shuffle.
    """
    if (hinted_lookup := broadcast_if_small(lookup)) is not lookup:
        return df.join(hinted_lookup, key, how)
    key_hash = F.xxhash64(F.col(key).cast(lookup.schema[key].dataType))
    key_filter = BitFilter.of(lookup.select(key_hash.alias("hash")), "hash")
    if key_filter.fill > MAX_FILL_RATIO:
        return df.join(lookup, key, how)
    may_match = key_filter.condition(df.sparkSession, key_hash)
    joined = df.filter(may_match).join(lookup, key, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(df.filter(~may_match), allowMissingColumns=True)
