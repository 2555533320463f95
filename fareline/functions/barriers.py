"""Optimization barriers for predicate pushdown and whole-stage code generation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTITION_UPPER_BOUND = 2**20


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines the expressions that a filter references, which doubles the cost of
    parsing. Spark does not push filters through a generator, and this one yields exactly one row.
    """
    return F.explode(F.array(value))


def with_codegen_barrier(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or the partition count.

    Spark fuses a chain of joins and projections into one method, and the JVM does not JIT-compile methods larger than
    8,000 bytes. A ``coalesce`` breaks the chain without a shuffle, and this target is too high to merge any partitions.
    """
    return df.coalesce(_PARTITION_UPPER_BOUND)
