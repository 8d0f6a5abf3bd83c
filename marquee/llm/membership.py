"""A filter of fixed size that keeps most rows without a partner out of a shuffle.

A join that needs the texts of a few documents would otherwise shuffle all texts. The filter has
one bit for each hash value modulo its size, so it lets every row with a partner pass, and a few
others, which the join then drops. With more keys than bits it passes everything and the join
does all the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import durable

BITS = 1 << 24


def _word(key: Column) -> Column:
    return F.shiftright(key.bitwiseAND(F.lit(BITS - 1)), 6).cast("int")


def _bit(key: Column) -> Column:
    return key.bitwiseAND(F.lit(63)).cast("int")


class Membership:
    """The bits of the long column ``key`` of ``keys``, which holds hash values; nulls have none."""

    def __init__(self, keys: DataFrame, key: str):
        one = F.call_function("shiftleft", F.lit(1).cast("long"), _bit(F.col(key)))
        words = keys.where(F.col(key).isNotNull()).groupBy(_word(F.col(key)).alias("word")).agg(F.bit_or(one).alias("bits"))
        every = keys.sparkSession.range(BITS // 64).join(words, F.col("id") == F.col("word"), "left")
        entries = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
        self.table = durable(every.agg(F.transform(entries, lambda e: e["bits"]).alias("bits")), "membership")

    def possible(self, key: str) -> Column:
        """Whether a row's ``key`` may be among the keys; true for all that are."""
        return F.coalesce(F.getbit(F.get(self.table.scalar(), _word(F.col(key))), _bit(F.col(key))) == 1, F.lit(False))
