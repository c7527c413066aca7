"""Shared small pieces: word patterns, size-checked broadcasts, joins that can split hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but the six ASCII white-space characters.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array for null or blank texts."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after counting the rows; a larger side is left to a shuffle join.

    Call it on a checkpointed or otherwise cheap frame, since it is counted here.
    """
    return F.broadcast(df) if len(df.select(F.lit(1)).limit(max_rows + 1).collect()) <= max_rows else df


def own_exchange(key: Column) -> Column:
    """The same bigint key, but unknown to the planner as an earlier partitioning.

    An aggregate joined on its grouping key reuses the aggregate's shuffle, and
    adaptive execution can't split a hot key there. A key computed anew makes
    both sides of the join shuffle for it, and then skewed partitions are split.
    """
    return key.bitwiseXOR(F.lit(0).cast("long"))
