"""Equi-joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task.  When a key is hot on both
sides (the blank image's digest, the one huge duplicate cluster) that task would
make all its pairs.  ``spread_join`` packs the rows of a key into blocks, joins
the blocks, and spreads the block pairs over all tasks before it unpacks them.
A key with few rows has blocks of one row, so it costs what a plain join costs;
no key has to be counted or known in advance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Blocks that the rows of one key are packed into, at most.
KEY_BLOCKS = 1024
# Pairs of two blocks that are tested where the blocks meet, at most.
PAIRS_IN_PLACE = 64


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that is always shuffled, for rows whose number grows with the dataset.

    Spark estimates rows by the size of the files they come from.  Paths and keys compress
    to a tenth or less, so a side estimated as small may hold millions of rows, and to
    broadcast them takes them all through the driver's memory.
    """
    return df.hint("merge")


def packed(df: DataFrame, on: list[str], name: str, blocks: int = KEY_BLOCKS) -> DataFrame:
    """``on``, the block's number ``{name}_block`` and its rows as the array ``name``.

    The block follows from the row's values, so a repeated task packs the same rows.
    Spark estimates the packed rows by the files they come from, which says nothing
    once rows have been exploded, so joins are told to shuffle them and never to broadcast.
    """
    rest = [c for c in df.columns if c not in on]
    number = F.pmod(F.xxhash64(*rest), F.lit(blocks)).alias(f"{name}_block")
    return shuffled(df.groupBy(*on, number).agg(F.collect_list(F.struct(*rest)).alias(name)))


def unpacked(cells: DataFrame, left: str, right: str, keep: list[str]) -> DataFrame:
    """``keep`` and every pair of a row in ``left`` with one in ``right``, spread over all tasks."""
    spread = cells.repartition(*keep, f"{left}_block", f"{right}_block")
    return spread.select(*keep, F.inline(left), right).select("*", F.inline(right)).drop(right)


def spread_join(
    left: DataFrame, right: DataFrame, on: list[str], blocks: int = KEY_BLOCKS, wanted: Callable[[Column, Column], Column] | None = None
) -> DataFrame:
    """Inner join on ``on``; each side needs a column besides those.

    ``wanted`` is a test that the caller puts to the pairs anyway, given a row of each side.
    Small blocks are put to it where they meet and are only shuffled if a pair passes;
    large ones are always spread.  Pairs that fail may still be among the result.
    """
    cells = packed(left, on, "_left", blocks).join(packed(right, on, "_right", blocks), on)
    if wanted is not None:
        pairs = F.size("_left") * F.size("_right")
        any_pair = F.exists("_left", lambda a: F.exists("_right", lambda b: wanted(a, b)))
        one_pair = wanted(F.col("_left")[0], F.col("_right")[0])
        cells = cells.where(F.when(pairs == 1, one_pair).when(pairs <= PAIRS_IN_PLACE, any_pair).otherwise(True))
    return unpacked(cells, "_left", "_right", on)


def join_to_unique(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join to a side with at most one row per key.

    The output has at most one row per left row, so a hot key only makes one
    shuffle partition of the left side large; adaptive execution splits such
    a partition (and copies the single matching right row), or broadcasts the
    right side when its measured size allows.  No key spreading is needed.
    """
    return left.join(right, on, how)
