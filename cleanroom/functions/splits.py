"""Split inference from file paths.

A recorded split always wins.  Without one, a path is validation when its
lower-cased form contains ``val`` anywhere (so ``train/valley_fern/x.jpg`` is
validation), the rule of the original tooling; the token rule only accepts
``val`` or ``validation`` with no letter directly around it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VAL = "val"
TRAIN = "train"

# A 'val' or 'validation' token with no letter directly before or after it.
TOKEN_PATTERN = r"(^|[^\p{L}])(val|validation)([^\p{L}]|$)"


def split_by_substring(path: Column) -> Column:
    return F.when(F.lower(path).contains(VAL), F.lit(VAL)).otherwise(F.lit(TRAIN))


def split_by_token(path: Column) -> Column:
    return F.when(F.lower(path).rlike(TOKEN_PATTERN), F.lit(VAL)).otherwise(F.lit(TRAIN))


def resolve_split(split: Column, path: Column) -> Column:
    """The recorded split, else the substring rule on the path."""
    return F.coalesce(split, split_by_substring(path))


def is_val(split: Column) -> Column:
    return split == F.lit(VAL)
