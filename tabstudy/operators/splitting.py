"""Keyed, seeded train/test splits and cross-validation folds.

``randomSplit`` depends on partitioning and row order, and splitting rows can put two
observations of one entity on both sides. Here a row's side is a function of its key and
a seed only: the first 32 bits of ``md5('<salt><key>')``. Every row of a key lands on the
same side, on any partitioning, on reruns, and without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_SALT = "{seed}:"
FOLD_SALT = "fold:{seed}:"


def key_hash(key: Column, salt: str) -> Column:
    """Unsigned 32-bit hash of ``salt`` + key text, from the first 8 hex digits of md5."""
    digest = F.md5(F.concat(F.lit(salt), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_side(key: Column, seed: int = 202310, train_share: float = 0.8) -> Column:
    """'train' or 'test' for a key; ``train_share`` is resolved to 1/10000."""
    cut = int(round(train_share * 10000))
    h = key_hash(key, SPLIT_SALT.format(seed=seed))
    return F.when(h % 10000 < cut, F.lit("train")).otherwise(F.lit("test"))


def assign_split(df: DataFrame, key: str, seed: int = 202310, train_share: float = 0.8,
                 out: str = "split") -> DataFrame:
    return df.withColumn(out, split_side(F.col(key), seed, train_share))


def train_test_split(df: DataFrame, key: str, seed: int = 202310,
                     train_share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Two filters of one plan; the side is computed per row, so neither side is materialised."""
    side = split_side(F.col(key), seed, train_share)
    return df.where(side == "train"), df.where(side == "test")


def fold_of(key: Column, k: int = 5, seed: int = 202310) -> Column:
    """Fold 0..k-1 of a key, drawn with a salt different from the split's."""
    return (key_hash(key, FOLD_SALT.format(seed=seed)) % k).cast("int")


def kfold_assign(df: DataFrame, key: str, k: int = 5, seed: int = 202310, out: str = "fold") -> DataFrame:
    return df.withColumn(out, fold_of(F.col(key), k, seed))
