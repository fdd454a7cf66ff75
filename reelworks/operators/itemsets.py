"""Weighted frequent itemset mining."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.scratch import materialize


def frequent_subsets(
    transactions: DataFrame, items_col: str, weight_col: str, min_support: int
) -> DataFrame:
    """Explode each row into one row per frequent non-empty ``subset`` of its sorted, distinct ``items_col``.

    A subset is frequent if the total weight of the rows containing it is at least ``min_support``. Each
    iteration extends only the frequent subsets by one item, which avoids enumerating the power set of
    an infrequent row with many items.
    """
    passthrough_cols = [
        column for column in transactions.columns if column != items_col
    ]
    level = transactions.select(
        *passthrough_cols,
        F.slice(items_col, 1, 0).alias("subset"),
        F.col(items_col).alias("_later"),
    )
    levels = []
    while True:
        candidates = level.select(
            "*", F.posexplode("_later").alias("_index", "_item")
        ).select(
            *passthrough_cols,
            F.array_append("subset", F.col("_item")).alias("subset"),
            _slice_after("_later", F.col("_index")).alias("_later"),
        )
        support = candidates.groupBy("subset").agg(F.sum(weight_col).alias("_weight"))
        level = materialize(
            candidates.join(
                support.where(F.col("_weight") >= min_support), "subset", "semi"
            )
        )
        levels.append(level.drop("_later"))
        if level.where(F.size("_later") > 0).isEmpty():
            return reduce(DataFrame.unionByName, levels)


def _slice_after(items_col: str, index: Column) -> Column:
    return F.slice(items_col, index + 2, F.size(items_col))
