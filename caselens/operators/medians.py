"""Exact medians of large groups with bounded memory.

A built-in exact median keeps a counter for every distinct value of a group.
Here a sketch of fixed size first bounds the middle of each group, and the few
values between its bounds are counted and ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The sketch is off by at most one in so many ranks.
ACCURACY = 20_000


def exact_median(rows: DataFrame, value: Column, also: dict[str, Column] | None = None, **groups: Column) -> DataFrame:
    """``median`` (double) of ``value`` for each combination of ``groups``, the
    mean of the two middle values for an even count.  Nulls don't count; a
    group without values has no row.  Groups may be null; without ``groups``
    there is one row, null for a table without values.  ``also`` names further
    aggregates of the value, as column ``v``, found in the same pass."""
    keys, also = list(groups), also or {}
    valued = rows.select(*[c.alias(name) for name, c in groups.items()], value.cast("double").alias("v")).filter("v is not null")
    reach = 2 / ACCURACY
    ends = F.percentile_approx("v", [0.5 - reach, 0.5 + reach], ACCURACY)
    middle = valued.groupBy(*keys).agg(F.count("*").alias("n"), ends.alias("ends"), F.struct(F.count("*").alias("n"), *[c.alias(name) for name, c in also.items()]).alias("also"))
    middle = middle.select(*[F.col(k).alias(f"_{k}") for k in keys], "n", "also", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"))
    same = F.lit(True)
    for k in keys:
        same = same & valued[k].eqNullSafe(middle[f"_{k}"])
    # All values below the bounds count as one, those above don't matter.
    near = valued.join(middle, same).filter(F.col("v") <= F.col("high"))
    near = near.groupBy(*keys, "n", "also", F.when(F.col("v") >= F.col("low"), F.col("v")).alias("v")).agg(F.count("*").alias("count"))
    upto = F.sum("count").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("v")))
    ranked = near.withColumn("upto", upto)
    # The values that hold the two middle places, counted from 1.
    holds = lambda place: (F.col("upto") >= place) & (F.col("upto") - F.col("count") < place)
    pair = [F.max(F.when(holds(place), F.col("v"))) for place in (F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1)]
    return ranked.groupBy(*keys).agg((pair[0] / 2 + pair[1] / 2).alias("median"), *[F.first(f"also.{name}").alias(name) for name in also])
