"""Small plan helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_of(conds) -> Column:
    return reduce(lambda a, b: a | b, conds)


def with_total(df: DataFrame, col: str, name: str = "_total") -> DataFrame:
    """Attach the column total of ``col`` to every row.

    The total is a one-row aggregate joined by broadcast: its size is fixed
    at one row, and the shuffle that feeds both sides is reused, so no
    window moves the rows into one partition.
    """
    total = df.agg(F.sum(col).alias(name))
    return df.crossJoin(F.broadcast(total))
