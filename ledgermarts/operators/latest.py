"""The latest rows of each group, for any table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_group(table: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Every row of ``table`` whose ``order`` value is the greatest of its group, ties and repeated rows included.

    NULL keys form groups like other values. A NULL ``order`` value is older than any
    other, so a group that has nothing else keeps all its rows. Only each group's
    greatest value is aggregated; rows are never gathered by group, however large it is.
    """
    names = [f"latest_key_{i}" for i in range(len(keys))]
    latest = table.groupBy(*[F.col(k).alias(n) for k, n in zip(keys, names)]).agg(F.max(order).alias("latest_value"))
    same = [F.col(k).eqNullSafe(F.col(n)) for k, n in zip([*keys, order], [*names, "latest_value"])]
    return table.join(latest, reduce(lambda a, b: a & b, same), "left_semi")
