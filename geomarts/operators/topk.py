"""Top row per group, planned as aggregations instead of per-group windows.

A ``row_number`` or ``rank`` window sends every row of a group to one task.
Here the best row is the ``max`` of an ordered struct, computed with map-side
partial aggregation, so a group holding a large share of all rows is reduced
on every task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: Sequence[Column | str], rest: Sequence[str]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(cols)], *[F.col(c) for c in rest])


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], ties: bool = False
) -> DataFrame:
    """Rows holding the greatest ``order`` (compared left to right) within each ``keys`` group.

    Without ``ties`` exactly one row per group is kept, so ``order`` should end
    with columns that make it total. With ``ties`` every row equal to the
    group's greatest order is kept, and a row whose order is all null never
    qualifies. Nulls rank below every value; wrap an order column in
    ``F.col(c).isNotNull()`` first to make missing values lose explicitly.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not ties:
        best = df.groupBy(*keys).agg(F.max(_order_struct(order, rest)).alias("_best"))
        return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = df.withColumns({f"_o{i}": c for i, c in enumerate(cols)})
    okeys = [f"_o{i}" for i in range(len(cols))]
    present = F.lit(False)
    for k in okeys:
        present = present | F.col(k).isNotNull()
    tagged = tagged.where(present)
    best = tagged.groupBy(*keys).agg(F.max(F.struct(*okeys)).alias("_m")).select(
        *keys, *[F.col(f"_m.{k}").alias(k) for k in okeys]
    )
    # Joining on (keys, order) spreads a large group's rows by their order values.
    return tagged.join(best, [*keys, *okeys], "left_semi").drop(*okeys)
