"""Equi-joins that stay balanced when one key holds a large share of the rows.

A hash join sends every row of a key to one task. For a many-to-many join on a
hot key (a channel with a third of all subscribers, a crowded grid cell) that
task must build the whole product of the key's rows. :func:`blocked_join`
splits the rows of a hot key into blocks by a hash of the row's item, each side
by its own size, and joins every block of one side with every block of the
other. No pair of blocks holds more than about ``rows_per_block`` rows a side,
and every result row is produced exactly once. A few rows that meet a crowd are
copied to the crowd's blocks; the crowd itself is not copied. Keys below the
threshold keep one block and cost nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.session import materialize

# Rows of one key on one side handled by one block of a blocked join.
ROWS_PER_BLOCK = 512

# Largest table of hot keys broadcast to both sides of a blocked join. The
# table can only hold (rows of both sides / rows_per_block) keys, and is counted before
# it is broadcast; beyond this bound it is joined by shuffle instead.
MAX_BROADCAST_HOT_KEYS = 200_000


# Largest table that is copied to every task so that a far larger one stays where it is.
MAX_COPIED_ROWS = 2_000_000


def copied(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if it has at most :data:`MAX_COPIED_ROWS` rows.

    For joins with tables of pairs, which can be thousands of times larger than
    ``df`` and would otherwise be shuffled.
    """
    df = materialize(df)
    return F.broadcast(df) if df.count() <= MAX_COPIED_ROWS else df


def _attach_blocks(df: DataFrame, hot: DataFrame, on: list[str], small: bool) -> DataFrame:
    side = F.broadcast(hot) if small else hot
    return df.join(side, on, "left").withColumns({c: F.coalesce(F.col(c), F.lit(1)) for c in ("_nl", "_nr")})


def blocked_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_item: str,
    right_item: str,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Inner equi-join of ``left`` and ``right`` on ``on`` with hot keys split into blocks.

    ``left_item`` and ``right_item`` are columns whose hash spreads a key's
    rows over its blocks (for example the user id). The result equals
    ``left.join(right, on)``. Both sides are read twice, to count their keys and
    to join them, so pass tables that are cheap to read again.
    """
    on = list(on)
    lefts = left.select(*on, F.lit(1).alias("_l"), F.lit(0).alias("_r"))
    rights = right.select(*on, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    counts = lefts.unionByName(rights).groupBy(*on).agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    hot = counts.where((F.least("_l", "_r") > 0) & (F.greatest("_l", "_r") > rows_per_block)).select(
        *on, *[F.ceil(F.col(n) / rows_per_block).cast("int").alias(b) for n, b in (("_l", "_nl"), ("_r", "_nr"))]
    )
    hot = materialize(hot)
    n_hot = hot.count()
    if not n_hot:
        return left.join(right, on)
    small = n_hot <= MAX_BROADCAST_HOT_KEYS
    lhs = _attach_blocks(left, hot, on, small)
    rhs = _attach_blocks(right, hot, on, small)
    lhs = lhs.withColumns(
        {
            "_bl": F.pmod(F.xxhash64(F.col(left_item)), F.col("_nl").cast("bigint")).cast("int"),
            "_br": F.explode(F.sequence(F.lit(0), F.col("_nr") - 1)),
        }
    )
    rhs = rhs.withColumns(
        {
            "_br": F.pmod(F.xxhash64(F.col(right_item)), F.col("_nr").cast("bigint")).cast("int"),
            "_bl": F.explode(F.sequence(F.lit(0), F.col("_nl") - 1)),
        }
    )
    return lhs.drop("_nl", "_nr").join(rhs.drop("_nl", "_nr"), [*on, "_bl", "_br"]).drop("_bl", "_br")
