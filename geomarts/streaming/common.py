"""Building blocks of the streaming jobs: the event source and per-epoch changelogs.

Aggregating streams publish their updated rows through ``foreachBatch`` into a
changelog folder, one sub-folder per epoch written with overwrite. A replayed
epoch (after a failure, Spark re-runs the same epoch with the same rows)
rewrites the same sub-folder, so the changelog is exactly-once; the current
table is each key's rows from its latest epoch.

Every :data:`COMPACT_EVERY` epochs the current table is written as a snapshot
beside the changelog. Readers take the latest snapshot and only the epochs
after it, both selected by partition pruning, so a long-running stream reads a
bounded amount however many epochs it has written. Older epoch folders stay
where they are; nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from geomarts.schemas import EVENT_SCHEMA
from geomarts.sources.marts import missing_path

EPOCH = "epoch"

# Epochs between two snapshots of a changelog.
COMPACT_EVERY = 20


def event_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The event log under ``path`` (one folder per delivery day) as a stream of new files."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def epoch_writer(
    path: str, schema: T.StructType, keys: Sequence[str], compact_every: int = COMPACT_EVERY
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each epoch's rows to ``path/epoch=<id>``, compacting now and then."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{EPOCH}={epoch_id}")
        maybe_compact(batch.sparkSession, path, schema, keys, epoch_id, compact_every)

    return write


def snapshot_path(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def current_rows(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    keys: Sequence[str],
    through_epoch: int | None = None,
    snapshot_through: int | None = None,
    fold: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Each key's rows as of ``through_epoch`` (default: the last written epoch).

    Starts from the latest snapshot taken at or before ``snapshot_through``
    (default ``through_epoch``) and applies the changelog epochs after it.
    ``fold`` replaces "latest epoch per key" for tables whose current state is
    another associative reduction of their rows (for example the latest time
    per user); it receives the rows with their ``epoch`` column.
    """
    combine = fold or (lambda rows: latest_rows(rows, keys))
    snap_limit = through_epoch if snapshot_through is None else snapshot_through
    snaps = read_changelog(spark, snapshot_path(path), schema)
    if snap_limit is not None:
        snaps = snaps.where(F.col(EPOCH) <= snap_limit)
    # One number: the epoch of the newest usable snapshot.
    last = snaps.agg(F.max(EPOCH)).first()[0]
    log = read_changelog(spark, path, schema)
    if through_epoch is not None:
        log = log.where(F.col(EPOCH) <= through_epoch)
    if last is None:
        return combine(log)
    base = snaps.where(F.col(EPOCH) == last)
    return combine(base.unionByName(log.where(F.col(EPOCH) > last)))


def maybe_compact(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    keys: Sequence[str],
    epoch_id: int,
    compact_every: int = COMPACT_EVERY,
    fold: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """After epoch ``epoch_id`` is written, snapshot the current table every ``compact_every`` epochs.

    The snapshot is built from earlier snapshots only, never from the one being
    written, so a replayed epoch rewrites the same snapshot.
    """
    if compact_every <= 0 or epoch_id == 0 or epoch_id % compact_every:
        return
    state = current_rows(
        spark, path, schema, keys, through_epoch=epoch_id, snapshot_through=epoch_id - 1, fold=fold
    )
    state.write.mode("overwrite").parquet(f"{snapshot_path(path)}/{EPOCH}={epoch_id}")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Marks an update of derived tables as finished; it covers the stream's epochs up to ``through``.
DONE = T.StructType([T.StructField("finished", T.BooleanType()), T.StructField("through", T.LongType())])


def last_update(spark: SparkSession, path: str) -> tuple[int, int]:
    """The number of the last finished update and the last stream epoch it covers; both -1 before the first.

    A marker without ``through`` covers the epoch of its own number.
    """
    last = read_changelog(spark, path, DONE).orderBy(F.desc(EPOCH)).first()
    if last is None:
        return -1, -1
    return last[EPOCH], last[EPOCH] if last["through"] is None else last["through"]


def finish_update(spark: SparkSession, path: str, number: int, through: int) -> None:
    """Mark update ``number`` as finished."""
    spark.createDataFrame([(True, through)], DONE).coalesce(1).write.mode("overwrite").parquet(f"{path}/{EPOCH}={number}")


def read_changelog(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a changelog with their epoch; empty when nothing was written yet."""
    full = T.StructType([*schema.fields, T.StructField(EPOCH, T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if not missing_path(error):
            raise
        return spark.createDataFrame([], full)


def latest_rows(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of each key's latest epoch, without the epoch column.

    The window holds one key's changelog rows: one group of rows per epoch
    that touched the key, so its size is bounded by the number of epochs.
    """
    w = Window.partitionBy(*keys)
    return (
        changelog.withColumn("_last", F.max(EPOCH).over(w))
        .where(F.col(EPOCH) == F.col("_last"))
        .drop(EPOCH, "_last")
    )
