"""Structured Streaming jobs over delivered tables.

Every job keeps its progress (and state, for aggregations) in a checkpoint
folder, so a stopped job restarts where it left off: files already read are
not read again and state is neither lost nor doubled.  Outputs are written
idempotently:

* append outputs go through the file sink, whose commit log makes each
  micro-batch visible exactly once;
* running aggregates are written per micro-batch as changes partitioned by
  batch id, overwritten (never appended) when a batch is replayed, folded
  into a snapshot now and then, and read back as the latest value per key.

``run`` drives a query with the *available now* trigger: it processes all
input present at start, in as many micro-batches as the source limits allow,
then stops.  Called again later it picks up only new files.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marquee.functions import columns as C
from marquee.operators import ingest as I
from marquee.sources.sinks import current_version, read_current, read_written, replace_table

BATCH = "batch_id"


def _glob_escape(text: str) -> str:
    """Escape the characters Hadoop path globs treat specially."""
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", text)


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a table stored as one file or as a folder.

    The source takes a glob; naming the table inside braces matches it whether
    it is a single Parquet file or a folder of them.
    """
    folder, name = os.path.split(path.rstrip("/"))
    return os.path.join(_glob_escape(folder), "{" + _glob_escape(name) + "}")


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table; the schema is taken from the files present now."""
    schema = spark.read.parquet(_glob_escape(path)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def run(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _changes(spark: SparkSession, path: str) -> str:
    """Folder of the changes since the current snapshot."""
    return f"{path}/changes-{current_version(spark, f'{path}/snapshot') or 0}"


def change_writer(path: str, key: Sequence[str], fold_after: int = 20) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink of a running aggregate: a snapshot of all keys, and the rows updated since.

    Each micro-batch's rows go to a folder of their own, which a replayed batch
    overwrites, so no batch counts twice.  Every ``fold_after`` batches the changes
    are folded into a new snapshot, published as one change, and later batches start
    an empty set of changes; reading costs as much as there are keys, however long
    the stream has run.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(_changes(spark, path)))
        if (batch_id + 1) % fold_after == 0:
            replace_table(latest_changes(spark, path, key, batch.schema), f"{path}/snapshot")

    return write


def latest_changes(spark: SparkSession, path: str, key: Sequence[str], schema: T.StructType) -> DataFrame:
    """The current value of a running aggregate: the newest row per key of its snapshot and changes.

    ``schema`` is that of the aggregate; without any input so far there are no rows.
    """
    changes = read_written(spark, _changes(spark, path), T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))
    snapshot = read_current(spark, f"{path}/snapshot")
    if snapshot is not None:
        changes = changes.unionByName(snapshot.withColumn(BATCH, F.lit(-1).cast("bigint")))
    values = [c for c in changes.columns if c not in (*key, BATCH)]
    latest = changes.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("__row"))
    return latest.select(*key, *[F.col(f"__row.{v}").alias(v) for v in values])


# --- rating file ingest --------------------------------------------------------------------

LINES = "file_name string, line_no long, line string"

PARSERS = {"rating": (I.parse_rating_lines, I.RATING_FIELDS), "member": (I.parse_member_lines, I.MEMBER_FIELDS),
           "title": (I.parse_title_lines, I.TITLE_FIELDS)}


def load_lines(spark: SparkSession, kind: str, source: str, sink: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Parse newly delivered lines ('rating', 'member' or 'title') into one file sink partitioned by outcome.

    'good' rows carry the typed fields, 'bad' rows the line and a reason.  One
    sink means one commit per micro-batch, so a batch lands in both outcomes
    or in neither, and the sink's log plus the checkpoint make a restart load
    no line twice and skip none.
    """
    parse, _ = PARSERS[kind]
    parsed = parse(read_stream(spark, source, max_files_per_trigger))
    out = parsed.withColumn("outcome", F.when(F.col("reason").isNull(), "good").otherwise("bad"))
    writer = out.writeStream.format("parquet").option("path", sink).partitionBy("outcome").outputMode("append")
    return run(writer, checkpoint)


def loaded_lines(spark: SparkSession, kind: str, sink: str, outcome: str) -> DataFrame:
    """What :func:`load_lines` has committed for an outcome, by the schema that the parser declares.

    Deliveries without lines, or none at all, give no rows.
    """
    parse, _ = PARSERS[kind]
    schema = parse(spark.createDataFrame([], LINES)).schema
    return read_written(spark, sink, T.StructType([*schema.fields, T.StructField("outcome", T.StringType())])).where(F.col("outcome") == outcome)


def load_rating_lines(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """:func:`load_lines` for tab-separated rating lines."""
    return load_lines(spark, "rating", source, sink, checkpoint, max_files_per_trigger)


def loaded_rows(spark: SparkSession, kind: str, sink: str) -> DataFrame:
    """Typed rows committed by :func:`load_lines`."""
    _, fields = PARSERS[kind]
    return loaded_lines(spark, kind, sink, "good").select("file_name", "line_no", *fields)


def quarantined_rows(spark: SparkSession, kind: str, sink: str) -> DataFrame:
    """Rejected lines committed by :func:`load_lines`, with their reason."""
    return loaded_lines(spark, kind, sink, "bad").select("file_name", "line_no", "line", "reason")


def loaded_ratings(spark: SparkSession, sink: str) -> DataFrame:
    return loaded_rows(spark, "rating", sink)


def quarantined_ratings(spark: SparkSession, sink: str) -> DataFrame:
    return quarantined_rows(spark, "rating", sink)


# --- running aggregates -------------------------------------------------------------------

def item_counts(ratings: DataFrame) -> DataFrame:
    """Running rows per item (null item id is one group)."""
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def user_activity(ratings: DataFrame) -> DataFrame:
    """Running per-user rows, first and last rating time, latest load time."""
    return ratings.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def hourly_counts(ratings: DataFrame) -> DataFrame:
    """Tumbling one-hour event-time windows (UTC) of rows and mean valid rating; late rows still count."""
    timed = ratings.where(F.col("ts").isNotNull()).withColumn("__event", F.timestamp_seconds("ts"))
    windows = timed.groupBy(F.window("__event", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum(C.valid_rating_or_null("rating")).alias("__sum"),
        F.count(C.valid_rating_or_null("rating")).alias("__valid"),
    )
    return windows.select(
        C.epoch_to_utc(F.unix_seconds(F.col("w.start"))).alias("window_start"),
        C.epoch_to_utc(F.unix_seconds(F.col("w.end"))).alias("window_end"),
        "n_ratings", "__sum", "__valid",
    )


def run_aggregate(aggregate: DataFrame, key: Sequence[str], sink: str, checkpoint: str, fold_after: int = 20) -> StreamingQuery:
    """Run a streaming aggregate in update mode into a snapshot and its changes."""
    writer = aggregate.writeStream.outputMode("update").foreachBatch(change_writer(sink, key, fold_after))
    return run(writer, checkpoint)


def daily_counts_after_lateness(ratings: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Daily event-time counts, each emitted once when the watermark passes the day's end.

    Rows whose event time is behind the watermark (more than ``lateness``
    older than the newest event seen) are dropped, which bounds the state.
    """
    timed = ratings.where(F.col("ts").isNotNull()).withColumn("__event", F.timestamp_seconds("ts"))
    days = timed.withWatermark("__event", lateness).groupBy(F.window("__event", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("n_ratings")
    )
    return days.select(
        F.to_date(C.epoch_to_utc(F.unix_seconds(F.col("w.start")))).alias("day"), "n_ratings"
    )


def deduplicated(ratings: DataFrame, lateness: str | None = None) -> DataFrame:
    """Pass each delivered line once: later copies of a (file_name, line_no) are dropped.

    Seen keys live in the state store and survive restarts with the checkpoint.
    Without ``lateness`` every key is kept forever (exact); with it, keys are
    forgotten once the load-time watermark passes them, which bounds the
    state at the price of letting through a copy that arrives later than
    ``lateness`` after the first.
    """
    keys = ["file_name", "line_no"]
    if lateness is None:
        return ratings.dropDuplicates(keys)
    return ratings.withWatermark("loaded_at", lateness).dropDuplicatesWithinWatermark(keys)


def run_append(stream: DataFrame, sink: str, checkpoint: str, partition_by: Sequence[str] = ()) -> StreamingQuery:
    writer = stream.writeStream.format("parquet").option("path", sink).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run(writer, checkpoint)


# --- member deliveries --------------------------------------------------------------------

LINE = ("file_name", "line_no")


def member_merger(members: DataFrame, table: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: merges the good lines of a batch into the member table and sets the bad ones aside.

    The table remembers the line that each account's values came from, so the
    last line in file order wins whatever the order of the batches, and merging a
    replayed batch again changes nothing.  Without a table yet, ``members`` is
    where it starts from.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        spark = batch.sparkSession
        (I.quarantined(batch).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(quarantine))
        known = read_current(spark, table)
        if known is None:
            known = members.select(*I.MEMBER_FIELDS, F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"))
        good = batch.where(F.col("reason").isNull()).select(*I.MEMBER_FIELDS, *LINE)
        values = [c for c in (*I.MEMBER_FIELDS, *LINE) if c != "user_id"]
        place = F.struct(F.col("file_name").isNotNull(), *LINE)
        merged = known.unionByName(good).groupBy("user_id").agg(F.max_by(F.struct(*values), place).alias("row")).select("user_id", "row.*")
        replace_table(merged, table)
        batch.unpersist()

    return merge


def apply_member_deliveries(members: DataFrame, source: str, table: str, quarantine: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge newly delivered member lines into the versioned member table, batch by batch."""
    parsed = I.parse_member_lines(read_stream(members.sparkSession, source, max_files_per_trigger))
    return run(parsed.writeStream.foreachBatch(member_merger(members, table, quarantine)), checkpoint)
