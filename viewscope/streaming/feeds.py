"""Structured Streaming jobs over the session feed.

The feed is read with ``readStream`` under the declared schema. Row-level cleaning is
appended straight to a file sink (its commit log makes the output exactly-once across
restarts). Running reports use ``foreachBatch``: each micro-batch is pre-aggregated,
joined to the subscriber table as a static DataFrame, and merged into a result table
through ``VersionedTable``; the batch id stored with each commit makes a replayed batch
after a restart a no-op, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewscope import rules as R
from viewscope.functions import columns as C
from viewscope.operators.master import session_facts, viewing_master
from viewscope.plans.tables import VersionedTable, publish_table
from viewscope.sources.readers import table_path
from viewscope.sources.schemas import SESSIONS_SCHEMA


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_session_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The session feed as a stream with the declared schema (never inferred)."""
    path = table_path(source_dir, "viewing_sessions")
    reader = spark.readStream.schema(SESSIONS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])


def streaming_master_ingest(
    spark: SparkSession, stream: DataFrame, profiles: DataFrame, base: str, rules=R.DEFAULT_RULES
) -> DataFrame:
    """Cleans every arriving session row as in viewing_master and appends it to the
    ``viewing_master_stream`` table; progress lives in the checkpoint, so a restart
    resumes where the last committed batch ended. Runs until the feed is drained."""
    out = f"{base}/tables/viewing_master_stream"
    cleaned = viewing_master(stream, profiles, rules)
    query = (
        cleaned.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{base}/checkpoints/master_ingest")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out)


def _merge_batches(
    spark: SparkSession,
    stream: DataFrame,
    root: str,
    checkpoint: str,
    keys: list[str],
    partial,
    sums: list[str],
    publish,
    latest: tuple[str, ...] = (),
) -> DataFrame:
    """Runs ``partial(batch_df)`` on each micro-batch and merges it into the running table
    keyed by ``keys``: ``sums`` columns are added up, of ``latest`` ones the greatest stays.
    ``publish`` turns the table into the result; it runs after every batch."""
    table = VersionedTable(spark, root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        _, meta = table.head()
        if meta.get("batch_id", -1) >= batch_id:
            return
        part = partial(batch)
        current = table.read()
        if current is not None:
            part = current.unionByName(part)
        merged = part.groupBy(*keys).agg(
            *[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in latest]
        )
        table.commit(merged, {"batch_id": batch_id})
        publish(table.read())

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return publish(table.read())


def _profile_multiplicity(profiles: DataFrame) -> DataFrame:
    """Profile rows per user: how many viewing_master rows each of its sessions makes."""
    return profiles.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("_k"))


def streaming_minutes_by_hour(
    spark: SparkSession, stream: DataFrame, profiles: DataFrame, base: str, rules=R.DEFAULT_RULES
) -> DataFrame:
    """Minutes per local hour kept current while the feed streams in.

    Each batch is reduced per (user, hour) before the profile join, so the join sees one
    row per subscriber and hour however many sessions the batch holds.
    """
    mult = _profile_multiplicity(profiles)

    def partial(batch: DataFrame) -> DataFrame:
        per_user = session_facts(batch, rules).groupBy("user_id", "hour_of_day").agg(
            F.sum("duration_minutes").alias("_m"), F.count("duration_minutes").alias("_v")
        )
        k = F.coalesce("_k", F.lit(1))
        return per_user.join(mult, "user_id", "left").select(
            "hour_of_day", (F.col("_m") * k).alias("minutes_sum"), (F.col("_v") * k).alias("valued")
        )

    def publish(state: DataFrame) -> DataFrame:
        result = state.select(
            "hour_of_day", F.when(F.col("valued") > 0, F.col("minutes_sum")).cast("bigint").alias("minutes")
        )
        return publish_table(result, "minutes_by_hour_live", f"{base}/tables/minutes_by_hour_live")

    return _merge_batches(
        spark, stream, f"{base}/tables/minutes_by_hour_stream", f"{base}/checkpoints/minutes_by_hour",
        ["hour_of_day"], partial, ["minutes_sum", "valued"], publish,
    ).orderBy(F.asc_nulls_first("hour_of_day"))


def late_tolerant_hourly_minutes(
    spark: SparkSession, stream: DataFrame, base: str, rules=R.DEFAULT_RULES, allowed_hours: int = 6
) -> DataFrame:
    """Hourly minutes by event time, counting rows that land at most ``allowed_hours``
    after their local hour closes (the close taken as a UTC instant).

    Whether a row counts depends only on the row, so results do not depend on batch
    boundaries. Windows whose lateness limit has passed the greatest load time seen are
    written to the ``hourly_minutes_closed`` table, which only ever gains final windows.
    """
    hour = 3_600_000_000

    def partial(batch: DataFrame) -> DataFrame:
        utc = C.parse_recorded_utc("recorded_at", rules.recorded_at_pattern)
        rows = batch.select(
            C.hour_start(C.to_local(utc, rules.offset_hours)).alias("window_start"),
            (C.epoch_micros_ntz(C.hour_start(utc)) + F.lit(hour)).alias("_close_us"),
            F.unix_micros("loaded_at").alias("_landed_us"),
            C.clock_minutes("duration", rules.duration_pattern).alias("_m"),
        ).where(F.col("window_start").isNotNull())
        counted = F.col("_landed_us") <= F.col("_close_us") + F.lit(allowed_hours * hour)
        return rows.groupBy("window_start").agg(
            F.count_if(counted).alias("sessions"),
            F.sum(F.when(counted, F.col("_m"))).alias("minutes_sum"),
            F.count(F.when(counted, F.col("_m"))).alias("valued"),
            F.count_if(~counted).alias("dropped_rows"),
            F.max("_landed_us").alias("_seen_us"),
        )

    def publish(state: DataFrame) -> DataFrame:
        result = state.select(
            "window_start",
            F.col("sessions").cast("bigint"),
            F.when(F.col("valued") > 0, F.col("minutes_sum")).cast("bigint").alias("minutes"),
            F.col("dropped_rows").cast("bigint"),
        )
        seen = state.agg(F.max("_seen_us")).first()[0]
        close_us = C.epoch_micros_ntz(F.col("window_start")) - F.lit(rules.offset_hours * hour) + F.lit(hour)
        closed = result.where(close_us + F.lit(allowed_hours * hour) < F.lit(seen))
        publish_table(closed, "hourly_minutes_closed", f"{base}/tables/hourly_minutes_closed")
        return result

    return _merge_batches(
        spark, stream, f"{base}/tables/hourly_minutes_state", f"{base}/checkpoints/hourly_minutes",
        ["window_start"], partial, ["sessions", "minutes_sum", "valued", "dropped_rows"], publish, ("_seen_us",),
    )


def streaming_channel_leaderboard(
    spark: SparkSession, stream: DataFrame, base: str, rules=R.DEFAULT_RULES, top: int = 10
) -> DataFrame:
    """Running daily top ``top`` channels by minutes, from per-batch (date, channel) sums."""

    def partial(batch: DataFrame) -> DataFrame:
        facts = session_facts(batch, rules).where(
            F.col("local_date").isNotNull() & F.col("channel").isNotNull() & F.col("duration_minutes").isNotNull()
        )
        return facts.groupBy("local_date", "channel").agg(F.sum("duration_minutes").alias("minutes"))

    def publish(state: DataFrame) -> DataFrame:
        w = Window.partitionBy("local_date").orderBy(F.desc("minutes"), F.asc("channel"))
        board = (
            state.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("local_date", F.col("rank").cast("int"), "channel", F.col("minutes").cast("bigint"))
        )
        return publish_table(board, "channel_leaderboard", f"{base}/tables/channel_leaderboard")

    return _merge_batches(
        spark, stream, f"{base}/tables/channel_minutes_state", f"{base}/checkpoints/channel_leaderboard",
        ["local_date", "channel"], partial, ["minutes"], publish,
    )
