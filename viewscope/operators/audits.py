"""Data-quality audits of the raw inputs.

Each audit answers one question a data team asks before trusting the reports: does the
join keep the session count, which values are missing or malformed, which keys repeat,
which ids have no partner. All of them are single aggregations or key-level joins, so
they scale with the tables and never pull rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewscope import rules as R
from viewscope.functions import columns as C
from viewscope.operators.master import attach_profiles


def _key_counts(profiles: DataFrame) -> DataFrame:
    """Profile rows per non-NULL user_id; one row per key, so the join below is many-to-one."""
    return profiles.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_profile_rows")
    )


def join_audit(sessions: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row: session rows, joined rows, orphan sessions, duplicated profile keys and
    whether attaching profiles kept the session count.

    Both sides are first reduced to one row per key; a full join of those counts gives
    every figure in one aggregation, so the multiplied join is never built.
    """
    keys = _key_counts(profiles)
    per_user = sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    both = per_user.join(keys, "user_id", "full")
    out = both.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("session_rows"),
        F.coalesce(F.sum(F.col("_n") * F.coalesce("_profile_rows", F.lit(1))), F.lit(0)).alias(
            "joined_rows"
        ),
        F.coalesce(F.sum(F.when(F.col("_profile_rows").isNull(), F.col("_n"))), F.lit(0)).alias(
            "orphan_sessions"
        ),
        F.count_if(F.col("_profile_rows") > 1).alias("duplicated_profile_keys"),
    )
    return out.select(
        F.col("session_rows").cast("bigint"),
        F.col("joined_rows").cast("bigint"),
        F.col("orphan_sessions").cast("bigint"),
        F.col("duplicated_profile_keys").cast("bigint"),
        (F.col("session_rows") == F.col("joined_rows")).alias("counts_agree"),
    )


def joined_row_count(sessions: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row, total_records: rows of the session-profile join, counted per key."""
    return join_audit(sessions, profiles).select(F.col("joined_rows").alias("total_records"))


def missing_value_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: NULLs, exact '' and 'None' texts, and integer zeros.

    One aggregation pass per table computes every column's counts at once; ``stack``
    then turns the wide row into one row per column.
    """
    parts = []
    for table, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_total")]
        entries = []
        for i, f in enumerate(df.schema.fields):
            c = F.col(f.name)
            is_text = isinstance(f.dataType, T.StringType)
            is_int = isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
            aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
            aggs.append((F.count_if(c == "") if is_text else F.lit(None)).cast("bigint").alias(f"_e{i}"))
            aggs.append(
                (F.count_if(c == R.NONE_TEXT) if is_text else F.lit(None)).cast("bigint").alias(f"_t{i}")
            )
            aggs.append((F.count_if(c == 0) if is_int else F.lit(None)).cast("bigint").alias(f"_z{i}"))
            entries.append(f"'{f.name}', _n{i}, _e{i}, _t{i}, _z{i}")
        wide = df.agg(*aggs)
        long = wide.selectExpr(
            "_total",
            f"stack({len(entries)}, {', '.join(entries)}) "
            "as (column_name, null_count, empty_count, none_text_count, zero_count)",
        )
        parts.append(
            long.select(
                F.lit(table).alias("table_name"),
                "column_name",
                F.col("_total").alias("total_rows"),
                "null_count",
                "empty_count",
                "none_text_count",
                "zero_count",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_column_check(sessions_raw: DataFrame) -> DataFrame:
    """One row: rows whose user_id_copy differs from user_id (NULL-safe) and whether none do."""
    from viewscope.sources.readers import copy_mismatch_count

    return copy_mismatch_count(sessions_raw)


def format_audit(sessions: DataFrame, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """Valid, NULL and unparseable counts for the session time text and the duration text."""
    ts = C.parse_recorded_utc("recorded_at", rules.recorded_at_pattern)
    mins = C.clock_minutes("duration", rules.duration_pattern)
    wide = sessions.agg(
        F.count_if(ts.isNotNull()).alias("ts_valid"),
        F.count_if(F.col("recorded_at").isNull()).alias("ts_null"),
        F.count_if(F.col("recorded_at").isNotNull() & ts.isNull()).alias("ts_invalid"),
        F.count_if(mins.isNotNull()).alias("d_valid"),
        F.count_if(F.col("duration").isNull()).alias("d_null"),
        F.count_if(F.col("duration").isNotNull() & mins.isNull()).alias("d_invalid"),
    )
    return wide.selectExpr(
        "stack(2, 'recorded_at', ts_valid, ts_null, ts_invalid, "
        "'duration', d_valid, d_null, d_invalid) as (field, valid_count, null_count, invalid_count)"
    )


def channel_name_variants(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Raw channel spellings grouped by normalised name, checked against the catalog.

    Raw spellings are first reduced to (normalised, raw) pairs with their counts, so the
    array of variants is built from a handful of rows per name, never from sessions.
    """
    spellings = (
        sessions.where(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("normalized_channel", C.normalize_channel("channel"))
    )
    names = spellings.groupBy("normalized_channel").agg(
        F.array_sort(F.collect_list("channel")).alias("variants"),
        F.sum("_n").alias("sessions"),
    )
    known = (
        catalog.select(C.normalize_channel("channel").alias("normalized_channel"))
        .distinct()
        .withColumn("in_catalog", F.lit(True))
    )
    return names.join(known, "normalized_channel", "left").select(
        "normalized_channel",
        "variants",
        F.col("sessions").cast("bigint"),
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
    )


def _letters_key(c) -> F.Column:
    return F.regexp_replace(F.lower(c), r"[^\p{L}]", "")


def province_value_audit(profiles: DataFrame) -> DataFrame:
    """Each raw province value with its row count, whether it is standard, and the
    standard name it matches once case and non-letters are ignored."""
    values = profiles.groupBy("province").agg(F.count(F.lit(1)).alias("profile_rows"))
    standard = profiles.sparkSession.createDataFrame(
        [(p,) for p in R.STANDARD_PROVINCES], "suggested string"
    ).withColumn("_k", _letters_key(F.col("suggested")))
    keyed = values.withColumn("_k", _letters_key(F.col("province")))
    return keyed.join(F.broadcast(standard), "_k", "left").select(
        "province",
        "profile_rows",
        F.coalesce(F.col("province").isin(*R.STANDARD_PROVINCES), F.lit(False)).alias(
            "is_standard"
        ),
        "suggested",
    )


def duplicate_session_report(sessions_raw: DataFrame) -> DataFrame:
    """Session ids delivered more than once: copies, distinct versions, first and last load."""
    row = F.struct(*[F.col(c) for c in sessions_raw.columns])
    versions = sessions_raw.groupBy("session_id", row.alias("_row")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("loaded_at").alias("_lo"), F.max("loaded_at").alias("_hi")
    )
    return (
        versions.groupBy("session_id")
        .agg(
            F.sum("_n").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min("_lo").alias("first_loaded_at"),
            F.max("_hi").alias("last_loaded_at"),
        )
        .where(F.col("copies") > 1)
        .select(
            "session_id",
            F.col("copies").cast("bigint"),
            F.col("versions").cast("bigint"),
            "first_loaded_at",
            "last_loaded_at",
        )
    )


def orphan_user_ids(sessions: DataFrame, profiles: DataFrame, rules=R.DEFAULT_RULES) -> DataFrame:
    """Watching subscriber ids with no profile row, with their sessions and minutes."""
    per_user = (
        sessions.where(F.col("user_id").isNotNull())
        .withColumn("_m", C.clock_minutes("duration", rules.duration_pattern))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("_m").alias("minutes"))
    )
    keys = profiles.select("user_id").where(F.col("user_id").isNotNull())
    return per_user.join(keys, "user_id", "left_anti").select(
        "user_id", F.col("sessions").cast("bigint"), F.col("minutes").cast("bigint")
    )


def ghost_profiles(sessions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Nameless profile rows with their age and session count (0 when they never watch)."""
    ghosts = profiles.where(C.is_ghost("name", "surname")).select("user_id", "age")
    counts = sessions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return ghosts.join(counts, "user_id", "left").select(
        "user_id", "age", F.coalesce("_n", F.lit(0)).cast("bigint").alias("sessions")
    )


def inactive_subscribers(sessions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Subscribers with a profile and no session: a win-back list with e-mail reachability."""
    per_user = (
        profiles.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("profile_rows"),
            F.max(~C.is_missing_text("email")).alias("reachable_by_email"),
        )
    )
    watchers = sessions.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return per_user.join(watchers, "user_id", "left_anti").select(
        "user_id", F.col("profile_rows").cast("bigint"), "reachable_by_email"
    )


def distinct_provinces(sessions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Raw province values among joined rows, NULL included when any row has one.

    Only which viewers exist matters, so session ids are made distinct before the join:
    a communal account enters it as one row however many sessions it has."""
    viewers = sessions.select("user_id").distinct()
    return attach_profiles(viewers, profiles.select("user_id", "province")).select("province").distinct()


def distinct_channels(sessions: DataFrame) -> DataFrame:
    """Raw channel values seen in sessions; the profile join cannot change this set."""
    return sessions.select("channel").distinct()


def customer_names(sessions: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per joined session with the watcher's full name."""
    joined = attach_profiles(
        sessions.select("session_id", "user_id"), profiles.select("user_id", "name", "surname")
    )
    return joined.select("session_id", "user_id", C.full_name("name", "surname").alias("customer_name"))
