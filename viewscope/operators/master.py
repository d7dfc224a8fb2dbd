"""The cleaned session-grain table and the shared join machinery behind every report.

``viewing_master`` is the row-level table: every session joined to every matching
profile row, with local time, calendar fields, whole minutes and demographic labels.

Reports that only need counts and sums do not materialise that join row by row.
``profile_rollup`` first aggregates the sessions per subscriber and session-side key
(map-side partial aggregation collapses the communal account's millions of rows into a
handful), then attaches profiles to those few rows, and finally groups by labels.
Because a profile row multiplies each of its subscriber's sessions exactly once, the
sums and distinct counts are the same as over the row-level table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewscope import rules as R
from viewscope.functions import columns as C
from viewscope.sources.schemas import PROFILE_VALUE_COLUMNS

MASTER_COLUMNS = [
    "session_id", "user_id", "channel", "local_ts", "duration", "age", "gender", "race",
    "province", "social_media_handle", "email", "customer_name", "local_date", "month",
    "year", "day", "hour_of_day", "day_of_week", "duration_minutes",
    "social_media_presence", "email_presence", "age_group", "gender_cleaned",
    "race_cleaned", "province_cleaned",
]

SESSION_FACT_COLUMNS = [
    "local_ts", "local_date", "month", "year", "day", "hour_of_day", "day_of_week",
    "duration_minutes",
]


def session_facts(sessions: DataFrame, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """Adds the session-side derived columns: local time, calendar fields, whole minutes.

    Needs no profile, so session-only reports skip the join entirely.
    """
    with_ts = sessions.withColumn("local_ts", C.local_timestamp("recorded_at", rules))
    return with_ts.withColumns(
        {
            **C.calendar_columns("local_ts"),
            "duration_minutes": C.clock_minutes("duration", rules.duration_pattern),
        }
    )


def attach_profiles(sessions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every session row joined to every profile row with an equal user_id; sessions
    without a match keep one row with NULL profile columns. user_id is the session's.

    Each task holds its profiles in a hash table and lets the sessions stream by: sorted, those
    of a communal account would all have to be held by one task."""
    return sessions.join(profiles.hint("shuffle_hash"), on="user_id", how="left").select(
        *sessions.columns, *[c for c in profiles.columns if c != "user_id"]
    )


def sessions_with_profiles(sessions: DataFrame, profiles: DataFrame) -> DataFrame:
    return attach_profiles(sessions, profiles)


def viewing_master(
    sessions: DataFrame,
    profiles: DataFrame,
    rules: R.Rules = R.DEFAULT_RULES,
    keep: list[str] = (),
) -> DataFrame:
    """The cleaned session-grain table (raw columns kept, labels applied after the join
    so sessions without a profile get the unknown labels). ``keep`` names extra raw
    session columns to carry along, such as loaded_at for merges."""
    joined = attach_profiles(session_facts(sessions, rules), profiles)
    labelled = joined.withColumns(
        {"customer_name": C.full_name("name", "surname"), **C.label_columns(rules)}
    )
    return labelled.select(*MASTER_COLUMNS, *keep)


def profile_status(matched: Column, name="name", surname="surname") -> Column:
    """'orphan' without a matched profile, 'ghost' for a nameless one, else 'complete'."""
    return (
        F.when(matched.isNull(), F.lit(R.STATUS_ORPHAN))
        .when(C.is_ghost(name, surname), F.lit(R.STATUS_GHOST))
        .otherwise(F.lit(R.STATUS_COMPLETE))
    )


def reach_label(email="email", handle="social_media_handle") -> Column:
    """Campaign channel of a profile: e-mail when its presence label says so, social
    media when the handle is a real value (NULL, '' and 'None' count as missing)."""
    has_email = C.email_presence(email) == R.HAS_EMAIL
    has_social = ~C.is_missing_text(handle)
    return (
        F.when(has_email & has_social, F.lit("both"))
        .when(has_email, F.lit("email_only"))
        .when(has_social, F.lit("social_only"))
        .otherwise(F.lit("neither"))
    )


def profile_dimensions(rules: R.Rules = R.DEFAULT_RULES) -> dict[str, Column]:
    """Every profile-derived grouping column available to ``profile_rollup``."""
    return {
        **C.label_columns(rules),
        "status": profile_status(F.col("_matched")),
        "reach": reach_label(),
    }


_LABEL_INPUTS = {
    "social_media_presence": ["social_media_handle"],
    "email_presence": ["email"],
    "age_group": ["age"],
    "gender_cleaned": ["gender"],
    "race_cleaned": ["race"],
    "province_cleaned": ["province"],
    "status": ["name", "surname"],
    "reach": ["email", "social_media_handle"],
}


def labelled_user_rows(
    facts: DataFrame,
    profiles: DataFrame,
    session_keys: list[str],
    profile_keys: list[str],
    rules: R.Rules = R.DEFAULT_RULES,
) -> DataFrame:
    """Sessions pre-aggregated per (user_id, session keys), joined to every matching
    profile row and labelled.

    Columns: user_id, the session keys, the profile keys, ``_n`` (session rows),
    ``_m`` (sum of whole minutes, NULL if all NULL) and ``_v`` (rows with minutes).
    Summing ``_n``/``_m``/``_v`` or counting distinct user_id over any grouping of these
    rows gives the same answer as over the row-level viewing_master, because each
    profile row multiplies its subscriber's sessions exactly once. The partial
    aggregation before the shuffle turns a communal account's millions of rows into a
    few per task, so that key never skews the join.
    """
    per_user = facts.groupBy("user_id", *session_keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("duration_minutes").alias("_m"),
        F.count("duration_minutes").alias("_v"),
    )
    needed = sorted({c for k in profile_keys for c in _LABEL_INPUTS[k]})
    prof = profiles.select("user_id", *needed, F.lit(True).alias("_matched"))
    joined = per_user.join(prof, on="user_id", how="left")
    dims = profile_dimensions(rules)
    return joined.withColumns({k: dims[k] for k in profile_keys}).select(
        "user_id", *session_keys, *profile_keys, "_n", "_m", "_v"
    )


ROLLUP_MEASURES = {
    "sessions": lambda: F.sum("_n").cast("bigint").alias("sessions"),
    "minutes": lambda: F.sum("_m").cast("bigint").alias("minutes"),
    "subscribers": lambda: F.count_distinct("user_id").cast("bigint").alias("subscribers"),
    "valued": lambda: F.sum("_v").cast("bigint").alias("valued"),
}


def profile_rollup(
    facts: DataFrame,
    profiles: DataFrame,
    session_keys: list[str],
    profile_keys: list[str],
    measures: list[str] = ("sessions", "minutes", "subscribers"),
    rules: R.Rules = R.DEFAULT_RULES,
    where: Column | None = None,
) -> DataFrame:
    """Group the viewing_master rows by profile labels and session-side keys.

    ``facts`` are session rows with their derived columns (see ``session_facts``).
    Measures: ``sessions`` (rows), ``minutes`` (sum of whole minutes, NULL if all NULL),
    ``subscribers`` (distinct non-NULL user_id) and ``valued`` (rows with minutes).
    ``where`` filters on output keys before grouping.
    """
    keyed = labelled_user_rows(facts, profiles, session_keys, profile_keys, rules)
    if where is not None:
        keyed = keyed.where(where)
    return keyed.groupBy(*profile_keys, *session_keys).agg(
        *[ROLLUP_MEASURES[m]() for m in measures]
    )


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Marks ``df`` for broadcast only after checking it holds at most ``max_rows`` rows;
    a larger side is returned unmarked and joins by shuffle."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def bounded_values(df: DataFrame, col: str, limit: int) -> list:
    """The sorted distinct values of ``col``, read to the driver only after checking there
    are at most ``limit`` of them (a pivot or column list must stay small)."""
    values = [r[0] for r in df.select(col).distinct().limit(limit + 1).collect()]
    if len(values) > limit:
        raise ValueError(f"{col} has more than {limit} distinct values")
    return sorted(values)


def catalog_lookup(catalog: DataFrame) -> DataFrame:
    """One row per catalog match key (trimmed, lower-cased name) with genre and premium."""
    return catalog.groupBy(C.catalog_key("channel").alias("_ckey")).agg(
        F.min("genre").alias("_genre"), F.max("premium").alias("_premium")
    )


def with_catalog(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Adds ``genre`` ('Other' without a catalog genre) and ``premium`` (false when the
    channel is not in the catalog) to session rows. The catalog is a fixed reference
    list, broadcast after its size is checked."""
    lookup = bounded_broadcast(catalog_lookup(catalog))
    joined = facts.join(lookup, C.catalog_key("channel") == F.col("_ckey"), "left")
    return joined.withColumns(
        {
            "genre": F.coalesce("_genre", F.lit(R.OTHER_GENRE)),
            "premium": F.coalesce("_premium", F.lit(False)),
        }
    ).drop("_ckey", "_genre", "_premium")


def dedupe_sessions(sessions_raw: DataFrame) -> DataFrame:
    """One row per session_id: the version with the greatest loaded_at, all columns from
    that one input row. Versions loaded at the same instant are ordered by their values
    (duration, recorded_at, channel, user_id, user_id_copy; NULL lowest) so the pick is
    repeatable. ``max`` of a struct aggregates partially before the shuffle, so repeated
    deliveries collapse map-side."""
    order = ["loaded_at", "duration", "recorded_at", "channel", "user_id", "user_id_copy"]
    latest = sessions_raw.groupBy("session_id").agg(F.max(F.struct(*[F.col(c) for c in order])).alias("_v"))
    return latest.select("session_id", *[F.col(f"_v.{c}").alias(c) for c in order]).select(
        *sessions_raw.columns
    )
