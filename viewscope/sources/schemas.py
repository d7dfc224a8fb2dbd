"""Declared schemas of the raw inputs. Files are always read with these, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("recorded_at", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("user_id_copy", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PROFILE_VALUE_FIELDS = [
    T.StructField("name", T.StringType()),
    T.StructField("surname", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("race", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("province", T.StringType()),
    T.StructField("social_media_handle", T.StringType()),
]
PROFILE_VALUE_COLUMNS = [f.name for f in PROFILE_VALUE_FIELDS]

PROFILES_SCHEMA = T.StructType([T.StructField("user_id", T.LongType())] + PROFILE_VALUE_FIELDS)

UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("op", T.StringType()),
    ]
    + PROFILE_VALUE_FIELDS
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("launched_on", T.DateType()),
        T.StructField("premium", T.BooleanType()),
    ]
)

SESSION_COLUMNS = SESSIONS_SCHEMA.fieldNames()
PROFILE_COLUMNS = PROFILES_SCHEMA.fieldNames()
