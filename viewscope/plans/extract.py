"""Writes sessions for others to use: files without personal data, and a description of their columns."""

from __future__ import annotations

import functools
import secrets

from pyspark.sql import DataFrame, SparkSession

from viewscope.operators.people import EXTRACT_COLUMNS, shareable_sessions

#: Names the secret behind the pseudonyms. Spark hides settings with "secret" in their name in its logs.
SECRET_SETTING = "spark.viewscope.pseudonym.secret"


@functools.cache
def _passing_secret() -> str:
    return secrets.token_hex(32)


def extract_secret(spark: SparkSession) -> bytes:
    """The secret from the session's settings. Without one, pseudonyms hold for this application only."""
    return (spark.conf.get(SECRET_SETTING, None) or _passing_secret()).encode()


def publish_extract(sessions: DataFrame, profiles: DataFrame, secret: bytes, folder: str) -> DataFrame:
    """Writes ``sessions`` (Parquet) and ``data_dictionary`` (CSV: name, type, meaning) to a new folder and returns the sessions."""
    spark = sessions.sparkSession
    extract = shareable_sessions(sessions, profiles, secret)
    extract.write.parquet(f"{folder}/sessions")
    meanings = [(f.name, f.dataType.simpleString(), EXTRACT_COLUMNS[f.name]) for f in extract.schema]
    spark.createDataFrame(meanings, "name string, type string, meaning string").coalesce(1).write.csv(f"{folder}/data_dictionary", header=True)
    return spark.read.schema(extract.schema).parquet(f"{folder}/sessions")
