"""People behind accounts: accounts that belong together, and sessions that can be shared without naming anyone."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewscope import rules as R
from viewscope.functions import columns as C
from viewscope.operators.components import connected_components
from viewscope.operators.master import bounded_broadcast, labelled_user_rows, session_facts, viewing_master

#: Labels in the order in which they are given up, with the value that hides them.
COARSENED = {
    "province_cleaned": R.UNKNOWN_PROVINCE,
    "race_cleaned": R.UNKNOWN_RACE,
    "gender_cleaned": R.UNKNOWN_GENDER,
    "age_group": R.UNKNOWN_AGE,
}
#: What a shared extract holds, column by column.
EXTRACT_COLUMNS = {
    "viewer": "Pseudonym of the subscriber: the same for all sessions of one account; empty if the session names none",
    "channel": "Channel as the feed spells it",
    "local_date": "Date on which the session began, in local time (UTC+2)",
    "hour_of_day": "Hour in which the session began, 0 to 23, in local time",
    "duration_minutes": "Whole minutes watched; empty if not recorded properly",
    "age_group": "Life-stage age band, or Unknown Age",
    "gender_cleaned": "Gender, or Unknown Gender",
    "race_cleaned": "Race, or Unknown Race",
    "province_cleaned": "Province, or Unknown Province",
}


def linked_subscribers(profiles: DataFrame) -> DataFrame:
    """The person behind each account: accounts that share an e-mail address or a social media handle, also through others.

    ``person_id`` is the person's smallest user_id and ``accounts`` the number of their accounts. Letter case and white space
    don't count; blank contacts and 'None' link nobody. Each account is linked with the smallest one of each of its
    contacts, so an address that very many share gives one link for each of them and no pairs.
    """

    def contact(name: str) -> Column:
        text = C.normalize_channel(name)
        return F.when(~text.isin("", R.NONE_TEXT.lower()), F.struct(F.lit(name).alias("kind"), text.alias("text")))

    accounts = profiles.where("user_id is not null")
    contacts = accounts.select("user_id", F.explode(F.array(contact("email"), contact("social_media_handle"))).alias("contact"))
    contacts = contacts.where("contact is not null").distinct()
    lowest = contacts.groupBy("contact").agg(F.min("user_id").alias("b"))
    people = connected_components(contacts.join(lowest, "contact").select(F.col("user_id").alias("a"), "b"))
    named = accounts.select("user_id").distinct().join(people.withColumnRenamed("node", "user_id"), "user_id", "left")
    named = named.select("user_id", F.coalesce("component", "user_id").alias("person_id"))
    return named.join(named.groupBy("person_id").agg(F.count("*").alias("accounts")), "person_id").select("user_id", "person_id", "accounts")


def pseudonym(user_id: str, secret: bytes) -> Column:
    """A keyed hash of an id (HMAC-SHA256, 128 bits), which nobody can work out without the secret.

    The secret travels inside the function, since a literal would stand in query plans and event logs.
    """

    @F.pandas_udf("string")
    def keyed(ids: pd.Series) -> pd.Series:
        names = {i: hmac.digest(secret, i.encode(), "sha256").hex()[:32] for i in ids.dropna().unique()}
        return ids.map(names).astype(object).where(ids.notna(), None)

    # As text, ids keep all their digits in a batch that also has nulls.
    return keyed(F.col(user_id).cast("string"))


def coarser_labels(holders: DataFrame, least: int) -> DataFrame:
    """For each combination of labels among ``holders`` (user_id and labels), as ``was``, the labels under which it may be shared.

    Where fewer than ``least`` subscribers have a combination, one label after another gives way to its unknown value.
    """
    labels = list(COARSENED)
    now = holders.where("user_id is not null").select("user_id", F.struct(*labels).alias("was"), *labels).distinct().checkpoint()
    for label, unknown in COARSENED.items():
        held = now.groupBy(*labels).agg(F.count_distinct("user_id").alias("held"))
        now = now.join(held, labels).withColumn(label, F.when(F.col("held") < least, unknown).otherwise(F.col(label))).drop("held")
    return now.drop("user_id").distinct()


def shareable_sessions(sessions: DataFrame, profiles: DataFrame, secret: bytes, least: int = 10, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """The cleaned sessions under pseudonyms, with no combination of labels that fewer than ``least`` viewers have.

    Only the combination with all labels unknown may have fewer. Other personal columns are left out.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    holders = labelled_user_rows(session_facts(sessions, rules), profiles, [], list(COARSENED), rules)
    coarser = bounded_broadcast(coarser_labels(holders, least).checkpoint())
    rows = viewing_master(sessions, profiles, rules).withColumn("was", F.struct(*COARSENED)).drop(*COARSENED)
    # Sessions without a subscriber have no profile either, so all of their labels are unknown.
    shared = [F.coalesce(F.col(c), F.lit(COARSENED[c])).alias(c) if c in COARSENED else F.col(c) for c in EXTRACT_COLUMNS if c != "viewer"]
    return rows.join(coarser, "was", "left").select(pseudonym("user_id", secret).alias("viewer"), *shared)
