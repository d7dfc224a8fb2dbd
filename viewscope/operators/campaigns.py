"""Subscribers as campaigns see them: who they are, how they watch, and whom to win back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewscope import rules as R
from viewscope.functions import columns as C
from viewscope.operators.master import labelled_user_rows, session_facts

LAPSED, NEVER_WATCHED, ACTIVE = "lapsed", "never_watched", "active"
#: Days without a session after which a viewer counts as lapsed.
LAPSE_DAYS = 30
#: One address in so many gets no mail, to compare with.
CONTROL = 10


def subscriber_360(sessions: DataFrame, current: DataFrame, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """One row for each subscriber in ``current``: contact options, labels, activity, status and favourite channel.

    Sessions are counted by subscriber and channel first, and all measures follow from these counts. With several profile
    rows, any usable contact counts, and both labels come from the row whose labels sort first.
    """
    labels = C.label_columns(rules)
    people = current.groupBy("user_id").agg(
        F.min(F.struct(labels["age_group"].alias("age_group"), labels["province_cleaned"].alias("province_cleaned"))).alias("label"),
        F.bool_or(~C.is_missing_text("email")).alias("has_email"),
        F.bool_or(~C.is_missing_text("social_media_handle")).alias("has_social"),
    )
    facts = session_facts(sessions, rules).where("user_id is not null").withColumn("name", C.normalize_channel("channel"))
    by_channel = facts.groupBy("user_id", "name").agg(F.count(F.lit(1)).alias("n"), F.sum("duration_minutes").alias("m"), F.max("local_date").alias("last"))
    named = F.when(F.col("name") != "", F.struct((-F.col("n")).alias("order"), "name"))
    activity = by_channel.groupBy("user_id").agg(F.sum("n").alias("sessions"), F.sum("m").alias("minutes"), F.max("last").alias("last_date"), F.min(named)["name"].alias("favourite_channel"))
    activity = activity.checkpoint()  # read again for the data's last day
    last_day = activity.agg(F.max("last_date")).first()[0]
    status = F.when(F.col("sessions").isNull(), NEVER_WATCHED).when(F.datediff(F.lit(last_day), "last_date") > LAPSE_DAYS, LAPSED).otherwise(ACTIVE)
    none = F.lit(0).cast("long")
    return people.join(activity, "user_id", "left").select(
        "user_id",
        "label.age_group",
        "label.province_cleaned",
        "has_email",
        "has_social",
        F.coalesce("sessions", none).alias("sessions"),
        F.coalesce("minutes", none).alias("minutes"),
        "last_date",
        status.alias("status"),
        "favourite_channel",
    )


def winback_send_list(sessions: DataFrame, current: DataFrame, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """The addresses whose subscribers have all lapsed or never watched, each once, a tenth of them as a control group.

    The control group follows from a hash of the address alone, so nobody changes group when the list is made again.
    """
    address = C.catalog_key("email")
    usable = F.when(address.rlike(r"^[^@\s]+@[^@\s]+\z"), address)
    addresses = current.groupBy("user_id").agg(F.min(usable).alias("email")).where("email is not null")
    people = subscriber_360(sessions, current, rules).select("user_id", "status")
    lists = addresses.join(people, "user_id").groupBy("email").agg(F.bool_and(F.col("status") != ACTIVE).alias("away"), F.min(F.struct("user_id", "status")).alias("first"))
    control = F.pmod(F.xxhash64(F.lit("win-back control"), "email"), F.lit(CONTROL)) == 0
    return lists.where("away").select("email", "first.user_id", "first.status", control.alias("is_control"))


def viewer_survival(sessions: DataFrame, profiles: DataFrame, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """For each age band, the share of viewers who stay longer than a number of days (the Kaplan-Meier estimate).

    A stay runs from a viewer's first to last day. Only that of a lapsed viewer has ended; the others count among those
    at risk for as long as they are known to have stayed.
    """
    facts = session_facts(sessions, rules).where("user_id is not null and local_date is not null")
    rows = labelled_user_rows(facts, profiles, ["local_date"], ["age_group"], rules)
    stays = rows.groupBy("user_id", "age_group").agg(F.min("local_date").alias("first"), F.max("local_date").alias("last")).checkpoint()
    last_day = stays.agg(F.max("last")).first()[0]
    ended = F.datediff(F.lit(last_day), "last") > LAPSE_DAYS
    counts = stays.groupBy("age_group", F.datediff("last", "first").alias("days")).agg(F.count(F.lit(1)).alias("n"), F.count_if(ended).alias("lapsed"))
    band = Window.partitionBy("age_group")
    at_risk = counts.withColumn("at_risk", F.sum("n").over(band.orderBy(F.desc("days")))).where("lapsed > 0")
    survival = F.product(1 - F.col("lapsed") / F.col("at_risk")).over(band.orderBy("days"))
    return at_risk.select("age_group", "days", "at_risk", "lapsed", survival.alias("survival"))
