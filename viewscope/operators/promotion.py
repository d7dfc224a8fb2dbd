"""Choosing promotion slots that together reach the most viewers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewscope import rules as R
from viewscope.functions import columns as C
from viewscope.operators.master import session_facts

SLOT = ["normalized_channel", "day_of_week", "hour_of_day"]
PLAN = "pick int, normalized_channel string, day_of_week int, hour_of_day int, new_viewers bigint, reached_viewers bigint, reached_share double"


def _holds(picked: list[int]) -> Column:
    """Whether a row of slot numbers has one of those picked."""
    return F.arrays_overlap("slots", F.array(*map(F.lit, picked))) if picked else F.lit(False)


class _Candidates:
    """The largest slots, which of them each group of viewers belongs to, and how many viewers each would add."""

    def __init__(self, members: DataFrame, audience: DataFrame, size: int):
        largest = audience.orderBy(F.desc("n"), *SLOT).limit(size + 1).collect()
        self.slots = [tuple(r[c] for c in SLOT) for r in largest[:size]]
        self.gains = [r["n"] for r in largest[:size]]
        #: The most viewers that any other slot has.
        self.beyond = largest[size]["n"] if len(largest) > size else 0
        numbers = members.sparkSession.createDataFrame([(*s, i) for i, s in enumerate(self.slots)], "normalized_channel string, day_of_week int, hour_of_day int, slot int")
        held = members.join(F.broadcast(numbers), SLOT).groupBy("user_id").agg(F.sort_array(F.collect_list("slot")).alias("slots"))
        self.viewers = held.groupBy("slots").agg(F.count(F.lit(1)).alias("n")).checkpoint()

    def take_out(self, viewers: DataFrame) -> None:
        """Viewers who are reached no longer count for any slot."""
        for row in viewers.select(F.explode("slots").alias("slot"), "n").groupBy("slot").agg(F.sum("n").alias("n")).collect():
            self.gains[row["slot"]] -= row["n"]


def promotion_slot_plan(sessions: DataFrame, picks: int = 10, candidates: int = 2048, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """Picks slots (channel, weekday, hour) one after another, each the one that adds the most viewers.

    No slot is counted again for a pick. A picked slot's new viewers are looked up once and taken off the
    other slots they belong to. Only the ``candidates`` largest slots are followed: as a slot never
    adds more viewers than it has, the others matter only once the best candidate adds no more than the largest of them
    has, and then more are taken in. Ties go to the first channel, then weekday, then hour.
    """
    spark = sessions.sparkSession
    facts = session_facts(sessions, rules).withColumn("normalized_channel", C.normalize_channel("channel"))
    facts = facts.where("user_id is not null and local_ts is not null and normalized_channel <> ''")
    members = facts.select("user_id", *SLOT).distinct().checkpoint()
    audience = members.groupBy(*SLOT).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    everyone = members.select("user_id").distinct().count()

    found, plan, reached = _Candidates(members, audience, candidates), [], 0
    while len(plan) < picks and found.slots:
        best = min(range(len(found.slots)), key=lambda i: (-found.gains[i], found.slots[i]))
        if 0 < found.beyond >= found.gains[best]:
            candidates *= 8
            found = _Candidates(members, audience, candidates)
            found.take_out(found.viewers.where(_holds([found.slots.index(p[1:4]) for p in plan])))
            continue
        if not found.gains[best]:
            break
        new = found.gains[best]
        picked = [found.slots.index(p[1:4]) for p in plan]
        found.take_out(found.viewers.where(F.array_contains("slots", best) & ~_holds(picked)))
        reached += new
        plan.append((len(plan) + 1, *found.slots[best], new, reached, reached / everyone))
    return spark.createDataFrame(plan, PLAN)
