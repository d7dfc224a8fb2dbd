"""Approximate reports built on mergeable sketches.

Each sketch is aggregated partially in every task and merged after the shuffle, so
memory per group is fixed by the sketch size, not by the number of rows or viewers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope import rules as R
from viewscope.functions import columns as C
from viewscope.operators.insights import SEGMENT_DIMENSIONS
from viewscope.operators.master import labelled_user_rows, session_facts

# HLL sketch size (log2 of buckets): about 0.8% standard error, and exact counting
# below a few hundred distinct values, where the sketch still lists its entries.
HLL_LG_K = 14

# Percentile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000

# Frequent-items sketch: items tracked per group; the count error is at most about
# 3.5 / tracked of the group's rows, well under the half-percent the cut-off needs.
FREQUENT_ITEMS_TRACKED = 1024


def approx_distinct_viewers_by_segment(sessions, profiles, rules=R.DEFAULT_RULES) -> DataFrame:
    """Estimated distinct viewers (HLL sketch) and exact sessions per demographic segment."""
    rows = labelled_user_rows(session_facts(sessions, rules), profiles, [], list(SEGMENT_DIMENSIONS.values()), rules)
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("dimension"), F.col(col).alias("segment"))
            for name, col in SEGMENT_DIMENSIONS.items()
        ]
    )
    return (
        rows.select("user_id", "_n", F.inline(pairs))
        .groupBy("dimension", "segment")
        .agg(
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)), F.lit(0))
            .cast("bigint")
            .alias("approx_subscribers"),
            F.sum("_n").cast("bigint").alias("sessions"),
        )
    )


def approx_session_minutes_quantiles(sessions, rules=R.DEFAULT_RULES) -> DataFrame:
    """Estimated median and 90th percentile of session minutes per raw channel."""
    rows = sessions.where(F.col("channel").isNotNull()).select(
        "channel", C.clock_minutes("duration", rules.duration_pattern).alias("m")
    ).where(F.col("m").isNotNull())
    q = F.percentile_approx("m", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("channel").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "channel", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def approx_top_channels_by_day(
    sessions, rules=R.DEFAULT_RULES, share: float = 0.05, floor_share: float = 0.04
) -> DataFrame:
    """Per local date, the channels carrying at least ``share`` of the date's sessions,
    from a frequent-items sketch per date. With the sketch's error bound below half the
    gap, every channel above ``share`` is kept and none below ``floor_share``."""
    facts = session_facts(sessions, rules).where(
        F.col("local_date").isNotNull() & F.col("channel").isNotNull()
    )
    most = int(1 / share)
    cut = (share + floor_share) / 2
    days = facts.groupBy("local_date").agg(
        F.count(F.lit(1)).alias("day_sessions"),
        F.expr(f"approx_top_k(channel, {most}, {FREQUENT_ITEMS_TRACKED})").alias("_top"),
    )
    return (
        days.select("local_date", "day_sessions", F.explode("_top").alias("_t"))
        .select(
            "local_date",
            F.col("_t.item").alias("channel"),
            F.col("_t.count").cast("bigint").alias("approx_sessions"),
            F.col("day_sessions").cast("bigint"),
        )
        .where(F.col("approx_sessions") >= F.col("day_sessions") * F.lit(cut))
    )
