"""Runnable jobs: each function takes a SparkSession and the folder holding the raw
tables (``viewing_sessions``, ``subscriber_profiles``, ``profile_updates``,
``channel_catalog``), reads what it needs under the declared schemas and returns its
result as a DataFrame. Jobs that publish tables write them under the shared folder named
by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.operators import approx, as_of, audience, audits, behavior, campaigns, drivers, forecast, insights, master, models, people, promotion, reports, small_tables
from viewscope.plans import erasure, extract, refresh, report_views, suite
from viewscope.session import source_tag, work_path
from viewscope.plans.tables import read_parquet_or_none
from viewscope.sources import catalog
from viewscope.sources import readers as rd
from viewscope.streaming import feeds

log = logging.getLogger(__name__)


def _sp(spark, d):
    return rd.load_sessions(spark, d), rd.load_profiles(spark, d)


def _base(spark: SparkSession, job: str, d: str) -> str:
    """The job's folder under the shared work folder, one per input folder, so state
    kept between runs (checkpoints, merged tables) always belongs to the same inputs."""
    return work_path(spark, job, source_tag(d))


# -- sources and first looks ---------------------------------------------------

def load_sessions(spark: SparkSession, d: str) -> DataFrame:
    report: dict = {}
    df = rd.load_sessions(spark, d, report)
    log.info("rows whose user_id_copy differs from user_id: %s", report["differing_user_id_copy"])
    return df


def load_profiles(spark: SparkSession, d: str) -> DataFrame:
    return rd.load_profiles(spark, d)


def describe_inputs(spark: SparkSession, d: str) -> DataFrame:
    return rd.describe_inputs(spark, d)


def preview_profiles(spark: SparkSession, d: str) -> DataFrame:
    return rd.preview(rd.read_profiles(spark, d))


def preview_sessions(spark: SparkSession, d: str) -> DataFrame:
    return rd.preview(rd.read_raw_sessions(spark, d))


def sessions_with_profiles(spark: SparkSession, d: str) -> DataFrame:
    return master.sessions_with_profiles(rd.read_raw_sessions(spark, d), rd.load_profiles(spark, d))


def joined_row_count(spark: SparkSession, d: str) -> DataFrame:
    return audits.joined_row_count(*_sp(spark, d))


def distinct_provinces(spark: SparkSession, d: str) -> DataFrame:
    return audits.distinct_provinces(*_sp(spark, d))


def distinct_channels(spark: SparkSession, d: str) -> DataFrame:
    return audits.distinct_channels(rd.load_sessions(spark, d))


def customer_names(spark: SparkSession, d: str) -> DataFrame:
    return audits.customer_names(*_sp(spark, d))


# -- quality audits ------------------------------------------------------------

def join_audit(spark: SparkSession, d: str) -> DataFrame:
    return audits.join_audit(*_sp(spark, d))


def missing_value_profile(spark: SparkSession, d: str) -> DataFrame:
    return audits.missing_value_profile(
        {"viewing_sessions": rd.read_raw_sessions(spark, d), "subscriber_profiles": rd.read_profiles(spark, d)}
    )


def duplicate_column_check(spark: SparkSession, d: str) -> DataFrame:
    return audits.duplicate_column_check(rd.read_raw_sessions(spark, d))


def format_audit(spark: SparkSession, d: str) -> DataFrame:
    return audits.format_audit(rd.load_sessions(spark, d))


def channel_name_variants(spark: SparkSession, d: str) -> DataFrame:
    return audits.channel_name_variants(rd.load_sessions(spark, d), rd.read_channel_catalog(spark, d))


def province_value_audit(spark: SparkSession, d: str) -> DataFrame:
    return audits.province_value_audit(rd.load_profiles(spark, d))


def duplicate_session_report(spark: SparkSession, d: str) -> DataFrame:
    return audits.duplicate_session_report(rd.read_raw_sessions(spark, d))


def orphan_user_ids(spark: SparkSession, d: str) -> DataFrame:
    return audits.orphan_user_ids(*_sp(spark, d))


def ghost_profiles(spark: SparkSession, d: str) -> DataFrame:
    return audits.ghost_profiles(*_sp(spark, d))


def inactive_subscribers(spark: SparkSession, d: str) -> DataFrame:
    return audits.inactive_subscribers(*_sp(spark, d))


# -- the cleaned table and the fourteen reports -------------------------------

def viewing_master(spark: SparkSession, d: str) -> DataFrame:
    return suite.publish_viewing_master(spark, *_sp(spark, d), _base(spark, "reporting", d))


def _report(name):
    def run(spark: SparkSession, d: str) -> DataFrame:
        return reports.REPORTS[name][0](*_sp(spark, d))

    run.__name__ = name
    run.__doc__ = reports.REPORTS[name][0].__doc__
    return run


subscribers_by_gender = _report("subscribers_by_gender")
sessions_by_gender = _report("sessions_by_gender")
subscribers_by_age_group = _report("subscribers_by_age_group")
sessions_by_age_group = _report("sessions_by_age_group")
subscribers_by_province = _report("subscribers_by_province")
subscribers_by_race = _report("subscribers_by_race")
minutes_by_hour = _report("minutes_by_hour")
minutes_by_channel = _report("minutes_by_channel")
usage_by_weekday = _report("usage_by_weekday")
usage_by_month = _report("usage_by_month")
channel_sessions_by_age_group = _report("channel_sessions_by_age_group")
channel_sessions_by_gender = _report("channel_sessions_by_gender")
lowest_consumption_days = _report("lowest_consumption_days")
minutes_by_province = _report("minutes_by_province")


def viewership_report_suite(spark: SparkSession, d: str) -> DataFrame:
    return suite.report_suite(spark, *_sp(spark, d), _base(spark, "reporting", d))


def dashboard_demographics(spark: SparkSession, d: str) -> DataFrame:
    return suite.dashboard_feed(spark, *_sp(spark, d), _base(spark, "reporting", d), "dashboard_demographics", suite.DEMOGRAPHICS_REPORTS)


def dashboard_time_trends(spark: SparkSession, d: str) -> DataFrame:
    return suite.dashboard_feed(spark, *_sp(spark, d), _base(spark, "reporting", d), "dashboard_time_trends", suite.TIME_TREND_REPORTS)


def dashboard_content(spark: SparkSession, d: str) -> DataFrame:
    return suite.dashboard_feed(spark, *_sp(spark, d), _base(spark, "reporting", d), "dashboard_content", suite.CONTENT_REPORTS)


# -- insights ------------------------------------------------------------------

def sessions_at_least(spark: SparkSession, d: str) -> DataFrame:
    return insights.sessions_at_least(*_sp(spark, d))


def average_session_minutes(spark: SparkSession, d: str) -> DataFrame:
    return insights.average_session_minutes(*_sp(spark, d))


def usage_by_genre(spark: SparkSession, d: str) -> DataFrame:
    return insights.usage_by_genre(*_sp(spark, d), rd.read_channel_catalog(spark, d))


def preference_matrix(spark: SparkSession, d: str) -> DataFrame:
    return insights.preference_matrix(*_sp(spark, d))


def weekday_hour_heatmap(spark: SparkSession, d: str) -> DataFrame:
    return insights.weekday_hour_heatmap(*_sp(spark, d))


def daily_active_viewers(spark: SparkSession, d: str) -> DataFrame:
    return insights.daily_active_viewers(rd.load_sessions(spark, d))


def rolling_7day_active_viewers(spark: SparkSession, d: str) -> DataFrame:
    return insights.rolling_7day_active_viewers(rd.load_sessions(spark, d))


def profile_coverage(spark: SparkSession, d: str) -> DataFrame:
    return insights.profile_coverage(*_sp(spark, d))


def demographics_without_ghosts(spark: SparkSession, d: str) -> DataFrame:
    return insights.demographics_without_ghosts(*_sp(spark, d))


def engagement_gap(spark: SparkSession, d: str) -> DataFrame:
    return insights.engagement_gap(*_sp(spark, d))


def campaign_reach(spark: SparkSession, d: str) -> DataFrame:
    return insights.campaign_reach(*_sp(spark, d))


def low_day_recommendations(spark: SparkSession, d: str) -> DataFrame:
    return insights.low_day_recommendations(*_sp(spark, d))


def top_channels_per_segment(spark: SparkSession, d: str) -> DataFrame:
    return insights.top_channels_per_segment(*_sp(spark, d))


def monthly_channel_share(spark: SparkSession, d: str) -> DataFrame:
    return insights.monthly_channel_share(rd.load_sessions(spark, d))


def channel_growth_month_over_month(spark: SparkSession, d: str) -> DataFrame:
    return insights.channel_growth_month_over_month(rd.load_sessions(spark, d))


def peak_hour_by_province(spark: SparkSession, d: str) -> DataFrame:
    return insights.peak_hour_by_province(*_sp(spark, d))


def minutes_percentiles_by_age_group(spark: SparkSession, d: str) -> DataFrame:
    return insights.minutes_percentiles_by_age_group(*_sp(spark, d))


def genre_mix_by_age_group(spark: SparkSession, d: str) -> DataFrame:
    return insights.genre_mix_by_age_group(*_sp(spark, d), rd.read_channel_catalog(spark, d))


def premium_channel_uptake(spark: SparkSession, d: str) -> DataFrame:
    return insights.premium_channel_uptake(*_sp(spark, d), rd.read_channel_catalog(spark, d))


def late_arrival_report(spark: SparkSession, d: str) -> DataFrame:
    return insights.late_arrival_report(rd.load_sessions(spark, d))


# -- viewer behaviour ----------------------------------------------------------

def viewing_visits(spark: SparkSession, d: str) -> DataFrame:
    return behavior.viewing_visits(rd.read_raw_sessions(spark, d))


def shared_account_signals(spark: SparkSession, d: str) -> DataFrame:
    return behavior.shared_account_signals(rd.read_raw_sessions(spark, d))


def concurrent_viewers_peak(spark: SparkSession, d: str) -> DataFrame:
    return behavior.concurrent_viewers_peak(rd.read_raw_sessions(spark, d))


def channel_transitions(spark: SparkSession, d: str) -> DataFrame:
    return behavior.channel_transitions(rd.read_raw_sessions(spark, d))


def channel_co_viewing(spark: SparkSession, d: str) -> DataFrame:
    return behavior.channel_co_viewing(rd.load_sessions(spark, d))


def viewer_channel_diversity(spark: SparkSession, d: str) -> DataFrame:
    return behavior.viewer_channel_diversity(rd.load_sessions(spark, d))


def heavy_viewer_share(spark: SparkSession, d: str) -> DataFrame:
    return behavior.heavy_viewer_share(rd.load_sessions(spark, d))


def lapsed_viewers(spark: SparkSession, d: str) -> DataFrame:
    return behavior.lapsed_viewers(rd.load_sessions(spark, d))


def weekly_retention_cohorts(spark: SparkSession, d: str) -> DataFrame:
    return behavior.weekly_retention_cohorts(rd.load_sessions(spark, d))


def rfm_segments(spark: SparkSession, d: str) -> DataFrame:
    return behavior.rfm_segments(rd.load_sessions(spark, d))


# -- feed maintenance ----------------------------------------------------------

def dedupe_sessions(spark: SparkSession, d: str) -> DataFrame:
    return master.dedupe_sessions(rd.read_raw_sessions(spark, d))


def session_quarantine(spark: SparkSession, d: str) -> DataFrame:
    return refresh.session_quarantine(spark, rd.read_raw_sessions(spark, d), _base(spark, "reporting", d))


def profile_validation(spark: SparkSession, d: str) -> DataFrame:
    return refresh.profile_validation(spark, rd.load_profiles(spark, d), _base(spark, "reporting", d))


def apply_profile_updates(spark: SparkSession, d: str) -> DataFrame:
    return refresh.apply_profile_updates(
        spark, rd.load_profiles(spark, d), rd.read_profile_updates(spark, d), _base(spark, "profile_updates", d)
    )


def profile_history(spark: SparkSession, d: str) -> DataFrame:
    return refresh.append_profile_history(
        spark, rd.load_profiles(spark, d), rd.read_profile_updates(spark, d), _base(spark, "profile_history", d)
    )


def incremental_master_refresh(spark: SparkSession, d: str, runs: int = 3) -> DataFrame:
    """Merges the feed in ``runs`` successive landings, split at load-time quantiles
    that Spark computes from the feed, then a final run that takes everything left."""
    raw = rd.read_raw_sessions(spark, d)
    base = _base(spark, "incremental_refresh", d)
    cuts = raw.select(F.percentile_approx("loaded_at", [i / runs for i in range(1, runs)], 1000)).first()[0] or []
    out = None
    for cut in [*cuts, None]:
        out = refresh.refresh_master(spark, raw, rd.load_profiles(spark, d), base, until=cut)
    return out


# -- streams -------------------------------------------------------------------

def streaming_master_ingest(spark: SparkSession, d: str) -> DataFrame:
    return feeds.streaming_master_ingest(
        spark, feeds.read_session_stream(spark, d), rd.load_profiles(spark, d), _base(spark, "stream_ingest", d)
    )


def streaming_minutes_by_hour(spark: SparkSession, d: str) -> DataFrame:
    return feeds.streaming_minutes_by_hour(
        spark, feeds.read_session_stream(spark, d), rd.load_profiles(spark, d), _base(spark, "stream_hourly", d)
    )


def late_tolerant_hourly_minutes(spark: SparkSession, d: str) -> DataFrame:
    return feeds.late_tolerant_hourly_minutes(spark, feeds.read_session_stream(spark, d), _base(spark, "stream_late", d))


def streaming_channel_leaderboard(spark: SparkSession, d: str) -> DataFrame:
    return feeds.streaming_channel_leaderboard(spark, feeds.read_session_stream(spark, d), _base(spark, "stream_board", d))


# -- sketches and models -------------------------------------------------------

def approx_distinct_viewers_by_segment(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_distinct_viewers_by_segment(*_sp(spark, d))


def approx_session_minutes_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_session_minutes_quantiles(rd.load_sessions(spark, d))


def approx_top_channels_by_day(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_top_channels_by_day(rd.load_sessions(spark, d))


def channel_similarity(spark: SparkSession, d: str) -> DataFrame:
    return models.channel_similarity(rd.load_sessions(spark, d))


def viewer_clusters(spark: SparkSession, d: str) -> DataFrame:
    return models.viewer_clusters(rd.load_sessions(spark, d), rd.read_channel_catalog(spark, d))


def age_group_imputation(spark: SparkSession, d: str) -> DataFrame:
    return models.age_group_imputation(*_sp(spark, d))


def lapse_risk_model(spark: SparkSession, d: str) -> DataFrame:
    return models.lapse_risk_model(*_sp(spark, d))


def channel_recommendations(spark: SparkSession, d: str) -> DataFrame:
    return models.channel_recommendations(rd.load_sessions(spark, d))


# -- column rules over whole tables ----------------------------------------------

def _labels(spark: SparkSession, d: str, *cols: str) -> DataFrame:
    return master.viewing_master(*_sp(spark, d)).select("session_id", "user_id", *cols)


def local_timestamps(spark: SparkSession, d: str) -> DataFrame:
    """Each session's recorded text and its local time (UTC+2), NULL when unparseable."""
    s = rd.load_sessions(spark, d)
    return s.select("session_id", "recorded_at", master.C.local_timestamp("recorded_at").alias("local_ts"))


def calendar_parts(spark: SparkSession, d: str) -> DataFrame:
    """Local date, month, year, day, hour and weekday (1 Sunday) of every session."""
    facts = master.session_facts(rd.load_sessions(spark, d))
    return facts.select("session_id", "local_ts", "local_date", "month", "year", "day", "hour_of_day", "day_of_week")


def duration_minutes(spark: SparkSession, d: str) -> DataFrame:
    """Each session's duration text and its whole minutes, NULL when unusable."""
    s = rd.load_sessions(spark, d)
    return s.select("session_id", "duration", master.C.clock_minutes("duration").alias("duration_minutes"))


def social_presence(spark: SparkSession, d: str) -> DataFrame:
    return _labels(spark, d, "social_media_handle", "social_media_presence")


def email_presence(spark: SparkSession, d: str) -> DataFrame:
    return _labels(spark, d, "email", "email_presence")


def age_bands(spark: SparkSession, d: str) -> DataFrame:
    return _labels(spark, d, "age", "age_group")


def gender_labels(spark: SparkSession, d: str) -> DataFrame:
    return _labels(spark, d, "gender", "gender_cleaned")


def race_labels(spark: SparkSession, d: str) -> DataFrame:
    return _labels(spark, d, "race", "race_cleaned")


def province_labels(spark: SparkSession, d: str) -> DataFrame:
    return _labels(spark, d, "province", "province_cleaned")


def known_province_sessions(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned sessions whose province is known, the rows the province reports group."""
    return master.viewing_master(*_sp(spark, d)).where(F.col("province_cleaned") != "Unknown Province")


def published_view(spark: SparkSession, d: str) -> DataFrame:
    """Publishes the cleaned table and reads it back through its view by name."""
    suite.publish_viewing_master(spark, *_sp(spark, d), _base(spark, "reporting", d))
    return spark.table(suite.MASTER_VIEW)


def usage_by_channel_group(spark: SparkSession, d: str) -> DataFrame:
    """Usage per channel group, with the catalog's genres as the grouping."""
    catalog = rd.read_channel_catalog(spark, d)
    groups = catalog.select("channel", F.coalesce("genre", F.lit("Other")).alias("channel_group"))
    return insights.usage_by_channel_group(*_sp(spark, d), groups)


def channel_reach_by_province(spark: SparkSession, d: str) -> DataFrame:
    return insights.channel_reach_by_province(*_sp(spark, d))


def session_length_bands(spark: SparkSession, d: str) -> DataFrame:
    return insights.session_length_bands(rd.load_sessions(spark, d))


def channel_daypart_mix(spark: SparkSession, d: str) -> DataFrame:
    return insights.channel_daypart_mix(rd.load_sessions(spark, d))


# -- views, profile history and planning -------------------------------------------

def publish_reporting_views(spark: SparkSession, d: str) -> DataFrame:
    """Names the folder's tables in the catalog and publishes the lasting views over them."""
    tag = re.sub(r"\W", "_", source_tag(d))
    inputs = catalog.name_inputs(spark, d, f"viewing_inputs_{tag}")
    return report_views.publish_reporting_views(spark, *inputs, f"viewing_reports_{tag}")


def sessions_with_profile_as_of(spark: SparkSession, d: str) -> DataFrame:
    """Every session with its subscriber's labels as they stood when it was watched."""
    versions = refresh.history_rows(rd.load_profiles(spark, d), rd.read_profile_updates(spark, d))
    return as_of.sessions_with_profile_as_of(rd.load_sessions(spark, d), versions)


def promotion_slot_plan(spark: SparkSession, d: str) -> DataFrame:
    return promotion.promotion_slot_plan(rd.load_sessions(spark, d))


def audience_ratings(spark: SparkSession, d: str) -> DataFrame:
    return audience.audience_ratings(rd.load_sessions(spark, d))


def erase_deleted_subscribers(spark: SparkSession, d: str) -> DataFrame:
    """Publishes the cleaned table if it isn't yet, then erases whoever the change feed deletes."""
    path = f"{_base(spark, 'erasure', d)}/tables/viewing_master"
    if read_parquet_or_none(spark, path) is None:
        erasure.publish_by_viewer(*_sp(spark, d), path)
    last = refresh.latest_events(refresh.counting_events(rd.read_profile_updates(spark, d)))
    return erasure.erase_subscribers(spark, path, last.where("op = 'delete'"))


def low_day_forecast(spark: SparkSession, d: str) -> DataFrame:
    return forecast.low_day_forecast(rd.load_sessions(spark, d))


def consumption_factors(spark: SparkSession, d: str) -> DataFrame:
    return audience.consumption_factors(*_sp(spark, d))


def monthly_viewer_growth(spark: SparkSession, d: str) -> DataFrame:
    return audience.monthly_viewer_growth(rd.load_sessions(spark, d))


# -- campaigns and small tables -----------------------------------------------------

def _current(spark: SparkSession, d: str) -> DataFrame:
    return refresh.current_profiles(rd.load_profiles(spark, d), rd.read_profile_updates(spark, d))


def subscriber_360(spark: SparkSession, d: str) -> DataFrame:
    return campaigns.subscriber_360(rd.load_sessions(spark, d), _current(spark, d))


def winback_send_list(spark: SparkSession, d: str) -> DataFrame:
    return campaigns.winback_send_list(rd.load_sessions(spark, d), _current(spark, d))


def viewer_survival(spark: SparkSession, d: str) -> DataFrame:
    return campaigns.viewer_survival(*_sp(spark, d))


def demographics_cube(spark: SparkSession, d: str) -> DataFrame:
    return small_tables.demographics_cube(*_sp(spark, d))


def restated_daily_minutes(spark: SparkSession, d: str) -> DataFrame:
    return small_tables.restated_daily_minutes(rd.load_sessions(spark, d))


# -- causes and people ----------------------------------------------------------------

def daily_shortfall_causes(spark: SparkSession, d: str) -> DataFrame:
    return drivers.daily_shortfall_causes(*_sp(spark, d))


def retention_drivers(spark: SparkSession, d: str) -> DataFrame:
    return drivers.retention_drivers(rd.load_sessions(spark, d), rd.read_channel_catalog(spark, d))


def linked_subscribers(spark: SparkSession, d: str) -> DataFrame:
    return people.linked_subscribers(rd.load_profiles(spark, d))


def shareable_extract(spark: SparkSession, d: str) -> DataFrame:
    """Writes the sessions without personal data to a folder of their own, for others to take."""
    return extract.publish_extract(*_sp(spark, d), extract.extract_secret(spark), f"{_base(spark, 'extracts', d)}/{uuid.uuid4().hex}")
