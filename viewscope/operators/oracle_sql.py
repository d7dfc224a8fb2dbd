"""Independent DuckDB statements of what the queries return, used as tests of the Spark
jobs. Each runs over the raw tables registered as views under their own names
(viewing_sessions, subscriber_profiles, profile_updates, channel_catalog).

They restate the rules plainly, row by row, without the pre-aggregation and bucketing
the Spark jobs use for scale, so agreement checks those optimisations too.
"""

from __future__ import annotations

# Session rows with local time and whole minutes, then every profile row attached.
MASTER_CTE = r"""
WITH s AS (
  SELECT v.*,
    CASE WHEN regexp_full_match(recorded_at, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})')
         THEN try_strptime(recorded_at, '%m/%d/%Y %H:%M') END AS utc_ts,
    CASE WHEN regexp_full_match(duration, '(?:\d{4}-\d{2}-\d{2} )?([01]?\d|2[0-3]):([0-5]\d):[0-5]\d')
         THEN CAST(regexp_extract(duration, '^(?:\d{4}-\d{2}-\d{2} )?([01]?\d|2[0-3]):([0-5]\d):[0-5]\d$', 1) AS INTEGER) * 60
            + CAST(regexp_extract(duration, '^(?:\d{4}-\d{2}-\d{2} )?([01]?\d|2[0-3]):([0-5]\d):[0-5]\d$', 2) AS INTEGER)
    END AS duration_minutes
  FROM viewing_sessions v
),
sl AS (SELECT *, utc_ts + INTERVAL 2 HOUR AS local_ts FROM s),
m AS (
  SELECT sl.session_id, sl.user_id, sl.channel, sl.local_ts, sl.duration,
    p.age, p.gender, p.race, p.province, p.social_media_handle, p.email,
    p.name || ' ' || p.surname AS customer_name,
    CAST(sl.local_ts AS DATE) AS local_date,
    CAST(month(sl.local_ts) AS INTEGER) AS month,
    CAST(year(sl.local_ts) AS INTEGER) AS year,
    CAST(day(sl.local_ts) AS INTEGER) AS day,
    CAST(hour(sl.local_ts) AS INTEGER) AS hour_of_day,
    CAST(dayofweek(sl.local_ts) + 1 AS INTEGER) AS day_of_week,
    sl.duration_minutes,
    CASE WHEN p.social_media_handle = 'None' THEN 'No Social Media' ELSE 'Has Social Media' END AS social_media_presence,
    CASE WHEN p.email IS NULL OR p.email IN ('', 'None') THEN 'No Email' ELSE 'Has Email' END AS email_presence,
    CASE WHEN p.age BETWEEN 0 AND 12 THEN 'Kids' WHEN p.age BETWEEN 13 AND 17 THEN 'Teenagers'
         WHEN p.age BETWEEN 18 AND 29 THEN 'Youth' WHEN p.age BETWEEN 30 AND 59 THEN 'Adults'
         WHEN p.age >= 60 THEN 'Pensioners' ELSE 'Unknown Age' END AS age_group,
    CASE WHEN p.gender = 'male' THEN 'Male' WHEN p.gender = 'female' THEN 'Female' ELSE 'Unknown Gender' END AS gender_cleaned,
    CASE WHEN p.race = 'white' THEN 'White' WHEN p.race = 'black' THEN 'Black'
         WHEN p.race = 'coloured' THEN 'Coloured' ELSE 'Unknown Race' END AS race_cleaned,
    CASE WHEN p.province IS NULL OR p.province = 'None' THEN 'Unknown Province' ELSE p.province END AS province_cleaned,
    CASE WHEN p.user_id IS NULL THEN 'orphan'
         WHEN coalesce(p.name IN ('', 'None'), true) AND coalesce(p.surname IN ('', 'None'), true) THEN 'ghost'
         ELSE 'complete' END AS status
  FROM sl LEFT JOIN subscriber_profiles p ON sl.user_id = p.user_id
)
"""

VIEWING_MASTER = MASTER_CTE + """
SELECT session_id, user_id, channel, local_ts, duration, age, gender, race, province, social_media_handle,
  email, customer_name, local_date, month, year, day, hour_of_day, day_of_week, duration_minutes,
  social_media_presence, email_presence, age_group, gender_cleaned, race_cleaned, province_cleaned
FROM m
"""


def _grouped(keys: str, measures: str, where: str = "") -> str:
    return MASTER_CTE + f"SELECT {keys}, {measures} FROM m {where} GROUP BY {keys}"


SUBSCRIBERS = "CAST(count(DISTINCT user_id) AS BIGINT) AS subscribers"
SESSIONS = "CAST(count(*) AS BIGINT) AS sessions"
MINUTES = "CAST(sum(duration_minutes) AS BIGINT) AS minutes"
KNOWN = "WHERE province_cleaned <> 'Unknown Province'"

SUBSCRIBERS_BY_GENDER = _grouped("gender_cleaned", SUBSCRIBERS)
SESSIONS_BY_GENDER = _grouped("gender_cleaned", SESSIONS)
SUBSCRIBERS_BY_AGE_GROUP = _grouped("age_group", SUBSCRIBERS)
SESSIONS_BY_AGE_GROUP = _grouped("age_group", SESSIONS)
SUBSCRIBERS_BY_PROVINCE = _grouped("province_cleaned", SUBSCRIBERS, KNOWN)
SUBSCRIBERS_BY_RACE = _grouped("race_cleaned", SUBSCRIBERS)
MINUTES_BY_HOUR = _grouped("hour_of_day", MINUTES)
MINUTES_BY_CHANNEL = _grouped("channel", MINUTES)
USAGE_BY_WEEKDAY = _grouped("day_of_week", f"{SESSIONS}, {MINUTES}")
USAGE_BY_MONTH = _grouped("year, month", f"{SESSIONS}, {MINUTES}")
CHANNEL_SESSIONS_BY_AGE_GROUP = _grouped("age_group, channel", SESSIONS)
CHANNEL_SESSIONS_BY_GENDER = _grouped("gender_cleaned, channel", SESSIONS)
MINUTES_BY_PROVINCE = _grouped("province_cleaned", MINUTES, KNOWN)
LOWEST_CONSUMPTION_DAYS = MASTER_CTE + """
SELECT local_date, minutes FROM (
  SELECT local_date, CAST(sum(duration_minutes) AS BIGINT) AS minutes FROM m GROUP BY local_date)
ORDER BY minutes ASC NULLS FIRST, local_date ASC NULLS FIRST LIMIT 10
"""

JOIN_AUDIT = """
WITH k AS (SELECT user_id, count(*) AS n FROM subscriber_profiles WHERE user_id IS NOT NULL GROUP BY user_id),
j AS (SELECT v.user_id, k.n FROM viewing_sessions v LEFT JOIN k ON v.user_id = k.user_id)
SELECT CAST(count(*) AS BIGINT) AS session_rows,
  CAST(coalesce(sum(coalesce(n, 1)), 0) AS BIGINT) AS joined_rows,
  CAST(count(*) FILTER (WHERE n IS NULL) AS BIGINT) AS orphan_sessions,
  (SELECT CAST(count(*) AS BIGINT) FROM k WHERE n > 1) AS duplicated_profile_keys,
  count(*) = coalesce(sum(coalesce(n, 1)), 0) AS counts_agree
FROM j
"""

JOINED_ROW_COUNT = """
SELECT CAST(count(*) AS BIGINT) AS total_records
FROM viewing_sessions v LEFT JOIN subscriber_profiles p ON v.user_id = p.user_id
"""

DUPLICATE_COLUMN_CHECK = """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE user_id IS DISTINCT FROM user_id_copy) AS BIGINT) AS differing_rows,
  count(*) FILTER (WHERE user_id IS DISTINCT FROM user_id_copy) = 0 AS identical
FROM viewing_sessions
"""

FORMAT_AUDIT = MASTER_CTE + """
SELECT 'recorded_at' AS field,
  CAST(count(*) FILTER (WHERE utc_ts IS NOT NULL) AS BIGINT) AS valid_count,
  CAST(count(*) FILTER (WHERE recorded_at IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE recorded_at IS NOT NULL AND utc_ts IS NULL) AS BIGINT) AS invalid_count
FROM s
UNION ALL
SELECT 'duration',
  CAST(count(*) FILTER (WHERE duration_minutes IS NOT NULL) AS BIGINT),
  CAST(count(*) FILTER (WHERE duration IS NULL) AS BIGINT),
  CAST(count(*) FILTER (WHERE duration IS NOT NULL AND duration_minutes IS NULL) AS BIGINT)
FROM s
"""

CHANNEL_NAME_VARIANTS = r"""
WITH v AS (
  SELECT lower(trim(regexp_replace(channel, '\s+', ' ', 'g'))) AS normalized_channel, channel
  FROM viewing_sessions WHERE channel IS NOT NULL),
c AS (SELECT DISTINCT lower(trim(regexp_replace(channel, '\s+', ' ', 'g'))) AS normalized_channel FROM channel_catalog)
SELECT normalized_channel, list_sort(list(DISTINCT channel)) AS variants, CAST(count(*) AS BIGINT) AS sessions,
  normalized_channel IN (SELECT normalized_channel FROM c) AS in_catalog
FROM v GROUP BY normalized_channel
"""

PROVINCE_VALUE_AUDIT = r"""
WITH std(name) AS (VALUES ('Eastern Cape'), ('Free State'), ('Gauteng'), ('KwaZulu-Natal'), ('Limpopo'),
  ('Mpumalanga'), ('Northern Cape'), ('North West'), ('Western Cape')),
vals AS (SELECT province, CAST(count(*) AS BIGINT) AS profile_rows FROM subscriber_profiles GROUP BY province)
SELECT province, profile_rows,
  coalesce(province IN (SELECT name FROM std), false) AS is_standard,
  (SELECT name FROM std WHERE regexp_replace(lower(name), '[^[:alpha:]]', '', 'g')
                             = regexp_replace(lower(province), '[^[:alpha:]]', '', 'g')) AS suggested
FROM vals
"""

DUPLICATE_SESSION_REPORT = """
SELECT session_id, CAST(count(*) AS BIGINT) AS copies,
  CAST(count(DISTINCT (user_id, channel, recorded_at, duration, user_id_copy, loaded_at)) AS BIGINT) AS versions,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM viewing_sessions GROUP BY session_id HAVING count(*) > 1
"""

ORPHAN_USER_IDS = MASTER_CTE + """
SELECT user_id, CAST(count(*) AS BIGINT) AS sessions, CAST(sum(duration_minutes) AS BIGINT) AS minutes
FROM s WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM subscriber_profiles WHERE user_id IS NOT NULL)
GROUP BY user_id
"""

GHOST_PROFILES = """
SELECT p.user_id, p.age,
  CAST((SELECT count(*) FROM viewing_sessions v WHERE v.user_id = p.user_id) AS BIGINT) AS sessions
FROM subscriber_profiles p
WHERE coalesce(p.name IN ('', 'None'), true) AND coalesce(p.surname IN ('', 'None'), true)
"""

INACTIVE_SUBSCRIBERS = """
SELECT user_id, CAST(count(*) AS BIGINT) AS profile_rows,
  bool_or(email IS NOT NULL AND email NOT IN ('', 'None')) AS reachable_by_email
FROM subscriber_profiles
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM viewing_sessions WHERE user_id IS NOT NULL)
GROUP BY user_id
"""

LOAD_SESSIONS = "SELECT session_id, user_id, channel, recorded_at, duration, loaded_at FROM viewing_sessions"
LOAD_PROFILES = """
SELECT user_id, name, surname, email, gender, race, age, province, social_media_handle FROM subscriber_profiles
"""

SESSIONS_WITH_PROFILES = """
SELECT v.session_id, v.user_id, v.channel, v.recorded_at, v.duration, v.user_id_copy, v.loaded_at,
  p.name, p.surname, p.email, p.gender, p.race, p.age, p.province, p.social_media_handle
FROM viewing_sessions v LEFT JOIN subscriber_profiles p ON v.user_id = p.user_id
"""

DISTINCT_PROVINCES = """
SELECT DISTINCT p.province FROM viewing_sessions v LEFT JOIN subscriber_profiles p ON v.user_id = p.user_id
"""

DISTINCT_CHANNELS = "SELECT DISTINCT channel FROM viewing_sessions"

CUSTOMER_NAMES = """
SELECT v.session_id, v.user_id, p.name || ' ' || p.surname AS customer_name
FROM viewing_sessions v LEFT JOIN subscriber_profiles p ON v.user_id = p.user_id
"""

SESSIONS_AT_LEAST = MASTER_CTE + """
SELECT session_id, user_id, channel, local_ts, duration_minutes FROM m WHERE duration_minutes >= 1
"""

AVERAGE_SESSION_MINUTES = MASTER_CTE + """
SELECT 'age_group' AS dimension, age_group AS segment, CAST(count(*) AS BIGINT) AS sessions,
  avg(duration_minutes) AS avg_minutes FROM m GROUP BY age_group
UNION ALL
SELECT 'channel', channel, CAST(count(*) AS BIGINT), avg(duration_minutes) FROM m GROUP BY channel
"""

_GENRE_CTE = MASTER_CTE.rstrip() + """,
cat AS (SELECT lower(trim(channel)) AS k, min(genre) AS genre, bool_or(premium) AS premium
        FROM channel_catalog GROUP BY lower(trim(channel))),
g AS (SELECT m.*, coalesce(cat.genre, 'Other') AS genre, coalesce(cat.premium, false) AS premium
      FROM m LEFT JOIN cat ON lower(trim(m.channel)) = cat.k)
"""

USAGE_BY_GENRE = _GENRE_CTE + """
SELECT genre, CAST(count(*) AS BIGINT) AS sessions, CAST(count(DISTINCT user_id) AS BIGINT) AS subscribers,
  CAST(sum(duration_minutes) AS BIGINT) AS minutes FROM g GROUP BY genre
"""

GENRE_MIX_BY_AGE_GROUP = _GENRE_CTE + """
SELECT age_group, genre, minutes,
  CASE WHEN sum(minutes) OVER (PARTITION BY age_group) <> 0
       THEN minutes / sum(minutes) OVER (PARTITION BY age_group) END AS share
FROM (SELECT age_group, genre, CAST(sum(duration_minutes) AS BIGINT) AS minutes FROM g GROUP BY age_group, genre)
"""

PREMIUM_CHANNEL_UPTAKE = _GENRE_CTE + """
SELECT province_cleaned, CAST(count(DISTINCT user_id) AS BIGINT) AS viewers,
  CAST(count(DISTINCT CASE WHEN premium THEN user_id END) AS BIGINT) AS premium_viewers,
  CAST(coalesce(sum(CASE WHEN premium THEN duration_minutes END), 0) AS BIGINT) AS premium_minutes
FROM g GROUP BY province_cleaned
"""

WEEKDAY_HOUR_HEATMAP = _grouped("day_of_week, hour_of_day", f"{SESSIONS}, {MINUTES}", "WHERE local_ts IS NOT NULL")

DAILY_ACTIVE_VIEWERS = MASTER_CTE + """
SELECT CAST(local_ts AS DATE) AS local_date, CAST(count(DISTINCT user_id) AS BIGINT) AS viewers,
  CAST(count(*) AS BIGINT) AS sessions, CAST(sum(duration_minutes) AS BIGINT) AS minutes
FROM sl WHERE local_ts IS NOT NULL GROUP BY 1
"""

ROLLING_7DAY_ACTIVE_VIEWERS = MASTER_CTE.rstrip() + """,
d AS (SELECT DISTINCT user_id, CAST(local_ts AS DATE) AS dt FROM sl WHERE local_ts IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS local_date FROM d)
SELECT cal.local_date,
  CAST((SELECT count(DISTINCT user_id) FROM d WHERE d.dt BETWEEN cal.local_date - 6 AND cal.local_date) AS BIGINT) AS viewers_7d
FROM cal
"""

PROFILE_COVERAGE = _grouped("status", f"{SESSIONS}, {SUBSCRIBERS}, {MINUTES}")

_SEGMENTS = """
  SELECT 'gender' AS dimension, gender_cleaned AS segment, user_id FROM m {w}
  UNION ALL SELECT 'age_group', age_group, user_id FROM m {w}
  UNION ALL SELECT 'race', race_cleaned, user_id FROM m {w}
  UNION ALL SELECT 'province', province_cleaned, user_id FROM m {w}
"""

DEMOGRAPHICS_WITHOUT_GHOSTS = MASTER_CTE + f"""
SELECT dimension, segment, CAST(count(DISTINCT user_id) AS BIGINT) AS subscribers, CAST(count(*) AS BIGINT) AS sessions
FROM ({_SEGMENTS.format(w="WHERE status = 'complete'")}) GROUP BY dimension, segment
"""

ENGAGEMENT_GAP = MASTER_CTE + f"""
SELECT dimension, segment, subscribers, sessions,
  CASE WHEN tu <> 0 THEN subscribers / tu END AS subscriber_share,
  CASE WHEN tr <> 0 THEN sessions / tr END AS session_share,
  CASE WHEN tr <> 0 THEN sessions / tr END - CASE WHEN tu <> 0 THEN subscribers / tu END AS share_gap
FROM (
  SELECT dimension, segment, CAST(count(DISTINCT user_id) AS BIGINT) AS subscribers, CAST(count(*) AS BIGINT) AS sessions,
    (SELECT count(DISTINCT user_id) FROM m) AS tu, (SELECT count(*) FROM m) AS tr
  FROM ({_SEGMENTS.format(w="")}) GROUP BY dimension, segment)
"""

CAMPAIGN_REACH = MASTER_CTE + """
SELECT age_group, reach, CAST(count(DISTINCT user_id) AS BIGINT) AS subscribers FROM (
  SELECT age_group, user_id,
    CASE WHEN email_presence = 'Has Email' AND coalesce(social_media_handle NOT IN ('', 'None'), false) THEN 'both'
         WHEN email_presence = 'Has Email' THEN 'email_only'
         WHEN coalesce(social_media_handle NOT IN ('', 'None'), false) THEN 'social_only'
         ELSE 'neither' END AS reach
  FROM m WHERE user_id IS NOT NULL)
GROUP BY age_group, reach
"""

MONTHLY_CHANNEL_SHARE = MASTER_CTE + """
SELECT year, month, channel, minutes,
  CASE WHEN sum(minutes) OVER (PARTITION BY year, month) <> 0
       THEN minutes / sum(minutes) OVER (PARTITION BY year, month) END AS share
FROM (SELECT CAST(year(local_ts) AS INTEGER) AS year, CAST(month(local_ts) AS INTEGER) AS month, channel,
        CAST(sum(duration_minutes) AS BIGINT) AS minutes
      FROM sl WHERE local_ts IS NOT NULL GROUP BY 1, 2, 3)
"""

CHANNEL_GROWTH_MONTH_OVER_MONTH = MASTER_CTE.rstrip() + """,
mm AS (SELECT channel, CAST(year(local_ts) AS INTEGER) AS year, CAST(month(local_ts) AS INTEGER) AS month,
         CAST(coalesce(sum(duration_minutes), 0) AS BIGINT) AS minutes,
         year(local_ts) * 12 + month(local_ts) - 1 AS idx
       FROM sl WHERE local_ts IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2, 3, 5),
first_idx AS (SELECT min(year(local_ts) * 12 + month(local_ts) - 1) AS f FROM sl WHERE local_ts IS NOT NULL)
SELECT a.channel, a.year, a.month, a.minutes,
  CAST(CASE WHEN a.idx - 1 < (SELECT f FROM first_idx) THEN NULL ELSE coalesce(b.minutes, 0) END AS BIGINT) AS prev_minutes,
  CASE WHEN a.idx - 1 >= (SELECT f FROM first_idx) AND coalesce(b.minutes, 0) <> 0
       THEN (a.minutes - b.minutes) / b.minutes END AS growth
FROM mm a LEFT JOIN mm b ON a.channel = b.channel AND b.idx = a.idx - 1
"""

MINUTES_PERCENTILES_BY_AGE_GROUP = MASTER_CTE + """
SELECT age_group, CAST(count(*) AS BIGINT) AS n,
  CAST(quantile_disc(duration_minutes, 0.5) AS INTEGER) AS p50,
  CAST(quantile_disc(duration_minutes, 0.9) AS INTEGER) AS p90,
  max(duration_minutes) AS max_minutes
FROM m WHERE duration_minutes IS NOT NULL GROUP BY age_group
"""

LATE_ARRIVAL_REPORT = MASTER_CTE + """
SELECT CAST(local_ts AS DATE) AS local_date, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(utc_ts) > 3600000000) AS BIGINT) AS late_over_1h,
  CAST(count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(utc_ts) > 86400000000) AS BIGINT) AS late_over_24h,
  CAST(floor(max(epoch_us(loaded_at) - epoch_us(utc_ts)) / 60000000) AS BIGINT) AS max_delay_minutes
FROM sl WHERE utc_ts IS NOT NULL GROUP BY 1
"""

VIEWER_CHANNEL_DIVERSITY = MASTER_CTE + """
SELECT user_id, CAST(count(*) AS BIGINT) AS sessions, CAST(count(DISTINCT channel) AS BIGINT) AS distinct_channels,
  CAST(sum(duration_minutes) AS BIGINT) AS minutes
FROM s WHERE user_id IS NOT NULL GROUP BY user_id
"""

LAPSED_VIEWERS = MASTER_CTE.rstrip() + """,
u AS (SELECT user_id, max(CAST(local_ts AS DATE)) AS last_date, count(*) AS sessions,
        sum(duration_minutes) AS minutes
      FROM sl WHERE user_id IS NOT NULL AND local_ts IS NOT NULL GROUP BY user_id)
SELECT user_id, last_date, CAST((SELECT max(last_date) FROM u) - last_date AS INTEGER) AS days_since,
  CAST(sessions AS BIGINT) AS sessions, CAST(minutes AS BIGINT) AS minutes
FROM u WHERE (SELECT max(last_date) FROM u) - last_date > 30
"""

WEEKLY_RETENTION_COHORTS = MASTER_CTE.rstrip() + """,
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(local_ts AS DATE)) AS DATE) AS wk
      FROM sl WHERE user_id IS NOT NULL AND local_ts IS NOT NULL),
c AS (SELECT user_id, min(wk) AS cohort_week FROM w GROUP BY user_id),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week),
grid AS (SELECT cohort_week, cohort_size,
           CAST(unnest(range(0, CAST(((SELECT max(wk) FROM w) - cohort_week) / 7 AS BIGINT) + 1)) AS INTEGER) AS week_offset
         FROM sz),
act AS (SELECT c.cohort_week, CAST((w.wk - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active
        FROM w JOIN c USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_week, g.week_offset, CAST(g.cohort_size AS BIGINT) AS cohort_size,
  CAST(coalesce(a.active, 0) AS BIGINT) AS active_viewers, coalesce(a.active, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN act a ON a.cohort_week = g.cohort_week AND a.week_offset = g.week_offset
"""

RFM_SEGMENTS = MASTER_CTE.rstrip() + """,
u AS (SELECT user_id, max(CAST(local_ts AS DATE)) AS last_date, count(*) AS frequency,
        coalesce(sum(duration_minutes), 0) AS minutes
      FROM sl WHERE user_id IS NOT NULL AND local_ts IS NOT NULL GROUP BY user_id),
r AS (SELECT user_id, CAST((SELECT max(last_date) FROM u) - last_date AS INTEGER) AS recency_days, frequency, minutes FROM u),
n AS (SELECT count(*) AS n FROM r)
SELECT a.user_id, a.recency_days, CAST(a.frequency AS BIGINT) AS frequency, CAST(a.minutes AS BIGINT) AS minutes,
  CAST(1 + (5 * (SELECT count(*) FROM r b WHERE b.recency_days > a.recency_days)) // (SELECT n FROM n) AS INTEGER) AS r_score,
  CAST(1 + (5 * (SELECT count(*) FROM r b WHERE b.frequency < a.frequency)) // (SELECT n FROM n) AS INTEGER) AS f_score,
  CAST(1 + (5 * (SELECT count(*) FROM r b WHERE b.minutes < a.minutes)) // (SELECT n FROM n) AS INTEGER) AS m_score
FROM r a
"""

HEAVY_VIEWER_SHARE = MASTER_CTE.rstrip() + """,
u AS (SELECT user_id, coalesce(sum(coalesce(duration_minutes, 0)), 0) AS minutes FROM s
      WHERE user_id IS NOT NULL GROUP BY user_id),
ranked AS (SELECT minutes, row_number() OVER (ORDER BY minutes DESC) AS rn FROM u),
cuts AS (SELECT p AS top_percent, CAST(ceil((SELECT count(*) FROM u) * p / 100.0) AS BIGINT) AS viewers
         FROM (VALUES (1), (10), (20)) t(p))
SELECT CAST(top_percent AS INTEGER) AS top_percent, viewers,
  CAST((SELECT coalesce(sum(minutes), 0) FROM ranked WHERE rn <= viewers) AS BIGINT) AS minutes,
  CASE WHEN (SELECT sum(minutes) FROM u) <> 0
       THEN (SELECT coalesce(sum(minutes), 0) FROM ranked WHERE rn <= viewers) / (SELECT sum(minutes) FROM u) END AS minutes_share
FROM cuts
"""

CHANNEL_CO_VIEWING = """
WITH uc AS (SELECT DISTINCT user_id, channel FROM viewing_sessions WHERE user_id IS NOT NULL AND channel IS NOT NULL),
reach AS (SELECT channel, count(*) AS n FROM uc GROUP BY channel),
pairs AS (SELECT a.channel AS channel_a, b.channel AS channel_b, count(*) AS shared
          FROM uc a JOIN uc b ON a.user_id = b.user_id AND a.channel < b.channel GROUP BY 1, 2)
SELECT channel_a, channel_b, CAST(shared AS BIGINT) AS shared_viewers,
  shared / (ra.n + rb.n - shared) AS jaccard
FROM pairs JOIN reach ra ON ra.channel = channel_a JOIN reach rb ON rb.channel = channel_b
"""

CHANNEL_SIMILARITY = MASTER_CTE.rstrip() + """,
uc AS (SELECT user_id, channel, sum(duration_minutes) AS w FROM s
       WHERE user_id IS NOT NULL AND channel IS NOT NULL AND duration_minutes IS NOT NULL GROUP BY 1, 2),
norms AS (SELECT channel, sqrt(sum(w * w)) AS nrm FROM uc GROUP BY channel),
dots AS (SELECT a.channel AS channel_a, b.channel AS channel_b, sum(a.w * b.w) AS dot
         FROM uc a JOIN uc b ON a.user_id = b.user_id AND a.channel < b.channel GROUP BY 1, 2)
SELECT channel_a, channel_b, dot / (na.nrm * nb.nrm) AS similarity
FROM dots JOIN norms na ON na.channel = channel_a JOIN norms nb ON nb.channel = channel_b
WHERE na.nrm > 0 AND nb.nrm > 0 AND dot / (na.nrm * nb.nrm) > 0
"""

_DEDUPED = """
dd AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY loaded_at DESC NULLS LAST, duration DESC NULLS LAST,
    recorded_at DESC NULLS LAST, channel DESC NULLS LAST, user_id DESC NULLS LAST, user_id_copy DESC NULLS LAST) AS rn
  FROM sl) WHERE rn = 1)
"""

VIEWING_VISITS = MASTER_CTE.rstrip() + "," + _DEDUPED + """,
iv AS (SELECT session_id, user_id, local_ts AS st, local_ts + to_minutes(CAST(coalesce(duration_minutes, 0) AS BIGINT)) AS en,
         duration_minutes
       FROM dd WHERE user_id IS NOT NULL AND local_ts IS NOT NULL),
flag AS (SELECT *, CASE WHEN max(en) OVER (PARTITION BY user_id ORDER BY st, session_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                          OR st - INTERVAL 30 MINUTE > max(en) OVER (PARTITION BY user_id ORDER BY st, session_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 1 ELSE 0 END AS opens FROM iv),
num AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY st, session_id ROWS UNBOUNDED PRECEDING) AS visit FROM flag)
SELECT user_id, min(st) AS visit_start, max(en) AS visit_end, CAST(count(*) AS BIGINT) AS sessions,
  CAST(sum(duration_minutes) AS BIGINT) AS minutes
FROM num GROUP BY user_id, visit
"""

SHARED_ACCOUNT_SIGNALS = MASTER_CTE.rstrip() + "," + _DEDUPED + """,
iv AS (SELECT session_id, user_id, local_ts AS st, local_ts + to_minutes(CAST(duration_minutes AS BIGINT)) AS en
       FROM dd WHERE user_id IS NOT NULL AND local_ts IS NOT NULL AND duration_minutes > 0),
pairs AS (SELECT a.user_id, count(*) AS n FROM iv a JOIN iv b
            ON a.user_id = b.user_id AND a.session_id < b.session_id AND a.st < b.en AND b.st < a.en GROUP BY 1),
conc AS (SELECT a.user_id, max(c) AS mx FROM (
           SELECT a.user_id, a.session_id, count(*) AS c FROM iv a JOIN iv b
             ON a.user_id = b.user_id AND b.st <= a.st AND a.st < b.en GROUP BY 1, 2) a GROUP BY 1),
cnt AS (SELECT user_id, count(*) AS sessions FROM iv GROUP BY 1)
SELECT p.user_id, CAST(c.sessions AS BIGINT) AS sessions, CAST(p.n AS BIGINT) AS overlapping_pairs,
  CAST(k.mx AS BIGINT) AS max_concurrent
FROM pairs p JOIN cnt c USING (user_id) JOIN conc k USING (user_id)
"""

CHANNEL_TRANSITIONS = MASTER_CTE.rstrip() + "," + _DEDUPED + """,
t AS (SELECT lag(channel) OVER (PARTITION BY user_id ORDER BY local_ts, session_id) AS from_channel, channel AS to_channel
      FROM dd WHERE user_id IS NOT NULL AND channel IS NOT NULL AND local_ts IS NOT NULL),
c AS (SELECT from_channel, to_channel, count(*) AS transitions FROM t WHERE from_channel IS NOT NULL GROUP BY 1, 2)
SELECT from_channel, to_channel, CAST(transitions AS BIGINT) AS transitions,
  transitions / sum(transitions) OVER (PARTITION BY from_channel) AS share
FROM c
"""

SESSION_QUARANTINE = MASTER_CTE + r"""
SELECT session_id, user_id, channel, recorded_at, duration, user_id_copy, loaded_at,
  CASE WHEN user_id IS NULL THEN 'missing_user'
       WHEN user_id_copy IS NULL OR user_id_copy <> user_id THEN 'user_copy_mismatch'
       WHEN channel IS NULL OR regexp_replace(channel, '\s', '', 'g') = '' THEN 'missing_channel'
       WHEN utc_ts IS NULL THEN 'bad_recorded_at'
       WHEN duration_minutes IS NULL THEN 'bad_duration' END AS reject_reason
FROM s
"""

PROFILE_VALIDATION = """
WITH d AS (SELECT user_id FROM subscriber_profiles WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)
SELECT user_id, list_filter([
    CASE WHEN user_id IN (SELECT user_id FROM d) THEN 'duplicate_user_id' END,
    CASE WHEN coalesce(name IN ('', 'None'), true) AND coalesce(surname IN ('', 'None'), true) THEN 'ghost' END,
    CASE WHEN age IS NULL OR age <= 0 THEN 'suspect_age' END,
    CASE WHEN coalesce(province NOT IN ('Eastern Cape', 'Free State', 'Gauteng', 'KwaZulu-Natal', 'Limpopo',
      'Mpumalanga', 'Northern Cape', 'North West', 'Western Cape'), true) THEN 'nonstandard_province' END
  ], lambda x: x IS NOT NULL) AS issues
FROM subscriber_profiles
"""

_EVENTS = """
ev AS (SELECT DISTINCT ON (update_id) * FROM profile_updates WHERE op IN ('upsert', 'delete')),
win AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) AS rn FROM ev) WHERE rn = 1)
"""

APPLY_PROFILE_UPDATES = "WITH " + _EVENTS + """
SELECT user_id, name, surname, email, gender, race, age, province, social_media_handle
FROM subscriber_profiles WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM win)
UNION ALL
SELECT user_id, name, surname, email, gender, race, age, province, social_media_handle FROM win WHERE op = 'upsert'
"""

PROFILE_HISTORY = "WITH " + _EVENTS + """,
first_ev AS (SELECT user_id, min(changed_at) AS f FROM ev GROUP BY user_id)
SELECT user_id, update_id, changed_at AS valid_from,
  lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at, update_id) AS valid_to,
  lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at, update_id) IS NULL AS is_current,
  op = 'delete' AS is_deleted,
  CASE WHEN op = 'upsert' THEN name END AS name, CASE WHEN op = 'upsert' THEN surname END AS surname,
  CASE WHEN op = 'upsert' THEN email END AS email, CASE WHEN op = 'upsert' THEN gender END AS gender,
  CASE WHEN op = 'upsert' THEN race END AS race, CASE WHEN op = 'upsert' THEN age END AS age,
  CASE WHEN op = 'upsert' THEN province END AS province,
  CASE WHEN op = 'upsert' THEN social_media_handle END AS social_media_handle
FROM ev
UNION ALL
SELECT p.user_id, NULL, NULL, f.f, f.f IS NULL, false, p.name, p.surname, p.email, p.gender, p.race, p.age,
  p.province, p.social_media_handle
FROM subscriber_profiles p LEFT JOIN first_ev f ON p.user_id = f.user_id
"""

LATE_TOLERANT_HOURLY_MINUTES = MASTER_CTE + """
SELECT date_trunc('hour', local_ts) AS window_start,
  CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS sessions,
  CAST(sum(duration_minutes) FILTER (WHERE ok) AS BIGINT) AS minutes,
  CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS dropped_rows
FROM (SELECT *, epoch_us(loaded_at) <= epoch_us(date_trunc('hour', utc_ts)) + 3600000000 + 6 * 3600000000 AS ok
      FROM sl WHERE utc_ts IS NOT NULL)
GROUP BY 1
"""


LOCAL_TIMESTAMPS = MASTER_CTE + "SELECT session_id, recorded_at, local_ts FROM sl"
CALENDAR_PARTS = MASTER_CTE + """
SELECT session_id, local_ts, CAST(local_ts AS DATE) AS local_date, CAST(month(local_ts) AS INTEGER) AS month,
  CAST(year(local_ts) AS INTEGER) AS year, CAST(day(local_ts) AS INTEGER) AS day,
  CAST(hour(local_ts) AS INTEGER) AS hour_of_day, CAST(dayofweek(local_ts) + 1 AS INTEGER) AS day_of_week
FROM sl
"""
DURATION_MINUTES = MASTER_CTE + "SELECT session_id, duration, duration_minutes FROM s"


def _label_sql(raw: str, label: str) -> str:
    return MASTER_CTE + f"SELECT session_id, user_id, {raw}, {label} FROM m"


SOCIAL_PRESENCE = _label_sql("social_media_handle", "social_media_presence")
EMAIL_PRESENCE = _label_sql("email", "email_presence")
AGE_BANDS = _label_sql("age", "age_group")
GENDER_LABELS = _label_sql("gender", "gender_cleaned")
RACE_LABELS = _label_sql("race", "race_cleaned")
PROVINCE_LABELS = _label_sql("province", "province_cleaned")
KNOWN_PROVINCE_SESSIONS = VIEWING_MASTER + " WHERE province_cleaned <> 'Unknown Province'"
USAGE_BY_CHANNEL_GROUP = USAGE_BY_GENRE.replace("SELECT genre,", "SELECT genre AS channel_group,")

CHANNEL_REACH_BY_PROVINCE = MASTER_CTE.rstrip() + """,
r AS (SELECT province_cleaned, channel, count(DISTINCT user_id) AS viewers, count(*) AS sessions
      FROM m GROUP BY province_cleaned, channel),
t AS (SELECT province_cleaned, count(DISTINCT user_id) AS province_viewers FROM m GROUP BY province_cleaned)
SELECT r.province_cleaned, r.channel, CAST(viewers AS BIGINT) AS viewers, CAST(sessions AS BIGINT) AS sessions,
  CAST(province_viewers AS BIGINT) AS province_viewers,
  CASE WHEN province_viewers <> 0 THEN viewers / province_viewers END AS viewer_share
FROM r JOIN t ON r.province_cleaned = t.province_cleaned
"""

SESSION_LENGTH_BANDS = MASTER_CTE.rstrip() + """,
b AS (SELECT channel, duration_minutes,
        CASE WHEN duration_minutes IS NULL THEN 'unknown' WHEN duration_minutes < 1 THEN 'under 1'
             WHEN duration_minutes < 15 THEN '1-15' WHEN duration_minutes < 60 THEN '15-60' ELSE '60+' END AS length_band,
        CASE WHEN duration_minutes IS NULL THEN NULL WHEN duration_minutes < 1 THEN 0
             WHEN duration_minutes < 15 THEN 1 WHEN duration_minutes < 60 THEN 15 ELSE 60 END AS band_start
      FROM s)
SELECT channel, length_band, band_start, CAST(count(*) AS BIGINT) AS sessions,
  CAST(sum(duration_minutes) AS BIGINT) AS minutes,
  count(*) / sum(count(*)) OVER (PARTITION BY channel) AS session_share
FROM b GROUP BY channel, length_band, band_start
"""

CHANNEL_DAYPART_MIX = MASTER_CTE.rstrip() + """,
b AS (SELECT channel, duration_minutes,
        CASE WHEN hour(local_ts) IS NULL THEN 'unknown' WHEN hour(local_ts) < 6 THEN 'night'
             WHEN hour(local_ts) < 12 THEN 'morning' WHEN hour(local_ts) < 18 THEN 'afternoon' ELSE 'evening' END AS daypart,
        CASE WHEN hour(local_ts) IS NULL THEN NULL WHEN hour(local_ts) < 6 THEN 0
             WHEN hour(local_ts) < 12 THEN 6 WHEN hour(local_ts) < 18 THEN 12 ELSE 18 END AS part_start
      FROM sl)
SELECT channel, daypart, part_start, CAST(count(*) AS BIGINT) AS sessions,
  CAST(sum(duration_minutes) AS BIGINT) AS minutes,
  CASE WHEN sum(sum(duration_minutes)) OVER (PARTITION BY channel) <> 0
       THEN sum(duration_minutes) / sum(sum(duration_minutes)) OVER (PARTITION BY channel) END AS minutes_share
FROM b GROUP BY channel, daypart, part_start
"""

AUDIENCE_RATINGS = MASTER_CTE + r"""
, last AS (SELECT session_id, max(loaded_at) AS loaded_at FROM viewing_sessions GROUP BY session_id),
w AS (
  SELECT DISTINCT user_id, lower(trim(regexp_replace(channel, '\s+', ' ', 'g'))) AS normalized_channel,
    unnest(generate_series(local_ts, local_ts + to_minutes(duration_minutes - 1), INTERVAL 1 MINUTE)) AS minute
  FROM sl JOIN last USING (session_id, loaded_at)
  WHERE user_id IS NOT NULL AND regexp_replace(channel, '\s+', '', 'g') <> '' AND local_ts IS NOT NULL AND duration_minutes > 0),
h AS (SELECT normalized_channel, date_trunc('hour', minute) AS t, count(*) AS n, count(DISTINCT user_id) AS reach FROM w GROUP BY ALL)
SELECT normalized_channel, CAST(t AS DATE) AS local_date, CAST(hour(t) AS INTEGER) AS hour_of_day, CAST(n AS BIGINT) AS viewer_minutes,
  n / 60 AS average_audience, CAST(reach AS BIGINT) AS reach, n / sum(n) OVER (PARTITION BY t) AS share
FROM h
"""

MONTHLY_VIEWER_GROWTH = MASTER_CTE + """
, a AS (SELECT DISTINCT user_id, year(local_ts) * 12 + month(local_ts) - 1 AS mon FROM sl WHERE user_id IS NOT NULL AND local_ts IS NOT NULL),
c AS (SELECT unnest(generate_series((SELECT min(mon) FROM a), (SELECT max(mon) FROM a))) AS mon),
t AS (
  SELECT mon, count(*) AS active,
    count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM a b WHERE b.mon < a.mon)) AS fresh,
    count(*) FILTER (WHERE user_id IN (SELECT user_id FROM a b WHERE b.mon = a.mon - 1)) AS retained
  FROM a GROUP BY mon),
l AS (SELECT mon + 1 AS mon, count(*) AS lost FROM a WHERE user_id NOT IN (SELECT user_id FROM a b WHERE b.mon = a.mon + 1) GROUP BY mon)
SELECT CAST(c.mon // 12 AS INTEGER) AS year, CAST(c.mon % 12 + 1 AS INTEGER) AS month, coalesce(active, 0), coalesce(fresh, 0), coalesce(retained, 0),
  coalesce(active - fresh - retained, 0), coalesce(lost, 0)
FROM c LEFT JOIN t ON t.mon = c.mon LEFT JOIN l ON l.mon = c.mon
"""

_FACTORS = ("age_group", "gender_cleaned", "race_cleaned", "province_cleaned", "channel", "hour_of_day", "day_of_week", "year_month")
CONSUMPTION_FACTORS = (
    MASTER_CTE
    + ", d AS (SELECT *, year * 100 + month AS year_month, avg(duration_minutes) OVER () AS overall FROM m WHERE duration_minutes IS NOT NULL),\nu AS ("
    + " UNION ALL ".join(f"SELECT '{f}' AS factor, CAST({f} AS VARCHAR) AS value, duration_minutes, overall FROM d" for f in _FACTORS)
    + """),
g AS (SELECT factor, value, count(*) AS n, avg(duration_minutes) AS mean, any_value(overall) AS overall FROM u GROUP BY factor, value)
SELECT factor, CAST(count(*) AS BIGINT) AS group_count, min(mean) AS lowest_mean, max(mean) AS highest_mean,
  sum(n * (mean - overall) ** 2) / (SELECT nullif(sum((duration_minutes - overall) ** 2), 0) FROM d) AS explained_share
FROM g GROUP BY factor
"""
)

SESSIONS_WITH_PROFILE_AS_OF = MASTER_CTE + f"""
, h AS ({PROFILE_HISTORY})
SELECT sl.session_id, sl.user_id, sl.channel, sl.local_ts, sl.duration_minutes, h.update_id,
  CASE WHEN h.age BETWEEN 0 AND 12 THEN 'Kids' WHEN h.age BETWEEN 13 AND 17 THEN 'Teenagers' WHEN h.age BETWEEN 18 AND 29 THEN 'Youth'
       WHEN h.age BETWEEN 30 AND 59 THEN 'Adults' WHEN h.age >= 60 THEN 'Pensioners' ELSE 'Unknown Age' END,
  CASE h.gender WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' ELSE 'Unknown Gender' END,
  CASE h.race WHEN 'white' THEN 'White' WHEN 'black' THEN 'Black' WHEN 'coloured' THEN 'Coloured' ELSE 'Unknown Race' END,
  CASE WHEN h.province IS NULL OR h.province = 'None' THEN 'Unknown Province' ELSE h.province END
FROM sl LEFT JOIN h ON h.user_id = sl.user_id AND sl.utc_ts IS NOT NULL
  AND (h.valid_from IS NULL OR h.valid_from <= sl.utc_ts) AND (h.valid_to IS NULL OR h.valid_to > sl.utc_ts)
"""

_DELETED = """WITH gone AS (
  SELECT user_id FROM (
    SELECT user_id, op, row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) AS place
    FROM profile_updates WHERE op IN ('upsert', 'delete'))
  WHERE place = 1 AND op = 'delete'),
s AS (
  SELECT v.* REPLACE (CASE WHEN v.user_id IN (SELECT user_id FROM gone) THEN NULL ELSE v.user_id END AS user_id),"""
ERASE_DELETED_SUBSCRIBERS = VIEWING_MASTER.replace("WITH s AS (\n  SELECT v.*,", _DELETED)


SUBSCRIBER_360 = MASTER_CTE + rf"""
, cur AS ({APPLY_PROFILE_UPDATES}),
away AS ({LAPSED_VIEWERS}),
people AS (
  SELECT user_id,
    min({{'age': CASE WHEN age BETWEEN 0 AND 12 THEN 'Kids' WHEN age BETWEEN 13 AND 17 THEN 'Teenagers' WHEN age BETWEEN 18 AND 29 THEN 'Youth'
                     WHEN age BETWEEN 30 AND 59 THEN 'Adults' WHEN age >= 60 THEN 'Pensioners' ELSE 'Unknown Age' END,
         'province': CASE WHEN province IS NULL OR province = 'None' THEN 'Unknown Province' ELSE province END}}) AS label,
    bool_or(coalesce(email NOT IN ('', 'None'), false)) AS has_email,
    bool_or(coalesce(social_media_handle NOT IN ('', 'None'), false)) AS has_social
  FROM cur GROUP BY user_id),
activity AS (SELECT user_id, count(*) AS n, sum(duration_minutes) AS minutes, max(CAST(local_ts AS DATE)) AS last_date FROM sl GROUP BY user_id),
named AS (SELECT user_id, lower(trim(regexp_replace(channel, '\s+', ' ', 'g'))) AS name FROM sl),
favourite AS (
  SELECT user_id, name, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, name) AS place
  FROM named WHERE name <> '' GROUP BY user_id, name)
SELECT p.user_id, p.label.age AS age_group, p.label.province AS province_cleaned, has_email, has_social,
  CAST(coalesce(n, 0) AS BIGINT) AS sessions, CAST(coalesce(minutes, 0) AS BIGINT) AS minutes, last_date,
  CASE WHEN n IS NULL THEN 'never_watched' WHEN p.user_id IN (SELECT user_id FROM away) THEN 'lapsed' ELSE 'active' END AS status,
  name AS favourite_channel
FROM people p LEFT JOIN activity a ON a.user_id = p.user_id LEFT JOIN favourite f ON f.user_id = p.user_id AND place = 1
"""

#: The send list without its control group, which is drawn by chance.
WINBACK_ADDRESSES = rf"""
WITH everyone AS ({SUBSCRIBER_360}),
emails AS (SELECT user_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM ({APPLY_PROFILE_UPDATES})),
address AS (SELECT user_id, min(email) AS email FROM emails WHERE regexp_full_match(email, '[^@\s]+@[^@\s]+') GROUP BY user_id)
SELECT email, min(user_id) AS user_id, min_by(status, user_id) AS status
FROM address JOIN everyone USING (user_id) GROUP BY email HAVING bool_and(status <> 'active')
"""

VIEWER_SURVIVAL = MASTER_CTE + f"""
, away AS ({LAPSED_VIEWERS}),
stay AS (
  SELECT user_id, max(CAST(local_ts AS DATE)) - min(CAST(local_ts AS DATE)) AS days, user_id IN (SELECT user_id FROM away) AS ended
  FROM sl WHERE user_id IS NOT NULL AND local_ts IS NOT NULL GROUP BY user_id),
x AS (SELECT DISTINCT user_id, age_group, days, ended FROM m JOIN stay USING (user_id) WHERE local_ts IS NOT NULL),
t AS (SELECT age_group, days, count(*) AS lapsed FROM x WHERE ended GROUP BY age_group, days),
r AS (SELECT t.age_group, t.days, t.lapsed, count(*) AS at_risk FROM t JOIN x ON x.age_group = t.age_group AND x.days >= t.days GROUP BY ALL)
SELECT age_group, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, CAST(lapsed AS BIGINT) AS lapsed,
  product(1 - lapsed / at_risk) OVER (PARTITION BY age_group ORDER BY days) AS survival
FROM r
"""

DEMOGRAPHICS_CUBE = MASTER_CTE + """
SELECT month_start, age_group, gender_cleaned, race_cleaned, province_cleaned, CAST(count(DISTINCT user_id) AS BIGINT) AS subscribers,
  CAST(count(*) AS BIGINT) AS sessions, CAST(sum(duration_minutes) AS BIGINT) AS minutes
FROM (SELECT *, CAST(date_trunc('month', local_ts) AS DATE) AS month_start FROM m)
GROUP BY CUBE (month_start, age_group, gender_cleaned, race_cleaned, province_cleaned)
HAVING grouping(month_start) = 1 AND count(*) > 0 OR month_start IS NOT NULL
"""

RESTATED_DAILY_MINUTES = MASTER_CTE + """
, r AS (
  SELECT session_id, loaded_at, CAST(local_ts AS DATE) AS local_date, duration_minutes, CAST(CAST(loaded_at AS TIMESTAMP) + INTERVAL 2 HOUR AS DATE) AS load_date
  FROM sl),
loads AS (SELECT DISTINCT load_date FROM r),
dates AS (SELECT DISTINCT local_date FROM r WHERE local_date IS NOT NULL),
kept AS (
  SELECT l.load_date, local_date, duration_minutes,
    row_number() OVER (PARTITION BY l.load_date, session_id ORDER BY loaded_at DESC, local_date DESC NULLS LAST, duration_minutes DESC NULLS LAST) AS place
  FROM loads l JOIN r ON r.load_date <= l.load_date),
state AS (SELECT load_date, local_date, count(*) AS n, coalesce(sum(duration_minutes), 0) AS m FROM kept WHERE place = 1 GROUP BY load_date, local_date),
steps AS (
  SELECT local_date, load_date, coalesce(n, 0) AS n, coalesce(m, 0) AS m, lag(coalesce(n, 0), 1, 0) OVER w AS n_before, lag(coalesce(m, 0), 1, 0) OVER w AS m_before,
    last_value(coalesce(m, 0)) OVER (PARTITION BY local_date ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS final
  FROM dates CROSS JOIN loads LEFT JOIN state USING (local_date, load_date)
  WINDOW w AS (PARTITION BY local_date ORDER BY load_date))
SELECT local_date, load_date, CAST(n AS BIGINT) AS sessions, CAST(m AS BIGINT) AS minutes, m / nullif(final, 0) AS final_share
FROM steps WHERE n <> n_before OR m <> m_before
"""


DAILY_SHORTFALL_CAUSES = MASTER_CTE + r"""
, r AS (
  SELECT local_date, day_of_week AS w, coalesce(duration_minutes, 0) AS m, unnest([
    {'d': 'channel', 'v': lower(trim(regexp_replace(channel, '\s+', ' ', 'g')))}, {'d': 'hour_of_day', 'v': CAST(hour_of_day AS VARCHAR)},
    {'d': 'province_cleaned', 'v': province_cleaned}, {'d': 'age_group', 'v': age_group}]) AS x
  FROM m WHERE local_date IS NOT NULL
),
dates AS (SELECT DISTINCT local_date, w FROM r),
cells AS (SELECT DISTINCT w, x FROM r),
days AS (SELECT local_date, x, sum(m) AS m FROM r GROUP BY ALL),
grid AS (
  SELECT dates.local_date, dates.w, cells.x, coalesce(days.m, 0) AS m
  FROM dates JOIN cells USING (w) LEFT JOIN days ON days.local_date = dates.local_date AND days.x IS NOT DISTINCT FROM cells.x
)
SELECT a.local_date, a.x.d AS dimension, a.x.v AS value, CAST(a.m AS BIGINT) AS minutes, avg(b.m) AS usual_minutes, avg(b.m) - a.m AS shortfall
FROM grid a JOIN grid b ON a.w = b.w AND a.x IS NOT DISTINCT FROM b.x AND a.local_date <> b.local_date
GROUP BY a.local_date, a.x, a.m
"""

RETENTION_DRIVERS = MASTER_CTE + r"""
, genres AS (SELECT lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS k, min(genre) AS genre FROM channel_catalog GROUP BY 1),
r AS (
  SELECT DISTINCT user_id, session_id, CAST(local_ts AS DATE) AS d, coalesce(genre, 'Other') AS genre
  FROM sl LEFT JOIN genres ON k = lower(regexp_replace(channel, '^\s+|\s+$', '', 'g'))
  WHERE user_id IS NOT NULL AND local_ts IS NOT NULL
),
f AS (SELECT user_id, min(d) AS f FROM r GROUP BY 1 HAVING min(d) <= (SELECT max(d) FROM r) - 83),
u AS (
  SELECT user_id, count(DISTINCT session_id) FILTER (d - f <= 27) AS activity, CAST(bool_or(d - f BETWEEN 56 AND 83) AS INTEGER) AS kept,
    list(DISTINCT genre) FILTER (d - f <= 27) AS seen
  FROM r JOIN f USING (user_id) GROUP BY 1
),
g AS (SELECT DISTINCT unnest(seen) AS genre FROM u),
x AS (SELECT genre, activity, kept, list_contains(seen, genre) AS has FROM g, u),
gaps AS (
  SELECT genre, count(*) AS n, avg(kept) FILTER (has) - avg(kept) FILTER (NOT has) AS gap FROM x GROUP BY genre, activity
),
adjusted AS (SELECT genre, sum(gap * n) / sum(n) FILTER (gap IS NOT NULL) AS adjusted_gap FROM gaps GROUP BY genre)
SELECT genre, count(*) FILTER (has) AS viewers_with, count(*) FILTER (NOT has) AS viewers_without,
  avg(kept) FILTER (has) AS kept_with, avg(kept) FILTER (NOT has) AS kept_without, any_value(adjusted_gap) AS adjusted_gap
FROM x JOIN adjusted USING (genre) GROUP BY genre
"""

ORACLE_SQL = {
    "viewing_master": VIEWING_MASTER,
    "streaming_master_ingest": VIEWING_MASTER,
    "subscribers_by_gender": SUBSCRIBERS_BY_GENDER,
    "sessions_by_gender": SESSIONS_BY_GENDER,
    "subscribers_by_age_group": SUBSCRIBERS_BY_AGE_GROUP,
    "sessions_by_age_group": SESSIONS_BY_AGE_GROUP,
    "subscribers_by_province": SUBSCRIBERS_BY_PROVINCE,
    "subscribers_by_race": SUBSCRIBERS_BY_RACE,
    "minutes_by_hour": MINUTES_BY_HOUR,
    "streaming_minutes_by_hour": MINUTES_BY_HOUR,
    "minutes_by_channel": MINUTES_BY_CHANNEL,
    "usage_by_weekday": USAGE_BY_WEEKDAY,
    "usage_by_month": USAGE_BY_MONTH,
    "channel_sessions_by_age_group": CHANNEL_SESSIONS_BY_AGE_GROUP,
    "channel_sessions_by_gender": CHANNEL_SESSIONS_BY_GENDER,
    "lowest_consumption_days": LOWEST_CONSUMPTION_DAYS,
    "minutes_by_province": MINUTES_BY_PROVINCE,
    "join_audit": JOIN_AUDIT,
    "joined_row_count": JOINED_ROW_COUNT,
    "duplicate_column_check": DUPLICATE_COLUMN_CHECK,
    "format_audit": FORMAT_AUDIT,
    "channel_name_variants": CHANNEL_NAME_VARIANTS,
    "province_value_audit": PROVINCE_VALUE_AUDIT,
    "duplicate_session_report": DUPLICATE_SESSION_REPORT,
    "orphan_user_ids": ORPHAN_USER_IDS,
    "ghost_profiles": GHOST_PROFILES,
    "inactive_subscribers": INACTIVE_SUBSCRIBERS,
    "load_sessions": LOAD_SESSIONS,
    "load_profiles": LOAD_PROFILES,
    "sessions_with_profiles": SESSIONS_WITH_PROFILES,
    "distinct_provinces": DISTINCT_PROVINCES,
    "distinct_channels": DISTINCT_CHANNELS,
    "customer_names": CUSTOMER_NAMES,
    "sessions_at_least": SESSIONS_AT_LEAST,
    "average_session_minutes": AVERAGE_SESSION_MINUTES,
    "usage_by_genre": USAGE_BY_GENRE,
    "genre_mix_by_age_group": GENRE_MIX_BY_AGE_GROUP,
    "premium_channel_uptake": PREMIUM_CHANNEL_UPTAKE,
    "weekday_hour_heatmap": WEEKDAY_HOUR_HEATMAP,
    "daily_active_viewers": DAILY_ACTIVE_VIEWERS,
    "rolling_7day_active_viewers": ROLLING_7DAY_ACTIVE_VIEWERS,
    "profile_coverage": PROFILE_COVERAGE,
    "demographics_without_ghosts": DEMOGRAPHICS_WITHOUT_GHOSTS,
    "engagement_gap": ENGAGEMENT_GAP,
    "campaign_reach": CAMPAIGN_REACH,
    "monthly_channel_share": MONTHLY_CHANNEL_SHARE,
    "channel_growth_month_over_month": CHANNEL_GROWTH_MONTH_OVER_MONTH,
    "minutes_percentiles_by_age_group": MINUTES_PERCENTILES_BY_AGE_GROUP,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "viewer_channel_diversity": VIEWER_CHANNEL_DIVERSITY,
    "lapsed_viewers": LAPSED_VIEWERS,
    "weekly_retention_cohorts": WEEKLY_RETENTION_COHORTS,
    "rfm_segments": RFM_SEGMENTS,
    "heavy_viewer_share": HEAVY_VIEWER_SHARE,
    "channel_co_viewing": CHANNEL_CO_VIEWING,
    "channel_similarity": CHANNEL_SIMILARITY,
    "viewing_visits": VIEWING_VISITS,
    "shared_account_signals": SHARED_ACCOUNT_SIGNALS,
    "channel_transitions": CHANNEL_TRANSITIONS,
    "session_quarantine": SESSION_QUARANTINE,
    "profile_validation": PROFILE_VALIDATION,
    "apply_profile_updates": APPLY_PROFILE_UPDATES,
    "profile_history": PROFILE_HISTORY,
    "late_tolerant_hourly_minutes": LATE_TOLERANT_HOURLY_MINUTES,
    "local_timestamps": LOCAL_TIMESTAMPS,
    "calendar_parts": CALENDAR_PARTS,
    "duration_minutes": DURATION_MINUTES,
    "social_presence": SOCIAL_PRESENCE,
    "email_presence": EMAIL_PRESENCE,
    "age_bands": AGE_BANDS,
    "gender_labels": GENDER_LABELS,
    "race_labels": RACE_LABELS,
    "province_labels": PROVINCE_LABELS,
    "known_province_sessions": KNOWN_PROVINCE_SESSIONS,
    "published_view": VIEWING_MASTER,
    "usage_by_channel_group": USAGE_BY_CHANNEL_GROUP,
    "channel_reach_by_province": CHANNEL_REACH_BY_PROVINCE,
    "session_length_bands": SESSION_LENGTH_BANDS,
    "channel_daypart_mix": CHANNEL_DAYPART_MIX,
    "audience_ratings": AUDIENCE_RATINGS,
    "monthly_viewer_growth": MONTHLY_VIEWER_GROWTH,
    "consumption_factors": CONSUMPTION_FACTORS,
    "sessions_with_profile_as_of": SESSIONS_WITH_PROFILE_AS_OF,
    "erase_deleted_subscribers": ERASE_DELETED_SUBSCRIBERS,
    "subscriber_360": SUBSCRIBER_360,
    "viewer_survival": VIEWER_SURVIVAL,
    "demographics_cube": DEMOGRAPHICS_CUBE,
    "restated_daily_minutes": RESTATED_DAILY_MINUTES,
    "daily_shortfall_causes": DAILY_SHORTFALL_CAUSES,
    "retention_drivers": RETENTION_DRIVERS,
}

#: The reports whose views are published beside that of the cleaned table.
_VIEWS = (
    "viewing_master", "subscribers_by_gender", "sessions_by_gender", "subscribers_by_age_group", "sessions_by_age_group",
    "subscribers_by_province", "subscribers_by_race", "minutes_by_hour", "minutes_by_channel", "usage_by_weekday", "usage_by_month",
    "channel_sessions_by_age_group", "channel_sessions_by_gender", "lowest_consumption_days", "minutes_by_province",
)
PUBLISHED_VIEW_ROWS = " UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM ({ORACLE_SQL[n]})" for n in _VIEWS)
ORACLE_SQL["publish_reporting_views"] = PUBLISHED_VIEW_ROWS
