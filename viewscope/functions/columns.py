"""Column-level cleaning rules, all built from Spark's native expressions.

Every function takes and returns a ``Column`` so it stays inside whole-stage codegen.
Times are handled as ``timestamp_ntz`` so no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewscope import rules as R


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_recorded_utc(text, pattern: str = R.RECORDED_AT_PATTERN) -> Column:
    """UTC wall time of ``M/d/yyyy H:mm`` text as timestamp_ntz; NULL unless the text
    matches exactly and names a real date and time.

    One regular expression validates the shape; the fields are then cut at their
    separators with ``substring_index``, which works on the raw UTF-8 bytes and costs a
    fraction of a regex extraction per field.
    """
    t = _col(text)
    cut = F.substring_index
    month = cut(t, "/", 1)
    day = cut(cut(t, "/", 2), "/", -1)
    year = cut(cut(t, " ", 1), "/", -1)
    hour = cut(cut(t, " ", -1), ":", 1)
    minute = cut(t, ":", -1)
    return F.when(
        t.rlike(pattern),
        F.try_make_timestamp_ntz(
            year.cast("int"), month.cast("int"), day.cast("int"), hour.cast("int"), minute.cast("int"), F.lit(0)
        ),
    )


def to_local(ts, offset_hours: int = R.LOCAL_OFFSET_HOURS) -> Column:
    """Shifts a timestamp_ntz by a fixed number of hours (no daylight saving)."""
    return F.timestamp_add("HOUR", F.lit(offset_hours), _col(ts))


def local_timestamp(text, rules: R.Rules = R.DEFAULT_RULES) -> Column:
    return to_local(parse_recorded_utc(text, rules.recorded_at_pattern), rules.offset_hours)


def epoch_micros_ntz(ts) -> Column:
    """Microseconds since 1970-01-01 of a UTC timestamp_ntz, independent of time zone."""
    t = _col(ts)
    seconds = F.unix_date(t.cast("date")).cast("bigint") * 86_400 + F.hour(t) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def hour_start(ts) -> Column:
    """The full hour of a timestamp_ntz, as a timestamp_ntz in any session time zone."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.day(t), F.hour(t), F.lit(0), F.lit(0))


def clock_minutes(duration, pattern: str = R.DURATION_PATTERN) -> Column:
    """Whole minutes of clock text: hours * 60 + minutes, seconds dropped; NULL when the
    text is not a valid clock reading. After the pattern check, the clock part (the
    text after an optional date and space) is cut at its colons."""
    d = _col(duration)
    clock = F.substring_index(d, " ", -1)
    hours = F.substring_index(clock, ":", 1)
    minutes = F.substring_index(F.substring_index(clock, ":", 2), ":", -1)
    return F.when(d.rlike(pattern), hours.cast("int") * 60 + minutes.cast("int"))


def calendar_columns(local_ts: str = "local_ts") -> dict[str, Column]:
    """Calendar fields of a local timestamp_ntz; day_of_week runs 1 (Sunday) to 7."""
    ts = F.col(local_ts)
    return {
        "local_date": ts.cast("date"),
        "month": F.month(ts),
        "year": F.year(ts),
        "day": F.dayofmonth(ts),
        "hour_of_day": F.hour(ts),
        "day_of_week": F.dayofweek(ts),
    }


def full_name(first, last) -> Column:
    """First name, one space, last name, untrimmed; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def is_missing_text(c, null_is_missing: bool = True, values=("", R.NONE_TEXT)) -> Column:
    """True for the missing-value forms of raw text: NULL (optionally), '' and 'None'."""
    c = _col(c)
    test = c.isin(*values)
    if null_is_missing:
        test = c.isNull() | test
    return F.coalesce(test, F.lit(False))


def social_presence(handle) -> Column:
    """Only the text 'None' counts as no handle; NULL and '' count as having one."""
    return F.when(_col(handle) == R.NONE_TEXT, F.lit(R.NO_SOCIAL)).otherwise(F.lit(R.HAS_SOCIAL))


def email_presence(email) -> Column:
    return F.when(is_missing_text(email), F.lit(R.NO_EMAIL)).otherwise(F.lit(R.HAS_EMAIL))


def age_band(age, bands=R.AGE_BANDS) -> Column:
    """Inclusive life-stage bands; NULL, negative or uncovered ages are unknown."""
    a = _col(age)
    out = None
    for label, lo, hi in bands:
        cond = a >= lo if hi is None else a.between(lo, hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(R.UNKNOWN_AGE))


def recode(c, mapping: dict[str, str], default: str) -> Column:
    """Exact-match recode of text; anything unlisted, NULL included, gets ``default``."""
    c = _col(c)
    out = None
    for raw, label in mapping.items():
        cond = c == raw
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def province_label(province) -> Column:
    """NULL or 'None' becomes 'Unknown Province'; every other value stays as it is."""
    p = _col(province)
    return F.when(p.isNull() | (p == R.NONE_TEXT), F.lit(R.UNKNOWN_PROVINCE)).otherwise(p)


def is_ghost(name="name", surname="surname") -> Column:
    """A nameless profile: name and surname each NULL, '' or 'None'."""
    return is_missing_text(name) & is_missing_text(surname)


def label_columns(rules: R.Rules = R.DEFAULT_RULES) -> dict[str, Column]:
    """The standard demographic labels computed from raw profile columns."""
    return {
        "social_media_presence": social_presence("social_media_handle"),
        "email_presence": email_presence("email"),
        "age_group": age_band("age", rules.age_bands),
        "gender_cleaned": recode("gender", rules.gender_labels, R.UNKNOWN_GENDER),
        "race_cleaned": recode("race", rules.race_labels, R.UNKNOWN_RACE),
        "province_cleaned": province_label("province"),
    }


def normalize_channel(c) -> Column:
    """Channel name trimmed, inner white-space runs collapsed to one space, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def catalog_key(c) -> Column:
    """Key to match a feed channel to the catalog: surrounding white space removed, case ignored."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


# Dayparts by local starting hour: night from 0, morning from 6, afternoon from 12,
# evening from 18.
DAYPARTS = (("night", 0), ("morning", 6), ("afternoon", 12), ("evening", 18))


def daypart(hour, parts=DAYPARTS) -> Column:
    """Daypart label of a local hour of day (NULL when the hour is NULL)."""
    hour = _col(hour)
    part = None
    for label, start in parts:
        cond = hour >= start
        part = F.when(cond, F.lit(label)) if part is None else F.when(cond, F.lit(label)).otherwise(part)
    return part


def daypart_start(hour, parts=DAYPARTS) -> Column:
    """First hour of the daypart of a local hour (NULL when the hour is NULL), to order dayparts."""
    hour = _col(hour)
    expr = F.when(hour.isNull(), F.lit(None).cast("int"))
    for (_, start), (_, nxt) in zip(parts, parts[1:]):
        expr = expr.when(hour < nxt, F.lit(start))
    return expr.otherwise(F.lit(parts[-1][1]))
