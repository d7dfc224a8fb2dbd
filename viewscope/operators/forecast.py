"""Forecasting daily watch minutes, with a backtest beside the forecast."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope import rules as R
from viewscope.operators.master import session_facts

HORIZON = 28
#: How many of the last weeks may shape the weekday pattern.
WEEKS = (4, 8, 13, 26, 52)
#: Earlier periods on which the choices are compared.
TRIALS = 3


def _weekday_pattern(days: np.ndarray, weeks: int) -> np.ndarray:
    """The next days' minutes, each the median of its weekday in the last weeks: a median isn't moved by an odd day."""
    recent = days[-7 * weeks :]
    by_weekday = [np.median(recent[::-1][6 - i :: 7]) if len(recent) > 6 - i else np.median(recent) for i in range(7)]
    return np.resize(by_weekday, HORIZON)


def forecast_days(days: np.ndarray) -> np.ndarray:
    """Minutes of the ``HORIZON`` days after those given.

    Patterns over shorter and longer spans and the plain mean forecast the last periods from what lies before each. The one
    with the smallest mean absolute error makes the forecast. Without any day, all is 0.
    """
    if not len(days):
        return np.zeros(HORIZON)
    choices = [lambda past: np.full(HORIZON, past.mean()), *(lambda past, w=w: _weekday_pattern(past, w) for w in WEEKS)]
    errors = np.zeros(len(choices))
    for trial in range(1, TRIALS + 1):
        past, then = days[: -HORIZON * trial], days[len(days) - HORIZON * trial :][:HORIZON]
        if len(past) >= 7:
            errors += [np.abs(choose(past) - then).mean() for choose in choices]
    return choices[int(errors.argmin())](days)


def low_day_forecast(sessions: DataFrame, rules: R.Rules = R.DEFAULT_RULES) -> DataFrame:
    """Minutes of the last 28 days beside what would have been forecast before them, and a forecast of the next 28.

    The sessions are summed by date in Spark; only these totals, one number a day, reach the driver.
    """
    facts = session_facts(sessions, rules).where("local_date is not null")
    day = F.unix_date("local_date").alias("day")
    daily = facts.groupBy(day).agg(F.coalesce(F.sum("duration_minutes"), F.lit(0)).alias("minutes")).toPandas()
    rows = []
    if len(daily):
        first, last = int(daily["day"].min()), int(daily["day"].max())
        days = np.zeros(last - first + 1)
        days[daily["day"] - first] = daily["minutes"]
        before, ahead = forecast_days(days[:-HORIZON]), forecast_days(days)
        actual = np.concatenate([np.zeros(HORIZON), days])[-HORIZON:]
        rows = [(last - HORIZON + 1 + i, True, int(actual[i]), float(before[i])) for i in range(HORIZON)]
        rows += [(last + 1 + i, False, None, float(ahead[i])) for i in range(HORIZON)]
    found = sessions.sparkSession.createDataFrame(rows, "day int, is_backtest boolean, actual_minutes bigint, predicted_minutes double")
    return found.select(F.date_from_unix_date("day").alias("local_date"), "is_backtest", "actual_minutes", "predicted_minutes")
