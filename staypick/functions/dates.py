"""Date expressions: month index, recency weights, check-in repair and model date features."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from staypick import schema as S

# Month index origin: December 2012 is month 0.
ORIGIN_YEAR = 2012
ORIGIN_MONTH = 12

# A check-in whose text ends in "00" (day zero) is replaced by this date before parsing.
CHECKIN_REPAIR_DATE = "2015-12-31"

# Missing dates become this date before the model date features are computed.
DATE_FILL = "1970-01-01"

DATE_FORMAT = "yyyy-MM-dd"

# Recency-and-booking weight w = m^2 * (3 + 17.6 * b), carried in tenths as an exact integer
# so that sums and ties are exact: 10 * w = m^2 * (30 + 176 * b).
CLICK_WEIGHT_TENTHS = 30
BOOKING_EXTRA_TENTHS = 176


def month_index(ts: Column | str, origin_year: int = ORIGIN_YEAR, origin_month: int = ORIGIN_MONTH) -> Column:
    """(year - origin_year) * 12 + (month - origin_month); earlier months are negative."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ((F.year(ts) - origin_year) * 12 + (F.month(ts) - origin_month)).cast("int")


def recency_weight_tenths(m: Column, booking: Column) -> Column:
    """Ten times the recency-and-booking weight, as an exact bigint."""
    m = m.cast("bigint")
    return m * m * (F.lit(CLICK_WEIGHT_TENTHS) + F.lit(BOOKING_EXTRA_TENTHS) * booking.cast("bigint"))


def recency_weight(m: Column, booking: Column) -> Column:
    """m^2 * (3 + 17.6 * b) as a double, exact up to the final rounding."""
    return recency_weight_tenths(m, booking) / F.lit(10.0)


def trimmed(text: Column | str) -> Column:
    """``text`` without white space of any kind at its ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_date(text: Column | str) -> Column:
    """Trimmed yyyy-MM-dd text to a date; anything else, or null, gives null."""
    return F.try_to_date(trimmed(text), DATE_FORMAT)


def parse_checkin(text: Column | str, repair_date: str = CHECKIN_REPAIR_DATE) -> Column:
    """Check-in parse with the day-zero repair: trimmed text ending in '00' becomes ``repair_date``."""
    t = trimmed(text)
    return F.try_to_date(F.when(t.endswith("00"), F.lit(repair_date)).otherwise(t), DATE_FORMAT)


def date_feature_columns(
    event_time: Column | str = S.EVENT_TIME,
    check_in: Column | str = S.CHECK_IN,
    check_out: Column | str = S.CHECK_OUT,
    fill_date: str = DATE_FILL,
) -> list[Column]:
    """The seven model date features from parsed dates, in feature order.

    ``check_in`` and ``check_out`` are date columns (already parsed); a null becomes
    ``fill_date``. The stay length and lead time are fractional days and may be negative.
    """
    ts = F.col(event_time) if isinstance(event_time, str) else event_time
    ci = F.col(check_in) if isinstance(check_in, str) else check_in
    co = F.col(check_out) if isinstance(check_out, str) else check_out
    fill = F.lit(_dt.date.fromisoformat(fill_date))
    ci = F.coalesce(ci, fill)
    co = F.coalesce(co, fill)
    lead_micros = F.timestamp_diff("MICROSECOND", ts, ci.cast("timestamp_ntz"))
    return [
        F.datediff(co, ci).cast("double").alias("srch_duration"),
        (lead_micros / F.lit(86_400_000_000.0)).alias("time_to_ci"),
        F.month(ci).alias("ci_month"),
        F.dayofmonth(ci).alias("ci_day"),
        F.month(ts).alias("bk_month"),
        F.dayofmonth(ts).alias("bk_day"),
        F.hour(ts).alias("bk_hour"),
    ]
