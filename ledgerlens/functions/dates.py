"""Report dates and calendar arithmetic.

Timestamps in the bank carry no time zone, so every bound is built as a
``timestamp_ntz`` literal and compared with the bare column.  That keeps the
comparison free of casts, which lets Spark push it into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

AS_OF_CONF = "spark.ledgerlens.asOf"


def to_date(value: dt.date | str | None) -> dt.date:
    """Accept a date, a datetime or an ISO string; ``None`` means today."""
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ts_lit(day: dt.date) -> Column:
    """Midnight at the start of ``day`` as a ``timestamp_ntz`` literal."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def date_lit(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic, clamping to the last day of the month."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def year_start(day: dt.date) -> dt.date:
    return day.replace(month=1, day=1)


def trailing_start(as_of: dt.date, days: int) -> dt.date:
    """First day of a trailing window of ``days`` days; the window has no end."""
    return as_of - dt.timedelta(days=days)


def since(ts: str | Column, start: dt.date) -> Column:
    """``ts`` at or after midnight of ``start`` (no upper bound)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return col >= ts_lit(start)


def between_days(ts: str | Column, start: dt.date, end: dt.date) -> Column:
    """``start`` midnight inclusive to ``end`` midnight exclusive."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= ts_lit(start)) & (col < ts_lit(end))


def last_month_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """The calendar month before ``as_of``'s month, as [start, end)."""
    end = month_start(as_of)
    return add_months(end, -1), end


def month_of(col: str | Column) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "month")


def padded_name(col: str | Column, pattern: str) -> Column:
    """English month or day name right-padded with blanks to 9 characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rpad(F.date_format(c, pattern), 9, " ")


def calendar_age(earlier_or_later: Column, as_of: dt.date) -> dict[str, Column]:
    """Years, months and days from a date ``d`` to ``as_of``.

    Counted on the calendar from the earlier to the later date and negated
    when ``d`` is after ``as_of``.  A day borrow takes the length of the
    earlier date's month.  Returns integer columns plus the text form
    ``1 year 2 mons 3 days`` (zero parts omitted, ``00:00:00`` for no age).
    """
    d = earlier_or_later
    ref = date_lit(as_of)
    lo = F.least(d, ref)
    hi = F.greatest(d, ref)
    borrow = F.when(F.dayofmonth(hi) < F.dayofmonth(lo), 1).otherwise(0)
    months = (12 * (F.year(hi) - F.year(lo)) + F.month(hi) - F.month(lo) - borrow)
    days = F.dayofmonth(hi) - F.dayofmonth(lo) + borrow * F.dayofmonth(F.last_day(lo))
    sign = F.when(d > ref, -1).otherwise(1)
    years_c = (sign * F.floor(months / 12)).cast("int")
    months_c = (sign * (months % 12)).cast("int")
    days_c = (sign * days).cast("int")

    def part(value: Column, unit: str) -> Column:
        plural = F.when(value == 1, F.lit(unit)).otherwise(F.lit(unit + "s"))
        return F.when(value != 0, F.concat(value.cast("string"), F.lit(" "), plural))

    text = F.concat_ws(" ", part(years_c, "year"), part(months_c, "mon"), part(days_c, "day"))
    text = F.when(text == "", F.lit("00:00:00")).otherwise(text)
    return {"years": years_c, "months": months_c, "days": days_c, "text": text}


def resolve_as_of(spark: SparkSession, as_of: dt.date | str | None,
                  bank=None) -> dt.date:
    """The report date.

    An explicit value wins, then the session setting ``spark.ledgerlens.asOf``,
    then the close date that stored ledgers carry.  Otherwise the date is the feeds' common close date: the earlier of the
    two transaction ledgers' latest posting dates, never after today.  A
    report run over a snapshot then covers exactly the days both feeds have
    delivered.  Finding it reads one column of each ledger.
    """
    if as_of is not None:
        return to_date(as_of)
    configured = spark.conf.get(AS_OF_CONF, None)
    if configured:
        return to_date(configured)
    if bank is None:
        return dt.date.today()
    if bank.closed_on is not None:
        return bank.closed_on
    today = dt.date.today()
    # Both latest posting dates come back in one job as a single row.
    highs = (bank.account_transactions.select(F.max("txn_timestamp").cast("date").alias("d"))
             .unionByName(bank.card_transactions.select(F.max("txn_timestamp").cast("date").alias("d")))
             .agg(F.min("d").alias("d")).first()["d"])
    return today if highs is None else min(highs, today)


# DuckDB text of the same close-date rule, for checking reports in SQL.
CLOSE_DATE_SQL = """least(current_date,
  (SELECT max(CAST(txn_timestamp AS DATE)) FROM account_transactions),
  (SELECT max(CAST(txn_timestamp AS DATE)) FROM card_transactions))"""
