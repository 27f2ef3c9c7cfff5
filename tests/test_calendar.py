import datetime as dt

import pytest

from kestrel.plans import calendar, calendar_sql
from tests.oracle import assert_matches_sql

CASES = [
    (calendar.trading_calendar, calendar_sql.TRADING_CALENDAR_SQL),
    (calendar.trading_calendar_rules, calendar_sql.TRADING_CALENDAR_RULES_SQL),
    (calendar.revenue_by_trading_month, calendar_sql.REVENUE_BY_TRADING_MONTH_SQL),
    (calendar.events_by_trading_week, calendar_sql.EVENTS_BY_TRADING_WEEK_SQL),
    (calendar.event_type_pivot, calendar_sql.EVENT_TYPE_PIVOT_SQL),
    (calendar.date_series, calendar_sql.DATE_SERIES_SQL),
    (calendar.weekly_day_revenue, calendar_sql.WEEKLY_DAY_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_matches_sql(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_calendar_known_days(spark, small_dir):
    rows = {r.date: r for r in calendar.trading_calendar(spark, small_dir).collect()}
    assert len(rows) == 371
    first = rows[dt.date(2025, 1, 26)]
    assert (first.day_name, first.week_number, first.year_and_week_sort, first.month_name) == (
        "Sunday", 1, 202501, "February")
    last = rows[dt.date(2026, 1, 31)]
    assert (last.week_number, last.day_of_trading_month, last.year_and_month) == (53, 35, "2025 - 26 - Jan")


def test_rule_calendar_month_lengths(spark, small_dir):
    cal = calendar.trading_calendar_rules(spark, small_dir)
    weeks = (cal.filter("year_label = '2026 - 27'").groupBy("trading_month_number")
             .count().orderBy("trading_month_number").collect())
    assert [r["count"] // 7 for r in weeks] == [4, 5, 4, 4, 5, 4, 4, 5, 4, 4, 5, 5]
