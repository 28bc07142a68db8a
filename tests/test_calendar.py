"""Calendar dimension checked against hand-traced days."""

from datetime import date

from lakeloader.functions.calendar import calendar


def test_traced_days(spark):
    cal = calendar(spark, "2025-01-01", "2030-01-01", today=date(2025, 10, 4))
    assert cal.count() == 1827
    rows = {r.calendar_date: r for r in cal.filter(
        "calendar_date in (date'2025-01-01', date'2025-10-03', date'2025-10-04', date'2028-02-29')").collect()}
    expect = {
        date(2025, 1, 1): ("Wednesday January 01 2025", date(2024, 12, 30), 3, 1, 1, 2025),
        date(2025, 10, 3): ("Friday October 03 2025", date(2025, 9, 29), 5, 40, 4, 2025),
        date(2025, 10, 4): ("Saturday October 04 2025", date(2025, 9, 29), 6, 40, 4, 2026),
        date(2028, 2, 29): ("Tuesday February 29 2028", date(2028, 2, 28), 2, 9, 1, 2028),
    }
    for d, (full, week_start, week_day, iso, fq, fy) in expect.items():
        r = rows[d]
        assert (r.calendar_date_full, r.calendar_week_start, r.calendar_week_day, r.calendar_week_of_year,
                r.fiscal_quarter, r.fiscal_year) == (full, week_start, week_day, iso, fq, fy)
    assert rows[date(2025, 1, 1)].calendar_date_key == 20250101
    assert rows[date(2025, 10, 4)].current_day and rows[date(2025, 10, 3)].current_week
    assert not rows[date(2025, 1, 1)].current_month and rows[date(2025, 1, 1)].current_year
