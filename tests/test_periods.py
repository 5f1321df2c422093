"""Named reporting periods resolve to the expected inclusive date windows."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from feewise.functions.periods import DateWindow, resolve_period

AS_OF = datetime(2026, 6, 30, 12, 0, 0)  # a Tuesday


@pytest.mark.parametrize("period, first, last", [
    ("week_to_date", date(2026, 6, 29), date(2026, 6, 30)),
    ("month_to_date", date(2026, 6, 1), date(2026, 6, 30)),
    ("year_to_date", date(2026, 1, 1), date(2026, 6, 30)),
    ("day", date(2026, 6, 30), date(2026, 6, 30)),
    ("week", date(2026, 6, 29), date(2026, 7, 5)),
    ("month", date(2026, 6, 1), date(2026, 6, 30)),
])
def test_named_periods(period, first, last):
    assert resolve_period(period, AS_OF) == DateWindow(first, last)


def test_unbounded_custom_and_named_month():
    assert resolve_period("all", AS_OF) is None
    assert resolve_period("custom", AS_OF, start=date(2025, 1, 1)) is None
    assert resolve_period("week", AS_OF, start=date(2025, 1, 1), end=date(2025, 1, 9)) == DateWindow(
        date(2025, 1, 1), date(2025, 1, 9))
    assert resolve_period("named_month", AS_OF, month="2024-02") == DateWindow(date(2024, 2, 1), date(2024, 2, 29))
    assert DateWindow(date(2025, 3, 1), date(2025, 3, 31)).label() == "01 Mar 2025 to 31 Mar 2025"


def test_bad_periods_fail():
    with pytest.raises(ValueError):
        resolve_period("fortnight", AS_OF)
    with pytest.raises(ValueError):
        DateWindow(date(2025, 2, 1), date(2025, 1, 1))
    with pytest.raises(ValueError):
        resolve_period("named_month", AS_OF)
