"""Public holidays of Colombia, for counting working days."""

from __future__ import annotations

import datetime as dt

from dateutil.easter import easter

# (month, day) of holidays kept on their date, and of those moved to the next Monday.
FIXED = ((1, 1), (5, 1), (7, 20), (8, 7), (12, 8), (12, 25))
MOVED = ((1, 6), (3, 19), (6, 29), (8, 15), (10, 12), (11, 1), (11, 11))
# Days from Easter Sunday.
AROUND_EASTER = (-3, -2, 43, 64, 71)


def colombian_holidays(year: int) -> list[dt.date]:
    moved = [dt.date(year, *day) for day in MOVED]
    return sorted(
        [dt.date(year, *day) for day in FIXED]
        + [day + dt.timedelta(-day.weekday() % 7) for day in moved]
        + [easter(year) + dt.timedelta(days) for days in AROUND_EASTER]
    )
