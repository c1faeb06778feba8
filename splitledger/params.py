"""Run parameters of the bundled jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RunParams:
    """Parameters shared by the jobs.

    * ``as_of`` - reporting date: offers signed in its calendar year are reported.
    * ``cutoff`` - activity submissions at or before this time are dropped.
    * ``calendar_start`` / ``calendar_end`` - inclusive range of the date dimension;
      ``None`` spans the whole calendar years of the submissions' offer and
      work-start dates.
    * ``seed`` - seed of reproducible samples.

    The defaults report the 2026 year of the bundled exports; pass
    ``RunParams(as_of=dt.date.today())`` for a live run.
    """

    as_of: dt.date = dt.date(2026, 6, 30)
    cutoff: dt.datetime = dt.datetime(2026, 1, 1)
    calendar_start: dt.date | None = dt.date(2024, 1, 1)
    calendar_end: dt.date | None = dt.date(2026, 12, 31)
    seed: int = 20260630


DEFAULT_PARAMS = RunParams()
