"""Run context: the start time, run id and source system code that one staging run shares."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RunContext:
    """Values stamped on every row that one run writes.

    ``start`` is the run's start in UTC, cut to whole seconds, and ``run_id`` is that instant in
    epoch seconds. Every table staged in one invocation shares one context, so rows of a run can be
    found and counted together afterwards.
    """

    start: dt.datetime
    run_id: int
    source_system_cd: str | None = None

    @classmethod
    def now(cls, source_system_cd: str | None = None) -> RunContext:
        """A context for a run starting now."""
        start = dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
        return cls.at(start, source_system_cd)

    @classmethod
    def at(cls, start: dt.datetime, source_system_cd: str | None = None) -> RunContext:
        """A context for a run that started at ``start`` (UTC where it has no zone)."""
        if start.tzinfo:
            start = start.astimezone(dt.timezone.utc)
        start = start.replace(microsecond=0, tzinfo=None)
        run_id = int(start.replace(tzinfo=dt.timezone.utc).timestamp())
        return cls(start=start, run_id=run_id, source_system_cd=source_system_cd)

    @property
    def source_system(self) -> str:
        """The source system code as written to rows: '' when none was given, never NULL."""
        return self.source_system_cd or ""
