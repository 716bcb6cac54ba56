"""Shared defaults for the named jobs."""

from __future__ import annotations

import datetime as _dt

# Tenure is measured to this reporting date unless a job is given another
# (pass ``as_of="today"`` for the current date).  A fixed date makes reports
# reproducible from one run to the next.
REPORT_DATE = _dt.date(2024, 1, 1)


def resolve_as_of(as_of: _dt.date | str | None) -> _dt.date | None:
    """``None`` or ``"today"`` means the current date; a string is ISO text."""
    if as_of is None or as_of == "today":
        return None
    if isinstance(as_of, str):
        return _dt.date.fromisoformat(as_of)
    return as_of
