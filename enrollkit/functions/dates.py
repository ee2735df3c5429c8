"""Report dates."""

from __future__ import annotations

from datetime import date, datetime, timedelta


def resolve_report_date(mode: str, now: datetime, days_back: int = 1,
                        specific: date | None = None) -> date:
    """'today', 'days_back' (N days before today) or 'specific'; anything else is an error."""
    if mode == "today":
        return now.date()
    if mode == "days_back":
        return now.date() - timedelta(days=days_back)
    if mode == "specific":
        if specific is None:
            raise ValueError("mode 'specific' needs a date")
        return specific
    raise ValueError(f"unknown date mode {mode!r}")
