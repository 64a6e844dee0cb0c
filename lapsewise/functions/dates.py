"""Date arithmetic that is independent of the session time zone."""


def month_index(date: str) -> str:
    """Return a sequential index for the date's calendar month."""
    return f"(year({date}) * 12 + month({date}))"


def calendar_months(start: str, end: str) -> str:
    """Count the calendar months from `start` to `end`, ignoring days; negative if `end` is earlier."""
    return f"({month_index(end)} - {month_index(start)})"


def week_start(date: str) -> str:
    """Return the Monday on or before the date."""
    return f"date_sub({date}, weekday({date}))"
