"""Calendar fields derived from ``date_id``, and date shifts for month-over-month metrics."""

from datetime import date

# The week is not the ISO week: the year's first Monday starts week 1, and earlier days are week 0.
CALENDAR_FIELDS = {
    "day_of_week": "dayofweek({day}) - 1",
    "week": "int((dayofyear({day}) + 6 - weekday({day})) DIV 7)",
    "month": "month({day})",
    "month_name": "date_format({day}, 'MMMM')",
    "quarter": "quarter({day})",
    "year": "year({day})",
}


def date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def calendar_field(name: str, day: str = "date_id") -> str:
    return CALENDAR_FIELDS[name].format(day=day)


def calendar_columns(*names: str, day: str = "date_id") -> list[str]:
    """Build select expressions for the named calendar fields."""
    return [f"{calendar_field(name, day)} AS {name}" for name in names]


def shift_start_to_previous_month(day: str) -> str:
    return f"add_months({day}, -1)"


def shift_end_to_previous_month(day: str) -> str:
    """Shift a range's end date back one month, preserving month ends: February 28 becomes January 31."""
    shifted = f"add_months({day}, -1)"
    return f"if({day} = last_day({day}), last_day({shifted}), {shifted})"
