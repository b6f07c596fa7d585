"""Date expressions. Timestamps are cast to dates first, so the session time zone has no effect."""

from __future__ import annotations


def month_start(timestamp: str) -> str:
    """Return the first day of the month as a date."""
    return f"trunc(date({timestamp}), 'MM')"


def month_index(date: str) -> str:
    """Return a sequential month number for use in range windows."""
    return f"(year({date}) * 12 + month({date}))"


def calendar_fields(timestamp: str) -> dict[str, str]:
    """Return a transaction's calendar expressions by column name. Weeks start on Monday (day 0)."""
    date_expr = f"date({timestamp})"
    return {
        "transaction_year": f"year({date_expr})",
        "transaction_quarter": f"quarter({date_expr})",
        "transaction_month_number": f"month({date_expr})",
        "transaction_day_of_week": f"weekday({date_expr})",
        "transaction_month": month_start(timestamp),
        "days_since_2010": f"datediff({date_expr}, DATE'2010-01-01')",
    }
