"""Readable alert text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def alert_message(check_name: Column, check_date: Column, observed: Column) -> Column:
    """'<check> failed for <yyyy-MM-dd>: observed <n>'."""
    return F.format_string("%s failed for %s: observed %d",
                           check_name, F.date_format(check_date, "yyyy-MM-dd"), observed)
