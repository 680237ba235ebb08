"""Column expressions shared by the queries."""

from recoflow.functions.alerts import alert_message
from recoflow.functions.dates import days_before, to_day, week_start
from recoflow.functions.supplemental import parse_supplemental
from recoflow.functions.values import is_number, number_or_null

__all__ = ["alert_message", "days_before", "to_day", "week_start",
           "parse_supplemental", "is_number", "number_or_null"]
