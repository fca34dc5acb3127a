"""Column-level functions: calendar and key arithmetic, rule expressions."""

from creditlens.functions import calendar, rules

__all__ = ["calendar", "rules"]
