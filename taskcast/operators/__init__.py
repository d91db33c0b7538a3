"""Reusable DataFrame operators: filters, exact quantiles, latest-row selection, messages."""
