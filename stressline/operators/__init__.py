"""Reusable DataFrame operators: version choice, series selection, time series and statistics."""
