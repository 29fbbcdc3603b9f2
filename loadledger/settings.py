"""Shared job defaults. Each can be overridden by an argument to the jobs that use it."""

from datetime import datetime

# Default as-of time (UTC) for reports.
DEFAULT_TICK = datetime(2024, 1, 30, 15)

# Metrics with a daily or weekly lookback are expensive, so they are collected only during this hour (UTC).
DAILY_HOUR = 15

# PID of the collector's own warehouse session, whose locks are excluded from the workload.
COLLECTOR_PID = 1002
