"""Workload telemetry for a data warehouse, computed on Spark from the warehouse's own system logs."""

__version__ = "0.1.0"
