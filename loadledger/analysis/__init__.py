"""Warehouse tuning reports for investigating bottlenecks identified by the metrics."""
