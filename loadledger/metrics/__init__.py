"""Operational metrics: definitions, catalog, snapshots and history."""
