"""Batch jobs that write data: the collector, backfills, repairs and log ingestion."""
