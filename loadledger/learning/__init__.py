"""Models trained on the logs for query routing and queue sizing."""
