"""Commit log of small, versioned records, where the latest record defines the table's state.

Records are never modified or deleted. They are stored in a directory tree keyed by the digits of the
version, so finding the latest takes four small listings regardless of the number of commits.
"""

import json

from pyspark.sql import SparkSession

from loadledger.sources import files

_LEVELS = 4


class ConcurrentWriteError(RuntimeError):
    """Raised on commit if another job has committed since this job read the table's state."""


class CommitLog:
    """Commit records stored in the `_commits` directory under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._newest: tuple[int, dict] | None = None

    def newest(self) -> tuple[int, dict]:
        """Return the version and content of the latest commit, or `(0, {})` if the log is empty."""
        if self._newest is None or files.exists(
            self.spark, self.location(self._newest[0] + 1)
        ):
            version = int(self._greatest_digits(f"{self.path}/_commits", _LEVELS) or 0)
            self._newest = version, (
                json.loads(files.read_text(self.spark, self.location(version)))
                if version
                else {}
            )
        return self._newest

    def add(self, read_version: int, content: dict) -> None:
        """Commit version `read_version + 1`, raising `ConcurrentWriteError` if it already exists."""
        if files.exists(self.spark, self.location(read_version + 1)):
            raise ConcurrentWriteError(
                f"another job wrote to {self.path} meanwhile; this write was left out, so repeat it"
            )
        files.write_text(
            self.spark, self.location(read_version + 1), payload := json.dumps(content)
        )
        self._newest = read_version + 1, json.loads(payload)

    def location(self, version: int) -> str:
        """Return the path of the commit file for `version`."""
        digit_pairs = (
            f"{version // 100**level % 100:02}" for level in reversed(range(_LEVELS))
        )
        return "/".join([self.path, "_commits", *digit_pairs])

    def _greatest_digits(self, directory: str, levels: int) -> str | None:
        if not levels:
            return ""
        # A job that crashed mid-commit may have left the last directory empty.
        for name in files.iter_names_descending(self.spark, directory, "[0-9][0-9]"):
            if (
                suffix := self._greatest_digits(f"{directory}/{name}", levels - 1)
            ) is not None:
                return name + suffix
        return None
