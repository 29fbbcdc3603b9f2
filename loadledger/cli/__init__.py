"""Command-line interface: `python -m loadledger <command>`."""

import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from loadledger.cli.arguments import build_parser
from loadledger.cli.commands import EXIT_DATABASE_UNREACHABLE
from loadledger.session import build_session
