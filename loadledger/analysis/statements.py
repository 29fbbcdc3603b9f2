"""SQL statement reports: runtime regressions and total runtime per normalized statement."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lower, regexp_replace, trim

from loadledger.functions import clock, terms
from loadledger.functions.clock import WEEK
from loadledger.operators.ordered import exact_medians
from loadledger.operators.ticks import between
from loadledger.sources.scratch import materialize

_WORD_CHARACTER = r"[\p{L}\w$]"
_QUOTED_NAME = r'("[^"]*+")'
_STRING = rf"(?:(?<!{_WORD_CHARACTER})[enx])?(')(?:[^'\\]++|\\.|'')*+'"
_COMMENT = r"/\*.*?\*/|--[^\r\n]*+"
_NUMBER = rf"(?<!{_WORD_CHARACTER})(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?+(?!{_WORD_CHARACTER})"
_OPERATOR = r"[-+*/%^&|#@~=<>!]"

# Keywords that precede a value, so a following + or - is a unary sign.
_KEYWORDS_BEFORE_VALUE = "and|between|by|case|distinct|else|having|interval|limit|not|offset|on|or|select|then|when|where"

# (pattern, replacement) pairs, applied in order. The first matches quoted identifiers, string literals and
# comments in a single pass, because each may contain the others' delimiters. It preserves identifiers and
# replaces each string literal with a single quote as a marker.
_NORMALIZATION_RULES = (
    (f"(?s){_QUOTED_NAME}|{_STRING}|{_COMMENT}", " $1$2 "),
    (f" ' |{_NUMBER}", " ? "),
    (r"\s++", " "),
    (rf" ?({_OPERATOR}|[,.():;\[\]]) ?", "$1"),
    (rf"(^|{_OPERATOR}|[,(\[])[-+]++\?", "$1?"),
    (rf"(?<!{_WORD_CHARACTER})({_KEYWORDS_BEFORE_VALUE})[-+]++\?", "$1 ?"),
    (r"\?(?:,\?)++", "?"),
    (r"(\((?:[^()]++|\([^()]*+\))*+\))(?:,\1)++", "$1"),
    (r";++\z", ""),
)


def normalize_statement(text: Column) -> Column:
    """Lowercase a statement and strip comments, extra whitespace and trailing semicolons.

    Each literal (including its sign) or list of literals becomes `?`. Consecutive identical row tuples collapse to one.
    """
    text = lower(text)
    for pattern, replacement in _NORMALIZATION_RULES:
        text = regexp_replace(text, pattern, replacement)
    return trim(text)


def aggregate_by_normalized_statement(query_log: DataFrame) -> DataFrame:
    """Aggregate run count, runtime and the number of distinct texts (`wordings`) per normalized statement.

    A dashboard query with a new date literal on each refresh never ranks among the longest-running
    statements, because each text runs only once. Normalizing reveals its total cost. Runs are
    pre-aggregated by text, so each distinct text is normalized only once.
    """
    stats_by_text = (
        query_log.filter(f"{terms.IS_NOT_SYSTEM_QUERY} AND querytxt IS NOT NULL")
        .select(
            "query_id",
            "querytxt",
            clock.elapsed_micros("starttime", "endtime").alias("micros"),
        )
        .distinct()
        .groupBy(trim("querytxt").alias("text"))
        .agg(
            expr("count(*) AS runs"),
            expr("sum(greatest(micros, 0)) AS total_micros"),
            expr("max(greatest(micros, 0)) AS max_micros"),
            expr("max(query_id) AS max_query_id"),
        )
    )
    return stats_by_text.groupBy(
        normalize_statement(col("text")).alias("statement_shape")
    ).agg(
        expr("count(*) AS wordings"),
        expr("sum(runs) AS runs"),
        expr("sum(total_micros) / 1e6 AS total_sec"),
        expr("max(max_micros) / 1e6 AS max_sec"),
        expr("max(max_query_id) AS max_query_id"),
    )


def find_runtime_regressions(query_log: DataFrame, tick: datetime) -> DataFrame:
    """Compare each statement's exact median runtime in the seven full days before `tick` with the prior week."""
    window_end = clock.start_of_day(clock.to_naive_utc(tick))
    completed_queries = query_log.filter(
        f"{terms.IS_NOT_SYSTEM_QUERY} AND aborted = 0 AND querytxt IS NOT NULL AND endtime > starttime"
    )
    runs = between(
        completed_queries, "starttime", window_end - 2 * WEEK, window_end
    ).select(
        "query_id",
        expr("trim(db_name) AS db_name"),
        expr("trim(querytxt) AS statement_text"),
        terms.hash_texts("trim(db_name)", "trim(querytxt)").alias("statement"),
        (col("starttime") >= clock.timestamp_literal(window_end - WEEK)).alias(
            "recent"
        ),
        clock.elapsed_micros("starttime", "endtime").alias("micros"),
    )
    runs = materialize(runs, "runs")
    durations = runs.select("query_id", "statement", "recent", "micros").distinct()
    weekly_comparison = (
        exact_medians(durations, ["statement", "recent"], "micros")
        .groupBy("statement")
        .agg(
            expr("max(size) FILTER (WHERE NOT recent) AS prior_runs"),
            expr("max(size) FILTER (WHERE recent) AS recent_runs"),
            expr("max(median) FILTER (WHERE NOT recent) / 1e6 AS prior_median_sec"),
            expr("max(median) FILTER (WHERE recent) / 1e6 AS recent_median_sec"),
        )
        .filter("prior_runs > 0 AND recent_runs > 0")
        .withColumn("slowdown", expr("recent_median_sec / prior_median_sec"))
    )
    return (
        runs.select("statement", "db_name", "statement_text")
        .distinct()
        .join(weekly_comparison, "statement")
        .drop("statement")
    )
