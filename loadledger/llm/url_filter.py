"""Match URLs against any number of allow/block rules while evaluating only a few regexes per URL.

A token is a maximal run of ASCII letters and digits. Each rule is indexed by one token that every matching
URL must contain: the one that is rarest in the input URLs. Joining on a URL's tokens then yields its
candidate rules. A rule with no such token is indexed by the empty token, which is added to every URL.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    struct,
    translate,
    when,
)

from loadledger.llm.frames import (
    Workspace,
    join_lookup,
    create_literal_table,
    unique_column_name,
)

# Keywords and paths that indicate gambling, adult, pharmacy, advertising and spam sites, and non-content pages.
BLOCKLIST_PATTERNS = (
    "^casino^",
    "^poker^",
    "^bets^",
    "^betting^",
    "||adult-",
    "^porn^",
    "^xxx^",
    "^pills^",
    "^viagra^",
    "||ads^",
    "/ads/",
    "^adserver^",
    "||spam^",
    "/wp-admin/",
    "/wp-login.php",
    "/cart/*?",
    "^sessionid=",
    ".exe|",
)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_rules(
    df: DataFrame, name: Column, is_site: bool, regex: Column, wildcard_pattern: Column
) -> DataFrame:
    """Convert rules to the common schema. `wildcard_pattern` is a rule's literal text, with `*` matching anything."""
    required_tokens = regexp_extract_all(
        _ascii_lower(wildcard_pattern), lit("(?<![a-z0-9*])[a-z0-9]++(?!\\*)"), 0
    )
    verdict = expr(
        "if(verdict IN ('allow', 'block'), verdict, raise_error('a verdict must be allow or block'))"
    )
    rule = struct(
        lit(is_site).alias("is_site"),
        length(name).alias("length"),
        verdict.alias("verdict"),
        name.alias("name"),
    )
    return df.filter(name.isNotNull()).select(
        rule.alias("rule"), regex.alias("regex"), required_tokens.alias("tokens")
    )


def build_site_rules(df: DataFrame) -> DataFrame:
    """Build rules from `verdict`, `host` and `path`. Each matches a path prefix on its host and all subdomains."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    host_regex, path_regex = (
        regexp_replace(part, r"\p{Punct}", r"\\$0") for part in (host, path)
    )
    regex = concat(lit(r"^(?:[^/?]*\.)?"), host_regex, lit(r"(?=[/?]|\z)"), path_regex)
    return _build_rules(
        df, concat(host, path), True, regex, concat(host, lit("/"), path, lit("*"))
    )


def build_pattern_rules(df: DataFrame) -> DataFrame:
    """Build rules from `verdict` and `pattern`, matched case-insensitively against the host, path and query.

    `*` matches any text, and `^` matches the start, the end, or a non-alphanumeric character.
    A leading `||` anchors the pattern to the start of a host label, and a trailing `|` anchors it to the end.
    """
    pattern = col("pattern")
    has_host_anchor = pattern.startswith("||")
    has_end_anchor = pattern.endswith("|")
    body = regexp_replace(pattern, r"^\|\||\|\z", "")
    regex = regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    regex = replace(
        regexp_replace(regex, r"\*+", ".*"), lit("^"), lit(r"(?:\A|[^a-z0-9]|\z)")
    )
    regex = concat_ws(
        "",
        lit("(?is)"),
        when(has_host_anchor, r"^(?:[^/?]*\.)?"),
        regex,
        when(has_end_anchor, r"\z"),
    )
    return _build_rules(
        df,
        pattern,
        False,
        regex,
        concat_ws("", when(~has_host_anchor, "*"), body, when(~has_end_anchor, "*")),
    )


def unwanted_patterns(spark: SparkSession) -> DataFrame:
    """Return block rules for `BLOCKLIST_PATTERNS`."""
    return build_pattern_rules(
        create_literal_table(
            spark,
            ["verdict", "pattern"],
            [("block", pattern) for pattern in BLOCKLIST_PATTERNS],
        )
    )


def _url_part(group_index: int) -> Column:
    return regexp_extract(
        coalesce("url", lit("")), "://([^/?#]*)([^?#]*)([^#]*)", group_index
    )


def index_rules_by_rarest_token(
    workspace: Workspace, rules: DataFrame, url_tokens: DataFrame
) -> DataFrame:
    """Return each distinct rule with its least frequent `token`. Ties go to the longest token."""
    rule_tokens = workspace.keep(
        rules.selectExpr("rule", "regex", "explode_outer(tokens) AS token").fillna(""),
        "options",
    )
    token_counts = (
        join_lookup(
            url_tokens, rule_tokens.select("token").distinct(), ["token"], "semi"
        )
        .groupBy("token")
        .count()
    )
    rarest_token = expr(
        "min_by(token, struct(zeroifnull(count), -length(token), token)) AS token"
    )
    return (
        rule_tokens.join(workspace.keep(token_counts, "counts"), "token", "left")
        .groupBy("rule", "regex")
        .agg(rarest_token)
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Match each `url` and add `host`, `path`, the highest-priority site `rule` or `pattern`, and its `verdict`.

    `rules` is a union of `build_site_rules` and `build_pattern_rules` outputs. Site rules take precedence over
    patterns, then longer rules over shorter ones, then block over allow. The host runs from the first `://`
    to the next `/`, `?` or `#`, with A-Z lowercased. The path runs from there to the next `?` or `#`.

    A URL that is null or has no `://` gets an empty host and path. Long URLs are not truncated. Every input
    row, including duplicates, produces one output row, and output columns replace input columns of the same
    name. Rules with a null host or pattern are ignored. With no rules, every row gets the `default` verdict.
    Empty input produces empty output.
    """
    host = _ascii_lower(_url_part(1))
    path = _url_part(2)
    join_key = unique_column_name(pages, "address")
    normalized_url = concat(host, path, _url_part(3))
    tokens = array_union(split(_ascii_lower(col(join_key)), "[^a-z0-9]+"), lit([""]))
    with Workspace(pages.sparkSession, "urls") as workspace:
        distinct_urls = workspace.keep(
            pages.select(normalized_url.alias(join_key)).distinct(), "addresses"
        )
        url_tokens = distinct_urls.withColumn("token", explode(tokens))
        candidates = join_lookup(
            url_tokens,
            workspace.keep(
                index_rules_by_rarest_token(workspace, rules, url_tokens), "index"
            ),
            ["token"],
        )
        best_matches = workspace.result(
            candidates.filter(rlike(join_key, "regex"))
            .groupBy(join_key)
            .agg(F.max("rule").alias("rule"))
        )
    parsed_pages = pages.drop("host", "path", "rule", "pattern", "verdict").withColumns(
        {"host": host, "path": path}
    )
    result_columns = {
        "rule": expr("if(rule.is_site, rule.name, NULL)"),
        "pattern": expr("if(NOT rule.is_site, rule.name, NULL)"),
        "verdict": coalesce("rule.verdict", lit(default)),
    }
    return (
        parsed_pages.withColumn(join_key, normalized_url)
        .join(best_matches, join_key, "left")
        .withColumns(result_columns)
        .drop(join_key)
    )
