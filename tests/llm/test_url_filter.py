"""Test URL verdicts against hand-labeled cases, reference SQL and brute-force matching. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from loadledger.llm import frames, plain_sql, reports, url_filter
from loadledger.llm.frames import Workspace, create_literal_table
from tests.llm.corpus import assert_equals_sql, assert_runs_no_python, collect_by_id

# Maps each URL to its expected host, path, site rule, pattern and verdict.
CASES = {
    "https://Blog.Example.NET/en/1?x=/de/#top": (
        "blog.example.net",
        "/en/1",
        "example.net/en/",
        None,
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", None, "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", None, "block"),
    "http://net/": ("net", "/", "net/", None, "block"),
    "http://example.net?/": ("example.net", "", None, None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, None, "allow"),
    "http://É.internet/a.net/\n": ("É.internet", "/a.net/\n", None, None, "allow"),
    "x?y=a://b.example.com/de/://c.org/fr/": (
        "b.example.com",
        "/de/://c.org/fr/",
        "example.com/de/",
        None,
        "block",
    ),
    "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", None, "allow"),
    "http://big-CASINO.org/de/": ("big-casino.org", "/de/", None, "^casino^", "block"),
    "http://casinos.org/roads/": ("casinos.org", "/roads/", None, None, "allow"),
    "http://a.org/"
    + "x/" * 20_000
    + "a.exe#b": ("a.org", "/" + "x/" * 20_000 + "a.exe", None, ".exe|", "block"),
    "example.net/casino": ("", "", None, None, "allow"),
    "": ("", "", None, None, "allow"),
    None: ("", "", None, None, "allow"),
}


def make_pattern_rules(spark, *rows):
    return url_filter.build_pattern_rules(
        create_literal_table(spark, ["verdict", "pattern"], rows)
    )


def matches_pattern(pattern: str, address: str) -> bool:
    wildcards = {"*": ".*", "^": r"(\A|[^a-z0-9]|\Z)"}
    regex = "".join(
        wildcards.get(char, re.escape(char))
        for char in pattern.removeprefix("||").removesuffix("|")
    )
    regex = (
        r"^([^/?]*\.)?" * pattern.startswith("||")
        + regex
        + r"\Z" * pattern.endswith("|")
    )
    return bool(re.search(regex, address, re.IGNORECASE))


def test_verdicts_match_hand_labeled_cases(spark, tmp_path):
    spark.createDataFrame(
        list(enumerate(CASES)), "page_id long, url string"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    verdicts_df = reports.url_verdicts(spark, str(tmp_path)).orderBy("page_id")
    assert verdicts_df.select(
        "host", "path", "rule", "pattern", "verdict"
    ).collect() == list(CASES.values())


@pytest.mark.parametrize("broadcast_rows", [frames.BROADCAST_LOOKUP_ROWS, 0])
def test_indexed_rule_lookup_matches_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "BROADCAST_LOOKUP_ROWS", broadcast_rows)
    rng = random.Random(1)
    parts = ["ad", "Ads", "b1", "c", ".", "/", "-", "?", "(", "\\"]
    addresses = ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(500)]
    bodies = [
        "".join(rng.choices([*parts, "*", "^", "^"], k=rng.randint(4, 6)))
        for _ in range(150)
    ]
    rules = [
        (
            rng.choice(["allow", "block"]),
            rng.choice(["", "||"]) + body + rng.choice(["", "|"]),
        )
        for body in bodies
    ]
    pages_df = spark.createDataFrame(
        [(i, f"http://{text}") for i, text in enumerate(addresses)],
        "id int, url string",
    )
    rows = collect_by_id(
        url_filter.apply_url_rules(
            pages_df, make_pattern_rules(spark, *rules), default="unknown"
        ),
        "id",
    )
    for i, address in enumerate(addresses):
        matches = [
            (len(pattern), verdict, pattern)
            for verdict, pattern in rules
            if matches_pattern(pattern, address)
        ]
        assert (rows[i]["verdict"], rows[i]["pattern"]) == max(
            matches, default=(0, "unknown", None)
        )[1:]
    assert len({row["pattern"] for row in rows.values()}) > 15


def test_indexes_rules_by_rarest_complete_token(spark):
    rules = make_pattern_rules(
        spark,
        *(
            ("block", text)
            for text in ("||example.com/a/", "||example.com/unseen", "part*ial")
        ),
    )
    tokens_df = create_literal_table(
        spark, ["token"], [[token] for token in "com com com example example a".split()]
    )
    with Workspace(spark, "test") as workspace:
        index = dict(
            url_filter.index_rules_by_rarest_token(workspace, rules, tokens_df)
            .select("rule.name", "token")
            .collect()
        )
    assert index == {
        "||example.com/a/": "a",
        "||example.com/unseen": "example",
        "part*ial": "",
    }


def test_handles_duplicate_rows_and_rules_and_conflicting_columns(spark):
    pages_df = spark.createDataFrame(
        [("a://b/c", None, 1, 2)] * 2, "url string, address int, token int, rule int"
    )
    rules = make_pattern_rules(
        spark, ("block", "^c^"), ("block", "^c^"), ("allow", "^c^"), ("block", None)
    )
    verdicts_df = url_filter.apply_url_rules(pages_df, rules)
    assert (
        verdicts_df.select("address", "token", "rule", "verdict").collect()
        == [(None, 1, None, "block")] * 2
    )


def test_handles_empty_inputs_and_rejects_invalid_verdict(spark):
    pages_df = create_literal_table(spark, ["url"], [["a://b"]])
    rules = make_pattern_rules(spark, ("block", "b"))
    assert (
        url_filter.apply_url_rules(pages_df, rules.limit(0)).first().verdict == "allow"
    )
    assert url_filter.apply_url_rules(pages_df.limit(0), rules).collect() == []
    with pytest.raises(PySparkException, match="allow or block"):
        url_filter.apply_url_rules(pages_df, make_pattern_rules(spark, ("deny", "b")))


def test_report_matches_sql_and_uses_no_python_udfs(spark, sample_dir, monkeypatch):
    report = reports.url_verdicts(spark, sample_dir)
    site_verdicts_df = report.withColumn(
        "verdict", expr("if(rule IS NULL, NULL, verdict)")
    ).drop("pattern")
    assert_equals_sql(
        site_verdicts_df,
        plain_sql.URL_SITE_RULES,
        pages=reports.read_table(spark, sample_dir, "pages"),
    )
    assert_runs_no_python(monkeypatch, lambda: reports.url_verdicts(spark, sample_dir))
