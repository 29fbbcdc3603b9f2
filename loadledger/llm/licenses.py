"""Detect licenses by matching digests of canonicalized text.

Canonicalization follows the SPDX matching guidelines: case, whitespace, punctuation, copyright lines and
spelling variants are ignored, and any other difference prevents a match. The entire text must match, so a
sentence that only mentions or denies a license does not. Each paragraph and line is looked up in addition
to the whole document, since that is where notices appear. So is each *passage*: a run of whole paragraphs
that starts with the same prefix as a known text, such as a source file header.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    inline,
    left,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from loadledger.llm import license_texts
from loadledger.llm.frames import join_lookup, create_literal_table
from loadledger.operators.joins import broadcast_if_small
from loadledger.sources.scratch import materialize

SCOPES = ("document", "passage", "paragraph", "line")

# Length of the canonical paragraph prefix used to find candidate passages. Shorter than a digest, so keys cannot collide.
_PREFIX_CHARS = 24

# Maps spelling variants, or their stems, to the canonical spelling.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "organis": "organiz",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Require a copyright symbol, year or placeholder, because a wrapped line of prose can also start with "copyright".
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n©(]*+(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*+\d{4})"
    r".*?(?=all rights reserved|$)"
)

_RIGHTS_RESERVED = "allrightsreserved"


def _normalize_lines(text: Column) -> Column:
    """Lowercase, strip copyright lines, replace "&" with "and", and keep only letters, digits and newlines."""
    text = regexp_replace(lower(coalesce(text, lit(""))), _COPYRIGHT_LINE, "")
    return regexp_replace(replace(text, lit("&"), lit("and")), r"[^\p{L}\p{N}\n]+", "")


def _split_paragraphs(lines: Column) -> Column:
    return split(btrim(lines, lit("\n")), r"\n\n+")


def _normalize_spelling(lines: Column) -> Column:
    """Normalize spelling and strip "all rights reserved". Lines are joined first so that wrapping has no effect."""
    text = replace(lines, lit("\n"))
    for variant, spelling in SPELLING_VARIANTS.items():
        text = replace(text, lit(variant), lit(spelling))
    return replace(text, lit(_RIGHTS_RESERVED))


def _canonicalize(lines: Column) -> Column:
    """Return the canonical form used for hashing.

    "All rights reserved" is stripped as part of the copyright line, unless it is the entire text.
    """
    return when(
        btrim(lines, lit("\n")) == _RIGHTS_RESERVED, _RIGHTS_RESERVED
    ).otherwise(_normalize_spelling(lines))


def common_licenses(spark: SparkSession) -> DataFrame:
    """Build (`license`, `text`) rows from `license_texts`: full texts with and without titles, and one-line notices."""
    names = [
        (spdx_id, name)
        for spdx_id, aliases in license_texts.NAMES.items()
        for name in (spdx_id, f"{spdx_id} License", *aliases)
    ]
    names = create_literal_table(spark, ["license", "name"], names).selectExpr(
        "license", "explode(array(name, concat('the ', name))) AS name"
    )
    texts = create_literal_table(
        spark, ["license", "text"], list(license_texts.TEXTS.items())
    )
    titled_texts = texts.join(names, "license").select(
        "license", concat_ws("\n", "name", "text")
    )
    notice_prefixes = map(
        " ".join, product(license_texts.NOTICE_SUBJECTS, license_texts.NOTICE_VERBS)
    )
    notices = names.withColumn(
        "opening", explode(lit([*notice_prefixes, *license_texts.NOTICE_LABELS]))
    )
    return texts.union(titled_texts).union(
        notices.select("license", concat_ws(" ", "opening", "name"))
    )


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read each file in `directory` as a (`license`, `text`) row. `license` is the file name without any `.txt` suffix."""
    return spark.read.text(directory, wholetext=True).selectExpr(
        "regexp_replace(_metadata.file_name, '[.]txt$', '') AS license", "value AS text"
    )


def find_licenses(documents: DataFrame, known_licenses: DataFrame) -> DataFrame:
    """Return `doc_id`, `scope` and `license` for each document, passage, paragraph or line matching a known license.

    Only digests and paragraph prefixes are joined against `known_licenses`. A document is scanned again
    only if one of its prefixes matches.
    """
    documents = documents.select("doc_id", "text")
    lines = col("lines")
    units_by_scope = r"""map(
        'document', array(lines), 'paragraph', if(size(paragraphs) > 1, paragraphs, NULL), 'line', split(lines, '\n')
    )"""
    digest = sha2("canonical", 256)
    prefix = left("canonical", lit(_PREFIX_CHARS))
    join_keys = when(col("scope") == "paragraph", array(digest, prefix)).otherwise(
        array(digest)
    )
    units = (
        documents.select("doc_id", _normalize_lines(col("text")).alias("lines"))
        .withColumn("paragraphs", _split_paragraphs(lines))
        .selectExpr("doc_id", f"explode({units_by_scope}) AS (scope, units)")
        .selectExpr("doc_id", "scope", "posexplode(units) AS (position, lines)")
        .withColumn("canonical", _canonicalize(lines))
        .select("doc_id", "scope", "position", explode(join_keys).alias("key"))
    )
    matches = materialize(
        join_lookup(
            units, materialize(_build_license_keys(known_licenses), "licenses"), ["key"]
        ),
        "hits",
    )
    exact_matches = matches.filter("key = digest").select("doc_id", "scope", "license")
    return exact_matches.union(
        _match_passages(documents, matches.filter("key <> digest"))
    )


def _build_license_keys(known_licenses: DataFrame) -> DataFrame:
    """Build a lookup of each text's `digest` and `n_bytes`, keyed by digest and, for multi-paragraph texts, by prefix."""
    lines = col("lines")
    paragraphs = col("paragraphs")
    prefix = when(
        size(paragraphs) > 1, left(_canonicalize(col("first")), lit(_PREFIX_CHARS))
    )
    return (
        known_licenses.select("license", _normalize_lines(col("text")).alias("lines"))
        .filter(r"license IS NOT NULL AND btrim(lines, '\n') <> ''")
        .withColumns(
            {"canonical": _canonicalize(lines), "paragraphs": _split_paragraphs(lines)}
        )
        .selectExpr(
            "*", "sha2(canonical, 256) AS digest", "octet_length(canonical) AS n_bytes"
        )
        .withColumn("first", paragraphs[0])
        .select(
            "license",
            "digest",
            "n_bytes",
            explode(array("digest", prefix)).alias("key"),
        )
        .dropna()
        .distinct()
    )


def _match_passages(documents: DataFrame, prefix_matches: DataFrame) -> DataFrame:
    """Concatenate whole paragraphs from each prefix match until they reach the known text's length, then compare digests."""
    candidates = collect_set(struct("position", "n_bytes", "digest", "license")).alias(
        "starts"
    )
    candidates = materialize(
        prefix_matches.groupBy("doc_id").agg(candidates), "openings"
    )
    passage_expr = """aggregate(
        slice(paragraphs, position + 1, n_bytes), '', (run, next) -> if(octet_length(run) < n_bytes, run || next, run)
    )"""
    return (
        documents.join(
            broadcast_if_small(candidates.select("doc_id")), "doc_id", "semi"
        )
        .join(candidates, "doc_id")
        .withColumn(
            "paragraphs",
            transform(
                _split_paragraphs(_normalize_lines(col("text"))), _normalize_spelling
            ),
        )
        .select("doc_id", "paragraphs", inline("starts"))
        .filter(f"sha2({passage_expr}, 256) = digest")
        .selectExpr("doc_id", "'passage' AS scope", "license")
    )


def scan(documents: DataFrame, known_licenses: DataFrame) -> DataFrame:
    """Return each `doc_id` with its primary `license`, that match's `scope`, all matched `licenses`, and `permissive`.

    Named licenses take priority over "all rights reserved", then wider scopes over narrower ones, with ties broken
    by license name. `permissive` is true if the primary license and all other named licenses are permissive.
    Documents with no match, including null or empty texts, get an empty `licenses` array and nulls for the rest.
    Texts are never truncated. Rows with the same id are reported as one document, and rows with a null id are
    dropped. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    is_reserved = col("license") == license_texts.ALL_RIGHTS_RESERVED
    priority = struct(
        is_reserved, array_position(lit(list(SCOPES)), col("scope")), "license", "scope"
    )
    all_permissive = bool_and(
        when(~is_reserved, col("license").isin(*license_texts.PERMISSIVE))
    )
    doc_licenses = (
        find_licenses(documents, known_licenses)
        .groupBy("doc_id")
        .agg(
            F.min(priority).alias("main"),
            sort_array(collect_set("license")).alias("licenses"),
            coalesce(all_permissive, lit(False)).alias("permissive"),
        )
    )
    all_documents = (
        documents.select("doc_id")
        .dropna()
        .distinct()
        .join(doc_licenses, "doc_id", "left")
    )
    return all_documents.selectExpr(
        "doc_id",
        "main.license",
        "main.scope",
        "coalesce(licenses, array()) AS licenses",
        "permissive",
    )
