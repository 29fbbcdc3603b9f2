"""Filter out documents whose text statistics are outliers for their language and source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, sqrt, zeroifnull

from loadledger.llm import robust_covariance
from loadledger.llm.frames import Workspace, join_lookup, deduplicate_by_key
from loadledger.llm.tasks import apply_transforms
from loadledger.llm.text_statistics import TEXT_STATISTICS_STEP, COUNT_COLUMNS
from loadledger.operators.joins import broadcast_if_small

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Maps each feature, transformed to be roughly normal, to its scale: the variation expected in any corpus.
FEATURES = {
    "ln(word_chars / n_words)": 0.1,
    "ln(n_words / n_lines)": 0.5,
    "asin(sqrt(least(n_symbols / word_chars, 1)))": 0.04,
    "asin(sqrt(least(n_capitals / word_chars, 1)))": 0.06,
    "asin(sqrt(least(n_digits / word_chars, 1)))": 0.08,
    "asin(sqrt(least(n_punctuation / word_chars, 1)))": 0.04,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}


def assess_quality(
    documents: DataFrame,
    max_distance: float = 6.0,
    support: float = 0.75,
    min_group: int = 50,
) -> DataFrame:
    """Return each document's `doc_id`, `text_statistics` counts, `base_failed`, `distance` and `kept`.

    A document fails the base rules if it has fewer than 10 words or more than 20% of its words are in repeated
    n-grams. The remaining documents are used to fit a minimum covariance determinant (MCD) estimate per `lang`
    and `source`, with support fraction `support`, and are kept if their Mahalanobis distance is at most
    `max_distance`. For normally distributed data, the default rejects 2 in 100,000. A source with fewer than
    `min_group` eligible documents falls back to its language's model, and a rare language to the corpus-wide
    model. If the corpus is also too small, `distance` is null and all eligible documents are kept.

    Null or empty texts have no words and fail; long texts are not truncated. A null language or source is
    treated as a regular value. Rows are not deduplicated or filtered by ID: each yields one output row and
    counts toward the estimates, and identical rows get identical results. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    features = ", ".join(f"{feature} / {scale}" for feature, scale in FEATURES.items())
    texts = documents.selectExpr(
        "doc_id", "make_valid_utf8(text) AS text", "string(lang)", "string(source)"
    )
    with Workspace(documents.sparkSession, "quality") as workspace:
        counts = workspace.keep(
            apply_transforms(texts, TEXT_STATISTICS_STEP, drop=["text"]), "counts"
        ).selectExpr(
            "*",
            f"{base_failed} AS base_failed",
            f"if({base_failed}, NULL, array({features})) AS vector",
            "to_json(array(lang, source)) AS cell",
            "array(to_json(array(lang, source)), to_json(array(lang)), '[]') AS scopes",
        )
        eligible = counts.filter("NOT base_failed")
        groups = workspace.keep(_select_reference_groups(eligible, min_group), "groups")
        vectors = eligible.selectExpr("explode(scopes) AS group", "vector", "doc_id")
        vectors = workspace.keep(
            join_lookup(vectors, groups.select("group").distinct(), ["group"], "semi"),
            "points",
        )
        models = workspace.keep(
            groups.join(
                robust_covariance.fit(vectors, len(FEATURES), support), "group"
            ),
            "models",
        )
        distance = F.round(
            sqrt(robust_covariance.squared_mahalanobis_distance(len(FEATURES))), 4
        )
        return workspace.result(
            join_lookup(counts, models, ["cell"], "left")
            .select("doc_id", *COUNT_COLUMNS, "base_failed", distance.alias("distance"))
            .withColumn(
                "kept", ~col("base_failed") & (zeroifnull("distance") <= max_distance)
            )
        )


def filter_documents(documents: DataFrame, **options) -> DataFrame:
    """Return the documents that pass `assess_quality`, preserving all columns.

    Rows with a null ID are dropped; for duplicate IDs, the text that sorts first is assessed.
    """
    documents = deduplicate_by_key(documents, "doc_id", "text", "lang", "source")
    rejected_ids = (
        assess_quality(documents, **options).filter("NOT kept").select("doc_id")
    )
    return documents.join(broadcast_if_small(rejected_ids), "doc_id", "anti")


def _select_reference_groups(eligible: DataFrame, min_group: int) -> DataFrame:
    """Map each language and source pair (`cell`) to its most specific `group` with at least `min_group` documents."""
    cell_counts = eligible.groupBy("cell", "scopes").count()
    scopes = cell_counts.selectExpr(
        "cell", "count", "posexplode(scopes) AS (width, group)"
    )
    large_groups = (
        scopes.groupBy("group")
        .agg(F.sum("count").alias("size"))
        .filter(col("size") >= min_group)
    )
    return (
        scopes.join(large_groups, "group")
        .groupBy("cell")
        .agg(min_by("group", "width").alias("group"))
    )
