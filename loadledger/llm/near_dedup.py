"""Near-duplicate detection: Order MinHash generates candidate pairs and banded alignment verifies them.

Documents that share a sketch form a bucket. A single bucket may hold a third of the corpus, so its pairs are
never fully enumerated. The resulting duplicate classes still match an all-pairs alignment within each bucket:

1. Collapse texts with identical word sequences into one representative.
2. Align each bucket member with the bucket's most central member (the pivot). This merges most classes.
3. Check the remaining cross-class pairs. If a bucket has few members outside its largest class, compare them
   with the other members directly. If it has many, as when unrelated texts quote the same passage, use a
   prefix filter to keep only the pairs that share enough shingles to be similar.
"""

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    struct,
)

from loadledger.llm import prefix_filter
from loadledger.llm.frames import Workspace, deduplicate_by_key
from loadledger.llm.order_minhash import OrderMinHash, word_sequences
from loadledger.llm.tasks import ColumnTransform, apply_transforms
from loadledger.operators.graph import connected_components
from loadledger.operators.joins import broadcast_if_small

# With at most this many members outside its largest class, a bucket's candidate pair count is linear in its size.
FEW_OUTSIDERS = 8

_SPLIT_WORDS_STEP = ColumnTransform("text", "words binary", word_sequences)


def find_duplicate_classes(
    documents: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each `doc_id` with its `class_id` (the smallest ID in its connected component) and a `kept` flag.

    Comparison ignores case and whitespace, and long texts are not truncated. Null and empty texts form one
    class, and texts shorter than a shingle match only exact duplicates. Rows with a null ID are dropped; for
    duplicate IDs, the text that sorts first is used. Other columns are ignored. Empty input returns an empty
    DataFrame.

    Lookup tables joined on potentially hot keys are materialized so that Spark can split skewed partitions.
    """
    texts = deduplicate_by_key(
        documents.select("doc_id", "text"), "doc_id", "text"
    ).selectExpr("bigint(doc_id) AS doc_id", "lower(text) AS text")
    sketch_step = ColumnTransform(
        "words", "digest binary, buckets array<long>", minhash.describe
    )
    with Workspace(documents.sparkSession, "near") as workspace:
        sketches = workspace.keep(
            apply_transforms(
                texts, _SPLIT_WORDS_STEP, sketch_step, drop=["text", "words"]
            ),
            "sketches",
        )
        exact_duplicates = workspace.keep(
            _find_exact_duplicates(workspace, sketches), "copies"
        )
        deduplicated = sketches.join(
            broadcast_if_small(exact_duplicates), "doc_id", "anti"
        )
        members = workspace.keep(
            _find_shared_buckets(workspace, deduplicated), "members"
        )
        candidates = workspace.keep(
            members.groupBy("doc_id").agg(F.sum("size").alias("centrality")),
            "candidates",
        )
        candidates = broadcast_if_small(candidates)
        words = workspace.keep(
            apply_transforms(
                texts.join(candidates, "doc_id", "semi"),
                _SPLIT_WORDS_STEP,
                drop=["text"],
            ),
            "words",
        )

        pivot_pairs = workspace.keep(
            _build_pivot_pairs(workspace, members.join(candidates, "doc_id")), "tried"
        )
        classes = connected_components(
            workspace.keep(_similar(pivot_pairs, words, minhash), "pivot_links")
        )
        remaining_pairs = _find_remaining_candidates(
            workspace, _add_class_id(members, classes), words, minhash
        ).join(pivot_pairs, ["a", "b"], "anti")
        edges = workspace.keep(_similar(remaining_pairs, words, minhash), "other_links")
        if not edges.isEmpty():
            classes = connected_components(edges.union(classes))

        canonical_ids = sketches.select("doc_id").join(
            broadcast_if_small(exact_duplicates), "doc_id", "left"
        )
        canonical_ids = canonical_ids.selectExpr(
            "doc_id AS own_id", "coalesce(original, doc_id) AS doc_id"
        )
        return workspace.result(
            _add_class_id(canonical_ids, classes).selectExpr(
                "own_id AS doc_id", "class_id", "own_id = class_id AS kept"
            )
        )


def deduplicate_documents(
    documents: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the document with the smallest ID in each class from `find_duplicate_classes`, preserving all columns."""
    documents = deduplicate_by_key(documents, "doc_id", "text")
    duplicate_ids = (
        find_duplicate_classes(documents, minhash).filter("NOT kept").select("doc_id")
    )
    return documents.join(broadcast_if_small(duplicate_ids), "doc_id", "anti")


def _find_exact_duplicates(workspace: Workspace, sketches: DataFrame) -> DataFrame:
    """Map each exact duplicate's `doc_id` to `original`, the smallest ID with the same word sequence."""
    duplicate_digests = (
        sketches.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = sketches.join(
        broadcast_if_small(workspace.keep(duplicate_digests, "repeated")), "digest"
    )
    return duplicates.filter("doc_id <> original").select("doc_id", "original")


def _find_shared_buckets(workspace: Workspace, sketches: DataFrame) -> DataFrame:
    members = sketches.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = workspace.keep(
        members.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1"),
        "buckets",
    )
    return members.join(broadcast_if_small(shared_buckets), "bucket")


def _to_distinct_pairs(rows: DataFrame) -> DataFrame:
    return (
        rows.selectExpr(
            "least(doc_id, other_id) AS a", "greatest(doc_id, other_id) AS b"
        )
        .filter("a < b")
        .distinct()
    )


def _build_pivot_pairs(workspace: Workspace, members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's pivot: the text in the largest buckets, which is likely the original."""
    pivots = members.groupBy("bucket").agg(
        expr("min_by(doc_id, struct(-centrality, doc_id)) AS other_id")
    )
    return _to_distinct_pairs(
        members.join(broadcast_if_small(workspace.keep(pivots, "pivots")), "bucket")
    )


def _add_class_id(rows: DataFrame, classes: DataFrame) -> DataFrame:
    labelled = rows.join(
        broadcast_if_small(classes.withColumnRenamed("node", "doc_id")),
        "doc_id",
        "left",
    )
    return labelled.withColumn("class_id", coalesce("component", "doc_id")).drop(
        "component"
    )


def _filter_multi_class_groups(
    workspace: Workspace, rows: DataFrame, key: str
) -> DataFrame:
    """Keep rows whose `key` spans multiple classes.

    Adds the group's largest class (`main_class`) and the number of rows outside that class (`outsiders`).
    """
    main_class = expr("max(struct(count, class_id)).class_id AS main_class")
    groups = (
        rows.groupBy(key, "class_id")
        .count()
        .groupBy(key)
        .agg(main_class, expr("sum(count) - max(count) AS outsiders"))
        .filter("outsiders > 0")
    )
    return workspace.keep(
        rows.join(broadcast_if_small(workspace.keep(groups, f"mixed_{key}s")), key),
        f"in_mixed_{key}s",
    )


def _join_across_classes(rows: DataFrame, key: str, *extra_cols: str) -> DataFrame:
    """Self-join on `key` to pair rows from different classes, excluding the main class from the right side."""
    minority_rows = rows.filter("class_id <> main_class").selectExpr(
        key,
        "doc_id AS other_id",
        "class_id AS other_class",
        *(f"{name} AS other_{name}" for name in extra_cols),
    )
    return rows.join(minority_rows, key).filter(
        "class_id = main_class OR class_id < other_class"
    )


def _find_remaining_candidates(
    workspace: Workspace, members: DataFrame, words: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Find all cross-class pairs that share a bucket and could still be similar."""
    multi_class_members = _filter_multi_class_groups(workspace, members, "bucket")
    pairs = _join_across_classes(
        multi_class_members.filter(col("outsiders") <= FEW_OUTSIDERS), "bucket"
    ).select("doc_id", "other_id")
    docs_to_filter = multi_class_members.filter(
        col("outsiders") > FEW_OUTSIDERS
    ).select("doc_id", "class_id")
    if not docs_to_filter.isEmpty():
        prefixes = prefix_filter.prefixes(
            workspace,
            workspace.keep(words.join(docs_to_filter.distinct(), "doc_id"), "crowd"),
            minhash,
        )
        prefix_matches = _join_across_classes(
            _filter_multi_class_groups(workspace, prefixes, "shingle"),
            "shingle",
            "length",
            "left",
        )
        can_reach_threshold = minhash.can_reach(
            least("left", "other_left"), greatest("length", "other_length")
        )
        pairs = pairs.union(
            prefix_matches.filter(can_reach_threshold).select("doc_id", "other_id")
        )
    return _to_distinct_pairs(pairs)


def _similar(pairs: DataFrame, words: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Keep the pairs that pass alignment. Repartitions first to avoid skew, as one pivot may be in most pairs."""
    alignment_step = ColumnTransform(
        "texts",
        "similar boolean",
        lambda text_pairs: [
            [minhash.similar(**pair) for pair in text_pairs.to_pylist()]
        ],
        lambda text_pairs: pc.binary_length(text_pairs.field("first")),
    )
    with_words = pairs.join(words.toDF("a", "first"), "a").join(
        words.toDF("b", "second"), "b"
    )
    with_words = with_words.select(
        "a", "b", struct("first", "second").alias("texts")
    ).repartition("a", "b")
    return (
        apply_transforms(with_words, alignment_step, drop=["texts"])
        .filter("similar")
        .select("a", "b")
    )
