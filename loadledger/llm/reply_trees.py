"""Select root-to-leaf paths in reply trees using pointer jumping (binary lifting) implemented as self-joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    row_number,
    struct,
)

from loadledger.llm.frames import (
    Workspace,
    join_lookup,
    has_duplicate_keys,
    deduplicate_by_key,
)
from loadledger.operators.combine import union_by_name
from loadledger.operators.joins import lookup_join
from loadledger.operators.ordered import with_max_before, with_sums_before
from loadledger.sources.scratch import materialize

_MESSAGE_KEY = ["conv_id", "message_id"]
_CONTENT_COLUMNS = ["parent_id", "score", "role", "text"]
_MAX_TURN = 2**63 - 1


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into messages whose parent is the previous turn.

    Every row with a non-null `conv_id` becomes a message. Null turns sort last, and ties are broken by role and
    text, nulls last. Texts are shuffled only if there are ties, and long conversations are linked in blocks.
    """
    messages = turns.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id", f"coalesce(bigint(turn), {_MAX_TURN}) AS message_id", "role", "text"
    )
    if has_duplicate_keys(messages, _MESSAGE_KEY):
        messages = materialize(_renumber_messages(messages), "turns")
    previous_ids = with_max_before(
        messages.select(_MESSAGE_KEY), ["conv_id"], "message_id", "message_id"
    )
    # Aggregating tells the optimizer that the join key is unique, so it can drop the join when only texts are read.
    parents = previous_ids.groupBy(_MESSAGE_KEY).agg(
        F.max("message_id_before").alias("parent_id")
    )
    return messages.join(parents, _MESSAGE_KEY, "left").withColumn("score", lit(0.0))


def _renumber_messages(messages: DataFrame) -> DataFrame:
    """Assign sequential message IDs within each conversation, starting at 1."""
    counts = with_sums_before(
        messages.groupBy(_MESSAGE_KEY).count(), ["conv_id"], "message_id", ["count"]
    )
    tiebreak_window = Window.partitionBy(_MESSAGE_KEY).orderBy(
        asc_nulls_last("role"), asc_nulls_last("text")
    )
    new_id = col("count_before") + row_number().over(tiebreak_window)
    return messages.join(counts, _MESSAGE_KEY).select(
        "conv_id", new_id.alias("message_id"), "role", "text"
    )


def select_best_turns(
    messages: DataFrame, branches: int, max_small_tree_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return `find_best_paths` with each message's `role` and `text`, split into (small trees, large trees).

    A small tree has at most `max_small_tree_size` messages. It is matched to its paths in a single task and
    stays partitioned by `conv_id`, so assembling its turns needs no further shuffle. The messages of a large
    tree are distributed across all tasks.
    """
    messages = deduplicate_by_key(
        messages.select(*_MESSAGE_KEY, *_CONTENT_COLUMNS),
        _MESSAGE_KEY,
        *_CONTENT_COLUMNS,
    )
    paths = find_best_paths(messages, branches)
    texts = messages.select(*_MESSAGE_KEY, "role", "text")
    tree_sizes = messages.groupBy("conv_id").count()
    large_trees = materialize(
        tree_sizes.filter(col("count") > max_small_tree_size).select("conv_id"), "trees"
    )
    large_tree_count = large_trees.count()

    def filter_by_tree_size(df: DataFrame, small: bool) -> DataFrame:
        if not large_tree_count:
            return df.filter(lit(small))
        return join_lookup(
            df, large_trees, ["conv_id"], "anti" if small else "semi", large_tree_count
        )

    path_positions = paths.select(
        *_MESSAGE_KEY, struct(*paths.drop(*_MESSAGE_KEY).columns).alias("place")
    )
    small_tree_turns = (
        filter_by_tree_size(union_by_name([texts, path_positions]), small=True)
        .repartition("conv_id")
        .withColumn(
            "places", collect_list("place").over(Window.partitionBy(_MESSAGE_KEY))
        )
        .filter("place IS NULL")
        .select(*texts.columns, inline("places"))
    )
    return small_tree_turns, filter_by_tree_size(texts, small=False).join(
        filter_by_tree_size(paths, small=False), _MESSAGE_KEY
    )


def find_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on the top `branches` root-to-leaf paths of each conversation.

    `messages` has `conv_id`, `message_id`, `parent_id` and `score`. The result has `conv_id`, `branch` (the path's
    rank), `path_score` (its mean score), `path_length`, and each message's zero-based `position` and
    `message_id`. Score ties are broken by longest path, then by smallest leaf ID.

    A tree of depth d needs log2(d) joins to score every path and as many again to expand the selected ones.
    Each join has one narrow row per message, regardless of the branching factor.

    A message with a null or missing parent is a root. Messages in or descended from a cycle are excluded. Null
    and NaN scores count as zero. Rows with a null `conv_id` or `message_id` are dropped; for duplicate keys, the
    row that sorts first is used. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    messages = deduplicate_by_key(
        messages.select(*_MESSAGE_KEY, "parent_id", "score"),
        _MESSAGE_KEY,
        "parent_id",
        "score",
    )
    path_cols = ["conv_id", "branch", "path_score", "path_length"]
    with Workspace(messages.sparkSession, "replies") as workspace:
        edges = messages.selectExpr(
            *_MESSAGE_KEY,
            "parent_id AS above",
            "1L AS length",
            "zeroifnull(nanvl(double(score), 0)) AS total",
        )
        *jump_tables, root_paths = ancestor_tables = _build_ancestor_tables(
            workspace, edges
        )
        parents = (
            ancestor_tables[0].selectExpr("conv_id", "above AS message_id").distinct()
        )
        rank_window = Window.partitionBy("conv_id").orderBy(
            desc("path_score"), desc("length"), "message_id"
        )
        paths = (
            root_paths.filter("above IS NULL")
            .join(parents, _MESSAGE_KEY, "anti")
            .withColumns(
                {"path_score": expr("total / length"), "path_length": col("length")}
            )
            .withColumn("branch", row_number().over(rank_window))
            .filter(col("branch") <= branches)
            .selectExpr(*path_cols, "length - 1 AS position", "message_id")
        )
        for level, jump_table in reversed(list(enumerate(jump_tables))):
            ancestor = f"struct(position - {2**level} AS position, above AS message_id)"
            message_and_ancestor = f"array(struct(position, message_id), {ancestor})"
            paths = paths.join(
                jump_table.filter("above IS NOT NULL"), _MESSAGE_KEY, "left"
            )
            paths = paths.selectExpr(
                *path_cols, f"inline({message_and_ancestor})"
            ).filter("position >= 0")
        return workspace.result(paths)


def _build_ancestor_tables(workspace: Workspace, edges: DataFrame) -> list[DataFrame]:
    """Build the jump tables for binary lifting.

    Table k holds each message's ancestor 2**k levels up (`above`), with the `length` and score `total` of the
    path to it. Iteration stops when every path has passed its root, or when an iteration resolves no further
    paths, which means the remaining ones lead into cycles.
    """
    tables, prev_unresolved_count = [], None
    while True:
        edges = workspace.keep(edges, f"jump_{len(tables)}")
        tables.append(edges)
        row_count, unresolved_count = edges.selectExpr(
            "count(*)", "count(above)"
        ).first()
        if unresolved_count in (0, prev_unresolved_count):
            return tables
        prev_unresolved_count = unresolved_count
        ancestors = edges.selectExpr(
            "conv_id", "message_id AS above", "struct(above, length, total) AS further"
        )
        extended = lookup_join(
            edges.filter("above IS NOT NULL"),
            ancestors,
            ["conv_id", "above"],
            "left",
            row_count,
        )
        edges = extended.selectExpr(
            *_MESSAGE_KEY,
            "further.above",
            "length + zeroifnull(further.length) AS length",
            "total + zeroifnull(further.total) AS total",
        ).union(edges.filter("above IS NULL"))
