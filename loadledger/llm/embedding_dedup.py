"""Detect near-duplicate embeddings using spherical k-means cells and blockwise cosine similarity within each cell.

Each block comparison emits a link count and one component edge per vector instead of all matching pairs.
Vectors within half the threshold angle of the same centroid are all pairwise linked. If there are enough to fill
a block, they are treated as a clique whose links are counted without matrix multiplication, which keeps the
cost linear for large groups of near-duplicates.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    pmod,
    xxhash64,
    zeroifnull,
)

from loadledger.llm.frames import Workspace, join_lookup, deduplicate_by_key
from loadledger.llm.spherical_cells import SphericalCells, normalize_vectors
from loadledger.llm.tasks import map_groups
from loadledger.operators.combine import union_by_name
from loadledger.operators.graph import connected_components
from loadledger.operators.ordered import preceding_window

BLOCK_SIZE = 1_024

# Well above the floating-point error of a cosine, so links within a clique cannot be false positives.
_CLIQUE_MARGIN = 1e-9

_TILE_KEY = ["cell", "low", "high"]

_IS_VALID_EMBEDDING = """
    label IS NOT NULL
    AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
"""


def find_duplicate_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    cells: SphericalCells = SphericalCells(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each `vec_id` with `n_links`, `component_id` (the minimum id in its connected component) and `kept`.

    Two vectors are linked if they have the same `label`, share a cell, and the cosine similarity of their
    `embedding` values is at least `min_cosine`. There are no false positives; a pair is missed only if the
    vectors share no cell. Cells are compared exhaustively regardless of size, with each task handling two
    blocks of about `block_size` vectors.

    Exact duplicates are always linked, and only one representative is compared. A vector has no links if its
    label is null, or if it is null, empty, all zeros or contains a null or non-finite value. Vectors of
    different dimensions are never linked. Rows with a null id are dropped; for duplicate ids, the vector that
    sorts first is used. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    deduped_df = deduplicate_by_key(
        embeddings.select("vec_id", "embedding", "label"),
        "vec_id",
        "embedding",
        "label",
    )
    deduped_df = deduped_df.withColumn("vec_id", col("vec_id").cast("long"))
    with Workspace(embeddings.sparkSession, "vectors") as workspace:
        valid_df = deduped_df.filter(_IS_VALID_EMBEDDING).selectExpr(
            "vec_id", "unhex(md5(to_json(struct(label, embedding)))) AS digest"
        )
        valid_df = workspace.keep(valid_df, "usable")
        representatives_df = valid_df.groupBy("digest").agg(
            F.min("vec_id").alias("node"), count("*").alias("copies")
        )
        representatives_df = workspace.keep(representatives_df, "firsts")
        vectors_df = deduped_df.join(
            representatives_df.selectExpr("node AS vec_id", "copies"), "vec_id"
        ).selectExpr(
            "vec_id",
            "copies",
            "embedding AS vector",
            "array(xxhash64(label, size(embedding))) AS cells",
        )
        edges_df = _find_similarity_edges(
            workspace,
            cells.assign(workspace, vectors_df, min_cosine),
            min_cosine,
            block_size,
            waves=cells.probes,
        )
        link_counts_df = edges_df.groupBy(col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        nodes_df = representatives_df.join(link_counts_df, "node", "left")
        nodes_df = workspace.keep(
            nodes_df.join(connected_components(edges_df), "node", "left"), "nodes"
        )
        return workspace.result(
            deduped_df.select("vec_id")
            .join(
                valid_df.select("vec_id", "digest").join(nodes_df, "digest"),
                "vec_id",
                "left",
            )
            .selectExpr(
                "vec_id",
                "zeroifnull(links) + zeroifnull(copies - 1) AS n_links",
                "coalesce(component, node, vec_id) AS component_id",
            )
            .withColumn("kept", expr("vec_id = component_id"))
        )


def deduplicate_embeddings(embeddings: DataFrame, **options) -> DataFrame:
    """Return the row with the smallest id in each group from `find_duplicate_groups`, preserving all columns."""
    embeddings = deduplicate_by_key(embeddings, "vec_id", "embedding", "label")
    return embeddings.join(
        find_duplicate_groups(embeddings, **options).filter("kept"), "vec_id", "semi"
    )


def _find_similarity_edges(
    workspace: Workspace,
    assigned_df: DataFrame,
    min_cosine: float,
    block_size: int,
    waves: int,
) -> DataFrame:
    """Return edges from vector `a` to `b`, each with a partial link count for `a` in `links`.

    Tiles are processed in `waves` batches, so only one batch is on disk at a time.
    """
    assigned_df = _assign_cliques(workspace, assigned_df, min_cosine, block_size)
    tiles_df = _build_tiles(workspace, assigned_df, block_size)
    edge_dfs = [
        assigned_df.filter("in_clump").selectExpr(
            "vec_id AS a", "clump AS b", "clump_copies - copies AS links"
        )
    ]
    for batch_index in range(waves):
        batch_df = tiles_df.filter(pmod(xxhash64(*_TILE_KEY), waves) == batch_index)
        batch_edges_df = map_groups(
            batch_df,
            _TILE_KEY,
            partial(_compare_blocks, min_cosine),
            "a long, b long, links long",
        )
        edge_dfs.append(workspace.keep(batch_edges_df, f"links_{batch_index}"))
    return union_by_name(edge_dfs)


def _assign_cliques(
    workspace: Workspace, assigned_df: DataFrame, min_cosine: float, min_size: int
) -> DataFrame:
    """Add clique membership columns to each vector.

    `in_clump` flags members and `clump` is the clique's minimum id (0 for non-members). For members,
    `clump_copies` is the clique's size including exact duplicates.
    """
    is_near_centroid = (
        col("cosine") >= math.cos(math.acos(min_cosine) / 2) + _CLIQUE_MARGIN
    )
    assigned_df = assigned_df.withColumn("home", col("cells")[0])
    cliques_df = (
        assigned_df.filter(is_near_centroid)
        .groupBy("home")
        .agg(
            F.min("vec_id").alias("clump"),
            F.sum("copies").alias("clump_copies"),
            count("*").alias("size"),
        )
        .filter(col("size") >= min_size)
    )
    return (
        join_lookup(
            assigned_df,
            workspace.keep(cliques_df.drop("size"), "clumps"),
            ["home"],
            "left",
        )
        .withColumn("in_clump", is_near_centroid & col("clump").isNotNull())
        .withColumn("clump", expr("if(in_clump, clump, 0)"))
    )


def _build_tiles(
    workspace: Workspace, assigned_df: DataFrame, block_size: int
) -> DataFrame:
    """Replicate each vector once per tile (pair of blocks in a cell) that includes its block.

    Block pairs within the same clique are skipped.
    """
    assigned_df = assigned_df.withColumn("cell", explode("cells"))
    group_keys = ["cell", "in_clump", "clump"]
    blocks_df = (
        assigned_df.groupBy(group_keys)
        .agg(ceil(count("*") / block_size).alias("blocks"))
        .withColumn(
            "first_block",
            zeroifnull(
                F.sum("blocks").over(preceding_window(["cell"], "in_clump", "clump"))
            ),
        )
        .withColumn("skipped", expr("if(in_clump, blocks, 0)"))
        .withColumn(
            "partners",
            F.sum("blocks").over(Window.partitionBy("cell")) - col("skipped"),
        )
    )
    return (
        join_lookup(
            assigned_df,
            workspace.keep(blocks_df.filter("partners > 0"), "blocks"),
            group_keys,
        )
        .withColumn("block", expr("first_block + pmod(xxhash64(vec_id), blocks)"))
        .withColumn("other", expr("explode(sequence(0, partners - 1))"))
        .withColumn("other", expr("if(other < first_block, other, other + skipped)"))
        .selectExpr(
            "cell",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "block",
            "vec_id",
            "copies",
            "vector",
            "filter(cells, own -> own < cell) AS earlier_cells",
        )
    )


def _shares_earlier_cell(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that also share an earlier cell and are therefore counted there."""
    earlier_cells = tile["earlier_cells"].combine_chunks()
    cells = earlier_cells.values.to_numpy()
    offsets = earlier_cells.offsets.to_numpy()
    lengths = earlier_cells.value_lengths().to_numpy()
    has_shared_cell = np.zeros(len(left), bool)
    for left_pos, right_pos in np.ndindex(lengths.max(), lengths.max()):
        is_same_cell = cells.take(offsets[left] + left_pos, mode="clip") == cells.take(
            offsets[right] + right_pos, mode="clip"
        )
        has_shared_cell |= (
            is_same_cell & (left_pos < lengths[left]) & (right_pos < lengths[right])
        )
    return has_shared_cell


def _label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of `size` nodes with the smallest node index in its connected component."""
    labels = np.arange(size)
    while (labels[left] != labels[right]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[left], labels[right]),
            np.minimum(labels[left], labels[right]),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _compare_blocks(min_cosine: float, tile: pa.Table) -> dict:
    tile = tile.sort_by("vec_id")
    vectors = normalize_vectors(tile)
    ids = tile["vec_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    low_indices, high_indices = (
        np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
        for side in ("low", "high")
    )
    is_similar = vectors[low_indices] @ vectors[high_indices].T >= min_cosine
    rows, columns = np.nonzero(
        np.triu(is_similar, 1) if tile["low"][0] == tile["high"][0] else is_similar
    )
    left = low_indices[rows]
    right = high_indices[columns]
    is_new_pair = ~_shares_earlier_cell(tile, left, right)
    left = left[is_new_pair]
    right = right[is_new_pair]
    link_counts = (
        np.bincount(left, copies[right], len(ids))
        + np.bincount(right, copies[left], len(ids))
    ).astype(np.int64)
    has_links = link_counts > 0
    return {
        "a": ids[has_links],
        "b": ids[_label_components(len(ids), left, right)][has_links],
        "links": link_counts[has_links],
    }
