"""Test embedding deduplication against the full cosine similarity matrix."""

import numpy as np
import pyarrow as pa
import pytest

from loadledger.llm import embedding_dedup, plain_sql, reports
from loadledger.llm.spherical_cells import SphericalCells, fit_centroids
from tests.llm.corpus import assert_equals_sql

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force(
    vectors: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's degree and connected component in the all-pairs similarity graph."""
    adjacency = (normalize(vectors) @ normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    components = np.arange(len(vectors))
    previous = None
    while not np.array_equal(components, previous):
        components, previous = (
            np.where(adjacency, components, len(vectors)).min(axis=1),
            components,
        )
    return adjacency.sum(axis=1) - 1, components


def run_dedup(
    spark, vectors: np.ndarray, labels: np.ndarray, **options
) -> tuple[np.ndarray, np.ndarray]:
    table = pa.table(
        {"vec_id": np.arange(len(vectors)), "embedding": list(vectors), "label": labels}
    )
    result = (
        embedding_dedup.find_duplicate_groups(spark.createDataFrame(table), **options)
        .toArrow()
        .sort_by("vec_id")
    )
    return result["n_links"].to_numpy(), result["component_id"].to_numpy()


def test_fits_one_centroid_per_cluster():
    rng = np.random.default_rng(0)
    vectors = normalize(
        np.eye(16)[rng.integers(0, 4, 400)] + rng.normal(0, 0.02, (400, 16))
    )
    centroids = fit_centroids(vectors, 30, 0.92)
    assert sorted(centroids.argmax(axis=1)) == [0, 1, 2, 3] and centroids.max(
        axis=1
    ) == pytest.approx(1, abs=0.01)


@pytest.mark.parametrize(
    "cells",
    [SphericalCells(), SphericalCells(cell_size=128, fan_out=12, sample_size=1_000)],
)
def test_recall_just_above_threshold_with_one_or_two_levels(spark, cells):
    rng = np.random.default_rng(1)
    originals = normalize(rng.normal(size=(2_000, 64)))
    vectors = np.vstack(
        [originals, originals + 0.19 * normalize(rng.normal(size=(2_000, 64)))]
    )
    labels = np.zeros(4_000, np.int32)
    (degrees, _), (expected_degrees, _) = run_dedup(
        spark, vectors, labels, cells=cells
    ), brute_force(vectors, labels)
    assert (
        degrees <= expected_degrees
    ).all() and degrees.sum() >= 0.97 * expected_degrees.sum() > 3_000


def test_cluster_duplicates_and_chain_match_brute_force_across_blocks(spark):
    rng = np.random.default_rng(2)
    angles = np.arange(12) * 0.15
    cluster = rng.normal(size=16) + rng.normal(0, 0.11, (300, 16))
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), [(0, 0), (0, 14)]
    )
    vectors = np.vstack(
        [
            rng.normal(size=(300, 16)),
            cluster,
            cluster[:20],
            np.tile(cluster[0], (50, 1)),
            7 * chain,
        ]
    )
    labels = np.where(np.arange(len(vectors)) < 400, np.arange(len(vectors)) % 2, 0)
    order = rng.permutation(len(vectors))
    result = run_dedup(
        spark,
        vectors[order],
        labels[order],
        cells=SphericalCells(cell_size=64),
        block_size=64,
    )
    assert np.array_equal(result, brute_force(vectors[order], labels[order]))


def test_large_near_duplicate_cluster_is_counted_exactly_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    tile_row_counts = []
    original_map_groups = embedding_dedup.map_groups

    def spy_map_groups(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_map_groups(tiles, *args)

    monkeypatch.setattr(embedding_dedup, "map_groups", spy_map_groups)
    noise_scales = np.repeat([0.01, 0.05, 5], [4_000, 20, 20])[:, None]
    vectors = np.eye(16)[0] + noise_scales * rng.normal(size=(len(noise_scales), 16))
    vectors = rng.permutation(np.vstack([vectors, vectors[::100]]))
    labels = np.zeros(len(vectors), np.int32)
    assert np.array_equal(
        run_dedup(spark, vectors, labels, block_size=64), brute_force(vectors, labels)
    )
    assert sum(tile_row_counts) < 6 * len(vectors)


def test_isolates_invalid_vectors_and_tolerates_bad_ids_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)] + [
        (8, [1.0, 1.0], None),
        (9, [1.0, 1.0], None),
    ]
    rows += [(1, [1.0, 1.0], 1)] * 2 + [
        (2, [1e200, 1e200], 1),
        (3, [1e-200, 1e-200], 1),
        (None, [1.0, 1.0], 1),
    ]
    rows += [(4, [1.0, 1.0, 0.0], 1), (5, [-1.0, -1.0], 1)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "0 AS digest", "0 AS kept")
    expected = {vec_id: (vec_id, 0, vec_id, True) for vec_id, *_ in rows if vec_id}
    expected |= {vec_id: (vec_id, 2, 1, vec_id == 1) for vec_id in (1, 2, 3)}
    assert sorted(embedding_dedup.find_duplicate_groups(df).collect()) == sorted(
        expected.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        embedding_dedup.deduplicate_embeddings(
            spark.createDataFrame([], SCHEMA)
        ).collect()
        == []
    )


def test_report_matches_all_pairs_sql(spark, sample_dir):
    embeddings = reports.read_table(spark, sample_dir, "embeddings")
    report = reports.embedding_groups(spark, sample_dir)
    assert_equals_sql(
        report, plain_sql.ALL_PAIRS_EMBEDDING_GROUPS, embeddings=embeddings
    )
