"""Spherical k-means (Dhillon and Modha, 2001) for partitioning groups of unit vectors into similarly sized cells.

Large groups are split hierarchically, with separate centroids per cell, so no step compares a vector with
more than a few hundred centroids. Centroids are fitted on executors and joined to their cells' vectors.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from loadledger.llm.frames import Workspace, join_lookup
from loadledger.llm.tasks import map_groups
from loadledger.operators.combine import union_by_name

_ASSIGNED_PER_TASK = 8_192
_LLOYD_ITERATIONS = 10


def normalize_vectors(table: pa.Table) -> np.ndarray:
    """L2-normalize `vector` in float64 without overflow. Vectors must be finite, non-zero and of equal dimension."""
    vectors = (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), -1)
        .astype(np.float64)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _drop_close_centroids(centroids: np.ndarray, max_cosine: float) -> np.ndarray:
    """Drop each centroid that is close to an earlier one, so a cell boundary does not split a tight cluster."""
    return centroids[~np.tril(centroids @ centroids.T >= max_cosine, -1).any(axis=1)]


def fit_centroids(vectors: np.ndarray, k: int, max_cosine: float) -> np.ndarray:
    """Fit up to `k` unit centroids. `vectors` must be normalized and in random order."""
    centroids = _drop_close_centroids(vectors[:k], max_cosine)
    for _ in range(_LLOYD_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (vectors @ centroids.T).argmax(axis=1), vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = _drop_close_centroids(
            np.divide(sums, norms, out=centroids.copy(), where=norms > 0), max_cosine
        )
    return centroids


def _find_nearest_centroids(
    members: pa.Table, model: pa.Table, probes: int
) -> pa.Table:
    """Return the index (`child`) and `cosine` similarity of the nearest centroids for each `vec_id` and `cell`."""
    cosines = np.zeros((0, 0))
    if len(members):
        vectors = normalize_vectors(members)
        cosines = (
            vectors
            @ np.frombuffer(model["centroids"][0].as_py())
            .reshape(-1, vectors.shape[1])
            .T
        )
    nearest = np.argsort(-cosines, axis=1)[:, :probes]
    candidates = members.select(["vec_id", "cell"]).take(
        np.repeat(np.arange(len(members)), nearest.shape[1])
    )
    candidates = candidates.append_column("child", [nearest.ravel()])
    return candidates.append_column(
        "cosine", [np.take_along_axis(cosines, nearest, axis=1).ravel()]
    )


@dataclass(frozen=True)
class SphericalCells:
    """Assigns every vector to its `probes` nearest cells, which hold about `cell_size` vectors each.

    Each split divides a cell into at most `fan_out` children. Their centroids are fitted on all its vectors, or
    on about `sample_size` of them, sampled by id hash. Sampling only affects training; every vector is indexed.
    """

    cell_size: int = 512
    probes: int = 3
    fan_out: int = 256
    sample_size: int = 8_192

    def assign(
        self, workspace: Workspace, points: DataFrame, similarity_threshold: float
    ) -> DataFrame:
        """Materialize `points` in `workspace` with their final `cells`, nearest first, and `cosine` to that centroid.

        `points` must have `vec_id`, `vector` and the initial cell in `cells`. Each level replaces the previous one.
        """
        level_workspace = Workspace(workspace.spark, "cells")
        points = level_workspace.keep(points, "placed")
        max_group_size = (
            points.groupBy("cells").count().agg(F.max("count")).first()[0] or 1
        )
        num_levels = max(
            math.ceil(
                math.log(max_group_size * self.probes / self.cell_size, self.fan_out)
            ),
            1,
        )
        double_angle_cosine = math.cos(
            min(2 * math.acos(similarity_threshold), math.pi)
        )
        for level in range(num_levels):
            with level_workspace as previous_workspace:
                level_workspace = (
                    workspace
                    if level == num_levels - 1
                    else Workspace(workspace.spark, "cells")
                )
                points = level_workspace.keep(
                    self._split(previous_workspace, points, level, double_angle_cosine),
                    "placed",
                )
        return points

    def _split(
        self, workspace: Workspace, points: DataFrame, level: int, max_cosine: float
    ) -> DataFrame:
        """Split every cell, in as many waves as there are cells per vector, so each shuffles the vectors about once."""
        sample_key = (
            f"shiftrightunsigned(xxhash64({level}, vec_id), 11) / {2**53} AS lot"
        )
        members = points.selectExpr(
            "vec_id", "vector", sample_key, "explode(cells) AS cell"
        )
        cell_sizes = members.groupBy("cell").agg(
            count("*").alias("count"), F.min("lot").alias("first_lot")
        )
        members = join_lookup(members, workspace.keep(cell_sizes, "sizes"), ["cell"])
        waves = self.probes if level else 1
        candidates = []
        for wave in range(waves):
            wave_members = members.filter(f"pmod(cell, {waves}) = {wave}")
            models = workspace.keep(
                self._fit(wave_members, self.probes // waves, max_cosine), f"fit_{wave}"
            )
            candidates.append(
                workspace.keep(self._offers(wave_members, models), f"offers_{wave}")
            )
        ranked_cells = expr(
            "sort_array(collect_list(struct(cosine, xxhash64(cell, child) AS cell)), false)"
        )
        nearest = (
            union_by_name(candidates)
            .groupBy("vec_id")
            .agg(F.slice(ranked_cells, 1, self.probes).alias("best"))
        )
        nearest = nearest.selectExpr(
            "vec_id", "best.cell AS cells", "best[0].cosine AS cosine"
        )
        return points.drop("cells", "cosine").join(nearest, "vec_id")

    def _fit(
        self, members: DataFrame, replication_factor: int, max_cosine: float
    ) -> DataFrame:
        def fit_cell(sample: pa.Table) -> dict:
            k = min(
                math.ceil(
                    sample["count"][0].as_py() * replication_factor / self.cell_size
                ),
                self.fan_out,
            )
            centroids = fit_centroids(
                normalize_vectors(sample.sort_by("lot")), k, max_cosine
            )
            return {
                "cell": sample["cell"][:1],
                "count": sample["count"][:1],
                "centroids": [centroids.tobytes()],
            }

        sample = members.filter(f"lot * count < {self.sample_size} OR lot = first_lot")
        return map_groups(
            sample, ["cell"], fit_cell, "cell long, count long, centroids binary"
        )

    def _offers(self, members: DataFrame, models: DataFrame) -> DataFrame:
        num_parts = f"ceil(count / {_ASSIGNED_PER_TASK})"
        members = members.selectExpr(
            "vec_id", "vector", "cell", f"floor(lot * {num_parts}) AS part"
        )
        models = models.selectExpr(
            "cell", f"explode(sequence(0L, {num_parts} - 1)) AS part", "centroids"
        )
        cogrouped = members.groupBy("cell", "part").cogroup(
            models.groupBy("cell", "part")
        )
        schema = "vec_id long, cell long, child long, cosine double"
        return cogrouped.applyInArrow(
            lambda part, model: _find_nearest_centroids(part, model, self.probes),
            schema,
        )
