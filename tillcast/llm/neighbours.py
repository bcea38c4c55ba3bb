"""Approximate nearest neighbour search by cosine similarity, using Gaussian projections and kd-trees.

Implements Sun et al., "SRS" (2014). Projecting onto ``m`` Gaussian directions scales a squared
distance by a chi-square variable with ``m`` degrees of freedom. Candidates are therefore scanned in
order of projected distance and scored exactly. The scan stops once that distance rules out, at the
requested confidence, any candidate closer than the current k-th best.

The top levels of the kd-tree partition the vectors into cells, which are searched in separate tasks.
Each query searches its home cell first, then only the cells that the same bound cannot prune.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.kdtree import KdTree, PointIndex, build_tree
from tillcast.llm.tables import seeded_uniform, materialise
from tillcast.runtime import repartition_by_hash

# At most 2 ** MAX_DEPTH cells. Cells too large for a single task are further hash-partitioned.
MAX_DEPTH = 12
QUERIES_PER_TASK = 4096

_ROUNDING_TOLERANCE = 1e-12
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the inverse CDF of the chi-square distribution by bisection."""

    def cdf(x: float) -> float:
        shapes = (degrees / 2 + step for step in range(int(x) + 100))
        return sum(
            math.exp(shape * math.log(x / 2) - x / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 100.0 + 10 * degrees
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _unit_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    vectors = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimensions)
    )
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


@dataclass(frozen=True)
class _SearchParams:
    """Parameters sent to each task: the projection matrix, the chi-square bound on its distortion, and k."""

    directions: np.ndarray
    stretch: float
    k: int

    def project(self, embeddings: pa.Array) -> np.ndarray:
        return _unit_vectors(embeddings, len(self.directions)) @ self.directions

    def reach(self, score: float) -> float:
        """Return the projected squared distance beyond which a vector is unlikely to achieve ``score``."""
        return self.stretch * (2 - 2 * score + _ROUNDING_TOLERANCE)

    def nearest(
        self,
        index: PointIndex,
        ids: np.ndarray,
        unit_vectors: np.ndarray,
        query_id: int,
        query: np.ndarray,
        min_score: float,
    ) -> list[tuple[int, float]]:
        """Return the query's top-k (id, score) pairs, excluding its own id and scores below ``min_score``."""
        top_k: dict[int, float] = {}
        for rows, distance_bound in index.nearest_first(query @ self.directions):
            scores = np.einsum("ij,j->i", unit_vectors.take(rows, axis=0), query)
            is_candidate = (scores >= min_score - _ROUNDING_TOLERANCE) & (
                ids[rows] != query_id
            )
            for vec_id, score in zip(
                ids[rows[is_candidate]].tolist(), scores[is_candidate].tolist()
            ):
                top_k[vec_id] = max(score, top_k.get(vec_id, score))
            top_k = dict(
                sorted(top_k.items(), key=lambda pair: (-pair[1], pair[0]))[: self.k]
            )
            if len(top_k) == self.k:
                min_score = max(min_score, min(top_k.values()))
            if distance_bound > self.reach(min_score):
                break
        return list(top_k.items())

    def in_part(self, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        """Index one partition of a cell and search it for one block of queries."""
        matches = []
        if len(queries) and len(vectors):
            vectors = vectors.sort_by("vec_id")
            unit_vectors = _unit_vectors(vectors["embedding"], len(self.directions))
            query_vectors = _unit_vectors(queries["embedding"], len(self.directions))
            index = PointIndex(unit_vectors @ self.directions)
            ids = vectors["vec_id"].to_numpy()
            query_ids = queries["query_id"].to_pylist()
            min_scores = queries["floor"].to_pylist()
            for query_id, query, min_score in zip(query_ids, query_vectors, min_scores):
                neighbours = self.nearest(
                    index, ids, unit_vectors, query_id, query, min_score
                )
                matches += [(query_id, vec_id, score) for vec_id, score in neighbours]
        match_type = pa.struct(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        return pa.Table.from_struct_array(pa.array(matches, match_type))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return df.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _build_partition_tree(
    vectors: DataFrame,
    params: _SearchParams,
    part_rows: int,
    sample_rows: int,
    seed: int,
) -> KdTree:
    """Build the top levels of the kd-tree from the projections of at most ``sample_rows`` vectors."""

    def project(embeddings: pa.Array) -> pa.Array:
        return pa.array(list(params.project(embeddings)), pa.list_(pa.float64()))

    n_rows = vectors.count()
    sample_key = seeded_uniform(seed, "vec_id")
    sample = (
        vectors.filter(sample_key * n_rows < sample_rows)
        .orderBy(sample_key)
        .limit(sample_rows)
    )
    points = sample.select(
        F.arrow_udf(project, "array<double>")("embedding")
    ).toArrow()[0]
    depth = min(MAX_DEPTH, (max(n_rows - 1, 0) // part_rows).bit_length())
    return build_tree(
        pc.list_flatten(points).to_numpy().reshape(-1, params.directions.shape[1]),
        depth,
    )


def _search_cells(
    probes: DataFrame,
    vectors: DataFrame,
    partition_counts: DataFrame,
    params: _SearchParams,
) -> DataFrame:
    """Search each cell by cogrouping every block of its ``probes`` with every partition of its ``vectors``."""
    block_counts = probes.groupBy("cell").agg(
        F.ceil(F.count("*") / QUERIES_PER_TASK).alias("blocks")
    )
    layout = F.broadcast(block_counts.join(partition_counts, "cell"))
    keys = ("cell", "part", "block")
    queries = probes.join(layout, "cell").selectExpr(
        "cell",
        "explode(sequence(0, parts - 1)) AS part",
        "pmod(xxhash64(query_id), blocks) AS block",
        "query_id",
        "embedding",
        "floor",
    )
    candidates = vectors.join(layout, "cell").selectExpr(
        "cell",
        "pmod(xxhash64(vec_id), parts) AS part",
        "explode(sequence(0, blocks - 1)) AS block",
        "vec_id",
        "embedding",
    )
    cogrouped = (
        repartition_by_hash(queries, *keys)
        .groupBy(*keys)
        .cogroup(repartition_by_hash(candidates, *keys).groupBy(*keys))
    )
    return cogrouped.applyInArrow(
        lambda block, partition: params.in_part(block, partition), _MATCH_SCHEMA
    )


def _top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _search_all_queries(
    queries: DataFrame,
    vectors: DataFrame,
    params: _SearchParams,
    part_rows: int,
    sample_rows: int,
    seed: int,
) -> DataFrame:
    """Return each query's top matches in every cell it probes. All vectors must have the same dimension."""
    k = params.k
    # Among duplicate vectors, only the k + 1 smallest ids can appear in a result. Spark applies this
    # limit in every task before the shuffle, so a heavily duplicated vector does not cause skew.
    duplicate_rank = F.dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    candidates = materialise(
        vectors.withColumn("copy", duplicate_rank).filter(F.col("copy") <= k + 1)
    )
    tree = _build_partition_tree(candidates, params, part_rows, sample_rows, seed)

    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(params.project(embeddings)))

    def find_cells_to_probe(embeddings: pa.Array, min_scores: pa.Array) -> pa.Array:
        search_regions = zip(
            params.project(embeddings), map(params.reach, min_scores.to_pylist())
        )
        cell_ids = [
            np.flatnonzero(tree.distances(centre) <= radius_sq)
            for centre, radius_sq in search_regions
        ]
        return pa.array(cell_ids, pa.list_(pa.int64()))

    cell = F.arrow_udf(assign_cell, "long")("embedding").alias("cell")
    candidates = materialise(candidates.select(cell, "vec_id", "embedding"))
    partition_counts = candidates.groupBy("cell").agg(
        F.ceil(F.count("*") / part_rows).alias("parts")
    )
    home_probes = materialise(
        queries.select(cell, F.col("vec_id").alias("query_id"), "embedding")
    )

    home_matches = materialise(
        _top_k(
            _search_cells(
                home_probes.withColumn("floor", F.lit(-np.inf)),
                candidates,
                partition_counts,
                params,
            ),
            k,
        )
    )
    min_scores = home_matches.filter(F.col("rank") == k).select(
        "query_id", F.col("score").alias("floor")
    )
    bounded_queries = (
        home_probes.withColumnRenamed("cell", "home")
        .join(min_scores, "query_id", "left")
        .na.fill(-np.inf, "floor")
    )
    probe_cell = F.explode(
        F.arrow_udf(find_cells_to_probe, "array<long>")("embedding", "floor")
    )
    other_matches = _search_cells(
        bounded_queries.withColumn("cell", probe_cell).filter("cell <> home"),
        candidates,
        partition_counts,
        params,
    )
    return home_matches.drop("rank").union(other_matches)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    projections: int = 16,
    confidence: float = 0.97,
    part_rows: int = 8192,
    sample_rows: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. Returns ``query_id``, ``rank``, ``vec_id`` and
    ``score``. A query never matches its own id. Each true neighbour is found with probability at least
    ``confidence``. Scores are exact double-precision cosine similarities, with ties broken by the smaller
    id. Cell boundaries are computed from a sample of ``sample_rows`` rows, but all rows are searched.

    Rows are dropped if their id is null, or their vector is null, zero or has a null or non-finite component.
    Cosine similarity is undefined for vectors of different lengths, so each length is searched separately.
    Duplicate ids are deduplicated by keeping the best score, and other columns are ignored. A query with
    fewer than ``k`` candidates returns all of them, so an empty input produces no rows.
    """
    queries, vectors, size = (
        _filter_valid_vectors(queries),
        _filter_valid_vectors(vectors),
        F.size("embedding"),
    )

    def search_by_length(dimensions: int) -> DataFrame:
        directions = np.random.default_rng(seed).standard_normal(
            (dimensions, projections)
        )
        params = _SearchParams(
            directions, chi_square_quantile(confidence, projections), k
        )
        query_subset, vector_subset = (
            df.filter(size == dimensions) for df in (queries, vectors)
        )
        return _search_all_queries(
            query_subset, vector_subset, params, part_rows, sample_rows, seed
        )

    lengths = [length for (length,) in queries.select(size).distinct().collect()]
    return _top_k(reduce(DataFrame.union, map(search_by_length, lengths or [1])), k)
