"""Approximate maximum inner product search using multi-probe p-stable LSH.

Rows are augmented with one extra coordinate so that all have the same norm. The largest inner
product then corresponds to the smallest Euclidean distance, the metric the hash tables support.

The index is sharded: rows are hash-partitioned by id into blocks of bounded size, so a hot bucket
is spread over all blocks. Each pair of query block and row block is processed in one task, which
probes the tables, merges the candidates, reranks them by exact score and emits only the top k.
"""

import logging
import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.arrays import from_list_column, owners, concat_ranges, run_bounds
from lanewatch.llm.multiprobe import HashTables
from lanewatch.llm.rows import bounded_sample, deduplicate_by_id
from lanewatch.llm.tasks import Columns, map_cells
from lanewatch.operators.frames import derive, project
from lanewatch.workspace import (
    checkpoint,
    scratch_scope,
    write_scratch_table_with_metrics,
)

log = logging.getLogger(__name__)

# Mean block size, in vector components.
ROW_BLOCK_VALUES = 1 << 19
QUERY_BLOCK_VALUES = 1 << 17

MAX_HASHES_PER_TABLE = 32

_SLOT_WIDTH_IN_DISTANCES = 3
_QUERIES_PER_BATCH = 64


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by vec_id and keep the vectors with a finite, positive norm."""
    rows = project(
        deduplicate_by_id(vectors, "vec_id"), "embedding", vec_id="bigint(vec_id)"
    )
    with_norm = derive(
        rows, norm="aggregate(embedding, 0D, (so_far, x) -> hypot(so_far, x))"
    )
    return with_norm.where("norm > 0 AND norm < double('inf')")


@dataclass(frozen=True)
class _VectorSpace:
    """The dimensionality and maximum row norm used to map vectors onto the unit sphere."""

    n_dims: int
    max_norm: float

    def matrix(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        values, bounds = from_list_column(rows["embedding"])
        matrix = np.zeros((len(rows), self.n_dims))
        matrix[owners(bounds), concat_ranges(0, np.diff(bounds))] = values
        return matrix

    def row_points(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        scaled_norms = rows["norm"].to_numpy() / self.max_norm
        return np.column_stack(
            [self.matrix(rows) / self.max_norm, np.sqrt(1 - scaled_norms**2)]
        )

    def query_points(self, queries: pa.RecordBatch | pa.Table) -> np.ndarray:
        unit_vectors = self.matrix(queries) / queries["norm"].to_numpy()[:, None]
        return np.column_stack([unit_vectors, np.zeros(len(queries))])


def _search_cell(
    cell: pa.RecordBatch, space: _VectorSpace, tables: HashTables, k: int
) -> Columns:
    queries = cell.filter(cell["is_query"])
    rows = cell.filter(~cell["is_query"].to_numpy(zero_copy_only=False)).sort_by(
        "vec_id"
    )
    row_ids = rows["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    row_vectors = space.matrix(rows)
    query_vectors = space.matrix(queries)

    keys = tables.buckets(space.row_points(rows))
    order = np.argsort(keys.ravel())
    members = order // keys.shape[1]
    bounds = run_bounds(keys.ravel()[order])
    buckets = pd.Index(keys.ravel()[order[bounds[:-1]]])
    sizes = np.diff(bounds)

    points = space.query_points(queries)
    neighbour_ids = []
    top_scores = []
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        probes = tables.probes(points[start : start + _QUERIES_PER_BATCH])
        bucket_indices = buckets.get_indexer(probes.ravel()).reshape(len(probes), -1)
        for query, probed in enumerate(bucket_indices, start):
            probed = probed[probed >= 0]
            is_candidate = np.zeros(len(rows), bool)
            is_candidate[members[concat_ranges(bounds[probed], sizes[probed])]] = True
            candidates = np.flatnonzero(is_candidate & (row_ids != query_ids[query]))
            # Unlike a BLAS product, einsum scores identical rows equally regardless of position.
            scores = np.einsum(
                "ij,j->i", row_vectors.take(candidates, axis=0), query_vectors[query]
            )
            cutoff = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
            top_k = np.flatnonzero(scores >= cutoff)
            top_k = top_k[np.argsort(-scores[top_k], kind="stable")[:k]]
            neighbour_ids.append(row_ids[candidates[top_k]])
            top_scores.append(scores[top_k])
    return {
        "query_id": np.repeat(query_ids, np.array([*map(len, neighbour_ids)], int)),
        "vec_id": np.concatenate([row_ids[:0], *neighbour_ids]),
        "score": np.concatenate([[], *top_scores]),
    }


@dataclass(frozen=True)
class _VectorIndex:
    rows: DataFrame
    n_rows: int
    space: _VectorSpace

    def search(
        self, queries: DataFrame, n_queries: int, tables: HashTables, k: int
    ) -> DataFrame:
        space = self.space
        n_blocks = {
            "row_block": math.ceil(self.n_rows * space.n_dims / ROW_BLOCK_VALUES) or 1,
            "query_block": math.ceil(n_queries * space.n_dims / QUERY_BLOCK_VALUES)
            or 1,
        }

        def assign_blocks(
            vectors: DataFrame, hash_col: str, replica_col: str
        ) -> DataFrame:
            block_exprs = {
                hash_col: f"int(pmod(xxhash64(vec_id), {n_blocks[hash_col]}))",
                replica_col: f"explode(sequence(0, {n_blocks[replica_col] - 1}))",
            }
            return derive(
                vectors, is_query=str(hash_col == "query_block"), **block_exprs
            )

        cells = assign_blocks(self.rows, "row_block", "query_block").unionByName(
            assign_blocks(queries, "query_block", "row_block")
        )
        candidates = map_cells(
            cells.repartition(*n_blocks),
            list(n_blocks),
            "query_id long, vec_id long, score double",
            lambda cell: _search_cell(cell, space, tables, k),
        )
        rank = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return candidates.selectExpr("query_id", rank, "vec_id", "score").where(
            f"rank <= {k}"
        )

    def search_exactly(self, queries: DataFrame, n_queries: int, k: int) -> DataFrame:
        single_bucket = HashTables.draw(self.space.n_dims + 1, 1, 0, 1.0, 1, 0)
        return self.search(queries, n_queries, single_bucket, k)

    def true_pairs(
        self, sample: DataFrame, n_queries: int, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return aligned query and ground-truth neighbour points for a bounded query sample."""
        truth = self.search_exactly(sample, n_queries, k).select("query_id", "vec_id")
        query_df = sample.selectExpr(
            "vec_id AS query_id", "struct(embedding, norm) AS query"
        )
        pairs = self.rows.join(
            F.broadcast(truth.join(F.broadcast(query_df), "query_id")), "vec_id"
        )
        pairs = pairs.toArrow()
        queries = pa.Table.from_struct_array(pairs["query"].combine_chunks())
        return self.space.query_points(queries), self.space.row_points(pairs)


def _tune_hash_tables(
    queries: np.ndarray,
    neighbours: np.ndarray,
    recall: float,
    n_tables: int,
    max_probes: int,
    seed: int,
) -> HashTables:
    """Pick the most selective tables that reach ``recall`` on true pairs, with fewest probes."""
    n_dims = queries.shape[1]
    best = HashTables.draw(n_dims, 1, 0, 1.0, 1, seed)
    if not len(queries):
        return best
    distance = np.quantile(np.linalg.norm(queries - neighbours, axis=1), recall)
    width = _SLOT_WIDTH_IN_DISTANCES * max(distance, 1e-6)
    points, query_indices = np.unique(queries, axis=0, return_inverse=True)
    for n_hashes in range(2, MAX_HASHES_PER_TABLE + 1, 2):
        tables = HashTables.draw(n_dims, n_tables, n_hashes, width, max_probes, seed)
        hits = (
            tables.probes(points)[query_indices]
            == tables.buckets(neighbours)[..., None]
        )
        recall_by_probes = np.logical_or.accumulate(hits.any(axis=1), axis=1).mean(
            axis=0
        )
        if recall_by_probes[-1] < recall:
            break
        best = replace(
            tables, crossed=tables.crossed[: np.argmax(recall_by_probes >= recall) + 1]
        )
    log.info(
        "Probing %d buckets in %d tables of %d hashes",
        len(best.crossed),
        *best.shifts.shape,
    )
    return best


@scratch_scope()
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    n_tables: int = 16,
    max_probes: int = 128,
    max_tuning_queries: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Find each query's top ``k`` rows by inner product: query_id, rank (1-based), vec_id, score.

    Both inputs need vec_id and embedding. A row with the query's own id is excluded. Scores are
    exact, in double precision, and ties go to the smaller vec_id. Every row is indexed. The slot
    width, hash count and probe count are tuned to reach ``recall``, measured against brute force
    over all rows on a sample of at most ``max_tuning_queries`` queries. A query whose probes find
    fewer than ``k`` rows falls back to brute force, which returns all rows if there are no more
    than ``k``.

    Null, empty and zero vectors are dropped, as are vectors with null or non-finite elements and
    rows with a null id. Rows are deduplicated by id, shorter vectors are zero-padded, and other
    columns are ignored. The result is empty if either input is empty.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall must lie in (0, 1]")
    shape_exprs = {"n": "count(*)", "n_dims": "coalesce(max(size(embedding)), 1)"}
    rows, row_metrics = write_scratch_table_with_metrics(
        _filter_valid_vectors(vectors), longest="max(norm)", **shape_exprs
    )
    queries, query_metrics = write_scratch_table_with_metrics(
        _filter_valid_vectors(queries), **shape_exprs
    )
    space = _VectorSpace(
        max(row_metrics["n_dims"], query_metrics["n_dims"]),
        row_metrics["longest"] or 1.0,
    )
    index = _VectorIndex(rows, row_metrics["n"], space)
    n_queries = query_metrics["n"]

    sample = bounded_sample(queries, max_tuning_queries, "vec_id", seed=seed)
    pairs = index.true_pairs(sample, min(n_queries, max_tuning_queries), k)
    tables = _tune_hash_tables(*pairs, recall, n_tables, max_probes, seed)
    results, result_metrics = write_scratch_table_with_metrics(
        index.search(queries, n_queries, tables, k), n=f"count_if(rank = {k})"
    )
    if n_incomplete := n_queries - result_metrics["n"]:
        complete_ids = results.where(f"rank = {k}").select("query_id")
        incomplete = queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
        results = results.join(complete_ids, "query_id").unionByName(
            index.search_exactly(incomplete, n_incomplete, k)
        )
    return checkpoint(results)
