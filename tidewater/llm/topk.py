"""Exact top-k search by inner product, with bounds from segment means and deviations.

A vector is cut into segments. By the Cauchy-Schwarz inequality, two segments of n
components have an inner product of at most n * (mean * mean + deviation * deviation);
in terms of distance, the same statistics give a lower bound. Each query first gets exact
scores for a few candidates; the k-th best of them is a score that its results reach at
least. All candidates are then bounded with few segments, those that cannot reach that
score are dropped, the survivors are bounded with more segments, and exact products are
computed for what is left.

Queries are written once to the shared folder. Tasks hold blocks of candidates and read the
queries block by block. Candidates are not shuffled, but for a small table that is spread over
all cores. A last ranking joins the k best of each block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import dataset
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.shared import open_folder
from tidewater.sources.tables import spread
from tidewater.workspace import fresh_dir

SEGMENTS = (8, 32)
QUERY_BLOCK, CANDIDATE_BLOCK = 256, 16_384
DENSE = 0.2  # where more pairs are left, one matrix product bounds them faster than one look-up for each query
FIRST = 4096  # candidates that give each query its first exact scores

VECTORS = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.float64())})
QUERIES = VECTORS.append(pa.field("least", pa.float64()))


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that the product of two rows bounds their inner product."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = [p.mean(axis=1) * p.shape[1] ** 0.5 for p in parts]
    deviations = [p.std(axis=1) * p.shape[1] ** 0.5 for p in parts]
    return np.stack(means + deviations, axis=1)


def least_scores(query_ids, queries, ids, vectors, k: int) -> np.ndarray:
    """The k-th best score of each query among some candidates; minus infinity if they are fewer."""
    if len(ids) < k:
        return np.full(len(queries), -np.inf)
    scores = np.where(query_ids[:, None] == ids, -np.inf, queries @ vectors.T)
    return np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]


def survivors(query_ids, queries, least, ids, levels) -> Iterator[np.ndarray]:
    """For each query the candidates whose bounds reach its least score, on every level of ``levels``."""
    alive = query_ids[:, None] != ids
    for of_queries, of_vectors in levels:
        if alive.mean() > DENSE:
            bounds = of_queries @ of_vectors.T
            alive &= bounds >= (least - 1e-9 * (1 + np.abs(bounds).max()))[:, None]
            continue
        for own, bounded, lowest in zip(alive, of_queries, least):
            left = np.flatnonzero(own)
            bounds = of_vectors[left] @ bounded
            own[left] = bounds >= lowest - 1e-9 * (1 + np.abs(bounds).max(initial=0))
    yield from map(np.flatnonzero, alive)


def block_top_k(query_ids, queries, least, ids, vectors, statistics, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, score) of the k best candidates of each query in this block that reach its least score, ties to the smaller id."""
    levels = [(segment_statistics(queries, s), own) for s, own in zip(SEGMENTS, statistics)]
    found = []
    for query_id, query, others in zip(query_ids, queries, survivors(query_ids, queries, least, ids, levels)):
        scores = vectors[others] @ query
        best = np.lexsort((ids[others], -scores))[:k]
        found.append((np.full(len(best), query_id), ids[others][best], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def by_length(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Length of vectors -> their rows in the table, ids and components. Vectors without components are left out."""
    vectors = table.column("vector").combine_chunks()
    lengths, ids = vectors.value_lengths().to_numpy(zero_copy_only=False), table.column("vec_id").to_numpy()
    found = {}
    for n in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == n)
        found[n] = rows, ids[rows], vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, n)
    return found


def blocks(batches, size: int) -> Iterator[pa.Table]:
    """Arrow batches joined to tables of ``size`` rows or slightly more."""
    held = []
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            held.append(batch.slice(start, size))
            if sum(b.num_rows for b in held) >= size:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` candidates with the highest inner product for each query.

    Both tables have vec_id and ``vector``, an array of doubles with whole values, so scores are exact.
    Rows that share a query's vec_id are no candidates for it; vectors meet only those of their length.
    Rows with a NULL vec_id or vector take no part.
    """
    spark = queries.sparkSession
    asked, given = (rows.filter("vec_id is not null and vector is not null").select(F.col("vec_id").cast("long"), "vector")
                    for rows in (queries, candidates))
    first = by_length(given.limit(FIRST).toArrow().cast(VECTORS))
    folder = fresh_dir(spark, "top-k-queries")

    def with_least(batches):
        for table in blocks(batches, QUERY_BLOCK):
            least = np.full(table.num_rows, -np.inf)
            for n, (rows, ids, vectors) in by_length(table).items():
                if n in first:
                    least[rows] = least_scores(ids, vectors, *first[n][1:], k)
            yield from table.append_column("least", pa.array(least)).to_batches()

    asked.distinct().mapInArrow(with_least, "vec_id long, vector array<double>, least double").write.parquet(folder)

    def search(batches):
        store, path = open_folder(folder)
        for table in blocks(batches, CANDIDATE_BLOCK):
            own = {n: (ids, vectors, [segment_statistics(vectors, s) for s in SEGMENTS]) for n, (_, ids, vectors) in by_length(table).items()}
            for batch in dataset.dataset(path, QUERIES, "parquet", store).to_batches(batch_size=QUERY_BLOCK):
                some = pa.Table.from_batches([batch])
                for n, (rows, ids, vectors) in by_length(some).items():
                    if n in own:
                        found = block_top_k(ids, vectors, some.column("least").to_numpy()[rows], *own[n], k)
                        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found], ["query_id", "vec_id", "score"])

    best = spread(given).mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, vector): each component times ``scale``, rounded down. Vectors with a NULL or non-finite component are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return embeddings.filter(F.col("embedding").isNotNull()).filter(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double")).alias("vector"))
