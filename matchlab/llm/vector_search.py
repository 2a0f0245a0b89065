"""Search for the nearest vectors by an adaptive scan of their dimensions.

Vectors are filed in lists around the centres of a sample.  A query is compared with the lists nearest to
it.  All vectors are rotated at random, so that any few dimensions of a difference tell about its whole
length.  They are scanned in blocks of columns: after each block, a test drops the candidates whose partial
distance makes it unlikely that they come among the nearest.  What is left is compared in full.

Nearness is the largest inner product.  One more dimension gives all vectors the same length, which turns
the largest inner product into the least distance.

Equal vectors form one class, which is searched for and searched through once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlab import storage

#: Vectors, about, that the centres of the lists are fitted to, and the fewest of them for each list.
SAMPLE = 16_384
SAMPLE_PER_LIST = 16

#: Queries visit the share of all vectors that finds so many of the true neighbours within the sample.
RECALL = 0.97
TRIED = 256
LEAST_VISITED = 2_000

#: Vectors, and queries, of one list that are compared in one task.
BLOCK = 4_096

#: Columns scanned between two tests, and how many standard errors a distance may stray.
COLUMNS = 16
STRAY = 2.1

#: Candidates that are compared in full to get a first bound.
FIRST = 64


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


class Index:
    """Centres of the lists, their sizes, and the rotation; small enough for every task."""

    def __init__(self, sample: np.ndarray, length: float, n_vectors: int):
        random = np.random.default_rng(11)
        self.length = length
        self.rotation = np.linalg.qr(random.normal(size=(sample.shape[1] + 1,) * 2))[0]
        lists = int(np.clip(np.sqrt(n_vectors) / 4, 1, max(1, len(sample) // SAMPLE_PER_LIST)))
        points = self.lift(sample)
        self.centres = points[random.permutation(len(points))[:lists]]
        for _ in range(12):
            nearest = self.distances(points).argmin(1)
            counts = np.bincount(nearest, minlength=lists)
            sums = np.zeros_like(self.centres)
            np.add.at(sums, nearest, points)
            self.centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], self.centres)
        self.sizes = np.bincount(self.distances(points).argmin(1), minlength=lists)
        self.share = self._needed_share(sample, points, random)

    def lift(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Rotated vectors with one more dimension, which is 0 for queries."""
        more = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.length ** 2 - (vectors ** 2).sum(1), 0))
        return np.column_stack([vectors, more]) @ self.rotation

    def distances(self, points: np.ndarray) -> np.ndarray:
        """To each centre, up to a constant for each point."""
        return (self.centres ** 2).sum(1) - 2 * points @ self.centres.T

    def _needed_share(self, sample: np.ndarray, points: np.ndarray, random: np.random.Generator) -> float:
        """Share of the vectors to visit, nearest lists first, for the recall wanted; measured on the sample."""
        tried = random.permutation(len(sample))[:TRIED]
        scores = sample[tried] @ sample.T
        scores[np.arange(len(tried)), tried] = -np.inf
        neighbours = scores.argsort(1)[:, ::-1][:, :min(20, len(sample) - 1)]
        order = self.distances(self.lift(sample[tried], query=True)).argsort(1)
        reached = np.empty(order.shape)
        np.put_along_axis(reached, order, np.cumsum(self.sizes[order], axis=1) / len(sample), 1)
        lists = self.distances(points).argmin(1)
        found = np.take_along_axis(reached, lists[neighbours], 1)
        return float(np.quantile(found, RECALL)) if found.size else 1.0

    def visited(self, points: np.ndarray, k: int) -> list[np.ndarray]:
        """The lists to visit for each query, the nearest first."""
        order = self.distances(points).argsort(1)
        needed = max(self.share * self.sizes.sum(), LEAST_VISITED, 50 * k)
        enough = np.cumsum(self.sizes[order], axis=1) >= min(needed, self.sizes.sum())
        return [lists[:1 + stop] for lists, stop in zip(order.astype(np.int32), enough.argmax(1))]


def scan(candidates: np.ndarray, query: np.ndarray, k: int, bound: float) -> np.ndarray:
    """Positions of candidates that may be among the ``k`` nearest to the query and within ``bound``.

    Distances are squared.  Few candidates beyond the nearest are left.
    """
    width = candidates.shape[1]
    first = ((candidates[:FIRST] - query) ** 2).sum(1)
    if len(first) >= k:
        bound = min(bound, np.partition(first, k - 1)[k - 1] * (1 + 1e-9) + 1e-12)
    left, partial = np.arange(len(candidates)), np.zeros(len(candidates))
    for start in range(0, width, COLUMNS):
        end = min(start + COLUMNS, width)
        partial = partial + ((candidates[left, start:end] - query[start:end]) ** 2).sum(1)
        allowed = bound * end / width * (1 + STRAY / np.sqrt(end)) ** 2 if end < width else bound
        near = partial <= allowed
        left, partial = left[near], partial[near]
    if len(left) > k:
        left = left[partial <= np.partition(partial, k - 1)[k - 1] * (1 + 1e-9) + 1e-12]
    return left


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _visit(filed: DataFrame, asked: DataFrame, index: Index, k: int) -> DataFrame:
    """Compare queries with the lists they name: ``query``, ``worst`` (the k-th score or null), ``found``."""
    # one short row for each list, of which a sample bounds the number
    parts = F.broadcast(filed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts")).join(
        asked.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("turns")), "list"))

    def in_blocks(df: DataFrame, own: str, other: str) -> DataFrame:
        return df.join(parts, "list").withColumn("own", F.pmod(F.xxhash64("class", F.lit(5)), own)).withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col(other) - 1))).select(
            *df.columns, F.col("own").cast("int").alias(own[:-1]), F.col("other").alias(other[:-1]))

    def compare(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        rows = []
        if len(candidates) and len(queries):
            vectors, wanted = _matrix(candidates["vector"]), _matrix(queries["vector"])
            points, lifted = index.lift(vectors), index.lift(wanted, query=True)
            ids = candidates["ids"].to_pylist()
            for name, query, point, least in zip(queries["class"].to_pylist(), wanted, lifted, queries["worst"].to_pylist()):
                bound = np.inf if least is None else query @ query + index.length ** 2 - 2 * least
                left = scan(points, point, k, bound * (1 + 1e-9) + 1e-12)
                scores = vectors[left] @ query
                best = sorted((-s, i) for s, at in zip(scores.tolist(), left) for i in ids[at])[:k]
                if best:
                    rows.append({"query": name, "worst": -best[-1][0] if len(best) == k else None,
                                 "found": [{"score": -s, "id": i} for s, i in best]})
        return pa.Table.from_pylist(rows, schema)

    schema = pa.schema({"query": pa.int64(), "worst": pa.float64(), "found": pa.list_(pa.struct({"score": pa.float64(), "id": pa.int64()}))})
    keys = ["list", "part", "turn"]
    return in_blocks(filed, "parts", "turns").groupBy(*keys).cogroup(in_blocks(asked, "turns", "parts").groupBy(*keys)).applyInArrow(
        lambda left, right: compare(left, right), "query long, worst double, found array<struct<score: double, id: long>>")


def nearest(df: DataFrame, queries: Column, k: int = 20, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of each row that the condition ``queries`` selects, among all other rows.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score`` (the inner product in double precision);
    ties go to the smaller id, and a query with fewer candidates gets them all.  Vectors that are null, zero,
    or hold null or non-finite components take no part; neither do rows without an id and vectors of
    another length than the commonest.  Of rows that share an id, the one of the least vector counts.
    """
    spark, folder = df.sparkSession, storage.run_dir(df.sparkSession, "vector-search")
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(column).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = storage.write_table(rows.where(F.col("id").isNotNull() & _usable(F.col("vector"))).groupBy("id").agg(
        F.min("vector").alias("vector"), F.bool_or("asks").alias("asks")).withColumn("class", F.xxhash64("vector")), f"{folder}/vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    common = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max(squares).alias("square")).orderBy(
        F.desc("n"), "size").first()
    result = f"query_id long, rank int, {key} long, score double"
    if common is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("vector") == common["size"])

    # one more than k, as a query may find itself; no class keeps more ids than that
    order = Window.partitionBy("class").orderBy("id")
    classes = rows.withColumn("at", F.row_number().over(order)).where(F.col("at") <= k + 1).groupBy("class").agg(
        F.min("vector").alias("vector"), F.sort_array(F.collect_list("id")).alias("ids"))
    drawn = F.pmod(F.xxhash64("class", F.lit(3)), F.lit(1 << 30)) < int(min(1, SAMPLE / common["n"]) * (1 << 30))
    sample = rows.where(drawn).groupBy("class").agg(F.min("vector").alias("vector")).orderBy("class").select("vector").collect()
    sample = sample or rows.select("vector").limit(1).collect()
    index = Index(np.array([row["vector"] for row in sample], np.float64), float(np.sqrt(common["square"])), common["n"])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = index.distances(index.lift(_matrix(batch["vector"]))).argmin(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.int32())], [*batch.schema.names, "list"])

    kind = dict(rows.dtypes)["vector"]
    filed = storage.write_table(classes.mapInArrow(file, f"class long, vector {kind}, ids array<long>, list int"), f"{folder}/lists")
    index.sizes[:] = 0
    for row in filed.groupBy("list").count().collect():
        index.sizes[row["list"]] = row["count"]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = index.visited(index.lift(_matrix(batch["vector"]), query=True), k)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int32()))], ["class", "vector", "lists"])

    asked = storage.write_table(rows.where("asks").groupBy("class").agg(F.min("vector").alias("vector")).mapInArrow(
        choose, f"class long, vector {kind}, lists array<int>"), f"{folder}/queries")
    # the nearest list gives a bound for the others
    first = storage.write_table(_visit(filed, asked.select(
        "class", "vector", F.get("lists", F.lit(0)).alias("list"), F.lit(None).cast("double").alias("worst")), index, k + 1), f"{folder}/first")
    bounds = first.groupBy("query").agg(F.max("worst").alias("worst"))
    others = asked.join(bounds, F.col("class") == F.col("query"), "left").select(
        "class", "vector", F.explode(F.slice("lists", 2, 1 << 30)).alias("list"), "worst")
    found = first.unionAll(_visit(filed, others, index, k + 1)).select("query", F.inline("found"))

    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    top = found.withColumn("at", F.row_number().over(best)).where(F.col("at") <= k + 1).groupBy("query").agg(
        F.sort_array(F.collect_list(F.struct("at", "id", "score"))).alias("found"))
    others_only = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, k)
    return rows.where("asks").select(F.col("id").alias("query_id"), F.col("class").alias("query")).join(top, "query").select(
        "query_id", F.posexplode(others_only).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias(key), F.col("hit.score").alias("score"))
