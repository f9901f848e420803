"""Exact top-k search by inner product over a Voronoi partition.

Every vector belongs to the cell of its nearest pivot. From each cell's size
and radius follow lower and upper bounds of a query's products with the cell's
vectors. The lower bounds prove a score that k vectors reach; only cells whose
upper bound reaches it can hold one of the k best. Queries and cells are cut
into blocks of bounded size, and a block of data goes only to the query blocks
that need its cell.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from demand_engine.llm.texts import read_table, settle

PIVOTS = 64
BLOCK = 8192


def integer_vector(vector: Column) -> Column:
    """floor(256 x) of every component; null if the vector or a component is null or not finite."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    wide = vector.cast("array<double>")
    return F.when(~F.exists(wide, odd), F.transform(wide, lambda x: F.floor(x * 256)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products: in floating point while every sum fits, else in 64-bit integers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def top_products(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The k largest inner products of every query with all other rows.

    ``vectors`` has vec_id and vector (integers); ``queries`` marks the rows that
    ask. Returns query_id, rank (from 1), vec_id and score; ties go to the
    smaller vec_id. Null vectors take no part, shorter vectors count as padded
    with zeros, and a row never meets rows of its own id. Repeated rows count once.
    An id with different vectors is one candidate and one query, each pair of ids
    with the largest product of their vectors. Fewer than k rows are returned where
    there are fewer candidates.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("vector is not null").select("vec_id", "vector", queries.alias("asks"))
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").toPandas().vector
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    pivots = _matrix(chosen, width)
    answer = "query_id long, vec_id long, score long"

    def assigned(batches):
        for b in batches:
            x = _matrix(b.vector, width)
            gap = (x ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * x @ pivots.T
            cell = gap.argmin(1) if len(pivots) else np.zeros(len(b), int)
            yield b.assign(cell=cell, radius=np.linalg.norm(x - pivots[cell], axis=1))

    single = vectors.groupBy("vec_id", "vector").agg(F.max("asks").alias("asks"))
    cells = settle(single.mapInPandas(assigned, "vec_id long, vector array<long>, asks boolean, cell int, radius double"))
    summary = cells.groupBy("cell").agg(F.count("*").alias("n"), F.max("radius").alias("radius"),
                                        F.sum(F.col("asks").cast("int")).alias("asking")).orderBy("cell").toPandas()
    most = cells.groupBy("vec_id").count().agg(F.max("count")).first()[0] or 1  # vectors of one id
    centers, radius, sizes = pivots[summary.cell], summary.radius.to_numpy(), summary.n.to_numpy()
    blocks = max(1, -(-int(summary.asking.sum()) // BLOCK))
    # Neighbouring cells share query blocks; a cell with many queries is spread over several.
    first = dict(zip(summary.cell, (summary.asking.cumsum() - summary.asking).astype(int)))

    def needed(batches):
        for b in batches:
            q = _matrix(b.vector, width)
            middle, slack = q @ centers.T, np.linalg.norm(q, axis=1)[:, None] * radius * (1 + 1e-9) + 1e-3
            low = np.argsort(-(middle - slack), 1)
            reach = np.cumsum(sizes[low], 1) >= (k + 1) * most  # k + 1 ids: the query itself may be among them
            at = np.where(reach.any(1), reach.argmax(1), -1)
            proven = np.take_along_axis(middle - slack, np.take_along_axis(low, at[:, None], 1), 1)
            proven[~reach.any(1)] = -np.inf
            want = [summary.cell.to_numpy()[w].tolist() for w in middle + slack >= proven]
            place = b.cell.map(first) + b.vec_id % summary.asking.to_numpy()[np.searchsorted(summary.cell, b.cell)]
            yield pd.DataFrame({"vec_id": b.vec_id, "vector": b.vector, "block": place // BLOCK % blocks, "want": want})

    asking = cells.where("asks").select("vec_id", "vector", "cell").mapInPandas(
        needed, "vec_id long, vector array<long>, block long, want array<int>")
    asking = settle(asking.select("vec_id", "vector", "block", F.explode("want").alias("cell")))
    parts = F.broadcast(spark.createDataFrame(
        pd.DataFrame({"cell": summary.cell, "parts": np.maximum(1, -(-sizes // BLOCK))}), "cell int, parts int"))
    wanted = asking.select("cell", "block").distinct()
    data = (cells.join(parts, "cell").join(wanted, "cell")
            .select("cell", "block", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"), "vec_id", "vector"))
    questions = asking.join(parts, "cell").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1)))

    def solve(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        x = x.sort_values("vec_id", ignore_index=True)
        first = np.flatnonzero(~x.vec_id.duplicated())
        out, ids = [], x.vec_id.to_numpy()[first]
        matrix = _matrix(x.vector, width)
        for at in range(0, len(q) if len(x) else 0, 512):
            part = q.iloc[at:at + 512]
            scores = _products(_matrix(part.vector, width), matrix)
            if len(first) < len(x):
                scores = np.maximum.reduceat(scores, first, axis=1)
            for query, row in zip(part.vec_id, scores):
                others = np.flatnonzero(ids != query)
                row = row[others]
                if len(row) > k:
                    keep = np.flatnonzero(row >= np.partition(row, len(row) - k)[len(row) - k])
                    keep = keep[np.argsort(-row[keep], kind="stable")[:k]]
                else:
                    keep = np.arange(len(row))
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[others[keep]], "score": row[keep]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    data = data.toDF(*data.columns)  # columns of its own, apart from the questions'
    key = ("cell", "block", "part")
    found = questions.groupBy(*key).cogroup(data.groupBy(*key)).applyInPandas(solve, answer)
    found = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    table = read_table(spark, data_dir, "embeddings").select("vec_id", integer_vector(F.col("embedding")).alias("vector"))
    return top_products(table, F.col("vec_id") % 50 == 0)
