"""Exact nearest vectors by integer inner product, found through a file of coarse approximations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from retailstar.llm.common import read, settled

SCALE = 1024
TOP_K = 10
CELLS = 256
# Sides of the blocks in which queries meet approximations, in vectors; they bound a task's memory.
QUERY_BLOCK = 2048
CELL_BLOCK = 32_768


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, v)``: components of ``embedding`` times ``scale``, rounded down.

    Vectors that are NULL or hold NULL or non-finite components are left out;
    shorter ones are filled up with zeros.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col("embedding").isNotNull()).where(usable)
    dims = whole.agg(F.max(F.size("embedding"))).first()[0] or 0
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return whole.select("vec_id", F.concat(v, F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("embedding"))).alias("v"))


def _possible(k: int, least: int, width: int):
    """A function that finds, in one block, the vectors that may be among a query's ``k`` best, with their upper bounds."""
    def run(queries: pa.Table, cells: pa.Table) -> pa.Table:
        n, m = queries.num_rows, cells.num_rows
        found = [], [], []
        if n and m:
            matrix = lambda t, name, rows: t[name].combine_chunks().flatten().to_numpy().astype(float).reshape(rows, -1)
            q = matrix(queries, "v", n)
            # A component lies between the lower edge of its cell and width - 1 above it.
            edges = (matrix(cells, "cell", m) + CELLS // 2) * width + least
            spread = (width - 1) * np.abs(q).sum(axis=1)
            above = (width - 1) * np.maximum(q, 0).sum(axis=1)
            qids, cids = queries["qid"].to_numpy(), cells["cid"].to_numpy()
            for a in range(0, n, 64):
                upper = q[a:a + 64] @ edges.T + above[a:a + 64, None]
                kth = np.partition(upper, m - k, axis=1)[:, m - k] if m > k else np.full(len(upper), -np.inf)
                i, j = np.nonzero(upper >= (kth - spread[a:a + 64])[:, None])
                for values, new in zip(found, (qids[a + i], cids[j], upper[i, j])):
                    values.append(new)
        kinds = np.int64, np.int64, float
        return pa.table({c: np.concatenate([np.array([], t), *v]) for c, t, v in zip(("qid", "cid", "bound"), kinds, found)})

    return run


def top_k(vectors: DataFrame, queries: Column, k: int = TOP_K) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best other rows of ``vectors`` (vec_id, v).

    ``queries`` is the condition that makes a row a query. Scores are inner
    products; equal ones rank by vec_id, and fewer rows than ``k`` all appear.
    Equal vectors are merged first, so that copies cost nothing: of each kind
    only the ``k + 1`` smallest ids can appear in a result.

    Every different vector is approximated by its cells on a coarse grid. A
    scan of the cells gives bounds of each score; then exact vectors are read
    in the order of their bounds: the first give a score that the k-th result
    reaches for certain, and only those whose bound is as high follow.
    """
    k = k + 1  # one may be the query itself
    vectors = settled(vectors)
    ranked = vectors.withColumn("n", F.row_number().over(W.partitionBy("v").orderBy("vec_id"))).where(F.col("n") <= k)
    kinds = settled(ranked.groupBy("v").agg(F.collect_list("vec_id").alias("ids")).withColumn("cid", F.monotonically_increasing_id()))
    asked = settled(vectors.where(queries).select("v").distinct().withColumn("qid", F.monotonically_increasing_id()))

    size = kinds.agg(F.count("*").alias("n"), F.min(F.array_min("v")).alias("least"), F.max(F.array_max("v")).alias("most")).first()
    least = size["least"] or 0
    width = ((size["most"] or 0) - least) // CELLS + 1
    n_cells, n_queries = size["n"] // CELL_BLOCK + 1, asked.count() // QUERY_BLOCK + 1
    cell = F.transform("v", lambda x: (F.floor((x - least) / width) - CELLS // 2).cast("tinyint"))
    spread_out = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cells = kinds.select("cid", cell.alias("cell"), F.pmod(F.hash("cid"), F.lit(n_cells)).alias("i"), spread_out(n_queries).alias("j"))
    blocks = asked.select("qid", "v", F.pmod(F.hash("qid"), F.lit(n_queries)).alias("j"), spread_out(n_cells).alias("i"))
    possible = settled(blocks.groupBy("i", "j").cogroup(cells.groupBy("i", "j")).applyInArrow(
        _possible(k, least, width), "qid long, cid long, bound double"))

    def exact(pairs: DataFrame) -> DataFrame:
        both = pairs.join(kinds, "cid").join(asked.withColumnRenamed("v", "q"), "qid")
        score = F.aggregate(F.zip_with("q", "v", lambda a, b: a * b), F.lit(0).cast("long"), lambda s, x: s + x)
        return both.select("qid", "ids", score.alias("score"))

    ordered = possible.withColumn("n", F.row_number().over(W.partitionBy("qid").orderBy(F.desc("bound"), "cid")))
    first = settled(exact(ordered.where(F.col("n") <= k)))
    floor = first.groupBy("qid").agg(F.min("score").alias("floor"))
    rest = exact(ordered.where(F.col("n") > k).join(floor, "qid").where("bound >= floor").select("qid", "cid"))
    single = first.unionByName(rest).select("qid", "score", F.explode("ids").alias("vec_id"))
    best = single.withColumn("n", F.row_number().over(W.partitionBy("qid").orderBy(F.desc("score"), "vec_id"))).where(F.col("n") <= k)
    lists = best.groupBy("qid").agg(F.array_sort(F.collect_list(F.struct("n", "vec_id", "score"))).alias("best")).join(asked, "qid")

    others = F.slice(F.filter("best", lambda r: r["vec_id"] != F.col("query_id")), 1, k - 1)
    found = vectors.where(queries).select(F.col("vec_id").alias("query_id"), "v").join(lists, "v")
    return found.select("query_id", F.posexplode(others).alias("rank", "r")) \
        .select("query_id", (F.col("rank") + 1).alias("rank"), "r.vec_id", "r.score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    return top_k(integer_vectors(read(spark, source_dir, "embeddings")), F.col("vec_id") % 100 == 0)
