"""Ranked word search: short posting lists are summed up first, long ones are skipped through document by document."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from retailstar.llm.common import read, settled, text_slices
from retailstar.llm.phrase_index import words_of

TOP_K = 10
# Text held by one index segment, in bytes; bounds the memory of a task that builds or searches one.
SEGMENT_BYTES = 8_000_000
# Text of the queries answered in one pass over the index, in bytes; more queries take more passes.
PASS_BYTES = 4_000_000
# A posting list is short if it names at most one in this many documents of its segment.
SHORT_ONE_IN = 16
# Documents looked at between two rises of the score that a result has to reach.
WINDOW = 4096

INDEX_SCHEMA = ("n_docs long, n_words long, doc_ids array<{id}>, lengths array<long>, terms array<binary>, starts array<int>, "
                "docs array<int>, counts array<int>, most array<int>, shortest array<long>")


def build_index(docs: DataFrame) -> DataFrame:
    """An inverted index of ``docs`` (doc_id, text), one row for each segment of documents.

    The documents that hold ``terms[i]`` are ``docs[starts[i]:starts[i + 1]]``,
    places in ``doc_ids`` and ``lengths`` (in words), ``counts`` times each.
    ``most`` and ``shortest`` are the largest count and the least length in
    each of these lists, which bound the scores it can give. Segments are
    independent, so the index needs no shuffle and can be stored as a table.
    """
    schema = INDEX_SCHEMA.format(id=docs.schema["doc_id"].dataType.simpleString())
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(_segments, schema)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in text_slices(batches, "text", SEGMENT_BYTES):
        b = b.take(pc.sort_indices(b.column("doc_id")))  # equal scores then rank by place
        words = [words_of(t) for t in b.column("text").to_pylist()]
        lengths = np.array([len(w) for w in words], np.int64)
        ids: defaultdict[bytes, int] = defaultdict()
        ids.default_factory = ids.__len__
        codes = np.fromiter(map(ids.__getitem__, chain.from_iterable(words)), np.int64, lengths.sum())
        pairs, counts = np.unique(codes * len(words) + np.repeat(np.arange(len(words)), lengths), return_counts=True)
        term, doc = np.divmod(pairs, len(words))
        starts = np.searchsorted(term, np.arange(len(ids) + 1))
        lists = [lengths, pa.array(ids, pa.binary()), starts.astype(np.int32), doc.astype(np.int32), counts.astype(np.int32),
                 np.maximum.reduceat(counts, starts[:-1]).astype(np.int32) if len(ids) else np.array([], np.int32),
                 np.minimum.reduceat(lengths[doc], starts[:-1]) if len(ids) else np.array([], np.int64)]
        lists = [pa.ListArray.from_arrays([0, len(c)], pa.array(c)) for c in (b.column("doc_id"), *lists)]
        names = ["n_docs", "n_words", "doc_ids", "lengths", "terms", "starts", "docs", "counts", "most", "shortest"]
        yield pa.RecordBatch.from_arrays([pa.array([np.count_nonzero(lengths)]), pa.array([lengths.sum()]), *lists], names)


# What ``documents_for_benchmark`` returns, in plain SQL.
DOCUMENTS_FOR_BENCHMARK_SQL = r"""
WITH d AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents),
q AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark),
corpus AS (SELECT count(DISTINCT doc_id) AS docs, count(*) AS words FROM d),
norm AS (SELECT doc_id, 25 + 75 * count(*) * any_value(docs) // any_value(words) AS m FROM d, corpus GROUP BY doc_id),
posting AS (SELECT term, doc_id, count(*) AS tf FROM d GROUP BY ALL),
weight AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
           FROM posting, corpus GROUP BY term),
scored AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM q JOIN posting USING (term) JOIN weight USING (term) JOIN norm USING (doc_id) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""


class Segment:
    """One index segment in memory, with the length norms that the whole corpus gives its documents."""

    def __init__(self, row: dict, n_docs: int, n_words: int):
        self.doc_ids = row["doc_ids"]
        self.starts, self.docs, self.counts = (row[c].to_numpy() for c in ("starts", "docs", "counts"))
        norm = lambda lengths: 25 + 75 * lengths.to_numpy() * n_docs // max(n_words, 1)
        self.norms = norm(row["lengths"])
        self.bounds = self.impact(row["most"].to_numpy(), norm(row["shortest"]))

    @staticmethod
    def impact(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """What a term adds to a score, before its weight; it rises with the count and falls with the norm."""
        counts = counts.astype(np.int64)
        return 1_000_000_000 * counts // (1000 * counts + 8 * norms)

    def scores(self, at: slice | np.ndarray, weight: int) -> np.ndarray:
        return weight * self.impact(self.counts[at], self.norms[self.docs[at]])


def best_of(segment: Segment, terms: list[tuple[int, int]], floor: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and places of the segment's ``k`` best documents that score ``floor`` or more, best first.

    ``terms`` holds the number in the segment and the weight of each query
    term. The short lists are added up at once; their sums then form one more
    list, as sorted and bounded as the long ones. Lists whose bounds together
    stay under the floor cannot bring in a document: they are only looked up
    for documents that the others found, and only while these can reach it.
    """
    n = len(segment.norms)
    sums, longer = np.zeros(n, np.int64), []
    for term, weight in terms:
        a, z = int(segment.starts[term]), int(segment.starts[term + 1])
        if (z - a) * SHORT_ONE_IN <= n:
            sums[segment.docs[a:z]] += segment.scores(slice(a, z), weight)
        else:
            longer.append((weight * int(segment.bounds[term]), segment.docs[a:z],
                           lambda at, a=a, weight=weight: segment.scores(at + a, weight)))
    summed = np.flatnonzero(sums)
    lists = sorted([(int(sums.max(initial=0)), summed, lambda at: sums[summed[at]]), *longer], key=lambda x: x[0])
    reach = np.cumsum([bound for bound, _, _ in lists])  # the most that a list and those before it add up to

    best, places = np.array([], np.int64), np.array([], np.int64)
    for start in range(0, n, WINDOW):
        leading = int(np.searchsorted(reach, floor))
        if leading == len(lists):
            break
        total = np.zeros(WINDOW, np.int64)
        for _, docs, scores in lists[leading:]:
            a, z = np.searchsorted(docs, (start, start + WINDOW))
            total[docs[a:z] - start] += scores(np.arange(a, z))
        found = np.flatnonzero(total)
        for i in range(leading - 1, -1, -1):
            found = found[total[found] + reach[i] >= floor]
            docs = lists[i][1]
            if not found.size or not docs.size:
                break
            at = np.minimum(np.searchsorted(docs, found + start), docs.size - 1)
            held = docs[at] == found + start
            total[found[held]] += lists[i][2](at[held])
        found = found[total[found] >= floor]
        best, places = np.concatenate([best, total[found]]), np.concatenate([places, found + start])
        order = np.argsort(-best, kind="stable")[:k]
        best, places = best[order], places[order]
        if len(best) == k:
            floor = max(floor, int(best[-1]))
    return best, places


def _query_blocks(queries: DataFrame) -> Iterator[tuple[list, list[Counter]]]:
    """Ids and counted words of the queries that have words, in blocks of bounded size; one block is held at a time."""
    ids, words, held = [], [], 0
    for item, text in queries.select("item_id", F.col("text").cast("binary")).distinct().toLocalIterator():
        if counted := Counter(words_of(text)):
            ids.append(item)
            words.append(counted)
            held += len(text)
        if held > PASS_BYTES:
            yield ids, words
            ids, words, held = [], [], 0
    if ids:
        yield ids, words


def search(index: DataFrame, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents of a stored ``index`` for each query (item_id, text).

    Scores follow BM25 (k1 0.8, b 0.75) in whole numbers. Words are runs of
    ASCII letters and digits and of any non-ASCII characters, with A-Z in lower
    case. Equal scores rank by doc_id, documents without an id last. Only
    documents with a score above 0 appear, so a query without known words has
    no rows. Repeated query rows are answered once; different texts under one
    item_id are queries of their own.
    """
    spark, id_type = index.sparkSession, index.schema["doc_ids"].dataType.elementType
    size = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_words").alias("words")).first()
    n_docs, n_words = size["docs"] or 0, size["words"] or 0
    order = W.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    parts = []
    for ids, words in _query_blocks(queries):
        terms = pa.array(sorted(set().union(*words)), pa.binary())
        weights = _weights(index, terms, n_docs)
        place = dict(zip(terms.to_pylist(), range(len(terms))))
        asked = [[(place[w], c * weights[place[w]]) for w, c in counted.items() if weights[place[w]]] for counted in words]
        shared = spark.sparkContext.broadcast((terms, asked))
        found = index.mapInArrow(_searcher(shared, n_docs, n_words, k, to_arrow_type(id_type)),
                                 f"query int, doc_id {id_type.simpleString()}, score long")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(ids)), f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        parts.append(settled(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")))
    if not parts:
        return queries.select("item_id").limit(0).selectExpr("item_id", "0 AS rank", f"CAST(NULL AS {id_type.simpleString()}) AS doc_id", "0L AS score")
    return reduce(DataFrame.unionByName, parts)


def _weights(index: DataFrame, terms: pa.Array, n_docs: int) -> list[int]:
    """Weight of each term by the number of documents that hold it; 0 if none does."""
    shared = index.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(shared.value), np.int64)
        for b in batches:
            for own, starts in zip(b.column("terms"), b.column("starts")):
                at = pc.index_in(shared.value, value_set=own.values)
                known = np.flatnonzero(at.is_valid())
                holders[known] += np.diff(starts.values.to_numpy())[at.drop_null().to_numpy()]
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_pydict({"term": held, "holders": holders[held]})

    counted = index.select("terms", "starts").mapInArrow(run, "term long, holders long").groupBy("term").agg(F.sum("holders").alias("n"))
    weights = [0] * len(terms)
    for term, n in counted.collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
    return weights


def _searcher(shared, n_docs: int, n_words: int, k: int, id_type: pa.DataType):
    """A function that gives the ``k`` best documents of all segments of a task for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, asked = shared.value
        best: list[list[tuple]] = [[] for _ in asked]
        for b in batches:
            for row in range(b.num_rows):
                columns = {c: b.column(c)[row].values for c in b.schema.names[2:]}
                segment = Segment(columns, n_docs, n_words)
                at = pc.fill_null(pc.index_in(terms, value_set=columns["terms"]), -1).to_pylist()
                for query, weighted in enumerate(asked):
                    own = [(at[t], w) for t, w in weighted if at[t] >= 0]
                    floor = -best[query][-1][0] if len(best[query]) == k else 1
                    scores, places = best_of(segment, own, floor, k)
                    if len(scores):
                        names = segment.doc_ids.take(pa.array(places)).to_pylist()
                        new = [(-s, i is None, i) for s, i in zip(scores.tolist(), names)]
                        best[query] = sorted(best[query] + new, key=lambda r: r if r[2] is not None else r[:2])[:k]
        rows = [(query, i, -s) for query, found in enumerate(best) for s, _, i in found]
        queries, names, scores = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(queries, pa.int32()), pa.array(names, id_type), pa.array(scores, pa.int64())],
                                         ["query", "doc_id", "score"])

    return run


def documents_for_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents nearest in wording to each benchmark item."""
    return search(settled(build_index(read(spark, source_dir, "documents"))), read(spark, source_dir, "benchmark"))
