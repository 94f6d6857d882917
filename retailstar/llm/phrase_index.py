"""Benchmark contamination: a positional inverted index of the corpus, searched for benchmark passages."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.common import if_small, read, settled, text_slices

WINDOW_WORDS = 13
# Text held by one index segment, in bytes; bounds the memory of a task that builds or searches one.
SEGMENT_BYTES = 8_000_000
# Text of the phrases searched for in one pass over the index, in bytes; more phrases take more passes.
PASS_BYTES = 32_000_000
# A-Z to a-z; ASCII characters other than letters and digits to a space; all else as it is.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

SEGMENT_SCHEMA = "segment long, row_keys array<long>, n_words array<int>, terms array<binary>, starts array<int>, postings array<int>"
MATCH_SCHEMA = "place long, row_key long, matches array<struct<item_id:{id},first:int,last:int>>, n_words int"


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters and digits and of any non-ASCII characters, A-Z in lower case."""
    return (text or b"").translate(_WORD_BYTES).split()


def build_index(docs: DataFrame) -> DataFrame:
    """A positional inverted index of ``docs`` (row_key, text), one row for each segment of documents.

    A segment lays the words of its documents end to end. ``postings`` holds
    the ascending positions of every term, those of ``terms[i]`` from
    ``starts[i]`` to ``starts[i + 1]``; ``row_keys`` and ``n_words`` say whose
    words they are. Segments are independent, so the index needs no shuffle,
    and it can be written as a table and searched again.
    """
    return docs.select("row_key", F.col("text").cast("binary").alias("text")).mapInArrow(_segments, SEGMENT_SCHEMA)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = TaskContext.get().partitionId() << 20
    for number, b in enumerate(text_slices(batches, "text", SEGMENT_BYTES), first):
        ids: defaultdict[bytes, int] = defaultdict()
        ids.default_factory = ids.__len__
        codes = [np.fromiter(map(ids.__getitem__, w), np.int32, len(w)) for w in map(words_of, b.column("text").to_pylist())]
        stream = np.concatenate(codes)
        starts = np.concatenate([[0], np.cumsum(np.bincount(stream, minlength=len(ids)))]).astype(np.int32)
        postings = np.argsort(stream, kind="stable").astype(np.int32)
        lengths = np.array([len(c) for c in codes], np.int32)
        columns = [b.column("row_key"), lengths, pa.array(ids, pa.binary()), starts, postings]
        columns = [pa.ListArray.from_arrays([0, len(c)], pa.array(c)) for c in columns]
        yield pa.RecordBatch.from_arrays([pa.array([number]), *columns],
                                         ["segment", "row_keys", "n_words", "terms", "starts", "postings"])


def occurrences(lists: list[np.ndarray], slop: int = 0) -> np.ndarray:
    """Positions at which a phrase starts, from the ascending position list of each of its words.

    Word ``i`` has to stand ``i`` places after the start, or up to ``slop``
    places off that. The lists are shifted to the start and intersected from
    the shortest, so the rarest word decides how much work is done.
    """
    order = sorted(range(len(lists)), key=lambda i: lists[i].size)
    found = lists[order[0]] - order[0]
    if slop:
        found = np.unique(found[:, None] + np.arange(-slop, slop + 1))
    for i in order[1:]:
        if not found.size:
            break
        at = np.searchsorted(lists[i], found + (i - slop))
        found, at = found[at < lists[i].size], at[at < lists[i].size]
        found = found[lists[i][at] <= found + (i + slop)]
    return found


def _search(segment: dict, phrases: list[tuple], window: int, slop: int) -> dict[int, list[tuple]]:
    """Matches by place of the document in the segment: runs (item, first word, last word) covered by found windows."""
    known = dict(zip(segment["terms"], range(len(segment["terms"]))))
    starts, postings = segment["starts"], segment["postings"]
    ends = np.cumsum(segment["n_words"])
    found: dict[int, list[tuple]] = defaultdict(list)
    for item, words in phrases:
        terms = [known.get(w, -1) for w in words]
        size = min(window, len(terms))
        missing = np.flatnonzero(np.array(terms) < 0)
        begins = np.ones(len(terms) - size + 1, bool)
        for m in missing:
            begins[max(0, m - size + 1):m + 1] = False
        at = [occurrences([postings[starts[t]:starts[t + 1]] for t in terms[i:i + size]], slop) for i in np.flatnonzero(begins)]
        hits = np.unique(np.concatenate(at)) if at else np.array([], np.int32)
        if not hits.size:
            continue
        doc = np.searchsorted(ends, hits, side="right")
        whole = (hits >= 0) & (hits + size <= ends[np.minimum(doc, len(ends) - 1)])
        hits, doc = hits[whole], doc[whole]
        if not hits.size:
            continue
        new = np.flatnonzero(np.concatenate([[True], (np.diff(hits) > size) | (np.diff(doc) > 0)]))
        last = np.concatenate([new[1:], [len(hits)]]) - 1
        for a, z in zip(new, last):
            base = ends[doc[a]] - segment["n_words"][doc[a]]
            found[int(doc[a])].append((item, int(hits[a] - base), int(hits[z] - base) + size - 1))
    return found


def search(index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0, indexed: bool = True) -> DataFrame:
    """``(row_key, n_words, matches)`` of every indexed document, matches being runs (item_id, first, last) of its words.

    A run is covered by occurrences of windows of ``window`` consecutive words
    of one item of ``items`` (item_id, text); an item with fewer words, but
    not none, is one window. With ``slop`` over 0, proximity matches count
    too: each word may stand that many places off its own. Items are read in
    blocks of bounded size, each sent to all segments in a pass of its own.
    Unless ``indexed``, ``index`` is a table as for ``build_index``, and each
    segment is searched by the task that builds it.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    item_type = pa.int32() if kind == "int" else pa.string() if kind == "string" else pa.int64()
    rows = pa.schema([("place", pa.int64()), ("row_key", pa.int64()),
                      ("matches", pa.list_(pa.struct([("item_id", item_type), ("first", pa.int32()), ("last", pa.int32())]))),
                      ("n_words", pa.int32())])

    def one_pass(index: DataFrame, phrases: list[tuple], indexed: bool = True) -> DataFrame:
        shared = index.sparkSession.sparkContext.broadcast(phrases)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches if indexed else _segments(batches):
                for i in range(b.num_rows):
                    segment = {c: b.column(c)[i].values for c in b.schema.names[1:]}
                    places = (b.column("segment")[i].as_py() << 24) + np.arange(len(segment["n_words"]))
                    keys = segment.pop("row_keys")
                    segment = {c: v.to_pylist() if c == "terms" else v.to_numpy() for c, v in segment.items()}
                    found = _search(segment, shared.value, window, slop)
                    matches = [[dict(zip(("item_id", "first", "last"), m)) for m in found.get(d, ())]
                               for d in range(len(segment["n_words"]))]
                    yield pa.RecordBatch.from_pydict(
                        {"place": places, "row_key": keys, "matches": matches, "n_words": segment["n_words"]}, schema=rows)

        rows_in = index if indexed else index.select("row_key", F.col("text").cast("binary").alias("text"))
        return rows_in.mapInArrow(run, MATCH_SCHEMA.format(id=kind))

    blocks, held = [[]], 0
    for item, text in items.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        if held > PASS_BYTES:
            blocks.append([])
            held = 0
        if words := words_of(text):
            blocks[-1].append((item, words))
            held += len(text)
    if len(blocks) == 1:
        return one_pass(index, blocks[0], indexed).drop("place")
    index = settled(index if indexed else build_index(index))
    every = reduce(DataFrame.unionByName, (one_pass(index, phrases) for phrases in blocks))
    return every.groupBy("place").agg(F.first("row_key").alias("row_key"), F.flatten(F.collect_list("matches")).alias("matches"),
                                      F.first("n_words").alias("n_words")).drop("place")


def words_covered(matches: str) -> Column:
    """Number of words inside at least one of the runs, overlaps counted once."""
    runs = F.array_sort(F.transform(matches, lambda m: F.struct(m["first"].alias("a"), m["last"].alias("z"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("upto"))
    return F.aggregate(runs, start, lambda s, r: F.struct(
        (s["n"] + F.greatest(F.lit(0), r["z"] - F.greatest(r["a"] - 1, s["upto"]))).alias("n"),
        F.greatest(s["upto"], r["z"]).alias("upto")), lambda s: s["n"])


def contamination(docs: DataFrame, items: DataFrame, least_share: float = 0.05) -> DataFrame:
    """How much of each document (doc_id, text) are benchmark passages: one row for each row of ``docs``.

    n_hit of its n_words words lie in windows of the benchmark items item_ids
    (sorted, each once; an item without an id is left out of no count, but has
    no name here). A document is contaminated if it has a hit and hits are at
    least ``least_share`` of its words. NULL and empty texts have no words and
    are never contaminated.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("row_key"), "text")
    found = search(keyed, items, indexed=False)
    ids = F.array_distinct(F.transform("matches", lambda m: m["item_id"]))
    found = found.select(F.col("row_key").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"),
                         words_covered("matches").alias("n_hit"), ids.alias("item_ids"))
    share = F.round(F.lit(1 / least_share)).cast("long")
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words")))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark words and items found in every document, and whether it counts as contaminated."""
    found = contamination(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
    names = F.concat_ws(",", F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), "contaminated")


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` without the documents that benchmark passages contaminate."""
    found = contamination(docs, read(spark, source_dir, "benchmark"))
    dropped = if_small(settled(found.where("contaminated").select("doc_id").distinct()))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
