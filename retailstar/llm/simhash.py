"""Near-duplicate documents by SimHash fingerprints compared through pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.common import if_small, read, settled
from retailstar.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Reference fingerprints of the distance tables: hashes of 0, 1, 2, ...
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i), HASH_SEED) for i in range(24)], dtype=np.uint64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text: a bit is 1 if it is 1 in over half of the shingle hashes.

    Letters A-Z count as lower case and words end at ASCII white space. A text
    with fewer words than a shingle is one shingle; one without words, or NULL,
    has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, n, 4096):
        bits = np.unpackbits(hashes[part:part + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)`` of every row of ``docs``, fp being the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in b.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fp long")


def agreement_masks(max_bits: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``max_bits`` agree on one at least.

    Of ``max_bits + 1`` blocks one is free of differences, and so is one of as
    many blocks of the remaining bits; each mask joins two such blocks.
    """
    def blocks(bits: list[int]) -> list[list[int]]:
        cuts = [len(bits) * i // (max_bits + 1) for i in range(max_bits + 2)]
        return [bits[a:b] for a, b in zip(cuts, cuts[1:])]

    everything = list(range(64))
    return [sum(1 << x for x in first + second) for first in blocks(everything)
            for second in blocks([x for x in everything if x not in first])]


def spanning_links(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all of ``fps`` reachable from each other in steps of at most ``max_bits``, without cycles.

    Every fingerprint has a row of distances to the pivots. Distances obey the
    triangle inequality, so two rows that differ by more than ``max_bits`` in
    any coordinate belong to a pair that is too far apart; only the others are
    compared bit by bit. A fingerprint that was reached once is not looked for
    again, so a dense group costs little more than one pass.
    """
    table = np.bitwise_count(fps[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    left, ends, starts = np.arange(len(fps)), [], []
    while left.size:
        reached, left = [left[0]], left[1:]
        while reached and left.size:
            x = reached.pop()
            close = np.flatnonzero((np.abs(table[left] - table[x]) <= max_bits).all(axis=1))
            close = close[np.bitwise_count(fps[left[close]] ^ fps[x]) <= max_bits]
            if close.size:
                found = left[close]
                starts.append(np.full(found.size, fps[x]))
                ends.append(fps[found])
                reached.extend(found)
                left = np.delete(left, close)
    none = np.array([], dtype=np.uint64)
    return np.concatenate([none, *starts]), np.concatenate([none, *ends])


def near_links(distinct_fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between different fingerprints (column ``fp``) whose closure is that of all near pairs."""
    masks = agreement_masks(max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = distinct_fps.select("fp", F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(m)) for m in signed))))
    groups = keyed.groupBy("pos", "col").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1).select("fps")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for group in b.column("fps"):
                a, z = spanning_links(group.values.to_numpy().view(np.uint64), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(z.view(np.int64))], ["a", "b"])

    return groups.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fp, component_id)``: one row for each row of ``docs`` (doc_id, text).

    Two documents are linked if their fingerprints differ in at most
    ``max_bits`` bits; component_id is the smallest doc_id that links reach.
    Documents without words share fingerprint 0 and are linked like others.
    Rows with a NULL doc_id take part; a component of only such rows has a NULL
    component_id. Equal fingerprints are merged before any comparison.
    """
    marked = settled(fingerprints(docs, shingle_words))
    distinct = settled(marked.groupBy("fp").agg(F.min("doc_id").alias("least")))
    roots = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    rooted = settled(distinct.join(roots, "fp", "left").select("fp", "least", F.coalesce("root", "fp").alias("root")))
    first = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = rooted.join(first, "root").select("fp", "component_id")
    return marked.join(classes, "fp").select("doc_id", "fp", "component_id")


def one_of_each_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id leads its group in ``groups`` (doc_id, component_id), each doc_id once.

    Rows without a doc_id stay, since nothing can name them.
    """
    groups = settled(groups.select("doc_id", "component_id"))
    dropped = if_small(groups.where("doc_id != component_id").select("doc_id").distinct())
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = settled(groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    repeated = if_small(repeated)
    copies = kept.join(repeated, "doc_id", "left_semi").select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(copies.dropDuplicates(["doc_id"]))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read(spark, source_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` with one document left of each near-duplicate group."""
    return one_of_each_group(docs, near_duplicates(docs))
