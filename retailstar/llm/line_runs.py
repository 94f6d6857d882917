"""Repeated runs of lines, found in a suffix array that prefix doubling builds with joins and sorts.

Everything here is plain DataFrame work; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from retailstar.llm.common import read, stored

MIN_LINES = 2
# A line with so many words or characters is a paragraph, whose later copies go without a second line.
LONG_WORDS = 50
LONG_CHARS = 300
# Characters, without outer blanks, that a run must have to be removed from a longer text: blank lines and brackets stay.
LEAST_CHARS = 40
_PLACE = ["doc_id", "version", "line"]


def _ranked(suffixes: DataFrame, key: list[str]) -> DataFrame:
    """Suffixes that share ``key`` with another one, with the rank of their key and the first place that has it.

    Ranks keep the order of the keys but are not dense: they number the keys
    after a distributed sort. A suffix alone with its key has found its place
    in the array and is left out.
    """
    groups = suffixes.groupBy(*key).agg(F.count("*").alias("n"), F.min(F.struct(*_PLACE)).alias("first")).where("n > 1").drop("n")
    groups = stored(groups.orderBy(*key).withColumn("rank", F.monotonically_increasing_id()))
    # Stored ranks compress well, so a small file may hold too many rows for a broadcast.
    return stored(suffixes.join(groups.hint("merge"), key).select(*_PLACE, "length", "rank", "first"))


def _is_long(line: Column) -> Column:
    size = F.length(line)
    return F.when(size >= LONG_CHARS, True).when(size < 2 * LONG_WORDS - 1, False).otherwise(F.regexp_count(line, F.lit(r"\S+")) >= LONG_WORDS)


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """Later copies of long lines, and one-line documents that copy an earlier one: runs of length 1."""
    lines = F.split("text", "\n")
    ids = F.transform(lines, lambda line, i: F.when((F.instr("text", "\n") == 0) | _is_long(line), F.struct(i.alias("line"), F.xxhash64(line).alias("id"))))
    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("version"), F.explode(ids).alias("at")) \
        .where("at IS NOT NULL").select("doc_id", "version", "at.line", "at.id")
    first = rows.groupBy("id").agg(F.min(F.struct(*_PLACE)).alias("first"), F.count("*").alias("n")).where("n > 1")
    return rows.join(first, "id").where(F.col("first") != F.struct(*_PLACE)).select(*_PLACE, F.lit(1).alias("length"), F.col("first.doc_id").alias("copy_of"))


def repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES, single_lines: bool = False) -> DataFrame:
    """Later copies of line runs: ``(doc_id, version, first_line, end_line, copy_of)``, one row for each maximal run.

    The texts of ``docs`` (doc_id, text) are read as sequences of line ids,
    and their suffixes are sorted by the first line, then the first 2, 4, 8
    and so on, each time by the ranks of both halves; only suffixes still tied
    with others take part, so the work shrinks quickly. Suffixes tied on n
    lines are an interval of the suffix array with a common prefix of n lines
    at least: all but the first of them begin a run that an earlier place
    holds. Overlapping runs make up a maximal one, which leads to the place
    that holds its longest part. With ``single_lines``, one line counts too if
    it is long, or if it is a whole document that copies an earlier one.
    ``min_lines`` must be a power of two.
    """
    if min_lines & (min_lines - 1) or min_lines < 1:
        raise ValueError("min_lines must be a power of two")
    ids = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    sequences = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("version"), ids.alias("ids"))
    lines = sequences.dropDuplicates(["doc_id", "version"]).select(
        "doc_id", "version", F.lit(1).alias("length"), F.posexplode("ids").alias("line", "id"))
    # The length is a column, not a constant: so every round has the same plan, compiled once.
    tied, length, found = _ranked(lines, ["id"]), 1, [_repeated_lines(docs)] if single_lines else []
    while True:
        if length >= min_lines:
            later = F.col("first") != F.struct(*_PLACE)
            # A run that repeats in place begins behind its first copy, which stays whole.
            same = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.version") == F.col("version"))
            start = F.when(same, F.greatest("line", F.col("first.line") + F.col("length"))).otherwise(F.col("line"))
            found.append(tied.where(later).select("doc_id", "version", start.alias("line"), (F.col("line") + F.col("length") - start).alias("length"),
                                                  F.col("first.doc_id").alias("copy_of")))
        if tied.isEmpty():
            break
        half = tied.select(*_PLACE, (F.col("length") * 2).alias("length"), F.col("rank").alias("half"))
        other = tied.select("doc_id", "version", (F.col("line") - F.col("length")).alias("line"), F.col("rank").alias("other_half"))
        tied = _ranked(half.join(other.hint("merge"), _PLACE), ["half", "other_half"])
        length *= 2
    if not found:
        found = [tied.select(*_PLACE, "length", F.col("first.doc_id").alias("copy_of"))]
    runs = reduce(DataFrame.unionByName, found).groupBy(*_PLACE).agg(F.max("length").alias("length"), F.max_by("copy_of", F.struct("length", "copy_of")).alias("copy_of"))
    in_doc = W.partitionBy("doc_id", "version").orderBy("line")
    reached = F.max(F.col("line") + F.col("length")).over(in_doc.rowsBetween(W.unboundedPreceding, -1))
    runs = runs.withColumn("opens", F.coalesce(F.col("line") >= reached, F.lit(True)).cast("int"))
    return runs.withColumn("run", F.sum("opens").over(in_doc)).groupBy("doc_id", "version", "run").agg(
        F.min("line").alias("first_line"), F.max(F.col("line") + F.col("length")).alias("end_line"),
        F.max_by("copy_of", F.struct("length", "copy_of")).alias("copy_of")).drop("run")


def without_repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES, single_lines: bool = False,
                          least_chars: int = LEAST_CHARS) -> DataFrame:
    """``(doc_id, text, n_lines, n_removed, copy_of)``: every row of ``docs`` without later copies of line runs.

    Runs of ``min_lines`` or more lines stay where they come first, by doc_id
    and line, and go everywhere else, within a document too. With
    ``single_lines``, so do long lines that stand alone, and one-line documents
    that copy another. A run of fewer than ``least_chars`` characters stays
    too, unless it is the whole text. ``copy_of`` lists a document for each
    removed run, that which holds its longest part. Lines end at line feeds;
    empty lines are lines like others. A text may become empty; a NULL text
    stays NULL and has no lines. Rows with a NULL id stay as they are, and
    rows alike in id and text count as one document.
    """
    run = F.struct("first_line", "end_line", "copy_of")
    runs = repeated_runs(docs, min_lines, single_lines).groupBy("doc_id", "version").agg(F.collect_list(run).alias("runs"))
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("version")).join(runs, ["doc_id", "version"], "left")
    lines = F.split("text", "\n")
    chars = lambda r: F.aggregate(F.slice(lines, r["first_line"] + 1, r["end_line"] - r["first_line"]), F.lit(0), lambda n, x: n + F.length(F.trim(x)))
    enough = F.filter("runs", lambda r: (r["end_line"] - r["first_line"] == F.size(lines)) | (chars(r) >= least_chars))
    rows = rows.withColumn("runs", F.when(F.size(enough) > 0, enough))
    kept = F.filter(lines, lambda _, i: ~F.exists("runs", lambda r: (r["first_line"] <= i) & (i < r["end_line"])))
    removed = F.aggregate("runs", F.lit(0), lambda n, r: n + r["end_line"] - r["first_line"])
    return rows.select("doc_id", F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
                       F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(removed, F.lit(0)).alias("n_removed"),
                       F.coalesce(F.array_sort(F.array_distinct("runs.copy_of")), F.array().cast("array<bigint>")).alias("copy_of"))


def documents_without_repeated_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the line runs, long lines and one-line texts that an earlier place holds."""
    return without_repeated_runs(read(spark, source_dir, "documents"), single_lines=True)
