"""Mixing sources to target weights: temperature-scaled shares, realised as budgeted block permutations.

Everything here is plain DataFrame work; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.common import if_small, read, settled

# Tokens of one block: the unit in which a source's documents are permuted and its budget is counted.
BLOCK_TOKENS = 100_000
MAX_REPEATS = 2.0
_STEPS = 16
_PRIMES = (2654435761, 2246822519, 3266489917, 668265263)  # more than any number of blocks, so coprime to it


def token_count(text: str = "text") -> Column:
    """Words between white space; 0 for NULL and empty texts."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def temperature(shares: DataFrame, target_entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The exponent, 0 to 1, for the token shares ``p`` of ``shares``: weights are p^exponent, normalised.

    1 keeps the natural mix and 0 gives every source the same weight. The
    result is the largest exponent whose weights have an entropy (in nats) of
    ``target_entropy`` at least, or else the smallest at which no source is
    seen more than ``max_repeats`` times when the least repeated one is seen
    once. Both measures fall as the exponent rises, so it is found by
    bisection; each pass over the shares tries several cuts at once. A target
    out of reach gives the nearest end.
    """
    if (target_entropy is None) == (max_repeats is None):
        raise ValueError("give either target_entropy or max_repeats")
    logs = shares.where("p > 0").select(F.log("p").alias("l"))

    def measure(a: float) -> Column:
        if max_repeats is not None:
            return F.exp((1 - a) * (F.max("l") - F.min("l")))
        total = F.sum(F.exp(a * F.col("l")))
        return F.log(total) - a * F.sum(F.col("l") * F.exp(a * F.col("l"))) / total

    low, high = 0.0, 1.0
    for _ in range(8):
        cuts = [low + (high - low) * i / _STEPS for i in range(_STEPS + 1)]
        values = logs.agg(*(measure(a).alias(f"m{i}") for i, a in enumerate(cuts))).first()
        if values[0] is None:
            return 1.0
        above = sum(v >= target_entropy if max_repeats is None else v > max_repeats for v in values)
        low, high = cuts[min(max(above - 1, 0), _STEPS)], cuts[min(above, _STEPS)]
        if low == high:
            break
    return low if max_repeats is None else high


def source_plan(sizes: DataFrame, exponent: float, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """How often each source of ``sizes`` (source, tokens) is passed: one row for each source.

    The budget lets the source least favoured by the weights, which is the
    largest, be passed exactly once, so that no document is lost. ``ratio``
    passes are ``passes`` whole ones and a part of one more: its ``n_blocks``
    blocks are put in random order, those before place ``cut`` are taken, and
    of the block at that place a share of ``rest``. Sources without tokens are
    passed once.
    """
    largest = sizes.agg(F.max("tokens")).first()[0] or 1
    ratio = F.when(F.col("tokens") > 0, F.round(F.pow(F.col("tokens") / largest, F.lit(exponent - 1.0)), 9)).otherwise(1.0)
    blocks = F.greatest(F.lit(1), F.ceil(F.col("tokens") / block_tokens)).cast("long")
    part = (F.col("ratio") - F.floor("ratio")) * F.col("n_blocks")
    return sizes.select("source", ratio.alias("ratio"), blocks.alias("n_blocks")).select(
        "*", F.floor("ratio").alias("passes"), F.floor(part).alias("cut"), (part - F.floor(part)).alias("rest"))


def mixed(docs: DataFrame, tokens: Column, target_entropy: float | None = None, max_repeats: float | None = None,
          seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, source, ...) in the chosen mix: rows repeated by pass, as ``doc``, ``copy`` and ``position``.

    ``doc`` is the row as it was and ``copy`` numbers its passes from 0.
    Sorting by ``position`` (0 to 1) gives the training order: blocks of all
    sources evenly interleaved, each source's blocks in a new order in every
    pass. NULL is a source of its own.
    """
    sizes = settled(docs.select("source", tokens.alias("tokens")).groupBy("source").agg(F.sum("tokens").alias("tokens")))
    total = sizes.agg(F.sum("tokens")).first()[0] or 1
    exponent = temperature(sizes.select((F.col("tokens") / total).alias("p")), target_entropy, max_repeats)
    plan = if_small(settled(source_plan(sizes, exponent)))
    rows = docs.select(F.struct("*").alias("doc"))
    rows = rows.join(plan, F.col("doc.source").eqNullSafe(F.col("source")))

    block = F.pmod(F.xxhash64(F.lit(seed), "doc.doc_id"), "n_blocks")
    within = F.pmod(F.xxhash64(F.lit(seed + 1), "doc.doc_id"), F.lit(1 << 30)) / (1 << 30)

    def place(number: Column) -> Column:
        """Place of the row's block in pass ``number``: a multiplication by a prime permutes the blocks."""
        factor = F.element_at(F.array(*map(F.lit, _PRIMES)), (number % len(_PRIMES) + 1).cast("int"))
        return F.pmod(block * factor + F.pmod(F.xxhash64(F.lit(seed), "source", number), F.lit(1 << 30)), "n_blocks")

    last = place(F.col("passes"))
    more = (last < F.col("cut")) | ((last == F.col("cut")) & (within < F.col("rest")))
    copies = F.sequence(F.lit(0).cast("long"), F.col("passes") - F.when(more, 0).otherwise(1))
    rows = rows.withColumn("copy", F.explode(copies))
    position = (F.col("copy") + (place(F.col("copy")) + within) / F.col("n_blocks")) / F.col("ratio")
    return rows.select("doc", "copy", F.least(position, F.lit(1.0)).alias("position"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training mix of all documents, flattened until small sources are seen twice: one row for each use of one."""
    mix = mixed(read(spark, source_dir, "documents"), token_count(), max_repeats=MAX_REPEATS)
    return mix.select("doc.doc_id", "doc.source", F.col("copy").cast("int").alias("copy"), "position")


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` in the training mix and order: rows of small sources repeated, none lost."""
    return mixed(docs, token_count(), max_repeats=MAX_REPEATS).orderBy("position").select("doc.*")
