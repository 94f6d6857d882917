"""Token counts of whole texts under a byte-level BPE vocabulary, merged rank by rank in numpy arrays."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.common import read, text_slices

MAX_TOKENS = 512
VOCABULARY_FILE = "byte_bpe_50k.json"
# The pattern by which byte-level BPE vocabularies of this family split texts before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Text handled at once, in bytes, and pre-tokens whose count is remembered; both bound a task's memory.
SLICE_BYTES = 2_000_000
REMEMBERED = 1_000_000
_NONE = np.iinfo(np.int32).max


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file, with that byte.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, for characters from U+0100.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PairMerges:
    """The merges of a vocabulary as sorted arrays, and token counts by them."""

    def __init__(self, merges: list[tuple[str, str]], special: list[str]):
        ids = byte_symbols()
        keys, made = [], []
        for a, b in merges:
            keys.append(ids[a] << 32 | ids[b])
            made.append(ids.setdefault(a + b, len(ids)))
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = np.array(keys)[order], order.astype(np.int32), np.array(made)
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.split = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, int] = {}

    @classmethod
    def from_file(cls, path: str) -> PairMerges:
        """Reads a vocabulary in the JSON format of the ``tokenizers`` library."""
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
        return cls(pairs, [t["content"] for t in content["added_tokens"]])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, the largest integer if they never merge."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], _NONE)

    def count_symbols(self, pieces: list[bytes]) -> np.ndarray:
        """Number of tokens of each piece (none empty), all merged at the same time.

        The pieces lie end to end in one array. In each round every piece
        merges all occurrences of its own lowest-ranking pair, from the left;
        pieces without a pair to merge are counted and leave.
        """
        counts = np.zeros(len(pieces), np.int64)
        symbols = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        rank = np.full(len(symbols), _NONE, np.int32)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            size = np.diff(first, append=len(owner))
            lowest = np.minimum.reduceat(rank, first)
            done = lowest == _NONE
            counts[owner[first[done]]] = size[done]
            if done.any():
                stay = np.repeat(~done, size)
                symbols, owner, rank, lowest, size = symbols[stay], owner[stay], rank[stay], lowest[~done], size[~done]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == np.repeat(lowest, size))
            # In a run like "aaa" pairs overlap: of neighbouring hits, every second one merges.
            run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))) % 2 == 0]
            symbols[hit] = self.made[rank[hit]]
            stay = np.ones(len(symbols), bool)
            stay[hit + 1] = False
            at = np.cumsum(stay)[hit] - 1
            symbols, owner, rank = symbols[stay], owner[stay], rank[stay]
            changed = np.zeros(len(symbols) + 1, bool)
            changed[at] = changed[at - 1] = True  # the place before the first is the spare one at the end
            near = np.flatnonzero(changed[:-1])
            ends = (near + 1 == len(owner)) | (owner[np.minimum(near + 1, len(owner) - 1)] != owner[near])
            rank[near[ends]] = _NONE
            near = near[~ends]
            rank[near] = self._ranks(symbols[near], symbols[near + 1])
        return counts

    def count(self, texts: Iterable[str]) -> list[int]:
        """Number of tokens of each text. Special tokens found in a text count as one each."""
        split, pieces, extra = self.split.findall, [], []
        for text in texts:
            parts = self.special.split(text) if self.special else [text]
            pieces.append(split(parts[0]) if len(parts) == 1 else [p for part in parts for p in split(part)])
            extra.append(len(parts) - 1)
        new = list(set().union(*pieces).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(set().union(*pieces))
        if new:
            self.known.update(zip(new, self.count_symbols([p.encode() for p in new]).tolist()))
        return [sum(map(self.known.__getitem__, p)) + e for p, e in zip(pieces, extra)]


def token_counts(docs: DataFrame, vocabulary: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` of every row of ``docs`` (doc_id, text); a NULL text is empty.

    ``vocabulary`` is the path of a byte-level BPE file, read once where the
    job is started. Tokens are those of whole texts, without any added ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PairMerges.from_file(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches, "text", SLICE_BYTES):
            texts = [t or b"" for t in b.column("text").to_pylist()]
            n = pa.array(shared.value.count(t.decode() for t in texts), pa.int64())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(map(len, texts), pa.int64()), n],
                                             ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", F.col("text").cast("binary").alias("text")) \
        .mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, by the vocabulary file in the folder that TOKENIZER_DIR names."""
    return token_counts(read(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
