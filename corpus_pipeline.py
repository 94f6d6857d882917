"""The corpus pipeline: from raw documents to a clean, mixed and sharded training set."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from retailstar.llm.mixing import mix_sources
from retailstar.llm.phrase_index import drop_contaminated
from retailstar.llm.quality import drop_low_quality
from retailstar.llm.sharding import shard_documents
from retailstar.llm.simhash import drop_near_duplicates
from retailstar.session import work_dir

# Each stage takes (spark, docs, source_dir) and returns the documents it keeps; the last adds a column "shard".
STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``source_dir``.

    Each stage's result is written to the shared work folder and read again,
    so a lost executor never costs more than part of one stage.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = work_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
