"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes to the corpus adds one small table to a ledger: for each
group, how many documents and tokens it gained or lost.  The totals are the
sums over the ledger, so no batch ever reads the corpus again.  A batch is
known by its name and counts once, however often it is committed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tokens import BYTES_PER_ID, SPACE_LEADS, text_batches, tokenizer_file, worker_coder
from tillroll.session import run_dir
from tillroll.sources.storage import TableStore
from tillroll.sources.tables import table_path

GROUP = ["source", "lang", "tokenizer"]
TOTALS = ["documents", "tokens"]


def token_counts(documents: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, tokens``: the length of every whole text; a missing text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = worker_coder(tokenizer, SPACE_LEADS)
        for batch in text_batches(batches):
            ids = coder.encode(batch.column("text").to_pylist())
            rest = batch.select(["doc_id", "source", "lang"])
            yield rest.append_column("tokens", pa.array([len(i) // BYTES_PER_ID for i in ids], pa.int64()))

    counted = documents.select("doc_id", "source", "lang", "text").mapInArrow(
        count, "doc_id long, source string, lang string, tokens long"
    )
    return counted.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "tokens")


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add the counted documents."""
    return counts.select(*GROUP, F.lit(1).alias("documents"), "tokens")


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take the counted documents out again."""
    return counts.select(*GROUP, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes from the old counts of some documents to their new ones; they may have moved to another group."""
    return deleted(before).unionByName(inserted(after))


class TokenLedger:
    """Committed batches of changes under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.store = TableStore(spark, folder)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add ``changes`` under the name ``batch``; False, and nothing happens, if it was committed before.

        A commit that was interrupted left no finished table and may be made
        again.  If two writers commit the same batch at once, one copy counts.
        """
        if self.store.current(batch):
            return False
        self.store.write(batch, changes.groupBy(*GROUP).agg(*[F.sum(c).cast("long").alias(c) for c in TOTALS]))
        return True

    def totals(self, batches: list[str]) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens`` after the named batches; groups without documents are left out."""
        paths = [path for path in map(self.store.current, dict.fromkeys(batches)) if path]
        schema = "source string, lang string, tokenizer string, documents long, tokens long"
        ledger = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        sums = ledger.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in TOTALS])
        return sums.where((F.col("documents") != 0) | (F.col("tokens") != 0))


def token_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of all documents by source and language, committed as one batch of inserts."""
    documents = spark.read.parquet(table_path(base_dir, "documents"))
    counts = token_counts(documents, tokenizer_file("byte_bpe_50k.json"), "byte_bpe_50k")
    ledger = TokenLedger(spark, run_dir(spark, "token-totals"))
    ledger.commit("documents", inserted(counts))
    return ledger.totals(["documents"])
