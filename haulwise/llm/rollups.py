"""Token totals by source, language and tokenizer version, kept current by deltas.

A batch of changes (inserts, deletes, revised counts) becomes signed entries per document;
their sums are added to the totals, so no batch reads the corpus again. A batch counts once its
deltas are committed; applying it again changes nothing, and a batch that broke off is redone.

Layout below a folder: ``entries/batch=ID`` (per document) and ``deltas/batch=ID`` (per group).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.llm.store import folder, saved, table
from haulwise.llm.tokens import tokenizer_path, with_ids

GROUP = ["source", "lang", "tokenizer"]
ENTRY = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long"


def committed(spark: SparkSession, path: str) -> list[str]:
    """The ids of all batches that count, in order."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/deltas/batch=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(str(f.getPath().getParent().getName()).removeprefix("batch=") for f in found or [])


def _read(spark: SparkSession, path: str, kind: str, schema: str) -> DataFrame:
    folders = [f"{path}/{kind}/batch={batch}" for batch in committed(spark, path)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def apply_batch(changes: DataFrame, path: str, batch_id: str) -> bool:
    """Apply changes (doc_id, source, lang, tokenizer, action, tokens); False if done before.

    ``action`` is insert, revise or delete. The first two both set a document's count, so a
    repeated insert adds nothing; deleting an unknown document changes nothing. Of several
    changes to a document in one batch a delete wins, else the largest count.
    """
    spark = changes.sparkSession
    if batch_id in committed(spark, path):
        return False
    key = ["doc_id", "tokenizer"]
    new = changes.groupBy(*key).agg(F.max(F.struct(
        (F.col("action") == "delete").alias("gone"), F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"), "source", "lang")).alias("_c"))
    # Stored, as it is read twice and may stand for the encoding of whole texts.
    new = saved(new.select(*key, "_c.*"), "token-changes")
    held = _read(spark, path, "entries", ENTRY)
    old = (held.join(new.select(*key), key, "left_semi").groupBy("doc_id", *GROUP)
           .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0"))
    signed = [old.select("doc_id", *GROUP, (-F.col("documents")).alias("documents"), (-F.col("tokens")).alias("tokens")),
              new.where("not gone").select("doc_id", *GROUP, F.lit(1).cast("long").alias("documents"), "tokens")]
    reduce(DataFrame.unionByName, signed).write.mode("overwrite").parquet(f"{path}/entries/batch={batch_id}")
    entries = spark.read.schema(ENTRY).parquet(f"{path}/entries/batch={batch_id}")
    entries.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).write.mode("overwrite").parquet(
        f"{path}/deltas/batch={batch_id}")
    return True


def totals(spark: SparkSession, path: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) after all committed batches."""
    schema = "source string, lang string, tokenizer string, documents long, tokens long"
    return (_read(spark, path, "deltas", schema).groupBy(*GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0"))


def inserts(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """The changes that add documents (doc_id, text, source, lang) with their token counts."""
    counts = with_ids(docs, tokenizer, 0).select("doc_id", (F.octet_length("ids") / 4 - 1).cast("long").alias("tokens"))
    return docs.select("doc_id", "source", "lang").join(counts, "doc_id").select(
        "*", F.lit(version).alias("tokenizer"), F.lit("insert").alias("action"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents of a data folder as the first batch and return the totals."""
    path = folder(spark, "token-totals")
    apply_batch(inserts(table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), "byte_bpe_50k"), path, "load")
    return totals(spark, path)
