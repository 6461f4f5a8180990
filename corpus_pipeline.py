"""From raw documents to token ids, in five stages.

Low-quality documents go, one document of each group of near copies stays, documents with benchmark
passages go, secrets are blanked out, and what is left is encoded. Every stage is a function of
``(spark, docs, source_dir)``; its result is stored as Parquet and read again as the next one's input,
so a lost executor never costs more than the stage it was in.

Decisions are applied by a key of each row, stored as ``ROW``, because a doc_id may repeat or be NULL.
Rows with a NULL text are judged as empty texts; repeated rows are near copies of each other, whatever
their doc_id; empty tables pass through; an input column may have any name but ``ROW``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import bpe, decontamination, near_duplicates, quality_classifier, secrets
from crease.llm.settings import tokenizer_path
from crease.session import work_dir


ROW = "_pipeline_row"


def with_row_key(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a stored key for each row; documents that have one keep it."""
    if ROW in docs.columns:
        return docs
    path = work_dir(spark, "corpus-rows")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def by_row(rows: DataFrame) -> DataFrame:
    """The texts with the row's key as their id."""
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects, and give the others their row keys."""
    model = quality_classifier.train(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    good = docs.where(quality_classifier.quality(model) >= quality_classifier.THRESHOLD)
    return good if ROW in docs.columns else good.withColumn(ROW, F.monotonically_increasing_id())


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    rows = with_row_key(spark, docs)
    linked = near_duplicates.link_documents(by_row(rows)).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    kept = linked.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(F.min(order).alias("first")).select(f"first.{ROW}")
    return rows.join(kept, ROW, "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that hold ten consecutive words of a benchmark item, or a whole shorter one."""
    rows = with_row_key(spark, docs)
    found = decontamination.find_passages(by_row(rows), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return rows.join(found.where("n_hit > 0").select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace confirmed secrets in the texts; every document stays."""
    rows = with_row_key(spark, docs)
    keyed = rows.withColumnsRenamed({"doc_id": "_doc_id", ROW: "doc_id"})
    clean = secrets.redact(keyed, secrets.scan(by_row(rows))).withColumnsRenamed({"doc_id": ROW, "_doc_id": "doc_id"})
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of every document."""
    encoded = bpe.encode_documents(docs.drop(ROW), tokenizer_path())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", blank_secrets),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``."""
    docs, path = spark.read.parquet(f"{source_dir}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
