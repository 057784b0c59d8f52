"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before it kept.
``run`` writes every result as Parquet under the session's shared checkpoint folder and reads it
again, so that a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushline.llm import decontamination, near_duplicates, packing, personal_data, quality_classifier
from hushline.llm.jobs import surrogate_key, tokenizer_file


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns as one, so that their names can't clash with an operator's."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others or [F.lit(0).alias("c")]).alias("others"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows that ``packed`` made of it."""
    return rows.select(*(c if c in ("doc_id", "text") else F.col(f"others.c{i}").alias(c) for i, c in enumerate(docs.columns)))


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on the quality labels doesn't reject."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
    model = quality_classifier.train(docs.select("doc_id", "text"), labels.select("doc_id", F.col("quality").alias("label")))
    return unpacked(quality_classifier.score(packed(docs), model).where("score >= 0.5"), docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates; rows without an id all stay."""
    groups = near_duplicates.near_duplicates(docs, similarity="0.8")
    ids = groups.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("n")).where("doc_id is not null")
    rows = packed(docs)
    once = rows.join(ids.where("not kept or n > 1"), "doc_id", "left_anti")
    repeated = rows.join(ids.where("kept and n > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return unpacked(once.unionByName(repeated), docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontamination.benchmark_spans(packed(docs), benchmark, keep=("doc_id", "text", "others"))
    return unpacked(decontamination.contamination(found).where("not contaminated"), docs)


def anonymous_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets."""
    replaced = unpacked(personal_data.replace_personal_data(packed(docs), surrogate_key(spark)), docs)
    return replaced.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where every token piece of every document goes in the training sequences."""
    return packing.pack(packing.pieces(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("personal data", anonymous_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the result of the last one."""
    folder = f"{spark.sparkContext.getConf().get('spark.checkpoint.dir') or spark.sparkContext.getCheckpointDir()}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
