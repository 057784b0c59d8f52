"""Training-data jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushline.llm import decontamination, fill_in_middle, language_id, language_model, main_text, near_duplicates, packing, personal_data, quality_classifier, quality_rules, repeated_passages, token_alignment, vector_search
from hushline.llm.graph import saved


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _remainder(divisor: int):
    """A fixed fold of documents by their id; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(0))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measurements, failed rules and the verdict of the current web policy, per document."""
    rows = quality_rules.ledger(quality_rules.measure(_table(spark, tables_dir, "documents")))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~quality_rules.passes("base", 1)).alias("base_failed"), quality_rules.passes("web", 2).alias("kept"), "failures")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document by a model of the labelled ones outside the held-out fold."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").where(_remainder(3) != 1)
    model = quality_classifier.train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    scored = quality_classifier.score(docs, model).select("doc_id", "score")
    return scored.select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), similarity="0.85")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in every document, and whether they make up a twentieth of it."""
    found = decontamination.benchmark_spans(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return decontamination.contamination(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by models of the labelled ones outside the held-out fold."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(_remainder(4) != 2))
    return language_id.predict(docs, model).select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def document_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document by word counts and by the neural language model."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    learned = docs.where(_remainder(7) != 2)
    counts = saved(language_model.count_words(learned))
    words = language_model.vocabulary(counts)
    scored = language_model.score(docs, counts, words, language_model.train(learned, words))
    return scored.select("doc_id", (_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def surrogate_key(spark: SparkSession) -> str:
    """The secret that decides surrogates: ``spark.hushline.surrogateKey``, which production sets."""
    return spark.conf.get("spark.hushline.surrogateKey", "hushline")


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates for personal data and secrets, and where they were."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return personal_data.replace_personal_data(docs, surrogate_key(spark))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file in ``folder``, by default TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token piece of every document goes in sequences of 2,048 tokens."""
    return packing.pack(packing.pieces(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json")))


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words and more that a document shares with an earlier one."""
    return repeated_passages.repeated_passages(_table(spark, tables_dir, "documents"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    pages = _table(spark, tables_dir, "pages")
    return main_text.main_text(pages, main_text.train(pages)).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one, among all others.

    Components are whole multiples of 1/64, rounded down. Vectors with a null, a component that isn't
    finite or one of 2^20 and more take no part.
    """
    steps = F.transform("embedding", lambda x: F.when(F.abs(x) < float(1 << 20), F.floor(x.cast("double") * 64).cast("int")))
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", steps.alias("values"))
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a piece BPE line up in every document."""
    return token_alignment.align_tokens(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged to train filling in the middle, and rebuilt from that, as digests."""
    rows = fill_in_middle.rearrange_and_restore(fill_in_middle.cuts(_table(spark, tables_dir, "documents").select("doc_id", "text")))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
