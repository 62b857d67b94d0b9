"""From raw documents to token files: the stages that prepare a training corpus.

Each stage takes the session, the documents that the stage before it kept and the
folder of tables. All but the last return documents with their columns as they
came; what a stage rejects is gone for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import without_benchmark_text
from tillroll.llm.language_labels import UNDETERMINED, label_languages
from tillroll.llm.simhash_groups import simhash_groups
from tillroll.llm.source_mix import mix_documents, text_form, word_count
from tillroll.llm.tables import new_folder, stored
from tillroll.llm.token_planes import read_tokens, write_tokens


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that have no language, and sets ``lang`` of the others to the language found in their text.

    NULL texts and texts without a letter have none. Only ids whose ``lang`` changes are joined back, so
    texts stay where they are while those are few. Rows without an id stay as they came; rows that share an id
    share a language and go only if none of them has one.
    """
    real = F.when(F.col("lang_pred") != UNDETERMINED, F.col("lang_pred"))
    found = label_languages(docs, learn_from=F.lit(True)).groupBy("doc_id").agg(F.min(real).alias("found"))
    changed = docs.select("doc_id", "lang").join(found, "doc_id").where("found IS NULL OR NOT found <=> lang")
    changed = stored(changed.select("doc_id", F.struct("found").alias("language")).distinct(), "languages")
    lang = F.when(F.col("language").isNull(), F.col("lang")).otherwise(F.col("language.found"))
    return (docs.join(changed, "doc_id", "left").where("language IS NULL OR language.found IS NOT NULL")
            .select(*[lang.alias(c) if c == "lang" else c for c in docs.columns]))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: the one with the smallest id, or any if none has an id.

    Rows are told apart by a stored key of their own, as ids may be missing or repeated.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    groups = simhash_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle_words=3, max_bits=3)
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row")
    kept = (rows.select("row", order.alias("place")).join(groups.select(F.col("doc_id").alias("row"), "component_id"), "row")
            .groupBy("component_id").agg(F.min("place")["row"].alias("row")))
    copies = stored(rows.select("row").join(kept.select("row"), "row", "left_anti"), "copies")  # fewer than the rows that stay
    return rows.join(copies, "row", "left_anti").select("doc.*")


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that quote ten or more consecutive words of a benchmark item."""
    return without_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10)


def balanced(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Samples half of the tokens, balanced over source, language and form of text."""
    mixed = mix_documents(docs, tokens=word_count(F.col("text")), kinds={
        "source": F.col("source"), "lang": F.col("lang"), "topic": text_form(F.col("text"))})
    return mixed.where("sampled").select("doc.*")


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token ids and returns each document's place in the files, as read back from them."""
    folder = new_folder(spark, "tokens")
    write_tokens(docs, folder, tokenizer_file=f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=2, keep_words=False)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark_text", no_benchmark_text),
    ("mixture", balanced),
    ("token_files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents of a folder, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
