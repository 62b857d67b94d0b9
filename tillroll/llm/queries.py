"""Ready-made queries over a folder of tables, one per operator of this package."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_pairs import decode_ids, encode_texts
from tillroll.llm.collocations import find_collocations
from tillroll.llm.decontamination import benchmark_matches
from tillroll.llm.language_labels import label_languages
from tillroll.llm.license_scan import find_licenses
from tillroll.llm.ngram_model import score_documents
from tillroll.llm.repeated_text import without_repeats
from tillroll.llm.secret_scan import BASE_RULES, find_secrets
from tillroll.llm.simhash_groups import simhash_groups
from tillroll.llm.source_mix import mix_documents, text_form, word_count
from tillroll.llm.tables import new_folder
from tillroll.llm.token_planes import read_tokens, write_tokens
from tillroll.llm.vector_search import nearest_vectors


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(buckets: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash over 3-word shingles and its group at 3 or fewer differing bits."""
    groups = simhash_groups(table(spark, root, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place and checksum in the stored token ids, as read back from the files."""
    folder = new_folder(spark, "tokens")
    write_tokens(table(spark, root, "documents"), folder,
                 tokenizer_file=f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=2)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of each document; a tenth is never learned from, another tenth tunes the mixture."""
    return score_documents(table(spark, root, "documents"), test=fold(10) == 0, tune=fold(10) == 1)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words lie in 10-word passages of which benchmark items."""
    found = benchmark_matches(table(spark, root, "documents"), table(spark, root, "benchmark"), window=10)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: x - n)  # ends minus starts, as the spans alternate
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids.cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
                        "longest_words", "longest_item", "longest_at")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's predicted language; a quarter of the documents is never learned from."""
    docs = table(spark, root, "documents")
    return label_languages(docs, learn_from=fold(4) != 2).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in documents, with the words in which each differs from the usual wording."""
    return find_licenses(table(spark, root, "documents"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the number and places of secrets of each base kind, and all places found."""
    found = find_secrets(table(spark, root, "documents"))
    base = F.filter("secrets", lambda s: s["rule"] < len(BASE_RULES))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(r.kind) for r in BASE_RULES], F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def balanced_sample(spark: SparkSession, root: str) -> DataFrame:
    """Half the corpus by tokens, balanced over source, language and form of text; each document's chance and fate."""
    mixed = mix_documents(table(spark, root, "documents"), tokens=word_count(F.col("text")),
                          kinds={"source": F.col("source"), "lang": F.col("lang"), "topic": text_form(F.col("text"))})
    return mixed.select("doc.doc_id", "source", "lang", "topic", "tokens", "probability", "sampled")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_vectors(table(spark, root, "embeddings"), is_query=F.col("vec_id") % 100 == 0, k=10)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the bytes that go because they repeat over 400 bytes or more, and a digest of the rest."""
    found = without_repeats(table(spark, root, "documents"))
    removed = F.aggregate(F.coalesce("spans", F.array()), F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select(
        "doc_id", "n_bytes", F.when(F.col("copied"), F.col("n_bytes")).otherwise(removed).alias("n_removed"),
        F.when(F.col("copied"), 1).otherwise(F.size(F.coalesce("spans", F.array()))).cast("long").alias("n_spans"),
        F.when(F.col("copied"), F.sha2(F.lit(b""), 256)).otherwise(
            F.coalesce(F.sha2("kept", 256), "digest")).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2,000 phrases of two to five words that keep together most, among those that occur 100 times."""
    return find_collocations(table(spark, root, "documents"), least=100, longest=5, top=2000)


def byte_pair_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the number and a digest of its byte-level token ids, and a digest of what they decode to."""
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    found = decode_ids(encode_texts(table(spark, root, "documents"), ranks), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
