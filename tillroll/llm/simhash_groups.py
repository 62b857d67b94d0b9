"""Near-duplicate groups from SimHash fingerprints, linked by multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import components, stored

HASH_SEED = 42


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 if it has no words.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer
    words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED)
                       for s, e in zip(starts[:len(words) - last].tolist(), ends[last:].tolist())], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(of_batches, "doc_id long, fingerprint long"))


def near_fingerprints(prints: DataFrame, max_bits: int = 3, segments: int = 2) -> DataFrame:
    """Pairs of nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` has one row per distinct ``fingerprint``, with its ``node``.
    Of ``segments`` equal parts of two such fingerprints, one differs in at
    most ``max_bits // segments`` bits. So each fingerprint looks up the small
    Hamming ball around each of its segments in the table of segments, and the
    join keeps a match only if the whole distance is small enough.
    """
    width = 64 // segments
    ball = [sum(1 << b for b in bits) for r in range(max_bits // segments + 1)
            for bits in combinations(range(width), r)]
    parts = [F.struct(F.lit(i).alias("segment"),
                      F.shiftrightunsigned("fingerprint", i * width).bitwiseAND((1 << width) - 1).alias("value"))
             for i in range(segments)]
    table = prints.select("node", "fingerprint", F.explode(F.array(*parts)).alias("s")).select(
        "node", "fingerprint", "s.segment", "s.value")
    masks = F.array(*[F.lit(m).cast("long") for m in ball])
    probes = table.select(F.col("node").alias("a"), F.col("fingerprint").alias("print_a"), "segment",
                          F.explode(F.transform(masks, lambda m: F.col("value").bitwiseXOR(m))).alias("value"))
    others = table.select(F.col("node").alias("b"), F.col("fingerprint").alias("print_b"),
                          F.col("segment").alias("segment_b"), F.col("value").alias("value_b"))
    near = F.bit_count(F.col("print_a").bitwiseXOR(F.col("print_b"))) <= max_bits
    return probes.join(others, (F.col("segment") == F.col("segment_b")) & (F.col("value") == F.col("value_b"))
                       & (F.col("print_a") < F.col("print_b")) & near).select("a", "b")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Every document with its SimHash and the group of near-duplicates it belongs to.

    Two documents are linked if their fingerprints differ in at most
    ``max_bits`` bits; a group is all that such links connect.

    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``,
    the smallest ``doc_id`` of the group. Documents with equal fingerprints
    are linked through one row, however many they are. Texts that are NULL or
    have no words get fingerprint 0 and are linked like any other. A row with a
    NULL ``doc_id`` is kept and takes its group's id. Other columns are not
    read, and an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = components(near_fingerprints(distinct.where("node is not null"), max_bits))
    return (prints.join(distinct, "fingerprint")
            .join(groups, "node", "left")
            .select("doc_id", "fingerprint", F.coalesce("component", "node").alias("component_id")))
