"""Token ids stored as compressed byte planes, in ascending document order.

A stored corpus is a folder with two tables. ``chunks`` holds the ids: each
row has the ids of a run of whole documents, cut into blocks of a fixed number
of ids. The ids of a block are 32-bit integers, transposed into planes (all
lowest bytes, then all second bytes, and so on, or the same by single bits), and
each plane is compressed on its own with zstandard. Planes of high bytes hold
nearly equal values and shrink to almost nothing. ``index`` says at which id of
the corpus each chunk starts and which documents it holds, so a reader can
fetch any range of ids or documents without decoding the rest.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_IDS = 16_384
CHUNK_IDS = 262_144
CACHED_WORDS = 600_000
PIECE_BYTES = 8_000_000  # of text that is encoded at once
SIGN = r"[!-&(-/:-@\[-^`{-~]"  # not ' and _, which may belong to the letters beside them
CHUNK_SCHEMA = "part int, chunk int, doc_ids array<bigint>, n_tokens array<bigint>, n_ids bigint, planes array<binary>"


class WordIds(dict):
    """Token ids of words and signs already seen, as little-endian 32-bit integers.

    For tokenizers that drop white space and part letters from signs, a text's
    ids are those of its words and signs in turn, so each distinct one needs
    encoding only once. Columns of texts are taken apart and put together as a whole.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = "|".join(map(re.escape, added))
        self.plain_letters = (self._reaches_model(ascii_letters) == [ascii_letters.lower()]
                              and not any(map(str.isalpha, added)))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text of a binary column; NULL has none."""
        piece = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // PIECE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(texts)]
        for start, end in pairwise(cuts):
            part = pc.fill_null(texts[start:end].cast(pa.binary()), b"").view(pa.string())
            words = pc.ascii_split_whitespace(self._apart(part))
            distinct = words.flatten().dictionary_encode()
            found = self._look_up(distinct.dictionary.view(pa.binary()).to_pylist()).take(distinct.indices)
            ids = found.values.to_numpy()
            for at, to in pairwise(found.offsets.take(words.offsets).to_pylist()):
                yield ids[at:to].tobytes()

    def _reaches_model(self, text: str) -> list[str]:
        """The parts of a text as the tokenizer's model gets them; plain letters can go there directly."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [part for part, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _apart(self, texts: pa.Array) -> pa.Array:
        """Texts with a space between letters and signs, unless they hold a special token, which may have both."""
        apart = pc.replace_substring_regex(texts, f"([A-Za-z])({SIGN})", r"\1 \2")
        apart = pc.replace_substring_regex(apart, f"({SIGN})([A-Za-z])", r"\1 \2")
        if not self.added:
            return apart
        return pc.if_else(pc.match_substring_regex(texts, self.added, ignore_case=True), texts, apart)

    def _look_up(self, words: list[bytes]) -> pa.ListArray:
        new = [w for w in words if w not in self]
        if len(self) + len(new) > CACHED_WORDS:
            self.clear()
            new = words
        if self.plain_letters:
            tokenize = self.tokenizer.model.tokenize
            for word in new:
                if word.isalpha():  # ASCII letters only
                    self[word] = array("I", [t.id for t in tokenize(word.lower().decode())]).tobytes()
            new = [w for w in new if not w.isalpha()]
        for at in range(0, len(new), 1000):  # encodings take far more memory than their ids
            some = new[at:at + 1000]
            found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in some],
                                                     add_special_tokens=False)
            for word, encoding in zip(some, found):
                self[word] = array("I", encoding.ids).tobytes()
        ids = [self[w] for w in words]
        ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<u4")))


@lru_cache(maxsize=1)
def word_ids(spec: str) -> WordIds:
    """One cache per Python worker and tokenizer."""
    return WordIds(spec)


def to_planes(ids: np.ndarray, by_bit: bool = False) -> list[bytes]:
    """The compressed planes of one block of 32-bit ids."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if by_bit:
        octets = np.packbits(np.unpackbits(octets, axis=1, bitorder="little"), axis=0).reshape(-1, 32)
    pack = zstandard.ZstdCompressor(level=1).compress
    return [pack(np.ascontiguousarray(plane).tobytes()) for plane in octets.T]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids of one block; the number of planes tells bytes (4) from bits (32)."""
    unpack = zstandard.ZstdDecompressor().decompress
    octets = np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes], axis=1)
    if len(planes) == 32:
        octets = np.packbits(np.unpackbits(octets, axis=0, count=n_ids), axis=1, bitorder="little")
    return np.ascontiguousarray(octets).view("<u4").ravel()


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, by_bit: bool = False,
                 keep_words: bool = True) -> None:
    """Encode every whole text of ``docs`` and store the ids under the new ``folder``.

    Each document's ids are followed by ``end_id``. A NULL, empty or blank text
    has that id alone. Documents are stored by ascending ``doc_id`` (NULL
    first); repeated ids stay separate documents. ``tokenizer_file`` names a
    tokenizer that drops white space and parts letters from signs, read where this function is called.
    An empty table gives a stored corpus without chunks. ``keep_words`` leaves the
    ids of seen words in the Python workers for their next tasks, which is faster
    but takes memory from other jobs of the session.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def chunk_row(part: int, chunk: int, doc_ids: list, encoded: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(encoded), "<u4")
        planes = [p for at in range(0, len(ids), BLOCK_IDS) for p in to_planes(ids[at:at + BLOCK_IDS], by_bit)]
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([chunk], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())),
             pa.array([[len(e) // 4 for e in encoded]], pa.list_(pa.int64())), pa.array([len(ids)], pa.int64()),
             pa.array([planes], pa.list_(pa.binary()))],
            ["part", "chunk", "doc_ids", "n_tokens", "n_ids", "planes"])

    def to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, chunk = word_ids(spec), TaskContext.get().partitionId(), 0
        doc_ids, encoded, size = [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1))):
                ids += end
                doc_ids.append(doc_id)
                encoded.append(ids)
                size += len(ids) // 4
                if size >= CHUNK_IDS:
                    yield chunk_row(part, chunk, doc_ids, encoded)
                    doc_ids, encoded, size, chunk = [], [], 0, chunk + 1
        if doc_ids:
            yield chunk_row(part, chunk, doc_ids, encoded)
        if not keep_words:
            words.clear()

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(to_chunks, CHUNK_SCHEMA)
     .write.parquet(f"{folder}/chunks"))

    spark = docs.sparkSession
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(f"{folder}/chunks").select(
        "part", "chunk", "n_ids", F.element_at("doc_ids", 1).alias("first_doc_id"),
        F.element_at("doc_ids", -1).alias("last_doc_id"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written file
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    (chunks.withColumn("inside", F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).join(parts, "part")
     .select("part", "chunk", (F.col("part_start") + F.col("inside")).alias("start"), "n_ids",
             "first_doc_id", "last_doc_id")
     .write.parquet(f"{folder}/index"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a stored corpus, decoded from its planes.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian 32-bit integers).
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, n_tokens, n_ids, planes = (c[row].as_py() for c in batch.columns)
                blocks = -(-n_ids // BLOCK_IDS)
                each = len(planes) // blocks
                ids = np.concatenate([from_planes(planes[b * each:(b + 1) * each],
                                                  min(BLOCK_IDS, n_ids - b * BLOCK_IDS)) for b in range(blocks)])
                ends = np.cumsum(n_tokens)
                starts = ends - n_tokens
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + starts), pa.array(n_tokens, pa.int64()),
                     pa.array([ids[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    index = spark.read.parquet(f"{folder}/index").select("part", "chunk", "start")
    return (spark.read.schema(CHUNK_SCHEMA).parquet(f"{folder}/chunks").join(index, ["part", "chunk"])
            .select("start", "doc_ids", "n_tokens", "n_ids", "planes")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))
