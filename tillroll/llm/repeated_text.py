"""Removing long repeated passages from a corpus by blockwise suffix sorting.

A byte goes if it lies in a 400-byte string that starts anywhere else, too.

1. Each 400-byte window is named by an anchor, the 128-byte string in it with the
   smallest hash. Equal windows have equal anchors, so windows whose anchor
   occurs once need no sorting. That leaves a small part of the text.
2. The remaining windows are dealt into buckets by a core that neighbouring
   windows share, so that equal windows meet. One bucket at a time is sorted as
   a suffix array, with ties decided by the ranks of a difference cover. Memory
   is bounded by the bucket, not by the corpus.
   Equal neighbourhoods are sorted once, however many documents have them.
3. Cores with very many different surroundings (a passage that a large part of
   all documents quotes) would make a bucket too large. Their windows are
   counted one by one instead, which needs no common place.

Texts that are equal as a whole are sorted once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_words import PIECE_BYTES, prefix_sums, stretch_hashes
from tillroll.llm.suffix_blocks import SuffixBlock
from tillroll.llm.tables import stored

LENGTH = 400
ANCHOR = 128
SLAB = 128  # neighbouring windows that are kept together
BUCKET_BYTES = 3_000_000
HOT_SLABS = 4_000  # different neighbourhoods of one core that may share a bucket


def window_anchors(data: np.ndarray) -> np.ndarray:
    """The place of each window's anchor; window ``p`` is the 400 bytes from ``p`` on."""
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = stretch_hashes(prefix_sums(data), at, at + ANCHOR)
    keys = (hashes >> np.uint64(24) << np.uint64(24)) | at.astype(np.uint64)  # the leftmost of equal ones
    width = LENGTH - ANCHOR + 1
    rows = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[:len(keys)] = keys
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(keys) - width + 1
    return (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & np.uint64(0xFFFFFF)).astype(np.int64)


def _pieces(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """A text in parts of bounded size that together hold each window once."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - LENGTH + 1, PIECE_BYTES):
        yield at, data[at:at + PIECE_BYTES + LENGTH - 1]


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's size, digest and anchors."""
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or b""
            places = [at + np.unique(window_anchors(data)) for at, data in _pieces(text)]
            places = np.unique(np.concatenate(places)) if places else np.zeros(0, np.int64)
            hashes = []
            if len(places):
                data = np.frombuffer(text, np.uint8)
                block = data[places[:, None] + np.arange(ANCHOR)]
                hashes = [int.from_bytes(hashlib.blake2b(b.tobytes(), digest_size=8).digest(), "little", signed=True) for b in block]
            rows.append((doc_id, len(text), hashlib.sha256(text).hexdigest(), hashes, places.tolist()))
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())))],
            ["doc_id", "n_bytes", "digest", "anchors", "places"])


def slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring windows with a repeated anchor: hashes of their core and whole text, and their place."""
    for batch in batches:
        for doc_id, text, repeated in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            repeated = np.sort(np.array(repeated.as_py(), np.int64))
            for begin, data in _pieces(text):
                anchor = window_anchors(data)
                start = np.arange(len(anchor))
                slot = (anchor - start) // SLAB
                new = np.ones(len(anchor), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (slot[1:] != slot[:-1])
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(anchor)) - 1
                place = anchor[first] + begin
                kept = repeated[np.minimum(np.searchsorted(repeated, place), len(repeated) - 1)] == place
                first, last = first[kept], last[kept]
                core = anchor[first] - slot[first] * SLAB
                sums = prefix_sums(data)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(stretch_hashes(sums, core, core + LENGTH - SLAB + 1).view(np.int64)),
                     pa.array(stretch_hashes(sums, first, last + LENGTH).view(np.int64)),
                     pa.array([doc_id] * len(first), pa.int64()), pa.array(first + begin), pa.array(last + LENGTH - first)],
                    ["core", "slab", "doc_id", "first", "size"])


def sort_bucket(bucket: pa.Table) -> pa.Table:
    """The parts of a bucket's slabs that repeated strings cover, as [start, end) within each slab."""
    texts = bucket["windows"].to_pylist()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins, windows = np.cumsum(sizes) - sizes, sizes - LENGTH + 1
    starts = np.repeat(begins - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    flags = np.zeros(int(sizes.sum()) + 2, np.int8)
    flags[1 + SuffixBlock(np.frombuffer(b"".join(texts), np.uint8)).repeated(starts)] = 1
    change = np.flatnonzero(np.diff(flags))  # the last window of a slab starts well before the next slab
    first, after = change[0::2], change[1::2]
    owner = np.searchsorted(begins, first, side="right") - 1
    return pa.table([bucket["core"].take(pa.array(owner)), bucket["slab"].take(pa.array(owner)), pa.array(first - begins[owner]),
                     pa.array(after - begins[owner] + LENGTH - 1)], names=["core", "slab", "start", "end"])


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of texts without their repeated spans."""
    for batch in batches:
        rows = []
        for doc_id, text, starts, ends in zip(*(c.to_pylist() for c in batch.columns)):
            spans: list[list[int]] = []
            for start, end in sorted(zip(starts, ends)):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(end, spans[-1][1])
                else:
                    spans.append([start, end])
            edges = [0, *(x for span in spans for x in span), len(text)]
            rows.append((doc_id, spans, b"".join(text[a:b] for a, b in zip(edges[0::2], edges[1::2]))))
        columns = list(zip(*rows)) or [[]] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.list_(pa.list_(pa.int64())), pa.binary()))],
            ["source_id", "spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes of strings of 400 bytes that also start elsewhere in the corpus.

    Texts are UTF-8 bytes; matches never cross documents, may lie in the same
    one and may overlap, and are judged on the input. Returns ``doc_id``,
    ``n_bytes``, ``digest`` (SHA-256 of the whole text), ``copied`` (the whole text occurs
    again and is long enough, so all of it goes), ``spans`` (removed [start, end)
    pairs) and ``kept`` (the bytes left). ``spans`` and ``kept`` are NULL where the text
    stays as it is or goes as a whole. NULL and empty texts stay empty; repeated
    rows are copies of each other; rows without an id are left out.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    facts = stored(texts.mapInArrow(describe, "doc_id long, n_bytes long, digest string, anchors array<long>, places array<long>"), "facts")
    kinds = facts.groupBy("digest").agg(F.min("doc_id").alias("source_id"), F.count("*").alias("copies"))
    anchors = stored(facts.join(kinds, (facts.doc_id == kinds.source_id) & (facts.digest == kinds.digest)).select(
        "doc_id", F.explode(F.arrays_zip("anchors", "places")).alias("a")).select("doc_id", "a.anchors", "a.places").distinct(), "anchors")
    often = anchors.groupBy("anchors").count().where("count > 1").select("anchors")
    places = stored(anchors.join(often, "anchors").groupBy("doc_id").agg(F.collect_list("places").alias("places")), "places")
    suspects = stored(texts.join(places.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "places"), "suspects")

    size = suspects.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(1, -(-size * (LENGTH + SLAB) // SLAB // BUCKET_BYTES))
    dealt = stored(suspects.mapInArrow(slabs, "core long, slab long, doc_id long, first long, size long"), "slabs")
    different = stored(dealt.groupBy("core", "slab").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "first")).alias("one"), F.max("size").alias("size")), "different")
    around = different.groupBy("core").agg(F.count("*").alias("slabs")).where("slabs > 1")
    chosen = different.join(around, "core").select("core", "slab", "slabs", "one.doc_id", "one.first", "size")
    unsure = stored(suspects.select("doc_id", "text").join(chosen, "doc_id").select(
        "core", "slab", "slabs", F.substring("text", F.col("first").cast("int") + 1, F.col("size").cast("int")).alias("windows")), "unsure")

    alike = different.where("copies > 1").select("core", "slab", F.lit(0).cast("long").alias("start"), F.col("size").alias("end"))
    ordered = (unsure.where(F.col("slabs") <= HOT_SLABS).groupBy(F.pmod(F.xxhash64("core"), F.lit(buckets)))
               .applyInArrow(sort_bucket, "core long, slab long, start long, end long"))
    single = (unsure.where(F.col("slabs") > HOT_SLABS)
              .select("core", "slab", "windows", F.explode(F.sequence(F.lit(0), F.length("windows") - LENGTH)).alias("start"))
              .select("core", "slab", F.col("start").cast("long"), F.sha2(F.substring("windows", F.col("start") + 1, F.lit(LENGTH)), 256).alias("window")))
    again = single.groupBy("window").count().where("count > 1").select("window")
    counted = single.join(again, "window").select("core", "slab", "start", (F.col("start") + LENGTH).alias("end"))
    spans = alike.unionByName(ordered).unionByName(counted).join(dealt.drop("size"), ["core", "slab"]).select(
        "doc_id", (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end")).alias("end"))

    left = (suspects.join(spans.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")), "doc_id")
            .select("doc_id", "text", "starts", "ends").mapInArrow(cut_out, "source_id long, spans array<array<long>>, kept binary"))
    kinds = kinds.join(left.dropDuplicates(["source_id"]), "source_id", "left")
    copied = (F.col("copies") > 1) & (F.col("n_bytes") >= LENGTH)
    return facts.select("doc_id", "n_bytes", "digest").join(kinds, "digest").select(
        "doc_id", "n_bytes", "digest", copied.alias("copied"), F.when(~copied, F.col("spans")).alias("spans"),
        F.when(~copied, F.col("kept")).alias("kept"))
