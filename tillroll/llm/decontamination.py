"""Benchmark passages in training documents, found by suffix arrays of the training text.

The training text is cut into shards of whole documents, and each shard gets a
suffix array over words. Every suffix of the benchmark items is binary-searched
in every shard, which gives all places that share its leading words. Matches on
one diagonal join into the longest verbatim matches. Suffixes that share fewer
leading words with every item than a match needs are left out of the array;
no match can start there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_words import byte_table, mixed, word_hashes
from tillroll.llm.tables import stored

ITEM_BLOCK_BYTES = 8_000_000
LEAD_WORDS = 4
NOT_LETTERS_OR_DIGITS = bytes(b for b in range(128) if not chr(b).isalnum())
RESULT = ("n_words long, hits array<bigint>, items array<bigint>, longest_words long, longest_item long, "
          "longest_at long")


def _grams(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words from each position on; the last positions lack some."""
    out = words[:len(words) - n + 1].copy() if len(words) >= n else words[:0].copy()
    for k in range(1, n):
        out = mixed(out) + words[k:len(words) - n + 1 + k]
    return out


def _suffix_keys(words: np.ndarray, owners: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """The first ``depth`` words of suffixes as byte strings that sort like the words; zeros follow a text's end."""
    where = np.minimum(at[:, None] + np.arange(depth), len(words) - 1)
    inside = (owners[where] == owners[at][:, None]) & (at[:, None] + np.arange(depth) < len(words))
    return np.ascontiguousarray(np.where(inside, words[where], 0).astype(">u8")).view(f"V{8 * depth}").ravel()


class ItemSuffixes:
    """A block of benchmark items: the windows to look for and the leading words that any match has."""

    def __init__(self, items: list[tuple[int, bytes]], window: int):
        table = byte_table(NOT_LETTERS_OR_DIGITS)
        found = list(word_hashes([text for _, text in items], table))
        words = np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in found)])
        owners = np.concatenate([np.zeros(0, np.int64), *(o for _, o in found)])
        self.table, self.window = table, window
        self.ids = np.array([i for i, _ in items], np.int64)
        sizes = np.bincount(owners, minlength=len(items))
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(words))  # words from here to the item's end
        starts = np.flatnonzero((left >= window) | (left == np.repeat(sizes, sizes)))
        self.at, self.owner = starts, owners[starts]
        self.length = np.minimum(left[starts], window)
        self.low = _suffix_keys(words, owners, starts, window)
        fill = np.arange(window) >= self.length[:, None]
        octets = self.low.view(">u8").reshape(-1, window)
        self.high = np.ascontiguousarray(np.where(fill, np.uint64(2**64 - 1), octets).astype(">u8")).view(self.low.dtype).ravel()
        lead = np.minimum(self.length, LEAD_WORDS)
        self.leads = {int(n): np.unique(_grams(words, int(n))[starts[lead == n]]) for n in np.unique(lead)}

    def matches(self, words: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of window number and position in a shard where the window occurs."""
        may_start = np.zeros(len(words), bool)
        for n, leads in self.leads.items():
            grams = _grams(words, n)
            at = np.minimum(np.searchsorted(leads, grams), len(leads) - 1)
            may_start[:len(grams)] |= leads[at] == grams
        suffixes = np.flatnonzero(may_start)
        if not len(suffixes):
            return suffixes, suffixes
        keys = _suffix_keys(words, owners, suffixes, self.window)
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], suffixes[order]
        first, last = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        n = last - first
        each = np.repeat(np.arange(len(n)), n)
        return each, suffixes[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[each]]


def _merged(spans: np.ndarray) -> list[int]:
    """Sorted, joined [start, end) spans as a flat list."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    return np.column_stack([spans[new, 0], reach[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]]).ravel().tolist()


def _search(block: ItemSuffixes, keep_text: bool):
    """The pass of one item block over the documents; adds to what earlier passes found."""
    names = ["doc_id", "text"] + [f.split()[0] for f in RESULT.split(", ")]

    def add(row: dict, at: np.ndarray, each: np.ndarray) -> None:
        length = block.length[each]
        spans = np.column_stack([at, at + length])
        row["hits"] = _merged(np.concatenate([spans, np.array(row["hits"], np.int64).reshape(-1, 2)]))
        row["items"] = sorted({*row["items"], *block.ids[block.owner[each]].tolist()})
        order = np.lexsort([at, at - block.at[each], block.owner[each]])
        at, each, length = at[order], each[order], length[order]
        joined = (np.diff(at) == 1) & (np.diff(block.at[each]) == 1) & (np.diff(block.owner[each]) == 0)
        runs = np.flatnonzero(np.concatenate([[True], ~joined]))
        size = np.append(runs[1:], len(at)) - runs + length[runs] - 1
        best = int(size.argmax())
        if size[best] > row["longest_words"]:
            row |= {"longest_words": int(size[best]), "longest_at": int(at[runs[best]]),
                    "longest_item": int(block.ids[block.owner[each[runs[best]]]])}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(1)]
            rows = batch.drop_columns(["text"]).to_pylist()
            for words, owners in word_hashes(texts, block.table):
                sizes = np.bincount(owners, minlength=len(texts))
                for doc in np.flatnonzero(sizes).tolist():
                    rows[doc]["n_words"] = int(sizes[doc])
                each, at = block.matches(words, owners)
                order = np.argsort(owners[at], kind="stable")
                docs, first = np.unique(owners[at][order], return_index=True)
                begins = np.cumsum(sizes) - sizes
                for doc, part in zip(docs.tolist(), np.split(order, first[1:])):
                    add(rows[doc], at[part] - begins[doc], each[part])
            if keep_text:
                for row, text in zip(rows, texts):
                    row["text"] = text
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    types = {"doc_id": pa.int64(), "text": pa.binary(), "hits": pa.list_(pa.int64()), "items": pa.list_(pa.int64())}
    schema = pa.schema([(n, types.get(n, pa.int64())) for n in names if keep_text or n != "text"])
    return search


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Where benchmark items occur word for word in documents.

    Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased. A match is ``window`` consecutive words of an item, or a whole
    item that has fewer. Returns one row per document: ``doc_id``, ``n_words``,
    ``hits`` (starts and ends of the word spans that matches cover, in turn),
    ``items`` (ids of matching items, ascending), and the longest match:
    ``longest_words`` (0 if none), ``longest_item`` and ``longest_at``.

    Items are searched in blocks of bounded size, each a pass within the same
    scan of the documents. NULL, empty and wordless texts match nothing; items
    without an id are ignored. Repeated items count once, repeated documents
    each get a row, and other columns are not read.
    """
    def blocks() -> Iterator[ItemSuffixes]:
        held, size = [], 0
        for item_id, text in items.where("item_id is not null and text is not null").select(
                F.col("item_id").cast("long"), F.col("text").cast("binary")).toLocalIterator():
            held.append((item_id, bytes(text)))
            size += len(text)
            if size >= ITEM_BLOCK_BYTES:
                yield ItemSuffixes(held, window)
                held, size = [], 0
        yield ItemSuffixes(held, window)

    none = {"n_words": "0L", "hits": "cast(array() as array<bigint>)", "items": "cast(array() as array<bigint>)",
            "longest_words": "0L", "longest_item": "cast(null as bigint)", "longest_at": "cast(null as bigint)"}
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                        *[F.expr(v).alias(k) for k, v in none.items()])
    waiting = blocks()
    block = next(waiting)
    while block is not None:
        after = next(waiting, None)
        text = "text binary, " if after else ""
        found = found.mapInArrow(_search(block, keep_text=after is not None), f"doc_id long, {text}{RESULT}")
        block = after
    return found


def without_benchmark_text(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents in which a benchmark item occurs; all columns are kept."""
    affected = benchmark_matches(docs, items, window).where("longest_words > 0").select("doc_id").distinct()
    return docs.join(stored(affected, "affected"), "doc_id", "left_anti").select(*docs.columns)
