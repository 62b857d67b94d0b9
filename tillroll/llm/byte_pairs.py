"""Byte-level BPE: texts to token ids by a table of merge ranks, and ids back to bytes.

A text is split by a pattern, and each match is encoded on its own. Its bytes
start as single parts; again and again, the two neighbours whose union has the
lowest rank become one part, the leftmost first among equals. Most matches are
short and occur often, so their ids are kept. In a short one, looking through all
ranks for the next merge is fastest. A very long one (a row of a million equal
letters, a sequence of genes) takes time in proportion to its length, as a queue
by rank finds each next merge at once.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

# How texts are split: L, N and S stand for letters, numbers and white space.
SPLIT = "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
LATIN = range(0x250)  # texts of these signs alone are split by a faster pattern with the classes spelled out
BEYOND_LATIN = bytes(range(0xC9))  # bytes that texts of Latin signs consist of
# Letters and numbers that Unicode has gained since version 16, whose classes the rank tables' split assumes.
LATER_SIGNS = regex.compile(
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]")
OTHER_SIGN = "\ue000"  # neither letter, number nor space in any version
KEPT_MATCHES = 800_000
KEPT_LENGTH = 60
SHORT = 100  # bytes of a match up to which it is merged without a queue
NO_MERGE = 1 << 32  # above every rank


class RankQueue:
    """Positions waiting in one bucket per rank; the lowest rank comes first, and in it the lowest position.

    A bitmap in words of 256 bits marks the buckets in use, and one more word
    marks the words in use. The lowest set bit of each leads to the next bucket.
    """

    def __init__(self, ranks: int):
        self.buckets: list[list[int]] = [[] for _ in range(ranks)]
        self.words = [0] * (ranks // 256 + 1)
        self.used = 0

    def add(self, rank: int, position: int) -> None:
        bucket = self.buckets[rank]
        if not bucket:
            self.words[rank >> 8] |= 1 << (rank & 255)
            self.used |= 1 << (rank >> 8)
        heappush(bucket, position)

    def pop(self) -> tuple[int, int]:
        at = (self.used & -self.used).bit_length() - 1
        word = self.words[at]
        rank = (at << 8) + (word & -word).bit_length() - 1
        bucket = self.buckets[rank]
        position = heappop(bucket)
        if not bucket:
            word &= word - 1
            self.words[at] = word
            if not word:
                self.used &= self.used - 1
        return rank, position


class MatchIds(dict):
    """Ids of each match of the split pattern as little-endian 32-bit integers, found when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.queue = ranks, RankQueue(max(ranks.values()) + 1)
        self.any_text = regex.compile(SPLIT.format(**CLASSES))
        spelled = {name: "".join(re.escape(chr(c)) for c in LATIN if regex.fullmatch(sign, chr(c))) for name, sign in CLASSES.items()}
        self.latin_text = re.compile(SPLIT.format(**spelled))

    def __missing__(self, match: str) -> bytes:
        data = match.encode()
        ids = array("i", self.merged_short(data) if len(data) <= SHORT else self.merged(data)).tobytes()
        if len(match) <= KEPT_LENGTH:
            if len(self) >= KEPT_MATCHES:
                self.clear()
            self[match] = ids
        return ids

    def merged_short(self, data: bytes) -> list[int]:
        """The ids of one match, in time that grows with the square of its length."""
        rank_of = self.ranks.get
        edges = list(range(len(data) + 1))
        # The rank at which each part may join the next one.
        waiting = [rank_of(data[part:part + 2], NO_MERGE) for part in range(len(data) - 1)]
        while waiting and (rank := min(waiting)) < NO_MERGE:
            part = waiting.index(rank)
            del waiting[part], edges[part + 1]
            if part < len(waiting):
                waiting[part] = rank_of(data[edges[part]:edges[part + 2]], NO_MERGE)
            if part:
                waiting[part - 1] = rank_of(data[edges[part - 1]:edges[part + 1]], NO_MERGE)
        return [self.ranks[data[start:end]] for start, end in pairwise(edges)]

    def merged(self, data: bytes) -> list[int]:
        """The ids of one match. Parts form a linked list; each is known by the position of its first byte."""
        rank_of, queue, size = self.ranks.get, self.queue, len(data)
        if data in self.ranks:
            return [self.ranks[data]]
        after, before = list(range(1, size + 1)), list(range(-1, size))
        # The rank at which each part may join the next one.
        waiting = [rank_of(data[part:part + 2], -1) for part in range(size - 1)] + [-1]
        for part, rank in enumerate(waiting):
            if rank >= 0:
                queue.add(rank, part)
        while queue.used:
            rank, part = queue.pop()
            if waiting[part] != rank:
                continue  # one of the two has joined another part since
            gone = after[part]
            following = after[part] = after[gone]
            before[following] = part
            waiting[gone] = waiting[part] = -1
            if following < size:
                rank = waiting[part] = rank_of(data[part:after[following]], -1)
                if rank >= 0:
                    queue.add(rank, part)
            if part:
                previous = before[part]
                rank = waiting[previous] = rank_of(data[previous:following], -1)
                if rank >= 0:
                    queue.add(rank, previous)
        ids, part = [], 0
        while part < size:
            ids.append(self.ranks[data[part:after[part]]])
            part = after[part]
        return ids

    def encode(self, text: str) -> bytes:
        if text.isascii() or not text.encode().translate(None, BEYOND_LATIN):
            return b"".join(map(self.__getitem__, self.latin_text.findall(text)))
        if not LATER_SIGNS.search(text):
            return b"".join(map(self.__getitem__, self.any_text.findall(text)))
        plain = LATER_SIGNS.sub(OTHER_SIGN, text)
        return b"".join(self[text[m.start():m.end()]] for m in self.any_text.finditer(plain))


@lru_cache(maxsize=1)
def parsed_ranks(table: bytes) -> dict[bytes, int]:
    """The merged bytes and rank of each line of a rank table."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, table.splitlines())}


@lru_cache(maxsize=1)
def match_ids(table: bytes) -> MatchIds:
    """One store of encoded matches per Python worker and rank table."""
    return MatchIds(parsed_ranks(table))


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """The token ids of every whole text: ``doc_id`` and ``ids``, an array of integers.

    ``rank_file`` has a base64 token and its rank on each line, all single bytes
    among them; it is read where this function is called. Special tokens are
    ordinary text. A NULL or empty text has no ids. Rows stay rows, also with
    missing or repeated ids; other columns of ``docs`` are left out.
    """
    with open(rank_file, "rb") as file:
        table = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = match_ids(table.value)
        for batch in batches:
            found = [store.encode(text.as_py() or "") for text in batch.column("text")]
            ends = np.cumsum([0] + [len(ids) // 4 for ids in found], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        encode, "doc_id long, ids array<int>")


def joined_tokens(ids: pa.ListArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    """The bytes of each list of ids, end to end; ``tokens`` has the bytes of every id at its place."""
    ends = np.cumsum(np.append(0, ids.value_lengths().fill_null(0)), dtype=np.int32)
    parts = tokens.take(ids.flatten())
    if parts.null_count:
        raise ValueError("ids without a token in the rank table")
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), parts), b"")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Adds ``decoded``, the bytes that each row's ``ids`` stand for; NULL ids give no bytes."""
    with open(rank_file, "rb") as file:
        table = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = parsed_ranks(table.value)
        by_id = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            by_id[rank] = token
        tokens = pa.array(by_id, pa.binary())
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, joined_tokens(batch.column("ids"), tokens)],
                                             ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")
