"""Collocations: phrases whose words stand together far more often than chance.

Phrases are counted first, then ranked by how often they occur for how often
their parts do. The counted phrases are read as two sorted streams. In prefix
order (by first word, then second, ...) a phrase follows every beginning of its
own, so the last counts seen are those of its beginnings, and a longer phrase
that starts with it comes right after it. In suffix order (by last word, then the
one before, ...) the same holds for endings. The two streams are then merged
phrase by phrase, which gives the counts on both sides of each cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

BREAKS = b".,;:!?\n\x0b\x0c\r"
TO_WORDS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + BREAKS, b"abcdefghijklmnopqrstuvwxyz " + b"." * len(BREAKS))
SLICE_BYTES = 8_000_000
PAIR_BITS = 2 ** 26  # 8 MB, whatever the size of the corpus
COUNTS = "lang string, phrase string, n long"


def slices(text: bytes) -> Iterator[bytes]:
    """``text`` in parts of about ``SLICE_BYTES``, cut where a phrase cannot go on."""
    at = 0
    while at < len(text):
        cut = text.find(b".", at + SLICE_BYTES)
        cut = len(text) if cut < 0 else cut
        yield text[at:cut]
        at = cut + 1


def reach(ends: np.ndarray) -> np.ndarray:
    """How far each position is from the next one where ``ends`` is true, or from the end."""
    at = np.arange(len(ends))
    return np.minimum.accumulate(np.where(ends, at, len(ends))[::-1])[::-1] - at


def count_phrases(text: bytes, shortest: int, longest: int, pair_bits: np.ndarray | None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Distinct phrases of one slice and their counts, for each length from ``shortest`` to ``longest``.

    With ``pair_bits``, phrases are left out if a pair of neighbours in them has no bit there.
    """
    coded = pa.array(text.replace(b".", b" . ").split(), pa.binary()).dictionary_encode()
    words, code = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    ends = np.equal(code, words.index(b".").as_py())
    room, phrase = reach(ends), code
    if shortest == 1:
        yield pa.array([b""]), np.array([len(code) - ends.sum()])
    for length in range(1, longest + 1):
        at = np.flatnonzero(room >= length)
        if not len(at):
            return
        keys = phrase[at] if length == 1 else phrase[at] * len(words) + code[at + length - 1]
        _, first, number, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        phrase = np.zeros(len(code), np.int64)
        phrase[at] = number
        if length >= shortest or length == 2:
            texts = pc.binary_join_element_wise(*[words.take(pa.array(code[at[first] + i])) for i in range(length)], b" ")
        if length == 2 and pair_bits is not None:
            bits = np.fromiter((xxhash.xxh64_intdigest(p, 42) % PAIR_BITS for p in texts.to_pylist()), np.int64, len(texts))
            common = np.zeros(len(code), bool)
            common[at] = (pair_bits[bits >> 3] >> (bits & 7) & 1).astype(bool)[number]
            room = np.where(common, reach(~common) + 1, 0)
        if length >= shortest:
            yield texts, n


def counted(docs: DataFrame, shortest: int, longest: int, pair_bits: Broadcast | None = None) -> DataFrame:
    """How often each phrase of some lengths occurs in each language; the empty phrase counts all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size = 0

        def counts() -> Iterator[pa.RecordBatch]:
            bits = None if pair_bits is None else pair_bits.value
            for lang, texts in held.items():
                for part in slices(b".".join(texts)):
                    for phrases, n in count_phrases(part, shortest, longest, bits):
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(pa.scalar(lang), len(n)), phrases.cast(pa.string()), pa.array(n, pa.int64())],
                            ["lang", "phrase", "n"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                held.setdefault(lang, []).append((text.as_py() or b"").translate(TO_WORDS))
                size += len(held[lang][-1])
                if size >= SLICE_BYTES:
                    yield from counts()
                    held.clear()
                    size = 0
        yield from counts()

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("binary"))
    return texts.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def bits_of(pairs: DataFrame) -> np.ndarray:
    """A bitmap of ``PAIR_BITS`` bits with a bit for each phrase of ``pairs``; others may share one."""
    place = F.pmod(F.xxhash64("phrase"), F.lit(PAIR_BITS)) + 1
    bits = np.zeros((PAIR_BITS // 32_768, 4_096), np.uint8)
    for row in pairs.groupBy(F.bitmap_bucket_number(place).alias("row")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toLocalIterator():
        bits[row["row"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def in_order(phrases: DataFrame, words: Column, longest: int, counts: str, grows: str) -> DataFrame:
    """Adds what the stream sorted by ``words`` shows of each phrase.

    ``counts`` are those of its first 1, 2, ... words; ``grows`` says whether a
    phrase with one more word at the far end occurs just as often.
    """
    stream = Window.partitionBy("lang", words[0]).orderBy(words)
    seen = stream.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = F.size(words)
    parts = [F.last(F.when(length == i, F.col("n")), ignorenulls=True).over(seen) for i in range(1, longest)]
    following = F.lead(F.struct(length.alias("length"), "n")).over(stream)
    same = (following["length"] == length + 1) & (following["n"] == F.col("n"))
    return phrases.select("lang", "phrase", F.array(*parts).alias(counts), F.coalesce(same, F.lit(False)).alias(grows), "n")


def find_collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words that occur at least ``least`` times.

    ``docs`` has ``text`` and ``lang`` (NULL: ``und``); other columns are ignored,
    and repeated rows count as often as they occur. Letters A-Z are lower-cased.
    Phrases do not reach across punctuation or line ends. A phrase is cut in
    two where ``1000 * a * n / (l * r)``, rounded down, is lowest: a, l and r count
    the phrase and its parts, n all words of the language. That is its score. A
    phrase that only ever occurs inside one longer phrase is left out. Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. An empty
    table, or one without frequent phrases, gives no rows.

    Long phrases are counted in a second pass over the texts, and only where
    each pair of neighbours may be frequent.
    """
    short = stored(counted(docs, 1, min(2, longest)).where((F.col("n") >= least) | (F.col("phrase") == "")), "short_phrases")
    phrases = short.where("phrase <> ''")
    if longest > 2:
        bits = docs.sparkSession.sparkContext.broadcast(bits_of(phrases.where("phrase like '% %'")))
        phrases = phrases.unionByName(stored(counted(docs, 3, longest, bits).where(F.col("n") >= least), "long_phrases"))

    words = F.split("phrase", " ")
    starts = in_order(phrases, words, longest, "starts", "grows_right")
    ends = in_order(phrases, F.reverse(words), longest, "ends", "grows_left").drop("n")
    both = starts.hint("merge").join(ends, ["lang", "phrase"]).where("phrase like '% %' and not grows_right and not grows_left")

    def cut(after: Column) -> Column:
        left, right = F.get("starts", after - 1), F.get("ends", F.size(words) - after - 1)
        wide = [c.cast("decimal(19,0)") for c in (F.col("a"), F.col("n"), left, right)]
        score = F.call_function("div", F.lit(1000) * wide[0] * wide[1], wide[2] * wide[3])
        return F.struct(score.alias("score"), after.alias("after"), left.alias("l"), right.alias("r"))

    totals = short.where("phrase = ''").select("lang", "n")
    cuts = F.transform(F.sequence(F.lit(1), F.size(words) - 1), cut)
    scored = both.withColumnRenamed("n", "a").join(totals, "lang").withColumn("cut", F.array_min(cuts))
    best_first = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
