"""A bigram language model by deleted interpolation, trained and applied as Spark jobs.

The probability of a word after another is a mixture of the bigram's relative
frequency, the word's relative frequency and a uniform share. The weights depend
on how frequent the earlier word is, and are learned by expectation-
maximisation on documents that are held out of the counts.

Counts never meet in one place. Documents are packed into blocks; each
block sends its distinct words and word pairs once, split by hash over many
tasks, and gets back their counts over the whole corpus. A word that
occurs everywhere costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_words import SPACES, byte_table, mixed, word_hashes
from tillroll.llm.tables import stored

BLOCK_BYTES = 8_000_000
PART_KEYS = 2_000_000
END = np.uint64(1)
TRAIN, TUNE, TEST = 0, 1, 2
RATIO_STEPS = 4  # held-out tokens are counted by component ratios to a quarter of a power of two
BLOCK_SCHEMA = "block long, role int, doc_ids binary, sizes binary, words binary, tokens binary, n_keys long"


def packed(values: np.ndarray) -> bytes:
    """Integers as compressed byte planes; small numbers take about a byte."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def packed_sorted(keys: np.ndarray) -> bytes:
    """Ascending keys as packed differences."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=np.uint64)


def word_pairs(words: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of neighbouring tokens as sorted hashes, and each token's pair.

    A document's first word follows the end of another document.
    """
    before = np.concatenate([[np.searchsorted(words, END)], tokens[:-1]])
    return np.unique(mixed(words[before] * np.uint64(3) + mixed(words[tokens])), return_inverse=True)


def token_blocks(docs: DataFrame, role: Column) -> DataFrame:
    """Documents packed into blocks of one role each: distinct word hashes and tokens that point to them."""
    table = byte_table(SPACES)

    def block(number: int, role: int, doc_ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
        hashes, owners = (np.concatenate(x) for x in zip(*word_hashes(texts, table)))
        sizes = np.bincount(owners, minlength=len(texts)) + 1
        tokens = np.insert(hashes, np.cumsum(sizes - 1), END)
        words, tokens = np.unique(tokens, return_inverse=True)
        n_keys = len(words) + len(word_pairs(words, tokens)[0])
        row = [number, role, np.array(doc_ids, "<i8").tobytes(), sizes.astype("<i8").tobytes(),
               packed_sorted(words), packed(tokens), n_keys]
        types = [pa.int64(), pa.int32(), *[pa.binary()] * 4, pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)],
                                          ["block", "role", "doc_ids", "sizes", "words", "tokens", "n_keys"])

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: dict[int, tuple[list, list]] = {}
        size = dict.fromkeys((TRAIN, TUNE, TEST), 0)
        for batch in batches:
            for doc_id, text, kind in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                doc_ids, texts = waiting.setdefault(kind, ([], []))
                doc_ids.append(doc_id)
                texts.append(text.as_py() or b"")
                size[kind] += len(texts[-1]) + 1
                if size[kind] >= BLOCK_BYTES:
                    yield block(number, kind, *waiting.pop(kind))
                    size[kind], number = 0, number + 1
        for kind, (doc_ids, texts) in waiting.items():
            yield block(number, kind, doc_ids, texts)
            number += 1

    return (docs.where("doc_id is not null")
            .select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), role.alias("role"))
            .mapInArrow(to_blocks, BLOCK_SCHEMA))


def corpus_counts(blocks: DataFrame, parts: int) -> DataFrame:
    """For each block and part of the hash range, the corpus counts of the block's words and pairs.

    ``words``/``pairs`` count all documents that may be learned from and
    ``words_fit``/``pairs_fit`` those not kept for tuning. Rows with a NULL
    block carry a part's totals: ``tokens``, ``tokens_fit`` and ``distinct``.
    """
    width = np.uint64(-(-(1 << 64) // parts)) if parts > 1 else None
    kinds = ("words", "pairs")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, tokens = unpacked_sorted(row["words"]), unpacked(row["tokens"]).astype(np.int64)
                pairs, pair_of = word_pairs(words, tokens)
                counts = [np.bincount(x, minlength=len(k)) for x, k in ((tokens, words), (pair_of, pairs))]
                cuts = [np.searchsorted(k, np.arange(1, parts, dtype=np.uint64) * width) if width else [] for k in (words, pairs)]
                cut = [np.split(x, c) for k, n, c in zip((words, pairs), counts, cuts) for x in (k, n)]
                columns = [pa.array(range(parts), pa.int32()), pa.array([row["block"]] * parts, pa.int64()),
                           pa.array([row["role"]] * parts, pa.int32())]
                columns += [pa.array([(packed if i % 2 else packed_sorted)(x) for x in cut[i]], pa.binary()) for i in range(4)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "block", "role", "words", "n_words", "pairs", "n_pairs"])

    def answer(group: pa.Table) -> pa.Table:
        roles = np.array(group["role"].to_pylist())
        out = {"part": group["part"].to_pylist()[:1] * (len(roles) + 1), "block": [*group["block"].to_pylist(), None],
               "role": [*roles.tolist(), None]}
        for kind in kinds:
            keys = [unpacked_sorted(x.as_py()) for x in group[kind]]
            ends = np.cumsum([len(k) for k in keys])
            role = np.repeat(roles, [len(k) for k in keys])
            n = np.concatenate([unpacked(x.as_py()) for x in group[f"n_{kind}"]]).astype(np.float64)
            distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
            fit = np.bincount(at, n * (role == TRAIN), len(distinct))
            learned = np.bincount(at, n * (role != TEST), len(distinct))
            out[kind] = [*map(packed, np.split(learned[at], ends[:-1])), None]
            out[f"{kind}_fit"] = [*map(packed, np.split(fit[at], ends[:-1])), None]
            if kind == "words":
                totals = [int(learned.sum()), int(fit.sum()), int((learned > 0).sum())]
        for name, total in zip(("tokens", "tokens_fit", "distinct"), totals):
            out[name] = [*[None] * len(roles), total]
        return pa.table(out, schema=answered)

    answered = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("role", pa.int32()), ("words", pa.binary()), ("words_fit", pa.binary()),
                          ("pairs", pa.binary()), ("pairs_fit", pa.binary()), ("tokens", pa.int64()),
                          ("tokens_fit", pa.int64()), ("distinct", pa.int64())])
    return (blocks.select("block", "role", "words", "tokens")
            .mapInArrow(ask, "part int, block long, role int, words binary, n_words binary, pairs binary, n_pairs binary")
            .groupBy("part").applyInArrow(answer, "part int, block long, role int, words binary, words_fit binary, pairs binary,"
                                          "pairs_fit binary, tokens long, tokens_fit long, distinct long"))


def _shares(block: dict, answers: pa.Table, suffix: str, total: int) -> tuple[np.ndarray, ...]:
    """Each token's count, its context's count, and the bigram's and the word's relative frequency."""
    order = np.argsort(answers["part"].to_numpy())
    words, tokens = unpacked_sorted(block["words"]), unpacked(block["tokens"]).astype(np.int64)
    n_words, n_pairs = (np.concatenate([unpacked(answers[f"{kind}{suffix}"][int(i)].as_py()) for i in order]).astype(np.float64)
                        for kind in ("words", "pairs"))
    before = np.concatenate([[np.searchsorted(words, END)], tokens[:-1]])
    count, context, pair = n_words[tokens], n_words[before], n_pairs[word_pairs(words, tokens)[1]]
    return count, context, pair / np.maximum(context, 1), count / max(total, 1)


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(context + 1)).astype(np.int64)


def mixture_weights(held: list[tuple[int, float, float, float]], rounds: int = 200) -> np.ndarray:
    """Weights of bigram, word and uniform share per context-frequency bucket, by expectation-maximisation.

    ``held`` has rows of bucket, bigram share and word share (both relative to
    the uniform one) and number of held-out tokens. Buckets without held-out
    tokens take the next lower bucket's weights; bucket 0, contexts never
    seen, has no bigram share.
    """
    out = np.tile([0.0, 0.5, 0.5], (65, 1))
    rows = np.array(held, np.float64).reshape(-1, 4)
    for bucket in range(65):
        own = rows[rows[:, 0] == bucket]
        if not len(own):
            out[bucket] = out[max(0, bucket - 1)]
            continue
        shares = np.column_stack([own[:, 1], own[:, 2], np.ones(len(own))])
        weights = np.array([float(bucket > 0), 1.0, 1.0]) / (2 + (bucket > 0))
        for _ in range(rounds):
            parts = shares * weights
            new = (parts / parts.sum(axis=1, keepdims=True) * own[:, 3:]).sum(axis=0) / own[:, 3].sum()
            done = np.abs(new - weights).max() < 1e-7
            weights = new
            if done:
                break
        out[bucket] = 0.9999 * weights + 0.0001 * np.array([0.0, 0.0, 1.0])
    return out


def score_documents(docs: DataFrame, test: Column, tune: Column) -> DataFrame:
    """Log10 probabilities of all documents under a model of the corpus.

    ``test`` marks documents that nothing is learned from, and ``tune`` those of
    the rest that are held out while the mixture weights are learned; the
    counts used for scores include them. A-Z are lower-cased, words end at
    ASCII white space, and each document ends with an end token.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    occur in what was learned from), ``train_tokens``, ``base_score`` (words
    alone, 0.1 added to each count) and ``score`` (the mixture). NULL and
    blank texts have the end token alone. Rows with a NULL ``doc_id`` are left
    out. With nothing to learn from, every token has the uniform share.
    """
    role = F.when(test, TEST).when(tune, TUNE).otherwise(TRAIN)
    blocks = stored(token_blocks(docs, role), "blocks")
    n_keys = blocks.agg(F.sum("n_keys")).first()[0] or 0
    counts = stored(corpus_counts(blocks, max(1, -(-n_keys // PART_KEYS))), "counts")
    total, total_fit, distinct = (v or 0 for v in counts.where("block is null").agg(
        F.sum("tokens"), F.sum("tokens_fit"), F.sum("distinct")).first())
    counts = counts.where("block is not null").drop("tokens", "tokens_fit", "distinct")
    uniform = 1.0 / (distinct + 1)

    def tune_block(left: pa.Table, right: pa.Table) -> pa.Table:
        _, context, pair, word = _shares(left.to_pylist()[0], right, "_fit", total_fit)
        step = [np.where(x > 0, np.round(np.log2(np.maximum(x, 1e-300) / uniform) * RATIO_STEPS), -10_000) for x in (pair, word)]
        cells, n = np.unique(np.column_stack([_bucket(context), *step]).astype(np.int32), axis=0, return_counts=True)
        return pa.table([*(pa.array(c) for c in cells.T), pa.array(n)], names=["bucket", "pair", "word", "n"])

    ratio = lambda c: F.when(F.col(c) > -10_000, F.pow(F.lit(2.0), F.col(c) / RATIO_STEPS)).otherwise(0.0)
    held = (blocks.where(F.col("role") == TUNE).groupBy("block")
            .cogroup(counts.where(F.col("role") == TUNE).drop("words", "pairs").groupBy("block"))
            .applyInArrow(tune_block, "bucket int, pair int, word int, n long")
            .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n"))
            .select("bucket", ratio("pair"), ratio("word"), "n").collect())
    weights = mixture_weights([tuple(r) for r in held]) if total else np.tile([0.0, 0.0, 1.0], (65, 1))

    def score_block(left: pa.Table, right: pa.Table) -> pa.Table:
        block = left.to_pylist()[0]
        count, context, pair, word = _shares(block, right, "", total)
        w = weights[_bucket(context)]
        mixture = np.log10(w[:, 0] * pair + w[:, 1] * word + w[:, 2] * uniform)
        base = np.log10((count + 0.1) / (total + 0.1 * (distinct + 1)))
        sizes = np.frombuffer(block["sizes"], "<i8")
        first = np.cumsum(sizes) - sizes
        return pa.table({
            "doc_id": pa.array(np.frombuffer(block["doc_ids"], "<i8")), "held_out": pa.array([block["role"] == TEST] * len(sizes)),
            "n_tokens": pa.array(sizes), "n_known": pa.array(np.add.reduceat((count > 0).astype(np.int64), first)),
            "train_tokens": pa.array([total] * len(sizes), pa.int64()),
            "base_score": pa.array(np.add.reduceat(base, first)), "score": pa.array(np.add.reduceat(mixture, first))})

    return (blocks.groupBy("block").cogroup(counts.drop("words_fit", "pairs_fit").groupBy("block"))
            .applyInArrow(score_block, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
                          "base_score double, score double"))
