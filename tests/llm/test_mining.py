"""Hard negatives, collocations and byte-pair encoding against brute-force versions and a reference library."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from odd_rows import ODD_TEXTS, documents, sentence
from tillroll.llm import collocations, hard_negatives
from tillroll.llm.byte_pairs import CLASSES, LATER_SIGNS, SPLIT, MatchIds, RankQueue, decode_ids, encode_texts, joined_tokens, parsed_ranks
from tillroll.llm.collocations import find_collocations
from tillroll.llm.hard_negatives import hilbert_keys, mine_negatives

VECTORS = "vec_id long, label int, embedding array<float>, rank string, score string"


# --- hard negatives ------------------------------------------------------------

def test_hilbert_curve_visits_every_cell_by_single_steps():
    cells = np.array([[a, b, c] for a in range(4) for b in range(4) for c in range(4)])
    keys = [k.tobytes() for k in hilbert_keys(cells, 2)]
    path = cells[np.array(sorted(range(64), key=keys.__getitem__))]
    assert len(set(keys)) == 64 and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def negatives_by_all_pairs(rows: list[tuple]) -> list[tuple]:
    usable = [(i, label, [int(np.floor(float(x) * 256)) for x in v]) for i, label, v in rows
              if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for anchor, label, vector in usable:
        if anchor % 5:
            continue
        ranked = sorted((-score(vector, v), i, other) for i, other, v in usable if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [(n, i) for n, i, other in ranked if other != label and -50 * p <= -100 * n <= -95 * p]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [16, 1024])
def test_negatives_equal_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 20)
    monkeypatch.setattr(hard_negatives, "ZONES_AT_ONCE", 3)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8))
    rows = [(i, int(draw.integers(3)), [float(x) for x in np.float32(centres[i % 6] + draw.normal(size=8) / 5)]) for i in range(300)]
    rows += [(i, i % 2, rows[0][2]) for i in range(300, 340)]  # ties
    rows += [(400, None, rows[1][2]), (401, 1, None), (402, 1, [float("nan")] * 8), (403, 1, [None] * 8), (None, 1, rows[1][2]),
             (404, 1, [float("inf")] * 8), (405, 2, [0.0] * 8)]
    table = spark.createDataFrame([(*r, "x", None) for r in rows + rows[:9]], VECTORS)
    found = mine_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == negatives_by_all_pairs(rows)


def test_zone_maps_keep_anchors_from_far_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    read = []
    monkeypatch.setattr(hard_negatives, "stored", lambda df, name, kept=hard_negatives.stored: read.append((name, kept(df, name))) or read[-1][1])
    draw, centres = np.random.default_rng(6), np.eye(8) * 4
    rows = [(i, int(draw.integers(2)), [float(x) for x in centres[i % 8] + draw.normal(size=8) / 20], "x", None) for i in range(800)]
    mine_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0).count()
    tables = dict(read)
    assert tables["asked"].count() < 0.3 * 160 * tables["blocks"].count()


def test_no_negatives_without_usable_rows(spark):
    assert mine_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
    assert mine_negatives(spark.createDataFrame([(1, 1, None, "", "")], VECTORS), F.lit(True)).count() == 0
    assert mine_negatives(spark.createDataFrame([(1, 1, [1.0], "", ""), (2, 2, [1.0], "", "")], VECTORS), F.lit(True)).count() == 0


# --- collocations -----------------------------------------------------------------

def collocations_by_counting(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + m]) for m in range(1, 6) for i in range(len(words) - m + 1))
    frequent = {p: n for p, n in counts.items() if len(p) > 2 and n >= least}
    inside = {(p[0], *p[i:i + m]) for p in frequent for m in range(2, len(p) - 1) for i in range(1, len(p) - m + 1)
              if counts[(p[0], *p[i:i + m])] == frequent[p]}
    found = {}
    for (lang, *words), a in frequent.items():
        if (lang, *words) not in inside:
            cuts = [(1000 * a * totals[lang] // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
    return sorted((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score) for lang, phrases in found.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:top], 1))


@pytest.mark.parametrize("slice_bytes, top", [(500, 2000), (8_000_000, 7)])
def test_collocations_equal_counting(spark, monkeypatch, slice_bytes, top):
    monkeypatch.setattr(collocations, "SLICE_BYTES", slice_bytes)
    draw = random.Random(3)
    words = ["The", "of", "and", "café", "New", "York", "City", "e.g", "a b", "x", "the\tend", "stop!", "\x01", "y\nz"]
    texts = [" ".join(draw.choices(words, weights=range(len(words), 0, -1), k=draw.randint(1, 60))) for _ in range(300)]
    texts += ODD_TEXTS + ["once in a blue moon"] * 12 + ["a a a a a a a a a"] * 3
    table = documents(spark, texts)
    rows = [(r["text"], r["lang"]) for r in table.collect()]
    found = sorted(map(tuple, find_collocations(table, least=5, top=top).collect()))
    assert found == collocations_by_counting(rows, 5, top) and len(found) > 10


def test_no_collocations_in_empty_or_rare_text(spark):
    assert find_collocations(documents(spark, [])).count() == 0
    assert find_collocations(documents(spark, ODD_TEXTS[:5])).count() == 0


# --- byte pairs -----------------------------------------------------------------------

@pytest.fixture(scope="module")
def rank_file() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"


def test_rank_queue_sorts_by_rank_then_position():
    draw, queue = random.Random(1), RankQueue(300_000)
    entries = [(draw.choice([0, 63, 64, 4095, 4096, 299_999, draw.randrange(300_000)]), draw.randrange(99)) for _ in range(2_000)]
    for entry in entries:
        queue.add(*entry)
    assert [queue.pop() for _ in entries] == sorted(entries) and not queue.used


def test_ids_equal_the_reference_library_and_decode_to_the_text(spark, rank_file):
    import tiktoken

    with open(rank_file, "rb") as file:
        reference = tiktoken.Encoding("own", pat_str=SPLIT.format(**CLASSES), mergeable_ranks=parsed_ranks(file.read()), special_tokens={})
    draw = random.Random(2)
    signs = [chr(c) for c in [*range(128), 0xA0, 0x85, 0x1C89, 0x2028, 0x3000, 0x10D40, 0x1F600, 0x4E2D, 0x661, 0x301]]
    texts = ODD_TEXTS + ["".join(draw.choices(signs, k=200)) for _ in range(100)]
    texts += ["a" * 100_000, "ab" * 5_000 + "é" * 5_000, "".join(draw.choices("acgt", k=50_000)), "<|endoftext|>", "I'll we've 12345  \n\n x "]
    texts += [f"a{c}b 1{c}2 {c}" for c in re.findall(r"[^\[\]-]", LATER_SIGNS.pattern)]
    rows = {r["doc_id"]: r for r in decode_ids(encode_texts(documents(spark, texts), rank_file), rank_file).collect()}
    for i, text in enumerate(texts):
        assert rows[i]["ids"] == reference.encode_ordinary(text or ""), repr(text)[:80]
        assert bytes(rows[i]["decoded"]).decode() == (text or "")
    assert encode_texts(documents(spark, []), rank_file).count() == 0


def test_a_merge_may_open_a_lower_rank():
    ranks = {bytes([b]): 10 + b for b in range(256)} | {b"yx": 0, b"xyx": 1, b"xy": 2}
    assert MatchIds(ranks).merged(b"xyxy") == [1, 10 + ord("y")]
    assert MatchIds(ranks).merged_short(b"xyxy") == [1, 10 + ord("y")]


def test_short_matches_are_merged_alike_without_the_queue(rank_file, monkeypatch):
    with open(rank_file, "rb") as file:
        store = MatchIds(parsed_ranks(file.read()))
    draw = random.Random(4)
    words = ["".join(draw.choices(letters, k=draw.randint(1, 90))).encode() for letters in ("a", "ab", "etaoins", " thé中") for _ in range(300)]
    assert all(store.merged_short(word) == store.merged(word) for word in words)
    monkeypatch.setattr(store, "merged", None)  # the queue costs more than it saves here
    assert store["etaoinshrdlu"] and store["a" * 100]


def test_decoding_joins_tokens_of_sliced_missing_and_empty_lists():
    tokens = pa.array([b"a", b"", b"\xff\x00", None])
    lists = pa.array([[0], [2, 0, 1, 2], None, [], [0, 0]], pa.list_(pa.int32()))
    assert joined_tokens(lists, tokens).to_pylist() == [b"a", b"\xff\x00a\xff\x00", b"", b"", b"aa"]
    assert joined_tokens(lists[1:4], tokens).to_pylist() == [b"\xff\x00a\xff\x00", b"", b""]
    assert joined_tokens(lists[:0], tokens).to_pylist() == []
    for unknown in (3, 4, -1, None):
        with pytest.raises((ValueError, IndexError)):
            joined_tokens(pa.array([[0, unknown]], pa.list_(pa.int32())), tokens)
