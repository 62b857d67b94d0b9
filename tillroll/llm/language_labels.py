"""Languages of the words of a text by a linear-chain conditional random field.

Each word is scored for each language by hashed features: the word itself
(lexicon), its first and last letters (affixes) and its letter triples
(n-grams). Learned transition scores say how likely the language changes from a
word to the next. Forward-backward over the words turns both into a probability
per word and language, so texts that switch between languages are labelled in
parts. The document's language is the one with the largest share of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.byte_words import byte_table, prefix_sums, stretch_hashes, word_spans

RUN = 64  # words that are labelled together
FEATURES = 1 << 18
LABELLED_BYTES = 500_000  # texts are labelled together up to this size, to save memory
NOT_LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))
UNDETERMINED = "und"


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of words, one word after the other, and where each word's begin."""
    octet = lambda at: data[np.minimum(at, len(data) - 1)].astype(np.int64)
    sizes = ends - starts
    fixed = [stretch_hashes(prefix_sums(data), starts, ends).astype(np.int64) & 0x7FFFFFFFFFFF]
    for kind, at in ((1, [starts, starts + 1]), (2, [starts, starts + 1, np.minimum(starts + 2, ends)]), (3, [ends - 1]),
                     (4, [ends - 1, ends - 2]), (5, [ends - 1, ends - 2, np.maximum(ends - 3, starts - 1)])):
        fixed.append(sum(octet(a) << (8 * k) for k, a in enumerate(at)) + (kind << 24))
    first = np.cumsum(sizes + len(fixed)) - sizes - len(fixed)
    out = np.zeros(int(sizes.sum()) + len(fixed) * len(sizes), np.int64)
    for k, values in enumerate(fixed):
        out[first + k] = values
    letters = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.repeat(starts, sizes) + letters
    out[np.repeat(first + len(fixed), sizes) + letters] = octet(at - 1) | octet(at) << 8 | octet(at + 1) << 16
    return (out * 0x9E3779B1 >> 11) % FEATURES, first


def marginals(scores: np.ndarray, filled: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many runs at once.

    ``scores`` is runs x words x languages, ``filled`` marks real words and ``moves``
    holds transition scores. Returns word probabilities and expected transitions.
    """
    emit = np.where(filled[:, :, None], np.exp(scores - scores.max(axis=2, keepdims=True)), 1.0)
    step = np.exp(moves - moves.max())
    n = scores.shape[1]
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, n):
        now = (ahead[:, t - 1] @ step) * emit[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    expected = np.zeros_like(step)
    for t in range(n - 2, -1, -1):
        after = emit[:, t + 1] * behind[:, t + 1]
        pair = ahead[:, t, :, None] * step * after[:, None, :]
        pair /= pair.sum(axis=(1, 2), keepdims=True)
        expected += pair[filled[:, t + 1]].sum(axis=0)
        before = np.where(filled[:, t + 1, None], after @ step.T, 1.0)
        behind[:, t] = before / before.sum(axis=1, keepdims=True)
    out = ahead * behind
    return out / out.sum(axis=2, keepdims=True), expected


class Lexicon:
    """The different words of the labelled texts, numbered, with the features of each kept once."""

    def __init__(self):
        self.numbers: dict[int, int] = {}
        self.features, self.begins = [], [np.zeros(1, np.int64)]

    def numbers_of(self, text: bytes) -> np.ndarray:
        """The number of each word of ``text``; new words are added."""
        data, _, starts, ends = word_spans([text], NOT_LETTERS)
        if not len(starts):
            return np.zeros(0, np.int32)
        hashes, one, kind = np.unique(stretch_hashes(prefix_sums(data), starts, ends), return_index=True, return_inverse=True)
        new = [i for i, h in enumerate(hashes.tolist()) if h not in self.numbers]
        if new:
            features, begins = word_features(data, starts[one[new]], ends[one[new]])
            self.features.append(features.astype(np.int32))
            self.begins.append(np.append(begins[1:], len(features)) + self.begins[-1][-1])
            self.numbers.update(zip(hashes[new].tolist(), range(len(self.numbers), len(self.numbers) + len(new))))
        return np.array([self.numbers[h] for h in hashes.tolist()], np.int32)[kind]

    def features_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature numbers of numbered words, one word after the other, where each word's begin and how many it has."""
        if len(self.begins) > 1:
            self.features, self.begins = [np.concatenate(self.features)], [np.concatenate(self.begins)]
        sizes = np.diff(self.begins[0])[words]
        begins = np.cumsum(sizes) - sizes
        return self.features[0][np.arange(sizes.sum()) + np.repeat(self.begins[0][words] - begins, sizes)], begins, sizes


class LanguageModel:
    """Feature weights and transition scores for a list of languages."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((FEATURES, len(languages)), np.float32)
        self.moves = np.zeros((len(languages), len(languages)))

    def fit(self, runs: list[tuple[np.ndarray, np.ndarray]], lexicon: Lexicon, rounds: int, rng: np.random.Generator) -> None:
        """Gradient ascent on the log-likelihood; a run is the numbers of its words and their languages."""
        total, rate = np.full_like(self.weights, 1e-2), 0.3
        moved = np.full_like(self.moves, 1e-2)
        for _ in range(rounds):
            order = rng.permutation(len(runs))
            for part in np.array_split(order, max(1, len(runs) // 256)):
                own = [runs[i] for i in part]
                sizes = np.array([len(r[0]) for r in own])
                features, begins, per_word = lexicon.features_of(np.concatenate([r[0] for r in own]))
                filled = np.arange(RUN) < sizes[:, None]
                scores = np.zeros((len(own), RUN, len(self.languages)))
                scores[filled] = np.add.reduceat(self.weights[features], begins, axis=0)
                truth = np.zeros_like(scores)
                truth[filled, np.concatenate([r[1] for r in own])] = 1.0
                guess, expected = marginals(scores, filled, self.moves)
                error = np.repeat((truth - guess)[filled], per_word, axis=0)
                for weights, squares, e in zip(self.weights.T, total.T, error.T):  # one language at a time, to save memory
                    slope = np.bincount(features, e, FEATURES) / len(own)
                    squares += slope ** 2
                    weights += (rate * slope / np.sqrt(squares) - 1e-5 * weights).astype(np.float32)
                seen = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
                slope = (seen - expected) / len(own)
                moved += slope ** 2
                self.moves += rate * slope / np.sqrt(moved)

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """For each text, the summed probabilities of its words for each language."""
        data, owners, starts, ends = word_spans(texts, NOT_LETTERS)
        if not len(starts) or not self.languages:
            return np.zeros((len(texts), len(self.languages)))
        hashes = stretch_hashes(prefix_sums(data), starts, ends)
        _, one, kind = np.unique(hashes, return_index=True, return_inverse=True)
        features, begins = word_features(data, starts[one], ends[one])
        scores = np.add.reduceat(self.weights[features], begins, axis=0)
        sizes = np.bincount(owners, minlength=len(texts))
        place = np.arange(len(owners)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        first_run = np.cumsum(-(-sizes // RUN)) + sizes // -RUN
        run, slot = first_run[owners] + place // RUN, place % RUN
        grid = np.zeros((int(run[-1]) + 1, RUN, len(self.languages)), np.float32)
        filled = np.zeros(grid.shape[:2], bool)
        grid[run, slot], filled[run, slot] = scores[kind], True
        found = marginals(grid, filled, self.moves)[0][run, slot]
        return np.column_stack([np.bincount(owners, p, len(texts)) for p in found.T])


def training_runs(samples: list[tuple[bytes, int]], per_language: int, rng: np.random.Generator) -> tuple[list, Lexicon]:
    """Runs of labelled words; every third one switches to another sample's language midway."""
    by_language: dict[int, list] = {}
    lexicon = Lexicon()
    for text, language in samples:
        words = lexicon.numbers_of(text)
        by_language.setdefault(language, []).extend(words[at:at + RUN] for at in range(0, len(words), RUN))
    runs = []
    for language, own in by_language.items():
        runs += [(own[i], np.full(len(own[i]), language, np.int32)) for i in rng.permutation(len(own))[:per_language]]
    for i in range(0, len(runs), 3):
        (b, y), (c, z) = runs[i], runs[rng.integers(len(runs))]
        cut = int(rng.integers(1, RUN))
        if cut < min(len(b), len(c)):
            runs[i] = np.concatenate([b[:cut], c[cut:]]), np.concatenate([y[:cut], z[cut:]])
    return runs, lexicon


def fit_languages(docs: DataFrame, per_language: int = 250, runs_per_language: int = 1_200, rounds: int = 6,
                  seed: int = 42) -> LanguageModel:
    """Learn from labelled documents: at most ``per_language`` of each ``lang``, chosen by a hash of their id.

    Of their words, at most ``runs_per_language`` runs of 64 are learned from for each
    language, chosen at random from ``seed``. Both bounds hold for each language,
    whatever their number, so the sample is fitted where this function is called.
    Rows without a text, id or language are not used.
    """
    labelled = docs.where("text is not null and lang is not null and doc_id is not null")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = [r[0] for r in labelled.select("doc_id", "lang").withColumn("n", F.row_number().over(by_hash))
              .where(F.col("n") <= per_language).select("doc_id").collect()]
    rows = labelled.where(F.col("doc_id").isin(chosen)).select("lang", F.col("text").cast("binary"), "doc_id").collect()
    rows.sort(key=lambda r: (r[2], r[0]))
    model = LanguageModel(sorted({r[0] for r in rows}))
    rng = np.random.default_rng(seed)
    number = {lang: i for i, lang in enumerate(model.languages)}
    runs, lexicon = training_runs([(bytes(t), number[lang]) for lang, t, _ in rows], runs_per_language, rng)
    del rows
    if runs:
        model.fit(runs, lexicon, rounds, rng)
    return model


def label_languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """The language of every document: ``doc_id``, ``lang_pred`` and ``score``.

    The model is learned from the text and ``lang`` of rows where ``learn_from`` is
    true, and predicts from the text alone. ``score`` is the share of words in
    the predicted language. Texts that are NULL or have no letter, and all
    texts if there was nothing to learn from, get ``und`` and score 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_languages(docs.where(learn_from)))

    def label(texts: list[bytes]) -> Iterator[tuple[str, float]]:
        shares, languages = model.value.shares(texts), model.value.languages
        for text, share in zip(texts, shares):
            letters = share.size and share.sum() > 0 and (
                text.upper() != text.lower() or any(map(str.isalpha, text.decode("utf-8", "replace"))))
            yield (languages[share.argmax()], float(share.max() / share.sum())) if letters else (UNDETERMINED, 0.0)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(1)]
            found, at, size = [], 0, 0
            for i, text in enumerate(texts):
                size += len(text)
                if size >= LABELLED_BYTES or i == len(texts) - 1:
                    found += label(texts[at:i + 1])
                    at, size = i + 1, 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(predict, "doc_id long, lang_pred string, score double"))
