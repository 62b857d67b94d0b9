"""License notices in texts, found by how much a template helps to compress them.

A stretch of text around a cue such as "license", about as long as the template,
is compressed alone and with the template as a raw zstandard dictionary. Every
template that saves enough bytes is compared with the text word by word: a notice
counts if nearly all the template's words stand there in order, those that name
the license among them. The words that differ are reported. SPDX tags name their
licenses themselves, so each identifier in one is reported as it is written.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.license_templates import all_notices

NOTICES = all_notices()
TAG_NAME = "SPDX-License-Identifier:"
_ID = r"[A-Za-z0-9](?:[\w.:+-]*[\w+])?"
TAGGED = re.compile(rf"(?<![\w.:+-])(?!(?:AND|OR|WITH)\b){_ID}(?:[ \t]+WITH[ \t]+{_ID})?")
TAG = re.compile(rf"{TAG_NAME}[ \t]*(\(*{_ID}\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*{_ID}\)*)*)", re.IGNORECASE)
CUES = ("licen", "permission is", "permission to use", "redistribution and use", "gpl", "cc by", "cc0")
CUE = re.compile("|".join(CUES), re.IGNORECASE)
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
VERSION = re.compile(r"v?(\d+(?:\.\d+)*?)(?:\.0)*")
LEAST_WORDS = 0.8
# Words that do not tell one license from another in a short notice, and words that always do.
COMMON = frozenset("a an the this work is of under terms licensed released license version v gnu public creative commons "
                   "international source code form subject to".split())
TELLING = frozenset(("lesser", "affero"))
SHORT_WORDS, HEADER_WORDS = 16, 120
RESULT = ("doc_id long, license string, start int, end int, saved double, missing array<string>, extra array<string>")


class Word(NamedTuple):
    """A word of a text: its place, how it is written and how it is compared."""

    start: int
    end: int
    written: str
    folded: str


class Notice(NamedTuple):
    """Where a template's words stand in a text, the words missing and added there, and how well they fit."""

    start: int
    end: int
    missing: list[str]
    extra: list[str]
    fit: int


def words_of(text: str, at: int = 0) -> list[Word]:
    """The words of ``text``, which begins at ``at``. Versions are the same with and without "v" or ".0"."""
    found = []
    for m in WORD.finditer(text):
        folded = m[0].lower()
        version = VERSION.fullmatch(folded)
        found.append(Word(at + m.start(), at + m.end(), m[0], version[1] if version else folded))
    return found


def compressor(dictionary: str = "") -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=3, write_content_size=False)
    content = zstandard.ZstdCompressionDict(dictionary.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=3)
    return zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=content)


class Template:
    """One wording of a license's notice, ready to be compared with texts."""

    def __init__(self, name: str, text: str):
        self.license, self.words, self.compressor = name, words_of(text), compressor(text)
        self.folded = [w.folded for w in self.words]
        self.counts = Counter(self.folded)
        self.least_saved = len(compressor().compress(text.lower().encode())) // 8
        numbers = {w for w in self.folded if any(map(str.isdigit, w))}
        self.naming = (set(self.folded) - COMMON if len(self.words) <= SHORT_WORDS
                       else numbers if len(self.words) <= HEADER_WORDS else set())
        cues = [m.start() for m in CUE.finditer(text)] or [0, len(text)]
        # Room for indents and comment signs, rounded up so that templates share stretches of text.
        self.before, self.after = (1 << (n * 5 // 4 + 16).bit_length() for n in (cues[-1], len(text) - cues[0]))

    def found_in(self, words: list[Word]) -> Notice | None:
        """The place in ``words`` that fits best, if nearly all of the template stands there."""
        there, least = [w.folded for w in words], LEAST_WORDS * len(self.words)
        if not self.naming <= set(there) or (self.counts & Counter(there)).total() < least:
            return None
        same = [b for b in SequenceMatcher(None, self.folded, there, autojunk=False).get_matching_blocks() if b.size]
        best, run = (0, 0, 0), (0, 0)  # fit, first and last block; fit and first block of the run that ends here
        for i, b in enumerate(same):
            carried = run[0] - (b.b - same[i - 1].b - same[i - 1].size) if i else 0
            run = (carried + b.size, run[1]) if carried > 0 else (b.size, i)
            best = max(best, (*run, i), key=lambda r: r[0])
        same = same[best[1]:best[2] + 1]
        kept = {b.a + i for b in same for i in range(b.size)}
        used = {b.b + i for b in same for i in range(b.size)}
        first, last = min(used), max(used)
        missing = [w.written for i, w in enumerate(self.words) if i not in kept]
        extra = [words[i] for i in range(first, last) if i not in used]
        if (len(kept) < least or len(extra) > len(self.words) - least or TELLING & {w.folded for w in extra}
                or self.naming & (set(self.folded) - {self.folded[i] for i in kept})):
            return None
        return Notice(words[first].start, words[last].end, missing, [w.written for w in extra],
                      2 * len(kept) - len(missing) - len(extra))


    def around(self, words: list[Word], cue: int) -> Notice | None:
        """The notice that ``cue`` lies in; others nearby are cut off and have cues of their own."""
        while found := self.found_in(words):
            if found.end <= cue:
                words = [w for w in words if w.start >= found.end]
            elif found.start > cue:
                words = [w for w in words if w.end <= found.start]
            else:
                return found
        return None


@lru_cache(maxsize=4)
def _prepared(templates: tuple[tuple[str, str], ...]) -> list[Template]:
    """The templates, made ready once per Python worker."""
    return [Template(*t) for t in templates]


def notices_in(text: str, templates: tuple[tuple[str, str], ...]) -> Iterator[tuple]:
    """The notices of one text: license, start, end, part saved, missing and extra words."""
    plain, at = compressor(), 0
    for cue in CUE.finditer(text):
        if cue.start() < at:
            continue
        tag = TAG.match(text, max(0, cue.start() - len("SPDX-")))
        if tag:
            data = tag[0].lower().encode()
            saved = 1 - len(compressor(TAG_NAME).compress(data)) / len(plain.compress(data))
            for one in TAGGED.finditer(text, *tag.span(1)):
                yield one[0], one.start(), one.end(), saved, [], []
            at = tag.end()
            continue
        stretches: dict[tuple[int, int], tuple[bytes, int]] = {}
        words: dict[tuple[int, int], list[Word]] = {}
        best = None
        for template in _prepared(templates):
            part = max(at, cue.start() - template.before), min(len(text), cue.start() + template.after)
            if part not in stretches:
                data = text[slice(*part)].lower().encode()
                stretches[part] = data, len(plain.compress(data))
            data, alone = stretches[part]
            saved = alone - len(template.compressor.compress(data))
            if saved < template.least_saved:
                continue
            if part not in words:
                words[part] = words_of(text[slice(*part)], part[0])
            found = template.around(words[part], cue.start())
            if found and (best is None or found.fit > best[1].fit):
                best = template.license, found, saved / alone
        if best:
            name, (start, end, missing, extra, _), saved = best
            yield name, start, end, saved, missing, extra
            at = end


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """One row per license notice found in a document.

    Returns ``doc_id``, ``license``, ``start`` and ``end`` (code points), ``saved`` (part of
    the compressed size that the template saves) and the template's words that are
    ``missing`` and the text's words that are ``extra``. Whole texts are read. Texts
    that are NULL, empty or without a cue have no rows; repeated documents are
    each reported, and other columns are not read.
    """
    templates = tuple((name, text) for name, texts in notices.items() for text in texts)
    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                        ("saved", pa.float64()), ("missing", pa.list_(pa.string())), ("extra", pa.list_(pa.string()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [dict(zip(schema.names, (doc_id.as_py(), *notice))) for doc_id, text in zip(*batch.columns)
                    for notice in notices_in(text.as_py(), templates)]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    folded = F.lower("text")
    cued = F.greatest(*[F.contains(folded, F.lit(c)) for c in CUES])
    return docs.where(cued).select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, RESULT)
