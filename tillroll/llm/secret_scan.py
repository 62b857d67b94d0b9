"""Secrets in texts: a trigram index picks candidates, regular expressions confirm them.

Every rule's expression is turned into a Boolean query over letter triples that
any match must contain. The index holds one posting bitmap per triple that some
query asks for, aligned with the documents, so lists are intersected and united
by AND and OR on the same row and no text is moved. Only documents that a rule's
query accepts are searched with its expression. A rule without a mandatory
triple searches every document. All of it is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if ``group`` of it has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"(?:sk|rk)_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
MOST_SPELLINGS = 32


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Lower-case letter triples that any match of ``pattern`` contains.

    The result is a conjunction; each member lists alternatives, and each
    alternative needs all its triples. An empty result excludes nothing.
    """
    clauses: list[list[frozenset[str]]] = []
    spellings = [""]

    def close() -> None:
        nonlocal spellings
        if min(map(len, spellings)) >= 3:
            clauses.append(sorted({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in spellings}, key=sorted))
        spellings = [""]

    def exact(items) -> list[str] | None:
        """All spellings of a part without open-ended pieces, or None."""
        out = [""]
        for kind, value in items:
            name = str(kind)
            if name == "LITERAL":
                more = [chr(value).lower()]
            elif name == "IN" and all(str(k) == "LITERAL" and chr(v).isalpha() for k, v in value):
                more = sorted({chr(v).lower() for _, v in value})
            elif name == "SUBPATTERN":
                more = exact(value[-1])
            elif name == "BRANCH":
                each = [exact(b) for b in value[1]]
                more = None if None in each else sum(each, [])
            elif name == "MAX_REPEAT" and value[:2] == (0, 1):
                more = exact(value[2])
                more = more and ["", *more]
            else:
                more = None
            if more is None or len(out) * len(more) > MOST_SPELLINGS:
                return None
            out = [a + b for a, b in product(out, more)]
        return out

    for item in regex_parser.parse(pattern):
        more = exact([item])
        if more is None or len(spellings) * len(more) > MOST_SPELLINGS:
            close()
            more = more or [""]
        spellings = [a + b for a, b in product(spellings, more)]
    close()
    return clauses


def _spans(text: Column, rule: Rule) -> Column:
    """Start, end and kind of a rule's matches in code points, leftmost first and without overlap."""
    pattern = F.lit(rule.pattern)
    found = F.zip_with(F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    placed = F.aggregate(
        F.filter(found, lambda m: m["match"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, m: F.struct(
            (done["at"] + m["gap"] + F.length(m["match"])).alias("at"),
            F.concat(done["spans"], F.array(F.struct(
                (done["at"] + m["gap"]).alias("start"), (done["at"] + m["gap"] + F.length(m["match"])).alias("end"),
                m["match"].alias("match")))).alias("spans")),
        lambda done: done["spans"])
    if not rule.least:
        return placed
    return F.filter(placed, lambda m: F.length(F.regexp_extract(m["match"], rule.pattern, rule.group)) >= rule.least)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``doc_id`` and ``secrets`` of every document.

    ``secrets`` is an array of ``start``, ``rule`` (its place in ``rules``),
    ``end`` (exclusive) and ``kind``, ordered by start and rule; positions count
    code points. NULL and empty texts have none. Each row is handled alone, so
    repeated ids and rows are kept, and other columns are not read.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    triples = sorted({t for q in queries for clause in q for option in clause for t in option})
    posting = {t: f"posting_{i}" for i, t in enumerate(triples)}
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("folded", F.lower("text"))
    index = texts.select("doc_id", "text", *[F.contains("folded", F.lit(t)).alias(c) for t, c in posting.items()])

    def accepts(query: list[list[frozenset[str]]], rule: Rule) -> Column:
        clauses = [reduce(or_, [reduce(and_, [F.col(posting[t]) for t in sorted(option)]) for option in clause])
                   for clause in query]
        return reduce(and_, [*clauses, F.col("text").rlike(rule.pattern)])  # evaluated in this order: the expression sees candidates only

    def found(number: int, rule: Rule) -> Column:
        return F.transform(_spans(F.col("text"), rule), lambda m: F.struct(
            m["start"].alias("start"), F.lit(number).alias("rule"), m["end"].alias("end"), F.lit(rule.kind).alias("kind")))

    none = F.array().cast("array<struct<start:int,rule:int,end:int,kind:string>>")
    each = [F.when(accepts(query, rule), found(i, rule)).otherwise(none)
            for i, (query, rule) in enumerate(zip(queries, rules))]
    return index.select("doc_id", F.array_sort(F.concat(*each)).alias("secrets"))
