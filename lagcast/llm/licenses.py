"""Licence scan: which licence notices a text carries and how far they restrict its use.

One Aho-Corasick automaton over the text's words finds notice phrases and
machine-readable identifier tags in a single pass.  What follows a tag is a
licence expression (``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``); a
shunting-yard parser brings it into postfix order and evaluates it: of
alternatives the least restrictive licence holds, of joined licences all do,
and an exception lightens the licence it belongs to.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lagcast.llm.store import documents
from lagcast.llm.text import LOWER, WORD, text_slices

#: Notice phrases (as lower-case words) and their labels that every scan reports as base labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Further notices, read the same way.
MORE_PHRASES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "dedicated to the public domain": "public-domain",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
}
TAG = "spdx license identifier"
#: How far a licence family restricts reuse: 0 not at all, 1 no reuse.  The longest matching start counts.
RESTRICTION = {
    "0bsd": 0.0, "agpl": 0.8, "apache": 0.2, "bsd": 0.2, "cc-by": 0.3, "cc-by-nc": 0.8, "cc-by-nd": 0.8,
    "cc-by-sa": 0.6, "cc0": 0.0, "epl": 0.5, "gpl": 0.7, "isc": 0.2, "lgpl": 0.5, "mit": 0.2, "mpl": 0.5,
    "public-domain": 0.0, "reserved": 1.0, "unlicense": 0.0, "zlib": 0.2,
}
UNKNOWN = 0.9
EXCEPTION_RELIEF = 0.2
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_NORMAL = bytes(LOWER[b] if WORD[LOWER[b]] else 0x20 for b in range(256))
_TAG_LINE = re.compile(rb"spdx[-_ ]license[-_ ]identifier[ \t]*:?[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"\s*([()]|[a-z0-9][a-z0-9.+:-]*)")

SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double")


def restriction(label: str) -> float:
    """Restriction of a licence by the longest family name it starts with."""
    family = max((f for f in RESTRICTION if label == f or label.startswith(f + "-")), key=len, default=None)
    return UNKNOWN if family is None else RESTRICTION[family]


def postfix(expression: str) -> list[str]:
    """The leading well-formed part of a licence expression in postfix order (shunting-yard).

    Text behind the expression, such as the end of a comment, is left out.
    """
    out: list[str] = []
    waiting: list[str] = []
    position, operand_next = 0, True
    text = expression.lower()
    while m := _TOKEN.match(text, position):
        token = m[1]
        binary = token in PRECEDENCE
        if operand_next and (binary or token == ")") or not operand_next and not binary and token != ")":
            break
        if token == ")" and "(" not in waiting:
            break
        position = m.end()
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
        elif binary:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        else:
            out.append(token)
            operand_next = False
    while operand_next and waiting and waiting.pop() == "(":
        pass  # brackets without content go, and the operator before them, which has no right side
    return out + [t for t in reversed(waiting) if t != "("]


def evaluate(expression: str) -> tuple[frozenset[str], float]:
    """Licences that bind the reader of an expression, and their restriction; nothing: no labels, 0."""
    stack: list[tuple[frozenset[str], float]] = []
    for token in postfix(expression):
        if token not in PRECEDENCE:
            stack.append((frozenset([token]), restriction(token)))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "or":
            stack.append(min(left, right, key=lambda x: x[1]))
        elif token == "and":
            stack.append((left[0] | right[0], max(left[1], right[1])))
        else:
            stack.append((left[0], max(0.0, left[1] - EXCEPTION_RELIEF)))
    return stack[-1] if stack else (frozenset(), 0.0)


def automaton():
    """Aho-Corasick automaton over words between single blanks."""
    import ahocorasick

    found = ahocorasick.Automaton()
    phrases = {p: ("base", x) for p, x in BASE_PHRASES.items()} | {p: ("more", x) for p, x in MORE_PHRASES.items()}
    for phrase, (kind, label) in phrases.items():
        found.add_word(f" {phrase} ", (kind, label, len(phrase) + 2))
    found.add_word(f" {TAG} ", ("tag", "", len(TAG) + 2))
    found.make_automaton()
    return found


def scan(text: bytes, phrases) -> tuple:
    """Figures of one text: words, base places, their first and last word, labels and score."""
    words = text.translate(_NORMAL).split()
    joined = " " + b" ".join(words).decode("latin-1") + " "
    places, base, labels, tagged = [], set(), {}, False
    for end, (kind, label, width) in phrases.iter(joined):
        if kind == "tag":
            tagged = True
            continue
        labels[label] = restriction(label)
        if kind == "base":
            places.append(end - width + 1)
            base.add(label)
    for m in _TAG_LINE.finditer(text) if tagged else ():
        names, level = evaluate(m[1].decode("latin-1"))
        labels |= {x: max(level, labels.get(x, 0.0)) for x in names}
    first, last = (joined.count(" ", 0, min(places)), joined.count(" ", 0, max(places))) if places else (None, None)
    return (len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)),
            max(labels.values(), default=0.0))


def license_scan(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the licence notices of its whole text.

    ``n_base`` counts the places of base phrases, ``first_word`` and ``last_word``
    are the smallest and largest word such a phrase starts at (null without one),
    ``labels`` adds the further notices and evaluated identifier tags, and
    ``score`` is the restriction of the strictest of them (0 without any).  A null or
    empty text has no words and no labels.
    """
    schema = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = automaton()
        for part in text_slices(batches):
            rows = [scan(t or b"", phrases) for t in part.column("text").cast(pa.binary()).to_pylist()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", *schema])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return license_scan(documents(spark, data_dir))
