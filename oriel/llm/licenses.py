"""Licence notices and identifier tags in texts."""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oriel.llm.texts import slices

# Notice phrases, as consecutive words, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Further notices that are looked for beside them.
MORE_PHRASES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "bsd 3 clause license": "bsd",
    "creative commons attribution": "cc-by",
}
# Tags that an expression of licence identifiers follows on the same line.
TAGS = ["spdx-license-identifier:", "license-expression:"]
# Known identifiers, without their versions, by how freely a text under them may be reused, from 0 to 1.
FREEDOM = {name: freedom for freedom, names in {
    1.0: "0bsd bsd bsl-1 cc0 fsfap hpnd isc mit ncsa pddl postgresql unlicense upl wtfpl x11 zlib",
    0.9: "afl apache-1 apache-2 artistic-2 blueoak ecl mulanpsl openssl php psf python unicode w3c zpl",
    0.8: "cc-by odc-by ofl",
    0.6: "cddl cpl epl mpl ms-pl ms-rl",
    0.5: "cc-by-sa cecill-c eupl lgpl odbl",
    0.3: "agpl cecill gfdl gpl osl sspl",
    0.1: "busl cc-by-nc cc-by-nc-nd cc-by-nc-sa cc-by-nd",
}.items() for name in names.split()}

# A-Z to lower case; every byte that is neither a letter, a digit nor part of a
# non-ASCII character separates words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9.+-]+)")
_BINDS = {"or": 1, "and": 2, "with": 3}


def _automaton(patterns: dict[str, object]) -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for pattern, value in patterns.items():
        machine.add_word(pattern, (len(pattern), value))
    machine.make_automaton()
    return machine


def _label(identifier: str) -> str | None:
    """The known identifier that this one is a version of, if any."""
    while identifier and identifier not in FREEDOM:
        identifier = identifier[:max(identifier.rfind("-"), identifier.rfind("."), 0)]
    return identifier or None


def _combine(operator: str, a: tuple[set, float], b: tuple[set, float]) -> tuple[set, float]:
    if operator == "with":  # an exception loosens its licence and is none itself
        return a[0], (1 + a[1]) / 2
    return a[0] | b[0], (max if operator == "or" else min)(a[1], b[1])


def evaluate(text: str, at: int = 0, end: int | None = None) -> tuple[set[str], float] | None:
    """Labels and freedom of the lower-case licence expression at a place, by the shunting-yard method.

    Of alternatives (or) the freest counts, of joint terms (and) the strictest.
    Reading stops at words that are no part of an expression, and what is left
    incomplete there is ignored; None when nothing before that is complete.
    """
    values: list[tuple[set, float]] = []
    waiting: list[str] = []

    def apply() -> None:
        right = values.pop()
        values.append(_combine(waiting.pop(), values.pop(), right))

    start, done, operand_next, open_brackets = at, at, True, 0
    end = len(text) if end is None else end
    while match := _TOKEN.match(text, at, end):
        token = match[1]
        if operand_next:
            if token == "(":
                waiting.append(token)
                open_brackets += 1
            elif waiting and waiting[-1] == "with":
                if "exception" not in token:
                    break
                values.append((set(), 1.0))
                operand_next = False
            elif label := _label(token.rstrip(".")):
                values.append(({label}, FREEDOM[label]))
                operand_next = False
            else:
                break
        elif token == ")":
            if not open_brackets:
                break
            while waiting[-1] != "(":
                apply()
            waiting.pop()
            open_brackets -= 1
        elif token in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[token]:
                apply()
            waiting.append(token)
            operand_next = True
        else:
            break
        at = match.end()
        if not operand_next and not open_brackets:
            done = at
    if done == start:
        return None
    if done < at:
        return evaluate(text, start, done)
    while waiting:
        apply()
    return values[0]


class LicenseScanner:
    """Finds notices and tags in one pass each."""

    def __init__(self):
        self._notices = _automaton({f" {p} ": (label, p in PHRASES) for p, label in (PHRASES | MORE_PHRASES).items()})
        self._tags = _automaton({t: None for t in TAGS})

    def scan(self, text: bytes) -> tuple:
        """(n_words, n_base, first_word, last_word, base_labels, labels, score) of a UTF-8 text."""
        words = text.translate(_WORDS).split()
        stream = f" {b' '.join(words).decode('latin-1')} "
        places, base, labels, freedom = [], set(), set(), []
        at = word = 0  # spaces are counted on from the last notice
        for end, (length, (label, is_base)) in self._notices.iter(stream):
            labels.add(label)
            freedom.append(FREEDOM[label])
            if is_base:
                base.add(label)
                start = end - length + 1
                word += stream.count(" ", at, start) if start >= at else -stream.count(" ", start, at)
                at = start
                places.append(word)
        lower, line_end = text.decode("utf-8", "replace").lower(), -1
        for end, _ in self._tags.iter(lower):
            if line_end <= end:
                line_end = lower.find("\n", end + 1)
                line_end = len(lower) if line_end < 0 else line_end
            found = evaluate(lower, end + 1, line_end)
            if found:
                labels |= found[0]
                freedom.append(found[1])
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(labels)), min(freedom, default=0.0))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence findings of every document.

    Columns: doc_id, n_words, n_base (places of the phrases in ``PHRASES``),
    first_word, last_word (where the first and last of them start, counted from
    0), base_labels, labels (with those of further notices and tags), score. The
    score tells how freely the text may be reused by the strictest of its
    notices; without any it is 0. A null text counts as empty; repeated rows
    each get their findings.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def run(batches):
        scanner = LicenseScanner()
        for rows, texts in slices(batches):
            found = zip(*map(scanner.scan, texts))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *(pa.array(c, t) for c, t in zip(found, types))], ["doc_id", *names])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(run, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                                  "base_labels string, labels string, score double")
