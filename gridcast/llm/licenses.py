"""Find licence notices and identifier tags in text, and weigh what they allow.

An Aho-Corasick automaton walks each text once, as lower-case words with
single spaces, and finds notice phrases and identifier tags. The expression
after a tag is parsed with a shunting yard and evaluated: ``or`` lets the
reader choose, ``and`` binds to both sides, ``with`` adds an exception.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridcast.functions.shipping import ship_by_value
from gridcast.llm.common import table, texts_for_python

ship_by_value(__name__)

# Phrases whose places are counted, and their labels.
PLACED = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# What stands between the licence's name and its number, in titles and in the header of source files.
GPL_VERSION = (
    "version", "gpl version", "as published by the free software foundation version", "as published by the free software foundation either version",
)
# How the names of Creative Commons licences go on, in the spellings of all their versions.
CREATIVE_COMMONS = {
    "noncommercial": "cc-by-nc", "non commercial": "cc-by-nc", "sharealike": "cc-by-sa", "share alike": "cc-by-sa",
    "noderivatives": "cc-by-nd", "noderivs": "cc-by-nd", "no derivatives": "cc-by-nd", "no derivs": "cc-by-nd", "no derivative works": "cc-by-nd",
    "1 0": "cc-by", "2 0": "cc-by", "2 5": "cc-by", "3 0": "cc-by", "4 0": "cc-by", "license": "cc-by", "cc by license": "cc-by", "cc by 4 0": "cc-by",
}
# Further notices; they add labels only.
NOTICES = {
    **{f"gnu general public license {words} {n}": f"gpl-{n}" for n in (2, 3) for words in GPL_VERSION},
    **{f"gnu general public license v{n}": f"gpl-{n}" for n in (2, 3)},
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    **{f"creative commons attribution {words}": label for words, label in CREATIVE_COMMONS.items()},
    "creative commons zero": "cc0",
    "cc0 1 0 universal": "cc0",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
TAG = "spdx license identifier"
# How freely a text under each family of licences can be reused, from 0 to 1.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "unlicense": 1.0, "cc0": 1.0, "zlib": 1.0, "cc-by-sa": 0.5, "cc-by-nc": 0.1,
    "cc-by-nd": 0.1, "cc-by": 0.9, "mpl": 0.6, "epl": 0.6, "lgpl": 0.5, "agpl": 0.2, "gpl": 0.3,
}
UNKNOWN = 0.2
EXCEPTION = 0.2

SEPARATORS = bytes(
    ord(" ") if not (48 <= b <= 57 or 97 <= (b | 32) <= 122 and b < 128 or b >= 128) else b + 32 if 65 <= b <= 90 else b for b in range(256)
)
# An expression ends with its line or at the next tag.
TAG_EXPRESSION = re.compile(rb"spdx-license-identifier:[ \t]*((?:(?!spdx-license-identifier:)[^\r\n])*)", re.IGNORECASE)
EXPRESSION_TOKEN = re.compile(r"\(|\)|[A-Za-z0-9.+:-]+")
RANKS = {"or": 1, "and": 2, "with": 3}


def freedom(label: str) -> float:
    return next((FREEDOM[x] for x in sorted(FREEDOM, key=len, reverse=True) if label.startswith(x)), UNKNOWN)


def evaluate_expression(text: str) -> tuple[list[str], float]:
    """Licences named in an identifier expression, and the freedom it grants.

    ``or`` grants the freer side, ``and`` the stricter one, ``with`` adds a
    little to its licence. Reading stops at the first token that cannot
    follow, so comment marks after the expression do no harm; an expression
    without a licence gives none and 0.
    """
    values: list[float] = []
    pending: list[str] = []
    names: list[str] = []

    def apply() -> None:
        operator, right, left = pending.pop(), values.pop(), values.pop()
        values.append(max(left, right) if operator == "or" else min(left, right) if operator == "and" else min(1.0, left + EXCEPTION))

    operand = True
    for token in EXPRESSION_TOKEN.findall(text):
        word = token.lower()
        if operand and token == "(":
            pending.append(token)
        elif operand and token != ")" and word not in RANKS and word[0].isalnum():
            if not (pending and pending[-1] == "with"):
                names.append(word)
            values.append(freedom(word))
            operand = False
        elif not operand and word in RANKS:
            while pending and RANKS.get(pending[-1], 0) >= RANKS[word]:
                apply()
            pending.append(word)
            operand = True
        elif not operand and token == ")" and "(" in pending:
            while pending[-1] != "(":
                apply()
            pending.pop()
        else:
            break
    if operand and pending and pending[-1] in RANKS:
        pending.pop()
    while pending:
        if pending[-1] == "(":
            pending.pop()
        elif len(values) > 1:
            apply()
        else:
            break
    return names, values[-1] if values else 0.0


def build_automaton():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrase, label in {**NOTICES, **PLACED, TAG: ""}.items():
        automaton.add_word(f" {phrase} ", (phrase, label))
    automaton.make_automaton()
    return automaton


def scan_text(automaton, text: bytes) -> tuple:
    """Number of words, places of phrases, labels and score of one text."""
    words = text.translate(SEPARATORS).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places, placed, labels, scores = [], set(), set(), []
    at = word = 0
    tagged = False
    for end, (phrase, label) in automaton.iter(line):
        if not label:
            tagged = True
            continue
        labels.add(label)
        scores.append(freedom(label))
        if phrase in PLACED:
            begin = end - len(phrase) - 1
            word += line.count(" ", at, begin) if begin >= at else -line.count(" ", begin, at)
            at = begin
            places.append(word)
            placed.add(label)
    for found in TAG_EXPRESSION.finditer(text) if tagged else ():
        names, freed = evaluate_expression(found[1].decode("utf-8", "replace"))
        labels.update(names)
        scores += [freed] if names else []
    score = min(scores, default=0.0)
    first, last = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), first, last, ",".join(sorted(placed)), ",".join(sorted(labels)), score


RESULT = pa.schema([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
])


def _scanned(batches):
    automaton = build_automaton()
    for batch in batches:
        rows = [scan_text(automaton, x.as_py() or b"") for x in batch.column("text").cast(pa.large_binary())]
        columns = [pa.array(values, field.type) for values, field in zip(zip(*rows, strict=True), RESULT, strict=True)] if rows else [pa.array([], f.type) for f in RESULT]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *RESULT.names])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices in ``docs (doc_id, text)``.

    One row per document: ``n_words``; ``n_base``, ``first_word`` and
    ``last_word``: how many places hold one of the PLACED phrases, and the
    smallest and largest, in words from 0; ``base_labels`` of those;
    ``labels`` with other notices and identifier tags; ``score``: how freely
    the text can be reused under the strictest of them, 0 if it names none.
    Null text counts as empty; repeated rows get a row each; other columns
    are left out.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    layout = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return texts_for_python(docs, "doc_id", "text").mapInArrow(_scanned, f"doc_id {doc_type}, {layout}")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(table(spark, base_dir, "documents"))
