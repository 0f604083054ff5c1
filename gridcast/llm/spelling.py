"""Group rare spellings with the frequent word that they are one edit away from.

Comparing all words with each other is out of the question, so letters are
first hashed to a few symbols. A reduced word has few possible neighbours
one edit away; all of them are generated and joined with the reduced
vocabulary. Every true neighbour is among the matches, and the original
strings decide.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.shipping import ship_by_value
from gridcast.llm.common import saved, texts_for_python

ship_by_value(__name__)

SYMBOLS = "abcde"
# Letters by how common they are, dealt to the symbols in turn so that each gets its share.
LETTERS = "eaionstrldhucmpfgybvkwxzjq" + "".join(map(chr, range(0xC0, 0x100)))
# A run of Latin letters in UTF-8: A to Z in either case, and U+00C0 to U+00FF.
RUN = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
LONG = 40
HELD_WORDS = 400_000


def _counted(batches):
    counts: Counter = Counter()

    def flush():
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column("text").cast(pa.large_binary()):
            counts.update(RUN.findall((text.as_py() or b"").lower()))
            if len(counts) > HELD_WORDS:
                yield flush()
                counts.clear()
    yield flush()


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of each run of Latin letters in ``docs (text)``, A to Z as lower case: ``word, n``."""
    return texts_for_python(docs, "text").mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def one_edit_away(word: Column) -> Column:
    """All strings over ``SYMBOLS`` within one inserted, deleted or replaced symbol of ``word``."""
    symbols = F.array(*map(F.lit, ["", *SYMBOLS]))
    places = F.sequence(F.lit(1), F.length(word) + 1)

    def at(i: Column) -> Column:
        head, tail, rest = F.substring(word, F.lit(1), i - 1), F.substring(word, i, F.length(word)), F.substring(word, i + 1, F.length(word))
        return F.flatten(F.transform(symbols, lambda s: F.array(F.concat(head, s, rest), F.concat(head, s, tail))))

    return F.array_distinct(F.flatten(F.transform(places, at)))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word, other, other_n`` of ``words (word, n)`` that differ by exactly one edit, both ways round.

    Words of ``LONG`` letters and more are not reduced: an edit leaves their
    first or their last ``LONG / 2`` letters as they are, so they meet by
    those and by their length.

    Both joins merge sorted rows: a small file of words grows a hundredfold
    when its edits are written out, so it must not be taken for a small side
    and sent to every executor.
    """
    reduced = F.translate("word", LETTERS, (SYMBOLS * len(LETTERS))[: len(LETTERS)])
    length, half = F.length("word"), LONG // 2
    head, tail = F.substring("word", 1, half), F.substring("word", -half, half)
    # Two words that meet at both ends would be found twice; the second time is told by its end.
    ends = F.array(F.struct(F.lit(1).alias("end"), head.alias("part")), F.struct(F.lit(2).alias("end"), tail.alias("part")))

    short = words.where(length <= LONG)
    asked = short.select("word", F.explode(one_edit_away(reduced)).alias("key")).select("word", F.xxhash64("key").alias("key"))
    given = short.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.xxhash64(reduced).alias("key"))
    pairs = asked.hint("merge").join(given, "key").where(F.levenshtein("word", "other", 1) == 1)

    long = words.where(length >= LONG).select("word", "n", length.alias("length"), F.explode(ends).alias("e")).select("word", "n", "length", "e.*")
    around = long.select("word", "end", "part", F.explode(F.array(*(F.col("length") + d for d in (-1, 0, 1)))).alias("length"))
    met = around.hint("merge").join(long.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "end", "part", "length"), ["end", "part", "length"])
    met = met.where((F.col("end") == 1) | (F.substring("word", 1, half) != F.substring("other", 1, half)))
    met = met.where(((F.length("word") > LONG) | (F.length("other") > LONG)) & (F.levenshtein("word", "other", 1) == 1))
    return pairs.select("word", "other", "other_n").union(met.select("word", "other", "other_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Follow ``word -> form`` to the last form of each chain: adds ``root``.

    A form is several times as frequent as its word, so chains are short and
    end; each round doubles the way that every word has come.
    """
    steps = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = steps.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        longer = saved(longer, "spelling-roots")
        steps = longer.drop("moved")
        if not longer.where("moved").limit(1).count():
            return forms.join(steps.hint("merge"), "word")


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """The words of ``docs (text)`` and the frequent spelling that each is a variant of.

    Words are runs of Latin letters with at least ``least_length`` letters and
    ``least_count`` occurrences. A word's form is the most frequent of the
    words one edit away, ties going to the first in code-point order, if it
    occurs at least ``ratio`` (2 or more) times as often. Returns ``word,
    form, root, n, n_near, form_n``: ``root`` is the last form of the chain,
    or the word itself; ``form`` and ``form_n`` are null without a form. Null
    and empty texts hold no words, repeated rows count again, an empty table
    gives no rows, and other columns are left out.
    """
    words = saved(count_words(docs).where((F.length("word") >= least_length) & (F.col("n") >= least_count)), "spelling-words")
    # The smallest of (-n, word) is the most frequent word, the first in code-point order among equals.
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = saved(near.select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")), "spelling-neighbours")
    rated = words.join(near.hint("merge"), "word", "left")
    variant = F.col("form_n") >= ratio * F.col("n")
    forms = with_roots(rated.where(variant).select("word", "form"))
    return rated.drop("form").join(forms.hint("merge"), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("form").isNotNull(), F.col("form_n")).alias("form_n"),
    )
