"""Filter documents whose text does not read like any known language.

Simple counts reject texts that are very short or mostly repetition.  The rest
is held against reference histograms of each language: the shares of character
classes, and the shares of common words.  A document far from all languages in
either (Jensen-Shannon distance) is rejected, unless it is too short for its
histogram to mean much.  Languages differ in how many common words they hold, so
each has its own limit: a share of the distance of a text without any.

References are measured over all documents of a language.  All work is done by
DataFrame expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import let, total
from riskloom.session import materialize

_SPACE = r"\x20\x09-\x0D"
_WINDOW = 5

#: Very frequent words of each language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "den", "von", "das", "mit", "ist"],
    "en": ["the", "of", "and", "to", "is", "that", "for", "was"],
    "es": ["el", "los", "que", "y", "del", "las", "por", "para"],
    "fr": ["le", "les", "et", "des", "du", "dans", "une", "est"],
}
#: Character classes besides all other characters (letters, mostly).
CHARACTER_CLASSES = {
    "digits": "[0-9]",
    "capitals": "[A-Z]",
    "symbols": "[#*$%&|<>]",
    "punctuation": r"[!\"'()+,./:;=?@\\^_`{}~\[\]-]",
}

_BINS = sorted({word for words in COMMON_WORDS.values() for word in words})


def _repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur at least twice in the text."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(_WINDOW)]),
    )

    def positions(pairs: Column) -> Column:
        # Sorted by window, equal ones are neighbours.
        again = F.filter(
            pairs,
            lambda p, i: F.get(pairs, i - 1)["w"].eqNullSafe(p["w"]) | F.get(pairs, i + 1)["w"].eqNullSafe(p["w"]),
        )
        return F.array_sort(F.transform(again, lambda p: p["i"]))

    def covered(found: Column) -> Column:
        return total(F.transform(found, lambda at, i: F.least(F.lit(_WINDOW), F.coalesce(F.get(found, i + 1) - at, F.lit(_WINDOW)))))

    def count(w: Column) -> Column:
        pairs = F.array_sort(F.transform(w, lambda value, i: F.struct(value.alias("w"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(let(let(pairs, positions), covered))

    return F.when(F.size(words) > _WINDOW, let(windows, count)).otherwise(0)


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{_SPACE}]"))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def _common_word_counts(words: Column) -> Column:
    """How often each word of ``_BINS`` occurs; each is written as one letter and the letters are counted."""
    letters = [chr(0x41 + i) for i in range(len(_BINS))]
    code = F.create_map(*[F.lit(x) for pair in zip(_BINS, letters) for x in pair])
    coded = F.array_join(F.transform(F.filter(words, lambda w: w.isin(_BINS)), lambda w: F.element_at(code, w)), "")
    return let(coded, lambda c: F.array(*[F.length(c) - F.length(F.replace(c, F.lit(x))) for x in letters]))


def measure_texts(docs: DataFrame) -> DataFrame:
    """Counts and histograms of every text, keeping ``doc_id`` and ``lang``."""
    text = F.col("text")
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{_SPACE}]+", -1))
    spaces = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + F.regexp_count(text, F.lit("[\\x09-\\x0D]"))
    by_words = let(
        words,
        lambda w: F.struct(
            F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words"), _common_word_counts(w).alias("common")
        ),
    )
    return (
        docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
        .select(
            "doc_id",
            "lang",
            (F.length(text) - spaces).alias("word_chars"),
            F.array(*[F.regexp_count(text, F.lit(c)) for c in CHARACTER_CLASSES.values()]).alias("classes"),
            _duplicate_lines(text).alias("n_dup_lines"),
            by_words.alias("m"),
        )
        .select("doc_id", "lang", "word_chars", "classes", "n_dup_lines", "m.*")
    )


def _with_rest(counts: Column, all_: Column) -> Column:
    return F.concat(counts, F.array(all_ - total(counts)))


def _shares(counts: Column) -> Column:
    return let(total(counts), lambda sum_: F.transform(counts, lambda n: n / F.greatest(sum_, F.lit(1))))


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares, from 0 (equal) to 1."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda x, y: x + y) / 2, F.lit(0.0)))


def language_references(measured: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Shares of character classes and of common words in each language of ``COMMON_WORDS``, over all its documents."""
    histograms = {
        "classes": (_with_rest(F.col("classes"), F.col("word_chars")), len(CHARACTER_CLASSES) + 1),
        "common": (_with_rest(F.col("common"), F.col("n_words")), len(_BINS) + 1),
    }
    sums = [F.sum(F.get(counts, i)).alias(f"{name}_{i}") for name, (counts, size) in histograms.items() for i in range(size)]
    found = {}
    for row in measured.where(F.col("lang").isin([*COMMON_WORDS])).groupBy("lang").agg(*sums).collect():
        both = [[row[f"{name}_{i}"] for i in range(size)] for name, (_, size) in histograms.items()]
        found[row["lang"]] = tuple([n / max(1, sum(counts)) for n in counts] for counts in both)
    return dict(sorted(found.items()))


def _lacks_common_words(distance: Column, n_words: Column, shares: list[float], max_share: float, min_expected: float) -> Column:
    """Whether a text is too far from one language, given that language's shares of common words."""
    rest = shares[-1]
    expected = n_words * (1 - rest)
    # Distance of a text without a common word.
    empty = math.sqrt((1 - rest + math.log2(2 / (1 + rest)) + (rest * math.log2(2 * rest / (1 + rest)) if rest else 0)) / 2)
    # Few expected words scatter by chance, which takes a short text further away.
    limit = F.least(F.lit(0.98), max_share + 0.75 / F.sqrt(expected))
    return (expected >= min_expected) & (distance > empty * limit)


def judge_quality(
    docs: DataFrame,
    max_class_distance: float = 0.3,
    max_word_distance: float = 0.65,
    min_words: int = 50,
    min_common_words: float = 5,
) -> DataFrame:
    """Counts and verdict of every document.

    Columns: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, class_distance, word_distance``; the
    distances are those to the nearest language.

    ``base_failed`` marks texts of fewer than 10 words, or with more than a
    fifth of their words in repeated five-word windows.  Others are kept unless
    they are too far from every language: in characters from ``min_words`` on,
    in common words where a text of that length should hold ``min_common_words``
    of them.  ``max_word_distance`` is a share of the distance that a text
    without common words has from the language; short texts get more, up to
    0.98.  Without a labelled
    document of a known language there is no distance (null), and none is
    rejected for it.  Null texts count as empty; every row gives one row,
    other columns are ignored.
    """
    measured = materialize(measure_texts(docs), "quality-counts")
    references = language_references(measured)

    def distances(counts: Column, which: int) -> Column:
        return let(
            _shares(counts),
            lambda p: F.array(*[divergence(p, F.array(*map(F.lit, shares[which]))) for shares in references.values()]).cast("array<double>"),
        )

    judged = measured.select(
        "doc_id",
        *[F.col(c).cast("long") for c in ("n_words", "word_chars")],
        F.get("classes", F.lit([*CHARACTER_CLASSES].index("symbols"))).cast("long").alias("n_symbols"),
        *[F.col(c).cast("long") for c in ("n_dup_lines", "n_repeat_words")],
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
        F.array_min(distances(_with_rest(F.col("classes"), F.col("word_chars")), 0)).alias("class_distance"),
        distances(_with_rest(F.col("common"), F.col("n_words")), 1).alias("word_distances"),
    )
    foreign = (F.col("n_words") >= min_words) & (F.col("class_distance") > max_class_distance)
    # A reference without common words cannot tell that a text lacks them.
    lacking = [
        _lacks_common_words(F.get("word_distances", F.lit(i)), F.col("n_words"), shares, max_word_distance, min_common_words)
        for i, (_, shares) in enumerate(references.values())
        if shares[-1] < 1
    ]
    if lacking:
        foreign |= reduce(Column.__and__, lacking)
    kept = ~F.col("base_failed") & ~F.coalesce(foreign, F.lit(False))
    columns = [c for c in judged.columns if "_distance" not in c]
    return judged.select(*columns, kept.alias("kept"), "class_distance", F.array_min("word_distances").alias("word_distance"))
