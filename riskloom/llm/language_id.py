"""Identify a text's language by cross-parsing against labelled text.

A text is parsed greedily into the longest phrases that occur in a reference
text of each language (Ziv-Merhav cross-parsing).  The fewer phrases per
character a language needs, the closer its text statistics are to the
document's, and the language with the fewest normalised phrases wins.

Longest matches come from a suffix automaton per language.  The automata are
flattened into one transition table, so that a batch of texts is parsed in
lock-step: long texts are cut into segments that run side by side, and each
character costs a few vectorised operations per language.  Every character of
every text is parsed.

Only the references are a sample: a bounded number of characters from a
bounded number of labelled documents per language (``Reference`` arguments).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import slices_by_bytes

UNDETERMINED = "und"

#: Symbols: 0 is any run of non-letters, 1-61 the commonest letters, 62 all others, 63 fills up.
_SYMBOLS = 64
_OTHER_LETTER = 62
_FILL = 63
_SEGMENT = 256
_CHUNK_BYTES = 1 << 20
_ENDED = 29  # bits above this one of a table entry count the phrases that ended
_STATE_MASK = (1 << _ENDED) - 1


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Documents kept out of the references: a fixed quarter by the checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def reference_texts(
    docs: DataFrame, docs_per_language: int = 25, chars_per_document: int = 1000
) -> dict[str, str]:
    """A bounded reference text for each language label.

    Takes the ``docs_per_language`` labelled documents with the smallest
    hashed ids of each language, held-out ones aside, and an excerpt of up to
    ``chars_per_document`` characters from anywhere in each.  Rows without a label or text
    are never used.  The result is bounded by the number of languages.
    """
    labelled = docs.select("doc_id", "lang", "text").where(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out()
    )
    first = Window.partitionBy("lang").orderBy("order", "excerpt")
    places = F.greatest(F.length("text") - chars_per_document, F.lit(0)) + 1
    begin = F.pmod(F.xxhash64("doc_id", F.lit("excerpt")), places).cast("int") + 1
    rows = (
        labelled.select(
            "lang", F.xxhash64("doc_id").alias("order"), F.substring("text", begin, F.lit(chars_per_document)).alias("excerpt")
        )
        .withColumn("rank", F.row_number().over(first))
        .where(F.col("rank") <= docs_per_language)
        .collect()
    )
    texts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["rank"])):
        texts.setdefault(row["lang"], []).append(row["excerpt"])
    return {lang: "\n".join(parts) for lang, parts in texts.items()}


class CrossParser:
    """Counts the phrases that texts need against each reference."""

    def __init__(self, references: dict[str, str]):
        self.languages = sorted(references)
        letters = Counter(c for text in references.values() for c in text.lower() if c.isalpha())
        common = sorted(letters, key=lambda c: (-letters[c], c))[: _OTHER_LETTER - 1]
        self._symbols = np.fromiter(
            (_OTHER_LETTER if chr(c).isalpha() else 0 for c in range(0x110000)), dtype=np.uint8, count=0x110000
        )
        for i, c in enumerate(common, start=1):
            self._symbols[ord(c)] = i
        tables, self._roots, size = [], [], 0
        for lang in self.languages:
            symbols, _ = self._encode([references[lang]])
            table = _phrase_table(symbols.tolist())
            tables.append(table + size)
            self._roots.append(size)
            size += table.size
        self._table = np.concatenate(tables) if tables else np.zeros(0, dtype=np.int32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all texts, runs of non-letters as one, and where each text starts (and the last ends)."""
        lowered = [t.lower() for t in texts]
        points = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        symbols = self._symbols[points]
        keep = symbols != 0
        keep[1:] |= keep[:-1]
        bounds = np.concatenate([[0], np.cumsum([len(t) + 1 for t in lowered])])
        kept = np.concatenate([[0], np.cumsum(keep)])
        return symbols[keep], kept[bounds]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases by language and text, and the symbols of each text; no symbols: no letters."""
        symbols, starts = self._encode(texts)
        lengths = np.diff(starts)
        pieces = -(-lengths // _SEGMENT)
        owner = np.repeat(np.arange(len(texts)), pieces)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = starts[:-1][owner] + nth * _SEGMENT
        end = np.minimum(begin + _SEGMENT, starts[1:][owner])
        state = np.repeat(np.array(self._roots, dtype=np.int64)[:, None], len(owner), axis=1)
        ended = np.ones_like(state)  # the last phrase of a segment
        padded = np.append(symbols, np.uint8(_FILL))
        for step in range(_SEGMENT if len(owner) else 0):
            at = begin + step
            entry = self._table[state + padded[np.where(at < end, at, len(symbols))]]
            ended += entry >> _ENDED
            state = entry & _STATE_MASK
        counts = np.stack([np.bincount(owner, weights=row, minlength=len(texts)) for row in ended])
        return counts, lengths

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and score of each text.

        The score is the share of phrases that the best language saves
        against the next one: 0 for a tie, towards 1 for a clear case.
        """
        if not self.languages or not texts:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        counts, lengths = self.phrases(texts)
        best = counts.argmin(axis=0)
        ordered = np.sort(counts, axis=0)
        score = 1 - ordered[0] / np.maximum(ordered[1], 1) if len(ordered) > 1 else np.ones(len(texts))
        known = lengths > 0
        return (
            [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
            np.where(known, np.clip(score, 0, 1), 0.0).tolist(),
        )


def _phrase_table(symbols: list[int]) -> np.ndarray:
    """Transitions of the suffix automaton of ``symbols`` for greedy parsing.

    Entry ``state * 64 + symbol`` holds the next state (times 64) and, above
    bit 29, how many phrases ended on the way: where the automaton cannot go
    on, the phrase ends and the symbol opens the next one at the root.
    """
    following: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for symbol in symbols:
        current = len(following)
        following.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at != -1 and symbol not in following[at]:
            following[at][symbol] = current
            at = link[at]
        if at != -1:
            target = following[at][symbol]
            if longest[at] + 1 == longest[target]:
                link[current] = target
            else:
                copy = len(following)
                following.append(dict(following[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                while at != -1 and following[at].get(symbol) == target:
                    following[at][symbol] = copy
                    at = link[at]
                link[target] = link[current] = copy
        last = current
    table = np.full((len(following), _SYMBOLS), -1, dtype=np.int32)
    for state, moves in enumerate(following):
        table[state, list(moves)] = list(moves.values())
    root = table[0].copy()
    # A symbol that the reference lacks is a phrase of its own.
    restart = np.where(root >= 0, root * _SYMBOLS + (1 << _ENDED), 2 << _ENDED)
    table = np.where(table >= 0, table * _SYMBOLS, restart)
    table[0] = np.where(root >= 0, root * _SYMBOLS, 1 << _ENDED)
    table[:, _FILL] = np.arange(len(following)) * _SYMBOLS
    return table.ravel().astype(np.int32)


_PARSERS: dict[int, CrossParser] = {}


def _parser(references: dict[str, str]) -> CrossParser:
    """One parser per worker process and set of references."""
    key = hash(tuple(sorted(references.items())))
    if key not in _PARSERS:
        _PARSERS.clear()
        _PARSERS[key] = CrossParser(references)
    return _PARSERS[key]


def language_column(text: Column, references: dict[str, str]) -> Column:
    """``struct<lang_pred string, score double>`` for a text column.

    Every text is parsed once, also where rows are filtered by the result: for
    a function marked as deterministic Spark copies the call into the filter,
    which takes twice the time and twice the worker processes.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = _parser(references)
        for column in columns:
            languages: list[str] = []
            scores: list[float] = []
            for start, stop in slices_by_bytes(column, _CHUNK_BYTES):
                texts = [t or "" for t in column[start:stop].to_pylist()]
                lang, score = parser.predict(texts)
                languages += lang
                scores += score
            yield pa.StructArray.from_arrays(
                [pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]
            )

    return identify.asNondeterministic()(text)


def identify_languages(docs: DataFrame, references: dict[str, str] | None = None) -> DataFrame:
    """Predict the language of every text: ``doc_id, held_out, lang_pred, score``.

    ``docs`` has ``doc_id`` and ``text``, and ``lang`` unless ``references``
    are given; other columns are ignored.  A null text or one without a letter
    is ``und`` with score 0, and so is every text if no document is labelled.
    Between languages that need equally many phrases the first by name wins.
    Repeated rows are predicted each on their own.
    """
    if references is None:
        references = reference_texts(docs)
    return docs.select("doc_id", is_held_out().alias("held_out"), language_column(F.col("text"), references).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score"
    )


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """Drop documents whose language cannot be told, and fill ``lang`` where it is null.

    Those are null texts and texts without a letter.  If no document is
    labelled there is nothing to compare with: all others stay, unlabelled.
    """
    references = reference_texts(docs)
    if not references:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = docs.withColumn("__told", language_column(F.col("text"), references)["lang_pred"]).where(F.col("__told") != UNDETERMINED)
    return told.withColumn("lang", F.coalesce("lang", "__told")).drop("__told")
