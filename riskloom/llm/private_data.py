"""Find and remove personal data, and the words that give it away.

E-mail, IP, card and phone numbers are found by pattern and checked.  They are
the protected entities.  Removing them is not enough where a word stands for
one of them, such as a name that occurs only beside its owner's address.  The
corpus shows such words: for each word near an entity, the share of all texts
with the word that have it beside that entity, and the information in bits that
the word gives about it.  Words over both thresholds are removed as well.

All work is done by DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import let, sums_before
from riskloom.session import materialize

_LOCAL = "[A-Za-z0-9._%+-]"
# Possessive repeats cannot run out of stack, and a match that starts only where a run
# of its characters starts cannot take quadratic time.
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

_SMALL_PARTS = r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"
_NOT_LETTERS = r"[^\p{L}]+"
_CONTEXT_CHARS = 48


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """The card check sum: every second digit from the right is doubled, and its digits added."""
    backwards = F.reverse(digits)
    doubled = F.translate(backwards, "0123456789", "0246813579")
    places = F.sequence(F.lit(1), F.length(digits))
    total = F.aggregate(
        places,
        F.lit(0),
        lambda sum_, i: sum_ + F.when(i % 2 == 0, F.substring(doubled, i, 1)).otherwise(F.substring(backwards, i, 1)).cast("int"),
    )
    return total % 10 == 0


#: A text every match contains, the pattern and the check of each kind, in the order in
#: which spans with one start are listed.
KINDS: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": ("@", EMAIL, lambda match: F.lit(True)),
    "ip": (".", IP, lambda match: match.rlike(_SMALL_PARTS)),
    "card": (
        "",
        CARD,
        lambda match: F.when(F.length(_digits(match)).between(14, 19), _passes_luhn(_digits(match))).otherwise(False),
    ),
    "phone": ("+", PHONE, lambda match: F.length(_digits(match)).between(10, 15)),
}
TERM = "term"
#: Refuses a word that is the placeholder of an entity, such as <EMAIL>.
_NO_PLACEHOLDER = rf"(?!(?<=<)(?-i:{'|'.join(KINDS).upper()})>)"


SPANS_TYPE = "array<struct<start:int,order:int,end:int,kind:string,match:string>>"


def find_spans(text: Column, kind: str, order: int, pattern: Column, check: Callable[[Column], Column]) -> Column:
    """Checked matches from left to right, as ``SPANS_TYPE``; positions count code points from 0."""

    def locate(matches: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
        before_gap = let(gaps, sums_before)
        before_match = let(F.transform(matches, lambda m: F.length(m)), sums_before)
        located = let(
            gaps,
            lambda g: let(
                F.arrays_zip(before_gap.alias("a"), before_match.alias("b")),
                lambda sums: F.transform(
                    matches,
                    lambda m, i: F.struct(
                        (F.get(sums, i)["a"] + F.get(g, i) + F.get(sums, i)["b"]).alias("start"), m.alias("match")
                    ),
                ),
            ),
        )
        return F.transform(
            F.filter(located, lambda s: check(s["match"])),
            lambda s: F.struct(
                s["start"].alias("start"),
                F.lit(order).alias("order"),
                (s["start"] + F.length(s["match"])).alias("end"),
                F.lit(kind).alias("kind"),
                s["match"].alias("match"),
            ),
        )

    return let(
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda matches: F.when(F.size(matches) > 0, locate(matches)).otherwise(
            F.array().cast(SPANS_TYPE)
        ),
    )


def base_spans(text: Column) -> Column:
    """Spans of all kinds in one array, by start."""
    found = [
        F.when(F.contains(text, F.lit(marker)), find_spans(text, kind, order, F.lit(pattern), check)).otherwise(
            F.array().cast(SPANS_TYPE)
        )
        for order, (kind, (marker, pattern, check)) in enumerate(KINDS.items())
    ]
    # Every match holds a digit or an at sign; most texts hold neither.
    return F.when(F.contains(text, F.lit("@")) | text.rlike("[0-9]"), F.array_sort(F.concat(*found))).otherwise(
        F.array().cast(SPANS_TYPE)
    )


def _words(text: Column) -> Column:
    """Lower-case words of at least three letters."""
    return F.filter(F.split(F.lower(text), _NOT_LETTERS), lambda word: F.length(word) >= 3)


def _with_spans(docs: DataFrame) -> DataFrame:
    """Every row's spans and the words around each; ``key`` names the row's id and text, ``copy`` the text.

    Words inside spans are no surroundings; ``inside`` lists those that the text has nowhere else.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def context(text: Column, span: Column) -> Column:
        # The outermost words may be cut, so they are left out.
        before = F.substring(text, F.greatest(span["start"] - _CONTEXT_CHARS, F.lit(0)) + 1, F.least(span["start"], F.lit(_CONTEXT_CHARS)))
        after = F.substring(text, span["end"] + 1, F.lit(_CONTEXT_CHARS))
        return F.concat_ws(" ", F.regexp_replace(before, r"^\p{L}+", ""), F.regexp_replace(after, r"\p{L}+$", ""))

    def around(blanked: Column) -> Column:
        return F.struct(
            F.transform("spans", lambda s: F.struct(s["match"].alias("entity"), context(blanked, s).alias("context"))).alias("contexts"),
            F.array_except(_words(F.col("text")), _words(blanked)).alias("inside"),
        )

    found = texts.select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("key"), F.xxhash64("text").alias("copy"), base_spans(F.col("text")).alias("spans")
    )
    return found.select(
        "doc_id", "key", "copy", "spans", F.when(F.size("spans") > 0, let(_blank(F.col("text")), around)).alias("around")
    ).select("doc_id", "key", "copy", "spans", "around.*")


def _blank(text: Column) -> Column:
    """The text with spaces in place of all entities, as long as before."""
    for marker, pattern, check in KINDS.values():
        text = let(text, lambda t: _replace(t, marker, F.lit(pattern), check, lambda m: F.repeat(F.lit(" "), F.length(m))))
    return text


def _text_counts(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Different texts that have a word outside of entities: ``term, texts``."""
    texts = docs.where(F.col("text").isNotNull()).select(F.xxhash64("text").alias("copy"), "text").dropDuplicates(["copy"])
    having = texts.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("term"), F.lit(1).alias("n"))
    inside = found.where(F.size("inside") > 0).select("copy", F.explode("inside").alias("term")).distinct()
    return having.unionByName(inside.select("term", F.lit(-1).alias("n"))).groupBy("term").agg(F.sum("n").alias("texts"))


def revealing_terms(
    docs: DataFrame, found: DataFrame, min_contexts: int = 3, min_share: float = 0.5, min_bits: float = 4.0
) -> DataFrame:
    """Words that give an entity away: ``entity, term, contexts, share, bits``.

    ``contexts`` counts the different surroundings in which the word stands
    near the entity.  ``share`` is the part of all texts with the word that have
    it near the entity; ``bits`` is the pointwise mutual information of word
    and entity.  Copies of a text count once in all of them, and words inside
    an entity do not count.
    """
    places = found.select("copy", F.explode("contexts").alias("c")).select("copy", "c.*").distinct()
    near = places.select("entity", "context").distinct()
    pairs = places.select("copy", "entity", "context", F.explode(F.array_distinct(_words(F.col("context")))).alias("term"))
    together = (
        pairs.groupBy("entity", "term")
        .agg(F.countDistinct("context").alias("contexts"), F.countDistinct("copy").alias("near_texts"))
        .where(F.col("contexts") >= min_contexts)
    )
    entities = near.groupBy("entity").agg(F.count("*").alias("entity_contexts"))
    words = _text_counts(docs, found)
    everything = near.agg(F.count("*").alias("all_contexts"))
    share = F.col("near_texts") / F.col("texts")
    return (
        together.join(words, "term")
        .where(share >= min_share)
        .join(entities, "entity")
        .join(F.broadcast(everything))
        .select("entity", "term", "contexts", share.alias("share"), F.log2(share * F.col("all_contexts") / F.col("entity_contexts")).alias("bits"))
        .where(F.col("bits") >= min_bits)
    )


def _term_patterns(docs: DataFrame, found: DataFrame) -> DataFrame:
    """For each text with revealing words, a pattern that finds them: ``key, pattern``."""
    terms = revealing_terms(docs, found)
    near = found.where(F.col("contexts").isNotNull()).select("key", F.explode("contexts").alias("c"))
    pairs = near.select("key", "c.entity", F.explode(F.array_distinct(_words(F.col("c.context")))).alias("term"))
    return (
        pairs.join(terms, ["entity", "term"])
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("term")).alias("terms"))
        .select("key", F.concat(F.lit(rf"(?iu)(?<!\p{{L}}){_NO_PLACEHOLDER}(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})")).alias("pattern"))
    )


def find_private_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text: ``doc_id, spans``.

    ``spans`` holds ``start``, ``end`` (exclusive, in code points), ``kind``
    and ``match``, by start; ``order`` ranks kinds that start together.  Kinds
    are those of ``KINDS``, and ``term`` for words that reveal one of the
    text's entities, wherever they stand in it.  Matches of one kind never
    overlap, those of different kinds can.

    A null text has no spans, like an empty one.  Every row gives one row,
    repeated ones too; other columns are ignored.
    """
    found = materialize(_with_spans(docs), "private-spans")
    patterns = materialize(_term_patterns(docs, found), "private-terms")
    texts = docs.select(F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("key"), "text")
    terms = (
        texts.join(patterns, "key")
        .dropDuplicates(["key"])
        .select("key", find_spans(F.col("text"), TERM, len(KINDS), F.col("pattern"), lambda match: F.lit(True)).alias("terms"))
    )
    both = F.array_sort(F.concat("spans", F.coalesce("terms", F.array().cast(SPANS_TYPE))))
    return found.join(terms, "key", "left").select("doc_id", both.alias("spans"))


def _replace(
    text: Column, marker: str, pattern: Column, check: Callable[[Column], Column], shown_as: Callable[[Column], Column]
) -> Column:
    """Put another text in place of every checked match."""

    def join(matches: Column) -> Column:
        shown = F.transform(matches, lambda m: F.when(check(m), shown_as(m)).otherwise(m))
        return let(
            shown,
            lambda s: F.array_join(
                F.transform(F.split(text, pattern, -1), lambda gap, i: F.concat(gap, F.coalesce(F.get(s, i), F.lit("")))), ""
            ),
        )

    replaced = let(
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda matches: F.when(F.size(matches) > 0, join(matches)).otherwise(text),
    )
    return F.when(F.contains(text, F.lit(marker)), replaced).otherwise(text)


def remove_private_data(docs: DataFrame) -> DataFrame:
    """Replace personal data by the name of its kind, such as ``<EMAIL>``, in all texts.

    Words that reveal an entity become ``<TERM>``.  All rows and columns stay,
    null texts too.
    """
    found = materialize(_with_spans(docs), "private-spans")
    patterns = materialize(_term_patterns(docs, found), "private-terms")
    keyed = docs.withColumn("__text_key", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))
    joined = keyed.join(patterns.select(F.col("key").alias("__text_key"), F.col("pattern").alias("__pattern")), "__text_key", "left")
    for kind, (marker, pattern, check) in KINDS.items():
        text = _replace(F.col("text"), marker, F.lit(pattern), check, lambda _: F.lit(f"<{kind.upper()}>"))
        joined = joined.withColumn("text", text)
    # Words come last: an address with one of them replaced would no longer be found.
    text = F.when(F.col("__pattern").isNull(), F.col("text")).otherwise(
        F.regexp_replace("text", F.col("__pattern"), F.lit(f"<{TERM.upper()}>"))
    )
    return joined.withColumn("text", text).select(docs.columns)
