"""Document fingerprints by I-Match over several parts of a lexicon.

The lexicon holds terms within a band of document frequency: neither so common
that they say nothing, nor so rare that a small change brings new ones. It is dealt
at random into parts, and a document's distinct terms of each part are sorted and
hashed. Equal texts have equal fingerprints; after an edit, the parts without a
changed term still agree. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

LEAST_SHARE = 0.002
MOST_SHARE = 0.1
_PART_BITS = 6
PARTS = 1 << _PART_BITS

_DIGITS = 4
_NO_TERMS = "-" * _DIGITS
_EVERY_TEXT = 0


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _terms(text: Column) -> Column:
    return F.transform(F.array_remove(F.array_distinct(F.split(text, "[ \t-\r]+")), ""), lambda term: F.xxhash64(term))


def lexicon(docs: DataFrame, text: str = "text", least: float = LEAST_SHARE, most: float = MOST_SHARE) -> DataFrame:
    """``term``: 64-bit hashes of the terms that between ``least`` and ``most`` of all different texts hold.

    Copies of a text count once, so a text that is copied often keeps its terms.
    A term needs ``least`` of the texts, so there are at most 1 / ``least`` times
    as many terms as an average text has, however many texts there are. Terms of
    a single text are left out.
    """
    total = docs.agg(F.count_distinct(F.xxhash64(text))).first()[0]
    # Hashed terms take less room than texts when copies meet. The outer form of explode keeps Spark from computing
    # all terms again for a filter on empty texts.
    different = docs.select(F.xxhash64(text).alias("copy"), _terms(F.col(text)).alias("terms")).dropDuplicates(["copy"])
    return (different.select(F.explode_outer("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"))
            .where(F.col("term").isNotNull() & F.col("n").between(max(2, least * total), most * total)).select("term"))


def fingerprints(docs: DataFrame, words: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 result: str = "fingerprint", keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns ``keep``, and ``result``: four hex digits for each part of the lexicon ``words``.

    A part without terms in the text is marked by dashes. A text without any
    lexicon term, such as an empty or null one, is hashed as a whole. Rows that
    agree in id, text and ``keep`` give one row.
    """
    body = F.coalesce(text, F.lit(""))
    known = words.union(words.sparkSession.range(1).select(F.lit(_EVERY_TEXT).cast("bigint")))
    found = (docs.select(doc_id, *keep, F.xxhash64(body).alias("whole"),
                         F.array_append(_terms(body), F.lit(_EVERY_TEXT).cast("bigint")).alias("terms"))
             .select(doc_id, *keep, "whole", F.explode_outer("terms").alias("term"))
             .join(F.broadcast(known), "term").groupBy(doc_id, *keep, "whole")
             .agg(F.sort_array(F.collect_set("term")).alias("terms")))

    def digits(value: Column) -> Column:
        return F.lower(F.right(F.lpad(F.hex(value), 16, "0"), F.lit(_DIGITS)))

    def by_part(terms: Column, part_of: Column) -> Column:
        # Terms are sorted, and their first bits tell their part, so the terms of a part lie side by side.
        return _with(F.array_distinct(part_of), lambda own: _with(
            F.array_append(F.transform(own, lambda part: F.array_position(part_of, part).cast("int")), F.size(terms) + 1),
            lambda starts: _with(
                F.transform(own, lambda _, i: digits(F.xxhash64(F.slice(terms, F.get(starts, i), F.get(starts, i + 1) - F.get(starts, i))))),
                lambda hashes: F.array_join(F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda part: F.coalesce(
                    F.get(hashes, F.array_position(own, part).cast("int") - 1), F.lit(_NO_TERMS))), ""))))

    hashed = _with(F.array_remove("terms", _EVERY_TEXT), lambda terms: _with(
        F.transform(terms, lambda term: F.shiftrightunsigned(term, 64 - _PART_BITS).cast("int")), lambda part_of: by_part(terms, part_of)))
    return found.select(doc_id, *keep, F.when(F.size("terms") > 1, hashed)
                        .otherwise(F.repeat(digits(F.col("whole")), F.lit(PARTS))).alias(result))


def likeness(a: str, b: str) -> Column:
    """The share of equal parts among those in which either fingerprint has terms."""
    def part(fingerprint: str, i: Column) -> Column:
        return F.substring(F.col(fingerprint), i * _DIGITS + 1, F.lit(_DIGITS))

    places = F.sequence(F.lit(0), F.lit(PARTS - 1))
    used = F.filter(places, lambda i: (part(a, i) != _NO_TERMS) | (part(b, i) != _NO_TERMS))
    return _with(used, lambda places: F.size(F.filter(places, lambda i: part(a, i) == part(b, i))) / F.size(places))


def fingerprint_report(docs: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """Fingerprints of documents and of an edited text of each, and how alike neighbours are.

    ``docs`` has a unique ``doc_id``, ``text``, ``edited_text`` and ``next_id``, the document to compare with.
    The lexicon and the documents' own fingerprints come from ``corpus``, the same documents as plainly read, by default ``docs``.
    """
    plain = docs if corpus is None else corpus
    words = lexicon(plain).checkpoint()
    own = fingerprints(plain, words).checkpoint()
    facts = docs.select("doc_id", "next_id", "edited_text", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                        F.sha2("edited_text", 256).alias("edited_sha256"))
    edited = fingerprints(facts, words, text="edited_text", result="edited_fingerprint", keep=("next_id", "n_chars", "edited_sha256"))
    return (edited.join(own, "doc_id").join(own.toDF("next_id", "next_fingerprint"), "next_id")
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                    likeness("fingerprint", "next_fingerprint").alias("near_next")))
