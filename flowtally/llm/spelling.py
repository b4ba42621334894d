"""Spelling variants: rare words that one letter sets apart from a far more common one.

Words one letter apart are found through an index of grams of different
lengths. At each place of a word stands the shortest gram that few words have,
so common beginnings like ``con`` grow until they tell words apart. A changed
letter touches only the grams that cover it. A word whose most covered letter is
covered by k grams therefore keeps all but k of them, and two near words must
share one of the k + 1 rarest grams of each. Only words that meet there are
compared, letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from flowtally.llm.meetings import meetings

LETTERS = "[A-Za-zÀ-ÿ]+"
# Grams have 3 to 5 letters, a mark at each end of the word included. A word of six letters or more has more grams
# than one letter can touch.
GRAM_SIZES = (3, 4, 5)
LEAST_LENGTH = 6
# A gram that more words have is common, and made longer where possible.
FEW_WORDS = 64
MEETING_ROWS = 4096


def lower_ascii(text: Column) -> Column:
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, capitals, capitals.lower())


def count_words(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, least_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words long and common enough.

    Words are runs of Latin letters, accented ones included; A-Z count as lower
    case. A null text has no words; repeated rows count again.
    """
    # The outer form of explode keeps Spark from searching each text again for a filter on those without words.
    words = docs.select(F.explode_outer(F.regexp_extract_all(lower_ascii(F.col(text)), F.lit(f"({LETTERS})"))).alias("word"))
    return (words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def rare_grams(words: DataFrame) -> DataFrame:
    """``word``, ``n`` and ``gram``: each word's rarest grams, one more than a changed letter can touch."""
    shortest, longest = GRAM_SIZES[0], GRAM_SIZES[-1]
    letters = F.concat(F.array(F.lit("^")), F.split("word", ""), F.array(F.lit("$")))
    starts = F.sequence(F.lit(1), F.size("letters") - shortest + 1)
    places = words.select("word", "n", letters.alias("letters")).select(
        "word", "n", F.posexplode(F.transform(starts, lambda at: F.array_join(F.slice("letters", at, longest), ""))).alias("at", "gram"))
    cuts = {size: F.left("gram", F.lit(size)) for size in GRAM_SIZES}
    common = (places.select(F.explode(F.array_distinct(F.array(*cuts.values()))).alias("cut")).groupBy("cut")
              .agg(F.count("*").alias("held")).where(F.col("held") > FEW_WORDS)).checkpoint()
    for size, cut in cuts.items():
        places = (places.withColumn("cut", cut).join(common.withColumnRenamed("held", f"held{size}"), "cut", "left").drop("cut"))
    held = F.coalesce(*[F.when(F.col(f"held{size}").isNull(), F.struct(cuts[size].alias("gram"), F.lit(0).cast("long").alias("held")))
                        for size in GRAM_SIZES], F.struct("gram", F.col(f"held{longest}").alias("held")))
    chosen = places.select("word", "n", "at", held.alias("chosen"))
    grams = chosen.groupBy("word", "n").agg(F.array_sort(F.collect_list(F.struct("at", "chosen"))).alias("grams"))

    def covering(letter: Column) -> Column:
        back = [F.coalesce((F.length(F.get("grams", letter - n)["chosen"]["gram"]) > n).cast("int"), F.lit(0)) for n in range(longest)]
        return sum(back[1:], back[0])

    touched = F.array_max(F.transform(F.sequence(F.lit(1), F.length("word")), covering))
    by_rarity = F.array_sort(F.transform("grams", lambda g: F.struct(g["chosen"]["held"].alias("held"), g["chosen"]["gram"].alias("gram"))))
    return grams.select("word", "n", F.explode(F.array_distinct(F.transform(
        F.slice(by_rarity, F.lit(1), touched + 1), lambda g: g["gram"]))).alias("gram"))


def _one_apart(words: np.ndarray, shorter: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows one letter apart: among ``words`` of equal length, then of these with ``shorter``, one letter less."""
    differ = np.zeros((len(words), len(words)), np.uint8)
    for letter in words.T:
        differ += (letter[:, None] != letter[None, :]) & (differ < 2)
    yield np.nonzero(np.triu(differ == 1))
    # One letter is left out where equal beginning and equal end together make up the shorter word.
    equal = np.zeros((len(words), len(shorter)), np.int32)
    for longer, short in ((words, shorter), (words[:, ::-1], shorter[:, ::-1])):
        run = np.ones(equal.shape, bool)
        for one, other in zip(longer.T, short.T):
            run &= one[:, None] == other[None, :]
            equal += run
    yield np.nonzero(equal >= shorter.shape[1])


def _near_words(members: pa.Array) -> pa.Array:
    """Per group of words that share a gram, the pairs that are one letter apart.

    Two words may meet in several groups, whose rows come in any order; their pair is the same in each.
    """
    rows, ends = members.flatten().field("row"), np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False))
    words = np.array(rows.field("word").to_pylist(), object)
    counts, home = rows.field("n").to_numpy(), rows.field("home").to_numpy(zero_copy_only=False)
    found = []
    for start, end in zip([0, *ends[:-1]], ends):
        own = start + np.flatnonzero(home[start:end])
        own = own[np.argsort(words[own])]
        visiting = start + np.flatnonzero(~home[start:end])
        size = len(words[own[0]])
        letters = [np.array(words[at].tolist(), f"U{n}").view(np.uint32).reshape(len(at), n)
                   for at, n in ((own, size), (visiting, size - 1))]
        found.append([{"word": words[a], "n": counts[a], "near": words[b], "near_n": counts[b]}
                      for (one, other), side in zip(_one_apart(*letters), (own, visiting)) for a, b in zip(own[one], side[other])])
    return pa.array(found, pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())])))


_near_words.__annotations__ = {"members": pa.Array, "return": pa.Array}


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) one letter apart, each in both directions: ``word, n, near, near_n``."""
    grams = rare_grams(words)
    sides = F.explode(F.array(F.struct(F.length("word").alias("length"), F.lit(True).alias("home")),
                              F.struct((F.length("word") + 1).alias("length"), F.lit(False).alias("home")))).alias("side")
    filed = grams.select("gram", "word", "n", sides).select("gram", "word", "n", "side.*")
    met = meetings(filed, ["gram", "length"], F.struct("word", "n", "home"), F.col("word"), MEETING_ROWS)
    pairs_of = arrow_udf(_near_words, "array<struct<word: string, n: bigint, near: string, near_n: bigint>>")
    pairs = (met.where(F.exists("members", lambda m: m["row"]["home"]))
             .select(F.explode(pairs_of("members")).alias("pair")).select("pair.*").distinct())
    return pairs.select(F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("pair")
    ).select("pair.*")


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each of ``words`` (``word``, ``n``: how often it occurs).

    ``form`` is the most frequent word one letter away, the first in code-point
    order among equals, if it occurs at least ``times`` as often; else null.
    ``root`` is where following forms ends, the word itself if it has none.
    Words have six letters at least, and each comes once.
    """
    words = words.checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"), F.col("near_n").alias("form_n")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = words.join(near, "word", "left").withColumn("frequent", F.col("best.form_n") >= times * F.col("n")).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("frequent"), F.col("best.form")).alias("form"),
        F.when(F.col("frequent"), F.col("best.form_n")).alias("form_n")).checkpoint()
    # A form occurs several times as often as the word, so chains are short. Each round doubles the steps taken.
    steps = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        next_steps = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = steps.join(next_steps, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                              F.col("further").isNotNull().alias("moved")).checkpoint()
        steps = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    return known.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_report(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of ``docs``."""
    return spelling_variants(count_words(docs))
