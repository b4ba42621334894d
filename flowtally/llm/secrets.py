"""Finding credentials in texts with a trigram index.

Each rule is a regular expression. From its mandatory literal text a Boolean
trigram query is derived: an OR of alternatives, each an AND of trigrams. The
index lists, for every trigram that the rules ask for, the texts that contain
it; intersecting those lists leaves few candidates, and only they are searched
with the expression itself. A rule without mandatory trigrams searches every
text. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as ops, _parser

from pyspark.sql import Column, DataFrame, functions as F

from flowtally.llm.texts import free_name


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""
    kind: str
    pattern: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         least=6, group=2),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (*BASE_RULES, Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
         Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"))

MAX_ALTERNATIVES = 64


def _pieces(tokens) -> list[set[str] | None]:
    """The expression as a row of string sets, one string of each being certain; None stands for anything."""
    found: list[set[str] | None] = []
    for op, value in tokens:
        if op is ops.LITERAL:
            found.append({chr(value).lower()})
        elif op is ops.IN and len(value) <= 8 and all(kind is ops.LITERAL for kind, _ in value):
            found.append({chr(char).lower() for _, char in value})
        elif op is ops.SUBPATTERN:
            found.extend(_pieces(value[-1]))
        elif op is ops.BRANCH:
            branches = [_joined(_pieces(branch)) for branch in value[1]]
            exact = all(len(branch) == 1 and branch[0] for branch in branches)
            found.append(set().union(*(branch[0] for branch in branches)) if exact else None)
        elif op is ops.MAX_REPEAT and value[:2] == (0, 1):
            inner = _joined(_pieces(value[2]))
            found.append(inner[0] | {""} if len(inner) == 1 and inner[0] else None)
        else:
            found.append(None)
    return found


def _joined(pieces: list[set[str] | None]) -> list[set[str] | None]:
    """Neighbouring sets combined into sets of longer strings."""
    joined: list[set[str] | None] = []
    for piece in pieces:
        if piece and joined and joined[-1] and len(piece) * len(joined[-1]) <= MAX_ALTERNATIVES:
            joined[-1] = {a + b for a, b in product(joined[-1], piece)}
        else:
            joined.append(piece)
    return joined


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams: a text that matches holds all of at least one.

    An empty list means that the expression has no mandatory trigrams.
    """
    query = {frozenset()}
    for strings in _joined(_pieces(_parser.parse(pattern))):
        choices = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings or {""}}
        if all(choices) and len(choices) * len(query) <= MAX_ALTERNATIVES:
            query = {a | b for a, b in product(query, choices)}
    least = [a for a in query if not any(b < a for b in query)]
    return sorted(least, key=sorted) if all(least) else []


def _candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``text_key`` and ``kinds``: the rules whose trigram query a text answers."""
    spark = texts.sparkSession
    wanted = [(rule.kind, number, gram, len(grams)) for rule in rules
              for number, grams in enumerate(trigram_query(rule.pattern)) for gram in sorted(grams)]
    asked = spark.createDataFrame(wanted, "kind string, alternative int, gram string, n_grams int")
    grams = F.array(*[F.when(F.contains("folded", F.lit(gram)), F.lit(gram))
                      for gram in sorted({row[2] for row in wanted})])
    postings = (texts.select("text_key", F.lower("text").alias("folded"))
                .select("text_key", F.explode(F.array_compact(grams)).alias("gram")))
    return (postings.join(F.broadcast(asked), "gram")
            .groupBy("text_key", "kind", "alternative", "n_grams").agg(F.count_distinct("gram").alias("n"))
            .where("n = n_grams").groupBy("text_key").agg(F.collect_set("kind").alias("kinds")))


def _matches(text: Column, rule: Rule, order: int) -> Column:
    """Matches of one rule as (start, order, end, kind): text before each match and the match itself add up to offsets."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    nothing = F.array().cast("array<struct<start: bigint, order: int, end: bigint, kind: string>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.length(part["value"]) >= rule.least
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), nothing.alias("spans"))
    return F.when(F.rlike(text, pattern), F.aggregate(parts, start, step)["spans"]).otherwise(nothing)


def find_secrets(docs: DataFrame, text: str = "text", result: str = "secrets",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``docs`` with an array column of its secrets.

    Each secret is ``(start, order, end, kind)``: character offsets, end
    exclusive, and the place of its rule in ``rules``. Matches of one rule do
    not overlap; those of different rules may. They are sorted by start, then
    rule. A null or empty text has none. Repeated rows each get the same answer,
    and other columns pass unchanged.
    """
    key, kinds = free_name(docs, "text_key"), free_name(docs, "kinds")
    body = F.coalesce(F.col(text), F.lit(""))
    found = _candidates(docs.select(F.xxhash64(body).alias("text_key"), body.alias("text")), rules)
    found = found.select(F.col("text_key").alias(key), F.col("kinds").alias(kinds))
    spans = []
    for order, rule in enumerate(rules):
        matches = _matches(body, rule, order)
        if trigram_query(rule.pattern):
            matches = F.when(F.array_contains(kinds, rule.kind), matches)
        spans.append(matches)
    return (docs.withColumn(key, F.xxhash64(body)).join(found, key, "left")
            .withColumn(result, F.sort_array(F.flatten(F.array_compact(F.array(*spans)))))
            .select(*[F.col(f"`{name}`") for name in docs.columns], result))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark, data_dir: str) -> DataFrame:
    """Per document: the number of secrets of each basic kind, and where all secrets are."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    count = [(F.size("secrets") - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
             for rule in BASE_RULES]
    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))
    return found.select("doc_id", *count, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))


def keep_without_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Rows whose text holds no secret of any kind."""
    name = free_name(docs, "secrets")
    return find_secrets(docs, text, name).where(F.size(name) == 0).drop(name)
