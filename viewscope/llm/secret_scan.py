"""Finds credentials in texts through an inverted index of trigrams.

Every rule is a regular expression. From its pattern follows a Boolean query over trigrams:
text that matches has to hold all trigrams of at least one clause. The corpus is indexed for the
trigrams that the rules ask for, the postings of each clause are intersected, and only the
documents left are verified with the expression itself. A rule without a mandatory trigram
scans every document. Everything runs as Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A match counts if the text of ``group`` has ``min_length`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", r"[0-9a-f]{16,}", min_length=16),
)
#: Formats that well-known services and tools issue.
SERVICE_RULES = (
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abpr]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = BASE_RULES + SERVICE_RULES

#: A pattern with more alternatives than this counts as one without mandatory text there.
ALTERNATIVES = 64
_GAP = "\n\n"
_SPANS = "array<struct<start:bigint,kind_order:int,end:bigint,kind:string>>"


def _alternatives(nodes) -> list[str]:
    """The literal texts that a pattern can stand for, with gaps where anything may come."""
    found = [""]
    for kind, value in nodes:
        if kind is op.LITERAL:
            part = [chr(value)]
        elif kind is op.AT:
            part = [""]
        elif kind is op.SUBPATTERN:
            part = _alternatives(value[-1])
        elif kind is op.BRANCH:
            part = [text for branch in value[1] for text in _alternatives(branch)]
        elif kind is op.IN and len(value) <= 8 and all(k is op.LITERAL for k, _ in value):
            part = [chr(v) for _, v in value]
        elif kind is op.MAX_REPEAT and value[0] > 0:
            part = [text + _GAP * (value[1] > 1) for text in _alternatives(value[2])]
        else:
            part = [_GAP]
        found = [a + b for a, b in product(found, part)] if len(found) * len(part) <= ALTERNATIVES else [x + _GAP for x in found]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Clauses of lower-case trigrams; a match holds all of one clause. None: no such query."""
    clauses = set()
    for text in _alternatives(_parser.parse(pattern)):
        runs = text.lower().split(_GAP)
        clauses.add(frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2)))
    if frozenset() in clauses:
        return None
    return sorted((c for c in clauses if not any(other < c for other in clauses)), key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index for the given trigrams: a row (trigram, doc_id) for each that a text holds."""
    wanted = F.array(*map(F.lit, trigrams))
    lowered = F.array(F.lower("text"))  # bound once for each document, not once for each trigram
    held = F.transform(lowered, lambda text: F.filter(wanted, lambda t: F.contains(text, t)))
    return docs.select("doc_id", F.explode(held[0]).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame | None:
    """For each doc_id the kinds whose trigram query its postings satisfy."""
    asked = [
        (rule.kind, clause, trigram, 1 << bit, (1 << len(trigrams)) - 1)
        for rule in rules
        for clause, trigrams in enumerate(trigram_query(rule.pattern) or [])
        for bit, trigram in enumerate(sorted(trigrams)[:63])
    ]
    asked = [(k, c, t, b, min(m, (1 << 63) - 1)) for k, c, t, b, m in asked]
    if not asked:
        return None
    queries = docs.sparkSession.createDataFrame(asked, "kind string, clause int, trigram string, bit long, all_bits long")
    postings = trigram_postings(docs, sorted({row[2] for row in asked}))
    return (
        postings.join(F.broadcast(queries), "trigram")  # as many rows as the rules have trigrams
        .groupBy("doc_id", "kind", "clause")
        .agg(F.bit_or("bit").alias("bits"), F.first("all_bits").alias("all_bits"))
        .where("bits = all_bits")
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _matches(rule: Rule, order: int) -> Column:
    """The spans of a rule's matches, from the lengths of what stands between and in them."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", rule.pattern, -1).alias("gap"),
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"),
    )

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        counts = F.length(part["value"]) >= rule.min_length
        return F.struct(end.alias("at"), F.when(counts, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(parts, start, step, lambda done: done["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds ``secret_spans``: start, end (exclusive, in code points) and kind of every match.

    Spans are ordered by start, then by the rules' order. Matches of one rule are leftmost and
    don't overlap; those of different rules may. Null texts have no spans. Rows with null or
    repeated doc_ids are each scanned. A column ``secret_spans`` is replaced,
    all others stay; an empty table stays empty.
    """
    docs = docs.drop("secret_spans")
    rows = docs.withColumn("text", F.coalesce("text", F.lit("")))
    indexed = candidates(rows.select("doc_id", "text"), rules)
    if indexed is None:
        texts = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce("text", F.lit("")).alias("text"), F.array().cast("array<string>").alias("kinds"))
    else:
        kept = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("row_id"), F.coalesce("text", F.lit("")).alias("text"))
        texts = kept.join(indexed, kept["row_id"].eqNullSafe(indexed["doc_id"]), "left").select("row", "text", "kinds")
    none = F.array().cast(_SPANS)
    found = []
    for order, rule in enumerate(rules):
        if trigram_query(rule.pattern) is None:
            maybe = F.col("text").rlike(rule.pattern)
        else:
            maybe = F.array_contains("kinds", rule.kind)
        found.append(F.when(maybe, _matches(rule, order)).otherwise(none))
    return texts.select("row.*", F.array_sort(F.concat(*found)).alias("secret_spans"))


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replaces the text of ``secret_spans`` by a mark, spans that overlap by one, and drops the column."""

    def step(done: Column, span: Column) -> Column:
        new = span["start"] >= done["at"]
        kept = F.substring(F.col("text"), (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(new, F.concat(done["out"], kept, F.lit(mark))).otherwise(done["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    rest = F.length("text").cast("int")
    clean = F.aggregate(
        "secret_spans", start, step, lambda done: F.concat(done["out"], F.substring(F.col("text"), (done["at"] + 1).cast("int"), rest))
    )
    return docs.withColumn("text", F.when(F.size("secret_spans") > 0, clean).otherwise(F.col("text"))).drop("secret_spans")
