"""Personal data in texts, found by weak supervision and without Python on the data path.

Patterns propose spans.  Labelers that know nothing of each other vote on every span:
its form (checksums, ranges), gazetteers (number plans, issuers, domains), the
words before it, and how it is set off from its surroundings.  Nobody has marked
any text, so expectation-maximisation estimates from the votes alone how reliable each
labeler is and how likely each span is personal data.  A logistic span classifier
is then trained on these likelihoods, which also uses what no labeler votes on.

Spans that pass the strict checks of their kind are always reported; the classifier
decides on the rest (``account``: long numbers without a valid card checksum,
``secret``: access tokens).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.llm.store import documents, saved

#: Patterns of proposed spans.  Possessive repeats and look-behinds keep them linear on long runs.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{20,}+",
}
#: A character without which a text has no span of the kind.
NEEDED = {"email": "@", "phone": "+", "ip": "."}
KINDS = ["email", "ip", "card", "phone", "account", "secret"]
STRICT = KINDS[:4]

#: Words before a span that speak for and against personal data.
FOR = "mail|contact|phone|tel|fax|call|card|visa|iban|account|konto|compte|cuenta|address|host|token|secret|password|key"
AGAINST = "version|isbn|issn|order|invoice|page|total|build"
VOTERS = ["form", "gazetteer", "context", "setting"]
CONTEXT = 40
#: Rounds of expectation-maximisation and of training the classifier.
EM_ROUNDS, FIT_ROUNDS = 50, 400


def proposals(text: Column, kind: str) -> tuple[Column, Column]:
    """Matches of a kind's pattern and the texts between them (null without a match)."""
    pattern = F.lit(PATTERNS[kind])
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    if kind in NEEDED:
        found = F.when(F.contains(text, F.lit(NEEDED[kind])), found).otherwise(F.array().cast("array<string>"))
    return found, F.split(text, pattern, -1)


def with_places(found: Column, between: Column) -> Column:
    """Structs ``start``, ``value``, ``left`` and ``right`` of all matches, in text order; characters count."""
    item = "array<struct<start:long,value:string,left:string,right:string>>"
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(item).alias("spans"))

    def step(acc: Column, i: Column) -> Column:
        value, before = F.get(found, i), F.get(between, i)
        begin = acc["at"] + F.length(before)
        span = F.struct(begin.cast("long").alias("start"), value.alias("value"),
                        F.lower(F.right(before, F.lit(CONTEXT))).alias("left"),
                        F.left(F.get(between, i + 1), F.lit(1)).alias("right"))
        return F.struct((begin + F.length(value)).cast("long").alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    walked = F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, step, lambda acc: acc["spans"])
    return F.when(F.size(found) > 0, walked).otherwise(F.array().cast(item))


def _vote(*cases: tuple[Column, int]) -> Column:
    return reduce(lambda rest, case: F.when(case[0], case[1]).otherwise(rest), reversed(cases), F.lit(0)).cast("int")


def judge(kind: str) -> Callable[[Column], Column]:
    """Turns a proposed span into one with its final kind, strict check, votes and further features."""
    return lambda span: judged(span, kind)


def judged(span: Column, kind: str) -> Column:
    value, digits = span["value"], F.regexp_replace(span["value"], "[^0-9]", "")
    n_digits = F.length(digits)
    name, rank = F.lit(kind), F.lit(KINDS.index(kind))
    issuer = digits.rlike("^(4|5[1-5]|2[2-7]|3[47]|35|6011|65)")
    if kind == "email":
        strict = F.lit(True)
        form = F.lit(1)
        gazetteer = _vote((F.lower(value).rlike(r"\.(com|org|net|edu|gov|info|io|eu|de|fr|es|it|uk|us|ch|at)$"), 1))
    elif kind == "ip":
        strict = value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.|$)){4}$")
        form = _vote((strict, 1), (F.lit(True), -1))
        gazetteer = _vote((value.rlike(r"^(0|10|127|255|192\.168|169\.254)\."), -1))
    elif kind == "card":
        strict = n_digits.between(14, 19) & F.call_function("luhn_check", digits)
        name = F.when(strict, "card").otherwise("account")
        rank = F.when(strict, KINDS.index("card")).otherwise(KINDS.index("account"))
        form = _vote((strict, 1), (~n_digits.between(12, 19), -1))
        gazetteer = _vote((issuer, 1))
    elif kind == "phone":
        strict = n_digits.between(10, 15)
        form = _vote((strict, 1), (F.lit(True), -1))
        gazetteer = _vote((digits.startswith("0"), -1), (F.lit(True), 1))
    else:
        strict = F.lit(False)
        form = _vote((value.rlike("^([0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64})$"), 1), (~value.rlike("[A-Za-z]"), -1))
        gazetteer = _vote((value.rlike("^(gh[pousr]_|sk-|AKIA|xox[abp]-)"), 1))
    context = _vote((span["left"].rlike(rf"\b({AGAINST})\b"), -1), (span["left"].rlike(rf"({FOR})"), 1))
    glued = span["left"].rlike(r"[\p{L}\p{N}]$") | F.coalesce(span["right"], F.lit("")).rlike(r"^[\p{L}\p{N}]")
    return F.struct(
        span["start"].alias("start"), rank.cast("int").alias("rank"), (span["start"] + F.length(value)).alias("end"),
        name.alias("kind"), F.coalesce(strict, F.lit(False)).alias("strict"), form.cast("int").alias("form"),
        gazetteer.alias("gazetteer"), context.alias("context"), _vote((glued, -1), (F.lit(True), 1)).alias("setting"),
        F.least(F.floor(F.length(value) / 8), F.lit(4)).cast("int").alias("size"),
        F.least(F.floor(F.size(F.array_distinct(F.split(F.left(value, F.lit(64)), ""))) / 4), F.lit(4)).cast("int").alias("variety"))


def proposed_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, all judged proposals of each whole text by start and kind."""
    text = F.coalesce("text", F.lit(""))
    step = docs.select("doc_id", text.alias("text"))
    step = step.select("doc_id", "text", *(proposals(F.col("text"), k)[0].alias(k) for k in PATTERNS))
    step = step.select("doc_id", *PATTERNS, *(
        F.when(F.size(k) > 0, proposals(F.col("text"), k)[1]).alias(f"{k}_between") for k in PATTERNS))
    step = step.select("doc_id", *(with_places(F.col(k), F.col(f"{k}_between")).alias(k) for k in PATTERNS))
    every = F.concat(*(F.transform(k, judge(k)) for k in PATTERNS))
    plausible = F.filter(every, lambda s: s["strict"] | (s["kind"].isin("account", "secret") & (s["form"] >= 0)))
    return step.select("doc_id", F.array_sort(plausible).alias("spans"))


def reliabilities(patterns: list[dict]) -> list[float]:
    """Likelihood that spans of each vote pattern are personal data, by expectation-maximisation.

    ``patterns`` hold ``kind``, one vote (-1, 0, 1) per labeler and the number ``n`` of spans.
    Each labeler has its own chance of each vote on personal data and on anything
    else; the first guess is the majority's.
    """
    belief = [1 / (1 + math.exp(-sum(p[v] for v in VOTERS))) for p in patterns]
    for _ in range(EM_ROUNDS):
        chance = {}
        for side in (0, 1):
            weight = [p["n"] * (b if side else 1 - b) for p, b in zip(patterns, belief)]
            total = sum(weight)
            for voter in VOTERS:
                for vote in (-1, 0, 1):
                    agreed = sum(w for w, p in zip(weight, patterns) if p[voter] == vote)
                    chance[side, voter, vote] = (agreed + 1 + (vote == 2 * side - 1)) / (total + 4)
            for kind in KINDS:
                chance[side, kind] = sum(w for w, p in zip(weight, patterns) if p["kind"] == kind) + 1
        belief = []
        for p in patterns:
            odds = math.log(chance[1, p["kind"]] / chance[0, p["kind"]]) + sum(
                math.log(chance[1, v, p[v]] / chance[0, v, p[v]]) for v in VOTERS)
            belief.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
    return belief


def train_classifier(patterns: list[dict], belief: list[float]) -> dict[tuple[str, object], float]:
    """Weights of a logistic classifier of spans, fitted to the likelihoods of their vote patterns.

    A weight belongs to a feature and its value; spans add up the weights of their values.
    """
    names = ["kind", *VOTERS, "size", "variety"]
    weights = {(name, p[name]): 0.0 for p in patterns for name in names}
    total = sum(p["n"] for p in patterns) or 1
    for _ in range(FIT_ROUNDS):
        slope = dict.fromkeys(weights, 0.0)
        for p, b in zip(patterns, belief):
            keys = [(name, p[name]) for name in names]
            error = p["n"] / total * (b - 1 / (1 + math.exp(-sum(weights[k] for k in keys))))
            for k in keys:
                slope[k] += error
        weights = {k: w + 2.0 * (slope[k] - 1e-4 * w) for k, w in weights.items()}
    return weights


def of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in the whole text of every row of ``docs`` (``doc_id``, ``text``).

    Returns the number of strictly checked spans of each kind, ``base_sha256`` over them
    as ``kind:start:end`` (characters, end exclusive, by start and kind), and ``spans``, all spans
    reported, written the same way.  Null and empty texts have none.
    """
    proposed = saved(proposed_spans(docs), "pii")
    names = ["kind", *VOTERS, "size", "variety"]
    patterns = [row.asDict() for row in proposed.select(F.explode("spans").alias("s")).groupBy(
        *(F.col(f"s.{x}").alias(x) for x in names)).agg(F.count("*").alias("n")).collect()]  # few values, few patterns
    weights = train_classifier(patterns, reliabilities(patterns))

    def likely(span: Column) -> Column:
        parts = [F.when(span[name] == value, w).otherwise(0.0) for (name, value), w in sorted(weights.items(), key=str)]
        return reduce(lambda a, b: a + b, parts, F.lit(0.0)) >= 0

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kept = proposed.select("doc_id", F.filter("spans", lambda s: s["strict"]).alias("base"),
                           F.filter("spans", lambda s: s["strict"] | likely(s)).alias("every"))
    counts = [F.size(F.filter("base", of_kind(k))).cast("long").alias(f"n_{k}") for k in STRICT]
    return kept.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                       written(F.col("every")).alias("spans"))


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(documents(spark, data_dir))
