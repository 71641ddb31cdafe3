"""Personal data in texts: pattern matches plus spans found by weak supervision.

Four patterns give the base spans (mail and internet addresses, payment cards,
phone numbers), each checked for plausibility. Looser patterns then propose
more candidates, such as a phone number without its country code. Whether
those are personal data is decided without hand-made labels: three labelers
vote on every candidate, base spans included. One looks at the strict pattern,
one at a gazetteer of telling endings and codes, and one at the words before
the span. Expectation-maximisation estimates how reliable each labeler is from
how often they agree, and the resulting probabilities train a logistic
classifier on the span's own features. Candidates it accepts are added; base
spans always stay.

All text work is SQL expressions on single rows. The votes are counted in one
table with a row for each combination of votes and features, 32 at most, and
only that table reaches the driver.

Positions count code points and ends are exclusive. A null text counts as
empty and has no spans. Repeated rows are searched each; an empty table gives
an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from halfstar.llm.tables import id_and_text
from halfstar.session import cut_lineage

KINDS = ["email", "ip", "card", "phone"]

# Possessive repeats (++) and the look behind keep long runs of characters from
# being searched again from each of their positions; matches stay the same.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A character without which a text has no match.
NEEDS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9][\\x20-]?[0-9]", "phone": "\\+[0-9]"}

# Looser forms: 'name (at) host dot com', and phone numbers without a country code.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}+"
             r"(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]{1,63}+){1,5}+",
    "phone": r"(?<![+0-9().-])(?<![+0-9]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9-])",
}
LOOSE_NEEDS = {"email": "[\\[(]at[\\])]", "phone": "[0-9]{3}[.-][0-9]{4}"}

# Words that announce each kind of data, and endings or codes that are typical of it.
CONTEXT = {
    "email": r"(?i)(?:e-?mail|contact|write|courriel|correo|kontakt)\W{0,3}(?:\w+\W{1,3}){0,2}$",
    "ip": r"(?i)(?:\bip|address|host|server|login)\W{0,3}(?:\w+\W{1,3}){0,2}$",
    "card": r"(?i)(?:card|visa|payment|carte|tarjeta|karte)\W{0,3}(?:\w+\W{1,3}){0,2}$",
    "phone": r"(?i)(?:phone|tel|call|mobile|fax|telefon|appel\w*)\W{0,3}(?:\w+\W{1,3}){0,2}$",
}
GAZETTEER = {
    "email": r"(?i)\b(?:com|org|net|edu|gov|info|de|fr|es|uk)$",
    "ip": r"^(?:[1-9]|[1-9][0-9]|1[0-9]{2}|2[0-4][0-9]|25[0-5])\.",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(?:\+(?:1|33|34|44|49)\b|\(?[2-9][0-9]{2}\)?)",
}
BEFORE = 40
VOTES = ["strict", "listed", "announced"]
FEATURES = ["listed", "announced", "signed", "digits"]
ROUNDS = 30


def _matches(text: Column, pattern: str, needs: str) -> Column:
    """``start, end, found`` of every match, from the gaps that splitting at the matches leaves."""
    def placed(both: Column) -> Column:
        return F.aggregate(
            both["found"], F.struct(F.lit(0).alias("n"), F.lit(0).alias("at"), F.array().cast(
                "array<struct<start:int,end:int,found:string>>").alias("spans")),
            lambda acc, m: _advance(acc, m, both["gaps"]), lambda acc: acc["spans"])

    def _advance(acc: Column, m: Column, gaps: Column) -> Column:
        start = acc["at"] + F.length(F.get(gaps, acc["n"]))
        span = F.struct(start.alias("start"), (start + F.length(m)).alias("end"), m.alias("found"))
        return F.struct((acc["n"] + 1).alias("n"), (start + F.length(m)).alias("at"),
                        F.concat(acc["spans"], F.array(span)).alias("spans"))

    both = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                    F.split(text, pattern, -1).alias("gaps"))
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    return F.when(text.rlike(needs), F.transform(F.array(both), placed)[0]).otherwise(none)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit checks the others."""
    def value(i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda a, i: a + value(i)) % 10 == 0


def _plausible(kind: str, found: Column) -> Column:
    if kind == "ip":
        # Leading zeros do not count; more than three digits are over 255 in any case.
        return F.forall(F.split(found, "\\."), lambda p: F.ltrim(p, F.lit("0")).rlike("^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    size = F.length(_digits(found))
    if kind == "card":
        return F.when(size.between(16, 19), _luhn(_digits(found))).otherwise(False)
    return size.between(8, 15) if kind == "phone" else F.lit(True)


def _described(text: Column) -> Column:
    """All candidate spans of a text, each with its votes and the classifier's features."""
    def of(number: int, kind: str, strict: bool) -> Column:
        pattern, needs = (STRICT[kind], NEEDS[kind]) if strict else (LOOSE[kind], LOOSE_NEEDS[kind])
        found = _matches(text, pattern, needs)
        if strict:
            found = F.filter(found, lambda s: _plausible(kind, s["found"]))
        return F.transform(found, lambda s: F.struct(
            F.lit(number).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            F.lit(strict).alias("strict"),
            s["found"].rlike(GAZETTEER[kind]).cast("int").alias("listed"),
            F.substring(text, F.greatest(s["start"] - BEFORE, F.lit(0)) + 1, F.least(s["start"], F.lit(BEFORE)))
            .rlike(CONTEXT[kind]).cast("int").alias("announced"),
            s["found"].rlike("[@+]").cast("int").alias("signed"),
            s["found"].rlike("[0-9]").cast("int").alias("digits")))

    return F.concat(*[of(i, k, True) for i, k in enumerate(KINDS)],
                    *[of(i, k, False) for i, k in enumerate(KINDS) if k in LOOSE])


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def estimate(patterns: list[Row]) -> tuple[list[float], list[float]]:
    """Labeler reliabilities by expectation-maximisation, and classifier weights trained on its result.

    ``patterns`` has the number ``n`` of spans for each combination of votes
    and features. Each labeler is right with some probability, whatever the
    truth; half a span of each kind is added to all counts.
    """
    right, share = [0.8, 0.7, 0.7], 0.7
    believed = [0.0] * len(patterns)
    total = sum(p["n"] for p in patterns) or 1
    for _ in range(ROUNDS):
        for k, p in enumerate(patterns):
            odds = math.log(share / (1 - share))
            for r, v in zip(right, (p[v] for v in VOTES)):
                odds += math.log(r / (1 - r)) * (1 if v else -1)
            believed[k] = _sigmoid(odds)
        share = (sum(b * p["n"] for b, p in zip(believed, patterns)) + 0.5) / (total + 1)
        for j, v in enumerate(VOTES):
            agree = sum(p["n"] * (b if p[v] else 1 - b) for b, p in zip(believed, patterns))
            # A labeler is never taken to be worse than a coin, or the two classes could swap.
            right[j] = min(max((agree + 0.5) / (total + 1), 0.55), 0.98)
    weights = [0.0] * 5
    for _ in range(40 * ROUNDS):
        slope = [0.0] * len(weights)
        for b, p in zip(believed, patterns):
            x = (1, *(p[f] for f in FEATURES))
            error = (b - _sigmoid(sum(w * v for w, v in zip(weights, x)))) * p["n"] / total
            slope = [s + error * v for s, v in zip(slope, x)]
        weights = [w + s - 1e-4 * w for w, s in zip(weights, slope)]
    return right, weights


def fit(described: DataFrame) -> list[float]:
    """Classifier weights from the ``described`` spans of all documents."""
    votes = ["strict", "listed", "announced", "signed", "digits"]
    counted = described.select(F.explode("described").alias("s")).select("s.*").groupBy(*votes).agg(F.count("*").alias("n"))
    return estimate(counted.collect())[1]


def _accepted(described: Column, weights: list[float]) -> Column:
    """``kind, start, end, strict`` of the base spans and those the classifier adds, by kind, then start."""
    def holds(s: Column) -> Column:
        return sum((s[f] * w for f, w in zip(FEATURES, weights[1:])), F.lit(weights[0])) > 0

    kept = F.filter(described, lambda s: s["strict"] | holds(s))
    return F.array_sort(F.transform(kept, lambda s: F.struct(s["kind"], s["start"], s["end"], s["strict"])))


def find(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` of every document; a span has its kind's place in ``KINDS``, start, end, and whether it is a base span."""
    texts = id_and_text(docs)
    described = cut_lineage(texts.select("doc_id", _described(F.col("text")).alias("described")), "personal-data")
    return described.select("doc_id", _accepted(F.col("described"), fit(described)).alias("spans"))


def _masked(text: Column, spans: Column) -> Column:
    def step(acc: Column, s: Column) -> Column:
        before = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        name = F.get(F.array(*[F.lit(f"<{k}>") for k in KINDS]), s["kind"])
        return F.struct(F.when(s["start"] >= acc["at"], F.concat(acc["parts"], F.array(before, name)))
                        .otherwise(acc["parts"]).alias("parts"), F.greatest(acc["at"], s["end"]).alias("at"))

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    return F.aggregate(by_start, F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at")), step,
                       lambda acc: F.concat(F.array_join(acc["parts"], ""),
                                            F.substring(text, acc["at"] + 1, F.length(text))))


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with each span replaced by its kind in angle brackets, and ``n_chars`` brought up to date.

    Of overlapping spans the first names the kind, and all they cover goes. A null text stays null.
    """
    described = cut_lineage(id_and_text(docs).select(_described(F.col("text")).alias("described")), "personal-data")
    weights = fit(described)
    # The row travels in one column, so that no name of its own can clash.
    found = docs.select(F.struct("*").alias("row"), F.col("text")).withColumn("described", _described(F.col("text")))
    found = found.withColumn("spans", _accepted(F.col("described"), weights))
    found = found.withColumn("text", F.when(F.size("spans") > 0, _masked(F.col("text"), F.col("spans"))).otherwise(F.col("text")))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
