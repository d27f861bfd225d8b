"""Find personal data in texts: four strict forms, and looser ones that learned labelers confirm.

Every match of a strict form counts if its numbers are valid. Looser matches are
candidates only. Three labelers vote on all matches: one checks numbers, one
knows common endings and prefixes, one reads the words before the match. From
how their votes agree, expectation-maximisation estimates how far each can be
trusted, without any labelled text. The resulting chances train a classifier on
each match's written form, votes and words before it, which has the last word on the
candidates.

Texts are read by Spark's own functions alone. Places are found from the lengths
of matches and of what lies between them.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.llm.tables import documents, free_name, row_key
from tracefold.sources.tables import stored

KINDS = ("email", "ip", "card", "phone")
CONTACT = "contact"

#: Possessive forms and look-behinds keep the time linear in long runs and leave the matches as they are.
_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Addresses with "at" and "dot" spelled out, and numbers of ten digits in the usual groups.
    CONTACT: rf"(?<!{_LOCAL}){_LOCAL}{{1,64}}+ ?[(\[]at[)\]] ?{_LABEL}{{1,63}}+(?: ?(?:\.|[(\[]dot[)\]]) ?{_LABEL}{{1,63}}+)++|(?<![0-9+(-])\(?[0-9]{{3}}\)?[ .-][0-9]{{3}}[ .-][0-9]{{4}}(?![0-9-])",
}

#: Endings of common mail domains, first digits of payment cards, calling codes of large countries, and first parts of addresses that no host on the internet has.
DOMAINS = "com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|ch|at|nl|us"
CARDS = "4|5[1-5]|2[2-7]|3[47]|6011|65|35|36"
CALLING_CODES = r"\+(1|7|2[07]|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
RESERVED = r"(0|10|127|22[4-9]|23[0-9]|24[0-9]|25[0-5])\."
#: Words that come before personal data, and words that come before other numbers.
CUES = r"(?i)\b(e-?mails?|mail|contact|write|tel|phone|call|mobile|fax|reach|card|visa|pay|ip|host|address|adresse|correo|courriel|telefon|teléfono|téléphone|llame|appelez)\b"
OTHER_CUES = r"(?i)\b(version|v|release|isbn|issn|order|serial|invoice|license|licence|section|figure|table|page|id|no|nr)\b[\s:.#]*$"
CONTEXT = 30
#: Places for hashed features of the classifier.
FEATURES = 1 << 14


def matches(text: Column, kind: str) -> Column:
    """array<struct<kind, start, end, value, before>> of all matches of a pattern, in order; `before` ends where the match starts."""
    pattern = PATTERNS[kind]
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The last gap has no match after it.
    both = F.slice(F.arrays_zip(between.alias("gap"), found.alias("value")), F.lit(1), F.size(found))
    last = lambda ends: F.coalesce(F.try_element_at(ends, F.lit(-1)), F.lit(0))
    ends = F.aggregate(both, F.array().cast("array<int>"), lambda ends, x: F.concat(ends, F.array(last(ends) + F.char_length(x["gap"]) + F.char_length(x["value"]))))

    def span(x: Column) -> Column:
        start = x["end"] - F.char_length(x["x"]["value"])
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), x["end"].alias("end"), x["x"]["value"].alias("value"), F.right(x["x"]["gap"], F.lit(CONTEXT)).alias("before"))

    return F.transform(F.arrays_zip(both.alias("x"), ends.alias("end")), span)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def valid(span: Column) -> Column:
    """Whether the numbers of a strict match can be real: parts of an address, a card's check digit, a phone number's length."""
    kind, value = span["kind"], span["value"]
    number = digits(value)
    return (
        F.when(kind == "ip", F.forall(F.split(value, r"\."), lambda x: F.coalesce(x.try_cast("long") <= 255, F.lit(False))))
        .when(kind == "card", F.char_length(number).between(13, 19) & F.call_function("luhn_check", number))
        .when(kind == "phone", F.char_length(number).between(9, 15))
        .otherwise(kind == "email")
    )


def find_matches(docs: DataFrame) -> DataFrame:
    """(doc_id, base, others): valid strict matches by kind and place, and all other matches that may be personal data."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", *(F.when(text.rlike(need), matches(text, k)).otherwise(F.array()).alias(k) for k, need in (("email", "@"), ("ip", r"[0-9]\.[0-9]"), ("card", "[0-9]{2}|[0-9][ -][0-9]"), ("phone", r"\+[0-9]"), (CONTACT, r"[(\[]at[)\]]|[0-9]{3}[ .-][0-9]{4}"))))
    strict = F.concat(*KINDS)
    found = found.select("doc_id", F.filter(strict, valid).alias("base"), F.filter(strict, lambda x: ~valid(x) & (F.char_length(digits(x["value"])) >= 9)).alias("failed"), CONTACT)
    apart = lambda x: ~F.exists("base", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"]))
    return found.select("doc_id", "base", F.concat("failed", F.filter(CONTACT, apart)).alias("others"))


def votes(span: Column) -> list[Column]:
    """Votes of the three labelers on a match: 1 for personal data, 0 against, null for none."""
    kind, value, before = span["kind"], span["value"], span["before"]
    known = (
        F.when((kind == "email") | value.rlike("[A-Za-z]"), value.rlike(rf"(?i)[.)\] ]({DOMAINS})$"))
        .when(kind == "ip", ~value.rlike(f"^{RESERVED}"))
        .when(kind == "card", digits(value).rlike(f"^({CARDS})"))
        .when(kind == "phone", value.rlike(f"^{CALLING_CODES}"))
        .otherwise(~digits(value).rlike("^[01]"))
    )
    return [
        F.when(kind != CONTACT, valid(span)).cast("int"),
        known.cast("int"),
        F.when(before.rlike(OTHER_CUES), 0).when(before.rlike(CUES), 1),
    ]


def reliabilities(patterns: list[tuple[tuple[int | None, ...], int]], rounds: int = 50) -> dict[tuple[int | None, ...], float]:
    """Chance that a match with each pattern of votes is personal data, by expectation-maximisation over the patterns' counts.

    Labelers are taken to err on their own: each votes 1 with one chance on personal data and with another on the rest.
    """
    if not patterns:
        return {}
    n = len(patterns[0][0])
    prior, right, wrong = 0.5, [0.8] * n, [0.3] * n
    for _ in range(rounds):
        chance = {}
        for vote, _n in patterns:
            odds = math.log(prior / (1 - prior))
            for v, r, w in zip(vote, right, wrong):
                odds += 0 if v is None else math.log(r / w) if v else math.log((1 - r) / (1 - w))
            chance[vote] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        # One vote of each kind is added, so that no chance becomes 0 or 1.
        total = sum(c for _, c in patterns)
        prior = (1 + sum(chance[v] * c for v, c in patterns)) / (2 + total)
        for i in range(n):
            cast = [(v[i], chance[v], c) for v, c in patterns if v[i] is not None]
            right[i] = (1 + sum(v * q * c for v, q, c in cast)) / (2 + sum(q * c for _, q, c in cast))
            wrong[i] = (1 + sum(v * (1 - q) * c for v, q, c in cast)) / (2 + sum((1 - q) * c for _, q, c in cast))
    return chance


def features() -> Column:
    """What the classifier sees of a match: its written form, each labeler's vote, and the two words before it."""
    vote = lambda v, i: F.concat_ws(" ", F.lit("vote"), i, F.coalesce(v.cast("string"), F.lit("none")))
    words = F.filter(F.split(F.lower(F.regexp_replace("span.before", "[0-9]+", "9")), r"[^\p{L}9]+"), lambda w: w != "")
    before = F.transform(F.reverse(words), lambda w, i: F.concat_ws(" ", F.lit("before"), i, w))
    return F.concat(F.array(F.concat_ws(" ", F.lit("form"), "form")), F.transform("votes", vote), F.slice(before, 1, 2))


def classified(candidates: DataFrame, voted: DataFrame, chances: dict[tuple[int | None, ...], float]) -> DataFrame:
    """Those `candidates` that a logistic regression takes for personal data.

    It learns from all matches in `voted`. Each counts as personal data and as other
    data at once, weighted by the labelers' joint chance.
    """
    chance = F.lit(0.5)
    for vote, p in chances.items():
        same = F.lit(True)
        for i, v in enumerate(vote):
            same &= F.col("votes")[i].eqNullSafe(F.lit(v))
        chance = F.when(same, p).otherwise(chance)
    # Equal matches are one row, so training grows with the number of different ones.
    alike = voted.groupBy("features", "votes").count().withColumn("chance", chance)
    both = F.inline(F.array(F.struct(F.lit(1.0).alias("label"), (F.col("count") * F.col("chance")).alias("weight")), F.struct(F.lit(0.0).alias("label"), (F.col("count") * (1 - F.col("chance"))).alias("weight"))))
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="features", outputCol="hashed")
    learner = LogisticRegression(featuresCol="hashed", weightCol="weight", regParam=1e-4, maxIter=30, standardization=False)
    model = learner.fit(hashed.transform(stored(alike.select("features", both), "labelled-matches")))
    return model.transform(hashed.transform(candidates)).where("prediction = 1")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, added) for every row of `docs` (doc_id, text); both arrays of structs with kind, start and end.

    base has the valid strict matches by kind and start, added those candidates
    that the classifier takes for personal data, as kind "contact". Places count
    characters; end is the one after the last. A null text has none. doc_id must be unique or its rows equal.
    """
    found = stored(find_matches(docs), "matches")
    spans = found.select("doc_id", F.explode(F.concat("base", "others")).alias("span"))
    form = F.regexp_replace(F.regexp_replace(F.col("span.value"), "[0-9]+", "9"), "[A-Za-z]+", "a")
    voted = spans.select("doc_id", "span", F.concat_ws(" ", "span.kind", F.left(form, F.lit(20))).alias("form"), F.array(*votes(F.col("span"))).alias("votes"))
    voted = voted.withColumn("features", features())
    counted = [(tuple(r["votes"]), r["count"]) for r in voted.groupBy("votes").count().orderBy("votes").collect()]
    accepted = voted.where(F.col("span.kind") == CONTACT)
    accepted = classified(accepted, voted, reliabilities(counted)) if counted else accepted
    accepted = accepted.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("span.kind", "span.start", "span.end"))).alias("added"))
    short = lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))
    return found.select("doc_id", F.transform("base", short).alias("base")).join(accepted, "doc_id", "left").withColumn("added", F.coalesce("added", F.array().cast("array<struct<kind:string,start:int,end:int>>")))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with every piece of personal data replaced by its kind in angle brackets; n_chars, if there, follows the text."""
    key, spans = free_name(docs, "masked_id"), free_name(docs, "spans")
    found = find_personal_data(docs.select(row_key().alias("doc_id"), "text"))
    by_place = lambda a, b: F.coalesce(F.nullif(a["start"] - b["start"], F.lit(0)), b["end"] - a["end"])
    found = found.select(F.col("doc_id").alias(key), F.array_sort(F.concat("base", "added"), by_place).alias(spans)).where(F.size(spans) > 0).dropDuplicates([key])
    piece = lambda a, b: F.substring("text", a + 1, b - a)

    def add(done: Column, x: Column) -> Column:
        # A span that begins inside the one before it only moves the end.
        tag = F.concat(piece(done["end"], x["start"]), F.lit("<"), x["kind"], F.lit(">"))
        return F.struct(F.concat(done["text"], F.when(x["start"] >= done["end"], tag).otherwise("")).alias("text"), F.greatest(done["end"], x["end"]).alias("end"))

    cleaned = F.aggregate(spans, F.struct(F.lit("").alias("text"), F.lit(0).alias("end")), add, lambda done: F.concat(done["text"], piece(done["end"], F.char_length("text"))))
    joined = docs.join(found, row_key() == F.col(key), "left").withColumn("text", F.when(F.col(spans).isNotNull(), cleaned).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col(spans).isNotNull(), F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return joined.select(*docs.columns)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of personal data in every document."""
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(documents(spark, folder)).select(
        "doc_id", *map(count, KINDS), F.sha2(written(F.col("base")).cast("binary"), 256).alias("base_sha256"), written(F.concat("base", "added")).alias("spans")
    )
