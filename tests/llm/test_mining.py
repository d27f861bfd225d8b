"""Phrases, source differences and closest vectors against plain Python versions over the same rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from math import floor

import numpy as np
import pytest
from corpus_rows import documents

from tracefold.llm import phrases, source_audit, top_products
from tracefold.llm.perfect_hash import PerfectHash, build

SCHEMA = "doc_id long, text string, lang string, source string, w string, key long"


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def rows(n: int = 900) -> list[tuple]:
    """Made-up texts with common phrases, odd spaces and marks, nulls, and one source with a third of all rows."""
    rng = random.Random(5)
    vocabulary = ["a", "B", "cé", "É", "dd", "x-y", "9", "日本", "ef", "g"]
    fixed = ["one two Three", "one two three four", "In order to", "a a a a a"]
    out = []
    for i in range(n):
        words = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(vocabulary) for _ in range(rng.randint(0, 40))]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","]) for w in words)
        out.append((i, text, rng.choice(["en", "en", "de", None]), "hot" if i % 3 == 0 else rng.choice(["s1", "s2", "ü", None]), "extra", 7))
    late = "quite rare words stay together"
    out += [(n, f"{late}. " * 40, "fr", "s1", None, None), (n + 1, None, "fr", "s9", None, None), (n + 1, "", "xx", "only", None, None), (None, "one two three", "en", "s1", None, None)]
    return out


def plain_phrases(data: list[tuple], support: int, most: int) -> set[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in data:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        scored = []
        for p, a in candidates.items():
            holds = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if not any(len(q) > len(p) and 100 * b >= 80 * a and holds(q) for q, b in candidates.items()):
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out |= {(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most])}
    return out


@pytest.mark.parametrize("parts, most", [(8, 2000), (100_000, 20)])
def test_collocations_equal_a_full_count_whatever_the_sample_proposes(spark, monkeypatch, parts, most):
    data = rows()
    frequent = phrases.frequent_phrases
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *a: frequent(*a, parts=parts))
    got = phrases.collocations(spark.createDataFrame(data, SCHEMA).repartition(5), most=most)
    want = plain_phrases(data, 30, most)
    assert len(want) > 40 and {tuple(r) for r in got.collect()} == want


def plain_divergence(data: list[tuple], least: int, top: int) -> set[tuple]:
    terms = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))) for _, text, lang, source, *_ in data]
    having, groups = defaultdict(Counter), defaultdict(Counter)
    for lang, source, found in terms:
        having[lang].update(set(found))
        groups[lang, source].update(found)
        groups[lang, None].update(found)
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in having[lang].items() if n >= least]
        own = {s: c for (x, s), c in groups.items() if x == lang}
        share = {s: {t: 1 + floor(Fraction(10**9 * (c[t] + 2), sum(c[k] for k in kept) + 2 * len(kept))) for t in kept} for s, c in own.items()}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for s in own:
            if s is not None:
                pairs = sorted((-sum(f(share[s][t], share[o][t]) for t in kept), o.encode()) for o in own if o not in (None, s))
                above = sorted((-f(share[s][t], share[None][t]), t.encode()) for t in kept if own[s][t] and share[s][t] > share[None][t])[:top]
                out |= {(lang, s, part, o.decode(), -v, i + 1) for part, some in (("pair", pairs), ("term", above)) for i, (v, o) in enumerate(some)}
    return out


@pytest.mark.parametrize("shard, at_once", [(1 << 16, 64), (3, 2)])
def test_source_divergence_equals_a_plain_count(spark, monkeypatch, shard, at_once):
    monkeypatch.setattr(source_audit, "SHARD_TERMS", shard)
    monkeypatch.setattr(source_audit, "SHARDS_AT_ONCE", at_once)
    monkeypatch.setattr(source_audit, "PART_SHARES", 16 if at_once == 2 else 1 << 18)
    data = rows()
    got = source_audit.source_divergence(spark.createDataFrame(data, SCHEMA).repartition(5)).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_divergence(data, 10, 10)


def test_phrases_are_counted_in_short_batches(spark, monkeypatch):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, during, stored = spark.conf.get(name), [], phrases.stored

    def recorded(df, job):
        if job != "candidates":
            during.append(int(spark.conf.get(name)))
        return stored(df, job)

    monkeypatch.setattr(phrases, "stored", recorded)
    phrases.collocations(spark.createDataFrame(rows(50), SCHEMA))
    assert len(during) >= 3 and max(during) <= 1000
    assert spark.conf.get(name) == before


def test_mining_an_empty_table(spark):
    assert phrases.collocations(documents(spark, [])).count() == 0
    assert source_audit.source_divergence(documents(spark, [])).count() == 0


def test_perfect_hash_is_minimal_and_knows_its_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000, np.uint64))
    known = PerfectHash(build(keys[::2]), keys[::2])
    assert sorted(known.places(keys[::2])) == list(range(len(keys[::2])))
    assert (known.places(keys[1::2]) == -1).all()
    with pytest.raises(ValueError):
        build(np.array([5, 5], np.uint64))


def test_top_products_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BLOCK", 40)
    monkeypatch.setattr(top_products, "QUERY_BLOCK", 20)
    monkeypatch.setattr(top_products, "STRIPE", 7)
    rng = np.random.default_rng(4)
    vectors = [rng.normal(size=10).round(2).tolist() for _ in range(150)]
    # A third of all rows are equal, so most queries have ties.
    vectors += [vectors[3]] * 80 + [None, [], [float("inf")] * 10, [None] * 10, [1.0, 2.0], [-1.0, 0.5], [0.0] * 10, [1e12] + [0.0] * 9]
    data = [(i, v, "x") for i, v in enumerate(vectors)] + [(None, vectors[0], "x"), (4, [9.0] * 10, "y")]
    data[4] = (4, [-9.0] * 10, "x")
    found = top_products.top_products(spark.createDataFrame(data, "vec_id long, embedding array<double>, score string"), top_products.F.col("vec_id") % 5 == 0)
    usable = {i: [floor(256 * x) for x in v] for i, v, _ in data[:-2] if v and None not in v and np.isfinite(v).all()}
    want = set()
    for i, v in usable.items():
        if i % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in usable.items() if j != i and len(w) == len(v))
            want |= {(i, n + 1, j, -s) for n, (s, j) in enumerate(scores[:5])}
    assert {tuple(r) for r in found.collect()} == want
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    assert top_products.top_products(found.sparkSession.createDataFrame([], "vec_id long, embedding array<float>"), top_products.F.col("vec_id") % 5 == 0).count() == 0
