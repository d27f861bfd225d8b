"""The language model, toxicity, quality sample, source mix, personal data and the whole pipeline."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from corpus_rows import by_id, documents, sentence, texts
from table_checks import sf_folder

from tracefold.llm import ngram_model, personal_data, quality_sample, source_mix, toxicity
from tracefold.llm.crf import Field, marginals


@pytest.mark.parametrize("before", ["a", "h", "unseen"])
def test_chances_of_all_next_tokens_sum_to_one(spark, before):
    rng = random.Random(1)
    rows = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(0, 30))) for _ in range(60)]
    model = ngram_model.train(documents(spark, rows))
    following = [f"{before} {w}" for w in "abcdefgh"] + [f"{before} new", before]
    assert sum(ngram_model.token_scores(model, ngram_model.tokens(pa.array([t]))[0])[2][1] for t in following) == pytest.approx(1, abs=1e-5)


def test_scores_of_odd_texts_are_whole(spark):
    docs = documents(spark)
    got = by_id(ngram_model.score(docs, ngram_model.train(docs)))
    assert len(got) == len(texts()) and got[0].n_tokens == 1
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in got.values())
    empty = ngram_model.train(documents(spark, []))
    assert all(np.isfinite([r.score, r.base_score]).all() and r.n_known == 0 for r in ngram_model.score(docs, empty).collect())


def test_marginals_equal_a_sum_over_all_tags():
    rng = np.random.default_rng(0)
    field, scores = Field(np.zeros(1), rng.normal(size=(2, 2)), rng.normal(size=2)), rng.normal(size=(1, 4))
    total, ones = 0.0, np.zeros(3)
    for n in range(8):
        tags = [n >> i & 1 for i in range(3)]
        weight = np.exp(field.first[tags[0]] + sum(field.steps[a, b] for a, b in zip(tags, tags[1:])) + scores[0, :3] @ tags)
        total, ones = total + weight, ones + weight * np.array(tags)
    assert marginals(field, scores, np.array([[True, True, True, False]]))[0][0] == pytest.approx([*ones / total, 0])


def test_toxicity_finds_held_out_documents(spark):
    docs, labels = (spark.read.parquet(f"{sf_folder('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    found = toxicity.score_toxicity(docs, toxicity.learned(docs, labels)).join(labels, "doc_id").where(ngram_model.held_out("doc_id", 5)).toPandas()
    assert ((found["score"] >= 0.5) == (found["toxic"] == 1)).mean() > 0.97


def test_toxic_words_that_the_sample_lacks_are_found(spark):
    # Made-up words stand for toxic ones, each in 5% of the toxic documents.
    rng, rare = random.Random(4), [f"{a}{b}zzk" for a in "fghjk" for b in "lmop"]
    rows = [f"{sentence(rng, 10)} {rare[i // 2 % 20]} {sentence(rng, 10)}" if i % 2 else sentence(rng, 21) for i in range(800)]
    labels = spark.createDataFrame([(3 * i, i % 2) for i in range(800)], "doc_id long, toxic int")
    got = by_id(toxicity.score_toxicity(documents(spark, rows), toxicity.train(documents(spark, rows), labels, most=40)))
    assert np.mean([(got[3 * i].score >= 0.5) == i % 2 for i in range(800)]) > 0.95


def test_toxicity_is_learned_from_few_texts_at_once(spark, monkeypatch):
    # A made-up word stands for a toxic one.
    rng = random.Random(6)
    docs = documents(spark, [f"{sentence(rng, 30)} {'grumfle ' * (i % 2)}{sentence(rng, 30)}" for i in range(200)])
    labels = spark.createDataFrame([(3 * i, i % 2) for i in range(200)], "doc_id long, toxic int")
    whole = toxicity.train(docs, labels)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, rows, sizes, stored, words = spark.conf.get(name), [], [], toxicity.stored, toxicity.words
    monkeypatch.setattr(toxicity, "SLICE_BYTES", 2000)
    monkeypatch.setattr(toxicity, "stored", lambda df, job: rows.append(int(spark.conf.get(name))) or stored(df, job))
    monkeypatch.setattr(toxicity, "words", lambda texts, **how: sizes.append(sum(len(t.encode()) for t in texts.to_pylist())) or words(texts, **how))
    sliced = toxicity.train(docs, labels)
    assert sizes and max(sizes) <= 2000
    assert rows and max(rows) <= 1000 and spark.conf.get(name) == before
    assert len(whole.listed) and (sliced.listed == whole.listed).all() and (sliced.field.weights == whole.field.weights).all()
    assert np.allclose(sliced.document, whole.document)


def test_toxicity_of_odd_texts(spark):
    labels = spark.createDataFrame([(0, 0)], "doc_id long, toxic int")
    got = by_id(toxicity.score_toxicity(documents(spark), toxicity.train(documents(spark), labels)))
    assert len(got) == len(texts()) and all(0 <= r.score < 0.5 for r in got.values())


def test_quality_sample_keeps_its_share(spark):
    rng = random.Random(5)
    rows = [sentence(rng, 50) if i % 2 else sentence(rng, 50).replace(" ", " ## ") for i in range(200)] + [None, ""]
    labels = spark.createDataFrame([(3 * i, i % 2) for i in range(100)], "doc_id long, quality int")
    got = by_id(quality_sample.resample(documents(spark, rows), labels))
    assert sum(r.kept for r in got.values()) == round(0.5 * len(rows))
    assert sum(got[3 * i].kept for i in range(1, 200, 2)) >= 95


def test_highest_value_of_many_ranges(spark):
    values = spark.range(5000).selectExpr("id", "pow(id % 1000, 3) v")
    bound, rest = quality_sample.highest(values, "v", 1234, small=10)
    assert values.where(f"v > {bound}").count() + rest == 1234


def test_apportionment_gives_each_seat_to_the_highest_quotient():
    for weights in ([53, 24, 23], [1, 1, 1], [100, 1, 1, 0], [7.5, 2.5]):
        seats = np.zeros(len(weights), int)
        for n in range(40):
            assert source_mix.apportion(np.array(weights, float), n).tolist() == seats.tolist()
            seats[np.argmax(np.array(weights) / (2 * seats + 1))] += 1


def test_mix_meets_targets(spark):
    rng = random.Random(9)
    docs = documents(spark, [sentence(rng, rng.randint(0, 300)) for _ in range(300)] + [None])
    rows = source_mix.mix_sources(docs).toPandas().merge(docs.select("doc_id", "source").fillna("~").toPandas())
    assert (rows["taken"] <= 3 * rows["size"]).all() and len(rows) == 301
    for _, own in rows.groupby("source"):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) < 48
    assert source_mix.mix_sources(documents(spark, [])).count() == 0


def test_personal_data_places(spark):
    # Invented addresses and numbers.
    rows = ["é a@b.c and x_y@mail.example.com!", "1.2.3.4 999.1.1.1", "4111 1111 1111 1111, 4111111111111112", "call +1 (212) 555-0100", None, "", "none"]
    rows += ["write to jo (at) mail (dot) com"] * 30
    got = by_id(personal_data.find_personal_data(documents(spark, rows)))
    spans = lambda i, c="base": [(s.kind, s.start, s.end) for s in got[3 * i][c]]
    assert spans(0) == [("email", 2, 7), ("email", 12, 32)]
    assert spans(1) == [("ip", 0, 7)] and spans(2) == [("card", 0, 19)] and spans(3) == [("phone", 5, 22)]
    assert all(not spans(i) for i in range(4, 8))
    masked = by_id(personal_data.mask_personal_data(documents(spark, rows)))
    assert masked[0].text == "é <email> and <email>!" and masked[12].text is None and masked[0].n_chars == 22


def test_each_number_is_judged_by_its_own_context(spark):
    # Made-up numbers and addresses. Phone and order numbers are written alike.
    rows = [f"please call 555-100-{4000 + i}" for i in range(5)] + [f"your order no. 555-100-{4567 + i}" for i in range(20)]
    rows += [f"write to user{i}@example.com or +1 555 0100 {1000 + i}" for i in range(20)] + [f"version 999.1.2.{i}" for i in range(20)]
    found = by_id(personal_data.find_personal_data(documents(spark, rows)))
    assert [len(found[3 * i].added) for i in range(len(rows))] == [1] * 5 + [0] * 60


def plain_bigram_scores(rows: list[str], text: str) -> tuple[int, int, float, float]:
    """Tokens, known tokens, smoothed word score and interpolated Kneser-Ney score, from dictionaries."""
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t.lower()) + ["</s>"]
    singles, pairs = Counter(), Counter()
    for row in rows:
        words = split(row)
        singles.update(words)
        pairs.update(zip(["</s>", *words], words))
    total, distinct = sum(singles.values()), len(singles)

    def lost(counts) -> list[float]:
        n1, n2, n3, n4 = (max(1, sum(c == k for c in counts)) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        return [0, *(min(max(d, 0), most) for d, most in ((1 - 2 * y * n2 / n1, 0.95), (2 - 3 * y * n3 / n2, 1.9), (3 - 4 * y * n4 / n3, 2.85)))]

    kinds = Counter(b for _, b in pairs)
    high, low = lost(pairs.values()), lost(kinds.values())
    rest = sum(low[min(c, 3)] for c in kinds.values()) / len(pairs) / (distinct + 1)
    words, score = split(text), 0.0
    for a, b in zip(["</s>", *words], words):
        alone = (kinds[b] - low[min(kinds[b], 3)]) / len(pairs) + rest
        left = sum(high[min(c, 3)] for (x, _), c in pairs.items() if x == a) / singles[a] if singles[a] else 1.0
        score += math.log10((pairs[a, b] - high[min(pairs[a, b], 3)]) / max(1, singles[a]) + left * alone)
    base = sum(math.log10((singles[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
    return len(words), sum(singles[w] > 0 for w in words), base, score


@pytest.mark.parametrize("characters", [16_000_000, 100])
def test_scores_equal_those_from_dictionaries(spark, monkeypatch, characters):
    monkeypatch.setattr(ngram_model, "SHARD_CHARACTERS", characters)
    rng = random.Random(6)
    rows = [" ".join(rng.choice(["a", "B", "b", "cé", "d", "e!", f"w{rng.randrange(30)}"]) for _ in range(rng.randint(0, 20))) for _ in range(80)]
    model = ngram_model.train(documents(spark, rows[:60]))
    for i, r in by_id(ngram_model.score(documents(spark, rows), model)).items():
        assert tuple(r)[1:] == pytest.approx(plain_bigram_scores(rows[:60], rows[i // 3]), rel=1e-5)


def test_a_missing_shard_is_an_error(spark, scratch_dir):
    model = ngram_model.train(documents(spark, ["a b", "b a"]))
    with pytest.raises(FileNotFoundError):
        ngram_model.score_texts(model._replace(folder=scratch_dir), pa.array(["a b"]))
