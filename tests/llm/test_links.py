"""Near-duplicate documents and embeddings against all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
from corpus_rows import by_id, documents, texts

from tracefold.llm import embedding_links, near_duplicates
from tracefold.llm.embedding_links import cosine_links
from tracefold.llm.fingerprints import containment, merged, with_fingerprints


def groups(links: dict[int, set[int]]) -> dict[int, int]:
    found: dict[int, int] = {}
    for i in sorted(links):
        waiting = [i]
        while waiting:
            if (j := waiting.pop()) not in found:
                found[j] = i
                waiting.extend(links[j])
    return found


@pytest.mark.parametrize("block", [512, 4])
def test_jaccard_join_finds_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    base = [f"w{k}" for k in range(60)]
    rows = texts() + [" ".join(base[:k] + ["new"] + base[k:]) for k in range(0, 60, 5)]
    grams = []
    for text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    links = {3 * i: {3 * j for j, b in enumerate(grams) if i != j and a and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(grams)}
    classes = groups(links)
    got = by_id(near_duplicates.jaccard_join(documents(spark, rows)))
    assert {i: (r.class_id, r.n_links) for i, r in got.items()} == {i: (classes[i], len(links[i])) for i in links}


def test_jaccard_join_of_nothing(spark):
    assert near_duplicates.jaccard_join(documents(spark, [])).count() == 0


@pytest.mark.parametrize("block", [2048, 16])
def test_embedding_links_equal_all_cosines(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_links, "BLOCK", block)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + 0.08 * rng.normal(size=8)).tolist() for i in range(120)]
    # Parallel vectors are alike, though rounding tells their directions apart.
    vectors += [[k * x for x in vectors[i]] for i in range(20) for k in (2.0, 3.0, 0.7)]
    vectors += [vectors[0], vectors[0], None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0, 2.0]]
    rows = [(i, v, None if i % 11 == 0 else i % 2) for i, v in enumerate(vectors)]
    got = {r.vec_id: r for r in cosine_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    usable = [(i, np.float32(v).astype(float), label) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: set() for i, _, _ in rows}
    for i, a, x in usable:
        for j, b, y in usable:
            if i != j and x == y and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
                links[i].add(j)
    assert sum(map(len, links.values())) > 50
    classes = groups(links)
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in got.items()} == {i: (len(links[i]), classes[i], classes[i] == i) for i in links}


def test_fingerprints_merge_and_tell_containment(spark):
    words = [f"w{i}" for i in range(4000)]
    rows = [(" ".join(words[:400]), " ".join(words)), (" ".join(words[:2000]), " ".join(words[1000:3000])), (None, ""), ("x", None)]
    found = with_fingerprints(spark.createDataFrame(rows, "a string, b string"), {"a": "fa", "b": "fb"})
    near = [r[0] for r in found.select(containment(found.fa, found.fb)).collect()]
    assert near[0] == 1 and abs(near[1] - 0.5) < 0.1 and near[2:] == [1, 0]
    whole = found.select(merged(found.fa, found.fb).alias("m"), "fb").first()
    assert whole.m == whole.fb
