"""Small documents for the corpus tests. All texts, addresses and numbers here are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeéin") for _ in range(rng.randint(1, 7))) for _ in range(n))


def texts() -> list[str | None]:
    """Nulls, empty and blank texts, copies, near copies, a long text and odd characters."""
    rng = random.Random(3)
    plain = [sentence(rng, rng.randint(1, 80)) for _ in range(40)]
    long = sentence(rng, 6000)
    near = sentence(rng, 100)
    return [None, "", " \n\t ", "one", "a  b  c\n \n", "zero \0 byte ▁ mark 🙂", *plain, plain[0], plain[0], long, long + " end", near, f"{near} more", f"start {near}", None, ""]


def documents(spark, rows: list[str | None] | None = None):
    """The texts as a documents table, in several partitions and with a column that operators also make."""
    rows = texts() if rows is None else rows
    data = [(3 * i, t, "en", None if i % 7 == 0 else f"s{i % 4}", None if t is None else len(t), "x") for i, t in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA).repartition(3)


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}
