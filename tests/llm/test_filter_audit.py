"""The filter audit against running every order of the filters one by one."""

from __future__ import annotations

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from uptake.llm import filter_audit


def by_hand(rows: list[tuple], letters: str) -> dict:
    """``rows`` hold (part, letters of failed filters, good, toxic)."""
    out = {}
    for part in {r[0] or "" for r in rows}:
        mine = [r for r in rows if (r[0] or "") == part]
        total, steps = dict.fromkeys(letters, 0), {}
        for order in map("".join, itertools.permutations(letters)):
            left = mine
            for step, x in enumerate(order, 1):
                gone, left = [r for r in left if x in r[1]], [r for r in left if x not in r[1]]
                total[x] += len(gone)
                steps[part, order, step] = (len(left), len(gone), sum(x in r[1] for r in mine) - len(gone), sum(x == r[1] for r in mine), sum(r[2] for r in gone), sum(r[3] for r in gone))
        out |= {k: (*v, total[k[1][k[2] - 1]]) for k, v in steps.items()}
    return out


def as_dict(df) -> dict:
    return {tuple(r)[:3]: tuple(r)[3:] for r in df.collect()}


def test_every_order_comes_once():
    for n in range(1, 7):
        order, seen = list(range(n)), set()
        seen.add(tuple(order))
        for level in filter_audit.neighbour_swaps(n):
            order[level], order[level + 1] = order[level + 1], order[level]
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert seen == set(itertools.permutations(range(n)))


def test_steps_equal_brute_force(spark):
    """Made-up texts of which many are equal, in three parts, with columns named like the operator's own."""
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["a", "B", "c$", "dd"], k=rng.randint(0, 4))) for _ in range(300)]
    rows = [(i, t, rng.choice([None, "", "en", "de"]), rng.choice([None, True, False]), rng.choice([None, True, False])) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "id long, text string, part string, good boolean, mask boolean")
    filters = {"X": F.col("text").rlike("B"), "Y": F.length("text") < 4, "Z": F.when(F.length("text") > 5, F.col("text").contains("$"))}
    fails = lambda i, t: ("X" if "B" in t else "") + ("Y" if len(t) < 4 else "") + ("Z" if len(t) > 5 and "$" in t else "") + ("K" if t in texts[:i] else "")
    got = filter_audit.filter_interactions(df, F.col("part"), filters, F.col("good"), F.col("mask"), ("K", F.sha2("text", 256), F.col("id")))
    assert as_dict(got) == by_hand([(p, fails(i, t), bool(g), bool(x)) for i, t, p, g, x in rows], "XYZK")
    assert as_dict(filter_audit.filter_interactions(df, F.col("part"), filters, F.col("good"), F.col("mask"))) == by_hand(
        [(p, fails(i, t).strip("K"), bool(g), bool(x)) for i, t, p, g, x in rows], "XYZ")


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b"), (None, "b")], "id long, text string")
    run = lambda rows: filter_audit.filter_interactions(rows, F.lit(None), {}, F.lit(None), F.lit(True), ("K", F.col("text"), F.col("id")))
    assert as_dict(run(df)) == {("", "K", 1): (2, 3, 0, 3, 0, 3, 3)}
    assert run(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        filter_audit.filter_interactions(df, F.lit(""), {}, F.lit(True), F.lit(True))


def test_text_filters(spark):
    """Made-up texts on both sides of every threshold."""
    words = [f"w{i}" for i in range(200)]
    texts = ["", " ".join(words), "\n" + "\t".join(words[:199]) + " ", " ".join(["a", "b"] * 100), " ".join(words[:100] * 2), " ".join(words[:99] * 2 + words[:2]),
             "　".join(words), "AAA" + "b" * 97, "AAAA" + "b" * 96, "a|b", "é" * 50 + "ÀÀ"]
    filters = filter_audit.text_filters(F.col("text"))
    df = spark.createDataFrame(enumerate(texts), "n int, text string").orderBy("n").select("text", *(f.alias(x) for x, f in filters.items()))
    for row in df.collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", row.text)
        assert tuple(row)[1:] == (len(found) < 200, 100 * len(set(found)) < 50 * len(found), 100 * len(re.findall("[A-Z]", row.text)) > 3 * len(row.text), bool(re.search(r"[#$%&*|]", row.text)))
