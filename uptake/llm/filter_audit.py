"""How filters of a cleaning job interact, for every order in which they could run, from count-weighted decision diagrams.

Each row fails some of the filters. What an order of the filters removes at each step only depends on how many rows
fail which set of them, so Spark reduces each part of the table to its counts per failure mask (2 to the power of the
number of filters at most). A task turns a part's masks into a decision diagram: a level per filter, a node per set of
rows that took the same branches so far, and the rows' counts as its weight. Swapping neighbouring levels, one pair
at a time, visits every order, and the all-pass path of the diagram then holds the order's steps.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_FILTERS = 8  # their orders are all listed: 40,320 of eight


class Diagram:
    """A decision diagram over ``letters``: at each level rows that pass a filter go low, rows that fail it go high.

    Nodes are ``[low, high]`` lists; a leaf is the tuple of its rows' counts. Equal nodes of a level are one node, so most
    of the empty branches are shared.
    """

    def __init__(self, letters: str, masks: Mapping[int, tuple[int, ...]], width: int):
        self.order = list(letters)
        self.empty = (0,) * width
        nodes = [masks.get(m, self.empty) for m in range(1 << len(letters))]  # bit i of a mask: fails letters[i]
        for _ in letters:
            half, shared = len(nodes) // 2, {}
            nodes = [self._node(nodes[i], nodes[i + half], shared) for i in range(half)]
        self.root = nodes[0]

    @staticmethod
    def _node(low, high, shared: dict) -> list:
        key = (low if isinstance(low, tuple) else id(low), high if isinstance(high, tuple) else id(high))
        return shared.setdefault(key, [low, high])

    def weight(self, node, seen: dict | None = None) -> tuple[int, ...]:
        """The counts of all rows below a node."""
        if isinstance(node, tuple):
            return node
        seen = {} if seen is None else seen
        if id(node) not in seen:
            seen[id(node)] = tuple(map(sum, zip(self.weight(node[0], seen), self.weight(node[1], seen))))
        return seen[id(node)]

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the one below. Nodes above keep their place, and so do all further below."""
        nodes = {id(self.root): self.root}
        for _ in range(level):
            nodes = {id(child): child for node in nodes.values() for child in node}
        shared: dict = {}
        for node in nodes.values():
            (low_low, low_high), (high_low, high_high) = node
            node[:] = self._node(low_low, high_low, shared), self._node(low_high, high_high, shared)
        self.order[level:level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...], tuple[int, ...]]]:
        """Along the all-pass path: (filter, rows that pass up to here, rows removed here, rows that fail this filter only)."""
        node, seen = self.root, {}
        for letter in self.order:
            low, high = node
            only = high
            while not isinstance(only, tuple):
                only = only[0]
            yield letter, self.weight(low, seen), self.weight(high, seen), only
            node = low


def neighbour_swaps(n: int) -> Iterator[int]:
    """Levels to swap with the next one, so that all orders of ``n`` levels come up once, the first one before any swap."""
    if n < 2:
        return
    rises, others = True, neighbour_swaps(n - 1)
    while True:  # the last level travels through the others, which take a step of their own each time it arrives
        yield from range(n - 2, -1, -1) if rises else range(n - 1)
        step = next(others, None)
        if step is None:
            return
        yield step + rises
        rises = not rises


def audit(letters: str, masks: Mapping[int, tuple[int, int, int]]) -> list[dict]:
    """One row per order and step from the counts (rows, good ones, toxic ones) per failure mask."""
    diagram = Diagram(letters, masks, 3)
    fails = {x: sum(n[0] for m, n in masks.items() if m >> i & 1) for i, x in enumerate(letters)}
    rows, total = [], dict.fromkeys(letters, 0)

    def note() -> None:
        order = "".join(diagram.order)
        for step, (letter, kept, removed, only) in enumerate(diagram.steps(), 1):
            total[letter] += removed[0]
            rows.append({"filter_order": order, "step": step, "kept": kept[0], "removed": removed[0], "redundant": fails[letter] - removed[0],
                         "unique_fails": only[0], "good_lost": removed[1], "toxic_lost": removed[2]})

    note()
    for level in neighbour_swaps(len(letters)):
        diagram.swap(level)
        note()
    return [{**row, "shapley": total[row["filter_order"][row["step"] - 1]]} for row in rows]


def _masks(rows: DataFrame, part: Column, filters: Mapping[str, Column], good: Column, toxic: Column, copies: tuple[str, Column, Column] | None) -> DataFrame:
    """Rows, good ones and toxic ones per part and failure mask; bit i stands for the i-th filter, the copies filter being last."""
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    kinds = [F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.alias("mask"), *(F.coalesce(x, F.lit(False)).alias(n) for x, n in ((good, "good"), (toxic, "toxic")))]
    if copies is None:
        counts = rows.select(*kinds).groupBy("part", "mask", "good", "toxic").agg(F.count(F.lit(1)).alias("n"))
    else:
        _, digest, row_id = copies
        same = rows.select(*kinds, digest.alias("digest"), F.struct(row_id.isNull().alias("no_id"), row_id.alias("id")).alias("place"))
        same = same.groupBy("digest", "part", "mask", "good", "toxic").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
        order = Window.partitionBy("digest").orderBy("first", "part", "good", "toxic")
        firsts = F.when(F.row_number().over(order) == 1, 1).otherwise(0)
        both = F.array(F.struct(F.col("mask"), F.col("firsts").cast("long").alias("n")), F.struct((F.col("mask") + (1 << len(filters))).alias("mask"), (F.col("n") - F.col("firsts")).alias("n")))
        counts = same.withColumn("firsts", firsts).select("part", "good", "toxic", F.inline(both)).where("n > 0")
    return counts.groupBy("part", "mask").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"), F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))


def filter_interactions(rows: DataFrame, part: Column, filters: Mapping[str, Column], good: Column, toxic: Column, copies: tuple[str, Column, Column] | None = None) -> DataFrame:
    """What every filter removes in every order of the filters, per part of the table.

    ``filters`` maps a letter to a condition that is true for rows that fail (NULL: they pass). ``copies`` adds a filter that
    rows fail whose content another row of the whole table has under a smaller id: its letter, a digest of the
    content, and the id. Rows without an id come last, and of equal ids one counts as the smallest. ``good`` and
    ``toxic`` mark rows whose loss is counted apart (NULL: not marked).

    Returns a row for each ``part`` (NULL: empty string), ``filter_order`` and ``step`` (from 1), zeros included, with counts of
    the part's rows: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter, but an earlier one removed
    them), ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost`` (of the removed ones), and ``shapley`` (removed by
    its filter, summed over all orders). Repeated rows count each time. An empty table has no parts and gives no rows.

    Rows are counted per kind before they travel, so neither a large part nor a very common text meets in one task.
    """
    letters = [*filters, *([copies[0]] if copies else [])]
    if not 0 < len(letters) <= MAX_FILTERS or any(len(x) != 1 for x in letters) or len(set(letters)) < len(letters):
        raise ValueError(f"1 to {MAX_FILTERS} filters, each with a letter of its own")
    columns = {"part": "string", "filter_order": "string", "step": "int", "kept": "long", "removed": "long", "redundant": "long",
               "unique_fails": "long", "good_lost": "long", "toxic_lost": "long", "shapley": "long"}

    def report(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        masks = {m: (n, g, t) for m, n, g, t in found[["mask", "n", "good", "toxic"]].itertuples(index=False)}
        return pd.DataFrame(audit("".join(letters), masks)).assign(part=key[0])[list(columns)]

    return _masks(rows, part, filters, good, toxic, copies).groupBy("part").applyInPandas(report, ", ".join(f"{c} {t}" for c, t in columns.items()))


def text_filters(text: Column) -> dict[str, Column]:
    """Four filters of web text by letter: A short, B repetitive, C many capitals, D mark-up characters.

    Words are runs of characters other than blank, tab, line feed, vertical tab, form feed and carriage return.
    """
    words = F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text), "D": text.rlike("[#$%&*|]")}
