"""Token counts of whole texts by rank-synchronous merging of byte pairs over ragged numpy arrays.

A byte-pair tokenizer cuts a text into pre-tokens and joins, in each of them, the pair of neighbours with the lowest rank
until no pair of its merge list is left. Only the number of symbols that survive matters here. The pre-tokens of a
whole batch therefore lie end to end in one array of symbols, and every round joins the lowest-rank pair of each of them
at once. The tokenizer library still normalises and cuts the text, so the counts equal its own.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NO_PAIR = np.iinfo(np.int32).max
CACHED_WORDS = 1_000_000
BYTES_AT_ONCE = 8_000_000


class MergeRanks:
    """The merge list of a byte-pair model: the rank of a pair of symbols, and the symbol that joining it gives."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        left, right = (np.array([vocabulary[m[i]] for m in merges], dtype=np.int64) for i in (0, 1))
        self.joined = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        self.width = len(vocabulary) + 1
        made_by = np.full(max(vocabulary.values(), default=0) + 1, -1)
        made_by[self.joined] = np.arange(len(merges))
        # Joining all pairs of one rank together equals joining them one by one if each symbol has one origin, older than its uses.
        if len(np.unique(self.joined)) < len(merges) or (np.maximum(made_by[left], made_by[right]) >= np.arange(len(merges))).any():
            raise ValueError("the merge list uses a symbol before it is made, or makes one twice")
        keys = left * self.width + right
        self.ranks = np.argsort(keys).astype(np.int32)
        self.keys = np.append(keys[self.ranks], np.iinfo(np.int64).max)
        self.ranks = np.append(self.ranks, np.int32(NO_PAIR))

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; ``NO_PAIR`` for pairs that never join."""
        keys = left * self.width + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], np.int32(NO_PAIR))


def surviving_symbols(symbols: np.ndarray, lengths: np.ndarray, merges: MergeRanks) -> np.ndarray:
    """How many symbols are left of every sequence when no pair joins any more.

    ``symbols`` holds the sequences end to end, ``lengths`` the number of symbols of each (one at least). Finished
    sequences leave the arrays, so a round costs what is still open.
    """
    counts, open_ = lengths.copy(), np.arange(len(lengths))
    if not len(symbols):
        return counts
    ranks = np.append(merges.of(symbols[:-1], symbols[1:]), np.int32(NO_PAIR))
    ranks[np.cumsum(lengths) - 1] = NO_PAIR
    while len(open_):
        best = np.minimum.reduceat(ranks, np.cumsum(lengths) - lengths)
        going = best < NO_PAIR
        if not going.all():
            counts[open_[~going]] = lengths[~going]
            stays = np.repeat(going, lengths)
            symbols, ranks = symbols[stays], ranks[stays]
            open_, lengths, best = open_[going], lengths[going], best[going]
            if not len(open_):
                break
        hits = np.flatnonzero(ranks == np.repeat(best, lengths))
        runs = np.flatnonzero(np.diff(hits, prepend=-2) != 1)  # of "aaa" only every other pair can join
        hits = hits[(np.arange(len(hits)) - np.repeat(runs, np.diff(np.append(runs, len(hits))))) % 2 == 0]
        symbols[hits] = merges.joined[ranks[hits]]
        stays = np.ones(len(symbols), dtype=bool)
        stays[hits + 1] = False
        lengths = lengths - np.bincount(np.searchsorted(np.cumsum(lengths), hits, side="right"), minlength=len(lengths))
        symbols, ranks = symbols[stays], ranks[stays]
        hits = hits - np.arange(len(hits))  # each hit before removed one symbol
        changed = np.unique(np.concatenate([hits, hits[hits > 0] - 1]))
        changed = changed[changed < len(symbols) - 1]
        ranks[changed] = merges.of(symbols[changed], symbols[changed + 1])
        ranks[np.cumsum(lengths) - 1] = NO_PAIR
    return counts


class TokenCounter:
    """Counts the tokens of texts as the tokenizer of a file gives them, without special tokens around them.

    The file must hold a byte-level byte-pair model that drops white space and never joins characters across it. Any
    other model raises an error. Special strings within a text are one token each, which is the library's default.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        with open(tokenizer_file, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
        if (model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("ignore_merges") or model.get("dropout")
                or [t for t, _ in self.cut("ab c")] != [t for part in ("ab", "c") for t, _ in self.cut(part)]):
            raise ValueError(f"{tokenizer_file} isn't a byte-pair model that splits at white space")
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in settings["added_tokens"]):
            raise ValueError(f"{tokenizer_file} has added tokens that take more than their own characters")
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ", 1)) for m in model["merges"]]
        suffix, vocabulary = model.get("end_of_word_suffix") or "", model["vocab"]
        self.merges = MergeRanks(vocabulary, merges)
        letters = [t for t in vocabulary if len(t) == 1]
        size = max(map(ord, letters)) + 1
        self.inner, self.last = np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        for letter in letters:
            self.inner[ord(letter)], self.last[ord(letter)] = vocabulary[letter], vocabulary.get(letter + suffix, -1)
        added = sorted((t["content"] for t in settings["added_tokens"]), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.known: dict[str, int] = {}

    def _pieces(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The normalised parts of words between special strings, the word that each belongs to, and special strings per word."""
        normal = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        special, parts, owner = np.zeros(len(words), np.int64), [], []
        for i, word in enumerate(words):
            if self.added and (found := self.added.findall(word)):
                special[i] = len(found)
                for part in self.added.split(word):
                    parts.append(normal(part))
                    owner.append(i)
            else:
                parts.append(normal(word))
                owner.append(i)
        return parts, np.array(owner, np.int64), special

    def _learn(self, words: list[str]) -> None:
        parts, owner, counts = self._pieces(words)
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
        found = self.cut(" ".join(parts))
        if found:
            tokens, places = zip(*found)
            starts = np.fromiter((p[0] for p in places), np.int64, len(places))
            lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
            letters = np.frombuffer("".join(tokens).encode("utf-32-le"), "<u4")
            symbols = self.inner[letters]
            last = np.cumsum(lengths) - 1
            symbols[last] = self.last[letters[last]]
            if symbols.min() < 0:
                raise ValueError("the vocabulary lacks a byte")
            left = surviving_symbols(symbols, lengths, self.merges)
            np.add.at(counts, owner[np.searchsorted(ends, starts, side="right")], left)
        self.known.update(zip(words, counts.tolist()))

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of every text; NULL counts as empty."""
        words = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
        bounds = np.append(0, np.cumsum(words.value_lengths().to_numpy()))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
        counts = np.fromiter((self.known[w] for w in distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        return np.diff(np.append(0, np.cumsum(counts))[bounds])


_counters: dict[str, TokenCounter] = {}


def _counts(texts: pa.Array, tokenizer_file: str) -> pa.Array:
    """Counts in slices of bounded size; a worker process keeps its counter, so later tasks know the words of earlier ones."""
    counter = _counters.get(tokenizer_file) or _counters.setdefault(tokenizer_file, TokenCounter(tokenizer_file))
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    out, at = [np.zeros(0, np.int64)], 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BYTES_AT_ONCE, side="right")))
        out.append(counter.count(texts.slice(at, to - at)))
        at = to
    return pa.array(np.concatenate(out))


def with_token_counts(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``row`` (all input columns, whatever their names) with ``n_bytes`` (UTF-8) and ``n_tokens``.

    NULL texts count as empty: 0 bytes and 0 tokens. Texts are read whole, whatever their length. Repeated rows keep
    a row each, and an empty table stays empty. Nothing is shuffled.
    """
    @F.arrow_udf(returnType=T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        return _counts(texts, tokenizer_file)

    text: Column = F.col(f"`{text_col}`")
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))

