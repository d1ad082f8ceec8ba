"""Token counts equal those of the tokenizer library."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from uptake.llm import token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts() -> list[str | None]:
    """Made-up texts of letters, signs and special strings that tokenizers treat in ways of their own."""
    rng = random.Random(5)
    parts = [*"aaabBcde  \t\n's'tre123.,!?é́ΣςİßǅŁ中文字日本　\xa0\x1c\x1f\x85​🙂िﬁ가ͅⅧ½", "<|endoftext|>", "<|startoftext|>", "<|ENDoftext|>", "'LL"]
    return [None, "", " ", "a" * 5001, "ab" * 9000, "<|endoftext|>" * 3, *("".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(3000))]


def test_counts_equal_the_library(spark):
    texts, library = odd_texts(), Tokenizer.from_file(FILE)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens long")
    found = token_counts.with_token_counts(docs, FILE)
    got = {r[0]: (r[1], r[2]) for r in found.select("row.doc_id", "n_bytes", "n_tokens").collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    assert found.select("row.*").columns == docs.columns
    assert token_counts.with_token_counts(docs.limit(0), FILE).count() == 0


def test_pairs_join_by_rank():
    """Symbols 0 to 2 are letters; "ab" joins before "aa", and of "aaa" only the first two letters join."""
    merges = token_counts.MergeRanks({"a": 0, "b": 1, "c": 2, "ab": 3, "aa": 4, "abc": 5}, [("a", "b"), ("a", "a"), ("ab", "c")])
    words = ["aab", "aaa", "aaaa", "abc", "cab", "c", "abcabc"]
    symbols = np.array([ord(x) - 97 for w in words for x in w])
    assert token_counts.surviving_symbols(symbols, np.array([len(w) for w in words]), merges).tolist() == [2, 2, 2, 1, 2, 1, 2]
    with pytest.raises(ValueError):
        token_counts.MergeRanks({"a": 0, "aa": 1, "aaa": 2, "aaaa": 3}, [("aa", "a"), ("a", "a")])


def test_slices_don_t_change_counts(monkeypatch):
    texts = pa.array(odd_texts()[:200])
    whole = token_counts._counts(texts, FILE)
    monkeypatch.setattr(token_counts, "BYTES_AT_ONCE", 50)
    monkeypatch.setattr(token_counts, "CACHED_WORDS", 10)
    assert token_counts._counts(texts, FILE) == whole
