"""Training-data operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import itertools
import json
import math
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from uptake.llm import exact_duplicates, mixing, near_duplicates, nearest, packing, page_text, queries, sharding, token_files, tool_calls, toxicity
from uptake.llm.staging import staged

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, kept string, node long"


def documents(spark, texts, ids=None, sources=None):
    """Made-up documents whose extra columns clash with names that operators use."""
    ids = ids or list(range(len(texts)))
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, None, s, None, "x", None, 1) for i, t, s in zip(ids, texts, sources)], DOCS)


def corpus(seed=3):
    """Made-up texts: bases with chains of near-copies, repeats, blanks, NULL and a long one."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6)))
    texts = [None, "", " \n ", "one", "ONE", "one two", None, "one  TWO", " "]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(20, 120))]
        for _ in range(rng.randint(1, 9)):
            texts.append(" ".join(base))
            if rng.random() < 0.8:
                base = list(base)
                for _ in range(max(1, len(base) // rng.choice([12, 25, 60]))):
                    base[rng.randrange(len(base))] = word()
    texts.append(" ".join(word() for _ in range(30_000)))
    return texts


def groups(texts, size, percent):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for t in texts:
        w = [x for x in __import__("re").split(r"[\x20\x09-\x0d]+", (t or "").translate(lower)) if x]
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set())
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if sets[a] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return [len(s) for s in sets], root


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(spark, size):
    texts = corpus()
    found = near_duplicates.near_duplicates(documents(spark, texts), shingle_words=size)
    got = {r[0]: r[1:] for r in found.select("row.doc_id", "n_shingles", "component_id", "kept").collect()}
    sizes, root = groups(texts, size, 80)
    assert got == {i: (n, r, i == r) for i, (n, r) in enumerate(zip(sizes, root))}


def test_near_duplicates_odd_rows(spark):
    docs = documents(spark, ["a b c d e f g"] * 4 + [None, None], ids=[None, 7, 7, None, None, 3])
    found = near_duplicates.near_duplicates(docs)
    rows = found.select("row.doc_id", "component_id", "kept").collect()
    assert sorted(r.kept for r in rows if r.component_id == 7) == [False, False, False, True]
    assert [r.kept for r in rows if r.component_id != 7] == [True, True]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
    assert found.select("row.*").columns == docs.columns


def test_odd_sketches_pass_similar_sets_and_few_others(spark):
    rng, rows = np.random.default_rng(0), []
    for n in (3, 40, 500, 600, 9000):
        for similarity in (0.6, 0.8):
            for larger in (False, True):  # the second set contains the first, or has its size
                shared = int(np.ceil(n * similarity * (1 if larger else 2 / (1 + similarity))))
                for _ in range(20):
                    pool = rng.integers(0, 2**64, 2 * n, dtype=np.uint64)
                    a, b = np.sort(pool[:shared if larger else n]), np.sort(pool[:n] if larger else np.r_[pool[:shared], pool[n:2 * n - shared]])
                    bits = near_duplicates.odd_sketches(np.r_[a, b], np.array([0, len(a), len(a) + len(b)]))
                    rows.append((n, similarity, (len(a), bits[0].tolist()), (len(b), bits[1].tolist())))
    pairs = spark.createDataFrame(rows, "n int, similarity double, a struct<size long, bits array<long>>, b struct<size long, bits array<long>>")
    passed = {(r.n, r.similarity): r.share for r in pairs.groupBy("n", "similarity").agg(F.avg(near_duplicates._look_alike("a", "b", 80).cast("int")).alias("share")).collect()}
    assert all(share == 1 for (n, s), share in passed.items() if s == 0.8)
    assert all(share <= 0.1 for (n, s), share in passed.items() if s == 0.6 and n > 3)


def test_links_form_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    assert {r.node: r.root for r in near_duplicates.connected(links).collect()} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_exact_duplicates(spark, keep):
    texts = ["a", "A", "a ", None, "", "é", "a", "a", "x" * 300_000, "x" * 300_000]
    rows = exact_duplicates.exact_duplicates(documents(spark, texts), keep=keep).collect()
    for r in rows:
        same = [i for i, t in enumerate(texts) if (t or "") == (r.row.text or "")]
        stays = max(same) if keep == "largest" else min(same)
        assert (r.keep_id, r.group_size, r.kept) == (stays, len(same), r.row.doc_id == stays)
        assert r.text_sha256 == hashlib.sha256((r.row.text or "").encode()).hexdigest()
    repeated = documents(spark, ["a"] * 5, ids=[None, 2, 2, 1, None])
    kept = exact_duplicates.exact_duplicates(repeated, keep=keep).where("kept").collect()
    assert [r.row.doc_id for r in kept] == [2 if keep == "largest" else 1]
    assert exact_duplicates.exact_duplicates(repeated.limit(0)).count() == 0


def test_schedule_stays_within_a_block_of_its_shares():
    for weights in ({"a": 5, "b": 3, None: 0.01}, {i: i + 1 for i in range(40)}, {"a": 1}):
        quota = mixing.quotas(weights)
        cycle, done = mixing.pfair_cycle(quota), collections.Counter()
        assert len(cycle) == sum(quota.values()) and min(quota.values()) >= 1
        for t, (source, block) in enumerate(cycle, 1):
            assert block == done[source]
            done[source] += 1
            assert all(abs(done[s] - t * p / len(cycle)) < 1 for s, p in quota.items())


def test_interleaving_keeps_every_row_and_the_mix(spark):
    sources = ["a"] * 3000 + ["b"] * 1500 + [None] * 1500 + [""] * 40 + ["unweighted"] * 3
    docs = documents(spark, ["t"] * len(sources), sources=sources)
    rows = mixing.interleaved(docs, {"a": 2.0, "b": 1.0, None: 1.0, "": 0.02}).orderBy("position").collect()
    assert sorted(r.row.doc_id for r in rows) == list(range(len(sources)))
    assert len({r.position for r in rows}) == len(rows)
    head = collections.Counter(r.source for r in rows[:2000])
    assert abs(head["a"] - 1000) <= 40 and abs(head["b"] - 500) <= 40 and abs(head[None] - 500) <= 40
    assert all(r.source == "unweighted" for r in rows[-3:])
    assert mixing.interleaved(docs.limit(0), {}).count() == 0
    same = documents(spark, ["t"] * 50, ids=[1] * 25 + [None] * 25)
    assert mixing.interleaved(same, mixing.tempered_weights(same, "source", 0.5)).select("position").distinct().count() == 50


def test_bucket_bounds_have_least_padding():
    rng = random.Random(1)
    for _ in range(20):
        lengths = np.array(sorted(rng.sample(range(1, 60), 9)))
        counts = np.array([rng.randint(1, 9) for _ in lengths])
        padding = lambda bounds: sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))
        for k in (1, 2, 4, 12):
            best = min(padding((*some, lengths[-1])) for some in itertools.combinations(lengths[:-1], min(k, len(lengths)) - 1))
            found = packing.bucket_bounds(lengths, counts, counts * lengths, k)
            assert len(found) <= k and padding(found) == best


def test_packing_fills_batches(spark):
    texts = ["w " * (i % 300) for i in range(3000)] + [None, "w " * 70_000, "w " * 70_000]
    docs = documents(spark, texts)
    rows = packing.packed(docs, packing.word_count(F.col("text")), buckets=6, tokens_per_batch=4000).collect()
    assert {r.id: r.n_tokens for r in rows} == {i: len((t or "").split()) for i, t in enumerate(texts)}
    batches = collections.defaultdict(list)
    for r in rows:
        assert r.n_tokens <= r.padded_length
        batches[r.padded_length, r.batch].append(r.slot)
    for (length, _), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and (len(slots) == 1 or len(slots) * length <= 4000)
    assert len({k[0] for k in batches}) <= 6
    assert packing.packed(docs.limit(0), packing.word_count(F.col("text"))).count() == 0


def test_buckets_end_at_a_real_length(spark):
    docs = documents(spark, ["w " * n for n in (3, 300, 301, 70_001)])
    rows = packing.packed(docs, packing.word_count(F.col("text")), buckets=2).collect()
    assert {r.padded_length for r in rows} == {301, 70_001}


def test_batches_are_packed_by_tokens(spark, scratch_dir):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(token_files.default_tokenizer("word_bpe_49k.json"))
    texts = ["unbelievably  long-winded, isn't it?", None, "", " \n", "日本語のテキスト" * 40, *corpus()[-30:]]
    docs = documents(spark, texts)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    want = {i: len(plain.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in queries.length_packing(spark, scratch_dir).collect()} == want
    packed = corpus_pipeline.pack(spark, docs.withColumn(corpus_pipeline.POSITION, F.col("doc_id")), "")
    assert {r.doc_id: r.n_tokens for r in packed.collect()} == want


def test_batches_follow_the_mixed_order(spark):
    sources = ["big"] * 3000 + ["small"] * 300
    docs = documents(spark, ["w " * (i % 7 * 20) for i in range(3300)], sources=sources).drop("row", "kept", "node")
    mixed = staged(corpus_pipeline.mix_sources(spark, docs, ""))
    position = {r[0]: r[1] for r in mixed.select("doc_id", corpus_pipeline.POSITION).collect()}
    rows = corpus_pipeline.pack(spark, mixed.repartition(5), "").orderBy("padded_length", "batch", "slot").collect()
    assert len(rows) == 3300
    for _, bucket in itertools.groupby(rows, key=lambda r: r.padded_length):
        at = [position[r.doc_id] for r in bucket]
        assert at == sorted(at)


def test_pipeline_keeps_one_of_each_text(spark, sf0001, scratch_dir):
    """From start to end, on the smallest documents with further columns and some made-up rows."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("*", F.lit("x").alias("position"), F.lit("y").alias("row"), F.lit(0).alias(corpus_pipeline.POSITION))
    text = " ".join(f"word{i}" for i in range(300))
    made_up = [(10**6, text), (10**6 + 1, text), (10**6 + 2, text + " more"), (10**6 + 3, None), (10**6 + 4, "")]
    docs = docs.unionByName(spark.createDataFrame(made_up, "doc_id long, text string"), allowMissingColumns=True)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.read.parquet(f"{sf0001}/labels.parquet").write.parquet(f"{scratch_dir}/labels.parquet")
    packed = [r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()]
    assert len(packed) == len(set(packed)) and set(packed) <= {r[0] for r in docs.select("doc_id").collect()}
    assert {10**6, 10**6 + 1, 10**6 + 2} & set(packed) == {10**6}
    assert len(packed) > docs.count() / 2


def test_shards_are_even_and_move_few_rows(spark):
    rows = spark.range(4001).select(F.col("id").alias("doc_id"))
    at = {}
    for shards in (10, 11):
        found = sharding.sharded(rows, F.col("doc_id"), shards).collect()
        slots = collections.defaultdict(list)
        for r in found:
            slots[r.shard].append(r.slot)
        assert sorted(r.doc_id for r in found) == list(range(4001)) and len(slots) == shards
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
        at[shards] = {r.doc_id: r.shard for r in found}
    assert sum(at[10][i] != at[11][i] for i in range(4001)) < 0.5 * 4001
    odd = spark.createDataFrame([(None,)] * 30 + [(1,)] * 30, "doc_id long")
    assert sorted(r["count"] for r in sharded_sizes(odd, 7)) == [8, 8, 8, 9, 9, 9, 9]
    assert sharding.sharded(odd.limit(0), F.col("doc_id"), 7).count() == 0


def sharded_sizes(rows, shards):
    return sharding.sharded(rows, F.col("doc_id"), shards).groupBy("shard").count().collect()


def test_bit_planes_round_trip():
    for ids in (np.zeros(0, np.uint32), np.array([2**32 - 1, 0, 49407], np.uint32), np.arange(70_001, dtype=np.uint32)):
        assert (token_files.unpack_block(token_files.pack_block(ids), len(ids)) == ids).all()


def test_token_files_equal_the_tokenizer(spark, scratch_dir):
    from tokenizers import Tokenizer
    path = token_files.default_tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    texts = ["It's  a\ttest,isn't it?", None, "", "  ", "Été ́x 　 y z q", "<|endoftext|> a<|startoftext|>b", "日本語 テキスト 12,5", "word " * 70_000] + corpus()[-30:]
    ids = [3 * i + 1 for i in range(len(texts))]
    random.Random(2).shuffle(ids)
    docs = documents(spark, texts, ids=ids).repartition(3)
    files = token_files.write_token_files(docs, scratch_dir, path, 2)
    got = token_files.read_token_files(spark, scratch_dir, files).orderBy("start").collect()
    start = 0
    for r, (doc_id, text) in zip(got, sorted(zip(ids, texts)), strict=True):
        want = np.array(plain.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert tuple(r) == (doc_id, start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)
    odd = documents(spark, ["a", "b", None], ids=[None, 5, 5])
    rows = token_files.read_token_files(spark, scratch_dir, token_files.write_token_files(odd, scratch_dir, path, 2)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 2), (5, 1), (5, 2)]
    assert token_files.read_token_files(spark, scratch_dir, token_files.write_token_files(odd.limit(0), scratch_dir, path, 2)).count() == 0


PAGES = {
    "<html><body><nav><ul><li><a href=/x>Menu</a></li></ul></nav><div class='ad'>Buy this long advert text now, buy it, buy it.</div><article><h1>A  title.</h1><p><b>Bold<br>line &amp; more</p><p>Sec<i>ond</i></article><footer>&copy; x</footer>": "A title. Bold line & more Second",
    "<body><div id=header>Site</div><div id=main-col><h2>Head</h2><div class=text><p>" + "Long text here. " * 20 + "<p>" + "More of it. " * 20 + "</div></div><div id=comments><p>" + "A reader's remark. " * 60 + "</div><script>var a='<p>no</p>'</script></body>": "Head " + ("Long text here. " * 20 + "More of it. " * 20).strip(),
    "<p>Only a paragraph": "Only a paragraph", "plain &lt;text&gt;": "plain <text>", "<div><a href=x": "", "": "",
    "<body><h1>Title</h1><article>" + "<p>First part, with more to say." * 5 + "</article><article><p>Second part.</article><div><a href=/a>More</a> <a href=/b>pages</a></div></body>": "Title " + "First part, with more to say. " * 5 + "Second part.",
    "<html><head><title>T</title><body><p title=it's>The head isn't closed.</p><p title = \"a>b\">A quote isn't either.</p>": "The head isn't closed. A quote isn't either.",
    "<title>T</title>No tags": "No tags",
    "<body><article class=card><h2>Teaser</h2><p>Short.</p><a href=/x>more of it</a></article><div><p>" + "A long story goes on here. " * 20 + "<p>" + "It ends here. " * 20 + "</div>": ("A long story goes on here. " * 20 + "It ends here. " * 20).strip(),
    "<!-- no --><main><ul><li>one<li>two</ul><form>Name</form><div hidden>h</div></main>": "one two",
}


def test_page_text(spark):
    pages = spark.createDataFrame([(i, None, h, 1) for i, h in enumerate([*PAGES, None])], "page_id long, url string, html string, text int")
    rows = {r.page_id: r for r in page_text.page_texts(pages).collect()}
    for i, want in enumerate([*PAGES.values(), ""]):
        assert (rows[i].text, rows[i].n_chars) == (want, len(want))
    assert page_text.page_texts(pages.limit(0)).count() == 0
    deep = "<div>" * 50_000 + "deep" + "</div>" * 50_000
    assert page_text.main_text(deep) == "deep"
    started = time.process_time()
    for broken in ("<div>" * 30_000 + "</b>" * 30_000, "<b>" * 30_000 + "<li>" * 30_000, "<p a='" * 30_000):
        page_text.main_text(broken)
    assert time.process_time() - started < 20  # in proportion to the length, not to its square


def test_tool_calls_are_linked_ordered_and_checked(spark):
    """All calls and results here are made up for the test."""
    schemas = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer", "maximum": 9}}, "additionalProperties": False}}
    calls = spark.createDataFrame([
        (1, 5, "c1", "add", '{"a": 3}', ["c2"]), (1, 7, "c2", "add", '{"b":1, "a": 10}', []), (1, 8, "c3", "add", "[1]", ["c4"]), (1, 9, "c4", "sub", '{"é": 1, "a": [2]}', ["c3"]),
        (1, 9, None, None, None, None), (2, 1, "c1", "add", '{"a": true}', ["c1x"])], "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, 9, "c1", "late"), (1, 6, "c1", "first"), (3, 1, "c1", "other"), (1, 2, None, "x"), (2, 2, "c1", None)], "conv_id long, turn long, call_id string, content string")
    found = tool_calls.linked_tool_calls(calls, results, schemas).collect()
    others = {(r.conv_id, r.turn, r.call_id, r.status, r.valid, json.loads(r.json)["result"]) for r in found if r.status.endswith("_result")}
    assert others == {(1, 9, "c1", "further_result", None, "late"), (3, 1, "c1", "unmatched_result", None, "other"), (1, 2, None, "unmatched_result", None, "x")}
    assert len(found) == 9
    rows = {(r.conv_id, r.call_id): r for r in found if not r.status.endswith("_result")}
    assert len(rows) == 6
    assert rows[1, "c1"].json == '{"arguments":{"a":3},"id":"c1","name":"add","result":"first"}' and rows[1, "c1"].valid
    assert [rows[1, c].level for c in ("c1", "c2", "c3", "c4")] == [1, 0, None, None] and rows[2, "c1"].level == 0
    assert rows[1, "c2"].problems == ["$.b: unknown", "$.a: out of bounds"] and rows[1, "c3"].problems == ["$: not a JSON object"]
    assert rows[1, "c4"].status == "unanswered" and json.loads(rows[1, "c4"].json)["arguments"] == {"é": 1, "a": [2]}
    assert rows[2, "c1"].status == "answered" and not rows[2, "c1"].valid and not rows[1, None].valid
    assert tool_calls.linked_tool_calls(calls.limit(0), results.limit(0), schemas).count() == 0
    assert {r.status for r in tool_calls.linked_tool_calls(calls.limit(0), results, schemas).collect()} == {"unmatched_result"}


def test_odd_arguments_make_invalid_calls(spark):
    """Made-up arguments that aren't JSON, or can't be written as text."""
    odd = {"half": '{"a": "\\ud800"}', "deep": '{"a":' * 100_000, "closed": "[" * 50_000 + "]" * 50_000, "nan": '{"a": NaN}', "huge": '{"a": 1e999}', "none": None, "fine": '{"a": "\\ud83d\\ude42"}'}
    calls = spark.createDataFrame([(1, i, c, "t", a, []) for i, (c, a) in enumerate(odd.items())], "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    found = {r.call_id: r for r in tool_calls.linked_tool_calls(calls, results, {"t": {"type": "object"}}).collect()}
    assert {c for c, r in found.items() if r.valid} == {"fine"}
    assert found["half"].problems == ["$: holds half a surrogate pair"] and '"a":"\\ud800"' in found["half"].json
    assert all(json.loads(r.json, parse_constant=lambda c: pytest.fail(c)) for r in found.values())


@pytest.mark.parametrize("at_once", [500_000, 50])
def test_long_chains_are_ordered(spark, monkeypatch, at_once):
    """Made-up chains: each call needs the one before, some also an earlier one; one pair is a circle."""
    monkeypatch.setattr(tool_calls, "LOCAL_LINKS", at_once)
    n = 1000 if at_once > 50 else 6
    calls = [(1, f"c{i}", [f"c{i - 1}", f"c{i // 2}"] if i else []) for i in range(n)] + [(2, "c0", ["c1"]), (2, "c1", ["c0"]), (2, "c2", ["c1"]), (2, "c3", ["gone"])]
    calls += [(3, f"d{i}", ["d0"] if i else []) for i in range(60)]
    got = {tuple(r)[:2]: r.level for r in tool_calls._levels(spark.createDataFrame(calls, "conv_id long, call_id string, needs array<string>")).collect()}
    assert got == {(1, f"c{i}"): i for i in range(n)} | {(2, "c3"): 0} | {(3, f"d{i}"): min(i, 1) for i in range(60)}


def test_schema_keywords_are_checked_or_refused():
    for schema, good, bad in (({"maxLength": 2}, "ab", "abc"), ({"maxItems": 1}, [1], [1, 2]), ({"pattern": "^a"}, "ab", "ba"), ({"const": 1}, 1, True),
                              ({"anyOf": [{"type": "string"}, {"type": "null"}]}, None, 3), ({"exclusiveMinimum": 0}, 1, 0), ({"exclusiveMaximum": 5}, 4, 5)):
        tool_calls.require_supported(schema)
        assert not tool_calls.problems(good, schema) and tool_calls.problems(bad, schema)
    for schema in ({"properties": {"a": {"not": {}}}}, {"items": {"format": "date"}}, {"type": ["string", "null"]}):
        with pytest.raises(ValueError):
            tool_calls.require_supported(schema)


@pytest.mark.parametrize("scale", [1, 1e8])
def test_top_products_equal_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(nearest, "QUERIES_PER_GROUP", 4)
    rng = np.random.default_rng(4)
    vectors = [[float(v * int(scale)) for v in row] for row in rng.integers(-9, 9, (400, 5))]
    vectors[10], vectors[20], vectors[31], vectors[7] = None, [1.0, None], [math.nan] * 5, [3.0]
    vectors[50:90] = [vectors[50]] * 40
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, cell string").repartition(3)
    got = collections.defaultdict(list)
    for r in nearest.top_products(rows, 5, lambda i: i % 10 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    good = {i: [int(x) for x in v] for i, v in enumerate(vectors) if v and all(x is not None and math.isfinite(x) for x in v)}
    want = {q: sorted(((i, sum(a * b for a, b in zip(good[q], v))) for i, v in good.items() if i != q), key=lambda x: (-x[1], x[0]))[:5] for q in good if q % 10 == 0}
    assert got == {q: w for q, w in want.items()}
    assert nearest.top_products(rows.limit(0), 5, lambda i: i % 10 == 0).count() == 0
    assert nearest.top_products(rows.where("vec_id IN (0, 1)"), 5, lambda i: i % 10 == 0).count() == 1


def test_toxicity_finds_held_out_documents(spark):
    """Made-up texts in which some words mark what is labelled toxic."""
    rng = random.Random(6)
    words = ["".join(rng.choice("aeioumnrst") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    rows = []
    for i in range(900):
        text, toxic = [rng.choice(words) for _ in range(rng.choice([20, 90, 200]))], i % 3 == 0
        for k in range(0, len(text), 12 if toxic else 10**9):
            text[k] = "grumble" + rng.choice(["", "d", "s", "."]) if toxic else text[k]
        rows.append((i, " ".join(text), int(toxic)))
    data = spark.createDataFrame(rows, "id long, text string, toxic int")
    model = toxicity.learn(data.drop("toxic"), data.where("id % 4 > 0"))
    held = toxicity.scored(data.where("id % 4 = 0").withColumn("score", F.lit("x")), model).select("row.toxic", F.col("score") > 0.5).collect()
    assert sum(r[0] == int(r[1]) for r in held) > 0.95 * len(held)
    odd = documents(spark, [None, "", " \n", "a " * 100_000, "...", " "])
    assert all(0 <= r.score <= 1 for r in toxicity.scored(odd, model).collect())
    assert toxicity.scored(odd.limit(0), model).count() == 0
    for labels in (data.limit(0), data.where("toxic = 0")):
        assert all(0 <= r.score <= 0.5 for r in toxicity.scored(odd, toxicity.learn(data, labels)).collect())


def test_all_windows_of_long_labelled_texts_count(spark, monkeypatch):
    """Made-up texts of 60 windows, in which one word marks what is labelled toxic."""
    seen, plain = [], toxicity.train
    monkeypatch.setattr(toxicity, "train", lambda windows, *rest: seen.append(len(windows)) or plain(windows, *rest, steps=2))
    counted, fit = [], toxicity.fit_logistic
    monkeypatch.setattr(toxicity, "fit_logistic", lambda x, *rest: counted.append(x) or fit(x, *rest))
    texts = [" ".join(["grumble" if i % 2 and k == 1500 else f"w{(i * k) % 97}" for k in range(64 + 59 * 48)]) for i in range(16)]
    data = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(texts)], "id long, text string, toxic int")
    net, _ = toxicity.learn(data.drop("toxic"), data.drop("text"))
    assert seen == [12 * 60]
    whole = toxicity.text_features(net, __import__("pyarrow").array(texts))
    assert len(counted[0]) == 4 and all(np.isclose(whole, x, atol=1e-5).all(axis=1).any() for x in counted[0])


def test_network_gradients():
    words, codes, counts = toxicity.windows_of(__import__("pyarrow").array(["a b bad c " * 3, "d e f", "", None, "x " * 100]))
    assert list(counts) == [1, 1, 1, 1, 2]
    net = {k: v.astype(float) for k, v in toxicity.new_network().items()}
    labels, weights = np.array([1, 0, 1, 0, 1, 0.0]), np.ones(6)
    _, g = toxicity.gradients(net, words, codes, labels, weights)
    for name, part in net.items():
        at = np.unravel_index(np.abs(g[name]).argmax(), part.shape)
        was, losses = part[at], []
        for step in (0.01, -0.01):
            part[at] = was + step
            losses.append(toxicity.gradients(net, words, codes, labels, weights)[0])
        part[at] = was
        assert abs((losses[0] - losses[1]) / 0.02 - g[name][at]) < 1e-2 * abs(g[name][at]) + 1e-5




def test_large_group_needs_few_pairs(spark, monkeypatch):
    """Made-up copies of one text, each with edits of its own, so that most pairs of copies differ too much and many don't."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(400):
        copy = list(base)
        for at in rng.sample(range(120), rng.randint(2, 5)):
            copy[at] = f"x{i}_{at}"
        texts.append(" ".join(copy))
    compared = []
    confirm = near_duplicates._confirmed

    def counting(pairs, *rest):
        compared.append(pairs.count())
        return confirm(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_confirmed", counting)
    got = {r[0]: r[1] for r in near_duplicates.near_duplicates(documents(spark, texts), shingle_words=2).select("row.doc_id", "component_id").collect()}
    assert list(dict(sorted(got.items())).values()) == groups(texts, 2, 80)[1]
    assert sum(compared) < 8 * len(texts)


def test_toxicity_holds_few_windows_at_once(monkeypatch):
    """Made-up texts, one of them longer than what is scored at once."""
    texts = __import__("pyarrow").array(["a b bad c " * 30] * 50 + ["d e " * 900, None, ""])
    net, sizes, windows = toxicity.new_network(), [], toxicity.windows_of
    whole = toxicity.text_features(net, texts)
    monkeypatch.setattr(toxicity, "BYTES_AT_ONCE", 1000)
    monkeypatch.setattr(toxicity, "windows_of", lambda some: sizes.append(len(some)) or windows(some))
    assert np.allclose(toxicity.text_features(net, texts), whole, atol=1e-5)
    assert sum(sizes) == len(texts) and max(sizes) <= 3


def test_large_components_merge_through_few_links(spark, monkeypatch):
    """Two components of 200 nodes each in one bucket, where each node is like ten of the other component's."""
    alike = lambda a, b, percent: F.pmod(F.col(b) - F.col(a), F.lit(200)) < 10
    monkeypatch.setattr(near_duplicates, "_look_alike", alike)
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda pairs, *rest: pairs)
    nodes = spark.range(400).select(F.col("id").alias("node"), F.lit(7).cast("long").alias("band"))
    roots = nodes.select("node", (F.floor(F.col("node") / 200) * 200).alias("root"))
    merged, tried = near_duplicates._merge_components(nodes, roots, spark.createDataFrame([], "a long, b long"), nodes.select("node", F.col("node").alias("sketch")), None, "text", 2, 80)
    assert [r.root for r in merged.select("root").distinct().collect()] == [0]
    assert tried.count() == 10


def test_words_that_differ_in_case_or_punctuation_are_encoded_once(monkeypatch):
    from tokenizers import Tokenizer
    path = token_files.default_tokenizer("word_bpe_49k.json")
    encoder, plain = token_files.WordEncoder(path), Tokenizer.from_file(path)
    encoder.encode(pa.array(["Tree tree, TREE. tree"]))  # made-up texts, here and below
    assert set(encoder.places) == {"tree", ",", "."}
    monkeypatch.setattr(token_files, "CACHED_WORDS", 8)
    texts = ["H̱at T̈.", "<|ENDOFTEXT|> A <|endoftext|>", "a.B,c", "IT'S. it's,", "x ½ a½b", None, "", " A  b. ", "Ünü, K. 1,5.", "Tree. ½,"]
    for some in [texts[1:], texts, *([t] for t in texts), texts]:
        ids, lengths = encoder.encode(pa.array(some, pa.string()))
        expected = [plain.encode(t or "", add_special_tokens=False).ids for t in some]
        assert ids.tolist() == [i for each in expected for i in each] and lengths.tolist() == [len(each) for each in expected]


def test_memory_of_finished_batches_goes_back_to_the_system(monkeypatch):
    released = []
    pool = type("Pool", (), {"release_unused": lambda self: released.append(1)})()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    texts = pa.array(["made-up text"] * 4001)
    assert token_files._token_counts(texts, token_files.default_tokenizer("word_bpe_49k.json")).to_pylist() == [4] * 4001
    assert len(released) == 3


def test_copies_of_one_text_meet_it_first(spark, monkeypatch):
    """Made-up texts: every copy changes other words of the last text, so copies resemble it but not each other."""
    rng, base = random.Random(4), [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(60):
        places = set(rng.sample(range(300), 14))
        texts.append(" ".join(f"x{rng.random()}" if i in places else w for i, w in enumerate(base)))
    texts.append(" ".join(base))
    linked, confirm = [], near_duplicates._confirmed

    def counting(pairs, *rest):
        found = confirm(pairs, *rest)
        linked.append(found.count())
        return found

    monkeypatch.setattr(near_duplicates, "_confirmed", counting)
    got = near_duplicates.near_duplicates(documents(spark, texts), shingle_words=2).select("row.doc_id", "component_id").collect()
    assert [r.component_id for r in sorted(got)] == groups(texts, 2, 80)[1] == [0] * 61
    assert linked[0] == 60
