import collections
import json
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import pack_sequences
from eventide.llm.bpe_codec import letters_of_bytes
from eventide.llm.jobs import packed_documents, read_vocabulary
from eventide.llm.packing import WINDOW, best_fit, pack
from eventide.llm.quality_rules import judge_quality
from eventide.llm.source_mixing import mix_sources, quotas, schedule
from eventide.llm.token_counts import TokenCounter, token_count
from eventide.llm.url_filters import host_reputation, judge_urls

ODD_TEXTS = [None, "", " \n\t", "a a a a a a", "x\n\nx\nx \ny", "a b c a b c d", "é | 中文 #$%\x0bq", "one two three " * 200]


def test_measures_match_plain_counting(spark):
    rng = random.Random(4)
    texts = ODD_TEXTS + [" ".join(rng.choice("abcd") for _ in range(rng.randint(1, 60))) for _ in range(60)]
    rows = judge_quality(spark.createDataFrame(list(enumerate(texts)), "words long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.row.words] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)
        )
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_schedule_keeps_every_block_in_its_window():
    quota = quotas({"a": 5, "b": 3, "c": 1.5, "d": 0.01}, 1000)
    slots = schedule(quota)
    assert sum(quota.values()) == 1000 and sorted(s for x in slots.values() for s in x) == list(range(1000))
    for name, n in quota.items():
        placed = np.zeros(1000)
        placed[slots[name]] = 1
        assert (abs(np.cumsum(placed) - np.arange(1, 1001) * n / 1000) < 1).all()


def test_mixing_keeps_rows_and_shares(spark):
    rows = [(i, ["a", "b", None][min(i % 4, 2)], "x" * 10, i) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, mix_slot int")
    mixed = mix_sources(docs, {"a": 2.0, "b": 1.0, None: 1.0}, block=100).orderBy("mix_slot", "mix_place").collect()
    assert sorted(r.doc_id for r in mixed) == list(range(4000))
    first = collections.Counter(r.source for r in mixed if r.mix_slot < 100)
    assert abs(first["a"] - 500) <= 20 and abs(first["b"] - 250) <= 20 and abs(first[None] - 250) <= 20
    assert mix_sources(docs.limit(0)).count() == 0


def test_packing_places_every_token_once(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice([0, 1, 5, rng.randint(1, 40), rng.randint(1, 400)])) for i in range(3000)] + [(3000, None)]
    out = pack(spark.createDataFrame(rows, "doc_id long, length long"), F.col("length"), lengths=(32, 64, 128)).collect()
    covered, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in out:
        covered[r.doc_id].append((r.start, r.end))
        if r.sequence is not None:
            sequences[r.sequence].append((r.place, r.place + r.end - r.start, r["length"]))
    for i, n in rows:
        parts = sorted(covered[i])
        assert parts[0][0] == 0 and parts[-1][1] == (n or 0) and all(a[1] == b[0] for a, b in zip(parts, parts[1:]))
    for parts in sequences.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a[1] == b[0] for a, b in zip(parts, parts[1:]))
        assert parts[0][2] == min(n for n in (32, 64, 128) if n >= parts[-1][1])
    used = sum(n or 0 for _, n in rows)
    assert used / sum(parts[0][2] for parts in sequences.values()) > 0.97


def test_sequences_are_filled_by_tokens(spark, tmp_path, monkeypatch):
    # A made-up vocabulary without merges, so that every byte is a token.
    letters = {letter: b for b, letter in enumerate(letters_of_bytes())}
    (tmp_path / "byte_bpe_50k.json").write_text(json.dumps({"model": {"vocab": letters, "merges": []}, "added_tokens": []}))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    rows = [(1, "中" * 2000, 0, 0), (2, "two words " * 400, 0, 6000), (3, None, 0, 10000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mix_slot long, mix_place long").coalesce(1)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for out in (packed_documents(spark, str(tmp_path)), pack_sequences(spark, docs, str(tmp_path))):
        found = sorted((r.doc_id, r.start, r.end, r["length"]) for r in out.collect())
        assert found == [(1, 0, 4096, 4096), (1, 4096, 6000, 2048), (2, 0, 4000, 4096), (3, 0, 0, None)]


def test_sequences_follow_the_mix(spark):
    # One long document, then ten short ones with as many tokens, and so on; stored out of order.
    sizes = ([900] + [90] * 10) * 1500
    rows = [(i, n) for i, n in enumerate(sizes)]
    random.Random(9).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, n long")
    out = pack(docs, F.col("n"), lengths=(1024,), order=("doc_id",)).orderBy("sequence", "place").collect()
    assert sorted(r.doc_id for r in out) == list(range(len(sizes)))
    size = np.array([r.end - r.start for r in out])
    ahead = np.cumsum(np.where(size == 900, size, -size))
    assert abs(ahead).max() < 0.25 * WINDOW * 1024
    begins = np.cumsum([0, *sizes])
    moved = np.cumsum(size) - size - begins[[r.doc_id for r in out]]
    assert abs(moved).max() <= (WINDOW + 1) * 1024


def test_best_fit_takes_the_tightest_room():
    sequence, place, length = best_fit(np.array([60, 50, 4, 14]), (64,), 0)
    assert sequence.tolist() == [0, 1, 0, 1] and place.tolist() == [0, 0, 60, 50] and set(length) == {64}


def test_urls(spark):
    # Made-up urls.
    urls = [None, "no host", "http://A.Example.NET/en/1?x", "https://example.net/de", "https://x.net", "ftp://a.example.com/de/#f",
            "http://news.org/fr/x", "x://y://z/q", "http://bad.org/1", "http://good.org/1", "http://ÀB.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame(
        [("http://bad.org/2", True)] * 60 + [("http://good.org/2", False)] * 60 + [(None, True), ("http://bad.org/", None)], "url string, bad boolean"
    )
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, outcomes, rules).collect()}
    assert found == {
        0: ("", "", None, "allow"), 1: ("", "", None, "allow"),
        2: ("a.example.net", "/en/1", "example.net/en/", "allow"), 3: ("example.net", "/de", "net/", "block"),
        4: ("x.net", "", None, "allow"), 5: ("a.example.com", "/de/", "example.com/de/", "block"),
        6: ("news.org", "/fr/x", "org/fr/", "allow"), 7: ("y:", "//z/q", None, "allow"),
        8: ("bad.org", "/1", None, "block"), 9: ("good.org", "/1", None, "allow"), 10: ("Àb.org", "/", None, "allow"),
    }
    assert judge_urls(pages, outcomes.limit(0)).where("verdict <> 'allow'").count() == 0


def test_few_labels_stay_near_the_prior(spark):
    rows = [(f"h{i}.site.org", i % 10 == 0) for i in range(300)] + [("one.site.org", True)] + [("many.site.org", True)] * 50
    found = {r.host: r.bad_share for r in host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert found["one.site.org"] < 0.7 < found["many.site.org"]


def test_tokens_match_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("no vocabulary files")
    rng = random.Random(8)
    letters = "abthe  \n\t'sé½Ⅷ中\u0085\u2003\x1c_😀0.,!<|endoftext|>"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) + rng.choice(["", "<|endoftext|>", " it's"]) for _ in range(2000)]
    texts += ["a" * 20_000, " " * 3000]
    library = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    counter = TokenCounter.load(vocabulary)
    assert [counter.count(t) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    docs = spark.createDataFrame([(None,), ("",), ("it's",)], "text string")
    assert [r[0] for r in docs.select(token_count(docs, vocabulary)).collect()] == [0, 0, 2]


def test_counts_match_the_library_after_every_character():
    from tokenizers import Tokenizer

    vocabulary = read_vocabulary()
    library, counter = Tokenizer.from_str(vocabulary), TokenCounter.load(vocabulary)
    texts = [f"{chr(i)}'s {chr(i)}a" for i in range(0x32000) if not 0xD800 <= i < 0xE000] + ["ab" * 3000, "=" * 999]
    assert all(counter.count(t) == len(library.encode(t, add_special_tokens=False).ids) for t in texts)


def test_pipeline_takes_odd_rows(spark, tmp_path, data_root):
    """Made-up rows beside real documents: nulls, repeated ids, a map, and columns named like those made on the way."""
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    odd = spark.createDataFrame([(None, None), (None, ""), (3, "again " * 80), (3, None)], "doc_id long, text string")
    docs = docs.unionByName(odd, allowMissingColumns=True).withColumns(
        {"_size": F.lit(5), "_source": F.lit("x"), "id": F.lit(1), "row": F.create_map(F.lit("a"), F.lit(1))})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).persist()
        assert {"doc_id", "text", "lang", "source", "n_chars", "_size", "_source", "id", "row"} <= set(docs.columns), name
    assert docs.count() > 50
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_packing_in_an_order_named_like_its_own_columns(spark):
    docs = spark.createDataFrame([(i, 5 - i, 10) for i in range(5)], "doc_id long, id long, n long")
    assert pack(docs, F.col("n"), order=("id", "n")).count() == 5
