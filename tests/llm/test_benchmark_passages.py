"""Benchmark windows in documents against a plain search. All texts are made up for the test."""

import random
import re

import pytest

from sonicat.llm import decontaminate


@pytest.mark.parametrize("block", [16 << 20, 400])
def test_hits_equal_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
    pick = random.Random(11)
    write = lambda n: "".join(pick.choice(["a", "B", "é", "x1", "日"]) + pick.choice([" ", "\n", ", ", "-"]) for _ in range(n))
    items = [(f"i{k}", write(pick.choice([1, 3, 6, 9, 14, 40]))) for k in range(60)] + [("none", None), ("empty", "?"), (None, "a B")]
    texts = [write(pick.randint(0, 60)) + (pick.choice(items[:60])[1] if i % 3 else "") + write(5) for i in range(150)] + [None, "", "!"]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for name, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 5) if words and name else 0):
            windows.setdefault(tuple(words[k : k + 6]), set()).add(name)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    found = {r["doc_id"]: r for r in decontaminate.find_contamination(docs, spark.createDataFrame(items, "item_id string, text string"), size=6).collect()}
    for key, text in enumerate(texts):
        words, hit, names = split(text), set(), set()
        for size in range(1, 7):
            for k in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    names |= owners
        runs = found[key]["hit_runs"]
        assert found[key]["n_words"] == len(words) and found[key]["item_ids"] == sorted(names)
        assert {k for a, b in zip(runs[::2], runs[1::2], strict=True) for k in range(a, b)} == hit
