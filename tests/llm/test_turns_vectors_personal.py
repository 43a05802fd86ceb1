"""Conversation tries, vector whitening and personal data, against brute force on small rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sonicat.llm import personal, turntrie, whitening

TURNS = "conv_id bigint, turn bigint, role string, text string"


def brute_trie(conversations):
    """{prefix: members} and, from it, the rows of all nodes."""
    members, children = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], set()).add(conv_id)
            if depth:
                children.setdefault(turns[: depth - 1], set()).add(turns[:depth])
    leaves, saved, rows = {}, {}, []
    for prefix in sorted(members, key=len, reverse=True):
        below = children.get(prefix, ())
        leaves[prefix] = sum(leaves[child] for child in below) or 1
        words = len(prefix[-1][1].split()) if prefix else 0
        saved[prefix] = sum(saved[child] for child in below) + (len(members[prefix]) - 1) * words
        parent = min(members[prefix[:-1]]) if prefix else None
        rows.append((min(members[prefix]), len(prefix), parent, len(members[prefix]), len(below), leaves[prefix], saved[prefix]))
    return sorted(rows, key=str)


@pytest.mark.parametrize("capacity", [1, 3, 1000])
def test_trie_equals_brute_force_at_any_capacity(spark, tmp_path, capacity):
    # Made-up turns: many conversations go on alike for a while, some are copies, some have no turns.
    rnd = random.Random(7)
    shared = tuple(("user", f"turn {n} " + "w " * n) for n in range(12))
    conversations = {}
    for n in range(80):
        opening = shared[: rnd.choice([0, 3, 11, 12])]
        conversations[n] = opening + tuple((rnd.choice(["user", ""]), rnd.choice(["a b", "", "c"])) for _ in range(rnd.randrange(4)))
    rows = [(n, at, role or None, text or None) for n, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rnd.shuffle(rows)
    found = turntrie.prefix_trie(spark.createDataFrame(rows, TURNS), str(tmp_path), spark.range(80).withColumnRenamed("id", "conv_id"), capacity)
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    assert sorted((tuple(r) for r in found.nodes.select(names).collect()), key=str) == brute_trie(conversations)
    ends = found.nodes.where("ending is not null").join(found.endings.withColumnRenamed("conv_id", "member"), "ending")
    assert sorted((r["member"], r["depth"]) for r in ends.collect()) == [(n, len(turns)) for n, turns in conversations.items()]


def test_trie_of_odd_rows(spark, tmp_path):
    rows = [(1, None, "user", "first"), (1, 5, "user", "second"), (1, 5, "user", "second"), (2, 0, "user", "first"), (None, 0, "user", "lost")]
    extra = spark.createDataFrame(rows, TURNS).withColumn("path", F.lit("own")).withColumn("words", F.lit(None).cast("int"))
    nodes = turntrie.prefix_trie(extra, str(tmp_path / "a")).nodes.collect()
    assert sorted((r["depth"], r["conv_id"], r["n_convs"], r["saved_tokens"]) for r in nodes) == [(0, 1, 2, 1), (1, 1, 2, 1), (2, 1, 1, 0), (3, 1, 1, 0)]
    assert turntrie.prefix_trie(spark.createDataFrame([], TURNS), str(tmp_path / "b")).nodes.count() == 0


def direct(rows, components):
    rows = np.array(rows, dtype=float)
    centred = rows - rows.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(rows))
    return centred @ vectors[:, ::-1][:, :components] / np.sqrt(values[::-1][:components])


@pytest.mark.parametrize("whole", [True, False])
def test_whitened_vectors_equal_a_direct_decomposition(spark, whole):
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((900, 40)) @ np.diag(np.linspace(3, 2, 40)) * 50 + 1000
    rows = np.floor(rows).astype(int).tolist() if whole else rows.tolist()
    frame = spark.createDataFrame([(n, row, "kept") for n, row in enumerate(rows)], f"id int, embedding array<{'bigint' if whole else 'double'}>, whitened string")
    model = whitening.fit(frame, components=12)
    assert model.count == 900 and (not whole or model.sums == np.array(rows).sum(axis=0).tolist())
    found = whitening.whiten(frame, model)
    assert found.columns == frame.columns and whitening.identity_error(found) < 1e-9
    got, want = np.array([r["whitened"] for r in found.orderBy("id").collect()]), direct(rows, 12)
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-6


def test_whitening_of_odd_vectors(spark):
    rows = [[1.0, 2.0, 0.0], [3.0, 1.0, 0.0], [0.0, 5.0, 0.0], [0.0, 5.0, 0.0], None, [], [1.0, None, 2.0], [float("nan"), 1.0, 1.0], [float("inf"), 1.0, 1.0], [1.0]]
    frame = spark.createDataFrame([(n, row) for n, row in enumerate(rows)], "id int, embedding array<double>")
    model = whitening.fit(frame)
    assert model.count == 4 and len(model.values) == 2
    found = [r["whitened"] for r in whitening.whiten(frame, model).orderBy("id").collect()]
    assert all(found[:4]) and found[4:] == [None] * 6
    assert whitening.fit(frame.where("id > 3 and id < 6")) is None and whitening.fit(frame.limit(0)) is None
    same = whitening.fit(frame.where("id in (2, 3)"))
    assert same.count == 2 and len(same.values) == 0
    assert [r["whitened"] for r in whitening.whiten(frame.where("id = 2"), same).collect()] == [[]]


def patterns(text):
    """The sure spans, by plain searches."""
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(part) <= 255 for part in m[0].split("."))]
    for match in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(c) for c in match[0] if c.isdigit()]
        odd = [2 * d - 9 if d > 4 else 2 * d for d in digits[-2::-2]]
        if 13 <= len(digits) <= 19 and sum(digits[::-2] + odd) % 10 == 0:
            found.append((2, *match.span()))
    return found + [(3, *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]


def test_sure_spans_equal_plain_searches():
    # Pieces of made-up addresses and numbers, put together at random.
    pieces = ["1", "2", "25", "256", ".", "@", "a", "-", " ", "+", "(", ")", "é", "_", "%", "4111111111111111", "10.0.0.1", "+1 (017) 555-0100"]
    rnd = random.Random(5)
    for _ in range(30_000):
        text = "".join(rnd.choices(pieces, k=rnd.randrange(16)))
        assert personal.sure_spans(text) == patterns(text), text
    for long in ("1" * 200_000, "a" * 200_000 + "@", "1." * 100_000, "+1" + " " * 200_000, "a.b@" * 50_000):
        personal.sure_spans(long)


@pytest.fixture(scope="module")
def made_up_texts():
    """Invented contact lines between words and plain numbers."""
    rnd = random.Random(2)
    number = lambda n: "".join(rnd.choices("0123456789", k=n))
    texts = []
    for _ in range(600):
        words = rnd.choices(["item", "on", "the", "of", "list", number(3), number(2), f"{number(1)}.{number(2)}"], k=20)
        words += [number(7)] * (rnd.random() < 0.05)
        entry = rnd.choice([f"+1 ({number(3)}) 555-{number(4)}", f"user{number(2)}@mail{number(1)}.example.com", f"10.{rnd.randrange(256)}.0.{rnd.randrange(256)}", f"+49 30 {number(7)}"])
        words.insert(rnd.randrange(20), entry)
        texts.append(" ".join(words))
    return texts


def test_similar_words_share_their_kind(spark, made_up_texts):
    field = personal.train(spark.createDataFrame([(text,) for text in made_up_texts], "text string"))
    texts = ["on 7654321 of the list", "call +49 30 7654321 or on 7654321 of the list", "call 1 (017) 555-0123 now", "list of 12 on 3.14", None, ""]
    rows = spark.createDataFrame([(n, text, n) for n, text in enumerate(texts)], "n int, text string, personal int")
    found = personal.find_personal_data(rows, field)
    assert found.columns == rows.columns
    spans = {r["n"]: [(s["kind"], texts[r["n"]][s["start"] : s["end"]], s["sure"]) for s in r["personal"]] for r in found.collect()}
    assert spans[0] == [] and spans[3] == [] and spans[4] == [] and spans[5] == []
    assert spans[1] == [("phone", "+49 30 7654321", True), ("phone", "7654321", False)]
    assert len(spans[2]) == 1 and spans[2][0][0] == "phone" and "017) 555-0123" in spans[2][0][1]


def test_nothing_to_learn_from_leaves_the_patterns(spark):
    field = personal.train(spark.createDataFrame([(None,), ("no numbers",)], "text string"))
    (row,) = personal.find_personal_data(spark.createDataFrame([("mail a@b.example now",)], "text string"), field).collect()
    assert [(s["kind"], s["start"], s["end"]) for s in row["personal"] if s["sure"]] == [("email", 5, 16)]
