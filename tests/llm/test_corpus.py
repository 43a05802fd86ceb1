"""Corpus operators against brute force. All texts are made up for the tests; some are odd on purpose."""

import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sonicat.llm import decontaminate, hamming, language, licenses, markov, neardup, packing, quality, repeats, tokenfiles
from sonicat.llm.suffixes import sorted_suffixes
from sonicat.llm.tokens import Encoder, tokenizer_file, tokenizer_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words string, spans string"
PASSAGE = "the quick brown fox jumps over the lazy dog while seven grey owls watch from an old oak tree"


def texts() -> list[str | None]:
    pick = random.Random(4)
    vocabulary = ["".join(pick.choices("abcdeéßñ", k=pick.randint(1, 7))) for _ in range(300)]
    write = lambda n: " ".join(pick.choices(vocabulary, k=n))
    base = write(200)
    near = [" ".join(w if i != k else "changed" for i, w in enumerate(base.split())) for k in range(10, 190, 12)]
    own = [write(pick.randint(1, 120)) for _ in range(40)]
    passages = [f"{write(30)} {PASSAGE.upper()} {write(20)}", f"{write(9)}\n{PASSAGE}"]
    return [None, "", " \n", "!", "one", "日本語 😀", "a  b  \t c", write(6000), base, base, *near, *own, *passages, "Under the MIT License. Apache  License!"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, ("xx", "yy", None)[i % 3], f"s{i % 4}" if i % 5 else None, None, "clash", None) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def by_id(found, key="doc_id"):
    return {row[key]: row for row in found.collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_decontamination_finds_and_removes_passages(spark, docs, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 60)
    items = spark.createDataFrame([(1, PASSAGE), (2, None), (None, "one"), (3, "one"), (4, "?")], "item_id int, text string")
    found = by_id(decontaminate.find_contamination(docs, items))
    assert {i for i, r in found.items() if r["item_ids"] == ["1"]} == {3 * i for i, t in enumerate(texts()) if t and "quick brown" in t.lower()}
    assert [i for i, r in found.items() if r["item_ids"] == ["3"]] == [12]
    clean = decontaminate.remove_contamination(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert clean.where(F.lower("text").contains("quick")).isEmpty()
    assert decontaminate.find_contamination(docs, items.limit(0)).where(F.size("hit_runs") > 0).isEmpty()
    assert decontaminate.drop_contaminated(docs, items).count() == docs.count() - 3


def test_token_ids_equal_the_tokenizers(docs):
    encoder, plain = Encoder(tokenizer_text(tokenizer_file())), Tokenizer.from_file(tokenizer_file())
    pick = random.Random(1)
    column = [*texts(), *("".join(pick.choices("ab' ,.\n\t é×ß12!  日😀\r|AZ", k=pick.randint(0, 30))) for _ in range(3000))]
    found = [part.ids[a:b].tolist() for part in encoder.encode(pa.array(column)) for a, b in zip(part.offsets[:-1], part.offsets[1:], strict=True)]
    assert found == [[*plain.encode(t or "", add_special_tokens=False).ids, 0] for t in column]


def ids_of(docs):
    plain = Tokenizer.from_file(tokenizer_file())
    return {r["doc_id"]: np.array([*plain.encode(r["text"] or "", add_special_tokens=False).ids, 0], "<u4") for r in docs.collect()}


def test_token_files_round_trip(spark, docs, tmp_path):
    listed = tokenfiles.write_token_files(docs, f"{tmp_path}/new", tokenizer_file(), length=64)
    found, start = by_id(tokenfiles.read_token_files(spark, listed)), 0
    for key, ids in sorted(ids_of(docs).items()):
        assert (found[key]["start"], found[key]["n_tokens"], bytes(found[key]["ids"])) == (start, len(ids), ids.tobytes())
        start += len(ids)
    empty = tokenfiles.write_token_files(docs.limit(0), f"{tmp_path}/empty", tokenizer_file())
    assert tokenfiles.read_token_files(spark, empty).isEmpty()


@pytest.mark.parametrize("targets", [None, {"s1": 3.0, "s2": 0.5}])
def test_packing_places_every_id_once(docs, targets):
    pieces = packing.pack(docs, tokenizer_file(), targets=targets, sequence=32, window=4).orderBy("sequence_id", "offset").collect()
    place, parts = 0, {}
    for piece in pieces:
        assert piece["sequence_id"] * 32 + piece["offset"] == place and piece["offset"] + piece["length"] <= 32
        place += piece["length"]
        parts.setdefault(piece["doc_id"], []).append((piece["start"], bytes(piece["ids"])))
    assert {k: b"".join(raw for _, raw in sorted(v)) for k, v in parts.items()} == {k: v.tobytes() for k, v in ids_of(docs).items()}


def test_packing_keeps_each_window_in_proportion():
    tokens = np.array([1000, 300, 7])
    (phase,) = packing.phases(tokens, tokens, 64)
    for window in range(phase.windows):
        assert (np.abs(phase.spent(window) - tokens * window / phase.windows) < 1).all()


def test_near_duplicates_equal_all_pairs(docs):
    def shingles(text):
        found = re.findall("[^\x20\x09-\x0d]+", lower(text))
        return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    sets = {3 * i: shingles(t) for i, t in enumerate(texts())}
    label = {key: key for key in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    for most in (neardup.BLOCK_SHINGLES, 500):
        found = by_id(neardup.near_duplicates(docs, most=most))
        assert {k: (r["component_id"], r["n_shingles"], r["kept"]) for k, r in found.items()} == {k: (label[k], len(sets[k]), label[k] == k) for k in sets}
    kept = neardup.drop_near_duplicates(docs.unionByName(docs))
    assert sorted(r["doc_id"] for r in kept.where("length(trim(text)) > 1").collect()) == sorted(k for k in sets if label[k] == k and len((texts()[k // 3] or "").strip()) > 1)


def test_near_duplicates_in_different_partitions_are_linked(spark):
    texts = [[f"w{group}.{i}" for i in range(200)] for group in range(20)]
    rows = [(100 * k + group, " ".join([*words[:k], "changed", *words[k + 1 :]])) for group, words in enumerate(texts) for k in range(10, 190, 12)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(8)
    # As for large tables: joins are planned with shuffles, keep several partitions and turn into broadcasts once a side proves small.
    large = {"spark.sql.autoBroadcastJoinThreshold": "20000", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in large.items():
        spark.conf.set(name, value)
    try:
        assert {r["component_id"] for r in neardup.near_duplicates(docs).collect()} == {1000 + group for group in range(20)}
    finally:
        for name in large:
            spark.conf.unset(name)


def test_the_pipeline_links_texts_from_four_fifths_on(spark):
    # 60 words have 56 shingles, of which one changed word in the middle changes 5: 51 / 61 = 0.836.
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:30], "changed", *words[31:]])), (3, " ".join(reversed(words)))]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()) == [1, 3]
    assert neardup.drop_near_duplicates(docs, similarity=(85, 100)).count() == 3


def test_fewer_alike_pairs_take_more_trees():
    assert [neardup._trees((n, 100)) for n in (85, 80, 100)] == [4, 5, 1]


def test_suffixes_are_sorted():
    pick = random.Random(3)
    for letters, most in ((1, 5), (2, 20), (9, 1 << 20)):
        text = [pick.randint(1, letters) for _ in range(400)] * 2 + [0]
        found = np.concatenate(list(sorted_suffixes(np.array(text, dtype=np.int16), len(text), most))[::-1])
        assert found.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeats_equal_a_scan_for_earlier_strings(docs):
    found, seen = by_id(repeats.repeated_spans(docs)), set()
    for i, text in enumerate(texts()):
        raw = (text or "").encode()
        cover = np.zeros(len(raw), dtype=bool)
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                cover[k : k + 100] = True
            seen.add(raw[k : k + 100])
        kept = bytes(np.frombuffer(raw, dtype=np.uint8)[~cover])
        assert (bytes(found[3 * i]["kept"]), sum(s["end"] - s["start"] for s in found[3 * i]["removed"])) == (kept, int(cover.sum()))
    clean = repeats.remove_repeats(docs.unionByName(docs))
    assert clean.columns == docs.columns and clean.count() == 2 * docs.count()


def test_licences_word_for_word_and_with_errors(spark):
    rows = [(1, "x MIT License, GNU General\nPublic License"), (2, "é Relesed under the MIT licence"), (3, None), (4, "mit licensed")]
    found = by_id(licenses.find_notices(spark.createDataFrame(rows, "doc_id int, text string")))
    assert [tuple(p) for p in found[1]["phrases"]] == [("mit", 1), ("gpl", 3)]
    assert [(n["label"], n["start"]) for n in found[2]["notices"]] == [("mit", 3)] and not found[2]["phrases"]
    assert not found[3]["phrases"] and not found[4]["phrases"]


def test_language_and_quality_on_held_out_texts(spark):
    pick = random.Random(2)
    write = lambda letters: " ".join("".join(pick.choices(letters, k=pick.randint(2, 6))) for _ in range(40))
    rows = [(i, write("abcdef" if i % 2 else "efghij"), "ab" if i % 2 else "gh", i % 2) for i in range(300)]
    learn = spark.createDataFrame(rows[:200], "doc_id int, text string, lang string, quality int")
    asked = spark.createDataFrame([*rows[200:], (900, None, None, None), (901, "12 ?", None, None)], learn.schema)
    named = by_id(language.identify(asked.drop("lang"), language.train(learn)))
    assert [named[900]["lang_pred"], named[901]["lang_pred"]] == ["und", "und"]
    assert sum(named[i]["lang_pred"] == lang for i, _, lang, _ in rows[200:]) >= 98
    rated = by_id(quality.score(asked.select("doc_id", "text"), quality.train(learn, learn)))
    assert sum((rated[i]["score"] >= 0.5) == bool(good) for i, _, _, good in rows[200:]) >= 98
    assert 0 <= rated[900]["score"] <= 1
    nothing = learn.limit(0)
    assert language.identify(asked.select("text"), language.train(nothing)).where("lang_pred <> 'und'").isEmpty()
    assert quality.score(asked.select("text"), quality.train(nothing, nothing)).where("score <> 0.5").isEmpty()


def test_every_language_is_learned_however_small_the_sample(spark):
    rows = [(i, f"{lang} text", lang) for i, lang in enumerate(("aa", "bb", "cc"))]
    assert language.train(spark.createDataFrame(rows, "doc_id int, text string, lang string"), sample=2)["langs"] == ["aa", "bb", "cc"]


def test_markov_base_score_and_probabilities(docs, monkeypatch):
    monkeypatch.setattr(markov, "COMMON", 50)
    found = by_id(markov.score_texts(docs, F.col("doc_id") % 2 == 0, symbols=20, rounds=2))
    tokens = {3 * i: [*re.findall("[^\x20\x09-\x0d]+", lower(t)), None] for i, t in enumerate(texts())}
    counts = Counter(w for k, words in tokens.items() if k % 2 == 0 for w in words)
    whole = counts.total() + 0.1 * (len(counts) + 1)
    for key, words in tokens.items():
        assert found[key]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / whole) for w in words))
        assert (found[key]["n_tokens"], found[key]["n_known"], found[key]["train_tokens"]) == (len(words), sum(w in counts for w in words), counts.total())


def test_chain_probabilities_of_all_sequences_add_up():
    chain = markov.Chain.first(np.array([0.5, 0.3, 0.2]), 2)
    every = [np.array([a, b, c]) for a in range(3) for b in range(3) for c in range(3)]
    assert np.exp(chain.forward(every)).sum() == pytest.approx(1)
    assert chain.expected(np.stack(every))[-6:].sum() == pytest.approx(81)


def test_training_counts_every_transition_of_whole_texts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(markov, "STEPS", 4)
    pick = np.random.default_rng(6)
    chain = markov.Chain(np.array([0.7, 0.3]), np.array([[0.8, 0.2], [0.4, 0.6]]), np.array([[0.5, 0.1], [0.3, 0.3], [0.2, 0.6]]))
    sequences = [pick.integers(0, 3, n).astype("<u2") for n in (1, 3, 4, 5, 8, 9, 9, 2)]
    start, moves, emits = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))
    for symbols in sequences:
        paths = list(itertools.product(range(2), repeat=len(symbols)))
        chances = np.array([chain.start[p[0]] * math.prod(chain.moves[a, b] for a, b in itertools.pairwise(p)) * math.prod(chain.emits[x, k] for x, k in zip(symbols, p, strict=True)) for p in paths])
        for path, chance in zip(paths, chances / chances.sum(), strict=True):
            start[path[0]] += chance
            np.add.at(moves, (list(path[:-1]), list(path[1:])), chance)
            np.add.at(emits, (symbols, list(path)), chance)
    expected = np.concatenate([start, moves.ravel(), emits.ravel()])
    assert chain.expected(sequences) == pytest.approx(expected)
    rows = [(None, 0, markov._WORDS, bytearray()), *((True, 0, k, bytearray(markov._packed(s))) for k, s in enumerate(sequences))]
    ready = spark.createDataFrame(rows, "learn boolean, chunk bigint, place bigint, data binary")
    found, _ = markov._expected_counts(ready, None, markov.Chain(chain.start, chain.moves, np.vstack([chain.emits, [[0, 0]]])), markov.Rarer(1, 1.0, 2), f"{tmp_path}/sums")
    assert found == pytest.approx([*expected, 0, 0])


def test_rarer_words_have_emissions_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(markov, "CHUNK", 500)
    monkeypatch.setattr(markov, "PACK", 7)
    pick = random.Random(8)
    write = lambda topic: " ".join(pick.choice(["the", f"{topic}{pick.randint(1, 40)}"]) for _ in range(60))
    mixed = lambda: " ".join(a if k % 2 else b for k, (a, b) in enumerate(zip(write("x").split(), write("y").split(), strict=True)))
    rows = [(i, write("xy"[i % 2])) for i in range(300)] + [(300 + i, mixed()) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(3)
    gain = {k: r["score"] - r["base_score"] for k, r in by_id(markov.score_texts(docs, F.col("doc_id") < 280, states=2, rounds=15, symbols=2)).items()}
    assert min(gain[i] for i in range(280, 300)) > max(gain[i] for i in range(300, 320)) + 3
    same = markov.score_texts(docs, F.col("doc_id") < 280, states=1, symbols=2).collect()
    assert [r["score"] for r in same] == pytest.approx([r["base_score"] for r in same], rel=1e-3)


def test_nearest_codes_equal_a_full_scan(spark):
    pick = np.random.default_rng(3)
    vectors = [(i, pick.standard_normal(8).tolist()) for i in range(300)] + [(300, None), (301, []), (302, [1.0] * 8), (303, [1.0] * 8)]
    codes = hamming.binary_codes(spark.createDataFrame(vectors, "vec_id int, embedding array<double>"))
    known = {r["vec_id"]: r["code"] for r in codes.collect() if r["code"] is not None}
    found = hamming.nearest_codes(codes, codes.where("vec_id % 100 = 2"), k=5).orderBy("query_id", "rank").collect()
    for query in (2, 102, 202, 302):
        near = sorted(((known[query] ^ code) & (1 << 64) - 1).bit_count() * 1000 + key for key, code in known.items() if key != query)[:5]
        assert [r["distance"] * 1000 + r["neighbor_id"] for r in found if r["query_id"] == query] == near


def test_crc_of_ids_is_of_little_endian_integers(spark):
    row = spark.range(1).select(F.crc32(F.unhex(F.lit("0100000002000000"))).alias("c")).first()
    assert row["c"] == zlib.crc32(np.array([1, 2], "<u4").tobytes())
