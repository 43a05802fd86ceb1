"""Texts that spell out added tokens, very many sources, and tables whose columns clash with new ones."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sonicat.llm import language, packing, quality
from sonicat.llm.tokens import Encoder, tokenizer_file, tokenizer_text


def test_spelled_out_tokens_get_their_ids():
    encoder, plain = Encoder(tokenizer_text(tokenizer_file())), Tokenizer.from_file(tokenizer_file())
    pick = random.Random(6)
    pieces = ["<|endoftext|>", "<|endof", "text|>", "<|", "|>", "a", " ", "  ", "\n", "é", "日", ".", "endoftext", "1", "'s"]
    # Neighbouring rows together spell out the token, which must not count.
    column = ["<|endof", "text|>", "", None, "<|endoftext|>", *("".join(pick.choices(pieces, k=pick.randint(0, 12))) for _ in range(4000))]
    for _ in range(2):
        found = [part.ids[a:b].tolist() for part in encoder.encode(pa.array(column)) for a, b in zip(part.offsets[:-1], part.offsets[1:], strict=True)]
        assert found == [[*plain.encode(text or "", add_special_tokens=False).ids, 0] for text in column]


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        Encoder(tokenizer_text(tokenizer_file("word_bpe_49k.json")))


def test_every_one_of_1500_sources_has_its_share_in_each_window(spark):
    rows = [(n, "a b c d e f g" * (1 + n % 1500 % 3), f"site-{n % 1500}") for n in range(4500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(5)
    pieces = packing.pack(docs, tokenizer_file(), sequence=100, window=100).collect()
    totals = Counter()
    for p in pieces:
        totals[p["doc_id"] % 1500] += p["length"]
    whole = sum(totals.values())
    windows = -(-whole // 10_000)
    assert windows > 5 and len(totals) == 1500
    for end in range(100, 100 * windows - 100, 100):
        given = Counter()
        for p in pieces:
            if p["sequence_id"] < end:
                given[p["doc_id"] % 1500] += p["length"]
        # Windows begin within a window's length of these places.
        assert all(abs(given[source] - total * end * 100 / whole) <= total / windows + 1 for source, total in totals.items())
    weighed = packing.pack(docs, tokenizer_file(), sequence=100, window=100, targets={"site-7": 50.0}).collect()
    early = Counter(p["doc_id"] % 1500 for p in weighed for _ in range(p["length"]) if p["sequence_id"] < 20)
    assert early[7] == totals[7] > 3 * early[17]


def test_scores_replace_columns_of_their_names(spark):
    rows = [(n, text, text == "good words here", "aa" if n % 2 else "bb", None) for n, text in enumerate(["good words here", "bad bad bad"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score boolean, lang string, lang_pred int")
    labels = docs.selectExpr("doc_id", "CAST(score AS INT) AS quality")
    rated = quality.score(docs, quality.train(docs, labels))
    assert rated.columns == docs.columns and {r["score"] > 0.5 for r in rated.where("text like 'good%'").collect()} == {True}
    named = language.identify(docs, language.train(docs))
    assert named.columns == docs.columns and {r["lang_pred"] for r in named.collect()} <= {"aa", "bb"}
