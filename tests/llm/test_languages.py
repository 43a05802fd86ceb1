"""The language model against plain counting, and its size with many languages. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from sonicat.llm import language


def write(pick, letters, n):
    return " ".join("".join(pick.choices(letters, k=pick.randint(1, 6))) for _ in range(n))


def test_languages_equal_plain_counting(spark):
    pick = random.Random(5)
    alphabets = {"aa": "abcdeé", "bb": "cdefgß", "cc": "efghij日"}
    rows = [(i, write(pick, alphabets[lang], pick.randint(1, 40)), lang) for i, lang in enumerate(sorted(alphabets) * 15)]
    counts = {size: {lang: Counter() for lang in alphabets} for size in range(5)}
    parts = lambda word, size: [word[k : k + size] for k in range(len(word) - size + 1)] if size else [word]
    for _, text, lang in rows:
        for word in re.findall(r"[^\W\d_]+", text.lower()):
            for size in range(5):
                counts[size][lang].update(parts(word, size))
    most = {size: max(c.total() for c in by.values()) for size, by in counts.items()}

    def scores(word):
        for size in (0, 4, 3, 2, 1):
            known = [p for p in parts(word, size) if any(p in c for c in counts[size].values())]
            if known:
                by = counts[size]
                return {lang: sum(math.log(by[lang][p] / by[lang].total() * most[size] / 0.1) for p in known if p in by[lang]) / len(known) for lang in by}
        return dict.fromkeys(alphabets, 0.0)

    asked = [(i, write(pick, "abcdefghijß日", 1 + i % 9) + " 12, x!") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string").repartition(3)
    found = {r["doc_id"]: r for r in language.identify(spark.createDataFrame(asked, "doc_id int, text string"), language.train(docs)).collect()}
    for key, text in asked:
        totals = Counter(dict.fromkeys(alphabets, 0.0))
        for word in re.findall(r"[^\W\d_]+", text.lower()):
            totals.update(scores(word))
        top = max(totals.values())
        assert totals[found[key]["lang_pred"]] == pytest.approx(top, rel=1e-5)
        assert found[key]["score"] == pytest.approx(1 / sum(math.exp(t - top) for t in totals.values()), rel=1e-3)


def test_the_model_of_200_languages_holds_only_what_each_has(spark):
    pick = random.Random(7)
    own = {f"l{n:03}": [chr(0x4E00 + 40 * n + pick.randrange(40)) * 2 + chr(0x4E00 + 40 * n + k) for k in range(40)] for n in range(200)}
    rows = [(n, " ".join(words), lang) for n, (lang, words) in enumerate(own.items())] + [(900, "12 !", "none"), (901, None, "none")]
    model = language.train(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    assert model["langs"] == sorted(own) and len(model["tables"][0].scores) == 200 * 40
    asked = spark.createDataFrame([(n, " ".join(words[:3]), lang) for n, (lang, words) in enumerate(own.items())], "doc_id int, text string, lang string")
    assert language.identify(asked, model).where("lang_pred <> lang").isEmpty()


def test_a_language_of_few_words_does_not_win_other_texts(spark):
    pick = random.Random(9)
    rows = [(i, write(pick, "abcdef", 200), "much") for i in range(40)] + [(99, "uvw xyz", "few")]
    model = language.train(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    asked = spark.createDataFrame([(1, write(pick, "abcdef", 30)), (2, "xyz xyw")], "doc_id int, text string")
    assert [r["lang_pred"] for r in language.identify(asked, model).orderBy("doc_id").collect()] == ["much", "few"]
