"""Language identification by known words, backing off to shorter and shorter letter runs.

The model holds the relative frequency of every word of each language, and of its
letter n-grams. A word that any language knows is scored by its frequencies. One
that none knows is scored by its longest n-grams of which some are known, down to
single letters. A text's language is the one with the highest total.

Only frequencies above zero are stored, so the model grows with what the languages
hold and not with their number times all words. What a language lacks counts as
equally rare in all of them, whatever the amount of text each was learned from.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicat.llm.frames import filled, with_columns
from sonicat.llm.textbytes import RangeHashes, Words, mix64, slices, words

#: About so many rows of each language are learned from, and all rows of one that has fewer.
SAMPLE_ROWS = 20_000
GRAMS = (4, 3, 2, 1)
UNKNOWN = "und"
#: Count that stands for an entry that a language lacks, in the language with the most text.
_ABSENT = 0.1

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000))
    return _letters[0]


def _letter_words(column: pa.Array) -> Iterator[tuple[int, int, Words, RangeHashes]]:
    """(first row, last row, words, hashes of character ranges) of lower-cased texts; words are runs of letters."""
    for part in slices(pc.utf8_lower(column)):
        characters = np.frombuffer(part.data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
        begins = np.concatenate(([0], np.cumsum((part.data & 0xC0) != 0x80)))
        yield part.first, part.last, words(characters, begins[part.offsets], _is_letter()), RangeHashes(mix64(characters.astype(np.uint64)))


def _each(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _grams(starts: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of each n-gram of the given words, and how many each word has."""
    counts = np.maximum(ends - starts - size + 1, 0)
    return _each(starts, counts), counts


@dataclass
class Table:
    """Words, or n-grams of one size: sorted hashes, and for each its first entry; an entry is a language and a score."""

    keys: np.ndarray
    first: np.ndarray
    langs: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, langs: np.ndarray, counts: np.ndarray) -> "Table":
        """Scores are logarithms of how much more frequent an entry is than one that is lacking."""
        order = np.argsort(keys, kind="stable")
        keys, langs, counts = keys[order], langs[order], counts[order]
        totals = np.bincount(langs, weights=counts) if len(langs) else np.ones(1)
        scores = np.log(counts / totals[langs] * totals.max() / _ABSENT).astype(np.float32)
        distinct, first = np.unique(keys, return_index=True)
        return cls(distinct, np.append(first, len(keys)), langs, scores)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first entry, number of entries) of each key; none for one that is not known."""
        if len(self.keys) == 0:
            return (np.zeros(len(keys), dtype=np.int64),) * 2
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.first[at], np.where(self.keys[at] == keys, self.first[at + 1] - self.first[at], 0)


def train(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = SAMPLE_ROWS) -> dict:
    """Count words and n-grams of rows with a language; returns what :func:`identify` needs.

    Of a language with more than ``sample`` rows about so many are used, chosen by
    the hashes of their ids; of any other language all are. Every word and n-gram
    of these rows is kept, at about 14 bytes for each language that has it. A
    language whose rows hold no letters is not learned.
    """
    named = docs.where(F.col(lang).isNotNull() & F.col(id).isNotNull()).select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    sizes = sorted(tuple(row) for row in named.groupBy("lang").count().collect())
    numbered = docs.sparkSession.createDataFrame([(k, *row) for k, row in enumerate(sizes)], "number smallint, lang string, rows bigint")
    spot = F.shiftrightunsigned(F.xxhash64("id"), 11) * F.lit(2.0**-53)
    rows = named.join(F.broadcast(numbered), "lang").where(spot * F.col("rows") < sample).select("text", "number")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch["number"].to_numpy()
            for first, last, found, ranges in _letter_words(batch["text"]):
                of_word = numbers[first:last][found.rows]
                for number in np.unique(of_word):
                    own = of_word == number
                    starts, ends = found.starts[own], found.ends[own]
                    for size in (0, *GRAMS):
                        at, _ = _grams(starts, ends, size) if size else (starts, None)
                        keys, counts = np.unique(ranges.of(at, at + size if size else ends), return_counts=True)
                        columns = [np.full(len(keys), number), np.full(len(keys), size, dtype=np.int8), keys.view(np.int64), counts]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["number", "size", "key", "n"])

    counted = rows.mapInArrow(count, "number smallint, size tinyint, key bigint, n bigint")
    # Bounded by the sample.
    kept = counted.groupBy("number", "size", "key").agg(F.sum("n").alias("n")).toArrow()
    number, size, key, n = (kept[name].to_numpy() for name in ("number", "size", "key", "n"))
    learned, number = np.unique(number, return_inverse=True)
    number = number.astype(np.int16)
    tables = {s: Table.of(key[size == s].view(np.uint64), number[size == s], n[size == s]) for s in (0, *GRAMS)}
    return {"langs": [sizes[k][0] for k in learned], "tables": tables}


def _word_entries(model: dict, starts: np.ndarray, ends: np.ndarray, ranges: RangeHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number of entries of each word, their languages, their scores), word by word; those of n-grams are averaged."""
    words_of, langs, scores = [], [], []
    left = np.arange(len(starts))
    for size in (0, *GRAMS):
        places, parts = _grams(starts[left], ends[left], size) if size else (starts, np.ones(len(left), dtype=np.int64))
        table: Table = model["tables"][size]
        first, counts = table.find(ranges.of(places, places + size if size else ends))
        of_part = np.repeat(np.arange(len(left)), parts)
        known = np.bincount(of_part[counts > 0], minlength=len(left))
        at, word = _each(first, counts), np.repeat(of_part, counts)
        words_of.append(left[word])
        langs.append(table.langs[at])
        scores.append(table.scores[at] / known[word])
        left = left[known == 0]
        if len(left) == 0:
            break
    word = np.concatenate(words_of)
    order = np.argsort(word, kind="stable")
    return np.bincount(word, minlength=len(starts)), np.concatenate(langs)[order], np.concatenate(scores)[order]


def _totals(model: dict, found: Words, ranges: RangeHashes) -> np.ndarray:
    """Each row's score in each language: the sum of its words' scores."""
    _, example, which = np.unique(ranges.of(found.starts, found.ends), return_index=True, return_inverse=True)
    counts, langs, scores = _word_entries(model, found.starts[example], found.ends[example], ranges)
    first = np.cumsum(counts) - counts
    pairs, times = np.unique(found.rows * len(example) + which, return_counts=True)
    row, word = np.divmod(pairs, max(1, len(example)))
    at = _each(first[word], counts[word])
    cells = np.repeat(row, counts[word]) * len(model["langs"]) + langs[at]
    shape = len(found.first) - 1, len(model["langs"])
    return np.bincount(cells, weights=np.repeat(times, counts[word]) * scores[at], minlength=shape[0] * shape[1]).reshape(shape)


def identify(docs: DataFrame, model: dict, text: str = "text", name: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with each text's language and its probability among the learned ones, which replace columns of their names.

    A null text, one without letters, and any text when no language was learned
    are ``und`` with probability 0. Of languages with equal totals the first in
    alphabetical order wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = with_columns(docs, **{name: "string", score: "double"})

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        langs = np.array([*model["langs"], UNKNOWN], dtype=object)
        for batch in batches:
            best = np.full(len(batch), len(langs) - 1)
            sure = np.zeros(len(batch))
            for first, last, found, ranges in _letter_words(batch[text]) if len(langs) > 1 else ():
                totals = _totals(model, found, ranges)
                some = np.flatnonzero(found.counts)
                totals = np.exp(totals[some] - totals[some].max(axis=1, keepdims=True))
                best[first + some] = totals.argmax(axis=1)
                sure[first + some] = totals.max(axis=1) / totals.sum(axis=1)
            yield filled(batch, schema, **{name: pa.array(langs[best], pa.string()), score: pa.array(sure)})

    return docs.mapInArrow(rate, schema)
