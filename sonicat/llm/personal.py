"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Patterns find the sure cases. A skip-chain conditional random field finds more: values
that are cut, mistyped or written differently. It labels each word that holds a digit
or an ``@`` (all others are taken as free of personal data), with potentials between
neighbouring words and between distant words of a document that repeat each other in
whole or at their end. Loopy belief propagation carries what is known about one
occurrence to the others. The field learns from the words that the patterns mark.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicat.llm.frames import with_columns

KINDS = ("email", "ip", "card", "phone")
#: Label 0: none. Then the first word of each kind, then the following ones.
LABELS = 1 + 2 * len(KINDS)

#: Different texts to learn from at most, and the longest of them in characters.
SAMPLE_TEXTS, SAMPLE_LENGTH = 6000, 20_000
#: Weights that features are hashed to, and features of each word.
FEATURES, _PER_WORD = 1 << 13, 7
_STEPS, _RATE, _PENALTY = 80, 0.6, 2e-3
_ROUNDS = 40
#: What similar words add for having the same kind, as long as the texts learned from don't tell otherwise.
_AGREE = 3.0
_KIND_OF = np.array([0, *range(1, len(KINDS) + 1), *range(1, len(KINDS) + 1)])

# What follows a run of digits decides whether it begins an address, so no later digit of the run needs a try.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Words with a digit or an @.
_WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")

_EDGES = " .,;:!?\"'()[]{}<>|*%$#&="
_SHAPE = str.maketrans("123456789" + "ABCDEFGHIJKLMNOPQRSTUVWXYZbcdefghijklmnopqrstuvwxyz", "0" * 9 + "a" * 51)

SPANS = "array<struct<kind: string, start: int, end: int, sure: boolean>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for match in _DOMAIN.finditer(text):
        # The part before the @ reaches back to the last character that it can't have, or to the last address.
        start = match.start()
        while start > last and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        if start < match.start():
            yield start, match.end()
            last = match.end()


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def sure_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what the patterns find, by kind and place."""
    found = [(0, *span) for span in _emails(text)] if "@" in text else []
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split("."))]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 13 and 13 <= len(digits := _digits(match[0])) <= 19 and _luhn(digits):
            found.append((2, *match.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15] if "+" in text else []
    return found


class _Graph(NamedTuple):
    """Words of many texts with their features, and the edges between them: ``chain`` to the next word, ``skip`` to the next similar one."""

    spans: np.ndarray
    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _shape(word: str) -> str:
    return word[:40].translate(_SHAPE)


def _short(shape: str) -> str:
    return re.sub(r"(.)\1+", r"\1", shape)


def _graph(texts: list[str]) -> _Graph:
    spans, features, chain, skip = [], [], [], []
    for text in texts:
        seen, last = {}, None
        for match in _WORD.finditer(text):
            i, start, end = len(spans), match.start(), match.end()
            word = text[start:end].strip(_EDGES) if end - start < 200 else text[start : start + 200]
            shape = _shape(text[start:end])
            near = last is not None and text[last:start].isspace()
            beside = _short(_shape(text[end : end + 12].split(maxsplit=1)[0])) if text[end : end + 12].strip() else ""
            names = (f"s{shape}", f"c{_short(shape)}", f"n{min(len(_digits(word)), 20)}", f"d{word.count('.')}@{word.count('@')}", f"l{near}", f"r{beside}", "b")
            features.append([crc32(name.encode()) % FEATURES for name in names])
            spans.append((start, end))
            if near:
                chain.append((i - 1, i))
            plain = "".join(filter(str.isalnum, word)).lower()
            links = set()
            for key in (plain, plain[-6:]) if len(plain) >= 6 else ():
                if key in seen:
                    links.add((seen[key], i))
                seen[key] = i
            skip += links
            last = end
    pairs = lambda edges: np.array(edges, dtype=np.int64).reshape(-1, 2)
    return _Graph(pairs(spans), np.array(features, dtype=np.int64).reshape(len(spans), _PER_WORD), pairs(chain), pairs(skip))


class Field(NamedTuple):
    """Weights of the field: of a word's features, and of neighbouring and of similar words' labels."""

    words: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _scaled(logs: np.ndarray) -> np.ndarray:
    return np.exp(logs - logs.max(axis=1, keepdims=True))


def _beliefs(graph: _Graph, field: Field) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each word's label probabilities, and the expected number of edges for each pair of labels, by loopy belief propagation."""
    own = field.words[graph.features].sum(axis=1)
    kinds = [(edges, np.exp(weights)) for edges, weights in ((graph.chain, field.chain), (graph.skip, field.skip))]
    sent = [np.zeros((2, len(edges), LABELS)) for edges, _ in kinds]
    for step in range(_ROUNDS):
        total = own.copy()
        for (edges, _), (forth, back) in zip(kinds, sent):
            np.add.at(total, edges[:, 1], forth)
            np.add.at(total, edges[:, 0], back)
        change, counts = 0.0, []
        for (edges, weights), messages in zip(kinds, sent):
            left, right = _scaled(total[edges[:, 0]] - messages[1]), _scaled(total[edges[:, 1]] - messages[0])
            forth, back = left @ weights, right @ weights.T
            counts.append(((left / (forth * right).sum(axis=1, keepdims=True)).T @ right) * weights)
            for message, new in zip(messages, (forth, back)):
                new = np.log(new / new.sum(axis=1, keepdims=True))
                change = max(change, float(np.abs(new - message).max(initial=0)))
                message[:] = new if step < 5 else (new + message) / 2
        if change < 1e-3:
            break
    chance = _scaled(total)
    return chance / chance.sum(axis=1, keepdims=True), counts


def _labels(graph: _Graph, texts: list[str]) -> np.ndarray:
    """The label that the patterns give to each word."""
    labels, at = np.zeros(len(graph.spans), dtype=np.int64), 0
    for text in texts:
        words = sum(1 for _ in _WORD.finditer(text))
        starts, ends = graph.spans[at : at + words].T
        for kind, start, end in sure_spans(text):
            first, after = np.searchsorted(ends, start, "right"), np.searchsorted(starts, end)
            if first < after:
                labels[at + first] = 1 + kind
                labels[at + first + 1 : at + after] = 1 + kind + len(KINDS)
        at += words
    return labels


def learn(texts: list[str]) -> Field:
    """Fit the field to the words that patterns mark in ``texts``: gradient ascent on the likelihood, with expected counts by belief propagation."""
    graph = _graph(texts)
    labels = _labels(graph, texts)
    # Patterns miss some occurrences of what they mark elsewhere: words that are similar to a marked one teach nothing by having no mark.
    marked = labels[graph.skip] > 0
    unsure = np.zeros(len(labels), dtype=bool)
    unsure[graph.skip[marked.any(axis=1)]] = True
    unsure &= labels == 0
    graph = graph._replace(chain=graph.chain[~unsure[graph.chain].any(axis=1)], skip=graph.skip[~unsure[graph.skip].any(axis=1)])
    prior = Field(np.zeros((FEATURES, LABELS)), np.zeros((LABELS, LABELS)), _AGREE * (_KIND_OF[:, None] == _KIND_OF))
    field = Field(*[weights.copy() for weights in prior])
    if not len(labels):
        return field
    given = np.eye(LABELS)[labels]
    seen = [np.zeros((LABELS, LABELS)) for _ in range(2)]
    for count, edges in zip(seen, (graph.chain, graph.skip)):
        np.add.at(count, (labels[edges[:, 0]], labels[edges[:, 1]]), 1)
    squares = [np.full(weights.shape, 1e-8) for weights in field]
    for _ in range(_STEPS):
        chance, expected = _beliefs(graph, field)
        of_words = np.zeros_like(field.words)
        for feature in graph.features.T:
            np.add.at(of_words, feature[~unsure], (given - chance)[~unsure])
        gradients = [of_words, seen[0] - expected[0], seen[1] - expected[1]]
        for weights, start, gradient, square in zip(field, prior, gradients, squares):
            gradient = gradient - _PENALTY * len(labels) ** 0.5 * (weights - start)
            square += gradient * gradient
            weights += _RATE * gradient / np.sqrt(square)
    return field


def _found(texts: list[str], field: Field) -> list[list[dict]]:
    """All spans in each text, by kind and place: the patterns' ones, and runs of labelled words that touch none of those."""
    graph = _graph(texts)
    chosen = np.zeros(len(graph.spans), dtype=np.int64)
    if len(chosen):
        chance = _beliefs(graph, field)[0]
        chosen = np.where(chance[:, 0] < 0.5, chance[:, 1:].argmax(axis=1) + 1, 0)
    linked = np.zeros(len(chosen), dtype=bool)
    linked[graph.chain[:, 1]] = True
    found, at = [], 0
    for text in texts:
        sure = sure_spans(text)
        spans = [(kind, start, end, True) for kind, start, end in sure]
        words = sum(1 for _ in _WORD.finditer(text))
        for i in np.flatnonzero(chosen[at : at + words]) + at:
            kind, (start, end) = (chosen[i] - 1) % len(KINDS), graph.spans[i]
            goes_on = chosen[i] > len(KINDS) and linked[i] and spans and not spans[-1][3] and spans[-1][0] == kind and chosen[i - 1]
            if goes_on:
                spans[-1] = (kind, spans[-1][1], int(end), False)
            else:
                spans.append((int(kind), int(start), int(end), False))
        ordered = sorted(sure, key=lambda span: span[1])
        starts, reach = np.array([span[1] for span in ordered]), np.maximum.accumulate([span[2] for span in ordered] or [0])
        kept = []
        for kind, start, end, known in spans:
            if not known:
                before = int(np.searchsorted(starts, end)) if len(starts) else 0
                if before and reach[before - 1] > start:
                    continue
                inner = text[start:end]
                start, end = start + len(inner) - len(inner.lstrip(_EDGES)), end - len(inner) + len(inner.rstrip(_EDGES))
            if start < end:
                kept.append((kind, start, end, known))
        found.append([{"kind": KINDS[kind], "start": start, "end": end, "sure": known} for kind, start, end, known in sorted(kept)])
        at += words
    return found


def train(docs: DataFrame, column: str = "text") -> Field:
    """Learn the field from up to ``SAMPLE_TEXTS`` different texts of ``docs`` that hold an ``@`` or longer numbers.

    They are those with the smallest hashes, so copies of a text count once. Texts above
    ``SAMPLE_LENGTH`` characters are not learned from.
    """
    texts = docs.select(F.col(column).alias("text")).where((F.length("text") <= SAMPLE_LENGTH) & F.col("text").rlike("@|[0-9]{3}"))
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    last = hashed.select("hash").distinct().orderBy("hash").limit(SAMPLE_TEXTS).agg(F.max("hash")).first()[0]
    if last is None:
        return learn([])
    sample = hashed.where(F.col("hash") <= last).dropDuplicates(["hash"]).orderBy("hash").select("text").coalesce(1)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = learn([text for batch in batches for text in batch.column(0).to_pylist()])
        yield pa.record_batch([pa.array([weights.astype(np.float32).tobytes()], pa.binary()) for weights in field], Field._fields)

    row = sample.mapInArrow(fit, "words binary, chain binary, skip binary").first()
    return Field(*[np.frombuffer(weights, dtype=np.float32).reshape(-1, LABELS).astype(float) for weights in row])


#: Characters of text that a task works on at a time, if a single text has no more.
_CHUNK = 4_000_000


def find_personal_data(docs: DataFrame, field: Field, column: str = "text", name: str = "personal") -> DataFrame:
    """Add the spans of personal data in each text as ``name``, which replaces a column of that name.

    Spans count characters (code points), the end exclusive; ``sure`` ones come from the
    patterns. They are sorted by kind, as in ``KINDS``, and place. A null or empty text has
    none. Texts are read whole; a task holds about 200 bytes for each word with a digit.
    """
    out = with_columns(docs, **{name: SPANS})
    source, at = docs.columns.index(column), docs.columns.index(name) if name in docs.columns else None
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("sure", pa.bool_())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts, size = [], [], 0
            for text in batch.column(source):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size > _CHUNK:
                    found += _found(texts, field)
                    texts, size = [], 0
            found += _found(texts, field)
            columns = list(batch.columns)
            if at is None:
                columns.append(pa.array(found, kind))
            else:
                columns[at] = pa.array(found, kind)
            yield pa.record_batch(columns, out.names)

    return docs.mapInArrow(search, out)
