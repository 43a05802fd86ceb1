"""Token ids of whole texts with a public byte-level BPE tokenizer.

A byte-level BPE tokenizer first splits a text into pieces that never span the
start of a run of white space after a visible character, nor a letter followed
by punctuation. The ids of a text are therefore those of its chunks between such
places, and in a corpus the same chunks come again and again. Each chunk is
encoded once and remembered, which takes a fraction of the time.

Where a text spells out an added token such as ``<|endoftext|>``, it gets that
token's id, as the tokenizer gives it.
"""

import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sonicat.llm.textbytes import NOT_SPACE, Slice, byte_hashes, slices

#: Chunks remembered by a Python worker, about 40 bytes each.
REMEMBERED = 1_500_000
#: Bytes encoded by one call; the tokenizer keeps some hundred bytes for each.
CALL_BYTES = 1 << 16

_LETTER = np.zeros(256, dtype=bool)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[0x21:0x30] = _MARK[0x3A:0x41] = _MARK[0x5B:0x61] = _MARK[0x7B:0x7F] = True
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[0x21:0x7F] = True
_LATIN = np.zeros(256, dtype=bool)
_LATIN[0xC3:0xCC] = True


@dataclass
class Encoded:
    """Rows ``first`` .. ``last`` - 1: their ids one after another, and where each row starts (one more entry than rows)."""

    first: int
    last: int
    ids: np.ndarray
    offsets: np.ndarray


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _added_tokens(definition: str) -> dict[bytes, int]:
    """The tokens that are found in a text before it is split; raises a ValueError unless the tokenizer is a plain byte-level one."""
    parts = json.loads(definition)
    split = parts.get("pre_tokenizer") or {}
    plain = parts.get("normalizer") is None and split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
    added = parts.get("added_tokens") or []
    if not plain or any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in added):
        raise ValueError("only byte-level tokenizers without normalizer, prefix space and tokens that take in white space are supported")
    return {token["content"].encode(): token["id"] for token in sorted(added, key=lambda token: -len(token["content"]))}


class Encoder:
    """Encodes columns of text with a byte-level BPE tokenizer; ``end`` follows the ids of every row."""

    def __init__(self, definition: str, end: int = 0):
        self.added = _added_tokens(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        # Chunks are encoded side by side, where pieces of different texts might spell out an added token.
        self.tokenizer.encode_special_tokens = True
        size = self.tokenizer.get_vocab_size()
        lengths = [len(self.tokenizer.id_to_token(i) or "") for i in range(size)]
        self.lengths = np.array(lengths, dtype=np.int64)
        self.end = end
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.at = np.zeros(0, dtype=np.int64)
        self.sizes = np.zeros(0, dtype=np.int64)
        self.pool = np.zeros(0, dtype=np.uint32)

    def encode(self, column: pa.Array):
        """The column's rows as ``Encoded`` groups; null texts have only the end id."""
        for part in slices(column):
            yield self._encode(part)

    def _chunks(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        data = part.data
        before, here = data[:-1], data[1:]
        solid = _VISIBLE[before]
        solid[1:] |= _LATIN[data[:-2]] & (before[1:] >= 0x80)
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = (solid & ~NOT_SPACE[here]) | (_LETTER[before] & _MARK[here])
        cut[part.offsets] = True
        for start, end in self._spelled_out(part):
            cut[start : end + 1] = False
            cut[[start, end]] = True
        edges = np.flatnonzero(cut)
        return edges[:-1], edges[1:]

    def _spelled_out(self, part: Slice) -> list[tuple[int, int]]:
        """Where rows spell out added tokens, from the left; the longest one counts."""
        raw, found = part.data.tobytes(), []
        for token in self.added:
            start = raw.find(token)
            while start >= 0:
                row = np.searchsorted(part.offsets, start, side="right")
                found.append((start, -len(token), start + len(token) <= part.offsets[row]))
                start = raw.find(token, start + 1)
        spans, last = [], 0
        for start, size, inside in sorted(found):
            if inside and start >= last:
                last = start - size
                spans.append((start, last))
        return spans

    def _encode(self, part: Slice) -> Encoded:
        rows = part.last - part.first
        if len(part.data) == 0:
            return Encoded(part.first, part.last, np.full(rows, self.end, dtype=np.uint32), np.arange(rows + 1))
        starts, ends = self._chunks(part)
        keys = byte_hashes(part.data).of(starts, ends)
        distinct, example, which = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) + len(distinct) > REMEMBERED:
            self.forget()
        known = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), dtype=bool)
        if len(self.keys):
            new = self.keys[np.minimum(known, len(self.keys) - 1)] != distinct
        if new.any():
            self._learn(part.data, distinct[new], starts[example[new]], ends[example[new]])
            known = np.searchsorted(self.keys, distinct)
        at, sizes = self.at[known][which], self.sizes[known][which]

        # Ids of the chunks, with room for one end id after each row.
        row = np.searchsorted(part.offsets, starts, side="right") - 1
        begins = np.cumsum(sizes) - sizes + row
        offsets = np.zeros(rows + 1, dtype=np.int64)
        offsets[1:] = np.cumsum(np.bincount(row, weights=sizes, minlength=rows).astype(np.int64) + 1)
        ids = np.full(offsets[-1], self.end, dtype=np.uint32)
        step = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        ids[np.repeat(begins, sizes) + step] = self.pool[np.repeat(at, sizes) + step]
        return Encoded(part.first, part.last, ids, offsets)

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode the given chunks, many to a call.

        Chunks that start with white space keep apart by themselves; a line
        break goes before each of the others.
        """
        raw = data.tobytes()
        begin, end, lengths = data[starts], data[ends - 1], ends - starts
        # White space beyond ASCII, which only such characters can be, would join a break next to it.
        solid = _VISIBLE[end] | ((end >= 0x80) & (lengths > 1) & _LATIN[data[ends - 2]])
        alone = ~solid | ((begin >= 0x80) & ~_LATIN[begin])
        broken = NOT_SPACE[begin]
        sizes = np.zeros(len(keys), dtype=np.int64)
        pools = []
        # Elsewhere a chunk never goes on from letters to marks, so only spelled-out tokens are found here.
        longest = max(map(len, self.added), default=0)
        for k in np.flatnonzero(lengths <= longest).tolist() if longest and any(token in raw for token in self.added) else ():
            token = self.added.get(raw[starts[k] : ends[k]])
            if token is not None:
                sizes[k] = 1
                pools.append((np.array([k]), np.array([token], dtype=np.uint32)))
        listed = sizes > 0
        alone &= ~listed
        if alone.any():
            some = np.flatnonzero(alone)
            parts = self._ids([raw[a:b] for a, b in zip(starts[some].tolist(), ends[some].tolist(), strict=True)])
            sizes[some] = [len(p) for p in parts]
            pools.append((some, np.concatenate(parts)))
        for group, gap in ((np.flatnonzero(~alone & ~listed & ~broken), b""), (np.flatnonzero(~alone & ~listed & broken), b"\n")):
            if len(group) == 0:
                continue
            ending = np.cumsum(lengths[group])
            bounds = np.searchsorted(ending, np.arange(CALL_BYTES, ending[-1] + CALL_BYTES, CALL_BYTES), side="right")
            bounds = np.unique(np.concatenate(([0], bounds, [len(group)])))
            for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
                some = group[lo:hi]
                texts = (raw[a:b] for a, b in zip(starts[some].tolist(), ends[some].tolist(), strict=True))
                (ids,) = self._ids([gap + gap.join(texts)])
                last = np.cumsum(lengths[some] + len(gap))
                upto = np.searchsorted(np.cumsum(self.lengths[ids]), last, side="right")
                counts = np.diff(upto, prepend=0) - len(gap)
                sizes[some] = counts
                if gap:
                    keep = np.ones(len(ids), dtype=bool)
                    keep[upto - counts - 1] = False
                    ids = ids[keep]
                pools.append((some, ids))
        at = np.zeros(len(keys), dtype=np.int64)
        base = len(self.pool)
        for some, ids in pools:
            at[some] = base + np.cumsum(sizes[some]) - sizes[some]
            base += len(ids)
        self.pool = np.concatenate([self.pool, *(ids for _, ids in pools)])
        merged = np.concatenate([self.keys, keys])
        order = np.argsort(merged, kind="stable")
        self.keys = merged[order]
        self.at = np.concatenate([self.at, at])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]

    def _ids(self, texts: list[bytes]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast([text.decode("utf-8") for text in texts], add_special_tokens=False)
        return [np.array(one.ids, dtype=np.uint32) for one in found]
