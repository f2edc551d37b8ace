"""Token ids of whole texts, with every distinct chunk of text encoded once per task.

Tokenizers never join what lies on both sides of certain white space, so a text's
ids are those of its chunks one after the other. Two kinds of tokenizers are known:
``words`` drops white space, and its chunks are words; ``bytes`` keeps it, and its
chunks begin with the white space before a word. The ids equal those of encoding
the whole text in one call.
"""

from __future__ import annotations

import json

import numpy as np

from .words import prefix_hashes, stretch_hashes, words

SLICE_BYTES = 1 << 21
MAX_CACHED_CHUNKS = 1_500_000
_JOINED = 500

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 13, 32]] = True
_PRINTED = np.zeros(256, bool)
_PRINTED[33:127] = True
#: Bytes that begin a character other than white space; C2, E1, E2 and E3 also begin white space.
_SOLID = _PRINTED.copy()
_SOLID[0xC3:0xF5] = True
_SOLID[[0xE1, 0xE2, 0xE3]] = False


def byte_level_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of stretches that a byte-level tokenizer encodes apart, and each text's first one.

    White space always ends a token, and of several blanks only the last goes with the word behind it.
    """
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        cut[1:-1] = _PRINTED[data[:-1]] & _BLANK[data[1:]]
        cut[1:-2] |= (data[1:-1] == 32) & _SOLID[data[2:]]
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    return edges[:-1], edges[1:], np.searchsorted(edges[:-1], offsets)


class TextEncoder:
    """Encodes slices of texts; the ids of chunks are kept in arrays of a bounded size."""

    def __init__(self, definition: str, kind: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.chunks = {"words": words, "bytes": byte_level_chunks}[kind]
        special = [t for t in json.loads(definition)["added_tokens"] if t["special"]]
        self.marks = [t["content"].encode() for t in special]
        self.mark, self.mark_id = (special[0]["content"], special[0]["id"]) if special else (None, None)
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _each(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_apart(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and number of ids of each text; texts go together in one call, with a special token between them."""
        if self.mark is None:
            apart = self._each(texts)
            return np.concatenate([np.asarray(x, np.uint32) for x in apart]), np.array([len(x) for x in apart], np.int32)
        ids = np.array(self._each([self.mark.join(texts)])[0], np.uint32)
        between = np.flatnonzero(ids == self.mark_id)
        return np.delete(ids, between), np.diff(np.concatenate([[-1], between, [len(ids)]])).astype(np.int32) - 1

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        starts, counts = [], []
        for i in range(0, len(texts), _JOINED):
            ids, n = self._encode_apart(texts[i:i + _JOINED])
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(ids), np.uint32)])
            self.ids[self.used:self.used + len(ids)] = ids
            starts.append(self.used + np.cumsum(n, dtype=np.int64) - n)
            counts.append(n)
            self.used += len(ids)
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.starts = np.insert(self.starts, at, np.concatenate(starts))
        self.counts = np.insert(self.counts, at, np.concatenate(counts))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, and where each text's ids begin (one more entry than texts)."""
        raw = data.tobytes()
        if any(m in raw for m in self.marks):  # a special token changes how its surroundings are split
            ids = self._each([raw[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())])
            return (np.fromiter((i for x in ids for i in x), np.uint32),
                    np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)]))
        begins, ends, first = self.chunks(data, offsets)
        if not len(begins):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        keys, at, which = np.unique(stretch_hashes(prefix_hashes(data, fold_case=False), begins, ends),
                                    return_index=True, return_inverse=True)
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if np.any(new) and len(self.keys) + np.count_nonzero(new) > MAX_CACHED_CHUNKS:
            self._clear()
            new[:] = True
        if np.any(new):
            self._learn(keys[new], [raw[s:e].decode() for s, e in zip(begins[at[new]].tolist(), ends[at[new]].tolist())])
        place = np.searchsorted(self.keys, keys)[which]
        counts = self.counts[place]
        total = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        gather = np.arange(total[-1]) + np.repeat(self.starts[place] - total[:-1], counts)
        return self.ids[gather], total[first]
