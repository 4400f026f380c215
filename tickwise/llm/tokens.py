"""Token ids of whole texts, with each distinct word encoded once per worker.

The tokenizers in use never join text across certain places: before a space that follows
or precedes a non-blank character, between a letter and punctuation, and between a single
line feed and a letter.  A text's ids are therefore those of its parts between these
places.  Texts with longer runs of blanks are encoded whole, and so are texts with the name
of an added token, such as <|endoftext|>, which the library turns into that token's id.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickwise.llm import text as tx

SLICE_BYTES = 2 << 20
KEPT_WORDS = 1_500_000
WORDS_PER_CALL = 2000
BLANK = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
BLANK_RUN = rf"{BLANK} (?:{BLANK}|\z)"

LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
PUNCTUATION = tx.PUNCTUATION & (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)
SOLID = (np.arange(256) < 128) & ~tx.BLANKS & (np.arange(256) > 0x20)

_loaded: dict[str, WordEncoder] = {}


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file; its known words last from task to task."""
    if path not in _loaded:
        _loaded[path] = WordEncoder(path)
    return _loaded[path]


class WordEncoder:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.plain = Tokenizer.from_file(path)
        added = self.plain.get_added_tokens_decoder()
        self.whole = "|".join([BLANK_RUN, *[re.escape(t.content) for t in added.values()]])
        self.end, mark = max((i, t.content) for i, t in added.items() if t.special)
        self.mark = mark.encode()
        self.known = np.zeros(0, np.uint64)
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column, and where each row's ids begin; a null text has none."""
        data, offsets = tx.utf8(column)
        cut = data == 0x20
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        cut[1:] |= LETTER[data[:-1]] & PUNCTUATION[data[1:]]
        cut[2:] |= SOLID[data[:-2]] & (data[1:-1] == 0x0A) & LETTER[data[2:]]
        starts = np.flatnonzero(cut)
        first = np.searchsorted(starts, offsets)
        words, at, back = np.unique(tx.span_hashes(data, starts, np.append(starts[1:], len(data))), return_index=True, return_inverse=True)
        begin, size = self.ranges(data, words, starts[at], np.append(starts[1:], len(data))[at])
        begin, size = begin[back], size[back]
        ends = np.cumsum(size)
        ids = self.pool[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + size, size)]
        rows = np.concatenate([[0], ends])[first]
        odd = np.flatnonzero(pc.fill_null(pc.match_substring_regex(column, self.whole), False).to_numpy(zero_copy_only=False))
        if len(odd):
            parts = [ids[a:b] for a, b in zip(rows[:-1], rows[1:], strict=True)]
            for k, found in zip(odd.tolist(), self.plain.encode_batch_fast(column.take(pa.array(odd)).to_pylist(), add_special_tokens=False), strict=True):
                parts[k] = np.array(found.ids, np.uint32)
            ids, rows = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        if len(self.known) > KEPT_WORDS:  # keep what this slice used, so that memory stays bounded
            self.known, self.begin, self.size, self.used = self.known[:0], self.begin[:0], self.size[:0], 0
        return ids, rows

    def ranges(self, data: np.ndarray, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each distinct word lie in the pool; new words are encoded."""
        place = np.searchsorted(self.known, words)
        new = np.flatnonzero(np.append(self.known, 0)[place] != words) if len(self.known) else np.arange(len(words))
        if len(new):
            ids, sizes = self.encode_words([data[s:e].tobytes() for s, e in zip(starts[new].tolist(), ends[new].tolist(), strict=True)])
            while self.used + len(ids) > len(self.pool):
                self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
            self.pool[self.used : self.used + len(ids)] = ids
            self.known = np.insert(self.known, place[new], words[new])
            self.begin = np.insert(self.begin, place[new], self.used + np.cumsum(sizes) - sizes)
            self.size = np.insert(self.size, place[new], sizes)
            self.used += len(ids)
            place = np.searchsorted(self.known, words)
        return self.begin[place], self.size[place]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words at a time, told apart by a special token that no word can give."""
        out, sizes = [], []
        for at in range(0, len(words), WORDS_PER_CALL):
            part = words[at : at + WORDS_PER_CALL]
            joined = (self.mark.join(part) + self.mark).decode()
            ids = np.array(self.plain.encode(joined, add_special_tokens=False).ids, np.uint32)
            stops = np.flatnonzero(ids == self.end)
            if len(stops) == len(part) and b"<|" not in b" ".join(part):
                out.append(np.delete(ids, stops))
                sizes.append(np.diff(stops, prepend=-1) - 1)
            else:
                found = [x.ids for x in self.plain.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)]
                out.append(np.array([i for x in found for i in x], np.uint32))
                sizes.append(np.array([len(x) for x in found], np.int64))
        return np.concatenate(out), np.concatenate(sizes)


def with_end(ids: np.ndarray, rows: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with one more id after each row."""
    return np.insert(ids, rows[1:], np.uint32(end)), rows + np.arange(len(rows))
