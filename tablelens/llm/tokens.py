"""Token ids of whole texts with a public tokenizer, a word at a time.

A byte-level tokenizer cuts a text before every space that follows a word and
encodes the pieces apart, so a word always gets the same ids. Each worker
encodes a word once and copies its ids from then on, which is several times
faster than encoding running text. Texts with unusual white space, where pieces
could depend on their neighbours, are encoded directly, as are texts that hold
the name of an added token such as an end mark.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablelens.llm.words import blocks, ranges, string_bytes

KNOWN_WORDS = 500_000  #: words a worker remembers before it starts anew
BLOCK_BYTES = 1 << 22

#: White space next to white space (line breaks in a row excepted), or at either end of a text.
_UNUSUAL = r"[^\S\n][\s\p{Z}]|[\s\p{Z}][^\S\n]|\p{Z}\p{Z}|^[\s\p{Z}]|[\s\p{Z}]$|[\x{02}\x{85}\x{a0}\x{1c}-\x{1f}]"

_MARK = "\x02"  #: begins a piece that follows no space
#: More places where pieces always part: before a stop or comma that ends a word, and around a line break.
_CUTS = [(r"([\p{L}\p{N}])([.,])(\s|$)", "\\1 \x02\\2\\3"), (r"(\S)\n(\S)", "\\1 \x02\n \x02\\2")]

_encoders: dict[str, Encoder] = {}


class Encoder:
    """One worker's tokenizer and the words it has met."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        #: names of the vocabulary's added tokens, which have one id wherever they stand in a text
        self.names = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.leads = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.leads[i] = token.startswith("Ġ")  # how byte-level vocabularies write a space
        self.known: dict[str, int] = {}
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.blocks = np.zeros(0, np.int64)  # in how many blocks each word was met
        self.ids = np.zeros(0, np.uint32)

    def _forget(self) -> None:
        """Make room: only words met in several blocks stay, if they leave half of the room."""
        keep = np.flatnonzero(self.blocks > 1)
        if len(keep) > KNOWN_WORDS // 2:
            keep = keep[:0]
        words = list(self.known)
        self.known = {words[i]: k for k, i in enumerate(keep)}
        self.ids = self.ids[ranges(self.first[keep], self.count[keep])]
        self.count = self.count[keep]
        self.first = np.cumsum(self.count) - self.count
        self.blocks = np.zeros(len(keep), np.int64)

    def direct(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words: after a space, or without one where they carry the mark."""
        after = [x for x in words if not x.startswith(_MARK)]
        bare = [x for x in words if x.startswith(_MARK)]
        ids = self.direct([" " + " ".join(after)])[0] if after else np.zeros(0, np.uint32)
        first = np.flatnonzero(self.leads[ids])
        if len(first) == len(after):
            count = np.diff(np.append(first, len(ids)))
        else:
            each = self.direct([" " + x for x in after])
            ids, count = np.concatenate(each), np.array([len(x) for x in each])
        rest = self.direct([x[1:] for x in bare])
        count = np.concatenate([count, np.array([len(x) for x in rest], np.int64)])
        self.known.update(zip(after + bare, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(count) - count])
        self.count = np.concatenate([self.count, count])
        self.blocks = np.concatenate([self.blocks, np.zeros(len(words), np.int64)])
        self.ids = np.concatenate([self.ids, ids, *rest])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each."""
        odd = pc.match_substring_regex(texts, _UNUSUAL)
        for name in self.names:
            odd = pc.or_(odd, pc.match_substring(texts, name))
        odd = odd.to_numpy(zero_copy_only=False)
        plain = texts.filter(pa.array(~odd))
        for pattern, parts in _CUTS:
            plain = pc.replace_substring_regex(plain, pattern, parts)
        pieces = pc.split_pattern(pc.binary_join_element_wise(_MARK, plain, ""), " ")
        bound = pieces.offsets.to_numpy()
        coded = pieces.values.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) + len(words) > KNOWN_WORDS:
            self._forget()
        new = [x for x in words if x not in self.known]
        if new:
            self._learn(new)
        place = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        self.blocks[place] += 1
        place = place[coded.indices.to_numpy()]
        first, count = self.first[place], self.count[place]
        n = np.zeros(len(texts), np.int64)
        n[~odd] = np.diff(np.concatenate([[0], np.cumsum(count)])[bound])
        if not odd.any():
            return self.ids[ranges(first, count)], n
        whole = self.direct(texts.filter(pa.array(odd)).to_pylist())
        n[odd] = [len(x) for x in whole]
        order = np.argsort(np.concatenate([np.repeat(np.flatnonzero(~odd), np.diff(bound)), np.flatnonzero(odd)]), kind="stable")
        first = np.concatenate([first, len(self.ids) + np.cumsum(n[odd]) - n[odd]])[order]
        return np.concatenate([self.ids, *whole])[ranges(first, np.concatenate([count, n[odd]])[order])], n


def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def encoded_blocks(texts: pa.Array, path: str, end: int | None = 0) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first text, end, ids, counts)`` per block; each text ends with the id ``end``. Null texts are empty."""
    texts = texts.fill_null("")
    _, off = string_bytes(texts)
    for a, b in blocks(off, BLOCK_BYTES):
        ids, n = encoder(path).encode(texts.slice(a, b - a))
        if end is not None:
            out = np.full(len(ids) + len(n), end, np.uint32)
            n = n + 1
            keep = np.ones(len(out), bool)
            keep[np.cumsum(n) - 1] = False
            out[keep] = ids
            ids = out
        yield a, b, ids, n
