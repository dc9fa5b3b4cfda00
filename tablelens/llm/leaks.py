"""Benchmark questions inside documents, also when their numbers and names were changed.

Words lose punctuation and case; numbers, names and units of measure become
typed placeholders ("slots"). What the benchmark writes as a name is one in any
spelling, as texts in capitals or in lower case show no names. Windows of such template words are looked up among
the windows of the benchmark. Matching windows on one alignment of a document
with an item count when their slots hold the item's own values, or when the
alignment replaces values one for one (every "12" of the item by the same other
number, and no two values by the same one). Windows made mostly of slots look like
any list of numbers: they are compared only beside a matching window. Words as
written are looked up too, so a copy counts whatever it is made of.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.names import unused
from tablelens.llm.words import SPACE, block_words, blocks, fold, inside, mix, ranges, string_bytes, window_hashes

WINDOW = 8  #: template words looked up at once
MIN_WORDS = 13  #: words of an item that must be found (all of a shorter item)
SHORTEST = 5  #: items with fewer words can't be told from ordinary text
ITEM_BYTES = 1 << 24  #: benchmark text held by every task at a time; a larger benchmark takes more passes

NUMBER_WORDS = "two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million".split()
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres kilometer kilometers "
    "g kg gram grams kilogram kilograms pound pounds ounce ounces ton tons l ml litre litres liter liters gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars cent cents euro euros percent degree degrees mph kmh"
).split()

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[i for i in range(128) if not chr(i).isalnum()]] = True
_PUNCTUATION &= ~SPACE
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?:;\n\""]] = True
_SLOT = mix(np.arange(1, 4, dtype=np.uint64))  # number, unit, name


def _hashes(words: list[str]) -> np.ndarray:
    return np.sort(block_words(*string_bytes(pa.array([" ".join(words)]))).hash)


def _capital(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a Latin capital letter starts at each place."""
    lead, after = text[at], text[np.minimum(at + 1, len(text) - 1)]
    return ((lead >= 65) & (lead < 91)) | ((lead == 0xC3) & (after >= 0x80) & (after < 0x9F))


class _Names:
    """Which words are among the known names."""

    def __init__(self, names: np.ndarray):
        self.names = np.unique(names)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.names & np.uint64(0xFFFF)] = True

    def holds(self, word: np.ndarray) -> np.ndarray:
        out = self.maybe[word & np.uint64(0xFFFF)]
        out[out] = np.isin(word[out], self.names)
        return out


class Template:
    """Template words of a block of texts: hash, the hash before replacement, and each text's first word."""

    def __init__(self, data: np.ndarray, off: np.ndarray, numbers: np.ndarray, units: np.ndarray, known: _Names):
        data, off = data[off[0] : off[-1]], off - off[0]
        keep = ~_PUNCTUATION[data]
        place = np.flatnonzero(keep)
        short = data[keep]
        w = block_words(fold(short), np.searchsorted(place, off))
        word = w.hash
        lead = short[w.start]
        digit = (lead >= 48) & (lead < 58)
        second = w.start + 1 + (lead == 0xC3)
        capital = _capital(short, w.start) & (second < w.end) & ~_capital(short, np.minimum(second, len(short) - 1))
        stops = np.concatenate([[0], np.cumsum(_STOP[data])])
        # a capital after a full stop, or first in its text, says nothing
        inner = np.zeros(len(word), bool)
        inner[1:] = stops[place[w.start[1:]]] == stops[place[w.end[:-1] - 1]]
        inner[w.first[:-1][w.first[:-1] < len(word)]] = False
        number = digit | np.isin(word, numbers)
        name = (capital & inner | known.holds(word)) & ~number
        self.names = word[name]
        unit = np.zeros(len(word), bool)
        unit[1:] = number[:-1] & np.isin(word[1:], units)
        text = word.copy()
        for flag, slot in zip((number, unit, name), _SLOT, strict=True):
            text[flag] = slot
        alone = np.ones(len(word), bool)  # a name of several words is one slot
        alone[1:] = ~(name[1:] & name[:-1])
        alone[w.first[:-1][w.first[:-1] < len(word)]] = True
        upto = np.concatenate([[0], np.cumsum(alone)])
        self.word, self.text, self.first = word[alone], text[alone], upto[w.first]
        self.slot = (self.word != self.text).astype(np.int64)
        self.written, self.begin, self.part_of = word, w.first, upto[1:] - 1  # every word, each text's first, and the template word it is in


def _one_to_one(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether equal values of a stand beside equal values of b, and the other way round."""
    pairs = len(np.unique(np.stack([a, b]), axis=1).T) if len(a) else 0
    return pairs == len(np.unique(a)) == len(np.unique(b))


def _known(words: np.ndarray, first: np.ndarray, window: int, used: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Sorted hashes and places of the items' windows by size: ``window`` words, or all of a shorter item."""
    length, out = np.diff(first), {}
    for size in sorted({int(min(window, n)) for n in length[used]}):
        at = inside(first, size)
        owner = np.searchsorted(first, at, "right") - 1
        at = at[used[owner] & (np.minimum(length[owner], window) == size)]
        key = window_hashes(words, size)[at]
        order = np.argsort(key, kind="stable")
        out[size] = key[order], at[order]
    return out


def _hits(known: dict[int, tuple[np.ndarray, np.ndarray]], bank_first: np.ndarray, words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows of text, item, place in the texts, place in the items, and size for each known window in a block of texts."""
    hits = [np.zeros((0, 5), int)]
    for size, (keys, places) in known.items():
        if len(words) < size or not len(keys):
            continue
        h = window_hashes(words, size)
        slot = np.searchsorted(keys, h)
        seen = np.flatnonzero(keys[np.minimum(slot, len(keys) - 1)] == h)
        doc = np.searchsorted(first, seen, "right") - 1
        seen, doc = seen[seen + size <= first[doc + 1]], doc[seen + size <= first[doc + 1]]
        low, high = np.searchsorted(keys, h[seen], "left"), np.searchsorted(keys, h[seen], "right")
        n = high - low
        at = places[ranges(low, n)]
        hits.append(np.stack([np.repeat(doc, n), np.searchsorted(bank_first, at, "right") - 1, np.repeat(seen, n), at, np.full(n.sum(), size)], 1))
    return np.concatenate(hits)


def _search(items: list[tuple[int, str]], window: int, min_words: int):
    """Finds one pass's items in documents."""
    numbers, units = _hashes(NUMBER_WORDS), _hashes(UNITS)
    data, off = string_bytes(pa.array([t for _, t in items], pa.string()))
    names = _Names(Template(data, off, numbers, units, _Names(np.zeros(0, np.uint64))).names)
    bank = Template(data, off, numbers, units, names)
    length = np.diff(bank.first)
    used = length >= SHORTEST
    written = _known(bank.written, bank.begin, window, used)
    slots = np.concatenate([[0], np.cumsum(bank.slot)])
    known, dense = {}, []
    for size, (key, at) in _known(bank.text, bank.first, window, used).items():
        many = 2 * (slots[at + size] - slots[at]) > size
        known[size] = key[~many], at[~many]
        dense.append(at[many])
    dense = np.sort(np.concatenate(dense)) if dense else np.zeros(0, int)

    def beside(t: Template, line: np.ndarray) -> np.ndarray:
        """The windows of one alignment, with those made mostly of slots that match on it."""
        doc, item, seen, at, size = line[0]
        more = dense[slice(*np.searchsorted(dense, bank.first[[item, item + 1]]))]
        there = more + seen - at
        same = [a >= t.first[doc] and a + size <= t.first[doc + 1] and np.array_equal(t.text[a : a + size], bank.text[b : b + size]) for a, b in zip(there, more, strict=True)]
        there, more = there[np.array(same, bool)], more[np.array(same, bool)]
        return np.concatenate([line, np.stack([np.full(len(more), x) if np.ndim(x) == 0 else x for x in (doc, item, there, more, size)], 1)])

    def matches(t: Template):
        """(text, item, words found) for each item found in each text of a block."""
        hits = [_hits(known, bank.first, t.text, t.first), _hits(written, bank.begin, t.written, t.begin)]
        hits = np.column_stack([np.concatenate(hits), np.repeat([0, 1], [len(x) for x in hits])])
        if not len(hits):
            return
        shift = hits[:, 2] - hits[:, 3]
        hits = hits[np.lexsort((shift, hits[:, 5], hits[:, 1], hits[:, 0]))]
        pair = hits[:, 0] * len(items) + hits[:, 1]
        for group in np.split(hits, np.flatnonzero(np.diff(pair)) + 1):
            doc, item = group[0, :2]
            found = np.zeros(length[item], bool)
            copied, group = group[group[:, 5] == 1, :5], group[group[:, 5] == 0, :5]
            if len(copied):
                a, b = bank.begin[item : item + 2]
                rest = np.ones(b - a, bool)
                rest[ranges(copied[:, 3], copied[:, 4]) - a] = False
                found[:] = True
                found[bank.part_of[a:b][rest] - bank.first[item]] = False
            shift = group[:, 2] - group[:, 3]
            for line in np.split(group, np.flatnonzero(np.diff(shift)) + 1) if len(group) else []:
                line = beside(t, line)
                mine, theirs = (np.unique(ranges(line[:, c], line[:, 4])) for c in (2, 3))
                slots = bank.slot[theirs] > 0
                if not _one_to_one(t.word[mine[slots]], bank.word[theirs[slots]]):
                    same = [np.array_equal(t.word[a : a + n], bank.word[b : b + n]) for _, _, a, b, n in line]
                    theirs = ranges(line[same, 3], line[same, 4])
                found[theirs - bank.first[item]] = True
            if found.sum() >= min(min_words, length[item]):
                yield doc, items[item][0], int(found.sum()), int(length[item])

    def run(batches):
        for batch in batches:
            data, off = string_bytes(batch.column(2))
            rows = [(a + doc, *rest) for a, b in blocks(off) for doc, *rest in matches(Template(data, off[a : b + 1], numbers, units, names))]
            if rows:
                at, item, found, size = (pa.array(x, pa.int64()) for x in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), item, found, size], ["doc_id", "row", "item_id", "n_found", "n_words"])

    return run


def leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, row, item_id, n_found, n_words``: each benchmark item found in each document.

    n_found counts the item's template words found; row is a hash of the text,
    which tells apart documents with equal or null ids. Null and empty texts
    match nothing, nor do items of fewer than SHORTEST words. Items that repeat
    are reported once each. The benchmark is read in passes of ITEM_BYTES.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(F.col(text_col).cast("string")).alias("row"), F.col(text_col).cast("string").alias("text"))
    passes, held, size = [], [], 0
    for item in benchmark.where("text is not null and item_id is not null").select("item_id", "text").distinct().toLocalIterator():
        if held and size + len(item.text) > ITEM_BYTES:
            passes.append(held)
            held, size = [], 0
        held.append((item.item_id, item.text))
        size += len(item.text)
    passes.append(held)
    found = [rows.mapInArrow(_search(x, window, min_words), "doc_id long, row long, item_id long, n_found long, n_words long") for x in passes]
    return reduce(DataFrame.union, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    bad = leaks(docs, benchmark, id_col=id_col, text_col=text_col).select("doc_id", "row").distinct().toDF(*(names := unused(docs, "id", "row")))
    same = F.col(id_col).cast("long").eqNullSafe(F.col(names[0])) & (F.xxhash64(F.col(text_col).cast("string")) == F.col(names[1]))
    return docs.join(bad, same, "left_anti")
