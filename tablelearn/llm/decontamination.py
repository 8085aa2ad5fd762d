"""Find benchmark items inside documents.

An item is short and a document can be very long, so their MinHash signatures
as wholes say little about containment.  Items are therefore partitioned by
size, in powers of two of their number of shingles, and each partition is
searched in windows of a document that are at most twice its upper size: there
a contained item makes up a good part of the window, and one of the ``HASHES``
minima is almost surely its own.  Candidates are then confirmed on the full
shingle sets of item and document.

Shingles are runs of five lower-cased words; in scripts written without spaces
every letter is a word.  An item is contained when at least 0.8 of its distinct
shingles occur in the document, wherever they stand.  An item of fewer words is
one shingle, and contained where just these words follow each other.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHINGLE_WORDS, CONTAINED = 5, 0.8
HASHES = 64
ITEMS_PER_BLOCK = 20_000  # items that one pass over the documents looks for

_WORDS = re.compile(r"\w+")
# Thai to Tibetan, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
_WORDS_OR_LETTERS = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+")
_ODD = np.random.default_rng(7).integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = np.uint32(10)
_CHARS_AT_ONCE = 300_000


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def words_of(text: str) -> list[str]:
    return (_WORDS if text.isascii() else _WORDS_OR_LETTERS).findall(text.lower())


def shingles(words: list[list[str]], width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the runs of ``width`` words of all texts, one after
    another, and how many each text has; a text of fewer words has none."""
    lengths = np.array([len(own) for own in words])
    # Texts and items are only compared within one process, so Python's own hash will do.
    hashes = np.fromiter(map(hash, chain.from_iterable(words)), np.int64, lengths.sum()).view(np.uint64)
    counts = np.maximum(lengths - width + 1, 0)
    if not counts.any():
        return np.empty(0, np.uint64), counts
    runs = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        runs = _mix(runs + hashes[k : k + len(runs)])
    first = np.repeat(np.cumsum(lengths) - lengths - (np.cumsum(counts) - counts), counts)
    return runs[first + np.arange(counts.sum())], counts


def size_class(n: int) -> int:
    """Items of 2^(c-1) < n <= 2^c shingles are in partition c."""
    return (n - 1).bit_length()


class ItemIndex:
    """A block of items by size partition: each MinHash value -> its items."""

    def __init__(self, items: list[tuple[object, str | None]]):
        self.shingles = {}
        self.tables: dict[int, dict[tuple[int, int], list]] = {}
        self.short: dict[int, dict[int, list]] = {}  # by number of words: the run -> its items
        for item, text in items:
            words = words_of(text or "")
            own = np.unique(shingles([words], min(len(words), SHINGLE_WORDS) or 1)[0])
            if 0 < len(words) < SHINGLE_WORDS:
                self.short.setdefault(len(words), defaultdict(list))[int(own[0])].append(item)
            elif len(own):
                self.shingles[item] = own
                table = self.tables.setdefault(size_class(len(own)), defaultdict(list))
                for k, value in enumerate(_minima(own, np.zeros(1, int))[:, 0].tolist()):
                    table[k, value].append(item)
        self.seen = {}  # which high bits the values of a partition have
        for c, table in self.tables.items():
            self.seen[c] = np.zeros(2**22, bool)
            self.seen[c][np.array([value for _, value in table], np.uint32) >> _SHIFT] = True

    def contained(self, texts: list[str]) -> list[tuple[int, object, float]]:
        """``(place of the text, item, containment)`` of all items that texts
        contain."""
        found, at = [], 0
        while at < len(texts):
            after, size = at, 0
            while after < len(texts) and size < _CHARS_AT_ONCE:
                size += len(texts[after])
                after += 1
            found += [(at + place, item, share) for place, item, share in self._contained(texts[at:after])]
            at = after
        return found

    def _contained(self, texts: list[str]) -> list[tuple[int, object, float]]:
        words = [words_of(text) for text in texts]
        return self._short_items(words) + self._long_items(words)

    def _short_items(self, words: list[list[str]]) -> list[tuple[int, object, float]]:
        found = set()
        for width, items in self.short.items():
            runs, counts = shingles(words, width)
            owner = np.repeat(np.arange(len(words)), counts)
            for at in np.flatnonzero(np.isin(runs, np.array([*items], np.uint64))).tolist():
                found.update((int(owner[at]), item, 1.0) for item in items[int(runs[at])])
        return sorted(found)

    def _long_items(self, words: list[list[str]]) -> list[tuple[int, object, float]]:
        runs, counts = shingles(words)
        if not len(runs) or not self.tables:
            return []
        ends = np.cumsum(counts)
        smallest, candidates = min(self.tables), set()
        starts, _ = _blocks_of(counts, 1 << smallest)
        minima = _minima(runs, starts)
        sizes = -(-counts // (1 << smallest))
        for c, table in self.tables.items():
            starts, owner = _blocks_of(sizes, 1 << (c - smallest))
            windows = np.minimum.reduceat(minima, starts, axis=1)
            joined = np.flatnonzero(owner[:-1] == owner[1:])  # two neighbouring blocks of one text
            windows[:, joined] = np.minimum(windows[:, joined], windows[:, joined + 1])
            for k, place in np.argwhere(self.seen[c][windows >> _SHIFT]).tolist():
                for item in table.get((k, int(windows[k, place])), ()):
                    candidates.add((int(owner[place]), item))
        found, own, whole = [], None, None
        for place, item in sorted(candidates):
            if place != own:
                own, whole = place, np.unique(runs[ends[place] - counts[place] : ends[place]])
            at = np.minimum(np.searchsorted(whole, self.shingles[item]), len(whole) - 1)
            share = float((whole[at] == self.shingles[item]).mean())
            if share >= CONTAINED:
                found.append((place, item, share))
        return found


def _blocks_of(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of ``length`` begin when each text's ``sizes`` elements
    lie one after another, and whose they are; none spans two texts."""
    blocks = -(-sizes // length)
    owner = np.repeat(np.arange(len(sizes)), blocks)
    nth = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return (np.cumsum(sizes) - sizes)[owner] + nth * length, owner


def _minima(runs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The minimum under each hash function of the blocks that begin at
    ``starts``."""
    found, runs = np.empty((HASHES, len(starts)), np.uint32), (runs >> np.uint64(32)).astype(np.uint32)
    for k, odd in enumerate(_ODD):
        # Multiplying by an odd number permutes the 32-bit values.
        found[k] = np.minimum.reduceat(runs * odd, starts)
    return found


def find_contained(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``(doc id, item id, containment)`` of every item found in a document.

    Items are searched in blocks of ``ITEMS_PER_BLOCK``, one pass over the
    documents each, so what an executor holds is bounded however many items
    there are.  Texts of items and documents that are null or have no words
    contain nothing and are contained nowhere.  Repeated items count once; repeated documents each have their own rows.
    """
    schema = T.StructType(
        [
            T.StructField(id_column, docs.schema[id_column].dataType),
            T.StructField(item_column, items.schema[item_column].dataType),
            T.StructField("containment", T.DoubleType()),
        ]
    )
    rows = docs.select(id_column, text_column)
    found = None
    for block in _blocks(items, item_column, item_text_column):
        part = rows.mapInArrow(_search(block, schema), schema)
        found = part if found is None else found.union(part)
    return docs.sparkSession.createDataFrame([], schema) if found is None else found


def contaminated_ids(docs: DataFrame, items: DataFrame, **columns: str) -> DataFrame:
    """The ids of the documents that contain any item, once each."""
    return find_contained(docs, items, **columns).select(columns.get("id_column", "doc_id")).distinct()


def _blocks(items: DataFrame, item_column: str, text_column: str) -> Iterator[list[tuple[object, str]]]:
    known = items.select(F.col(item_column).alias("item"), F.col(text_column).alias("text")).dropna().distinct()
    block = []
    for row in known.toLocalIterator():
        block.append((row.item, row.text))
        if len(block) == ITEMS_PER_BLOCK:
            yield block
            block = []
    if block:
        yield block


def _search(items: list[tuple[object, str]], schema: T.StructType):
    from pyspark.sql.pandas.types import to_arrow_schema

    target = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items)
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column(1)]
            found = [(batch.column(0)[place].as_py(), item, share) for place, item, share in index.contained(texts)]
            columns = list(zip(*found, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, target, strict=True)], schema=target
            )

    return apply
