"""Token ids of documents in compact files.

A file is a Parquet table of segments.  A segment holds the ids of some whole
documents, coded by a range asymmetric numeral system with one static
frequency table that all its blocks share.  Blocks are independent: each has
``LANES`` interleaved coder states, its own stream of 32-bit words, the lane
states to start from (the checkpoint) and a CRC-32 of its ids, so any of them
can be decoded alone or all at once, as one numpy operation does here.

Spark's own writer commits the files, so a lost executor or a repeated task
leaves no half-written segment.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

END_ID = 0
LANES, BLOCK_IDS = 32, 16_384
SEGMENT_IDS = 2_000_000  # a segment closes with the document that reaches this many
SCALE_BITS = 20  # frequencies of a table add up to 2**SCALE_BITS
_LOW = 1 << 31  # a state stays in [_LOW, _LOW << 32) between ids
_CACHED_WORDS = 600_000  # in each generation
_TOGETHER = 2000  # words encoded in one call
_CACHED_LETTERS = 64  # longer words hardly come again
# The first three bytes of each white-space character in UTF-8, as a number.
_SPACES = [int.from_bytes(c.encode().ljust(3, b"\0")) for c in map(chr, range(0x3001)) if c.isspace()]
_WIDE_LETTERS = np.zeros((256, 256), bool)  # by the two bytes of a letter in UTF-8
for _letter in filter(str.isalpha, map(chr, range(0x80, 0x800))):
    _WIDE_LETTERS[tuple(_letter.encode())] = True
# The character that stands for each byte in a byte-level vocabulary; the line break stays.
_BYTE_SIGNS = np.arange(256, dtype="<u2")
_BYTE_SIGNS[[*range(33), *range(127, 161), 173]] = np.arange(256, 324)
_BYTE_SIGNS[10] = 10

_CODED = ("symbols", "frequencies", "states", "words", "offsets", "checksums")


# --- coding -----------------------------------------------------------------


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their shares of ``2**SCALE_BITS``, none zero."""
    counts = np.bincount(ids)  # ids are places in a vocabulary
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    total = 1 << SCALE_BITS
    shares = np.maximum(counts * (total - len(counts)) // counts.sum(), 0) + 1
    shares[np.argmax(shares)] += total - shares.sum()
    return symbols.astype(np.uint32), shares.astype(np.uint32)


def encode(ids: np.ndarray) -> dict[str, bytes | int]:
    """Code ids as the blocks of one segment."""
    symbols, shares = frequency_table(ids)
    starts = np.cumsum(shares, dtype=np.uint64) - shares
    blocks = -(-len(ids) // BLOCK_IDS)
    padded = np.full(blocks * BLOCK_IDS, ids[-1], np.uint32)
    padded[: len(ids)] = ids
    ranks = np.zeros(int(symbols[-1]) + 1, np.uint32)
    ranks[symbols] = np.arange(len(symbols))
    places = ranks[padded].reshape(blocks, BLOCK_IDS // LANES, LANES)
    state = np.full((blocks, LANES), _LOW, np.uint64)
    kept, which = [], []
    scale, word = np.uint64(SCALE_BITS), np.uint64(32)
    shares64 = shares.astype(np.uint64)
    for step in range(BLOCK_IDS // LANES - 1, -1, -1):
        share, start = shares64[places[:, step]], starts[places[:, step]]
        full = state >= share << np.uint64(63 - SCALE_BITS)
        kept.append((state[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        which.append(np.count_nonzero(full, axis=1))
        state = np.where(full, state >> word, state)
        whole = state // share
        state = (whole << scale) + (state - whole * share) + start
    # The decoder takes steps in the opposite order; a block's words lie together.
    counts = np.array(which[::-1])
    owner = np.concatenate([np.repeat(np.arange(blocks), n) for n in counts])
    words = np.concatenate(kept[::-1])[np.argsort(owner, kind="stable")]
    checksums = [zlib.crc32(ids[at : at + BLOCK_IDS].astype("<u4").tobytes()) for at in range(0, len(ids), BLOCK_IDS)]
    return {
        "symbols": symbols.astype("<u4").tobytes(),
        "frequencies": shares.astype("<u4").tobytes(),
        "states": state.astype("<u8").tobytes(),
        "words": words.astype("<u4").tobytes(),
        "offsets": (np.cumsum(counts.sum(0)) - counts.sum(0)).astype("<u8").tobytes(),
        "checksums": np.array(checksums, "<u4").tobytes(),
        "n_ids": len(ids),
    }


def decode(segment: dict[str, bytes | int]) -> np.ndarray:
    """The ids of a segment, all blocks side by side; raises ``ValueError``
    when a block does not have its checksum."""
    symbols, shares = (np.frombuffer(segment[k], "<u4") for k in ("symbols", "frequencies"))
    starts = np.cumsum(shares, dtype=np.uint64) - shares
    slots = np.repeat(np.arange(len(symbols), dtype=np.uint32), shares)
    state = np.frombuffer(segment["states"], "<u8").reshape(-1, LANES).copy()
    words = np.append(np.frombuffer(segment["words"], "<u4"), np.uint32(0)).astype(np.uint64)
    at = np.frombuffer(segment["offsets"], "<u8").astype(np.int64)
    shares64, mask = shares.astype(np.uint64), np.uint64((1 << SCALE_BITS) - 1)
    out = np.empty((len(state), BLOCK_IDS // LANES, LANES), np.uint32)
    for step in range(BLOCK_IDS // LANES):
        low = state & mask
        place = slots[low]
        out[:, step] = place
        state = shares64[place] * (state >> np.uint64(SCALE_BITS)) + low - starts[place]
        empty = state < _LOW
        nth = np.cumsum(empty, axis=1)
        taken = words[np.where(empty, at[:, None] + nth - 1, -1)]
        state = np.where(empty, state << np.uint64(32) | taken, state)
        at = at + nth[:, -1]
    ids = symbols[out.reshape(-1)[: segment["n_ids"]]]
    for k, checksum in enumerate(np.frombuffer(segment["checksums"], "<u4").tolist()):
        if zlib.crc32(ids[k * BLOCK_IDS : (k + 1) * BLOCK_IDS].astype("<u4").tobytes()) != checksum:
            raise ValueError(f"block {k} does not have its checksum")
    return ids


# --- tokenizing -------------------------------------------------------------


class WordCache:
    """A byte-level BPE tokenizer that encodes each distinct word once.

    Such a tokenizer first splits a text by a fixed rule and finds the tokens
    of each part alone.  ``_cuts`` finds places where that rule always splits,
    and the pieces between them are looked up.  Texts with an added token, such
    as an end mark, are encoded as a whole, and so are all texts when the
    tokenizer has another rule.

    Words are remembered in two generations.  When the younger is full, it
    becomes the older, and words not met again since then are forgotten.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}  # ids of words, with the space in front if there is one
        self.older: dict[str, bytes] = {}
        rules = json.loads(tokenizer_json)
        usual = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
        splitter = {"use_regex": True} | (rules.get("pre_tokenizer") or {})
        self.usual_rule = not rules.get("normalizer") and usual.items() <= splitter.items()
        # Words of letters are never split, so they can go to the model as they are.
        self.letters = Tokenizer.from_str(tokenizer_json)
        self.letters.pre_tokenizer = CharDelimiterSplit("\n")
        # Every character of a byte-level token stands for one byte; added tokens are plain text.
        vocabulary = self.tokenizer.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.lengths[i] = len(token)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > _CACHED_WORDS:
            self.known, self.older = {}, self.known
        whole = {k for k, text in enumerate(texts) if not self.usual_rule or any(token in text for token in self.added)}
        parts = [b"" if k in whole else text.encode() for k, text in enumerate(texts)]
        data, bounds = b"".join(parts), np.cumsum([0, *map(len, parts)])
        cuts = _cuts(data, bounds)
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        found = self._ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        # Put the ids of the pieces one after another.
        sizes = np.array([*map(len, found)], np.int64) // 4
        codes = pieces.indices.to_numpy()
        counts = sizes[codes]
        ends = np.append(0, np.cumsum(counts))
        shifts = (np.cumsum(sizes) - sizes)[codes] - ends[:-1]
        ids = np.frombuffer(b"".join(found), np.uint32)[np.arange(ends[-1]) + np.repeat(shifts, counts)]
        places = ends[np.searchsorted(cuts, bounds)].tolist()
        return [
            np.frombuffer(self._alone(text), np.uint32) if k in whole else ids[places[k] : places[k + 1]]
            for k, text in enumerate(texts)
        ]

    def _ids(self, words: list[str]) -> list[bytes]:
        found = [*map(self.known.get, words)]
        gaps = [k for k, ids in enumerate(found) if ids is None]
        learnt = self._learn([words[k] for k in gaps])
        for k in gaps:
            found[k] = learnt[words[k]]
        self.known.update((word, ids) for word, ids in learnt.items() if len(word) <= _CACHED_LETTERS)
        return found

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        learnt = {word: self.older[word] for word in words if word in self.older}
        new = [word for word in words if word not in learnt]
        plain = [word for word in new if word.removeprefix(" ").isalpha()]
        other = {*new}.difference(plain)
        # Line breaks between words stay tokens of their own, unless they meet more white space.
        apart = [word for word in other if (bare := word.strip()) and bare in (word, word[1:])]
        learnt |= {word: self._alone(word) for word in other.difference(apart)}
        for at in range(0, len(plain), _TOGETHER):
            part = plain[at : at + _TOGETHER]
            signs = _BYTE_SIGNS[np.frombuffer("\n".join(part).encode(), np.uint8)].tobytes().decode("utf-16-le")
            learnt.update(self._together(self.letters, part, signs, [*map(len, signs.split("\n"))], 0))
        for at in range(0, len(apart), _TOGETHER):
            part = apart[at : at + _TOGETHER]
            sizes = [len(word.encode()) + 1 for word in part]
            learnt.update(self._together(self.tokenizer, part, "\n" + "\n".join(part), sizes, 1))
        return learnt

    def _together(self, tokenizer, words: list[str], text: str, sizes: list[int], skipped: int) -> Iterator[tuple[str, bytes]]:
        """Encode a text of many words at once, as one call for each would
        cost more than its encoding.  The lengths of the tokens tell where a
        word ends; ``skipped`` tokens before each do not belong to it."""
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum(sizes)) + 1
        starts, data = np.append(0, ends[:-1]) + skipped, ids.tobytes()
        return zip(words, map(data.__getitem__, map(slice, (4 * starts).tolist(), (4 * ends).tolist())), strict=True)

    def _alone(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()


def _cuts(data: bytes, bounds: np.ndarray) -> np.ndarray:
    """Where the pieces of joined UTF-8 texts start, and the end of the last:
    at each text, between a letter and an ASCII character that is none, before
    a space and on both sides of a line break if a visible character follows.
    """
    codes = np.frombuffer(data + bytes(3), np.uint8)
    starts = np.zeros(len(codes), bool)
    starts[bounds] = True
    gaps = np.flatnonzero((codes == 32) | (codes == 10))
    gaps = gaps[~starts[gaps + 1]]
    follow = codes[gaps + 1].astype(np.int32) << 16
    wide = np.flatnonzero(follow >= 0x80 << 16)
    follow[wide] |= codes[gaps[wide] + 2].astype(np.int32) << 8
    wide = wide[follow[wide] >= 0xE0 << 16]
    follow[wide] |= codes[gaps[wide] + 3]
    gaps = gaps[~np.isin(follow, _SPACES)]
    starts[gaps] = True
    starts[gaps[codes[gaps] == 10] + 1] = True
    letter = (codes | 32) - np.uint8(97) < 26
    plain = codes < 0x80
    starts[1:] |= letter[:-1] & plain[1:] & ~letter[1:]
    wide = np.flatnonzero(~plain[:-1] & plain[1:] & ~letter[1:]) + 1
    starts[wide[_WIDE_LETTERS[codes[wide - 2], codes[wide - 1]]]] = True
    return np.flatnonzero(starts)


@cache
def _word_cache(tokenizer_json: str) -> WordCache:
    """One per Python worker."""
    return WordCache(tokenizer_json)


# --- files ------------------------------------------------------------------


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text, each closed by ``END_ID``, and write the
    segments to the new folder ``path`` in ascending order of document id.

    A null text counts as empty.  Null ids come first; repeated rows are each
    written.  An empty table gives a folder without segments.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    schema = T.StructType(
        [
            T.StructField("segment", T.LongType()),
            T.StructField("doc_ids", T.ArrayType(rows.schema["id"].dataType)),
            T.StructField("lengths", T.ArrayType(T.LongType())),
            *(T.StructField(name, T.BinaryType()) for name in _CODED),
            T.StructField("n_ids", T.LongType()),
        ]
    )
    target = to_arrow_schema(schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Partitions and their rows are in order, so these numbers are too.
        segment = TaskContext.get().partitionId() << 32
        owners, parts, size = [], [], 0
        for owner, ids in _tokenized(batches, _word_cache(tokenizer_json)):
            owners.append(owner)
            parts += (ids, _END)
            size += len(ids) + 1
            if size >= SEGMENT_IDS:
                yield closed(segment, owners, parts)
                segment, owners, parts, size = segment + 1, [], [], 0
        if owners:
            yield closed(segment, owners, parts)

    def closed(segment: int, owners: list, parts: list[np.ndarray]) -> pa.RecordBatch:
        lengths = [len(ids) + 1 for ids in parts[::2]]
        row = {"segment": segment, "doc_ids": owners, "lengths": lengths} | encode(np.concatenate(parts))
        return pa.RecordBatch.from_pylist([row], schema=target)

    rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(pack, schema).write.parquet(path)


_END = np.array([END_ID], np.uint32)


def _tokenized(batches: Iterator[pa.RecordBatch], words: WordCache) -> Iterator[tuple[object, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            yield from zip(part.column(0).to_pylist(), words.encode(part.column(1).to_pylist()), strict=True)


def read_token_counts(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)`` per document of a folder of token
    files: the ids of all documents before it, its own, and the CRC-32 of
    those as little-endian 32-bit integers.  Every segment is decoded."""
    segments = spark.read.parquet(path)
    schema = T.StructType(
        [
            T.StructField(id_column, segments.schema["doc_ids"].dataType.elementType),
            T.StructField("segment", T.LongType()),
            T.StructField("before", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids_crc32", T.LongType()),
        ]
    )
    target = to_arrow_schema(schema)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids, ends = decode(row).astype("<u4"), np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                checksums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
                columns = [row["doc_ids"], [row["segment"]] * len(ends), starts, row["lengths"], checksums]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(columns, target, strict=True)], schema=target
                )

    # One row for each two million ids: little enough for the one task of an unpartitioned window.
    earlier = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.select("segment", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("first"))
    counts = segments.mapInArrow(unpack, schema).join(starts, "segment")
    return counts.select(id_column, (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
