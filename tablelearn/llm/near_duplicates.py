"""Group documents whose texts are nearly the same.

A document's set holds its distinct runs of words.  Two documents are linked
when 100 * intersection >= 80 * union of their sets, and a group is whatever
links connect.

Equal sets are collapsed first, so thousands of copies count as one document.
The others go into an LSH forest: ``TREES`` orders, each by its own sequence of
MinHash values.  Documents that share the first ``DEPTH`` values of an order
form a region; in a crowded region more values must agree, the more the larger
it is.  There a document is compared with the neighbours that share the longest
prefix with it, and with the member of the undivided region that is close to
the most neighbours: the text that the others were made from, if there is one.
So candidates grow with the documents and not with the pairs of a region.

Sketches only choose what is compared.  Links are confirmed on the full sets:
first each document's most promising candidate, then every candidate pair whose
members are not yet in one group.

Regions too large to compare all their pairs can hide links, as where many
documents share a template.  Their members are therefore also joined exactly:
two linked sets must share one of the rarest members of each.  Groups that meet
so are first compared by one central document each, which joins most of them,
and then every such pair from groups still apart is confirmed too.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.workspace import materialize

TREES, TREE_HASHES, DEPTH = 12, 16, 3
HASHES = TREES * TREE_HASHES
CROWDED = 200  # members from which a region asks for longer prefixes
NEIGHBOURS = 8
#: Pairs whose sketches agree less than this are not compared.  The estimate of a
#: similarity of 0.8 has a standard deviation of 0.043.
PROMISING = 0.6
PERCENT = 80
_RARITIES = 1 << 20  # counters for the order of rarity, which decides the speed and not the result

_ODD = np.random.default_rng(3).integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _word_hash(word: bytes) -> int:
    return zlib.crc32(word) << 32 | zlib.crc32(word, 0x5BD1E995) ^ len(word)


def shingle_set(text: str, words_each: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct runs of ``words_each`` words;
    a shorter text is one run.  Words lie between ASCII white space, and A-Z
    count as lower case."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_word_hash, words), np.uint64, len(words))
    width = min(words_each, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = _mix(runs + hashes[k : k + len(runs)])
    return np.unique(runs)


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets are at least ``PERCENT`` alike."""
    if 100 * min(len(a), len(b)) < PERCENT * max(len(a), len(b)):
        return False
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    common = int((b[at] == a).sum())
    return 100 * common >= PERCENT * (len(a) + len(b) - common)


def _sketches(words_each: int):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.uint64(1) << np.arange(64, dtype=np.uint64)
        for batch in batches:
            sizes, marks, keys, orders, bits = [], [], [], [], []
            for text in batch.column(1):
                own = shingle_set(text.as_py() or "", words_each)
                sizes.append(len(own))
                if not len(own):
                    marks.append(None), keys.append(None), orders.append(None), bits.append(None)
                    continue
                # Two sums over differently mixed members tell sets apart.
                marks.append(np.array([own.sum(), _mix(own).sum()]).tobytes())
                low = (own >> np.uint64(32)).astype(np.uint32)
                least = np.array([(low * odd).min() for odd in _ODD]).reshape(TREES, TREE_HASHES)
                key = np.arange(TREES, dtype=np.uint64)
                for k in range(DEPTH):
                    key = _mix(key + least[:, k])
                keys.append(key.view(np.int64).tolist())
                mixed = least * np.uint32(0x9E3779B1)
                orders.append([row.tobytes() for row in (mixed >> np.uint32(24)).astype(np.uint8)])
                flags = (mixed >> np.uint32(20) & np.uint32(1)).reshape(-1, 64).astype(np.uint64)
                bits.append((flags * weights).sum(1).view(np.int64).tolist())
            columns = [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(marks, pa.binary()),
                pa.array(keys, pa.list_(pa.int64())),
                pa.array(orders, pa.list_(pa.binary())),
                pa.array(bits, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "mark", "keys", "orders", "bits"])

    return apply


def _estimate(a: str, b: str):
    """The similarity that two sketches of one bit a hash suggest."""
    apart = sum(F.bit_count(F.get(a, k).bitwiseXOR(F.get(b, k))) for k in range(HASHES // 64))
    return 1 - 2 * apart / HASHES


def _candidates(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(a, b, likely)`` with a < b: pairs worth comparing, once each; and the
    ``id`` of every member of a region in which not all pairs were looked at."""
    trees = sets.select("id", F.posexplode("keys").alias("tree", "key"))
    trees = trees.withColumn("members", F.count("*").over(Window.partitionBy("tree", "key"))).filter("members > 1")
    rows = trees.join(sets.select("id", "orders", "bits"), "id")
    rows = rows.withColumn("order", F.get("orders", F.col("tree"))).drop("orders")
    # Under a similarity of 0.8, a fifth of the members drop out with each further value.
    more = F.ceil(F.log(F.col("members") / CROWDED) / 0.22).cast("int")
    deep = F.when(F.col("members") > CROWDED, F.substring(F.col("order"), F.lit(1), F.least(more + DEPTH, F.lit(TREE_HASHES))))
    rows = materialize(rows.withColumn("deep", F.coalesce(deep, F.lit(b""))))

    order = Window.partitionBy("tree", "key", "deep").orderBy("order", "id")
    near = [
        F.struct(F.lag("id", k).over(order).alias("id"), F.lag("bits", k).over(order).alias("bits"))
        for k in range(1, NEIGHBOURS + 1)
    ]
    pairs = rows.select("tree", "key", "id", "bits", F.array(*near).alias("near"))
    pairs = pairs.select("tree", "key", "id", "bits", F.explode("near").alias("near")).filter("near.id is not null")
    pairs = pairs.select("tree", "key", "id", F.col("near.id").alias("other"), _estimate("bits", "near.bits").alias("likely"))
    pairs = materialize(pairs.filter(F.col("likely") >= PROMISING))

    close = pairs.filter(F.col("likely") >= PERCENT / 100 - 0.05)
    close = close.select("tree", "key", F.explode(F.array("id", "other")).alias("id")).groupBy("tree", "key", "id").count()
    centres = close.groupBy("tree", "key").agg(F.max_by("id", F.struct("count", "id")).alias("other"))
    centres = centres.join(sets.select(F.col("id").alias("other"), F.col("bits").alias("other_bits")), "other")
    spokes = rows.filter(f"members > {NEIGHBOURS + 1}").select("tree", "key", "id", "bits").join(centres, ["tree", "key"])
    spokes = spokes.select("id", "other", _estimate("bits", "other_bits").alias("likely"))
    found = pairs.select("id", "other", "likely").union(spokes.filter((F.col("likely") >= PROMISING) & (F.col("id") != F.col("other"))))
    found = found.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"), "likely")
    crowded = rows.filter(f"members > {NEIGHBOURS + 1}").select("id").distinct()
    return materialize(found.groupBy("a", "b").agg(F.max("likely").alias("likely"))), materialize(crowded)


def _rarest(members: DataFrame) -> DataFrame:
    """``(id, size, usual, rarest)``: the rarest members of each of the sets
    ``(id, set)``, the rarest first.  The higher ``usual``, the more others have
    the members of this set.

    Sets of m <= n members are linked if they share at least
    ``PERCENT * (m + n) / (100 + PERCENT)``.  So the first member they share, by
    any common order, leaves that many in both; it comes early in the smaller
    set.  A template's members come late there, unless it makes up so much of
    the sets that these are linked and mostly in one group already.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_RARITIES, np.int64)
        for batch in batches:
            for own in batch.column(0):
                np.add.at(total, (np.frombuffer(own.as_py(), np.uint64) % np.uint64(_RARITIES)).astype(np.int64), 1)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], names=["slot", "n"])

    counts = members.select("set").mapInArrow(count, "slot bigint, n bigint").groupBy(F.col("slot").cast("int").alias("slot"))
    counts = counts.agg((2 * F.log2(F.sum("n"))).cast("tinyint").alias("steps")).toArrow()
    common = np.zeros(_RARITIES, np.int8)
    common[counts.column("slot").to_numpy()] = counts.column("steps").to_numpy()
    shared = members.sparkSession.sparkContext.broadcast(common)  # of fixed size

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        for batch in batches:
            firsts, sizes, usual = [], [], []
            for packed in batch.column("set"):
                own = np.frombuffer(packed.as_py(), np.uint64)
                steps = common[(own % np.uint64(_RARITIES)).astype(np.int64)]
                own = own[np.lexsort((own, steps))]
                usual.append(steps.mean())
                firsts.append(own[: len(own) + 1 + -PERCENT * len(own) // 100].view(np.int64))
                sizes.append(len(own))
            columns = [pa.array(sizes, pa.int64()), pa.array(usual, pa.float64()), pa.array(firsts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=["id", "size", "usual", "rarest"])

    kind = members.schema["id"].dataType.simpleString()
    return members.select("id", "set").mapInArrow(rarest, f"id {kind}, size bigint, usual double, rarest array<bigint>")


def _by_shingle(sets: DataFrame) -> DataFrame:
    """``(id, group, size, shingle, left)``: a row for each of a set's rarest
    members, and how many follow from it on, itself included."""
    rows = sets.select("id", "group", "size", F.posexplode("rarest").alias("at", "shingle"))
    return rows.withColumn("left", F.col("size") - F.col("at")).drop("at")


def _early(rows: DataFrame) -> DataFrame:
    """The members by which a set can meet one that is not smaller."""
    return rows.filter(F.col("left") * (100 + PERCENT) >= 2 * PERCENT * F.col("size"))


def _enough() -> Column:
    """Whether what is left of two sets can make them linked."""
    return F.least("left_a", "left_b") * (100 + PERCENT) >= PERCENT * (F.col("size_a") + F.col("size_b"))


def _meeting(rows: DataFrame) -> DataFrame:
    """``(shingle, group_a, group_b, size_b, left_b)``: which groups can have
    linked documents, as far as their rarest members tell, with the least size
    and the most left in group b."""

    def by_group(rows: DataFrame, side: str) -> DataFrame:
        found = rows.groupBy("shingle", F.col("group").alias(f"group_{side}"))
        return found.agg(F.min("size").alias(f"size_{side}"), F.max("left").alias(f"left_{side}"))

    met = by_group(_early(rows), "a").join(by_group(rows, "b"), "shingle")
    return met.filter((F.col("group_a") != F.col("group_b")) & _enough()).drop("size_a", "left_a")


def _central_pairs(sets: DataFrame) -> DataFrame:
    """``(a, b, group_a, group_b)``: one pair for any two groups that meet.  Each
    sends the document most like the rest, as an original among its copies."""
    centres = sets.groupBy("group").agg(F.max_by("id", F.struct("usual", "id")).alias("id"))
    groups = _meeting(_by_shingle(sets)).select(F.least("group_a", "group_b").alias("group_a"), F.greatest("group_a", "group_b").alias("group_b")).distinct()
    return groups.join(centres.toDF("group_a", "a"), "group_a").join(centres.toDF("group_b", "b"), "group_b").select("a", "b", "group_a", "group_b")


def _sharing_rarest(sets: DataFrame) -> DataFrame:
    """``(a, b, group_a, group_b)``: all pairs of documents from different groups
    that can be linked, as far as their rarest members tell.  Groups meet before
    their documents do, so that no pair within a group is ever made."""

    def by_member(rows: DataFrame, side: str) -> DataFrame:
        return rows.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "group", "size", "left")))

    rows = _by_shingle(sets)
    pairs = _meeting(rows).join(by_member(_early(rows), "a"), ["shingle", "group_a"]).filter(_enough()).drop("size_b", "left_b")
    pairs = pairs.join(by_member(rows, "b"), ["shingle", "group_b"]).filter((F.col("size_a") <= F.col("size_b")) & _enough())
    return pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), "group_a", "group_b").dropDuplicates(["a", "b"])


def _confirmed(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs of ``(a, b, ...)`` that are linked by their full sets."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (batch.column("set_a"), batch.column("set_b"))
            good = [linked(*(np.frombuffer(x.as_py(), np.uint64) for x in pair)) for pair in zip(*sides, strict=True)]
            yield batch.select(names).filter(pa.array(good, pa.bool_()))

    names = pairs.columns
    sets = members.select("id", "set")
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return materialize(both.mapInArrow(apply, pairs.schema))


def connected(links: DataFrame) -> DataFrame:
    """``(id, group)`` for every id in links ``(a, b)``: the smallest id that
    it is connected with.  Labels spread to neighbours and then jump to the
    label of their label, so long chains take few rounds."""
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    groups = both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("group"))
    while True:
        groups = materialize(groups)
        spread = both.join(groups.toDF("b", "other"), "b").select(F.col("a").alias("id"), F.lit(None).alias("group"), "other")
        spread = spread.union(groups.select("id", "group", F.col("group").alias("other"))).groupBy("id")
        spread = materialize(spread.agg(F.max("group").alias("group"), F.min("other").alias("new")))
        if spread.filter(F.col("group") != F.col("new")).isEmpty():
            return groups
        jump = spread.select(F.col("id").alias("new"), F.col("new").alias("further"))
        groups = spread.join(jump, "new").select("id", F.least("new", "further").alias("group"))


def roots(parents: DataFrame) -> DataFrame:
    """``(id, group)``: where the way up from each id ends, given ``(id, group)``
    with one smaller parent each.  Every round doubles the steps taken."""
    groups = materialize(parents)
    while True:
        above = groups.select(F.col("id").alias("group"), F.col("group").alias("further"))
        found = materialize(groups.join(above, "group", "left").select("id", F.coalesce("further", "group").alias("group"), "further"))
        groups = found.select("id", "group")
        if found.filter("further is not null").isEmpty():
            return groups


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after joining those that ``links`` connect.  Groups are named
    by their smallest member, which has no row of its own; only links between
    groups are solved."""
    if links.isEmpty():
        return groups
    joined = connected(links.select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))).filter("id != group")
    moved = groups.join(joined.toDF("group", "new"), "group", "left").select("id", F.coalesce("new", "group").alias("group"))
    return materialize(moved.union(joined))


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``component_id`` is the smallest id of the document's group, and only that
    document is ``kept``.  A text that is null, empty or white space has an
    empty set and is linked with nothing.  Ids must be unique and not null;
    an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_shingles bigint, mark binary, keys array<bigint>, orders array<binary>, bits array<bigint>"
    sketches = materialize(texts.mapInArrow(_sketches(shingle_words), schema))

    equal = sketches.filter("mark is not null").groupBy("mark", "n_shingles")
    equal = materialize(equal.agg(F.min_by(F.struct("id", "keys", "orders", "bits"), "id").alias("first")))
    sets = equal.select("first.*")
    pairs, crowded = _candidates(sets)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [shingle_set(text.as_py() or "", shingle_words).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary()), batch.column(2)], names=["id", "set", "crowded"])

    compared = pairs.select(F.explode(F.array("a", "b")).alias("id"), F.lit(False).alias("crowded")).union(crowded.select("id", F.lit(True)))
    compared = compared.groupBy("id").agg(F.max("crowded").alias("crowded"))
    members = materialize(texts.join(compared, "id").select("id", "text", "crowded").mapInArrow(pack, f"id {kind}, set binary, crowded boolean"))

    best = pairs.select("b", F.struct("likely", "a").alias("x")).groupBy("b").agg(F.max("x").alias("x")).select("x.a", "b")
    # Each document has one best candidate before it, so these links are a forest.
    groups = roots(_confirmed(best, members).select(F.col("b").alias("id"), F.col("a").alias("group")))
    apart = pairs.select("a", "b").join(best, ["a", "b"], "left_anti")
    for side in "ab":
        apart = apart.join(groups.toDF(side, "group"), side, "left").withColumn(f"group_{side}", F.coalesce("group", side)).drop("group")
    groups = _merged(groups, _confirmed(apart.filter("group_a != group_b").select("a", "b", "group_a", "group_b"), members))
    hidden = members.filter("crowded")
    sets = _rarest(hidden)
    for meet in (_central_pairs, _sharing_rarest):
        sets = materialize(sets.drop("group").join(groups, "id", "left").select("id", F.coalesce("group", "id").alias("group"), "size", "usual", "rarest"))
        groups = _merged(groups, _confirmed(meet(sets), hidden))

    equal = equal.select("mark", F.col("first.id").alias("first")).join(groups.toDF("first", "group"), "first", "left")
    equal = equal.select("mark", F.coalesce("group", "first").alias("group"))
    component = F.coalesce("group", "id")
    return sketches.select("id", "n_shingles", "mark").join(equal, "mark", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
