"""Fingerprints that tell how far two texts are apart in edits.

Order MinHash looks at the text's k-mers, here pairs of neighbouring words,
numbered by occurrence so that repeats count.  Each entry of a fingerprint
takes the k-mers with the smallest hashes of its own share of them, puts these
back into text order, and hashes the tuple.  In short texts many shares are too
small; such entries choose by hashes of their own among the k-mers that all
entries hold, so that each has an order to tell.  Two texts agree in an entry only
if they share those k-mers in the same order, so moving passages about lowers
the likeness just as replacing them does.

Everything is DataFrame operations.  All steps group by the given keys first:
on a table already partitioned by any of them, nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTRIES = 64
TUPLE = 2  # k-mers in an entry
_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _entry_value(entry: Column, in_order: Column) -> Column:
    return F.shiftleft(entry, 24) + F.shiftrightunsigned(in_order, 40)


def _filled(whole: str, held: str) -> Column:
    """Values of the entries that are not in ``whole``: each keeps a k-mer of its
    own and takes the others that are smallest under its own hash."""
    entries = F.array(*(F.lit(k).cast("long") for k in range(ENTRIES)))
    lacking = F.array_except(entries, F.transform(whole, lambda x: F.shiftright(x, 24)))
    kmers = F.filter(F.flatten(held), lambda x: x.hash.isNotNull())
    places = ENTRIES * TUPLE  # a power of two: the last bits of a code are the k-mer's index

    def chosen(every: Column, entry: Column) -> Column:
        def code(x: Column, k: Column) -> Column:
            other = F.shiftrightunsigned(F.xxhash64(x.hash, entry), 1).bitwiseAND(F.lit(-places)) + k
            return F.when(x.entry == entry, (k - places).cast("long")).otherwise(other)

        least = F.slice(F.sort_array(F.transform(every, code)), 1, TUPLE)
        return F.sort_array(F.transform(least, lambda c: _by_position(F.get(every, c.bitwiseAND(F.lit(places - 1)).cast("int")))))

    def values(every: Column) -> Column:
        tuples = F.transform(lacking, lambda entry: F.struct(entry.alias("entry"), chosen(every, entry).alias("kmers")))
        return F.transform(tuples, lambda x: _entry_value(x.entry, F.xxhash64(*(F.get(x.kmers, F.lit(k)).hash for k in range(TUPLE)))))

    # As a lambda's argument the k-mers are listed once and not again for every entry.
    return F.when(F.size(whole) == ENTRIES, F.array().cast("array<bigint>")).otherwise(_let(kmers, values))


def _let(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of ``value``, which is worked out once however often it is used."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def _numbered(lists: Column) -> Column:
    """All k-mers of a text as ``kmer``, ``pos`` and ``nth``, how many times it has
    occurred up to there.  Sorted, equal k-mers are neighbours; few repeat, and
    only these are counted."""

    def placed(kmers: Column) -> Column:
        return F.transform(kmers, lambda kmer, pos: F.struct(kmer.alias("kmer"), pos.alias("pos"), F.lit(1).alias("nth")))

    def as_before(every: Column, x: Column, k: Column) -> Column:
        return x.kmer.eqNullSafe(F.get(every, k - 1).kmer)

    def from_sorted(every: Column) -> Column:
        first = F.filter(every, lambda x, k: ~as_before(every, x, k))
        return F.concat(first, _let(F.filter(every, lambda x, k: as_before(every, x, k)), counted))

    def counted(again: Column) -> Column:
        starts = F.array_compact(F.transform(again, lambda x, k: F.when(~as_before(again, x, k), k)))
        return _let(starts, lambda starts: F.flatten(F.transform(starts, lambda start, k: of_one(again, start, F.get(starts, k + 1)))))

    def of_one(again: Column, start: Column, end: Column) -> Column:
        own = F.slice(again, start + 1, F.coalesce(end, F.size(again)) - start)
        return F.transform(own, lambda x, k: F.struct(x.kmer.alias("kmer"), x.pos.alias("pos"), (k + 2).alias("nth")))

    return _let(F.sort_array(F.flatten(F.transform(lists, placed))), from_sorted)


def _by_position(kmer: Column) -> Column:
    return F.struct(kmer.pos.alias("pos"), kmer.hash.alias("hash"))


def fingerprints(texts: DataFrame, keys: list[str], text_column: str = "text") -> DataFrame:
    """``(*keys, signature)`` for every distinct ``keys``, which must identify
    a text.  A signature is a sorted array of numbers, entry and tuple hash.

    Equal texts have equal signatures.  Texts that are null, empty or only
    white space have no k-mers and do not appear; ``likeness`` treats a
    missing signature as an empty one.
    """
    words = F.split(F.col(text_column), _WHITE_SPACE)
    pairs = F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.xxhash64(a, b))
    own = [f"key{k}" for k in range(len(keys))]  # the callers' names could clash with those below
    kmers = texts.filter(F.rlike(F.col(text_column), F.lit(r"[^\x20\x09-\x0D]")))
    kmers = kmers.select(*(F.col(key).alias(name) for key, name in zip(keys, own, strict=True)), pairs.alias("kmers"))
    # K-mers are numbered text by text: as rows, those of all texts in a task would be sorted together and spill.
    lists = kmers.groupBy(*own).agg(F.collect_list("kmers").alias("lists"))
    numbered = lists.select(*own, F.inline(_numbered(F.col("lists"))))
    numbered = numbered.select(*own, F.col("pos").cast("long").alias("pos"), F.xxhash64("kmer", "nth").alias("hash"))
    numbered = numbered.withColumns({"entry": F.pmod("hash", F.lit(ENTRIES)), "place": F.shiftright("hash", 6).bitwiseAND(1)})
    least = {}
    for place in range(TUPLE):
        least[f"hash{place}"] = F.expr(f"min(hash) FILTER (WHERE place = {place})")
        least[f"pos{place}"] = F.expr(f"min_by(pos, hash) FILTER (WHERE place = {place})")
    tuples = numbered.groupBy(*own, "entry").agg(*(c.alias(name) for name, c in least.items()))
    in_order = F.when(F.col("pos0") > F.col("pos1"), F.xxhash64("hash1", "hash0")).otherwise(F.xxhash64("hash0", "hash1"))
    value = F.when(F.col("hash0").isNotNull() & F.col("hash1").isNotNull(), _entry_value(F.col("entry"), in_order))
    held = [F.struct("entry", F.col(f"hash{place}").alias("hash"), F.col(f"pos{place}").alias("pos")) for place in range(TUPLE)]
    found = tuples.groupBy(*own).agg(
        F.collect_list(value).alias("whole"),
        F.collect_list(F.array(*held)).alias("held"),
    )
    # The values have thirty bits.
    found = found.withColumn("signature", F.sort_array(F.concat("whole", _filled("whole", "held"))).cast("array<int>"))
    return found.select(*(F.col(name).alias(key) for key, name in zip(keys, own, strict=True)), "signature")


def as_text(signature: Column) -> Column:
    """A signature as one string of eight hexadecimal digits an entry."""
    return F.coalesce(F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x), 8, "0")), ""), F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """The share of entries in which two signatures agree, from 0 to 1; two
    empty ones are alike."""
    none = F.array().cast("array<int>")
    a, b = F.coalesce(a, none), F.coalesce(b, none)
    entries = F.size(F.array_union(F.transform(a, lambda x: F.shiftright(x, 24)), F.transform(b, lambda x: F.shiftright(x, 24))))
    return F.when(entries == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / entries)
