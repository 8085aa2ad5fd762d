"""The document operators on small tables with odd rows.

Every table has a null text, an empty one, repeated texts, a long text, equal
sizes, and further columns named like the operators' own working columns.
"""

from __future__ import annotations

import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablelearn.llm import (
    curve_sharding,
    decontamination,
    language_model,
    licence_scan,
    near_duplicates,
    order_minhash,
    secret_scan,
    source_mixing,
    token_files,
    toxicity,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, size string, row int, draw int, part int"


def _texts() -> list[str | None]:
    random.seed(11)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "su", "ty") for b in "abcdefghijklmnop"]
    base = random.choices(words, k=300)
    near = [" ".join(w if random.random() > 0.02 else "zz" for w in base) for _ in range(30)]
    other = [" ".join(random.choices(words, k=random.randrange(1, 90))) for _ in range(60)]
    return [None, "", "  \n", "one", "ONE", " ".join(random.choices(words, k=20_000)), " ".join(base), *near, *other, *other[:9], *[other[0]] * 12]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [
        (k, text, None if k % 11 == 3 else "en", None if k % 7 == 2 else f"s{k % 3}", None if k == 4 else len(text or ""), "x", "y", 1, 2, 3)
        for k, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_scans(docs, none, texts):
    for found in (secret_scan.find_secrets, licence_scan.find_licences):
        assert found(docs).count() == len(texts)
        assert found(none).count() == 0


def test_groups_equal_those_of_all_pairs(docs, none, texts):
    sets = [set(near_duplicates.shingle_set(text or "", 2).tolist()) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:  # spread the smallest id until nothing changes
        for a, x in enumerate(sets):
            for b in range(a):
                if x and 100 * len(x & sets[b]) >= 80 * len(x | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[g] == g for g in group):
            break
    found = {r.doc_id: r for r in near_duplicates.group_near_duplicates(docs, shingle_words=2).collect()}
    assert [found[k].component_id for k in range(len(texts))] == group
    assert [found[k].n_shingles for k in range(len(texts))] == [len(x) for x in sets]
    assert all(r.kept == (r.component_id == r.doc_id) for r in found.values())
    assert near_duplicates.group_near_duplicates(none).count() == 0


def test_pairs_among_documents_of_one_template(spark):
    """All documents are 0.74 alike; every fourth is 0.81 like the one before."""
    template = [f"t{k}" for k in range(170)]
    own = [[f"d{k}w{i}" for i in range(30)] for k in range(800)]
    for k in range(3, 800, 4):
        own[k][:9] = own[k - 1][:9]
    rows = spark.createDataFrame([(k, " ".join(template + words)) for k, words in enumerate(own)], "doc_id int, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(rows, shingle_words=1).collect()}
    assert found == {k: k - (k % 4 == 3) for k in range(800)}


def test_documents_meet_an_original_before_its_copies(spark, monkeypatch):
    """Copies of one text with 4 of 100 words changed, and documents that are
    linked with the original only, which the sketches did not find."""
    original = [f"w{k}" for k in range(100)]
    changed = [0] + [4] * 149 + [10] * 30
    texts = [" ".join([f"d{k}x{i}" for i in range(n)] + original[n:]) for k, n in enumerate(changed)]
    found = spark.createDataFrame([(0, k, 0.9) for k in range(1, 150)], "a int, b int, likely double")
    monkeypatch.setattr(near_duplicates, "_candidates", lambda sets: (found, sets.select("id")))
    compared = []

    def count(pairs, members, original=near_duplicates._confirmed):
        compared.append(pairs.count())
        return original(pairs, members)

    monkeypatch.setattr(near_duplicates, "_confirmed", count)
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")
    assert {r.component_id for r in near_duplicates.group_near_duplicates(rows, shingle_words=1).collect()} == {0}
    assert sum(compared) < 4 * len(texts)


def test_token_files(spark, docs, none, texts, scratch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file)
    token_files.write_token_files(docs, f"{scratch}/a", file)
    found, start = {r.doc_id: r for r in token_files.read_token_counts(spark, f"{scratch}/a").collect()}, 0
    for k, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert found[k][1:] == (start, len(ids), zlib.crc32(packed))
        start += len(ids)
    token_files.write_token_files(none, f"{scratch}/b", file)
    assert token_files.read_token_counts(spark, f"{scratch}/b").count() == 0


def test_benchmark_items(spark, docs, texts):
    items = [(1, " ".join(texts[5].split()[900:930])), (2, None), (3, "kaa"), (1, " ".join(texts[5].split()[900:930]))]
    items = spark.createDataFrame(items, "item_id int, text string")
    short = [(k, 3, 1.0) for k, text in enumerate(texts) if "kaa" in (text or "").lower().split()]
    assert sorted(map(tuple, decontamination.find_contained(docs, items).collect())) == sorted([(5, 1, 1.0), *short])
    assert decontamination.find_contained(docs, items.limit(0)).count() == 0


def test_benchmark_items_that_are_short_or_without_spaces(spark):
    page = "".join(chr(0x4E00 + 37 * k % 900) for k in range(700))
    docs = [(1, f"see {page}。"), (2, "They met. Who wrote the Odyssey? Homer did."), (3, page[::-1]), (4, "who wrote it, the odyssey")]
    items = [(1, page[300:360]), (2, "Who wrote the Odyssey?"), (3, page[5:8]), (4, " ")]
    found = decontamination.find_contained(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1.0), (1, 3, 1.0), (2, 2, 1.0)]


def test_long_names_narrow_shards_as_short_ones_do(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("a_source_called_"), (F.col("id") * 7 % 20).cast("string")).alias("source"))
    placed = curve_sharding.shard_documents(rows, ["source"], F.lit(1), 10).groupBy("shard")
    assert all(r.n <= 4 for r in placed.agg(F.count_distinct("row.source").alias("n")).collect())


def test_mix(docs, none, texts):
    rows = source_mixing.mix_sources(docs).select("row.doc_id", "row.source", "row.size", F.col("size").alias("words"), "source_size", "target", "copies").collect()
    assert len(rows) == len(texts) and all(r.words == len((texts[r.doc_id] or "").split()) and r.size == "y" for r in rows)
    assert round(sum({r.source: r.target for r in rows}.values())) == sum(r.words for r in rows)
    assert all(r.copies <= 3 and r.target <= 3 * r.source_size + 1e-6 for r in rows)
    mixed = source_mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert source_mixing.mixed_documents(none).count() == 0


def test_shards(docs, none, texts):
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 8
    rows = curve_sharding.shard_documents(docs, ["source", "lang", "n_chars"], size, 4).select("row.doc_id", "shard", "slot", "size").collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
    assert curve_sharding.shard_documents(none, ["source"], size, 4).count() == 0


def test_fingerprints(docs, none, texts):
    rows = {r.part: r.signature for r in order_minhash.fingerprints(docs.withColumn("part", F.col("doc_id")), ["part"]).collect()}
    assert all((k in rows) == bool((text or "").split()) for k, text in enumerate(texts))
    assert len({tuple(rows[k]) for k in range(len(texts)) if k in rows}) == len({text for text in texts if (text or "").split()})
    turned = docs.filter("doc_id = 5").withColumn("text", F.concat_ws(" ", F.reverse(F.split("text", " "))))
    # The long text has nearly every pair of words either way round: only their order differs.
    assert len({*order_minhash.fingerprints(turned, ["doc_id"]).first().signature} & {*rows[5]}) < order_minhash.ENTRIES // 4
    assert order_minhash.fingerprints(none, ["doc_id"]).count() == 0


def test_kmers_are_numbered_within_their_text(spark):
    """By position, also if rows share a key; the k-mers of different texts are not sorted together."""
    lists = [[[5, 7, 5, 5, 7, 9]], [[1]], [[]], [[3, 3, -4], [3]], [[2] * 300 + [1] * 200]]
    rows = spark.createDataFrame(list(enumerate(lists)), "id int, lists array<array<bigint>>")
    found = {r.id: r.numbered for r in rows.select("id", order_minhash._numbered(F.col("lists")).alias("numbered")).collect()}
    for k, kmers in enumerate(lists):
        want, seen = [], {}
        for pos, kmer in sorted((pos, kmer) for one in kmers for pos, kmer in enumerate(one)):
            seen[kmer] = seen.get(kmer, 0) + 1
            want.append((kmer, pos, seen[kmer]))
        assert sorted(map(tuple, found[k])) == sorted(want)


def test_fingerprints_sort_no_kmers_as_rows(docs):
    plan = order_minhash.fingerprints(docs, ["doc_id"])._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan


@pytest.mark.parametrize("length", [50, 100])
def test_fingerprints_of_short_texts_tell_their_order(spark, length):
    rows = []
    for k in range(40):
        words = [f"d{k}w{i}" for i in range(length)]
        half = length // 2
        rows += [(k, 0, " ".join(words)), (k, 1, " ".join(words[half:] + words[:half])), (k, 2, " ".join([*words[:-1], "end"]))]
    found = order_minhash.fingerprints(spark.createDataFrame(rows, "id int, kind int, text string"), ["id", "kind"])
    signatures = found.groupBy("id").pivot("kind", [0, 1, 2]).agg(F.first("signature"))
    turned, edited = signatures.agg(*(F.avg(order_minhash.likeness(F.col("0"), F.col(c))) for c in "12")).first()
    # Half of the pairs of k-mers turn round; a new last word replaces two k-mers.
    assert 0.3 < turned < 0.6 and edited > 0.75


def test_toxicity_is_learned_from_labels(spark, none):
    random.seed(4)
    words = [a + b for a in ("ka", "lo", "mi", "ne") for b in ("ra", "ti", "vu", "wo", "xe")]
    rows = []
    for k in range(1200):
        text = random.choices(words, k=60)
        if k % 6 == 0:
            text[10] = text[40] = "grumpf" + random.choice(["en", "st", "er", "ig"])  # an insult made up for the test
        rows.append((k, " ".join(text), int(k % 6 == 0)))
    rows += [(2000, None, None), (2001, "", 0), (2002, "You stupid idiot", None)]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.fit(table, table.select("doc_id", "toxic"), usable=F.col("doc_id") % 3 != 1)
    scores = {r.doc_id: r.score for r in toxicity.score_texts(table, model).collect()}
    assert all((scores[k] >= 0.7) == bool(label) for k, _, label in rows if label is not None and k % 3 == 1)
    # Only labels teach what is toxic.
    assert scores[2000] == scores[2001] == scores[2002] < 0.5
    kept = toxicity.without_toxic(table, model)
    assert kept.columns == table.columns and kept.count() == len(rows) - 200
    assert toxicity.fit(none, table.select("doc_id", "toxic").limit(0)).score("grumpfen") < 0.5


def test_language_model(docs, none, texts):
    model = language_model.fit(docs)
    rows = {r.doc_id: r for r in language_model.score_documents(docs, model).collect()}
    assert [rows[k].n_tokens for k in range(len(texts))] == [len((text or "").split()) + 1 for text in texts]
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in rows.values())
    assert language_model.score_documents(docs, language_model.fit(none)).filter("n_known > 0").count() == 0


def test_words_of_all_documents_get_classes_by_context(spark):
    rows = [(f"the noun{k} of verb{k} to",) for k in range(1500)] + [("the same text",)] * 700
    classes = language_model.fit(spark.createDataFrame(rows, "text string")).vocabulary
    nouns, verbs = ({classes.classes[classes.numbers[f"{kind}{k}".encode()]] for k in range(1500)} for kind in ("noun", "verb"))
    assert not nouns & verbs


def test_pipeline(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.select("doc_id", F.lit(0).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, "no such text in any document")], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == [*docs.columns, "shard", "slot"]
    assert 0 < found.select("doc_id").distinct().count() < docs.count()


def test_pipeline_of_an_empty_table_that_has_shards(spark, none, scratch):
    none.withColumn("shard", F.lit(1)).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == [*none.columns, "shard", "slot"] and found.count() == 0
