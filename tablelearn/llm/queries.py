"""The operators of this subpackage applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm import curve_sharding, decontamination, language_model, licence_scan, secret_scan, source_mixing, web_archives, whitening
from tablelearn.llm import near_duplicates as near
from tablelearn.llm import token_files as tokens
from tablelearn.llm import toxicity as toxic
from tablelearn.sources.tables import table_path
from tablelearn.workspace import materialize, new_folder


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which document contains which benchmark item, and how much of it:
    ``(doc_id, item_id, containment)``."""
    return decontamination.find_contained(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many credentials of each kind it holds and where all
    of them stand, so that they can be masked: ``(doc_id, n_assign, n_access,
    n_hex, base_sha256, spans)``.  A span is ``kind:start:end``."""

    def of(*kinds: str):
        return F.filter("findings", lambda x: x["kind"].isin(*kinds))

    def spans(findings):
        return F.concat_ws(",", F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))

    plain = (secret_scan.ASSIGNED, secret_scan.ACCESS_KEY, secret_scan.HEX_RUN)
    return secret_scan.find_secrets(_read(spark, folder, "documents")).select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in plain),
        F.sha2(spans(of(*plain)), 256).alias("base_sha256"),
        spans(F.col("findings")).alias("spans"),
    )


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states, in text order: ``(doc_id,
    licences, n_licences)``."""
    found = licence_scan.find_licences(_read(spark, folder, "documents"))
    return found.select("doc_id", F.col("licences.licence").alias("licences"), F.size("licences").alias("n_licences"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to compact files and read them
    back: where each document's ids start, how many they are and their
    checksum.  The tokenizer comes from the folder ``TOKENIZER_DIR``."""
    path = new_folder(spark, "token-files")
    tokens.write_token_files(
        _read(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return tokens.read_token_counts(spark, path)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix whose sources have fixed
    weights: ``(doc_id, size, source_size, target, taken)``."""
    documents = _read(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = source_mixing.mix_sources(documents)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("row.doc_id", "size", "source_size", "target", taken)


SHARDS = 24
SHARD_COLUMNS = ["source", "lang", "n_chars"]


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document and its place there, with near equal bytes
    in every shard: ``(doc_id, size, text_crc32, law, shard, slot,
    grown_shard)``.  ``grown_shard`` is null: these shards are cut anew when
    their number changes."""
    text = F.coalesce("text", F.lit(""))
    documents = _read(spark, folder, "documents").select(
        "doc_id", *SHARD_COLUMNS, (F.octet_length(text) + 8).alias("bytes"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = curve_sharding.shard_documents(documents, SHARD_COLUMNS, F.col("bytes"), SHARDS)
    return placed.select(
        "row.doc_id",
        "size",
        "row.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the
    labels: ``(doc_id, held_out, score, predicted)``."""
    documents = _read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxic.fit(documents, _read(spark, folder, "labels"), usable=~held_out)
    return toxic.score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxic.REJECT_FROM).cast("int").alias("predicted")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of nearly equal documents that each belongs to, on runs of
    two words: ``(doc_id, n_shingles, component_id, kept)``."""
    return near.group_near_duplicates(_read(spark, folder, "documents"), shingle_words=2)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document under a language model learned
    from six sevenths of them, beside that by word counts alone: ``(doc_id,
    held_out, n_tokens, n_known, train_tokens, base_score, score)``."""
    documents = _read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = language_model.fit(documents.filter(~held_out))
    scores = language_model.score_documents(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all web pages to archives and read the captures back: ``(page_id,
    payload_bytes, payload_digest, record_type, refers_to)``, where
    ``refers_to`` is the page whose response holds the same payload."""
    path = new_folder(spark, "web-archives")
    web_archives.write_archives(_read(spark, folder, "pages"), path)
    records = materialize(web_archives.read_records(spark, path, payloads=False))
    captures = web_archives.assemble_captures(records).select(
        "id", F.try_element_at("metadata.fields", F.lit("page_id")).cast("bigint").alias("page_id"), "response.*"
    )
    # A response counts as referring to itself, so that every row has a key of its own.
    captures = captures.withColumn("first", F.coalesce("refers_to", "id"))
    firsts = captures.filter("type = 'response'").select(F.col("id").alias("first"), F.col("page_id").alias("first_page"))
    return captures.join(firsts, "first", "left").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        F.when(F.col("type") == "revisit", F.col("first_page")).alias("refers_to"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their four leading components, with variance 1 on each:
    ``(vec_id, component, n, deviation, whitened, explained, identity_error)``."""
    embeddings = _read(spark, folder, "embeddings")
    return whitening.whiten(embeddings, whitening.fit(embeddings))
