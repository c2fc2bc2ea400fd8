"""Corpus jobs: each applies one operator to a whole table of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import contexttree, credentials, mixture, neighbours, pieces, quality, simhash, tokencounts, tokenfiles, warc
from panelspark.session import new_work_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def remainder(key: str, divisor: int) -> Column:
    """CRC-32 of an id as text, modulo a number: splits rows the same way everywhere."""
    return F.crc32(F.col(key).cast("string")) % divisor


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Size and spread of near-duplicate groups per bit distance and source."""
    return simhash.duplication_by_source(table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated so that each source weighs as the root of its size."""
    return mixture.mix_sources(table(spark, folder, "documents"), power=0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; a third of the documents is held out of training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.train_quality(docs, labels.where(remainder("doc_id", 3) != 1))
    return quality.classify_quality(docs, model).select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, with a digest of the spans of fixed shape."""
    found = credentials.scan_secrets(table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), count("literal"),
                        F.sha2(joined(F.filter("spans", lambda s: s.kind != "literal")), 256).alias("base_sha256"), joined("spans").alias("spans"))


def token_checksums(spark: SparkSession, folder: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token files and read each one's ids back."""
    target = new_work_path(spark, "tokens")
    path = tokenizer_path or tokenfiles.default_tokenizer_path()
    listed = tokenfiles.write_tokens(table(spark, folder, "documents"), target, path, end_id)
    return tokenfiles.read_checksums(listed, target).select("doc_id", "start", "n_tokens", "ids_crc32")


def piece_encodings(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of each document with merge-dropout, and whether they decode to its text."""
    path = model_path or pieces.default_model_path()
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return pieces.encode_and_verify(docs, path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as WARC archives, equal payloads once, and list the archives' records."""
    target = new_work_path(spark, "archives")
    warc.archive_pages(table(spark, folder, "pages"), target)
    page = lambda c: F.regexp_extract(c, r"urn:page:(-?\d+)", 1).cast("long")
    return warc.read_archives(spark, target).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log chance of each document by word counts and by the byte model; a fifth
    of the documents is held out of training."""
    held_out = remainder("doc_id", 5) == 1
    scores = contexttree.score_documents(table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def token_counts(spark: SparkSession, folder: str, tokenizer_path: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a model's ``limit``."""
    n = tokencounts.count_tokens(F.col("text"), tokenizer_path or tokencounts.default_tokenizer_path())
    counted = table(spark, folder, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
