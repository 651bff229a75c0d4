"""Corpus jobs over a folder of tables, each the thin result of one operator."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import embeddings, fim, htmltext, mixing, pieces, pii, quality, simhash, substrings, tokenfile, urlfilter, warc
from eventide.llm.words import word_count

SOURCE_WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
DOCUMENT_END = 2
URL_RULES = (urlfilter.Rule("allow", "org", "/"), urlfilter.Rule("block", "example.org", "/es/"), urlfilter.Rule("block", "example.org", "/en/1"),
             urlfilter.Rule("allow", "com", "/fr/"), urlfilter.Rule("block", "com", "/de/"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    mixed = mixing.mix(table(spark, data_dir, "documents"), word_count(F.col("text")), SOURCE_WEIGHTS, MOST_COPIES)
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def piece_ids(docs: DataFrame) -> DataFrame:
    """SentencePiece ids of any documents: ``(doc_id, ids)``."""
    return pieces.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"), lambda ids, codec: {"ids": ids.view("<i4")}, "ids array<int>")


def piece_digest(ids, codec) -> dict:
    """Length and digests of a document's piece ids and of the text they decode to."""
    return {"n_tokens": ids.size, "ids_sha256": hashlib.sha256(ids.tobytes()).hexdigest(),
            "decoded_sha256": hashlib.sha256(codec.decode(ids).encode("utf-8", "replace")).hexdigest()}


def piece_digests(docs: DataFrame) -> DataFrame:
    """SentencePiece ids and their round trip, as digests, for any documents."""
    return pieces.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"), piece_digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document and their round trip, as digests."""
    return piece_digests(table(spark, data_dir, "documents"))


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents labelled as good."""
    return table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts and verdict of the quality rules for each document."""
    judged = quality.judge(table(spark, data_dir, "documents"), trusted_ids(spark, data_dir))
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def token_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' token ids to files and reads each document's place and checksum back."""
    files = tokenfile.write_tokens(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), DOCUMENT_END)
    return tokenfile.read_boundaries(files)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier one holds, and the byte ranges cut out of it."""
    return substrings.drop_repeats(table(spark, data_dir, "documents").select("doc_id", "text"), ranges="repeats")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and reads their records back."""
    files = warc.write_archives(table(spark, data_dir, "pages"))
    return warc.read_archives(files, ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for each page's URL, by rules and by its host's links."""
    return urlfilter.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and group of each embedding."""
    found = embeddings.near_duplicates(table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", htmltext.extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its middle moved to the end, as digests of the result and of the text rebuilt from it."""
    made = fim.arrange(F.col("text"), F.concat(F.lit("1:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))
    output, form = F.col("made.output"), F.col("made.form")
    return table(spark, data_dir, "documents").select("doc_id", made.alias("made")).select(
        "doc_id", "made.n", form, "made.prefix_chars", "made.middle_chars", F.sha2(output, 256).alias("output_sha256"),
        F.sha2(fim.restore(output, form), 256).alias("restored_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document: counts and digest of what patterns find, and all spans, the trained field's included."""
    found = table(spark, data_dir, "documents").select("doc_id", pii.personal_data(F.col("text")).alias("found"))
    usual = F.filter("found", lambda s: s["usual"])
    kinds = F.transform(usual, lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(k).eqNullSafe)).cast("long").alias(f"n_{name}") for k, name in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(pii.written(usual), 256).alias("base_sha256"), pii.written(F.col("found")).alias("spans"))
