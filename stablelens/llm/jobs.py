"""The operators applied to a folder of tables; each job takes ``(spark, data_dir)``."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stablelens.llm import byte_tokens, fingerprints, importance, language_model, lines, manifest, mixing, near_copies, packing, passages, quality, urls, vectors
from stablelens.llm.storage import saved

URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
END_ID = 2
KEPT_QUALITY = 0.3


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_json() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def token_ranks() -> str:
    """The same tokenizer's tokens in order of rank, from the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as f:
        return f.read()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    return urls.judge_urls(read(spark, data_dir, "pages"), URL_RULES)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and its source's target."""
    docs = saved(read(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("words")))
    return mixing.mix_sources(docs, F.col("words")).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 1024 tokens."""
    return packing.pack(read(spark, data_dir, "documents"), tokenizer_json(), END_ID)


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without boilerplate lines, with the number of its lines and of those removed."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    return lines.drop_boilerplate(docs).select("doc.doc_id", "text", "n_lines", "n_removed")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, beside that of an edited copy and of the next document."""
    return fingerprints.compare_with_edits(read(spark, data_dir, "documents"))


def _known_for(doc_id: str, part: int) -> Column:
    """Whether a document lies in one of five parts, dealt by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == part


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score; a fifth of the documents is held out of the training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_known_for("doc_id", 0), F.lit(False))
    labels = read(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(docs, quality.train_quality(docs, labels)).select("doc.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEPT_QUALITY).cast("int").alias("predicted"))


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near copies, and whether it is the one to keep."""
    return near_copies.near_copy_classes(read(spark, data_dir, "documents")).withColumn("kept", F.col("doc_id") == F.col("class_id"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's links of cosine 0.98 or more within its label, and its component."""
    return vectors.near_vectors(read(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands elsewhere too, in strings of 200 bytes, and a digest of what remains."""
    found = passages.remove_repeated_passages(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("rest")).alias("n_removed"),
                        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("rest", 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a language model that a fifth of the documents is held out of."""
    held_out = F.coalesce(_known_for("doc_id", 1), F.lit(False))
    return language_model.score_texts(read(spark, data_dir, "documents"), ~held_out).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def byte_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, a digest of its token ids, and one of the bytes that these decode to."""
    ranks = token_ranks()
    found = byte_tokens.decode(byte_tokens.encode(read(spark, data_dir, "documents"), ranks), ranks)
    return found.select("doc_id", F.expr("length(ids) div 4").cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def drawn_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight and score for likeness to the benchmark's texts, and its rank where it is drawn."""
    return importance.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof in a manifest by language; for a third of them, of a text changed to lower case.

    ``folded_root`` follows from the changed document, so ``verified`` tells whether the change was noticed or changed nothing.
    """
    def leaf(text: Column) -> Column:
        return manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "lang", leaf(F.col("text")).alias("leaf"), F.when(changed, leaf(lower)).alias("changed"))
    proved = manifest.with_proofs(docs, F.col("leaf"), F.col("lang"), F.col("doc_id"))
    root = manifest.folded(F.col("path"), F.coalesce("doc.changed", "digest"))
    return proved.select("doc.doc_id", F.col("digest").alias("leaf"), "subroot", "root", manifest.siblings_digest(F.col("path")).alias("proof_sha256"),
                         root.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
