"""The operators applied to tables stored as Parquet in one folder.

Each function takes (spark, folder), reads the whole table its operator is
meant for and returns the full result. Tokenizer files are found in the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm.chat import canonical_turns, format_chat, parse_chat, trained_text
from skytrace.llm.embedding_dedup import near_duplicate_vectors
from skytrace.llm.hard_negatives import hard_negatives
from skytrace.llm.language_model import score_documents
from skytrace.llm.line_dedup import dedup_lines
from skytrace.llm.nearest import finite, nearest
from skytrace.llm.packing import pack
from skytrace.llm.personal_data import KINDS, find_personal_data, fit_finder
from skytrace.llm.pieces import PieceFunctions
from skytrace.llm.quality import fit_quality, quality_score
from skytrace.llm.simhash import near_duplicates
from skytrace.llm.token_counts import token_counter
from skytrace.llm.whitening import fit_whitening, identity_error, whiten


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as digests of both."""
    pieces = PieceFunctions(spark, tokenizer_file("piece_bpe_32k.model"))
    coded = table(spark, folder, "documents").select("doc_id", pieces.round_trip(F.col("text")).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it has more tokens than ``limit``."""
    count = token_counter(spark, tokenizer_file("byte_bpe_50k.json"))
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = table(spark, folder, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Conversations given as one row for each turn (conv_id, turn, role, text), formatted, and digests of what the output reads back as."""
    record = F.to_variant_object(F.struct(F.collect_list(F.struct("turn", "role", "text")).alias("turns")))
    chats = rows.groupBy("conv_id").agg(record.alias("record")).select("conv_id", format_chat(canonical_turns(F.col("record"))).alias("chat"))
    back = chats.select("conv_id", parse_chat(F.col("chat.text")).alias("turns"), trained_text(F.col("chat.text"), F.col("chat.loss_spans")).alias("loss"), F.length("chat.text").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document (3-word shingles, at most 2 differing bits)."""
    found = near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a network that never saw a third of the labels (``held_out``)."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    net = fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(spark, net, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every vector whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("id % 20 = 0"), k=20).withColumnRenamed("id", "vec_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of 4096 tokens, with a checksum of their ids."""
    pieces = pack(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2, length=4096)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without later copies of line runs of 50 words or more."""
    cleaned = dedup_lines(table(spark, folder, "documents").select("doc_id", "text"), min_words=50)
    return cleaned.select("doc_id", "text", F.length("text").cast("long").alias("n_chars"), "removed_lines")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; a seventh of them (``held_out``) isn't learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = score_documents(docs, docs.where(~held_out).select("text"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every vector among those of its label (cosine of 0.93 or more)."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    return near_duplicate_vectors(vectors, cosine=0.93).withColumnRenamed("id", "vec_id")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how much the strict patterns found, a digest of that, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", find_personal_data(spark, fit_finder(docs), F.col("text")).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    certain = F.filter("spans", lambda s: s["strict"])
    counts = [F.regexp_count(listed(certain), F.lit(k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(certain).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def whitened_vectors(rows: DataFrame, components: int = 8) -> DataFrame:
    """Vectors of whole numbers (vec_id, vector) whitened, one row for each component.

    ``deviation`` is the exact squared distance from the centre, times the squared number
    of vectors (an error if it exceeds a long). ``explained`` is a component's share of all
    variance, and ``identity_error`` tells how far the whitened covariance is from the identity.
    """
    spark, x = rows.sparkSession, F.col("vector")
    fitted = fit_whitening(rows.select(x.cast("array<double>").alias("vector")), components=components)
    if fitted is None or not len(fitted.share):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    n, sums = F.lit(fitted.count).cast("long"), F.array(*[F.lit(int(s)).cast("long") for s in fitted.sums])
    apart = F.zip_with(x, sums, lambda a, s: n * a - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: total + d * d)
    whitened = rows.select("vec_id", deviation.alias("deviation"), whiten(spark, fitted, x.cast("array<double>")).alias("white"))
    error = identity_error(whitened, "white", len(fitted.share))
    share = F.array(*[F.lit(float(s)) for s in fitted.share]).cast("array<double>")
    each = whitened.select("vec_id", "deviation", F.posexplode("white").alias("place", "whitened"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "whitened", F.get(share, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector (vec_id, label, embedding), scored on a grid of 1/256."""
    grid = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(256 * x))
    rows = vectors.where(finite(F.col("embedding"))).select(F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"), grid.alias("vector"))
    return hard_negatives(rows, "id % 100 = 0")
