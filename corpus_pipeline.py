"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes (spark, docs, folder), where ``folder``
holds the tables, and returns the documents that go on, with the same columns; the last
one returns token sequences. ``run`` applies them to the table ``documents`` and writes
each step's result to the shared folder, where it stays until the next one has read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm.jobs import table, tokenizer_file
from skytrace.llm.line_dedup import dedup_lines
from skytrace.llm.packing import pack
from skytrace.llm.quality import fit_quality, quality_score
from skytrace.llm.simhash import near_duplicates
from skytrace.session import discard, reuse, store


#: Column that numbers the rows while near duplicates are removed.
ROW = "_row_number"


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones among them."""
    net = fit_quality(docs, table(spark, folder, "labels"))
    return docs.where(quality_score(spark, net, F.col("text")) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of line runs of 50 words or more."""
    return dedup_lines(docs, min_words=50).drop("removed_lines").withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The row with the smallest id of each near-duplicate group; rows that repeat an id are judged one by one."""
    rows = store(docs.withColumn(ROW, F.monotonically_increasing_id()))
    groups = near_duplicates(rows.select(ROW, "text"), shingle_words=3, max_bits=2, id_col=ROW).select(ROW, "component_id")
    marked = reuse(groups.join(rows.select(ROW, "doc_id"), ROW))
    firsts = reuse(marked.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", ROW)).alias("first")))
    others = marked.join(firsts, "component_id").where(F.col(ROW) != F.col(f"first.{ROW}")).select(ROW)
    return rows.join(others, ROW, "left_anti").select(docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in sequences of 4096 tokens."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=2, length=4096)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs, read = table(spark, sf_dir, "documents"), []
    for _, stage in STAGES:
        written = []
        docs = store(stage(spark, docs, sf_dir), written)
        discard(spark, read)
        read = written
    return docs
