"""Raw documents to token ids: filter, deduplicate, decontaminate and tokenize a corpus.

Each stage takes what the one before it kept, written as Parquet in between,
so that a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.byte_pairs import tokenize
from tickwise.llm.decontaminate import benchmark_overlap
from tickwise.llm.line_dedup import drop_repeated_lines
from tickwise.llm.near_dedup import near_duplicates
from tickwise.llm.tables import free_name, materialize, read_table
from tickwise.llm.toxicity import fit_toxicity, held_out, score_toxicity


#: A text with a character other than ASCII white space.
HAS_WORDS = r"[^\x20\x09-\x0D]"


def whole_rows(docs: DataFrame) -> DataFrame:
    """Documents with the entire row as id: per-document operators then carry it along, without a join."""
    return docs.select(F.struct("*").alias("doc_id"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score under one half for toxicity; null and blank texts score 0 and stay."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(5, 0))
    return score_toxicity(whole_rows(docs), fit_toxicity(docs, labels)).filter("score < 0.5").select("doc_id.*")


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier document or line has.

    Those that lose their last word that way are copies throughout, and go.  Null and
    blank texts stay.
    """
    had = free_name(docs)
    changed = drop_repeated_lines(docs.withColumn(had, F.coalesce(F.col("text").rlike(HAS_WORDS), F.lit(False))))
    changed = changed.filter(~F.col(had) | F.col("text").rlike(HAS_WORDS)).drop(had)
    return changed.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else changed


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Texts without words are in no group and stay.  Rows that share an id are judged by
    their own texts; only those that also share the text stay or go together.
    """
    row, place = free_name(docs), free_name(docs) + "place"
    placed = docs.select(F.struct("*").alias(row), "text", F.struct(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("key")).alias(place))
    gone = near_duplicates(placed, place).filter("not kept").select(F.col("doc_id").alias(place)).distinct()
    return placed.join(materialize(gone, "pipeline"), place, "left_anti").select(f"{row}.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which under a twentieth is benchmark text; null and blank texts stay."""
    found = benchmark_overlap(whole_rows(docs), read_table(spark, data_dir, "benchmark"))
    return found.filter("not contaminated").select("doc_id.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives its text again; a null text has none."""
    tokens = tokenize(whole_rows(docs))
    return tokens.select("doc_id.doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids",
                         (F.coalesce("doc_id.text", F.lit("")).cast("binary") == F.col("decoded")).alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
