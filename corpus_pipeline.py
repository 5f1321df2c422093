"""From raw documents to token ids: the corpus operators one after the other.

Every stage is written as Parquet and read again before the next, so a lost executor costs
no more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feewise.llm.bpe import encode_texts, word_tokenizer
from feewise.llm.credentials import redact_credentials
from feewise.llm.decontamination import without_leaks
from feewise.llm.expressions import read_table, settled, unused_name, with_row_keys
from feewise.llm.quality import clean_lines
from feewise.llm.simhash import near_duplicate_groups


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failed lines, and documents that are too poor or lose too much."""
    kept = clean_lines(docs).where("kept")
    return kept.withColumns({"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast(dict(docs.dtypes)["n_chars"])}).select(
        *docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group: one with the smallest id, or any if none has an id."""
    row = unused_name(docs, "row")
    keyed = with_row_keys(docs, row)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    groups = near_duplicate_groups(keyed.select(place.alias("place"), "text"), id_col="place")
    # Written first, so that Spark knows how few these are before it joins whole texts.
    copies = settled(groups.where("place.row <> component_id.row").select(F.col("place.row").alias(row)))
    return keyed.join(copies, row, "left_anti").select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts; every document stays."""
    redacted = redact_credentials(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian 32-bit integers."""
    return encode_texts(docs, word_tokenizer()).select(
        "doc_id", "lang", "source", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret scans", credentials),
    ("token encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir))
    return docs
