"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages except the last
preserve the input columns. See each operator for how it handles null, empty and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from wardscore.llm.bpe.codec import Codec
from wardscore.llm.credentials import redact_secrets
from wardscore.llm.documents import rewrite_texts
from wardscore.llm.lines import drop_recurring_lines
from wardscore.llm.packing import pack_documents
from wardscore.llm.quality import drop_low_quality
from wardscore.llm.simhash import drop_near_duplicates
from wardscore.sources.store import Store


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, too repetitive or likely junk, including null and empty texts."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines and drop documents that become blank as a result.

    Each line is kept in the first text that contains it. Otherwise every copy of a heavily duplicated article
    would be removed before the next stage could keep one of them.
    """

    def deduplicate_lines(texts: DataFrame) -> DataFrame:
        deduplicated = drop_recurring_lines(texts, keep_first=True)
        return deduplicated.filter(
            (col("n_lines_dropped") == 0) | col("text").rlike(r"\S")
        )

    return rewrite_texts(docs, deduplicate_lines)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return rewrite_texts(docs, redact_secrets)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences. Return one row per piece, with its token ids and their checksum."""
    return pack_documents(docs, Codec()).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("secret_scans", secret_scans),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table, saving each output under its stage name, and return the final output."""
    docs = Store(spark, sf_dir).scan("documents")
    output_store = Store(spark, output_dir)
    for name, stage in STAGES:
        docs = output_store.replace(name, stage(spark, docs, sf_dir))
    return docs
