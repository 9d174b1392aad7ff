"""Queries that run each corpus operator on a full table in a data directory and return auditable results.

Large operator outputs are summarized as counts and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from wardscore.llm.bpe.codec import Codec
from wardscore.llm.bpe.encoding import encode
from wardscore.llm.credentials import BASE_DETECTORS, find_secrets
from wardscore.llm.embeddings import find_near_duplicate_vectors
from wardscore.llm.licenses.catalogue import TEMPLATES
from wardscore.llm.licenses.scan import read_templates, scan_licenses
from wardscore.llm.lines import drop_recurring_lines
from wardscore.llm.packing import pack_documents
from wardscore.llm.pages.extraction import extract_main_text, train_block_labeller
from wardscore.llm.quality import assess_quality
from wardscore.llm.simhash import find_near_duplicate_groups
from wardscore.llm.toxicity.classifier import score_toxicity, train_toxicity
from wardscore.sources.store import Store


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.95 and its group's representative."""
    return find_near_duplicate_vectors(Store(spark, data_dir).scan("embeddings"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, its quality probability and whether it passes the filter."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = assess_quality(_read_texts(spark, data_dir))
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality", "objections"
    )


def license_matches(
    spark: SparkSession, data_dir: str, templates_dir: str | None = None
) -> DataFrame:
    """List each document's licenses, with the span and coverage of every match.

    Each ``<license>.txt`` template in ``templates_dir`` is matched in addition to the built-in catalogue.
    """
    templates = (
        [*TEMPLATES, *read_templates(spark, templates_dir)]
        if templates_dir
        else TEMPLATES
    )
    spans = transform(
        "licenses",
        lambda m: concat_ws(":", m.license, m.start, m.end, F.round(m.coverage, 3)),
    )
    return scan_licenses(_read_texts(spark, data_dir), templates).select(
        "doc_id",
        size("licenses").cast("long").alias("n_matches"),
        array_join(sort_array(array_distinct("licenses.license")), ",").alias(
            "license_ids"
        ),
        zeroifnull(array_max("licenses.coverage")).alias("best_coverage"),
        array_join(spans, ",").alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    return encode(
        _read_texts(spark, data_dir), Codec(tokenizer_file), decoded=True, drop=["text"]
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences, and return each chunk's position and checksum."""
    chunks_df = pack_documents(_read_texts(spark, data_dir), Codec(tokenizer_file))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with recurring templates, and return each document's remaining text and removed line count."""
    return drop_recurring_lines(_read_texts(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the labels of a 20% holdout set."""
    docs = _read_texts(spark, data_dir)
    labels = Store(spark, data_dir).scan("labels")
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    scored_df = score_toxicity(docs, train_toxicity(docs, labels.filter(~is_held_out)))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "worst_word"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using a labeller trained on the same crawl."""
    pages = Store(spark, data_dir).scan("pages").select("page_id", "url", "html")
    extracted_df = extract_main_text(pages, train_block_labeller(pages))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets of the three base kinds, hash their spans, and list the spans of all findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(findings, lambda f: concat_ws(":", f.kind, f.start, f.end)), ","
        )

    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Store(spark, data_dir).scan("documents").select("doc_id", "text")
