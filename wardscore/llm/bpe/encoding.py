"""BPE encoding and decoding for DataFrames of documents."""

import io
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length

from wardscore.llm.batches import SLICE_BYTES, derive_columns, aggregate_batches
from wardscore.llm.bpe.codec import Codec
from wardscore.llm.bpe.transducer import Transducer
from wardscore.llm.documents import sanitize_text
from wardscore.sources.scratch import Scratch

# Together with max_words, this bounds the lexicon size.
_MAX_WORD_BYTES = 48


@dataclass(frozen=True)
class Lexicon:
    """Handle to a transducer file that Spark distributes to every executor, including those added later."""

    file_name: str

    def open(self) -> Transducer:
        """Memory-map the file. Workers on the same executor share its pages, and no parsing is needed."""
        return Transducer(np.load(SparkFiles.get(self.file_name), mmap_mode="r"))


def distribute_lexicon(spark: SparkSession, transducer: Transducer) -> Lexicon:
    """Write the transducer to the shared scratch directory and register it for executors to fetch."""
    buffer = io.BytesIO()
    np.save(buffer, transducer.array)
    fs, path = Scratch(spark).subfolder().on_file_system()
    stream = fs.create(path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addFile(fs.makeQualified(path).toUri().toString())
    return Lexicon(path.getName())


def compile_lexicon(
    docs_df: DataFrame, codec: Codec, max_words: int = 65_536
) -> Lexicon:
    """Compile a lexicon of the ``max_words`` most frequent short words that occur more than once in the corpus.

    The lexicon is only a cache: a word gets the same token IDs whether or not it is included.
    """

    def count_words(texts: pa.Array) -> list:
        words, word_indices = codec.splitter.split(texts)
        return [
            words,
            np.bincount(word_indices.flatten().to_numpy(), minlength=len(words)),
        ]

    partial_counts_df = aggregate_batches(
        docs_df, sanitize_text(), "word binary, uses long", count_words, 2 * SLICE_BYTES
    )
    short_words_df = partial_counts_df.filter(octet_length("word") <= _MAX_WORD_BYTES)
    repeated_words_df = (
        short_words_df.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter(col("uses") > 1)
    )
    words = (
        repeated_words_df.orderBy(desc("uses"), "word")
        .limit(max_words)
        .toArrow()["word"]
        .combine_chunks()
    )
    word_to_ids = dict(zip(words.to_pylist(), codec.encode_words(words).to_pylist()))
    return distribute_lexicon(docs_df.sparkSession, Transducer.compile(word_to_ids))


def encode(
    docs_df: DataFrame,
    codec: Codec,
    lexicon: Lexicon | None = None,
    decoded: bool = False,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column without truncation, optionally adding ``decoded`` in the same pass.

    If no ``lexicon`` is given, one is compiled from these documents. Null or empty text yields an empty list. Each
    row is encoded independently, regardless of its document ID. Other columns are preserved unless they are listed
    in ``drop`` or replaced by a new column.
    """
    lexicon = lexicon or compile_lexicon(docs_df, codec)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts, lexicon.open())
        return [ids, codec.decode(ids)] if decoded else [ids]

    return derive_columns(
        docs_df,
        sanitize_text(),
        "ids array<int>" + ", decoded string" * decoded,
        encode_batch,
        drop,
    )


def decode(encoded_df: DataFrame, codec: Codec) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null lists are treated as empty; null and unknown IDs are skipped."""
    return derive_columns(
        encoded_df, col("ids"), "decoded string", lambda ids: [codec.decode(ids)]
    )
