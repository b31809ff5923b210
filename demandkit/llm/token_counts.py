"""Token counting with a persistent cache, so each distinct text is encoded once per tokenizer."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.arrays import list_sizes
from demandkit.llm.tables import (
    BROADCAST_ROWS,
    select_id_and_text,
    join_lookup,
    checkpoint_and_cleanup,
)
from demandkit.llm.tasks import Columns, map_slices
from demandkit.llm.tokenizing import ENCODING_SLICE_BYTES, TokenizerFile
from demandkit.operators.frames import empty_table
from demandkit.sources.files import Folder

_CACHE_SCHEMA = "digest binary, n_tokens long"


class TokenCountCache:
    """An append-only Parquet table of token counts, keyed by content digest and partitioned by tokenizer version."""

    def __init__(
        self, spark: SparkSession, path: str, tokenizer: TokenizerFile
    ) -> None:
        self._spark = spark
        self._root = Folder(spark, path)
        self._name = f"tokenizer={tokenizer.version()}"

    def entries(self) -> DataFrame:
        """Read the cached entries. Concurrent or repeated runs may have written exact duplicates."""
        if self._root.has(self._name):
            return self._spark.read.schema(_CACHE_SCHEMA).parquet(
                self._root.child(self._name)
            )
        return empty_table(self._spark, _CACHE_SCHEMA)

    def append(self, entries: DataFrame) -> None:
        """Append entries to the cache. Entries are independent, so a partial write is safe."""
        entries.write.mode("append").parquet(self._root.child(self._name))


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, cache_dir: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` (without added special tokens) for each input row.

    Texts are looked up in the cache by SHA-256. Only distinct cache misses are encoded, and their counts are appended
    to the cache. Nulls become empty strings and invalid UTF-8 becomes U+FFFD. No other normalisation is applied,
    since case, whitespace and Unicode form all affect the count. Rows with null or duplicate ids are counted like any
    other, extra columns are ignored, and empty input returns no rows.
    """
    cache = TokenCountCache(docs.sparkSession, cache_dir, tokenizer)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        return [batch["digest"], list_sizes(tokenizer.encode(batch["text"]))]

    normalised = select_id_and_text(docs).withColumn(
        "text", F.make_valid_utf8(F.coalesce("text", F.lit("")))
    )
    hashed = normalised.withColumn("digest", F.unhex(F.sha2("text", 256)))
    doc_keys = checkpoint_and_cleanup(
        hashed.select(
            "doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")
        )
    )

    digests = doc_keys.select("digest").distinct()
    misses = checkpoint_and_cleanup(
        digests.join(cache.entries(), "digest", "left_anti")
    )
    if not misses.isEmpty():
        cache.append(
            map_slices(
                _get_texts_by_digest(misses, hashed),
                count_batch,
                _CACHE_SCHEMA,
                size=ENCODING_SLICE_BYTES,
            )
        )

    counts = (
        cache.entries().join(digests, "digest", "left_semi").dropDuplicates(["digest"])
    )
    return join_lookup(
        doc_keys, checkpoint_and_cleanup(counts, misses), "digest"
    ).select("doc_id", "n_bytes", "n_tokens")


def _get_texts_by_digest(digests: DataFrame, hashed_docs: DataFrame) -> DataFrame:
    """Return one text per digest.

    A small digest set is broadcast so that only matching texts are shuffled. Duplicates are combined map-side.
    """
    texts = hashed_docs.select("digest", "text")
    if digests.count() <= BROADCAST_ROWS:
        return texts.join(F.broadcast(digests), "digest", "left_semi").dropDuplicates(
            ["digest"]
        )
    return texts.dropDuplicates(["digest"]).join(digests, "digest", "left_semi")
