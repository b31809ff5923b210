"""Queries that run the corpus operators with production settings on full tables in a warehouse directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.execution import new_checkpoint_path
from demandkit.llm.html_text import extract_main_text
from demandkit.llm.near_duplicates import Similarity, group_near_duplicates
from demandkit.llm.packing import tokenize_and_split, pack_pieces
from demandkit.llm.phrase_dedup import remove_repeated_passages
from demandkit.llm.quality import assess_quality
from demandkit.llm.sentence_pieces import encode_pieces
from demandkit.llm.suffix_dedup import remove_repeated_bytes
from demandkit.llm.tables import select_id_and_text
from demandkit.llm.token_counts import count_tokens
from demandkit.llm.tokenizing import BYTE_BPE_FILE, TokenizerFile
from demandkit.llm.toxicity import fit_toxicity, score_toxicity
from demandkit.llm.vector_search import top_k
from demandkit.sources.warehouse import Warehouse

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.5


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return build_packing_index(_load_documents(spark, data_dir))


def build_packing_index(docs: DataFrame) -> DataFrame:
    """Compute :func:`packed_pieces` for any documents DataFrame. Only checksums are shuffled, not the token ids."""
    pieces = tokenize_and_split(
        docs, TokenizerFile.read(BYTE_BPE_FILE), SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    encoded = encode_pieces(
        _load_documents(spark, data_dir),
        TokenizerFile.read(SENTENCEPIECE_FILE),
        verify=True,
    )
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, the number of lines removed per rule, and whether it is kept."""
    return assess_quality(_load_documents(spark, data_dir)).drop("text", "clean_text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard similarity threshold of 0.85."""
    return group_near_duplicates(
        _load_documents(spark, data_dir), Similarity(percent=85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels from training for evaluation."""
    docs = _load_documents(spark, data_dir)
    labels = Warehouse(spark, data_dir)["labels"]
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "terms",
        "evidence",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages across documents; return removed word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(_load_documents(spark, data_dir), width=50)
    normalized_text = F.trim(
        F.regexp_replace(
            "text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(
        Warehouse(spark, data_dir)["pages"].select("page_id", "url", "html")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, with components quantized to 1/64."""
    embeddings = Warehouse(spark, data_dir)["embeddings"]
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", _quantize).alias("embedding")
    )
    return top_k(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts. Runs that share a ``cache_dir`` encode only uncached texts."""
    cache_dir = cache_dir or new_checkpoint_path(spark, "token-counts")
    counts = count_tokens(
        _load_documents(spark, data_dir), TokenizerFile.read(BYTE_BPE_FILE), cache_dir
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-byte substrings across documents; return removed byte counts and a digest of the remainder."""
    return remove_repeated_bytes(_load_documents(spark, data_dir), width=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_id_and_text(Warehouse(spark, data_dir)["documents"])


def _quantize(component: Column) -> Column:
    """Quantize a vector component to ``floor(64 * component)``, or null if it is not finite."""
    value = component.cast("double")
    return F.when(F.abs(value) < float("inf"), F.floor(64 * value))
