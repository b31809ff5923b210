"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the columns of ``docs``, updating ``n_chars`` where the text has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.near_duplicates import drop_near_duplicates
from demandkit.llm.phrase_dedup import remove_repeated_passages
from demandkit.llm.quality import assess_quality
from demandkit.llm.queries import TOXICITY_THRESHOLD, build_packing_index
from demandkit.llm.tables import checkpoint_and_cleanup
from demandkit.llm.toxicity import fit_toxicity, score_toxicity
from demandkit.sources.warehouse import Warehouse


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model fitted on the ``labels`` table. Documents with no words are kept."""
    scored_df = score_toxicity(
        _nest_row(docs), fit_toxicity(docs, Warehouse(spark, sf_dir)["labels"])
    )
    return scored_df.filter(
        (F.col("score") < TOXICITY_THRESHOLD) | (F.size("evidence") == 0)
    ).select("row.*")


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that fail the quality rules and drop rejected documents, including null and empty ones."""
    valid_df = assess_quality(_nest_row(docs)).filter("kept")
    return _unnest_with_updated_text(
        valid_df.select("row", F.col("clean_text").alias("text"))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the first of each group. Rows with no words or a null ID are kept."""
    return drop_near_duplicates(_nest_row(docs)).select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document. All rows are kept, even if left empty."""
    return _unnest_with_updated_text(remove_repeated_passages(_nest_row(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its position in the sequences. Null text yields only the EOS token."""
    return build_packing_index(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", clean_lines),
    ("minhash_near_dedup", drop_copies),
    ("substring_dedup", cut_repeats),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each intermediate result is written as Parquet, read by the next stage and then deleted, so the checkpoint
    directory holds at most two versions of the corpus.
    """
    docs = Warehouse(spark, sf_dir)["documents"]
    previous_checkpoints = []
    for _, stage in STAGES:
        docs = checkpoint_and_cleanup(stage(spark, docs, sf_dir), *previous_checkpoints)
        previous_checkpoints = [docs]
    return docs


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select the ID and text, and nest all columns in a ``row`` struct to avoid collisions with operator columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _unnest_with_updated_text(nested_df: DataFrame) -> DataFrame:
    row = F.col("row").withField("text", F.col("text"))
    row_schema = nested_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        text_changed = F.col("text") != F.col("row.text")
        row = row.withField(
            "n_chars", F.when(text_changed, length).otherwise(F.col("row.n_chars"))
        )
    return nested_df.select(row.alias("row")).select("row.*")
