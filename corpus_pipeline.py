"""Five-stage pipeline that turns raw documents into packed training sequences using `moundwatch.llm`.

Each stage reads the output of the previous one. All stages except the last preserve the input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwatch.llm.frames import scratch_folder, scratch_scope
from moundwatch.llm.mixing import mix_sources
from moundwatch.llm.near_duplicates import drop_near_duplicates
from moundwatch.llm.packing import pack_documents
from moundwatch.llm.quality import drop_low_quality, learn_quality_rules
from moundwatch.llm.queries import CONTEXT_TOKENS, cycling_weights, build_piece_manifest
from moundwatch.llm.secret_examples import generate_synthetic_findings
from moundwatch.llm.secret_scan import MASK, redact_secrets, train_secret_forest
from moundwatch.llm.tokenizing import get_tokenizer_path
from moundwatch.sources.datasets import read_dataset
from moundwatch.sources.publishing import PublishedDataset


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the rules learned from `labels`, including null and empty texts.

    Each text is evaluated independently and in full, so duplicates get the same result. Empty input gives empty output.
    """
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_dataset(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words are always kept.

    Long texts are compared in full, exact duplicate rows are kept once, and empty input gives empty output.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in every text and update `n_chars` to match. No rows are dropped, and null texts stay null.

    Long texts are scanned in full, duplicate rows are preserved, and empty input gives empty output.
    """
    masked_df = redact_secrets(
        docs, train_secret_forest(generate_synthetic_findings(spark)), path="source"
    )
    n_chars = F.when(F.col("text").contains(MASK), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return masked_df.withColumn("n_chars", n_chars)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document 0 to 3 times. Texts with no words are dropped.

    Duplicate rows count as separate documents, long texts are never truncated, and empty input gives empty output.
    """
    return mix_sources(docs, cycling_weights).whole_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, including duplicates, into sequences. A null text yields only the end-of-text id.

    A long text spans as many sequences as needed, and empty input gives no sequences.
    """
    return build_piece_manifest(
        pack_documents(docs, get_tokenizer_path(), CONTEXT_TOKENS), "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each output as Parquet under the stage name.

    Rerunning with the same `out_dir` resumes at the first incomplete stage, so different input needs a new `out_dir`.
    Without `out_dir`, outputs are kept only for the lifetime of the application. A stage's scratch tables are deleted
    as soon as its output is written.
    """
    output_root = out_dir or scratch_folder(spark, "corpus")
    docs = read_dataset(spark, sf_dir, "documents")
    needs_rebuild = False
    for name, stage in STAGES:
        stage_output = PublishedDataset(spark, f"{output_root}/{name}")
        needs_rebuild = needs_rebuild or not stage_output.exists()
        with scratch_scope():
            docs = stage_output.publish(
                partial(stage, spark, docs, sf_dir), force=needs_rebuild
            )
    return docs
