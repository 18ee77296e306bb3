"""Queries that run the corpus operators with production settings on the tables in a data directory."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwatch.llm.chats import format_chats
from moundwatch.llm.collocations import mine_phrases, top_phrases
from moundwatch.llm.frames import with_join_hint, stored
from moundwatch.llm.mixing import mix_sources
from moundwatch.llm.near_duplicates import find_near_duplicates
from moundwatch.llm.neighbours import PermutationIndex
from moundwatch.llm.packing import pack_documents
from moundwatch.llm.personal_data import find_personal_data
from moundwatch.llm.personal_formats import FORMATS
from moundwatch.llm.quality import evaluate_quality, learn_quality_rules
from moundwatch.llm.repeats import remove_repeats
from moundwatch.llm.secret_examples import generate_synthetic_findings
from moundwatch.llm.secret_scan import scan_secrets, train_secret_forest
from moundwatch.llm.token_counts import count_tokens
from moundwatch.llm.tokenizing import get_tokenizer_path
from moundwatch.llm.url_rules import RULE_SCHEMA, classify_urls
from moundwatch.llm.vector_codes import Codebooks
from moundwatch.operators.lookups import literal_table
from moundwatch.sources.datasets import read_dataset

CONTEXT_TOKENS = 1024
PHRASES_PER_LANGUAGE = 2000
# URL filtering rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def cycling_weights(sources: Sequence[str | None]) -> dict[str | None, int]:
    """Assign the repeating weights 1, 2, 3 to the sources in order."""
    return {source: index % 3 + 1 for index, source in enumerate(sources)}


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's scored secret candidates and a checksum of its text with detected secrets redacted."""
    forest = train_secret_forest(generate_synthetic_findings(spark))
    docs = read_dataset(spark, data_dir, "documents").select("doc_id", "text", "source")
    return scan_secrets(docs, forest, path="source").select(
        "doc_id",
        F.size("findings").alias("n_candidates"),
        "n_secrets",
        F.to_json("findings").alias("findings"),
        F.sha2("redacted", 256).alias("redacted_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise what is removed from each document when 100-byte substrings are deduplicated, keeping the first."""
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return remove_repeats(read_dataset(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return find_near_duplicates(read_dataset(spark, data_dir, "documents")).drop(
        "text_digest"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    pages = read_dataset(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, literal_table(spark, URL_RULES, RULE_SCHEMA)).drop(
        "url"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_dataset(spark, data_dir, "documents"), get_tokenizer_path()
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    return build_piece_manifest(
        pack_documents(
            read_dataset(spark, data_dir, "documents"),
            get_tokenizer_path(),
            CONTEXT_TOKENS,
        )
    )


def build_piece_manifest(sequences: DataFrame, *extra_cols: str) -> DataFrame:
    """Build a manifest with one row per packed chunk. Each chunk fills a whole sequence, so its offset is 0."""
    checksum = F.crc32("ids").alias("ids_crc32")
    offset = F.lit(0).cast("long").alias("offset")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        *extra_cols,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when sources are mixed with weights 1, 2, 3."""
    usage = mix_sources(
        read_dataset(spark, data_dir, "documents"), cycling_weights
    ).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the rules learned from `labels`."""
    docs = read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    evaluated = evaluate_quality(
        docs, learn_quality_rules(docs, read_dataset(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten approximate nearest neighbours for every vector whose id is divisible by 100."""
    embeddings = read_dataset(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format logged conversations as ChatML with loss spans, dropping any that is a prefix of another."""
    chats = format_chats(read_dataset(spark, data_dir, "conversations"))
    return chats.withColumn("loss_spans", F.to_json("loss_spans"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to a four-byte code, with its error, its label's total error and a codebook checksum."""
    embeddings = read_dataset(spark, data_dir, "embeddings")
    codebooks = Codebooks.fit(embeddings)
    encoded = codebooks.encode(
        embeddings.select("vec_id", "embedding", F.struct("label").alias("label"))
    )
    encoded = stored(encoded.drop("embedding"), "vector-codes")
    label_errors = stored(
        encoded.groupBy("label").agg(F.sum("error").alias("label_error")),
        "label-errors",
    )
    checksum = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    code = F.lower(F.hex("code")).alias("code")
    checksum = F.lit(checksum).alias("codebooks_sha256")
    return encoded.join(with_join_hint(label_errors), "label").select(
        "vec_id", code, "error", "label_error", checksum
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strict-format PII counts and checksum, along with all detected spans."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base_spans.kind", lambda span_kind: span_kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(col_name: str) -> Column:
        return F.array_join(
            F.transform(
                col_name, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(
        read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *map(count_spans, FORMATS),
        F.sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigrams and trigrams per language, ranked by association strength."""
    return top_phrases(
        mine_phrases(read_dataset(spark, data_dir, "documents")), PHRASES_PER_LANGUAGE
    )
