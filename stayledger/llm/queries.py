"""Queries that run the corpus operators on a directory of tables, using the production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.llm.bpe import read_vocabulary, round_trip
from stayledger.llm.bpe_vocabulary import Vocabulary
from stayledger.llm.chat import ChatFormatter
from stayledger.llm.decontamination import Decontaminator
from stayledger.llm.embedding_dedup import EmbeddingDedup
from stayledger.llm.html_extraction import extract_main_text
from stayledger.llm.jaccard_join import JaccardJoin
from stayledger.llm.language_id import identify_languages, train_language_model
from stayledger.llm.quality import score_quality, train_quality_model
from stayledger.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, UrlFilter
from stayledger.llm.warc import WarcWriter, read_archives, resolve_revisits
from stayledger.operators.joins import lookup_join
from stayledger.session import create_local_df, scratch_path
from stayledger.sources.dataset import Dataset

QUALITY_THRESHOLD = 0.7
VOCABULARY_FILE = "byte_bpe_50k.json"
URL_RULES = [
    {"verdict": BLOCK, "host": "net", "path": "/"},
    {"verdict": ALLOW, "host": "example.net", "path": "/en/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/de/"},
    {"verdict": ALLOW, "host": "org", "path": "/fr/"},
]


def read_table(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read a corpus table: documents, labels, benchmark, pages, embeddings or conversations."""
    return spark.read.parquet(Dataset(spark, sf_dir).location(table))


def read_labelled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents that have a ``quality`` label, averaging multiple labels per document."""
    labels_df = (
        read_table(spark, sf_dir, "labels")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    return lookup_join(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"),
        labels_df,
        ["doc_id"],
    )


def load_default_vocabulary(
    spark: SparkSession, folder: str | None = None
) -> Vocabulary:
    """Load the byte-level vocabulary from a local ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return read_vocabulary(
        spark,
        f"file://{Path(folder or os.environ['TOKENIZER_DIR'], VOCABULARY_FILE).resolve()}",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language. One third of them are marked ``held_out`` and excluded from training."""
    documents_df = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    model = train_language_model(documents_df.filter(~F.col("held_out")))
    return identify_languages(documents_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality. One quarter of them are marked ``held_out`` and excluded from training."""
    held_out = _in_fold(2, of=4)
    model = train_quality_model(
        read_labelled_documents(spark, sf_dir).filter(~held_out)
    )
    return score_quality(read_table(spark, sf_dir, "documents"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return round_trip(
        read_table(spark, sf_dir, "documents"), load_default_vocabulary(spark)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's link count and component, at Jaccard similarity >= 0.85 over four-word shingles."""
    return JaccardJoin(width=4, threshold=0.85).classes(
        read_table(spark, sf_dir, "documents")
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's link count, component and whether deduplication keeps it, at cosine similarity >= 0.9."""
    return EmbeddingDedup(threshold=0.9).classes(
        read_table(spark, sf_dir, "embeddings")
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which ones."""
    return Decontaminator().judge(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as training text, with the edits needed to fix its role order."""
    return ChatFormatter().format(read_table(spark, sf_dir, "conversations"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's payload and record metadata."""
    archive_dir = scratch_path(spark, "archives")
    WarcWriter().write(read_table(spark, sf_dir, "pages"), archive_dir)
    records_df = resolve_revisits(
        read_archives(spark, archive_dir),
        payload_bytes=F.octet_length("payload").cast("long"),
        payload_digest=F.sha2("payload", 256),
        response_page_id=F.col("page_id"),
    )
    refers_to = F.when(
        F.col("record_type") == "revisit", F.col("response_page_id")
    ).alias("refers_to")
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the allow or block verdict for each page's URL and the rule that determined it."""
    url_filter = UrlFilter.build(create_local_df(spark, URL_RULES, RULES_SCHEMA))
    return url_filter.judge(read_table(spark, sf_dir, "pages")).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages_df = extract_main_text(read_table(spark, sf_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def _in_fold(fold: int, *, of: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC32 of its id. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
