"""Convert raw documents to token ids: filter by language and quality, deduplicate, decontaminate and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT [--stages FOLDER]

Each stage takes the session, the previous stage's output and the data directory. Models are trained on that
directory's ``documents`` and ``labels`` tables, so a document's score does not depend on the other input rows. The
filtering stages preserve their input schema and return an empty result for empty input. A model with no labelled
training data rejects every document.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.llm.bpe import round_trip
from stayledger.llm.decontamination import Decontaminator
from stayledger.llm.jaccard_join import JaccardJoin
from stayledger.llm.language_id import predict_language, train_language_model
from stayledger.llm.quality import quality_score, train_quality_model
from stayledger.llm.queries import (
    QUALITY_THRESHOLD,
    read_labelled_documents,
    read_table,
    load_default_vocabulary,
)
from stayledger.llm.tasks import sanitize_text
from stayledger.session import get_session, scratch_path
from stayledger.sources.folders import glob_paths, literal_path, write_small_file

MIN_LANGUAGE_SCORE = 0.5

_FINISHED = "_FINISHED"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents scoring at least ``MIN_LANGUAGE_SCORE``. Texts that are null or have no letters are dropped."""
    model = train_language_model(read_table(spark, data_dir, "documents"))
    return docs.filter(predict_language(docs, model)["score"] >= MIN_LANGUAGE_SCORE)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts. Null text is scored as an empty string."""
    model = train_quality_model(read_labelled_documents(spark, data_dir))
    return docs.filter(quality_score(docs, model) >= QUALITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per group of exact and near duplicates. Texts without words are all kept."""
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, verbatim or with different parameters. Keep null and empty texts."""
    return Decontaminator().remove(docs, read_table(spark, data_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's token ids, token count and round-trip check result. Null text has no tokens."""
    return round_trip(docs, load_default_vocabulary(spark)).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == sanitize_text("text")).alias("decodes_exactly"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_items),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str, stages_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``, checkpointing each stage's output to Parquet.

    Outputs are written to ``stages_dir``, which defaults to a new shared scratch directory. Rerunning with the same
    ``stages_dir`` resumes after the last completed stage, so the input tables must not change between runs.
    """
    stages_dir = stages_dir or scratch_path(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        if completion_markers := glob_paths(spark, stages_dir, f"{name}-*/{_FINISHED}"):
            output_dir = completion_markers[0].rpartition("/")[0]
        else:
            output_dir = f"{stages_dir}/{name}-{uuid.uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(output_dir)
            write_small_file(spark, f"{output_dir}/{_FINISHED}", "")
        docs = spark.read.parquet(literal_path(output_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    parser.add_argument(
        "--stages",
        help="where to keep each stage's result; name it again to continue a stopped run",
    )
    arguments = parser.parse_args()
    run(
        get_session("corpus-pipeline"), arguments.tables, arguments.stages
    ).write.parquet(arguments.output)
