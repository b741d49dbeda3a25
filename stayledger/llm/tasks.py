"""Helpers that let the corpus operators run Python on executors and fit models on bounded samples."""

import io
import pickle
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from stayledger.session import checkpointed, scratch_path
from stayledger.sources.folders import write_small_file

MAX_SLICE_ROWS = 1 << 12
MAX_SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_SOURCE_ROWS_PER_TASK = 20_000
_SAMPLING_BUCKETS = 1 << 52
_initialized_contexts: WeakSet[SparkContext] = WeakSet()

Model = TypeVar("Model")
Checkpointer = Callable[[DataFrame], DataFrame]


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, including those added later.

    Also cap the Arrow batch size in bytes unless the session already sets a limit, because Spark's default
    batches of 10,000 rows are large when each row is a whole document.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    if spark.sparkContext in _initialized_contexts:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{scratch_path(spark, 'library')}.zip"
    write_small_file(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _initialized_contexts.add(spark.sparkContext)


def sanitize_text(column: Column | str) -> Column:
    """Convert ``column`` to valid UTF-8, replacing nulls with the empty string."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def make_text_udf(
    spark: SparkSession, batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``batch_fn``, which maps an array of texts to one value per text, as a column function.

    ``batch_fn`` receives null-free slices of about a megabyte, so its memory use depends on the longest text
    rather than on Spark's batch size.
    """
    ship_library(spark)

    @F.arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [batch_fn(text_slice) for text_slice in iter_text_slices(texts)]
        )
        _release_free_memory()
        return results

    return lambda column: apply_in_slices(sanitize_text(column))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of at most ``MAX_SLICE_ROWS`` whole texts and ``MAX_SLICE_BYTES`` beyond the first text."""
    sizes = np.maximum(
        pc.binary_length(texts).to_numpy(), MAX_SLICE_BYTES // MAX_SLICE_ROWS
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // MAX_SLICE_BYTES)) + 1
    return (
        texts[start:stop]
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def fit_on_sample(
    fit: Callable[[pa.Table], Model],
    df: DataFrame,
    limit: int,
    key: Column | str,
    *columns: Column | str,
    population: Column | None = None,
) -> Model:
    """Run ``fit`` on ``columns`` of at most ``limit`` rows. It runs in a task, so only the model is collected.

    Rows are sampled and ordered by a hash of ``key``, so the sample is deterministic, and ``columns`` are evaluated
    only for sampled rows. The sampling probability is ``limit / population``; ``population`` defaults to the row count.
    """

    def fit_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            yield pa.record_batch(
                {"model": [pickle.dumps(fit(pa.Table.from_batches(buffered)))]}
            )
            buffered.clear()
            _release_free_memory()

    ship_library(df.sparkSession)
    population = F.lit(df.count()) if population is None else population
    sample_rank = (
        F.pmod(F.xxhash64(key), F.lit(_SAMPLING_BUCKETS))
        / _SAMPLING_BUCKETS
        * population
    )
    candidates_df = df.where(sample_rank < limit).select(
        sample_rank.alias("_place"), *columns
    )
    sample_df = candidates_df.orderBy("_place").limit(limit).drop("_place").coalesce(1)
    model_rows = sample_df.mapInArrow(fit_in_task, "model binary").collect()
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else fit(to_arrow_schema(sample_df.schema).empty_table())
    )


def make_checkpointer(source_df: DataFrame) -> Checkpointer:
    """Return a function that checkpoints DataFrames derived from ``source_df`` and cleans up their shuffle files.

    The partition count scales with the size of ``source_df``, so a multi-step job avoids the overhead of one
    task and one file per shuffle partition at every step.
    """
    num_partitions = (
        source_df.count() // _SOURCE_ROWS_PER_TASK
        + 2 * source_df.sparkSession.sparkContext.defaultParallelism
    )

    def checkpoint(df: DataFrame) -> DataFrame:
        coalesced_df = df.coalesce(num_partitions)
        checkpointed_df = checkpointed(coalesced_df)
        coalesced_df.rdd.cleanShuffleDependencies(blocking=True)
        return checkpointed_df

    return checkpoint


def _release_free_memory() -> None:
    """Release unused memory. Python workers are reused across tasks, and both pools would retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
