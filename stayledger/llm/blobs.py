"""Write binary files through Spark, so that writes work on any file system and are safe under task retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.sources.folders import glob_paths


def write_blobs(
    blobs: DataFrame, output_dir: str, line_sep: bytes = b"\n"
) -> list[str]:
    """Write each ``content`` value to its own file in a new ``output_dir`` and return the paths.

    Spark may write an extra empty file. The text writer passes bytes through unchanged but always appends a
    separator to each row, so every file ends with the ASCII bytes ``line_sep``, which its format must tolerate.
    """
    contents = blobs.select(F.col("content").cast("string"))
    contents.write.option("maxRecordsPerFile", 1).text(
        output_dir, compression="none", lineSep=line_sep.decode("ascii")
    )
    return glob_paths(blobs.sparkSession, output_dir, "part-*")
