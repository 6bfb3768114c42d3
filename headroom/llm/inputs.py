"""Read corpus tables and locate tokenizer vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from headroom.sources.tables import table_path


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Locate a vocabulary file in `directory` or `$TOKENIZER_DIR`. Only the driver reads it."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory) / name
