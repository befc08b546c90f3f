"""Read the corpus tables, each stored as a file or directory named ``<table>.parquet`` in one data directory.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``embeddings`` has
``vec_id`` and ``embedding``; ``pages`` has ``page_id``, ``url`` and ``html``.
"""

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table using the schema stored in its Parquet files."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
