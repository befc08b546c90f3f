"""Five-stage pipeline that turns a raw corpus into packed training data.

Each stage takes a Spark session, the previous stage's documents, and the data directory. Its output is
checkpointed to Parquet and read back, so losing an executor recomputes at most part of one stage.
Every stage except the last returns only the five document columns. Empty input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.languages import fit_language_model, identify_languages
from reelhouse.llm.mixing import mix_sources, repeat_documents, with_size_and_quality
from reelhouse.llm.near_texts import drop_near_duplicate_texts
from reelhouse.llm.packing import pack_documents
from reelhouse.llm.queries import SOURCE_WEIGHTS
from reelhouse.llm.secrets import find_secrets, mask_secrets
from reelhouse.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from reelhouse.storage import Folder, interim_scope, resolve_output_folder

MIN_LANGUAGE_SCORE = 0.25


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents, drop unrecognized texts, and relabel the rest.

    Texts that are null, empty or have no letters are dropped, and a null ``lang`` is filled in. If no
    document is labelled, all texts containing a letter pass through unchanged. Duplicate rows are preserved.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    identified_df = identify_languages(docs, model).filter(
        F.col("language.score") >= MIN_LANGUAGE_SCORE
    )
    return identified_df.withColumn("lang", F.col("language.lang")).drop("language")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates (80% similarity on five-word shingles), keeping the lowest id in each cluster.

    Documents with no words or a null id are retained. Rows that share an id are deduplicated to one row.
    """
    return drop_near_duplicate_texts(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, min_percent=80
    )


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` for the affected texts, leaving other rows unchanged."""
    masked_df = mask_secrets(find_secrets(docs.select(*DOCUMENT_COLUMNS)))
    return masked_df.withColumn(
        "n_chars", F.expr("if(size(secrets) > 0, length(text), n_chars)")
    ).drop("secrets")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three copies) to match the target source weights.

    Each copy is a separate row with the same id. A null source counts as its own source, and a null
    text counts as zero words.
    """
    mixed_df = mix_sources(
        with_size_and_quality(docs.select(*DOCUMENT_COLUMNS)), SOURCE_WEIGHTS
    )
    return repeat_documents(mixed_df).select(*DOCUMENT_COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the segments with their token ids.

    A null text yields only the end token. Each copy of a document is packed in a separate epoch.
    Upstream stages produce at most three rows per id. The number of null-id rows is unbounded, so
    they skip the numbering window and are all assigned to the first epoch.
    """
    repeat_index_expr = "row_number() OVER (PARTITION BY doc_id, xxhash64(text) ORDER BY doc_id) - 1 AS repeat"
    numbered_df = docs.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "text", repeat_index_expr
    )
    null_id_df = docs.filter("doc_id IS NULL").selectExpr(
        "doc_id", "text", "0 AS repeat"
    )
    return pack_documents(numbered_df.union(null_id_df), epoch="repeat")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("secret_scan", mask_credentials),
    ("source_mix", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments.

    Each stage writes to a subdirectory of ``output``, which defaults to a new directory on shared storage.
    Rerunning with the same ``output`` resumes after the last completed stage.
    """
    folder = Folder(spark, resolve_output_folder(spark, output, "corpus"))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not folder.has(name):
            staging_dir = f".{name}-{uuid.uuid4().hex}"
            with interim_scope():
                stage(spark, docs, sf_dir).write.parquet(folder / staging_dir)
            folder.move(staging_dir, name)
        docs = spark.read.parquet(folder / name)
    return docs
