"""Queries that run each operator with its production settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.sql import is_in
from reelhouse.llm.languages import fit_language_model, identify_languages
from reelhouse.llm.main_text import extract_main_text
from reelhouse.llm.mixing import mix_sources, with_size_and_quality
from reelhouse.llm.near_texts import cluster_near_duplicate_texts
from reelhouse.llm.near_vectors import cluster_near_duplicate_vectors
from reelhouse.llm.packing import pack_documents, with_checksums
from reelhouse.llm.ppm import score_documents
from reelhouse.llm.secrets import SECRET_PATTERNS, find_secrets
from reelhouse.llm.sharding import assign_shards, generate_shard_names, write_shards
from reelhouse.llm.tables import read_corpus_table
from reelhouse.llm.top_k import quantize, find_top_k_matches
from reelhouse.storage import materialize, resolve_output_folder

SOURCE_WEIGHTS = (5, 2, 1)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece with a checksum of its token ids."""
    pieces = with_checksums(
        pack_documents(read_corpus_table(spark, data_dir, "documents"))
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.9, keeping the lowest id per cluster."""
    return cluster_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a byte-level model and a word-level baseline, both trained on 80% of the corpus."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), f"NOT {_in_fold(1, n_folds=5)}"
    )


def sharded_documents(
    spark: SparkSession, data_dir: str, output: str | None = None, n_shards: int = 64
) -> DataFrame:
    """Write all documents partitioned by shard, then read them back and return their shard assignments."""
    assigned = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), generate_shard_names(n_shards)
    )
    stored = write_shards(assigned, resolve_output_folder(spark, output, "shards"))
    return stored.selectExpr(
        "doc_id", "slot", "shard", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 80% Jaccard similarity on 4-word shingles, keeping the lowest id per cluster."""
    return cluster_near_duplicate_texts(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, min_percent=80
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on the labels of 75% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, n_folds=4)
    predictions = identify_languages(
        docs.select("doc_id", "text"),
        fit_language_model(docs.filter(f"NOT {held_out}")),
    )
    return predictions.selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "language.lang AS lang_pred",
        "language.score",
        "language.mixture",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample sources to the corpus size with cycling weights 5, 2, 1 and return each document's sampled word count."""
    docs_with_metrics = with_size_and_quality(
        read_corpus_table(spark, data_dir, "documents")
    )
    mixed = mix_sources(
        materialize(docs_with_metrics.select("doc_id", "source", "size", "quality")),
        SOURCE_WEIGHTS,
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 matches by quantized inner product for every embedding whose id is a multiple of 50."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=256)
    return find_top_k_matches(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's secret spans, with counts and a digest of the spans that match a known pattern.

    An assignment's span extends from its name to the end of its value.
    """
    scanned = find_secrets(
        read_corpus_table(spark, data_dir, "documents"), whole_matches=True
    )
    kinds = [rule.kind for rule in SECRET_PATTERNS]

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return scanned.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(f'filter(secrets, s -> {is_in("s.kind", kinds)})')}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def _in_fold(fold: int, n_folds: int) -> str:
    """Build a SQL predicate for membership in a deterministic hash fold. A null ``doc_id`` is in no fold."""
    return f"(crc32(binary(string(doc_id))) % {n_folds} <=> {fold})"
