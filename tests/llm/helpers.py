"""Helpers for building small synthetic corpora and comparing results with DuckDB."""

import random
import re

import duckdb
from pyspark.sql import DataFrame

from tests.helpers import collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def documents(spark, texts: list, *, ids=None, langs=None, sources=None) -> DataFrame:
    """Build a documents DataFrame from the texts, with up to three partitions."""
    n = len(texts)
    lengths = [text and len(text) or 0 for text in texts]
    rows = zip(
        ids or range(n), texts, langs or ["en"] * n, sources or ["web"] * n, lengths
    )
    return spark.createDataFrame(list(rows), DOCUMENTS_SCHEMA).coalesce(3)


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    names = "id group row key size draw term count order rank document page blocks position epoch _range _salt".split()
    return df.selectExpr(
        "*",
        *(
            f"'x' AS `{name}`"
            for name in {*names, *extra_names, "odd.name"} - {*df.columns}
        ),
    )


def generate_random_words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 11)))
        for _ in range(n)
    ]


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))


def reference_connected_components(ids, edges) -> dict:
    """Map each ID to the smallest ID in its component by propagating labels until convergence."""
    roots = {node: node for node in ids}
    while unresolved_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unresolved_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert collect_sorted_rows(df) == sorted(expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
