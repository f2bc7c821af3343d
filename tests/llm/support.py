"""Synthetic text generators and DataFrame helpers for the corpus operator tests."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from tillwatch.bounded import create_local_df
from tillwatch.llm.tables import CORPUS_TABLES

EDGE_CASE_TEXTS = [None, "", " \t\n", "\0", "\ufeff😀 é", "same", "same"]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ché ñor über".split()
_WORDS = sorted(
    {"".join(Random(n).choices(_SYLLABLES, k=1 + n % 4)) for n in range(4000)}
)


def generate_text(rng: Random, num_words: int) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    ranks = (int(len(_WORDS) * rng.random() ** 2) for _ in range(num_words))
    return " ".join(_WORDS[rank * 7 % len(_WORDS)] for rank in ranks)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame so expressions run in tasks, not during planning."""
    return create_local_df(spark, rows, DataType.fromDDL(schema)).repartition(3)


def documents(
    spark: SparkSession, texts: Iterable[str | None], *extra_cols: str
) -> DataFrame:
    """Create documents with ids from 0, setting ``extra_cols`` to "kept" to test name collisions."""
    df = table(spark, "doc_id long, text string", enumerate(texts))
    return df.withColumns({name: lit("kept") for name in extra_cols})


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, ordered by ``doc_id``."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def write_corpus(
    spark: SparkSession, corpus_dir: Path, **tables: Iterable[Sequence]
) -> str:
    """Write the given tables to ``corpus_dir`` as Parquet and return its path."""
    for name, rows in tables.items():
        table(spark, CORPUS_TABLES[name], rows).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in a corpus directory."""
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan of ``df`` contains a Python, Pandas or Arrow operator."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
