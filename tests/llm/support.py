"""Synthetic text generators and small corpus helpers. All text in these tests is synthetic."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from siltworks.plans.statements import build_job_sql
from tests.support.comparison import assert_same_rows

SYLLABLES = {
    "aa": "ka ki ku ta te to na ni no ma mi mo ra ri ru sa shi su".split(),
    "bb": "ber gen lich ung sch ein ver keit ach zu pf öl ür ßen".split(),
    "cc": "при вет ми ро да ко сло во ен ия ст ра".split(),
}
EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "ONE", "é😀 \x00\x85\xa0ǅ", "x" * 100_000]


def generate_text(random: Random, n_words: int, lang: str = "aa") -> str:
    """Generate sentences of random words in one of three synthetic languages."""
    words = (
        "".join(random.choices(SYLLABLES[lang], k=random.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + random.choices([" ", ", ", ". ", ".\n"], [24, 2, 2, 1])[0]
        for word in words
    ).strip()


def replace_random_words(random: Random, text: str, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced by new ones."""
    words = text.split()
    for index in random.sample(range(len(words)), n_edits):
        words[index] = "".join(random.choices("qwxyz", k=9))
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: list[str | None], *extra_columns: str
) -> DataFrame:
    """Build a documents DataFrame with list indices as IDs, plus dummy `extra_columns` to test name collisions."""
    rows = [(doc_id, text, *extra_columns) for doc_id, text in enumerate(texts)]
    return spark.createDataFrame(
        rows,
        ", ".join(
            [
                "doc_id bigint",
                *(f"`{name}` string" for name in ("text", *extra_columns)),
            ]
        ),
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows sorted by their first column, nulls first."""
    return sorted(df.collect(), key=lambda row: (row[0] is not None, row[0]))


def read_corpus_table(corpus_dir: Path | str, name: str) -> list[dict]:
    """Read one table from a corpus directory as a list of dicts."""
    return pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()


def assert_matches_sql(spark: SparkSession, query, corpus_dir: str, table: str) -> None:
    """Assert that a query's result matches its reference SQL run in DuckDB."""
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(f"{corpus_dir}/{table}.parquet"))
        sql_result = connection.sql(build_job_sql(query))
        actual_df = query(spark, corpus_dir)
        assert actual_df.columns == sql_result.columns
        assert_same_rows(actual_df, sql_result.fetchall())
