"""Readers for a corpus directory, which holds one `<table>.parquet` table per record type."""

from pyspark.sql import DataFrame, SparkSession

from siltworks.session import enable_skew_handling
from siltworks.sources.archive import ensure_read_parallelism

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    enable_skew_handling(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if there are too few files to use all cores."""
    return ensure_read_parallelism(
        table(spark, data_dir, "documents"), f"{data_dir}/documents.parquet"
    )
