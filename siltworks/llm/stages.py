"""Pipeline stages that turn raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but the last
return the five `documents` columns and drop any others. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.llm.corpus import DOCUMENT_COLUMNS, table
from siltworks.llm.decontamination import flag_contamination
from siltworks.llm.language import fit_languages, identify_languages
from siltworks.llm.near_duplicates import cluster_near_duplicates
from siltworks.llm.packing import pack_documents, explode_pieces
from siltworks.llm.pii import find_personal_data, fit_span_classifier, masked
from siltworks.llm.queries import get_default_tokenizer_path
from siltworks.operators.lookup import broadcast_if_small
from siltworks.operators.rows import first_per_key, union_by_name
from siltworks.session import enable_skew_handling


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the labelled languages.

    Missing labels are filled with the predicted language. If no document has a label, all rows are dropped.
    """
    predictions = identify_languages(docs, fit_languages(docs), keep=DOCUMENT_COLUMNS)
    return (
        predictions.filter("accepted")
        .withColumn("lang", F.coalesce("lang", "lang_pred"))
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster, using a similarity threshold of 0.8 on five-word shingles.

    Rows sharing an id are deduplicated to the first by their other columns. Rows with a null id or no words are kept.
    """
    enable_skew_handling(spark)
    docs = docs.select(*DOCUMENT_COLUMNS)
    clusters = cluster_near_duplicates(docs)
    id_stats = clusters.groupBy("doc_id").agg(
        F.every("kept").alias("kept"), F.count("*").alias("n")
    )
    flagged_ids = broadcast_if_small(
        id_stats.filter(~F.col("kept") | (F.col("n") > 1)).drop("n")
    )
    unique_docs = docs.join(flagged_ids, "doc_id", "anti")
    repeated_ids = flagged_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return union_by_name(
        unique_docs,
        first_per_key(
            docs.join(repeated_ids, "doc_id", "semi"), ["doc_id"], DOCUMENT_COLUMNS[1:]
        ),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows whose text quotes an item from the corpus's benchmark. Rows with null text are kept."""
    flagged = flag_contamination(
        docs, table(spark, data_dir, "benchmark"), keep=DOCUMENT_COLUMNS
    )
    return flagged.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with markers such as `[EMAIL]` and recompute `n_chars` for masked rows. No rows are dropped."""
    with_spans = find_personal_data(
        docs, fit_span_classifier(docs), keep=DOCUMENT_COLUMNS
    )
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    masked_docs = with_spans.withColumn(
        "text", masked(F.col("text"), F.col("spans"))
    ).withColumn("n_chars", n_chars)
    return masked_docs.select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows into 4096-token sequences and return each document piece with its position and token ids."""
    return explode_pieces(pack_documents(docs, get_default_tokenizer_path()))
