"""Table-level queries that run each operator on a corpus directory with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.llm.corpus import documents, table
from siltworks.llm.decontamination import flag_contamination
from siltworks.llm.language import fit_languages, identify_languages
from siltworks.llm.licenses import scan_licenses
from siltworks.llm.near_duplicates import cluster_near_duplicates
from siltworks.llm.packing import pack_documents, explode_pieces
from siltworks.llm.pii import find_personal_data, fit_span_classifier
from siltworks.llm.pii_labelers import PII_KINDS
from siltworks.llm.quality import assess_quality
from siltworks.llm.toxicity import fit_severity, score_severity
from siltworks.llm.warc import read_archives, write_archives
from siltworks.sinks.output import Output

BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
TOKENIZER_NAME = "word_bpe_49k.json"
SEVERITY_LEVELS = 3


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, `BASE_PHRASES` match positions and restrictiveness `score`."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return scan_licenses(documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("bigint").alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base_notices["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        F.col("restriction").alias("score"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item and degree of overlap."""
    return flag_contamination(
        documents(spark, data_dir), table(spark, data_dir, "benchmark")
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's severity from 0 to 3. Labels are binary, so the toxic class is split into three levels."""
    docs = documents(spark, data_dir)
    labels = table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return score_severity(docs, fit_severity(docs, labels, levels=SEVERITY_LEVELS))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a digest of the rule-based spans."""
    docs = documents(spark, data_dir)
    rule_based_kinds = [kind.name for kind in PII_KINDS if kind.rule]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(docs, fit_span_classifier(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
            for name in rule_based_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*rule_based_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, perplexity and quality filter results."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    perplexity_cols = ["perplexity", "least_perplexity", "most_perplexity"]
    return assess_quality(documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", *perplexity_cols
    )


def get_default_tokenizer_path() -> str:
    """Return the default tokenizer's path in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum of its token ids."""
    sequences = pack_documents(
        table(spark, data_dir, "documents"),
        tokenizer_path or get_default_tokenizer_path(),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return explode_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the record metadata."""
    output = Output(spark, out_dir)
    write_archives(table(spark, data_dir, "pages"), output)
    return read_archives(output).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking texts with a Jaccard similarity of at least 0.85."""
    return cluster_near_duplicates(documents(spark, data_dir), threshold=0.85)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` from training to measure accuracy."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = documents(spark, data_dir).withColumn("held_out", is_held_out)
    return identify_languages(
        docs,
        fit_languages(docs.filter(~F.col("held_out"))),
        keep=["doc_id", "held_out"],
    )
