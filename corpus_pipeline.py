"""Pipeline that converts the raw documents in a corpus directory into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from siltworks.llm import stages
from siltworks.llm.corpus import documents
from siltworks.sinks.output import Output

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("near_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("pii", stages.mask_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed output.

    Each stage is checkpointed as Parquet under its name in `out_dir` (default: the cluster's shared
    directory), and the next stage reads that checkpoint. Losing an executor recomputes at most part of one stage.
    """
    docs = documents(spark, sf_dir)
    with Output(spark, out_dir).replace() as writer:
        for name, stage in STAGES:
            docs = writer.table(name, stage(spark, docs, sf_dir))
    return docs
