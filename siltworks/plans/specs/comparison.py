"""Diff input files and detect duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.operators.lookup import broadcast_if_small
from siltworks.operators.rows import prevent_broadcast, first_per_key
from siltworks.plans.specs.contents import spec_nodes
from siltworks.session import checkpointed
from siltworks.sources.archive import Archive
from siltworks.sources.specs import NAMING_TAGS, input_files, readable_specs


def suite_spec_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values and attributes that differ between each input file and its folder's base file.

    Variant names extend the base name, so the file with the shortest name is treated as the base.
    """
    specs = readable_specs(input_files(Archive(spark, data_dir)))
    values_by_path = F.map_from_entries(
        F.transform(spec_nodes(), lambda node: F.struct(node.node_path, node.val))
    )
    files = checkpointed(
        specs.select("folder", "spec_id", "file_name", values_by_path.alias("values"))
    )
    base_files = first_per_key(
        files, ["folder"], [F.length("file_name"), "spec_id"]
    ).select(
        "folder",
        F.col("spec_id").alias("base_spec_id"),
        F.col("values").alias("base_values"),
    )

    value_pairs = F.map_zip_with(
        "base_values",
        "values",
        lambda path, old, new: F.struct(
            path.alias("node_path"), old.alias("base_value"), new.alias("new_value")
        ),
    )
    changes = F.filter(
        F.map_values(value_pairs),
        lambda node: ~node.base_value.eqNullSafe(node.new_value),
    )
    is_added = F.col("base_value").isNull()
    is_removed = F.col("new_value").isNull()
    change_kind = (
        F.when(is_added, "added").when(is_removed, "removed").otherwise("changed")
    )
    # Checkpointing drops the base files' partitioning by folder, which lets the join split a skewed folder.
    return (
        prevent_broadcast(files)
        .join(checkpointed(base_files), "folder")
        .select("spec_id", "base_spec_id", F.inline(changes))
        .select(
            "spec_id",
            "node_path",
            "base_spec_id",
            change_kind.alias("change_kind"),
            "base_value",
            "new_value",
        )
    )


def redundant_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find input files that define the same simulation under different names, with each group's run count.

    Files are grouped by content digest to avoid pairwise comparisons. The file with the smallest id in
    each group is marked as the one to keep.
    """
    archive = Archive(spark, data_dir)
    files = checkpointed(
        readable_specs(input_files(archive)).select(
            "spec_id", _content_digest().alias("digest")
        )
    )
    run_counts = (
        archive.table("runs").groupBy("spec_id").agg(F.count("*").alias("n_runs"))
    )
    groups = (
        files.join(run_counts, "spec_id", "left")
        .groupBy("digest")
        .agg(
            F.min("spec_id").alias("keeper_spec_id"),
            F.count("*").alias("group_size"),
            F.zeroifnull(F.sum("n_runs")).alias("group_runs"),
        )
    )
    return files.join(
        broadcast_if_small(groups.filter(F.col("group_size") > 1)), "digest"
    ).drop("digest")


def _content_digest() -> Column:
    """Return the SHA-256 digest of a spec's content, ignoring formatting, comments, title and output name."""

    def canonicalize_element(element: Column) -> Column:
        value = F.when(~element.tag.isin(*NAMING_TAGS), element.val)
        return F.struct(
            element.node_path, F.sort_array(F.map_entries(element.attributes)), value
        )

    return F.sha2(F.to_json(F.transform("elements", canonicalize_element)), 256)
