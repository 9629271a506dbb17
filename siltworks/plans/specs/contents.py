"""Jobs that extract the main settings, parameter values and material ranges from spec files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.numbers import to_integer, to_number
from siltworks.functions.text import trim
from siltworks.operators.statistics import describe
from siltworks.session import cached, checkpointed
from siltworks.sinks.output import Output
from siltworks.sources.archive import Archive
from siltworks.sources.specs import (
    children,
    elements_named,
    first_child,
    first_element,
    first_number,
    first_value,
    input_files,
    is_leaf,
    parse_specs,
    readable_specs,
    saved_variables,
)

CATALOG_TEXT_FIELDS = ("title", "filebase", "resolution")
# Maps each numeric catalog column to its source XML tag.
CATALOG_NUMERIC_FIELDS = {
    "max_time": "maxTime",
    "delt_min": "delt_min",
    "delt_max": "delt_max",
    "damping": "artificial_damping_coeff",
}


def load_spec_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a typed catalog of the main settings in the archive's input files. See `catalog_specs`."""
    return catalog_specs(input_files(Archive(spark, data_dir)), Output(spark, out_dir))


def catalog_specs(specs_df: DataFrame, output: Output) -> DataFrame:
    """Write and return the `catalog` table, with one row per file.

    A malformed file does not fail the job: its `readable` flag is false, and its raw bytes are written
    to the `quarantine` table with the parse error.
    """
    tags = [
        *CATALOG_TEXT_FIELDS,
        *CATALOG_NUMERIC_FIELDS.values(),
        "max_Timesteps",
        "constitutive_model",
        "material",
    ]
    is_readable = F.col("error").isNull()
    catalog_df = parse_specs(specs_df, tags).select(
        "spec_id",
        "file_name",
        is_readable.alias("readable"),
        *(first_value(tag).alias(tag) for tag in CATALOG_TEXT_FIELDS),
        *(
            first_number(tag).alias(name)
            for name, tag in CATALOG_NUMERIC_FIELDS.items()
        ),
        to_integer(first_value("max_Timesteps")).alias("max_timesteps"),
        first_element("constitutive_model").attributes["type"].alias("model_type"),
        F.array_size(elements_named("material")).cast("bigint").alias("n_materials"),
        F.when(~is_readable, F.struct("folder", "error", "xml_bytes")).alias("broken"),
    )
    with cached(catalog_df), output.replace() as version:
        version.report(
            "quarantine",
            catalog_df.filter(~F.col("readable")).select(
                "spec_id", "file_name", "broken.*"
            ),
        )
        return version.table("catalog", catalog_df.drop("broken"))


def spec_nodes() -> Column:
    """Return an array of a parsed spec's leaf elements and all its attributes, each with its path and value."""

    def build_node(
        element: Column, path: Column, attr: Column, value: Column
    ) -> Column:
        return F.struct(
            path.alias("node_path"),
            element.tag.alias("tag"),
            attr.alias("attr"),
            element.occurrence.alias("occurrence"),
            value.alias("val"),
        )

    def extract_nodes(element: Column) -> Column:
        def build_attribute_node(entry: Column) -> Column:
            return build_node(
                element,
                F.concat(element.node_path, F.lit("/@"), entry.key),
                entry.key,
                trim(entry.value),
            )

        attribute_nodes = F.transform(
            F.map_entries(element.attributes), build_attribute_node
        )
        element_node = build_node(
            element, element.node_path, F.lit(None).cast("string"), element.val
        )
        return F.when(
            is_leaf(element), F.concat(F.array(element_node), attribute_nodes)
        ).otherwise(attribute_nodes)

    return F.flatten(F.transform("elements", extract_nodes))


def flatten_spec_parameters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the values and attributes of all readable files into the `parameters` table, sorted by tag.

    An `occurrence` of 1 marks the first element matched by a search for that tag.
    """
    specs_df = readable_specs(Archive(spark, data_dir).documents("specs"))
    with cached(specs_df.select("spec_id", F.inline(spec_nodes()))) as nodes_df, Output(
        spark, out_dir
    ).replace() as version:
        return version.table("parameters", nodes_df, order=["tag", "spec_id"])


def spec_saved_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variables each input file tells the simulator to save, with their occurrence counts."""
    specs_df = readable_specs(input_files(Archive(spark, data_dir)), ["save"])
    return (
        specs_df.select(
            "spec_id", F.posexplode(saved_variables()).alias("place", "var_name")
        )
        .groupBy("spec_id", "var_name")
        .agg((F.min("place") + 1).alias("first_place"), F.count("*").alias("n_times"))
        .withColumn("on_particles", F.col("var_name").startswith("p."))
    )


def material_parameter_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and median of the values used for each constitutive model and parameter."""
    specs_df = readable_specs(input_files(Archive(spark, data_dir)), ["material"])
    material = F.col("material")
    model = F.col("model")
    parameter = F.col("parameter")
    values_df = checkpointed(
        specs_df.select(
            "spec_id",
            "elements",
            F.explode(elements_named("material")).alias("material"),
        )
        .withColumn("model", first_child(material, "constitutive_model"))
        .select(
            "spec_id",
            model.attributes["type"].alias("model_type"),
            F.explode(
                F.filter(F.concat(children(material), children(model)), is_leaf)
            ).alias("parameter"),
        )
        .select(
            "spec_id",
            "model_type",
            parameter.tag.alias("param"),
            to_number(parameter.val).alias("value"),
        )
        .dropna()
    )
    group_keys = ["model_type", "param"]
    distinct_counts_df = values_df.groupBy(*group_keys).agg(
        F.count_distinct("spec_id").alias("n_specs"),
        F.count_distinct("value").alias("n_distinct"),
    )
    return (
        describe(values_df, group_keys, F.col("value"))
        .join(distinct_counts_df, group_keys)
        .withColumnsRenamed(
            {"low": "min_value", "median": "median_value", "high": "max_value"}
        )
        .select(
            *group_keys,
            "n_values",
            "n_specs",
            "n_distinct",
            "min_value",
            "median_value",
            "max_value",
        )
    )
