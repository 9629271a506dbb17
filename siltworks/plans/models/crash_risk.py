"""Predict the probability that an input file crashes the simulator, using the logs of past runs.

Explicit time stepping fails when a pressure wave crosses too many cells in one step, so the logistic
regression uses the Courant number as a feature, along with the time step, damping and load.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.operators.rows import union_by_name
from siltworks.plans.models.features import spec_features
from siltworks.plans.runs.progress import log_outcomes
from siltworks.session import checkpointed
from siltworks.sinks.output import Output
from siltworks.sources.archive import Archive
from siltworks.sources.specs import input_files

HOLDOUT_MODULUS = 5
FEATURE_COLUMNS = ("log_courant", "log_step", "log_damping", "log_load")


def crash_risk_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on about 80% of the labelled input files, save the `model`, and score all readable input files."""
    archive = Archive(spark, data_dir)
    finished_runs = log_outcomes(archive).filter(F.col("crashed") | F.col("completed"))
    outcomes = (
        archive.table("runs")
        .join(finished_runs, "run_id")
        .groupBy("spec_id")
        .agg(F.max("crashed").alias("crashed"))
    )
    is_holdout = F.col("spec_id") % HOLDOUT_MODULUS == 0
    split = (
        F.when(F.col("crashed").isNull(), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    examples = spec_features(input_files(archive)).join(outcomes, "spec_id", "left")
    specs = checkpointed(examples.withColumn("split", split))

    training_set = specs.filter(F.col("split") == "train")
    model = _train(
        training_set.select(
            *FEATURE_COLUMNS, F.col("crashed").cast("double").alias("label")
        )
    )
    with Output(spark, out_dir).replace() as version:
        model.save(version.path("model"))
    return _with_risk(specs, model).select("spec_id", "crashed", "split", "risk")


def predict_crash_risk(specs: DataFrame, model_output: Output) -> DataFrame:
    """Load the saved model and return the crash `risk` of each readable spec."""
    model = LogisticRegressionModel.load(model_output.latest("model"))
    return _with_risk(spec_features(specs), model).select("spec_id", "risk")


def _train(examples: DataFrame) -> LogisticRegressionModel:
    # Laplace smoothing: add one crash and one success at the mean feature values. This keeps the risk
    # strictly between 0 and 1 even if the training set has only one class or is empty.
    feature_means = examples.agg(
        *(F.zeroifnull(F.avg(name)).alias(name) for name in FEATURE_COLUMNS)
    )
    smoothed = union_by_name(
        examples, feature_means.withColumn("label", F.explode(F.lit([0.0, 1.0])))
    )
    return LogisticRegression(regParam=1e-3, tol=1e-4).fit(
        _with_features(smoothed.hint("rebalance"))
    )


def _with_features(specs: DataFrame) -> DataFrame:
    return specs.withColumn("features", array_to_vector(F.array(*FEATURE_COLUMNS)))


def _with_risk(specs: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    return model.transform(_with_features(specs)).withColumn(
        "risk", vector_to_array("probability")[1]
    )
