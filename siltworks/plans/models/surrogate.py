"""Surrogate model that predicts a column run's remaining pore pressure from only its spec and the time.

Drainage depends on time mainly through the time factor, and scales with the load. The model is a
ridge regression on a piecewise linear function of the log time factor, multiplied by the load. Its normal
equations are accumulated in a single pass over the training set.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.mechanics import normalized_pore_pressure
from siltworks.operators.pairing import (
    deduplicate_states,
    filter_finite_pressures,
    filter_by_runs,
)
from siltworks.operators.statistics import describe
from siltworks.plans.models.features import spec_features
from siltworks.schema import SNAPSHOT_KEY
from siltworks.session import checkpointed
from siltworks.sinks.output import Output
from siltworks.sources.archive import Archive

HOLDOUT_MODULUS = 5
MAX_PLAUSIBLE_PRESSURE_RATIO = 2.0
# Non-zero so that the fit is still defined when every example is implausible.
NEGLIGIBLE_WEIGHT = 1e-9
KNOTS_PER_DECADE = 4
KNOTS = [
    knot / KNOTS_PER_DECADE
    for knot in range(-4 * KNOTS_PER_DECADE, KNOTS_PER_DECADE + 1)
]


def consolidation_surrogate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on about 80% of the column runs, save the `model`, and predict the holdout runs' snapshots.

    The target is the median normalised pressure of a snapshot. If there are no training runs, no model is
    saved and `predicted` is null.
    """
    archive = Archive(spark, data_dir)
    runs = archive.runs("column").select("run_id", "spec_id")
    readings = filter_by_runs(
        filter_finite_pressures(archive.table("pressures")).filter(
            F.col("sim_time") > 0
        ),
        runs,
    )
    summaries = describe(
        deduplicate_states(readings), SNAPSHOT_KEY, normalized_pore_pressure()
    )
    medians = summaries.select(*SNAPSHOT_KEY, F.col("median").alias("actual"))
    features = spec_features(archive.documents("specs").join(runs, "spec_id", "semi"))
    examples = _with_features(
        checkpointed(medians.join(runs.join(features, "spec_id"), "run_id"))
    )

    is_holdout = F.col("run_id") % HOLDOUT_MODULUS == 0
    # Pore pressure above twice the load means the simulation diverged. Down-weight it to avoid biasing the fit.
    pressure_ratio = F.try_divide("actual", "load_share")
    is_plausible = F.abs(pressure_ratio) <= MAX_PLAUSIBLE_PRESSURE_RATIO
    training_columns = {
        "label": F.when(is_plausible, pressure_ratio).otherwise(0.0),
        "weight": F.when(is_plausible, 1.0).otherwise(NEGLIGIBLE_WEIGHT),
    }
    training_set = examples.filter(~is_holdout).withColumns(training_columns)
    if training_set.isEmpty():
        return examples.select(
            *SNAPSHOT_KEY, "actual", F.lit(None).cast("double").alias("predicted")
        )
    model = LinearRegression(solver="normal", regParam=1e-4, weightCol="weight").fit(
        training_set
    )
    with Output(spark, out_dir).replace() as version:
        model.save(version.path("model"))
    return _with_prediction(examples.filter(is_holdout), model).select(
        *SNAPSHOT_KEY, "actual", "predicted"
    )


def predict_remaining_pressure(
    specs: DataFrame, times: list[float], model_output: Output
) -> DataFrame:
    """Load the saved surrogate and return the `predicted` normalised pressure for each spec and time."""
    model = LinearRegressionModel.load(model_output.latest("model"))
    examples = spec_features(specs).withColumn(
        "sim_time", F.explode(F.lit([float(time) for time in times]))
    )
    return _with_prediction(_with_features(examples), model).select(
        "spec_id", "sim_time", "predicted"
    )


def _with_prediction(examples: DataFrame, model: LinearRegressionModel) -> DataFrame:
    return model.transform(examples).withColumn(
        "predicted", F.col("prediction") * F.col("load_share")
    )


def _with_features(examples: DataFrame) -> DataFrame:
    """Add a ramp feature per knot. Each falls from 1 to 0 at its knot, so the curve is flat after the last."""
    log_time_factor = F.col("log_coefficient") + F.log10("sim_time")

    def ramp(knot: Column) -> Column:
        return F.greatest(
            F.least((knot - log_time_factor) * KNOTS_PER_DECADE, F.lit(1.0)), F.lit(0.0)
        )

    return examples.withColumn(
        "features", array_to_vector(F.transform(F.lit(KNOTS), ramp))
    )
