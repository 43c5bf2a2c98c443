"""Global feature importance and per-patient top factors for the trained random forest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.defaults import TRAINING_DATE
from carelens.model.forest import TOP_FEATURES, RiskModel
from carelens.model.inputs import materialize_matrices
from carelens.session import create_literal_df
from carelens.sources.records import open_records


def rank_inputs_by_importance(spark: SparkSession, model: RiskModel) -> DataFrame:
    """Rank a model's inputs by descending importance and flag the top ten."""
    rows = [
        (name, importance, rank, rank <= TOP_FEATURES)
        for rank, (name, importance) in enumerate(model.importances().items(), start=1)
    ]
    schema = "feature string, importance double, rank int, in_top_ten boolean"
    return create_literal_df(spark, rows, schema)


def compute_top_factors(model: RiskModel, inputs: DataFrame) -> DataFrame:
    """Return one row per patient and top factor, with the values used to rank it."""
    factors = F.posexplode(model.top_factors()).alias("place", "factor")
    rank = (F.col("place") + 1).alias("rank")
    return inputs.select("patient_id", factors).select("patient_id", rank, "factor.*")


def feature_importance(
    spark: SparkSession, folder: str, as_of: date = TRAINING_DATE
) -> DataFrame:
    """Train the risk model and rank its inputs by feature importance."""
    [matrix] = materialize_matrices(open_records(spark, folder), as_of)
    return rank_inputs_by_importance(spark, RiskModel().fit(matrix))


def patient_top_factors(
    spark: SparkSession, folder: str, as_of: date = TRAINING_DATE
) -> DataFrame:
    """Train the risk model and return the top three factors for each patient."""
    [matrix] = materialize_matrices(open_records(spark, folder), as_of)
    return compute_top_factors(RiskModel().fit(matrix), matrix)
