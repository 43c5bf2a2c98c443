"""Cluster patients by utilization and social need."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.defaults import TRAINING_DATE
from carelens.functions.numbers import signed_log
from carelens.functions.vectors import squared_norm
from carelens.model.inputs import Scaling, get_input_columns, materialize_matrices
from carelens.model.training import partition_for_training
from carelens.session import run_concurrently
from carelens.sources.records import open_records

SEGMENTS = 8
# K-means converges to a local optimum, so run several initializations and keep the lowest-cost fit.
NUM_INITIALIZATIONS = 4


def segment_patients(
    matrix: DataFrame, n_segments: int = SEGMENTS, n_init: int = NUM_INITIALIZATIONS
) -> DataFrame:
    """Return each patient's k-means segment and squared distance to its centroid.

    Inputs are log-transformed before standardization, so that a few outliers do not form their
    own segments.
    """
    log_df = matrix.withColumns(
        {name: signed_log(F.col(name)) for name in get_input_columns(matrix)}
    )
    features = Scaling.fit(log_df).vector("double").alias("features")
    points = log_df.select("patient_id", features)
    points = partition_for_training(points, matrix.count(), min_task_rows=25_000)

    def fit(seed):
        k_means = KMeans(
            k=n_segments, seed=seed, maxIter=50, tol=0.02, predictionCol="segment"
        )
        return k_means.fit(points)

    models = run_concurrently(matrix.sparkSession, fit, range(n_init))
    assignments = min(models, key=lambda model: model.summary.trainingCost).transform(
        points
    )
    centroids = assignments.groupBy("segment").agg(
        Summarizer.mean(F.col("features")).alias("mean")
    )
    residual = F.zip_with(
        vector_to_array(F.col("features")),
        vector_to_array(F.col("mean")),
        lambda x, mean: x - mean,
    )
    return assignments.join(F.broadcast(centroids), "segment").select(
        "patient_id", "segment", squared_norm(residual).alias("squared_distance")
    )


def patient_segments(
    spark: SparkSession, folder: str, as_of: date = TRAINING_DATE
) -> DataFrame:
    """Cluster patients into eight segments, so services can be tailored beyond one risk score."""
    return segment_patients(*materialize_matrices(open_records(spark, folder), as_of))
