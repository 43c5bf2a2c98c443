"""Linear baselines for the random forest: an interpretable model and a clinical note model."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.defaults import SCORING_DATE, TRAINING_DATE
from carelens.functions.vectors import vector_sum
from carelens.model.inputs import materialize_matrices
from carelens.model.training import (
    BalancedExamples,
    count_labels,
    partition_for_training,
)
from carelens.notes.encoders import DEFAULT_ENCODER, Encoder
from carelens.notes.index import embed_notes
from carelens.operators.logistic import fit_logistic_regression
from carelens.plans.labels import LABEL_COLUMN, with_label
from carelens.plans.lookback import Lookback
from carelens.session import create_literal_df, materialize
from carelens.sources.records import Records, open_records

# Fitting a linear model takes many cheap passes, so overhead would dominate small tasks.
_MIN_TASK_ROWS = 25_000


def logistic_coefficients(matrix: DataFrame) -> DataFrame:
    """Return the coefficients of a class-balanced logistic regression on standardized inputs."""
    examples = BalancedExamples.of(matrix, _MIN_TASK_ROWS)
    input_cols = examples.scaling.names
    training_df = examples.rows.select(
        vector_to_array(F.col("features")).alias("features"), "label", "weight"
    )
    terms = zip(
        [*input_cols, "intercept"],
        fit_logistic_regression(training_df, len(input_cols)),
    )
    return create_literal_df(
        matrix.sparkSession, terms, "term string, coefficient double"
    )


def build_text_examples(
    records: Records, dates: Sequence[date], encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Build one labeled example per patient and date.

    The features are the L2-normalized sum of the preceding year's note embeddings.
    """
    lookback = Lookback(dates, point_in_time=True)
    notes = lookback.last_year(
        embed_notes(records["clinical_notes"], encoder), "note_date"
    )
    embedding_sums = notes.groupBy(lookback.key).agg(
        F.count("*").alias("notes"), vector_sum(F.col("embedding")).alias("total")
    )
    zero_vector = F.array_repeat(F.lit(0.0), encoder.dimension)
    df = (
        lookback.attach(records["patients"])
        # Force a sort-merge join: Spark underestimates array sizes and would broadcast the sums.
        .join(embedding_sums.hint("merge"), lookback.key, "left").select(
            "as_of",
            "patient_id",
            F.zeroifnull("notes").alias("notes_used"),
            array_to_vector(F.coalesce("total", zero_vector)).alias("total"),
        )
    )
    df = Normalizer(inputCol="total", outputCol="features").transform(df).drop("total")
    return with_label(df, records, lookback)


def text_risk_scores(
    records: Records,
    training_date: date,
    scoring_date: date,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Train on notes alone as of ``training_date`` and score all patients at ``scoring_date``."""
    examples = materialize(
        build_text_examples(records, [training_date, scoring_date], encoder)
    )
    training_df = examples.filter(F.col("as_of") == training_date)
    n_samples, _ = count_labels(training_df)
    classifier = LogisticRegression(
        labelCol=LABEL_COLUMN,
        family="binomial",
        regParam=1 / n_samples,
        standardization=False,
        tol=1e-4,
    )
    model = classifier.fit(
        partition_for_training(training_df, n_samples, _MIN_TASK_ROWS)
    )
    scored = model.transform(examples.filter(F.col("as_of") == scoring_date))
    score = vector_to_array(F.col("probability"))[1]
    return scored.select("patient_id", "notes_used", score.alias("text_risk_score"))


def logistic_risk_baseline(
    spark: SparkSession, folder: str, as_of: date = TRAINING_DATE
) -> DataFrame:
    """Return baseline coefficients showing the direction and strength of each input's effect."""
    return logistic_coefficients(
        *materialize_matrices(open_records(spark, folder), as_of)
    )


def note_text_risk_model(
    spark: SparkSession,
    folder: str,
    training_date: date = TRAINING_DATE,
    scoring_date: date = SCORING_DATE,
) -> DataFrame:
    """Compute a secondary risk score from note text; the main model only uses note counts."""
    return text_risk_scores(open_records(spark, folder), training_date, scoring_date)
