"""The class-balanced random forest that scores the risk of homelessness."""

import uuid
from dataclasses import astuple, dataclass
from datetime import date

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.defaults import MODEL_VERSION
from carelens.functions.bands import risk_category
from carelens.functions.matrices import to_matrix
from carelens.model.inputs import Scaling
from carelens.model.training import BalancedExamples
from carelens.model.trees import Trees
from carelens.session import create_literal_df
from carelens.sources.files import temporary_folder
from carelens.sources.stored import StoredTable

TOP_FEATURES = 10
TOP_FACTORS = 3


class NotTrainedError(ValueError):
    """Raised when a model is used before fitting, or loaded from a folder with no saved model."""


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. A split needs ``2 * min_leaf`` rows, so 20 by default."""

    trees: int = 100
    max_depth: int = 10
    min_leaf: int = 10
    seed: int = 42


def _open_inputs_table(spark: SparkSession, folder: str) -> StoredTable:
    schema = (
        "forest string, names array<string>, means array<double>, deviations array<double>, "
        "version string, training_date date"
    )
    return StoredTable(spark, f"{folder}/inputs", schema)


class RiskModel:
    """A random forest with its version, training date and input scaling."""

    def __init__(
        self,
        settings: ForestSettings = ForestSettings(),
        version: str = MODEL_VERSION,
        training_date: date | None = None,
    ):
        self.settings = settings
        self.version = version
        self.training_date = training_date
        self._fitted: tuple[Scaling, RandomForestClassificationModel] | None = None
        self._trees: Trees | None = None

    @property
    def scaling(self) -> Scaling:
        return self._parts()[0]

    @property
    def forest(self) -> RandomForestClassificationModel:
        return self._parts()[1]

    def fit(self, matrix: DataFrame) -> "RiskModel":
        """Train on a full feature matrix. It is scanned several times, so materialize it first."""
        return self.fit_examples(BalancedExamples.of(matrix, min_task_rows=500))

    def fit_examples(self, examples: BalancedExamples) -> "RiskModel":
        """Train on prepared examples, which several models may share."""
        classifier = RandomForestClassifier(
            numTrees=self.settings.trees,
            maxDepth=self.settings.max_depth,
            minInstancesPerNode=self.settings.min_leaf,
            seed=self.settings.seed,
            weightCol="weight",
            # Cache each row's node ID between levels; ten levels of lineage need no checkpoint.
            cacheNodeIds=True,
            checkpointInterval=-1,
        )
        self._fitted = examples.scaling, classifier.fit(examples.rows)
        self._trees = None
        return self

    def score(self, inputs: DataFrame, max_depth: int | None = None) -> DataFrame:
        """Add ``risk_score`` and ``risk_category`` to rows of zero-filled inputs.

        A ``max_depth`` below the model's own truncates the trees, giving the same scores as a model
        fitted to that depth.
        """
        trees = self._flat_trees(inputs.sparkSession)
        if max_depth is not None and max_depth < trees.depth:
            trees = trees.cut(max_depth)
        broadcast_trees = inputs.sparkSession.sparkContext.broadcast(trees)

        @F.arrow_udf("double")
        def predict_proba(features: pa.Array) -> pa.Array:
            return pa.array(broadcast_trees.value.probabilities(to_matrix(features)))

        scored = inputs.select(
            "*", predict_proba(self.scaling.array()).alias("risk_score")
        )
        return scored.withColumn("risk_category", risk_category(F.col("risk_score")))

    def importances(self) -> dict[str, float]:
        """Return impurity-based feature importances in descending order, breaking ties by name."""
        pairs = zip(
            self.scaling.names, self.forest.featureImportances.toArray().tolist()
        )
        return dict(sorted(pairs, key=lambda pair: (-pair[1], pair[0])))

    def top_factors(self, count: int = TOP_FACTORS) -> Column:
        """Return each row's top inputs, ranked by importance times absolute z-score.

        This shows staff what is unusual about a patient; it is not an attribution of the score.
        """
        input_cols = list(self.scaling.names)
        importances = self.importances()
        factors = F.arrays_zip(
            F.lit(input_cols).alias("feature"),
            F.array(*self.scaling.z_values().values()).alias("z_value"),
            F.lit([importances[name] for name in input_cols]).alias("importance"),
        )

        def with_sort_key(factor):
            contribution = factor["importance"] * F.abs(factor["z_value"])
            scored_factor = factor.withField("contribution", contribution)
            return F.struct((-contribution).alias("key"), scored_factor.alias("factor"))

        return F.slice(F.sort_array(F.transform(factors, with_sort_key)), 1, count)[
            "factor"
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``. The previous one stays active until the save completes."""
        scaling = self.scaling
        name = f"forest-{uuid.uuid4().hex}"
        self.forest.save(f"{folder}/{name}")
        self._trees = self._trees or Trees.read(
            spark, f"{folder}/{name}", self.settings.max_depth
        )
        inputs_table = _open_inputs_table(spark, folder)
        row = (name, *astuple(scaling), self.version, self.training_date)
        inputs_table.replace(create_literal_df(spark, [row], inputs_table.schema))

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a fully saved model."""
        return _open_inputs_table(spark, folder).exists()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RiskModel":
        """Load the most recently saved model from ``folder``."""
        metadata = _open_inputs_table(spark, folder).read().first()
        if metadata is None:
            raise NotTrainedError(f"no model has been saved to {folder}")
        forest = RandomForestClassificationModel.load(f"{folder}/{metadata.forest}")
        param_names = ("numTrees", "maxDepth", "minInstancesPerNode", "seed")
        settings = ForestSettings(*map(forest.getOrDefault, param_names))
        model = cls(settings, metadata.version or MODEL_VERSION, metadata.training_date)
        model._fitted = (
            Scaling(*map(tuple, (metadata.names, metadata.means, metadata.deviations))),
            forest,
        )
        model._trees = Trees.read(
            spark, f"{folder}/{metadata.forest}", settings.max_depth
        )
        return model

    def _flat_trees(self, spark: SparkSession) -> Trees:
        """Return the flattened trees. MLlib only exposes leaves to Python via a saved model."""
        if self._trees is None:
            with temporary_folder(spark) as folder:
                self.forest.save(f"{folder}/forest")
                self._trees = Trees.read(
                    spark, f"{folder}/forest", self.settings.max_depth
                )
        return self._trees

    def _parts(self) -> tuple[Scaling, RandomForestClassificationModel]:
        if self._fitted is None:
            raise NotTrainedError("fit or load the risk model first")
        return self._fitted
