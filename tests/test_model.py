"""Model tests covering held-out accuracy, save/load round trips and parity with NumPy."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from carelens.defaults import SCORING_DATE, TRAINING_DATE
from carelens.expected import expand_sql
from carelens.model import baselines, explanation, segments, validation
from carelens.model.forest import ForestSettings, NotTrainedError, RiskModel
from carelens.model.inputs import Scaling, get_input_columns, materialize_matrices
from carelens.plans.labels import LABEL_COLUMN
from carelens.session import create_literal_df
from carelens.sources.records import open_records
from tests import brute_force
from tests.comparison import ask, assert_same_rows

SMALL_FOREST_SETTINGS = ForestSettings(trees=5)


@pytest.fixture(scope="module")
def matrices(spark, large):
    return materialize_matrices(open_records(spark, large), TRAINING_DATE, SCORING_DATE)


@pytest.fixture(scope="module")
def model(matrices):
    return RiskModel().fit(matrices[0])


@pytest.fixture(scope="module", params=["small", "tiny", "awkward"])
def matrix(spark, request):
    """Return a training matrix with an extra constant feature column."""
    records = open_records(spark, request.getfixturevalue(request.param))
    return materialize_matrices(records, TRAINING_DATE)[0].withColumn(
        "constant", F.lit(0.1)
    )


def standardize(values):
    has_variance = values.min(axis=0) < values.max(axis=0)
    return (
        has_variance
        * (values - values.mean(axis=0))
        / np.where(has_variance, values.std(axis=0), 1)
    )


def test_scaling_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = create_literal_df(
        spark, [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], "x double, constant double"
    )
    z = 1.5**0.5
    scaled_df = df.withColumns(Scaling.fit(df).z_values())
    assert_same_rows(scaled_df, [(-z, 0.0), (0.0, 0.0), (z, 0.0)])


def test_scaling_error_names_column_with_infinite_values(spark):
    df = create_literal_df(
        spark, [(1.0, 0.5), (2.0, float("inf"))], "age double, severity double"
    )
    with pytest.raises(ValueError, match="cannot be scaled: severity"):
        Scaling.fit(df)


def test_untrained_model_raises_not_trained_error(spark, matrices, output):
    untrained = RiskModel()
    operations = [
        untrained.importances,
        lambda: untrained.score(matrices[0]),
        lambda: untrained.save(spark, output),
        lambda: RiskModel.load(spark, output),
    ]
    for operation in operations:
        with pytest.raises(NotTrainedError):
            operation()


@pytest.mark.parametrize("fit", [RiskModel().fit, baselines.logistic_coefficients])
@pytest.mark.parametrize(
    "kept", [f"{LABEL_COLUMN} = 0", f"{LABEL_COLUMN} = 1", "false"]
)
def test_training_requires_both_classes(matrices, fit, kept):
    with pytest.raises(ValueError, match="both classes"):
        fit(matrices[0].where(kept))


def test_forest_beats_baseline_in_out_of_time_validation(model, matrices):
    report_df = validation.evaluate_by_date(model, matrices[0].union(matrices[1]))
    for row, matrix in zip(report_df.orderBy("as_of").collect(), matrices, strict=True):
        scored_pdf = model.score(matrix).toPandas()
        labels = scored_pdf[LABEL_COLUMN]
        flagged = scored_pdf.risk_score > 0.5
        assert (row.n_samples, row.positives) == (len(scored_pdf), labels.sum())
        assert row.auc_score == pytest.approx(
            brute_force.auc(scored_pdf.risk_score, labels)
        )
        baseline = scored_pdf[validation.BASELINE_INPUT]
        assert row.baseline_auc == pytest.approx(brute_force.auc(baseline, labels))
        assert row.precision == pytest.approx(labels[flagged].mean())
        assert row.recall == pytest.approx(flagged[labels == 1].mean())
        assert row.auc_score > max(row.baseline_auc, 0.78)


def test_batch_scoring_matches_mllib_and_uses_single_arrow_udf(model, matrices, capsys):
    scored_df = model.score(matrices[1])
    scored_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "UDF(" not in plan
    mllib_df = model.forest.transform(
        matrices[1].withColumn("features", model.scaling.vector())
    )
    expected_df = mllib_df.select(
        "patient_id", vector_to_array(F.col("probability"))[1]
    )
    assert dict(scored_df.select("patient_id", "risk_score").collect()) == dict(
        expected_df.collect()
    )


def test_fit_is_independent_of_partitioning(matrices):
    training_dfs = (matrices[0], matrices[0].repartition(3))
    first, second = (
        RiskModel(SMALL_FOREST_SETTINGS).fit(df).importances() for df in training_dfs
    )
    assert first == pytest.approx(second)


def test_load_returns_latest_saved_model(spark, model, matrices, output):
    RiskModel(SMALL_FOREST_SETTINGS).fit(matrices[0]).save(spark, output)
    model.save(spark, output)
    loaded = RiskModel.load(spark, output)
    assert (loaded.settings, loaded.scaling) == (model.settings, model.scaling)
    reordered_df = matrices[1].select(matrices[1].columns[::-1])
    original_scores, loaded_scores = (
        dict(scorer.score(df).select("patient_id", "risk_score").collect())
        for scorer, df in ((model, matrices[1]), (loaded, reordered_df))
    )
    assert original_scores == loaded_scores


def test_importances_and_top_factors(spark, matrix):
    model = RiskModel(SMALL_FOREST_SETTINGS).fit(matrix)
    ranked = explanation.rank_inputs_by_importance(spark, model).collect()
    importances = {row.feature: row.importance for row in ranked}
    assert ranked == sorted(ranked, key=lambda row: (-row.importance, row.feature))
    assert [row.in_top_ten for row in ranked] == [True] * 10 + [False] * 13
    assert (
        sum(importances.values()) == pytest.approx(1) and importances["constant"] == 0
    )

    pdf = matrix.toPandas()
    feature_cols = get_input_columns(matrix)
    expected = []
    for patient_id, z_scores in zip(
        pdf.patient_id, standardize(pdf[feature_cols].to_numpy()).tolist()
    ):
        factors = [
            (name, z, importances[name], importances[name] * abs(z))
            for name, z in zip(feature_cols, z_scores)
        ]
        factors.sort(key=lambda factor: (-factor[3], factor[0]))
        expected += [
            (patient_id, rank, *factor)
            for rank, factor in enumerate(factors[:3], start=1)
        ]
    assert_same_rows(explanation.compute_top_factors(model, matrix), expected)


def test_folds_are_stratified_by_label(matrix):
    fold_sizes = (
        validation.with_folds(matrix, 3)
        .groupBy(LABEL_COLUMN, "fold")
        .count()
        .toPandas()
    )
    assert len(fold_sizes) == 6
    assert fold_sizes.groupby(LABEL_COLUMN)["count"].agg(np.ptp).max() <= 1


def test_cross_validation_gives_chance_auc_on_random_labels(matrices):
    random_labels_df = matrices[0].withColumn(
        LABEL_COLUMN, F.pmod(F.hash("patient_id", F.lit(1)), 2)
    )
    [row] = validation.cross_validate(
        random_labels_df, [ForestSettings(trees=5, min_leaf=1)]
    ).collect()
    assert row.cv_auc == pytest.approx(0.5, abs=0.03)


def test_depth_truncated_scores_match_shallow_forest(model, matrices):
    shallow_df = (
        RiskModel(ForestSettings(max_depth=5)).fit(matrices[0]).score(matrices[1])
    )
    truncated_scores, shallow_scores = (
        dict(scored_df.select("patient_id", "risk_score").collect())
        for scored_df in (model.score(matrices[1], max_depth=5), shallow_df)
    )
    assert truncated_scores == pytest.approx(shallow_scores, abs=1e-12)


def test_cross_validation_fits_only_deepest_forest_per_fold(matrices, monkeypatch):
    def spy_fit_examples(model, examples):
        fitted_depths.append(model.settings.max_depth)
        return fit_examples(model, examples)

    fitted_depths = []
    fit_examples = RiskModel.fit_examples
    monkeypatch.setattr(RiskModel, "fit_examples", spy_fit_examples)
    grid = [ForestSettings(trees=5, max_depth=depth) for depth in (1, 3)]
    rows = sorted(validation.cross_validate(matrices[0], grid, folds=2).collect())
    assert fitted_depths == [3, 3]
    assert [row[:3] for row in rows] == [
        (depth, 10, matrices[0].count()) for depth in (1, 3)
    ]
    assert rows[0].cv_auc != rows[1].cv_auc


def test_best_grid_setting_meets_or_exceeds_baseline_auc(matrices):
    rows = validation.cross_validate(matrices[0]).collect()
    train_pdf = matrices[0].toPandas()
    assert sorted(row[:3] for row in rows) == [
        (d, n, len(train_pdf)) for d in (5, 10) for n in (10, 50)
    ]
    [best] = [row for row in rows if row.is_best]
    assert best.cv_auc == max(row.cv_auc for row in rows)
    assert best.cv_auc >= brute_force.auc(
        train_pdf[validation.BASELINE_INPUT], train_pdf[LABEL_COLUMN]
    )


def test_logistic_regression_loss_matches_newtons_method(matrix):
    pdf = matrix.toPandas()
    feature_cols = get_input_columns(matrix)
    x = np.c_[standardize(pdf[feature_cols].to_numpy()), np.ones(len(pdf))]
    y = pdf[LABEL_COLUMN].to_numpy()
    weights = len(y) / (2 * np.bincount(y)[y])
    penalty_mask = np.r_[np.ones(len(feature_cols)), 0]

    def objective(beta):
        return (
            weights @ np.logaddexp(0, (1 - 2 * y) * (x @ beta))
            + penalty_mask @ beta**2 / 2
        )

    newton_beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ newton_beta))
        hessian = x.T * (weights * p * (1 - p)) @ x + np.diag(penalty_mask)
        newton_beta -= (
            np.linalg.solve(
                hessian, x.T @ (weights * (p - y)) + penalty_mask * newton_beta
            )
            / 2
        )

    coefficients = dict(baselines.logistic_coefficients(matrix).collect())
    assert (
        list(coefficients) == [*feature_cols, "intercept"]
        and coefficients["constant"] == 0
    )
    assert objective(np.array(list(coefficients.values()))) <= 1.001 * objective(
        newton_beta
    )


def test_segments_have_low_inertia_and_correct_distances(matrix):
    pdf = matrix.join(segments.segment_patients(matrix), "patient_id").toPandas()
    raw_features = pdf[get_input_columns(matrix)].to_numpy()
    points = standardize(np.sign(raw_features) * np.log1p(np.abs(raw_features)))

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_inertia(seed):
        labels = np.random.default_rng(seed).integers(8, size=len(points))
        for _ in range(30):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    assert set(pdf.segment) == set(range(8))
    distances = compute_squared_distances(pdf.segment.to_numpy())
    assert pdf.squared_distance.to_numpy() == pytest.approx(
        distances[pdf.index, pdf.segment]
    )
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert pdf.squared_distance.sum() <= 1.2 * min(
        map(compute_kmeans_inertia, range(50))
    )


def test_text_features_are_normalized_sum_of_prior_year_embeddings(spark, awkward):
    lookback_filter = "note_date >= DATE '2023-05-31' AND note_date < DATE '2024-05-31'"
    notes = expand_sql(
        "WITH ${indexed_notes} SELECT patient_id, note_text FROM kept_notes"
    )
    notes = ask(awkward, f"{notes} WHERE {lookback_filter}")
    rows = baselines.build_text_examples(
        open_records(spark, awkward), [TRAINING_DATE]
    ).collect()
    assert len(rows) == len(ask(awkward, "SELECT * FROM patients"))
    for row in rows:
        embeddings = [
            brute_force.embed_text(text)
            for patient_id, text in notes
            if patient_id == row.patient_id
        ]
        total = sum(embeddings, np.zeros(384))
        assert row.notes_used == len(embeddings)
        assert row.features.toArray() == pytest.approx(
            total / (np.linalg.norm(total) or 1)
        )


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (explanation.feature_importance, 22),
        (explanation.patient_top_factors, 3 * 40),
        (validation.out_of_time_validation, 2),
        (validation.forest_grid_search, 4),
        (baselines.logistic_risk_baseline, 23),
        (baselines.note_text_risk_model, 40),
        (segments.patient_segments, 40),
    ],
)
def test_model_reports_are_complete_on_edge_case_data(spark, awkward, job, rows):
    report_pdf = job(spark, awkward).drop("precision").toPandas()
    assert len(report_pdf) == rows and report_pdf.notna().all(axis=None)


def test_text_model_predicts_out_of_time_labels(spark, large, matrices):
    pdf = (
        baselines.note_text_risk_model(spark, large)
        .join(matrices[1], "patient_id")
        .toPandas()
    )
    assert len(pdf) == matrices[1].count() and pdf.text_risk_score.between(0, 1).all()
    assert pdf[pdf.notes_used == 0].text_risk_score.nunique() == 1
    note_count_auc = brute_force.auc(pdf.notes_used, pdf[LABEL_COLUMN])
    assert (
        brute_force.auc(pdf.text_risk_score, pdf[LABEL_COLUMN]) >= note_count_auc - 0.05
    )


def test_text_model_training_requires_both_classes(spark, empty):
    with pytest.raises(ValueError, match="both classes"):
        baselines.note_text_risk_model(spark, empty)
