"""Test the prediction models against held-out data and simple baselines."""

import math
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression

from blotter.ml import classifier, features, splits
from blotter.ml.evaluation import precision_recall
from blotter.plans.prediction import (
    context,
    explanation,
    imputation,
    inputs,
    outcome,
    selection,
    validation,
)
from blotter.plans.steps import learning
from blotter.sources.parquet import load_table
from tests.support import scores
from tests.support.tables import assert_same_rows, make_df, group_rows

LABELLED_TEXT_SCHEMA = (
    "id bigint, primary_type string, description string, arrest string"
)


def split_by_year(tables, year):
    rows = scores.labelled(tables.dated_incidents())
    return [row for row in rows if row.at.year < year], [
        row for row in rows if row.at.year >= year
    ]


def test_hashed_counts_match_reference_murmur3(spark, awkward):
    assert [scores.murmur3(token) % 1000 for token in (b"under", b"over", b"$100")] == [
        734,
        352,
        119,
    ]
    bucket_counts = Counter(
        (row.row_id, scores.murmur3(token.encode()) % 1000)
        for row in awkward.rows("incident_feed")
        for token in scores.tokens(row)
    )
    assert_same_rows(
        inputs.run_hash_features(spark, awkward.path),
        [(*key, count) for key, count in bucket_counts.items()],
    )


def test_split_depends_only_on_id_and_holds_out_20_percent_per_type_and_year(
    spark, medium
):
    rows = scores.labelled(medium.rows("incidents"))
    split = inputs.run_train_test_split(spark, medium.path).collect()
    assert Counter(row[:3] for row in split) == Counter(
        (row.id, row.case_number, row.arrest) for row in rows
    )
    test_ids, train_ids = (
        {row.id for row in split if row.split == split_name}
        for split_name in ("test", "train")
    )
    assert not test_ids & train_ids and None in train_ids
    for members in (
        rows,
        *group_rows(rows, lambda row: row.primary_type).values(),
        *group_rows(rows, lambda row: row.year_text).values(),
    ):
        if ids := {row.id for row in members} - {None}:
            assert abs(len(ids & test_ids) / len(ids) - 0.2) <= 2 / math.sqrt(len(ids))
    arrests = (
        load_table(spark, medium.path, "incidents")
        .where("arrest = 'true'")
        .repartition(7)
    )
    assert {
        row.id for row in splits.train_test_split(arrests)[1].collect()
    } == test_ids & {row.id for row in rows if row.arrest == "true"}


def test_split_without_key_assigns_each_row_once(spark):
    train, test = splits.train_test_split(spark.range(2000), key=None)
    assert (
        train.union(test).distinct().count() == train.count() + test.count() == 2000
        and 300 < test.count() < 500
    )


def test_training_on_weighted_distinct_texts_matches_training_on_all_rows(
    spark, medium
):
    df = features.labelled(load_table(spark, medium.path, "incidents"))
    stages = [
        features.build_tokenizer(),
        features.build_hashing_tf(),
        LogisticRegression(maxIter=10),
    ]
    reference_model = Pipeline(stages=stages).fit(features.with_text(df))
    actual = classifier.fit_text_model(df).stages[-1]
    expected = reference_model.stages[-1]
    assert actual.coefficients.toArray() == pytest.approx(
        expected.coefficients.toArray(), abs=1e-6
    )


def test_skewed_text_frequency_does_not_change_regularisation(spark):
    primary_type_expr = (
        "if(id % 3 = 0, 'THEFT', concat('TYPE', id % 20)) AS primary_type"
    )
    df = spark.range(60_000).selectExpr(
        primary_type_expr,
        "'' AS description",
        "double(id % 3 = 0 OR id % 23 < id % 20) AS label",
    )
    stages = [
        features.build_tokenizer(),
        features.build_hashing_tf(),
        LogisticRegression(maxIter=10, regParam=0.1),
    ]
    expected = Pipeline(stages=stages).fit(features.with_text(df)).stages[-1]
    actual = classifier.fit_text_model(
        df, classifier.ClassifierConfig(penalty=0.1)
    ).stages[-1]
    assert actual.coefficients.toArray() == pytest.approx(
        expected.coefficients.toArray(), abs=1e-4
    )


def test_outcome_prediction_reports_test_set_metrics(spark, medium):
    rows = outcome.run_outcome_prediction(spark, medium.path).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        (row.id, row.primary_type, row.description, row.arrest)
        for row in scores.labelled(medium.rows("incidents"))
    )
    train, test = (
        [row for row in rows if row.split == split_name]
        for split_name in ("train", "test")
    )
    assert 0.17 < len(test) / len(rows) < 0.23 and all(
        row.prediction is None for row in train
    )
    true_positives = sum(row.label * row.prediction for row in test)
    assert {row[-2:] for row in rows} == {
        (
            true_positives / sum(row.prediction for row in test),
            true_positives / sum(row.label for row in test),
        )
    }
    assert fmean(
        row.label == row.prediction for row in test
    ) >= scores.majority_accuracy(train, test)


def test_arrest_remains_positive_class_when_in_majority(spark):
    rows = [
        (n, "DRUGS", None, "true") if n % 4 else (n, None, "Theft", "false")
        for n in range(200)
    ] + [(None, None, None, "TRUE")]
    metrics = outcome.outcome_prediction(
        make_df(spark, rows, LABELLED_TEXT_SCHEMA)
    ).metrics.first()
    assert (
        metrics.tp == metrics.positives > metrics.negatives > metrics.fp == 0
        and metrics.labelled == 200
    )


def test_metrics_are_zero_without_labelled_rows(spark):
    assert set(
        outcome.outcome_prediction(
            make_df(spark, [(1, "THEFT", None, "Y")], LABELLED_TEXT_SCHEMA)
        ).metrics.first()
    ) == {0}


def test_model_selection_chooses_hyperparameters_without_positive_labels(
    spark, small, tmp_path
):
    incidents = load_table(spark, small.path, "incidents").where("arrest = 'false'")
    results = selection.select_best_model(
        incidents, str(tmp_path / "model"), buckets=(10, 20), penalties=(0.0,)
    )
    assert [row.buckets for row in results.collect() if row.chosen] == [10]


def test_precision_recall_including_zero_denominators(spark):
    scored = make_df(
        spark,
        [(1, 1)] * 2 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 3,
        "label double, prediction double",
    )
    assert precision_recall(scored).first()[-2:] == (2 / 3, 1 / 2)
    assert precision_recall(scored.where("label + prediction = 0")).first()[-2:] == (
        0,
        0,
    )


def test_reloaded_model_auc_on_feed_beats_type_rate_baseline(spark, medium):
    scored = {
        row.row_id: row for row in outcome.run_score_feed(spark, medium.path).collect()
    }
    feed = medium.rows("incident_feed")
    assert len(scored) == len(feed) and all(
        row.prediction == (row.probability > 0.5) for row in scored.values()
    )
    assert all(
        len({scored[row.row_id].probability for row in rows}) == 1
        for rows in group_rows(feed, lambda row: tuple(scores.tokens(row))).values()
    )
    test = scores.labelled(feed)
    baseline = scores.score_by_type_rate(
        scores.labelled(medium.rows("incidents")), test
    )
    assert scores.roc_auc(
        [scored[row.row_id].probability for row in test], scores.labels(test)
    ) > scores.roc_auc(baseline, scores.labels(test))


@pytest.mark.parametrize("name", ["medium", "awkward"])
def test_token_weights_minimise_regularised_loss(spark, request, name):
    tables = request.getfixturevalue(name)
    rows = scores.labelled(tables.rows("incidents"))
    token_sets = [set(scores.tokens(row)) - {""} | {None} for row in rows]
    result = explanation.run_arrest_token_weights(spark, tables.path).collect()
    counts = Counter(token for tokens in token_sets for token in tokens)
    assert {row.token: row.incidents for row in result} == {
        token: count for token, count in counts.items() if count >= 5
    }

    design_matrix = np.array(
        [[row.token in tokens for row in result] for tokens in token_sets], float
    )
    labels = scores.labels(rows)
    penalty = np.array([0.0005 * (row.token is not None) for row in result])
    weights = np.zeros(len(result))
    for _ in range(12):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = design_matrix.T * (probs * (1 - probs)) @ design_matrix / len(
            rows
        ) + np.diag(2 * penalty)
        weights -= np.linalg.solve(
            hessian,
            design_matrix.T @ (probs - labels) / len(rows) + 2 * penalty * weights,
        )
    actual_loss, optimal_loss = (
        np.mean(np.logaddexp(0, design_matrix @ w) - labels * (design_matrix @ w))
        + penalty @ w**2
        for w in (np.array([row.weight for row in result]), weights)
    )
    assert actual_loss - optimal_loss < 1e-4


def test_model_selection_chooses_and_saves_best_model(spark, medium, tmp_path):
    rows = scores.labelled(medium.rows("incidents"))
    results = selection.select_best_model(
        load_table(spark, medium.path, "incidents"), str(tmp_path / "model")
    ).collect()
    (chosen,) = [row for row in results if row.chosen]
    assert len(results) == 9 and all(
        row.labelled == len(rows) and row.min_auc <= row.mean_auc <= row.max_auc
        for row in results
    )
    assert (
        chosen.mean_auc
        == max(row.mean_auc for row in results)
        > scores.roc_auc(scores.score_by_type_rate(rows, rows), scores.labels(rows))
    )
    saved_model = classifier.load_model(str(tmp_path / "model")).stages[-1]
    assert (saved_model.numFeatures, saved_model.getRegParam()) == (
        chosen.buckets,
        chosen.penalty,
    )


def test_threshold_curve_is_monotonic_and_auc_beats_type_rate_baseline(spark, medium):
    train, test = split_by_year(medium, 2018)
    curve = (
        validation.run_threshold_curve(spark, medium.path)
        .orderBy("threshold_pct")
        .collect()
    )
    positives = scores.labels(test).sum()
    assert [row[:3] for row in curve] == [
        (pct, positives, len(test) - positives) for pct in range(101)
    ]
    assert (
        curve[0][3:5] == curve[0][1:3]
        and (np.diff([row[3:5] for row in curve], axis=0) <= 0).all()
    )
    auc = -np.trapezoid(
        [row.test_recall for row in curve], [row.fp / row.negatives for row in curve]
    )
    assert auc > scores.roc_auc(
        scores.score_by_type_rate(train, test), scores.labels(test)
    )


def test_yearly_backtest_accuracy_meets_type_majority_baseline_within_tolerance(
    spark, medium
):
    results = validation.run_yearly_backtest(spark, medium.path).collect()
    assert sorted(row.test_year for row in results) == list(range(2016, 2021))
    for row in results:
        train, held_out = split_by_year(medium, row.test_year)
        test = [incident for incident in held_out if incident.at.year == row.test_year]
        assert (row.train_rows, row.test_rows, row.positives) == (
            len(train),
            len(test),
            scores.labels(test).sum(),
        )
        assert (
            1 - (row.fp + row.positives - row.tp) / row.test_rows
            >= scores.majority_accuracy(train, test) - 0.02
        )


def test_errors_by_zone_account_for_every_test_row(spark, medium):
    train, test = split_by_year(medium, 2018)
    zones = validation.run_model_errors_by_zone(spark, medium.path).collect()
    labels_by_zone = {
        zone: scores.labels(rows)
        for zone, rows in group_rows(test, lambda row: row.zip_code).items()
    }
    assert_same_rows(
        [zone[:3] for zone in zones],
        [
            (zone, labels.sum(), (~labels).sum())
            for zone, labels in labels_by_zone.items()
        ],
    )
    assert sum(zone.tp + zone.negatives - zone.fp for zone in zones) / len(
        test
    ) >= scores.majority_accuracy(train, test)


def test_predicted_probabilities_match_held_out_arrest_rates(spark, large):
    _, test = split_by_year(large, 2018)
    calibration_bins = validation.run_model_calibration(spark, large.path).collect()
    assert sum(row.test_rows for row in calibration_bins) == len(test)
    assert sum(
        row.test_rows * row.arrest_rate for row in calibration_bins
    ) == pytest.approx(scores.labels(test).sum())
    for from_pct, num_rows, predicted, observed in calibration_bins:
        assert from_pct <= 100 * predicted <= from_pct + 10 and abs(
            predicted - observed
        ) < 2 / math.sqrt(num_rows)


def test_context_model_beats_text_model_and_both_beat_type_rate_baseline(spark, large):
    train, test = split_by_year(large, 2018)
    rows = context.run_context_arrest_model(spark, large.path).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (row.id, row.date_text, row.arrest == "true") for row in test
    )
    _, _, labels, text_scores, context_scores = zip(*rows)
    assert (
        scores.roc_auc(context_scores, labels)
        > scores.roc_auc(text_scores, labels)
        > scores.roc_auc(scores.score_by_type_rate(train, test), scores.labels(test))
    )


def test_imputation_accuracy_is_comparable_to_description_lookup(spark, medium):
    train = [
        row
        for row in medium.dated_incidents()
        if row.at.year < 2018 and None not in (row.primary_type, row.description)
    ]
    lookup = {
        text: Counter(row.primary_type for row in rows).most_common(1)[0][0]
        for text, rows in group_rows(train, lambda row: row.description).items()
    }
    rows_by_role = group_rows(
        imputation.run_impute_primary_type(spark, medium.path).collect(),
        lambda row: row.row_role,
    )
    assert len(rows_by_role["fill"]) == sum(
        row.primary_type is None and row.description is not None
        for row in medium.rows("incidents")
    )
    accuracy = fmean(
        row.predicted_type == row.primary_type for row in rows_by_role["test"]
    )
    assert accuracy >= 0.97 * fmean(
        lookup.get(row.description) == row.primary_type for row in rows_by_role["test"]
    )


def test_unseen_descriptions_fall_back_to_tokens_then_most_frequent_type(
    spark, any_size
):
    train_date = "01/01/2010 01:00:00 AM"
    test_date = "01/01/2019 01:00:00 AM"
    rows = (
        [(1, "THEFT", "stolen bike", train_date)] * 3
        + [(2, "ARSON", "burnt shed", train_date)] * 2
        + [(3, "NEW", "burnt shed", "junk")] * 5
    )
    rows += [
        (4, None, "BURNT SHED", None),
        (5, "NEW", "burnt car", test_date),
        (6, None, "", train_date),
        (7, None, None, test_date),
    ]
    imputed = imputation.impute_primary_type(
        make_df(
            spark,
            rows,
            "id bigint, primary_type string, description string, date_text string",
        )
    )
    assert_same_rows(
        imputed.select("id", "row_role", "predicted_type"),
        [(4, "fill", "ARSON"), (5, "test", "ARSON"), (6, "fill", "THEFT")],
    )


def test_individual_pipeline_stages_are_consistent(spark, awkward):
    weights = dict(learning.run_fit_logistic(spark, awkward.path).collect())
    used_buckets = {
        scores.murmur3(token.encode()) % 1000
        for row in scores.labelled(awkward.rows("incidents"))
        for token in scores.tokens(row)
    }
    assert {bucket for bucket, weight in weights.items() if weight} == used_buckets | {
        None
    }

    probs = {
        row[:2]: row.probability
        for row in learning.run_fit_text_model(spark, awkward.path).collect()
    }
    scored = learning.run_predict(spark, awkward.path).collect()
    assert [row.probability for row in scored] == pytest.approx(
        [probs[row.primary_type, row.description] for row in scored]
    )
    assert learning.run_precision_recall(spark, awkward.path).first().tp == sum(
        row.label * row.prediction for row in scored
    )
    assert learning.run_prediction_preview(spark, awkward.path).count() == 10
