"""Test model accuracy on held-out data and behaviour with little or no training data."""

from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from advertmill.models.pay import estimate_missing_salaries
from advertmill.models.roles import predict_search_term
from advertmill.queries import models
from advertmill.queries.inputs import build_processed_adverts
from tests.support import assert_same_rows, get_test_data_dir, create_df


def test_salary_model_beats_median_baseline_on_test_split(spark):
    rows = models.estimate_missing_salaries(
        spark, get_test_data_dir("sf0.01")
    ).collect()
    baseline = median(row.stated_pay for row in rows if row.data_split == "train")
    test_rows = [row for row in rows if row.data_split == "test"]
    model_mae = mean(abs(row.estimated_pay - row.stated_pay) for row in test_rows)
    assert model_mae <= 0.85 * mean(abs(baseline - row.stated_pay) for row in test_rows)
    assert all(50_000 <= row.estimated_pay <= 500_000 for row in rows)


def test_held_out_salaries_do_not_leak_into_estimates(spark, odd_folder):
    adverts = build_processed_adverts(spark, odd_folder)
    altered_adverts = adverts.withColumn(
        "per_annum", F.expr("if(job_id % 5 = 0, 499999D, per_annum)")
    )
    original_estimates, altered_estimates = (
        estimate_missing_salaries(df) for df in (adverts, altered_adverts)
    )
    assert (
        original_estimates.where("estimated_pay BETWEEN 50000 AND 500000").count()
        == adverts.count()
    )
    assert_same_rows(
        *(
            df.select("job_id", "estimated_pay")
            for df in (original_estimates, altered_estimates)
        )
    )


@pytest.mark.parametrize(("only_pay", "estimate"), [(0.0, None), (80_000.0, 80_000.0)])
def test_salary_model_with_at_most_one_training_example(
    spark, odd_folder, only_pay, estimate
):
    salary_col = F.expr(f"if(job_id = 11, {only_pay}D, 0)")
    adverts = build_processed_adverts(spark, odd_folder).withColumn(
        "per_annum", salary_col
    )
    estimates = estimate_missing_salaries(adverts)
    assert {row.estimated_pay for row in estimates.collect()} == {estimate}


def test_role_model_meets_accuracy_threshold_on_test_split(spark):
    rows = models.predict_search_term(spark, get_test_data_dir("sf0.01")).collect()
    test_rows = [row for row in rows if row.data_split == "test"]
    assert mean(row.predicted_term == row.known_term for row in test_rows) >= 0.7
    training_labels = {row.known_term for row in rows if row.data_split == "train"}
    assert {row.predicted_term for row in rows} <= training_labels


@pytest.mark.parametrize(
    ("only_term", "prediction"), [(None, None), ("BI-Lead", "bi-lead")]
)
def test_role_model_with_at_most_one_training_example(spark, only_term, prediction):
    schema = (
        "job_id long, search_keywords string, job_title string, job_description string"
    )
    rows = [
        (1, only_term, None, None),
        (5, "held-out", "Title", "Text"),
        (6, None, "", "Été"),
    ]
    predictions = predict_search_term(create_df(spark, schema, rows)).collect()
    assert [row.predicted_term for row in predictions] == [prediction] * 3


def test_role_model_supports_thousands_of_classes(spark):
    adverts = spark.range(17_500).selectExpr(
        "id AS job_id",
        "concat('role-', id div 5) AS search_keywords",
        "concat(if(id % 2 = 0, 'Senior', 'Junior'), ' craft', id div 5, ' worker') AS job_title",
        "'Join our friendly team' AS job_description",
    )
    predictions = predict_search_term(adverts)
    assert predictions.where("predicted_term = known_term").count() == 17_500
