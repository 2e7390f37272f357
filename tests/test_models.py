"""Models are accurate on held-out data, avoid target leakage and handle edge-case rows."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from staffspan.catalog import QUERIES
from staffspan.definitions import get_definition
from staffspan.models import (
    anomalies,
    forecast,
    matching,
    outlook,
    queries,
    staffing_time,
    titles,
)
from staffspan.operators.history import RECORD_KEY, filter_dated_rows, standing_rows
from staffspan.sources import schemas
from staffspan.sources.inputs import load_position_list, load_tracker, load_transactions
from staffspan.sources.workspace import stage_to_parquet
from tests.checks import diff_against_reference, collect_sorted_rows, query_duckdb
from tests.samples import (
    EXTRACT_DATE,
    TERM_END,
    make_df,
    iso,
    make_transactions_df,
    txn,
)

# Each model's prediction column, which must always hold a non-negative number.
PREDICTION_COLUMNS = {
    "departure_risk": "risk",
    "term_conversion_chance": "chance",
    "headcount_forecast": "forecast",
    "time_to_staff_estimate": "predicted_days",
    "career_segments": "segment",
    "unusual_histories": "score",
}


def compute_roc_auc(labels, scores):
    positive_ranks = scores.rank()[labels]
    num_positives = labels.sum()
    return (positive_ranks.mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


@pytest.mark.parametrize("name", PREDICTION_COLUMNS)
def test_edge_case_rows_get_finite_non_negative_predictions(crowded, awkward_dir, name):
    predictions = collect_sorted_rows(
        QUERIES[name](crowded, awkward_dir), PREDICTION_COLUMNS[name]
    )
    assert predictions and all(0 <= value < math.inf for (value,) in predictions)


@pytest.mark.parametrize(
    "name",
    [*PREDICTION_COLUMNS, "classification_from_title", "match_planned_positions"],
)
def test_empty_input_returns_no_predictions(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "name, outcome, eligible",
    [
        ("departure_risk", "departed", "true"),
        ("term_conversion_chance", "converted", "was_term"),
    ],
)
def test_holdout_year_meets_auc_and_calibration_targets(
    spark, large_dir, name, outcome, eligible
):
    result = QUERIES[name](spark, large_dir)
    labels_sql = f"""
        SELECT person_id, empl_record, {outcome} FROM ({get_definition("yearly_outcomes")})
        WHERE {eligible} ORDER BY ALL
    """
    assert collect_sorted_rows(result, *RECORD_KEY, outcome) == query_duckdb(
        large_dir, labels_sql
    )
    scored = result.toPandas()
    assert compute_roc_auc(scored[outcome], scored[PREDICTION_COLUMNS[name]]) >= 0.65
    assert scored[PREDICTION_COLUMNS[name]].mean() == pytest.approx(
        scored[outcome].mean(), abs=0.1
    )


def test_rows_after_cutoff_do_not_affect_departure_risk(spark, medium_dir, tmp_path):
    transactions = load_transactions(spark, medium_dir)
    histories = {
        "all": transactions,
        "cut": filter_dated_rows(transactions, EXTRACT_DATE - timedelta(days=365)),
    }
    full_risks, truncated_risks = (
        {
            row[:2]: row.risk
            for row in outlook.departure_risk(df, str(tmp_path / name)).collect()
        }
        for name, df in histories.items()
    )
    assert full_risks == pytest.approx(truncated_risks, abs=1e-9)
    assert (tmp_path / "all" / "metadata").is_dir()


def test_headcount_forecast_is_accurate_without_lookahead(spark, large_dir):
    transactions = load_transactions(spark, large_dir)
    backtest = collect_sorted_rows(forecast.headcount_forecast(transactions))
    truncated_backtest = collect_sorted_rows(
        forecast.headcount_forecast(filter_dated_rows(transactions, iso("2024-02-29")))
    )
    assert [row[3] for row in backtest] == pytest.approx(
        [row[3] for row in truncated_backtest]
    )
    daily_headcounts = query_duckdb(large_dir, get_definition("stream_daily_headcount"))
    actuals = {
        (region, day): headcount for day, region, headcount, _ in daily_headcounts
    }
    assert [row[2] for row in backtest] == [actuals.get(row[:2], 0) for row in backtest]
    total_abs_error = sum(
        abs(actual - predicted) for _, _, actual, predicted in backtest
    )
    assert total_abs_error <= 0.04 * sum(row[2] for row in backtest)


def test_time_to_staff_estimate_beats_median_baseline(spark, medium_dir):
    filled = queries.time_to_staff_estimate(spark, medium_dir).dropna().toPandas()
    baseline_mae = (filled.actual_days - filled.actual_days.median()).abs().mean()
    assert (
        filled.actual_days - filled.predicted_days
    ).abs().mean() <= 0.9 * baseline_mae


def test_time_to_staff_estimate_has_no_target_leakage(spark):
    hires = [txn(f"{n % 9 + 1}/1/2023", person_id=n, position_no=n) for n in range(30)]
    other_rows = [
        (f"T{n}", str(n), "Clerk", "Ops", "North", "1/1/2023") for n in range(1, 30)
    ]

    def predict_first_position(*fields):
        tracker = make_df(
            spark, schemas.TRACKER_SCHEMA, [("T0", "0", *fields), *other_rows]
        )
        predictions = staffing_time.time_to_staff_estimate(
            tracker, make_transactions_df(spark, hires)
        )
        return collect_sorted_rows(predictions)[0]

    fast_hire = predict_first_position("Clerk", "Ops", "North", "1/1/2023")
    slow_hire = predict_first_position(" CLERK", "ops ", "north", "1/1/2020")
    assert (fast_hire[1], slow_hire[1]) == (0, 1096)
    assert fast_hire[2] == pytest.approx(slow_hire[2])


def test_time_to_staff_estimate_handles_high_cardinality_branches(spark):
    df = spark.range(120_000).selectExpr(
        "id", "id % 10000 AS branch", "id % 2 = 1 AS is_slow"
    )
    tracker = df.selectExpr(
        "string(id) AS pn_id",
        "string(id) AS position_ref",
        "'Clerk' AS job_title",
        "'Branch ' || branch AS branch_name",
        "'North' AS work_region",
        "'1/1/2023' AS approved_on",
    )
    hire_date = F.when(F.col("is_slow"), iso("2023-07-20")).otherwise(iso("2023-01-11"))
    id_cols = dict.fromkeys(["txn_id", "person_id", "position_no"], F.col("id"))
    hires = df.withColumns(
        {name: F.lit(value) for name, value in txn(hire_date, **id_cols).items()}
    )
    predictions = staffing_time.time_to_staff_estimate(tracker, hires)
    assert collect_sorted_rows(predictions.groupBy("actual_days").count()) == [
        (10, 60_000),
        (200, 60_000),
    ]
    branch_errors = predictions.groupBy(F.expr("int(pn_id) % 10000")).agg(
        F.expr("avg(abs(predicted_days - actual_days)) AS error")
    )
    assert branch_errors.where("error > 50").isEmpty()


def test_title_classifier_meets_accuracy_target(spark, medium_dir):
    positions = queries.classification_from_title(spark, medium_dir).toPandas()
    labelled = positions.dropna(subset="classification")
    assert (labelled.classification == labelled.predicted).mean() >= 0.8
    assert set(positions.predicted) <= set(labelled.classification)


def test_title_classifier_has_no_target_leakage(either_session):
    jobs = [
        ("AB-1", "Clerk"),
        ("CD-1", " clerk"),
        ("EF-1", "Diver"),
        ("EF-2", "Chief Diver"),
    ]
    jobs += [("7", "Senior Diver"), (None, None)]
    position_rows = [(f"PN{n}", None, None, *job) for n, job in enumerate(jobs)]
    position_list = make_df(
        either_session, schemas.POSITION_LIST_SCHEMA, position_rows * 2
    )
    predictions = titles.classification_from_title(position_list)
    assert [row[-1] for row in collect_sorted_rows(predictions)] == [
        "CD",
        "AB",
        "EF",
        "EF",
        "EF",
        "EF",
    ]


def test_career_segments_explain_most_variance(spark, medium_dir):
    result = queries.career_segments(spark, medium_dir)
    assert (
        diff_against_reference(result.drop("segment"), "service_shares", medium_dir)
        == {}
    )
    persons = result.toPandas()
    shares = persons.drop(columns=["person_id", "segment"])
    residuals = shares - shares.groupby(persons.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.35 * (
        (shares - shares.mean()) ** 2
    ).sum().sum()
    assert set(persons.segment) == set(range(5))


def test_injected_data_entry_error_ranks_first(either_session):
    def make_history(person_id, **overrides):
        pay_increment = txn("6/1/2023", reason_descr="Pay Increment", **overrides)
        rows = [txn("1/1/2023"), pay_increment, txn("12/1/2023", **TERM_END)]
        return [{**row, "person_id": person_id} for row in rows]

    rows = [
        row for person_id in range(40) for row in make_history(person_id)
    ] + make_history(40, position_no=None)
    ranked = anomalies.unusual_histories(
        make_transactions_df(either_session, rows)
    ).toPandas()
    assert sorted(ranked["rank"]) == list(range(1, 42))
    top_anomaly = ranked.sort_values("rank").iloc[0]
    assert top_anomaly.person_id == 40 and top_anomaly.explanation.startswith(
        "position"
    )


def test_anomaly_ranking_meets_recall_targets_for_injected_errors(spark, large_dir):
    # Synthetic errors by column: (SQL expression that corrupts the value, minimum recall).
    corruptions = {
        "pay_status": ("if(pay_status = 'Active', 'Suspended', 'Active')", 0.6),
        "empl_class": ("if(empl_class = 'Casual', 'Indeterminate', 'Casual')", 0.6),
        "appt_type": ("if(appt_type = 'Acting', 'Substantive', 'Acting')", 0.7),
        "in_program": ("if(in_program = 'Y', 'N', 'Y')", 0.6),
        "eff_date": ("add_months(eff_date, 360)", 0.7),
    }
    df = stage_to_parquet(standing_rows(load_transactions(spark, large_dir)))
    txn_keys = df.select("txn_id", *RECORD_KEY).toPandas().sort_values("txn_id")
    sample = txn_keys.sample(frac=1, random_state=0).drop_duplicates(list(RECORD_KEY))
    corrupted = {
        name: sample[50 * n : 50 * n + 50] for n, name in enumerate(corruptions)
    }
    for name, (expression, _) in corruptions.items():
        is_corrupted = F.col("txn_id").isin(corrupted[name].txn_id.tolist())
        df = df.withColumn(
            name, F.when(is_corrupted, F.expr(expression)).otherwise(F.col(name))
        )

    top_anomalies = anomalies.unusual_histories(df).where("rank <= 500").toPandas()
    recall = {
        name: len(top_anomalies.merge(records)) / 50
        for name, records in corrupted.items()
    }
    assert all(
        recall[name] >= min_recall for name, (_, min_recall) in corruptions.items()
    ), recall
    lengths = txn_keys.groupby(list(RECORD_KEY), as_index=False).size()
    assert (
        top_anomalies.merge(lengths)["size"].median()
        <= txn_keys.merge(lengths)["size"].median()
    )


def test_matching_recovers_masked_and_mistyped_position_refs(spark, medium_dir):
    position_list = load_position_list(spark, medium_dir)
    valid_refs = position_list.selectExpr("substr(position_code, 3) AS position_ref")
    tracker = load_tracker(spark, medium_dir)
    matched = (
        tracker.join(valid_refs, "position_ref", "left_semi")
        .toPandas()
        .sort_values("pn_id")
    )
    true_refs = (
        matched.drop_duplicates("position_ref", keep=False)
        .set_index("pn_id")
        .position_ref
    )
    masked_ids = list(true_refs.index[::6])
    mistyped_ids = list(true_refs.index[1::12])
    corrupted_ref = (
        F.when(F.col("pn_id").isin(masked_ids), None)
        .when(
            F.col("pn_id").isin(mistyped_ids), F.format_string("#0%s.0", "position_ref")
        )
        .otherwise(F.col("position_ref"))
    )
    suggestions = matching.match_planned_positions(
        tracker.withColumn("position_ref", corrupted_ref),
        position_list,
        load_transactions(spark, medium_dir),
    )
    suggestions = suggestions.toPandas().set_index("pn_id")
    suggested_refs = suggestions.position_code.str[2:]
    assert (suggested_refs[mistyped_ids] == true_refs[mistyped_ids]).all()
    hit_rate = (suggested_refs[masked_ids] == true_refs[masked_ids]).mean()
    assert hit_rate >= 0.5
    assert suggestions.hit_rate[masked_ids].fillna(0).mean() == pytest.approx(
        hit_rate, abs=0.1
    )
    assert not set(suggested_refs) & set(true_refs.drop(masked_ids + mistyped_ids))
    assert suggested_refs.dropna().is_unique
