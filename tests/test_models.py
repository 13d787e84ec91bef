"""Test the models for holdout accuracy, label leakage and edge cases."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, lit

from pickpace.insights.stores import RATES
from pickpace.models.anomalies import build_store_kpi_anomalies, store_kpi_anomalies
from pickpace.models.fraud import unscreened_order_fraud_score
from pickpace.models.learners import fit_risk_model
from pickpace.models.outlook import (
    compute_absorption_probabilities,
    open_status_outlook,
)
from pickpace.models.segments import warehouse_segments
from pickpace.models.short_picks import short_pick_risk
from pickpace.models.timing import late_pack_risk, pickup_ready_time_estimate
from pickpace.models.volume import forecast_daily_totals, warehouse_volume_forecast
from pickpace.rules import CANCELLED, FINISHED_STATUSES
from tests.compare import assert_same_rows, run_sql_definition, collect_rows
from tests.extracts import at, consignment, entry, order, pickup

PREDICTION_JOBS = [
    late_pack_risk,
    short_pick_risk,
    unscreened_order_fraud_score,
    pickup_ready_time_estimate,
    warehouse_volume_forecast,
]


@pytest.mark.parametrize(
    ("job", "scale", "least"),
    [
        (late_pack_risk, "sf0.01", 0.65),
        (late_pack_risk, "sf0.1", 0.72),
        (short_pick_risk, "sf0.01", 0.63),
        (unscreened_order_fraud_score, "sf0.1", 0.75),
    ],
)
def test_risk_models_meet_minimum_holdout_auc(spark, data_dir, job, scale, least):
    scored = job(spark, str(data_dir / scale)).toDF("key", "outcome", "risk").toPandas()
    assert scored.key.is_unique and scored.risk.between(0, 1).all()
    labelled = scored.dropna()
    positive_ranks = labelled.risk.rank()[labelled.outcome == 1]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(labelled) - len(positive_ranks)
    )
    assert auc >= least


def test_ready_time_estimate_beats_median_baseline(spark, sample):
    scored = pickup_ready_time_estimate(spark, sample).toPandas()
    assert (scored.predicted_minutes >= 0).all()
    baseline_mae = (scored.actual_minutes - scored.actual_minutes.median()).abs().mean()
    assert (
        scored.actual_minutes - scored.predicted_minutes
    ).abs().mean() <= 0.9 * baseline_mae


def test_ready_time_estimate_fits_multi_week_durations(spark, extract):
    rows = []
    for pk in range(900):
        sent_ts = at("2023-06-01" if pk < 600 else "2024-02-01") + timedelta(
            minutes=97 * pk
        )
        rows.append(
            pickup(
                pk,
                p_warehouse=pk % 3,
                sent_ts=sent_ts,
                ready_ts=sent_ts + timedelta(days=16 + pk % 3 * 4),
            )
        )
    scored = pickup_ready_time_estimate(spark, extract(consignments=rows)).toPandas()
    baseline_mae = (scored.actual_minutes - 20 * 1440).abs().mean()
    assert (
        scored.actual_minutes - scored.predicted_minutes
    ).abs().mean() <= 0.2 * baseline_mae


def test_volume_forecast_uses_history_older_than_two_years(spark, extract):
    sent = [(1, "2021-04-12"), (2, "2024-04-01"), (2, "2024-04-08")]
    folder = extract(
        consignments=[
            consignment(pk, p_warehouse=w, sent_ts=day)
            for pk, (w, day) in enumerate(sent)
        ]
    )
    totals = dict(
        collect_rows(
            warehouse_volume_forecast(spark, folder)
            .groupBy("p_warehouse")
            .sum("forecast")
        )
    )
    assert 0 < totals[1] < totals[2] / 100 and totals[2] == pytest.approx(4, rel=0.01)


def test_early_outlier_date_does_not_flatten_trend():
    trend = np.repeat(100.0 + 5 * np.arange(64), 7)
    history_with_outlier = np.concatenate([[1], np.zeros(1200 * 7 - 1), trend[:-28]])
    assert forecast_daily_totals(history_with_outlier, 4) == pytest.approx(
        trend[-28:], rel=0.01
    )


def test_risk_model_fits_one_coefficient_per_category(spark):
    df = spark.range(9000).selectExpr(
        "nullif(id % 3000, 0) AS product", "int(id % 2) AS outcome"
    )
    model = fit_risk_model(df, "outcome", ["product"])
    assert len(model.pipeline.stages[-1].coefficients) == 3000
    assert model.predict(df, "risk").where("(risk > 0.5) != (outcome = 1)").isEmpty()


def test_volume_forecast_beats_seasonal_naive_baseline(spark, sample):
    sent_counts = Counter(
        run_sql_definition(
            sample, "warehouse_stays", "SELECT p_warehouse, sent_ts::DATE FROM {}"
        )
    )
    warehouses, days, actual, forecast = zip(
        *collect_rows(warehouse_volume_forecast(spark, sample))
    )
    known = {warehouse for warehouse, day in sent_counts if day < date(2024, 4, 15)}
    assert_same_rows(
        zip(warehouses, days),
        [(w, date(2024, 4, 15) + timedelta(n)) for w in known for n in range(28)],
    )
    assert list(actual) == [sent_counts[key] for key in zip(warehouses, days)]
    baseline = [
        sent_counts[w, date(2024, 4, 8) + timedelta(day.weekday())]
        for w, day in zip(warehouses, days)
    ]
    assert np.linalg.norm(np.subtract(forecast, actual)) <= 0.9 * np.linalg.norm(
        np.subtract(baseline, actual)
    )
    assert min(forecast) >= 0 and sum(forecast) == pytest.approx(sum(actual), rel=0.3)


@pytest.mark.parametrize("weeks_known", [76, 80, 90])
def test_daily_total_forecast_captures_trend_and_weekly_and_yearly_seasonality(
    weeks_known,
):
    weeks = np.arange(weeks_known + 4)
    peak_factor = np.where(np.isin(weeks % 52, range(26, 30)), 2.0, 1.0)
    expected = np.outer(
        (700 + 14 * weeks) * peak_factor, [0.2, 0.15, 0.15, 0.15, 0.15, 0.1, 0.1]
    ).ravel()
    history = np.random.default_rng(1).poisson(expected[:-28]).astype(float)
    assert forecast_daily_totals(
        np.concatenate([np.zeros(70), history]), 4
    ) == pytest.approx(expected[-28:], rel=0.1)


def test_one_day_spike_does_not_distort_weekly_seasonality():
    history = np.random.default_rng(1).poisson(50_000, 40 * 7).astype(float)
    history[100] *= 5
    assert forecast_daily_totals(history, 4) == pytest.approx(
        np.full(28, 50_000), rel=0.005
    )


@pytest.mark.parametrize("job", PREDICTION_JOBS)
def test_holdout_labels_do_not_leak_into_predictions(spark, extract, job):
    def run_job(holdout_seed):
        tables = defaultdict(list)
        for pk in range(240):
            sent_ts = at("2023-12-01" if pk < 160 else "2024-04-20") + timedelta(
                hours=pk
            )
            label = random.Random(
                pk if pk < 160 else pk + holdout_seed
            ).random() < 0.2 + 0.2 * (pk % 3)
            if pk >= 160 and job is warehouse_volume_forecast:
                sent_ts += timedelta(days=label)
            end_times = dict.fromkeys(
                ["picked_ts", "packed_ts", "ready_ts"],
                sent_ts + timedelta(hours=30 if label else 2),
            )
            # The holdout rows also include a warehouse that is absent from the training data.
            warehouse = (1, 2, None, 3)[pk % (3 if pk < 160 else 4)]
            make_row = pickup if pk % 5 < 2 else consignment
            tables["consignments"].append(
                make_row(pk, p_warehouse=warehouse, sent_ts=sent_ts, **end_times)
            )
            tables["consignmententries"].append(
                entry(pk, units_completed=10 - label, oren_pk=pk % 2)
            )
            tables["orders_all"].append(
                order(
                    pk,
                    createdts=sent_ts,
                    p_fraudulent=int(label),
                    p_deliverymode=warehouse,
                )
            )
        return sorted(collect_rows(job(spark, extract(**tables))))

    first, second = run_job(1000), run_job(2000)
    assert [row[-2] for row in first] != [row[-2] for row in second]
    assert_same_rows(
        [(*row[:-2], row[-1]) for row in first],
        [(*row[:-2], row[-1]) for row in second],
    )
    assert all(row[-1] >= 0 for row in first)


@pytest.mark.parametrize("job", PREDICTION_JOBS[:4])
def test_rows_are_scored_when_training_set_is_empty(spark, extract, job):
    folder = extract(
        consignments=[
            consignment(1, picked_ts="2024-03-04 10:00"),
            pickup(2, ready_ts="2024-03-05"),
        ]
    )
    ((*_, prediction),) = collect_rows(job(spark, folder))
    assert 0 <= prediction <= 1


@pytest.mark.parametrize(
    ("job", "name", "query"),
    [
        (
            late_pack_risk,
            "latest_consignments",
            """SELECT pk, (date_diff('minute', sent_ts, packed_ts) > 1440)::INTEGER FROM {}
            WHERE sent_ts >= '2024-01-01' AND packed_ts IS NOT NULL AND cancel_ts IS NULL AND p_ofcorderdeliverytype IN
                (SELECT pk FROM enumerationvalues WHERE code IN ('HOME_DELIVERY', 'EXPRESS'))""",
        ),
        (
            pickup_ready_time_estimate,
            "latest_consignments",
            """SELECT pk, date_diff('minute', sent_ts, ready_ts) FROM {}
            WHERE sent_ts >= '2024-01-01' AND ready_ts >= sent_ts AND cancel_ts IS NULL AND p_ofcorderdeliverytype IN
                (SELECT pk FROM enumerationvalues WHERE code = 'INSTORE_PICKUP')""",
        ),
        (
            unscreened_order_fraud_score,
            "latest_orders",
            """SELECT pk, p_fraudulent FROM {}
            WHERE p_originalversion IS NULL AND (createdts >= '2024-01-01' OR p_fraudulent IS NULL)""",
        ),
    ],
    ids=["late packing", "ready time", "fraud"],
)
def test_models_score_expected_rows_in_messy_extract(spark, messy, job, name, query):
    scored = collect_rows(job(spark, messy))
    assert_same_rows(
        [row[:2] for row in scored], run_sql_definition(messy, name, query)
    )
    assert scored and all(row[2] >= 0 for row in scored)


def test_short_pick_risk_scores_expected_entries_in_messy_extract(spark, messy):
    holdout_query = (
        "SELECT pk FROM {} WHERE sent_ts >= '2024-01-01' AND picked_ts IS NOT NULL"
    )
    holdout_pks = {
        pk for (pk,) in run_sql_definition(messy, "latest_consignments", holdout_query)
    }
    label_query = "SELECT p_consignment, pk, (p_shippedquantity < p_quantity)::INTEGER FROM {} WHERE p_quantity > 0"
    entries = [
        row[1:]
        for row in run_sql_definition(messy, "latest_entries", label_query)
        if row[0] in holdout_pks
    ]
    scored = collect_rows(short_pick_risk(spark, messy))
    assert_same_rows(
        [row[:2] for row in scored], [row for row in entries if row[1] is not None]
    )
    assert scored and all(0 <= row[2] <= 1 for row in scored)


def test_risk_model_works_in_session_with_observed_metrics(spark):
    df = (
        spark.newSession()
        .range(200)
        .selectExpr("id % 2 AS kind", "int(id % 4 = 1) AS outcome")
    )
    df.observe(Observation(), count("*")).count()
    risks = dict(
        collect_rows(
            fit_risk_model(df, "outcome", ["kind"]).predict(df, "risk"), "kind", "risk"
        )
    )
    assert risks == pytest.approx({0: 0.0, 1: 0.5}, abs=0.05)


def test_segments_have_expected_features_and_low_within_cluster_variance(spark, sample):
    result_df = warehouse_segments(spark, sample)
    feature_query = """SELECT p_warehouse,
            avg(if(p_ofcorderdeliverytype IN (SELECT pk FROM enumerationvalues WHERE code = 'INSTORE_PICKUP'), 1, 0)),
            avg(if(cancel_ts IS NULL, 0, 1)), avg(if(date_diff('minute', sent_ts, packed_ts) > 1440, 1, 0))
        FROM {} WHERE p_warehouse IS NOT NULL AND sent_ts IS NOT NULL GROUP BY p_warehouse"""
    assert_same_rows(
        collect_rows(result_df.drop("segment")),
        run_sql_definition(sample, "latest_consignments", feature_query),
    )
    result_pdf = result_df.toPandas()
    shares = result_pdf.filter(like="_share")
    z_scores = (shares - shares.mean()) / shares.std(ddof=0)
    residuals = z_scores - z_scores.groupby(result_pdf.segment).transform("mean")
    assert set(result_pdf.segment) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= 0.65 * (z_scores**2).to_numpy().sum()


@pytest.mark.parametrize("warehouses", [0, 1, 3])
def test_identical_warehouses_share_segment_with_fewer_warehouses_than_clusters(
    spark, extract, warehouses
):
    folder = extract(
        consignments=[consignment(pk, p_warehouse=pk) for pk in range(warehouses)]
    )
    assert (
        collect_rows(warehouse_segments(spark, folder), "segment")
        == [(0,)] * warehouses
    )


def test_status_outlook_matches_iterative_markov_chain_solution(spark, messy):
    status_query = "SELECT con_pk, p_warehouse, status FROM {} WHERE status IS NOT NULL ORDER BY con_pk, first_version"
    transitions = defaultdict(list)
    for prev_row, next_row in pairwise(
        run_sql_definition(messy, "consignment_status_history", status_query)
    ):
        if prev_row[0] == next_row[0] and prev_row[2] not in (
            CANCELLED,
            *FINISHED_STATUSES,
        ):
            transitions[prev_row[1:]].append(next_row[2])
    probs = {}
    for _ in range(200):
        for (warehouse, status), next_statuses in transitions.items():
            next_probs = [
                probs.get((warehouse, s), (s == CANCELLED, s in FINISHED_STATUSES))
                for s in next_statuses
            ]
            probs[warehouse, status] = np.mean(next_probs, axis=0).tolist()
    expected = [
        (*state, len(next_statuses), *probs[state])
        for state, next_statuses in transitions.items()
    ]
    assert_same_rows(collect_rows(open_status_outlook(spark, messy)), expected)


def test_closed_cycles_and_dead_ends_reduce_absorption_probabilities(spark):
    edges = [
        ("A", "A"),
        ("A", "CANCELLED"),
        ("A", "PACKED"),
        ("A", "DEAD_END"),
        ("A", "B"),
        ("B", "C"),
        ("C", "B"),
    ]
    schema = "p_warehouse bigint, status string, next_status string, weight bigint"
    result_df = compute_absorption_probabilities(
        spark.createDataFrame([(None, *edge, 2) for edge in edges], schema)
    )
    expected = [
        (None, "A", 10, 0.25, 0.25),
        (None, "B", 2, 0.0, 0.0),
        (None, "C", 2, 0.0, 0.0),
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_anomaly_detection_controls_for_store_and_week_effects(spark):
    rng, rows = random.Random(3), []
    for store in range(12):
        for week in range(10, 40):
            # Store 0 always underperforms and all stores drop in week 25. Only store 5 has a store-specific anomaly.
            rate = (
                0.9
                - 0.3 * (store == 0)
                - 0.25 * (week == 25)
                - 0.2 * ((store, week) == (5, 33))
            )
            successes, volume = (
                (0, 1)
                if (store, week) == (7, 30)
                else (round(200 * rate) + rng.randint(-3, 3), 200)
            )
            rows.append((f"W{week}", f"S{store}", successes, volume, *[None] * 6))
    columns = ", ".join(
        f"{name} bigint" for rate_cols in RATES.values() for name in rate_cols
    )
    scored_df = build_store_kpi_anomalies(
        spark.createDataFrame(rows, f"fy_pw string, store_no string, {columns}")
    )
    ((week, store, kpi, expected),) = collect_rows(
        scored_df.where("is_anomaly"), "fy_pw", "store_no", "kpi", "expected"
    )
    assert (week, store, kpi) == (
        "W33",
        "S5",
        "pick_success_rate",
    ) and expected == pytest.approx(0.9, abs=0.02)


def test_expected_rate_never_exceeds_one(spark):
    rows = [
        (f"W{week}", *store)
        for week in range(10, 20)
        for store in (("best", 100), ("rest", 70))
    ]
    rows += [("W20", "best", 100), ("W20", "rest", 100)]
    totals_df = spark.createDataFrame(
        rows, "fy_pw string, store_no string, hits bigint"
    )
    for numerator, denominator in RATES.values():
        totals_df = totals_df.withColumns(
            {numerator: col("hits"), denominator: lit(100).cast("bigint")}
        )
    scored_df = build_store_kpi_anomalies(totals_df).where(
        "fy_pw = 'W20' AND kpi IN ('cc_sla_rate', 'on_time_rate')"
    )
    assert (
        collect_rows(scored_df, "expected", "is_anomaly")
        == [(pytest.approx(1), False)] * 4
    )
    assert scored_df.where("expected > 1").isEmpty()


def test_anomaly_detection_covers_all_scorecard_rates(spark, messy):
    rates_query = f"SELECT fy_pw, store_no, kpi, actual FROM {{}} UNPIVOT (actual FOR kpi IN ({', '.join(RATES)}))"
    scored = collect_rows(
        store_kpi_anomalies(spark, messy), "fy_pw", "store_no", "kpi", "actual"
    )
    assert_same_rows(
        scored, run_sql_definition(messy, "store_week_scorecard", rates_query)
    )
