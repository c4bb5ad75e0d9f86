"""Tests for the ML models: prediction coverage and accuracy on held-out data."""

from __future__ import annotations

import random
from pathlib import Path
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from skywake.learning.anomalies import learned_track_anomalies
from skywake.learning.forecast import learned_position_forecast
from skywake.learning.linear import load_linear_weights, train_linear_model
from skywake.learning.offline_geocoder import learned_offline_geocoder
from skywake.learning.plane_class import learned_plane_class
from skywake.learning.repair import learned_velocity_repair, extract_imputation_features
from skywake.learning.routes import learned_common_routes
from skywake.learning.traffic_zones import learned_traffic_zones
from skywake.sources.tables_sql import EVENTS, GEOLOCATED_EVENTS, POINTS
from tests import made_up
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import MIDNIGHT_MS

FLIGHTS_SQL = (
    f"WITH {POINTS} SELECT plane_id, start_ms, max(event_ms) FROM flown GROUP BY ALL"
)


def join_ground_truth(
    result_df, sql: str, tables_dir: str, join_keys: list[str]
) -> pd.DataFrame:
    """Join predictions to the ground truth, asserting a one-to-one match on the join keys."""
    predicted_df = result_df.toArrow().to_pandas()
    truth_df = run_sql(sql, tables_dir).to_pandas()
    joined_df = predicted_df.merge(truth_df, on=join_keys, validate="one_to_one")
    assert len(predicted_df) == len(truth_df) == len(joined_df)
    return joined_df


def make_flight_reports(
    plane_id: int, start: tuple, end: tuple, z: float, velocities: list[float]
) -> list[tuple]:
    """Generate one synthetic report per second for a straight and level flight."""
    positions = np.linspace(start, end, len(velocities)).tolist()
    return [
        (plane_id, MIDNIGHT_MS + 1000 * i, *positions[i], z, v)
        for i, v in enumerate(velocities)
    ]


def test_linear_fit_ignores_outliers_and_keeps_prior_for_all_zero_feature(
    spark, tmp_path
):
    samples_df = spark.range(2000).selectExpr(
        "id", "sin(id) AS a", "cos(3 * id) AS b", "0d AS silent"
    )
    samples_df = samples_df.selectExpr(
        "*", "if(id % 20 = 0, 9999, 1.5 * a - 0.25 * b) AS label"
    )
    train_linear_model(
        samples_df, {"a": 1.0, "b": 0.0, "silent": 7.0}, 0.5, str(tmp_path / "model")
    )
    assert load_linear_weights(spark, str(tmp_path / "model")) == pytest.approx(
        [1.5, -0.25, 7], abs=0.01
    )


def test_position_forecast(spark, any_tables, sample_tables):
    sql = f"""WITH {POINTS}
    SELECT a.position_id, b.position_id AS target_position_id, a.plane_id % 5 = 0 AS held_out,
           b.event_ms - a.event_ms AS horizon_ms, a.x, a.y, a.z, b.x AS x1, b.y AS y1, b.z AS z1
    FROM points a ASOF JOIN points b ON a.plane_id = b.plane_id AND a.event_ms + 5000 <= b.event_ms
    WHERE horizon_ms <= 10000"""
    join_keys = ["position_id", "target_position_id", "horizon_ms", "held_out"]
    joined_df = join_ground_truth(
        learned_position_forecast(spark, any_tables), sql, any_tables, join_keys
    )
    predicted = joined_df.filter(like="predicted").to_numpy()
    target = joined_df[["x1", "y1", "z1"]].to_numpy()
    assert np.isfinite(predicted).all()
    if any_tables == sample_tables:
        errors = np.linalg.norm(predicted - target, axis=1)[joined_df.held_out]
        displacements = np.linalg.norm(joined_df[["x", "y", "z"]] - target, axis=1)[
            joined_df.held_out
        ]
        assert np.median(errors) <= np.median(displacements) / 3


def test_velocity_imputation(spark, any_tables, sample_tables):
    sql = """SELECT position_id, plane_id, velocity,
        CASE WHEN velocity BETWEEN 0 AND 899 THEN if(position_id % 10 = 0, 'held_out', 'observed')
             ELSE 'repaired' END AS status
    FROM plane_positions WHERE plane_id IS NOT NULL AND event_ms IS NOT NULL
                           AND isfinite(x) AND isfinite(y) AND isfinite(z)"""
    result_df = learned_velocity_repair(spark, any_tables)
    joined_df = join_ground_truth(result_df, sql, any_tables, ["position_id", "status"])
    observed_df, held_out_df = (
        joined_df[joined_df.status == status] for status in ("observed", "held_out")
    )
    assert joined_df.filled_velocity.between(0, 899).all()
    assert (observed_df.filled_velocity == observed_df.velocity).all()
    if any_tables == sample_tables:
        plane_means = held_out_df.plane_id.map(
            observed_df.groupby("plane_id").velocity.mean()
        )
        median_error = (
            (held_out_df.filled_velocity - held_out_df.velocity).abs().median()
        )
        assert median_error <= (plane_means - held_out_df.velocity).abs().median() / 2


def test_held_out_velocities_do_not_leak_into_imputation(
    spark, awkward_tables, tmp_path
):
    rows = [
        (
            (*row[:6], 1.0, row[7])
            if row[0] % 10 == 0 and 0 <= (row[6] or -1) <= 899
            else row
        )
        for row in made_up.make_edge_case_rows()["plane_positions"]
    ]
    altered_df = learned_velocity_repair(
        spark, made_up.write_tables(tmp_path, plane_positions=rows)
    )
    assert_same_rows(altered_df, learned_velocity_repair(spark, awkward_tables))


def test_offline_geocoder(spark, any_tables, sample_tables):
    sql = """WITH calls AS (
        SELECT DISTINCT call_id, latitude, longitude, body,
               [floor(latitude), floor(longitude)] AS cell,
               CASE WHEN http_status BETWEEN 200 AND 299 AND body <> ''
                    THEN if(call_id % 5 = 0, 'held_out', 'train') ELSE 'failed' END AS status
        FROM geocode_calls WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    ),
    votes AS (
        SELECT cell, body AS commonest FROM calls WHERE status = 'train' GROUP BY cell, body
        QUALIFY row_number() OVER (PARTITION BY cell ORDER BY count(*) DESC, body) = 1
    )
    SELECT * FROM calls LEFT JOIN votes USING (cell)"""
    result_df = learned_offline_geocoder(spark, any_tables)
    joined_df = join_ground_truth(result_df, sql, any_tables, ["call_id", "status"])
    assert joined_df.predicted_address.isin(
        joined_df.body[joined_df.status == "train"]
    ).all()
    assert (
        joined_df.groupby(["latitude", "longitude"]).predicted_address.nunique() == 1
    ).all()
    if any_tables == sample_tables:
        held_out_df = joined_df[joined_df.status == "held_out"]
        assert sum(held_out_df.predicted_address == held_out_df.body) >= sum(
            held_out_df.commonest == held_out_df.body
        )


def classify_with_ground_truth(spark, tables_dir: str) -> pd.DataFrame:
    sql = f"""WITH {EVENTS}
    SELECT plane_id, count(*) AS events, plane_class,
           if(plane_class IS NULL, 'unlabelled', if(plane_id % 5 = 0, 'held_out', 'train'))
           AS status
    FROM events LEFT JOIN plane_labels USING (plane_id) GROUP BY ALL"""
    join_keys = ["plane_id", "events", "status"]
    return join_ground_truth(
        learned_plane_class(spark, tables_dir), sql, tables_dir, join_keys
    )


def test_every_plane_gets_a_class_from_the_training_set(spark, any_tables):
    joined_df = classify_with_ground_truth(spark, any_tables)
    assert joined_df.predicted_class.isin(
        joined_df.plane_class[joined_df.status == "train"]
    ).all()


def test_classifier_accuracy_on_held_out_planes(spark, tmp_path):
    rng = random.Random(4)
    class_profiles = dict(
        jet=(760, 0.11), turboprop=(480, 0.07), piston=(260, 0.03), rotor=(170, 0.01)
    )
    labels = [(plane_id, rng.choice(list(class_profiles))) for plane_id in range(500)]
    reports = []
    for plane_id, plane_class in labels:
        speed, altitude = (
            value * rng.uniform(0.8, 1.15) for value in class_profiles[plane_class]
        )
        reports += make_flight_reports(
            plane_id,
            (plane_id, 0),
            (plane_id, 0.01),
            altitude,
            [speed] * 8 + [9999.0, None],
        )
    tables = dict(
        plane_positions=made_up.make_archive_rows(reports), plane_labels=labels
    )
    held_out_df = classify_with_ground_truth(
        spark, made_up.write_tables(tmp_path, **tables)
    ).query("status == 'held_out'")
    assert (held_out_df.predicted_class == held_out_df.plane_class).mean() >= 0.9


def test_classifier_beats_majority_class_baseline_on_sample_data(spark, sample_tables):
    joined_df = classify_with_ground_truth(
        spark, str(Path(sample_tables).with_name("sf0.1"))
    )
    majority_class = joined_df.query("status == 'train'").plane_class.mode()[0]
    held_out_df = joined_df.query("status == 'held_out'")
    model_correct, baseline_correct = map(
        held_out_df.plane_class.eq, (held_out_df.predicted_class, majority_class)
    )
    assert (
        len(held_out_df) >= 100
        and model_correct.mean() >= baseline_correct.mean() + 0.2
    )


def test_imputed_velocities_are_independent_of_partitioning(
    spark, tight_spark, sample_tables
):
    default_result, small_task_result = (
        learned_velocity_repair(session, sample_tables).toArrow().sort_by("position_id")
        for session in (spark, tight_spark)
    )
    assert np.allclose(
        default_result["filled_velocity"],
        small_task_result["filled_velocity"],
        rtol=0,
        atol=1e-6,
    )


@pytest.mark.parametrize("planes", [50, 1000])
def test_imputation_partition_size_stays_bounded_as_fleet_grows(spark, planes):
    session = spark.newSession()
    session.conf.set("spark.skywake.task_rows", 500)
    reports_df = session.range(20 * planes).selectExpr(
        "id position_id",
        "id div 20 plane_id",
        "id % 20 event_ms",
        "0d x",
        "0d y",
        "0d z",
    )
    features_df = extract_imputation_features(reports_df.selectExpr("*", "1d observed"))
    partition_sizes = features_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 20 * planes and max(partition_sizes) <= 2 * 500


def test_reports_with_same_timestamp_aggregate_to_one_feature_row(either_spark):
    reports_df = either_spark.range(200).selectExpr(
        "id position_id",
        "1L plane_id",
        "if(id < 199, 0L, 1000L) event_ms",
        "0d x",
        "0d y",
        "0d z",
    )
    features_df = extract_imputation_features(
        reports_df.selectExpr("*", "double(nullif(position_id, 0)) observed")
    )
    expected = [(0, 99.5, True, 199.0), (1000, 199.0, False, 99.5)]
    assert_same_rows(
        features_df.select("event_ms", "label", "unfilled", "between"), expected
    )


def test_traffic_zones(spark, any_tables):
    zones = sorted(learned_traffic_zones(spark, any_tables).collect())
    positions = (
        run_sql(f"WITH {GEOLOCATED_EVENTS} SELECT x, y FROM mapped", any_tables)
        .to_pandas()
        .to_numpy()
    )
    centroids = [(zone.centre_x, zone.centre_y) for zone in zones]
    assert [zone.zone for zone in zones] == list(range(min(len(zones), 16)))
    assert centroids == sorted(centroids)
    assert sum(zone.events for zone in zones) == len(positions)
    if zones:
        squared_errors = ((positions[:, None] - centroids) ** 2).sum(axis=2)
        assignments = squared_errors.argmin(axis=1)
        assert [zone.events for zone in zones] == np.bincount(assignments).tolist()
        assert np.allclose(
            [z.squared_error for z in zones],
            np.bincount(assignments, squared_errors.min(1)),
        )
        assert (
            squared_errors.min(1).sum()
            <= 0.1 * ((positions - positions.mean(axis=0)) ** 2).sum()
        )


def test_identical_positions_form_one_zone(spark, tmp_path):
    stationary_rows = made_up.make_archive_rows(
        make_flight_reports(1, (1, 2), (1, 2), 0.0, [0.0] * 3)
    )
    zones_df = learned_traffic_zones(
        spark, made_up.write_tables(tmp_path, plane_positions=stationary_rows)
    )
    assert_same_rows(zones_df, [(0, 1.0, 2.0, 3, 0.0)])


def test_every_flight_gets_a_finite_anomaly_score(spark, any_tables):
    rows = learned_track_anomalies(spark, any_tables).collect()
    assert_same_rows([row[:3] for row in rows], run_sql(FLIGHTS_SQL, any_tables))
    assert np.isfinite([row.anomaly_score for row in rows]).all()


def test_injected_anomalies_score_highest(spark, tmp_path):
    rng = random.Random(6)
    reports = []
    for plane_id in range(80):
        speed = rng.uniform(500, 700)
        # Plane 0 reports noisy velocities; plane 1 is stationary but reports a cruising velocity.
        velocities = [
            speed + rng.uniform(-1, 1) * (3 if plane_id else 190) for _ in range(31)
        ]
        distance = 0 if plane_id == 1 else speed / 12_000
        reports += make_flight_reports(
            plane_id, (plane_id, 0), (plane_id, distance), speed / 7000, velocities
        )
    tables_dir = made_up.write_tables(
        tmp_path, plane_positions=made_up.make_archive_rows(reports)
    )
    top_anomalies = (
        learned_track_anomalies(spark, tables_dir).orderBy("anomaly_score").tail(2)
    )
    assert {r.plane_id: r.main_cause for r in top_anomalies} == {
        0: "velocity_spread",
        1: "speed_mismatch",
    }


def test_every_flight_gets_a_route(spark, any_tables):
    rows = learned_common_routes(spark, any_tables).collect()
    assert_same_rows([row[:3] for row in rows], run_sql(FLIGHTS_SQL, any_tables))
    route_by_flight = {
        row[:2]: (row.route_plane_id, row.route_start_ms) for row in rows
    }
    flight_counts = Counter(route_by_flight.values())
    assert all(
        route_by_flight[representative] == representative
        for representative in flight_counts
    )
    assert all(
        row.route_flights == flight_counts[route_by_flight[row[:2]]] for row in rows
    )


def test_recovers_synthetic_routes(spark, tmp_path):
    rng = np.random.default_rng(8)
    routes = [
        ((0, 0), (0.6, 0)),
        ((0.6, 0), (0, 0)),
        ((0, 0), (0, 0.6)),
        ((9, 9), (9.3, 9.4)),
    ]
    reports = []
    for plane_id in range(40):
        start, end = routes[plane_id % 4] + rng.normal(0, 0.015, (2, 2))
        reports += make_flight_reports(plane_id, start, end, 0.1, [800.0] * 270)[::10]
    tables_dir = made_up.write_tables(
        tmp_path, plane_positions=made_up.make_archive_rows(reports)
    )
    for row in learned_common_routes(spark, tables_dir).collect():
        assert (row.route_plane_id % 4, row.route_flights) == (row.plane_id % 4, 10)
        assert row.route_track[0] == pytest.approx(routes[row.plane_id % 4][0], abs=0.1)


def test_short_flights_from_same_origin_are_clustered_by_heading(spark, tmp_path):
    endpoints = [(0.01, 0), (-0.01, 0), (0, 0.01), (0.007, 0.007), (0, 0)]
    reports = [
        r
        for i in range(30)
        for r in make_flight_reports(i, (0, 0), endpoints[i % 5], 0.1, [700.0] * 6)
    ]
    tables_dir = made_up.write_tables(
        tmp_path, plane_positions=made_up.make_archive_rows(reports)
    )
    for row in learned_common_routes(spark, tables_dir).collect():
        assert (row.route_plane_id % 5, row.route_flights) == (row.plane_id % 5, 6)
