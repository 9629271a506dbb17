"""Tests that curve fitting, approximate aggregation and ML jobs stay within their error bounds."""

from statistics import fmean, median

import numpy as np
import pytest

from siltworks.plans.columns.fitting import fit_consolidation_coefficient
from siltworks.plans.models.crash_risk import crash_risk_model, predict_crash_risk
from siltworks.plans.models.features import spec_features
from siltworks.plans.models.surrogate import (
    consolidation_surrogate,
    predict_remaining_pressure,
)
from siltworks.plans.particles.pressures import approx_contour_levels
from siltworks.plans.particles.states import approx_archive_census
from siltworks.sinks.output import Output
from siltworks.sources.archive import Archive
from tests.support import plain
from tests.support.archives import at, read_rows
from tests.support.comparison import assert_same_rows, collect_rows


def fit_error(points, coefficient):
    times, depths, pressure_ratios = np.array(points).T
    odd = np.arange(1, 50, 2)
    terms = np.cos(np.outer(depths, odd) * np.pi / 2) * np.exp(
        -np.outer(coefficient * times, (odd * np.pi) ** 2) / 4
    )
    return np.sqrt(
        np.mean(
            (pressure_ratios - terms @ (4 / np.pi * (-1.0) ** (odd // 2) / odd)) ** 2
        )
    )


def make_specs_df(spark, tag, values):
    documents = [
        (index, f"<problem_spec><{tag}>{value}</{tag}></problem_spec>".encode())
        for index, value in enumerate(values)
    ]
    return spark.createDataFrame(documents, "spec_id bigint, xml_bytes binary")


def test_fit_is_at_least_as_accurate_as_grid_search(spark, archive):
    fits = {
        row.run_id: row
        for row in fit_consolidation_coefficient(spark, archive).collect()
    }
    for run in plain.runs(archive).values():
        if run.setup == "column" and (
            points := plain.plausible_column_points(archive, run.run_id)
        ):
            fit = fits.pop(run.run_id)
            candidates = np.clip(
                [
                    *np.geomspace(0.05, 20, 120),
                    fit.coefficient * 0.9999,
                    fit.coefficient * 1.0001,
                ],
                0.05,
                20,
            )
            assert fit.n_points == len(points) and 0.05 <= fit.coefficient <= 20
            assert fit.rmse == pytest.approx(
                fit_error(points, fit.coefficient), rel=1e-9
            )
            assert (
                fit.rmse
                <= min(fit_error(points, candidate) for candidate in candidates) + 1e-12
            )
    assert not fits


def test_fit_recovers_coefficient_from_noiseless_data(spark, make_archive):
    true_coeffs = {1: 0.05, 2: 0.37, 3: 11.0, 4: 50.0}
    keys = [
        (run_id, time, 0, 0, index)
        for run_id in true_coeffs
        for time in (0.002, 0.03, 0.4)
        for index in range(8)
    ]
    archive = make_archive(
        runs=[(run_id, "/f", "a.uda", "column") for run_id in true_coeffs],
        positions=[(*key, 0.0, key[4] / 8 - 1, 0.0) for key in keys],
        pressures=[
            (*key, -1e4 * plain.consolidation(true_coeffs[key[0]] * key[1], key[4] / 8))
            for key in keys
        ],
    )
    fits_df = fit_consolidation_coefficient(spark, archive).select(
        "run_id", "coefficient"
    )
    assert_same_rows(
        fits_df,
        [
            (run_id, min(coefficient, 20.0))
            for run_id, coefficient in true_coeffs.items()
        ],
    )


def test_contour_level_rank_error_is_within_one_percent(spark, archive):
    levels_by_run = plain.group_by(
        sorted(collect_rows(approx_contour_levels(spark, archive))), lambda row: row[0]
    )
    for run_id, rows in plain.by_run(archive, "pressures").items():
        values = np.array(
            [row.pore_pressure for row in rows if plain.all_finite(row.pore_pressure)]
        )
        run_levels = levels_by_run.pop(run_id, [])
        assert [row[1:3] for row in run_levels] == [
            (level, len(values)) for level in range(1, 7) if len(values)
        ]
        assert [row[3] for row in run_levels] == sorted(row[3] for row in run_levels)
        for _, level, count, value in run_levels:
            assert (values < value).sum() <= (level / 7 + 0.01) * count + 1
            assert (values <= value).sum() >= (level / 7 - 0.01) * count - 1
    assert not levels_by_run


def test_approx_distinct_counts_are_within_five_percent(spark, archive):
    runs = plain.runs(archive)
    rows = [row for row in read_rows(archive, "positions") if row.run_id in runs]
    rows_by_scope = plain.group_by(
        rows, lambda row: ("folder", runs[row.run_id].folder)
    ) | {("all", ""): rows}
    for scope, folder, n_rows, n_particles, n_states in approx_archive_census(
        spark, archive
    ).collect():
        group = rows_by_scope.pop((scope, folder))
        assert n_rows == len(group)
        assert n_particles == pytest.approx(
            len({(row.run_id, row.particle_id) for row in group}), rel=0.05
        )
        assert n_states == pytest.approx(
            len({(row.run_id, row.sim_time, row.particle_id) for row in group}),
            rel=0.05,
        )
    assert not rows_by_scope


def test_surrogate_scores_every_held_out_snapshot(spark, archive):
    expected = []
    for run in plain.runs(archive).values():
        if run.setup == "column" and run.root and run.run_id % 5 == 0:
            rows = [
                row
                for row in plain.by_run(archive, "pressures")[run.run_id]
                if row.sim_time > 0 and plain.all_finite(row.pore_pressure)
            ]
            for time, snapshot in plain.group_by(
                rows, lambda row: row.sim_time
            ).items():
                expected.append(
                    (
                        run.run_id,
                        time,
                        median(row.pore_pressure / -1e4 for row in snapshot),
                    )
                )
    predictions = collect_rows(consolidation_surrogate(spark, archive))
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(plain.all_finite(row[3]) for row in predictions)


def test_surrogate_beats_constant_baseline_fivefold_and_can_be_reloaded(
    spark, sample_archives, out_dir
):
    predictions = consolidation_surrogate(
        spark, str(sample_archives / "sf0.1"), out_dir
    ).collect()
    baseline = median(row.actual for row in predictions)
    baseline_mae = fmean(abs(row.actual - baseline) for row in predictions)
    assert (
        fmean(abs(row.actual - row.predicted) for row in predictions) < baseline_mae / 5
    )

    specs_df = make_specs_df(spark, "permeability", [2e-4, 5e-3])
    low_perm, high_perm = (
        predict_remaining_pressure(specs_df, [0.2], Output(spark, out_dir))
        .orderBy("spec_id")
        .collect()
    )
    assert low_perm.predicted > 0.8 and high_perm.predicted < 0.2


def test_surrogate_predicts_null_without_training_runs(spark, make_archive):
    archive = make_archive(
        runs=[(5, "/f", "a.uda", "column", 1)],
        specs=[(1, "/f", "a.ups", at(), b"<problem_spec/>")],
        pressures=[(5, 0.1, 0, 0, 1, -2500.0)],
    )
    assert_same_rows(consolidation_surrogate(spark, archive), [(5, 0.1, 0.25, None)])
    make_archive(
        runs=[(6, "/f", "b.uda", "column", 1)], pressures=[(6, 0.1, 0, 0, 1, -5000.0)]
    )
    assert_same_rows(consolidation_surrogate(spark, archive), [(5, 0.1, 0.25, 0.5)])


def test_crash_labels_and_splits(spark, archive):
    expected = []
    for spec in plain.input_files(archive):
        spec_runs = [
            run for run in plain.runs(archive).values() if run.spec_id == spec.spec_id
        ]
        messages = [
            line.message or ""
            for run in spec_runs
            for line in plain.by_run(archive, "log_lines")[run.run_id]
        ]
        crashed = any(message.startswith("FATAL") for message in messages) or (
            False if "Run complete" in messages else None
        )
        if spec.root:
            expected.append(
                (
                    spec.spec_id,
                    crashed,
                    (
                        "unlabelled"
                        if crashed is None
                        else "train" if spec.spec_id % 5 else "test"
                    ),
                )
            )
    predictions = collect_rows(crash_risk_model(spark, archive))
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(0 <= row[3] <= 1 for row in predictions)


def test_crash_risk_model_meets_holdout_auc_threshold_and_can_be_reloaded(
    spark, sample_archives, out_dir
):
    data_dir = str(sample_archives / "sf0.1")
    scored_df = crash_risk_model(spark, data_dir, out_dir)
    by_label = plain.group_by(
        scored_df.filter("split = 'test'").collect(), lambda row: row.crashed
    )
    assert (
        fmean(
            (pos.risk > neg.risk) + (pos.risk == neg.risk) / 2
            for pos in by_label[True]
            for neg in by_label[False]
        )
        > 0.8
    )

    rescored_df = predict_crash_risk(
        Archive(spark, data_dir).table("specs").join(scored_df, "spec_id", "semi"),
        Output(spark, out_dir),
    )
    assert_same_rows(rescored_df, collect_rows(scored_df.select("spec_id", "risk")))


@pytest.mark.parametrize(
    ("ending", "low", "high"),
    [(None, 0.49, 0.51), ("Run complete", 0.01, 0.4), ("FATAL made up", 0.6, 0.99)],
)
def test_crash_risk_with_single_class_or_no_labels(
    spark, make_archive, ending, low, high
):
    archive = make_archive(
        specs=[(n, "/f", "a.ups", at(), b"<problem_spec/>") for n in (1, 2, 3)],
        runs=[(n, "/f", "a.uda", "beam", n) for n in (1, 2, 3)],
        log_lines=[(n, 1, at(), ending) for n in (1, 2, 3)],
    )
    assert [
        low < row.risk < high for row in crash_risk_model(spark, archive).collect()
    ] == [True] * 3


def test_features_are_finite_and_strictly_increasing_for_extreme_settings(spark):
    spec = "<a><load_curve><load>{0}</load></load_curve><bulk_modulus>{0}</bulk_modulus><delt_max>{0}</delt_max></a>"
    values = ["1e-320", "1e6", "5e6", "1e20", "1.7e308"]
    specs = [
        (spec_id, spec.format(value).encode()) for spec_id, value in enumerate(values)
    ]
    features = sorted(
        spec_features(
            spark.createDataFrame(specs, "spec_id bigint, xml_bytes binary")
        ).collect()
    )
    assert np.isfinite(features).all() and features[2].load_share == 500
    for name in "log_load", "log_coefficient", "log_step", "log_courant":
        assert np.all(np.diff([row[name] for row in features]) > 0)
