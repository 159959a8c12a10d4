"""Test models against brute-force references, on held-out data and on near-empty inputs."""

import hashlib
import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from rosterworks.crosscheck import SqlStatementRegistry
from rosterworks.models import forecast, hazard, pay, queries, risk, segments, themes
from rosterworks.operators.features import employment_spells
from rosterworks.schema import ROSTER_DATE
from tests.support import (
    employees,
    frame,
    record,
    collect_sorted_rows,
    run_sql,
    write_data_dir,
)


def table(statement_name: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(SqlStatementRegistry()[statement_name], data_dir)
    return pd.DataFrame(rows, columns=columns)


def is_held_out(empid: str) -> bool:
    return hashlib.md5(empid.strip(" ").encode()).hexdigest()[0] in "0123"


def spells(spark, records):
    return employment_spells(employees(spark, records), ROSTER_DATE)


def test_risk_model_auc_and_calibration_on_held_out_rows(spark, sample_dir):
    scored_df = queries.attrition_risk_model(spark, sample_dir)
    scores = scored_df.toPandas()
    assert (
        len(scores)
        == scores.empid.nunique()
        == len(table("flag_attrition", sample_dir))
    )
    assert scores.risk.between(0, 1).all() and scores.held_out.equals(
        scores.empid.map(is_held_out)
    )

    held_out = scores[scores.held_out]
    positive_scores, negative_scores = (
        held_out.risk[held_out.attrition_flag == label].values for label in (1, 0)
    )
    auc = (positive_scores[:, None] > negative_scores).mean()
    assert auc >= 0.68
    assert abs(held_out.risk.mean() - held_out.attrition_flag.mean()) <= 0.04
    assert risk.evaluate_risk_model(scored_df).first().area_under_roc == pytest.approx(
        auc, abs=0.001
    )


def test_risk_model_does_not_train_on_held_out_rows(spark, tmp_path):
    held_out_overrides = {
        "termd": 1,
        "managername": "Ira Voss",
        "position": None,
        "absences": 2**31 - 1,
    }
    records = [
        record(n, **(held_out_overrides if is_held_out(str(n)) else {}))
        for n in range(200)
    ]
    scores = queries.attrition_risk_model(
        spark, write_data_dir(tmp_path, records)
    ).toPandas()
    assert scores.risk.between(0, 0.1).all()
    assert scores.groupby("held_out").risk.nunique().tolist() == [1, 1]


def test_pay_gap_matches_ols_with_position_fixed_effects(spark, any_data_dir):
    rows = table("reported", any_data_dir)
    rows = rows[
        rows.salary.between(10_000, 1_000_000) & rows.tenure_years.between(0, 60)
    ]
    rating = rows.performance_category
    terms = [
        rows.gender == "Female",
        rows.tenure_years,
        rating == "High",
        rating == "Low",
    ]
    design_matrix = np.column_stack(
        [*terms, pd.get_dummies(rows.position, dummy_na=True)]
    ).astype(float)
    expected = np.linalg.lstsq(design_matrix, np.log(rows.salary.astype(float)))[0][:4]

    result = queries.adjusted_pay_gap(spark, any_data_dir).toPandas()
    assert result.term.tolist() == ["female", "tenure_years", "high", "low"]
    assert result.coefficient.values == pytest.approx(expected, abs=1e-10)
    assert result.pay_effect_pct.values == pytest.approx(
        100 * np.expm1(expected), abs=1e-8
    )
    assert set(result.employees) == {len(rows)}


@pytest.mark.parametrize(
    "confounded",
    [
        lambda n: {"position": "AB"[n % 2]},
        lambda n: {"performancescore": ["poor", "excel"][n % 5 > 1]},
    ],
    ids=["gender follows position", "nobody is rated medium"],
)
def test_pay_gap_is_null_when_terms_are_collinear(spark, confounded):
    def make_attributes(n: int) -> dict:
        return {
            "sex": "FM"[n % 2],
            "salary": str(40_000 + n**3),
            "dateofhire": f"1/1/{2000 + n % 7}",
            "performancescore": ["poor", "meets", "excel"][n % 3],
        }

    records = [record(n, **make_attributes(n) | confounded(n)) for n in range(40)]
    result = pay.adjusted_pay_gap(employees(spark, records))
    assert collect_sorted_rows(result.drop("term")) == [(None, None, 40)] * 4


def test_salary_imputation_accuracy_on_held_out_rows(spark, sample_dir):
    rows = queries.salary_imputation(spark, sample_dir).toPandas()
    assert len(rows) == len(table("flag_attrition", sample_dir))
    assert rows.estimated_salary.between(10_000, 1_000_000).all()
    eval_rows = rows[rows.held_out & rows.salary.notna()]
    assert (
        eval_rows.estimated_salary / eval_rows.salary.astype(float) - 1
    ).abs().median() <= 0.10


def test_imputation_ignores_held_out_salaries_and_falls_back_to_department(spark):
    def make_record(n: int) -> dict:
        department, salary = [("Lab", "90000"), ("Assembly", "30000")][n % 2]
        base_record = record(
            n, department=department, position=department, salary=salary
        )
        held_out_overrides = {"position": "New", "salary": "999999", "dateofhire": None}
        return base_record | held_out_overrides if is_held_out(str(n)) else base_record

    for row in pay.impute_salaries(
        employees(spark, map(make_record, range(200)))
    ).collect():
        assert row.estimated_salary == pytest.approx(
            [90_000, 30_000][int(row.empid) % 2], rel=0.01
        )


def test_segments_are_compact_and_stable(spark, any_data_dir):
    active_employees = (
        table("cleaned_values", any_data_dir)
        .query("not attrition_flag")
        .set_index("empid")
    )
    labels = (
        queries.employee_segments(spark, any_data_dir)
        .toPandas()
        .set_index("empid")
        .segment
    )
    assert sorted(labels.index) == sorted(active_employees.index) and set(labels) == {
        1,
        2,
        3,
        4,
        5,
    }

    points = active_employees.loc[labels.index, list(segments.SEGMENT_FEATURES)].astype(
        float
    )
    points = (points - points.mean()) / points.std()
    centroids = points.groupby(labels).mean().values
    distances = ((points.values[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels.values - 1]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.7 * (points.values**2).sum()


def test_segments_do_not_depend_on_row_order(spark):
    records = [
        record(n, absences=n % 17, engagementsurvey=str(n % 41 / 8)) for n in range(400)
    ]
    forward_df = segments.segment_employees(employees(spark, records))
    reversed_df = segments.segment_employees(
        employees(spark, records[::-1]).repartition(3)
    )
    assert collect_sorted_rows(forward_df) == collect_sorted_rows(reversed_df)


@pytest.mark.parametrize("profiles", [1, 3, 5])
def test_up_to_k_distinct_profiles_get_separate_segments(spark, profiles):
    absences = [0] * 50 + [1, 2, 3, 2**31 - 1][: profiles - 1]
    employees_df = employees(
        spark, [record(n, absences=days) for n, days in enumerate(absences)]
    )
    segment_ids = {
        row.segment for row in segments.segment_employees(employees_df).collect()
    }
    assert segment_ids == set(range(1, profiles + 1))


def assert_maximizes_cox_likelihood(result, rows: pd.DataFrame) -> None:
    """Assert that a further Newton step, computed from the full risk sets, is negligible."""
    fitted = result.toPandas()
    beta = fitted.coefficient.values
    x = rows[list(fitted.term)].astype(float).values
    gradient, information = -beta, np.eye(len(beta))
    event_indices = np.flatnonzero(rows.exit_date.notna())
    for event_index in event_indices:
        risk_set = x[rows.duration.values >= rows.duration.values[event_index]]
        weights = np.exp(risk_set @ beta - (risk_set @ beta).max())
        gradient = (
            gradient + x[event_index] - np.average(risk_set, axis=0, weights=weights)
        )
        information += np.cov(risk_set.T, aweights=weights, ddof=0)
    assert np.abs(np.linalg.solve(information, gradient)).max() < 1e-8
    assert fitted.hazard_ratio.values == pytest.approx(np.exp(beta))
    assert set(zip(fitted.spells, fitted.exits)) == {(len(rows), len(event_indices))}


def test_hazard_model_maximizes_likelihood(spark, any_data_dir):
    result = queries.exit_hazard_model(spark, any_data_dir)
    assert [row.term for row in result.collect()] == list(hazard.COVARIATES)
    assert_maximizes_cox_likelihood(result, table("spells", any_data_dir))


@pytest.mark.parametrize("junk", [99_999, -(2**31)])
def test_hazard_model_handles_outlier_absence_count(spark, tmp_path, junk):
    exit_dates = [f"1/{28 - n // 2}/2021" if n % 3 else None for n in range(50)]
    records = [
        record(n, absences=n % 10 + n // 10, dateoftermination=exit_dates[n])
        for n in range(50)
    ]
    outlier_record = record(
        "x", absences=junk, dateofhire="1/1/1990", dateoftermination="1/1/2024"
    )
    data_dir = write_data_dir(tmp_path, [*records, outlier_record])
    result = queries.exit_hazard_model(spark, data_dir)
    assert_maximizes_cox_likelihood(result, table("spells", data_dir))


def test_forecast_error_on_last_full_year(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    backtest = queries.exit_forecast(spark, data_dir).toPandas()
    rows = table("spells", data_dir)
    departments = set(rows.department[rows.date_of_hire < date(2024, 1, 1)])
    exit_dates = rows[rows.department.isin(departments)].exit_date.dropna()
    assert len(backtest) == 12 * len(departments)
    assert (
        backtest.actual_exits.sum() == (exit_dates >= date(2024, 1, 1)).sum() >= 2_000
    )
    assert backtest.forecast_exits.between(0, math.inf, inclusive="left").all()
    total_abs_error = (backtest.forecast_exits - backtest.actual_exits).abs().sum()
    assert total_abs_error <= 0.4 * backtest.actual_exits.sum()


def test_forecast_ignores_mass_exits_and_future_data(spark):
    def format_month_start(month: int) -> str:
        return f"{2015 + month // 12}-{month % 12 + 1}-1"

    def make_cohort(
        name: str, size: int, hire_month: int, exit_month: int
    ) -> list[dict]:
        dates = {
            "dateofhire": format_month_start(hire_month),
            "dateoftermination": format_month_start(exit_month),
        }
        return [record(f"{name}/{n}", **dates) for n in range(size)]

    def forecast_2020(records: list[dict]) -> list[float]:
        history_df = forecast.department_months(spells(spark, records), ROSTER_DATE)
        return [
            row[-1]
            for row in collect_sorted_rows(
                forecast.forecast_exits(history_df, date(2020, 1, 1))
            )
        ]

    baseline = [
        row
        for month in range(80)
        for row in make_cohort(str(month), 4, month, month + 12)
    ]
    site_closure = make_cohort("site", 300, 0, 50)
    future_hires = make_cohort("later", 200, 60, 62)
    assert forecast_2020(baseline) == pytest.approx([4] * 12)
    closure_forecast = forecast_2020(baseline + site_closure)
    assert len(closure_forecast) == 12 and all(
        0 < exits <= 4 for exits in closure_forecast
    )
    assert forecast_2020(baseline + site_closure + future_hires) == closure_forecast


# Synthetic exit reasons mapped to the theme a human annotator would assign.
REASONS = {
    "PAY TOO LOW": "Pay",
    "Famly care": "Family",
    "Siteclosed.": "Restructuring",
    "Missed shifts": "Attendance",
    "Goals missed": "Performance",
    "Told the lead that night shifts were too hard; badge returned.": "Working hours",
    "The family is moving inland, would come back.": "Location",
    "The bonus was cut.\nThe tasks were dull.\nNo training either.": "Career",
    "The bonus was cut.\nThe tasks were dull.": "Pay",
    "Nothing to add. " * 2_000 + "Retired.": "Retirement",
    "Won the lottery": themes.OTHER,
    "Lost contact": themes.OTHER,
    "Out of reach": themes.OTHER,
    "???": themes.OTHER,
    "Unknown": themes.NOT_STATED,
    "Not Terminated": themes.NOT_STATED,
}


def test_exit_reasons_map_to_expected_themes(spark):
    rows = [
        record(n, managername=str(n), termreason=reason, termd=1)
        for n, reason in enumerate(REASONS)
    ]
    active_employee = record("stayer", managername="0", termreason="Health")
    common_reasons = ["Family care", "Contract ran out", "Breach of rules"] * 50
    other_rows = [
        record(f"other {n}", termreason=reason, termd=1)
        for n, reason in enumerate(common_reasons)
    ]
    counts_df = themes.exit_reason_themes(
        employees(spark, [*rows, active_employee, *other_rows])
    )
    manager_themes = collect_sorted_rows(
        counts_df.where("breakdown = 'manager' AND member RLIKE '[0-9]'"),
        "member",
        "theme",
    )
    assert manager_themes == sorted(
        (str(n), theme) for n, theme in enumerate(REASONS.values())
    )


def test_themes_match_human_labels_on_held_out_notes(spark, data_root):
    accuracy = queries.exit_theme_accuracy(spark, str(data_root / "sf0.1")).toPandas()
    assert set(accuracy.coded_theme) == set(themes.SEED_KEYWORDS)
    assert (
        accuracy.agreed.sum() >= 0.9 * accuracy.notes.sum()
        and accuracy.agreed_pct.min() >= 80
    )


def test_labelled_notes_extend_vocabulary_and_override_seed_keywords(spark):
    labelled_notes = [
        ("Joined the fleet", "Service"),
        ("Called up by the fleet", "Service"),
    ] * 2
    labelled_notes += [("Bus driver now", "Other job")] * 3 + [
        ("The end", None),
        (None, "Pay"),
    ]
    model = themes.ThemeModel(
        spark, frame(spark, labelled_notes, "note_text string, coded_theme string")
    )
    classified_df = model.add_theme(
        frame(spark, [(None,), ("bus",), ("fleet",)], "why string"), "why"
    )
    assert collect_sorted_rows(classified_df) == [
        (None, themes.OTHER),
        ("bus", "Other job"),
        ("fleet", "Service"),
    ]


@pytest.mark.parametrize(
    "module, query",
    [(risk, queries.attrition_risk_model), (segments, queries.employee_segments)],
)
def test_fit_raises_when_not_converged(spark, sample_dir, monkeypatch, module, query):
    monkeypatch.setattr(module, "MAX_PASSES", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        query(spark, sample_dir)


def test_themes_count_each_leaver_once_with_few_unclassified(spark, sample_dir):
    counts = queries.exit_reason_themes(spark, sample_dir).toPandas()
    n_leavers = table("flag_attrition", sample_dir).attrition_flag.sum()
    assert set(counts.groupby("breakdown").leavers.sum()) == {n_leavers}
    overall_shares = counts[counts.breakdown == "all"].set_index("theme").share_pct
    assert overall_shares.get(themes.OTHER, 0) < 1


@pytest.mark.parametrize("size", [0, 1])
def test_models_handle_empty_and_single_row_inputs(spark, tmp_path, size):
    null_record = {**dict.fromkeys(record(0)), "empid": "1"}
    data_dir = write_data_dir(tmp_path, [null_record] * size)
    scorers = (
        queries.attrition_risk_model,
        queries.salary_imputation,
        queries.employee_segments,
    )
    for model in scorers:
        rows = model(spark, data_dir).collect()
        assert len(rows) == size and all(math.isfinite(row[-1]) for row in rows)
    assert (
        collect_sorted_rows(queries.exit_hazard_model(spark, data_dir), "hazard_ratio")
        == [(1.0,)] * 5
    )
    assert (
        collect_sorted_rows(queries.adjusted_pay_gap(spark, data_dir), "coefficient")
        == [(None,)] * 4
    )
    assert queries.exit_forecast(spark, data_dir).isEmpty()
