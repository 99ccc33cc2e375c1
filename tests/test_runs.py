"""Tests for end-to-end runs, jobs that read stored tables, and the CLI."""

import csv
from pathlib import Path

import pytest

from tests.odd_shop import odd_tables
from tests.support import (
    SMALL_MODEL_SETTINGS,
    assert_same_rows,
    create_input_df,
    make_invoice_line,
    run_reference_sql,
    write_table,
)
from tillwise import cli
from tillwise.catalog import get_retail_jobs
from tillwise.operators import model_evaluation
from tillwise.operators.classifiers import FOREST
from tillwise.plans.recommending.jobs import (
    hybrid_recommendations,
    recommend_from_stored_tables,
)
from tillwise.plans.reporting.jobs import dashboard_from_stored_tables
from tillwise.plans.runs.jobs import full_analytics_run, walkthrough_run_summary
from tillwise.sources import files
from tillwise.sources.schemas import SchemaError
from tillwise.sources.store import MissingOutputError, Store

IMPORTANCE_REPORTS = (
    "best_model/forest_impurity_importance",
    "best_model/permutation_importance",
)


@pytest.fixture(scope="module")
def finished_run(spark, odd_shop, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("run")
    return output_dir, dict(
        full_analytics_run(
            spark, odd_shop, str(output_dir), SMALL_MODEL_SETTINGS
        ).collect()
    )


def read_report(output_dir, name):
    part_files = sorted((output_dir / "reports" / name).glob("*.csv"))
    return [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text(encoding="utf-8").splitlines())
    ]


def assert_routing_matches_predictions(recommendations_df, data_dir):
    """Assert that the recommendations match the reference routing SQL run on the model's predictions."""
    predictions = [
        {
            "guess_id": n,
            "model": "crm_rules",
            "customer_id": row.customer_id,
            "predicted": row.is_repeat_predicted,
        }
        for n, row in enumerate(recommendations_df.collect())
    ]
    write_table(data_dir, "repeat_guesses", predictions)
    write_table(data_dir, "rec_requests", odd_tables()["rec_requests"])
    write_table(data_dir, "invoice_lines", odd_tables()["invoice_lines"])
    assert_same_rows(
        recommendations_df.toArrow(), run_reference_sql("hybrid_routing", data_dir)
    )


def test_reports_are_csv_with_a_header(finished_run):
    output_dir, row_counts = finished_run
    assert (
        len(read_report(output_dir, "monthly_revenue")) == row_counts["monthly_revenue"]
    )
    assert (
        len(read_report(output_dir, "association_rules"))
        == row_counts["association_rules"]
    )
    assert " France" in [
        row["country"] for row in read_report(output_dir, "top_countries_revenue")
    ]
    assert [
        int(row["customer_id"])
        for row in read_report(output_dir, "hybrid_recommendations_sample")
    ] == [-3, 0, 1, 2, 3]
    assert len(read_report(output_dir, "model_confusion_matrices")) == 6
    assert len(read_report(output_dir, "model_classification_reports")) == 15
    lifts = [
        float(row["lift"]) for row in read_report(output_dir, "recommender_evaluation")
    ]
    assert lifts and lifts == [round(lift, 4) for lift in lifts]


def test_run_multiplies_matrix_once_and_removes_stale_outputs(
    spark, odd_shop, empty_shop, tmp_path, monkeypatch, caplog, written_plans
):
    store = Store(spark, tmp_path)
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not the run's")
    with monkeypatch.context() as patch:
        patch.setattr(model_evaluation, "MODEL_NAMES", (FOREST,))
        full_analytics_run(spark, odd_shop, store.folder, SMALL_MODEL_SETTINGS)
    assert all(
        store.has(name) and read_report(tmp_path, Path(name).name)
        for name in IMPORTANCE_REPORTS
    )
    assert sum("FlatMapGroupsInArrow" in plan for plan in written_plans.values()) == 1
    remaining_scratch_paths = [
        path
        for path in written_plans
        if files.exists(spark, path) and store.folder not in path
    ]
    assert remaining_scratch_paths == list(written_plans)[-1:]

    row_counts = dict(
        full_analytics_run(
            spark, empty_shop, store.folder, SMALL_MODEL_SETTINGS
        ).collect()
    )
    assert len(row_counts) == 12
    assert {name for name in row_counts if row_counts[name]} == {
        "train_repeat_buyer_models",
        "critical_evaluation",
    }
    assert not any(
        store.has(name) or read_report(tmp_path, Path(name).name)
        for name in IMPORTANCE_REPORTS
    )
    assert unrelated_file.exists()
    assert "no test customers" in caplog.text


def test_invalid_schema_fails_before_writing_output(spark, tmp_path):
    create_input_df(spark, "invoice_lines", [make_invoice_line()]).drop(
        "customer_id"
    ).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    with pytest.raises(SchemaError, match="customer_id"):
        full_analytics_run(spark, str(tmp_path), str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_clean_transactions_preserves_data_when_input_and_output_paths_match(
    spark, odd_shop, tmp_path
):
    get_retail_jobs()["clean_transactions"](spark, odd_shop, str(tmp_path))
    rerun_df = get_retail_jobs()["clean_transactions"](
        spark, f"{tmp_path}/./clean_transactions/", tmp_path.as_uri()
    )
    assert_same_rows(
        rerun_df.toArrow(), run_reference_sql("clean_transactions", odd_shop)
    )


@pytest.mark.parametrize(
    "job", [recommend_from_stored_tables, dashboard_from_stored_tables]
)
def test_downstream_jobs_raise_on_missing_upstream_output(spark, tmp_path, job):
    with pytest.raises(MissingOutputError, match=tmp_path.name):
        job(spark, str(tmp_path))


def test_cli_passes_options_and_writes_result(spark, odd_shop, tmp_path, capsys):
    assert (
        cli.main(
            [
                "popularity_global",
                "--data-dir",
                odd_shop,
                "--output-dir",
                str(tmp_path),
                "--top-n",
                "3",
            ]
        )
        == 0
    )
    assert Store(spark, tmp_path).read("popularity_global").count() == 3
    assert "rec_rank" in capsys.readouterr().out


def test_cli_passes_model_settings(spark, odd_shop, tmp_path):
    job_name = "decision_tree_repeat_model"
    assert (
        cli.main(
            [
                job_name,
                "--data-dir",
                odd_shop,
                "--output-dir",
                str(tmp_path),
                "--tree-depth",
                "1",
            ]
        )
        == 0
    )
    assert (
        Store(spark, tmp_path).read(job_name).select("probability").distinct().count()
        == 2
    )


def test_cli_reports_missing_model(spark, tmp_path, capsys):
    assert (
        cli.main(["recommend_from_stored_tables", "--output-dir", str(tmp_path)]) == 1
    )
    assert "train the models first" in capsys.readouterr().err


def test_cli_reports_missing_table(spark, tmp_path, capsys):
    assert cli.main(["monthly_revenue", "--data-dir", str(tmp_path)]) == 1
    assert "invoice_lines.parquet does not exist" in capsys.readouterr().err


def test_cli_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(job_name in help_text for job_name in get_retail_jobs())
