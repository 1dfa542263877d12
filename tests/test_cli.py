"""Tests for the CLI and SQL views."""

from datetime import date

import pytest

from runrate.catalog import JOBS, register_views
from runrate.cli import build_parser, main
from runrate.session import build_session
from tests.support import collect_sorted_rows, subscription, write_tables


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "extract", subscriptions=[subscription("A", "2024-01-15")]
    )


def test_help_lists_every_job_and_each_has_a_docstring():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_options_are_parsed_by_parameter_type():
    parse = build_parser().parse_args
    args = parse(
        "acv_band_movements in --edges-usd 1 2.5 --report-date 2024-02-29".split()
    )
    assert (args.edges_usd, args.report_date) == ([1, 2.5], date(2024, 2, 29))
    assert parse(["mrr_movements", "in", "--include-trailing"]).include_trailing


def test_publishing_job_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["stream_live_mrr", "in"])
    assert "required: --output-dir" in capsys.readouterr().err


def test_job_prints_result(spark, data_dir, capsys):
    main(["mrr_as_of_company", data_dir, "--as-of", "2024-01-15"])
    assert "|2024-01-15|1 " in capsys.readouterr().out


def test_session_tuning_does_not_override_explicit_config(spark):
    session = build_session()
    assert session.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    assert session.conf.get("spark.sql.files.openCostInBytes") == "1m"


def test_fail_if_exits_only_when_rows_match(spark, data_dir):
    main(["qa_bridge_guardrails", data_dir, "--fail-if", "NOT passed"])
    with pytest.raises(SystemExit, match="2 rows of qa_ref_integrity"):
        main(["qa_ref_integrity", data_dir, "--fail-if", "orphan_rows > 0"])


def test_export_does_not_overwrite_existing_directory(spark, data_dir, tmp_path):
    arguments = [
        "mrr_as_of_by_plan",
        data_dir,
        "--export",
        str(tmp_path / "out"),
        "--format=csv",
    ]
    main(arguments)
    exported = spark.read.csv(str(tmp_path / "out"), header=True)
    assert collect_sorted_rows(exported, "plan_id", "total_mrr_per_plan") == [
        ("team", "100.0")
    ]
    with pytest.raises(Exception, match="already exists"):
        main(arguments)


def test_tables_and_metrics_can_be_queried_in_sql(spark, data_dir):
    register_views(spark, data_dir, report_date=date(2024, 2, 29))
    query = (
        "SELECT ending_arr, current_month_nrr FROM arr_bridge NATURAL JOIN nrr_monthly"
    )
    assert collect_sorted_rows(spark.sql(query)) == [(1_200, 100), (1_200, None)]
    assert spark.table("subscriptions").count() == 1
