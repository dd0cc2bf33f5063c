"""End-to-end warehouse tests: building from files, resuming after a failure, and running the CLI."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallymart.cli import main
from tallymart.operators.postal import PostalLookup
from tallymart.plans.mart import MART_TABLES
from tallymart.plans.progress import BuildLog
from tallymart.plans.warehouse import Warehouse
from tallymart.queries.catalog import discover_queries
from tallymart.queries.loading import raw_goals_load, raw_sales_load
from tallymart.queries.star import warehouse_from_files
from tallymart.queries.star_sql import MART_BUILD
from tests.support.compare import (
    assert_same_table,
    data_files,
    collect_sorted_rows,
    run_sql,
)
from tests.support.postal import FakePostalService
from tests.support.stops import StagedCrash
from tests.support.workbooks import HEADERS, build_workbook


@pytest.fixture
def landing(tmp_path_factory) -> tuple[str, str]:
    sales_dir = tmp_path_factory.mktemp("sales")
    goals_dir = tmp_path_factory.mktemp("goals")
    rows = [
        [
            customer,
            1310100,
            date(2024, 5, 1),
            7,
            "can",
            350,
            True,
            1,
            "A",
            100 * customer,
        ]
        for customer in (1, 3)
    ]
    (sales_dir / "may.xlsx").write_bytes(build_workbook([HEADERS, *rows]))
    (goals_dir / "goals.csv").write_text("Marca;Meta;Ano\nA;1000;2024\n")
    return str(sales_dir), str(goals_dir)


def test_tables_built_from_the_sample_files_have_the_expected_totals(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    sales = (
        raw_sales_load(spark, data_dir)
        .withColumn("loaded_at", F.localtimestamp())
        .toArrow()
    )
    expected_sql = f"""
        SELECT 'mart' AS layer, * FROM ({MART_BUILD})
        UNION ALL SELECT 'raw', 'goals', count(*), NULL FROM staged_goals
        UNION ALL SELECT 'raw', 'sales', count(*), sum(amount) FROM staged_sales
        UNION ALL SELECT 'clean', 'sales_flat', count(*), sum(amount) FROM staged_sales"""
    expected_totals = run_sql(
        expected_sql,
        data_dir,
        staged_sales=sales,
        staged_goals=raw_goals_load(spark, data_dir).toArrow(),
    )
    assert_same_table(warehouse_from_files(spark, data_dir).toArrow(), expected_totals)


def test_resumed_build_skips_completed_tables_and_matches_full_rebuild(
    spark, layer, landing, tmp_path
):
    fake_postal = FakePostalService(tmp_path)
    warehouse = Warehouse.at(spark, layer.location, layer.database)

    def fail_on_fact_sales(table):
        if table.name == "fact_sales":
            raise StagedCrash

    def collect_mart_rows():
        return {
            name: collect_sorted_rows(warehouse.mart.table(name).read())
            for name in MART_TABLES
        }

    with pytest.raises(StagedCrash):
        warehouse.build(
            *landing,
            PostalLookup(fake_postal.service),
            BuildLog(warehouse.mart, "nightly", fail_on_fact_sales),
        )
    rewritten_prefixes = ("mart/fact_", "clean/rejected_goals")
    completed_files = {
        path: mtime
        for path, mtime in data_files(layer.location).items()
        if not path.startswith(rewritten_prefixes)
    }
    warehouse.build(
        *landing, PostalLookup(fake_postal.service), BuildLog(warehouse.mart, "nightly")
    )
    assert completed_files.items() < data_files(layer.location).items()
    assert fake_postal.codes() == ["01310100"]

    resumed_rows = collect_mart_rows()
    warehouse.build(*landing, PostalLookup(fake_postal.service))
    assert collect_mart_rows() == resumed_rows
    assert [row[-1] for row in resumed_rows["fact_goal_allocation"]] == [250, 750]


def test_cli_builds_layer_by_layer_without_a_shared_catalog(
    layer, landing, data_root, capsys
):
    args_by_layer = {
        "raw": ["--sales", landing[0], "--goals", landing[1]],
        "clean": ["--postal-replies", f"{data_root}/sf0.001/postal_replies.parquet"],
        "mart": [],
    }
    for layer_name, layer_args in args_by_layer.items():
        main(
            [
                "build",
                layer.location,
                "--name",
                f"{layer.database}_{layer_name}",
                "--format",
                "orc",
                "--layers",
                layer_name,
                *layer_args,
            ]
        )
    assert "|mart |fact_goal_allocation  |2        |1000.0|" in capsys.readouterr().out


def test_cli_lists_and_runs_queries(spark, data_root, tmp_path, capsys):
    main(["list"])
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_queries())
    main(
        [
            "query",
            "customers_per_year",
            f"{data_root}/sf0.001",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == ["year", "customers"]


def test_cli_reports_missing_build_arguments(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["build", str(tmp_path)])
    assert "needs --sales and --goals" in capsys.readouterr().err
