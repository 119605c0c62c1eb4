"""Single-pass parsing and key lookup produce the same rows and rejects as separate passes."""

from dataclasses import replace

import pytest

from skyledger.operators.ordered import number_sorted
from skyledger.plans import cleaning, lines
from skyledger.queries.defaults import RULES
from skyledger.sources.warehouse import Warehouse
from tests.support.tables import assert_same_rows


def get_optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("mode", ["FALLBACK", "NO_CODEGEN"])
def test_excluded_rows_leave_no_gaps_in_row_numbers(spark, configure, mode):
    configure(
        {
            "spark.sql.codegen.factoryMode": mode,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(900).selectExpr("899 - id AS n").orderBy("n")
    numbered = number_sorted(df, start=5, counted="n % 3 = 0 AND n >= 450")
    expected = {
        n: 5 + (n - 450) // 3 if n % 3 == 0 and n >= 450 else None for n in range(900)
    }
    assert (dict(numbered.rows.collect()), numbered.count) == (expected, 150)


def test_lines_are_parsed_once(spark, awkward_dir):
    files_df = lines.filter_csv_files(
        Warehouse(spark, awkward_dir).input("landing_files")
    )
    staged_df, rejected_df = lines.stage_with_rejects(files_df)
    assert_same_rows(staged_df, lines.build_staging_rows(files_df).rows)
    assert_same_rows(rejected_df, lines.rejected_lines(lines.parse_lines(files_df)))
    assert "split" not in get_optimized_plan(staged_df) + get_optimized_plan(
        rejected_df
    )


@pytest.mark.parametrize("rules", [RULES, replace(RULES, close_wind_gaps=True)])
def test_keys_are_looked_up_once(spark, awkward_dir, rules):
    warehouse = Warehouse(spark, awkward_dir)
    args = warehouse.staging.read(), warehouse.dimensions(), rules
    cleaned_df, rejected_df = cleaning.clean_with_rejects(*args)
    assert_same_rows(cleaned_df, cleaning.clean(*args))
    assert_same_rows(rejected_df, cleaning.rejected_rows(*args))
    assert {row.reason.partition("_")[0] for row in rejected_df.collect()} == {
        "missing",
        "unresolved",
    }
    assert "Join" not in get_optimized_plan(cleaned_df) + get_optimized_plan(
        rejected_df
    )
