from __future__ import annotations

import pytest
from support import assert_same, duck, scale_dir

from tessera.plans import employees as emp


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_etl_matches_reference_sql(spark, folder):
    root = scale_dir(folder)
    assert_same(emp.employee_etl_query(spark, root), duck(root), emp.EMPLOYEE_ETL_SQL)
    assert_same(emp.employee_report_summary_query(spark, root), duck(root), emp.EMPLOYEE_REPORT_SUMMARY_SQL)


def test_sample_floors_give_known_mean(spark, tmp_path):
    # Made-up staff rows: eight people on floors 1..4, one without a second name.
    rows = [(i, f"p{i}", None if i == 3 else f"s{i}", f) for i, f in enumerate([1, 1, 2, 2, 3, 3, 4, 4], 1)]
    df = spark.createDataFrame(rows, "id long, first_name string, second_name string, floor long")
    report = emp.run_employee_etl(spark, df, str(tmp_path / "csv"), str(tmp_path / "pq"))
    got = {r.id: (r.name, r.steps_to_desk) for r in report.collect()}
    assert got[1] == ("p1 s1", 21) and got[3] == (None, 42) and got[8] == ("p8 s8", 84)
    summary = emp.report_summary(report).first()
    assert (summary.column_count, summary.row_count, summary.mean_steps) == (3, 8, 52.5)
    csv_files = [p for p in (tmp_path / "csv").iterdir() if p.name.endswith(".csv")]
    assert len(csv_files) == 1
    lines = csv_files[0].read_text(encoding="utf-8").splitlines()
    assert lines[0] == "id,name,steps_to_desk" and lines[1] == "1,p1 s1,21" and len(lines) == 9


def test_config_file_is_read(tmp_path):
    cfg = tmp_path / "conf.json"
    cfg.write_text('{"steps_per_floor": 7}', encoding="utf-8")
    assert emp.load_config(str(cfg)) == {"steps_per_floor": 7}
    assert emp.load_config()["steps_per_floor"] == 21


def test_sql_and_dataframe_forms_agree(spark):
    df = spark.read.parquet(f"{scale_dir('odd')}/employees.parquet")
    a = sorted(tuple(r) for r in emp.employee_steps(df, 21).collect())
    b = sorted(tuple(r) for r in emp.employee_steps_sql(spark, df, 21).collect())
    assert a == b and len(a) == df.count()


def test_inputs_from_rows_pandas_and_rdd_agree(spark):
    # Made-up staff rows, given as tuples, Row objects, a pandas frame and an RDD; one has no second name.
    import pandas as pd
    from pyspark.sql import Row

    schema = "id long, first_name string, second_name string, floor long"
    rows = [(1, "Ann", "Lee", 2), (2, "Bo", None, 5), (3, "Cy", "Ng", 0)]
    frames = [
        spark.createDataFrame(rows, schema),
        spark.createDataFrame([Row(id=i, first_name=a, second_name=b, floor=f) for i, a, b, f in rows], schema),
        spark.createDataFrame(pd.DataFrame(rows, columns=["id", "first_name", "second_name", "floor"]), schema),
        spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema),
    ]
    expected = [(1, "Ann Lee", 42), (2, None, 105), (3, "Cy Ng", 0)]
    for df in frames:
        assert sorted(tuple(r) for r in emp.employee_steps(df, 21).collect()) == expected
    frames[0].createOrReplaceTempView("staff")
    by_name = emp.employee_steps_sql(spark, spark.table("staff"), 21)
    assert sorted(tuple(r) for r in by_name.collect()) == expected


def test_records_are_typed_and_bad_ones_keep_their_text(spark, tmp_path):
    # Made-up staff records for the test, most of them malformed.
    good = {
        "1|Ann|Lee|2": (1, "Ann", "Lee", 2), "-2| Bo ||": (-2, " Bo ", None, None), "3|O'Neil|a\nb|007": (3, "O'Neil", "a\nb", 7),
        "9223372036854775807|x|y|-1": (9223372036854775807, "x", "y", -1),
    }
    bad = [
        "", "|||", "1|Ann|Lee", "1|Ann|Lee|2|", "x|Ann|Lee|2", "1||Lee|2", "1|Ann|Lee|3F", "9223372036854775808|a|b|1",
        "1\n|a|b|1", " 1|a|b|1", "1|a|b|1.5", "+1|a|b|1", "1|a|b|99999999999999999999", "١|a|b|1", None,
    ]
    records = spark.createDataFrame([(text,) for text in [*good, *bad]], "record string")
    table = emp.load_employee_records(records, str(tmp_path / "table"), str(tmp_path / "rejects"))
    assert sorted(tuple(r) for r in table.collect()) == sorted(good.values())
    rejected = [r.record for r in spark.read.parquet(str(tmp_path / "rejects")).collect()]
    assert sorted(rejected, key=str) == sorted(bad, key=str)
