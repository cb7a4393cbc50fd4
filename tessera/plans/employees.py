"""Employee desk-steps ETL: extract the staff table, compute full names and steps to desk, load a report.

The factor (steps per floor) comes from the job's configuration file; the default file ships with the package.
The transform is a projection, so it runs in the scan stage with no shuffle; only the single-file CSV output
funnels through one task, and the Parquet copy is written in parallel.
"""

from __future__ import annotations

import json
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import concat_name
from tessera.session import run_dir
from tessera.sources.readers import read_table
from tessera.sources.schemas import EMPLOYEES
from tessera.sources.sinks import write_csv_report, write_parquet

REPORT_SCHEMA = "id BIGINT, name STRING, steps_to_desk BIGINT"


def load_config(path: str | None = None) -> dict:
    """The job parameters from a JSON file; without a path, the packaged default configuration."""
    if path is None:
        text = resources.files("tessera.plans").joinpath("config/employee_etl.json").read_text(encoding="utf-8")
    else:
        with open(path, encoding="utf-8") as fh:
            text = fh.read()
    return json.loads(text)


def employee_steps(employees: DataFrame, steps_per_floor: int) -> DataFrame:
    """id; name = first and second name joined by one space (NULL if either is NULL); steps = floor * factor."""
    return employees.select(
        F.col("id").cast("long").alias("id"),
        concat_name("first_name", "second_name").alias("name"),
        (F.col("floor") * F.lit(int(steps_per_floor))).cast("long").alias("steps_to_desk"),
    )


STEPS_SQL = """
SELECT CAST(id AS BIGINT) AS id,
       concat(first_name, ' ', second_name) AS name,
       CAST(floor * :steps_per_floor AS BIGINT) AS steps_to_desk
FROM {employees}
"""


def employee_steps_sql(spark: SparkSession, employees: DataFrame, steps_per_floor: int) -> DataFrame:
    """The same transform as Spark SQL over the table, with the factor bound as a parameter, not pasted in."""
    return spark.sql(STEPS_SQL, args={"steps_per_floor": int(steps_per_floor)}, employees=employees)


def report_summary(report: DataFrame) -> DataFrame:
    """Shape and mean of a report: column count, row count, mean of non-null steps (NULL if none)."""
    return report.agg(
        F.lit(len(report.columns)).cast("int").alias("column_count"),
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.avg("steps_to_desk").cast("double").alias("mean_steps"),
    )


def run_employee_etl(
    spark: SparkSession, employees: DataFrame, csv_path: str, parquet_path: str, config_path: str | None = None
) -> DataFrame:
    """Extract, transform with the configured factor, and load: one headed CSV file plus a Parquet table."""
    config = load_config(config_path)
    report = employee_steps_sql(spark, employees, config["steps_per_floor"])
    write_parquet(report, parquet_path)
    written = spark.read.schema(REPORT_SCHEMA).parquet(parquet_path)
    write_csv_report(written, csv_path, order=["id"])
    return written


def parse_employee_records(records: DataFrame, record: str = "record") -> DataFrame:
    """``id|first_name|second_name|floor`` records with their typed fields and whether they are ``good``.

    A good record has exactly four fields, a whole number as id, a first name, and a whole number or nothing as floor; an
    empty second name or floor is NULL. Names keep their spaces and line breaks.
    """
    fields = F.split(record, r"\|", -1)
    number = lambda text: F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("long"))
    first, floor = F.get(fields, F.lit(1)), F.get(fields, F.lit(3))
    good = (F.size(fields) == 4) & number(fields[0]).isNotNull() & (first != "") & ((floor == "") | number(floor).isNotNull())
    return records.select(
        record, F.coalesce(good, F.lit(False)).alias("good"), number(F.get(fields, F.lit(0))).alias("id"),
        first.alias("first_name"), F.nullif(F.get(fields, F.lit(2)), F.lit("")).alias("second_name"), number(floor).alias("floor"),
    )


def load_employee_records(records: DataFrame, table: str, rejects: str, record: str = "record") -> DataFrame:
    """Write the good records as a typed table and the text of all others to ``rejects``; returns the table."""
    parsed = parse_employee_records(records, record)
    write_parquet(parsed.where(~F.col("good")).select(record), rejects)
    write_parquet(parsed.where("good").select("id", "first_name", "second_name", "floor"), table)
    return records.sparkSession.read.schema(EMPLOYEES).parquet(table)


def employee_etl_query(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "employee-etl")
    return run_employee_etl(spark, read_table(spark, root, "employees"), f"{out}/csv", f"{out}/parquet")


def employee_report_summary_query(spark: SparkSession, root: str) -> DataFrame:
    config = load_config()
    return report_summary(employee_steps(read_table(spark, root, "employees"), config["steps_per_floor"]))


EMPLOYEE_ETL_SQL = """
SELECT CAST(id AS BIGINT) AS id, first_name || ' ' || second_name AS name,
       CAST(floor * 21 AS BIGINT) AS steps_to_desk
FROM employees
"""

EMPLOYEE_REPORT_SUMMARY_SQL = f"""
SELECT CAST(3 AS INTEGER) AS column_count, CAST(count(*) AS BIGINT) AS row_count,
       CAST(avg(steps_to_desk) AS DOUBLE) AS mean_steps
FROM ({EMPLOYEE_ETL_SQL}) r
"""
