"""Visa case reports: which employers and states file the most data-job cases.

The yearly case file is cleaned the way the reports expect (one final period removed from titles and employer
names, the first double space in employer names collapsed), data jobs are picked by keyword, and cases are
counted per state, per employer, and per employer within one state. Counts are of non-null case numbers, so
repeated filings count each time, and an employer or state whose data-job rows all lack a case number has 0.

Scale: every report is a filter plus one aggregation. The hottest employer can hold a large share of all rows;
aggregation combines on the map side, so the shuffle carries one partial count per employer per task. Alias
merging runs after the threshold, on a table with one row per qualifying employer.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import DATA_JOB_KEYWORDS, clean_employer, clean_title, is_data_job
from tessera.operators.ranking import with_position
from tessera.operators.stats import quantiles
from tessera.session import run_dir
from tessera.sources.readers import converted, converts, read_table, scan_csv_text
from tessera.sources.schemas import VISA_CASES
from tessera.sources.sinks import write_csv_report, write_parquet

H1B = "H-1B"
SPONSOR_MINIMUM = 20
REPORT_STATE = "WA"
# Pay periods in a working year.
PERIODS = {"Year": 1, "Month": 12, "Bi-Weekly": 26, "Week": 52, "Hour": 2080}


# --- transforms -------------------------------------------------------------------------------------------


def clean_case_names(cases: DataFrame) -> DataFrame:
    """Every case with its job title and employer name cleaned; all other columns unchanged."""
    return cases.withColumns({
        "job_title": clean_title("job_title"),
        "employer_name": clean_employer("employer_name"),
    })


def data_job_cases(cases: DataFrame, keywords: Sequence[str] = DATA_JOB_KEYWORDS, visa_class: str = H1B) -> DataFrame:
    """Cleaned cases of one visa class whose cleaned title holds a data-job keyword (case-sensitive substring).

    Cleaning only drops a final '.', so for keywords without a '.' the raw title matches exactly when the
    cleaned one does; the keyword test then runs on the raw title, before the regular expressions.
    """
    of_class = cases.where(F.col("visa_class") == visa_class)
    if not any("." in k for k in keywords):
        return of_class.where(is_data_job("job_title", keywords)).transform(clean_case_names)
    return of_class.transform(clean_case_names).where(is_data_job("job_title", keywords))


def count_cases(cases: DataFrame, key: str) -> DataFrame:
    """Non-null case numbers per non-null ``key``; repeated rows and case numbers all count."""
    return (
        cases.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("case_number").cast("long").alias("cases"))
    )


def employer_case_counts(cases: DataFrame, keywords: Sequence[str] = DATA_JOB_KEYWORDS) -> DataFrame:
    """Data-job cases per cleaned employer name, before any threshold or alias merge."""
    return count_cases(data_job_cases(cases, keywords), "employer_name")


def merge_aliases(counts: DataFrame, aliases: DataFrame, key: str = "employer_name") -> DataFrame:
    """Rename spelling variants to their canonical name (once, not chained) and sum the counts again."""
    lookup = aliases.select(F.col("alias").alias(key), F.col("canonical"))
    renamed = counts.join(lookup, key, "left").select(
        F.coalesce(F.col("canonical"), F.col(key)).alias(key), F.col("cases")
    )
    return renamed.groupBy(key).agg(F.sum("cases").cast("long").alias("cases"))


def sponsor_report(
    cases: DataFrame,
    aliases: DataFrame,
    minimum: int = SPONSOR_MINIMUM,
    keywords: Sequence[str] = DATA_JOB_KEYWORDS,
) -> DataFrame:
    """Employers ranked by data-job cases: threshold first, then alias merge, then 1-based position."""
    counts = employer_case_counts(cases, keywords).where(F.col("cases") >= minimum)
    merged = merge_aliases(counts, aliases)
    return with_position(merged, [F.col("cases").desc(), F.col("employer_name").asc()])


def state_case_report(cases: DataFrame, keywords: Sequence[str] = DATA_JOB_KEYWORDS) -> DataFrame:
    """Data-job cases per employer state (compared exactly), most first, with a 1-based position."""
    counts = count_cases(data_job_cases(cases, keywords), "employer_state")
    return with_position(counts, [F.col("cases").desc(), F.col("employer_state").asc()])


def state_employer_counts(cases: DataFrame, state: str = REPORT_STATE, keywords: Sequence[str] = DATA_JOB_KEYWORDS) -> DataFrame:
    """Data-job cases per cleaned employer within one state (matched exactly), no threshold or aliases."""
    in_state = cases.where(F.col("employer_state") == state)
    return count_cases(data_job_cases(in_state, keywords), "employer_name")


def state_employer_report(cases: DataFrame, state: str = REPORT_STATE, keywords: Sequence[str] = DATA_JOB_KEYWORDS) -> DataFrame:
    counts = state_employer_counts(cases, state, keywords)
    return with_position(counts, [F.col("cases").desc(), F.col("employer_name").asc()])


def employer_offices(cases: DataFrame, visa_class: str = H1B) -> DataFrame:
    """Distinct (city, state, cleaned employer) of every case of the class, any state or title."""
    return (
        cases.where(F.col("visa_class") == visa_class)
        .select("employer_city", "employer_state", clean_employer("employer_name").alias("employer_name"))
        .distinct()
    )


def state_employer_locations(cases: DataFrame, state: str = REPORT_STATE, keywords: Sequence[str] = DATA_JOB_KEYWORDS) -> DataFrame:
    """One-state employer counts joined to every office the employer lists in any case of the class.

    One row per (employer, office); the employer's count repeats on each of its offices.
    """
    counts = state_employer_counts(cases, state, keywords)
    offices = employer_offices(cases)
    return counts.join(offices, "employer_name", "left").select(
        "employer_name", "cases", "employer_city", "employer_state"
    )


def data_job_titles(cases: DataFrame, keywords: Sequence[str] = DATA_JOB_KEYWORDS) -> DataFrame:
    """Distinct cleaned titles of the class that hold a data-job keyword; one row however many keywords match."""
    return data_job_cases(cases, keywords).select("job_title").where(F.col("job_title").isNotNull()).distinct()


def case_states(cases: DataFrame) -> DataFrame:
    """Distinct non-null employer states of the class, compared exactly ('wa' and 'WA' differ)."""
    return (
        cases.where(F.col("visa_class") == H1B)
        .select("employer_state")
        .where(F.col("employer_state").isNotNull())
        .distinct()
    )


def sponsor_wages(cases: DataFrame, aliases: DataFrame, keywords: Sequence[str] = DATA_JOB_KEYWORDS) -> DataFrame:
    """Yearly pay offered in data jobs: the number of wages and their quartiles per employer, aliases merged.

    Wages of other pay periods are scaled to a year by ``PERIODS``; those of unknown period, NULL or NaN do not count.
    """
    periods = F.create_map(*[F.lit(x) for pair in PERIODS.items() for x in pair])
    lookup = aliases.select(F.col("alias").alias("employer_name"), "canonical")
    jobs = data_job_cases(cases, keywords).where(F.col("employer_name").isNotNull()).join(lookup, "employer_name", "left")
    paid = jobs.select(
        F.coalesce("canonical", "employer_name").alias("employer_name"),
        (F.col("wage_rate_from") * periods[F.col("wage_unit")]).alias("wage"),
    ).where(F.col("wage").isNotNull() & ~F.isnan("wage"))
    found = quantiles(paid, ["employer_name"], ["wage"], {"p25": 0.25, "median": 0.5, "p75": 0.75})
    return paid.groupBy("employer_name").agg(F.count("wage").alias("wages")).join(found, "employer_name").select(
        "employer_name", "wages", *[F.col(f"wage_{name}").alias(name) for name in ("p25", "median", "p75")]
    )


def employer_alias_suggestions(cases: DataFrame, visa_class: str = H1B) -> DataFrame:
    """Spellings of one employer that differ in spaces, full stops, commas or the case of a-z, as aliases to merge.

    The spelling with the most cases is canonical (ties: the smallest). Only names are compared, after counting, so a large
    employer is one row.
    """
    counts = count_cases(cases.where(F.col("visa_class") == visa_class).transform(clean_case_names), "employer_name")
    named = counts.withColumn("_spelling", F.translate("employer_name", f"{ascii_lowercase} .,", ascii_uppercase))
    best = named.groupBy("_spelling").agg(F.min(F.struct(-F.col("cases"), "employer_name")).alias("_best"))
    return named.join(best, "_spelling").where(F.col("employer_name") != F.col("_best.employer_name")).select(
        F.col("employer_name").alias("alias"), F.col("_best.employer_name").alias("canonical"), "cases"
    )


# --- jobs with outputs ------------------------------------------------------------------------------------


def publish_report(report: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the report as one headed CSV in position order, and return the report."""
    write_csv_report(report, path, order=["position"])
    return report


def ingest_cases(
    spark: SparkSession,
    csv_path: str,
    accepted_path: str,
    rejects_path: str,
    null_tokens: Sequence[str] = (),
    multi_line: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Load a raw case file with the declared schema.

    Cases without a case number, and rows with a cell that is not of its declared type, go to a rejects table, which
    keeps all cells as text. Accepted rows keep repeats, since the reports count them. The file is parsed once. Returns
    both tables as written.
    """
    text = scan_csv_text(spark, csv_path, VISA_CASES.fieldNames(), null_tokens, multi_line).persist(StorageLevel.DISK_ONLY)
    usable = F.col("case_number").isNotNull() & converts(VISA_CASES)
    write_parquet(converted(text.where(usable), VISA_CASES), accepted_path)
    write_parquet(text.where(~usable), rejects_path)
    text.unpersist()
    return spark.read.schema(VISA_CASES).parquet(accepted_path), spark.read.parquet(rejects_path)


# --- queries over a folder of landed tables ---------------------------------------------------------------


def _cases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "visa_cases")


def clean_case_names_query(spark: SparkSession, root: str) -> DataFrame:
    return clean_case_names(_cases(spark, root))


def employer_case_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return employer_case_counts(_cases(spark, root))


def sponsor_report_query(spark: SparkSession, root: str) -> DataFrame:
    report = sponsor_report(_cases(spark, root), read_table(spark, root, "employer_aliases"))
    out = run_dir(spark, "sponsor-report") + "/report"
    return publish_report(report, out)


def state_case_report_query(spark: SparkSession, root: str) -> DataFrame:
    report = state_case_report(_cases(spark, root))
    out = run_dir(spark, "state-case-report") + "/report"
    return publish_report(report, out)


def state_employer_report_query(spark: SparkSession, root: str) -> DataFrame:
    report = state_employer_report(_cases(spark, root))
    out = run_dir(spark, "state-employer-report") + "/report"
    return publish_report(report, out)


def state_employer_locations_query(spark: SparkSession, root: str) -> DataFrame:
    return state_employer_locations(_cases(spark, root))


def data_job_titles_query(spark: SparkSession, root: str) -> DataFrame:
    return data_job_titles(_cases(spark, root))


def case_states_query(spark: SparkSession, root: str) -> DataFrame:
    return case_states(_cases(spark, root))


def sponsor_wages_query(spark: SparkSession, root: str) -> DataFrame:
    return sponsor_wages(_cases(spark, root), read_table(spark, root, "employer_aliases"))


def employer_alias_suggestions_query(spark: SparkSession, root: str) -> DataFrame:
    return employer_alias_suggestions(_cases(spark, root))


# --- reference SQL (DuckDB) over the landed tables, used by the tests ---------------------------------------

_CLEANED_H1B_SQL = r"""
    SELECT case_number, employer_state, employer_city, wage_rate_from, wage_unit,
           regexp_replace(job_title, '\.\z', '') AS job_title,
           regexp_replace(regexp_replace(employer_name, '\.\z', ''), '  ', ' ') AS employer_name
    FROM visa_cases WHERE visa_class = 'H-1B'
"""

_DATA_JOBS_SQL = f"""
    SELECT * FROM ({_CLEANED_H1B_SQL}) c
    WHERE coalesce(contains(job_title, 'MACHINE LEARNING') OR contains(job_title, 'DATA')
       OR contains(job_title, 'RESEARCH SCIENTIST') OR contains(job_title, 'APPLIED SCIENTIST')
       OR contains(job_title, 'SQL'), false)
"""

CLEAN_CASE_NAMES_SQL = r"""
SELECT case_number, case_status, visa_class, received_date,
       regexp_replace(job_title, '\.\z', '') AS job_title, soc_code,
       regexp_replace(regexp_replace(employer_name, '\.\z', ''), '  ', ' ') AS employer_name,
       employer_city, employer_state, wage_rate_from, wage_unit
FROM visa_cases
"""

EMPLOYER_CASE_COUNTS_SQL = f"""
SELECT employer_name, CAST(count(case_number) AS BIGINT) AS cases
FROM ({_DATA_JOBS_SQL}) d WHERE employer_name IS NOT NULL GROUP BY employer_name
"""

SPONSOR_REPORT_SQL = f"""
WITH counts AS ({EMPLOYER_CASE_COUNTS_SQL}),
kept AS (SELECT * FROM counts WHERE cases >= 20),
merged AS (
  SELECT coalesce(a.canonical, k.employer_name) AS employer_name, CAST(sum(k.cases) AS BIGINT) AS cases
  FROM kept k LEFT JOIN employer_aliases a ON k.employer_name = a.alias GROUP BY 1
)
SELECT employer_name, cases,
       CAST(row_number() OVER (ORDER BY cases DESC, employer_name ASC) AS BIGINT) AS position
FROM merged
"""

STATE_CASE_REPORT_SQL = f"""
WITH counts AS (
  SELECT employer_state, CAST(count(case_number) AS BIGINT) AS cases
  FROM ({_DATA_JOBS_SQL}) d WHERE employer_state IS NOT NULL GROUP BY employer_state
)
SELECT employer_state, cases,
       CAST(row_number() OVER (ORDER BY cases DESC, employer_state ASC) AS BIGINT) AS position
FROM counts
"""

_STATE_EMPLOYER_COUNTS_SQL = f"""
SELECT employer_name, CAST(count(case_number) AS BIGINT) AS cases
FROM ({_DATA_JOBS_SQL}) d WHERE employer_state = 'WA' AND employer_name IS NOT NULL GROUP BY employer_name
"""

STATE_EMPLOYER_REPORT_SQL = f"""
SELECT employer_name, cases,
       CAST(row_number() OVER (ORDER BY cases DESC, employer_name ASC) AS BIGINT) AS position
FROM ({_STATE_EMPLOYER_COUNTS_SQL}) c
"""

STATE_EMPLOYER_LOCATIONS_SQL = f"""
WITH counts AS ({_STATE_EMPLOYER_COUNTS_SQL}),
offices AS (SELECT DISTINCT employer_city, employer_state, employer_name FROM ({_CLEANED_H1B_SQL}) c)
SELECT c.employer_name, c.cases, o.employer_city, o.employer_state
FROM counts c LEFT JOIN offices o ON c.employer_name = o.employer_name
"""

DATA_JOB_TITLES_SQL = f"""
SELECT DISTINCT job_title FROM ({_DATA_JOBS_SQL}) d WHERE job_title IS NOT NULL
"""

CASE_STATES_SQL = """
SELECT DISTINCT employer_state FROM visa_cases WHERE visa_class = 'H-1B' AND employer_state IS NOT NULL
"""

SPONSOR_WAGES_SQL = f"""
WITH periods AS (
  SELECT * FROM (VALUES ('Year', 1), ('Month', 12), ('Bi-Weekly', 26), ('Week', 52), ('Hour', 2080)) t(wage_unit, n)
),
paid AS (
  SELECT coalesce(a.canonical, d.employer_name) AS employer_name, d.wage_rate_from * p.n AS wage
  FROM ({_DATA_JOBS_SQL}) d JOIN periods p ON d.wage_unit = p.wage_unit
  LEFT JOIN employer_aliases a ON d.employer_name = a.alias
  WHERE d.employer_name IS NOT NULL AND d.wage_rate_from IS NOT NULL AND NOT isnan(d.wage_rate_from)
)
SELECT employer_name, count(*) AS wages, quantile_cont(wage, 0.25) AS p25, quantile_cont(wage, 0.5) AS median,
       quantile_cont(wage, 0.75) AS p75
FROM paid GROUP BY employer_name
"""

EMPLOYER_ALIAS_SUGGESTIONS_SQL = f"""
WITH counts AS (
  SELECT employer_name, count(case_number) AS cases FROM ({_CLEANED_H1B_SQL}) c
  WHERE employer_name IS NOT NULL GROUP BY employer_name
),
best AS (
  SELECT employer_name, cases, first_value(employer_name) OVER (
    PARTITION BY translate(employer_name, '{ascii_lowercase} .,', '{ascii_uppercase}') ORDER BY cases DESC, employer_name
  ) AS canonical FROM counts
)
SELECT employer_name AS alias, canonical, cases FROM best WHERE employer_name <> canonical
"""

VISA_CASES_INGEST_SQL = "SELECT * FROM visa_cases WHERE case_number IS NOT NULL"
