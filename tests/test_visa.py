from __future__ import annotations

import pytest
from pyspark.sql import Row
from support import assert_same, duck, scale_dir

from tessera.functions.text import clean_employer, clean_title, is_data_job
from tessera.plans import visa

QUERIES = [
    (visa.clean_case_names_query, visa.CLEAN_CASE_NAMES_SQL),
    (visa.employer_case_counts_query, visa.EMPLOYER_CASE_COUNTS_SQL),
    (visa.sponsor_report_query, visa.SPONSOR_REPORT_SQL),
    (visa.state_case_report_query, visa.STATE_CASE_REPORT_SQL),
    (visa.state_employer_report_query, visa.STATE_EMPLOYER_REPORT_SQL),
    (visa.state_employer_locations_query, visa.STATE_EMPLOYER_LOCATIONS_SQL),
    (visa.data_job_titles_query, visa.DATA_JOB_TITLES_SQL),
    (visa.case_states_query, visa.CASE_STATES_SQL),
    (visa.sponsor_wages_query, visa.SPONSOR_WAGES_SQL),
    (visa.employer_alias_suggestions_query, visa.EMPLOYER_ALIAS_SUGGESTIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_matches_reference_sql(spark, folder, query, sql):
    root = scale_dir(folder)
    assert_same(query(spark, root), duck(root), sql)


def test_cleaning_edge_cases(spark):
    rows = [("A.",), ("A..",), ("A.\n",), (None,), ("A  B",), ("A   B  C",), ("X.  Y.",)]
    df = spark.createDataFrame(rows, "s string")
    got = [tuple(r) for r in df.select(clean_title("s"), clean_employer("s")).collect()]
    assert got == [
        ("A", "A"), ("A.", "A."), ("A.\n", "A.\n"), (None, None), ("A  B", "A B"), ("A   B  C", "A  B  C"),
        ("X.  Y", "X. Y"),
    ]


def test_keyword_match_is_case_sensitive_substring(spark):
    df = spark.createDataFrame([("DATABASE ADMIN",), ("SQL DATA LEAD",), ("Data Analyst",), (None,)], "t string")
    assert [r[0] for r in df.where(is_data_job("t")).collect()] == ["DATABASE ADMIN", "SQL DATA LEAD"]


def test_state_counts_keep_zero_and_drop_null_state(spark):
    rows = [
        Row(case_number="c1", visa_class="H-1B", job_title="DATA X", employer_name="E", employer_state="WA"),
        Row(case_number="c1", visa_class="H-1B", job_title="DATA X", employer_name="E", employer_state="WA"),
        Row(case_number=None, visa_class="H-1B", job_title="DATA X", employer_name="E", employer_state="WA"),
        Row(case_number=None, visa_class="H-1B", job_title="DATA X", employer_name="F", employer_state="OR"),
        Row(case_number="c2", visa_class="H-1B", job_title="DATA X", employer_name="G", employer_state=None),
    ]
    df = spark.createDataFrame(rows)
    got = {r.employer_state: (r.cases, r.position) for r in visa.state_case_report(df).collect()}
    assert got == {"WA": (2, 1), "OR": (0, 2)}


def test_alias_merge_after_threshold(spark):
    counts = spark.createDataFrame([("X", 25), ("Y", 20), ("Z", 19)], "employer_name string, cases long")
    aliases = spark.createDataFrame([("Y", "X"), ("Z", "X")], "alias string, canonical string")
    kept = counts.where("cases >= 20")
    got = {r.employer_name: r.cases for r in visa.merge_aliases(kept, aliases).collect()}
    assert got == {"X": 45}


def test_wages_are_scaled_to_a_year_and_interpolated(spark):
    schema = "visa_class string, job_title string, employer_name string, wage_rate_from double, wage_unit string, case_number string"
    pay = [(10.0, "Year"), (20.0, "Year"), (2.5, "Month"), (50.0, "Year"), (None, "Year"), (float("nan"), "Hour"), (9.0, "Day"), (9.0, None)]
    cases = spark.createDataFrame([("H-1B", "SQL DEV", name, *p, None) for name, p in zip("AABBAAAA", pay)], schema)
    aliases = spark.createDataFrame([("B", "A"), ("A", "C")], "alias string, canonical string")
    got = {tuple(r) for r in visa.sponsor_wages(cases, aliases.where("alias = 'B'")).collect()}
    assert got == {("A", 4, 17.5, 25.0, 35.0)}
    assert {r.employer_name for r in visa.sponsor_wages(cases, aliases).collect()} == {"A", "C"}


def test_spellings_of_one_employer_point_to_the_commonest(spark):
    names = ["ACME, INC", "ACME INC", "ACME INC", "Acme Inc.", "ACME LLC", "\u00c9COLE", "\u00e9COLE", None]
    cases = spark.createDataFrame([("c", "H-1B", "T", n) for n in names], "case_number string, visa_class string, job_title string, employer_name string")
    got = {tuple(r) for r in visa.employer_alias_suggestions(cases).collect()}
    assert got == {("ACME, INC", "ACME INC", 1), ("Acme Inc", "ACME INC", 1)}


def test_ingest_splits_rejects_and_round_trips(spark, tmp_path):
    # Made-up case rows for the test, including a quoted comma, an embedded newline and a null token.
    header = ",".join(f.name for f in visa.VISA_CASES.fields)
    lines = [
        header,
        'I-1,CERTIFIED,H-1B,2019-01-02,"DATA, SCIENTIST",15-1,"ACME\nINC",SEATTLE,WA,100.5,Year',
        ",DENIED,H-1B,2019-01-03,SQL DEV,15-1,ACME INC,SEATTLE,WA,NA,Year",
        "I-2,CERTIFIED,E-3 Australian,2019-01-04,N/A,15-1,B CO,,OR,7,Hour",
    ]
    src = tmp_path / "cases.csv"
    src.write_text("\n".join(lines) + "\n", encoding="utf-8")
    accepted, rejects = visa.ingest_cases(
        spark, str(src), str(tmp_path / "ok"), str(tmp_path / "bad"), null_tokens=["NA", "N/A"], multi_line=True
    )
    ok = sorted(accepted.collect(), key=lambda r: r.case_number)
    assert [r.case_number for r in ok] == ["I-1", "I-2"]
    assert ok[0].job_title == "DATA, SCIENTIST" and ok[0].employer_name == "ACME\nINC"
    assert ok[0].wage_rate_from == 100.5 and str(ok[0].received_date) == "2019-01-02"
    assert ok[1].job_title is None and ok[1].employer_city is None
    bad = rejects.collect()
    assert len(bad) == 1 and bad[0].wage_rate_from is None and bad[0].job_title == "SQL DEV"
