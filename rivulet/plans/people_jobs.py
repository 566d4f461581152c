"""People export: cleaning, typing, summaries, account joins and SQL over views."""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.udf import python_column
from rivulet.functions.values import date_parts, parse_int, thousands
from rivulet.operators.aggregates import count_by_value, global_mean, group_count
from rivulet.operators.cleaning import (
    drop_rows_with_nulls, fill_nulls, fill_number_nulls, fill_text_nulls, filter_range, impute_mean,
)
from rivulet.operators.joins import compound_join, equi_join, lookup
from rivulet.operators.snapshots import snapshot_changes
from rivulet.operators.sql import sql_over_views
from rivulet.session import work_dir
from rivulet.sinks.files import write_csv
from rivulet.sources.files import parse_delimited, profile_csv, read_csv_typed, scan_csv_header
from rivulet.sources.tables import read_table

PEOPLE_COLUMNS = ["person_id", "name", "age", "country", "email", "occupation_id", "salary", "compensation",
                  "grade", "signup_date", "login_id"]


def _people(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "people")


def grade_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per grade text; NULL grades form one row."""
    return count_by_value(_people(spark, base_dir).select("grade"), "grade", "count")


GRADE_HISTOGRAM_SQL = "SELECT grade, count(*)::BIGINT AS count FROM people GROUP BY grade"


def country_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    """People per country, largest first, then country (NULL last)."""
    return group_count(_people(spark, base_dir).select("country"), "country", "people")


COUNTRY_HEADCOUNT_SQL = "SELECT country, count(*)::BIGINT AS people FROM people GROUP BY country"

INCOME_BAND = (70_000, 100_000)
INCOME_COLUMNS = ["name", "country", "email", "compensation"]


def income_band_export_to(spark: SparkSession, people: DataFrame, target: str) -> DataFrame:
    """Write people with compensation in the band as headerless CSV to a new folder; read it back."""
    band = filter_range(people, "compensation", *INCOME_BAND).select(*INCOME_COLUMNS)
    write_csv(band, target, header=False, mode="errorifexists")
    schema = "name string, country string, email string, compensation bigint"
    return read_csv_typed(spark, target, schema)


def income_band_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """People with 70,000 <= compensation <= 100,000, written as CSV and read back."""
    return income_band_export_to(spark, _people(spark, base_dir), f"{work_dir(spark, 'income_band_export')}/csv")


INCOME_BAND_EXPORT_SQL = """
SELECT name, country, email, compensation FROM people WHERE compensation BETWEEN 70000 AND 100000
"""


def occupation_counts_named(spark: SparkSession, base_dir: str) -> DataFrame:
    """People per occupation code with the occupation's name; a NULL or unknown code fails the job.

    People are counted per code first, so the lookup joins one row per distinct code.
    """
    counts = _people(spark, base_dir).groupBy("occupation_id").agg(F.count(F.lit(1)).alias("people"))
    named = lookup(counts, read_table(spark, base_dir, "occupations"), "occupation_id", "occupation_id", "occupation_name")
    return named.select("occupation_id", "occupation_name", "people").orderBy(F.col("people").desc(), "occupation_id")


def composed_text(value: str | None) -> str | None:
    """``value`` with accented letters as single characters (Unicode form NFC), so that names typed
    on different systems compare equal. Spark has no such function."""
    return None if value is None else unicodedata.normalize("NFC", value)


def occupation_counts_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """People per occupation code with the occupation's name in one Unicode form, NULL for a NULL or
    unknown code.

    People are counted per code first, so the Python function runs once per distinct code.
    """
    counts = _people(spark, base_dir).groupBy("occupation_id").agg(F.count(F.lit(1)).alias("people"))
    occupations = read_table(spark, base_dir, "occupations")
    named = lookup(counts, occupations, "occupation_id", "occupation_id", "occupation_name", on_missing="null")
    name = python_column(composed_text, "occupation_name").alias("occupation_name")
    return named.select("occupation_id", name, "people").orderBy(F.col("people").desc(), "occupation_id")


OCCUPATION_COUNTS_UDF_SQL = """
SELECT p.occupation_id, nfc_normalize(o.occupation_name) AS occupation_name, count(*)::BIGINT AS people
FROM people p LEFT JOIN occupations o ON p.occupation_id = o.occupation_id GROUP BY 1, 2
"""


def people_drop_any_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """People rows without a NULL in any column."""
    return drop_rows_with_nulls(_people(spark, base_dir), how="any")


PEOPLE_DROP_ANY_NULL_SQL = "SELECT * FROM people WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in PEOPLE_COLUMNS)

NON_NULL_THRESHOLD = 2


def people_drop_below_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """People rows with at least two non-NULL values."""
    return drop_rows_with_nulls(_people(spark, base_dir), thresh=NON_NULL_THRESHOLD)


PEOPLE_DROP_BELOW_THRESHOLD_SQL = (
    "SELECT * FROM people WHERE (" + " + ".join(f"({c} IS NOT NULL)::INT" for c in PEOPLE_COLUMNS) + f") >= {NON_NULL_THRESHOLD}"
)


def people_drop_null_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    """People rows whose salary is present."""
    return drop_rows_with_nulls(_people(spark, base_dir), subset=["salary"])


PEOPLE_DROP_NULL_SALARY_SQL = "SELECT * FROM people WHERE salary IS NOT NULL"


def people_fill_text_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """People with every NULL text value replaced by 'fill'."""
    return fill_text_nulls(_people(spark, base_dir), "fill")


PEOPLE_FILL_TEXT_NULLS_SQL = "SELECT " + ", ".join(
    c if c in ("salary", "compensation", "signup_date") else f"coalesce({c}, 'fill') AS {c}" for c in PEOPLE_COLUMNS
) + " FROM people"


def people_fill_number_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """People with NULL salary and compensation replaced by 0."""
    return fill_number_nulls(_people(spark, base_dir), 0)


PEOPLE_FILL_NUMBER_NULLS_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, 0) AS {c}" if c in ("salary", "compensation") else c for c in PEOPLE_COLUMNS
) + " FROM people"


def people_fill_occupation(spark: SparkSession, base_dir: str) -> DataFrame:
    """People with a NULL occupation code replaced by 'NA'."""
    return fill_nulls(_people(spark, base_dir), "NA", ["occupation_id"])


PEOPLE_FILL_OCCUPATION_SQL = "SELECT " + ", ".join(
    "coalesce(occupation_id, 'NA') AS occupation_id" if c == "occupation_id" else c for c in PEOPLE_COLUMNS
) + " FROM people"


def clean_people(people: DataFrame) -> DataFrame:
    """People ready for reports: with a salary, an occupation code ('NA' if unknown), and each row once."""
    return fill_nulls(drop_rows_with_nulls(people, subset=["salary"]), "NA", ["occupation_id"]).distinct()


def people_cleaning_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What cleaning does to the people table, as rows removed and inserted, to check or undo it."""
    people = _people(spark, base_dir)
    return snapshot_changes(people, clean_people(people))


PEOPLE_CLEANING_CHANGES_SQL = """
WITH cleaned AS (SELECT DISTINCT * REPLACE (coalesce(occupation_id, 'NA') AS occupation_id) FROM people WHERE salary IS NOT NULL)
SELECT 'removed' AS change, count(*)::BIGINT AS copies, * FROM (FROM people EXCEPT ALL FROM cleaned) GROUP BY ALL
UNION ALL SELECT 'inserted', count(*)::BIGINT, * FROM (FROM cleaned EXCEPT ALL FROM people) GROUP BY ALL
"""


def salary_impute_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL salaries become the table's mean salary, truncated to an integer."""
    return impute_mean(_people(spark, base_dir), "salary")


SALARY_IMPUTE_MEAN_SQL = "SELECT " + ", ".join(
    "coalesce(salary, (SELECT trunc(avg(salary)) FROM people)::INTEGER) AS salary" if c == "salary" else c
    for c in PEOPLE_COLUMNS
) + " FROM people"


def salary_global_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean salary over the whole table and the number of salaries."""
    return global_mean(_people(spark, base_dir), "salary", "mean_salary", "salaries")


SALARY_GLOBAL_MEAN_SQL = "SELECT avg(salary)::DOUBLE AS mean_salary, count(salary)::BIGINT AS salaries FROM people"


def compensation_mean_by_signup_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean compensation per signup year, also as text with thousands separators and two decimals."""
    by_year = _people(spark, base_dir).groupBy(F.year("signup_date").alias("year")).agg(F.avg("compensation").alias("avg"))
    return by_year.withColumn("avg_text", thousands("avg", 2))


COMPENSATION_MEAN_BY_SIGNUP_YEAR_SQL = """
SELECT year(signup_date)::INTEGER AS year, avg(compensation)::DOUBLE AS avg,
       CASE WHEN avg(compensation) IS NULL THEN NULL ELSE format('{:,.2f}', avg(compensation)::DOUBLE) END AS avg_text
FROM people GROUP BY 1
"""


def signup_date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year, month, day of month and day of year of each signup date."""
    people = _people(spark, base_dir)
    return people.select("person_id", "signup_date", *[c.alias(n) for n, c in date_parts("signup_date").items()])


SIGNUP_DATE_PARTS_SQL = """
SELECT person_id, signup_date, year(signup_date)::INTEGER AS year, month(signup_date)::INTEGER AS month,
       day(signup_date)::INTEGER AS day, dayofyear(signup_date)::INTEGER AS day_of_year FROM people
"""


def people_age_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age text typed as an integer (sign and digits, white space trimmed), with a validity flag."""
    people = _people(spark, base_dir)
    age = parse_int("age", "int")
    return people.select("person_id", F.col("age").alias("age_text"), age.alias("age")).withColumn(
        "valid", F.col("age").isNotNull()
    )


PEOPLE_AGE_CAST_SQL = r"""
SELECT person_id, age AS age_text, a AS age, a IS NOT NULL AS valid FROM (
  SELECT person_id, age, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END AS a
  FROM (SELECT person_id, age, regexp_replace(age, '^\s+|\s+$', '', 'g') AS t FROM people))
"""


def _accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_logins").withColumnRenamed("login_id", "account_login_id")


def people_accounts_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """People matched to their accounts by login id (NULL never matches)."""
    people = _people(spark, base_dir).select("person_id", "name", "login_id")
    joined = equi_join(people, _accounts(spark, base_dir), "login_id", "account_login_id", "inner")
    return joined.select("person_id", "name", "login_id", "user_name", "last_login")


PEOPLE_ACCOUNTS_INNER_SQL = """
SELECT p.person_id, p.name, p.login_id, u.user_name, u.last_login FROM people p JOIN user_logins u ON p.login_id = u.login_id
"""

ONE_PERSON_ID = "1000"


def people_accounts_one_person(spark: SparkSession, base_dir: str, person_id: str = ONE_PERSON_ID) -> DataFrame:
    """Accounts of one person: key equality and the person id test in a single join condition."""
    people = _people(spark, base_dir).select("person_id", "name", "login_id")
    accounts = _accounts(spark, base_dir)
    joined = compound_join(people, accounts, "login_id", "account_login_id", people["person_id"] == F.lit(person_id))
    return joined.select("person_id", "name", "login_id", "user_name", "last_login")


PEOPLE_ACCOUNTS_ONE_PERSON_SQL = f"""
SELECT p.person_id, p.name, p.login_id, u.user_name, u.last_login
FROM people p JOIN user_logins u ON p.login_id = u.login_id AND p.person_id = '{ONE_PERSON_ID}'
"""


def people_accounts_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every people row, with its account where the login id matches."""
    people = _people(spark, base_dir).select("person_id", "name", "login_id")
    joined = equi_join(people, _accounts(spark, base_dir), "login_id", "account_login_id", "left")
    return joined.select("person_id", "name", "login_id", "account_login_id", "user_name", "last_login")


PEOPLE_ACCOUNTS_LEFT_SQL = """
SELECT p.person_id, p.name, p.login_id, u.login_id AS account_login_id, u.user_name, u.last_login
FROM people p LEFT JOIN user_logins u ON p.login_id = u.login_id
"""


def people_accounts_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """People and accounts matched by login id, keeping unmatched rows of both sides."""
    people = _people(spark, base_dir).select("person_id", "name", "login_id")
    joined = equi_join(people, _accounts(spark, base_dir), "login_id", "account_login_id", "full")
    return joined.select("person_id", "name", "login_id", "account_login_id", "user_name", "last_login")


PEOPLE_ACCOUNTS_FULL_SQL = """
SELECT p.person_id, p.name, p.login_id, u.login_id AS account_login_id, u.user_name, u.last_login
FROM people p FULL OUTER JOIN user_logins u ON p.login_id = u.login_id
"""


def people_with_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """People rows that have an account, each once, people columns only."""
    accounts = _accounts(spark, base_dir).select("account_login_id")
    return equi_join(_people(spark, base_dir), accounts, "login_id", "account_login_id", "left_semi")


PEOPLE_WITH_ACCOUNT_SQL = "SELECT * FROM people p WHERE p.login_id IN (SELECT login_id FROM user_logins)"


def people_without_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """People rows with no matching account (NULL login ids included)."""
    accounts = _accounts(spark, base_dir).select("account_login_id")
    return equi_join(_people(spark, base_dir), accounts, "login_id", "account_login_id", "left_anti")


PEOPLE_WITHOUT_ACCOUNT_SQL = """
SELECT * FROM people p WHERE NOT EXISTS (SELECT 1 FROM user_logins u WHERE u.login_id = p.login_id)
"""

# Comma join with the condition in WHERE; Catalyst plans it as an inner equi-join.
PEOPLE_OCCUPATIONS_SPARK_SQL = """
SELECT p.person_id, p.name, p.occupation_id, o.occupation_name
FROM people p, occupations o
WHERE p.occupation_id == o.occupation_id
"""

PEOPLE_OCCUPATIONS_LEFT_SPARK_SQL = """
SELECT p.person_id, p.name, p.occupation_id, o.occupation_name
FROM people p LEFT JOIN occupations o ON p.occupation_id = o.occupation_id
"""


def _views(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {"people": _people(spark, base_dir), "occupations": read_table(spark, base_dir, "occupations")}


def sql_people_occupations(spark: SparkSession, base_dir: str) -> DataFrame:
    """People joined to occupation names in SQL over the registered views (comma join)."""
    return sql_over_views(spark, PEOPLE_OCCUPATIONS_SPARK_SQL, _views(spark, base_dir))


SQL_PEOPLE_OCCUPATIONS_SQL = PEOPLE_OCCUPATIONS_SPARK_SQL.replace("==", "=")


def sql_people_occupations_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every person with the occupation name where the code is known, in SQL over the views."""
    return sql_over_views(spark, PEOPLE_OCCUPATIONS_LEFT_SPARK_SQL, _views(spark, base_dir))


SQL_PEOPLE_OCCUPATIONS_LEFT_SQL = PEOPLE_OCCUPATIONS_LEFT_SPARK_SQL


def people_csv_text_roundtrip_to(spark: SparkSession, people: DataFrame, target: str) -> DataFrame:
    """Write CSV with a header (values with commas or quotes quoted, NULL empty, '' quoted) and
    read it back with every column as text."""
    write_csv(people, target, header=True, mode="errorifexists", dateFormat="yyyy-MM-dd")
    return scan_csv_header(spark, target)


def people_csv_text_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """People written as headed CSV and read back with every column as text."""
    target = f"{work_dir(spark, 'people_csv_text_roundtrip')}/csv"
    return people_csv_text_roundtrip_to(spark, _people(spark, base_dir), target)


PEOPLE_CSV_TEXT_ROUNDTRIP_SQL = "SELECT " + ", ".join(
    f"{c}::VARCHAR AS {c}" if c in ("salary", "compensation") else (f"strftime({c}, '%Y-%m-%d') AS {c}" if c == "signup_date" else c)
    for c in PEOPLE_COLUMNS
) + " FROM people"

INCOME_LINE_FIELDS = [("name", "string"), ("country", "string"), ("email", "string"), ("compensation", "bigint")]


def parse_income_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Pipe-separated income lines to typed rows by position; bad numbers become NULL."""
    return parse_delimited(lines, "|", INCOME_LINE_FIELDS, line_col="value", strict=strict)


def people_csv_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The people export as CSV with a header, profiled column by column."""
    target = f"{work_dir(spark, 'people_csv_profile')}/csv"
    write_csv(_people(spark, base_dir), target, header=True)
    return profile_csv(spark, target)
