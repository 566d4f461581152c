"""Weather readings: per-city minimum and mean temperatures, and reading raw CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import strip_chars
from rivulet.functions.values import celsius_to_fahrenheit, parse_double
from rivulet.operators.cleaning import drop_header_copies, filter_missing_marker
from rivulet.sources.files import scan_csv_schema
from rivulet.sources.tables import read_table

HEADER_STATION = "station"
MISSING_MARKER = "NA"


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = read_table(spark, base_dir, "weather_readings")
    return drop_header_copies(readings, "station", HEADER_STATION).withColumn("city", strip_chars("city", '"'))


def city_min_fahrenheit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest valid Fahrenheit reading per city; header copies, NA markers and non-numbers skipped."""
    readings = filter_missing_marker(_readings(spark, base_dir), "temp_f_text", MISSING_MARKER)
    valid = readings.select("city", parse_double("temp_f_text").alias("temp_f")).where(F.col("temp_f").isNotNull())
    return valid.groupBy("city").agg(F.min("temp_f").alias("min_temp_f"))


CITY_MIN_FAHRENHEIT_SQL = r"""
SELECT city, min(t) AS min_temp_f FROM (
  SELECT regexp_replace(city, '^"+|"+$', '', 'g') AS city,
         TRY_CAST(regexp_replace(temp_f_text, '^\s+|\s+$', '', 'g') AS DOUBLE) AS t
  FROM weather_readings
  WHERE station <> 'station' AND temp_f_text IS NOT NULL AND NOT contains(temp_f_text, 'NA'))
WHERE t IS NOT NULL GROUP BY city
"""


def city_mean_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean Celsius reading per city and its Fahrenheit equivalent."""
    per_city = _readings(spark, base_dir).groupBy("city").agg(
        F.count("temp_c").alias("readings"), F.avg("temp_c").alias("mean_c")
    )
    return per_city.withColumn("mean_f", celsius_to_fahrenheit("mean_c"))


CITY_MEAN_TEMPERATURE_SQL = r"""
SELECT city, count(temp_c)::BIGINT AS readings, avg(temp_c)::DOUBLE AS mean_c, avg(temp_c)::DOUBLE * 9 / 5 + 32 AS mean_f
FROM (SELECT regexp_replace(city, '^"+|"+$', '', 'g') AS city, temp_c FROM weather_readings WHERE station <> 'station')
GROUP BY city
"""

WEATHER_LINE_SCHEMA = "station string, city string, observed_date string, temp_c int, temp_f string"


def read_weather_lines(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Headerless weather CSV with a declared schema; malformed lines are flagged, or fail when strict."""
    return scan_csv_schema(spark, path, WEATHER_LINE_SCHEMA, strict=strict, malformed_col="malformed")
