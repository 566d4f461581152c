"""Word counts and line statistics over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import piece_count
from rivulet.operators.aggregates import rank_by_count, top_k, word_count
from rivulet.sources.files import scan_text
from rivulet.sources.tables import read_table


def word_count_space_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every token between single spaces (empty tokens included) over all lines."""
    return word_count(read_table(spark, base_dir, "text_lines"), "value", split="space")


WORD_COUNT_SPACE_SPLIT_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
GROUP BY word
"""


def word_frequency_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitespace-separated tokens by frequency, most frequent first, then by token."""
    counts = word_count(read_table(spark, base_dir, "text_lines"), "value", split="whitespace")
    return rank_by_count(counts, "word", "count")


# RE2 has no Unicode white-space class, so the White_Space code points are listed.
WORD_FREQUENCY_RANKED_SQL = r"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(value,
      '[^\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS word
      FROM text_lines)
GROUP BY word
"""


def top_words_20(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequent whitespace-separated tokens, numbered 1 to 20."""
    counts = word_count(read_table(spark, base_dir, "text_lines"), "value", split="whitespace")
    ranked = top_k(counts, 20, [F.col("count").desc(), F.col("word").asc()])
    return ranked.select(F.col("rank").cast("int"), "word", "count")


TOP_WORDS_20_SQL = r"""
SELECT (row_number() OVER (ORDER BY count DESC, word))::INTEGER AS rank, word, count FROM (
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(value,
      '[^\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS word
      FROM text_lines)
GROUP BY word ORDER BY count DESC, word LIMIT 20)
"""


def line_token_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces per line when split on every single space (k spaces give k + 1 pieces)."""
    lines = read_table(spark, base_dir, "text_lines")
    return lines.select("line_id", piece_count("value", " ").cast("int").alias("pieces"))


LINE_TOKEN_SIZES_SQL = """
SELECT line_id, (length(value) - length(replace(value, ' ', '')) + 1)::INTEGER AS pieces FROM text_lines
"""


def scan_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every text file in a folder, as ``value``."""
    return scan_text(spark, folder)
