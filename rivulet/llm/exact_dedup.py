"""Documents with identical texts, found without sending a large group of copies to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parts that the copies of one text are dealt over before the last step.
SALTS = 32


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8, as lowercase hex."""
    return F.sha2(text, 256)


def _combine(rows: DataFrame) -> DataFrame:
    """Per distinct ``text`` (with its ``digest``), the largest ``id`` and the number of rows.

    Copies are combined within each task, then per digest and salt, then over the salts, so the last
    step gets at most ``SALTS`` rows for a text. Every step compares full contents.
    """
    salted = (
        rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)))
        .groupBy("digest", "salt", "text")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    return salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=text_digest) -> DataFrame:
    """One whole row of each group of equal texts, the one with the largest id.

    The row travels with its text while copies are combined, so exactly one stays even if ids are
    null, repeated or shared by different texts. Among rows with the same id, the other columns
    decide, in their order; they must be of types that can be compared. A null id stays only in a
    group without any other. A null text counts as empty, but comes back as it was.
    """
    others = [c for c in docs.columns if c not in (id_col, text_col)]
    names = {c: f"c{k}" for k, c in enumerate([id_col, *others])}
    row = F.struct(*(F.col(c).alias(name) for c, name in names.items()), F.col(text_col).isNotNull().alias("has_text"))
    rows = docs.select(row.alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = _combine(rows.withColumn("digest", digest(F.col("text"))))
    text = F.when(F.col("keep_id.has_text"), F.col("text"))
    return texts.select(*((text if c == text_col else F.col(f"keep_id.{names[c]}")).alias(c) for c in docs.columns))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=text_digest) -> DataFrame:
    """Groups of equal texts; of each group the row with the largest id stays.

    Memberships are looked up by digest alone; should two different texts ever share a digest, the
    job fails rather than merging them.

    Returns one row per input row: the id, ``text_digest``, ``keep_id`` (id of the row that stays),
    ``group_size`` (rows) and ``kept``. A null text counts as empty. Rows that repeat the largest
    id are one document and are all kept; a null id is kept only in a group without any other.
    Other columns have no influence.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("digest", digest(F.col("text")))
    texts = _combine(rows)
    clash = F.raise_error(F.concat(F.lit("different texts share the digest "), F.col("digest")))
    groups = texts.groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"), F.count(F.lit(1)).alias("texts")
    )
    size = F.when(F.col("texts") > 1, clash.cast("long")).otherwise(F.col("group_size"))
    # Keyed by the digest's bytes, both sides are shuffled for the join alone, and adaptive execution
    # can split the members of a large group over several tasks.
    groups = groups.select(F.encode("digest", "utf-8").alias("key"), "digest", "keep_id", size.alias("group_size"))
    members = rows.select("id", F.encode("digest", "utf-8").alias("key"))
    return members.join(groups, "key").select(
        F.col("id").alias(id_col), F.col("digest").alias("text_digest"), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
    )
