"""Helpers on document tables shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Tells documents apart where ids are missing or shared by different texts.

    Keys sort by id, those without one last. Rows equal in id and text have the same key; a null
    text counts as empty.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"))


def without_documents(docs: DataFrame, rejected: DataFrame, key: Column, key_col: str) -> DataFrame:
    """``docs`` without the rows whose ``key`` is among the column ``key_col`` of ``rejected``."""
    gone = rejected.select(F.col(f"{key_col}.id").alias("__gone_id"), F.col(f"{key_col}.digest").alias("__gone_digest"))
    same = (key["digest"] == F.col("__gone_digest")) & key["id"].eqNullSafe(F.col("__gone_id"))
    return docs.join(gone, same, "left_anti")
