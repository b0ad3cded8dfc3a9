"""Exact deduplication: one row per group of documents with the same content stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "smallest", content_hash=F.md5
) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256): one row per document, dropped ones too.

    Documents are grouped by a 128-bit hash of their content together with the content itself, so two
    texts that share a hash are compared byte for byte and never merged. The grouping is combined inside
    each task first: a text copied a million times costs one row per task. Only groups of two or more
    then go back to their members, found by the hash and a second digest.

    Null and empty texts are equal. `keep` says which id of a group stays, 'smallest' or 'largest'; ids
    must be unique, and a repeated id counts as one more copy. Other columns are ignored. An empty table
    gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    chosen = F.min if keep == "smallest" else F.max
    content: Column = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), content.alias("content"))
    groups = (
        rows.groupBy(content_hash("content").alias("hash"), "content")
        .agg(chosen("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select("hash", F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = rows.select("doc_id", content_hash("content").alias("hash"), F.sha2("content", 256).alias("text_sha256"))
    keep_id = F.coalesce("keep_id", "doc_id")
    return members.join(groups, ["hash", "text_sha256"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
