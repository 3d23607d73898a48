"""Apply a page change feed that may contain late, out-of-order or duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

# A document's changes are ordered by crawl time, then by the id assigned when they were enqueued.
VERSION_COLUMNS = ("crawled_at", "change_id")


def _deduplicate_by_key(df: DataFrame, key: str, *order_by) -> DataFrame:
    """Keep the first row per key. Each task drops duplicates before the shuffle, so hot keys are cheap."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return (
        df.withColumn("position", row_number)
        .filter(col("position") == 1)
        .drop("position")
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each document, including deletes."""
    return _deduplicate_by_key(changes, "doc_id", *map(desc, VERSION_COLUMNS))


def get_page_versions(changes: DataFrame) -> DataFrame:
    """Return all page versions in the feed, deduplicated by ``change_id`` and excluding deletes."""
    return _deduplicate_by_key(
        changes.filter(~col("is_deleted")), "change_id", "doc_id"
    )


def get_current_pages(changes: DataFrame) -> DataFrame:
    """Return the rows to upsert into a corpus: the latest version of each changed document, unless deleted."""
    return get_latest_changes(changes).filter(~col("is_deleted"))


def get_superseded_documents(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the stored documents that the changes replace or delete."""
    return docs.join(changes.select("doc_id").distinct(), "doc_id", "semi")
