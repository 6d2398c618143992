"""Input table schemas, and the text sanitization and row key helpers shared by all operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.arrays import make_struct
from tillcast.operators.movement import join_skewed_lookup
from tillcast.sources.scratch import checkpoint
from tillcast.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = Table("pages", "page_id bigint, url string, html string")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def row_key(*columns: str) -> Column:
    """Build a non-null key that uses a hash of ``columns`` to distinguish rows with a null or duplicate ``doc_id``.

    Keys sort by ``doc_id``, with null ids last.
    """
    content_hash = F.xxhash64(*(F.xxhash64(column) for column in columns))
    return make_struct(
        unnamed=F.col("doc_id").isNull(), doc_id=F.col("doc_id"), content=content_hash
    ).alias("key")


def apply_filter_results(
    docs: DataFrame, columns: Sequence[str], results: DataFrame, once: bool = False
) -> DataFrame:
    """Return the documents marked ``kept`` in ``results``, which is keyed by `row_key` over ``columns``.

    If ``once`` is set, rows are also deduplicated by key. When all keys are unique, a single join is enough.
    """
    key_stats = results.groupBy("key").agg(
        F.min("kept").alias("kept"), F.count("*").alias("rows")
    )
    flagged_keys = checkpoint(key_stats.filter(~F.col("kept") | (F.col("rows") > 1)))
    num_flagged_keys, num_duplicate_keys = flagged_keys.agg(
        F.count("*"), F.count_if(F.col("rows") > 1)
    ).first()
    keyed_docs = docs.select(row_key(*columns), F.struct("*").alias("row"))
    if not num_duplicate_keys:
        return keyed_docs.join(flagged_keys, "key", "anti").select("row.*")

    # Only duplicate keys can skew the join.
    kept_docs = join_skewed_lookup(
        keyed_docs, flagged_keys, ["key"], "rows", num_flagged_keys
    ).filter("kept IS NOT false")
    if once:
        kept_docs = kept_docs.filter("kept IS NULL").union(
            kept_docs.filter("kept").dropDuplicates(["key"])
        )
    return kept_docs.select("row.*")
