"""Size-limited sampling of labelled documents for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from hearthmark.llm.tasks import materialize_table, sanitize_text
from hearthmark.operators.skew import join_lookup


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return a materialized sample of up to ``limit`` labelled documents: ``doc_id``, ``label`` and the full ``text``.

    Sampling is based on a hash of the id and is class-balanced, provided each label has enough documents. Null ids
    and labels are dropped. Rows are deduplicated by id, taking the maximum label and text.
    """
    deduped_labels = (
        labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    with_count_df = join_lookup(
        deduped_labels, deduped_labels.groupBy("label").count(), ["label"]
    )
    sort_key = (xxhash64("doc_id", lit("sample")) / 2.0**64 + 0.5) * col("count")
    # Each label has about d keys below d, so larger keys cannot be selected. Drop them before the single-task top-k.
    sample_df = (
        with_count_df.where(sort_key <= 2 * limit + 100)
        .orderBy(sort_key, "doc_id")
        .limit(limit)
        .select("doc_id", "label")
    )
    text_df = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        broadcast(sample_df), "doc_id"
    )
    return materialize_table(
        text_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )
