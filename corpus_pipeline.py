"""Turn raw documents into training sequences: filter by toxicity and quality, deduplicate, then pack.

Each stage reads the materialized output of the previous one, so a failure only loses the work of the current stage.
The filters preserve all input columns. Null or empty texts pass the toxicity filter but fail the quality filter.
Deduplication keeps one row per set of duplicates, unless they have no id. Empty input yields empty output throughout.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthmark.llm.near_duplicates import drop_near_duplicates
from hearthmark.llm.quality import filter_by_quality
from hearthmark.llm.queries import build_packing_plan, read_corpus_table
from hearthmark.llm.tasks import materialize_table
from hearthmark.llm.toxicity import drop_toxic_documents, train_toxicity_model


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a clause grammar model trained on the labels in ``sf_dir``."""
    return drop_toxic_documents(
        docs, train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rule or a threshold validated on the labels in ``sf_dir``."""
    return filter_by_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4,096-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_junk),
    ("near_duplicates", remove_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs
