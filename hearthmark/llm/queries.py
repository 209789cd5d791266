"""Corpus jobs. Each runs one operator with its production settings over a full table in the input folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from hearthmark.llm.block_search import nearest_vectors
from hearthmark.llm.html_extraction import extract_main_text
from hearthmark.llm.language_id import identify_language, train_language_model
from hearthmark.llm.lm_scoring import score_texts
from hearthmark.llm.near_duplicates import find_near_duplicates
from hearthmark.llm.packing import chunk_documents, pack_chunks
from hearthmark.llm.quality import assess_quality
from hearthmark.llm.tokenization import encode_documents
from hearthmark.llm.toxicity import score_toxicity, train_toxicity_model
from hearthmark.llm.warc import write_archive
from hearthmark.session import configure


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{table_name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC-32 of its id as a string. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, hashing both results for comparison with other tokenizers."""
    encoded_df = encode_documents(
        read_corpus_table(spark, folder, "documents"), decoded=True
    )
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    return identify_language(
        docs, train_language_model(docs.where(~held_out)), held_out.alias("held_out")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact and near-duplicate documents and flag the one to keep in each group."""
    return find_near_duplicates(read_corpus_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of a third of them from training."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(1, 3)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, folder, "labels").where(~held_out)
    )
    return score_toxicity(docs, model, held_out.alias("held_out"))


def archive_round_trip(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Archive all pages, then fetch each one through the capture index and hash its payload."""
    pages = read_corpus_table(spark, folder, "pages")
    return (
        write_archive(pages, out)
        .fetch(pages)
        .selectExpr(
            "page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS payload_digest",
            "record_type",
            "refers_to",
        )
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is a multiple of 50, excluding self-matches."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page, along with its length in code points."""
    text_df = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return text_df.selectExpr(
        *text_df.columns[:3], "bigint(length(text)) AS n_chars", *text_df.columns[3:]
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score the likelihood of each document under language models trained on 90% of the corpus."""
    return score_texts(
        read_corpus_table(spark, folder, "documents"), held_out=in_fold(0, 10)
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed 4,096-token sequences, with a checksum of its token ids."""
    chunks = chunk_documents(docs)
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build the packing plan for all documents."""
    return build_packing_plan(read_corpus_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics for every document and check them against cutoffs calibrated per language."""
    return assess_quality(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "labels"),
    )
