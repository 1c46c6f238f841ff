"""Queries that run the LLM operators with production settings on the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    regexp_instr,
    sha2,
    size,
    substring_index,
    when,
)

from wardlake.llm.attribution import attribute_tokens, consecutive_sections
from wardlake.llm.bottom_k import near_duplicates
from wardlake.llm.encoding import tokenizer_file
from wardlake.llm.grid_order import near_duplicate_vectors
from wardlake.llm.host_paths import extract_main_text
from wardlake.llm.max_score import quantize_vector, top_k_matches
from wardlake.llm.mixing import plan_mix
from wardlake.llm.repeats import remove_repeats
from wardlake.llm.subword_classifier import SubwordClassifier, train_classifier
from wardlake.llm.sum_of_squares import pack_documents
from wardlake.llm.token_matrices import pack_token_matrices, write_token_matrices
from wardlake.sources.scratch import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_OF_TEXT = 49407
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
MIN_QUALITY = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_model(docs: DataFrame, labels: DataFrame) -> SubwordClassifier:
    """Train the quality classifier, excluding the held-out labels."""
    return train_classifier(docs, labels.where(~is_held_out()), label_col="quality")


def training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, cycling source weights 5, 2 and 1, with at most two epochs each."""
    return plan_mix(docs, (5, 2, 1), budget_share=1.5, max_epochs=2)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using the content paths shared by pages from the same host."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.8."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.8
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other quantized embeddings by inner product for each id that is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector(col("embedding")).alias("weights")
    )
    matches = top_k_matches(
        vectors, vectors.where("vec_id % 100 = 0"), "vec_id", k=10, skip_own_id=True
    )
    return matches.withColumnRenamed("doc_id", "vec_id")


def token_matrices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as packed sequences of 2,048 token ids and read them back."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = tokenizer_file(WORD_TOKENIZER)
    packed = pack_token_matrices(
        docs, tokenizer, end_id=WORD_END_OF_TEXT, pad_id=WORD_END_OF_TEXT
    )
    return write_token_matrices(packed, output or scratch_path(spark, "token-matrices"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of at least 100 bytes, keeping the first occurrence, and return per-document statistics."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that are connected by a cosine similarity of at least 0.9."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's lead sentence, body and closing line (where boilerplate is common)."""
    text = coalesce("text", lit(""))
    first_sentence_end = regexp_instr(text, lit(r"[.!?]\s|.\n"))
    sections = consecutive_sections(
        lead=when(first_sentence_end > 0, first_sentence_end + 1).otherwise(
            length(text)
        ),
        body=length(text) - length(substring_index(text, "\n", -1)),
        closing=length(text),
    )
    return attribute_tokens(
        read_table(spark, data_dir, "documents"),
        sections,
        tokenizer_file(BYTE_TOKENIZER),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and score every document, flagging those held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.probability("text").alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of copies of each document so that every source meets its target word count."""
    return training_mix(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences using the sum-of-squares bin packing heuristic."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER)
    )
