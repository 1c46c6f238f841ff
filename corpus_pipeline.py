"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output documents, and the data directory. All but the last
return documents. ``run`` materializes each stage's output as Parquet in shared storage before the next stage reads it,
so an executor failure only requires recomputing part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, length, size, struct, when

from wardlake.llm.bottom_k import near_duplicates
from wardlake.llm.encoding import tokenizer_file
from wardlake.llm.frames import deduplicate_by_id
from wardlake.llm.mixing import apply_mix
from wardlake.llm.queries import (
    MIN_QUALITY,
    WORD_TOKENIZER,
    train_quality_model,
    read_table,
    training_mix,
)
from wardlake.llm.repeats import remove_repeats
from wardlake.llm.sum_of_squares import pack_documents
from wardlake.operators.joins import lookup
from wardlake.sources.scratch import scratch_path, short_lived_snapshots, snapshot

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Null text is scored as empty, and all rows pass if there are no labels."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.select(DOCUMENT_COLUMNS).where(model.probability("text") >= MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by non-null ID, then keep the first document per near-duplicate cluster. Texts with no words are kept."""
    docs = deduplicate_by_id(docs.select(DOCUMENT_COLUMNS), "doc_id")
    duplicate_ids = snapshot(near_duplicates(docs).where("NOT kept").select("doc_id"))
    return lookup(docs, duplicate_ids, ["doc_id"], "left_anti")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen substrings of at least 100 bytes, and drop documents that become empty as a result.

    Multi-byte characters are never split. Documents without repeats are unchanged, even if their text is null or empty.
    """
    metadata = struct("lang", "source", "n_chars", isnull("text").alias("textless"))
    deduped = remove_repeats(docs, whole_characters=True, carry=metadata).where(
        "length(kept) > 0 OR n_bytes = 0"
    )
    text = when(~col("carried.textless"), col("kept").cast("string"))
    n_chars = when(size("spans") > 0, length(text)).otherwise(col("carried.n_chars"))
    return deduped.select(
        "doc_id",
        text.alias("text"),
        "carried.lang",
        "carried.source",
        n_chars.alias("n_chars"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by non-null ID, then emit zero, one or two copies of each document according to the training mix."""
    docs = deduplicate_by_id(docs.select(DOCUMENT_COLUMNS), "doc_id")
    return apply_mix(docs, training_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into 2,048-token sequences. A document sampled twice by the mix is packed twice."""
    return pack_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return each chunk's position in its sequence."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with short_lived_snapshots(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
