"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
the ``documents`` schema. Intermediate results are materialized to shared storage, so losing an executor only requires
recomputing part of one stage. Every stage accepts texts of any length, ignores extra columns regardless of their
names, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from postsieve.llm import (
    exact_dedup,
    language_id,
    minhash,
    packing,
    queries,
    substring_dedup,
)
from postsieve.scratch import materialize, scratch_scope, write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not mostly in one of the labelled languages.

    Unlabelled documents can pass the filter. Tie-breaking between languages does not affect the result, and duplicate
    rows are kept or dropped together. Raises ``ValueError`` if there are texts with letters but none is labelled.
    """
    model = language_id.fit_language_model(docs)
    if not model.languages and not docs.where(col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError(
            "No document has both a letter and a lang, so no language can be learned"
        )
    return language_id.filter_by_language_score(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace. Null and blank texts are all treated as equal.

    Keeps the longest text, breaking ties by smallest id. Only one row is kept, even among duplicate or fully tied rows.
    """
    return exact_dedup.drop_exact_duplicates_by_bitmap(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates that share 80% of their five-word shingles. Texts without words are always kept.

    Keeps the row with the smallest id in each cluster. Only one row is kept, even among duplicate rows or tied ids.
    """
    return minhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that duplicate an earlier 100-byte substring, and drop documents left empty as a result.

    Null and empty texts pass through unchanged. Texts with the same id are ordered by hash, and duplicate rows each
    get the result that a single row would.
    """
    return substring_dedup.deduplicate_text(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a 2,048-token sequence. A null or empty text counts as a one-token chunk.

    Duplicate rows, and chunks with the same length and id, are each assigned their own position.
    """
    return queries.build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in the folder."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def write_training_data(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Like ``run``, but write the training data and return the packed sequences with their token ids.

    Writes the cleaned texts to ``<output_dir>/documents.parquet`` and sequences to ``<output_dir>/sequences.parquet``.
    """
    docs = queries.read_documents(spark, sf_dir)
    *upstream_stages, (_, last_filter), _ = STAGES
    with scratch_scope(spark):
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        docs = write_table(
            last_filter(spark, docs, sf_dir), f"{output_dir}/documents.parquet"
        )
        sequences = packing.assemble_sequences(
            packing.assign_to_sequences(queries.chunk_documents(docs))
        )
        return write_table(sequences, f"{output_dir}/sequences.parquet")
