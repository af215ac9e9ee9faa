"""Predefined queries that run the corpus operators on a directory of ``documents``, ``pages`` and ``conversations``.

Each returns digests and counts instead of texts and token ids, so that two runs are cheap to compare. Vocabulary
files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha1,
    sha2,
    size,
    when,
)

from postsieve.llm import (
    exact_dedup,
    language_id,
    minhash,
    packing,
    periodic_runs,
    prefix_trie,
    spotsigs,
    substring_dedup,
    token_shards,
    warc,
)
from postsieve.llm.bpe import BytePairCodec
from postsieve.llm.columns import text_or_empty
from postsieve.scratch import new_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
END_OF_SHARDED_DOCUMENT = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def get_vocabulary_path(name: str, vocab_dir: str | None = None) -> str:
    return f"{vocab_dir or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and of the decoded bytes."""
    codec = BytePairCodec(spark, get_vocabulary_path(BYTE_RANKS))
    encoded = read_documents(spark, data_dir).select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return encoded.select(
        "doc_id",
        size("coded.token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("coded.token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    return exact_dedup.mark_exact_duplicates(read_documents(spark, data_dir))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a 2,048-token sequence."""
    return build_packing_plan(read_documents(spark, data_dir))


def chunk_documents(docs: DataFrame) -> DataFrame:
    return packing.tokenize_and_chunk(
        docs, get_vocabulary_path(WORD_TOKENIZER), END_OF_DOCUMENT, by_word=True
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign chunks to sequences, replacing their token ids with a checksum to avoid shuffling tokens."""
    return packing.assign_to_sequences(
        chunk_documents(docs).withColumn("ids_crc32", crc32("tokens")).drop("tokens")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    return minhash.mark_near_duplicates(
        read_documents(spark, data_dir), minhash.MinHash(shingle_words=2)
    )


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose spot signatures have a Jaccard similarity of at least 0.8."""
    return spotsigs.cluster_by_spot_signatures(read_documents(spark, data_dir))


def compare_fingerprints(texts: DataFrame) -> DataFrame:
    """For rows of ``doc_id, text, edited, next``, fingerprint the text and compute its similarity to the other two.

    Null texts are treated as empty, and two empty texts match. Duplicate rows are preserved.
    """
    spot_sigs = spotsigs.SpotSigs()
    fingerprinted = texts.select(
        "doc_id",
        length(text_or_empty()).cast("bigint").alias("n_chars"),
        sha2(text_or_empty("edited"), 256).alias("edited_sha256"),
        spot_sigs.fingerprints(own="text", edited="edited", next="next").alias("spots"),
    )
    text_sigs, edited_sigs, next_sigs = (
        col("spots")[name] for name in ("own", "edited", "next")
    )
    return fingerprinted.select(
        *("doc_id", "n_chars", "edited_sha256"),
        spotsigs.as_string(text_sigs).alias("fingerprint"),
        spotsigs.as_string(edited_sigs).alias("edited_fingerprint"),
        spotsigs.jaccard_similarity(text_sigs, edited_sigs).alias("near_edited"),
        spotsigs.jaccard_similarity(text_sigs, next_sigs).alias("near_next"),
        spot_sigs.length_partition(size(text_sigs)).alias("length_partition"),
        spot_sigs.matches(text_sigs, edited_sigs).alias("matches_edited"),
        spot_sigs.matches(text_sigs, next_sigs).alias("matches_next"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", fold.eqNullSafe(2).alias("held_out")
    )
    model = language_id.fit_language_model(docs.where("NOT held_out"))
    return language_id.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier 100-byte substrings, with a digest of the remainder."""
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    return substring_dedup.remove_duplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files to shared scratch storage, then read them back and summarize each record."""
    output_dir = new_path(spark, "warc")
    warc.write_archives(
        read_pages(spark, data_dir), output_dir, captured_at=datetime.now(UTC)
    )
    records = warc.read_archives(spark, output_dir).records.select(
        *("page_id", "record_type", "record_id", "refers_to"),
        col("page_id").alias("response_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    return warc.resolve_revisits(
        records, "response_id", "payload_bytes", "payload_digest"
    ).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type"),
        when(col("record_type") == "revisit", col("response_id")).alias("refers_to"),
    )


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token id shards to shared scratch storage, then read them back and summarize each document."""
    docs = read_documents(spark, data_dir)
    output_dir = new_path(spark, "token-shards")
    tokenizer_path = get_vocabulary_path(WORD_TOKENIZER)
    corpus = token_shards.write_shards(
        docs, output_dir, tokenizer_path, END_OF_SHARDED_DOCUMENT, by_word=True
    )
    return corpus.documents().select(
        "doc_id", "start", "n_tokens", crc32("tokens").alias("ids_crc32")
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, earliest longest run, and digests of its runs and collapsed text."""
    longest_run = (
        "array_min(transform(runs, run -> struct(-run.length, run))).run AS longest"
    )
    run_lines = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    return (
        periodic_runs.find_runs(docs.select("doc_id", "text"))
        .selectExpr("*", longest_run)
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "longest.*",
            "1000 * longest.length DIV longest.period AS exponent_milli",
            f"sha2(array_join({run_lines}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def summarize_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each trie node, keyed by smallest ``conv_id`` and depth, with a digest of the ids that end there."""
    nodes, paths = prefix_trie.build_trie(turns, conversations)
    return nodes.join(
        prefix_trie.hash_terminal_conversation_ids(paths).hint("merge"), "node", "left"
    ).selectExpr(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        "saved_size AS saved_tokens",
        "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
    )
