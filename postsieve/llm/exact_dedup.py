"""Two-pass exact deduplication with a Bloom filter, using only built-in functions.

Two texts are duplicates if they are identical after removing all ASCII whitespace. Null is treated as empty, so
null, empty and blank texts form one group. Each group keeps the row with the most characters, breaking ties by the
smallest ``doc_id``, nulls last. Exactly one row is kept even if several tie on both. Empty input produces empty
output.

The first pass builds a filter of potentially duplicated digests. In the second, rows that miss the filter are
unique and pass straight through. Only the remaining candidates are shuffled, after a partial aggregation reduces
each group of duplicates to one row per task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    struct,
)

from postsieve.llm.bloom import MAX_BLOCKS, build_duplicate_key_filter
from postsieve.llm.columns import (
    doc_id_sort_key,
    sha256,
    nest_row,
    unnest_row,
    text_or_empty,
)
from postsieve.llm.row_removal import MAX_BITMAPS, materialize_with_row_ids, remove_rows
from postsieve.operators.skew import SaltedGroups
from postsieve.scratch import materialize

ASCII_WHITE_SPACE = " \t\n\v\f\r"


def mark_exact_duplicates(
    docs_df: DataFrame, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row, without shuffling any text."""
    digests_df = materialize(
        _with_digest(docs_df)
        .drop("row")
        .withColumn("row_id", monotonically_increasing_id())
    )
    candidates_df, unique_df = _rank_duplicate_candidates(digests_df, max_blocks)
    hex_digest_expr = "lower(hex(digest)) AS text_sha256"
    marked_df = candidates_df.selectExpr(
        "doc_id",
        "winner.doc_id AS keep_id",
        "size AS group_size",
        "row_id = winner.row_id AS kept",
        hex_digest_expr,
    )
    return marked_df.unionByName(
        unique_df.selectExpr(
            "doc_id",
            "doc_id AS keep_id",
            "1L AS group_size",
            "true AS kept",
            hex_digest_expr,
        )
    )


def drop_exact_duplicates(
    docs_df: DataFrame, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Drop exact duplicates, preserving all columns. Only the texts of duplicate candidates are shuffled.

    This avoids materializing the input and works best with few duplicates. Many duplicates saturate the filter,
    causing most rows to be shuffled.
    """
    nested_df = nest_row(
        docs_df,
        digest=_hash_normalized_text(),
        precedence=_dedup_sort_key(length(text_or_empty())),
    )
    candidates_df, unique_df = build_duplicate_key_filter(
        nested_df, "digest", docs_df.count(), max_blocks
    ).split(nested_df, "digest")
    deduplicated_df = candidates_df.groupBy("digest").agg(
        min_by("row", "precedence").alias("row")
    )
    return unnest_row(unique_df.select("row").union(deduplicated_df.select("row")))


def drop_exact_duplicates_by_bitmap(
    docs_df: DataFrame, max_blocks: int = MAX_BLOCKS, max_bitmaps: int = MAX_BITMAPS
) -> DataFrame:
    """Like ``drop_exact_duplicates``, but hash each text once and never shuffle it, even if the filter is saturated.

    The trade-off is materializing the input in the shared folder, twice if the dropped rows need more than
    ``max_bitmaps`` bitmaps.
    """
    nested_df = materialize_with_row_ids(_with_digest(docs_df))
    candidates_df, _ = _rank_duplicate_candidates(nested_df.drop("row"), max_blocks)
    return unnest_row(
        remove_rows(
            nested_df, candidates_df.where("row_id != winner.row_id"), max_bitmaps
        )
    )


def _with_digest(docs_df: DataFrame) -> DataFrame:
    return nest_row(
        docs_df,
        doc_id=col("doc_id"),
        digest=_hash_normalized_text(),
        n_chars=length(text_or_empty()),
    )


def _rank_duplicate_candidates(
    digests_df: DataFrame, max_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into duplicate candidates, with their group's ``winner`` and ``size``, and known unique rows."""
    candidates_df, unique_df = build_duplicate_key_filter(
        digests_df, "digest", digests_df.count(), max_blocks
    ).split(digests_df, "digest")
    groups = SaltedGroups(candidates_df, ["digest"], spread_by="row_id")
    sort_key = struct(_dedup_sort_key(col("n_chars")), "row_id")
    group_summary_df = groups.agg(
        min_by(struct("doc_id", "row_id"), sort_key).alias("winner"),
        count("*").alias("size"),
    )
    return groups.join(group_summary_df), unique_df


def _hash_normalized_text() -> Column:
    return sha256(
        reduce(
            lambda text, char: replace(text, lit(char)),
            ASCII_WHITE_SPACE,
            text_or_empty(),
        )
    )


def _dedup_sort_key(n_chars: Column) -> Column:
    """Return a sort key that puts the row to keep first: longest text, then smallest ``doc_id``, nulls last."""
    return struct((-n_chars).alias("shortness"), doc_id_sort_key().alias("id"))
