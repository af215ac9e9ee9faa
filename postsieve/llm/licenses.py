"""Detects each file's licence from its own notice or from the nearest folder that has a licence file.

Passages are matched against templates by the cosine similarity of sparse TF-IDF vectors of unigrams and bigrams. IDF
is computed from the templates alone, so a file's result does not depend on which other files are scanned with it.
Only built-in Spark functions are used, and the distinct notices are the only text that is shuffled.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from math import ceil, log2

import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    lit,
    log,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from postsieve.llm.columns import sha256, nest_row, unnest_row, text_or_empty
from postsieve.llm.license_templates import COMMON_LICENSES, NO_GRANT, Template
from postsieve.operators.broadcasts import broadcast_if_small
from postsieve.operators.frames import prevent_filter_pushdown
from postsieve.operators.skew import salted_lookup
from postsieve.scratch import materialize

MIN_SCORE = 0.7
# Minimum fraction of a line's words that must occur in the notice templates for the line to be part of a header.
MIN_HEADER_SHARE = 2 / 3

# Matches names such as LICENSE, COPYING.LIB, LICENSE-2.0.txt or LICENSE.GPLv3, but not source files such as license.py.
LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)\d?([-_][^/.]+(\.\d+)*)?"
    r"(\.(lesser|lib|runtime|[al]?gpl|apache|bsd|cc|epl|isc|mit|mpl)([-_v\d][^/.]*(\.\d+)*)?)?(\.(txt|md|rst))?\z"
)
VERSION = r"(?:\bv(?:ersion|\.)?\s*|(?<![\d.])(?=\d\.\d))(\d(?:\.[1-9])?)(?!\d)"
WORD = r"\p{L}+|\d+(?:\.\d+)*"
LINE_END = r"[\r\n]+"
SENTENCE_END = r"""[.!?]["'\p{Pe}\p{Pf}]*[\s\p{Z}]+|[。！？]"""
SCORE_DIGITS = 6
# The prefilter does not list terms with a squared weight below this; it bounds them all by their maximum instead.
LOW_WEIGHT_SHARE = 2**-11


def scan_licenses(
    files: DataFrame,
    templates: Sequence[Template] = COMMON_LICENSES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace ``text`` with ``license, score, license_path, inherited``. Requires ``repo`` and ``path`` columns.

    A header is a block of consecutive lines, anywhere in the file, made up mostly of template words. Passages are tried
    in priority order: the full text of a licence file, then headers, then individual lines and sentences. The first
    level to reach ``min_score`` supplies its best-scoring template, with ties broken alphabetically by licence. A
    passage that mentions versions only matches licences with one of those versions or with no version. File length
    does not affect the result.

    Any other unmatched file inherits from the best-scoring licence file in the nearest enclosing folder (including its
    own) of the same repository. An unrecognised licence file propagates a null licence with its ``license_path``,
    since its terms may be more restrictive than those in parent folders.

    Null text is treated as empty, a null repository is treated as a separate repository, and a file with a null path
    inherits nothing. Duplicate rows are preserved, and empty input produces empty output.
    """
    path = col("path")
    is_license_file = coalesce(path.rlike(LICENSE_FILE), lit(False))
    folders = F.filter(
        split(regexp_replace(path, r"[^/]*\z", ""), "/"),
        lambda name: ~name.isin("", "."),
    )
    normalized = nest_row(
        files,
        text=lower(text_or_empty()),
        path=path,
        is_license_file=is_license_file,
        folder=when(
            path.isNotNull(), array_prepend(folders, col("repo").cast("string"))
        ),
    )
    vectors = _build_template_vectors(files.sparkSession, templates)
    prefilter_sql = _build_prefilter_sql("passage.words", vectors, min_score)
    candidates = expr(
        f"filter({_build_tokenized_texts_sql(_build_headers_sql(templates))} || lines, passage -> {prefilter_sql}).text"
    )
    # Licence files are long, entirely legal text and often copied, so deduplicate them before scanning line by line.
    full_text = when(
        col("is_license_file"), regexp_replace("text", LINE_END, "\r")
    ).otherwise("")
    extracted = _add_passages(
        normalized.withColumn("notice", full_text),
        "IF(is_license_file, '', text)",
        candidates,
    )
    notice_hash = when(col("notice") != "", sha256(col("notice")))
    rows = materialize(
        extracted.withColumns(
            {"row": col("row").dropFields("text"), "key": notice_hash}
        )
        .withColumn("row_id", monotonically_increasing_id())
        .drop("text")
    )

    deduplicated = (
        rows.where("key IS NOT NULL")
        .select("key", "is_license_file", "notice")
        .dropDuplicates(["key"])
    )
    notices = _add_passages(deduplicated, "IF(is_license_file, notice, '')", candidates)
    matches = _find_best_matches(notices, vectors, prefilter_sql, min_score)
    rows = rows.drop("notice")
    with_notice = materialize(
        salted_lookup(rows.where("key IS NOT NULL"), matches, ["key"], "row_id", "left")
    )
    scored = with_notice.unionByName(
        rows.where("key IS NULL"), allowMissingColumns=True
    )
    is_resolved = expr("license IS NOT NULL OR is_license_file")
    resolved = scored.where(is_resolved).withColumns(
        {"license_path": path, "inherited": lit(False)}
    )
    unresolved = scored.where(~is_resolved).select(rows.columns)

    inherited = salted_lookup(
        unresolved,
        _resolve_inherited_licenses(unresolved, resolved.where("is_license_file")),
        ["folder"],
        "row_id",
        "left",
    )
    result = resolved.unionByName(
        inherited.withColumn("inherited", isnotnull("license_path"))
    )
    return unnest_row(result, "license", "score", "license_path", "inherited")


def _add_passages(df: DataFrame, text_sql: str, candidates: Column) -> DataFrame:
    """Split the text into ``lines`` and append the passages that ``candidates`` selects from them to ``notice``.

    A notice is a newline-separated list of passages. The first is reserved for the full text of a licence file. Line
    breaks within a passage are stored as carriage returns.
    """
    with_lines = df.withColumn(
        "lines", expr(_build_tokenized_texts_sql(f"split({text_sql}, r'{LINE_END}')"))
    )
    return prevent_filter_pushdown(
        with_lines.withColumn("notice", concat_ws("\n", "notice", candidates))
    ).drop("lines")


def _build_headers_sql(templates: Sequence[Template]) -> str:
    """Build SQL that extracts multi-line licence headers from ``lines``. Lines without words do not end a header."""
    notice_text = " ".join(
        template.text.lower() for template in templates if not template.in_full
    )
    known_count = f"size(filter(line.words, word -> word IN {_listed({'license', *_tokenize_template(notice_text)})}))"
    is_header = f"{known_count} >= {MIN_HEADER_SHARE}D * size(line.words)"
    masked = rf"transform(filter(lines, line -> size(line.words) > 0), line -> IF({is_header}, line.text, '\n'))"
    return rf"filter(split(array_join({masked}, '\r'), '\r?\n[\r\n]*'), run -> contains(run, '\r'))"


def _tokenize_template(text: str) -> list[str]:
    """Tokenize short template text on the driver. This is the Python counterpart of ``_words``."""
    return [word.removesuffix(".0") for word in regex.findall(WORD, text)]


def _build_tokenized_texts_sql(texts_sql: str) -> str:
    return f"transform({texts_sql}, text -> struct(text AS text, {_words('text')} AS words))"


def _words(passage_sql: str) -> str:
    normalized = rf"regexp_replace(replace({passage_sql}, 'licence', 'license'), r'\.0(?<=\d\.0)\b', '')"
    return f"regexp_extract_all({normalized}, r'{WORD}', 0)"


def _build_terms_sql(words_sql: str) -> str:
    return f"concat({words_sql}, array_compact(transform({words_sql}, (word, at) -> word || ' ' || get({words_sql}, at + 1))))"


def _build_prefilter_sql(words_sql: str, vectors: DataFrame, min_score: float) -> str:
    """Build a SQL predicate that is true if a word array, or any contiguous slice of it, could reach ``min_score``.

    A term's share is its squared weight in a template's unit vector. The sum of the shares of a passage's terms is an
    upper bound on its squared cosine similarity. Templates of similar size are tested together using their maximum
    shares, shares are rounded up, and out-of-vocabulary words are skipped. These can only add false positives.
    """
    shares_by_bucket = defaultdict(dict)
    postings = vectors.select("term", inline("weights")).collect()
    template_sizes = Counter(
        (license, template) for _, license, template, _ in postings
    )
    for term, license, template, weight in postings:
        shares = shares_by_bucket[template_sizes[license, template].bit_length() // 2]
        shares[term] = max(shares.get(term, 0), weight**2)
    if not shares_by_bucket:
        return "false"

    threshold = max(min_score - 10**-SCORE_DIGITS, 0) ** 2
    predicate = " OR ".join(
        _build_share_threshold_sql("terms", shares, threshold)
        for shares in shares_by_bucket.values()
    )
    meets_threshold = f"exists(array(array_distinct({_build_terms_sql('words')})), terms -> {predicate})"
    vocabulary = _listed({term for term, *_ in postings if " " not in term})
    known_words = f"filter({words_sql}, word -> word IN {vocabulary})"
    return (
        f"exists(array({known_words}), words -> size(words) > 0 AND {meets_threshold})"
    )


def _build_share_threshold_sql(
    terms_sql: str, shares: dict[str, float], threshold: float
) -> str:
    """Build a SQL predicate that checks whether the shares of the terms sum to at least ``threshold``.

    Shares are rounded up to a few levels because Spark hashes the values of an IN list but scans the keys of a map.
    """
    levels = defaultdict(list)
    for term, share in shares.items():
        if share >= LOW_WEIGHT_SHARE:
            levels[min(2 ** (ceil(3 * log2(share)) / 3), ceil(32 * share) / 32)].append(
                term
            )
    default_share = max(
        (share for share in shares.values() if share < LOW_WEIGHT_SHARE), default=0
    )
    cases = " ".join(
        f"WHEN term IN {_listed(levels[level])} THEN {level}D"
        for level in sorted(levels, reverse=True)
    )
    share = f"CASE {cases} ELSE {default_share}D END" if cases else f"{default_share}D"
    total = f"aggregate({terms_sql}, 0D, (total, term) -> total + {share})"
    return f"size({terms_sql}) >= {int(threshold / max(shares.values()))} AND {total} >= {threshold}D"


def _listed(terms: Iterable[str]) -> str:
    return "(" + ", ".join(f"'{term}'" for term in sorted(terms)) + ")"


def _compute_term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each ``term`` in each lowercase ``passage``."""
    words = prevent_filter_pushdown(
        passages.selectExpr(*keys, f"{_words('passage')} AS words")
    )
    occurrences = words.selectExpr(
        *keys, f"explode({_build_terms_sql('words')}) AS term"
    )
    return occurrences.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _l2_normalize(weights: DataFrame, *keys: str) -> Column:
    return weights["weight"] / sqrt(
        F.sum(weights["weight"] ** 2).over(Window.partitionBy(*keys))
    )


def _build_template_vectors(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Build an inverted index from each ``term`` to its ``idf`` and its L2-normalized template ``weights``."""
    literal = lit([list(map(str, template)) for template in templates]).cast(
        "array<array<string>>"
    )
    rows = spark.range(0, 1, numPartitions=1).select(explode(literal).alias("fields"))
    passages = rows.selectExpr(
        "fields[0] AS license",
        "lower(fields[1]) AS passage",
        "boolean(fields[2]) AS in_full",
    )
    with_ids = passages.distinct().withColumn(
        "template", xxhash64("passage", "in_full")
    )
    terms = _compute_term_frequencies(with_ids, "license", "template", "in_full")

    num_licenses = len(
        {template.license for template in templates if not template.in_full}
    )
    doc_freq = size(
        collect_set(when(~col("in_full"), col("license"))).over(
            Window.partitionBy("term")
        )
    )
    idf = when(doc_freq > 0, 1 + log((1 + num_licenses) / (1 + doc_freq))).otherwise(
        1.0
    )
    weights = terms.withColumn("idf", idf).withColumn("weight", col("tf") * col("idf"))
    normalized = weights.withColumn(
        "template_weight", _l2_normalize(weights, "license", "template")
    )
    postings = collect_list(struct("license", "template", "template_weight")).alias(
        "weights"
    )
    return broadcast_if_small(
        materialize(normalized.groupBy("term", "idf").agg(postings))
    )


def _find_best_matches(
    notices: DataFrame, vectors: DataFrame, prefilter_sql: str, min_score: float
) -> DataFrame:
    """Return the best ``license`` and ``score`` for each matching ``key``. All steps reuse the partitioning by key."""
    parts = split("notice", "\n")
    sentences = flatten(
        transform(
            F.slice(parts, 2, size(parts)), lambda text: split(text, SENTENCE_END)
        )
    )
    segmented = notices.select(
        "key", parts.alias("given"), array_except(sentences, parts).alias("sentences")
    )
    candidates_sql = f"given || filter({_build_tokenized_texts_sql('sentences')}, passage -> {prefilter_sql}).text AS passages"
    candidates = prevent_filter_pushdown(
        segmented.selectExpr("key", "size(given) AS uncut", candidates_sql)
    )
    priority = expr(
        r"CASE WHEN number = 0 THEN 0 WHEN number < uncut AND contains(passage, '\r') THEN 1 ELSE 2 END"
    )
    versions = array_distinct(regexp_extract_all("passage", lit(VERSION), 1))
    passages = candidates.select(
        "key", "uncut", posexplode("passages").alias("number", "passage")
    )
    annotated = passages.withColumns({"turn": priority, "versions": versions})
    frequencies = _compute_term_frequencies(
        annotated, "key", "number", "turn", "versions"
    )
    terms = frequencies.join(vectors.drop("weights"), "term", "left")
    weights = terms.withColumn("weight", col("tf") * coalesce("idf", lit(1.0)))
    # Join the large template weight arrays after the window, which would otherwise sort and spill them.
    scores = (
        weights.withColumn("unit", _l2_normalize(weights, "key", "number"))
        .join(vectors.drop("idf"), "term")
        .select("key", "number", "turn", "versions", "unit", inline("weights"))
        .groupBy("key", "number", "turn", "versions", "license", "template")
        .agg(
            F.round(F.sum(col("unit") * col("template_weight")), SCORE_DIGITS).alias(
                "score"
            )
        )
    )
    sort_key = struct(col("license") == NO_GRANT, "turn", -col("score"), "license")
    best = min_by(struct("license", "score"), sort_key).alias("best")
    version = regexp_extract("license", VERSION, 1)
    version_ok = (
        (version == "") | (size("versions") == 0) | array_contains("versions", version)
    )
    return (
        scores.where(version_ok & (col("score") >= min_score))
        .groupBy("key")
        .agg(best)
        .select("key", "best.*")
    )


def _resolve_inherited_licenses(
    files: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Return the licence each ``folder`` inherits. A folder is an array of its repository and path segments."""
    license_info = struct("license", "score", "license_path")
    folder_licenses = license_files.groupBy(col("folder").alias("ancestor")).agg(
        min_by(
            license_info, struct(-zeroifnull("score"), "license_path", "license")
        ).alias("grant")
    )
    ancestors = expr("transform(folder, (name, at) -> slice(folder, 1, at + 1))")
    folder_ancestors = (
        files.select("folder")
        .distinct()
        .select("folder", explode(ancestors).alias("ancestor"))
    )
    candidates = salted_lookup(
        folder_ancestors, folder_licenses, ["ancestor"], spread_by="folder"
    )
    nearest = max_by("grant", size("ancestor")).alias("grant")
    return candidates.groupBy("folder").agg(nearest).select("folder", "grant.*")
