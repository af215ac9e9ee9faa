"""Synthetic test data and brute-force reference implementations for several operators."""

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()

# Names the operators use for intermediate or output columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = "row key digest count size id doc version list node position _salt _block Kept score a.b".split()


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = SYLLABLES,
    common: Sequence[str] = ("the", "of"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(common)
            if rng.random() < 0.25
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents covering nulls, blanks, non-Latin scripts, very long text, duplicate rows and duplicate IDs."""
    duplicate_row = (9006, generate_text(906, 60))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\v\f"),
        (9003, "word"),
        (
            9004,
            "Straße İstanbul ΟΔΟΣ 漢字かな é e\u0301 😀\u00a0x\u2028y\x00z\x1f it's  \n\n  <|endoftext|> 12345 ?!  ",
        ),
        (9005, generate_text(905, 30_000)),
        duplicate_row,
        duplicate_row,
        (9007, generate_text(907, 50)),
        (9007, generate_text(908, 50)),
        (None, generate_text(909, 40)),
        (None, None),
        (-5, "1234 5678 ..."),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_conflicting_columns_preserved(
    row: dict, replaced: Iterable[str] = ()
) -> None:
    assert all(
        row[name] == f"own {name}"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in replaced
    )


def read_documents(folder: str) -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_component_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component by checking every pair of row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in combinations(range(len(ids)), 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
