"""Brute-force reference implementations of periodic runs and prefix tries."""

import hashlib
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def find_periodic_runs(
    words: Sequence, min_words: int = 12
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run by trying every period in ascending order."""
    word_ids: dict = {}
    encoded = np.array([word_ids.setdefault(word, len(word_ids)) for word in words])
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(encoded[period:] == encoded[:-period], prepend=False, append=False)
        )
        spans = boundaries.reshape(-1, 2) + (0, period)
        for start, end in spans[
            spans[:, 1] - spans[:, 0] >= max(min_words, 2 * period)
        ].tolist():
            periods.setdefault((start, end - start), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def summarize_runs(doc_id: int | None, words: list[str]) -> dict:
    runs = find_periodic_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    start, length, period = min(
        runs, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None)
    )
    return {
        "doc_id": doc_id,
        "n_runs": len(runs),
        "start": start,
        "length": length,
        "period": period,
        "exponent_milli": length and 1000 * length // period,
        "runs_sha256": sha256("".join("{},{},{}\n".format(*run) for run in runs)),
        "collapsed_sha256": sha256(
            " ".join(word for i, word in enumerate(words) if i not in dropped_indices)
        ),
    }


def summarize_trie(
    conversations: Mapping[int, Sequence[tuple[str, str]]],
) -> list[dict]:
    """Return one row per distinct conversation prefix. Each conversation is a list of (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])

    rows = {}
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_rows = ids_by_prefix[prefix], [
            rows[(*prefix, turn)] for turn in children[prefix]
        ]
        saved_tokens = (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
        rows[prefix] = {
            "conv_id": ids[0],
            "depth": len(prefix),
            "parent_conv_id": ids_by_prefix[prefix[:-1]][0] if prefix else None,
            "n_convs": len(ids),
            "n_children": len(child_rows),
            "n_leaves": sum(row["n_leaves"] for row in child_rows) or 1,
            "saved_tokens": saved_tokens
            + sum(row["saved_tokens"] for row in child_rows),
            "ends_sha256": sha256(
                ",".join(str(id) for id in ids if len(conversations[id]) == len(prefix))
            ),
        }
    return list(rows.values())
