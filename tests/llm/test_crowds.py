import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from postsieve.llm.crowds import prune_large_groups
from postsieve.llm.minhash import MinHash, mark_near_duplicates

BLOCK_ROWS = 4
SIMILARITY_THRESHOLD = Fraction(4, 5)


def make_feature_set(doc_id, num_shared, num_unique):
    """Build a synthetic set of shared boilerplate features and features unique to this document."""
    return {
        *range(num_shared),
        *range(1000 * (doc_id + 1), 1000 * (doc_id + 1) + num_unique),
    }


def generate_varied_feature_sets(seed, count):
    """Generate sets of varying size. A third are edited copies, so many pairs fall near any threshold."""
    rng, sets = random.Random(seed), []
    for doc_id in range(count):
        if doc_id % 3 == 2:
            source = sorted(rng.choice(sets))
            sets.append(
                set(rng.sample(source, len(source) - rng.randrange(9)))
                | make_feature_set(doc_id, 0, rng.randrange(9))
            )
        else:
            sets.append(make_feature_set(doc_id, 40, rng.randrange(5, 25)))
    return sets


def find_similar_pairs(sets, threshold):
    pairs = combinations(range(len(sets)), 2)
    return {
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }


def get_pruned_rows(spark, sets, threshold=SIMILARITY_THRESHOLD, component="node"):
    """Put all sets in a single group, prune it, and return the remaining rows."""
    features = spark.createDataFrame(
        list(enumerate(map(sorted, sets))), "node bigint, features array<bigint>"
    )
    members = features.selectExpr(
        "-7L AS group", "node", f"{component} AS component", "1 AS weight"
    )
    return prune_large_groups(
        members, lambda nodes: nodes.join(features, "node"), threshold, BLOCK_ROWS
    ).collect()


def get_cross_component_pairs(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.node):
        groups[row.group].append(row)
    pairs = (pair for group in groups.values() for pair in combinations(group, 2))
    return {(a.node, b.node) for a, b in pairs if a.component != b.component}


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 4), SIMILARITY_THRESHOLD, Fraction(9, 10)]
)
def test_pruning_keeps_all_similar_pairs_with_few_false_positives(spark, threshold):
    sets = generate_varied_feature_sets(threshold.denominator, 600)
    candidates = get_cross_component_pairs(get_pruned_rows(spark, sets, threshold))
    expected = find_similar_pairs(sets, threshold)
    assert expected and expected <= candidates
    assert len(candidates) < len(sets) ** 2 / 10


def test_keeps_pair_at_threshold_and_prunes_pairs_just_below(spark):
    sets = [
        make_feature_set(0, 40, 5),
        make_feature_set(1, 40, 5),
        *(make_feature_set(doc_id, 40, 6) for doc_id in range(2, 2000)),
    ]
    assert sorted(row.node for row in get_pruned_rows(spark, sets)) == [0, 1]


def test_hub_document_does_not_create_candidate_pairs_between_its_neighbours(spark):
    sets = [
        make_feature_set(0, 40, 0),
        *(make_feature_set(doc_id, 40, 8) for doc_id in range(1, 500)),
    ]
    assert get_cross_component_pairs(get_pruned_rows(spark, sets)) == {
        (0, doc_id) for doc_id in range(1, 500)
    }


def test_sets_without_rare_features_stay_in_their_group(spark):
    rng = random.Random(1)
    rows = get_pruned_rows(spark, [set(rng.sample(range(100), 85)) for _ in range(100)])
    assert sorted((row.group, row.node) for row in rows) == [
        (-7, node) for node in range(100)
    ]


def test_group_dominated_by_one_component_is_not_pruned(spark):
    rows = get_pruned_rows(
        spark,
        [make_feature_set(doc_id, 40, 6) for doc_id in range(100)],
        component="least(node, 5)",
    )
    assert sorted((row.group, row.node) for row in rows) == [
        (-7, node) for node in range(100)
    ]


def test_components_match_brute_force_with_shared_boilerplate(make_docs):
    sets = generate_varied_feature_sets(0, 450)
    expected = list(range(len(sets)))
    for a, b in find_similar_pairs(sets, SIMILARITY_THRESHOLD):
        low, high = sorted((expected[a], expected[b]))
        expected = [low if label == high else label for label in expected]
    docs = make_docs(
        [(doc_id, " ".join(map(str, words))) for doc_id, words in enumerate(sets)]
    )
    marked_rows = (
        mark_near_duplicates(docs, MinHash(shingle_words=1), BLOCK_ROWS)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in marked_rows] == expected
