import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridrisk.llm import jaccard_join
from gridrisk.llm.jaccard_join import find_jaccard_components
from gridrisk.llm.parity import PigeonholeScheme, Sets
from gridrisk.llm.queries import shingle_components
from gridrisk.llm.sieve import split_by_key_filter, anti_join
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text
from tests.support import collect_sorted


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_jaccard_join(
    rows: list[tuple], percent: int = 80, width: int = 5
) -> list[tuple]:
    shingle_sets, labels = [shingles(row[1], width) for row in rows], list(
        range(len(rows))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    doc_ids = {
        component: [row[0] for row, label in zip(rows, labels) if label == component]
        for component in set(labels)
    }
    results = (
        (
            row[0],
            len(shingle_set),
            min(set(doc_ids[label]) - {None}, default=None),
            len(doc_ids[label]),
        )
        for row, shingle_set, label in zip(rows, shingle_sets, labels)
    )
    return sorted(results, key=repr)


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


def make_near_duplicates(seed: int) -> list[tuple]:
    """Generate texts by successive random edits so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [
        make_random_text(n, size).split()
        for n, size in enumerate([9, 20, 36, 68, 70, 135, 260])
    ]
    for _ in range(330):
        words = list(rng.choice(texts))
        pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[pos : pos + rng.randint(0, 6)] = rng.choices("abc", k=rng.randint(0, 6))
        texts.append(words)
    return [(rng.randrange(10**6), " ".join(words)) for words in texts]


def test_shingle_components_matches_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
    expected = brute_force_jaccard_join(list(zip(*table.to_pydict().values())))
    assert collect_sorted(shingle_components(spark, small_dir)) == expected


@pytest.mark.parametrize(("percent", "width", "block_bits"), [(80, 5, 48), (45, 3, 1)])
def test_matches_brute_force_with_small_tiles_and_narrow_blocks(
    shuffling_spark, percent, width, block_bits
):
    rows = make_near_duplicates(percent)
    docs = documents(shuffling_spark, rows)
    actual = find_jaccard_components(docs, percent / 100, width, 3000, block_bits)
    assert collect_sorted(actual) == brute_force_jaccard_join(rows, percent, width)


def test_handles_edge_cases_and_threshold_pairs_across_size_bands(spark):
    texts = [
        make_numbered_words(0, 68),
        make_numbered_words(0, 84),
        make_numbered_words(100, 168),
        make_numbered_words(100, 185),
    ]
    texts += [
        "É b",
        "é b",
        "É\x0bB",
        "É\xa0b",
        make_numbered_words(200, 208),
        make_numbered_words(200, 209),
    ]
    rows = [
        *make_edge_case_rows(),
        *((1000 + n, text, None) for n, text in enumerate(texts)),
    ]
    actual = collect_sorted(
        find_jaccard_components(documents(spark, rows, clashing=True))
    )
    assert actual == brute_force_jaccard_join(rows)
    components = {
        doc_id: component - 1000 for doc_id, _, component, _ in actual if component
    }
    assert [components[1000 + n] for n in range(10)] == [0, 0, 2, 3, 4, 5, 4, 7, 8, 8]


def test_empty_input_returns_no_components(no_docs):
    assert find_jaccard_components(no_docs).isEmpty()


def test_large_clusters_and_shared_passages_scale_linearly(spark, monkeypatch):
    passage = make_random_text(1, 100)
    template = make_random_text(2, 150)
    captured_counts = []
    texts = [f"{passage} {make_random_text(10 + n, 16 + n % 60)}" for n in range(300)]
    texts += [f"{template} number {n}" for n in range(300)] + [
        make_random_text(3, 50)
    ] * 300
    original_verified = jaccard_join._SimilarityJoin.verified

    def spy_verified(self, tiles, sets):
        captured_counts.append(
            Counter(tile for (tile,) in tiles.select("tile").collect())
        )
        return original_verified(self, tiles, sets)

    monkeypatch.setattr(jaccard_join._SimilarityJoin, "verified", spy_verified)
    actual = find_jaccard_components(
        documents(spark, list(enumerate(texts))), tile_shingles=10_000
    )
    assert [row.component_id for row in sorted(actual.collect())] == [
        n if n < 300 else n - n % 300 for n in range(900)
    ]
    (rows_per_tile,) = captured_counts
    # Comparing every pair of near-duplicate tiles would replicate each document 20 times.
    assert rows_per_tile.total() < 3 * 300 and max(rows_per_tile.values()) < 40


@settings(max_examples=300, deadline=None)
@given(
    st.tuples(
        st.integers(1, 140), st.integers(0, 30), st.integers(0, 30), st.integers(0, 999)
    ),
    st.sampled_from([0, 2, 48]),
)
def test_sketches_bound_symmetric_difference_and_similar_sets_share_block(
    case, block_bits
):
    overlap, left_only, right_only, start = case
    left_end = start + left_only + overlap
    texts = pa.array(
        [
            make_numbered_words(start, left_end),
            make_numbered_words(start + left_only, left_end + right_only),
        ]
    )
    sets = Sets.of_shingles(texts, 1)
    assert (
        np.bitwise_count(np.bitwise_xor(*sets.dense_sketches())).sum()
        <= left_only + right_only
    )

    scheme = PigeonholeScheme(
        Fraction(overlap, overlap + left_only + right_only), block_bits
    )
    left_sketches, right_sketches = scheme.sketches(sets).to_pylist()

    def is_within_slack(a: dict, b: dict) -> bool:
        return len(set(a["blocks"]) - set(b["blocks"])) <= a["slack"] < len(a["blocks"])

    assert any(
        is_within_slack(a, b) and is_within_slack(b, a)
        for a in left_sketches
        for b in right_sketches
    )


@pytest.mark.parametrize("words", [1, 1 << 21])
def test_key_filter_prunes_rows_and_anti_join_is_exact_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr("gridrisk.llm.sieve.BITMAP_WORDS", words)
    df = spark.range(5000)
    keys_df = df.filter("id % 5 = 0")
    assert split_by_key_filter(df, keys_df, "id")[0].count() == (
        5000 if words == 1 else 1000
    )
    assert collect_sorted(anti_join(df, keys_df, "id")) == collect_sorted(
        df.filter("id % 5 != 0")
    )
