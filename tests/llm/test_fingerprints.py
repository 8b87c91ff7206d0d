import random

import pytest
import xxhash

from gridrisk.llm.fingerprints import (
    Sketcher,
    compare_texts,
    estimate_containment,
    compute_fingerprints,
)
from gridrisk.session import create_local_df
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text

SKETCHER = Sketcher()


def plain_sketch(text: str | None, scale: int = 16) -> set[int]:
    """Compute a reference sketch in plain Python, using Spark's xxhash64 seed of 42."""
    normalized = b" ".join((text or "").lower().encode().split())
    padded = normalized and b" " * 23 + normalized + b" " * 23
    hashes = (
        xxhash.xxh64_intdigest(padded[i : i + 24], 42) >> 1
        for i in range(len(padded) - 23)
    )
    return {hash_value for hash_value in hashes if hash_value * scale < 2**63}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


@pytest.fixture
def sketched(spark):
    def sketch_pairs(*pairs: tuple):
        texts_df = create_local_df(spark, pairs, "a STRING, b STRING")
        return texts_df.select(*(SKETCHER.sketch(name).alias(name) for name in "ab"))

    return sketch_pairs


def test_sketch_keeps_shingle_hashes_below_threshold(odd_docs, no_docs):
    result = [sketch for _, sketch in compute_fingerprints(odd_docs).collect()]
    assert result == [
        sorted(plain_sketch(text)) for _, text, _ in make_edge_case_rows()
    ]
    assert compute_fingerprints(no_docs).isEmpty()


def test_containment_detects_short_text_in_long_text(sketched):
    short_text = make_random_text(1, 400)
    half_contained_text = f"{make_random_text(1, 2000)} {make_random_text(3, 2000)}"
    long_text = f"{make_random_text(2, 50_000)} {make_random_text(1, 2000).upper()}"
    pairs = sketched(
        (short_text, long_text),
        (half_contained_text, long_text),
        (make_random_text(4, 400), long_text),
    )
    result = pairs.select(
        SKETCHER.containment("a", "b"), SKETCHER.resemblance("a", "b")
    ).collect()
    assert [row[0] for row in result] == pytest.approx([1, 0.5, 0], abs=0.04)
    assert result[0][1] == pytest.approx(400 / 52_000, rel=0.4)


def test_resemblance_matches_jaccard_for_short_and_unspaced_texts(sketched):
    cjk_text = "".join(
        map(chr, random.Random(0).choices(range(0x4E00, 0x9FFF), k=5000))
    )
    pairs = [
        (cjk_text, cjk_text[:2500] + "字" + cjk_text[2501:]),
        (None, " "),
        ("a b", "A \t b"),
    ]
    pairs += [
        ("", make_random_text(1, 9)),
        *((make_random_text(n, n), make_random_text(n, n + 2)) for n in range(1, 30)),
    ]
    result = [
        row[0]
        for row in sketched(*pairs).select(SKETCHER.resemblance("a", "b")).collect()
    ]
    assert result == [jaccard(*map(plain_sketch, pair)) for pair in pairs]
    assert result[0] > 0.98 and result[1:4] == [1, 1, 0]


@pytest.mark.parametrize("size", [6, 600])
def test_merged_sketch_is_union_of_inputs(sketched, size):
    texts = (
        make_random_text(5, size),
        f"{make_random_text(6, size)} {make_random_text(5, size // 2)}",
    )
    (merged,) = sketched(texts).select(SKETCHER.merged("a", "b")).first()
    assert merged == sorted(plain_sketch(texts[0]) | plain_sketch(texts[1]))


def test_compare_texts_is_exact_without_sampling(spark):
    rows = [("abc", "ABC def", "x"), (None, " ", "a"), (None, " ", "a")]
    texts_df = create_local_df(spark, rows, "text STRING, bytes STRING, `x.y` STRING")
    result = compare_texts(
        texts_df, ["bytes", "x.y"], Sketcher(scale=1, shingle_bytes=2)
    ).collect()
    assert [row[:3] for row in result] == rows
    assert [row[-4:] for row in result] == [(0.5, 1, 0, 0), *[(1, None, 0, None)] * 2]


def test_resemblance_is_one_for_identical_edge_case_texts(odd_docs, no_docs):
    for docs, num_docs in ((odd_docs, len(make_edge_case_rows())), (no_docs, 0)):
        result = compare_texts(docs.withColumn("copy", docs.text), ["copy"]).collect()
        assert [row.copy_resemblance for row in result] == [1] * num_docs


def test_corpus_containment_spans_multiple_documents(shuffling_spark):
    corpus = documents(
        shuffling_spark,
        [(i, make_random_text(i, 1000)) for i in range(3)] + [(9, None)],
    )
    query_rows = [
        (0, f"{make_random_text(0, 1000)} {make_random_text(1, 1000)}"),
        (1, make_random_text(7, 500)),
        (None, None),
    ]
    docs = documents(shuffling_spark, query_rows * 2)
    result = estimate_containment(docs, corpus).drop("n_sampled").collect()
    near_zero = pytest.approx(0, abs=0.02)
    assert len(result) == 3 and dict(result) == {
        0: pytest.approx(1, abs=0.02),
        1: near_zero,
        None: None,
    }
