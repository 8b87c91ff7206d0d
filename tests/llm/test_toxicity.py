"""Tests for deobfuscation and toxicity scoring. The insults and obfuscations are synthetic."""

import math
import os
import shutil
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridrisk.llm import deobfuscation, queries, toxicity
from gridrisk.llm.deobfuscation import ORDER, SYMBOLS, Decoder, Lattice, symbol_of
from gridrisk.llm.documents import read_documents, read_labels
from gridrisk.session import create_local_df
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text

OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "m o r o n": "moron",
    "l.o.s.e.r.": "loser",
    "disgusstinng": "disgusting",
    "traaaaash!!!": "trash",
    "w 0 r t h l 3 $ $": "worthless",
    "p@th*tic": "pathetic",
    "сlоwn": "clown",
    "ＳＣ\u200bＵＭ": "scum",
    "the 2024 and, of!": "the and of",
}


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return queries.toxicity_model(spark, medium_dir)


@pytest.fixture(scope="module")
def decoder(model):
    return Decoder(model.character_costs)


def _text_cost(costs: np.ndarray, text: str) -> float:
    table = costs.reshape([SYMBOLS] * ORDER)
    total = 0.0
    for word in text.split():
        symbols = [0] * (ORDER - 1) + [*map(symbol_of, word), 0]
        total += sum(
            float(table[*symbols[n : n + ORDER]]) for n in range(len(word) + 1)
        )
    return total


def test_language_model_is_normalized_and_favors_training_text(spark, no_docs):
    costs = deobfuscation.character_costs(
        documents(spark, [(0, "Café, cafe!"), (1, None)])
    )
    np.testing.assert_allclose(np.exp(-costs).reshape(-1, SYMBOLS).sum(axis=1), 1, 1e-5)
    assert _text_cost(costs, "cafe") < 1 < 10 < _text_cost(costs, "face")
    np.testing.assert_allclose(
        deobfuscation.character_costs(no_docs), np.log(SYMBOLS), 1e-6
    )


@settings(deadline=None)
@given(st.text("aso1$*. t", max_size=6) | st.text("asot ", max_size=14))
def test_viterbi_finds_minimum_cost_path(model, decoder, text):
    def compute_path_cost(path: list[tuple]) -> float:
        decoded = "".join(chars for chars, _ in path).replace("\0", " ")
        return sum(cost for _, cost in path) + _text_cost(
            model.character_costs, decoded
        )

    lattice = Lattice.of([text])
    arcs = [arc for options in lattice.options for arc in options]
    paths = product(*(lattice.options[kind] for kind in lattice.kinds))
    best_path = [arcs[arc] for arc in decoder.cheapest_arcs(lattice)]
    assert compute_path_cost(best_path) == pytest.approx(
        min(map(compute_path_cost, paths))
    )


@settings(deadline=None)
@given(st.lists(st.text("aso1$. \0\n", max_size=9), max_size=5))
def test_batch_decoding_matches_individual_decoding(decoder, texts):
    expected = [decoder(pa.array([text]))[0] for text in texts]
    assert decoder(pa.array(texts, pa.string())) == expected


def test_rejoins_insult_split_at_any_position(decoder):
    words = list(OBFUSCATED_WORDS.values())[:-1]
    cases = {
        f"the {w[:n]} {w[n:]} of": f"the {w} of"
        for w in words
        for n in range(1, len(w))
    }
    assert decoder(pa.array(list(cases))) == list(cases.values())


def test_restores_obfuscated_words(spark, model):
    docs = documents(spark, list(enumerate([*OBFUSCATED_WORDS, None])))
    actual = (
        deobfuscation.deobfuscate(docs, model.character_costs)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [*OBFUSCATED_WORDS.values(), ""]


def test_rejoins_words_split_by_any_whitespace(decoder):
    spaced = [separator.join("idiot") for separator in ("  ", "\t", "\n", " \r\n")]
    texts = [*spaced, "i d  i\to t", "id iot", "1d  10t", "id iot."]
    assert decoder(pa.array(texts)) == ["idiot"] * len(texts)
    assert decoder(pa.array(["the id iot of the", "t h e  m o r o n"])) == [
        "the idiot of the",
        "the moron",
    ]


def test_words_without_letters_are_decoded_but_numbers_are_not(spark):
    text = f"{make_random_text(0, 3000)} {'it is in to go into the ' * 20} {'ass ' * 3}"
    decode = Decoder(deobfuscation.character_costs(documents(spark, [(0, text)])))
    texts = ["@$$", "2024 1,234.50 $5 ... !!! 15", "it is in 10 to go in to the"]
    assert decode(pa.array(texts)) == ["ass", "", "it is in to go in to the"]


def test_features_count_distinct_words_per_stem():
    featurizer = toxicity.StemFeaturizer(
        {"fool": 0, "a ": 1 / 5 / toxicity.PRIOR_TEXT_COUNT, "dol": 0}
    )
    features = featurizer.of("fool fools fool a tomfool idol")
    assert features == pytest.approx(
        {0: math.log1p(2), 1: math.log1p(0.5), 3: math.log1p(2.5)}
    )
    assert featurizer.of("nothing of note") == featurizer.of("") == {}


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    insults = [
        "".join(letters) + "ubajow" for letters in product("cfgkm", "aiou", "jpqvwxz")
    ]
    toxic = [
        f"{make_random_text(n, 6)} {word} {make_random_text(-n, 3)}"
        for n, word in enumerate(12 * insults)
    ]
    clean = [make_random_text(n, 10) for n in range(5000, 9000)]
    docs = documents(spark, list(enumerate([*toxic, *clean])))
    labels = docs.selectExpr("doc_id", f"int(doc_id < {len(toxic)}) AS toxic")
    model = toxicity.train_toxicity(docs, labels)
    unseen = [
        (n, f"{make_random_text(n, 9)} {word}")
        for n, word in enumerate(insults, 10_000)
    ]
    assert toxicity.filter_non_toxic(documents(spark, unseen), model).count() == 0
    assert all(toxicity.StemFeaturizer(model.clean_rates).of(word) for word in insults)


def test_score_is_unaffected_by_obfuscation_or_repeated_filler(spark, model):
    plain, obfuscated = (
        " the ".join(words) for words in (OBFUSCATED_WORDS.values(), OBFUSCATED_WORDS)
    )
    texts = [
        plain,
        obfuscated,
        "the and of " * 20_000 + obfuscated,
        "the and of " * 20_000,
    ]
    actual = toxicity.score_toxicity(
        documents(spark, list(enumerate(texts))), model
    ).collect()
    assert actual[0].score == actual[1].score == actual[2].score > 0.9
    assert [row.predicted for row in actual] == [1, 1, 1, 0]


def test_detects_insults_in_varied_text_and_ignores_similar_prefixes(spark, model):
    insults = "you s tupid i diot w orthless m oron"
    texts = [
        f"{make_random_text(1, 9000)} {insults} {make_random_text(2, 9000)}",
        make_random_text(1, 9000),
    ]
    texts.append(
        "The train is on the track. Students discuss more of the world's closed paths."
    )
    actual = toxicity.score_toxicity(
        documents(spark, list(enumerate(texts))), model
    ).collect()
    assert [row.predicted for row in actual] == [1, 0, 0] and actual[0].score > 0.9


def test_query_scores_match_formula_regardless_of_held_out_labels(
    spark, medium_dir, tmp_path, model, decoder
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    labels["toxic"] = labels.toxic.where(
        ~labels.doc_id.map(is_held_out), 1 - labels.toxic
    )
    labels.to_parquet(tmp_path / "labels.parquet")
    shutil.copy(f"{medium_dir}/documents.parquet", tmp_path)
    docs = pq.read_table(tmp_path / "documents.parquet")
    decoded_texts = dict(
        zip(docs["doc_id"].to_pylist(), decoder(docs["text"]), strict=True)
    )

    for row in queries.toxicity_scores(spark, str(tmp_path)).collect():
        words = {f"{word} " for word in decoded_texts.pop(row.doc_id).split()}
        weighted_counts = [
            sum(w.startswith(stem) for w in words)
            / (1 + toxicity.PRIOR_TEXT_COUNT * rate * len(words))
            for stem, rate in model.clean_rates.items()
        ]
        logit = (
            model.intercept
            + np.log1p([*weighted_counts, sum(weighted_counts)]) @ model.weights
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)), abs=1e-6)
        assert (row.held_out, row.predicted) == (
            is_held_out(row.doc_id),
            row.score >= 0.3,
        )
    assert not decoded_texts


def test_held_out_recall_and_false_positive_rate(spark, model):
    large_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read_labels(spark, large_dir).where(queries.held_out())
    docs = read_documents(spark, large_dir).join(labels, "doc_id")
    predictions = (
        toxicity.score_toxicity(docs, model)
        .join(labels, "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert len(predictions) > 900
    assert predictions.predicted[predictions.toxic == 1].mean() >= 0.85
    assert predictions.predicted[predictions.toxic == 0].mean() <= 0.02


def test_scores_and_filters_edge_case_rows(odd_docs, no_docs, model):
    scores = [row.score for row in toxicity.score_toxicity(odd_docs, model).collect()]
    assert (
        len(scores) == len(make_edge_case_rows())
        and 0 < scores[0] == scores[1] < toxicity.TOXICITY_THRESHOLD
    )
    non_toxic_df = toxicity.filter_non_toxic(odd_docs, model)
    assert non_toxic_df.columns == odd_docs.columns
    assert non_toxic_df.count() == sum(
        score < toxicity.TOXICITY_THRESHOLD for score in scores
    )
    assert toxicity.score_toxicity(no_docs, model).isEmpty()


def test_duplicated_toxic_text_does_not_add_benign_stems(spark):
    toxic = [
        f"{make_random_text(n, 60)} buffoon {make_random_text(-n, 9)}"
        for n in [*range(1, 20), *[20] * 40]
    ]
    docs = documents(
        spark,
        list(enumerate([*toxic, *(make_random_text(n, 70) for n in range(100, 160))])),
    )
    labels = docs.selectExpr("doc_id", f"int(doc_id < {len(toxic)}) AS toxic")
    stems = toxicity.train_toxicity(docs, labels).clean_rates
    assert stems == {"buffoon ": 0}


@pytest.mark.parametrize("labels", [[], [(0, 0), (0, 0), (1, None), (None, 1)]])
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, labels):
    docs = documents(spark, [(n, make_random_text(n, 9)) for n in range(3)])
    model = toxicity.train_toxicity(
        docs, create_local_df(spark, labels, "doc_id BIGINT, toxic INT")
    )
    assert toxicity.filter_non_toxic(docs, model).count() == 3
