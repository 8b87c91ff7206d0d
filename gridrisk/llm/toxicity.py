"""Toxicity scoring for deobfuscated text.

The classifier is a sparse logistic regression on discriminative stems: whole words, or prefixes
shared by many distinct toxic words. Its features are the log-scaled number of distinct words in a
text that match each stem, plus the log-scaled total of those matches. Matches are down-weighted by
how likely a clean text of the same length is to contain the stem, so a word that never occurs in
clean texts keeps its full weight regardless of text length. A text with no matches gets the base
rate, and repeating a line does not change the score.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gridrisk.llm.deobfuscation import (
    Decoder,
    character_costs,
    bias_toward_prefixes,
    deobfuscate,
)
from gridrisk.llm.scratch import ScratchSpace
from gridrisk.llm.words import make_text_udf

TOXICITY_THRESHOLD = 0.3

# Candidate stems: the full word (marked by a trailing space) and its prefixes up to 12 characters.
STEMS_SQL = "array(word || ' ') || transform(sequence(1, least(length(word), 12)), n -> left(word, n))"

# Minimum toxic-to-clean frequency ratio and minimum G statistic for a stem to be selected.
MIN_RATIO, MIN_EVIDENCE = 8, 15

# A match gets half weight if its stem occurs in one in this many clean texts of the same length.
PRIOR_TEXT_COUNT = 32

# Elastic-net regularisation strength (relative to the summed log loss) and L1 ratio.
PENALTY, LASSO_SHARE = 0.2, 0.5

TRAINING_ROWS_PER_TASK = 5000


class StemFeaturizer:
    """Feature extractor for training and scoring: one feature per stem, plus one for all matches.

    ``clean_rates`` maps each stem to its relative frequency among the words of clean texts.
    """

    def __init__(self, clean_rates: Mapping[str, float]):
        self.rates = list(clean_rates.values())
        self.automaton = ahocorasick.Automaton()
        for idx, stem in enumerate(clean_rates):
            self.automaton.add_word(f" {stem}", idx)
        self.automaton.make_automaton()

    def of(self, text: str) -> dict[int, float]:
        """Return the non-zero features of a deobfuscated text, keyed by ascending index."""
        if not self.rates or not any(self.automaton.iter(f" {text} ")):
            return {}
        words = set(text.split())
        counts = Counter(idx for _, idx in self.automaton.iter(f" {' '.join(words)} "))
        exposure = PRIOR_TEXT_COUNT * len(words)
        weighted_counts = {
            idx: n / (1 + exposure * self.rates[idx])
            for idx, n in sorted(counts.items())
        }
        weighted_counts[len(self.rates)] = math.fsum(weighted_counts.values())
        return {idx: math.log1p(n) for idx, n in weighted_counts.items()}

    def vectors(self, examples: DataFrame) -> DataFrame:
        """Convert the deobfuscated ``text`` to sparse ``features``, keeping the ``toxic`` label."""
        sparse_fields = {"type": 0, "size": len(self.rates) + 1}
        arrow_type = to_arrow_type(VectorUDT())

        def featurize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                features = map(self.of, batch["text"].to_pylist())
                rows = [
                    sparse_fields | {"indices": list(x), "values": list(x.values())}
                    for x in features
                ]
                yield pa.record_batch(
                    {"toxic": batch["toxic"], "features": pa.array(rows, arrow_type)}
                )

        schema = StructType().add("toxic", "integer").add("features", VectorUDT())
        return examples.mapInArrow(featurize_batches, schema)


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted character language model, per-stem ``clean_rates`` and regression coefficients."""

    character_costs: np.ndarray
    clean_rates: dict[str, float]
    weights: list[float]
    intercept: float

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability that a text is toxic, or the base rate if it is null or empty."""
        costs_bc = spark.sparkContext.broadcast(self.character_costs)
        clean_rates = self.clean_rates
        weights = self.weights
        intercept = self.intercept

        def make_scorer():
            decode = Decoder(costs_bc.value)
            featurizer = StemFeaturizer(clean_rates)

            def predict_proba(decoded_text: str) -> float:
                terms = (
                    weights[idx] * value
                    for idx, value in featurizer.of(decoded_text).items()
                )
                return 0.5 + math.tanh(math.fsum([intercept, *terms]) / 2) / 2

            return lambda texts: pa.array(list(map(predict_proba, decode(texts))))

        return make_text_udf(spark, make_scorer, "DOUBLE")(text)


def _count_word_contexts(examples: DataFrame) -> DataFrame:
    """Count the distinct contexts of each ``word`` in toxic (``bad``) and clean (``good``) texts.

    Contexts are deduplicated so that a heavily duplicated toxic text cannot make its benign words
    look toxic.
    """
    context_hash = "xxhash64(slice(words, greatest(n - 1, 1), 5))"
    occurrences = (
        f"transform(words, (w, n) -> struct(w AS word, {context_hash} AS context))"
    )
    contexts = examples.selectExpr("toxic", f"inline({occurrences})").distinct()
    return contexts.groupBy("word").agg(
        expr("sum(toxic) bad"), expr("sum(1 - toxic) good")
    )


def _select_toxic_stems(
    word_counts: DataFrame, scratch: ScratchSpace
) -> dict[str, float]:
    """Return the stems significantly associated with toxicity, mapped to their clean-text rates.

    A prefix must remain significant after excluding any one of its extensions. Otherwise it is just
    a truncation of that word, and would match benign words missing from the labelled data. A
    selected stem subsumes all longer stems that start with it.
    """
    n_toxic, n_clean = word_counts.selectExpr("sum(bad)", "sum(good)").first()
    if not n_toxic or not n_clean:
        return {}

    def is_significant_sql(toxic: str, clean: str) -> str:
        priors = {
            toxic: f"{n_toxic / (n_toxic + n_clean)}D",
            clean: f"{n_clean / (n_toxic + n_clean)}D",
        }
        total = f"({toxic} + {clean})"
        terms = (
            f"IF({n} > 0, {n} * ln({n} / {total} / {p}), 0)" for n, p in priors.items()
        )
        ratio_check = f"{toxic} / {priors[toxic]} >= {MIN_RATIO} * ({clean} + 0.5) / {priors[clean]}"
        return f"{ratio_check} AND 2 * ({' + '.join(terms)}) >= {MIN_EVIDENCE}"

    counts = word_counts.selectExpr(
        "bad", "good", f"explode({STEMS_SQL}) AS stem"
    ).groupBy("stem")
    counts = counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    stems = scratch.table(counts.where(is_significant_sql("bad", "good")))
    prefixes = (
        "explode(transform(sequence(0, length(stem) - 1), n -> left(stem, n))) AS stem"
    )
    extensions = stems.join(
        stems.selectExpr(prefixes, "struct(bad, good) AS longer"), "stem"
    )
    spurious = extensions.where(
        f"NOT ({is_significant_sql('(bad - longer.bad)', '(good - longer.good)')})"
    )
    clean_counts = dict(
        stems.join(spurious, "stem", "anti").select("stem", "good").collect()
    )
    redundant = {
        stem
        for stem in clean_counts
        if any(stem[:n] in clean_counts for n in range(len(stem)))
    }
    return {
        stem: clean_counts[stem] / n_clean
        for stem in sorted(clean_counts.keys() - redundant)
    }


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = 20_000
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the classifier on the labelled subset.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). At most ``max_labels`` are used, sampled by a
    hash of the id. Null labels are ignored and conflicting labels resolve to 1. If a class is
    missing or no stem is significant, the model predicts the smoothed toxic rate for every text.
    Otherwise every selected stem becomes a feature, and the elastic net selects among them. The
    character model is then biased towards the stems that never occur in clean texts.
    """
    costs = character_costs(docs)
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(expr("max(int(toxic)) AS toxic"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labels)
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    words_sql = "array_remove(array_distinct(split(text, ' ')), '') AS words"
    with ScratchSpace() as scratch:
        examples = scratch.table(
            deobfuscate(labelled_docs, costs).selectExpr("toxic", words_sql)
        )
        n, n_toxic = examples.selectExpr("count(*)", "count_if(toxic = 1)").first()
        clean_rates = _select_toxic_stems(
            scratch.table(_count_word_contexts(examples)), scratch
        )
        if not clean_rates:
            return ToxicityModel(
                costs, {}, [], math.log((n_toxic + 1) / (n - n_toxic + 9))
            )
        deobfuscated_df = examples.selectExpr("toxic", "concat_ws(' ', words) AS text")
        train_df = StemFeaturizer(clean_rates).vectors(deobfuscated_df)
        train_df = scratch.table(
            train_df.repartition(math.ceil(n / TRAINING_ROWS_PER_TASK))
        )
        lr_model = LogisticRegression(
            labelCol="toxic",
            regParam=PENALTY / n,
            elasticNetParam=LASSO_SHARE,
            standardization=False,
            tol=1e-4,
        ).fit(train_df)
    costs = bias_toward_prefixes(
        costs, (stem for stem, rate in clean_rates.items() if not rate)
    )
    return ToxicityModel(
        costs, clean_rates, lr_model.coefficients.toArray().tolist(), lr_model.intercept
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for every row, including duplicates.

    ``predicted`` is 1 if the score is at or above ``threshold``, and 0 otherwise.
    """
    scored = docs.select(
        "doc_id", model.score(docs.sparkSession, "text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_non_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all their columns. Does not shuffle."""
    return docs.where(model.score(docs.sparkSession, "text") < threshold)
