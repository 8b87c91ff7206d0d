"""PII detection and redaction with gradient-boosted trees, using native DataFrame functions.

Strict rules match well-formed email addresses, IP addresses, card numbers and phone numbers, which
are always accepted. Looser patterns generate additional, possibly overlapping candidates. Boosted
trees score each candidate on its format and surrounding words. The margin is calibrated on held-out
values and formats, and the resulting probability must reach the threshold for that PII kind. The
trees are compiled to SQL, so inference reads each text once and needs no shuffle.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridrisk.functions.sql import double_literal, evaluate_once, text_literal
from gridrisk.llm.expressions import let, prefix_scan_sql
from gridrisk.llm.private_examples import (
    sample_contexts,
    sample_texts,
    generate_synthetic_examples,
)
from gridrisk.llm.scratch import ScratchSpace
from gridrisk.llm.spans import (
    extract_digits_sql,
    luhn_checksum_sql,
    regex_spans_sql,
    redact_spans_sql,
)
from gridrisk.session import release_driver_memory


class SpanMatcher(NamedTuple):
    """A regex for one PII kind, with a cheap text prefilter and a validation check for matches."""

    kind: str
    pattern: str
    only_if: str
    valid: str = "true"


_DIGITS_SQL = extract_digits_sql("span.value")
_LUHN_CHECK = f"length({_DIGITS_SQL}) BETWEEN 12 AND 19 AND {luhn_checksum_sql(_DIGITS_SQL)} % 10 = 0"

# The lookbehinds and possessive quantifiers do not change the matches. They keep matching linear
# and prevent stack overflows on long character runs.
RULE_MATCHERS = (
    SpanMatcher(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(whole, '@')",
    ),
    SpanMatcher(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "numeric",
        r"forall(split(span.value, '\\.'), part -> nvl(try_cast(part AS INT), 256) <= 255)",
    ),
    SpanMatcher("card", r"[0-9](?:[ -]?[0-9])++", "numeric", _LUHN_CHECK),
    SpanMatcher(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "numeric",
        f"length({_DIGITS_SQL}) BETWEEN 9 AND 15",
    ),
)

_AT = r"(?: @ | ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_API_KEY_PREFIX = "AKIA|ghp_|sk-|xoxa-|xoxb-|xoxp-"

# A phone number has at most 15 digits after a leading "00". A longer match is two adjacent numbers.
_PHONE_LENGTH_CHECK = f"length({_DIGITS_SQL}) <= 17"

CANDIDATE_MATCHERS = (
    SpanMatcher(
        "phone",
        r"[+(0-9](?<![\w+(].)(?:[ ()./-]{0,2}[0-9]){6,19}+",
        "numeric",
        _PHONE_LENGTH_CHECK,
    ),
    SpanMatcher(
        "phone",
        r"(?=[+(0-9])(?:\+\d{1,3} ?)?\(?\b\d{3}\)?[ .-]?\d{3}[ .-]\d{4}\b",
        "numeric",
    ),
    SpanMatcher(
        "card",
        r"\d(?<!\d\d)\d{3}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5}|\d{9,15})\b",
        "numeric",
    ),
    SpanMatcher("ssn", r"\d(?<!\d\d)\d{2}(?:[ -]\d{2}[ -]|\d{2})\d{4}\b", "numeric"),
    SpanMatcher(
        "iban",
        r"[A-Z](?<!\w.)[A-Z]\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        "numeric",
    ),
    SpanMatcher(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}\b",
        "contains(whole, ':')",
    ),
    SpanMatcher(
        "email",
        rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        "exists(array(' @ ', 'at]', 'at)', ' at '), sign -> contains(whole, sign))",
    ),
    SpanMatcher(
        "secret",
        r"""(?<=[=:] ?["']?)[^\s"'=:]{6,}+""",
        "contains(whole, '=') OR contains(whole, ':')",
    ),
    SpanMatcher(
        "secret",
        rf"(?<![\w-])(?={_API_KEY_PREFIX}|[A-Za-z_-]*+\d)[\w-]{{16,}}+",
        " OR ".join(
            [
                "numeric",
                *(
                    f"contains(whole, '{prefix}')"
                    for prefix in _API_KEY_PREFIX.split("|")
                ),
            ]
        ),
    ),
    SpanMatcher(
        "secret", r"(?<![\w-])(?=[A-Za-z]*+\d)(?!\d++\b)\w{6,15}+(?![\w-])", "numeric"
    ),
)

PII_KINDS = tuple(
    dict.fromkeys(matcher.kind for matcher in RULE_MATCHERS + CANDIDATE_MATCHERS)
)


def _span_matches_sql(field: str, pattern: str) -> str:
    return f"span.{field} RLIKE {text_literal(pattern)}"


def _count_chars_sql(char_class: str) -> str:
    return f"regexp_count(span.value, '[{char_class}]')"


def _preceded_by_sql(keywords: str) -> str:
    return _span_matches_sql(
        "before", rf"(?i)(?<![a-z])(?:{keywords})(?![a-z]).{{0,12}}$"
    )


FEATURES = {
    "length": "length(span.value)",
    "digits": _count_chars_sql("0-9"),
    "capitals": _count_chars_sql("A-Z"),
    "small_letters": _count_chars_sql("a-z"),
    "spaces": _count_chars_sql(" "),
    "hyphens": _count_chars_sql("-"),
    "dots": _count_chars_sql("."),
    "colons": _count_chars_sql(":"),
    "luhn": _LUHN_CHECK,
    "dialling_start": _span_matches_sql("value", r"^[+(0]"),
    "three_three_four": _span_matches_sql("value", r"\b\d{3}\)?[ .-]\d{3}[ .-]\d{4}$"),
    "date": _span_matches_sql(
        "value", r"^(?:(?:19|20)\d\d[./-]\d\d|\d\d?[./-]\d\d?[./-](?:19|20)\d\d$)"
    ),
    "hexadecimal": _span_matches_sql("value", r"^[\p{XDigit}-]++$"),
    "key_prefix": _span_matches_sql("value", f"^(?:{_API_KEY_PREFIX})"),
    "top_level_domain": _span_matches_sql(
        "value", r"\W(?:com|org|net|edu|gov|[a-z]{2})$"
    ),
    "names_site": _span_matches_sql("value", r"(?i)^(?:us|me) at | at www\."),
    "reads_as_prose": _span_matches_sql("value", r"^\p{L}++ at [\w.-]++$"),
    "after_contact_word": _preceded_by_sql("write|e?mail|contact|reach|ask"),
    "after_phone_word": _preceded_by_sql(
        "call|phone|tel|telefon|téléphone|teléfono|mobile|fax|whatsapp"
    ),
    "after_account_word": _preceded_by_sql(
        "card|visa|amex|iban|account|ssn|security|mail|host|address"
    ),
    "after_secret_word": _preceded_by_sql(
        "password|passwd|passwort|pwd|token|secret|key"
    ),
    "after_catalogue_word": _preceded_by_sql(
        "order|invoice|isbn|serial|tracking|ref|commit|sha|checksum"
    ),
    "assigned": _span_matches_sql("before", r"""[=:] ?["']?$"""),
    "number_goes_on": _span_matches_sql("after", r"^[.:/-]\d"),
    "number_began": _span_matches_sql("before", r"\w[.:/-]$"),
}

# Minimum calibrated probability for redaction. Lower for secrets and account numbers, whose leaks
# are the most costly.
THRESHOLDS = dict.fromkeys(PII_KINDS, 0.5) | {
    "card": 0.3,
    "iban": 0.3,
    "ssn": 0.3,
    "secret": 0.3,
}

# A value found in at least this many texts, each with a different left context, is treated as
# common vocabulary rather than PII.
MIN_RECURRENCES = 3

# Boosting makes one pass per level of each tree, so startup overhead dominates smaller tasks.
TRAINING_ROWS_PER_TASK = 10_000


def _find_spans_sql(matchers: tuple[SpanMatcher, ...], fields: str) -> str:
    """Build SQL for all valid matches, with ``fields`` computed from ``span`` and ``hit.finder``."""
    match_exprs = (
        f"""transform(
            filter({regex_spans_sql("whole", matcher.pattern, matcher.only_if)}, span -> {matcher.valid}),
            span -> struct(span AS span, {index} AS finder, {PII_KINDS.index(matcher.kind)} AS kind))"""
        for index, matcher in enumerate(matchers)
    )
    span_sql = (
        f"struct(span.start AS start, hit.kind AS kind, span.end AS end, {fields})"
    )
    return f"transform(concat({', '.join(match_exprs)}), hit -> {let('span', 'hit.span', span_sql)})"


def _bind_text_variables(body: str) -> str:
    return let("whole", "nvl(text, '')", let("numeric", "whole RLIKE '[0-9]'", body))


def _features_sql() -> str:
    return f"array(double(hit.finder), {', '.join(f'double({expr})' for expr in FEATURES.values())})"


def _tree_sql(lines: Iterator[str]) -> str:
    """Compile the lines of a tree's debug string to nested IFs on the feature array ``x``."""
    line = next(lines)
    if line.startswith("Predict"):
        return double_literal(float(line.split()[-1]))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (.+)\)", line).groups()
    left = _tree_sql(lines)
    _ = next(lines)
    right = _tree_sql(lines)
    return f"IF(x[{feature}] <= {double_literal(float(threshold))}, {left}, {right})"


def compile_margin_sql(model: GBTClassificationModel) -> str:
    """Compile a GBT model to SQL for the weighted sum of its trees on the feature array ``x``."""
    tree_lines = (
        map(str.strip, tree.toDebugString.splitlines()[1:]) for tree in model.trees
    )
    return " + ".join(
        f"{double_literal(weight)} * {_tree_sql(lines)}"
        for weight, lines in zip(model.treeWeights, tree_lines, strict=True)
    )


@dataclass(frozen=True)
class PiiDetector:
    """Margin SQL over the features ``x``, with (minimum margin, probability) calibration steps."""

    margin: str
    calibration: tuple[tuple[float, float], ...]

    def probability(self) -> str:
        when_clauses = (
            f"WHEN margin >= {double_literal(margin)} THEN {double_literal(prob)}"
            for margin, prob in reversed(self.calibration)
        )
        calibrated_sql = f"CASE {' '.join(when_clauses)} ELSE 0 END"
        return let("x", _features_sql(), let("margin", self.margin, calibrated_sql))


def _label_candidates(examples: DataFrame) -> DataFrame:
    full_span = F.expr("struct(0 AS start, length(text) AS end)")
    defaults = {"annotated": full_span, "format": col("text")}
    missing_cols = {
        name: value for name, value in defaults.items() if name not in examples.columns
    }
    candidates_sql = _bind_text_variables(
        _find_spans_sql(CANDIDATE_MATCHERS, f"{_features_sql()} AS x")
    )
    suffix_is_punct = (
        f"substr(text, p.end + 1, end - p.end) RLIKE {text_literal(r'^\p{Punct}*$')}"
    )
    return (
        examples.withColumns(missing_cols)
        .selectExpr("text", "private", *defaults, f"inline({candidates_sql})")
        .filter("start < annotated.end AND end > annotated.start")
        .selectExpr(
            "x",
            f"double(exists(private, p -> p.start = start AND p.end <= end AND {suffix_is_punct})) AS label",
            "pmod(xxhash64(text), 4) = 0 AS new_value",
            "pmod(xxhash64(format, 1), 4) = 0 AS new_format",
        )
    )


def train_detector(examples: DataFrame, trees: int = 20, depth: int = 5) -> PiiDetector:
    """Train a detector on rows of ``text`` labeled with ``private`` spans (``start``, ``end``).

    A candidate is positive if it equals a private span, ignoring trailing punctuation. Two columns
    are optional: ``annotated``, a span outside which candidates are ignored, and ``format``.

    Margins are calibrated by isotonic regression on both unseen values and unseen formats. A
    quarter of the texts is held out from the main model, and a quarter of the formats is held out
    entirely from a second model that is used only for calibration.
    """

    def fit_margin_sql(holdout_col: str) -> str:
        classifier = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1)
        train_df = labeled_df.filter(f"NOT {holdout_col}").withColumn(
            "features", array_to_vector(col("x"))
        )
        model = classifier.fit(train_df)
        release_driver_memory(labeled_df.sparkSession)
        return compile_margin_sql(model)

    with ScratchSpace() as scratch:
        labeled_df, holdout_cols = scratch.table(_label_candidates(examples)), (
            "new_value",
            "new_format",
        )
        labeled_df = labeled_df.coalesce(
            max(math.ceil(labeled_df.count() / TRAINING_ROWS_PER_TASK), 1)
        )
        # Fit sequentially: each fit runs many short jobs that each allocate megabytes of broadcast
        # buffers on the driver, and the driver heap grows with the allocation rate.
        margins = [fit_margin_sql(holdout_col) for holdout_col in holdout_cols]
        # Wrap in a lambda to force interpreted evaluation; the trees exceed the codegen method limit.
        value_holdout_df, format_holdout_df = (
            labeled_df.filter(holdout_col).selectExpr(
                "label", f"{let('x', 'x', margin)} AS features"
            )
            for holdout_col, margin in zip(holdout_cols, margins)
        )
        calibrator = IsotonicRegression().fit(value_holdout_df.union(format_holdout_df))
    points = list(zip(calibrator.boundaries, calibrator.predictions, strict=True))
    steps = [
        ((low + high) / 2, prob)
        for (low, prev_prob), (high, prob) in pairwise(points)
        if prob > prev_prob
    ]
    return PiiDetector(margins[0], (points[0], *steps))


@lru_cache(maxsize=1)
def standard_detector(spark: SparkSession) -> PiiDetector:
    """Return a cached detector trained only on synthetic data, e.g. for streaming."""
    return train_detector(generate_synthetic_examples(spark))


def build_recurring_negatives(texts: DataFrame) -> DataFrame:
    """Build a negative example for each candidate that recurs across texts, such as "utf8mb4"."""
    candidates_sql = _bind_text_variables(
        _find_spans_sql(CANDIDATE_MATCHERS, "span.value, span.before, span.after")
    )
    candidates_df = texts.selectExpr(
        "xxhash64(text) AS holder", f"inline({candidates_sql})"
    )
    value_stats_df = candidates_df.groupBy("value").agg(
        F.expr(
            "least(size(collect_set(holder)), size(collect_set(before))) AS recurrences"
        ),
        F.expr("min(struct(before, after)) AS around"),
    )
    return value_stats_df.filter(f"recurrences >= {MIN_RECURRENCES}").selectExpr(
        "around.before || value || around.after AS text",
        "CAST(array() AS ARRAY<STRUCT<start: INT, end: INT>>) AS private",
        "struct(length(around.before) start, length(around.before || value) end) AS annotated",
        "value AS format",
    )


def train_corpus_detector(docs: DataFrame, max_texts: int = 2000) -> PiiDetector:
    """Train a detector for an unlabeled corpus on a sample of at most ``max_texts`` texts.

    Synthetic values are injected into the sample, and ``build_recurring_negatives`` adds further
    negative examples. Texts are deduplicated, and null or empty ones are ignored. Falls back to
    ``standard_detector`` if the sample is empty.
    """
    with ScratchSpace() as scratch:
        texts = scratch.table(sample_texts(docs, max_texts))
        if texts.isEmpty():
            return standard_detector(docs.sparkSession)
        synthetic_df = generate_synthetic_examples(
            docs.sparkSession, contexts=scratch.table(sample_contexts(texts))
        )
        # The trees sample split points by row position, so the row order must be deterministic.
        examples = synthetic_df.unionByName(
            build_recurring_negatives(texts)
        ).repartition(2, "text")
        return train_detector(scratch.table(examples.sortWithinPartitions("text")))


def _accepted_spans_sql(detector: PiiDetector, thresholds: Mapping[str, float]) -> str:
    """Build SQL for all rule matches and the accepted candidates not covered by an earlier span."""
    thresholds_sql = (
        f"array({', '.join(double_literal(thresholds[kind]) for kind in PII_KINDS)})"
    )
    rule_spans = _find_spans_sql(RULE_MATCHERS, "true AS by_rule, 1D AS probability")
    scored_spans = _find_spans_sql(
        CANDIDATE_MATCHERS, f"false AS by_rule, {detector.probability()} AS probability"
    )
    accepted_spans = f"concat({rule_spans}, filter({scored_spans}, c -> c.probability >= {thresholds_sql}[c.kind]))"
    # Any number is a phone candidate, so prefer a more specific kind for the same span.
    sort_key = f"c.start, -c.end, NOT c.by_rule, c.kind = {PII_KINDS.index('phone')}"
    sorted_spans = (
        f"sort_array(transform({accepted_spans}, c -> struct({sort_key}, c AS c))).c"
    )
    deduped_spans = (
        "filter(spans, (c, n) -> c.by_rule OR c.end > nvl(get(reach, n - 1), 0))"
    )
    deduped_spans = let(
        "reach", prefix_scan_sql("spans.end", "greatest({}, {})"), deduped_spans
    )
    deduped_spans = let("spans", sorted_spans, deduped_spans)
    kinds_sql = f"array({', '.join(map(text_literal, PII_KINDS))})"
    output_struct = f"""struct({kinds_sql}[c.kind] AS kind, c.start AS start, c.end AS end,
                       c.by_rule AS by_rule, c.probability AS probability)"""
    return _bind_text_variables(
        f"transform(sort_array({deduped_spans}), c -> {output_struct})"
    )


def find_personal_data(
    docs: DataFrame, detector: PiiDetector, thresholds: Mapping[str, float] = THRESHOLDS
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for every row, including duplicate rows.

    Each span has ``kind``, ``start``, ``end`` (code points, exclusive), ``by_rule`` and
    ``probability``. Spans are sorted by start, then in ``PII_KINDS`` order. Rule spans of different
    kinds may overlap; a candidate contained in another span is dropped. Null and empty texts have
    no spans.
    """
    return docs.select(
        "doc_id",
        evaluate_once(F.expr(_accepted_spans_sql(detector, thresholds))).alias("spans"),
    )


def redact_personal_data(
    docs: DataFrame, detector: PiiDetector, thresholds: Mapping[str, float] = THRESHOLDS
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``; null text stays null."""
    redacted_sql = let(
        "private",
        _accepted_spans_sql(detector, thresholds),
        redact_spans_sql("text", "private"),
    )
    return docs.withColumn("text", F.expr(redacted_sql))
