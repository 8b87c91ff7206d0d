"""SQL builders for finding and redacting text spans. Offsets are in code points, end-exclusive.

All expressions are row-local and run in roughly linear time, regardless of the number of spans.
"""

from gridrisk.functions.sql import text_literal
from gridrisk.llm.expressions import let, prefix_scan_sql

CHARS_BEFORE, CHARS_AFTER = 32, 16


def regex_spans_sql(text: str, pattern: str, only_if: str = "true") -> str:
    """Build SQL that returns the leftmost non-overlapping regex matches as an array of structs.

    Each struct has ``start``, ``end``, ``value``, ``before`` and ``after``. ``only_if`` is a cheap
    prefilter that must be true for any text that can match.
    """
    pattern = text_literal(pattern)
    spans = f"""transform(found, (value, n) -> struct(
        ends[n] - length(value) AS start, ends[n] AS end, value AS value,
        right(gaps[n], {CHARS_BEFORE}) AS before, left(gaps[n + 1], {CHARS_AFTER}) AS after))"""
    spans = let("ends", prefix_scan_sql("strides", "{} + {}"), spans)
    spans = let(
        "strides",
        "transform(found, (value, n) -> length(gaps[n]) + length(value))",
        spans,
    )
    spans = let("gaps", f"split({text}, {pattern})", spans)
    matches = f"IF({only_if}, regexp_extract_all({text}, {pattern}, 0), array())"
    return let("found", matches, f"IF(size(found) = 0, array(), {spans})")


def extract_digits_sql(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def luhn_checksum_sql(digits: str) -> str:
    """Build SQL for the Luhn checksum of a digit string; valid cards give a multiple of 10."""
    term = "IF(n % 2 = 0, int(digit), int(digit) * 2 % 10 + int(digit) DIV 5)"
    terms = f"transform(regexp_extract_all(reverse({digits}), '.', 0), (digit, n) -> {term})"
    return f"aggregate({terms}, 0L, (total, term) -> total + term)"


def redact_spans_sql(text: str, spans: str) -> str:
    """Build SQL that replaces each span with ``[KIND]``, merging overlapping spans.

    ``spans`` must be sorted by start offset.
    """

    def substring_sql(start: str, end: str) -> str:
        # Fixed-width UTF-32 makes slicing cheap. Prepend a BOM to preserve a leading U+FEFF.
        byte_slice = f"substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"

    prev_end = "nvl(get(reach, n - 1), 0)"
    segments = f"""transform({spans}, (span, n) -> IF(span.start < {prev_end}, '',
        concat({substring_sql(prev_end, "span.start")}, '[', upper(span.kind), ']')))"""
    redacted = f"concat(array_join({segments}, ''), {substring_sql('array_max(reach)', f'length({text})')})"
    redacted = let(
        "reach", prefix_scan_sql(f"{spans}.end", "greatest({}, {})"), redacted
    )
    return f"IF(size({spans}) = 0, {text}, {let('wide', f"encode({text}, 'UTF-32')", redacted)})"
