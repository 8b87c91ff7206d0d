"""Text deobfuscation with a noisy-channel model.

Words can be obfuscated with homoglyphs (``h3ll0``), inserted spaces (``h e l l o``) or repeated
letters (``heeello``). Each input character therefore has a few candidate readings, each with a
channel cost. The Viterbi algorithm finds the path through this lattice that minimises the channel
cost plus the cost under a character language model trained on the whole corpus.

The lattice covers every space, repeated letter and homoglyph in a text. The model conditions only
on the last three symbols, so the lattice splits into independent segments wherever three
consecutive characters are unambiguous. All segments in a batch are decoded together.
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridrisk.llm.words import (
    limit_arrow_batch_size,
    concat_aranges,
    iter_chunk_slices,
    plain,
    make_text_udf,
    tidy,
)

# Model symbols: the word boundary, a to z ignoring accents, and one symbol for all other letters.
BOUNDARY, OTHER_LETTER, SYMBOLS = 0, 27, 28
ORDER = 4
NUM_HISTORIES = SYMBOLS ** (ORDER - 1)

# Epsilon symbol, for readings that delete a character.
EMPTY_SYMBOL = SYMBOLS

# Candidate letters for leetspeak, masked vowels, and Cyrillic and Greek homoglyphs.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "g",
        "7": "t",
        "8": "b",
    },
    **{"9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"},
    **{"*": "aeiou", "#": "aeiou"},
    **dict(zip("аеіорсухαιον", "aeiopcyxaiov", strict=True)),
}
SEPARATORS = "_.-,~/*·"

# Channel costs, as negative log probabilities.
HOMOGLYPH_COST = 1.5
SEPARATOR_COST = 0.7
DOUBLED_CHAR_COST = 7.0
ELONGATION_COST = 0.25
SYMBOL_IN_WORD_COST = 8.0
REAL_GAP_COST = 1.0
FALSE_BREAK_COST = 4.0

# Cost of reading a digit or another homoglyph literally in a word that contains no letters.
DIGIT_COST, SIGN_COST = 3.0, 6.0

# Approximate input size per lattice, since a lattice needs many times the memory of its texts.
LATTICE_BYTES = 256 << 10

# Delimiter between texts. Written twice so that it is not mistaken for part of a spaced-out word.
END_OF_TEXT = "\0"
INVISIBLE_CHARS = re.compile(r"[\0\xad\u200b-\u200d\u2060\ufeff]")


class CharContext(IntEnum):
    """Whether a character repeats the previous one or is a space between single characters."""

    PLAIN, DOUBLED, STRETCHED, SPACED_OUT = range(4)


def symbol_of(character: str) -> int:
    if not character.isalpha():
        return BOUNDARY if character else EMPTY_SYMBOL
    base = unicodedata.normalize("NFKD", character)[0].lower()
    return ord(base) - ord("a") + 1 if "a" <= base <= "z" else OTHER_LETTER


def _encode_chars(text: str) -> tuple[list[str], np.ndarray]:
    """Dictionary-encode a text as ``(alphabet, codes)``; all whitespace maps to code 0, a space."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    non_space = [
        cp for cp in np.flatnonzero(np.bincount(code_points)) if not chr(cp).isspace()
    ]
    code_table = np.zeros(code_points.max() + 1, np.min_scalar_type(len(non_space)))
    code_table[non_space] = np.arange(1, len(non_space) + 1)
    return [" ", *map(chr, non_space)], code_table.take(code_points)


@tidy
def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the symbol n-grams in a partition, truncating each history at a word boundary."""
    counts = np.zeros(SYMBOLS**ORDER, np.int64)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            alphabet, codes = _encode_chars(
                " ".join([*plain(batch["text"][chunk]).to_pylist(), ""])
            )
            symbols = lagged = np.array(list(map(symbol_of, alphabet)), np.uint8).take(
                codes
            )
            ngrams = symbols.astype(np.int32)
            for lag in range(1, ORDER):
                lagged = np.roll(symbols, lag) * ((lagged != BOUNDARY) | (lag == 1))
                ngrams += lagged * np.int32(SYMBOLS**lag)
            counts += np.bincount(ngrams, minlength=len(counts))
    counts[BOUNDARY] = 0
    yield pa.record_batch({"gram": np.flatnonzero(counts), "n": counts[counts > 0]})


def character_costs(docs: DataFrame) -> np.ndarray:
    """Train a character language model and return the cost of each symbol after each history.

    Uses Witten-Bell interpolation. The table has ``SYMBOLS ** ORDER`` entries (2.5 MB) regardless
    of corpus size, and is uniform if there is no text.
    """
    limit_arrow_batch_size(docs.sparkSession)
    ngrams = docs.select("text").mapInArrow(_count_ngrams, "gram BIGINT, n BIGINT")
    totals = ngrams.groupBy("gram").sum("n").toArrow()
    counts = np.zeros(SYMBOLS**ORDER)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    probs = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        order_counts = counts.reshape(-1, *[SYMBOLS] * order).sum(axis=0)
        n_types = np.maximum((order_counts > 0).sum(axis=-1, keepdims=True), 1)
        probs = (order_counts + n_types * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + n_types
        )
    return -np.log(probs).astype(np.float32).ravel()


def bias_toward_prefixes(
    costs: np.ndarray, prefixes: Iterable[str], weight: float = 0.4
) -> np.ndarray:
    """Interpolate the model with one trained on words that are likely to be obfuscated.

    Each entry is a word prefix, or a whole word if it has a trailing space.
    """
    counts = np.zeros((NUM_HISTORIES, SYMBOLS), np.float32)
    for prefix in prefixes:
        history = BOUNDARY
        for symbol in map(symbol_of, prefix):
            counts[history, symbol] += 1
            history = (history * SYMBOLS + symbol) % NUM_HISTORIES
    totals = counts.sum(axis=1, keepdims=True)
    probs = np.exp(-costs).reshape(counts.shape)
    interpolated = probs + weight * (totals > 0) * (
        counts / np.maximum(totals, 1) - probs
    )
    return -np.log(interpolated).astype(np.float32).ravel()


def readings(
    character: str, context: CharContext, in_word: bool
) -> list[tuple[str, float]]:
    """Return a character's candidate readings and their costs, with the literal reading first.

    A space denotes a word boundary. ``in_word`` is whether the enclosing word contains a letter.
    """
    if character == " ":
        spaced_out = context == CharContext.SPACED_OUT
        return list(
            zip(
                (" ", ""),
                (REAL_GAP_COST, 0.0) if spaced_out else (0.0, FALSE_BREAK_COST),
            )
        )
    if character.isalpha() or character == END_OF_TEXT:
        options = [(character, 0.0)]
    elif character in HOMOGLYPHS and not in_word:
        options = [(" ", DIGIT_COST if character.isdigit() else SIGN_COST)]
    else:
        options = [
            (
                " ",
                (
                    SYMBOL_IN_WORD_COST
                    if character.isdigit() or character in "@$€"
                    else 0.0
                ),
            )
        ]
    options += [(letter, HOMOGLYPH_COST) for letter in HOMOGLYPHS.get(character, "")]
    if character in SEPARATORS:
        options.append(("", SEPARATOR_COST))
    elif context != CharContext.PLAIN and (
        character.isalpha() or character in HOMOGLYPHS
    ):
        options.append(
            (
                "",
                (
                    DOUBLED_CHAR_COST
                    if context == CharContext.DOUBLED
                    else ELONGATION_COST
                ),
            )
        )
    return options


def _classify_char_contexts(codes: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Return each character's ``CharContext``, given how many input characters it represents."""
    is_repeat = codes == np.roll(codes, 1)
    is_gap = codes == 0
    contexts = is_repeat.view(np.uint8) + (
        is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    )
    # In a run of three or more single characters, the wider gaps tend to be word boundaries.
    isolated = np.flatnonzero(np.roll(is_gap, 1) & np.roll(is_gap, -1))
    middle = isolated[1:-1][isolated[2:] - isolated[:-2] == 4]
    before, after = middle - 1, middle + 1
    contexts[before] = contexts[after] = CharContext.SPACED_OUT
    contexts[before[widths[before] > widths[after]]] = CharContext.PLAIN
    contexts[after[widths[after] > widths[before]]] = CharContext.PLAIN
    return contexts


class Lattice(NamedTuple):
    """Lattice over concatenated texts; position ``i`` has the readings ``options[kinds[i]]``."""

    options: list[list[tuple[str, float]]]
    kinds: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Lattice":
        """Build a lattice, collapsing whitespace and truncating character runs to three."""
        normalized = (
            INVISIBLE_CHARS.sub("", unicodedata.normalize("NFKC", text)).lower()
            for text in texts
        )
        alphabet, codes = _encode_chars(
            f" {2 * END_OF_TEXT} ".join(["", *normalized, ""]).rstrip()
        )
        is_repeat = codes == np.roll(codes, 1)
        is_redundant = is_repeat & (
            (codes == 0) | np.roll(is_repeat, 1) & np.roll(is_repeat, 2)
        )
        keep_idx = np.flatnonzero(~is_redundant)
        codes = codes[keep_idx]
        contexts = _classify_char_contexts(codes, np.diff(keep_idx))

        homoglyph_idx = np.flatnonzero(
            np.array([c in HOMOGLYPHS for c in alphabet]).take(codes)
        )
        gap_idx = np.flatnonzero((codes == 0) & (contexts != CharContext.SPACED_OUT))
        is_letter = np.array([character.isalpha() for character in alphabet]).take(
            codes
        )
        has_letter = np.logical_or.reduceat(is_letter, gap_idx)
        kinds = (codes.astype(np.int32) * len(CharContext) + contexts) * 2
        kinds[homoglyph_idx] += has_letter[gap_idx.searchsorted(homoglyph_idx) - 1]
        return cls(
            [
                readings(c, ctx, w)
                for c in alphabet
                for ctx in CharContext
                for w in (0, 1)
            ],
            kinds,
        )


class Decoder:
    """Viterbi decoder that restores texts to lowercase words separated by single spaces."""

    def __init__(self, costs: np.ndarray):
        history, symbol = np.ogrid[:NUM_HISTORIES, : SYMBOLS + 1]
        extended = (history * SYMBOLS + symbol) % NUM_HISTORIES * (symbol != BOUNDARY)
        self.following = (
            np.where(symbol == EMPTY_SYMBOL, history, extended).astype(np.int32).ravel()
        )
        self.costs = np.pad(
            costs.reshape(NUM_HISTORIES, SYMBOLS), [(0, 0), (0, 1)]
        ).ravel()
        self.costs[BOUNDARY] = 0

    def _extended(self, history: np.ndarray, symbols: Iterable[np.ndarray]) -> tuple:
        """Advance each history by the given symbols; return the new histories and added costs."""
        cost = np.zeros(len(history))
        for symbol in symbols:
            ngram = history * (SYMBOLS + 1) + symbol
            history = self.following.take(ngram)
            cost += self.costs.take(ngram)
        return history, cost

    def cheapest_arcs(self, lattice: Lattice) -> np.ndarray:
        """Return each character's arc on the best path, as an index into flattened ``options``."""
        arc_chars, arc_costs = zip(*(arc for arcs in lattice.options for arc in arcs))
        symbols = np.array(list(map(symbol_of, arc_chars)), np.uint8)
        arc_costs = np.array(arc_costs)
        counts = np.array(list(map(len, lattice.options)), np.int32)
        path = (np.cumsum(counts, dtype=np.int32) - counts).take(lattice.kinds)
        literal = symbols.take(path)
        branch_pos = np.flatnonzero((counts > 1).take(lattice.kinds))
        first_arc = path[branch_pos]
        n_arcs = counts[lattice.kinds[branch_pos]]

        # Each step covers a branch point and the following unambiguous symbols whose cost it affects.
        dist_to_next = np.diff(branch_pos, append=len(path))
        tails = [literal.take(branch_pos + n, mode="clip") for n in range(1, ORDER)]
        tails = [
            np.where(dist_to_next > n, tail, EMPTY_SYMBOL)
            for n, tail in enumerate(tails, 1)
        ]
        is_segment_end = (dist_to_next >= ORDER) | np.any(
            np.equal(tails, BOUNDARY), axis=0
        )
        branch = np.flatnonzero(np.roll(is_segment_end, 1))
        prefix = (
            literal.take(branch_pos[branch] - n, mode="clip")
            for n in reversed(range(1, ORDER))
        )
        history, cost = self._extended(np.zeros(len(branch), np.int32), prefix)
        active, backpointers = np.arange(len(branch)), []
        while len(active):
            fanout = n_arcs[branch[active]]
            parent = np.repeat(active, fanout)
            branch = branch[parent]
            arc = first_arc[branch] + concat_aranges(fanout)
            emitted = [symbols[arc], *(tail[branch] for tail in tails)]
            history, model_cost = self._extended(history[parent], emitted)
            cost = cost[parent] + arc_costs[arc] + model_cost
            best = _argmin_per_state(branch * NUM_HISTORIES + history, cost)
            branch, history, cost = branch[best], history[best], cost[best]
            backpointers.append(np.array([branch, arc[best], parent[best]], np.int32))
            active, branch = np.flatnonzero(~is_segment_end[branch]), branch + 1

        for branch, arc, parent in reversed(backpointers):
            selected = np.concatenate([active, np.flatnonzero(is_segment_end[branch])])
            path[branch_pos[branch[selected]]], active = arc[selected], parent[selected]
        return path

    def __call__(self, texts: pa.StringArray) -> list[str]:
        return [
            text
            for chunk in iter_chunk_slices(texts, LATTICE_BYTES)
            for text in self._decoded(texts[chunk])
        ]

    def _decoded(self, texts: pa.StringArray) -> list[str]:
        lattice = Lattice.of(texts.to_pylist())
        arc_code_points = [
            ord(char) if char else -1 for arcs in lattice.options for char, _ in arcs
        ]
        code_points = np.array(arc_code_points, "<i4").take(self.cheapest_arcs(lattice))
        code_points = code_points[code_points >= 0]
        is_space = code_points == ord(" ")
        decoded = (
            code_points[~(is_space & np.roll(is_space, 1))]
            .tobytes()
            .decode("utf-32-le")
        )
        return [text.strip() for text in decoded.split(2 * END_OF_TEXT)[1:-1]]


def _argmin_per_state(states: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each distinct state, taking the first on ties."""
    order = np.argsort(states + 1j * costs, kind="stable")
    return order[np.diff(states[order], prepend=-1) != 0]


def deobfuscate(docs: DataFrame, costs: np.ndarray) -> DataFrame:
    """Deobfuscate ``text`` using a model from ``character_costs``; null text becomes empty.

    Numbers and punctuation are dropped unless they are more likely to be an obfuscated word.
    """
    model = docs.sparkSession.sparkContext.broadcast(costs)

    def make_decode_fn():
        decoder = Decoder(model.value)
        return lambda texts: pa.array(decoder(texts), pa.string())

    return docs.withColumn(
        "text", make_text_udf(docs.sparkSession, make_decode_fn, "STRING")("text")
    )
