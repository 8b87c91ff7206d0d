"""Linear-time greedy WordPiece token counting, without materialising the tokens.

The vocabulary is stored as a trie with two roots, one for word-initial pieces and one for
continuations. When a character has no edge, the node's failure link gives the state that greedy
longest-match would reach after emitting one or more complete pieces, and its pop count gives the
number emitted. This avoids backtracking (based on Song, Salcianu, Song, Dopson and Zhou,
"Fast WordPiece Tokenization", 2021).
"""

import string
from collections import deque
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from gridrisk.llm.words import WordCache, split_at_whitespace, make_text_udf

CONTINUATION_PREFIX = "##"
WORD_START, WORD_REST, NOWHERE = 0, 1, -1

# As in BERT, each punctuation mark is treated as a separate word.
WORD_PATTERN = rf"[^\p{{P}}{regex.escape(string.punctuation)}]+|."

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


def read_word_pieces(path: str | Path) -> list[str]:
    """Read a vocabulary from a ``vocab.txt`` (one piece per line) or a SentencePiece ``.model``.

    SentencePiece entries with a word-boundary marker become word-initial pieces and the rest become
    continuations; a single character may be both.
    """
    path = Path(path)
    if path.suffix != ".model":
        return path.read_text(encoding="utf-8").split()
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    pieces = []
    for piece_id in range(model.get_piece_size()):
        if not (
            model.is_byte(piece_id)
            or model.is_control(piece_id)
            or model.is_unknown(piece_id)
        ):
            piece = model.id_to_piece(piece_id)
            stripped = piece.lstrip("▁")
            pieces += [stripped] * (stripped != piece or len(stripped) == 1)
            pieces += [CONTINUATION_PREFIX + stripped] * (stripped == piece)
    return list(dict.fromkeys(filter(None, pieces)))


class Automaton(NamedTuple):
    """Vocabulary trie that stores the edges, failure link and pop count of each node."""

    edges: list[dict[str, int]]
    failure: list[int]
    pops: list[int]

    @classmethod
    def of(cls, pieces: Iterable[str]) -> "Automaton":
        edges, terminal_nodes = [{}, {}], set()
        for piece in pieces:
            stripped = piece.removeprefix(CONTINUATION_PREFIX) or piece
            node = WORD_START if stripped == piece else WORD_REST
            for character in stripped:
                node = edges[node].setdefault(character, len(edges))
                if node == len(edges):
                    edges.append({})
            terminal_nodes.add(node)

        failure = [NOWHERE] * len(edges)
        pops = [0] * len(edges)
        queue = deque([WORD_START, WORD_REST])
        while queue:
            parent = queue.popleft()
            for character, node in edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    failure[node], pops[node] = WORD_REST, 1
                    continue
                fallback = failure[parent]
                pop_count = pops[parent]
                while fallback != NOWHERE and character not in edges[fallback]:
                    fallback, pop_count = failure[fallback], pop_count + pops[fallback]
                if fallback != NOWHERE:
                    failure[node], pops[node] = edges[fallback][character], pop_count
        return cls(edges, failure, pops)

    def pieces_in(self, word: str) -> int:
        """Count the greedy longest-match pieces in a word; return 0 if it cannot be tokenised."""
        edges, failure, pops = self
        node, count = WORD_START, 0
        for character in word:
            while character not in edges[node]:
                node, count = failure[node], count + pops[node]
                if node == NOWHERE:
                    return 0
            node = edges[node][character]
        while node != WORD_REST:
            node, count = failure[node], count + pops[node]
            if node == NOWHERE:
                return 0
        return count


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` per row, without a shuffle.

    Continuations in ``pieces`` are prefixed with ``##``. Words are split on whitespace and
    punctuation, have no length limit and are case-sensitive. A word that cannot be tokenised counts
    as one unknown token. Null and empty texts have counts of 0. Rows are not deduplicated.
    """
    automaton_bc = docs.sparkSession.sparkContext.broadcast(tuple(Automaton.of(pieces)))

    def make_counter():
        automaton = Automaton(*automaton_bc.value)
        word_regex = regex.compile(WORD_PATTERN)

        def count_chunk(chunk: str) -> tuple[int, int, int]:
            words = [chunk] if chunk.isalnum() else word_regex.findall(chunk)
            piece_counts = list(map(automaton.pieces_in, words))
            return (
                len(piece_counts),
                sum(piece_counts) + piece_counts.count(0),
                piece_counts.count(0),
            )

        count_cached = WordCache(lambda chunks: map(count_chunk, chunks))

        def count_batch(texts: pa.StringArray) -> pa.StructArray:
            chunks = split_at_whitespace(texts)
            counts = count_cached(chunks.distinct)
            totals = (
                chunks.totals([row[i] for row in counts])
                for i in range(len(COUNT_COLUMNS))
            )
            return pa.StructArray.from_arrays(totals, COUNT_COLUMNS)

        return count_batch

    schema = ", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS)
    count_udf = make_text_udf(docs.sparkSession, make_counter, schema)
    return docs.select("doc_id", count_udf("text").alias("counts")).select(
        "doc_id", "counts.*"
    )
