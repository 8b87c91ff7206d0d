"""FracMinHash document sketches, using only DataFrame functions.

A sketch holds every shingle hash in the lowest ``1 / scale`` of the hash range (Irber et al.,
2022). All sketches therefore sample the same shingles regardless of document length, so they can be
merged and can estimate the containment of a short text in a very long one. Shingles are UTF-8 byte
n-grams of the text padded at both ends, so the same rule works for any script and text length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode_outer, expr, lit

from gridrisk.llm.documents import document_key
from gridrisk.llm.expressions import let
from gridrisk.llm.scratch import stored
from gridrisk.operators.joins import lookup

HASH_RANGE = 2**63


@dataclass(frozen=True)
class Sketcher:
    """Column functions for one sketch configuration. Their arguments are column names or SQL."""

    scale: int = 16
    shingle_bytes: int = 24

    @property
    def highest(self) -> int:
        return HASH_RANGE // self.scale - 1

    def sketch(self, text: str) -> Column:
        """Return a text's sampled hashes, sorted, after lowercasing and collapsing whitespace.

        Null and blank texts yield an empty sketch, as do about one in five single-byte texts.
        """
        normalized = (
            rf"trim(regexp_replace(lower(nvl({text}, '')), '\\s{{2,}}|[\\t-\\r]', ' '))"
        )
        padding = f"space({self.shingle_bytes - 1})"
        padded = let(
            "tidy",
            normalized,
            f"binary(concat({padding}, nullif(tidy, ''), {padding}))",
        )
        offsets = f"sequence(1, length(bytes) - {self.shingle_bytes - 1})"
        hashed = f"shiftrightunsigned(xxhash64(substring(bytes, first, {self.shingle_bytes})), 1)"
        sampled = f"filter(transform({offsets}, first -> {hashed}), hash -> hash <= {self.highest})"
        return expr(
            f"coalesce(sort_array(array_distinct({let('bytes', padded, sampled)})), array())"
        )

    def merged(self, left: str, right: str) -> Column:
        """Return the union of two sketches."""
        return expr(f"sort_array(array_union({left}, {right}))")

    def resemblance(self, left: str, right: str) -> Column:
        """Estimate the Jaccard similarity of two texts from their sketches; 1 if both are empty."""
        jaccard = f"try_divide(shared, size({left}) + size({right}) - shared)"
        return expr(
            let(
                "shared", _intersection_size_sql(left, right), f"coalesce({jaccard}, 1)"
            )
        )

    def containment(self, query: str, reference: str) -> Column:
        """Estimate the fraction of ``query``'s shingles in ``reference``; null if none was sampled."""
        return expr(
            f"try_divide({_intersection_size_sql(query, reference)}, size({query}))"
        )


def _intersection_size_sql(left: str, right: str) -> str:
    return f"size(array_intersect({left}, {right}))"


def format_sketch(sketch: str) -> Column:
    """Format a sketch as comma-separated hexadecimal numbers."""
    return expr(f"array_join(transform({sketch}, hash -> hex(hash)), ',')")


def compute_fingerprints(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Return ``doc_id`` and ``sketch`` for every row, including duplicates, without a shuffle."""
    return docs.select("doc_id", sketcher.sketch("text").alias("sketch"))


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Compare each row's ``text`` with the texts in ``other_cols``, such as later revisions.

    Adds ``text_sketch`` and, for each other column, ``NAME_sketch``, ``NAME_resemblance`` and
    ``NAME_containment`` (the fraction of ``text`` contained in it), overwriting any columns with
    those names. All other columns and all rows, including duplicates, are preserved. Texts with an
    empty sketch resemble only each other and have a null containment. No shuffle is needed.
    """
    sketch_cols = {
        f"{name}_sketch": sketcher.sketch(f"`{name}`") for name in ("text", *other_cols)
    }
    metrics = {"resemblance": sketcher.resemblance, "containment": sketcher.containment}
    similarity_cols = {
        f"{name}_{metric}": metric_fn("text_sketch", f"`{name}_sketch`")
        for name in other_cols
        for metric, metric_fn in metrics.items()
    }
    return df.withColumns(sketch_cols).withColumns(similarity_cols)


def estimate_containment(
    docs: DataFrame, corpus: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_sampled`` shingles and ``containment`` in ``corpus``.

    The merged corpus sketch stays distributed, so it can be of any size. Containment is null for a
    document with no sampled shingles. Rows with the same id and text count as one document.
    """
    hashes = explode_outer(sketcher.sketch("text"))
    corpus_hashes = stored(
        corpus.select(hashes.alias("hash"), lit(1).alias("known")).distinct()
    )
    doc_hashes = stored(
        docs.select(document_key().alias("document"), hashes.alias("hash")).distinct()
    )
    return (
        lookup(
            doc_hashes,
            corpus_hashes,
            ["hash"],
            ["document"],
            size=corpus_hashes.count(),
        )
        .groupBy("document")
        .agg(count("hash").alias("n_sampled"), count("known").alias("n_known"))
        .selectExpr(
            "document.doc_id",
            "n_sampled",
            "try_divide(n_known, n_sampled) AS containment",
        )
    )
