"""Queries that run each operator with its production settings on the corpus in a data directory."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from gridrisk.functions.sql import array_literal, double_literal
from gridrisk.llm import (
    best_fit,
    mixture,
    personal_data,
    sentence_pieces,
    sharding,
    token_counts,
    toxicity,
)
from gridrisk.llm.centroids import cluster_vectors
from gridrisk.llm.documents import read_documents, read_labels, resolve_tokenizer_path
from gridrisk.llm.exact_duplicates import find_exact_duplicates
from gridrisk.llm.fingerprints import compute_fingerprints
from gridrisk.llm.jaccard_join import find_jaccard_components
from gridrisk.llm.near_duplicates import find_near_duplicates
from gridrisk.llm.vectors import quantize_embeddings, read_embeddings
from gridrisk.llm.whitening import fit_whitening
from gridrisk.workspace import resolve_output_folder

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
END_OF_TEXT_ID = 50256
WINDOW_SEPARATOR_ID = 1


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    vocab = token_counts.read_word_pieces(
        resolve_tokenizer_path(SENTENCE_PIECE_FILE, tokenizer_dir)
    )
    return token_counts.count_tokens(read_documents(spark, data_dir), vocab)


def held_out() -> Column:
    """Return a predicate for the quarter of documents held out for model evaluation."""
    return expr("crc32(string(doc_id)) % 4 <=> 2")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus, excluding the held-out labels."""
    train_labels = read_labels(spark, data_dir).filter(~held_out())
    return toxicity.train_toxicity(read_documents(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity after normalizing obfuscated words."""
    docs = read_documents(spark, data_dir)
    scored_df = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return find_near_duplicates(read_documents(spark, data_dir)).drop("document")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("document")


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a mergeable sketch of shingle hashes for each document."""
    return compute_fingerprints(read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the rule-based matches."""

    def serialize_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = read_documents(spark, data_dir)
    return personal_data.find_personal_data(
        docs, personal_data.train_corpus_detector(docs)
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.by_rule AND s.kind = '{rule.kind}'))) n_{rule.kind}"
            for rule in personal_data.RULE_MATCHERS
        ),
        f"sha2({serialize_spans_sql('filter(spans, s -> s.by_rule)')}, 256) AS base_sha256",
        f"{serialize_spans_sql('spans')} AS spans",
    )


def packed_matrices(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write all documents as best-fit packed token ID matrices and return one row per sequence."""
    return best_fit.write_packed_matrices(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_PAIR_FILE, tokenizer_dir),
        resolve_output_folder(spark, out_dir),
        END_OF_TEXT_ID,
    )


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token IDs and decoded text."""
    model_path = resolve_tokenizer_path(SENTENCE_PIECE_FILE, tokenizer_dir)
    return sentence_pieces.encode_and_decode(
        read_documents(spark, data_dir), model_path
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def hashed_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as shards, read it back and return each document's shard and size."""
    output_path = resolve_output_folder(spark, out_dir)
    sharding.write_shards(read_documents(spark, data_dir), output_path)
    sharded_df = sharding.read_shards(spark, output_path)
    return sharded_df.select(
        "doc_id", "shard", sharding.estimate_row_bytes(sharded_df).alias("n_bytes")
    )


def mixture_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into windows matching the corpus's source mix; return one row per chunk."""
    tokenizer_path = resolve_tokenizer_path(BYTE_PAIR_FILE, tokenizer_dir)
    chunks_df = mixture.pack_mixture(
        read_documents(spark, data_dir), tokenizer_path, WINDOW_SEPARATOR_ID
    )
    return chunks_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into 40 clusters and return one row per vector with cluster statistics."""
    vectors = quantize_embeddings(read_embeddings(spark, data_dir), scale=256)
    clustering = cluster_vectors(vectors, width=64, clusters=40, rounds=5, seed=2)
    inertias = clustering.inertias()
    serialized_centroids = (
        ",".join(map(str, centroid)) for centroid in clustering.centroids.tolist()
    )
    digests = [
        hashlib.sha256(centroid.encode()).hexdigest()
        for centroid in serialized_centroids
    ]
    return clustering.members.selectExpr(
        "*",
        f"{array_literal(inertias or [0], 'BIGINT')}[cluster] AS cluster_inertia",
        f"{sum(inertias)}L AS inertia",
        f"{array_literal(digests, 'STRING')}[cluster] AS centroid_sha256",
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component by exact Jaccard similarity of shingles."""
    return find_jaccard_components(read_documents(spark, data_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten embeddings quantized with a large offset; return one row per vector and component.

    ``deviation`` is the squared distance from the mean, multiplied by ``n`` squared. It is exact,
    or null on 64-bit overflow.
    """
    vectors = quantize_embeddings(
        read_embeddings(spark, data_dir), scale=64, offset=1_000_000
    )
    model = fit_whitening(vectors, components=32)
    n = model.centre.n
    means = [divmod(int(total), n) for total in model.centre.total] or [(0, 0)]
    quotients, remainders = (array_literal(values, "BIGINT") for values in zip(*means))
    diffs_sql = f"transform(embedding, (x, at) -> try_multiply({n}L, x - {quotients}[at]) - {remainders}[at])"
    deviation_sql = f"aggregate({diffs_sql}, 0L, (so_far, gap) -> try_add(so_far, try_multiply(gap, gap)))"
    return (
        model.apply(vectors)
        .selectExpr("vec_id", f"{deviation_sql} AS deviation", "whitened")
        .selectExpr("vec_id", "deviation", "posexplode(whitened) AS (place, whitened)")
        .selectExpr(
            "vec_id",
            "place + 1 AS component",
            f"{n}L AS n",
            "deviation",
            "whitened",
            f"{array_literal(model.explained.tolist() or [0], 'DOUBLE')}[place] AS explained",
            f"{double_literal(model.identity_error(vectors))} AS identity_error",
        )
    )
