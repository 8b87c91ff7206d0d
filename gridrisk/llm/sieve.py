"""Key prefiltering to select or drop a small subset of documents without shuffling the rest."""

from pyspark.sql import DataFrame

from gridrisk.operators import sieve

BITMAP_WORDS = sieve.BITMAP_WORDS


def split_by_key_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and definite non-matches."""
    return sieve.sifted(df, keys_df, key, BITMAP_WORDS)


def anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is not in ``keys_df``. Scans ``df`` twice."""
    candidates_df, unmatched_df = split_by_key_filter(df, keys_df, key)
    return unmatched_df.unionByName(candidates_df.join(keys_df, key, "anti"))
