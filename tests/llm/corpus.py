"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridrisk.llm.documents import DOCUMENTS_SCHEMA
from gridrisk.session import create_local_df

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "document row kept score name value node hash size depth prefix ids part queue spans whole "
    "numeric words hashes first bound private span x n found item place bag weight `a.b`"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "  two  spaces and a tail  ",
    "It's a line.\n\nAnother, isn't it?\n \n",
    "naïve Straße ñandú été, déjà.",
    "no\xa0break\u2003 em \u3000 wide\u2028 line\x85 next",
    "漢字かな交じり文 😀👩\u200d👩\u200d👧 \U0010ffff",
    "\ufeffmark ▁ ▁▁low  \x00 nul \ufffd",
    "<s> <unk> <0x41> ##ing 1,234.50 x_y-z",
    "a" * 3000,
    " " * 300 + "b",
]


def make_random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "an er he in ly nd on ou re sh st th ti ble ing".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, source)`` with nulls, a very long text and duplicate rows and ids."""
    rows = [
        (i - 3, text, [None, "a", "b"][i % 3]) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_row = (2**62, make_random_text(1, 40), "a")
    extra_rows = [
        (100, make_random_text(0, 30_000), "b"),
        (None, make_random_text(2, 30), "a"),
        (100, make_random_text(3, 20), None),
    ]
    return [*rows, duplicate_row, duplicate_row, *extra_rows, (None, None, None)]


def documents(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    """Build a DataFrame with the documents schema from ``(doc_id, text[, source])`` rows."""
    padded_rows = [
        (doc_id, text, None, *(source or ["a"]), None) for doc_id, text, *source in rows
    ]
    docs = create_local_df(spark, padded_rows, DOCUMENTS_SCHEMA).coalesce(2)
    return docs.select(
        "*",
        *(lit(7).alias(name.strip("`")) for name in COLLIDING_COLUMN_NAMES * clashing),
    )
