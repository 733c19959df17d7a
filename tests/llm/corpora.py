"""Small synthetic corpora and reference implementations of the operators' shared text helpers."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrepot.sources.metadata import create_metadata_df

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row SIZE count copies target rate draw kept masked pii score n_tokens fingerprint category "
    "first set_key text_hash root number offset _salt a.b`c"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed: int, num_words: int, vocabulary_size: int = 5000) -> str:
    """Generate deterministic text made of pseudo-words, twelve per line."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu pé ra so tü vi ze".split()
    word_ids = [str(rng.randrange(10, 10 + vocabulary_size)) for _ in range(num_words)]
    words = [
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


EDGE_CASE_ROWS = [
    (1, generate_text(1, 80), "web"),
    (1, generate_text(1, 80), "web"),
    (1, generate_text(2, 60), "books"),
    (2, generate_text(1, 80).replace("\n", "\r\n\t").title(), "web"),
    (None, generate_text(3, 50), None),
    (None, generate_text(1, 80) + " extra", "Web"),
    (None, None, None),
    (3, None, "empty"),
    (4, "", "empty"),
    (5, " \t\n\v\f\r", "web"),
    (6, "Two words", "éditions"),
    (7, "two WORDS", ""),
    (8, "É é\u00a0x\u2003y 😀😀 \x00 \x1c İ ß 日本語 e\u0301", "😀"),
    (-(2**63), generate_text(4, 30_000), "books"),
    (2**63 - 1, "x" * 20_000 + " " + "7" * 6000, "\uffff"),
    (9, "again and " * 3000, "web"),
]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, source) rows."""
    records = [
        (doc_id, text, None, source, len(text or "")) for doc_id, text, source in rows
    ]
    return create_metadata_df(spark, records, DOCUMENTS_DDL).coalesce(3)


def create_numbered_documents_df(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_documents_df(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_column_by_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.select("doc_id", column).collect())]
