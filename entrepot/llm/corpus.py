"""Helpers for reading corpus tables and adding columns to documents with any schema."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from entrepot.functions.columns import named
from entrepot.llm.memory import release_memory
from entrepot.storage.files import literal_path

# Words are separated by ASCII whitespace only.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Vectorized code processes text in chunks of this size to bound Python worker memory.
CHUNK_BYTES = 1 << 20

# Spark's default Arrow batches reach 64 MB, and an executor holds several copies off-heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20

TextFunction = Callable[[pa.Array], Mapping[str, Iterable]]


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the corpus table at ``<corpus_dir>/<name>.parquet``."""
    return spark.read.parquet(literal_path(f"{corpus_dir}/{name}.parquet"))


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def prepare_text_for_udf(docs: DataFrame) -> Column:
    """Return the sanitized ``text`` column and set the session's Arrow batch size if it is unset."""
    if docs.sparkSession.conf.get(BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return sanitize_text().alias("text")


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the column names that are not in ``excluded``, ignoring case."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in df.columns if name.lower() not in excluded_lower]


def with_struct_fields(docs: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it only once regardless of downstream use."""
    inlined_fields = F.inline(F.array(struct_column))
    passthrough_columns = columns_except(docs, docs.select(inlined_fields).columns)
    return docs.select(*map(named, passthrough_columns), inlined_fields)


def with_text_columns(docs: DataFrame, compute: TextFunction, ddl: str) -> DataFrame:
    """Add the columns declared in ``ddl`` by applying ``compute`` to chunks of non-null texts.

    Only the text column is sent to Python workers, and no shuffle is needed.
    """
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def compute_text_columns(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(dict(compute(chunk)), arrow_schema)
            for chunk in iter_text_chunks(texts)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return with_struct_fields(docs, compute_text_columns(prepare_text_for_udf(docs)))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes`` without splitting any text.

    Memory left over from earlier batches is released before processing a large batch.
    """
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    total_bytes = end_offsets.max(initial=1)
    if total_bytes > CHUNK_BYTES:
        release_memory()
    chunk_ids = (
        (end_offsets - 1) * max(1, round(total_bytes / chunk_bytes)) // total_bytes
    )
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
    ):
        yield texts[start:end]


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only the sanitized ``text`` column, with nulls replaced by empty strings."""
    return docs.select(prepare_text_for_udf(docs))


def get_corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Return the document count and total text bytes, counting one extra byte per document."""
    doc_count, total_bytes = docs.agg(
        F.count("*"), F.sum(F.octet_length(sanitize_text()) + 1)
    ).first()
    return doc_count, total_bytes or 0


def sample_for_tuning(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` rows uniformly, for tuning that does not affect results."""
    return df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would re-evaluate it in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
