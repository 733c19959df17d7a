"""Ready-made reports on a corpus: a folder with ``documents.parquet`` and ``pages.parquet``.

Each takes a session and that folder, applies one operator to a whole table, and returns a row per
document, page or piece. The ``*_SQL`` constants state in DuckDB's dialect the columns that SQL can
state, with no thought for scale, and the tests hold the reports to them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entrepot.llm.corpus import read_table, sanitize_text
from entrepot.llm.jaccard_join import JaccardJoin
from entrepot.llm.kneser_ney import LanguageModel
from entrepot.llm.licence_rules import UNKNOWN
from entrepot.llm.licences import scan_licences
from entrepot.llm.mixing import SourceMix, round_robin_weights
from entrepot.llm.packing import pack, tokenize_into_pieces
from entrepot.llm.pii import DETECTORS, find_pii
from entrepot.llm.pretokens import resolve_vocabulary_path
from entrepot.llm.quality import evaluate_quality
from entrepot.llm.token_counts import count_tokens
from entrepot.llm.warc import index_warc, write_warc
from entrepot.scaling.partitions import repartition_small_scan
from entrepot.storage.workspace import scratch_path

FOLDS, HELD_OUT_FOLD = 7, 2
SOURCE_MIX = SourceMix(round_robin_weights([5, 2, 1]))

COUNTING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

PACKING_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table with enough partitions for expensive per-document processing."""
    return repartition_small_scan(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a trigram model trained with one of seven folds held out.

    ``base_score`` is the unigram score with add-one smoothing. Documents with a null id are never
    held out.
    """
    docs = read_documents(spark, folder).select("doc_id", "text")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model = LanguageModel.train(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def document_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's unobfuscated PII, plus all its ``spans``."""

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    def count_plain_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    plain_spans = F.filter("pii", lambda span: ~span["disguised"])
    return find_pii(read_documents(spark, folder)).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in DETECTORS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
        (F.size("pii") - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def training_pieces(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokenize documents into chunks that fit a training sequence, with an ``ids_crc32`` checksum."""
    vocabulary_path = resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_folder)
    chunks_df = tokenize_into_pieces(
        docs, vocabulary_path, SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack(
        training_pieces(read_documents(spark, folder)).drop("ids"), SEQUENCE_LENGTH
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to ``output`` or shared scratch space and return their index."""
    output = output or scratch_path(spark, "archives")
    write_warc(read_table(spark, folder, "pages"), output)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return index_warc(spark, output).select(columns)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licences, most restrictive category and matched sentence ids."""
    unknown_sentences = F.filter(
        "sentence_ids", lambda sentence_id: sentence_id == UNKNOWN
    )
    return scan_licences(read_documents(spark, folder)).select(
        "doc_id",
        F.array_join("licences", ",").alias("licences"),
        "category",
        F.array_join("sentence_ids", ",").alias("sentence_ids"),
        F.size(unknown_sentences).cast("long").alias("n_unknown_sentences"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails on those alone, and its ``kept`` flag."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    quality_df = evaluate_quality(read_documents(spark, folder), report=measures)
    return quality_df.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count (``taken``) for round-robin source weights 5, 2, 1."""
    plan_df = SOURCE_MIX.plan(read_documents(spark, folder))
    return plan_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the 1,024-token context."""
    counts_df = count_tokens(
        read_documents(spark, folder), resolve_vocabulary_path(COUNTING_VOCABULARY)
    )
    return counts_df.select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it matches."""
    return JaccardJoin().classes(read_documents(spark, folder))


_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

REVISITS_SQL = """
WITH placed AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
         row_number() OVER equal AS place, first(page_id) OVER equal AS response
  FROM pages WINDOW equal AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST))
SELECT page_id, payload_bytes, if(place = 1, 'response', 'revisit') AS record_type,
       if(place = 1, NULL, response) AS refers_to
FROM placed
"""

TEXT_MEASURES_SQL = rf"""
WITH split AS MATERIALIZED (
  SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
         [l FOR l IN split(whole, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
  FROM documents),
windows AS (
  SELECT n, start, list(word) OVER ahead AS words
  FROM (SELECT n, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM split)
  WINDOW ahead AS (PARTITION BY n ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)),
repeated AS (
  SELECT n, start FROM windows WHERE len(words) = 8
  QUALIFY count(*) OVER (PARTITION BY n, words) > 1),
covered AS (
  SELECT n, count(DISTINCT place) AS places
  FROM (SELECT n, unnest(range(start, start + 8)) AS place FROM repeated) GROUP BY n)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(places, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (n)
"""

SOURCE_SIZES_SQL = f"""
SELECT doc_id, size, CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size
FROM (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents)
"""
