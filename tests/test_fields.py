"""Test CSV record splitting and field parsing."""

import csv
import io
import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from entrepot.functions import fields
from entrepot.functions.columns import sanitize_column_names
from entrepot.sources.metadata import create_metadata_df


def evaluate(spark, column_fn, texts):
    df = create_metadata_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


RECORDS = st.lists(
    st.lists(st.text(' ,"\\\n\r\taé0', max_size=5), min_size=2, max_size=4)
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(tables=st.lists(RECORDS, min_size=10, max_size=20))
def test_parsing_round_trips_csv_writer_output(spark, tables):
    def to_csv(records):
        csv.writer(buffer := io.StringIO()).writerows(records)
        return buffer.getvalue()

    def parse(text):
        records = F.filter(
            fields.split_records(text), lambda record: ~fields.is_blank(record)
        )
        return F.transform(
            records, lambda r: F.transform(fields.split_fields(r), fields.unquote)
        )

    expected = {to_csv(records): records for records in tables}
    assert evaluate(spark, parse, expected) == expected


def test_long_quoted_field_is_not_split(spark):
    record = '1,"' + 'a,""b' * 200_000 + '",3'
    assert evaluate(
        spark, lambda text: F.size(fields.split_fields(text)), [record]
    ) == {record: 3}


def test_to_integer_accepts_only_ascii_int64_values(spark):
    expected = {
        "+7": 7,
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys([str(2**63), "1.0", "1e3", "1L", " 1", "1\n", "", "-", "١٢"]),
    }
    assert evaluate(spark, fields.to_integer, expected) == expected


def test_is_number_accepts_only_decimal_and_scientific_notation(spark):
    expected = {
        **dict.fromkeys(["12", ".5", "5.", "-1.5", "25e-03", "1E+9"], True),
        **dict.fromkeys(
            [".", "1.2.3", "12,5", "inf", "Infinity", "1d", "0x1p3", "1e", ""], False
        ),
    }
    assert evaluate(spark, fields.is_number, expected) == expected


def test_null_tokens_are_case_sensitive(spark):
    expected = {
        **dict.fromkeys(fields.MISSING_TOKENS),
        "na": "na",
        "NONE": "NONE",
        "0": "0",
    }
    assert evaluate(spark, fields.normalize_nulls, expected) == expected


def test_sanitized_column_names_are_unique_ignoring_case():
    names = sanitize_column_names(["a", "A", "", "a", "k"], taken=["K"])
    assert names == ["a", "A_2", "unnamed", "a_3", "k_2"]


def test_unquote_handles_unbalanced_quotes_at_any_position(spark):
    # The malformed fields are synthetic.
    texts = [
        '"' + "".join(suffix)
        for length in range(7)
        for suffix in product('"é\n', repeat=length)
    ]
    expected = {text: re.sub(r'\A"|"\Z|"(")', r"\1", text) for text in texts}
    assert evaluate(spark, fields.unquote, texts) == expected
