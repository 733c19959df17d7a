"""CSV parsing expressions: splitting, unquoting, null handling and strict number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers written by spreadsheets and statistics packages (case-sensitive).
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching time linear and stack depth constant on long fields.
INTEGER_PATTERN = r"[+-]?[0-9]++"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
QUOTED_PATTERN = f'"{QUOTED_CONTENT_PATTERN}"'

# Quotes are special only when they enclose a whole field. Any other quote is a literal, so an
# unmatched quote cannot consume subsequent records.
FIELD_PATTERN = rf"(?>{QUOTED_PATTERN}(?![^,\r\n])|[^,\r\n]*+)"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether ``text`` matches ``pattern`` in full."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_records(text: Column) -> Column:
    """Split CSV text into records, preserving line breaks inside quoted fields."""
    record_pattern = f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
    records = F.regexp_extract_all(
        text, F.lit(rf"({record_pattern})(?:\r\n|\n|\r|\z)"), 1
    )
    return F.when(text.contains('"') | text.contains("\r"), records).otherwise(
        F.split(text, "\n")
    )


def leaves_quote_open(line: Column) -> Column:
    """Check whether a line ends inside a quoted field, which a later line might close."""
    unclosed = rf'"{QUOTED_CONTENT_PATTERN}\z'
    return line.contains('"') & line.rlike(
        rf"\A(?:(?!{unclosed}){FIELD_PATTERN},)*+{unclosed}"
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields, keeping their quotes. Records without quotes skip the regex."""
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({QUOTED_PATTERN}|[^,]*+),"), 1
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or all spaces, and therefore not a record."""
    return F.trim(line) == ""


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled inner quotes."""
    inner = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    # Fall back to the slower regex only when the last quote might not be the closing quote.
    is_closed = field.endswith('"') & ~field.endswith('""')
    inner = F.when(is_closed, inner).otherwise(
        F.regexp_replace(field, r'\A"|"\z|"(")', "$1")
    )
    return F.when(field.startswith('"'), inner).otherwise(field)


def unquote_field(field: Column) -> Column:
    """Unquote a field and trim leading and trailing spaces."""
    return F.trim(unquote(field))


def is_missing(text: Column) -> Column:
    """Check whether already trimmed text is one of ``MISSING_TOKENS``."""
    return text.isin(*MISSING_TOKENS)


def normalize_nulls(text: Column) -> Column:
    """Replace missing-value markers with null. Expects trimmed text."""
    return F.when(~is_missing(text), text)


def to_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a long. Return null on invalid input or overflow."""
    return F.when(is_full_match(text, INTEGER_PATTERN), text.try_cast("long"))


def is_number(text: Column) -> Column:
    """Check whether text is a decimal number. Spark's cast also accepts ``inf``, ``1d`` or hex."""
    return is_full_match(text, NUMBER_PATTERN)
