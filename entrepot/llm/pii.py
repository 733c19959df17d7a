"""Detect and mask email addresses, IP addresses, card numbers and phone numbers.

Detection runs on the raw text and again on the deobfuscated text. Matches found only in the second
pass are mapped back to source offsets and added to the result. Offsets are in code points, and end
offsets are exclusive. All searches run in linear time.
"""

import re
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrepot.llm.corpus import with_text_columns
from entrepot.llm.deobfuscation import (
    NUMBER_WORD_PATTERN,
    TRANSDUCERS,
    NormalisedText,
    normalise,
)

PII_SPANS_SCHEMA = (
    "pii array<struct<kind: string, start: long, end: long, disguised: boolean>>"
)

EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind prevents the search from restarting at every digit of a long number.
IP_ADDRESS_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_NUMBER_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_NUMBER_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A phone number without a country code needs at least MIN_SPELLED_DIGITS spelled-out digits.
LOCAL_NUMBER_PATTERN = re.compile(r"\+?[0-9](?:[ ().-]{0,2}[0-9])++")
MIN_SPELLED_DIGITS = 5

PLAIN_PREFILTER_PATTERN = r"[0-9@]"
OBFUSCATED_PREFILTER_PATTERN = "|".join(
    f"(?:{transducer.cue})" for transducer in TRANSDUCERS
)

# A PII match as (kind, start, end, is_obfuscated).
Span = tuple[str, int, int, bool]
Detector = Callable[[str], Iterator[tuple[int, int]]]


def find_pii(docs: DataFrame) -> DataFrame:
    """Add a ``pii`` column of detected spans, ordered by kind and start (empty for null text).

    Spans of different kinds may overlap, and an obfuscated span may overlap a plain match within it.
    """
    return with_text_columns(
        docs, lambda texts: {"pii": _find_spans_batch(texts)}, PII_SPANS_SCHEMA
    )


def mask_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Null texts and texts without PII are unchanged.
    """

    def mask_batch(texts: pa.Array) -> dict[str, list]:
        texts_with_spans = zip(texts, _find_spans_batch(texts), strict=True)
        masked_texts = [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ]
        return {"masked": masked_texts}

    masked_df = with_text_columns(
        docs.selectExpr("struct(*) AS row", "text"), mask_batch, "masked string"
    )
    masked_row = masked_df["row"].withField("text", F.coalesce("masked", "text"))
    return masked_df.select(masked_row.alias("row")).select("row.*")


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, matching domains first to avoid trying every word suffix as a local part."""
    min_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _make_regex_detector(
    pattern: re.Pattern, is_valid: Callable[[str], bool]
) -> Detector:
    return lambda text: (
        match.span() for match in pattern.finditer(text) if is_valid(match[0])
    )


def _is_ip_address(candidate: str) -> bool:
    octets = [octet.lstrip("0") for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(candidate: str) -> bool:
    digits = [int(char) for char in reversed(candidate) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(candidate: str) -> bool:
    return 8 <= sum(map(str.isdigit, candidate)) <= 15


DETECTORS: dict[str, Detector] = {
    "email": _find_emails,
    "ip": _make_regex_detector(IP_ADDRESS_PATTERN, _is_ip_address),
    "card": _make_regex_detector(CARD_NUMBER_PATTERN, _is_card_number),
    "phone": _make_regex_detector(PHONE_NUMBER_PATTERN, _is_phone_number),
}


def _find_spans_batch(texts: pa.Array) -> list[list[Span]]:
    plain_mask, obfuscated_mask = (
        pc.match_substring_regex(texts, pattern)
        for pattern in (PLAIN_PREFILTER_PATTERN, OBFUSCATED_PREFILTER_PATTERN)
    )
    texts_with_flags = zip(
        texts, plain_mask.to_pylist(), obfuscated_mask.to_pylist(), strict=True
    )
    return [
        (
            _find_spans(text.as_py(), maybe_obfuscated)
            if maybe_plain or maybe_obfuscated
            else []
        )
        for text, maybe_plain, maybe_obfuscated in texts_with_flags
    ]


def _find_spans(text: str, maybe_obfuscated: bool) -> list[Span]:
    obfuscated_spans = _find_obfuscated_spans(text) if maybe_obfuscated else {}
    spans = []
    for kind, detect in DETECTORS.items():
        plain_spans = set(detect(text))
        combined_spans = sorted(plain_spans.union(obfuscated_spans.get(kind, ())))
        spans += [(kind, *span, span not in plain_spans) for span in combined_spans]
    return spans


def _find_obfuscated_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Detect PII in the normalised text and return its source spans by kind.

    Returns an empty dict if normalisation does not change the text.
    """
    normalised = normalise(text)
    if not normalised.alignments:
        return {}
    spans_by_kind = {
        kind: [normalised.source_span(*span) for span in detect(normalised.text)]
        for kind, detect in DETECTORS.items()
    }
    spans_by_kind["phone"] += _find_spelled_local_numbers(text, normalised)
    return spans_by_kind


def _find_spelled_local_numbers(
    text: str, normalised: NormalisedText
) -> Iterator[tuple[int, int]]:
    for match in LOCAL_NUMBER_PATTERN.finditer(normalised.text):
        digits = "".join(filter(str.isdigit, match[0]))
        is_sequential = digits in string.digits or digits[::-1] in string.digits
        if (
            7 <= len(digits) <= 15
            and not is_sequential
            and not IP_ADDRESS_PATTERN.match(match[0])
        ):
            start, end = normalised.source_span(*match.span())
            if len(NUMBER_WORD_PATTERN.findall(text, start, end)) >= MIN_SPELLED_DIGITS:
                yield start, end


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
