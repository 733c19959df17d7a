"""Tests for detecting and masking plain and obfuscated PII. All identifiers are fictional."""

import random
import re
import time

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from entrepot.llm.deobfuscation import normalise
from entrepot.llm.pii import DETECTORS, OBFUSCATED_PREFILTER_PATTERN, find_pii, mask_pii
from tests.llm.corpora import collect_column_by_id, create_numbered_documents_df

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@@...+-_ () 0127aé😀",
    "256",
    "4111 1111 1111 1111",
    "b.c",
    "1.2.3",
    "+1 555 0100",
]
OBFUSCATION_FRAGMENTS = [
    " at ",
    " AT ",
    " dot ",
    "[at]",
    "(dot)",
    "one",
    "Two ",
    " fünf",
    "plus ",
    "com",
]
OBFUSCATION_FRAGMENTS += [
    "\N{ZERO WIDTH SPACE}",
    "&#64;",
    "%2E",
    "(ÄT)",
    "_at_",
    "-dot-",
    "Double ",
]

OBFUSCATED_CASES = [
    ("email", "jo [at] example [dot] com"),
    ("email", "jo.ann(AT)mail.example.org"),
    ("email", "jo dot ann at example dot co dot uk"),
    ("email", "jo AT example.com"),
    ("email", "jo @ example.com"),
    ("email", "jo.77 at mail.example.com"),
    ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("email", "jо@еxample.сom"),
    ("email", "oﬃce\u200b@exam\u00adple.com"),
    ("email", "&#106;&#x6F;&commat;example&#46;co&#109;"),
    ("email", "jo%40example.com"),
    ("email", "jo (arroba) example (punto) es"),
    ("email", "jo[ÄT]example[Punkt]de"),
    ("email", "jo_at_example_dot_com"),
    ("email", "jo -at- my-example -dot- org"),
    ("email", "j o @ e x a m p l e . c o m"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "192 dot 0 dot 2 dot 17"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("ip", "١٩٢.٠.٢.١٧"),
    ("card", "four one one one 1111 1111 1111"),
    ("card", "𝟒𝟏𝟏𝟏–𝟏𝟏𝟏𝟏–𝟏𝟏𝟏𝟏–𝟏𝟏𝟏𝟏"),
    ("card", "4lll 1111 111I 1111"),
    ("phone", "+1 555 555-O1OO"),
    ("phone", "&plus;1&nbsp;555&nbsp;555&nbsp;0100"),
    ("phone", "plus one triple five 555 zero one double zero"),
    ("phone", "five five five-zero one zero zero"),
    ("phone", "plus one (five five five) 555 zero one zero zero"),
    ("phone", "+49 drei null fünf fünf fünf null eins"),
    ("phone", "+1 fіve five five five five five 0100"),
]


def is_valid(kind: str, candidate: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
        )
        return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = (
        (k, m)
        for k, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def random_texts(fragments: list[str], count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


def test_plain_spans_are_leftmost_valid_matches(spark):
    texts = [
        *random_texts(FRAGMENTS, 4000),
        *random_texts(FRAGMENTS + OBFUSCATION_FRAGMENTS, 1000),
        None,
    ]
    detected = collect_column_by_id(
        find_pii(create_numbered_documents_df(spark, texts)), "pii"
    )
    actual = [
        [tuple(span)[:3] for span in spans if not span.disguised] for spans in detected
    ]
    assert actual == list(map(plain_spans, texts))
    assert {kind for spans in actual for kind, _, _ in spans} == set(PATTERNS)


def test_obfuscated_spans_map_to_exact_source_offsets(spark):
    texts = [
        f"😀 ﬁne\u200b, look at this: {obfuscated}; thanks"
        for _, obfuscated in OBFUSCATED_CASES
    ]
    detected = collect_column_by_id(
        find_pii(create_numbered_documents_df(spark, texts)), "pii"
    )
    for text, spans, expected in zip(texts, detected, OBFUSCATED_CASES, strict=True):
        assert [(s.kind, text[s.start : s.end]) for s in spans if s.disguised] == [
            expected
        ]


def test_no_false_positives_in_prose(spark):
    texts = [
        "Look at example.com or meet at the dot product, at one or two.",
        "un 411111111111111 is one digit short, and so is deux 411111111111111",
        "Version 1.2.3 of почта costs ½ less, or 5550100",
        "See look-at-example.com, created_at_2.log and the polka-dot-dress at 40%2B off",
        "Let c = a @ b . t, or double one and triple two &#0; &#9999999; &#xD800; (poınt)",
        "Count one two three four five six seven, and " + "dos " * 17,
    ]
    assert collect_column_by_id(
        find_pii(create_numbered_documents_df(spark, texts)), "pii"
    ) == [[]] * len(texts)


def test_prefilter_matches_every_text_changed_by_normalisation():
    texts = random_texts([*"1 ().-a", " . ", *OBFUSCATION_FRAGMENTS], 20_000)
    hits = pc.match_substring_regex(
        pa.array(texts), OBFUSCATED_PREFILTER_PATTERN
    ).to_pylist()
    assert all(
        hit or normalise(text).text == text
        for text, hit in zip(texts, hits, strict=True)
    )


@pytest.mark.parametrize(
    "unit", "a|1|1 |a@|@a|1.|+1(|one |a at |a dot |a-at-|a_dot_|a @ |&#49;".split("|")
)
def test_detection_and_normalisation_run_in_linear_time(unit):
    text = unit * 100_000 + " at b dot com"
    start_time = time.process_time()
    for detect in DETECTORS.values():
        list(detect(text))
    normalise(text)
    assert time.process_time() - start_time < 5


def test_masking_replaces_overlapping_identifiers_once(spark):
    texts = [
        "Write to me at jo dot ann@example.com, or call +1 (555) 555-0100.",
        "4111111111111111@example.org is on 192.0.2.17",
    ]
    masked = collect_column_by_id(
        mask_pii(create_numbered_documents_df(spark, texts)), "text"
    )
    assert masked == ["Write to me at [EMAIL], or call [PHONE].", "[EMAIL] is on [IP]"]


def test_edge_case_rows_without_pii_are_unchanged(odd_docs, no_docs):
    assert mask_pii(odd_docs).collect() == odd_docs.collect()
    assert all(row.pii == [] for row in find_pii(odd_docs).collect())
    assert mask_pii(no_docs).collect() == find_pii(no_docs).collect() == []
