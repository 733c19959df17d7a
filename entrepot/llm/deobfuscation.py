"""Transducers that deobfuscate text while tracking each character's source offsets."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

# Maps Cyrillic and Greek letters, dashes and full stops to their ASCII look-alikes.
HOMOGLYPHS = {
    **dict(zip("аеорсухіјѕ", "aeopcyxijs", strict=True)),
    **dict(zip("АВЕКМНОРСТХ", "ABEKMHOPCTX", strict=True)),
    **dict(zip("αικνορυ", "aikvopu", strict=True)),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX", strict=True)),
    **dict.fromkeys("‐‑‒–—−", "-"),
    **dict.fromkeys("。｡", "."),
}

LETTER_TO_DIGIT = str.maketrans("OoIl", "0011")

# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
WORD_TO_DIGIT = {
    name: str(n) for names in DIGIT_NAMES for n, name in enumerate(names.split())
}
REPEAT_COUNTS = {"double": 2, "triple": 3}

# Bracketed substitutes for "@" and "." in email addresses, in the same languages.
EMAIL_SEPARATORS = {
    **dict.fromkeys(["@", "at", "ät", "arobase", "arroba"], "@"),
    **dict.fromkeys([".", "dot", "punkt", "point", "punto"], "."),
}

# Unbracketed "at" and "dot" count as obfuscation only if the address ends in one of these TLDs.
TOP_LEVEL_DOMAINS = (
    "com org net edu gov info biz io co eu uk us de fr es it nl ch ca au jp ru".split()
)

NUMBER_WORD_PATTERN = re.compile(rf"\b(?:{'|'.join(WORD_TO_DIGIT)})\b", re.IGNORECASE)
NUMBER_PATTERN = rf"(?:{NUMBER_WORD_PATTERN.pattern}|\b[0-9]++\b)"
DOMAIN_LABEL_PATTERN = r"[A-Za-z0-9-]++"
ESCAPE_PATTERN = (
    r"(?i)&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|commat|period|plus|nbsp);|%(?:40|2b|2e)"
)
BRACKETED_SEPARATOR_PATTERN = (
    rf"[\[({{<] ?({'|'.join(map(re.escape, EMAIL_SEPARATORS))}) ?[\])}}>]"
)
REPEATED_DIGIT_PATTERN = (
    rf"(?i)\b({'|'.join(REPEAT_COUNTS)})[ -]({DIGIT_NAMES[0].replace(' ', '|')})\b"
)


@dataclass(frozen=True)
class Alignment:
    """The output and input spans of the replacements made by one transducer."""

    outputs: list[tuple[int, int]]
    inputs: list[tuple[int, int]]

    def origin(self, offset: int) -> tuple[int, int]:
        """Return the input span that produced the output character at ``offset``."""
        span_index = bisect_right(self.outputs, offset, key=lambda span: span[0]) - 1
        if span_index < 0:
            return offset, offset + 1
        offset_from_end = offset - self.outputs[span_index][1]
        input_offset = self.inputs[span_index][1] + offset_from_end
        return (
            self.inputs[span_index]
            if offset_from_end < 0
            else (input_offset, input_offset + 1)
        )


@dataclass(frozen=True)
class NormalisedText:
    """Transducer output, with the alignments that map it back to the source text."""

    text: str
    alignments: tuple[Alignment, ...] = ()

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span to its offsets in the source text."""
        for alignment in reversed(self.alignments):
            start = alignment.origin(start)[0]
            end = alignment.origin(end - 1)[1]
        return start, end


@dataclass(frozen=True)
class Transducer:
    """Replaces ``pattern`` matches within the ``context`` matches that satisfy ``applies``.

    ``cue`` is an RE2 pattern that matches every text the transducer would change. It serves as a
    vectorized prefilter to find the few texts in a batch that need full processing.
    """

    cue: str
    pattern: re.Pattern
    replace: Callable[[re.Match], str]
    context: re.Pattern = re.compile(r".+", re.DOTALL)
    applies: Callable[[str], object] = bool

    def apply(self, source: NormalisedText) -> NormalisedText:
        text = source.text
        parts = []
        alignment = Alignment([], [])
        input_offset = output_offset = 0
        spans = (
            candidate.span()
            for candidate in self.context.finditer(text)
            if self.applies(candidate[0])
        )
        for match in (m for span in spans for m in self.pattern.finditer(text, *span)):
            replacement = self.replace(match)
            if replacement != match[0]:
                start = output_offset + match.start() - input_offset
                parts += text[input_offset : match.start()], replacement
                input_offset = match.end()
                output_offset = start + len(replacement)
                alignment.outputs.append((start, output_offset))
                alignment.inputs.append(match.span())
        if not parts:
            return source
        return NormalisedText(
            "".join([*parts, text[input_offset:]]), (*source.alignments, alignment)
        )


def _normalise_character(match: re.Match) -> str:
    character = match[0]
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    normalised = unicodedata.normalize("NFKC", character)
    return normalised if normalised.isascii() else HOMOGLYPHS.get(character, character)


def _replace_number_word(match: re.Match) -> str:
    word = match[0].strip().lower()
    return "+" if word == "plus" else WORD_TO_DIGIT.get(word, match[0])


def _expand_repeated_digit(match: re.Match) -> str:
    return " ".join([match[2]] * REPEAT_COUNTS[match[1].lower()])


def _is_spaced_email(text: str) -> bool:
    prefix, _, tld = text.replace(" ", "").rstrip("._-").rpartition(".")
    return "@" in prefix and tld.lower() in TOP_LEVEL_DOMAINS


def _is_spelled_number(text: str) -> bool:
    """Check for at least two number words, rejecting text that only repeats a single word."""
    return (
        len(NUMBER_WORD_PATTERN.findall(text)) > 1
        and len(set(re.findall(r"\w+", text.lower()))) > 1
    )


def _is_spelled_email(text: str) -> bool:
    *local_parts, domain = re.split(r" at | ?@ ?", text.lower())
    labels = re.split(r" dot |\.", domain)
    if not local_parts or len(labels) < 2 or labels[-1] not in TOP_LEVEL_DOMAINS:
        return False
    # "Look at example.com" is ordinary prose, unlike "jo AT example.com" or "jo77 at example.com".
    looks_like_username = re.search(r"[a-z][._0-9]", local_parts[-1])
    return (
        bool(looks_like_username)
        or " dot " in text.lower()
        or " AT " in text
        or "@" in text
    )


# Applied in order; each transducer may expose obfuscation that a later one handles.
TRANSDUCERS = (
    # "jo&#64;example&period;com" and "jo%40example.com"
    Transducer(
        cue=ESCAPE_PATTERN,
        pattern=re.compile(ESCAPE_PATTERN),
        replace=lambda match: unquote(html.unescape(match[0])),
    ),
    # Homoglyphs and full-width, styled or invisible characters. Accents do not count as obfuscation.
    Transducer(
        cue=r"[^\x00-\x7F\xC0-\xFF]",
        pattern=re.compile(r"[^\x00-\x7F\xC0-\xFF]"),
        replace=_normalise_character,
    ),
    # "jo [at] example (dot) com"
    Transducer(
        cue=f"(?i){BRACKETED_SEPARATOR_PATTERN}",
        pattern=re.compile(f" ?{BRACKETED_SEPARATOR_PATTERN} ?", re.IGNORECASE),
        replace=lambda match: EMAIL_SEPARATORS.get(match[1].lower(), match[0]),
    ),
    # Split "jo_at_example_dot_com" into words for the last transducer to validate.
    Transducer(
        cue=r"(?i)[_*-]dot[_*-]",
        pattern=re.compile(
            r"(?i) ?([_*-])(dot|at(?=\1 ?[a-z0-9-]{1,63} ?\1dot\1))\1 ?"
        ),
        replace=lambda match: f" {match[2]} ",
    ),
    # "j o @ e x a m p l e . c o m"
    Transducer(
        cue=" @ ",
        context=re.compile(r"\b[A-Za-z0-9](?: [A-Za-z0-9._@-](?!\w))++"),
        applies=_is_spaced_email,
        pattern=re.compile(" "),
        replace=lambda match: "",
    ),
    # "double five"
    Transducer(
        cue=REPEATED_DIGIT_PATTERN,
        pattern=re.compile(REPEATED_DIGIT_PATTERN, re.ASCII),
        replace=_expand_repeated_digit,
    ),
    # "555-O1OO"
    Transducer(
        cue=r"[0-9][OoIl]|[OoIl][0-9]",
        pattern=re.compile(r"\b[OoIl]*+[0-9][0-9OoIl]*+\b"),
        replace=lambda match: match[0].translate(LETTER_TO_DIGIT),
    ),
    # "plus one five five five 0100"
    Transducer(
        cue=rf"(?i)\b({'|'.join(WORD_TO_DIGIT)})[ ().0-9-]+(dot [ ().0-9-]*)*({'|'.join(WORD_TO_DIGIT)})\b",
        context=re.compile(
            rf"(?:\bplus )?{NUMBER_PATTERN}(?:(?: dot |[ ().-]+){NUMBER_PATTERN})*",
            re.IGNORECASE,
        ),
        applies=_is_spelled_number,
        pattern=re.compile(rf"plus |{NUMBER_WORD_PATTERN.pattern}", re.IGNORECASE),
        replace=_replace_number_word,
    ),
    # "1 9 2 dot 0 dot 2 dot 1", including digits converted from words by the previous transducer.
    Transducer(
        cue=r"(?i)[0-9] (dot|\.) [0-9]",
        context=re.compile(r"[0-9](?:(?: dot | \. )?[0-9]| [0-9]\b)*", re.IGNORECASE),
        applies=lambda text: len(re.findall(r"dot|\.", text.lower())) == 3,
        pattern=re.compile(r" (dot |\. )?", re.IGNORECASE),
        replace=lambda match: "." if match[1] else "",
    ),
    # "jo dot ann at example dot com". If "at" occurs more than once, only the last becomes "@".
    Transducer(
        cue=r"(?i: dot | at [a-z0-9_%+-]+\.[a-z0-9-])| AT |@",
        context=re.compile(
            rf"{DOMAIN_LABEL_PATTERN}(?:(?: dot | at | ?@ ?|[._%+]){DOMAIN_LABEL_PATTERN})*",
            re.IGNORECASE,
        ),
        applies=lambda text: " " in text and _is_spelled_email(text),
        pattern=re.compile(r" (dot) | at (?!.*?(?: at |@))| ?@ ?", re.IGNORECASE),
        replace=lambda match: "." if match[1] else "@",
    ),
)


def normalise(text: str) -> NormalisedText:
    """Apply all transducers to the text in order."""
    normalised = NormalisedText(text)
    for transducer in TRANSDUCERS:
        normalised = transducer.apply(normalised)
    return normalised
