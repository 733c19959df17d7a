"""Licence detection by sentence matching (German, Manabe and Inoue, 2010).

Each text is split into sentences, which are normalised and mapped to the ids of known licence
sentences. Rules are then matched against the id sequence in order of precedence. The whole scan is
a single row-wise expression of built-in functions, so it needs no shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrepot.llm.corpus import let, sanitize_text, with_struct_fields
from entrepot.llm.licence_rules import (
    CATEGORIES,
    PREFILTER_KEYWORDS,
    LEGAL_TERMS_PATTERN,
    LICENCE_RULES,
    SENTENCE_PATTERNS,
    UNKNOWN,
    LicenceRule,
)

# Licence headers are line-wrapped, so a newline alone is not a sentence boundary. Split at a full
# stop followed by whitespace (except in "v. 2"), at a line with no words, and before a labelled line.
SENTENCE_END_PATTERN = (
    r"\.(?<!\bv\.)[^\p{L}\p{N}\s.]*+\s"
    r"|(?<=met:)\s"
    r"|\n(?=[^\p{L}\p{N}\n]*+(?:\n|licen[sc]e:|spdx-|copyright (?:\(c\)|©|[0-9])))"
)

# (pattern, replacement) pairs, applied in order to normalise a lowercased sentence.
NORMALISATION_RULES = (
    (r"(?<=[0-9])\.(?=[0-9])", "_"),
    (r"(?<=[0-9])\+", " or later"),
    (r"licenc", "licens"),
    (r"[^\p{L}\p{N}_]+", " "),
)


def scan_licences(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = LICENCE_RULES,
    keywords: Sequence[str] = PREFILTER_KEYWORDS,
) -> DataFrame:
    """Add each text's ``sentence_ids``, its ``licences`` in order, and their strictest ``category``.

    A legal sentence that matches no pattern is labelled ``UNKNOWN``. A text with such a sentence
    but no detected licence gets the category ``unknown``. Other texts without a licence, including
    null and empty ones, get ``none``. Only sentences containing one of the ``keywords`` are scanned.
    """
    sentence_ids = let(
        F.lower(sanitize_text()),
        lambda text: _extract_sentence_ids(text, sentence_patterns, keywords),
    )
    return with_struct_fields(
        docs, let(sentence_ids, lambda ids: _resolve_licences(ids, rules))
    )


def _extract_sentence_ids(
    text: Column, sentence_patterns: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    def contains_keyword(column: Column) -> Column:
        return reduce(or_, (column.contains(keyword) for keyword in keywords))

    def normalise_sentence(sentence: Column) -> Column:
        padded = F.concat(F.lit(" "), sentence, F.lit(" "))
        return reduce(
            lambda acc, rule: F.regexp_replace(acc, *rule), NORMALISATION_RULES, padded
        )

    def classify_sentence(sentence: Column) -> Column:
        cases = (
            F.when(sentence.rlike(f"(?:^| )(?:{p}) "), name)
            for name, p in sentence_patterns.items()
        )
        return F.coalesce(*cases, F.when(sentence.rlike(LEGAL_TERMS_PATTERN), UNKNOWN))

    candidates = F.transform(
        F.filter(F.split(text, SENTENCE_END_PATTERN), contains_keyword),
        normalise_sentence,
    )
    sentence_ids = F.array_compact(F.transform(candidates, classify_sentence))
    return F.when(contains_keyword(text), sentence_ids).otherwise(F.array())


def _resolve_licences(sentence_ids: Column, rules: Sequence[LicenceRule]) -> Column:
    licence_names = F.lit([rule.licence for rule in rules])
    category_ranks = F.lit([CATEGORIES.index(rule.category) for rule in rules])
    is_fallback = F.lit([rule.fallback for rule in rules])

    def build_result(matches: Column) -> Column:
        primary_matches = F.filter(matches, lambda rule_index: ~is_fallback[rule_index])
        selected_matches = F.when(
            F.size(primary_matches) > 0, primary_matches
        ).otherwise(matches)
        strictest_rank = F.array_max(
            F.transform(selected_matches, lambda rule_index: category_ranks[rule_index])
        )
        category = F.when(
            F.size(selected_matches) > 0, F.lit(list(CATEGORIES))[strictest_rank]
        )
        category = category.when(F.array_contains(sentence_ids, UNKNOWN), "unknown")
        return F.struct(
            sentence_ids.alias("sentence_ids"),
            F.array_distinct(
                F.transform(
                    selected_matches, lambda rule_index: licence_names[rule_index]
                )
            ).alias("licences"),
            category.otherwise("none").alias("category"),
        )

    matches = F.when(F.size(sentence_ids) > 0, _match_rules(sentence_ids, rules))
    return let(matches.otherwise(F.array()), build_result)


def _match_rules(sentence_ids: Column, rules: Sequence[LicenceRule]) -> Column:
    """Replace each rule's matches with its index, in rule order, then extract those indices."""
    patterns = F.lit([rule.pattern() for rule in rules])

    def apply_rule(sequence: Column, rule_index: Column) -> Column:
        return F.regexp_replace(
            sequence,
            patterns[rule_index],
            F.concat(F.lit("#"), rule_index.cast("string")),
        )

    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    tagged_sequence = F.aggregate(F.lit(list(range(len(rules)))), sequence, apply_rule)
    return F.regexp_extract_all(tagged_sequence, F.lit("#([0-9]+)")).cast("array<int>")
