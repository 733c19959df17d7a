"""Licence sentence patterns, and rules that map sentence sequences to licences.

Patterns match the licence text after normalisation: lowercase, the American spelling of "license",
version numbers written as ``2_0``, and all other separators collapsed to a single space.
"""

import re
from dataclasses import dataclass

UNKNOWN = "UNKNOWN"

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


@dataclass(frozen=True)
class LicenceRule:
    """A rule that detects a licence when its ``sentences`` appear consecutively and in order.

    Sentence ids are space-separated; ``A|B`` matches either and ``A?`` is optional. Non-legal text
    between them is ignored. A ``fallback`` rule applies only if no regular rule matches the text.
    """

    licence: str
    category: str
    sentences: str
    fallback: bool = False

    def pattern(self) -> str:
        """Return a regex that matches this rule against sentence ids encoded as ``<A><B>``."""
        terms = (
            re.fullmatch(r"(.+?)(\??)", term).groups()
            for term in self.sentences.split()
        )
        return "".join(
            f"(?:<(?:{alternatives})>){quantifier}"
            for alternatives, quantifier in terms
        )


# Mentioning a licence is not a grant, so one of these phrases must precede the licence name.
GRANT_PATTERN = (
    r"(?:(?<!not )(?:licensed|released|distributed|available|published|provided|modify it) under"
    r"|governed by|covered by|subject to|spdx license identifier|^ license)"
    r"(?: the)?(?: terms(?: and conditions)? of)?(?: the| an?)?"
)
VERSION_PREFIX_PATTERN = (
    r"(?: license)?(?: as published by the free software foundation)?"
    r"(?: either)? ?(?:version |v ?)?"
)
OR_LATER_PATTERN = r"(?: of the license)? or (?:at your option )?(?:any )?later"

GNU_FAMILIES = {
    "AGPL": ("(?:affero general public|agpl)", "copyleft", ["3.0"]),
    "LGPL": (
        "(?:(?:lesser|library) general public|lgpl)",
        "weak_copyleft",
        ["2.0", "2.1", "3.0"],
    ),
    "GPL": ("(?:general public|gpl)", "copyleft", ["2.0", "3.0"]),
}

CREATIVE_COMMONS_TERMS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
    "SA": "(?:sa|share ?alike)",
}
CREATIVE_COMMONS_CATEGORIES = {
    "BY-NC-ND": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC": "non_commercial",
    "BY-ND": "no_derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}


def _build_version_pattern(version: str) -> str:
    return VERSION_PREFIX_PATTERN + version.replace(".0", "(?:_0)?").replace(".", "_")


def _build_named_licences() -> list[tuple[str, str, str]]:
    """Return (SPDX id, category, pattern) for single-sentence grants, most specific first."""
    licences = [
        (
            "Apache-2.0",
            "permissive",
            f"apache(?: software)?{_build_version_pattern('2.0')}",
        ),
        ("MIT", "permissive", "(?:mit|expat)"),
        ("ISC", "permissive", "isc"),
        (
            "BSD-3-Clause",
            "permissive",
            "(?:bsd 3 clause|(?:3 clause|new|revised|modified) bsd)",
        ),
        ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
        ("BSL-1.0", "permissive", "boost software license"),
        ("Zlib", "permissive", "zlib"),
        (
            "MPL-2.0",
            "weak_copyleft",
            f"(?:mozilla public|mpl){_build_version_pattern('2.0')}",
        ),
        (
            "EPL-2.0",
            "weak_copyleft",
            f"(?:eclipse public|epl){_build_version_pattern('2.0')}",
        ),
        ("CC0-1.0", "public_domain", "(?:cc0|creative commons (?:zero|cc0))"),
        ("Unlicense", "public_domain", "unlicense"),
    ]
    for family, (name_pattern, category, versions) in GNU_FAMILIES.items():
        for version in versions:
            pattern = f"(?:gnu )?{name_pattern}{_build_version_pattern(version)}"
            licences.append(
                (f"{family}-{version}-or-later", category, pattern + OR_LATER_PATTERN)
            )
            licences.append((f"{family}-{version}-only", category, pattern))
        licences.append((family, category, f"(?:gnu )?{name_pattern}"))
    for terms, category in CREATIVE_COMMONS_CATEGORIES.items():
        terms_pattern = " ".join(
            CREATIVE_COMMONS_TERMS[term] for term in terms.split("-")
        )
        pattern = f"(?:cc|creative commons) {terms_pattern}"
        licences += [
            (f"CC-{terms}-{v}", category, pattern + _build_version_pattern(v))
            for v in ("3.0", "4.0")
        ]
        licences.append((f"CC-{terms}", category, pattern))
    return licences


# Order matters: each sentence is assigned the id of the first pattern that matches within it.
SENTENCE_PATTERNS = {
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": "the above copyright notice and this permission notice shall be included",
    "ISC_GRANT": "permission to use copy modify and(?: or)? distribute this software for any",
    "BSD_GRANT": "redistribution and use in source and binary forms",
    "BSD_SOURCE": "redistributions of source code must retain",
    "BSD_BINARY": "redistributions in binary form must reproduce",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software",
    "BSD_ENDORSEMENT": "may (?:not )?be used to endorse or promote products",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose",
    "ZLIB_ORIGIN": "the origin of this software must not be misrepresented",
    "UNLICENSE_RELEASE": "free and unencumbered software released into the public domain",
    "UNLICENSE_GRANT": "anyone is free to copy modify publish use compile sell or distribute",
    **{
        f"UNDER_{name}": f"{GRANT_PATTERN} {pattern}"
        for name, _, pattern in _build_named_licences()
    },
    "PUBLIC_DOMAIN": "(?<!not )(?:dedicated to|(?:released|placed|is) in(?:to)?) the public domain",
    "COPY_AVAILABLE": "(?:should have received|may obtain) a copy of the (?:gnu|license)",
    "AS_IS": "(?:provided(?: by(?: \\w+){1,12})?|distributed on an) as is|without any warranty",
    "SEE_LICENSE": "see the (?:gnu(?: \\w+){2,3} )?license for",
    "RIGHTS_RESERVED": "all rights reserved",
    "COPYRIGHT": "copyright(?: c)? [0-9]{4}",
}

# An unmatched sentence containing one of these terms is labelled UNKNOWN and breaks a sequence.
LEGAL_TERMS_PATTERN = r" (?:licens\w+|copyright\w*|warrant(?:y|ies)|redistribut\w+) "

# Every known or UNKNOWN sentence contains one of these keywords, so the rest can be skipped.
PREFILTER_KEYWORDS = (
    "licen copyright warrant distribut permission reserved public software endorse provided "
    "under governed covered subject"
).split()

# In order of precedence. Each rule consumes the sentences it matches.
LICENCE_RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT AS_IS?",
    ),
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT AS_IS?",
    ),
    LicenceRule("BSD-2-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY AS_IS?"),
    LicenceRule("MIT", "permissive", "MIT_GRANT MIT_NOTICE AS_IS?"),
    LicenceRule("MIT-0", "permissive", "MIT_GRANT AS_IS"),
    LicenceRule("ISC", "permissive", "ISC_GRANT AS_IS"),
    LicenceRule("Zlib", "permissive", "AS_IS? ZLIB_GRANT ZLIB_ORIGIN"),
    LicenceRule("Unlicense", "public_domain", "UNLICENSE_RELEASE UNLICENSE_GRANT?"),
    *(
        LicenceRule(name, category, f"UNDER_{name}")
        for name, category, _ in _build_named_licences()
    ),
    LicenceRule("Public-Domain", "public_domain", "PUBLIC_DOMAIN"),
    # Fallback only, because this phrase also appears in copyright lines above open licences.
    LicenceRule("All-Rights-Reserved", "proprietary", "RIGHTS_RESERVED", fallback=True),
)
