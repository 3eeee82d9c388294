"""Licence sentence patterns, and the rules that map sentence sequences to licences.

Patterns are matched against normalised sentences: lower case, "licence" spelt "license", and
punctuation collapsed to a single space, except for plus signs and the dots in version numbers.
"""

import re
from typing import NamedTuple

# Sentences are pre-filtered on these stems, so every pattern below must require at least one.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "permission",
    "warrant",
    "liable",
    "redistribut",
    "domain",
    "commons",
    "gpl",
    "cc by",
    "cc-by",
    "cc0",
)

# Ordered from least to most restrictive.
LICENSE_CLASSES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """A rule that matches when ``sentences`` occur consecutively among a text's legal sentences."""

    license: str
    license_class: str
    sentences: tuple[str, ...]


# Clauses from full licence texts and from the boilerplate of short notices.
_CLAUSES = {
    "copyright": r"(?:copyright|©) (?:c |© )?(?:19|20)\d\d",
    "rights_reserved": "all rights reserved",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "this permission notice shall be included in all copies",
    "mit_as_is": "software is provided as is without warranty of any kind",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any",
    "isc_as_is": "provided as is and the authors? disclaims? all warranties",
    "bsd_grant": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_endorsement": "promote products derived from this software without .{0,30}permission",
    "zlib_as_is": "provided as is without any express or implied warranty",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "no_liability": "in no event (?:shall|will) .{0,80}?liable",
    "unlicense_grant": "free and unencumbered software released into the public domain",
    "public_domain": "(?<!not )(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_as_is": "distributed under the license is distributed on an as is basis",
    "apache_see": "see the license for the specific language governing permissions",
    "gnu_no_warranty": "in the hope that it will be useful but without any warranty",
    "gnu_see": "see the gnu .{0,10}general public license for more details",
    "gnu_copy": "you should have received a copy of the gnu .{0,10}general public license",
}

# Licences identified by their full text. A sequence must precede any shorter one it contains.
_BSD = ("bsd_grant", "bsd_source", "bsd_binary")
_FULL_TEXT_RULES = (
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD, "bsd_endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD),
    LicenseRule("MIT", "permissive", ("mit_grant", "mit_notice")),
    LicenseRule("MIT-0", "permissive", ("mit_grant", "mit_as_is")),
    LicenseRule("ISC", "permissive", ("isc_grant", "isc_as_is")),
    LicenseRule("Zlib", "permissive", ("zlib_as_is", "no_liability", "zlib_grant")),
    LicenseRule("Unlicense", "public_domain", ("unlicense_grant", "public_domain")),
    LicenseRule("public-domain", "public_domain", ("public_domain",)),
)


def _version_pattern(version: str) -> str:
    return rf" ?(?:version |v ?)?{version}(?:\.0)?(?![.\d])"


def _gnu_pattern(variant: str, abbreviation: str, version: str) -> str:
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    return f"(?:gnu )?(?:{variant}general public license|{abbreviation}){publisher}{_version_pattern(version)}"


def _creative_commons_patterns(
    license_class: str, *terms: str
) -> dict[str, tuple[str, str]]:
    """Build versioned and unversioned patterns for CC-BY with the given additional terms."""
    term_patterns = {
        "NC": "nc|non ?commercial",
        "SA": "sa|share ?alike",
        "ND": "nd|no ?deriv[a-z]*",
    }
    required_terms = "".join(f" (?:{term_patterns[term]})" for term in terms)
    suffix_patterns = {
        f"-{version}": _version_pattern(re.escape(version))
        for version in ("2.0", "3.0", "4.0")
    }
    suffix_patterns[""] = (
        rf"\b(?! (?:{'|'.join(term_patterns.values())})\b|{'|'.join(suffix_patterns.values())})"
    )
    name = "-".join(["CC-BY", *terms])
    prefix = "(?:cc by|creative commons (?:attribution|by))"
    return {
        name + suffix: (license_class, prefix + required_terms + pattern)
        for suffix, pattern in suffix_patterns.items()
    }


# Licences granted by name in a single sentence, mapped to (licence class, name pattern).
_LICENSE_NAME_PATTERNS = {
    "AGPL-3.0": ("copyleft", _gnu_pattern("affero ", "agpl", "3")),
    "GPL-3.0": ("copyleft", _gnu_pattern("", "gpl", "3")),
    "GPL-2.0": ("copyleft", _gnu_pattern("", "gpl", "2")),
    "LGPL-3.0": ("copyleft", _gnu_pattern("lesser ", "lgpl", "3")),
    "LGPL-2.1": ("copyleft", _gnu_pattern("lesser ", "lgpl", r"2\.1")),
    "MPL-2.0": ("copyleft", f"(?:mozilla public license|mpl){_version_pattern('2')}"),
    "EPL-2.0": ("copyleft", f"(?:eclipse public license|epl){_version_pattern('2')}"),
    "Apache-2.0": (
        "permissive",
        f"apache(?: software)?(?: license)?{_version_pattern('2')}",
    ),
    "MIT": ("permissive", r"mit\b(?! 0\b)"),
    "MIT-0": ("permissive", r"mit 0\b"),
    "BSD-3-Clause": ("permissive", "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    "ISC": ("permissive", r"isc\b"),
    "Zlib": ("permissive", r"zlib\b"),
    **_creative_commons_patterns("non_commercial", "NC", "ND"),
    **_creative_commons_patterns("non_commercial", "NC", "SA"),
    **_creative_commons_patterns("non_commercial", "NC"),
    **_creative_commons_patterns("no_derivatives", "ND"),
    **_creative_commons_patterns("copyleft", "SA"),
    **_creative_commons_patterns("permissive"),
    "CC0-1.0": ("public_domain", r"(?:cc0|creative commons (?:zero|cc0))\b"),
    "Unlicense": ("public_domain", r"unlicense\b"),
}

# Prefix that marks a licence name as a grant. Plain mentions and negations do not match.
_GRANT_PATTERN = (
    r"(?:spdx license identifier (?:[a-z0-9.+ ]{1,60} (?:or|and) )?"
    r"|\b(?:under|subject to|governed by) (?<!\bnot [a-z]{1,12} [a-z]{2,5} )"
    r"(?:the terms (?:and conditions )?of )?(?:the |an? )?)"
)

SENTENCE_PATTERNS = _CLAUSES | {
    f"grants_{name}": _GRANT_PATTERN + pattern
    for name, (_, pattern) in _LICENSE_NAME_PATTERNS.items()
}

_GRANT_RULES = (
    *_FULL_TEXT_RULES,
    *(
        LicenseRule(name, license_class, (f"grants_{name}",))
        for name, (license_class, _) in _LICENSE_NAME_PATTERNS.items()
    ),
)

# Rules apply in order and consume the sentences they match. "All rights reserved" directly before
# a grant is part of that grant; a text is proprietary only if that sentence remains unconsumed.
RULES = (
    *(
        rule._replace(sentences=(*prefix, *rule.sentences))
        for rule in _GRANT_RULES
        for prefix in (["rights_reserved"], [])
    ),
    LicenseRule("all-rights-reserved", "proprietary", ("rights_reserved",)),
)
