"""License sentence patterns, and the rules that identify a license from a sequence of matched sentences.

Patterns apply to normalised sentences: lowercased, with "licence" replaced by "license", and with each run of
characters other than letters, digits and "+" collapsed to one space. "CC BY-NC 4.0" becomes "cc by nc 4 0".
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = (
    "noncommercial",
    "no_derivatives",
    "proprietary",
    "copyleft",
    "permissive",
    "public_domain",
)

# Prefilter keywords. Every known sentence and GRANT_PATTERN phrase contains one once lowercased, before normalisation.
# Keywords must not span words, which may be separated by line breaks, comment markers or other words.
LICENSE_KEYWORDS = (
    "licen",
    "right",
    "©",
    "permi",
    "distribut",
    "software",
    "warrant",
    "liable",
    "public",
    "creative",
    "cc",
    "gpl",
    "under",
    "subject",
    "governed",
    "covered",
)


class LicenseRule(NamedTuple):
    """A license (its SPDX identifier, if it has one) and the ordered sentence ids that identify it."""

    license: str
    category: str
    sentences: tuple[str, ...]


def _version_pattern(version: str) -> str:
    major, _, minor = version.partition(".")
    return rf" ?(?:version |v ?)?{major}" + (
        r"(?: 0|(?! [1-9]\b))" if minor == "0" else f" {minor}"
    )


def _gnu_pattern(title: str, abbreviation: str, version: str | None = None) -> str:
    name = rf"(?:gnu )?(?:{title} public license(?: {abbreviation})?|{abbreviation})"
    publisher_clause = "(?: as published by the free software foundation)?"
    return (
        f"{name}{publisher_clause}(?: either)?{_version_pattern(version)}"
        if version
        else name
    )


def _creative_commons_pattern(*terms: str) -> str:
    term_patterns = {
        "NC": "nc|non ?commercial",
        "ND": "nd|no ?deriv(?:ative)?s?(?: works)?",
        "SA": "sa|share ?alike",
    }
    prefix = "(?:cc|creative commons(?: license)?|creativecommons org licenses) (?:by|attribution)"
    return prefix + "".join(f" (?:{term_patterns[term]})" for term in terms)


_CREATIVE_COMMONS = {
    ("NC", "ND"): "noncommercial",
    ("NC", "SA"): "noncommercial",
    ("NC",): "noncommercial",
    ("ND",): "no_derivatives",
    ("SA",): "copyleft",
    (): "permissive",
}
_GNU = {
    "AGPL": ("affero general", ("3.0", None)),
    "LGPL": ("(?:lesser|library) general", ("3.0", "2.1", "2.0", None)),
    "GPL": ("(?<!affero |lesser |library )general", ("3.0", "2.0", None)),
}

# Licenses that a single sentence can grant by name, as (identifier, category, name pattern). If one name is a
# prefix of another, the longer name must come first.
NAMED_LICENSES = (
    (
        "Apache-2.0",
        "permissive",
        f"apache(?: software)?(?: license)?{_version_pattern('2.0')}",
    ),
    (
        "MIT",
        "permissive",
        "(?<=under |under the |identifier |license |or )mit|(?:mit|expat) licensed?",
    ),
    (
        "BSD-3-Clause",
        "permissive",
        "bsd 3 clause|(?:3 clause|three clause|new|modified|revised) bsd",
    ),
    (
        "BSD-2-Clause",
        "permissive",
        "bsd 2 clause|(?:2 clause|two clause|simplified) bsd",
    ),
    ("BSD", "permissive", "bsd(?: style)? licensed?"),
    ("ISC", "permissive", "isc"),
    ("BSL-1.0", "permissive", "boost software license|bsl 1 0"),
    ("Zlib", "permissive", "zlib license|(?<=identifier )zlib"),
    ("MPL-2.0", "copyleft", f"(?:mozilla public license|mpl){_version_pattern('2.0')}"),
    ("EPL-2.0", "copyleft", f"(?:eclipse public license|epl){_version_pattern('2.0')}"),
    ("EPL-1.0", "copyleft", f"(?:eclipse public license|epl){_version_pattern('1.0')}"),
    ("GFDL", "copyleft", "gnu free documentation license|gfdl"),
    ("ODbL-1.0", "copyleft", "open database license|odbl"),
    *[
        (
            "-".join(filter(None, [name, version])),
            "copyleft",
            _gnu_pattern(title, name.lower(), version),
        )
        for name, (title, versions) in _GNU.items()
        for version in versions
    ],
    *[
        (
            "-".join(filter(None, ["CC-BY", *terms, version])),
            category,
            _creative_commons_pattern(*terms)
            + (f"(?: license)?{_version_pattern(version)}" if version else ""),
        )
        for terms, category in _CREATIVE_COMMONS.items()
        for version in ("4.0", "3.0", None)
    ],
    ("CC0-1.0", "public_domain", "cc0|creative commons zero"),
    ("Unlicense", "public_domain", "unlicense"),
)

# A sentence grants the licenses it names only if it matches GRANT_PATTERN and does not match DENIAL_PATTERN.
GRANT_PATTERN = (
    "(?:licensed|released|distributed|available|published|provided|offered|shared|modify it)(?: [a-z]+){0,3} under|"
    "subject to the terms|(?:governed|covered) by|spdx license identifier|^license|^(?:the )?(?:[a-z0-9]+ ){1,4}license"
    "(?: mit| version [0-9].*)?$|(?:mit|bsd|gpl|isc) licensed|cc by|cc0|creativecommons org licenses"
)
DENIAL_PATTERN = "(?:not|never|no longer|isn t|aren t|wasn t)(?: been| be)? (?:licensed|released|distributed|available|covered)"

# Distinctive phrases from full license texts and notices, keyed by sentence id. The first match takes precedence.
SENTENCE_PATTERNS = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": "the above copyright notice and this permission notice(?: [a-z]+){0,4} shall be included in all",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "used to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "unlicense_grant": "this is free and unencumbered software released into the public domain",
    "dedication": "(?<!not )(?:is|are|placed|released|dedicated) (?:hereby )?(?:in|into|to) the public domain",
    "as_is": "software is provided(?: [a-z]+){0,8} as is|distributed on an as is basis|without any warranty",
    "no_liability": "in no event (?:shall|will)(?: [a-z]+){1,10} be (?:held )?liable",
    "rights_reserved": "all rights reserved",
    "no_copying": "may not be (?:copied|reproduced|redistributed)(?: [a-z]+){0,12} permission",
    "copyright": "^copyright(?: c)? [0-9]{4}",
}

_BSD_CLAUSES = ("bsd_grant", "bsd_source", "bsd_binary")

# Rules apply in order and consume the sentences they match, so a longer license suppresses shorter ones it contains.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_CLAUSES, "bsd_advertising", "bsd_endorsement"),
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd_endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    LicenseRule("MIT", "permissive", ("mit_grant", "mit_notice")),
    LicenseRule("MIT-0", "permissive", ("mit_grant", "as_is")),
    LicenseRule("ISC", "permissive", ("isc_grant",)),
    LicenseRule("Zlib", "permissive", ("zlib_grant", "zlib_origin")),
    LicenseRule("Unlicense", "public_domain", ("unlicense_grant",)),
    *[
        LicenseRule(name, category, (f"grants_{name}",))
        for name, category, _ in NAMED_LICENSES
    ],
    LicenseRule("Public-Domain", "public_domain", ("dedication",)),
    LicenseRule("All-Rights-Reserved", "proprietary", ("no_copying",)),
    LicenseRule("All-Rights-Reserved", "proprietary", ("rights_reserved",)),
)
