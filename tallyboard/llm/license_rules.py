"""Known licence sentence patterns, and the rules that map sentence sequences to licences.

Sentence patterns match normalised text: lower case, American spelling, and punctuation replaced by single spaces, so
"Licence, Version 2.0" becomes "license version 2 0". Rule patterns match space-separated sentence IDs, with ``<name>``
wherever an earlier rule has matched a licence.
"""

from __future__ import annotations

from typing import NamedTuple

# Licence categories, ordered from least to most restrictive.
LICENSE_TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "no_derivatives",
    "noncommercial",
    "proprietary",
)

# Sentence IDs for an unknown licence-related sentence and for a run of unrelated sentences, respectively.
UNRECOGNISED, PROSE = "unrecognised", "prose"

# Case-insensitive keywords that mark a sentence as licence-related even if it matches no known pattern.
KEYWORDS = (
    "licen[cs]",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "domain",
    "commons",
    r"cc\W*(?:by|0)",
)

_GRANT_PATTERN = r"(?:(?:licensed|released|distributed|published|available|provided) under|governed by|subject to)"
_LABEL_PATTERN = "(?:spdx license identifier|license)"

# Prefilter: any text matching SENTENCE_PATTERNS must contain one of these cues, as sentences without one are skipped.
# As in the patterns, a space matches any run of punctuation and whitespace.
CUES = (
    *KEYWORDS,
    _GRANT_PATTERN,
    "cc by",
    "endorse",
    "as is",
    "a copy of",
    "later version",
    "or later",
)


def _build_declaration_pattern(name: str, spdx: str) -> str:
    """Build a regex for a sentence that grants a licence by ``name`` or declares its SPDX identifier."""
    return rf"(?<!not ){_GRANT_PATTERN}(?: \w+){{0,12}}? (?:{name})|{_LABEL_PATTERN}(?: \w+){{0,6}}? (?:{spdx})"


def _build_gnu_pattern(title: str, acronym: str, version: str) -> str:
    number = version.replace(".", " ").removesuffix(" 0")
    full_name = rf"{title} public license(?: \w+){{0,10}}? (?:version |v ?)?{number}"
    return _build_declaration_pattern(
        rf"{full_name}|{acronym} ?(?:version |v ?)?{number}", rf"{acronym} ?v?{number}"
    ) + (rf"|modify it under the terms of the {full_name}")


_GNU_PATTERNS = {
    "AGPL-3.0": _build_gnu_pattern("gnu affero general", "agpl", "3.0"),
    "LGPL-3.0": _build_gnu_pattern("gnu lesser general", "lgpl", "3.0"),
    "LGPL-2.1": _build_gnu_pattern("gnu lesser general", "lgpl", "2.1"),
    "GPL-3.0": _build_gnu_pattern("gnu general", "gpl", "3.0"),
    "GPL-2.0": _build_gnu_pattern("gnu general", "gpl", "2.0"),
}

_CC_ELEMENT_PATTERNS = {
    "NC": "non ?commercial",
    "ND": r"no ?deriv\w*",
    "SA": "share ?alike",
}
_CC_TERMS = {
    "CC-BY": "permissive",
    "CC-BY-SA": "copyleft",
    "CC-BY-ND": "no_derivatives",
    "CC-BY-NC": "noncommercial",
    "CC-BY-NC-SA": "noncommercial",
    "CC-BY-NC-ND": "noncommercial",
}


def _build_cc_pattern(family: str, version: str) -> str:
    elements = "".join(
        f" (?:{code.lower()}|{_CC_ELEMENT_PATTERNS[code]})"
        for code in family.split("-")[2:]
    )
    qualifiers = "|".join(
        [
            "[34] 0",
            *map(str.lower, _CC_ELEMENT_PATTERNS),
            *_CC_ELEMENT_PATTERNS.values(),
        ]
    )
    suffix = version.replace("-", " ").replace(".", " ") or rf"(?! (?:{qualifiers})\b)"
    return f"(?:cc by|creative commons attribution){elements}{suffix}"


_CC_LICENSES = {
    family + version: (family, version)
    for family in _CC_TERMS
    for version in ("-4.0", "-3.0", "")
}

SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c )?(?:19|20)\d\d",
    "rights_reserved": "all rights reserved",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice.{0,40} shall be included in all copies",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "as_is": "provided(?: by .{0,60})? as is|distributed on an as is basis|without any warranty",
    "no_liability": "in no event shall .{0,80} be liable",
    "copy_pointer": "you (?:may obtain|should have received) a copy of|see the .{0,40}license for",
    "unlicense_grant": "free and unencumbered software released into the public domain",
    "dedication": "(?<!not )(?:dedicated to|released into|placed in|is in) the public domain",
    "names:MIT": _build_declaration_pattern("mit(?: style)? (?:license|or)|mit$", "mit")
    + "|^(?:the )?mit license(?= mit| copyright|$)",
    "names:Apache-2.0": _build_declaration_pattern(
        "apache(?: software)?(?: license)? (?:version |v ?)?2", "apache 2"
    )
    + "|^apache license version 2 0",
    "names:BSD-3-Clause": _build_declaration_pattern(
        "bsd 3 clause|(?:3 clause|new|modified) bsd", "bsd 3 clause"
    ),
    "names:BSD-2-Clause": _build_declaration_pattern(
        "bsd 2 clause|(?:2 clause|simplified) bsd", "bsd 2 clause"
    ),
    "names:ISC": _build_declaration_pattern("isc license", "isc"),
    "names:MPL-2.0": _build_declaration_pattern(
        "(?:mozilla public license|mpl) (?:version |v ?)?2", "mpl 2"
    ),
    "names:CC0-1.0": _build_declaration_pattern("cc0|creative commons zero", "cc0")
    + "|cc0 1 0",
    **{f"names:{name}": pattern for name, pattern in _GNU_PATTERNS.items()},
    **{
        f"names:{name}": _build_cc_pattern(*parts)
        for name, parts in _CC_LICENSES.items()
    },
    # The version must refer to a licence: "Needs Python 3 or later" does not apply to the licence named before it.
    "any_later_version": r"at your option any later version|(?:[al]?gpl|licens)\w*(?: \w+){0,14}?(?<=\d) or later"
    + r"|^(?:either )?(?:version |v ?)?\d(?: \d)? or later(?= at your option|$)",
}


class LicenseRule(NamedTuple):
    """A rule that maps ``sequence``, a regex over sentence IDs, to a ``license``."""

    license: str
    terms: str
    sequence: str


# Each rule consumes the sentences it matches, so a longer licence must precede any licence it contains.
RULES = (
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_endorsement|names:BSD-3-Clause",
    ),
    LicenseRule(
        "BSD-2-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary|names:BSD-2-Clause",
    ),
    LicenseRule("MIT", "permissive", r"mit_grant (?:names:MIT )?mit_notice|names:MIT"),
    LicenseRule("ISC", "permissive", "isc_grant|names:ISC"),
    LicenseRule("Apache-2.0", "permissive", "names:Apache-2.0"),
    LicenseRule("MPL-2.0", "copyleft", "names:MPL-2.0"),
    *(
        LicenseRule(f"{name}-or-later", "copyleft", f"names:{name} any_later_version")
        for name in _GNU_PATTERNS
    ),
    *(
        LicenseRule(f"{name}-only", "copyleft", f"names:{name}")
        for name in _GNU_PATTERNS
    ),
    *(
        LicenseRule(name, _CC_TERMS[family], f"names:{name}")
        for name, (family, _) in _CC_LICENSES.items()
    ),
    LicenseRule("Unlicense", "public_domain", "unlicense_grant dedication"),
    LicenseRule("CC0-1.0", "public_domain", "(?:dedication )?names:CC0-1.0"),
    LicenseRule("LicenseRef-public-domain", "public_domain", "dedication"),
    LicenseRule("LicenseRef-incomplete", "unknown", "(?:mit|bsd)_grant"),
    # Between a copyright line and a licence, "all rights reserved" is boilerplate and does not restrict the licence.
    LicenseRule(
        "LicenseRef-all-rights-reserved",
        "proprietary",
        "(?<!copyright )rights_reserved|rights_reserved(?! <)",
    ),
)
