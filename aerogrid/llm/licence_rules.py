"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Patterns are regular expressions over normalised text: lowercased, with American spelling, and with
all punctuation except the dots in version numbers collapsed to single spaces.
"""

from typing import NamedTuple


class LicenceRule(NamedTuple):
    """A licence's SPDX identifier, its ``category`` and the ordered ``sentences`` that identify it.

    A sentence id ending in ``?`` is optional.
    """

    licence: str
    category: str
    sentences: str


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

# Prefilter: sentences with none of these keywords are treated as unrelated to licensing.
KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "distribut",
    "released",
    "warrant",
    "public domain",
    "endorse",
)

_LICENSED_UNDER = (
    r"(?:(?<!not )(?<!not be )(?<!no longer )"
    r"(?:licensed|released|distributed|available|published|provided|modify it) under"
    r"(?: the terms of)?(?: the| an?)?|subject to the terms of the|license(?: identifier)?)"
)
_VERSION = (
    r"(?: license)?(?: as published by the free software foundation)?"
    r"(?: either)? ?(?:version |v ?)?"
)
_CC_BY = rf"{_LICENSED_UNDER} (?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"
_SA = "(?:sa|share ?alike)"
_GPL = "general public license"

SENTENCES = {
    "copyright": r"copyright (?:c )?[0-9]{4}",
    "all_rights": r"all rights reserved",
    "public_domain": r"(?:released|dedicated|placed) (?:in|into|to) the public domain",
    "unlicense": r"this is free and unencumbered software",
    "cc0": rf"{_LICENSED_UNDER} (?:cc0|creative commons (?:cc0|zero))",
    "mit_name": rf"{_LICENSED_UNDER} (?:mit|expat)(?= license|$| copyright| or | see )",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"the above copyright notice and this permission notice shall be included",
    "isc_name": rf"{_LICENSED_UNDER} isc",
    "isc_grant": (
        r"permission to use copy modify and(?: or)? distribute this software for any purpose "
        r"with or without fee"
    ),
    "as_is": r"software is provided (?:by .{1,80} )?as is",
    "bsd_grant": (
        r"redistribution and use in source and binary forms with or without modification "
        r"are permitted"
    ),
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_endorse": r"be used to endorse or promote products derived from this software",
    "bsd2_name": rf"{_LICENSED_UNDER} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd3_name": rf"{_LICENSED_UNDER} (?:bsd 3 clause|3 clause bsd|new bsd)",
    "apache2_name": rf"{_LICENSED_UNDER} apache{_VERSION}2(?:\.0)?",
    "mpl2_name": rf"{_LICENSED_UNDER} (?:mozilla public|mpl){_VERSION}2(?:\.0)?",
    "epl2_name": rf"{_LICENSED_UNDER} (?:eclipse public|epl){_VERSION}2(?:\.0)?",
    "lgpl21_name": rf"{_LICENSED_UNDER} (?:gnu )?(?:lesser {_GPL}|lgpl){_VERSION}2\.1",
    "lgpl3_name": rf"{_LICENSED_UNDER} (?:gnu )?(?:lesser {_GPL}|lgpl){_VERSION}3(?:\.0)?",
    "agpl3_name": rf"{_LICENSED_UNDER} (?:gnu )?(?:affero {_GPL}|agpl){_VERSION}3(?:\.0)?",
    "gpl2_name": rf"{_LICENSED_UNDER} (?:gnu )?(?:{_GPL}|gpl){_VERSION}2(?:\.0)?",
    "gpl3_name": rf"{_LICENSED_UNDER} (?:gnu )?(?:{_GPL}|gpl){_VERSION}3(?:\.0)?",
    "or_later": r"[0-9] or later|or (?:at your option )?any later version",
    "cc_by": _CC_BY,
    "cc_nc": rf"(?:by|attribution) {_NC}",
    "cc_nd": rf"(?:by|attribution|{_NC}) {_ND}",
    "cc_sa": rf"(?:by|attribution|{_NC}) {_SA}",
    "version_3": r"(?<=(?:by|nc|nd|sa|attribution|commercial|derivs|derivatives|alike) )3\.0",
    "version_4": r"(?<=(?:by|nc|nd|sa|attribution|commercial|derivs|derivatives|alike) )4\.0",
}

_GNU_LICENCES = (
    ("AGPL-3.0", "copyleft", "agpl3_name"),
    ("GPL-3.0", "copyleft", "gpl3_name"),
    ("GPL-2.0", "copyleft", "gpl2_name"),
    ("LGPL-3.0", "weak_copyleft", "lgpl3_name"),
    ("LGPL-2.1", "weak_copyleft", "lgpl21_name"),
)
_CC_LICENCES = (
    ("CC-BY-NC-ND", "non_commercial", "cc_by cc_nc cc_nd"),
    ("CC-BY-NC-SA", "non_commercial", "cc_by cc_nc cc_sa"),
    ("CC-BY-NC", "non_commercial", "cc_by cc_nc"),
    ("CC-BY-ND", "no_derivatives", "cc_by cc_nd"),
    ("CC-BY-SA", "copyleft", "cc_by cc_sa"),
    ("CC-BY", "permissive", "cc_by"),
)
_NOTICE = "copyright? all_rights?"
_BSD = f"{_NOTICE} bsd_grant bsd_source bsd_binary"

# A rule consumes the sentences it matches, so it must precede any rule that is a prefix of it.
RULES = (
    LicenceRule("BSD-3-Clause", "permissive", f"{_BSD} bsd_endorse as_is?"),
    LicenceRule("BSD-2-Clause", "permissive", f"{_BSD} as_is?"),
    LicenceRule(
        "MIT", "permissive", f"mit_name? {_NOTICE} mit_grant mit_notice as_is?"
    ),
    LicenceRule("MIT-0", "permissive", f"{_NOTICE} mit_grant as_is"),
    LicenceRule("ISC", "permissive", f"{_NOTICE} isc_grant as_is?"),
    LicenceRule("BSD-3-Clause", "permissive", "bsd3_name"),
    LicenceRule("BSD-2-Clause", "permissive", "bsd2_name"),
    LicenceRule("MIT", "permissive", "mit_name"),
    LicenceRule("ISC", "permissive", "isc_name"),
    LicenceRule("Apache-2.0", "permissive", "apache2_name"),
    LicenceRule("MPL-2.0", "weak_copyleft", "mpl2_name"),
    LicenceRule("EPL-2.0", "weak_copyleft", "epl2_name"),
    *(
        LicenceRule(name + suffix, category, sentence + extra_sentence)
        for name, category, sentence in _GNU_LICENCES
        for suffix, extra_sentence in (("-or-later", " or_later"), ("-only", ""))
    ),
    *(
        LicenceRule(name + suffix, category, sentences + extra_sentence)
        for name, category, sentences in _CC_LICENCES
        for suffix, extra_sentence in (
            ("-4.0", " version_4"),
            ("-3.0", " version_3"),
            ("", ""),
        )
    ),
    LicenceRule("Unlicense", "public_domain", "unlicense public_domain"),
    LicenceRule("CC0-1.0", "public_domain", "public_domain? cc0"),
    LicenceRule("LicenseRef-Public-Domain", "public_domain", "public_domain"),
    LicenceRule("LicenseRef-All-Rights-Reserved", "proprietary", "all_rights"),
)

# Optional prefix for every rule. In that position, these sentences only identify the licensor.
PREAMBLE = "copyright all_rights"
