"""Signature rules that recognise licences and rights notices in running words.

A rule is a regular expression over lower-case words, single spaces between them,
that starts with a literal word. Punctuation is no part of a word, so "CC BY-NC 4.0"
reads ``cc by nc 4 0``. Rules are ordered: of those that match at one place, the
first wins, so the more exact ones stand first.
"""

from __future__ import annotations

import re
from typing import NamedTuple

#: Most words that a signature spans.
LONGEST = 24


class Rule(NamedTuple):
    start: str
    pattern: str
    label: str
    confidence: float
    base: bool


#: Phrases that always count, with their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, confidence, pattern.
NAMED = """
mit 0.95 permission is hereby granted free of charge to any person obtaining a copy of this software
isc 0.95 permission to use copy modify and or distribute this software for any purpose with or without fee
bsd-3-clause 0.95 neither the name of (?:\\S+ ){1,8}nor the names of its contributors
bsd-2-clause 0.8 redistributions? (?:of|in) (?:source code|binary form) must (?:retain|reproduce) the above copyright
bsd 0.7 redistribution and use in source and binary forms
mit 0.9 released under the (?:terms of the )?mit licen[cs]e
mit 0.9 licensed under (?:the )?mit
mit 0.8 mit licen[cs]e
mit 0.9 spdx license identifier mit
isc 0.9 isc licen[cs]e
isc 0.9 spdx license identifier isc
bsd-2-clause 0.9 bsd 2 clause
bsd-3-clause 0.9 bsd 3 clause
bsd-4-clause 0.9 bsd 4 clause
bsd-2-clause 0.9 simplified bsd licen[cs]e
bsd-3-clause 0.9 new bsd licen[cs]e
bsd 0.7 bsd (?:style )?licen[cs]e
zlib 0.9 zlib (?:libpng )?licen[cs]e
boost-1.0 0.9 boost software licen[cs]e
unlicense 0.95 this is free and unencumbered software released into the public domain
unlicense 0.9 the unlicense
wtfpl 0.9 do what the fuck you want to public licen[cs]e
postgresql 0.9 postgresql licen[cs]e
python-2.0 0.9 python software foundation licen[cs]e
openssl 0.9 openssl licen[cs]e
ncsa 0.9 university of illinois ncsa open source licen[cs]e
artistic-2.0 0.9 artistic licen[cs]e 2 0
artistic-1.0 0.8 artistic licen[cs]e
ofl-1.1 0.9 sil open font licen[cs]e
odbl-1.0 0.9 open database licen[cs]e
odc-by-1.0 0.9 open data commons attribution licen[cs]e
pddl-1.0 0.9 public domain dedication and licen[cs]e
cc0-1.0 0.95 cc0 1 0
cc0-1.0 0.9 cc0
public-domain 0.7 dedicated to the public domain
public-domain 0.7 released (?:in|to|into) the public domain
public-domain 0.6 public domain
sspl-1.0 0.9 server side public licen[cs]e
busl-1.1 0.9 business source licen[cs]e
elastic-2.0 0.9 elastic licen[cs]e 2 0
commons-clause 0.9 commons clause
proprietary 0.8 proprietary and confidential
proprietary 0.7 unauthori[sz]ed (?:copying|reproduction|distribution) (?:\\S+ ){0,8}prohibited
no-reuse 0.7 may not be (?:reproduced|copied|republished|redistributed)(?: \\S+){0,8} without (?:\\S+ ){0,4}permission
permission 0.6 reproduced (?:by|with) (?:kind )?permission
permission 0.6 used (?:by|with) permission
free-use 0.5 free for (?:personal|non ?commercial|academic) use
"""

#: Family label, confidence, versions, patterns: ``{v}`` stands for a version's numbers.
VERSIONED = """
agpl 0.95 1.0,3.0 gnu affero general public licen[cs]e(?: as \\S+ by the free software foundation)?(?: either)?(?: version| v)? ?{v}
agpl 0.9 1.0,3.0 agpl ?(?:v ?)?{v}
lgpl 0.95 2.0,2.1,3.0 gnu (?:lesser|library) general public licen[cs]e(?: as \\S+ by the free software foundation)?(?: either)?(?: version| v)? ?{v}
lgpl 0.9 2.0,2.1,3.0 lgpl ?(?:v ?)?{v}
gpl 0.95 1.0,2.0,3.0 gnu general public licen[cs]e(?: as \\S+ by the free software foundation)?(?: either)?(?: version| v)? ?{v}
gpl 0.9 1.0,2.0,3.0 gnu gpl ?(?:version |v ?)?{v}
gpl 0.9 1.0,2.0,3.0 gpl ?(?:version |v ?)?{v}
gfdl 0.9 1.1,1.2,1.3 gnu free documentation licen[cs]e version {v}
apache 0.95 1.0,1.1,2.0 licensed under (?:the )?apache licen[cs]e(?: version| v)? ?{v}
apache 0.9 1.0,1.1,2.0 apache (?:software )?licen[cs]e(?: version| v)? ?{v}
apache 0.9 1.0,1.1,2.0 spdx license identifier apache {v}
mpl 0.9 1.0,1.1,2.0 mozilla public licen[cs]e(?: version| v)? ?{v}
mpl 0.9 1.0,1.1,2.0 mpl {v}
epl 0.9 1.0,2.0 eclipse public licen[cs]e(?: version| v)? ?{v}
cddl 0.9 1.0,1.1 common development and distribution licen[cs]e(?: version| v)? ?{v}
eupl 0.9 1.0,1.1,1.2 european union public licen[cs]e(?: version| v)? ?{v}
ogl 0.9 1.0,2.0,3.0 open government licen[cs]e(?: version| v)? ?{v}
"""

#: Families that are also named without a version: label, confidence, pattern.
UNVERSIONED = """
agpl 0.8 gnu affero general public licen[cs]e
lgpl 0.8 gnu (?:lesser|library) general public licen[cs]e
gpl 0.8 gnu general public licen[cs]e
gpl 0.7 gnu gpl
gfdl 0.8 gnu free documentation licen[cs]e
apache 0.7 apache (?:software )?licen[cs]e
mpl 0.8 mozilla public licen[cs]e
epl 0.8 eclipse public licen[cs]e
cddl 0.8 common development and distribution licen[cs]e
eupl 0.8 european union public licen[cs]e
ogl 0.8 open government licen[cs]e
copyright 0.5 copyright (?:c |by |© )?(?:19|20)\\d\\d
"""

#: Creative Commons elements, in abbreviated and in full form.
CC_ELEMENTS = {
    "by-nc-sa": ("by nc sa", "attribution non ?commercial share ?alike"),
    "by-nc-nd": ("by nc nd", "attribution non ?commercial no ?deriv(?:ative|ative work|ative)s?"),
    "by-nc": ("by nc", "attribution non ?commercial"),
    "by-sa": ("by sa", "attribution share ?alike"),
    "by-nd": ("by nd", "attribution no ?derivatives?"),
    "by": ("by", "attribution"),
}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _starts(pattern: str) -> list[str]:
    """Words that a match can start with. Where the space after the first is optional, a
    version can be joined to it ("gplv3"); a plural can be optional too."""
    first, _, rest = pattern.partition(" ")
    if first.endswith("?"):
        return [first[:-1], first[:-2]]
    if rest.startswith("?"):
        major = re.search(r"\d", rest).group()
        return [first, *(first + end for end in (major, f"v{major}", "v", "version"))]
    return [first]


def _rules(label: str, confidence: float, pattern: str, base: bool = False) -> list[Rule]:
    return [Rule(start, f"^(?:{pattern})(?= |$)", label, confidence, base) for start in _starts(pattern)]


def rules() -> list[Rule]:
    """All signature rules, the base phrases first and then in order of precedence."""
    found = []
    for line in VERSIONED.strip().splitlines():
        label, confidence, versions, pattern = line.split(" ", 3)
        # "2 1" also starts like version 2, so whole versions are tried last.
        for version in sorted(versions.split(","), key=lambda version: version.endswith(".0")):
            major, minor = version.split(".")
            digits = f"{major} {minor}" if minor != "0" else f"{major}(?: 0)?"
            found.extend(_rules(f"{label}-{version}", float(confidence), pattern.replace("{v}", digits)))
    for elements, (short, full) in CC_ELEMENTS.items():
        for version in (*CC_VERSIONS, None):
            ends = f"(?: international| unported)? {version.replace('.', ' ')}" if version else ""
            label = f"cc-{elements}" + (f"-{version}" if version else "")
            found.extend(_rules(label, 0.95 if version else 0.8, f"cc {short}{ends}"))
            found.extend(_rules(label, 0.95 if version else 0.8, f"creative commons {full}{ends}"))
    for line in (NAMED + UNVERSIONED).strip().splitlines():
        if line:
            label, confidence, pattern = line.split(" ", 2)
            found.extend(_rules(label, float(confidence), pattern))
    return [rule for phrase, label in BASE.items() for rule in _rules(label, 0.5, phrase, base=True)] + found
