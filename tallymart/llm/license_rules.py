"""Detection rules for licenses and other terms of use.

Patterns are regular expressions over normalized text (lowercase words, single spaces, no punctuation), so
"CC BY-NC 4.0" becomes ``cc by nc 4 0``. They match whole words, and ``\\w+`` matches any single word. A rule runs
only on texts that contain one of its keywords, so every match of its pattern must include a keyword.
"""

from __future__ import annotations

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """The type of evidence a match provides. When matches overlap, the higher priority takes precedence."""

    HINT = 1
    NAME = 2
    VERSION = 3
    WORDING = 4
    TAG = 5
    DENIAL = 6


# Confidence that a text states terms of use, given a single detection at each priority.
CONFIDENCE = {
    Priority.HINT: 0.4,
    Priority.NAME: 0.7,
    Priority.VERSION: 0.85,
    Priority.WORDING: 0.95,
    Priority.TAG: 0.99,
    Priority.DENIAL: 0.0,
}


class Rule(NamedTuple):
    """A license detection rule. Rules without a label only suppress overlapping matches."""

    priority: Priority
    label: str | None
    keywords: str
    pattern: str


_VERSION_PREFIX = "(?:version |ver |v ?)?"
_GPL = "(?:gnu )?(?:general public licen[cs]e(?: gpl)?|gpl)"
_LGPL = (
    "(?:gnu )?(?:(?:lesser|library) (?:general public licen[cs]e(?: lgpl)?|gpl)|lgpl)"
)
_AGPL = "(?:gnu )?(?:affero (?:general public licen[cs]e(?: agpl)?|gpl)|agpl)"
_FSF_VERSION_CLAUSE = "as published by the free software foundation (?:either )?version"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_SPDX_PREFIX = "spdx licen[cs]e identifier"

_DENIAL_RULES = (
    (
        None,
        "not",
        "not (?:licen[cs]ed|released|distributed|available|published) under (?:the |an? )?\\w+",
    ),
    (
        None,
        "longer",
        "no longer (?:licen[cs]ed|released|distributed|available) under (?:the |an? )?\\w+",
    ),
    (None, "compatible incompatible", "(?:in)?compatible with (?:the )?\\w+"),
    (None, "not", "not (?:yet )?in the public domain"),
    (None, "laws", "licen[cs]ed under the laws of"),
    (None, "section", "licen[cs]ed under section [0-9]+"),
    (None, "cc", "cc by (?:email|e mail|mail|post|mistake|accident|default)"),
)

_SPDX_TAG_RULES = (
    ("mit", "spdx", f"{_SPDX_PREFIX} mit"),
    ("mit-0", "spdx", f"{_SPDX_PREFIX} mit 0"),
    ("apache-2.0", "spdx", f"{_SPDX_PREFIX} apache 2 0"),
    ("gpl-2.0", "spdx", f"{_SPDX_PREFIX} gpl 2 0"),
    ("gpl-3.0", "spdx", f"{_SPDX_PREFIX} gpl 3 0"),
    ("lgpl-2.1", "spdx", f"{_SPDX_PREFIX} lgpl 2 1"),
    ("lgpl-3.0", "spdx", f"{_SPDX_PREFIX} lgpl 3 0"),
    ("agpl-3.0", "spdx", f"{_SPDX_PREFIX} agpl 3 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX_PREFIX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX_PREFIX} bsd 3 clause"),
    ("mpl-2.0", "spdx", f"{_SPDX_PREFIX} mpl 2 0"),
    ("isc", "spdx", f"{_SPDX_PREFIX} isc"),
    ("zlib", "spdx", f"{_SPDX_PREFIX} zlib"),
    ("unlicense", "spdx", f"{_SPDX_PREFIX} unlicense"),
    ("postgresql", "spdx", f"{_SPDX_PREFIX} postgresql"),
    ("ncsa", "spdx", f"{_SPDX_PREFIX} ncsa"),
    ("x11", "spdx", f"{_SPDX_PREFIX} x11"),
    ("python-2.0", "spdx", f"{_SPDX_PREFIX} (?:python|psf) 2 0"),
)

_LICENSE_TEXT_RULES = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "permission notice shall be included in all copies or substantial portions",
    ),
    (
        "apache-2.0",
        "compliance",
        "you may not use this file except in compliance with the licen[cs]e you may obtain",
    ),
    (
        "apache-2.0",
        "asf",
        "licen[cs]ed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution 1 definitions",
    ),
    ("gpl-2.0", "foundation", f"{_GPL} {_FSF_VERSION_CLAUSE} 2"),
    ("gpl-3.0", "foundation", f"{_GPL} {_FSF_VERSION_CLAUSE} 3"),
    (
        "gpl-3.0",
        "copyleft",
        f"{_GPL} is a free copyleft licen[cs]e for software and other kinds of works",
    ),
    ("lgpl-2.0", "foundation", f"{_LGPL} {_FSF_VERSION_CLAUSE} 2"),
    ("lgpl-2.1", "foundation", f"{_LGPL} {_FSF_VERSION_CLAUSE} 2 1"),
    ("lgpl-3.0", "foundation", f"{_LGPL} {_FSF_VERSION_CLAUSE} 3"),
    ("agpl-3.0", "foundation", f"{_AGPL} {_FSF_VERSION_CLAUSE} 3"),
    (
        "agpl-3.0",
        "copyleft",
        f"{_AGPL} is a free copyleft licen[cs]e for software and other kinds of works",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the names? of (?:\\w+ ){1,12}may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "isc",
        "fee",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "fee",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1.0",
        "hereby",
        "permission is hereby granted free of charge to any person or organi[sz]ation",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "epl",
        "accompanying",
        "the accompanying program is provided under the terms of this eclipse",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("ofl", "font", "to any person obtaining a copy of the font software"),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("artistic", "perl", "under the same terms as perl itself"),
    (
        "fsfap",
        "royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any medium provided",
    ),
    ("ogl", "sector", "contains public sector information licen[cs]ed under"),
    ("public-domain", "disclaims", "the authors? disclaims copyright to this"),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction|distribution) (?:\\w+ ){0,9}prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this \\w+ may be (?:used or )?reproduced",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
)

_VERSION_RULES = (
    ("gpl-1.0", "general gpl gplv1 gpl1", f"{_GPL} {_VERSION_PREFIX}1(?: 0)?|gplv?1"),
    ("gpl-2.0", "general gpl gplv2 gpl2", f"{_GPL} {_VERSION_PREFIX}2(?: 0)?|gplv?2"),
    ("gpl-3.0", "general gpl gplv3 gpl3", f"{_GPL} {_VERSION_PREFIX}3(?: 0)?|gplv?3"),
    ("gpl-2.0", "general gpl", f"version 2 (?:or later )?of the {_GPL}"),
    ("gpl-3.0", "general gpl", f"version 3 (?:or later )?of the {_GPL}"),
    (
        "lgpl-2.0",
        "lesser library lgpl lgplv2 lgpl2",
        f"{_LGPL} {_VERSION_PREFIX}2(?: 0)?|lgplv?2",
    ),
    (
        "lgpl-2.1",
        "lesser library lgpl lgplv2 lgpl2",
        f"{_LGPL} {_VERSION_PREFIX}2 1|lgplv?2 1",
    ),
    (
        "lgpl-3.0",
        "lesser library lgpl lgplv3 lgpl3",
        f"{_LGPL} {_VERSION_PREFIX}3(?: 0)?|lgplv?3",
    ),
    ("agpl-1.0", "affero agpl", f"{_AGPL} {_VERSION_PREFIX}1(?: 0)?"),
    (
        "agpl-3.0",
        "affero agpl agplv3 agpl3",
        f"{_AGPL} {_VERSION_PREFIX}3(?: 0)?|agplv?3",
    ),
    (
        "gfdl-1.1",
        "documentation gfdl",
        f"(?:gnu free documentation licen[cs]e|gfdl) {_VERSION_PREFIX}1 1",
    ),
    (
        "gfdl-1.2",
        "documentation gfdl",
        f"(?:gnu free documentation licen[cs]e|gfdl) {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation gfdl",
        f"(?:gnu free documentation licen[cs]e|gfdl) {_VERSION_PREFIX}1 3",
    ),
    ("apache-1.0", "apache", f"apache (?:software )?licen[cs]e {_VERSION_PREFIX}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?licen[cs]e {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?licen[cs]e {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache {_VERSION_PREFIX}2(?: 0)? licen[cs]ed?|(?:under|licen[cs]e) apache {_VERSION_PREFIX}2 0",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("mit-0", "mit", "mit no attribution|mit 0 licen[cs]e"),
    ("0bsd", "0bsd bsd", "0bsd|bsd zero clause|zero clause bsd"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd freebsd", "(?:simplified bsd|freebsd) licen[cs]e"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised) bsd licen[cs]e"),
    ("bsd-3-clause-clear", "bsd", "bsd 3 clause clear|clear bsd licen[cs]e"),
    (
        "bsd-4-clause",
        "bsd",
        "bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd licen[cs]e",
    ),
    (
        "mpl-1.0",
        "mozilla mpl",
        f"(?:mozilla public licen[cs]e|mpl) {_VERSION_PREFIX}1 0",
    ),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public licen[cs]e|mpl) {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public licen[cs]e|mpl) {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "epl-1.0",
        "eclipse epl",
        f"(?:eclipse public licen[cs]e|epl) {_VERSION_PREFIX}1 0|legal epl v10",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"(?:eclipse public licen[cs]e|epl) {_VERSION_PREFIX}2 0|legal epl v20",
    ),
    (
        "cddl-1.0",
        "development cddl",
        f"(?:common development and distribution licen[cs]e|cddl) {_VERSION_PREFIX}1 0",
    ),
    (
        "cddl-1.1",
        "development cddl",
        f"(?:common development and distribution licen[cs]e|cddl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public licen[cs]e|eupl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public licen[cs]e|eupl) {_VERSION_PREFIX}1 2",
    ),
    ("artistic-1.0", "artistic", f"artistic (?:licen[cs]e )?{_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic (?:licen[cs]e )?{_VERSION_PREFIX}2 0"),
    (
        "afl-2.1",
        "academic afl",
        f"(?:academic free licen[cs]e|afl) {_VERSION_PREFIX}2 1",
    ),
    (
        "afl-3.0",
        "academic afl",
        f"(?:academic free licen[cs]e|afl) {_VERSION_PREFIX}3 0",
    ),
    (
        "osl-3.0",
        "software osl",
        f"(?:open software licen[cs]e|osl) {_VERSION_PREFIX}3 0",
    ),
    ("bsl-1.0", "boost bsl", f"(?:boost software licen[cs]e|bsl) {_VERSION_PREFIX}1 0"),
    (
        "busl-1.1",
        "business busl",
        f"(?:business source licen[cs]e|busl) {_VERSION_PREFIX}1 1",
    ),
    ("elastic-2.0", "elastic", f"elastic licen[cs]e {_VERSION_PREFIX}2(?: 0)?"),
    (
        "ecl-2.0",
        "educational ecl",
        f"(?:educational community licen[cs]e|ecl) {_VERSION_PREFIX}2 0",
    ),
    ("ofl-1.1", "font ofl", f"(?:open font licen[cs]e|ofl) {_VERSION_PREFIX}1 1"),
    (
        "lppl-1.3",
        "latex lppl",
        f"(?:latex project public licen[cs]e|lppl) {_VERSION_PREFIX}1 3[abc]?",
    ),
    (
        "python-2.0",
        "python psf",
        f"(?:python software foundation|psf) licen[cs]e {_VERSION_PREFIX}2",
    ),
    (
        "php-3.01",
        "php",
        f"php licen[cs]e {_VERSION_PREFIX}3 01|version 3 01 of the php licen[cs]e",
    ),
    ("zpl-2.1", "zope zpl", f"(?:zope public licen[cs]e|zpl) {_VERSION_PREFIX}2 1"),
    ("cecill-2.1", "cecill", f"cecill {_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("mulanpsl-2.0", "mulan mulanpsl", f"mulan ?psl {_VERSION_PREFIX}2"),
    (
        "odbl-1.0",
        "database odbl",
        f"(?:open database licen[cs]e|odbl) {_VERSION_PREFIX}1 0",
    ),
    (
        "ogl-3.0",
        "government ogl",
        f"(?:open government licen[cs]e|ogl uk) {_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "cdla-permissive",
        "agreement cdla",
        "(?:community data licen[cs]e agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "agreement cdla",
        "(?:community data licen[cs]e agreement|cdla) sharing",
    ),
    ("cc0-1.0", "cc0 zero", "cc0(?: 1 0)?|(?:creative commons|cc) zero"),
    ("cc0-1.0", "publicdomain", "creativecommons org publicdomain zero"),
    (
        "cc-pdm",
        "publicdomain domain",
        "creativecommons org publicdomain mark|public domain mark",
    ),
    (
        "cc-by-2.0",
        "cc creative creativecommons",
        f"(?:cc by|{_CC}|creativecommons org licenses by) {_VERSION_PREFIX}2 0",
    ),
    (
        "cc-by-2.5",
        "cc creative creativecommons",
        f"(?:cc by|{_CC}|creativecommons org licenses by) {_VERSION_PREFIX}2 5",
    ),
    (
        "cc-by-3.0",
        "cc creative creativecommons",
        f"(?:cc by|{_CC}|creativecommons org licenses by) {_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-4.0",
        "cc creative creativecommons",
        f"(?:cc by|{_CC}|creativecommons org licenses by) {_VERSION_PREFIX}4 0",
    ),
    ("cc-by-sa", "cc creativecommons", "(?:cc|creativecommons org licenses) by sa"),
    ("cc-by-nd", "cc creativecommons", "(?:cc|creativecommons org licenses) by nd"),
    ("cc-by-nc", "cc creativecommons", "(?:cc|creativecommons org licenses) by nc"),
    (
        "cc-by-nc-sa",
        "cc creativecommons",
        "(?:cc|creativecommons org licenses) by nc sa",
    ),
    (
        "cc-by-nc-nd",
        "cc creativecommons",
        "(?:cc|creativecommons org licenses) by (?:nc nd|nd nc)",
    ),
    ("cc-by-sa", "attribution", f"attribution {_SA}"),
    ("cc-by-nd", "attribution", f"attribution {_ND}"),
    ("cc-by-nc", "attribution", f"attribution {_NC}"),
    ("cc-by-nc-sa", "attribution", f"attribution {_NC} {_SA}"),
    ("cc-by-nc-nd", "attribution", f"attribution {_NC} {_ND}"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nd", "namensnennung", "namensnennung keine bearbeitung(?:en)?"),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    ("cc-by-sa", "attribution", "attribution partage dans les mêmes conditions"),
    ("cc-by-nd", "attribution", "attribution pas de modification"),
    ("cc-by-nc", "attribution", "attribution pas d(?: |’)utilisation commerciale"),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nd",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?",
    ),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
)

_NAME_RULES = (
    ("gpl", "gnu", "gnu general public license"),
    ("gpl", "gnu", "gnu general public licence|gnu gpl|gnu public licen[cs]e"),
    ("gpl", "gpl", "gpl licen[cs]ed?|under the gpl|gnu org licenses gpl"),
    (
        "gpl",
        "gnu",
        "licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    ("lgpl", "lesser library lgpl", _LGPL),
    ("agpl", "affero agpl", _AGPL),
    ("gfdl", "gnu gfdl", "gnu free documentation licen[cs]e|gnu fdl|gfdl"),
    ("apache", "apache", "apache license"),
    (
        "apache",
        "apache",
        "apache (?:licence|software licen[cs]e|lizenz)|licenc(?:e|ia) apache",
    ),
    ("mit", "mit", "mit license"),
    (
        "mit",
        "license licence licensed licenced licencia",
        "mit licen(?:ce|[cs]ed)|licen(?:[cs]e|cia) mit",
    ),
    ("mit", "lizenz", "(?:der|die) mit lizenz"),
    ("mit", "expat opensource", "expat licen[cs]e|opensource org licenses? mit"),
    ("cc-by", "cc", "cc by"),
    (
        "cc-by",
        "creative",
        "creative commons (?:attribution|namensnennung|atribución|reconocimiento)",
    ),
    ("bsd", "bsd", "bsd (?:style |like )?licen[cs]ed?"),
    ("isc", "isc", "isc licen[cs]e"),
    ("x11", "x11", "x11 licen[cs]e"),
    ("zlib", "zlib", "zlib (?:libpng )?licen[cs]e"),
    ("mpl", "mozilla", "mozilla public licen[cs]e"),
    ("npl", "netscape", "netscape public licen[cs]e"),
    ("epl", "eclipse", "eclipse public licen[cs]e"),
    ("edl", "eclipse", "eclipse distribution licen[cs]e"),
    ("cpl", "license licence", "common public licen[cs]e"),
    ("cpal", "attribution", "common public attribution licen[cs]e"),
    ("cddl", "development cddl", "common development and distribution licen[cs]e|cddl"),
    ("eupl", "european eupl", "european union public licen[cs]e|eupl"),
    ("artistic", "artistic", "(?:perl|under the|clarified) artistic licen[cs]e"),
    ("afl", "academic", "academic free licen[cs]e"),
    ("osl", "license licence", "open software licen[cs]e"),
    ("bsl-1.0", "boost", "boost software licen[cs]e"),
    ("busl", "license licence", "business source licen[cs]e"),
    ("sspl", "server sspl", "server side public licen[cs]e|sspl"),
    ("elastic", "elastic", "elastic licen[cs]e"),
    ("commons-clause", "commons", "commons clause licen[cs]e condition"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|shield|strict|perimeter|small business|free trial)",
    ),
    ("ms-pl", "microsoft ms", "microsoft public licen[cs]e|ms pl"),
    ("ms-rl", "microsoft ms", "microsoft reciprocal licen[cs]e|ms rl"),
    ("apsl", "apple", "apple public source licen[cs]e"),
    ("ipl", "ibm", "ibm public licen[cs]e"),
    ("spl", "license licence", "sun public licen[cs]e"),
    ("qpl", "license licence", "q public licen[cs]e"),
    ("upl", "permissive", "universal permissive licen[cs]e"),
    ("ncsa", "ncsa", "ncsa (?:open source )?licen[cs]e"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("ecl", "educational", "educational community licen[cs]e"),
    ("blueoak", "oak", "blue oak model licen[cs]e"),
    ("hippocratic", "hippocratic", "hippocratic licen[cs]e"),
    ("python", "python psf", "(?:python software foundation|psf) licen[cs]e"),
    ("php", "php", "php licen[cs]e"),
    ("ruby", "ruby", "ruby licen[cs]e"),
    ("vim", "vim", "vim licen[cs]e"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("openssl", "openssl", "openssl licen[cs]e"),
    ("openldap", "openldap", "openldap public licen[cs]e"),
    ("sleepycat", "sleepycat", "sleepycat (?:public )?licen[cs]e"),
    ("unicode", "unicode", "unicode (?:inc )?licen[cs]e"),
    (
        "w3c",
        "w3c",
        "w3c (?:software|document) (?:and document )?(?:notice and )?licen[cs]e",
    ),
    ("zpl", "zope", "zope public licen[cs]e"),
    ("lppl", "latex", "latex project public licen[cs]e"),
    ("ofl", "font", "open font licen[cs]e"),
    ("cecill", "cecill", "cecill"),
    ("mulanpsl", "mulan", "mulan permissive software licen[cs]e"),
    ("cern-ohl", "cern", "cern (?:open hardware licen[cs]e|ohl)"),
    ("unlicense", "unlicense", "the unlicense|unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer beerware", "beer ?ware licen[cs]e"),
    ("odbl", "database odbl", "open database licen[cs]e|odbl"),
    ("odc-by", "commons odc", "open data commons attribution licen[cs]e|odc by"),
    ("pddl", "dedication", "public domain dedication and licen[cs]e"),
    ("ogl", "government", "open government licen[cs]e"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("free-art", "art", "free art licen[cs]e|licence art libre"),
    ("opl", "publication", "open publication licen[cs]e"),
    ("open-game", "license licence", "open gam(?:e|ing) licen[cs]e"),
    ("openrail", "openrail rail", "openrail|open rail (?:m )?licen[cs]e"),
    (
        "public-domain",
        "domain",
        "(?:released|dedicated|placed) (?:in|into|to) the public domain",
    ),
    ("public-domain", "gemeinfrei", "ist gemeinfrei"),
    ("eula", "agreement", "end user licen[cs]e agreement"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
)

_HINT_RULES = (
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "creative-commons",
        "commons",
        "creative commons (?:licen[cs]e|lizenz)|licenc(?:e|ia) creative commons",
    ),
    ("creative-commons", "reserved", "some rights reserved"),
    ("public-domain", "domain", "(?:is|are) in the public domain"),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "no-redistribution",
        "redistribute redistribution",
        "do not redistribute|not for redistribution",
    ),
    (
        "no-data-mining",
        "mining",
        "text and data mining (?:\\w+ ){0,6}(?:prohibited|reserved)",
    ),
    (
        "no-model-training",
        "train training",
        "not be used (?:to train|for training) (?:\\w+ ){0,3}(?:models?|ai)",
    ),
    (
        "unknown-license",
        "licensed licenced",
        "licen[cs]ed under (?:the terms of )?(?:the |an? )?\\w+",
    ),
    ("unknown-license", "spdx", f"{_SPDX_PREFIX} \\w+"),
)

# Order matters: if two rules of equal priority match the same span, the earlier rule takes precedence.
RULES = tuple(
    Rule(priority, *rule)
    for priority, rules in (
        (Priority.DENIAL, _DENIAL_RULES),
        (Priority.TAG, _SPDX_TAG_RULES),
        (Priority.WORDING, _LICENSE_TEXT_RULES),
        (Priority.VERSION, _VERSION_RULES),
        (Priority.NAME, _NAME_RULES),
        (Priority.HINT, _HINT_RULES),
    )
    for rule in rules
)
