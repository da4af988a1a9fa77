"""Signatures of licence notices, as regular expressions over normalised words.

Normalised text has its words (digits, letters and non-ASCII characters, A-Z in
lower case) separated by single spaces, so ``Version 2.0`` reads ``version 2 0``.
Every expression matches a bounded number of words, ``LONGEST`` at most.
"""

from __future__ import annotations

from typing import NamedTuple

LONGEST = 40


class Rule(NamedTuple):
    keyword: str  #: a word that every match contains; texts without it skip the rule
    beside: tuple[str, ...]  #: words of which every match contains one, besides
    pattern: str
    label: str
    priority: int  #: a match inside one of equal or higher priority is dropped
    confidence: float
    base: bool = False  #: never dropped


#: Plain phrases that always count.
PHRASES = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]

#: Label, keyword and name of a licence.  Names stand before "license" or behind "licensed under".
#: Versions come before the licence without one, as the first of equal matches wins.
NAMES = [
    ("0bsd", "0bsd", "0bsd"), ("0bsd", "zero", "(?:bsd )?zero clause(?: bsd)?"),
    ("afl", "afl", "afl"), ("afl", "academic", "academic free"),
    ("agpl", "agpl", "agpl ?v?[123]?"), ("agpl", "affero", "(?:gnu )?affero general public"),
    ("apache-1.0", "apache", "apache (?:software )?(?:license )?(?:version |v )?1 0"),
    ("apache-1.1", "apache", "apache (?:software )?(?:license )?(?:version |v )?1 1"),
    ("apache-2.0", "apache", "apache (?:software )?(?:license )?(?:version |v )?2(?: 0)?"),
    ("apache", "apache", "apache(?: software)?"), ("apsl", "apsl", "apsl"), ("apsl", "apple", "apple public source"),
    ("artistic", "artistic", "(?:perl )?artistic"), ("beerware", "beerware", "beerware"),
    ("beerware", "beer", "beer ware"), ("blueoak", "oak", "blue oak model"), ("boost", "boost", "boost(?: software)?"),
    ("boost", "bsl", "bsl 1 0"), ("bsd", "bsd", "(?:berkeley |free |new |modified |simplified |revised )?bsd"),
    ("bsd-2-clause", "bsd", "(?:2|two) clause bsd|bsd (?:2|two) clause"),
    ("bsd-3-clause", "bsd", "(?:3|three) clause bsd|bsd (?:3|three) clause"),
    ("bsd-4-clause", "bsd", "(?:4|four) clause bsd|bsd (?:4|four) clause"),
    ("bsl", "busl", "busl"), ("bsl", "business", "business source"),
    ("cc-by", "cc", "cc by"), ("cc-by-nc", "cc", "cc by nc"), ("cc-by-nd", "cc", "cc by nd"), ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"), ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc0", "cc0", "cc0"), ("cc0", "zero", "creative commons (?:cc )?zero"),
    ("cc-by", "attribution", "creative commons attribution"),
    ("cc-by-sa", "sharealike", "creative commons attribution sharealike"),
    ("cc-by-sa", "alike", "creative commons attribution share alike"),
    ("cc-by-nc", "noncommercial", "creative commons attribution noncommercial"),
    ("cc-by-nc", "commercial", "creative commons attribution non commercial"),
    ("cc-by-nd", "noderivs", "creative commons attribution noderivs"),
    ("cc-by-nd", "noderivatives", "creative commons attribution noderivatives"),
    ("cc-by-nc-sa", "sharealike", "creative commons attribution non ?commercial sharealike"),
    ("cc-by-nc-sa", "alike", "creative commons attribution non ?commercial share alike"),
    ("cc-by-nc-nd", "noderivs", "creative commons attribution non ?commercial noderivs"),
    ("cc-by-nc-nd", "noderivatives", "creative commons attribution non ?commercial noderivatives"),
    ("cddl", "cddl", "cddl"), ("cddl", "distribution", "common development and distribution"),
    ("cecill", "cecill", "cecill(?: [abc])?"), ("cpal", "cpal", "cpal"), ("cpl", "common", "common public"),
    ("ecl", "educational", "educational community"), ("ecos", "ecos", "ecos"), ("efl", "eiffel", "eiffel forum"),
    ("elastic", "elastic", "elastic"), ("epl", "epl", "epl"), ("epl", "eclipse", "eclipse public"),
    ("eupl", "eupl", "eupl"), ("eupl", "european", "european union public"), ("fsl", "functional", "functional source"),
    ("gfdl", "gfdl", "gfdl"), ("gfdl", "documentation", "(?:gnu )?free documentation"),
    ("gpl-2.0", "gplv2", "gplv2"), ("gpl-2.0", "gpl", "(?:gnu )?gpl (?:version |v )?2"),
    ("gpl-2.0", "general", "(?:gnu )?general public license (?:version |v )?2"),
    ("gpl-3.0", "gplv3", "gplv3"), ("gpl-3.0", "gpl", "(?:gnu )?gpl (?:version |v )?3"),
    ("gpl-3.0", "general", "(?:gnu )?general public license (?:version |v )?3"),
    ("gpl", "gpl", "(?:gnu )?gpl"), ("gpl", "general", "(?:gnu )?general public"),
    ("hpnd", "historical", "historical permission notice"), ("icu", "icu", "icu"), ("ijg", "jpeg", "independent jpeg group"),
    ("intel", "intel", "intel open source"), ("ipa", "ipa", "ipa font"), ("ibm", "ibm", "ibm public"), ("isc", "isc", "isc"),
    ("json", "json", "json"), ("lgpl", "lgpl", "(?:gnu )?lgpl"), ("lgpl", "lesser", "(?:gnu )?lesser general public"),
    ("lgpl", "library", "(?:gnu )?library general public"), ("lgpl-2.1", "lgplv2", "lgplv2(?: 1)?"),
    ("lgpl-3.0", "lgplv3", "lgplv3"), ("lppl", "lppl", "lppl"), ("lppl", "latex", "latex project public"),
    ("llama", "llama", "llama [234](?: [123])? community"), ("lucent", "lucent", "lucent public"),
    ("miros", "miros", "miros"), ("mit", "mit", "mit"), ("mit", "expat", "expat"), ("mit-0", "attribution", "mit no attribution"),
    ("motosoto", "motosoto", "motosoto"), ("mpl", "mpl", "mpl"),
    ("mpl-2.0", "mozilla", "mozilla public license (?:version |v )?2(?: 0)?"), ("mpl", "mozilla", "mozilla public"),
    ("ms-pl", "microsoft", "microsoft public"),
    ("ms-rl", "reciprocal", "microsoft reciprocal"), ("mulan", "mulan", "mulan(?: permissive| psl)?"),
    ("nasa", "nasa", "nasa open source"), ("naumen", "naumen", "naumen public"), ("ncsa", "ncsa", "(?:illinois )?ncsa(?: open source)?"),
    ("nethack", "nethack", "nethack general public"), ("nokia", "nokia", "nokia open source"), ("npl", "netscape", "netscape public"),
    ("oclc", "oclc", "oclc research public"), ("odbl", "odbl", "odbl"), ("odbl", "database", "open (?:data commons open )?database"),
    ("odc-by", "commons", "open data commons attribution"), ("ofl", "ofl", "(?:sil )?ofl"), ("ofl", "font", "(?:sil )?open font"),
    ("ogl", "government", "open government"), ("openldap", "openldap", "openldap public"), ("openrail", "openrail", "openrail(?: m)?"),
    ("openssl", "openssl", "openssl"), ("osl", "osl", "osl"), ("osl", "software", "open software"), ("pddl", "pddl", "pddl"),
    ("php", "php", "php"), ("polyform", "polyform", "polyform (?:noncommercial|shield|strict|perimeter|small business)"),
    ("postgresql", "postgresql", "postgresql"), ("psf", "python", "python(?: software foundation)?"), ("psf", "psf", "psf"),
    ("qpl", "qpl", "qpl"), ("qpl", "q", "q public"), ("ruby", "ruby", "ruby"), ("sleepycat", "sleepycat", "sleepycat"),
    ("sspl", "sspl", "sspl"), ("sspl", "server", "server side public"), ("sun", "sun", "sun (?:public|industry standards source)"),
    ("tcl", "tcl", "tcl tk"), ("unicode", "unicode", "unicode"), ("unlicense", "unlicense", "unlicense"),
    ("upl", "universal", "universal permissive"), ("vim", "vim", "vim"), ("w3c", "w3c", "w3c(?: software)?"),
    ("wtfpl", "wtfpl", "wtfpl"), ("x11", "x11", "x11"), ("xfree86", "xfree86", "xfree86"), ("zlib", "zlib", "zlib(?: libpng)?"),
    ("zpl", "zope", "zope public"),
]

#: Label, keyword and a telling sentence of a licence text or notice.
SENTENCES = [
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "fee", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", "may be used to endorse or promote products derived from this software"),
    ("apache-2.0", "compliance", "you may not use this file except in compliance with the license"),
    ("gpl", "redistribute", "free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "lesser", "redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl", "affero", "redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("public-domain", "domain", "(?:released|dedicated|placed) (?:in|into|to) the public domain"),
    ("public-domain", "domain", "(?:is|are) in the public domain"),
    ("zlib", "altered", "altered source versions must be plainly marked as such"),
    ("ofl", "font", "this font software is licensed under the sil open font license"),
    ("boost", "boost", "distributed under the boost software license version 1 0"),
    ("proprietary", "reserved", "all rights reserved"),
    ("proprietary", "droits", "tous droits réservés"), ("proprietary", "vorbehalten", "alle rechte vorbehalten"),
    ("proprietary", "reservados", "todos los derechos reservados"),
    ("proprietary", "proprietary", "(?:confidential and proprietary|proprietary and confidential)"),
    ("non-commercial", "commercial", "for (?:personal and )?non commercial use only"),
]

_GRANTED = ("licensed", "licenced", "released", "distributed", "published", "available", "offered", "covered", "governed",
            "provided", "shared")
_LICENSE = ("license", "licence")
_FILLERS = "(?:(?:the|a|an|terms|conditions|of|and|either|version|open|source|free|permissive|same|following) ){0,8}"
_VERSION = "(?: (?:v|version|v?[0-9]{1,2}|international|unported|generic|only|or|later)){0,6}"


def _signatures() -> list[Rule]:
    granted, license = (f"(?:{'|'.join(words)})" for words in (_GRANTED, _LICENSE))
    rules = [Rule(phrase.split()[0], _LICENSE[:1], phrase, label, 0, 0.6, True) for phrase, label in PHRASES]
    for label, keyword, name in NAMES:
        name = f"(?:{name}){_VERSION}"
        rules += [
            Rule(keyword, ("spdx",), f"spdx license identifier {name}", label, 4, 1.0),
            Rule(keyword, _GRANTED, f"{granted} (?:under|by) {_FILLERS}{name}(?: {license})?{_VERSION}", label, 3, 0.95),
            Rule(keyword, _LICENSE, f"{name} {license}{_VERSION}", label, 2, 0.7),
        ]
    return rules + [Rule(keyword, (keyword,), sentence, label, 3, 0.9) for label, keyword, sentence in SENTENCES]


#: All rules; of equal ones, the first wins.
RULES = _signatures()
