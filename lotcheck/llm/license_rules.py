"""Built-in license signatures, ordered from strongest to weakest evidence.

Labels are lowercase SPDX identifiers where available. Patterns use the ``Signature`` syntax and
match the names, URLs and distinctive sentences of public licenses.
"""

from __future__ import annotations

from collections.abc import Iterator

from lotcheck.llm.signatures import EvidenceKind, Signature

# Exact phrases for the three most common license names.
_PHRASES = {
    "mit": "@mit license",
    "apache": "@apache license",
    "gpl": "@general public license",
}

# Each entry is (label, published versions, *name patterns).
_LICENSE_NAMES = (
    ("gpl", "1.0 2.0 3.0", "(gnu )?@general public licen[cs]e( gpl)?", "(gnu )?@gpl"),
    (
        "lgpl",
        "2.0 2.1 3.0",
        "(gnu )?@lesser (general public licen[cs]e|gpl)",
        "(gnu )?@lgpl",
    ),
    ("lgpl", "2.0", "(gnu )?library @general public licen[cs]e"),
    (
        "agpl",
        "1.0 3.0",
        "(gnu )?@affero (general public licen[cs]e|gpl)",
        "(gnu )?@agpl",
    ),
    ("gfdl", "1.1 1.2 1.3", "@gnu (free documentation licen[cs]e|fdl)", "@gfdl"),
    ("apache", "1.0 1.1 2.0", "@apache (software |public )?licen[cs]e"),
    (
        "apache-2.0",
        "",
        "@apache (version |v)?2 0( licen[cs]e)?",
        "@apache (v2|2) licen[cs]e",
    ),
    ("mit", "", "@mit (style |expat )?licen[cs]ed?", "@expat licen[cs]e"),
    ("mit", "", "(licence|licencia|licenza) @mit", "der @mit lizenz"),
    ("mit-0", "", "@mit (0|no attribution)( licen[cs]e)?"),
    ("bsd", "", "@bsd (style |like )?licen[cs]ed?"),
    (
        "0bsd",
        "",
        "@0bsd",
        "zero clause @bsd( licen[cs]e)?",
        "@bsd zero clause( licen[cs]e)?",
    ),
    ("bsd-2-clause", "", "@bsd (2|two) clause( simplified)?( licen[cs]e)?"),
    ("bsd-2-clause", "", "(2 clause|two clause|simplified) @bsd( licen[cs]e)?"),
    ("bsd-2-clause", "", "@freebsd licen[cs]e"),
    ("bsd-3-clause", "", "@bsd (3|three) clause( new or revised)?( licen[cs]e)?"),
    (
        "bsd-3-clause",
        "",
        "(3 clause|three clause|new|modified|revised) @bsd licen[cs]e",
    ),
    (
        "bsd-3-clause-clear",
        "",
        "@bsd 3 clause clear( licen[cs]e)?",
        "clear @bsd licen[cs]e",
    ),
    ("bsd-4-clause", "", "@bsd (4|four) clause", "(4 clause|original) @bsd licen[cs]e"),
    ("isc", "", "@isc licen[cs]e"),
    ("x11", "", "(mit )?@x11 licen[cs]e"),
    ("zlib", "", "@zlib (libpng )?licen[cs]e"),
    ("mpl", "1.0 1.1 2.0", "@mozilla public licen[cs]e( mpl)?"),
    ("mpl-1.1", "", "@mpl (version |v)?1 1"),
    ("mpl-2.0", "", "@mpl (version |v)?2( 0)?", "@mplv2"),
    ("npl", "1.0 1.1", "@netscape public licen[cs]e"),
    ("epl", "1.0 2.0", "@eclipse public licen[cs]e( epl)?"),
    ("epl-1.0", "", "@epl v?1 0"),
    ("epl-2.0", "", "@epl v?2 0"),
    ("edl", "1.0", "@eclipse distribution licen[cs]e"),
    ("cpl", "1.0", "common public @(license|licence)"),
    ("cpal", "1.0", "common public @attribution licen[cs]e"),
    ("ipl", "1.0", "@ibm public licen[cs]e"),
    (
        "cddl",
        "1.0 1.1",
        "common development and distribution @(license|licence)",
        "@cddl",
    ),
    ("eupl", "1.0 1.1 1.2", "european union public @(license|licence)", "@eupl"),
    (
        "cecill",
        "1.1 2.0 2.1",
        "@cecill( free software licen[cs]e agreement| licen[cs]e)?",
    ),
    ("cecill-b", "", "@cecill b"),
    ("cecill-c", "", "@cecill c"),
    ("artistic", "1.0 2.0", "(perl|clarified) @artistic licen[cs]e"),
    ("artistic-2.0", "", "@artistic (licen[cs]e )?(version |v)?2 0"),
    ("bsl", "1.0", "@boost software licen[cs]e"),
    ("afl", "2.0 2.1 3.0", "@academic free licen[cs]e"),
    ("osl", "2.0 2.1 3.0", "open software @(license|licence)"),
    ("ecl", "1.0 2.0", "@educational community licen[cs]e"),
    ("apsl", "1.2 2.0", "@apple public source licen[cs]e"),
    ("ms-pl", "", "@microsoft public licen[cs]e( ms pl)?"),
    ("ms-rl", "", "@microsoft reciprocal licen[cs]e( ms rl)?"),
    ("psf", "2.0", "@python software foundation licen[cs]e", "@psf licen[cs]e"),
    ("php", "3.0 3.01", "@php licen[cs]e"),
    ("postgresql", "", "@postgresql licen[cs]e"),
    ("openssl", "", "@openssl licen[cs]e"),
    ("oldap", "2.8", "@openldap public licen[cs]e"),
    ("ncsa", "", "(university of illinois )?@ncsa open source licen[cs]e"),
    ("upl", "1.0", "universal @permissive licen[cs]e( upl)?"),
    ("zpl", "2.0 2.1", "@zope public licen[cs]e"),
    ("lppl", "1.2 1.3c", "@latex project public licen[cs]e", "@lppl"),
    ("ofl", "1.0 1.1", "(sil )?open @font licen[cs]e"),
    ("w3c", "", "@w3c (software|document)( and document)?( notice and)? licen[cs]e"),
    ("unicode", "3.0", "@unicode (data files and software )?licen[cs]e"),
    ("mulanpsl", "1.0 2.0", "@mulan (psl|permissive software licen[cs]e)", "@mulanpsl"),
    ("blueoak", "1.0.0", "blue @oak model licen[cs]e"),
    ("unlicense", "", "the @unlicense"),
    ("wtfpl", "", "@wtfpl"),
    ("beerware", "", "@beerware( licen[cs]e)?", "beer @ware licen[cs]e"),
    ("hippocratic", "2.1 3.0", "@hippocratic licen[cs]e"),
    ("sspl", "1.0", "server side public @(license|licence)", "@sspl"),
    ("busl", "1.1", "business source @(license|licence)", "@busl"),
    ("elastic", "2.0", "@elastic licen[cs]e"),
    ("commons-clause", "", "@commons clause( licen[cs]e condition)?"),
    ("polyform-noncommercial", "1.0.0", "@polyform non ?commercial( licen[cs]e)?"),
    (
        "openrail",
        "",
        "(creativeml |bigscience )?@openrail( m)?",
        "open @rail m licen[cs]e",
    ),
    ("odbl", "1.0", "(open data commons )?open @database licen[cs]e( odbl)?", "@odbl"),
    ("odc-by", "1.0", "open data @commons attribution licen[cs]e", "@odc by"),
    ("pddl", "1.0", "(open data commons )?public domain @dedication (and )?licen[cs]e"),
    (
        "cdla-permissive",
        "1.0 2.0",
        "(cdla|community data licen[cs]e agreement) @permissive",
    ),
    ("cdla-sharing", "1.0", "(cdla|community data licen[cs]e agreement) @sharing"),
    ("ogl-uk", "1.0 2.0 3.0", "open government @(license|licence)"),
    ("ogl-canada", "2.0", "open government @(license|licence) canada"),
    ("etalab", "2.0", "licence @ouverte( open licence)?"),
    ("dl-de-by", "2.0", "@datenlizenz deutschland namensnennung"),
    ("lal", "1.2 1.3", "licence art @libre", "free art @(license|licence)"),
    (
        "gpl",
        "2.0 3.0",
        "licence @publique générale( gnu)?",
        "licencia @pública general( de gnu)?",
    ),
    ("cc0", "1.0", "(creative commons )?@cc0", "creative @commons zero"),
    ("cc-pdm", "1.0", "public @domain mark"),
    (
        "cc",
        "",
        "creative @commons (licen[cs]e|lizenz)",
        "(licence|licencia) creative @commons",
    ),
)

# Maps abbreviated Creative Commons conditions to their long-form suffix patterns.
_CC_CONDITIONS = {
    "by": "",
    "by sa": " share ?alike",
    "by nd": " no ?deriv(s|atives|ative works)",
    "by nc": " non ?commercial",
    "by nc sa": " non ?commercial share ?alike",
    "by nc nd": " non ?commercial no ?deriv(s|atives|ative works)",
}
_CC_VERSIONS = "1.0 2.0 2.5 3.0 4.0"

# Identifiers matched only in an SPDX tag, since elsewhere they are ordinary words or abbreviations.
_SPDX_ONLY_IDS = "mit isc zlib x11 unlicense bsl-1.0 ms-pl ms-rl ofl-1.1 psf-2.0 afl-3.0 osl-3.0 upl-1.0"

# Sentences from the license texts and their recommended file headers.
_LICENSE_TEXTS = (
    (
        "mit",
        "permission is @hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "permission notice shall be included in all copies or substantial @portions",
    ),
    ("mit", "merge publish distribute @sublicense and or sell copies of the software"),
    ("x11", "name of the x @consortium shall not be used in advertising"),
    (
        "isc",
        "distribute this software for any purpose with or without fee is @hereby granted",
    ),
    (
        "hpnd",
        "software and its documentation for any purpose and without fee is @hereby granted",
    ),
    (
        "bsd",
        "@redistribution and use in source and binary forms with or without modification",
    ),
    ("bsd", "@redistributions of source code must retain the above copyright notice"),
    (
        "bsd",
        "@redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "bsd-3-clause",
        "neither the name of ~ nor the names of ~ may be used to @endorse",
    ),
    (
        "bsd-3-clause",
        "name of the author may not be used to @endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "all advertising materials @mentioning features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "no express or implied licenses to any party s @patent rights",
    ),
    ("apache-2.0", "terms and conditions for use @reproduction and distribution"),
    (
        "apache-2.0",
        "licensed to the @apache software foundation( asf)? under one or more",
    ),
    ("apache-2.0", "on an as is basis without @warranties or conditions of any kind"),
    ("apache-1.1", "includes software developed by the @apache software foundation"),
    ("gpl", "you should have received a copy of the @gnu general public licen[cs]e"),
    ("gpl-2.0", "licenses for most software are designed to take away your @freedom"),
    ("gpl-3.0", "gnu general public license is a free @copyleft license for software"),
    ("lgpl", "received a copy of the @gnu (lesser|library) general public licen[cs]e"),
    ("lgpl-2.1", "this is the first released version of the @lesser gpl"),
    (
        "lgpl-3.0",
        "@incorporates the terms and conditions of version 3 of the gnu ~ license",
    ),
    ("agpl", "received a copy of the gnu @affero general public licen[cs]e"),
    (
        "agpl-3.0",
        "ensure @cooperation with the community in the case of network server software",
    ),
    ("gfdl", "with no @invariant sections( with)? no front cover texts"),
    (
        "classpath-exception-2.0",
        "permission to link this library with independent @modules",
    ),
    ("gcc-exception-3.1", "@gcc runtime library exception"),
    ("llvm-exception", "@llvm exceptions?"),
    (
        "mpl-1.1",
        "contents of this file are subject to the @mozilla public license version 1 1",
    ),
    ("mpl-2.0", "if a copy of the @mpl was not distributed with this file"),
    ("mpl-2.0", "this source code form is @incompatible with secondary licenses"),
    (
        "epl",
        "@accompanying materials are made available under the terms of the eclipse",
    ),
    ("cddl", "include this @cddl header in each file"),
    ("eupl", "approved by the european commission subsequent versions of the @eupl"),
    (
        "cecill",
        "under french law and @abiding by the rules of distribution of free software",
    ),
    (
        "artistic",
        "under the same terms as (the )?@perl( 5)?( programming language system)? itself",
    ),
    (
        "artistic",
        "maintains some (semblance of )?@artistic control over the development",
    ),
    (
        "bsl-1.0",
        "@hereby granted free of charge to any person or organization obtaining a copy",
    ),
    ("zlib", "the origin of this software must not be @misrepresented"),
    ("zlib", "altered source versions must be @plainly marked as such"),
    ("unlicense", "free and @unencumbered software released into the public domain"),
    ("beerware", "you think this stuff is worth it you can buy me a @beer in return"),
    ("json", "the software shall be used for good not @evil"),
    ("blessing", "in place of a legal notice here is a @blessing"),
    ("openssl", "includes software developed by the @openssl project"),
    ("postgresql", "without fee and without a written agreement is @hereby granted"),
    ("psf", "license agreement is between the @python software foundation"),
    ("ms-pl", "this license @governs use of the accompanying software"),
    (
        "ofl",
        "permission is @hereby granted free of charge to any person ~ of the font software",
    ),
    ("ofl", "with reserved @font names?"),
    (
        "unicode",
        "permission is @hereby granted free of charge to any person ~ data files",
    ),
    ("lppl", "this work has the @lppl maintenance status"),
    (
        "fsfap",
        "are permitted in any medium without @royalty provided the copyright notice",
    ),
    ("fsful", "gives @unlimited permission to copy( and or)? distribute"),
    (
        "upl-1.0",
        "condition set forth below permission is @hereby granted to any person",
    ),
    (
        "sspl-1.0",
        "make the @functionality of the program or a modified version available",
    ),
    (
        "elastic-2.0",
        "provide the software to third parties as a @hosted or managed service",
    ),
    ("busl-1.1", "effective on the change date or the fourth @anniversary"),
    ("cc0", "has @waived all copyright and related or neighbou?ring rights"),
    ("cc", "creative @commons( corporation)?( creative commons)? is not a law firm"),
    ("cc-by", "permits @unrestricted use distribution and reproduction in any medium"),
    (
        "cc-by-nc",
        "permits( unrestricted)? non ?commercial use distribution and @reproduction",
    ),
)

_LICENSE_URLS = (
    ("apache-2.0", "@apache org licenses license 2 0"),
    ("mit", "@opensource org licenses? mit( license)?"),
    ("isc", "@opensource org licenses? isc"),
    ("bsd-2-clause", "@opensource org licenses? bsd (2 clause|license)"),
    ("bsd-3-clause", "@opensource org licenses? bsd 3 clause"),
    ("gpl", "@gnu org (licenses|copyleft) gpl"),
    ("gpl-2.0", "@gnu org licenses (old licenses )?gpl 2 0"),
    ("gpl-3.0", "@gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "@gnu org licenses (old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "@gnu org licenses lgpl 3 0"),
    ("agpl-3.0", "@gnu org licenses agpl( 3 0)?"),
    ("gfdl", "@gnu org (licenses|copyleft) fdl"),
    ("mpl-2.0", "@mozilla org (en us )?mpl 2 0"),
    ("epl-1.0", "@eclipse org legal epl v10"),
    ("epl-2.0", "@eclipse org legal epl (2 0|v20)"),
    ("bsl-1.0", "@boost org license 1 0"),
    ("ofl", "scripts @sil org ofl"),
    ("unlicense", "@unlicense org"),
    ("odbl", "@opendatacommons org licenses odbl"),
    ("odc-by", "@opendatacommons org licenses by"),
    ("pddl", "@opendatacommons org licenses pddl"),
    ("cc0-1.0", "@creativecommons org publicdomain zero 1 0"),
    ("cc-pdm-1.0", "@creativecommons org publicdomain mark 1 0"),
)

# Statements about reuse rights that do not name a license.
_HINTS = (
    ("all-rights-reserved", "all rights (are )?@reserved"),
    ("all-rights-reserved", "alle rechte @vorbehalten"),
    ("all-rights-reserved", "tous @droits r(é|É|e)serv(é|É|e)s"),
    ("all-rights-reserved", "todos (los derechos|os direitos) @reservados"),
    ("all-rights-reserved", "tutti i diritti (sono )?@riservati"),
    ("all-rights-reserved", "alle rechten @voorbehouden"),
    ("some-rights-reserved", "some rights @reserved"),
    ("proprietary", "@proprietary and confidential"),
    ("proprietary", "confidential and @proprietary"),
    ("proprietary", "@(unauthorized|unauthorised) (copying|reproduction) ~ prohibited"),
    ("proprietary", "no part of this ~ may be @reproduced"),
    ("proprietary", "may not be published broadcast @rewritten or redistributed"),
    ("proprietary", "end user licen[cs]e @agreement"),
    ("proprietary", "is @(licensed|licenced) not sold"),
    ("non-commercial", "for (personal (and )?)?non @commercial (use|purposes) only"),
    ("non-commercial", "for (personal (and )?)?@noncommercial (use|purposes) only"),
    ("non-commercial", "not for @commercial use"),
    (
        "no-text-mining",
        "text and data @mining ~ (is|are) (not permitted|prohibited|reserved)",
    ),
    (
        "no-text-mining",
        "not be used (to|for) @(train|training) ~ (ai|machine learning) models?",
    ),
    ("public-domain", "(released|placed|dedicated) (in|into|to) the public @domain"),
    ("public-domain", "this (work|file|code|software|text) is in the public @domain"),
)

_GRANT_CLAUSE = (
    "(licen[cs]ed|released|distributed|published|available|provided|modify it) under"
)
_ARTICLE = "( the terms( and conditions)? of)?( the| an?)?"
_OR_LATER = "( of the licen[cs]e)? or( at your option)?( any)? (later|newer)( version)?"
_PUBLISHER = "( as published by the free software foundation)?( either)?"
_GNU_LICENSES = ("gpl", "lgpl", "agpl", "gfdl")
_SPDX_TAG = "spdx licen[cs]e identifier"


def _expand_versions(
    label: str, versions: str, base_pattern: str
) -> Iterator[tuple[str, str]]:
    """Yield ``(label, pattern)`` for the unversioned pattern and each versioned variant."""
    yield label, base_pattern
    for version in versions.split():
        version_pattern = version.replace(".", " ")
        version_pattern = (
            f"{version_pattern.removesuffix(' 0')}( 0)?"
            if version_pattern.endswith(" 0")
            else version_pattern
        )
        publisher = _PUBLISHER if label in _GNU_LICENSES else ""
        full_pattern = (
            f"{base_pattern}{publisher} (version |versión |v ?)?{version_pattern}"
        )
        yield f"{label}-{version}", full_pattern
        if label in _GNU_LICENSES:
            yield f"{label}-{version}-or-later", full_pattern + _OR_LATER


def _iter_name_patterns() -> Iterator[tuple[str, str]]:
    for label, versions, *name_patterns in _LICENSE_NAMES:
        for name_pattern in name_patterns:
            yield from _expand_versions(label, versions, name_pattern)
    for family, version in (
        ("gpl", 2),
        ("gpl", 3),
        ("lgpl", 2),
        ("lgpl", 3),
        ("agpl", 3),
    ):
        yield f"{family}-{version}.0", f"(gnu )?@({family}v{version}|{family}{version})"
    yield "lgpl-2.1", "(gnu )?@(lgplv2|lgpl2) 1"
    for abbreviation, long_form in _CC_CONDITIONS.items():
        for name_pattern in (
            f"@cc {abbreviation}",
            f"creative @commons attribution{long_form}",
        ):
            yield from _expand_versions(
                _cc_label(abbreviation), _CC_VERSIONS, name_pattern
            )


def _cc_label(conditions: str) -> str:
    return f"cc-{conditions.replace(' ', '-')}"


def _iter_signatures() -> Iterator[Signature]:
    for label, name_pattern in _iter_name_patterns():
        yield Signature(
            None,
            EvidenceKind.DENIAL,
            f"(not|never|no longer) {_GRANT_CLAUSE}{_ARTICLE} {name_pattern}",
        )
        yield Signature(label, EvidenceKind.TAG, f"{_SPDX_TAG} {name_pattern}")
        yield Signature(
            label, EvidenceKind.NOTICE, f"{_GRANT_CLAUSE}{_ARTICLE} {name_pattern}"
        )
        yield Signature(label, EvidenceKind.NAME, name_pattern)
    for label in _SPDX_ONLY_IDS.split():
        yield Signature(
            label,
            EvidenceKind.TAG,
            f"@{_SPDX_TAG} {label.replace('-', ' ').replace('.', ' ')}",
        )
    for abbreviation in _CC_CONDITIONS:
        base_url_pattern = f"@creativecommons org licenses {abbreviation}"
        for label, url_pattern in _expand_versions(
            _cc_label(abbreviation), _CC_VERSIONS, base_url_pattern
        ):
            yield Signature(label, EvidenceKind.LINK, url_pattern)
    for kind, patterns in (
        (EvidenceKind.TEXT, _LICENSE_TEXTS),
        (EvidenceKind.LINK, _LICENSE_URLS),
        (EvidenceKind.PHRASE, _PHRASES.items()),
        (EvidenceKind.HINT, _HINTS),
    ):
        yield from (Signature(label, kind, pattern) for label, pattern in patterns)


SIGNATURES = tuple(
    sorted(
        _iter_signatures(),
        key=lambda signature: list(EvidenceKind).index(signature.kind),
    )
)
