from __future__ import annotations

import re
from functools import cache
from random import Random

import pytest

from lotcheck.llm.license_rules import SIGNATURES
from lotcheck.llm.licenses import scan_licenses
from lotcheck.llm.signatures import EvidenceKind, Signature
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    table,
    with_colliding_columns,
)

# Synthetic license notices and their expected labels. None of them applies to this code.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: MIT": ["mit"],
    "# SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    'Licensed under the Apache\n * License, Version 2.0 (the "License")': [
        "apache-2.0"
    ],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "modify it under the terms of the GNU Affero General Public License as published by the Free"
    " Software Foundation, either version 3 of the License, or (at your option) any later"
    " version.": ["agpl-3.0-or-later"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License": [
        "cc-by-nc-sa-3.0"
    ],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa-4.0"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this": [
        "mit"
    ],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font"
    " Software": ["ofl"],
    "Dual: GPLv2, or the MIT licence. ALLE RECHTE VORBEHALTEN": [
        "gpl-2.0",
        "mit",
        "all-rights-reserved",
    ],
    "It is no longer available under the MIT license.": [],
    "Submit licenses to the general public. Er kam mit dem Apache. MÍT license, mit\u212a": [],
}


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(text, signatures):
    """Match every signature at every word position, then resolve overlaps pairwise."""
    words, matches = tokenize(text), []
    for pos in range(len(words)):
        marked = " ".join(["", *words[:pos], "@" + words[pos], *words[pos + 1 :], ""])
        for rule, regex in enumerate(compiled(signatures)):
            if match := regex.search(marked):
                start = marked[: match.start()].count(" ") - 1
                matches.append((start, start + len(match[0].split()), rule))

    def covers(other, m):
        return (
            other[0] <= m[0]
            and m[1] <= other[1]
            and (other[:2] != m[:2] or other[2] < m[2])
        )

    def outranks(other, m):
        return (
            other[0] < m[1] and m[0] < other[1] and (other[2], other[0]) < (m[2], m[0])
        )

    resolved = matches
    for suppresses in (covers, outranks):
        resolved = [
            m for m in resolved if not any(suppresses(other, m) for other in resolved)
        ]
    return sorted(matches), sorted(m for m in resolved if signatures[m[2]].label)


@cache
def compiled(signatures):
    return [re.compile(signature.regex) for signature in signatures]


def assert_equals_brute_force(spark, texts, signatures):
    for row in scan_licenses(table(spark, enumerate(texts)), signatures).collect():
        actual = sorted(m[:3] for m in row.matches), [m[:3] for m in row.licenses]
        assert actual == brute_force(row.text, signatures), row.text
        assert row.score == max(
            (signatures[m.rule].kind.value for m in row.licenses), default=0
        )


def test_assigns_most_specific_label(spark):
    scanned = scan_licenses(table(spark, enumerate(NOTICES)))
    assert dict(scanned.selectExpr("text", "licenses.label").collect()) == NOTICES


def test_keyword_prefilter_has_no_false_negatives(spark):
    rng = Random(4)
    texts = [" ".join(rng.sample(list(NOTICES), 2)) for _ in range(12)]
    assert_equals_brute_force(spark, texts, SIGNATURES)


def test_dense_overlap_resolution_matches_brute_force(spark):
    rng = Random(5)
    patterns = [
        "@a b",
        "b @c( c)?",
        "@c a",
        "(a )?@b",
        "@a b",
        "c @(a|b) ~ d",
        "@d d",
        "d @a a",
    ]
    signatures = tuple(
        Signature(None if n == 2 else f"l{n}", rng.choice(list(EvidenceKind)), pattern)
        for n, pattern in enumerate(patterns)
    )
    texts = [" ".join(rng.choices("aabbccd", k=rng.randint(1, 80))) for _ in range(60)]
    assert_equals_brute_force(spark, texts, signatures)


def test_handles_null_empty_duplicate_and_long_rows(spark):
    long_text = "MIT license; " * 20_000 + "x" * 100_000 + " GPLv3"
    rows = [(1, None), (2, ""), (None, " _-. "), (4, "cc0"), (4, "cc0"), (5, long_text)]
    docs = with_colliding_columns(
        table(spark, rows), "words", "rules", "place", "m", "score"
    )
    result = scan_licenses(docs).collect()
    assert_colliding_columns_preserved(result)
    assert [
        (row.doc_id, row.n_words, len(row.licenses), row.score) for row in result
    ] == [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (None, 0, 0, 0),
        (4, 1, 1, 0.6),
        (4, 1, 1, 0.6),
        (5, 40_002, 20_001, 0.6),
    ]
    assert not scan_licenses(docs.limit(0)).collect()


def test_scan_runs_once_in_jvm_without_shuffle(spark, capsys):
    scanned = scan_licenses(
        spark.range(3).selectExpr("string(id) AS text"), SIGNATURES[:2]
    )
    scanned.filter("score > 0 AND n_words > 1").explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|RDD|Exchange", plan)
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "pattern",
    ["mit", "@a @b", "@a|b", "(@a )?b", "@mits?", "@a .*", "@a( b)+", "@a [a-z ]+"],
)
def test_rejects_signature_incompatible_with_keyword_prefilter(pattern):
    with pytest.raises(ValueError, match="keyword|any number"):
        Signature("label", EvidenceKind.NAME, pattern)
