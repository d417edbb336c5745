import math
import re
import textwrap
from collections import Counter

import pytest

from tallyloom.llm.license_templates import STANDARD_TEXTS, TEMPLATES
from tallyloom.llm.licenses import scan_licenses
from tests.llm.plain import EDGE_CASE_TEXTS
from tests.support import rows

FILES_SCHEMA = "path string, text string"


def brute_force_cosine(passage: str, license_text: str) -> float:
    def count_terms(text):
        return Counter(re.findall("[a-z0-9\x80-\U0010ffff]+", text.lower()))

    doc_freq = Counter(
        term for _, template in TEMPLATES for term in count_terms(template)
    )

    def compute_tfidf(text):
        idf = {
            term: 1 + math.log((1 + len(TEMPLATES)) / (1 + doc_freq[term]))
            for term in count_terms(text)
        }
        return {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }

    left = compute_tfidf(passage)
    right = compute_tfidf(license_text)
    dot = sum(left[term] * right.get(term, 0) for term in left)
    return dot / math.hypot(*left.values()) / math.hypot(*right.values())


def test_detects_comment_headers_and_matches_brute_force_cosine(table):
    # The copyright holder and source code are synthetic.
    headers = {
        license_id: textwrap.indent(
            f"Copyright 2020 Ann Example\nAll rights reserved.\n{textwrap.fill(text)}",
            "# ",
        )
        for license_id, text in STANDARD_TEXTS.items()
        if len(text) > 100
    }
    code = "x = 1\n" * 20_000
    files_df = table(
        FILES_SCHEMA,
        *(
            (name, f"import os\n\n{header}\n\n{code}")
            for name, header in headers.items()
        ),
    )
    assert rows(scan_licenses(files_df)) == [
        (
            name,
            name,
            pytest.approx(brute_force_cosine(header, STANDARD_TEXTS[name])),
            None,
        )
        for name, header in sorted(headers.items())
    ]


def test_detects_trailing_notices_without_false_positives(table, sample_texts):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "LicenseRef-Proprietary",
        "// SPDX-License-Identifier: BSD-2-Clause": "BSD-2-Clause",
        "The code is distributed under the Mozilla Public License 2.0": "MPL-2.0",
        "Licensed under the Frobnitz License.": None,
        "Mit.": None,
    }
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts.values(),
        *(f"{'Some prose. ' * 60_000}\n{notice}" for notice in notices),
    ]
    result_df = scan_licenses(
        table(
            FILES_SCHEMA, *((f"{index:04}", text) for index, text in enumerate(texts))
        )
    )
    assert [row[1] for row in rows(result_df)] == [
        notices.get((text or "").split("\n")[-1]) for text in texts
    ]


def test_first_declared_license_takes_precedence(table):
    # The copyright holder and project are synthetic.
    owner = "Copyright 2020 Ann Example\nAll rights reserved."
    about = "This file is part of Frobnitz, a toolkit for sorting pebbles by colour, weight, smoothness and origin."
    bundled = f"Bundled code:\n\n{STANDARD_TEXTS['MIT']}\n\n{STANDARD_TEXTS['GPL-3.0']}"
    apache = "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n\nTERMS AND CONDITIONS"
    lgpl = "GNU Lesser General Public License"
    bsd_clauses = re.sub(
        r" (?=\d\. |THIS SOFTWARE IS)", "\n\n", STANDARD_TEXTS["BSD-3-Clause"]
    )
    comment = "\n\n".join(
        [about, owner, about[::-1], textwrap.fill(STANDARD_TEXTS["MPL-2.0"], 40)]
    )
    cases = [
        (apache, "Apache-2.0"),
        (f"{apache}\n\n{bundled}", "Apache-2.0"),
        (f"{owner}\n\n{bsd_clauses}\n\n{bundled}", "BSD-3-Clause"),
        (f"MOZILLA PUBLIC LICENSE\nVersion 1.1\n\n{owner}", "MPL-1.1"),
        (
            f"{lgpl.upper()}\nVersion 2.1, February 1999\n\n{about}\n\nSee the {lgpl} 2.1 of February",
            "LGPL-2.1",
        ),
        (re.sub("(?m)^", "# ", comment) + "\nimport os", "MPL-2.0"),
        (f"{owner}\n\n{about}", "LicenseRef-Proprietary"),
    ]
    result_df = scan_licenses(
        table(
            FILES_SCHEMA, *((str(index), text) for index, (text, _) in enumerate(cases))
        )
    )
    assert [row[1] for row in rows(result_df)] == [
        license_id for _, license_id in cases
    ]


def test_files_inherit_from_nearest_directory_with_license_file(table, salting):
    mit, apache, gpl = (
        STANDARD_TEXTS[name] for name in ("MIT", "Apache-2.0", "GPL-3.0")
    )
    cases = [
        ("LICENSE", mit, "MIT", None),
        ("readme", "hello", "MIT", "LICENSE"),
        ("a/COPYING.txt", gpl, "GPL-3.0", None),
        ("/a//b/./c/deep.c", None, "GPL-3.0", "a/COPYING.txt"),
        ("a/b/license.py", apache, "Apache-2.0", None),
        ("ab/near.c", "", "MIT", "LICENSE"),
        ("ab/near.c", "", "MIT", "LICENSE"),
        ("a/dual/LICENSE-MIT", mit, "MIT", None),
        ("a/dual/LICENSE-APACHE-2.0.md", apache, "Apache-2.0", None),
        ("a/dual/src/lib.rs", "", "Apache-2.0 AND MIT", "a/dual/LICENSE-APACHE-2.0.md"),
        ("a/vendor/Licence", "Ask us first.", "NOASSERTION", None),
        ("a/vendor/blob.c", "", "NOASSERTION", "a/vendor/Licence"),
        (None, "hello", None, None),
        (None, gpl, "GPL-3.0", None),
    ]
    files_df = table(
        f"no int, {FILES_SCHEMA}, license int",
        *((index, *row[:2], 0) for index, row in enumerate(cases)),
    )
    actual = rows(
        scan_licenses(files_df, carry=["no", "license"]),
        "no",
        "license",
        "inherited_from",
    )
    assert actual == [(index, *row[2:]) for index, row in enumerate(cases)]


def test_empty_input_returns_no_rows(table):
    assert scan_licenses(table(FILES_SCHEMA)).count() == 0
