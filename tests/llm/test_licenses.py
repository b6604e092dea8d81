"""Tests for licence matching against a dense TF-IDF reference, and licence inheritance in a synthetic file tree."""

import math
import re
from collections import Counter
from textwrap import fill

import pyarrow as pa
import pytest

from ridecast.llm.license_index import TemplateIndex
from ridecast.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from ridecast.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.support import generate_text, table
from tests.support import collect_sorted_tuples

FILES_SCHEMA = "doc_id bigint, repository string, path string, text string"


def terms(text):
    words = re.findall("[a-z0-9]+", text.lower())
    return Counter([*words, *zip(words, words[1:])])


def test_sparse_cosine_similarity_matches_dense_reference():
    doc_freqs = Counter(
        term for texts in TEMPLATES.values() for term in set().union(*map(terms, texts))
    )
    idf = {term: 1 + math.log(len(TEMPLATES) / n) for term, n in doc_freqs.items()}

    def build_tfidf_vector(text):
        weights = {
            term: (1 + math.log(n)) * idf.get(term, 1)
            for term, n in terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    line = "This tool, this very tool, is licensed under the GNU General Public License, version 2."
    vectors = [
        build_tfidf_vector(text) for texts in TEMPLATES.values() for text in texts
    ]
    expected = [
        sum(
            weight * vector.get(term, 0)
            for term, weight in build_tfidf_vector(line).items()
        )
        for vector in vectors
    ]
    _, templates, similarities = TemplateIndex(TEMPLATES).matches(pa.array([line]), 0.2)
    assert dict(zip(templates, similarities)) == pytest.approx(
        {n: value for n, value in enumerate(expected) if value >= 0.2}
    )


def test_detects_every_template_as_a_rewrapped_header_comment():
    index = TemplateIndex(TEMPLATES)
    for name, texts in TEMPLATES.items():
        for text in texts:
            header = fill(text, 70, initial_indent="// ", subsequent_indent="// ")
            _, templates, similarities = index.matches(
                pa.array([f"{header}\n{generate_text(0, 500)}"]), 0.75
            )
            assert index.licenses[templates[similarities.argmax()]] == name


@pytest.mark.parametrize("name", ["MIT", "BSD-2-Clause", "BSD-3-Clause"])
@pytest.mark.parametrize(
    "frame", ["/*\n{}\n*/", "/* {} */", '"""{}"""', "Copyright Example Transit\n\n{}"]
)
@pytest.mark.parametrize("line_break", ["\n", "\n\n"])
def test_detects_header_with_blank_lines_before_or_after_long_body(
    name, frame, line_break
):
    index = TemplateIndex(TEMPLATES)
    header = frame.format(TEMPLATES[name][0].replace("\n", line_break))
    body = "\n\n".join(generate_text(n, 50) for n in range(100))
    for text in (f"{header}\n\n{body}", f"{body}\n\n{header}"):
        _, templates, similarities = index.matches(pa.array([text]), 0.75)
        assert index.licenses[
            templates[similarities.argmax()]
        ] == name and similarities.max() == pytest.approx(1)


def test_files_inherit_from_nearest_license_file(spark):
    copyright_notice = (
        "Copyright (c) 2024 Example Transit Cooperative\nAll rights reserved.\n\n"
    )
    cases = [
        (
            "r",
            "LICENSE",
            copyright_notice + TEMPLATES["BSD-3-Clause"][0],
            "BSD-3-Clause",
            0,
        ),
        ("r", "./src//deep/a.py", generate_text(1, 50), "BSD-3-Clause", 0),
        (
            "r",
            "lib/COPYING.txt",
            TEMPLATES["GPL-2.0"][1] + "\n\n" + generate_text(2, 3000),
            "GPL-2.0",
            2,
        ),
        ("r", "lib/LICENSE-MIT", copyright_notice + TEMPLATES["MIT"][0], "MIT", 3),
        ("r", "lib\\x\\b.c", None, "GPL-2.0", 2),
        (
            "r",
            "lib/c.c",
            generate_text(3, 60_000) + "\n# SPDX-License-Identifier: ISC",
            "ISC",
            5,
        ),
        ("r", "library/license.py", "", "BSD-3-Clause", 0),
        ("r", "own/Licence.md", "Ask us first.", UNRECOGNISED, 7),
        ("r", "own/d.txt", "We need a license for the bus.", UNRECOGNISED, 7),
        ("r", None, "no path", None, None),
        ("other", "src/a.py", "no licence", None, None),
        (None, "src/a.py", "All rights reserved.", RIGHTS_RESERVED, 11),
    ]
    rows = [(n, *case[:3]) for n, case in enumerate(cases)]
    result = scan_licenses(
        table(spark, FILES_SCHEMA, [*rows, rows[0], (None, "other", "LICENSE", "")])
    )
    expected = [
        (n, name, declared_in, None if declared_in is None else declared_in != n)
        for n, (*_, name, declared_in) in enumerate(cases)
    ]
    assert (
        collect_sorted_tuples(result, "doc_id", "license", "declared_in", "inherited")
        == expected
    )


def test_lists_all_declared_licenses_without_false_positives(spark):
    apache = TEMPLATES["Apache-2.0"][2]
    gpl = TEMPLATES["GPL-3.0"][2]
    cases = [
        (
            f"{apache}\n{generate_text(0, 200)}\nLicensed under CC BY-NC 4.0.\n{apache}",
            ["Apache-2.0", "CC-BY-NC-4.0"],
        ),
        ("inherits both", ["Apache-2.0", "CC-BY-NC-4.0"]),
        (f"{gpl}\n{apache}", ["Apache-2.0", "GPL-3.0"]),
        (f"{gpl}\n{TEMPLATES['GPL-2.0'][2]}", ["GPL-2.0", "GPL-3.0"]),
        (
            f"{TEMPLATES['MIT'][0]}\n\n{TEMPLATES['BSD-3-Clause'][0]}\n\n{generate_text(1, 3000)}",
            ["BSD-3-Clause", "MIT"],
        ),
        *[
            (f"{text}\n\n{generate_text(2, 100)}", [name])
            for name, texts in TEMPLATES.items()
            for text in texts
        ],
    ]
    rows = [
        (n, "r", f"{n}.txt" if n else "LICENSE", text)
        for n, (text, _) in enumerate(cases)
    ]
    result = scan_licenses(table(spark, FILES_SCHEMA, rows)).orderBy("doc_id").collect()
    assert [(row.license, row.licenses) for row in result] == [
        (names[0], names) for _, names in cases
    ]


@pytest.mark.parametrize("rows", [[], [(1, "r", "", None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_sorted_tuples(
        scan_licenses(table(spark, FILES_SCHEMA, rows)), "license"
    ) == [(None,)] * len(rows)
