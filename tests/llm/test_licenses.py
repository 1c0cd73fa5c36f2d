"""Test license matching on synthetic files, and inheritance against a parent directory traversal."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import format_string

from rowsieve.llm.license_templates import TEMPLATES
from rowsieve.llm.licenses import LicenseMatcher, scan_licenses
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_document_rows,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

MATCHER = LicenseMatcher()
FILES_SCHEMA = "doc_id long, path string, text string"
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}
MIT, APACHE, *_ = NOTICES


def names(*texts):
    return [
        match and match["license"]
        for match in MATCHER.match_all(pa.array(texts)).to_pylist()
    ]


def test_detects_every_template_in_comment_within_long_text():
    filler = generate_text(random.Random(17), 3000)
    comments = ("/* " + t.text.upper().replace(" ", "\n * ") + " */" for t in TEMPLATES)
    assert names(*(f"{filler}\n{c}\n{filler}" for c in comments)) == [
        t.license for t in TEMPLATES
    ]


def test_edited_license_takes_precedence_over_all_rights_reserved():
    license_text = max(
        (t.text for t in TEMPLATES if t.license == "BSD-3-Clause"), key=len
    )
    edited = license_text.replace(
        "the copyright holder nor", "Example Corp. nor"
    ).replace("1. ", "* ")
    name, cosine = MATCHER.match(f"Copyright 2020. All rights reserved.\n{edited}")
    assert name == "BSD-3-Clause" and 0.9 < cosine < 1


def test_similar_wording_does_not_match_a_license():
    texts = [
        "Das ist mit Lizenz",
        "the Foo License",
        "GNU General Store",
        "all rights and duties",
        "",
    ]
    assert names(*texts, "under the MIT licence") == [None] * len(texts) + ["MIT"]


def test_detects_notices_in_stored_documents(medium):
    texts = [text for _, text in read_document_rows(medium)]
    for text, name in zip(texts, names(*texts)):
        assert name in (
            [expected for notice, expected in NOTICES.items() if notice in text]
            or [name]
        )
        assert name is None or any(
            keyword in text for keyword in ("License", "CC BY", "rights reserved")
        )


def test_resolves_own_and_inherited_licenses(spark):
    cases = [
        ("LICENSE", MIT, "MIT", "own", "LICENSE"),
        ("a/b/c.py", None, "MIT", "inherited", "LICENSE"),
        ("a/own.py", APACHE, "Apache-2.0", "own", "a/own.py"),
        ("lib/COPYING.txt", APACHE, "Apache-2.0", "own", "lib/COPYING.txt"),
        ("lib/LICENSE-MIT", MIT, "MIT", "own", "lib/LICENSE-MIT"),
        ("/lib//deep/x.py", "", "Apache-2.0", "inherited", "lib/COPYING.txt"),
        ("library/license.py", "code", "MIT", "inherited", "LICENSE"),
        ("closed/LICENSE", "Ask us first.", "NOASSERTION", "own", "closed/LICENSE"),
        ("closed/x.py", "code", "NOASSERTION", "inherited", "closed/LICENSE"),
        ("", "code", "MIT", "inherited", "LICENSE"),
        (None, "code", None, "none", None),
        (None, MIT, "MIT", "own", None),
    ]
    scanned_df = scan_licenses(
        make_df(spark, FILES_SCHEMA, [(n, *case[:2]) for n, case in enumerate(cases)])
    )
    actual = collect_sorted_rows(
        scanned_df, "doc_id", "license", "origin", "license_path"
    )
    assert actual == [(n, *case[2:]) for n, case in enumerate(cases)]


def test_inheritance_matches_parent_traversal_with_skewed_directory(spark):
    rng = random.Random(18)
    folders = [tuple(rng.choices("abc", k=rng.randint(1, 6))) for _ in range(6000)]
    folders += [("a", "b")] * 3000
    notice_by_folder = {
        folder: rng.choice([*NOTICES]) for folder in rng.sample(sorted({*folders}), 150)
    }
    files = [
        (n, "/".join((*folder, f"{n}.txt")), "code") for n, folder in enumerate(folders)
    ]
    files += [
        (-1, "/".join((*folder, "LICENSE")), text)
        for folder, text in notice_by_folder.items()
    ]

    def find_nearest_license(folder):
        while folder and folder not in notice_by_folder:
            folder = folder[:-1]
        return NOTICES.get(notice_by_folder.get(folder))

    scanned_df = scan_licenses(make_df(spark, FILES_SCHEMA, files)).filter(
        "doc_id >= 0"
    )
    assert collect_sorted_rows(scanned_df, "doc_id", "license") == [
        *enumerate(map(find_nearest_license, folders))
    ]


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_returns_one_result_per_input_row(spark, rows):
    files_df = documents(spark, rows).withColumn(
        "path", format_string("src/%d", "doc_id")
    )
    assert_same_rows(
        collect_sorted_rows(scan_licenses(files_df), "doc_id", "origin"),
        [(n, "none") for n, _ in rows],
    )
