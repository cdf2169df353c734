from __future__ import annotations

import math
import textwrap
from collections import Counter

import pytest

from oddspend.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from oddspend.llm.licenses import scan_licenses
from tests.comparing import collect_as_dict
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

LICENSE_TEXTS = dict(TEMPLATES)


def scan(spark, files: list[tuple[str | None, str | None]], **options):
    rows = [(doc_id, text, path) for doc_id, (path, text) in enumerate(files)]
    return scan_licenses(
        with_conflicting_columns(documents(spark, rows, "path")), **options
    )


def test_identifies_license_notices_anywhere_in_text(spark):
    comment = textwrap.fill(
        LICENSE_TEXTS["LGPL-2.1"], 60, initial_indent=" * ", subsequent_indent=" * "
    )
    notices = {
        f"{prose(1, 50_000)}\nReleased under the MIT License.": "MIT",
        f"{prose(2)} Licensed under CC BY-NC 4.0. {prose(3)}": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "// SPDX-License-Identifier: Apache-2.0\nint x;": "Apache-2.0",
        f"/* Copyright 2020 Nobody\n *\n{comment}\n */\n\n{prose(4)}": "LGPL-2.1",
        f"All rights reserved.\n\n{textwrap.fill(LICENSE_TEXTS['BSD-3-Clause'])}": "BSD-3-Clause",
        "Copyright 2020 Nobody. All rights reserved.": ALL_RIGHTS_RESERVED,
        "An angler lost their license in the boat, and asked permission to look.": None,
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    scanned_df = scan(spark, [(f"file{i}", text) for i, text in enumerate(notices)])
    assert collect_as_dict(scanned_df, "doc_id", "license") == dict(
        enumerate(notices.values())
    )


def test_detects_notice_with_only_a_license_name(spark):
    notices = {
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Available under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "GPL-2.0": "GPL-2.0",
    }
    files = [(notice, f"{prose(1)}\n{notice}\n{prose(2)}") for notice in notices]
    scanned_df = scan(spark, [("LICENSE", LICENSE_TEXTS["MIT"]), *files]).filter(
        "origin = 'notice'"
    )
    assert collect_as_dict(scanned_df, "path", "license") == notices


@pytest.mark.parametrize("threshold", [0.3, 0.6])
def test_passage_prefilter_does_not_drop_matches(spark, threshold):
    templates = [*TEMPLATES, ("own", "Do as you like, año 2b")]
    template_words = [text.split() for _, text in templates]
    snippets = {
        " ".join(words[start : start + size])
        for words in template_words
        for start in (0, 2, 4)
        for size in (2, 4, 30)
    }
    files = [(f"file{i}", snippet) for i, snippet in enumerate(sorted(snippets))]
    actual_df = scan(spark, files, templates=templates, threshold=threshold)
    expected_df = scan(spark, files, templates=templates, threshold=threshold, cues="")
    assert collect_as_dict(
        actual_df, "path", "license", "similarity"
    ) == collect_as_dict(expected_df, "path", "license", "similarity")


def test_files_inherit_license_from_nearest_ancestor_directory(either_spark):
    files = {
        "a/LICENSE": (
            textwrap.fill(LICENSE_TEXTS["MIT"]),
            ("MIT", "license_file", None),
        ),
        "a/x.py": ("code", ("MIT", "inherited", "a/LICENSE")),
        "/a//./b/c/deep.py": (None, ("MIT", "inherited", "a/LICENSE")),
        "a/b/LICENSE.txt": ("not a known wording", ("MIT", "inherited", "a/LICENSE")),
        "a/b/license.py": (LICENSE_TEXTS["ISC"], ("ISC", "notice", None)),
        "a/vendor/COPYING": (
            LICENSE_TEXTS["GPL-3.0"],
            ("GPL-3.0", "license_file", None),
        ),
        "a/vendor/lib/y.c": ("code", ("GPL-3.0", "inherited", "a/vendor/COPYING")),
        "ab/z.py": ("code", (None, "none", None)),
        "two/LICENSE-MIT": (LICENSE_TEXTS["MIT"], ("MIT", "license_file", None)),
        "two/LICENSE-APACHE": (
            LICENSE_TEXTS["Apache-2.0"],
            ("Apache-2.0", "license_file", None),
        ),
        "two/tied.rs": ("code", ("Apache-2.0", "inherited", "two/LICENSE-APACHE")),
        None: ("code", (None, "none", None)),
    }
    scanned_df = scan(either_spark, [(path, text) for path, (text, _) in files.items()])
    expected = {path: result for path, (_, result) in files.items()}
    assert (
        collect_as_dict(scanned_df, "path", "license", "origin", "inherited_from")
        == expected
    )


def test_root_license_applies_to_duplicate_rows_and_null_ids(spark):
    rows = [(1, LICENSE_TEXTS["MIT"], "LICENSE")] * 2 + [(None, "code", "a/b.py")] * 2
    scanned_rows = scan_licenses(documents(spark, rows, "path")).collect()
    actual = Counter((row.doc_id, row.license, row.similarity) for row in scanned_rows)
    assert actual == {(1, "MIT", 1): 2, (None, "MIT", 1): 2}


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [("one", "free license to use"), ("two", "license to sell")]
    notice = "free license to use use now"

    def count_terms(text: str) -> Counter:
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    def compute_normalized_tf_idf(text: str) -> Counter:
        doc_freq = Counter(
            term
            for _, template_text in templates
            for term in count_terms(template_text)
        )
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(3 / (1 + doc_freq[t])))
            for t, n in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    cosine = sum(
        weight * compute_normalized_tf_idf(templates[0][1])[term]
        for term, weight in compute_normalized_tf_idf(notice).items()
    )
    (actual,) = scan(
        spark, [("file", notice)], templates=templates, threshold=0.1
    ).collect()
    assert (actual.license, actual.similarity) == (
        "one",
        pytest.approx(cosine, abs=1e-6),
    )


def test_empty_input_returns_no_rows(spark):
    assert scan(spark, []).collect() == []
