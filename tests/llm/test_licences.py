import textwrap
from collections import Counter
from pathlib import Path

import pytest

from sheetfold.llm import queries
from sheetfold.llm.licence_texts import PUBLISHED_DIGESTS, iter_licence_variants
from sheetfold.llm.licences import (
    find_licences,
    load_builtin_catalogue,
    read_licence_files,
)
from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, make_corpus, prose, sha256

LICENCE_TEXTS = dict(reversed(list(iter_licence_variants())))
SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")


def collect_licence_matches(spark, texts, catalogue_df=None):
    rows = find_licences(
        make_corpus(spark, list(enumerate(texts))), catalogue_df
    ).collect()
    return [(row.licence, row.licences) for row in sorted(rows)]


def test_detects_every_known_licence_variant(spark):
    licences, texts = zip(*iter_licence_variants())
    assert [
        full_match for full_match, _ in collect_licence_matches(spark, texts)
    ] == list(licences)


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(), reason="the system has no published licence texts"
)
def test_detects_published_texts_regardless_of_formatting_or_appendix(spark):
    full_texts = [path.read_text() for path in SYSTEM_LICENCES_DIR.iterdir()]
    terms_only = [
        "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        for text in full_texts
    ]
    matches = find_licences(
        make_corpus(spark, list(enumerate(full_texts + terms_only)))
    ).collect()
    assert {
        row.digest: row.licence for row in matches if row.licence
    } == PUBLISHED_DIGESTS

    gpl, apache = (
        (SYSTEM_LICENCES_DIR / name).read_text() for name in ("GPL-2", "Apache-2.0")
    )
    # The copyright holder is fictitious.
    apache_with_holder = apache.replace(
        "[yyyy] [name of copyright owner]", "2020 Some One"
    )
    variants = [
        textwrap.indent(gpl.upper(), "# "),
        apache_with_holder.replace("http:", "https:"),
    ]
    assert collect_licence_matches(spark, variants) == [
        (name, [name]) for name in ("GPL-2.0-only", "Apache-2.0")
    ]


def test_licence_files_extend_catalogue(spark, tmp_path):
    (tmp_path / "Kind 1.0+.txt").write_text("Use it\nwell.")
    (tmp_path / "Strict").write_text("Do not use it.")
    catalogue_df = load_builtin_catalogue(spark).union(
        read_licence_files(spark, str(tmp_path))
    )
    matches = collect_licence_matches(
        spark, ["use it well", "DO NOT USE IT", LICENCE_TEXTS["MIT"]], catalogue_df
    )
    assert [full_match for full_match, _ in matches] == ["Kind 1.0+", "Strict", "MIT"]


def test_ignores_formatting_copyright_lines_and_spelling_variants(spark):
    mit = LICENCE_TEXTS["MIT"]
    bsd = LICENCE_TEXTS["BSD-3-Clause"]
    # The copyright holders are fictitious.
    variants = [
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019-2024 Some One\r\n{mit.upper()}",
        f"/* © Other Ltd\n{textwrap.indent(mit, ' * ')} */".replace('"', "“"),
        mit.replace("sublicense", "sub-licence").replace("HOLDERS", "OWNERS"),
        mit.replace(" and ", " & "),
        mit.replace("above copyright notice", "above\ncopyright notice"),
        *(
            textwrap.fill(mit, width, break_long_words=False)
            for width in range(20, 90, 7)
        ),
    ]
    assert collect_licence_matches(spark, variants) == [("MIT", ["MIT"])] * len(
        variants
    )
    bulleted_bsd = (
        bsd.replace("1. ", "* ").replace("2. ", "(b) ").replace("3. ", "(c) ")
    )
    assert collect_licence_matches(
        spark, [f"Copyright 1999 Some One\nAll rights reserved.\n{bulleted_bsd}"]
    ) == [("BSD-3-Clause", ["BSD-3-Clause"])]


def test_modified_wording_does_not_match(spark):
    texts = [
        LICENCE_TEXTS["MIT"].replace("hereby", "not hereby"),
        "Not released under the MIT License.",
    ]
    assert collect_licence_matches(spark, texts) == [(None, [])] * 2


def test_detects_licence_paragraphs_and_lines_in_longer_text(spark):
    text = f"{prose(1, 9000)}\nLicensed under CC BY-NC 4.0.\nmore\n{LICENCE_TEXTS['MPL-2.0']}\nthe end"
    assert collect_licence_matches(spark, [text]) == [
        (None, ["CC-BY-NC-4.0", "MPL-2.0"])
    ]


def test_handles_custom_catalogue_with_edge_case_rows(spark):
    rows = [
        ("B", "Use it well."),
        ("A", "use it, well"),
        (None, "other"),
        ("C", None),
        ("D", "."),
    ]
    catalogue_df = spark.createDataFrame(rows, "licence string, text string")
    expected = [("A", ["A"]), (None, []), (None, [])]
    assert (
        collect_licence_matches(spark, ["USE IT WELL", "other", ""], catalogue_df)
        == expected
    )


def test_detects_notices_in_sample_documents_without_python_udfs(
    spark, larger_folder, sample_texts, capsys
):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = Counter(
        (
            doc_id,
            ",".join(
                name for line, name in notices.items() if line in text.split("\n")
            ),
        )
        for doc_id, text in sample_texts.items()
    )
    result_df = queries.document_licences(spark, larger_folder)
    assert row_multiset(result_df, "doc_id", "licences") == expected
    result_df.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Python" not in plan


def test_edge_case_rows_have_digests_and_no_licence(odd_docs, no_docs):
    expected = Counter(
        (doc_id, sha256("".join(filter(str.isalnum, (text or "").lower()))), None, ())
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert row_multiset(find_licences(odd_docs)) == expected
    assert find_licences(no_docs).count() == 0
