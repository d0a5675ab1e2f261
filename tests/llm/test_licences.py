"""Test licence detection across formatting variants. Copyright holders are fictional."""

import re
import textwrap
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shiftbook.llm import jobs
from shiftbook.llm.licence_texts import (
    ALL_RIGHTS_RESERVED,
    FULL_TEXTS,
    LONG_TEXT_DIGESTS,
)
from shiftbook.llm.licences import (
    CATALOGUE_SCHEMA,
    builtin_digests,
    read_catalogue,
    scan_licences,
)
from shiftbook.sources.metadata import create_local_df
from tests.comparing import assert_rows, to_row_multiset
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_documents,
    get_executed_plan,
)

MIT, BSD, APACHE = (FULL_TEXTS[name] for name in ("MIT", "BSD-3-Clause", "Apache-2.0"))

# Location of the long licence texts on Debian-based systems, and file names that differ from the licence ID.
COMMON_LICENCES = Path("/usr/share/common-licenses")
FILE_NAMES = {
    "Artistic-1.0-Perl": "Artistic",
    "GPL-1.0": "GPL-1",
    "GPL-2.0": "GPL-2",
    "GPL-3.0": "GPL-3",
    "LGPL-2.0": "LGPL-2",
    "LGPL-3.0": "LGPL-3",
}

CASES = [
    (f"MIT License\n\nCopyright (c) 2020 Jan Testowy\n{MIT}", "MIT", "text"),
    (
        textwrap.fill(MIT.upper().replace("SUBLICENSE", "sub-licence"), 30),
        "MIT",
        "text",
    ),
    (
        MIT.replace('"', "”").replace(" and ", " & ").replace("\n", "\r\n"),
        "MIT",
        "text",
    ),
    (
        f"© Example Ltd\n(c) 1999 Others\nAll rights reserved.\n{BSD}",
        "BSD-3-Clause",
        "text",
    ),
    (
        re.sub(r"\d\.", " *", BSD).replace("HOLDER OR", "OWNER OR"),
        "BSD-3-Clause",
        "text",
    ),
    (
        APACHE.replace("http", "https").replace("\n", "\n# ") + "\n\nx()",
        "Apache-2.0",
        "paragraph",
    ),
    ("Some words.\n  released under the MIT licence\nMore words.", "MIT", "line"),
    (
        "// SPDX-License-Identifier: ISC\nLicensed under CC BY 4.0",
        "CC-BY-4.0 ISC",
        "line",
    ),
    (
        "Words.\nCopyright 2020 Example Ltd. All rights reserved.",
        ALL_RIGHTS_RESERVED,
        "line",
    ),
    ("words\n" * 100_000 + "Licensed under the GPLv2", "GPL-2.0", "line"),
    (MIT.replace("free of charge", "for a fee"), "", None),
    (MIT + "No use in weapons.", "", None),
    ("This is not released under the MIT License.", "", None),
    ("Copyright 2020 Example Ltd", "", None),
]


def run_licence_scan(spark, rows, catalogue_df=None):
    scanned_df = scan_licences(make_documents_df(spark, rows), catalogue_df)
    return scanned_df.withColumn("licences", F.array_join("licences", " "))


def test_matches_formatting_variants_but_not_modified_terms(spark):
    rows = [(n, text) for n, (text, *_) in enumerate(CASES)]
    assert_rows(
        run_licence_scan(spark, rows),
        [(n, *expected) for n, (_, *expected) in enumerate(CASES)],
    )


@pytest.mark.skipif(
    not COMMON_LICENCES.is_dir(), reason="this system has no licence texts"
)
def test_identifies_long_licences_by_digest(spark):
    cases = []
    for licence in dict(LONG_TEXT_DIGESTS):
        text = (COMMON_LICENCES / FILE_NAMES.get(licence, licence)).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        commented = textwrap.indent(text.upper().replace("LICENSE", "LICENCE"), "// ")
        cases += [(text, licence), (terms, licence), (commented, licence)]
        cases.append((text.replace(" not ", " ", 1), None))
    full_matches_df = run_licence_scan(
        spark, [(n, text) for n, (text, _) in enumerate(cases)]
    ).where("unit = 'text'")
    assert_rows(
        full_matches_df,
        [(n, licence, "text") for n, (_, licence) in enumerate(cases) if licence],
    )


def test_scans_edge_case_rows_independently(spark):
    licensed_rows = [(None, MIT), (9006, MIT), (9006, MIT)]
    expected = [(n, "", None) for n, _ in make_edge_case_documents()]
    expected += [(n, "MIT", "text") for n, _ in licensed_rows]
    assert_rows(
        run_licence_scan(spark, make_edge_case_documents() + licensed_rows), expected
    )
    assert_rows(run_licence_scan(spark, []), [])


def test_supports_custom_catalogue(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("Use it,\nbut kindly.")
    edge_cases_df = create_local_df(
        spark,
        [("Twin", "use it but kindly"), (None, "other"), ("Blank", "-")],
        CATALOGUE_SCHEMA,
    )
    catalogue_df = (
        read_catalogue(spark, str(tmp_path)).union(edge_cases_df).union(edge_cases_df)
    )
    rows = enumerate(["USE IT - BUT KINDLY", "other", "", MIT])
    expected = [(0, "House-1.0 Twin", "text"), *((n, "", None) for n in (1, 2, 3))]
    assert_rows(run_licence_scan(spark, rows, catalogue_df), expected)
    assert_rows(
        run_licence_scan(spark, [(1, MIT)], catalogue_df.limit(0)), [(1, "", None)]
    )


def test_each_builtin_digest_maps_to_one_licence(spark):
    by_digest = builtin_digests(spark).groupBy("digest")
    assert (
        by_digest.agg(F.count_distinct("licence").alias("n")).where("n > 1").isEmpty()
    )


def test_job_finds_all_notices_without_python_udfs(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    expected_df = docs_df.select(
        "doc_id", docs_df.text.rlike("(?i)licensed? |License|rights reserved")
    )
    result_df = jobs.document_licences(spark, sample_dir)
    assert to_row_multiset(
        result_df.select("doc_id", result_df.licences.isNotNull())
    ) == to_row_multiset(expected_df)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result_df))
