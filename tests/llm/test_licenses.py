"""Test that license detection matches clauses in order and ignores mere mentions. Copyright holders are fictional."""

from shardlearn.llm.licenses import with_licenses
from shardlearn.llm.queries import license_scan
from tests.llm.support import make_documents_df, random_text, read_stored_rows
from tests.support import physical_plan, collect_sorted_rows

BSD = [
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided "
    "that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither the name of the holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.",
]
MIT = (
    "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and "
    'associated documentation files (the "Software"), to deal in it:\n#\n# The above copyright notice and this '
    "permission notice shall be included in\n# all copies or substantial portions of the Software."
)
GPL_HEADER_TEMPLATE = (
    "This program is free software; you can redistribute it and/or modify\n it under the terms of the GNU {}General "
    "Public\n License as published by the Free Software Foundation; either version {} of the License."
)
EXPECTED_LICENSES = {
    "Copyright (c) 2020 Example. All rights reserved.\n * "
    + "\n * ".join(BSD): (["BSD-3-Clause"], "permissive"),
    "\n".join(BSD[:3]): (["BSD-2-Clause"], "permissive"),
    "\n".join(reversed(BSD)): ([], "unknown"),
    "\nOne. Two. Three. ".join(BSD): ([], "unknown"),
    MIT: (["MIT"], "permissive"),
    GPL_HEADER_TEMPLATE.format("", 2): (["GPL-2.0"], "copyleft"),
    GPL_HEADER_TEMPLATE.format("Lesser ", 2.1): (["LGPL-2.1"], "copyleft"),
    GPL_HEADER_TEMPLATE.format("Affero ", 3): (["AGPL-3.0"], "copyleft"),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "This Form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "LICENCED UNDER Creative Commons Attribution-ShareAlike 3.0": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Released under the MIT License. Photos: CC BY-NC-ND 4.0.": (
        ["MIT", "CC-BY-NC-ND-4.0"],
        "noncommercial",
    ),
    "This work is dedicated to the public domain.": (
        ["Public-Domain"],
        "public_domain",
    ),
    "© 2021 Example. All Rights Reserved": (["All-Rights-Reserved"], "proprietary"),
    "This file is not licensed under the MIT License.": ([], "unknown"),
    "We talked about the Apache License, Version 2.0 over lunch at MIT.": (
        [],
        "unknown",
    ),
    "Sie kam mit ihrer driving licence.": ([], "unknown"),
    random_text(1, 100_000)
    + "\nLicensed under the Apache License, Version 2.0": (
        ["Apache-2.0"],
        "permissive",
    ),
    "": ([], "unknown"),
    None: ([], "unknown"),
}


def test_classifies_notices_and_edge_case_rows(spark):
    rows = [*enumerate(EXPECTED_LICENSES), (None, MIT), (None, MIT)]
    actual = collect_sorted_rows(
        with_licenses(make_documents_df(spark, rows)),
        "doc_id",
        "licensing.licenses",
        "licensing.category",
    )
    assert [row[1:] for row in actual] == [EXPECTED_LICENSES[MIT]] * 2 + list(
        EXPECTED_LICENSES.values()
    )


def test_keyword_prefilter_preserves_all_rule_matches(spark):
    verbs = "Licensed Released Distributed Available Published Provided Offered Shared".split() + [
        "Modify it"
    ]
    phrases = [
        f"{verb}{separator}under"
        for verb in verbs
        for separator in (" ", "\n * ", " to you ")
    ]
    phrases += ["Subject to the terms of", "Governed by", "Covered by"]
    spdx_by_name = {
        "Apache 2.0": "Apache-2.0",
        "MPL 2.0": "MPL-2.0",
        "ODbL": "ODbL-1.0",
        "ISC": "ISC",
        "GFDL": "GFDL",
    }
    grants = {
        f"{phrase} {name}.": [spdx]
        for phrase in phrases
        for name, spdx in spdx_by_name.items()
    }
    grants |= {
        "CC_BY_SA 4.0": ["CC-BY-SA-4.0"],
        "CC\nBY 3.0": ["CC-BY-3.0"],
        "CC0": ["CC0-1.0"],
    }
    df = make_documents_df(
        spark,
        enumerate(
            [*grants, "(c) 2020 Example", " * (C) 1999 Example", *EXPECTED_LICENSES]
        ),
    )
    prefiltered = collect_sorted_rows(with_licenses(df).select("doc_id", "licensing.*"))
    assert prefiltered == collect_sorted_rows(
        with_licenses(df, cues=[""]).select("doc_id", "licensing.*")
    )
    assert [row[1] for row in prefiltered[: len(grants)]] == list(grants.values())


def test_handles_empty_input(spark):
    assert with_licenses(make_documents_df(spark, [])).collect() == []


def test_report_detects_all_notices_without_python_udf_or_shuffle(spark, medium_tables):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "MIT": "Released under the MIT License.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "All-Rights-Reserved": "All rights reserved.",
    }
    rows = sorted(read_stored_rows(medium_tables, "documents", "doc_id", "text"))
    expected = [
        (doc_id, ",".join(name for name, notice in notices.items() if notice in text))
        for doc_id, text in rows
    ]
    report_df = license_scan(spark, medium_tables)
    assert collect_sorted_rows(report_df, "doc_id", "licenses") == expected
    assert "Exchange" not in physical_plan(report_df) and "Python" not in physical_plan(
        report_df
    )
