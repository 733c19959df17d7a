"""Tests for licence detection, using abridged notices with fictional copyright holders."""

from entrepot.llm.licences import scan_licences
from tests.llm.corpora import create_numbered_documents_df, generate_text

BSD_GRANT = """/* Copyright (c) 2020 Example Inc.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY = (
    " * 2. Redistributions in binary form must\n *    reproduce the above notice.\n"
)
BSD_ADVERTISING = (
    " * 3. All advertising materials mentioning features or use of this software.\n"
)
BSD_ENDORSEMENT = " * 4. Neither name may be used to endorse or promote products.\n"
BSD_2 = BSD_GRANT + BSD_SOURCE + BSD_BINARY

MIT_GRANT = "# Permission is hereby granted, free of charge, to any\n# person obtaining a copy.\n"
MIT_NOTICE = (
    "# The above copyright notice and this permission notice shall be included.\n"
)
AS_IS_DISCLAIMER = '# THE SOFTWARE IS PROVIDED "AS IS".\n'

GPL_HEADER = """// This program is free software: you can redistribute it and/or modify
// it under the terms of the GNU General Public License as published by the Free
// Software Foundation, either version 2 of the License, or (at your option) any later version.
"""

CASES = [
    (BSD_2, ["BSD-2-Clause"], "permissive"),
    (BSD_2 + BSD_ENDORSEMENT, ["BSD-3-Clause"], "permissive"),
    (BSD_2 + BSD_ADVERTISING + BSD_ENDORSEMENT, ["BSD-4-Clause"], "permissive"),
    (BSD_2.replace("1. ", "- ").replace("2. ", "- "), ["BSD-2-Clause"], "permissive"),
    (BSD_GRANT + BSD_BINARY + BSD_SOURCE, ["All-Rights-Reserved"], "proprietary"),
    (MIT_GRANT + MIT_NOTICE + AS_IS_DISCLAIMER, ["MIT"], "permissive"),
    (MIT_GRANT + AS_IS_DISCLAIMER, ["MIT-0"], "permissive"),
    (MIT_GRANT + "The licensee must pay us.\n" + MIT_NOTICE, [], "unknown"),
    (GPL_HEADER, ["GPL-2.0-or-later"], "copyleft"),
    (
        "Licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: LGPL-2.1+\nint x;",
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    ("RELEASED!! UNDER### THE | MIT LICENCE.$$$ And so on.", ["MIT"], "permissive"),
    ("Name: tool\nLicense: MIT\n", ["MIT"], "permissive"),
    (
        f"{generate_text(0, 30_000)}\nLicensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0"],
        "non_commercial",
    ),
    (
        "Available under a Creative Commons Attribution-ShareAlike licence",
        ["CC-BY-SA"],
        "copyleft",
    ),
    (
        "Released under GPLv3. Released under the MIT License.",
        ["GPL-3.0-only", "MIT"],
        "copyleft",
    ),
    ("All rights reserved.", ["All-Rights-Reserved"], "proprietary"),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("We compared the MIT License with others.", [], "unknown"),
    ("Er kam mit dem Zug, subject to delays.", [], "none"),
]


def test_licence_rules_match_sentences_in_order(spark):
    rows = sorted(
        scan_licences(
            create_numbered_documents_df(spark, [text for text, _, _ in CASES])
        ).collect()
    )
    assert [(row.licences, row.category) for row in rows] == [
        case[1:] for case in CASES
    ]
    expected = ["COPYRIGHT", "RIGHTS_RESERVED", "BSD_GRANT", "BSD_SOURCE", "BSD_BINARY"]
    assert rows[0].sentence_ids == expected


def test_edge_case_rows_have_no_licence_and_need_no_shuffle_or_python_udf(
    odd_docs, no_docs
):
    scanned_df = scan_licences(odd_docs)
    actual = [
        (row.sentence_ids, row.licences, row.category) for row in scanned_df.collect()
    ]
    assert actual == [([], [], "none")] * odd_docs.count()
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert scan_licences(no_docs).collect() == []
