"""Notices as sources carry them, with wording that the known texts lack."""

from __future__ import annotations

import pytest

from epicohort.llm.license_scan import find_notices, license_notices
from epicohort.llm.license_texts import NOTICES, STATED


def named(text):
    return [n.license for n in find_notices(text)]


@pytest.mark.parametrize("license", sorted(STATED))
def test_statements_name_their_license(license):
    for name in (license, *STATED[license]):
        for text in ("Licensed under {}", "Some words before. It was released under the terms of {}. And after", "This project is available under {}!"):
            assert named(text.format(name)) == [license], text.format(name)


@pytest.mark.parametrize("license", sorted(NOTICES))
def test_whole_notices_on_wrapped_lines(license):
    words = NOTICES[license].split()
    lines = "\n".join(" * " + " ".join(words[i : i + 11]) for i in range(0, len(words), 11))
    text = f"/*\n * Copyright (c) 2020 Some One\n *\n{lines}\n */\nint main(void) {{ return 0; }}"
    (found,) = find_notices(text)
    assert (found.license, found.differences) == (license, "")


@pytest.mark.parametrize(
    "text,license",
    [
        ("SPDX-License-Identifier: MIT", ["MIT"]),
        ("// SPDX-License-Identifier: Apache-2.0 OR MIT\ncode", ["Apache-2.0 OR MIT"]),
        ("Licensed under the MIT License", ["MIT"]),
        ("Released under the terms of the MIT license.", ["MIT"]),
        ("This code is licensed under the GNU GPL, see the file.", []),
        ("Distributed under the GNU Lesser General Public License v2.1 or later.", ["LGPL-2.1"]),
        ("License: Apache License 2.0", ["Apache-2.0"]),
        ("redistribute it and/or modify it under the terms of the GNU", []),
        ("See the License", []),
        (NOTICES["BSD-2-Clause"].split(": ")[0] + ":", []),
        ("Licensed under CC BY-NX 4.0.", []),
        ("They had a license to drive, and the permission of the owner.", []),
        ("Published under the bridge, without restriction.", []),
    ],
)
def test_ordinary_and_unclear_wording(text, license):
    assert named(text) == license


def test_small_differences_are_listed():
    text = NOTICES["BSD-3-Clause"].replace("the copyright holder nor", "Example Works nor")
    (found,) = find_notices(text)
    assert found.license == "BSD-3-Clause" and set(found.differences.split()) == {"-the", "-copyright", "-holder", "+example", "+works"}
    assert named(NOTICES["GPL-3.0"].replace("version 3", "version 4")) == []


def test_whole_texts_and_odd_rows(spark):
    long = "filler words " * 20_000 + "\nReleased under the MIT License.\nmore"
    rows = [(1, None, 0), (2, "", 0), (3, "nothing here", 0), (4, long, 0), (5, "We built it. Licensed under CC BY-NC 4.0. Enjoy!", 0), (6, "Licensed under GPLv3.\nReleased under MIT.", 0), (6, "Released under MIT.", 0), (None, "Released under MIT.", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, license int")
    found = license_notices(docs).collect()
    assert sorted((r.doc_id or 0, r.license) for r in found) == [(0, "MIT"), (4, "MIT"), (5, "CC-BY-NC-4.0"), (6, "GPL-3.0"), (6, "MIT"), (6, "MIT")]
    texts = {r[0]: r[1] for r in rows if r[0] != 6}
    assert all(texts[r.doc_id][r.start :].startswith(r.notice) for r in found if r.doc_id != 6)
    assert license_notices(docs.where("doc_id > 9")).collect() == []
