"""Licence notices: usual wordings, small changes, line breaks and look-alikes.  The texts are made up for the test."""

import random

import pyarrow as pa

from slocast.llm import licenses


def found_in(text):
    return [x[1:3] for x in licenses._scan(pa.array([text]))]


def test_notices_and_look_alikes(spark):
    mit = licenses.NOTICES["MIT"][1]
    rows = [
        (1, "Some prose.\nLicensed under the Apache License, Version 2.0.\nMore."),
        (2, "Released under MIT License."), (3, "# " + mit[:70] + "\n# " + mit[70:140] + "\n# " + mit[140:]),
        (4, "He lost his driving license in March."), (5, None), (6, ""), (7, "no cue"),
        (8, "This work is licensed under the GNU General Public License, version 2."),
        (9, "All rights reserved.\nLicensed under CC BY-NC 4.0."), (9, "All rights reserved."),
        (10, "word " * 100000 + "\nReleased under the MIT License."), (None, "Released under the MIT License."),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = licenses.find_licenses(docs).collect()
    assert sorted(((r.doc_id or 0), r.line, r.license) for r in got) == sorted([
        (1, 1, "Apache-2.0"), (2, 0, "MIT"), (3, 0, "MIT"), (8, 0, "GPL-2.0"), (9, 0, "all-rights-reserved"),
        (9, 1, "CC-BY-NC-4.0"), (9, 0, "all-rights-reserved"), (10, 1, "MIT"), (0, 0, "MIT")])
    changed = next(r for r in got if r.doc_id == 2)
    assert (changed.missing, changed.added) == (["the"], [])
    assert licenses.find_licenses(docs.limit(0)).collect() == []


def test_every_notice_in_long_lines():
    rng = random.Random(3)
    for name, wordings in licenses.NOTICES.items():
        for wording in wordings:
            prose = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(20000)]
            line = " ".join(prose[:9000] + [wording] + prose[9000:] + ["Released under the MIT License."])
            assert found_in("\n" + line) == [(1, name), (1, "MIT")]


def test_changed_words():
    text = "This work was licensed by us under the GNU General Public License, version 3."
    assert found_in(text) == []
    (row,) = licenses._scan(pa.array(["x", "Ünder. This work is now licensed under the GNU General Public License, version 3"]))
    assert row[0] == 1 and row[4:] == ([], ["now"]) and row[3] > 0.5


MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""
BSD = """// Copyright 2019 The Authors

// Redistribution and use in source and binary forms, with or without
// modification, are permitted provided that the following conditions are
// met:
"""
GPL = """# This {} is free software{} you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation{} either version {} of the License, or
# (at your option) any later version.
"""


def test_wrapped_headers_of_source_files():
    assert found_in(MPL) == [(0, "MPL-2.0")]
    assert found_in(BSD) == [(2, "BSD-3-Clause")]
    assert found_in(GPL.format("program", ";", "", ";", 2)) == [(0, "GPL-2.0")]
    assert found_in("\n" + GPL.format("program", ":", "", ",", 3)) == [(1, "GPL-3.0")]
    assert found_in(GPL.format("program", ":", "Affero ", ",", 3)) == [(0, "AGPL-3.0")]
    assert found_in(GPL.format("library", ";", "Lesser ", ";", "2.1")) == [(0, "LGPL-2.1")]
    assert found_in(GPL.format("program", ":", "Lesser ", ",", 3)) == [(0, "LGPL-3.0")]


def test_words_that_tell_licences_apart():
    work = "This work is licensed under"
    assert found_in(f"{work} the GNU Affero General Public License, version 3.") == [(0, "AGPL-3.0")]
    assert found_in(f"{work} a Creative Commons Attribution-NoDerivatives 4.0 International License.") == [(0, "CC-BY-ND-4.0")]
    for text in (f"{work} a Creative Commons Attribution 3.0 International License.",
                 f"{work} the GNU Lesser General Public License, version 2.",
                 f"{work} the GNU General Public License, version 2.1", "This work is not in the public domain.",
                 "It is not licensed under the Apache License, Version 2.0.", "No longer released under the MIT License."):
        assert found_in(text) == [], text
    assert found_in(f"{work} the GNU General Public License, version 3.0 only") == [(0, "GPL-3.0")]
    both = f"{work} the GNU General Public License, version 2. {work} the GNU General Public License, version 3."
    assert found_in(both) == [(0, "GPL-2.0"), (0, "GPL-3.0")]
