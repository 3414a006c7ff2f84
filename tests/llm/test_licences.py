"""Licence notices: known wordings, small changes and texts that only mention licences."""

import re
import time

import pytest

from caudal.llm.licences import CANDIDATE, find_licences, notices, recognise, wordings


@pytest.mark.parametrize(("licence", "notice"), wordings())
def test_every_wording_names_its_licence(licence, notice):
    assert recognise(notice + ".").licence == licence
    assert recognise(f"(c) 2020 Some People. {notice.upper()}!").licence == licence


@pytest.mark.parametrize(("line", "licence"), [
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("It is published under the terms of the MIT licence", "MIT"),
    ("Licensed under the Apache License 2.0", "Apache-2.0"),
    ("Licensed under CC BY-ND 4.0.", None),
    ("licensed under the GNU General Public License, version 7", None),
    ("SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"), ("// SPDX-License-Identifier: BSD-3-Clause", "BSD"),
    ("licensed under GPLv3", "GPL-3.0"), ("License: GPL-3.0-or-later", "GPL-3.0"),
    ("GNU LESSER GENERAL PUBLIC LICENSE Version 2.1", "LGPL-2.1"), ("ISC License", "ISC"),
    ("The Unlicense", "Unlicense"), ("Eclipse Public License - v 2.0", "EPL-2.0"),
    ("This is not released under the MIT License.", None), ("We do not accept code under the BSD License", None),
    ("The MIT License does not apply here.", None), ("It isn't free. Released under the MIT License.", "MIT"),
    ("Not under the BSD License. Released under the MIT License.", "MIT"),
    ("She got her driving license under the new rules.", None), ("", None)])
def test_other_wordings(line, licence):
    match = recognise(line)
    assert (match and match.licence) == licence


def test_lines_of_documents(spark):
    rows = [(1, "a\nReleased under the MIT License.\nb", 0), (2, None, 0), (3, "", 0), (None, "Licensed under CC BY 4.0", 0)]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string, licence int")).collect()
    assert {(r.doc_id, r.line, r.licence) for r in found} == {(1, 2, "MIT"), (None, 1, "CC-BY-4.0")}


@pytest.mark.parametrize(("text", "expected"), [
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted", [(1, "BSD")]),
    ("BSD 3-Clause License\n\nCopyright (c) 2020", [(1, "BSD")]),
    ("# This program is free software: you can redistribute it and/or modify\n"
     "# it under the terms of the GNU General Public License as published by\n"
     "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.",
     [(2, "GPL-3.0")]),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software", [(1, "MIT")]),
    ("Permission\nis hereby granted, free of charge, to any person\nobtaining a copy of this software", [(1, "MIT")]),
    ("the GNU Lesser\nGeneral Public License, version 2", []),
    ("Released under the MIT License\nLicensed under CC BY 4.0", [(1, "MIT"), (2, "CC-BY-4.0")]),
    ("licensed under the GNU General Public License,\n\nversion 3", [])])
def test_wrapped_notices(spark, text, expected):
    found = find_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert sorted((r.line, r.licence) for r in found) == expected


def test_long_lines_are_searched_around_every_mention(spark):
    # Made-up filler words between the notices.
    filler = "a licence is a word among many others here " * 12_000
    text = f"{filler}. Released under the MIT License. {filler}. Licensed under CC BY 4.0. {filler}"
    started = time.monotonic()
    found = notices(text, re.compile(CANDIDATE), {})
    assert time.monotonic() - started < 10
    assert [(line, match.licence) for line, _, match in found] == [(0, "MIT"), (0, "CC-BY-4.0")]


def test_no_documents(spark):
    assert not find_licences(spark.createDataFrame([], "doc_id long, text string")).collect()
