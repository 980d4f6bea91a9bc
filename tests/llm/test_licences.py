"""Licences recognised by their sentences."""

from pyspark.sql import functions as F

from feedpulse.llm.licences import SENTENCES, licences, normalised

MIT = """Some code.
# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, including without limitation the rights
# to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
# copies of the Software, and to permit persons to whom the Software is
# furnished to do so, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all
# copies or substantial portions of the Software.
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_THREE = BSD + """3. Neither the name of the copyright holder nor the names of its contributors may
   be used to endorse or promote products derived from this software without
   specific prior written permission.
"""
TEXTS = {
    1: ("Prose here.\nLicensed under the Apache License, Version 2.0.\nMore", ["Apache-2.0"]),
    2: ("a\nLicensed under CC BY-NC 4.0.\nb. Released under the MIT License.", ["CC-BY-NC-4.0", "MIT"]),
    3: (MIT, ["MIT"]),
    4: (BSD, ["BSD-2-Clause"]),
    11: (BSD_THREE, ["BSD-3-Clause"]),
    12: (BSD + "Other files:\n" + BSD_THREE, ["BSD-2-Clause", "BSD-3-Clause"]),
    13: (BSD_THREE + BSD_THREE, ["BSD-3-Clause"]),
    5: ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.", []),
    6: ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"]),
    7: ("Nothing about a licence here.", None),
    8: (None, None),
    9: ("", None),
    10: ("word. " * 20000 + "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.", ["Apache-2.0"]),
}


def test_sentences_and_rules(spark):
    frame = spark.createDataFrame([(k, t, "x") for k, (t, _) in TEXTS.items()] * 2, "doc_id long, text string, sentence string")
    found = {r.doc_id: list(r.licences) for r in licences(frame).collect()}
    assert found == {k: names for k, (_, names) in TEXTS.items() if names is not None}
    assert licences(frame.limit(0)).count() == 0


def test_common_notices(spark):
    """Notices as they stand in source files; the project names are made up."""
    gnu = "you can redistribute it and/or\nmodify it under the terms of the GNU"
    notices = {
        "This project is licensed under the MIT License - see the LICENSE.md file for details.": ["MIT"],
        "// SPDX-License-Identifier: MIT\nint x;": ["MIT"],
        "# feed reader\n# SPDX-License-Identifier: BSD-3-Clause\nimport os": ["BSD-3-Clause"],
        "# SPDX-License-Identifier: (GPL-2.0+ OR BSD-3-Clause)": ["BSD-3-Clause", "GPL-2.0-or-later"],
        f"This program is free software; {gnu} General Public License version 2 as\npublished by the Free Software Foundation.": ["GPL-2.0-only"],
        f"This library is free software; {gnu} Lesser General Public\nLicense as published by the Free Software Foundation; either\n"
        "version 2.1 of the License, or (at your option) any later version.": ["LGPL-2.1-or-later"],
        "Feedlib is licensed under the GNU Affero General Public License v3.0.": ["AGPL-3.0-only"],
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at x": ["EPL-2.0"],
        "To the extent possible under law, Feedlib has waived all copyright and related or neighboring rights to Feed.": ["CC0-1.0"],
        "This file is not licensed under the MIT License.": None,
    }
    frame = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licences(frame).collect()}
    assert [found.get(k) for k in range(len(notices))] == list(notices.values())
    known = spark.createDataFrame([(text,) for text in SENTENCES.values()], "text string").select(normalised(F.col("text")))
    assert known.distinct().count() == len(SENTENCES)
