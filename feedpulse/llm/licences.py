"""Recognise licences in documents by the order of their known sentences.

Texts are cut into sentences, and each normalised sentence that a licence is known
to use gets that sentence's identifier. A licence is found where a document's
identifiers contain the sequence that one of the licence's rules asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of public licence texts and notices, by identifier.
SENTENCES = {
    "mit-released": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions"
    ),
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "apache-licensed": "Licensed under the Apache License, Version 2.0",
    "apache-notice": "Licensed under the Apache License, Version 2.0 (the License)",
    "apache-comply": "you may not use this file except in compliance with the License",
    "gpl3-work": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software",
    "gpl2-later": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation, either version 2 of the License, or (at your option) any later version"
    ),
    "gpl3-later": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation, either version 3 of the License, or (at your option) any later version"
    ),
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0",
    "cc-by-4": "Licensed under CC BY 4.0",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0",
    "cc-by-4-work": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met"
    ),
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution"
    ),
    "bsd-names": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission"
    ),
    "mpl2-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense-free": "This is free and unencumbered software released into the public domain",
}

#: Rules (licence, sentences that follow one another), by SPDX name; a rule gives way to a longer one that holds it.
RULES = (
    ("MIT", ("mit-released",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-licensed",)),
    ("Apache-2.0", ("apache-notice", "apache-comply")),
    ("GPL-3.0-only", ("gpl3-work",)),
    ("GPL-2.0-or-later", ("gpl-free", "gpl2-later")),
    ("GPL-3.0-or-later", ("gpl-free", "gpl3-later")),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("CC-BY-4.0", ("cc-by-4-work",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("MPL-2.0", ("mpl2-form",)),
    ("Unlicense", ("unlicense-free",)),
)

#: Names that notices give to licences, by SPDX name.
NAMES = {
    "MIT": ("MIT",),
    "ISC": ("ISC License",),
    "Apache-2.0": ("Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "BSD-3-Clause"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "MPL 2.0"),
    "EPL-1.0": ("Eclipse Public License v1.0", "Eclipse Public License 1.0"),
    "EPL-2.0": ("Eclipse Public License v2.0", "Eclipse Public License 2.0", "Eclipse Public License v. 2.0"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "Zlib": ("zlib License",),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International License",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International License",),
    "Unlicense": ("Unlicense",),
}
SENTENCES |= {
    "bsl-grant": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license (the Software) to use, reproduce, display, distribute, execute, and "
        "transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software "
        "is furnished to do so, all subject to the following"
    ),
    "zlib-grant": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
        "and redistribute it freely, subject to the following restrictions"
    ),
    "cc0-waived": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
}
RULES += (("BSL-1.0", ("bsl-grant",)), ("Zlib", ("zlib-grant",)), ("CC0-1.0", ("cc0-waived",)))

#: GNU licences (SPDX name, name, versions).
_GNU = (
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
)


def _add(licence: str, sentence_id: str, *sentences: str) -> None:
    """Add a rule of sentences that follow one another; equal ones share the identifier they were first given."""
    global RULES
    known = {text: key for key, text in SENTENCES.items()}
    ids = tuple(known.get(text, f"{sentence_id}-{k}") for k, text in enumerate(sentences))
    SENTENCES.update(zip(ids, sentences, strict=True))
    RULES += ((licence, ids),)


for _short, _name, _versions in _GNU:
    _terms = f"you can redistribute it and/or modify it under the terms of the {_name}"
    for _version in _versions:
        _base = f"{_short}-{_version if '.' in _version else _version + '.0'}"
        _only, _later, _id = f"{_base}-only", f"{_base}-or-later", _base.lower()
        _any = f"either version {_version} of the License, or (at your option) any later version"
        _add(_later, f"{_id}-later-split", f"{_terms} as published by the Free Software Foundation", _any)
        _add(_only, f"{_id}-only-split", f"{_terms} as published by the Free Software Foundation", f"version {_version} of the License")
        _add(_only, f"{_id}-only", f"{_terms} as published by the Free Software Foundation, version {_version} of the License")
        _add(_only, f"{_id}-only-short", f"{_terms} version {_version} as published by the Free Software Foundation")
        if _short != "GPL":
            _add(_later, f"{_id}-later", f"{_terms} as published by the Free Software Foundation, {_any}")
        if _base != "GPL-3.0":
            _add(_only, f"{_id}-named", f"Licensed under the {_name}, version {_version}")
        _add(_only, f"{_id}-named-v", f"Licensed under the {_name} v{_version}.0" if "." not in _version else f"Licensed under the {_name} v{_version}")
        for _spdx, _names in ((_only, (_only, _base)), (_later, (_later,))):
            for _k, _written in enumerate(_names):
                _add(_spdx, f"spdx-{_spdx.lower()}-{_k}", f"SPDX-License-Identifier {_written}")
for _spdx in (*NAMES, "CC-BY-4.0"):
    _add(_spdx, f"spdx-{_spdx.lower()}", f"SPDX-License-Identifier {_spdx}")
    for _k, _written in enumerate(NAMES.get(_spdx, ())):
        _add(_spdx, f"{_spdx.lower()}-named-{_k}", f"Licensed under the {_written}")

#: A line break inside a sentence, with the comment mark or indent of the next line.
_WRAP = r"(?:(?<=[a-z,])|(?<=[A-Z])(?=\n[\s#*/;]*[A-Z]{2}))\n[ \t]*(?:[#*/;]+[ \t]*)?(?=[a-z(]|[A-Z]{2}|License as )"
#: Where a sentence ends: a new line, a semicolon or colon, or a stop that no digit or abbreviation follows.
_END = r"\n|[;:](?=\s)|(?<![ (]v)[.!?](?=\s|$)"


def normalised(sentence: Column) -> Column:
    """Lower-case words and numbers with single blanks between them, without list marks, and without what a notice says is licensed."""
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}.]+|\.(?!\d)", " "))
    words = F.regexp_replace(F.regexp_replace(words, r" {2,}", " "), r"^\d{1,2}\.? (?=redistribution)", "")
    words = F.regexp_replace(words, r"^.{1,200}? (?:is|are) (?:(?:also|made) )?(?:licensed|released|distributed|available) under ", "licensed under ")
    words = F.regexp_replace(words, r"^(licensed|released) under (?:the terms of )?(?:the |an? )?", "$1 under ")
    words = F.regexp_replace(words, r"^(licensed under .*?) (?:see (?:the )?(?:licen[cs]e|copying)|which (?:is available|accompanies)) ?.*$", "$1")
    return F.regexp_replace(words, r"^to the extent possible under law .* (has waived all copyright and related or neighboring rights).*$", "$1")


def _spdx_lines(text: Column) -> Column:
    """The text with one line, set apart from its neighbours, for each licence that an SPDX line names."""
    mark = "SPDX-License-Identifier:"
    lines = F.regexp_replace(text, rf"[ )]+(?:OR|AND)[ (]+(?<={mark}[^\n]{{0,200}})", f"\n{mark}")
    lines = F.regexp_replace(lines, rf"({mark}[ \t(]*[A-Za-z0-9.-]+)\+", "$1-or-later")
    lines = F.regexp_replace(lines, rf"{mark}([^\n]*)", "\n\nSPDX-License-Identifier $1\n")
    return F.when(text.contains(mark), lines).otherwise(text)


def licences(documents: DataFrame) -> DataFrame:
    """Documents that hold a licence: doc_id, text_hash, licences, and the sentences known from licences.

    Takes documents(doc_id, text); other columns are ignored. `licences` holds SPDX
    names, sorted, and is empty where known sentences follow no rule. `sentences`
    holds their identifiers in text order. Null and empty texts hold none and give
    no row. Equal documents give one row.
    """
    spark = documents.sparkSession
    known = spark.createDataFrame(list(SENTENCES.items()), "sentence_id string, text string").select(
        "sentence_id", normalised(F.col("text")).alias("sentence")
    )
    ends = F.split(F.regexp_replace(_spdx_lines(F.col("text")), _WRAP, " "), _END)
    sentences = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(ends).alias("place", "sentence"))
    plausible = F.col("sentence").rlike("(?i)licen|redistribut|permission|free software|copyright|public domain")
    found = (
        sentences.where(plausible)
        .select("doc_id", "text_hash", "place", normalised(F.col("sentence")).alias("sentence"))
        .join(F.broadcast(known), "sentence")
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_set(F.struct("place", "sentence_id"))).alias("found"))
        .select("doc_id", "text_hash", F.col("found.sentence_id").alias("sentences"))
    )
    return found.select("doc_id", "text_hash", _matched(F.col("sentences")).alias("licences"), "sentences")


def _matched(sentences: Column) -> Column:
    """The licences whose rules occur in a sequence of sentence identifiers; a rule that starts a longer one counts only apart from it."""

    def written(rule: tuple[str, ...]) -> str:
        return "".join(f"<{sentence}>" for sentence in rule)

    line = F.array_join(F.transform(sentences, lambda sentence: F.concat(F.lit("<"), sentence, F.lit(">"))), "")
    names = []
    for name, rule in RULES:
        rest = line
        for longer in sorted((longer for _, longer in RULES if len(longer) > len(rule) and longer[: len(rule)] == rule), key=len, reverse=True):
            rest = F.replace(rest, F.lit(written(longer)), F.lit("|"))
        names.append(F.when(rest.contains(written(rule)), F.lit(name)))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*names))))
