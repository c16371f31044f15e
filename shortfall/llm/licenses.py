"""Recognise licences in texts by their sentences.

A text is cut into sentences, each sentence is normalised, and known ones are
replaced by identifiers such as ``permission-granted``. The identifiers, in
order, are matched against licence rules, also in order: a rule that matches
claims its sentences, so that a full licence text wins over a single sentence
that several licences share. Sentences that speak of licensing but are not
known are counted, which shows texts that need a reader or a new sentence.
Copyright lines and disclaimers belong to most licences and tell none; they are
known as ``notice``. SPDX tags count as sentences, one for each licence that they
name. So do titles and notices such as "This project is MIT licensed", which
are known by the licence's name.

Everything runs as DataFrame expressions within a row: no shuffle, and only
sentences with a licensing word are looked up. A null or empty text has no
licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences, as written in the published licences and in common notices, by identifier.
SENTENCES = {
    "permission-granted": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    ],
    "notice-in-copies": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "permission-any-purpose": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "redistribution": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "retain-notice": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    ],
    "reproduce-notice": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    ],
    "advertising": [
        "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
        "All advertising materials mentioning features or use of this software must display the following acknowledgment:",
    ],
    "no-endorsement": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "isc": ["Licensed under the ISC License."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License."],
    "gpl-2": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; version 2.",
        "This work is licensed under the GNU General Public License, version 2.",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    ],
    "gpl-2-later": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "gpl-3": ["This work is licensed under the GNU General Public License, version 3.", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "gpl-3-later": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "agpl-3-later": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "agpl-3": ["This work is licensed under the GNU Affero General Public License, version 3.", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "lgpl-2.1-later": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "lgpl-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1.", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "lgpl-3-later": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "lgpl-3": ["This work is licensed under the GNU Lesser General Public License, version 3.", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "epl-1.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ],
    "epl-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at http://www.eclipse.org/legal/epl-2.0.",
    ],
    "boost-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
        'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:',
    ],
    "zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    ],
    "bsd-4-clause": ["Licensed under the BSD 4-Clause License."],
    "bsd-3-clause": ["Licensed under the BSD 3-Clause License."],
    "bsd-2-clause": ["Licensed under the BSD 2-Clause License."],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "cc0-1.0": ["Licensed under CC0 1.0.", "This work is dedicated to the public domain under CC0 1.0."],
    "cc-by-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}

#: Licences in the order in which they claim sentences, by the identifiers they need one after the other.
RULES = (
    ("MIT", ("permission-granted", "notice-in-copies")),
    ("BSD-4-Clause", ("redistribution", "retain-notice", "reproduce-notice", "advertising", "no-endorsement")),
    ("BSD-3-Clause", ("redistribution", "retain-notice", "reproduce-notice", "no-endorsement")),
    ("BSD-2-Clause", ("redistribution", "retain-notice", "reproduce-notice")),
    ("ISC", ("permission-any-purpose",)),
    ("Apache-2.0", ("apache-2.0",)),
    ("ISC", ("isc",)),
    ("MIT", ("mit",)),
    ("BSD-4-Clause", ("bsd-4-clause",)),
    ("BSD-3-Clause", ("bsd-3-clause",)),
    ("BSD-2-Clause", ("bsd-2-clause",)),
    ("AGPL-3.0-or-later", ("agpl-3-later",)),
    ("AGPL-3.0-only", ("agpl-3",)),
    ("LGPL-3.0-or-later", ("lgpl-3-later",)),
    ("LGPL-3.0-only", ("lgpl-3",)),
    ("LGPL-2.1-or-later", ("lgpl-2.1-later",)),
    ("LGPL-2.1-only", ("lgpl-2.1",)),
    ("GPL-3.0-or-later", ("gpl-3-later",)),
    ("GPL-3.0-only", ("gpl-3",)),
    ("GPL-2.0-or-later", ("gpl-2-later",)),
    ("GPL-2.0-only", ("gpl-2",)),
    ("MPL-2.0", ("mpl-2.0",)),
    ("EPL-2.0", ("epl-2.0",)),
    ("EPL-1.0", ("epl-1.0",)),
    ("BSL-1.0", ("boost-1.0",)),
    ("Zlib", ("zlib",)),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0-1.0",)),
    ("CC-BY-4.0", ("cc-by-4.0",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4.0",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4.0",)),
)

#: How people name the licences, without words such as "license" and "version" and without a final ".0".
NAMES = {
    "mit": ["mit", "mit mit", "expat"],
    "isc": ["isc"],
    "apache-2.0": ["apache 2", "apache software 2", "asl 2"],
    "bsd-4-clause": ["bsd 4 clause", "4 clause bsd", "original bsd"],
    "bsd-3-clause": ["bsd 3 clause", "3 clause bsd", "bsd 3", "new bsd", "modified bsd"],
    "bsd-2-clause": ["bsd 2 clause", "2 clause bsd", "bsd 2", "simplified bsd"],
    "gpl-2": ["gpl 2", "general public 2"],
    "gpl-3": ["gpl 3", "general public 3"],
    "lgpl-2.1": ["lgpl 2 1", "lesser general public 2 1"],
    "lgpl-3": ["lgpl 3", "lesser general public 3"],
    "agpl-3": ["agpl 3", "affero general public 3"],
    "mpl-2.0": ["mpl 2", "mozilla public 2"],
    "epl-1.0": ["epl 1", "eclipse public 1"],
    "epl-2.0": ["epl 2", "eclipse public 2"],
    "boost-1.0": ["boost", "boost 1", "boost software", "boost software 1"],
    "zlib": ["zlib"],
    "unlicense": ["unlicense"],
    "cc0-1.0": ["cc0", "cc0 1", "cc0 1 universal"],
    "cc-by-4.0": ["cc by 4", "creative commons attribution 4", "creative commons attribution 4 international"],
    "cc-by-sa-4.0": ["cc by sa 4", "creative commons attribution sharealike 4", "creative commons attribution sharealike 4 international"],
    "cc-by-nc-4.0": ["cc by nc 4", "creative commons attribution noncommercial 4", "creative commons attribution noncommercial 4 international"],
}
#: A normalised notice up to the licence's name, and what may follow the name.
BEFORE_NAME = r"^(?:.{0,80} )?(?:licen[cs]ed|released|distributed|available|provided|published) under (?:the )?(?:terms of )?|^(?:.{0,80} )?(?:is|are) (?=.{2,40} licen[cs]ed$)"
AFTER_NAME = r" (?:see|refer to|check) .*$"
#: Normalised sentences that most licences have: copyright lines and disclaimers.
SHARED = (
    r"^(?:portions )?copyright (?:c )?\d{4}|^in no event (?:shall|will) .* be liable|^this software is provided by .{1,200} as is "
    r"|^the software is provided as is "
)

#: Each known sentence, and so each sentence worth looking up, has one of these.
LICENSING = r"(?i)licen[cs]|copyright|permission|redistribution|public domain|free software|endorse|CC0|advertising materials"
#: A sentence ends at a mark followed by white space, or at an empty line; an SPDX tag has its own line.
#: Some marks stand within a licence's sentence: "v. 2.0", "free software: you can", "Some Inc. nor the names".
SENTENCE_END = (
    r"(?<=[.!?:])(?<!SPDX-License-Identifier:)\s+(?!\W*(?:nor|you can|2\.0)\b)|\n\s*\n"
    r"|\n(?=[^\n]{0,20}SPDX-License-Identifier:)|\n(?<=SPDX-License-Identifier:[^\n]{1,200}\n)"
)
SPDX_TAG = r"SPDX-License-Identifier:[ \t]*([\w.+() \t-]+)"
#: Names in SPDX tags that are older than those in ``RULES``.
OLD_NAMES = {
    f"{name}{mark}": f"{name}-{kind}" for name in ("GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.1", "LGPL-3.0")
    for mark, kind in (("", "only"), ("+", "or-later"))
}


def normalised(sentence: Column) -> Column:
    """Lower-case words and numbers with one space between; comment marks, bullets and quotes go."""
    words = F.btrim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(words, "^neither the name of .{1,200} nor the names of (its|their|any) contributors", "neither the name nor contributors")


def _tagged(line: Column) -> Column:
    """Identifiers of the licences in a line's SPDX tag; exceptions to a licence are left out."""
    names = {name: ids[0] for name, ids in RULES if len(ids) == 1}
    names |= {old: names[new] for old, new in OLD_NAMES.items()}
    known = F.create_map(*[F.lit(x.lower() if i % 2 == 0 else x) for pair in names.items() for i, x in enumerate(pair)])
    tag = F.regexp_replace(F.lower(F.regexp_extract(line, SPDX_TAG, 1)), r"\s+with\s+[\w.-]+", "")
    parts = F.filter(F.split(tag, r"[\s()]+"), lambda n: ~n.isin("", "or", "and", "-"))
    return F.transform(parts, lambda n: F.coalesce(F.try_element_at(known, n), F.lit("unknown")))


def _known_sentences() -> Column:
    pairs = [(name, s) for name, sentences in SENTENCES.items() for s in sentences]
    return F.map_from_arrays(
        F.array(*[normalised(F.lit(s)) for _, s in pairs]), F.array(*[F.lit(name) for name, _ in pairs])
    )


def _named(sentence: Column) -> Column:
    """The licence that a normalised title or notice names, or null."""
    names = F.create_map(*[F.lit(x) for i, known in NAMES.items() for name in known for x in (name, i)])
    name = F.regexp_replace(F.regexp_replace(sentence, BEFORE_NAME, ""), AFTER_NAME, "")
    name = F.regexp_replace(F.regexp_replace(name, r"\b(?:the|gnu|licen[cs]ed?|version)\b|v(?=[ \d])", " "), r"(?<=\d) 0\b", "")
    return F.try_element_at(names, F.btrim(F.regexp_replace(name, " +", " ")))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the text's licensing sentences, in order.

    They are ``notice`` for copyright lines and disclaimers, and ``unknown`` for sentences not listed.

    A sentence may follow a heading without a full stop. If it is not known as
    a whole, its lines are looked up one by one.
    """
    known = _known_sentences()

    def licensing(parts: Column) -> Column:
        return F.filter(parts, lambda s: s.rlike(LICENSING))

    def look_up(normal: Column) -> Column:
        return F.coalesce(F.try_element_at(known, normal), _named(normal), F.when(normal.rlike(SHARED), F.lit("notice")))

    def identify(sentence: Column) -> Column:
        lines = F.transform(licensing(F.split(sentence, "\n")), lambda s: look_up(normalised(s)))
        whole = look_up(normalised(sentence))
        by_line = F.array_compact(lines)
        tagged = F.when(sentence.contains("SPDX-License-Identifier:"), _tagged(sentence))
        return F.when(F.size(tagged) > 0, tagged).when(whole.isNotNull(), F.array(whole)).when(F.size(by_line) > 0, by_line).otherwise(F.array(F.lit("unknown")))

    ids = F.flatten(F.transform(licensing(F.split(text, SENTENCE_END)), identify))
    return F.when(text.rlike(LICENSING), ids).otherwise(F.array().cast("array<string>"))


def detect_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, licenses, sentences, n_unknown`` for every document.

    ``licenses`` lists each licence found once, in rule order. ``n_unknown``
    counts licensing sentences that no rule claimed.
    """
    found = docs.select("doc_id", sentence_ids(F.coalesce("text", F.lit(""))).alias("sentences"))
    # Identifiers stand between bars, so that a rule matches whole ones only.
    left = F.concat(F.lit("|"), F.array_join(F.array_remove("sentences", "notice"), "||"), F.lit("|"))
    matches = []
    for name, ids in RULES:
        sequence = F.lit("".join(f"|{i}|" for i in ids))
        matches.append(F.when(F.contains(left, sequence), F.lit(name)))
        left = F.replace(left, sequence, F.lit(""))
    return found.select(
        "doc_id",
        F.when(F.size("sentences") > 0, F.array_distinct(F.array_compact(F.array(*matches))))
        .otherwise(F.array().cast("array<string>")).alias("licenses"),
        "sentences",
        F.when(F.size("sentences") > 0, F.regexp_count(left, F.lit(r"\|[^|]+\|"))).otherwise(F.lit(0)).cast("long").alias("n_unknown"),
    )
