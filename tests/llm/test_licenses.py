"""Licence texts, notices and near misses."""

from __future__ import annotations

from shortfall.llm.licenses import RULES, SENTENCES, detect_licenses


def test_licences_are_told_by_their_sentences(make_docs):
    def text(*ids):
        return "\n".join(SENTENCES[i][0] for i in ids)

    rows = {
        1: ("Some heading\nReleased under the MIT License.\nMore words.", ["MIT"]),
        2: ("MIT License\n\nCopyright (c) 2020 Someone\n\n" + text("permission-granted", "notice-in-copies"), ["MIT"]),
        3: (text("redistribution", "retain-notice", "reproduce-notice", "no-endorsement"), ["BSD-3-Clause"]),
        4: (text("redistribution", "retain-notice", "reproduce-notice"), ["BSD-2-Clause"]),
        5: (" * " + text("apache-2.0").replace("may not", "may\n * not"), ["Apache-2.0"]),
        6: ("Licensed under CC BY-NC 4.0.\nReleased under the MIT License.", ["MIT", "CC-BY-NC-4.0"]),
        7: (text("permission-granted"), []),
        8: ("You need a driving licence here.", []),
        9: (None, []), 10: ("", []), 11: ("word " * 50_000, []),
    }
    found = {r.doc_id: r for r in detect_licenses(make_docs([(i, t, None) for i, (t, _) in rows.items()])).collect()}
    assert {i: found[i].licenses for i in rows} == {i: want for i, (_, want) in rows.items()}
    assert found[7].n_unknown == 1 and found[8].n_unknown == 1 and found[1].n_unknown == 0


def test_every_sentence_and_rule_is_found(make_docs):
    cases = [(s, [name for name, ids in RULES if ids == (i,)]) for i, known in SENTENCES.items() for s in known]
    cases += [("\n".join(SENTENCES[i][0] for i in ids), [name]) for name, ids in RULES]
    cases += [(f"# SPDX-License-Identifier: {name}\nimport os", [name]) for name, ids in RULES]
    bsd = "\n".join(SENTENCES[i][0] for i in ("redistribution", "retain-notice", "reproduce-notice", "no-endorsement"))
    cases += [
        (bsd.replace("the copyright holder nor", "Some Company Inc. nor"), ["BSD-3-Clause"]),
        ("/* SPDX-License-Identifier: (GPL-2.0+ WITH Some-exception OR MIT) */\n" + bsd, ["BSD-3-Clause", "MIT", "GPL-2.0-or-later"]),
        ("SPDX-License-Identifier: Other-1.0", []),
    ]
    found = {r.doc_id: r.licenses for r in detect_licenses(make_docs([(i, t, None) for i, (t, _) in enumerate(cases)])).collect()}
    assert [(t, found[i]) for i, (t, _) in enumerate(cases)] == cases


MIT_FILE = """MIT License

Copyright (c) 2021 Example Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""

BSD_4_FILE = """Copyright (c) 1999, Example Author
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
3. All advertising materials mentioning features or use of this software
   must display the following acknowledgement:
   This product includes software developed by the Example Group.
4. Neither the name of the Example Group nor the
   names of its contributors may be used to endorse or promote products
   derived from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE EXAMPLE GROUP "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER BE
LIABLE FOR ANY DAMAGES.
"""


def test_whole_files_and_short_notices(make_docs):
    """The authors are made up."""
    third = BSD_4_FILE[: BSD_4_FILE.index("3. All")] + "3" + BSD_4_FILE[BSD_4_FILE.index("4. Neither") + 1 :]
    cases = [
        (MIT_FILE, ["MIT"]), (BSD_4_FILE, ["BSD-4-Clause"]), (third, ["BSD-3-Clause"]),
        ("This project is MIT licensed.", ["MIT"]), ("Distributed under the MIT license.", ["MIT"]),
        ("The code is licensed under the Apache 2.0 license.", ["Apache-2.0"]),
        ("## License\n\nThis project is licensed under the MIT License - see the LICENSE.md file for details.", ["MIT"]),
        ("Released under the GPLv3 license", ["GPL-3.0-only"]), ("The MIT License (MIT)", ["MIT"]),
        ("available under the terms of the BSD 3-Clause License", ["BSD-3-Clause"]),
        ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007 Example", ["GPL-3.0-only"]),
        ("This film was released under the title Night.", []), ("He is licensed under the law of the land.", []),
    ]
    found = {r.doc_id: r for r in detect_licenses(make_docs([(i, t, None) for i, (t, _) in enumerate(cases)])).collect()}
    assert [(t, found[i].licenses) for i, (t, _) in enumerate(cases)] == cases
    assert found[0].n_unknown == found[1].n_unknown == found[2].n_unknown == 0
