"""Short and less common licence statements, denials and files with odd columns; all files are made up."""

from __future__ import annotations

from ratingtide.llm import licences

WANT = {
    "SPDX-License-Identifier: MIT": "MIT",
    "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
    "// SPDX-License-Identifier: LGPL-2.1-only": "LGPL-2.1",
    "/* SPDX-License-Identifier: Apache-2.0 */": "Apache-2.0",
    "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "SPDX-License-Identifier: CC-BY-NC-4.0": "CC-BY-NC-4.0",
    "This file is not released under the MIT License": None,
    "It is no longer distributed\nunder the GNU General Public License, version 2.0. Ask us.": None,
    "Not licensed under CC BY 4.0. Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.": "ISC",
    "This is free and unencumbered software released into the public domain.": "Unlicense",
    "Licensed under CC0 1.0 Universal": "CC0-1.0",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0": "EPL-2.0",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
    "You can license cc0-type lamps here": None,
}


def test_short_statements_and_denials(spark):
    rows = [(str(i), text, "a", "b", "c") for i, text in enumerate(WANT)]
    found = licences.scan_licences(spark.createDataFrame(rows, "path string, text string, folder string, best string, near string")).collect()
    texts = list(WANT)
    assert {texts[int(r.path)]: r.licence for r in found} == WANT
    assert {(r.folder, r.best, r.near) for r in found} == {("a", "b", "c")}


def test_cosines_equal_a_plain_calculation(spark):
    """For statements of made-up words and words of templates, against every template."""
    import math
    import re
    from collections import Counter

    terms = lambda t: Counter(re.findall(r"[^\W_]+", re.sub(r"\bv?(\d+)\.0\b", r"\1", t.lower())))
    templates = [(name, set(needed.split()), terms(text)) for name, needed, text in licences.TEMPLATES]
    idf = {w: math.log((1 + len(templates)) / sum(w in t for _, _, t in templates)) for _, _, t in templates for w in t}
    weigh = lambda t: {w: n * idf.get(w, math.log(1 + len(templates))) for w, n in t.items()}
    size = lambda v: math.sqrt(sum(x * x for x in v.values()))
    texts = ["the mit license of old", "apache license 2.0 applies", "gnu general public license version 3", "nothing here", "released under the isc license"]
    want = {}
    for text in texts:
        own, scores = weigh(terms(text)), []
        for name, needed, template in templates:
            other = weigh(template)
            cosine = sum(own[w] * other.get(w, 0) for w in own) / size(own) / size(other)
            if needed <= own.keys() and cosine >= 0.5:
                scores.append((name not in licences.GENERAL, round(cosine, 9), name))
        if scores:
            want[text] = max(scores)[1:]
    found = licences.match_statements(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: (round(r.cosine, 9), r.licence) for r in found} == want and len(want) >= 3
