"""Licences recognised by their sentences.

Sentences are normalised to lower-case words and looked up among known licence
sentences; each has an identifier.  A document is then a short sequence of
identifiers, which ordered rules turn into licences: all sentences of a rule must
follow each other in the document, with others between them if need be.  Longer
rules go first and use up their sentences, so a licence is not also reported as
the shorter one that it contains.

A notice such as "The tables are released under the MIT License" is known by its verb
and the licence's name; the whole sentence around them is reported.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names under which short notices cite a licence.
NAMES = {
    "MIT": ["MIT License", "MIT Licence"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "ISC": ["ISC License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero license"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}
SUBJECTS = ["", "this work is", "this software is", "this project is", "this file is", "this text is", "this program is"]
VERBS = ["licensed under", "released under", "distributed under", "published under", "available under"]

# Titles of the licences' full texts.
TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "CC0-1.0": "CC0 1.0 Universal",
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International Public License",
    "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International Public License",
    "CC-BY-NC-4.0": "Creative Commons Attribution-NonCommercial 4.0 International Public License",
    "CC-BY-ND-4.0": "Creative Commons Attribution-NoDerivatives 4.0 International Public License",
}
# The GNU licences' file headers name the version after the publisher.
PUBLISHED = "GNU {} Public License as published by the Free Software Foundation, {}version {}"
HEADERS = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3")}

# Sentences of the licences' own texts.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "mpl-grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "public-domain": "This is free and unencumbered software released into the public domain.",
    "apache-copyright": "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form.",
    "apache-contributions": "Unless You explicitly state otherwise, any Contribution intentionally submitted for inclusion in the Work by You to the Licensor shall be under the terms and conditions of this License, without any additional terms or conditions.",
    "gpl2-scope": "Activities other than copying, distribution and modification are not covered by this License; they are outside its scope.",
    "gpl2-verbatim": "You may copy and distribute verbatim copies of the Program's source code as you receive it, in any medium, provided that you conspicuously and appropriately publish on each copy an appropriate copyright notice and disclaimer of warranty;",
    "lgpl2-verbatim": "You may copy and distribute verbatim copies of the Library's complete source code as you receive it, in any medium, provided that you conspicuously and appropriately publish on each copy an appropriate copyright notice and disclaimer of warranty;",
    "gpl3-term": "All rights granted under this License are granted for the term of copyright on the Program, and are irrevocable provided the stated conditions are met.",
    "gpl3-affirms": "This License explicitly affirms your unlimited permission to run the unmodified Program.",
    "gpl3-combine": "Notwithstanding any other provision of this License, you have permission to link or combine any covered work with a work licensed under version 3 of the GNU Affero General Public License into a single combined work, and to convey the resulting work.",
    "agpl3-combine": "Notwithstanding any other provision of this License, you have permission to link or combine any covered work with a work licensed under version 3 of the GNU General Public License into a single combined work, and to convey the resulting work.",
    "mpl-license": "Each Contributor hereby grants You a world-wide, royalty-free, non-exclusive license:",
    "mpl-source": "All distribution of Covered Software in Source Code Form, including any Modifications that You create or to which You contribute, must be under the terms of this License.",
    "cc-license": "Subject to the terms and conditions of this Public License, the Licensor hereby grants You a worldwide, royalty-free, non-sublicensable, non-exclusive, irrevocable license to exercise the Licensed Rights in the Licensed Material to:",
}
# The sentence by which the Creative Commons licences' full texts begin, around their titles.
ACCEPTED = "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this {} (\"Public License\")."
RULES = {
    "MIT": [("mit-grant", "mit-notice")],
    "ISC": [("isc-grant",)],
    "BSD-3-Clause": [("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")],
    "BSD-2-Clause": [("bsd-grant", "bsd-source", "bsd-binary")],
    "Apache-2.0": [("apache-grant",), ("apache-copyright", "apache-contributions")],
    "MPL-2.0": [("mpl-grant",), ("mpl-license", "mpl-source")],
    "GPL-3.0": [("gpl-free",), ("gpl3-term", "gpl3-affirms", "gpl3-combine")],
    "AGPL-3.0": [("gpl3-term", "gpl3-affirms", "agpl3-combine")],
    "GPL-2.0": [("gpl2-free",), ("gpl2-scope", "gpl2-verbatim")],
    "LGPL-2.1": [("gpl2-scope", "lgpl2-verbatim")],
    "Unlicense": [("public-domain",)],
}
# Every known sentence holds one of these, so texts without them need no look-up.
ANCHORS = ("licen", "permi", "redistribution", "copyright", "public", "creative", "cc", "gpl")

FRAGMENT = re.compile(r"(?:[^.!?;:\n]|[.!?;:](?=\S))+[.!?;:]*")
WORDS = re.compile(r"[^\W_]+")


def normalised(sentence: str) -> str:
    return " ".join(WORDS.findall(sentence.lower()))


@lru_cache(maxsize=1)
def knowledge() -> tuple[dict[str, str], set[str], list[tuple[str, tuple[str, ...]]]]:
    """Normalised sentence to identifier, all beginnings of sentences, and rules from long to short."""
    known = {normalised(text): key for key, text in SENTENCES.items()}
    rules = [(licence, rule) for licence, found in RULES.items() for rule in found]
    for licence, names in NAMES.items():
        notices = [f"{subject} {verb} {the} {name}" for subject in SUBJECTS for verb in VERBS for the in ("", "the", "a") for name in names]
        for notice in [*notices, f"SPDX-License-Identifier: {licence}", *(f"License: {name}" for name in [licence, *names])]:
            known.setdefault(normalised(notice), f"notice-{licence}")
        if licence in HEADERS:
            known |= {normalised(f"SPDX-License-Identifier: {licence}-{which}"): f"notice-{licence}" for which in ("only", "or-later")}
        rules.append((licence, (f"notice-{licence}",)))
    for licence, title in TITLES.items():
        known.setdefault(normalised(title), f"title-{licence}")
        rules.append((licence, (f"title-{licence}",)))
        if licence.startswith("CC-"):
            known[normalised(ACCEPTED.format(title))] = f"accepted-{licence}"
            rules.append((licence, (f"accepted-{licence}", "cc-license")))
    beginnings = {" ".join(words[:k]) for words in map(str.split, known) for k in range(1, len(words))}
    return known, beginnings, sorted(rules, key=lambda r: -len(r[1]))


@lru_cache(maxsize=1)
def notices() -> tuple[re.Pattern, dict[str, str]]:
    """What finds a verb with a licence's name, whatever the subject, and the licence of each normalised name."""
    names = {normalised(name): licence for licence, found in NAMES.items() for name in found}
    names |= {normalised(licence): licence for licence in NAMES if licence[-1].isdigit()}
    for licence, (kind, version) in HEADERS.items():
        names |= {normalised(PUBLISHED.format(kind, either, version)): licence for either in ("", "either ")}
    gap = r"[\W_]+"
    any_name = "|".join(name.replace(" ", gap) for name in sorted(names, key=len, reverse=True))
    verb = rf"(?<!not )(?<!never )\b(?:licen[sc]ed|released|distributed|published|available|modify{gap}it){gap}under"
    return re.compile(rf"{verb}(?:{gap}the{gap}terms{gap}of)?(?:{gap}(?:the|an?))?{gap}({any_name})(?![^\W_])", re.IGNORECASE), names


def licence_sentences(text: str) -> list[tuple[str, int, int]]:
    """Known sentences of a text in order: identifier, start and end.

    A sentence may be wrapped over lines and stand behind comment signs: fragments
    are joined for as long as they begin a known sentence.
    """
    known, beginnings, _ = knowledge()
    low = text.lower()
    if not any(a in low for a in ANCHORS):
        return []
    parts = [(normalised(m[0]), *m.span()) for m in FRAGMENT.finditer(text)]
    parts = [p for p in parts if p[0]]
    found, i = [], 0
    while i < len(parts):
        joined, start, k, best = parts[i][0], parts[i][1], i, None
        while True:
            if joined in known:
                best = (known[joined], start, parts[k][2], k)
            if joined not in beginnings or k + 1 == len(parts):
                break
            k += 1
            joined += " " + parts[k][0]
        if best:
            found.append(best[:3])
            i = best[3]
        i += 1
    if "under" in low:
        pattern, names = notices()
        begins, taken = [p[1] for p in parts], list(found)
        for m in pattern.finditer(text):
            start, end = begins[bisect_right(begins, m.start()) - 1], parts[bisect_right(begins, m.end() - 1) - 1][2]
            if all(end <= a or b <= start for _, a, b in taken):
                found.append((f"notice-{names[normalised(m[1])]}", start, end))
        found.sort(key=lambda f: f[1])
    return found


def apply_rules(sentences: list[str]) -> list[str]:
    """Licences whose sentences all occur, in order, among those not used by a longer rule."""
    places: dict[str, list[int]] = {}
    for i, sentence in enumerate(sentences):
        places.setdefault(sentence, []).append(i)
    used, found = set(), set()
    for licence, rule in knowledge()[2]:
        # Each sentence of the rule is looked for from where its last match was, so one pass is enough.
        following = [iter(places.get(wanted, ())) for wanted in rule]
        while True:
            matched = [-1]
            for spots in following:
                at = next((i for i in spots if i > matched[-1] and i not in used), None)
                if at is None:
                    break
                matched.append(at)
            if len(matched) <= len(rule):
                break
            found.add(licence)
            used.update(matched)
    return sorted(found)


def licences(text: Column) -> Column:
    """Licences of a text column with the sentences that show them: struct of licenses, sentences, starts, ends.

    Null and empty texts have none; a sentence that repeats is listed each time.
    """
    @F.pandas_udf("licenses array<string>, sentences array<string>, starts array<int>, ends array<int>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = licence_sentences(text or "")
            names, starts, ends = zip(*found) if found else ((), (), ())
            rows.append((apply_rules(list(names)), list(names), list(starts), list(ends)))
        return pd.DataFrame(rows, columns=["licenses", "sentences", "starts", "ends"])

    return scan(text)


def scan_licences(docs: DataFrame) -> DataFrame:
    """doc_id, licenses, and the sentences found with their positions, for every document."""
    return docs.select("doc_id", licences(F.col("text")).alias("found")).select("doc_id", "found.*")
