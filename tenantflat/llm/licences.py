"""Find licence notices by the digest of their canonical text.

A notice comes in many spellings that mean the same.  The canonical text has lower-case words
with single spaces between them, no punctuation, no copyright lines, and one
spelling for equivalent words and version numbers.  Its SHA-256 is looked up among the
digests of known notices with a hash join: a text is a notice as a whole or
not at all.  Documents are looked up whole, and so is each of their paragraphs and lines.  Longer notices
may also stand inside other text, such as a source file or a manual: where the first words of one
appear, as many words as it has are looked up.

Full texts of long licences lie in ``notices``, each with its title in the first paragraph.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# SPDX identifiers, and names by which notices call the licence.
LICENCES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    "MIT": ["the MIT License", "MIT"],
    "ISC": ["the ISC License", "ISC"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License", "the Revised BSD License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "MPL 2.0"],
    "GPL-2.0-only": ["the GNU General Public License, version 2", "GPL version 2", "GPLv2"],
    "GPL-3.0-only": ["the GNU General Public License, version 3", "GPL version 3", "GPLv3"],
    "LGPL-3.0-only": ["the GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0-only": ["the GNU Affero General Public License, version 3", "AGPLv3"],
    "CC0-1.0": ["CC0 1.0", "the Creative Commons Zero 1.0 Universal License"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"],
}
PHRASES = ["{}", "Licensed under {}", "Released under {}", "Distributed under {}", "Available under {}",
           "This work is licensed under {}", "This file is licensed under {}",
           "This software is released under {}", "This project is licensed under {}"]

# Full texts of short licences, without titles.
FULL_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
}
LONG_TEXTS = Path(__file__).with_name("notices")

# At the top of source files; the first paragraph is enough to know it by.
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""

# What source files under the GNU licences say, by licence name and version.
GNU_HEADER = ("This {subject} is free software: you can redistribute it and/or modify it under the terms of the GNU "
              "{name} as published by the Free Software Foundation, either version {version} of the License, or (at "
              "your option) any later version.")
GNU_LICENCES = [("GPL-2.0-or-later", "General Public License", "2"), ("GPL-3.0-or-later", "General Public License", "3"),
                ("LGPL-2.1-or-later", "Lesser General Public License", "2.1"),
                ("LGPL-3.0-or-later", "Lesser General Public License", "3"),
                ("AGPL-3.0-or-later", "Affero General Public License", "3")]
MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# Notices of so many words are found inside other text, by their first OPENING words.
LONG_NOTICE = 20
OPENING = 4

_PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "\t\r\f©“”‘’–—"
# Not every line that begins with the word or with (c): wrapped lines and clauses of licences may do so too.
_COPYRIGHT_LINE = r"^\W*(copyright\b.*(\(c\)|©|\d{4}|yyyy)|\(c\) (.*\d{4}|(\S+ +){0,4}\S+ *$)|©|all rights reserved\W*$)"


def _short_files(licence: str, text: str) -> Iterator[str]:
    """A short licence with each of its usual titles and with none, its clauses numbered or not."""
    names = [name.removeprefix("the ") for name in LICENCES[licence] if name.endswith("License")]
    titles = [f"{the}{name}{short}\n" for name in names for the in ("", "the ") for short in ("", f" ({licence})")]
    for clauses in dict.fromkeys([text, re.sub(r"(?m)^\d\. ", "", text)]):
        yield from (title + clauses for title in ["", *titles])


def _long_files(text: str) -> Iterator[str]:
    """A long licence with all, some or no lines of its title, and with or without what follows its terms."""
    title, body = text.split("\n\n", 1)
    terms, end, _ = body.partition("END OF TERMS AND CONDITIONS")
    lines = title.split("\n")
    for start in range(len(lines) + 1):
        for rest in dict.fromkeys([body, terms + end, terms]):
            yield "\n".join([*lines[start:], rest])


def full_texts() -> list[tuple[str, str]]:
    """(licence, text) for the usual forms of complete licence files."""
    short = [(licence, form) for licence, text in FULL_TEXTS.items() for form in _short_files(licence, text)]
    return short + [(path.stem, form) for path in sorted(LONG_TEXTS.glob("*.txt"))
                    for form in _long_files(path.read_text(encoding="utf-8"))]


def known_notices() -> list[tuple[str, str]]:
    """(licence, notice) for every phrase with every name, SPDX tags, full texts and file headers."""
    short = [(licence, phrase.format(name)) for licence, names in LICENCES.items()
             for name in [*names, licence] for phrase in PHRASES]
    tags = [(licence, f"SPDX-License-Identifier: {licence}") for licence in LICENCES]
    headers = [("Apache-2.0", APACHE_HEADER), ("Apache-2.0", APACHE_HEADER.split("\n")[0]), ("MPL-2.0", MOZILLA_HEADER)]
    headers += [(licence, GNU_HEADER.format(subject=subject, name=name, version=version))
                for licence, name, version in GNU_LICENCES for subject in ("program", "library", "file", "software")]
    return short + tags + full_texts() + headers


def _canonical_line(line: Column) -> Column:
    words = F.translate(F.lower(line), _PUNCTUATION, " " * len(_PUNCTUATION))
    words = F.replace(words, F.lit("licence"), F.lit("license"))
    words = F.replace(words, F.lit("licenced"), F.lit("licensed"))
    words = F.replace(words, F.lit("https "), F.lit("http "))
    words = F.regexp_replace(words, r"\b(version |v)(?=\d)|(?<=\d) 0\b|(?<=gpl)v(?=\d)", " ")
    return F.trim(F.regexp_replace(words, " {2,}", " "))


def canonical_lines(text: Column) -> Column:
    """The canonical form of each line; copyright lines become empty."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(
        F.lower(line).rlike(_COPYRIGHT_LINE), F.lit("")).otherwise(_canonical_line(line)))


def _whole(lines: Column) -> Column:
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def _paragraphs(lines: Column) -> Column:
    """(line, text) of each run of two or more lines between empty ones; ``line`` counts from 1."""
    starts = F.filter(F.transform(lines, lambda line, i: F.when(
        (line != "") & ((i == 0) | (F.get(lines, i - 1) == "")), i + 1)), lambda i: i.isNotNull())
    texts = F.split(F.trim(F.array_join(lines, "\n"), F.lit("\n")), "\n{2,}")
    runs = F.zip_with(starts, texts, lambda line, text: F.struct(line.alias("line"), text.alias("text")))
    return F.transform(F.filter(runs, lambda run: run["line"].isNotNull() & run["text"].contains("\n")),
                       lambda run: F.struct(run["line"].alias("line"),
                                            F.translate(run["text"], "\n", " ").alias("text")))


def notice_digests(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """canonical text, digest and licence of each notice; the first licence wins where two share a text."""
    ranked = spark.createDataFrame([(i, *x) for i, x in enumerate(notices)], "rank int, licence string, text string")
    return (ranked.withColumn("text", _whole(canonical_lines(F.col("text"))))
            .groupBy("text", F.sha2("text", 256).alias("digest"))
            .agg(F.min(F.struct("rank", "licence"))["licence"].alias("licence")))


def _long_notices(texts: list[str]) -> dict[str, list[int]]:
    """How many words the long notices have, by opening; one that holds another long notice adds nothing."""
    long = [f" {text} " for text in texts if text.count(" ") >= LONG_NOTICE - 1]
    found: dict[str, set[int]] = {}
    for text in long:
        if not any(other in text for other in long if other != text):
            words = text.split()
            found.setdefault(" ".join(words[:OPENING]), set()).add(len(words))
    return {opening: sorted(sizes) for opening, sizes in found.items()}


def _words_of(lines: Column) -> Column:
    """All words, each with its line."""
    return F.flatten(F.transform(lines, lambda line, i: F.transform(
        F.filter(F.split(line, " "), lambda word: word != ""),
        lambda word: F.struct((i + 1).alias("line"), word.alias("word")))))


def _inside(words: str, notices: dict[str, list[int]]) -> Column:
    """(line, digest) of as many words as the long notices have, wherever an opening stands in ``words``."""
    sizes = F.create_map(*(x for opening, n in notices.items() for x in (F.lit(opening), F.array(*map(F.lit, n)))))

    def text(start: Column, size: Column) -> Column:
        return F.array_join(F.transform(F.slice(words, start, size), lambda word: word["word"]), " ")

    starts = F.filter(F.transform(F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1))), lambda i: F.struct(
        i.alias("at"), text(i, F.lit(OPENING)).alias("opening"))), lambda start: start["opening"].isin(list(notices)))
    return F.flatten(F.transform(starts, lambda start: F.transform(
        F.try_element_at(sizes, start["opening"]), lambda size: F.struct(
            F.get(words, start["at"] - 1)["line"].alias("line"),
            F.sha2(text(start["at"], size), 256).alias("digest")))))


def find_licences(documents: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Every notice in ``documents``: doc_id, line, licence and digest.

    ``line`` counts from 1, and is the one where the notice begins; 0 stands for a document that is a
    notice as a whole.  Null and empty texts have none; repeated rows repeat their notices.
    ``notices`` is a short list, so its digests are always broadcast.
    """
    spark = documents.sparkSession
    known = spark.createDataFrame(notice_digests(spark, notices or known_notices()).collect(),
                                  "text string, digest string, licence string")
    long = _long_notices([row.text for row in known.select("text").collect()])
    lines = documents.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    texts = lines.select("doc_id", _whole(F.col("lines")).alias("whole"), "lines",
                         _paragraphs(F.col("lines")).alias("paragraphs"))
    single = F.transform("lines", lambda line, i: F.struct((i + 1).alias("line"), line.alias("text")))
    parts = F.filter(F.concat("paragraphs", single), lambda part: part["text"] != "")
    whole = F.array(F.struct(F.lit(0).alias("line"), F.col("whole").alias("text")))
    digests = F.transform(F.concat(whole, parts), lambda part: F.struct(
        part["line"].alias("line"), F.sha2(part["text"], 256).alias("digest")))
    found = texts.select("doc_id", "whole", "lines", digests.alias("_digests"))
    if long:
        opened = reduce(or_, (F.col("whole").contains(opening) for opening in long))
        found = (found.withColumn("_words", F.when(opened, _words_of(F.col("lines"))))
                 .withColumn("_digests", F.when(F.col("_words").isNull(), F.col("_digests"))
                             .otherwise(F.array_distinct(F.concat("_digests", _inside("_words", long))))))
    # An inner one would first compute all digests to see whether there are any.
    return (found.select("doc_id", F.inline_outer("_digests"))
            .join(F.broadcast(known), "digest").select("doc_id", "line", "licence", "digest"))
