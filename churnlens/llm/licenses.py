"""Licences recognised by their sentences and the order these stand in.

The known licence texts are cut into sentences, each with an identifier, and a licence is a rule:
an ordered list of identifiers. Documents are cut the same way. A document carries a licence
if its sentences contain the rule's list in one piece. An unknown sentence breaks the list, since it may
add a condition and so make another licence. Names of owners inside a sentence don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.sizing import broadcast_if_small
from churnlens.llm.tables import small_table, stored

# Licence, kind of statement, wording. Full texts come without title and copyright line.
WORDINGS = [
    ("MIT", "text", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", "text", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", "text", """Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED."""),
    ("BSD-3-Clause", "text", """Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED."""),
    ("Apache-2.0", "notice", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License.
You may obtain a copy of the License at"""),
    ("GPL-3.0-or-later", "notice", """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""),
    ("GPL-2.0-or-later", "notice", """This program is free software; you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""),
    ("LGPL-2.1-or-later", "notice", """This library is free software; you can redistribute it and/or modify it under the
terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the
License, or (at your option) any later version."""),
    ("MPL-2.0", "notice", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""),
    ("Unlicense", "text", """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""),
    ("BSL-1.0", "notice", "Distributed under the Boost Software License, Version 1.0."),
    ("MIT", "notice", "Released under the MIT License."),
    ("MIT", "notice", "Licensed under the MIT License."),
    ("MIT", "notice", "This project is licensed under the MIT License."),
    ("Apache-2.0", "notice", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "notice", "Released under the Apache License, Version 2.0."),
    ("GPL-2.0-only", "notice", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "notice", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "notice", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "notice", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "notice", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "notice", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "notice", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "notice", "This work is dedicated to the public domain under CC0 1.0."),
]


# Parts of a sentence that name the owner, and what they are read as. A name may hold a stop.
OWNERS = [
    (r"(?is)(neither the names? of\s+).{1,200}?\s+(nor the names of)", "$1the copyright holder $2"),
    (r"(?is)(this software is provided by\s+).{1,200}?\W+(as is\W)", "$1the copyright holders and contributors $2"),
]


def sentences(text: Column) -> Column:
    """The text's sentences in order, in lower-case letters and digits with single blanks.

    A sentence ends at a stop, colon or semicolon before white space, or at a line that ends a
    sentence or paragraph; other line breaks only wrap it.
    """
    for pattern, words in OWNERS:
        text = F.regexp_replace(text, pattern, words)
    parts = F.split(text, r"(?<=[.!?:;])\s+|\n\s*\n")
    # The number or letter of a list item is no sentence of its own.
    return F.filter(F.transform(parts, lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " "))), lambda s: ~F.regexp_like(s, F.lit("^([0-9]{0,2}|[a-z])$")))


def _lines(text: Column) -> Column:
    """The same with a sentence ending at every line break, for notices in lines of their own."""
    return F.flatten(F.transform(F.split(text, "\n"), sentences))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  wordings: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """(``doc_id``, ``license``, ``kind``, ``sentence``) for each licence a document carries.

    ``sentence`` is the place of the rule's first known sentence.
    NULL and empty texts carry none. Rows without an id are not reported; repeated rows count once.
    """
    spark: SparkSession = docs.sparkSession
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    listed = small_table(spark, [(i, *w) for i, w in enumerate(wordings or WORDINGS)],
                         {"rule": "int", "license": "string", "kind": "string", "text": "string"})
    steps = listed.select("rule", "license", "kind", F.posexplode(sentences(F.col("text"))).alias("step", "sentence"))
    known = stored(steps.groupBy("sentence").agg(F.min(F.struct("rule", "step")).alias("x"))
                   .select("sentence", F.format_string("<%d.%d>", "x.rule", "x.step").alias("code")), "license-sentences")
    rules = (steps.join(known, "sentence").groupBy("rule", "license", "kind")
             .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("step", "code"))), lambda x: x["code"]), "").alias("codes")))
    found = None
    for way, cut in enumerate((sentences, _lines)):
        seen = texts.select("doc_id", F.posexplode(cut(F.col("text"))).alias("at", "sentence")).join(F.broadcast(known), "sentence")
        seen = seen.select("doc_id", F.lit(way).alias("way"), "at", "code")
        found = seen if found is None else found.union(seen)
    ordered = (found.distinct().groupBy("doc_id", "way").agg(F.sort_array(F.collect_list(F.struct("at", "code"))).alias("seen"))
               .withColumn("present", F.array_join(F.transform("seen", lambda x, i: F.when(
                   x["at"] == F.get("seen", i - 1)["at"] + 1, x["code"]).otherwise(F.concat(F.lit("|"), x["code"]))), "")))
    first = F.filter("seen", lambda x: x["code"] == F.concat(F.substring_index("codes", ">", 1), F.lit(">")))
    return (ordered.join(F.broadcast(rules), F.contains("present", "codes"))
            .groupBy("doc_id", "license", "kind").agg(F.min(F.get(first, F.lit(0))["at"]).alias("sentence")))
