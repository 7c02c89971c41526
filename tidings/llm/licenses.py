"""Licence scans: whole texts and whole lines looked up by the digest of their canonical form."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that mean the same in a licence: pattern and canonical form.
EQUIVALENTS = [
    (r"\b(sub)?licen[cs](e|es|ed|ing|ee|ees|or|ors)\b", "$1licens$2"),
    (r"\bhttps?://(www\.)?", ""),
    (r"\b(version |v\.? ?)(\d+)(\.0+)?\b", "$2"),
    (r"\bcopyright (holder|owner)(s?)\b", "copyright holder$2"),
    (r"\bnon[- ]commercial\b", "noncommercial"),
    (r"\bmerchantibility\b", "merchantability"),
]
_OWNER = r"(?im)^[^\p{L}\p{N}©(\n]*(copyright|\(c\)|©)[^\n]*(\d{4}|\(c\)|©|all rights reserved)[^\n]*$"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ISC_END = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.

"""
_BSD_NAME = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.

"""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Where a licence's terms end; instructions for its use may follow, and are often left out.
_END = "END OF TERMS AND CONDITIONS"
#: Whole texts of longer licences, in files named by SPDX identifier.
_WHOLE = sorted((f.name.removesuffix(".txt"), f.read_text("utf-8"))
                for f in files("tidings.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt"))

#: Licence texts and customary one-line notices, by SPDX identifier; pass your own list for more.
KNOWN = [
    *_WHOLE, *((name, text.split(_END)[0] + end) for name, text in _WHOLE if _END in text for end in ("", _END)),
    ("BSD-3-Clause", _BSD + _BSD_NAME + _BSD_END), ("BSD-2-Clause", _BSD + _BSD_END),
    ("MIT", _MIT), ("MIT", "MIT License\n\n" + _MIT),
    ("ISC", _ISC + "\n\n" + _ISC_END), ("ISC", "ISC License\n\n" + _ISC + "\n\n" + _ISC_END),
    ("0BSD", _ISC.split(", provided")[0] + ".\n\n" + _ISC_END),
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("CC0-1.0", "Licensed under CC0 1.0."),
]


def canonical(text: Column) -> Column:
    """Lower case, no copyright lines, one form of each spelling, no punctuation; lines stay apart."""
    out = F.lower(F.regexp_replace(text, _OWNER, ""))
    for pattern, form in EQUIVALENTS:
        out = F.regexp_replace(out, pattern, form)
    return F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")


def _joined(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def find_licenses(docs: DataFrame, known: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """Match each whole text, and each whole line of it, with known licence texts.

    Both sides are brought to a canonical form and joined on its SHA-256 digest, so case,
    punctuation, line breaks, copyright lines and equivalent spellings do not matter, but any
    other word does.  Only forms as long as a known one are digested.  ``known`` is a list of
    (identifier, text) and is broadcast.

    Returns a row for each match: doc_id, line (from 1; 0 for the whole text), license, digest.
    Null and empty texts match nothing; repeated rows match each; a document without a
    licence, like an empty table, gives no rows.
    """
    spark = docs.sparkSession
    texts = spark.createDataFrame([(k, t) for k, t in known], "license string, text string")
    digests = texts.select("license", _joined(canonical(F.col("text"))).alias("form")).distinct()
    lengths = F.array(*[F.lit(r[0]) for r in digests.select(F.length("form")).distinct().collect()]).cast("array<int>")
    digests = digests.select("license", F.sha2("form", 256).alias("digest"))
    lines = F.split(F.col("form"), "\n")
    units = F.concat(F.array(F.struct(F.lit(0).alias("line"), _joined(F.col("form")).alias("form"))),
                     F.when(F.size(lines) > 1, F.transform(lines, lambda x, i: F.struct(
                         (i + 1).alias("line"), F.trim(x).alias("form"))))
                      .otherwise(F.array().cast("array<struct<line:int,form:string>>")))
    fitting = F.filter(units, lambda u: F.array_contains(lengths, F.length(u["form"])))
    rows = docs.select("doc_id", canonical(F.coalesce("text", F.lit(""))).alias("form")) \
               .select("doc_id", F.explode(fitting).alias("unit"))
    rows = rows.select("doc_id", "unit.line", F.sha2("unit.form", 256).alias("digest"))
    return rows.join(F.broadcast(digests), "digest").select("doc_id", "line", "license", "digest")
