"""Find licences by the digest of a canonical text.

Known licence texts and notices are brought to one form, and so is every
document and every line of it: case, punctuation, white space, copyright
statements and spellings that mean the same don't count.  Texts that are then equal have
equal digests, which one hash join finds.  A text that merely resembles a
licence, or changes its terms, has another digest and isn't reported.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names of common licences, as notices give them.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0"],
}

#: What a notice says around the name.
NOTICES = [
    f"{thing}{verb} under {the}{{name}}"
    for thing in ("", "This work is ", "This file is ", "This software is ", "This project is ", "This document is ", "This program is ")
    for verb in ("licensed", "released", "distributed", "available", "published")
    for the in ("", "the ", "the terms of the ", "a ")
]

#: Where the terms of a licence end and advice on how to apply them begins.
ADVICE = re.compile(r"\n[ \t]*(END OF TERMS AND CONDITIONS|(APPENDIX: )?How to Apply These Terms to Your New|APPENDIX: How to apply)")

#: Spellings that are read as one word, after punctuation has gone.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense",
    "non commercial": "noncommercial", "non infringement": "noninfringement", "acknowledgement": "acknowledgment",
    "recognise": "recognize", "whilst": "while", "http": "https",
}


#: A copyright statement at the start of a canonical line: a sign, or the word before a year, a sign or a placeholder.
#: It ends where a sentence of a licence begins.  Publishers' street addresses change, so they don't count either.
STATEMENT = (
    r"(?m)^ ?(?:copyright (?=c |©|\d{4}|year|yyyy|copyright|name of)|©|c (?=\d{4})|all rights reserved|\d+ (?=franklin st|temple pl))[^\n]*?"
    r"(?=$| (?:this \w+ is )?(?:licen[sc]ed|released|distributed|available|published) under "
    r"| permission (?:is hereby granted|to use)| redistribution and use| everyone is permitted| this software is provided| spdx licen[sc]e)"
)


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Set column ``name`` through a generator of one row, which keeps later uses from computing it again."""
    others = [F.col(f"`{column}`") for column in df.columns if column != name]
    return df.select(*others, F.explode(F.array(value)).alias(name))


def with_canonical_lines(texts: DataFrame, name: str) -> DataFrame:
    """Bring the lines of column ``name`` to canonical form; null stays null.

    Letters and digits stay, in lower case, and all between them on a line
    becomes one space.  Copyright statements at the start of a line go, but not
    what a licence says of copyright, nor a licence's sentence behind them.
    """
    text = F.col(name)
    texts = _once(texts, name, F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n©]+", " "))
    marks = F.contains(text, F.lit("copyright")) | F.contains(text, F.lit("all rights reserved"))
    marks |= F.contains(text, F.lit("©")) | F.contains(text, F.lit("c 1")) | F.contains(text, F.lit("c 2"))
    rest = F.regexp_replace(text, STATEMENT, "")
    return _once(texts, name, F.when(marks, F.regexp_replace(rest, "©", "")).otherwise(text))


def with_digest(texts: DataFrame, name: str) -> DataFrame:
    """Replace canonical texts by their digest: line ends count as spaces, and equivalent spellings are made one."""
    text = F.col(name)
    one_line = F.when(F.contains(text, F.lit("\n")), F.regexp_replace(text, " *\n[ \n]*", " ")).otherwise(text)
    texts = _once(texts, name, F.btrim(one_line))
    found, changed = F.lit(False), text
    for old, new in SPELLINGS.items():
        found |= F.contains(text, F.lit(old))
        changed = F.regexp_replace(changed, rf"\b{old}\b", new)
    return texts.withColumn(name, F.unhex(F.sha2(F.when(found, changed).otherwise(text).cast("binary"), 256)))


def usual_forms(key: str, text: str) -> set[str]:
    """A licence text as it is commonly given: with and without titles, and with and without advice on how to apply it."""
    names = [name for name in NAMES.get(key, []) if "License" in name]
    titles = ["", *names, *[f"The {name}" for name in names], f"The {key} License ({key})"]
    forms = set()
    legal_code = max(re.split(r"\n=+\n", text), key=len)  # what Creative Commons puts between notes of its own
    for whole in {text, legal_code, *[text[: found.start()] for found in ADVICE.finditer(text)]}:
        forms.add(whole)
        title, _, rest = whole.lstrip().partition("\n\n")
        while rest and len(title) < 160 and not re.search(r"(?i)copyright|[.:]\s*$", title):
            forms.add(rest)
            whole = rest
            title, _, rest = rest.lstrip().partition("\n\n")
        forms |= {f"{own}\n\n{whole}" for own in titles}
    return forms


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license`` and ``digest`` of the texts in the folder ``licenses`` beside this module, and of common notices."""
    files = (Path(__file__).parent / "licenses").glob("*.txt")
    texts = [(path.stem, form) for path in files for form in usual_forms(path.stem, path.read_text(encoding="utf-8"))]
    texts += [(key, notice.format(name=name)) for key, names in NAMES.items() for name in names for notice in NOTICES]
    texts += [(key, f"SPDX-License-Identifier: {key}{more}") for key in NAMES for more in ("", "-only", "-or-later")]
    table = spark.createDataFrame(texts, "license string, text string")
    digests = with_digest(with_canonical_lines(table, "text"), "text").withColumnRenamed("text", "digest")
    return digests.dropDuplicates(["digest"])


def scan(docs: DataFrame, id_col: str, text_col: str, known: DataFrame) -> DataFrame:
    """Every place where a document, or one of its lines, is a known licence text or notice.

    Returns the id column, ``line`` (from 1; 0 for the whole document) and
    ``license``.  A document of a single line is reported as a whole and by
    its line.  Null and empty texts match nothing.  ``known`` is a catalogue
    like that of ``known_licenses``, whose size doesn't depend on ``docs``.
    """
    texts = with_canonical_lines(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text")
    # Position 0 is the whole text, the others are its lines.
    parts = texts.select("id", F.posexplode(F.concat(F.array("text"), F.split("text", "\n"))).alias("line", "digest"))
    digests = with_digest(parts.filter(F.length("digest") > 1), "digest")
    return digests.join(F.broadcast(known), "digest").select(F.col("id").alias(id_col), "line", "license")
