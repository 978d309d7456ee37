"""Licenses of texts, by the sentences that grant them.

A text's sentences are normalized, and those that speak of licensing are mapped to
the identifiers of known license sentences.  The sequence of identifiers is then
matched against ordered rules, the more specific first; each match uses up its
sentences, so one text can hold several licenses.  Lines with an SPDX tag name
licenses by their identifiers and are read as such.

All steps are DataFrame functions over one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.tables import read_table

# A sentence without any of these has no license identifier.
TOPIC = (
    r"licen[sc]e|copyright|warrant|redistribut|permission|free software|public domain|endorse"
    r"|rights reserved|(cc|creative commons)[ -]by|cc0|unencumbered software|disclaims all"
)

# The expression after an SPDX tag, and what in it isn't a license: operators, and exceptions to one.
SPDX_LINE = r"(?i)spdx-license-identifier:[ \t]*([a-z0-9.+:() \t-]+)"
SPDX_OPERATOR = r"(?i)\bwith\s+[a-z0-9.+-]+|(?<![a-z0-9.+-])(and|or)(?![a-z0-9.+-])|[()]"

# Known license sentences: identifier, and a pattern within the normalized sentence.
SENTENCES = {
    "mit-named": r"\b(released|licensed|distributed|available) under the (terms of the )?mit license",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"copyright notice and this permission notice shall be included",
    "as-is": r"(software|code) is provided .{0,60}as is.*? without warrant|provided .{0,60}as is.*? warranties",
    "apache-2-named": r"licensed under the apache license version 2\.0",
    "apache-2-compliance": r"may not use this file except in compliance with the license",
    "apache-2-copy": r"may obtain a copy of the license at",
    "apache-2-address": r"www\.apache\.org licenses license 2\.0",
    "apache-2-basis": r"distributed under the license is distributed on an as is basis",
    "gpl-3-named": r"under the (terms of the )?gnu general public license (as published ((?!version).)*)?version 3",
    "gpl-2-named": r"under the (terms of the )?gnu general public license (as published ((?!version).)*)?version 2",
    "or-later": r"or at your option any later version",
    "lgpl-3-named": r"under the (terms of the )?gnu lesser general public license (as published ((?!version).)*)?version 3",
    "lgpl-2.1-named": r"under the (terms of the )?gnu lesser general public license (as published ((?!version).)*)?version 2\.1",
    "agpl-3-named": r"under the (terms of the )?gnu affero general public license (as published ((?!version).)*)?version 3",
    "mpl-2-named": r"subject to the terms of the mozilla public license v\.? ?2\.0",
    "isc-grant": r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee",
    "cc0": r"cc0 1\.0|creative commons zero",
    "unlicense": r"free and unencumbered software released into the public domain",
    "bsd-grant": r"redistribution and use in source and binary forms",
    "bsd-source": r"redistributions of source code must retain",
    "bsd-binary": r"redistributions in binary form must reproduce",
    "bsd-endorse": r"endorse or promote products derived from this software",
    "cc-by-nc-nd-4": r"(cc|creative commons) by nc nd 4\.0",
    "cc-by-nc-sa-4": r"(cc|creative commons) by nc sa 4\.0",
    "cc-by-nc-4": r"(cc|creative commons) by nc 4\.0",
    "cc-by-sa-4": r"(cc|creative commons) by sa 4\.0",
    "cc-by-4": r"(cc|creative commons) by 4\.0",
    "all-rights": r"all rights reserved",
}

# License and the sentences that must follow one another, in order of trial.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("ISC", ["isc-grant", "as-is"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "as-is"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "as-is"]),
    # The same with the end of the copyright line that the license text begins with.
    ("MIT", ["all-rights", "mit-grant", "mit-notice", "as-is"]),
    ("ISC", ["all-rights", "isc-grant", "as-is"]),
    ("BSD-3-Clause", ["all-rights", "bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "as-is"]),
    ("BSD-2-Clause", ["all-rights", "bsd-grant", "bsd-source", "bsd-binary", "as-is"]),
    ("Apache-2.0", ["apache-2-named", "apache-2-compliance", "apache-2-copy", "apache-2-address", "apache-2-basis"]),
    ("Apache-2.0", ["apache-2-named", "apache-2-compliance", "apache-2-copy", "apache-2-basis"]),
    ("GPL-3.0-or-later", ["gpl-3-named", "or-later"]),
    ("GPL-2.0-or-later", ["gpl-2-named", "or-later"]),
    ("LGPL-3.0-or-later", ["lgpl-3-named", "or-later"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-named", "or-later"]),
    ("AGPL-3.0-or-later", ["agpl-3-named", "or-later"]),
    ("LGPL-3.0", ["lgpl-3-named"]),
    ("LGPL-2.1", ["lgpl-2.1-named"]),
    ("AGPL-3.0", ["agpl-3-named"]),
    ("MPL-2.0", ["mpl-2-named"]),
    ("CC0-1.0", ["cc0"]),
    ("Unlicense", ["unlicense"]),
    ("MIT", ["mit-named"]),
    ("Apache-2.0", ["apache-2-named"]),
    ("GPL-3.0", ["gpl-3-named"]),
    ("GPL-2.0", ["gpl-2-named"]),
    ("CC-BY-NC-ND-4.0", ["cc-by-nc-nd-4"]),
    ("CC-BY-NC-SA-4.0", ["cc-by-nc-sa-4"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("All-Rights-Reserved", ["all-rights"]),
]


def license_sentences(text: Column | str) -> Column:
    """Sentences about licensing: lower case, marks and comment signs as single spaces.

    A sentence ends at a stop before white space, but not after "v.", or at an empty line.  Colons and
    semicolons don't end one, as license notices have them between words that
    belong together.  A plus sign stays after a digit, where it means later versions.
    """
    sentences = F.split(F.lower(text), r"(?<!\bv)[.!?](?=\s|$)|\n\s*\n")
    return F.transform(
        F.filter(sentences, lambda s: s.rlike(TOPIC)),
        lambda s: F.trim(F.regexp_replace(s, r"([^\p{L}\p{N}.+]|(?<![0-9])\+)+", " ")),
    )


def tagged_licenses(text: Column | str) -> Column:
    """Licenses named in SPDX tags; "+" and "-or-later" mean the same, and "-only" adds nothing."""
    names = F.flatten(F.transform(
        F.regexp_extract_all(text, F.lit(SPDX_LINE), F.lit(1)),
        lambda line: F.split(F.regexp_replace(line, SPDX_OPERATOR, " "), r"\s+"),
    ))
    names = F.transform(names, lambda name: F.regexp_replace(F.regexp_replace(name, r"\+$", "-or-later"), "(?i)-only$", ""))
    return F.filter(names, lambda name: name.rlike("[A-Za-z]"))


def _identifiers(sentences: Column) -> Column:
    """Identifiers of all known license sentences within each sentence, in order; "unknown" where there is none."""
    known = F.lit("|".join(f"(?:{pattern})" for pattern in SENTENCES.values()))

    def name_of(part: Column) -> Column:
        found = F.lit(None).cast("string")
        for name, pattern in reversed(SENTENCES.items()):
            found = F.when(part.rlike(f"^(?:{pattern})$"), name).otherwise(found)
        return found

    parts = F.transform(sentences, lambda s: F.regexp_extract_all(s, known, F.lit(0)))
    return F.flatten(F.transform(
        parts, lambda found: F.when(F.size(found) > 0, F.transform(found, name_of)).otherwise(F.array(F.lit("unknown")))
    ))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licenses of each text.

    Returns for each input row ``doc_id, licenses`` (each once, those of SPDX tags
    first, then in order of the text), the ``sentence_ids`` found, and ``n_unmatched``, how many of these no
    rule used.  A sentence about licensing has the identifiers of all license
    sentences it contains, or else counts once as unknown.  Null and other texts without such
    sentences have empty lists.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    none = F.array().cast("array<string>")
    rows = rows.select(
        "doc_id",
        F.when(F.col("text").rlike(SPDX_LINE), tagged_licenses("text")).otherwise(none).alias("tagged"),
        F.when(
            F.col("text").rlike(f"(?i){TOPIC}"), _identifiers(license_sentences(F.regexp_replace("text", SPDX_LINE, "\n\n")))
        ).otherwise(none).alias("sentence_ids"),
    )
    # Identifiers become a text like "<mit-grant><mit-notice>", which the rules search as patterns.
    sequences = ["".join(f"<{name}>" for name in names) for _, names in RULES]
    used = F.regexp_extract_all(
        F.array_join(F.transform("sentence_ids", lambda s: F.concat(F.lit("<"), s, F.lit(">"))), ""),
        F.lit(f"({'|'.join(sequences)})"), F.lit(1),
    )
    names = F.create_map(*(F.lit(x) for sequence, (name, _) in zip(sequences, RULES) for x in (sequence, name)))
    matched = F.aggregate(F.transform("used", lambda u: F.size(F.split(u, "<")) - 1), F.lit(0), lambda a, b: a + b)
    return rows.withColumn("used", used).select(
        "doc_id",
        F.array_distinct(F.concat("tagged", F.transform("used", lambda u: F.element_at(names, u)))).alias("licenses"),
        "sentence_ids", (F.size("sentence_ids") - matched).cast("long").alias("n_unmatched"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses of all documents of a data folder."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
