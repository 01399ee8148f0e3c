"""Licence scan: which licence covers each file of a source tree.

An SPDX tag names the licence. Otherwise the words around every cue, such as
"licensed" or "hereby", are compared with notices and with the titles and key
clauses of licence texts, by the cosine of their TF-IDF vectors in windows of the
template's length, so a notice may stand anywhere in a line and go on in the
next. A file without a notice of its own inherits the licence of the nearest
directory above it that holds a licence file. Everything runs on built-in
functions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.lookup import attach
from ..session import materialize

# Licence identifier, wording, and the words without which a window is no match.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0", "apache 2"),
    ("Apache-2.0", "Apache License Version 2.0", "apache 2"),
    ("MIT", "Released under the MIT License", "mit"),
    ("MIT", "Licensed under MIT", "mit"),
    ("MIT", "MIT License", "mit"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
     "hereby obtaining"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
     "software", "hereby organization"),
    ("ISC", "with or without fee is hereby granted, provided that the above copyright notice and this permission notice "
     "appear in all copies", "fee appear"),
    ("0BSD", "with or without fee is hereby granted. The software is provided", "fee granted provided"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted",
     "redistribution binary"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this "
     "software", "contributors endorse"),
    # Here the disclaimer follows the second clause.
    ("BSD-2-Clause", "other materials provided with the distribution. This software is provided by",
     "materials distribution software"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0", "mozilla 2"),
    ("MPL-2.0", "Mozilla Public License Version 2.0", "mozilla 2"),
    ("MPL-1.1", "Mozilla Public License Version 1.1", "mozilla 1.1"),
    ("Artistic-2.0", "The Artistic License 2.0", "artistic 2"),
    ("BlueOak-1.0.0", "Blue Oak Model License Version 1.0.0", "oak model 1"),
    ("Python-2.0", "Python Software Foundation License Version 2", "python 2"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2", "documentation 2"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3", "documentation 3"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0", "cc0"),
    ("CC0-1.0", "CC0 1.0 Universal", "cc0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain", "unencumbered domain"),
    ("LicenseRef-Proprietary", "All rights reserved", "rights reserved"),
]
for _id, _name, _version in (
        ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
        ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
        ("AGPL-3.0", "Affero General", "3")):
    TEMPLATES += [(_id, _notice, f"{_name} Public {_version}") for _notice in (
        f"This work is licensed under the GNU {_name} Public License, version {_version}",
        f"GNU {_name} Public License version {_version}",
        f"under the terms of the GNU {_name} Public License as published by the Free Software Foundation; either version "
        f"{_version} of the License")]
for _id, _name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    TEMPLATES += [(f"CC-{_id}-4.0", f"Licensed under CC {_id} 4.0", f"cc {_id} 4"),
                  (f"CC-{_id}-4.0", f"Licensed under CC-{_id}-4.0", f"cc-{_id}-4"),
                  (f"CC-{_id}-4.0", f"Creative Commons {_name} 4.0 International Public License", f"{_name} 4")]
# Weaker evidence, which counts only where a text holds nothing better: the
# sentence that BSD licences share, then the reservation that many notices begin with.
WEAK = {"Redistribution and use in source and binary forms, with or without modification, are permitted": 1,
        "All rights reserved": 2}
# A text that holds one of these phrases in any case is compared with the templates,
CUES = r"licen[sc]|hereby|redistribution\W+and\W+use|public\W+domain|rights\W+reserved|cc\W+by|cc0|spdx"
# around each of these words.
CUE_WORDS = r"licen[sc]|^(hereby|redistribution|endorse|materials|domain|reserved|cc|cc0)$|^cc-by"
SPDX = r"(?i:spdx-license-identifier):[ \t]*(\(*[\w.+-]*[\w+]\)*(?: +(?:AND|OR|WITH) +\(*[\w.+-]*[\w+]\)*)*)"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)(\.[a-z]+)?$"
SIGNS = ".,;:!?()[]{}<>\"'`*/#|\t\r\n"


def split_words(text: str | Column) -> Column:
    """Lower-case words and empty strings; signs but hyphens separate words."""
    column = F.col(text) if isinstance(text, str) else text
    return F.split(F.translate(F.lower(column), SIGNS, " " * len(SIGNS)), " ")


def words(text: str | Column) -> Column:
    return F.filter(split_words(text), lambda w: F.btrim(w, F.lit("-")) != "")


def has_cue(text: str | Column) -> Column:
    """True where a text speaks of licensing."""
    return F.lower(F.col(text) if isinstance(text, str) else text).rlike(CUES)


def _template_words(spark) -> list[tuple[str, int, list[str], list[str]]]:
    """Licence, weakness, words and necessary words of every template."""
    rows = spark.createDataFrame([(licence, WEAK.get(notice, 0), notice, names) for licence, notice, names in TEMPLATES],
                                 "licence string, weak int, notice string, names string")
    return [tuple(r) for r in rows.select("licence", "weak", words("notice"), words("names")).collect()]


def _let(value: Column, use) -> Column:
    """``use(value)``: a lambda's variable is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def term_weights(files: DataFrame, vocabulary: list[str]) -> tuple[dict[str, float], float]:
    """Inverse document frequency of every template word over all files, and
    that of a word that no template has, which counts as the rarest."""
    known = F.array_intersect(split_words("text"), F.array(*map(F.lit, vocabulary)))
    counts = {r["w"]: r["count"] for r in files.select(F.explode(known).alias("w")).groupBy("w").count().collect()}
    total = files.count()
    return ({w: 1 + log((total + 1) / (counts.get(w, 0) + 1)) for w in vocabulary}, 1 + log(total + 1))


def best_notice(text: str, templates: list, idf: dict[str, float], rare: float, threshold: float) -> Column:
    """The notice (weak, away, at, licence) that a text resembles most, null below
    ``threshold``; ``away`` is the negative cosine and ``at`` the place."""
    # As SQL text, since thousands of literal columns take seconds to make.
    def pairs(weights: dict[str, float]) -> str:
        return "map(" + ", ".join(f"'{w}', {x!r}D" for w, x in weights.items()) + ")"

    def template(licence: str, weak: int, tokens: list[str], names: list[str]) -> str:
        counts = {w: tokens.count(w) for w in tokens}
        own = sum((idf[w] * n) ** 2 for w, n in counts.items()) ** 0.5
        terms = pairs({w: n * idf[w] ** 2 / own for w, n in counts.items()})
        return (f"named_struct('licence', '{licence}', 'weak', {weak}, 'size', {len(tokens)}, "
                f"'names', array({', '.join(map(repr, names))}), 'terms', {terms})")

    known = F.expr(f"array({', '.join(template(*t) for t in templates)})")
    weights = F.expr(pairs(idf))
    longest = max(len(tokens) for _, _, tokens, _ in templates)

    def norm(window: Column) -> Column:
        def add(s: Column, w: Column) -> Column:
            # The n-th occurrence of a word adds 2n - 1 squares of its weight.
            n = F.when(s["word"] == w["word"], s["n"]).otherwise(F.lit(0.0))
            return F.struct(w["word"].alias("word"), (n + 1).alias("n"), (s["sum"] + w["square"] * (2 * n + 1)).alias("sum"))

        start = F.struct(F.lit("").alias("word"), F.lit(0.0).alias("n"), F.lit(0.0).alias("sum"))
        return F.sqrt(F.aggregate(F.array_sort(window), start, add, lambda s: s["sum"]))

    def cosine(window: Column, t: Column) -> Column:
        dot = F.aggregate(window, F.lit(0.0), lambda s, w: s + F.coalesce(t["terms"][w["word"]], F.lit(0.0)))
        return F.when(F.size(F.array_except(t["names"], window["word"])) == 0, F.round(dot / norm(window), 6))

    def around(tokens: Column, at: Column) -> Column:
        """The best of all windows that hold the cue at ``at``."""
        first = F.greatest(at - longest + 1, F.lit(1))
        weighed = F.transform(F.slice(tokens, first, at - first + longest), lambda w: F.struct(
            w.alias("word"), F.pow(F.coalesce(weights[w], F.lit(rare)), F.lit(2.0)).alias("square")))

        def compare(near: Column) -> Column:
            cue = at - first + 1

            def best(t: Column) -> Column:
                starts = F.sequence(F.greatest(cue - t["size"] + 1, F.lit(1)), cue)
                return F.array_max(F.transform(starts, lambda i: _let(F.slice(near, i, t["size"]), lambda w: cosine(w, t))))

            possible = F.filter(known, lambda t: F.size(F.array_except(t["names"], near["word"])) == 0)
            scores = F.transform(possible, lambda t: F.struct(
                t["weak"].alias("weak"), (-best(t)).alias("away"), at.alias("at"), t["licence"].alias("licence")))
            return F.array_min(F.filter(scores, lambda s: s["away"] <= -threshold))

        return _let(weighed, compare)

    def scan(tokens: Column) -> Column:
        places = F.filter(F.transform(tokens, lambda w, i: F.when(w.rlike(CUE_WORDS), i + 1)), lambda i: i.isNotNull())
        return F.array_min(F.transform(places, lambda at: around(tokens, at)))

    return _let(words(text), scan)


def scan_licences(files: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Licence of every file (path, text; other columns are ignored).

    Returns path, licence (null: unknown), similarity, evidence ("file" for a
    licence file, "header" for a notice in the text, "directory" if inherited)
    and licence_path (where the evidence is). The first SPDX tag of a text counts
    as it is written, with similarity 1. Without one the best notice at or above
    ``threshold`` wins, and the first of equally good ones; "All rights reserved"
    counts only where there is no other. Of several licence files in a directory
    the most similar wins, ties go to the smaller licence name. Null texts are
    empty, a file with a null path inherits nothing, and repeated rows each get a row.
    """
    templates = _template_words(files.sparkSession)
    vocabulary = sorted({w for _, _, tokens, _ in templates for w in tokens})
    files = files.select("path", F.coalesce("text", F.lit("")).alias("text"))
    idf, rare = term_weights(files, vocabulary)

    is_file = F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False))
    tag = F.regexp_extract("text", SPDX, 1)
    tagged = F.struct(F.lit(0).alias("weak"), F.lit(-1.0).alias("away"), F.lit(0).alias("at"), tag.alias("licence"))
    # Only texts with a notice are compared; the others pass with null. The
    # written table is small and read by every later step.
    best = F.when(tag != "", tagged).otherwise(best_notice("text", templates, idf, rare, threshold))
    found = materialize(files.select("path", is_file.alias("is_file"), F.when(has_cue("text"), best).alias("best")),
                        "licences")
    found = found.select("path", "is_file", F.col("best.licence").alias("own"), (-F.col("best.away")).alias("own_similarity"))

    folder = F.regexp_replace("path", r"[^/]*$", "")
    by_folder = (found.where("is_file and own is not null").groupBy(folder.alias("folder"))
                 .agg(F.min(F.struct((-F.col("own_similarity")).alias("away"), "own", "path")).alias("up")))
    # Every folder of the tree meets the licence files above it; the nearest wins.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)),
                        lambda n: F.concat_ws("/", F.slice(parts, 1, n - 1), F.lit("")))
    folders = found.where("path is not null").select(folder.alias("folder")).distinct()
    nearest = (attach(folders.select(F.col("folder").alias("at"), F.explode(F.array_distinct(above)).alias("folder")),
                      by_folder, ["folder"], how="inner")
               .groupBy(F.col("at").alias("folder")).agg(F.max_by("up", F.length("folder")).alias("up")))
    joined = attach(found.withColumn("folder", folder), nearest, ["folder"])
    own = F.col("own").isNotNull()
    return joined.select(
        "path", F.coalesce("own", "up.own").alias("licence"),
        F.coalesce("own_similarity", -F.col("up.away")).alias("similarity"),
        F.when(own & F.col("is_file"), "file").when(own, "header")
        .when(F.col("up").isNotNull(), "directory").alias("evidence"),
        F.when(own, F.col("path")).otherwise(F.col("up.path")).alias("licence_path"))
