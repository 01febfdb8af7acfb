"""Licences of files: from their own notices, else from the nearest directory with a licence file.

Notices are compared with templates by the cosine of their TF-IDF vectors. Both
steps are joins and grouped sums.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import let
from tessera.session import persist_cut

MIN_SIMILARITY = 0.7
# Usual notices by licence: one-liners, standard headers, and the titles or grants that full licence texts begin with.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    *((f"{short}-{version}", text.format(name=name, number=version.removesuffix(".0"), date=date))
      for short, name, version, date in (
          ("GPL", "General", "2.0", "June 1991"), ("GPL", "General", "3.0", "29 June 2007"),
          ("LGPL", "Lesser General", "2.1", "February 1999"), ("LGPL", "Lesser General", "3.0", "29 June 2007"),
      )
      for text in (
          "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free Software Foundation, either version {number} of the License, or (at your option) any later version.",
          "GNU {name} Public License Version {number}, {date}",
      )),
    ("GPL", "GNU General Public License"),
    ("LGPL", "GNU Lesser General Public License"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("proprietary", "All rights reserved"),
)
# Licences that a notice names only if it says no more: those without their version, and the copyright formula.
VAGUE = ("GPL", "LGPL", "proprietary")
# Notices wrapped over several lines: blocks of so many lines, from a telling line or up to two lines before it.
BLOCK_LINES = (2, 3, 4, 6, 9)
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)[^/]*$"
# Words of any text, which the vectors leave out.
COMMON_WORDS = frozenset(
    "a an and any are as by file for form free from in is may no not of or other person subject that the this to under "
    "use v with without work you".split()
)
_TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"


def _vectors(templates) -> tuple[dict[str, float], list[tuple[str, int, str, float]]]:
    """Inverse document frequencies over the templates, and their unit vectors as rows."""
    terms = [Counter(t for t in re.findall(_TERM, text.lower()) if t not in COMMON_WORDS) for _, text in templates]
    found = Counter(t for some in terms for t in some)
    idf = {t: math.log(1 + len(terms) / n) for t, n in found.items()}
    rows = []
    for k, ((licence, _), some) in enumerate(zip(templates, terms)):
        norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in some.items()))
        rows += [(licence, k, t, n * idf[t] / norm) for t, n in some.items()]
    return idf, rows


def _version(licence: str) -> str | None:
    """The version that a notice must have for this licence, where the licence is known by several."""
    name, _, version = licence.rpartition("-")
    return version.removesuffix(".0") if name in VAGUE else None


def _telling_terms(rows, least: float) -> set[str]:
    """Terms of which a notice needs at least one to reach the similarity ``least`` to any template.

    Without them, what is left of any template's unit vector is too short. Long
    terms are taken first, since few texts without a notice have those.
    """
    telling, by_template = set(), {}
    for _, k, term, weight in rows:
        by_template.setdefault(k, []).append((weight, term))
    for some in by_template.values():
        left = 1.0
        for weight, term in sorted(some, key=lambda one: (-len(one[1]), one)):
            if left < least**2:
                break
            telling.add(term)
            left -= weight**2
    return telling


def own_licenses(files: DataFrame, templates=TEMPLATES, least: float = MIN_SIMILARITY) -> DataFrame:
    """(path, license, similarity) of files with a notice, the most similar one.

    Notices are lines, blocks of adjacent lines, or whole licence files. Those in
    ``VAGUE`` count if there is no other. Ties go to the first licence by name.
    """
    spark = files.sparkSession
    idf, rows = _vectors(templates)
    weights = spark.createDataFrame(
        [(*row, row[2] == _version(row[0]), _version(row[0]) is None) for row in rows],
        "license string, template int, term string, weight double, version boolean, any_version boolean",
    )
    known = spark.createDataFrame(sorted(idf.items()), "term string, idf double")  # both bounded by the templates
    terms = sorted(_telling_terms(rows, least))
    # Most texts have none of these terms, nor the longest part of one, and need no search by line.
    parts = sorted({max(re.split("[.-]", term), key=len) for term in terms})
    files = files.where(F.arrays_overlap(F.split(F.lower("text"), "[^a-z0-9]+"), F.lit(parts)))
    def counted(line: Column) -> Column:
        terms = F.filter(F.regexp_extract_all(F.lower(line), F.lit(_TERM), F.lit(0)), lambda t: ~t.isin(*COMMON_WORDS))
        return let(terms, lambda some: F.struct(F.filter(some, lambda t: t.isin(*idf)).alias("known"), F.size(some).alias("all")))

    def may_match(some: Column) -> Column:
        # No term weighs more than those of no template, so without enough known ones no template is near.
        known = F.flatten(F.transform(some, lambda line: line["known"]))
        unknown = F.aggregate(some, F.lit(0), lambda n, line: n + line["all"] - F.size(line["known"]))
        needed = unknown * least**2

        def square(known: Column) -> Column:
            each = F.transform(F.array_distinct(known), lambda t: F.size(F.filter(known, lambda other: other == t)))
            return F.aggregate(each, F.lit(0).cast("long"), lambda total, n: total + n.cast("long") * n)

        enough = 1 - least**2 + 1e-9
        return let(known, lambda k: (F.size(k).cast("double") * F.size(k) * enough >= needed) & (square(k) * enough >= needed))

    def notices_at(lines: Column, counts: Column) -> Column:
        told = F.array_compact(F.transform(counts, lambda line, k: F.when(F.exists(line["known"], lambda t: t.isin(*terms)), k)))
        starts = F.array_distinct(F.flatten(F.transform(told, lambda k: F.sequence(F.greatest(k - 2, F.lit(0)), k))))

        def notice(k: Column, n: int) -> Column:
            return F.when(may_match(F.slice(counts, k + 1, n)), F.array_join(F.slice(lines, k + 1, n), "\n"))

        blocks = F.flatten(F.transform(starts, lambda k: F.array(*(notice(k, n) for n in BLOCK_LINES))))
        whole = F.when(F.col("path").rlike(LICENSE_FILE) & may_match(counts), F.array_join(lines, "\n"))
        return F.array_compact(F.concat(F.transform(told, lambda k: notice(k, 1)), blocks, F.array(whole)))

    found = let(F.split("text", "\n"), lambda lines: let(F.transform(lines, counted), lambda counts: notices_at(lines, counts)))
    notices = files.select("path", F.explode_outer(F.array_distinct(found)).alias("notice")).select(
        "path", F.xxhash64("notice").alias("notice"), F.lower("notice").alias("text")
    )
    notices = notices.where("text is not null")  # an inner explode would work the notices out twice
    notices = persist_cut(notices.distinct(), "notices")  # read several times below; the texts only once
    terms = (
        notices
        .select("path", "notice", F.explode(F.regexp_extract_all("text", F.lit(_TERM), F.lit(0))).alias("term"))
        .where(~F.col("term").isin(*COMMON_WORDS))
        .groupBy("path", "notice", "term")
        .count()
        .join(F.broadcast(known), "term", "left")
        .select("path", "notice", "term", (F.col("count") * F.coalesce("idf", F.lit(math.log(1 + len(templates))))).alias("value"))
    )
    norms = terms.groupBy("path", "notice").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("norm"))
    dots = (
        terms.join(F.broadcast(weights), "term")
        .groupBy("path", "notice", "template", "license")
        .agg(
            F.sum(F.col("value") * F.col("weight")).alias("dot"),
            F.max(F.col("version") | F.col("any_version")).alias("has_version"),
        )
        .where("has_version")
    )
    return (
        dots.join(norms, ["path", "notice"])
        .select("path", "license", F.round(F.col("dot") / F.col("norm"), 9).alias("similarity"))
        .where(F.col("similarity") >= least)
        .groupBy("path")
        .agg(F.min(F.struct(F.col("license").isin(*VAGUE).alias("vague"), (-F.col("similarity")).alias("s"), "license")).alias("best"))
        .select("path", "best.license", (-F.col("best.s")).alias("similarity"))
    )


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan(files: DataFrame, templates=TEMPLATES, least: float = MIN_SIMILARITY) -> DataFrame:
    """The licence of every file.

    ``files`` has a path and a text. Returns one row per path: path, license,
    similarity, and inherited_from: null for the file's own notice, else the
    directory whose licence file covers it. The nearest directory wins; of
    several licence files in it, the most similar one. Files that nothing
    covers have a null license. Null and empty texts have no notice; rows with
    a null path are left out.
    """
    files = files.select("path", "text").where("path is not null")
    own = own_licenses(files, templates, least)
    covers = (
        own.where(F.col("path").rlike(LICENSE_FILE))
        .groupBy(_directory(F.col("path")).alias("ancestor"))
        .agg(F.min(F.struct((-F.col("similarity")).alias("s"), "license")).alias("best"))
        .select("ancestor", F.col("best.license").alias("covering"), (-F.col("best.s")).alias("covering_similarity"))
    )
    paths = files.select("path").distinct()
    # Directories are far fewer than files, so the search upwards is done once for each.
    parts = F.split("directory", "/")
    directories = paths.select(_directory(F.col("path")).alias("directory")).distinct()
    upwards = directories.select(
        "directory",
        F.explode(
            F.array_union(
                F.array(F.lit("")),
                F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/")),
            )
        ).alias("ancestor"),
    )
    nearest = (
        upwards.join(covers, "ancestor")
        .groupBy("directory")
        .agg(F.max_by(F.struct("ancestor", "covering", "covering_similarity"), F.length("ancestor")).alias("near"))
        .select("directory", "near.*")
    )
    return (
        paths.join(own, "path", "left")
        .withColumn("directory", _directory(F.col("path")))
        .join(nearest, "directory", "left")
        .select(
            "path",
            F.coalesce("license", "covering").alias("license"),
            F.coalesce("similarity", "covering_similarity").alias("similarity"),
            F.when(F.col("license").isNull(), F.col("ancestor")).alias("inherited_from"),
        )
    )
