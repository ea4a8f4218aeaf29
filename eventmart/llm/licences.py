"""Licence scan: passages whose words are nearly those of a licence text or notice.

A passage and a template are compared by the Dice coefficient of their sets of word pairs.  At a
given least likeness their numbers of pairs can't be far apart, so most passages are passed over by
their length alone.  Everything is DataFrame functions over one row at a time: nothing is shuffled.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.session import entry_point
from eventmart.sources.tables import read_table

#: Usual wordings by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License. See the LICENSE file in the project root for license information."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
            "persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                         "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                         "option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                     "following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]
LIKENESS = 0.8


def word_pairs(text: str) -> list[str]:
    words = re.findall("[a-z0-9]+", text.lower())
    return list(dict.fromkeys(map(" ".join, zip(words, words[1:]))))


def passages(text: Column) -> Column:
    """The words of each line, of each paragraph of several lines, and of the whole text, in lower case."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{Nd}\n]+", " ")
    units = F.array_distinct(F.concat(F.split(plain, "\n"), F.split(plain, r"\n *\n"), F.array(plain)))
    return F.transform(units, lambda unit: F.split(F.trim(F.translate(unit, "\n", " ")), " +"))


def bounds(pairs: int, likeness: float) -> tuple[int, int]:
    """The least and the largest number of pairs that can be this alike to a set of ``pairs``."""
    ratio, rounding = likeness / (2 - likeness), 1e-9
    return math.ceil(pairs * ratio - rounding), math.floor(pairs / ratio + rounding)


def find_licences(docs: DataFrame, likeness: float = LIKENESS, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``docs`` with ``licences``: the name of each licence found and the likeness of the best passage.

    A passage names the template it is most alike to.  The most alike licence comes first.  A null or empty text has none.  Every row stays.
    """
    known = [(name, pairs) for name, text in templates if (pairs := word_pairs(text))]
    low = min(bounds(len(pairs), likeness)[0] for _, pairs in known)
    high = max(bounds(len(pairs), likeness)[1] for _, pairs in known)
    # A passage has a pair less than words at most, and a pair less than distinct words at least.
    sized = docs.withColumn("_words", F.filter(passages(F.col("text")), lambda words: (F.size(words) - 1 >= low) & (
        F.size(F.array_distinct(words)) - 1 <= high)))
    paired = sized.withColumn("_pairs", F.transform("_words", lambda words: F.array_distinct(F.zip_with(
        F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1), lambda a, b: F.concat_ws(" ", a, b)))))

    def compared(own: Column, name: str, pairs: list[str]) -> Column:
        common = F.size(F.array_intersect(own, F.array(*map(F.lit, pairs))))
        score = F.when(F.size(own).between(*bounds(len(pairs), likeness)), 2 * common / (F.size(own) + len(pairs)))
        return F.struct(F.coalesce(score, F.lit(0.0)).alias("likeness"), F.lit(name).alias("licence"))

    best = F.transform("_pairs", lambda own: F.array_max(F.array(*[compared(own, *one) for one in known])))
    near = paired.withColumn("_near", F.array_distinct(F.filter(best, lambda one: one.likeness >= likeness)))
    # Of several passages that name one licence, the best counts.
    first = F.filter("_near", lambda one: ~F.exists("_near", lambda other: (other.licence == one.licence) & (other.likeness > one.likeness)))
    return near.withColumn("licences", F.reverse(F.array_sort(first))).drop("_words", "_pairs", "_near")


@entry_point
def run_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licences it names."""
    found = find_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.col("licences.licence").alias("licences"), F.col("licences.likeness").alias("likeness"))
