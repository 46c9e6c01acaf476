"""Find licence notices in documents by their likeness to known notices.

Texts are normalised to lower-case words.  Their word bigrams are compared with those
of each template by the Dice coefficient, which counts repeated bigrams as often as
they occur.  A notice may be a line, a sentence, a paragraph or a whole text, so texts
are cut at line ends and after punctuation, and runs of neighbouring pieces are compared.

A coefficient of t needs sizes within a factor of (2 - t) / t, and that share of the
template's bigrams.  Only documents that hold so many of them are cut into pieces, and
all runs within those sizes are compared.  The shared bigrams of all runs from one piece
come from one pass over the bigrams that the text and the template have in common: a
bigram counts unless the run already holds it as often as the template does.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onramp.llm.working import broadcast_if_small

# Full licence texts, each in a file named after its licence.
TEXTS = Path(__file__).parent / "license_texts"
# Public licence notices as authors put them into files: (licence, notice).
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without '
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
                "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
                "GNU General Public License for more details. You should have received a copy of the GNU General Public "
                "License along with this program. If not, see <https://www.gnu.org/licenses/>."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]


def _plain(text: Column) -> Column:
    """Lower-case words of letters and digits with one space between them."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _n_bigrams(plain: Column) -> Column:
    return F.length(plain) - F.length(F.replace(plain, F.lit(" "), F.lit("")))


def _bigrams(plain: Column) -> Column:
    """All pairs of neighbouring words, repeated ones included."""
    return F.regexp_extract_all(plain, F.lit("(?<![^ ])(?=([^ ]+ [^ ]+))"), 1)


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _pieces(text: Column) -> Column:
    """Lines of ``text``, cut after punctuation too, as (line, words), without those that have no word."""
    lines = F.transform(F.split(text, "\n"), lambda line, n: F.transform(
        F.split(line, r"(?<=[.!?:;,])\s+"), lambda piece: F.struct(n.alias("line"), _plain(piece).alias("words"))))
    return F.filter(F.flatten(lines), lambda piece: piece["words"] != "")


def _placed(pieces: Column) -> Column:
    """Pieces with their place among the bigrams of the text, and the bigrams that start in them.

    ``stop`` is the end of a piece's own bigrams; the one after it leads into the next piece.
    """
    # The first word of each piece is marked, so its place among all words is where the mark stands.
    words = F.split(F.concat_ws(" ", F.transform(pieces, lambda piece: F.concat(F.lit("\n"), piece["words"]))), " ")
    starts = F.filter(F.transform(words, lambda word, at: F.when(word.startswith("\n"), at)), lambda at: at.isNotNull())
    return _named(F.concat(starts, F.array(F.col("n_bigrams") + 1)), lambda bounds: F.transform(pieces, lambda piece, n: F.struct(
        piece["line"].alias("line"), F.get(bounds, n).alias("start"), (F.get(bounds, n + 1) - 1).alias("stop"),
        F.get(pieces, n + 1)["line"].alias("next_line"), (F.get(bounds, n + 2) - 1).alias("next_stop"),
        F.slice("bigrams", F.get(bounds, n) + 1, F.get(bounds, n + 1) - F.get(bounds, n)).alias("bigrams"))))


def _best_runs(likeness: float) -> Column:
    """For each piece, the best run that starts there, if it reaches ``likeness``.

    Reads ``found``, the bigrams that a text shares with a template, in order.  A run can only be
    the best if its first piece shares ``likeness / 2`` of its bigrams: without that piece, the
    others would do better.
    """
    found = F.col("found")

    def leads(shared: Column, n: Column) -> Column:
        least = F.greatest(F.lit(1), F.ceil(likeness / 2 * (shared["stop"] - shared["start"]) - 1e-9)).cast("int")
        first = (n == 0) | (F.get(found, n - 1)["start"] != shared["start"])
        return first & (F.get(found, n + least - 1)["start"] == shared["start"])

    def best(first: Column, n: Column) -> Column:
        def longer(run: Column, shared: Column) -> Column:
            count = run["shared"] + (shared["before"] < first["start"]).cast("int")
            size = shared["end"] - first["start"]
            alike = F.when(size <= F.col("largest"), 2 * count / (size + F.col("template_size"))).otherwise(0.0)
            return F.struct(count.alias("shared"), F.greatest(run["likeness"], alike).alias("likeness"),
                            F.when(alike > run["likeness"], shared["end"]).otherwise(run["end"]).alias("end"),
                            (run["in_line"] | ((alike >= likeness) & (shared["end_line"] == first["line"]))).alias("in_line"))
        none = F.struct(F.lit(0).alias("shared"), F.lit(0.0).alias("likeness"), F.lit(0).alias("end"), F.lit(False).alias("in_line"))
        return F.struct(first["line"].alias("line"), first["start"].alias("start"),
                        F.aggregate(F.slice(found, n + 1, F.col("largest") + 1), none, longer).alias("run"))
    runs = F.transform(found, lambda shared, n: F.when(leads(shared, n), best(shared, n)))
    return F.filter(runs, lambda found: found["run"]["likeness"] >= likeness)


def license_notices() -> list[tuple[str, str]]:
    """Common notices and full licence texts: (licence, notice)."""
    return NOTICES + [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]


def license_templates(notices: DataFrame) -> DataFrame:
    """Templates for ``scan_licenses`` from ``notices`` (license, notice)."""
    plain = _plain(F.col("notice"))
    return notices.select("license", F.xxhash64("license", plain).alias("template"), _bigrams(plain).alias("template_bigrams"),
                          _n_bigrams(plain).alias("template_size")).dropDuplicates(["template"])


def scan_licenses(docs: DataFrame, notices: DataFrame | None = None, likeness: float = 0.8) -> DataFrame:
    """Licence notices in ``docs`` (``doc_id``, ``text``).

    ``notices`` (license, notice) defaults to ``license_notices``.  Returns the best
    match per document and licence: ``doc_id``, ``license``, ``likeness`` (Dice
    coefficient, at least the parameter), ``line`` (its first, from 0; -1 for the whole
    text) and ``n_lines`` (lines that hold a match by themselves).  Texts of fewer than
    two words match nothing; ties go to the first line.  Rows that repeat a doc_id are
    reported together.
    """
    if notices is None:
        notices = docs.sparkSession.createDataFrame(license_notices(), "license string, notice string")
    factor = (2 - likeness) / likeness
    templates = (license_templates(notices).where("template_size > 0")
                 .withColumn("smallest", F.ceil(F.col("template_size") / factor - 1e-9).cast("int"))
                 .withColumn("largest", F.floor(F.col("template_size") * factor + 1e-9).cast("int"))
                 .withColumn("distinct", F.array_distinct("template_bigrams"))
                 .withColumn("repeats", F.col("template_size") - F.size("distinct")))
    bigrams = (docs.select("doc_id", "text", _bigrams(_plain(F.col("text"))).alias("bigrams"))
               .withColumn("row", F.monotonically_increasing_id()).withColumn("n_bigrams", F.size("bigrams")))

    def most_shared(bigrams: Column) -> Column:
        return F.size(F.array_intersect(bigrams, F.col("distinct"))) + F.col("repeats")
    held = bigrams.join(broadcast_if_small(templates.drop("template_bigrams")),
                        (F.col("n_bigrams") >= F.col("smallest")) & (most_shared(F.col("bigrams")) >= F.col("smallest")))

    times = (license_templates(notices).select("template", F.explode("template_bigrams").alias("bigram"))
             .groupBy("template", "bigram").agg(F.count("*").alias("times")))
    of_text = ["row", "doc_id", "license", "template", "template_size", "largest", "n_bigrams", "in_lines"]
    pieces = held.withColumn("in_lines", F.col("text").contains("\n")).select(*of_text, F.explode(_named(_pieces(F.col("text")), _placed)).alias("piece"))
    shared = (pieces.select(*of_text, *(f"piece.{name}" for name in ("line", "start", "stop", "next_line", "next_stop")),
                            F.posexplode("piece.bigrams").alias("at", "bigram"))
              .join(broadcast_if_small(times), ["template", "bigram"]))
    inside = F.col("start") + F.col("at") < F.col("stop")
    place = F.struct((F.col("start") + F.col("at")).alias("at"), "start", "stop", "line",
                     F.when(inside, F.col("stop")).otherwise(F.col("next_stop")).alias("end"),
                     F.when(inside, F.col("line")).otherwise(F.col("next_line")).alias("end_line"))
    # A run that starts after ``before`` does not yet hold the bigram as often as the template does.
    counted = F.transform("places", lambda place, n: place.withField("before", F.coalesce(
        F.when(n >= F.col("times"), F.get("places", (n - F.col("times")).cast("int"))["start"]), F.lit(-1))))
    runs = (shared.groupBy(*of_text, "bigram", "times").agg(F.array_sort(F.collect_list(place)).alias("places"))
            .select(*of_text, F.explode(counted).alias("place"))
            .groupBy(*of_text).agg(F.array_sort(F.collect_list("place")).alias("found"))
            .select("doc_id", "license", "n_bigrams", "in_lines", F.explode(_best_runs(likeness)).alias("best"))
            .select("doc_id", "license", "n_bigrams", "in_lines", "best.line", "best.start", "best.run.*"))
    whole = (F.col("start") == 0) & (F.col("end") == F.col("n_bigrams")) & F.col("in_lines")
    return (runs.groupBy("doc_id", "license")
            .agg(F.max(F.struct("likeness", F.when(whole, 1).otherwise(-F.col("line")).alias("before"))).alias("best"),
                 F.count_distinct(F.when(F.col("in_line"), F.col("line"))).alias("n_lines"))
            .select("doc_id", "license", "best.likeness", (-F.col("best.before")).alias("line"), "n_lines"))
