"""License scans: which license notices a text contains, and where.

A text is cut into windows of ``WINDOW`` words that overlap by half.  The three-word shingles
of a window are hashed once, and the hash range is split into ``BANDS`` bands.  The smallest
hash of each band is the window's MinHash value there (one-permutation hashing).  A window
retrieves a notice when any of these values is a shingle of the notice.  A shingle is hidden
only by a smaller hash in its own band, which happens to fewer than one in twenty; a notice
of three shingles that stands in the window is missed about once in 10,000 times, a longer
one less.

The shared shingle also tells where the notice would start.  There the notice is verified
exactly and over its whole length, however long it is: the share of its shingles that the
text holds at this place.  Of notices at the same place, the best count.

Everything is column expressions, and only windows that agree with a notice leave the
scan.  The notices are a short constant list, so that side of the join is always small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 24
SHINGLE = 3
BANDS = 256
CONTAINMENT = 0.8
#: Words on either side of a place that also count, so that added words don't push the end of a notice out.
SLACK = 12


def gnu(kind: str, version: str, work: str = "program") -> str:
    """The header that the GNU licenses ask for in source files."""
    return (f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
            f"License as published by the Free Software Foundation, either version {version} of the License, or "
            "(at your option) any later version.")


#: Notices as they stand in source files and on web pages, by SPDX license identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright"),
    ("GPL-2.0", gnu("General Public", "2")),
    ("GPL-3.0", gnu("General Public", "3")),
    ("LGPL-2.0", gnu("Library General Public", "2", "library")),
    ("LGPL-2.1", gnu("Lesser General Public", "2.1", "library")),
    ("LGPL-3.0", gnu("Lesser General Public", "3")),
    ("AGPL-3.0", gnu("Affero General Public", "3")),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License version 2 as published by the Free Software Foundation."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def signature(shingles: Column) -> Column:
    """The MinHash values of a window: the smallest shingle hash in each band that has any."""
    shift = 64 - (BANDS - 1).bit_length()
    band = lambda h: F.shiftright(h, shift)
    least = lambda h: F.filter(h, lambda x, i: (i == 0) | (band(x) != band(F.get(h, i - 1))))
    return F.get(F.transform(F.array(F.array_sort(shingles)), least), F.lit(0))


def with_runs(df: DataFrame, text: Column) -> DataFrame:
    """Add ``runs``, the hashes of the three-word runs of each row's text; rows without any go."""
    df = df.withColumn("words", F.transform(words(text), lambda w: F.xxhash64(w)))
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - SHINGLE + 1),
                       lambda i: F.xxhash64(*(F.element_at("words", i + k) for k in range(SHINGLE))))
    return df.where(F.size("words") >= SHINGLE).withColumn("runs", runs).drop("words")


def part(runs: Column, start: Column, end: Column) -> Column:
    """The runs from ``start`` to before ``end``, as far as there are any."""
    first = F.greatest(F.lit(0), start)
    return F.slice(runs, first + 1, F.greatest(F.lit(0), end - first))


def best_places(places: Column) -> Column:
    """Places that no better place covers by more than half of the shorter one; equally good ones all stay."""
    shared = lambda a, b: F.least(a["end"], b["end"]) - F.greatest(a["start"], b["start"])
    shorter = lambda a, b: F.least(a["end"] - a["start"], b["end"] - b["start"])
    ordered = F.reverse(F.array_sort(places))
    return F.aggregate(ordered, F.slice(ordered, 1, 0), lambda kept, p: F.when(F.exists(kept, lambda k: (
        (k["containment"] > p["containment"]) & (2 * shared(k, p) > shorter(k, p)))), kept).otherwise(F.concat(kept, F.array(p))))


def find_licenses(docs: DataFrame, notices: tuple = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and notice found: ``doc_id``, ``license``, ``notice``, ``first_word``, ``containment``.

    ``first_word`` is where the notice starts, at its best place in the text.  Where several notices fit
    the same place, only the best of them count, so version 2 of a license isn't reported for version 3.
    A notice without its version fits all versions equally, and all are reported.
    Texts that are NULL, empty or shorter than a shingle have no notices.
    """
    rows = [(number, license_id, notice) for number, (license_id, notice) in enumerate(notices)]
    known = with_runs(docs.sparkSession.createDataFrame(rows, "notice_no int, license string, notice string"), F.col("notice"))
    known = known.select("notice_no", F.col("runs").alias("wanted"), F.posexplode("runs").alias("inner", "value")).collect()
    values = sorted({r["value"] for r in known})
    longest = max(len(r["wanted"]) for r in known)
    known = docs.sparkSession.createDataFrame([tuple(r) for r in known], "notice_no int, wanted array<bigint>, inner int, value bigint")

    length, step = WINDOW - SHINGLE + 1, WINDOW // 2
    margin = longest + SLACK
    found = with_runs(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("own_text")), F.col("own_text"))
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("runs") + SHINGLE - 2 - step), F.lit(step))
    agree = lambda i: F.filter(signature(F.slice("runs", i + 1, length)), lambda v: v.isin(values))
    hits = F.filter(F.transform(starts, lambda i: F.struct(i.alias("at"), agree(i).alias("values"))), lambda w: F.size(w["values"]) > 0)
    around = F.transform(hits, lambda w: F.struct(
        F.greatest(F.lit(0), w["at"] - margin).alias("from"), w["at"].alias("at"), w["values"].alias("values"),
        part(F.col("runs"), w["at"] - margin, w["at"] + length + margin).alias("held")))
    hits = found.select("doc_id", F.explode_outer(around).alias("w")).where("w IS NOT NULL").select("doc_id", "w.*")
    hits = hits.select("doc_id", "from", "at", "held", F.explode("values").alias("value")).join(F.broadcast(known), "value")

    # Where the shared shingle stands in the window, less its place in the notice, is where the notice starts.
    seen = F.array_position(F.slice("held", F.col("at") - F.col("from") + 1, length), F.col("value")).cast("int") - 1
    hits = hits.withColumn("start", F.col("at") + seen - F.col("inner"))
    begin, size = F.col("start") - F.col("from"), F.size("wanted")
    share = lambda slack: F.size(F.array_intersect(part(F.col("held"), begin - slack, begin + size + slack), "wanted")) / F.size(
        F.array_distinct("wanted"))
    places = hits.select("doc_id", F.struct(
        share(SLACK).alias("containment"), share(0).alias("aligned"), (-F.col("start")).alias("back"), "notice_no",
        "start", (F.col("start") + size + SHINGLE - 1).alias("end")).alias("place")).where(F.col("place.containment") >= CONTAINMENT)
    best = places.groupBy("doc_id").agg(F.collect_set("place").alias("places")).select(
        "doc_id", F.explode_outer(best_places(F.col("places"))).alias("place"))
    named = docs.sparkSession.createDataFrame(rows, "notice_no int, license string, notice string")
    return (best.groupBy("doc_id", "place.notice_no").agg(F.max("place").alias("m")).join(F.broadcast(named), "notice_no")
            .select("doc_id", "license", "notice", F.greatest(F.lit(0), F.col("m.start")).alias("first_word"), "m.containment"))
