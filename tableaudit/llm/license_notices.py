"""License notices in documents, found by votes for offset diagonals.

A template is the wording of a notice.  All groups of consecutive words of a document are
hashed, and the groups that a template holds too are joined to their places in it.  Where
a document quotes a template, the places in both grow together, so the groups lie on one
diagonal (place in the document minus place in the template) and vote for it.  Words added
or left out shift the diagonal a little; neighbouring diagonals are therefore merged.  A
merged run is taken if it holds enough of the template's groups.

A template shorter than a group of words is a phrase: one group, which has to match whole.

Rows: null and empty texts have no words and no notice.  Repeated rows and rows with equal
or null ids are searched one by one.  Other columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.llm.tables import written
from tableaudit.llm.textbytes import LOWER, mix
from tableaudit.llm.word_codes import word_codes

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Words in a group.
GROUP = 4


@dataclass(frozen=True)
class Template:
    """A wording, the license it stands for, and the share of its groups that a notice has to hold."""

    label: str
    text: str
    least: float = 0.6


#: Names of licenses.
PHRASES = [Template("mit", "mit license", 1.0), Template("apache", "apache license", 1.0),
           Template("gpl", "general public license", 1.0)]

#: The customary notices of common licenses.
NOTICES = [
    Template("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so"""),
    Template("apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at"""),
    Template("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation"""),
    Template("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met"""),
    Template("mpl", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"""),
    Template("cc-by", "licensed under CC BY", 1.0),
    Template("cc-by", "licensed under a Creative Commons Attribution", 1.0),
]


def group_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` consecutive words."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    rolled = codes[:n]
    for k in range(1, width):
        rolled = mix(rolled * np.uint64(31) + codes[k:k + n])
    return rolled


def template_groups(templates: Sequence[Template]) -> list[tuple[int, int, int, int]]:
    """(template, place, width, hash) of all groups of words of the templates."""
    out = []
    for number, template in enumerate(templates):
        for _, codes, _ in word_codes(pa.array([template.text]), WORD_BYTES, LOWER):
            width = min(GROUP, len(codes))
            out += [(number, place, width, int(h)) for place, h in enumerate(group_hashes(codes, width).view(np.int64))]
    return out


def shared_groups(docs: DataFrame, groups: Sequence[tuple[int, int, int, int]]) -> DataFrame:
    """(row, id, n_words, hits): the places of all groups of words that some template holds, by document.

    Rows are numbered, so that repeated ids stay apart.  Groups that no template holds can't
    be joined to one and are left behind here.
    """
    wanted = {width: np.unique(np.array([h for *_, w, h in groups if w == width], np.int64))
              for width in sorted({w for *_, w, _ in groups})}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, codes, first_word in word_codes(batch.column(1), WORD_BYTES, LOWER):
                owner = np.repeat(np.arange(len(first_word) - 1), np.diff(first_word))
                at, found = [], []
                for width, hashes in wanted.items():
                    rolled = group_hashes(codes, width).view(np.int64)
                    near = np.minimum(np.searchsorted(hashes, rolled), len(hashes) - 1)
                    hit = np.flatnonzero(hashes[near] == rolled)
                    hit = hit[owner[hit] == owner[hit + width - 1]]  # groups don't cross documents
                    at.append(hit)
                    found.append(rolled[hit])
                at, found = np.concatenate(at), np.concatenate(found)
                order = np.argsort(at, kind="stable")
                at, found = at[order], found[order]
                cuts = pa.array(np.searchsorted(at, first_word), pa.int32())
                place = at - first_word[owner[at]] if len(at) else at
                hits = pa.StructArray.from_arrays([pa.array(place, pa.int64()), pa.array(found, pa.int64())], ["at", "words"])
                n = len(first_word) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + n)), batch.column(0).slice(first, n),
                     pa.array(np.diff(first_word), pa.int64()), pa.ListArray.from_arrays(cuts, hits)],
                    ["row", "id", "n_words", "hits"])
                row += n

    return docs.mapInArrow(find, "row long, id long, n_words long, hits array<struct<at: long, words: long>>")


def find_notices(docs: DataFrame, templates: Sequence[Template] = (*PHRASES, *NOTICES), doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(``doc_id``, n_words, notices) for every document.

    A notice has the number of its ``template``, the ``first`` and ``last`` word of the span
    that quotes it (words from 0), and the ``share`` of the template's groups in that span.
    """
    spark = docs.sparkSession
    groups = template_groups(templates)
    places = spark.createDataFrame(groups, "template int, place long, width int, words long")
    facts = spark.createDataFrame(
        [(number, sum(g[0] == number for g in groups), t.least) for number, t in enumerate(templates)],
        "template int, size long, least double")  # one row for each template
    rows = written(shared_groups(docs.select(F.col(doc_id).cast("long"), text), groups), "template-words")

    votes = (rows.select("row", F.inline("hits")).join(F.broadcast(places), "words")
             .withColumn("diagonal", F.col("at") - F.col("place"))
             .groupBy("row", "template", "diagonal")
             .agg(F.collect_set("place").alias("places"), F.min("at").alias("first"),
                  F.max(F.col("at") + F.col("width") - 1).alias("last")))
    # A shift of at most a tenth of the template is one notice with edits, a larger one is another notice.
    votes = votes.join(F.broadcast(facts), "template")
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.floor(F.col("size") / 10)
    merged = (votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("run", F.sum("apart").over(along))
              .groupBy("row", "template", "run", "size", "least")
              .agg(F.array_size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("held"),
                   F.min("first").alias("first"), F.max("last").alias("last")))
    share = F.col("held") / F.col("size")
    notices = merged.where(share >= F.col("least")).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("first", "last", "template", share.alias("share")))).alias("notices"))
    none = F.array().cast("array<struct<first: long, last: long, template: int, share: double>>")
    return rows.join(notices, "row", "left").select(
        F.col("id").alias(doc_id), "n_words", F.coalesce("notices", none).alias("notices"))
