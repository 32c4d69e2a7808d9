"""License notices in documents: fixed phrases, and blocks that contain most of a notice's words.

The block search is an exact containment join with prefix filtering.  A
notice's words are ordered by their frequency in the whole corpus, rarest
first.  A block that has the wanted share of a notice's words has one of its
rarest few, so only blocks around such a word are looked at; places and
lengths then rule out most of these before the words are counted.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.words import ALPHANUMERIC, hash_words, runs, split_words
from crashlens.sources.tables import read_table

#: Phrases whose words stand one after another, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening words of common notices, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache",
    "licensed under the apache license version 2 0": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "released under the mit license": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "this is free and unencumbered software released into the public domain": "unlicense",
}


def word_frequencies(documents: DataFrame, words: list[str]) -> dict[str, int]:
    """How often each of the given words occurs in all texts."""
    hashes = hash_words(words)
    order = np.argsort(hashes)
    known = hashes[order]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(words), dtype=np.int64)
        for batch in runs(batches):
            own = split_words(batch["text"], ALPHANUMERIC).hashes
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            counts[order] += np.bincount(at[known[at] == own], minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(counts)], ["word", "n"])

    total = documents.select("text").mapInArrow(rows, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {words[r["word"]]: r["n"] for r in total.collect()}  # a row for each given word


class Notice:
    """A notice's distinct words, those that a block must have one of, and how many of all it needs."""

    def __init__(self, text: str, label: str, frequency: dict[str, int], share: float):
        words = sorted(set(text.split()), key=lambda w: (frequency.get(w, 0), w))
        self.text, self.label = text, label
        self.needed = ceil(share * len(words))
        self.hashes = np.sort(hash_words(words))
        self.prefix = hash_words(words[:len(words) - self.needed + 1])
        self.span = 2 * len(text.split())  # words of a block: the notice with as many words strewn in

    def blocks(self, words: np.ndarray) -> tuple[float, list[tuple[int, int, float]]]:
        """Largest share of the notice's words in any block of the text, or 0 below the threshold,
        and first word, last word and share of the blocks apart from each other that have most of them."""
        rare = np.flatnonzero(np.isin(words, self.prefix))
        index = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        place = np.flatnonzero(self.hashes[index] == words)
        if not len(rare) or len(place) < self.needed:
            return 0.0, []
        after = np.searchsorted(rare, place)
        gap = np.minimum(np.abs(rare[np.minimum(after, len(rare) - 1)] - place), np.abs(rare[np.maximum(after - 1, 0)] - place))
        place = place[gap < self.span]
        which, count, first, have, found = index[place], np.zeros(len(self.hashes), int), 0, 0, []
        for last in range(len(place)):  # a block slides over the places where the notice's words stand
            have += count[which[last]] == 0
            count[which[last]] += 1
            # What stands too far back leaves it, and at its begin what comes again later.
            while place[last] - place[first] >= self.span or count[which[first]] > 1:
                count[which[first]] -= 1
                have -= count[which[first]] == 0
                first += 1
            if have >= self.needed:
                found.append((int(place[first]), int(place[last]), int(have)))
        ends, total, chosen = [x[1] for x in found], [0], []
        for low, _, n in found:  # the most words in blocks apart, among those up to each
            before = bisect_left(ends, low)
            chosen.append(total[before] + n > total[-1])
            total.append(max(total[-1], total[before] + n))
        apart, i = [], len(found)
        while i:
            if chosen[i - 1]:
                low, high, n = found[i - 1]
                apart.append((low, high, n / len(self.hashes)))
                i = bisect_left(ends, low)
            else:
                i -= 1
        return max((x[2] for x in found), default=0) / len(self.hashes), apart[::-1]


def scan_licenses(documents: DataFrame, share: float = 0.8, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document: where license phrases stand, and the licenses found.

    documents needs doc_id and text; null counts as empty.  Words are runs of
    letters, digits and characters beyond ASCII, with A-Z as a-z.  n_base
    counts all places of PHRASES, first_word and last_word are the least and
    the largest of their first words (from 0, null without any), base_labels
    are their labels.  labels adds those of notices of which some block has
    at least the given share of distinct words; a block is twice as long as
    the notice.  score is the largest such share, and 1 where a phrase stands.
    notices says where each notice stands: first and last word and share of
    its blocks, which don't overlap but with those of other notices.
    """
    frequency = word_frequencies(documents, sorted({w for text in notices for w in text.split()}))
    wanted = [Notice(text, label, frequency, share) for text, label in notices.items()]
    phrases = [(hash_words(text.split()), label) for text, label in PHRASES.items()]
    prefixes = np.unique(np.concatenate([n.prefix for n in wanted] or [np.zeros(0, np.uint64)]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            words = split_words(batch["text"], ALPHANUMERIC)
            n = len(words)
            places: list[list[int]] = [[] for _ in range(n)]
            base: list[set[str]] = [set() for _ in range(n)]
            for phrase, label in phrases:
                at = np.flatnonzero(words.hashes[:max(0, len(words.hashes) - len(phrase) + 1)] == phrase[0])
                for j in range(1, len(phrase)):
                    at = at[words.hashes[at + j] == phrase[j]]
                row = np.searchsorted(words.first, at, side="right") - 1
                for a, r in zip(at.tolist(), row.tolist()):
                    if a + len(phrase) <= words.first[r + 1]:
                        places[r].append(a - int(words.first[r]))
                        base[r].add(label)
            labels = [set(x) for x in base]
            score = [1.0 if x else 0.0 for x in base]
            notes: list[list[dict]] = [[] for _ in range(n)]
            if len(prefixes):
                index = np.minimum(np.searchsorted(prefixes, words.hashes), len(prefixes) - 1)
                rare = np.flatnonzero(prefixes[index] == words.hashes)
                for r in np.unique(np.searchsorted(words.first, rare, side="right") - 1).tolist():
                    for notice in wanted:
                        best, blocks = notice.blocks(words.of(r))
                        if blocks:
                            labels[r].add(notice.label)
                            score[r] = max(score[r], best)
                            notes[r] += [{"notice": notice.text, "label": notice.label, "first_word": a, "last_word": b, "share": x} for a, b, x in blocks]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(np.diff(words.first)), pa.array([len(x) for x in places], pa.int64()),
                pa.array([min(x, default=None) for x in places], pa.int64()),
                pa.array([max(x, default=None) for x in places], pa.int64()),
                pa.array([",".join(sorted(x)) for x in base], pa.string()),
                pa.array([",".join(sorted(x)) for x in labels], pa.string()), pa.array(score, pa.float64()),
                pa.array(notes, pa.list_(pa.struct([("notice", pa.string()), ("label", pa.string()), ("first_word", pa.int64()),
                                                    ("last_word", pa.int64()), ("share", pa.float64())])))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double, "
              "notices array<struct<notice: string, label: string, first_word: long, last_word: long, share: double>>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("notices")
