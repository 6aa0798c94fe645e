"""Licence notices in texts, found by a positional index of their rarest words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.byte_words import ALPHANUMERIC, LOWER, Block, blocks, prefix_sums, span_hash, words

#: Phrases that name a licence or a reservation of rights by themselves.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

#: Label, usual wording of the notice, and the phrase in it that must stand word for word.
NOTICES = (
    ("mit", "Released under the MIT License", "mit license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "free of charge"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license version 2 0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "source and binary forms"),
    ("gpl", "This work is licensed under the GNU General Public License", "gnu general public license"),
    ("lgpl", "under the terms of the GNU Lesser General Public License", "lesser general public license"),
    ("mpl", "subject to the terms of the Mozilla Public License", "mozilla public license"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose", "copy modify and or distribute"),
    ("cc-by-nc", "Licensed under CC BY-NC", "cc by nc"),
    ("cc-by-sa", "Licensed under CC BY-SA", "cc by sa"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software", "this permission notice shall be included"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at", "except in compliance with the license"),
    ("bsd", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products", "endorse or promote products"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", "gnu general public license"),
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation", "affero general public license"),
    ("epl", "made available under the terms of the Eclipse Public License", "eclipse public license"),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty", "provided as is without any express"),
    ("boost", "Distributed under the Boost Software License, Version 1.0", "boost software license"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "unencumbered software"),
    ("cc-by-nd", "Licensed under CC BY-ND", "cc by nd"),
    ("cc0", "To the extent possible under law, the author has waived all copyright", "waived all copyright"),
)


@dataclass
class Index:
    """Word hashes of phrases and notices.

    ``rarity`` ranks the vocabulary from the rarest word on. ``postings`` name the places of
    every word in each notice, and ``counts`` how many there are.
    """

    vocabulary: np.ndarray
    rarity: np.ndarray
    phrases: list[tuple[np.ndarray, str]]
    notices: list[tuple[str, np.ndarray, np.ndarray, int]]
    postings: list[dict[int, list[int]]]
    counts: np.ndarray
    rare_words: int


def scan_licenses(documents: DataFrame, rare_words: int = 8, least_share: float = 0.6) -> DataFrame:
    """Find licence phrases and notices in every document.

    A text that has enough words of a notice is searched for it by the ``rare_words`` of
    them that have the highest inverse document frequency over all documents. Places where
    at least two of these (or its only one) stand at the notice's distances are aligned with
    it. The key phrase must then stand word for word, and ``least_share`` of all words must
    agree, so single words may be worded differently.

    Returns one row per input row: doc_id, n_words, n_base, first_word and last_word
    (places of ``PHRASES``: how many, least and greatest first word from 0), base_labels,
    labels (with those of notices; sorted arrays) and score (the best share of agreeing
    words of a notice, or 1 for a phrase). Words are runs of digits, letters and characters
    beyond ASCII; A-Z is lower-cased. Null texts have no words. Ids may repeat or be null;
    other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    vocabulary = np.unique(np.concatenate([_words_of(text) for _, text, _ in NOTICES]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for block in blocks(batch.column("text")):
                hashed, first = _block_words(block)
                at, known = _lookup(vocabulary, hashed)
                owner = np.repeat(np.arange(block.n_docs), np.diff(first))[known]
                total += np.bincount(np.unique(owner * len(vocabulary) + at[known]) % len(vocabulary), minlength=len(vocabulary))
        yield pa.record_batch({"word": np.arange(len(vocabulary)), "texts": total})

    counted = texts.select("text").mapInArrow(count, "word long, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))
    frequency = np.zeros(len(vocabulary), np.int64)
    for word, n in counted.collect():
        frequency[word] = n
    shared = documents.sparkSession.sparkContext.broadcast(_index(vocabulary, frequency, rare_words))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = _scan_block(block, shared.value, least_share)
                ids = batch.column("doc_id").slice(block.first, block.n_docs)
                yield pa.record_batch([ids, *found.values()], names=["doc_id", *found])

    return texts.mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels array<string>, labels array<string>, score double",
    )


def _block_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[block.data]
    found = words(data, block.offsets, ALPHANUMERIC)
    return span_hash(prefix_sums(data), found.starts, found.ends), found.first


def _words_of(text: str) -> np.ndarray:
    return _block_words(next(blocks(pa.array([text]))))[0]


def _lookup(vocabulary: np.ndarray, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(vocabulary, hashed), len(vocabulary) - 1)
    return at, vocabulary[at] == hashed


def _index(vocabulary: np.ndarray, frequency: np.ndarray, rare_words: int) -> Index:
    notices, postings, counts = [], [], np.zeros((len(vocabulary), len(NOTICES)))
    for i, (label, text, key) in enumerate(NOTICES):
        own, phrase = _words_of(text), _words_of(key)
        key_at = next(k for k in range(len(own)) if np.array_equal(own[k : k + len(phrase)], phrase))
        places: dict[int, list[int]] = {}
        for k, word in enumerate(np.searchsorted(vocabulary, own).tolist()):
            places.setdefault(word, []).append(k)
            counts[word, i] += 1
        notices.append((label, own, phrase, key_at))
        postings.append(places)
    rarity = np.argsort(np.argsort(frequency, kind="stable"))
    return Index(vocabulary, rarity, [(_words_of(text), label) for text, label in PHRASES], notices, postings, counts, rare_words)


def _scan_block(block: Block, index: Index, least_share: float) -> dict[str, pa.Array]:
    hashed, first = _block_words(block)
    owner = np.repeat(np.arange(block.n_docs), np.diff(first))
    n_base, score = np.zeros(block.n_docs, np.int64), np.zeros(block.n_docs)
    least, most = np.full(block.n_docs, np.iinfo(np.int64).max), np.full(block.n_docs, -1)
    base = [set() for _ in range(block.n_docs)]
    for phrase, label in index.phrases:
        at = np.arange(max(len(hashed) - len(phrase) + 1, 0))
        for k, word in enumerate(phrase):
            at = at[hashed[at + k] == word]
        at = at[owner[at] == owner[at + len(phrase) - 1]]
        doc, place = owner[at], at - first[owner[at]]
        n_base += np.bincount(doc, minlength=block.n_docs)
        np.minimum.at(least, doc, place)
        np.maximum.at(most, doc, place)
        score[doc] = 1.0
        for d in np.unique(doc):
            base[d].add(label)
    labels = [set(x) for x in base]
    for label, d, share in _notices(hashed, first, owner, index, least_share):
        labels[d].add(label)
        score[d] = max(score[d], share)
    none = n_base == 0
    return {
        "n_words": pa.array(np.diff(first).astype(np.int64)),
        "n_base": pa.array(n_base),
        "first_word": pa.array(least, mask=none),
        "last_word": pa.array(most, mask=none),
        "base_labels": pa.array([sorted(x) for x in base], pa.list_(pa.string())),
        "labels": pa.array([sorted(x) for x in labels], pa.list_(pa.string())),
        "score": pa.array(score),
    }


def _notices(hashed: np.ndarray, first: np.ndarray, owner: np.ndarray, index: Index, least_share: float) -> Iterator[tuple[str, int, float]]:
    """Notices whose rare words, key phrase and enough other words stand at one alignment."""
    at, known = _lookup(index.vocabulary, hashed)
    places = np.flatnonzero(known)
    places = places[np.lexsort((at[places], owner[places]))]
    docs, words_there = owner[places], at[places]
    present = np.zeros((len(first) - 1, len(index.vocabulary)))
    present[docs, words_there] = 1
    sizes = np.array([len(own) for _, own, _, _ in index.notices])
    votes: dict[tuple[int, int, int], int] = {}
    for doc, notice in np.argwhere(present @ index.counts >= least_share * sizes).tolist():
        own = index.postings[notice]
        for word in sorted((w for w in own if present[doc, w]), key=index.rarity.__getitem__)[: index.rare_words]:
            begin, end = np.searchsorted(docs, [doc, doc + 1])
            begin, end = begin + np.searchsorted(words_there[begin:end], [word, word + 1])
            for place in places[begin:end].tolist():
                for k in own[word]:
                    spot = (notice, doc, place - k)
                    votes[spot] = votes.get(spot, 0) + 1
    for (notice, doc, start), n in votes.items():
        label, own, phrase, key_at = index.notices[notice]
        key = start + key_at
        if n < min(2, len(own)) or key < first[doc] or key + len(phrase) > first[doc + 1]:
            continue
        if not np.array_equal(hashed[key : key + len(phrase)], phrase):
            continue
        begin, end = max(start, first[doc]), min(start + len(own), first[doc + 1])
        share = float((hashed[begin:end] == own[begin - start : end - start]).sum()) / len(own)
        if share >= least_share:
            yield label, doc, share
