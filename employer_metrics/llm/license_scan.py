"""Finding license notices in documents.

Plain phrases are counted where their words stand in a row. Beyond them, an
exact set-similarity join finds every sentence that contains most words of a
notice template, in any order and with anything between. Template words are
ordered from the rarest in the corpus, so that a sentence is compared with a
template only if it has one of the template's few rarest words, is long
enough, and can still reach the threshold after the first match. A sentence
may run over several lines; it ends at its full stop, or at a blank line.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: First sentences of common license notices, by label.
NOTICES = {
    "apache-2.0-notice": "Licensed under the Apache License, Version 2.0",
    "bsd-notice": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0",
    "gpl-notice": "licensed under the GNU General Public License, version 3",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mit-notice": "Released under the MIT License",
}
#: Share of a template's distinct words that a sentence must contain.
CONTAINMENT = 0.9

# Words are runs of ASCII letters and digits and of everything beyond ASCII.
_WORD_BYTES = {*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)}
_BLANKED = bytes(b if b in _WORD_BYTES else 32 for b in range(256)).lower()
_SENTENCE_END = re.compile(rb"(?<=[.!?])\s+|\n\s*\n")


def words_of(text: bytes) -> list[bytes]:
    """The words of a text, with A to Z in lower case."""
    return text.translate(_BLANKED).split()


class Template(NamedTuple):
    label: str
    words: tuple[bytes, ...]  # from the rarest
    least: int  # words that a sentence must contain


def read_notices(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Notices from a Parquet table (label, text). A label may have several; rows lacking either are left out."""
    rows = spark.read.parquet(path).select("label", "text").dropna().distinct().orderBy("label", "text")
    return [(r.label, r.text) for r in rows.collect()]


def templates(notices: Iterable[tuple[str, str]], counts: dict[bytes, int]) -> list[Template]:
    out = []
    for label, text in notices:
        words = sorted(set(words_of(text.encode())), key=lambda w: (counts.get(w, 0), w))
        if not words:
            raise ValueError(f"the notice for {label} has no word")
        out.append(Template(label, tuple(words), math.ceil(CONTAINMENT * len(words) - 1e-9)))
    return out


def prefix_index(held: list[Template]) -> dict[bytes, list[tuple[Template, int]]]:
    """Templates by each of the rare words of which a match has at least one, with its place."""
    index = defaultdict(list)
    for template in held:
        for place, word in enumerate(template.words[: len(template.words) - template.least + 1]):
            index[word].append((template, place))
    return dict(index)


def contained(sentence: set[bytes], index: dict[bytes, list[tuple[Template, int]]]) -> dict[str, float]:
    """Labels of the templates that a sentence contains, with the largest share of a template's words."""
    found: dict[str, float] = {}
    met = set()
    for word in sentence & index.keys():
        for template, place in index[word]:
            long_enough = len(sentence) >= template.least and len(template.words) - place >= template.least
            if long_enough and template not in met:
                met.add(template)
                common = len(sentence.intersection(template.words))
                if common >= template.least:
                    found[template.label] = max(found.get(template.label, 0.0), common / len(template.words))
    return found


def phrase_places(words: list[bytes], phrases: list[bytes]) -> list[tuple[int, int]]:
    """Every place where a phrase begins, as (word number, phrase number)."""
    line = b" " + b" ".join(words) + b" "
    places = []
    for k, phrase in enumerate(phrases):
        word = last = 0
        at = line.find(b" " + phrase + b" ")
        while at >= 0:
            word += line.count(b" ", last, at)
            places.append((word, k))
            last, at = at, line.find(b" " + phrase + b" ", at + 1)
    return places


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] | None = None, notices: Iterable[tuple[str, str]] | None = None
) -> DataFrame:
    """License phrases and notices of every document.

    Returns per row: doc_id, n_words, n_base (places of phrases), first_word
    and last_word (their smallest and largest start, null without one),
    base_labels, labels (those of notices too; both distinct, sorted and joined
    by commas) and score: 1 with a phrase, else the largest share of a notice's
    words found in one sentence, or 0. ``notices`` are (label, text) pairs, as
    :func:`read_notices` returns them. Missing and empty texts have no words,
    long ones are read to their end, repeated rows are judged each, and other
    columns are ignored. No documents give no rows.
    """
    phrases = PHRASES if phrases is None else phrases
    notices = list(NOTICES.items() if notices is None else notices)
    sought, names = [p.encode() for p in phrases], list(phrases.values())
    vocabulary = frozenset(w for _, text in notices for w in words_of(text.encode()))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(vocabulary.intersection(words_of((text or "").encode())))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "documents"]
        )

    frequency = docs.select("text").mapInArrow(counted, "word binary, documents bigint").groupBy("word").agg(F.sum("documents").alias("n"))
    index = prefix_index(templates(notices, {bytes(r.word): r.n for r in frequency.collect()}))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                data = (text or "").encode()
                words = words_of(data)
                places = phrase_places(words, sought)
                starts = [at for at, _ in places]
                base = {names[k] for _, k in places}
                noticed: dict[str, float] = {}
                if not index.keys().isdisjoint(words):
                    for sentence in _SENTENCE_END.split(data):
                        for label, share in contained(set(words_of(sentence)), index).items():
                            noticed[label] = max(share, noticed.get(label, 0.0))
                rows.append((
                    doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
                    ",".join(sorted(base)), ",".join(sorted(base | noticed.keys())),
                    1.0 if base else max(noticed.values(), default=0.0),
                ))
            columns = list(zip(*rows)) or [()] * 8
            types = [*[pa.int64()] * 5, pa.string(), pa.string(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    schema = (
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double"
    )
    return docs.select("doc_id", "text").mapInArrow(scanned, schema)
