"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language
has a raw-content zstandard dictionary made of sample texts; a document is
compressed with all of them, and the smallest result names its language. A
narrow margin between the two smallest means that the language is unclear.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sample documents for each language, the characters taken from each, and in how many pieces, spread over the text.
SAMPLE_DOCUMENTS = 64
SAMPLE_CHARACTERS = 2_048
SAMPLE_PIECES = 4
#: Texts are compressed in windows, so that long ones rest on the dictionary and not on themselves.
WINDOW_BYTES = 8_192
LEVEL = 6
#: A document is rejected if the second smallest result is larger by less than this share of its bytes.
NARROW_MARGIN = 0.001
#: How fast a difference in compressed size, as a share of the text, turns into certainty.
SCORE_SCALE = 0.01
UNDETERMINED = "und"

_BLANKED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def letters(text: str) -> bytes:
    """The words of a text in lower case, without digits, symbols and punctuation of ASCII."""
    return b" ".join(text.lower().encode().translate(_BLANKED).split())


def _sample() -> Column:
    """A text up to ``SAMPLE_CHARACTERS``, or as much of it in pieces that lie evenly from its start to its end."""
    size = SAMPLE_CHARACTERS // SAMPLE_PIECES
    step = (F.length("text") - size) / (SAMPLE_PIECES - 1)
    pieces = [F.substring("text", (step * k).cast("int") + 1, F.lit(size)) for k in range(SAMPLE_PIECES)]
    return F.when(F.length("text") <= SAMPLE_CHARACTERS, F.col("text")).otherwise(F.concat_ws(" ", *pieces))


def learn_languages(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each ``lang`` of the labelled documents (doc_id, text, lang), the most frequent first.

    Rows without a text or language teach nothing.
    """
    labelled = labelled.filter("text IS NOT NULL AND lang IS NOT NULL")
    by_count = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    chance = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang").withColumn("rank", F.row_number().over(chance)).filter(F.col("rank") <= SAMPLE_DOCUMENTS)
    ids = [r.doc_id for r in chosen.select("doc_id").collect()]
    texts = labelled.filter(F.col("doc_id").isin(ids)).select("doc_id", "lang", _sample().alias("text"))
    learned: dict[str, list[str]] = {}
    for row in sorted(texts.collect(), key=lambda r: (r.doc_id is None, r.doc_id)):
        learned.setdefault(row.lang, []).append(row.text)
    return {r.lang: b"\n".join(map(letters, learned[r.lang])) for r in by_count.collect() if r.lang in learned}


@functools.lru_cache(maxsize=1)
def compressors(dictionaries: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    """This worker's compressors, one for each dictionary."""
    out = []
    for content in dictionaries:
        held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(dict_data=held, write_content_size=False))
    return out


def compressed_sizes(data: bytes, with_each: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Bytes that the whole of ``data`` takes with each compressor."""
    windows = [data[at : at + WINDOW_BYTES] for at in range(0, len(data), WINDOW_BYTES)]
    return np.array([sum(len(c.compress(w)) for w in windows) for c in with_each], float)


def identify(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """The language of every document: doc_id, lang_pred, score, margin and rejected.

    A text that is missing or has no letter is ``und``, with score 0, and
    rejected. Without dictionaries every text is. Ties go to the language that
    comes first in ``dictionaries``, with a margin of 0. Columns other than doc_id
    and text are ignored; repeated rows are judged each. Texts are compressed
    whole, however long. No documents give no rows.
    """
    names, contents = list(dictionaries), tuple(dictionaries.values())

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_each = compressors(contents)
        for batch in batches:
            langs, scores, margins = [], [], []
            for text, has_letter in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if not has_letter or not names:
                    langs.append(UNDETERMINED), scores.append(0.0), margins.append(0.0)
                    continue
                data = letters(text)
                shares = compressed_sizes(data, with_each) / len(data)
                order = np.argsort(shares, kind="stable")
                best = shares[order[0]]
                langs.append(names[order[0]])
                scores.append(float(1 / np.exp((best - shares) / SCORE_SCALE).sum()))
                margins.append(float(shares[order[1]] - best) if len(names) > 1 else 1.0)
            arrays = [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(margins, pa.float64())]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "lang_pred", "score", "margin"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    found = docs.select("doc_id", "text", has_letter).mapInArrow(
        judged, "doc_id bigint, lang_pred string, score double, margin double"
    )
    return found.withColumn("rejected", F.col("margin") < NARROW_MARGIN)
