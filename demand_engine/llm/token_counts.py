"""Token counts under a unigram vocabulary, computed once per shared prefix.

A word's best segmentation is found by dynamic programming over its prefixes.
The distinct words of a task form a trie, and the state of a prefix is kept in
its trie node, so words that begin alike share that part of the work. Walking
the sorted words visits the trie depth first: only the path to the current word
has to be held in memory. The piece count at a word's end serves every
occurrence of the word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from math import log
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from demand_engine.llm import texts
from demand_engine.llm.texts import read_table

WORD_START = "▁"
#: Most distinct words whose counts a task keeps between batches.
MOST_KEPT = 1_000_000


def load_pieces(model_file: str) -> dict[str, float]:
    """Pieces of a sentencepiece vocabulary with log-probabilities.

    A merge-ordered vocabulary gives ranks, not probabilities; by Zipf's law the
    piece of rank r then has a probability in proportion to 1 / r.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    usable = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ranked = sorted(usable, key=lambda i: (-model.get_score(i), i))
    total = log(sum(1 / r for r in range(1, len(ranked) + 1)))
    return {model.id_to_piece(i): -log(r) - total for r, i in enumerate(ranked, 1)}


def piece_counts(words: list[str], pieces: dict[str, float]) -> dict[str, int]:
    """Number of pieces in the likeliest segmentation of each word.

    A character that no piece covers costs one token per UTF-8 byte. Of equally
    likely segmentations the one with the longest last piece counts.
    """
    endings = {p[i:] for p in pieces for i in range(len(p))}
    unknown = min(pieces.values(), default=0.0) - 10
    score, count, before, out = [0.0], [0], "", {}
    for word in sorted(words):
        text = WORD_START + word
        shared = len(commonprefix((before, text)))
        del score[shared + 1:], count[shared + 1:]
        for end in range(shared + 1, len(text) + 1):
            size = len(text[end - 1].encode("utf-8", "replace"))
            best, number = score[end - 1] + unknown * size, count[end - 1] + size
            for start in range(end - 1, -1, -1):
                piece = text[start:end]
                if piece not in endings:
                    break
                p = pieces.get(piece)
                if p is not None and score[start] + p >= best:
                    best, number = score[start] + p, count[start] + 1
            score.append(best)
            count.append(number)
        out[word] = count[-1]
        before = text
    return out


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` to rows with a ``text``.

    Words are split at white space and take a word-start mark. Null and empty
    texts have no tokens. Columns of these names are replaced.
    """
    docs = docs.drop("n_words", "n_tokens")
    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("n_tokens", LongType())])
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_hash, known_count = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for b in batches:
            words, tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, data, offsets in texts.chunks(b["text"]):
                start, end, row = texts.words(data, offsets)
                hashes, first, back = np.unique(texts.word_hashes(data, start, end, lower=False),
                                                return_index=True, return_inverse=True)
                at = np.minimum(np.searchsorted(known_hash, hashes), max(len(known_hash) - 1, 0))
                new = known_hash[at] != hashes if len(known_hash) else np.ones(len(hashes), bool)
                raw = data.tobytes()
                fresh = [raw[s:e].decode("utf-8", "replace") for s, e in zip(start[first[new]], end[first[new]])]
                found = piece_counts(fresh, shared.value)
                each = np.zeros(len(hashes), np.int64)
                each[~new] = known_count[at[~new]]
                each[new] = [found[w] for w in fresh]
                words.append(np.bincount(row, minlength=len(offsets) - 1))
                tokens.append(np.bincount(row, each[back], len(offsets) - 1).astype(np.int64))
                if len(known_hash) > MOST_KEPT:
                    known_hash, known_count = hashes, each
                else:
                    known_hash = np.concatenate([known_hash, hashes[new]])
                    order = np.argsort(known_hash)
                    known_hash, known_count = known_hash[order], np.concatenate([known_count, each[new]])[order]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(np.concatenate(words)),
                                              pa.array(np.concatenate(tokens))], [*b.schema.names, "n_words", "n_tokens"])

    return docs.mapInArrow(counted, schema)


def document_tokens(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Words and tokens of every document.

    ``model_file`` defaults to the 32,000-piece vocabulary in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                        load_pieces(model_file)).drop("text")
