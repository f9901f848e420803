"""Collocations: word sequences that occur together far more often than by chance.

The corpus is read as a weighted de Bruijn graph. From every word starts one
edge, the longest frequent phrase there, of at most ``longest`` words. Edges are
counted once; the count of a shorter phrase is the flow through its node, the
sum of all edges that begin with it, among them the short ones at piece ends. A
phrase whose whole flow goes on into one longer phrase lies on a path without
branches and is merged into that one.

What is frequent is found first, size by size: a phrase can only be frequent if
the two phrases inside it that lack its first and its last word are. The
frequent ones are kept as a bitmap of fixed size. Equal bits of different
phrases cost a few needless edges, never a wrong count.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demand_engine.llm import texts
from demand_engine.llm.texts import mix, pack, read_table, settle, unpack

#: The bitmap of frequent phrases has 2 to this power bits (8 MB).
BITMAP_POWER = 26
SLICE_BYTES = 10 << 20
_FACTOR = np.uint64(0xA24BAED4963EE407)

# Marks that end a piece become line ends; bytes 10 to 13 are ends already.
_MARKS = np.arange(256, dtype=np.uint8)
_MARKS[[ord(c) for c in ".,;:!?"]] = 10
_ENDS_PIECE = (_MARKS >= 10) & (_MARKS <= 13)


class Words:
    """The words of a batch of texts: bytes, place, hash, language, and whether the next word is in the same piece."""

    def __init__(self, batch: pa.RecordBatch):
        self.langs = batch["lang"].dictionary_encode()
        names = self.langs.dictionary.to_pylist()
        self.salt = np.array([int.from_bytes(blake2b(n.encode(), digest_size=8).digest(), "little") for n in names], np.uint64)
        of_row = self.langs.indices.to_numpy()
        data, start, end, lang, hashes, joined, base = [], [], [], [], [], [], 0
        for first, raw, offsets in texts.chunks(batch["text"]):
            marked = _MARKS[raw]
            s, e, row = texts.words(marked, offsets)
            ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(_ENDS_PIECE[raw] if len(raw) else raw)])
            same = np.zeros(len(s), bool)
            same[:-1] = (row[1:] == row[:-1]) & (ends[s[1:]] == ends[e[:-1]])
            data.append(texts.LOWER[raw])
            start.append(s + base)
            end.append(e + base)
            lang.append(of_row[first + row])
            hashes.append(texts.word_hashes(marked, s, e))
            joined.append(same)
            base += len(raw)
        join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
        self.data, self.start, self.end = join(data, np.uint8), join(start, np.int64), join(end, np.int64)
        self.lang, self.joined = join(lang, np.int32), join(joined, bool)
        # The same word of another language is another node.
        self.node = mix(join(hashes, np.uint64) ^ self.salt[self.lang])

    def sequences(self, longest: int, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(first word, hash) of the sequences of 1, 2, ... words within a piece whose shorter parts are frequent."""
        key, on = self.node.copy(), self.joined
        yield np.arange(len(key)), self.node
        for size in range(2, longest + 1):
            at = np.flatnonzero(on)
            key[at] = mix(key[at] * _FACTOR + self.node[at + size - 1])
            yield at, key[at]
            fit = np.zeros(len(key) + 1, bool)
            fit[at] = frequent(key[at], bits)
            on = fit[:-1] & fit[1:]

    def phrases(self, at: np.ndarray, size: np.ndarray) -> pa.Array:
        """The phrases of ``size`` words from each word of ``at`` on, joined by one space."""
        later = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        word, later = np.repeat(at, size) + later, later > 0
        begin = self.start[word] - later
        held = self.end[word] - begin
        ends = np.cumsum(held)
        out = self.data[np.repeat(begin - (ends - held), held) + np.arange(held.sum())]
        out[(ends - held)[later]] = 32
        offsets = np.concatenate([np.zeros(1, np.int32), ends[np.cumsum(size) - 1].astype(np.int32)])
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(out))


def frequent(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    at = (keys >> np.uint64(64 - BITMAP_POWER)).astype(np.int64)
    return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


def parts_power(docs: DataFrame) -> int:
    """Hashes are dealt to 2 to this power parts by their first bits, a few for each shuffle partition."""
    return max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1, 1).bit_length()


def summed(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, place of its first row, sum) of packed hashes with their numbers."""
    keys = np.concatenate([unpack(k, np.uint64) for k in rows["keys"]])
    n = np.concatenate([unpack(k, np.uint32) for k in rows["n"]])
    order = np.argsort(keys)
    first = np.flatnonzero(np.r_[True, keys[order[1:]] != keys[order[:-1]]])
    return keys[order[first]], order[first], np.add.reduceat(n[order].astype(np.int64), first)


def add_frequent(docs: DataFrame, size: int, least: int, bits: np.ndarray) -> np.ndarray:
    """The bitmap with the sequences of ``size`` words that occur ``least`` times or more; words come with the pairs."""
    power = parts_power(docs)
    width = 1 << (BITMAP_POWER - power)
    known = docs.sparkSession.sparkContext.broadcast(bits)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in texts.slices(batches, SLICE_BYTES):
            found = [keys for _, keys in Words(b).sequences(size, known.value)]
            keys, n = np.unique(np.concatenate(found) if size == 2 else found[-1], return_counts=True)
            ends = np.searchsorted(keys >> np.uint64(64 - power), np.arange((1 << power) + 1))
            full = np.flatnonzero(np.diff(ends))
            yield pa.record_batch([pa.array(full.astype(np.int32)),
                                   pa.array([pack(keys[ends[i]:ends[i + 1]]) for i in full], pa.binary()),
                                   pa.array([pack(n[ends[i]:ends[i + 1]].astype(np.uint32)) for i in full], pa.binary())],
                                  ["part", "keys", "n"])

    def marked(rows: pd.DataFrame) -> pd.DataFrame:
        keys, _, n = summed(rows)
        out = np.zeros(width, np.uint8)
        out[(keys[n >= least] >> np.uint64(64 - BITMAP_POWER)).astype(np.int64) % width] = 1
        return pd.DataFrame({"part": rows["part"].iloc[:1], "bits": [np.packbits(out).tobytes()]})

    out = bits.reshape(1 << power, width // 8).copy()
    parts = docs.mapInArrow(counted, "part int, keys binary, n binary").groupBy("part").applyInPandas(
        marked, "part int, bits binary")
    for row in parts.toLocalIterator():
        out[row.part] |= np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def phrase_counts(docs: DataFrame, longest: int = 5, least: int = 100) -> DataFrame:
    """(lang, phrase, words, n) of every phrase of up to ``longest`` words with ``least`` occurrences or more.

    The empty phrase stands for all words of its language. ``docs`` has text
    and lang, neither null.
    """
    bits = np.zeros(1 << BITMAP_POWER - 3, np.uint8)
    for size in range(2, max(longest, 2) + 1):
        bits = add_frequent(docs, size, least, bits)
    power, known = parts_power(docs), docs.sparkSession.sparkContext.broadcast(bits)

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in texts.slices(batches, SLICE_BYTES):
            words = Words(b)
            size, path = np.zeros(len(words.node), np.int64), words.node.copy()
            for n, (at, keys) in enumerate(words.sequences(longest, known.value), 1):
                fit = frequent(keys, known.value)
                size[at[fit]], path[at[fit]] = n, keys[fit]
            begins = np.flatnonzero(size)
            keys, first, n = np.unique(path[begins], return_index=True, return_counts=True)
            at = begins[first]
            # A tab parts language and phrase; words hold none. The empty phrases have the hashes of their languages.
            named = pc.binary_join_element_wise(words.langs.dictionary.take(pa.array(words.lang[at])),
                                                words.phrases(at, size[at]), "\t")
            every = np.bincount(words.lang, minlength=len(words.salt))
            keys, n = np.concatenate([keys, words.salt]), np.concatenate([n, every])
            named = pa.concat_arrays([named, pc.binary_join_element_wise(words.langs.dictionary, "", "\t")])
            order = np.argsort(keys)
            keys, n, named = keys[order], n[order].astype(np.uint32), named.take(pa.array(order))
            ends = np.searchsorted(keys >> np.uint64(64 - power), np.arange((1 << power) + 1))
            full = np.flatnonzero(np.diff(ends))
            yield pa.record_batch([pa.array(full.astype(np.int32)),
                                   pa.array([pack(keys[ends[i]:ends[i + 1]]) for i in full], pa.binary()),
                                   pa.array([pack(n[ends[i]:ends[i + 1]]) for i in full], pa.binary()),
                                   pa.ListArray.from_arrays(pa.array(np.r_[ends[full], len(keys)].astype(np.int32)), named)],
                                  ["part", "keys", "n", "named"])

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        _, first, n = summed(rows)
        return pd.DataFrame({"named": np.concatenate(rows["named"].to_list())[first], "n": n})

    graph = (docs.mapInArrow(edges, "part int, keys binary, n binary, named array<string>")
             .groupBy("part").applyInPandas(added, "named string, n long")
             .select("n", F.expr("substring_index(named, '\t', -1)").alias("phrase"),
                     F.expr("left(named, length(named) - length(substring_index(named, '\t', -1)) - 1)").alias("lang")))
    begins = F.expr("""case when phrase = '' then array(struct(0 as words, phrase))
                       else transform(sequence(1, size(split(phrase, ' '))),
                                      k -> struct(k as words, substring_index(phrase, ' ', k) as phrase)) end""")
    flow = graph.select("lang", "n", F.explode(begins).alias("_")).groupBy("lang", "_.phrase", "_.words")
    return flow.agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, share: int = 100) -> DataFrame:
    """Phrases of two words or more with their association: (lang, phrase, words, a, l, r, n, score).

    ``docs`` has text (null: empty) and lang (null: ``und``); other columns are
    ignored. Pieces end at ``.,;:!?`` and line ends; A-Z are lower-cased. a
    counts the phrase, l and r the two parts of its weakest cut, n all words of
    the language; score = floor(1000 * a * n / (l * r)). A phrase inside a
    longer one that has at least ``share`` percent of its occurrences is left
    out. An empty table has no phrases.
    """
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = settle(phrase_counts(docs, longest, least))
    total = counts.where("words = 0").select("lang", F.col("n").alias("all_words"))
    found = counts.where("words > 1")
    # Of all longer phrases around a phrase, one with a single word more has the most occurrences.
    inner = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    longer = (found.where("words > 2").select("lang", "n", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = found.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("n") * share))
    cuts = kept.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("cut")) \
        .withColumns({"left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - words)")})
    part = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    score = F.expr("""(cast(a as decimal(17, 0)) * cast(all_words as decimal(17, 0)) * 1000bd)
                      div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))""")
    return (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(total, "lang")
            .withColumn("score", score)
            .groupBy("lang", "phrase", "words", "a", F.col("all_words").alias("n"))
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("_"))
            .select("lang", "phrase", "words", "a", "_.l", "_.r", "n", "_.score"))


def top_phrases(spark: SparkSession, data_dir: str, most: int = 2000) -> DataFrame:
    """The strongest collocations of each language, best first."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (collocations(read_table(spark, data_dir, "documents"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
