"""Benchmark passages in documents.

Documents are read in windows as long as each benchmark item. A window's SimHash is
looked up in a multi-index of the items' fingerprints: 64 bits in blocks, where some
block must be close if the whole is within the radius, so every fingerprint within the
radius is found. Candidates are then compared exactly by weighted similarity of their
five-word shingles. Windows that share too few shingles with all items of their length
together to reach the wanted similarity are not looked up.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.common import add_columns, free_name, prepare, raw_texts

SHINGLE = 5
SIMILARITY = 0.8
#: At similarity 0.8 fingerprints differ in about 10 of 64 bits, with a deviation of 3.
RADIUS = 20
BLOCKS = 8
#: Benchmark text sent to the tasks at once; a larger benchmark is searched in several passes.
SLICE_BYTES = 8_000_000

#: Scripts written without spaces (Thai to Khmer, kana, Han): each of their letters is a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORDS = re.compile(f"[{UNSPACED}]|[^\\W{UNSPACED}]+").findall
MULTIPLIERS = np.random.default_rng(11).integers(0, 2**63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(values: np.ndarray) -> np.ndarray:
    """64-bit hash of each run of ``SHINGLE`` words, from one random number per word."""
    size = len(values) - SHINGLE + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    total = sum(values[k:size + k] * MULTIPLIERS[k] for k in range(SHINGLE))
    total = (total ^ (total >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(29))


def simhash(hashes: np.ndarray) -> int:
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(np.uint64)[0])


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared shingle weight over total weight; a shingle weighs as often as it occurs."""
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


class ItemIndex:
    """Fingerprints and shingles of benchmark items, for one slice of the benchmark.

    Items of fewer words than a shingle are one shorter shingle each, so they are found word
    for word; without ``short`` they are left out.
    """

    def __init__(self, items: list[tuple[object, str]], short: bool = True):
        words = {i: WORDS(text.lower()) for i, (_, text) in enumerate(items) if text}
        words = {i: w for i, w in words.items() if len(w) >= (1 if short else SHINGLE)}
        self.vocabulary = {w: k for k, w in enumerate(sorted({w for ws in words.values() for w in ws}), 1)}
        self.values = np.random.default_rng(13).integers(1, 2**63, len(self.vocabulary) + 1, np.uint64)
        self.keys, self.short_keys, self.shingles, prints = [], [], [], []
        self.short: dict[tuple[int, ...], list[int]] = {}
        for i, ws in words.items():
            if len(ws) < SHINGLE:
                self.short.setdefault(tuple(self.vocabulary[w] for w in ws), []).append(len(self.short_keys))
                self.short_keys.append(items[i][0])
                continue
            hashes = shingle_hashes(self.values[[self.vocabulary[w] for w in ws]])
            self.keys.append(items[i][0])
            self.shingles.append(Counter(hashes.tolist()))
            prints.append(simhash(hashes))
        # Short items are numbered after the others.
        self.short = {ws: [len(self.keys) + n for n in found] for ws, found in self.short.items()}
        self.keys += self.short_keys
        self.prints = np.array(prints, np.uint64)
        by_size: dict[int, set[int]] = {}
        for shingles in self.shingles:
            by_size.setdefault(shingles.total(), set()).update(shingles)
        self.by_size = {n: np.array(sorted(hashes), np.uint64) for n, hashes in by_size.items()}
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.by_size.values()]))
        near = np.array([sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1)
                         for bits in combinations(range(64 // BLOCKS), n)], np.uint8)
        #: For each block and value, the items whose block is close enough to it.
        self.blocks = []
        for block in self.prints.view(np.uint8).reshape(-1, BLOCKS).T:
            values = (block[:, None] ^ near).ravel()
            order = np.argsort(values, kind="stable")
            self.blocks.append(np.split((order // len(near)).astype(np.int32), np.searchsorted(values[order], np.arange(1, 256))))

    def within_radius(self, value: int) -> np.ndarray:
        """Items whose fingerprint differs from ``value`` in at most ``RADIUS`` bits."""
        own = np.array([value], np.uint64).view(np.uint8)
        found = np.unique(np.concatenate([self.blocks[b][v] for b, v in enumerate(own.tolist())]))
        return found[np.bitwise_count(self.prints[found] ^ np.uint64(value)) <= RADIUS]

    def search(self, text: str) -> dict[int, tuple[float, int, int]]:
        """Best window of each item found: similarity, first word, words."""
        words = WORDS(text.lower())
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        return self.search_short(ids) | self.search_long(words, ids)

    def search_short(self, ids: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """First place of each short item."""
        best: dict[int, tuple[float, int, int]] = {}
        for n in {len(ws) for ws in self.short}:
            heads = np.array(sorted({ws[0] for ws in self.short if len(ws) == n}))
            for start in np.flatnonzero(np.isin(ids[:max(0, len(ids) - n + 1)], heads)).tolist():
                for item in self.short.get(tuple(ids[start:start + n].tolist()), ()):
                    best.setdefault(item, (1.0, start, n))
        return best

    def search_long(self, words: list[str], ids: np.ndarray) -> dict[int, tuple[float, int, int]]:
        size = len(ids) - SHINGLE + 1
        if size <= 0 or not self.by_size:
            return {}
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        at = np.flatnonzero(unknown[SHINGLE:] == unknown[:-SHINGLE])
        if not len(at):
            return {}
        hashes = np.zeros(size, np.uint64)
        hashes[at] = self.hash_at(ids, at)
        place = np.minimum(np.searchsorted(self.known, hashes[at]), len(self.known) - 1)
        seeds = at[self.known[place] == hashes[at]]
        if not len(seeds):
            return {}
        seed_hashes = hashes[seeds]
        spread = self.values[ids]
        lost = ids == 0  # words outside all items still need numbers of their own
        spread[lost] = np.array([hash(w) & (2**63 - 1) for w in np.array(words, object)[lost]], np.uint64)
        hashes = shingle_hashes(spread)
        best: dict[int, tuple[float, int, int]] = {}
        for n, known in self.by_size.items():
            own = min(n, size)
            needed = SIMILARITY * (n + own) / (1 + SIMILARITY) - 1e-9
            shared = seeds[np.isin(seed_hashes, known)]
            if len(shared) < needed:
                continue
            total = np.concatenate([[0], np.cumsum(np.bincount(shared, minlength=size))])
            for start in np.flatnonzero(total[own:] - total[:len(total) - own] >= needed).tolist():
                window = hashes[start:start + own]
                counts = None
                for item in self.within_radius(simhash(window)).tolist():
                    if self.shingles[item].total() != n:
                        continue
                    counts = counts or Counter(window.tolist())
                    similarity = weighted_similarity(counts, self.shingles[item])
                    if similarity >= SIMILARITY and similarity > best.get(item, (0,))[0]:
                        best[item] = (similarity, start, own + SHINGLE - 1)
        return best

    def hash_at(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        runs = self.values[ids[at[:, None] + np.arange(SHINGLE)]]
        total = (runs * MULTIPLIERS).sum(axis=1, dtype=np.uint64)
        total = (total ^ (total >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return total ^ (total >> np.uint64(29))


def item_slices(benchmark: DataFrame, key: str, text: str) -> Iterator[list[tuple[object, str]]]:
    """The benchmark in parts of bounded size."""
    size = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    slices = 1 + size // SLICE_BYTES
    for i in range(slices):
        part = benchmark.where(F.pmod(F.xxhash64(text), F.lit(slices)) == i)
        yield [(r[0], r[1]) for r in part.select(key, text).collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id, item_id, similarity, first_word, n_words``: the best window for each item found in a document.

    Words are lower-case runs of letters and digits, so case and punctuation do not
    matter; in scripts without spaces every letter is a word. Items of fewer than five words
    must occur word for word. Null and empty texts match nothing.
    """
    spark = prepare(docs.sparkSession)
    types = docs.schema[key].dataType.simpleString(), benchmark.schema[item_key].dataType.simpleString()
    schema = f"doc_id {types[0]}, item_id {types[1]}, similarity double, first_word long, n_words long"
    found = None
    for items in item_slices(benchmark, item_key, item_text):
        shared = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value)
            for batch in batches:
                hits = [(row, index.keys[item], *best) for row, x in enumerate(raw_texts(batch.column(1)))
                        for item, best in index.search(x.decode()).items()]
                if hits:
                    rows, items_, similarity, first, n = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array(items_, item_type), pa.array(similarity, pa.float64()),
                         pa.array(first, pa.int64()), pa.array(n, pa.int64())],
                        names=["doc_id", "item_id", "similarity", "first_word", "n_words"])

        from pyspark.sql.pandas.types import to_arrow_type

        item_type = to_arrow_type(benchmark.schema[item_key].dataType)
        part = docs.select(key, text).mapInArrow(run, schema)
        found = part if found is None else found.unionAll(part)
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage; columns stay the same.

    Items of fewer than five words drop nothing: most texts that hold them say so by chance.
    """
    spark = prepare(docs.sparkSession)
    name = free_name(docs.columns, "leaked")
    for items in item_slices(benchmark, item_text, item_text):
        shared = spark.sparkContext.broadcast(items)

        def make(shared=shared):
            index = ItemIndex(shared.value, short=False)
            return lambda column: [pa.array([bool(index.search(x.decode())) for x in raw_texts(column)], pa.bool_())]

        docs = add_columns(docs, text, f"`{name}` boolean", make).where(~F.col(name)).drop(name)
    return docs


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in all documents."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                      spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
