"""Language identification with segmentation-marginalised unigrams.

Every language has a probability for each piece of one fixed public vocabulary. A
word's probability sums over all ways to cut it into pieces (forward algorithm), and
a text's probability is the product over its words. Piece probabilities are trained
with expectation-maximisation on labelled texts. Words repeat, so each distinct word
of a block is scored once.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.bpe import read_ranks
from fleetcast.llm.common import WorkTables, crc_bucket, prepare, raw_texts

LETTERS = r"\p{L}+"
#: Most pieces have up to so many bytes; these are looked up at every place of a word at once.
SHORT_BYTES = 6
#: Words of more bytes are scored one by one, in training cut into parts of this length.
WORD_BYTES = 48
#: Words scored together; bounds the forward table.
CHUNK = 20_000
#: Training uses about this many labelled texts per language, chosen by a hash of their key.
FIT_TEXTS = 600
EM_ROUNDS = 2
#: Distinct words after which a block of documents is scored.
BLOCK_DISTINCT = 300_000
#: Words in all, likewise.
BLOCK_WORDS = 5_000_000


class Pieces:
    """The vocabulary's lower-case pieces of all lengths, found by a rolling hash of their bytes."""

    def __init__(self, vocabulary: list[bytes]):
        self.tokens = sorted({t for t in vocabulary if len(t) == 1 or t == t.lower()})
        self.factor = np.uint64(0x9E3779B97F4A7C15)
        levels: list[dict[int, int]] = []
        for i, token in enumerate(self.tokens):
            value = 0
            for k, byte in enumerate(token):
                value = (value * int(self.factor) + byte + 1) % 2**64
                if k == len(levels):
                    levels.append({})
                levels[k].setdefault(value, -1)
            levels[len(token) - 1][value] = i
        #: For each length, the hashes of all beginnings of pieces, and the piece that ends there or -1.
        self.levels = [(np.array(sorted(x), np.uint64), np.array([x[v] for v in sorted(x)], np.int32)) for x in levels]

    def matches(self, flat: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, the places where a piece of that length starts, and the pieces."""
        at, value = np.arange(len(flat)), np.zeros(len(flat), np.uint64)
        for k, (keys, ids) in enumerate(self.levels):
            open_ = at + k < len(flat)
            at, value = at[open_], value[open_]
            value = value * self.factor + flat[at + k].astype(np.uint64) + np.uint64(1)
            place = np.minimum(np.searchsorted(keys, value), len(keys) - 1)
            begun = keys[place] == value  # Only beginnings of pieces are followed further.
            at, value, found = at[begun], value[begun], ids[place[begun]]
            whole = found >= 0
            yield k + 1, at[whole], found[whole]


def word_parts(word: str) -> list[bytes]:
    """A word with its leading space, in parts of bounded length."""
    raw = b" " + word.encode()
    return [raw[i:i + WORD_BYTES] for i in range(0, len(raw), WORD_BYTES)]


def score_long(word: bytes, pieces: Pieces, table: np.ndarray) -> np.ndarray:
    """Log-probability of one long word in each language. The forward state is rescaled as it shrinks."""
    ends: list[list[tuple[int, int]]] = [[] for _ in range(len(word) + 1)]
    for k, at, ids in pieces.matches(np.frombuffer(word, np.uint8)):
        for start, piece in zip(at.tolist(), ids.tolist()):
            ends[start + k].append((start, piece))
    reach = len(pieces.levels)
    alpha, scale = np.zeros((len(word) + 1, table.shape[1])), np.zeros(table.shape[1])
    alpha[0] = 1.0
    for j in range(1, len(word) + 1):
        for start, piece in ends[j]:
            alpha[j] += alpha[start] * table[piece]
        if j % 16 == 0:
            recent = alpha[max(0, j - reach):j + 1]
            top = recent.max(axis=0)
            recent /= top
            scale += np.log(top)
    return np.log(alpha[-1]) + scale


def forward(words: list[bytes], pieces: Pieces, probs: np.ndarray,
            weights: np.ndarray | None = None) -> np.ndarray:
    """Log-probability of each word in each language, summed over all segmentations.

    ``probs`` is (pieces, languages). With ``weights`` (words, languages) it returns
    expected piece counts instead, weighted by each word's count; no word may then have
    more than ``WORD_BYTES``.
    """
    languages = probs.shape[1]
    table = np.vstack([probs, np.zeros(languages)])
    out = np.zeros((len(words), languages)) if weights is None else np.zeros_like(table)
    sizes = np.array([len(w) for w in words], np.int64)
    ranked = np.argsort(-sizes, kind="stable")
    long_words = int((sizes > WORD_BYTES).sum()) if weights is None else 0
    for i in ranked[:long_words].tolist():
        out[i] = score_long(words[i], pieces, table)
    for low in range(long_words, len(words), CHUNK):
        rows = ranked[low:low + CHUNK]
        own = sizes[rows]
        longest = int(own[0])
        flat = np.frombuffer(b"".join(words[i] for i in rows.tolist()), np.uint8)
        starts = np.cumsum(own) - own
        # Short pieces as a table of all places; the rarer long ones as a list, in order of their ends.
        found = np.full((SHORT_BYTES, len(flat)), len(table) - 1, np.int32)
        word, rare = np.repeat(np.arange(len(rows)), own), []
        for k, at, ids in pieces.matches(flat):
            if k <= SHORT_BYTES:
                found[k - 1, at] = ids
                continue
            begin = at - starts[word[at]]
            inside = begin + k <= own[word[at]]
            rare.append(np.stack([word[at], begin, begin + k, ids])[:, inside])
        rare = np.concatenate([np.zeros((4, 0), np.int64), *rare], axis=1)
        by_end = rare[:, np.argsort(rare[2], kind="stable")]
        cuts = np.searchsorted(by_end[2], np.arange(longest + 2))
        alpha = np.zeros((longest + 1, len(rows), languages))
        alpha[0] = 1.0
        live = np.searchsorted(-own, -np.arange(longest + 1), side="right")  # words of at least j bytes
        for j in range(1, longest + 1):
            n = live[j]
            for k in range(1, min(j, SHORT_BYTES) + 1):
                alpha[j, :n] += alpha[j - k, :n] * table[found[k - 1, starts[:n] + j - k]]
            w, begin, _, ids = by_end[:, cuts[j]:cuts[j + 1]]
            np.add.at(alpha[j], w, alpha[begin, w] * table[ids])
        total = alpha[own, np.arange(len(rows))]
        if weights is None:
            out[rows] = np.log(total)
            continue
        by_start = rare[:, np.argsort(rare[1], kind="stable")]
        cuts = np.searchsorted(by_start[1], np.arange(longest + 2))
        beta = np.zeros_like(alpha)
        beta[own, np.arange(len(rows))] = weights[rows] / total

        def expect(ids: np.ndarray, expected: np.ndarray) -> None:
            for g in range(languages):
                out[:, g] += np.bincount(ids, expected[:, g], minlength=len(table))

        for j in range(longest - 1, -1, -1):
            for k in range(1, min(longest - j, SHORT_BYTES) + 1):
                n = live[j + k]
                ids = found[k - 1, starts[:n] + j]
                through = table[ids] * beta[j + k, :n]
                beta[j, :n] += through
                expect(ids, alpha[j, :n] * through)
            w, _, end, ids = by_start[:, cuts[j]:cuts[j + 1]]
            if len(w):
                through = table[ids] * beta[end, w]
                np.add.at(beta[j], w, through)
                expect(ids, alpha[j, w] * through)
    return out if weights is None else out[:-1]


def fit_language_model(docs: DataFrame, vocabulary: list[bytes], key: str, text: str, lang: str,
                       tables: WorkTables) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities, learned from labelled rows.

    Word counts and expected piece counts are summed by Spark; only a table of the
    fixed vocabulary's size reaches the driver.
    """
    spark = docs.sparkSession
    labelled = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((0, 0))
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, FIT_TEXTS / sizes[name]))])
    draw = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("fit")), F.lit(1_000_000)) / 1e6
    sample = labelled.where(draw < share[F.col(lang)]).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    at = {name: i for i, name in enumerate(languages)}

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = regex.compile(LETTERS).findall
        for batch in batches:
            found = Counter()
            for name, x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.update((at[name], part) for w in letters(x.lower()) for part in word_parts(w))
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([k[0] for k in found], pa.int32()), "word": pa.array([k[1] for k in found], pa.binary()),
                "n": pa.array(list(found.values()), pa.int64())})

    words = tables.put(sample.mapInArrow(count_words, "lang int, word binary, n long")
                       .groupBy("lang", "word").agg(F.sum("n").alias("n"))
                       .repartition(spark.sparkContext.defaultParallelism))
    pieces = Pieces(vocabulary)
    probs = np.full((len(pieces.tokens), len(languages)), 1.0 / len(pieces.tokens))
    shared = spark.sparkContext.broadcast(pieces)
    for _ in range(EM_ROUNDS):
        current = spark.sparkContext.broadcast(probs)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(current.value)
            for batch in batches:
                weights = np.zeros((batch.num_rows, total.shape[1]))
                weights[np.arange(batch.num_rows), batch.column(0).to_numpy()] = batch.column(2).to_numpy()
                total += forward(batch.column(1).to_pylist(), shared.value, current.value, weights)
            piece, language = np.nonzero(total)
            yield pa.RecordBatch.from_pydict({"piece": pa.array(piece.astype(np.int32)), "lang": pa.array(language.astype(np.int32)),
                                              "n": pa.array(total[piece, language])})

        sums = (words.mapInArrow(expect, "piece int, lang int, n double")
                .groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas())
        counts = np.full_like(probs, 0.1)
        counts[sums["piece"], sums["lang"]] += sums["n"]
        probs = counts / counts.sum(axis=0)
    tables.drop(words)
    return languages, probs


def identify_languages(docs: DataFrame, training: DataFrame, rank_file: str, key: str = "doc_id",
                       text: str = "text", lang: str = "lang") -> DataFrame:
    """``doc_id, lang_pred, score``: the likeliest learned language of every whole text.

    ``training`` needs the same columns; only its text and language teach the model.
    The score is the language's posterior, with equal priors. A null text, or one
    without any letter, is ``und`` with score 0, and so is every text when nothing is
    labelled.
    """
    spark = prepare(docs.sparkSession)
    vocabulary = read_ranks(rank_file)
    languages, probs = fit_language_model(training, vocabulary, key, text, lang, WorkTables(spark, "language"))
    model = spark.sparkContext.broadcast((Pieces(vocabulary), probs))
    key_type = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = regex.compile(LETTERS).findall
        pieces, table = model.value

        def finish(keys: list[pa.Array], seen: dict[str, int], numbers: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            words = forward([b" " + w.encode() for w in seen], pieces, table)
            done = 0
            for column in keys:
                names, scores = [], []
                for own in numbers[done:done + len(column)]:
                    if not len(own):
                        names.append("und")
                        scores.append(0.0)
                        continue
                    total = words[own].sum(axis=0)
                    best = int(total.argmax())
                    names.append(languages[best])
                    scores.append(float(1 / np.exp(total - total[best]).sum()))
                done += len(column)
                yield pa.RecordBatch.from_arrays([column, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                                 names=["doc_id", "lang_pred", "score"])

        def fresh():
            return [], defaultdict(count().__next__), []

        (keys, seen, numbers), held = fresh(), 0
        for batch in batches:
            keys.append(batch.column(0))
            numbers += [np.fromiter(map(seen.__getitem__, letters(x.decode().lower()) if languages else ()), np.int32)
                        for x in raw_texts(batch.column(1))]
            held += sum(map(len, numbers[-batch.num_rows:]))
            if len(seen) >= BLOCK_DISTINCT or held >= BLOCK_WORDS:
                yield from finish(keys, seen, numbers)
                (keys, seen, numbers), held = fresh(), 0
        if keys and seen:
            yield from finish(keys, seen, numbers)
        else:
            for column in keys:
                yield pa.RecordBatch.from_arrays([column, pa.array(["und"] * len(column), pa.string()),
                                                  pa.array([0.0] * len(column), pa.float64())],
                                                 names=["doc_id", "lang_pred", "score"])

    return docs.select(key, text).mapInArrow(run, f"doc_id {key_type}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the three quarters that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = crc_bucket("doc_id", 4) == 2
    found = identify_languages(docs, docs.where(~held_out),
                               os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
