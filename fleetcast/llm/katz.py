"""Bigram language model with Katz backoff, trained on and applied to whole corpora.

    P(v | u) = d(r) r / (c(u) + e)        if the pair (u, v) was seen r > 0 times
             = a(u) P(v)                  otherwise

Good-Turing discounts d(r) apply to counts up to ``DISCOUNTED``. The backoff weight a(u)
is what the seen pairs leave over, divided by the probability of all words not seen after
u, so each distribution sums to exactly 1. ``e`` leaves a little mass after words whose
pairs are all frequent. Words outside the training text share one unknown token.

Documents are read once into blocks of word numbers. Each block asks the count tables,
partitioned by n-gram hash, for the totals of just its own n-grams. A frequent n-gram
therefore costs one entry per block, and no task or driver holds a whole count table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.common import WorkTables, crc_bucket, prepare, raw_texts

#: Tokens in a block, and n-grams of all blocks in one partition of a count table.
BLOCK_TOKENS, TABLE_KEYS = 2_000_000, 1_000_000
DISCOUNTED = 5
EXTRA = 0.5
START, END = np.uint64(1), np.uint64(2)
LONG_WORD = 48

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of start mark, lower-case words and end mark of every text, and tokens per text."""
    flat = LOWER[np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)]
    edges = np.flatnonzero(np.diff(SPACE[flat])) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    hashes = np.full(len(starts), 7, np.uint64)
    rows = np.arange(len(starts))
    for k in range(min(LONG_WORD, int(sizes.max(initial=0)))):
        rows = rows[sizes[rows] > k]
        hashes[rows] = hashes[rows] * np.uint64(0x9E3779B97F4A7C15) + flat[starts[rows] + k]
    for i in np.flatnonzero(sizes > LONG_WORD).tolist():
        hashes[i] = xxhash.xxh64_intdigest(flat[starts[i]:starts[i] + sizes[i]].tobytes())
    begins = 1 + np.cumsum([0, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(starts, begins)
    counts = np.diff(first)
    out = np.empty(len(starts) + 2 * len(texts), np.uint64)
    place = np.arange(len(starts)) + 1 + 2 * np.repeat(np.arange(len(texts)), counts)
    out[place] = mixed(hashes)
    ends = np.cumsum(counts + 2)
    out[ends - 1] = END
    out[ends - counts - 2] = START
    return out, counts + 2


def pack(values: np.ndarray) -> bytes:
    """Values by byte position, compressed; small numbers take little room."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    if not size:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def record(schema: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.values())], names=list(schema))


class Block:
    """A block's tokens, its distinct words, and its distinct pairs."""

    def __init__(self, words: bytes, tokens: bytes, lengths: bytes, train: bytes):
        self.words, self.tokens = unpack_sorted(words), unpack(tokens, np.uint32)
        self.lengths, self.train = unpack(lengths, np.int64), unpack(train, np.bool_)
        self.text = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.second = np.flatnonzero(self.tokens != np.searchsorted(self.words, START))
        self.before, self.word = self.tokens[self.second - 1], self.tokens[self.second]
        keys = mixed(self.words[self.before] * np.uint64(0xA0761D6478BD642F) + self.words[self.word])
        self.pairs, self.first, self.pair = np.unique(keys, return_index=True, return_inverse=True)

    def counts(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Words and pairs with their counts in the block's training texts."""
        taught = self.train[self.text]
        return [(self.words, np.bincount(self.tokens[taught], minlength=len(self.words))),
                (self.pairs, np.bincount(self.pair[taught[self.second]], minlength=len(self.pairs)))]


def cut(keys: np.ndarray, parts: int) -> list[int]:
    """Edges of the ``parts`` equal ranges of hashes in sorted keys."""
    bounds = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
    return [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]


def read_blocks(docs: DataFrame, key: str, text: str, train: Column, tables: WorkTables) -> DataFrame:
    """Documents as written blocks of word numbers, one row per block."""
    from pyspark.sql.pandas.types import to_arrow_type

    key_type = to_arrow_type(docs.schema[key].dataType)
    schema = {"block": pa.int64(), "ids": pa.list_(key_type), "words": pa.binary(), "tokens": pa.binary(),
              "lengths": pa.binary(), "train": pa.binary(), "size": pa.int64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32

        def finish(ids: list, hashes: list, lengths: list, taught: list) -> pa.RecordBatch:
            words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
            return record(schema, [(number, ids, pack_sorted(words), pack(tokens.astype(np.uint32)),
                                    pack(np.concatenate(lengths)), pack(np.array(taught)), len(tokens))])

        held: tuple[list, list, list, list] = ([], [], [], [])
        total = 0
        for batch in batches:
            texts, ids, taught = raw_texts(batch.column(1)), batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for low in range(0, len(texts), 200):
                hashes, lengths = token_hashes(texts[low:low + 200])
                for kept, new in zip(held, (ids[low:low + 200], [hashes], [lengths], taught[low:low + 200])):
                    kept.extend(new)
                total += len(hashes)
                if total >= BLOCK_TOKENS:
                    yield finish(*held)
                    held, total, number = ([], [], [], []), 0, number + 1
        if total:
            yield finish(*held)

    kind = docs.schema[key].dataType.simpleString()
    return tables.put(docs.select(key, text, train.alias("train")).mapInArrow(
        run, f"block long, ids array<{kind}>, words binary, tokens binary, lengths binary, train binary, size long"))


COUNTS = {"block": pa.int64(), "grams": pa.int32(), "part": pa.int32(), "totals": pa.binary(), "owned": pa.binary(),
          "types": pa.int64(), "sum": pa.int64(), "rare": pa.list_(pa.int64())}


def count_ngrams(blocks: DataFrame, parts: int, tables: WorkTables) -> DataFrame:
    """Corpus totals of every block's n-grams, in the order of its sorted keys.

    ``owned`` marks the n-grams that no earlier block has, so each is owned once.
    """
    asked = {"grams": pa.int32(), "part": pa.int32(), "block": pa.int64(), "keys": pa.binary(), "counts": pa.binary()}

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, *packed in zip(*(c.to_pylist() for c in batch.columns)):
                for grams, (keys, counts) in enumerate(Block(*packed).counts(), 1):
                    edges = cut(keys, parts)
                    yield record(asked, [(grams, part, number, pack_sorted(keys[a:b]), pack(counts[a:b].astype(np.uint32)))
                                         for part, (a, b) in enumerate(zip(edges, edges[1:])) if b > a])

    def total(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["block"])
        keys = [unpack_sorted(r["keys"]) for r in rows]
        distinct, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        totals = np.bincount(place, np.concatenate([unpack(r["counts"], np.uint32) for r in rows])).astype(np.int64)
        own = np.zeros(len(place), bool)
        own[first] = True
        real = totals[(totals > 0) & (distinct != START)]
        rare = np.bincount(real[real <= DISCOUNTED + 1], minlength=DISCOUNTED + 2).tolist()
        out, low = [], 0
        for row, k in zip(rows, keys):
            high = low + len(k)
            summary = (len(real), int(real.sum()), rare) if not low else (0, 0, [0] * (DISCOUNTED + 2))
            out.append((row["block"], row["grams"], row["part"], pack(totals[place[low:high]]), pack(own[low:high]), *summary))
            low = high
        return pa.Table.from_batches([record(COUNTS, out)])

    requests = blocks.select("block", "words", "tokens", "lengths", "train").mapInArrow(
        ask, "grams int, part int, block long, keys binary, counts binary")
    return tables.put(requests.groupBy("grams", "part").applyInArrow(
        total, "block long, grams int, part int, totals binary, owned binary, types long, sum long, rare array<long>"))


def good_turing(rare: list[int]) -> np.ndarray:
    """Discount factor of each count up to ``DISCOUNTED``; 1 for the rest (last entry).

    Where the counts of counts are too few for Good-Turing, half a count is taken off.
    """
    factors = np.ones(DISCOUNTED + 2)
    share = (DISCOUNTED + 1) * rare[DISCOUNTED + 1] / rare[1] if rare[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * rare[r + 1] / (r * rare[r]) - share) / (1 - share) if rare[r] and share < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


class Model:
    """Corpus-wide numbers of the model: a few scalars and the discounts."""

    def __init__(self, counts: DataFrame):
        rows = {r["grams"]: r for r in counts.groupBy("grams").agg(
            F.sum("types").alias("types"), F.sum("sum").alias("sum"),
            F.array(*[F.sum(F.col("rare")[r]) for r in range(DISCOUNTED + 2)]).alias("rare")).collect()}
        empty = {"types": 0, "sum": 0, "rare": [0] * (DISCOUNTED + 2)}
        words, pairs = rows.get(1, empty), rows.get(2, empty)
        self.tokens, self.types = words["sum"], words["types"]
        self.word_discount, self.pair_discount = good_turing(words["rare"]), good_turing(pairs["rare"])
        left = sum(n * r * (1 - self.word_discount[r]) for r, n in enumerate(words["rare"][:DISCOUNTED + 1]))
        self.total = self.tokens + EXTRA
        self.unknown = (left + EXTRA) / self.total

    def discounted(self, counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
        return counts * factors[np.minimum(counts, DISCOUNTED + 1)]

    def word(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words with these counts; all unseen words are one token."""
        return np.where(counts > 0, self.discounted(counts, self.word_discount) / self.total, self.unknown)

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 1) / (self.tokens + self.types + 1))


SCORED = {"block": pa.int64(), "sums": pa.binary(), "contexts": pa.binary(), "left": pa.binary(), "seen": pa.binary(),
          "asked": pa.binary(), "asked_counts": pa.binary(), "open_text": pa.binary(), "open_context": pa.binary()}


def in_order(rows: list[dict], grams: int, column: str, kind: type) -> np.ndarray:
    parts = [unpack(r[column], kind) for r in sorted(rows, key=lambda r: r["part"]) if r["grams"] == grams]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def score_seen(model: Model):
    """Function from a block and its counts to sums per text, leaving the backoff weights open.

    It also sums, over the pairs the block owns, what each context leaves over and the
    word probability of its successors.
    """
    def run(block: pa.Table, counts: pa.Table) -> pa.Table:
        row, rows = block.to_pylist()[0], counts.to_pylist()
        own = Block(row["words"], row["tokens"], row["lengths"], row["train"])
        words, pairs = in_order(rows, 1, "totals", np.int64), in_order(rows, 2, "totals", np.int64)
        count, context, together = words[own.word], words[own.before], pairs[own.pair]
        seen = together > 0
        chance = model.word(count)
        score = np.log10(np.where(seen, model.discounted(together, model.pair_discount) / (context + EXTRA), chance))
        text = own.text[own.second]
        add = lambda values: np.bincount(text, values, minlength=len(own.lengths))
        sums = np.stack([add(None), add(count > 0), add(model.base(count)), add(score)])
        first = own.first[in_order(rows, 2, "owned", np.bool_) & (pairs > 0)]
        left = together[first] - model.discounted(together[first], model.pair_discount)
        by_context = [np.bincount(own.before[first], x, minlength=len(words)) for x in (left, chance[first])]
        owned = np.flatnonzero(by_context[1])
        waiting = np.flatnonzero(~seen & (context > 0))
        asked, place = np.unique(own.before[waiting], return_inverse=True)
        return pa.Table.from_batches([record(SCORED, [(
            row["block"], pack(sums.ravel()), pack_sorted(own.words[owned]), pack(by_context[0][owned].astype(np.float32)),
            pack(by_context[1][owned]), pack_sorted(own.words[asked]), pack(words[asked]), pack(text[waiting].astype(np.uint32)),
            pack(place.astype(np.uint32)))])])

    return run


def backoff_weights(scored: DataFrame, parts: int) -> DataFrame:
    """``block, part, weights``: log10 of the backoff weight of each context that a block asks for."""
    schema = {"part": pa.int32(), "block": pa.int64(), "contexts": pa.binary(), "left": pa.binary(), "seen": pa.binary(),
              "asked": pa.binary(), "asked_counts": pa.binary()}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, asked = unpack_sorted(row["contexts"]), unpack_sorted(row["asked"])
                left, seen = unpack(row["left"], np.float32), unpack(row["seen"], np.float64)
                counts = unpack(row["asked_counts"], np.int64)
                ranges = zip(cut(keys, parts), cut(keys, parts)[1:], cut(asked, parts), cut(asked, parts)[1:])
                yield record(schema, [(part, row["block"], pack_sorted(keys[a:b]), pack(left[a:b]), pack(seen[a:b]),
                                       pack_sorted(asked[c:d]), pack(counts[c:d]))
                                      for part, (a, b, c, d) in enumerate(ranges) if b > a or d > c])

    def weigh(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys, place = np.unique(np.concatenate([unpack_sorted(r["contexts"]) for r in rows]), return_inverse=True)
        left, seen = (np.bincount(place, np.concatenate([unpack(r[c], k) for r in rows]), minlength=len(keys))
                      for c, k in (("left", np.float32), ("seen", np.float64)))
        out = []
        for r in rows:
            asked = unpack_sorted(r["asked"])
            if len(asked):
                at = np.searchsorted(keys, asked)
                spare = (left[at] + EXTRA) / (unpack(r["asked_counts"], np.int64) + EXTRA)
                out.append((r["block"], int(r["part"]), pack(np.log10(spare / (1 - seen[at])))))
        return pa.Table.from_batches([record({"block": pa.int64(), "part": pa.int32(), "weights": pa.binary()}, out)])

    sent = scored.select("block", "contexts", "left", "seen", "asked", "asked_counts").mapInArrow(
        send, "part int, block long, contexts binary, left binary, seen binary, asked binary, asked_counts binary")
    return sent.groupBy("part").applyInArrow(weigh, "block long, part int, weights binary")


def score_texts(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text, learning from the rows where ``train`` is true.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``; the
    base is an add-one word model. Tokens are words between ASCII white space with A-Z in
    lower case, then one end token, so a null or empty text has one token. Without
    training rows every word is unknown.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    spark = prepare(docs.sparkSession)
    tables = WorkTables(spark, "katz")
    blocks = read_blocks(docs, key, text, F.coalesce(train, F.lit(False)), tables)
    parts = 1 + (blocks.agg(F.sum("size")).first()[0] or 0) // TABLE_KEYS
    counts = count_ngrams(blocks, parts, tables)
    model = Model(counts)
    scored = tables.put(blocks.select("block", "words", "tokens", "lengths", "train").groupBy("block")
                        .cogroup(counts.select("block", "grams", "part", "totals", "owned").groupBy("block"))
                        .applyInArrow(score_seen(model), "block long, sums binary, contexts binary, left binary, seen binary, "
                                      "asked binary, asked_counts binary, open_text binary, open_context binary"))
    tables.drop(counts)
    weights = backoff_weights(scored, parts)
    kind = docs.schema[key].dataType
    schema = {"doc_id": to_arrow_type(kind), "held_out": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(),
              "train_tokens": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}

    def finish(block: pa.Table, weighed: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        tokens, known, base, score = unpack(row["sums"], np.float64).reshape(4, -1)
        found = sorted(weighed.to_pylist(), key=lambda r: r["part"])
        if found:
            weight = np.concatenate([unpack(r["weights"], np.float64) for r in found])
            score = score + np.bincount(unpack(row["open_text"], np.uint32), weight[unpack(row["open_context"], np.uint32)],
                                        minlength=len(score))
        columns = [row["ids"], ~unpack(row["train"], np.bool_), tokens.astype(np.int64), known.astype(np.int64),
                   np.full(len(score), model.tokens), base, score]
        return pa.table([pa.array(c, t) for c, t in zip(columns, schema.values())], names=list(schema))

    texts = scored.select("block", "sums", "open_text", "open_context").join(blocks.select("block", "ids", "train"), "block")
    return texts.groupBy("block").cogroup(weights.groupBy("block")).applyInArrow(
        finish, f"doc_id {kind.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                "base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), crc_bucket("doc_id", 7) != 2)
