"""Byte-level BPE by corpus-level merge replay.

A block of documents is split into pieces, and each distinct piece is stored once
in one flat symbol array. An inverted index maps each merge rank to the positions
of its pair in all pieces. Merges are applied in rank order over the whole block,
and only the pairs next to a merge are looked up again. Each document's ids are
then gathered from its pieces.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from fleetcast.llm.common import prepare, raw_texts, spans

#: The split pattern published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A block ends once it holds this many distinct pieces or pieces in all.
BLOCK_DISTINCT, BLOCK_PIECES = 400_000, 12_000_000

NEVER = np.int32(2**31 - 1)


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by id, from a rank file of base64 text and id per line."""
    with open(path, "rb") as lines:
        found = {int(i): base64.b64decode(text) for text, i in map(bytes.split, lines)}
    return [found[i] for i in range(len(found))]


class Codec:
    """Encodes blocks of pieces and decodes ids for one vocabulary."""

    def __init__(self, vocabulary: list[bytes]):
        self.ids = {token: i for i, token in enumerate(vocabulary)}
        self.size = len(vocabulary)
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self.lengths = np.array([len(t) for t in vocabulary], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(vocabulary), np.uint8)
        pairs = {}
        for token, i in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()] + [NEVER], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, ``NEVER`` where they do not merge."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pair_keys, keys)
        known = self.pair_keys[np.minimum(at, len(self.pair_keys) - 1)] == keys
        return np.where(known, self.pair_ranks[at], NEVER)

    def encode_one(self, piece: bytes) -> list[int]:
        """Greedy merging of one piece, lowest rank first."""
        parts = [bytes([b]) for b in piece]
        while len(parts) > 1:
            ranks = [self.ids.get(a + b, self.size) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == self.size:
                break
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ids[p] for p in parts]

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces in one array, with each piece's start and length in it."""
        whole = np.array([self.ids.get(p, -1) for p in pieces], np.int64)
        rest = np.flatnonzero(whole < 0)
        ids, lengths = self.replay([pieces[i] for i in rest.tolist()])
        counts = np.ones(len(pieces), np.int64)
        counts[rest] = lengths
        starts = np.zeros(len(pieces), np.int64)
        starts[rest] = np.cumsum(lengths) - lengths
        direct = np.flatnonzero(whole >= 0)
        starts[direct] = len(ids) + np.arange(len(direct))
        return np.concatenate([ids, whole[direct].astype(np.int32)]), starts, counts

    def replay(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Apply every merge, in rank order, to all pieces at once."""
        if not pieces:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        sizes = np.array([len(p) for p in pieces], np.int64)
        owner = np.repeat(np.arange(len(pieces)), sizes + 1)
        total = len(owner) + 1
        symbols = np.full(total, self.size, np.int32)  # pieces are kept apart by a symbol that never merges
        filled = np.arange(len(owner) - len(pieces)) + np.repeat(np.arange(len(pieces)), sizes) + 1
        symbols[filled] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.concatenate([[0], owner])
        after, before = np.arange(1, total + 1), np.arange(-1, total - 1)
        after[-1] = total - 1
        ranks = np.full(total, NEVER, np.int32)
        ranks[:-1] = self.rank(symbols[:-1], symbols[1:])
        alive = np.ones(total, bool)
        irregular: set[int] = set()

        index: dict[int, list[np.ndarray]] = defaultdict(list)
        queue: list[int] = []

        def file(positions: np.ndarray) -> None:
            """Add pairs to the index under their present rank."""
            order = positions[np.argsort(ranks[positions], kind="stable")]
            found = ranks[order]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            edges = [0, *cuts.tolist(), len(order)]
            for low, high, rank in zip(edges, edges[1:], found[edges[:-1]].tolist()):
                if rank not in index:
                    heapq.heappush(queue, rank)
                index[rank].append(order[low:high])

        if len(first := np.flatnonzero(ranks != NEVER)):
            file(first)
        while queue:
            rank = heapq.heappop(queue)
            held = index.pop(rank)
            left = held[0] if len(held) == 1 else np.unique(np.concatenate(held))
            left = left[ranks[left] == rank]
            if not len(left):
                continue
            if len(left) > 1:
                # Pairs that share a symbol form a chain; the first, third, ... of it merge.
                new_chain = np.concatenate([[True], after[left[:-1]] != left[1:]])
                if not new_chain.all():
                    place = np.arange(len(left))
                    left = left[(place - np.maximum.accumulate(np.where(new_chain, place, 0))) % 2 == 0]
            right = after[left]
            beyond = after[right]
            symbols[left] = rank
            alive[right] = False
            ranks[right] = NEVER
            after[left] = beyond
            before[beyond] = left
            touched = np.concatenate([before[left], left])
            fresh = self.rank(symbols[touched], symbols[after[touched]])
            ranks[touched] = fresh
            can = fresh != NEVER
            if can.any():
                # A pair that should have merged before this rank needs its piece's own order.
                if (early := touched[can & (fresh <= rank)]).size:
                    irregular.update(owner[early].tolist())
                    ranks[early] = NEVER
                    can &= fresh > rank
                if can.any():
                    file(touched[can])
        keep = alive & (symbols != self.size)
        ids, owners = symbols[keep], owner[keep]
        lengths = np.bincount(owners, minlength=len(pieces))
        if irregular:
            parts = np.split(ids, np.cumsum(lengths)[:-1])
            for i in irregular:
                parts[i] = np.array(self.encode_one(pieces[i]), np.int32)
            ids, lengths = np.concatenate(parts), np.array([len(p) for p in parts], np.int64)
        return ids, lengths

    def decode(self, ids: np.ndarray) -> bytes:
        return self.bytes[spans(self.starts[ids], self.lengths[ids])].tobytes()


def encode_documents(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text",
                     digests_only: bool = False) -> DataFrame:
    """Ids of every whole text, with digests of the ids and of the bytes they decode to.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, unless
    ``digests_only``, the ids as ``tokens``. A null text counts as empty and has no
    ids. The vocabulary has a fixed size and is sent to each task once.
    """
    spark = prepare(docs.sparkSession)
    vocabulary = spark.sparkContext.broadcast(read_ranks(rank_file))
    key_type = docs.schema[key].dataType.simpleString()
    schema = f"doc_id {key_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += "" if digests_only else ", tokens array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, split = Codec(vocabulary.value), regex.compile(SPLIT).findall

        def finish(keys: list[pa.Array], seen: dict[str, int], numbers: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            ids, starts, lengths = codec.encode_pieces([p.encode() for p in seen])
            done = 0
            for column in keys:
                rows, lists = [], []
                for pieces in numbers[done:done + len(column)]:
                    own = ids[spans(starts[pieces], lengths[pieces])].astype("<u4")
                    rows.append((len(own), hashlib.sha256(own.tobytes()).hexdigest(),
                                 hashlib.sha256(codec.decode(own)).hexdigest()))
                    if not digests_only:
                        lists.append(own.astype(np.int32))
                done += len(column)
                columns = [column, *(pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string())))]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if not digests_only:
                    offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(lists))))
                    names.append("tokens")
                yield pa.RecordBatch.from_arrays(columns, names=names)

        def fresh():
            return [], defaultdict(count().__next__), [], 0

        keys, seen, numbers, total = fresh()
        for batch in batches:
            if not batch.num_rows:
                continue
            keys.append(batch.column(0))
            for x in raw_texts(batch.column(1)):
                numbers.append(np.fromiter(map(seen.__getitem__, split(x.decode())), np.int32))
                total += len(numbers[-1])
            if len(seen) >= BLOCK_DISTINCT or total >= BLOCK_PIECES:
                yield from finish(keys, seen, numbers)
                keys, seen, numbers, total = fresh()
        if keys:
            yield from finish(keys, seen, numbers)

    return docs.select(key, text).mapInArrow(run, schema)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and round-trip digests of every document in the 50k byte-level vocabulary."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), digests_only=True)
