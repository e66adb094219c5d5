"""Toxicity by a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target, negation, reporting verb and so on. Small
transducers rewrite the symbols in turn: one joins phrases such as "make you pay" into a
threat, one turns abuse in reported speech into quoted abuse, one turns negated abuse into
denied abuse, and one looks for a target on either side. Their composition reads each
clause once and leaves the kinds of abuse it matched. Each kind has a weight learned from
labelled texts. Stems that mark toxic texts in any language join the insult list.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.common import WorkTables, add_columns, crc_bucket, free_name, prepare, raw_texts
from fleetcast.llm.labelled import fit_logistic, labelled_sample

#: Seed words by symbol, in English, German, French and Spanish. An "object" is a target that a verb may follow.
WORDS = {
    "insult": "idiot moron stupid loser scum worthless pathetic disgusting trash clown imbecile "
              "dummkopf abschaum versager trottel schwachkopf erbärmlich widerlich wertlos nutzlos "
              "connard abruti ordure imbécile crétin minable débile pathétique répugnant "
              "estúpido estúpida basura idiota imbécil escoria inútil payaso patético asqueroso",
    "threat": "kill hurt destroy strangle murder töten umbringen verprügeln tuer frapper matar golpear",
    "target": "you your yours u they them these those he she du ihr sie tu vous ils elles tú usted ustedes ellos ellas",
    "object": "dich dir euch te toi ti",
    "negation": "not never no isn aren wasn don doesn nicht nie kein keine ne pas jamais nunca jamás",
    "report": "said says wrote writes called calls claimed quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
    "force": "make makes",
    "intent": "will gonna shall wirst werdet vas allez",
    "pay": "pay suffer",
    "regret": "regret bleed bereuen bluten regretter arrepentir",
}
SYMBOLS = ["other", "end", *WORDS]
#: Symbols that together make a threat with a target.
PHRASES = [(*start, last) for target in ("target", "object") for start, last in (
    (("force", target), "pay"), (("force", target), "regret"), ((target, "intent"), "regret"))]
KINDS = ["insult", "threat", "aimed insult", "aimed threat", "denied", "quoted"]
#: Other words that may stand between abuse and the target after it.
REACH = 2
TOKENS = r"[^\W\d_]+|[.!?;:\n]"
#: Stems are word beginnings of these lengths, or whole words.
STEM_LENGTHS = (4, 5, 6)
#: A stem joins the insult list at this log-odds, and in this share (and number) of toxic texts.
STEM_ODDS, STEM_SHARE, STEM_TEXTS = 3.0, 0.01, 3
#: About this many labelled texts of each class teach the model.
FIT_TEXTS = 5000
THRESHOLD = 0.3

ABUSE = ("insult", "threat", "menace")


def join_phrases(state: tuple[str, ...], symbol: str) -> tuple[tuple[str, ...], str]:
    """Passes the last word of a phrase on as "menace". The state is the part of a phrase read so far."""
    read = (*state, symbol)
    if read in PHRASES:
        return (), "menace"
    while read and not any(p[:len(read)] == read for p in PHRASES):
        read = read[1:]
    return read, symbol


def after(trigger: str, kind: str):
    """A transducer that turns all abuse after ``trigger`` into ``kind``, until the clause ends."""
    def rewrite(state: tuple[str, ...], symbol: str) -> tuple[tuple[str, ...], str]:
        if symbol in (trigger, "end"):
            return ((kind,) if symbol == trigger else ()), symbol
        return state, kind if state and symbol in ABUSE else symbol

    return rewrite


def find_targets(state: tuple, symbol: str) -> tuple[tuple, str]:
    """Decides which abuse is aimed; may pass two kinds on, joined by "+".

    A target before an insult counts, as does one shortly after any abuse. Before a threat only
    an object counts: "they destroy" threatens nobody. The state is the target seen so far, abuse
    that still waits for one, and the number of words since.
    """
    seen, held, gap = state or ("", "", 0)
    if symbol == "end":
        return (), held
    if symbol in ("target", "object"):
        return ("object" if "object" in (seen, symbol) else symbol, "", 0), held and f"aimed {held}"
    if symbol == "menace":
        return (seen, "", 0), f"{held}+aimed threat"
    if symbol in ABUSE:
        if seen == "object" or seen and symbol == "insult":
            return (seen, "", 0), f"{held}+aimed {symbol}"
        return (seen, symbol, 0), held
    if held and gap == REACH:
        return (seen, "", 0), f"{held}+{symbol}"
    return (seen, held, gap + 1 if held else 0), symbol


def compose(*parts) -> tuple[list[list[int]], list[list[list[int]]]]:
    """One transducer that passes each symbol through all parts.

    Returns the next state and the indices of the matched kinds, by state and symbol.
    """
    states, following, matched = {((),) * len(parts): 0}, [], []
    reached = list(states)
    for state in reached:  # Grows while new states are found.
        following.append([])
        matched.append([])
        for passed in SYMBOLS:
            to = []
            for part, own in zip(parts, state):
                own, passed = part(own, passed)
                to.append(own)
            if tuple(to) not in states:
                states[tuple(to)] = len(reached)
                reached.append(tuple(to))
            following[-1].append(states[tuple(to)])
            matched[-1].append([KINDS.index(k) for k in passed.split("+") if k in KINDS])
    return following, matched


class Lexicon(dict):
    """Symbol of each word, found once and kept until the table is full."""

    LIMIT = 400_000

    def __init__(self, stems: set[str]):
        super().__init__()
        self.stems = stems
        self.fixed = {w: SYMBOLS.index(s) for s, words in WORDS.items() for w in words.split()}

    def __missing__(self, word: str) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        symbol = self.fixed.get(word, 0)
        if word in ".!?;:\n":
            symbol = SYMBOLS.index("end")
        elif not symbol and self.stems and not self.stems.isdisjoint(stems_of(word)):
            symbol = SYMBOLS.index("insult")
        self[word] = symbol
        return symbol


def stems_of(word: str) -> list[str]:
    return [word[:k] for k in STEM_LENGTHS if len(word) > k] + [word + "$"]


class Grammar:
    """Counts the abuse of each kind that the clauses of a text match."""

    def __init__(self, stems: set[str]):
        self.symbol = Lexicon(stems).__getitem__
        self.tokens = re.compile(TOKENS).findall
        self.following, self.matched = compose(
            join_phrases, after("report", "quoted"), after("negation", "denied"), find_targets)
        self.abuse = bytes(SYMBOLS.index(s) for s in ("insult", "threat", "pay", "regret"))
        self.end = bytes([SYMBOLS.index("end")])

    def count(self, text: str) -> list[int]:
        counts = [0] * len(KINDS)
        symbols = bytes(map(self.symbol, self.tokens(text.lower())))
        if not any(a in symbols for a in self.abuse):
            return counts
        for clause in symbols.split(self.end):
            if any(a in clause for a in self.abuse):
                state = 0
                for s in clause + self.end:
                    for kind in self.matched[state][s]:
                        counts[kind] += 1
                    state = self.following[state][s]
        return counts


def find_stems(sample: DataFrame) -> set[str]:
    """Stems that are far more frequent in toxic texts than in others.

    Copies of a text count once. The list is bounded, as each stem needs its share of a
    bounded sample.
    """
    def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = re.compile(r"[^\W\d_]+").findall
        for batch in batches:
            found: dict[str, list[int]] = {}
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for stem in {s for w in set(words(text.lower())) if len(w) > 2 for s in stems_of(w)}:
                    found.setdefault(stem, [0, 0])[label] += 1
            yield pa.RecordBatch.from_pydict({"stem": pa.array(list(found), pa.string()),
                                              "clean": pa.array([n[0] for n in found.values()], pa.int64()),
                                              "toxic": pa.array([n[1] for n in found.values()], pa.int64())})

    texts = sample.dropDuplicates(["text", "label"])
    sizes = {r[0]: r[1] for r in texts.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return set()
    counts = (texts.select("text", "label").mapInArrow(count_stems, "stem string, clean long, toxic long")
              .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    odds = F.ln((F.col("toxic") + 0.5) / toxic) - F.ln((F.col("clean") + 0.5) / clean)
    found = counts.where((F.col("toxic") >= max(STEM_TEXTS, STEM_SHARE * toxic)) & (odds >= STEM_ODDS))
    return {r[0] for r in found.select("stem").collect()}


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "toxic") -> tuple[set[str], np.ndarray]:
    """Insult stems and the weight of each kind of abuse, from a bounded sample of labelled texts."""
    tables = WorkTables(docs.sparkSession, "toxicity")
    sample = tables.put(labelled_sample(docs, labels, label, key, text, FIT_TEXTS)
                        .repartition(docs.sparkSession.sparkContext.defaultParallelism))
    stems = find_stems(sample)

    def count_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar, found = Grammar(stems), Counter()
        for batch in batches:
            for text_, label_, weight in zip(*(c.to_pylist() for c in batch.columns)):
                found[(*grammar.count(text_), label_)] += weight
        yield pa.RecordBatch.from_pydict({"kinds": pa.array([list(k[:-1]) for k in found], pa.list_(pa.int32())),
                                          "label": pa.array([k[-1] for k in found], pa.int32()),
                                          "n": pa.array(list(found.values()), pa.float64())})

    rows = sample.mapInArrow(count_kinds, "kinds array<int>, label int, n double").groupBy("kinds", "label").agg(
        F.sum("n").alias("n")).collect()
    tables.drop(sample)
    if {r["label"] for r in rows} != {0, 1}:
        return stems, np.array([2.0] * 4 + [0.5] * 2 + [-4.0])
    kinds, truth, repeats = (np.array([r[c] for r in rows]) for c in ("kinds", "label", "n"))
    return stems, fit_logistic(np.log1p(kinds), truth, repeats)


def score_texts(docs: DataFrame, model: tuple[set[str], np.ndarray], text: str = "text",
                score: str = "score", clauses: str = "clauses") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic, and how many of its words matched as abuse.

    Null counts as empty text, which matches nothing.
    """
    prepare(docs.sparkSession)

    def make():
        grammar, weights = Grammar(model[0]), model[1]

        def work(column: pa.Array) -> list[pa.Array]:
            counts = np.array([grammar.count(x.decode()) for x in raw_texts(column)], float).reshape(-1, len(KINDS))
            return [pa.array(1 / (1 + np.exp(-(np.log1p(counts) @ weights[:-1] + weights[-1])))),
                    pa.array(counts.sum(axis=1).astype(np.int64))]

        return work

    return add_columns(docs, text, f"`{score}` double, `{clauses}` long", make)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores at or above ``threshold``; columns stay the same.

    A text that matches no abuse stays, however common toxic labels are.
    """
    name, clauses = free_name(docs.columns, "toxicity"), free_name(docs.columns, "abusive_clauses")
    scored = score_texts(docs, learn(docs, labels), score=name, clauses=clauses)
    return scored.where((F.col(name) < threshold) | (F.col(clauses) == 0)).drop(name, clauses)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels that are not held out."""
    prepare(spark)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = crc_bucket("doc_id", 4) == 2
    scored = score_texts(docs.select("doc_id", "text"), learn(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
