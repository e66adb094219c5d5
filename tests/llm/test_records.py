"""Manifests, web archives and conversations against direct computations over small made-up rows."""

import hashlib
import heapq
import random
import re
from collections import Counter

import pytest
import zstandard
from pyspark.sql import functions as F

from fleetcast.llm import conversations, merkle, warc


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        levels.append(nodes)
    return levels


def manifest(rows):
    """rows: (id, source, text, received) -> each id's leaf, subroot, root, proof, folded root."""
    leaf = lambda i, s, t: sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, s, t)))
    sources = sorted({s for _, s, *_ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted(r for r in rows if r[1] == s) for s in sources}
    trees = {s: tree([leaf(*r[:3]) for r in members[s]]) for s in sources}
    top, out = tree([trees[s][-1][0] for s in sources]), {}
    for rank, s in enumerate(sources):
        for spot, (i, _, _, received) in enumerate(members[s]):
            folded, siblings = leaf(i, s, received), []
            for levels, at in ((trees[s], spot), (top, rank)):
                for level in levels[:-1]:
                    run = level[at - at % 3:at - at % 3 + 3]
                    siblings += run[:at % 3] + run[at % 3 + 1:]
                    folded = sha(*run[:at % 3], folded, *run[at % 3 + 1:])
                    at //= 3
            out[i] = (trees[s][0][spot], trees[s][-1][0], top[-1][0], sha(*siblings), folded, folded == top[-1][0])
    return out


@pytest.mark.parametrize("sources, top_nodes", [(5, 10_000), (2, 3), (1, 1), (30, 4)])
def test_manifest_equals_direct_computation(spark, sources, top_nodes):
    rng = random.Random(sources)
    rows = [(i, rng.choice([None, "", "ä", *map(str, range(sources))][:sources]), rng.choice([None, "", "x\ny"]), None) for i in range(200)]
    rows = [(*r[:3], r[2] and r[2].replace("\n", "")) for r in rows]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, got string").withColumn("row", F.lit(1))
    found = merkle.verify(table, ["doc_id", "source", "text"], {"text": "got"}, top_nodes=top_nodes).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == manifest(rows)


def test_manifest_takes_odd_tables(make_docs, odd_texts):
    docs = make_docs(odd_texts)
    rows = merkle.verify(docs, ["doc_id", "text"], {}).collect()
    assert len(rows) == len(odd_texts) and all(r["verified"] for r in rows) and len({r["root"] for r in rows}) == 1
    only = merkle.verify(docs.where("doc_id = 3"), ["text"], {}).first()
    assert only["leaf"] == only["root"] == only["folded_root"] and only["proof_sha256"] == sha()
    assert merkle.verify(docs.limit(0), ["text"], {}).count() == 0


def test_archive_round_trip(spark, scratch):
    html = [None, "", "<p>one</p>", "<p>one</p>", "ü" * 50_000, "\r\n\r\nWARC/1.1", "<p>one</p>", "", "<b>last"]
    pages = spark.createDataFrame([(i or None, f"http://x/{i}\n", t, i) for i, t in enumerate(html)] + [(8, None, "<b>last", 9)],
                                  "page_id long, url string, html string, digest long")
    index = warc.write_archive(pages, scratch, "2026-12-01T00:00:00Z", least_revisit=1, frame_bytes=600, bundle_bytes=900)
    rows = warc.read_records(index, scratch).collect()
    assert Counter((r["page_id"], r["record_type"], r["refers_to"]) for r in rows) == Counter(
        [(i or None, "revisit" if i in (3, 6) else "response", 2 if i in (3, 6) else None) for i in range(9)] + [(8, "response", None)])
    for r in rows:
        text = (html[r["page_id"] or 0] or "").encode()
        assert r["payload"] == (text if r["record_type"] == "response" else None) and r["payload_bytes"] == len(text)
        assert r["payload_digest"] == warc.payload_digest(text)
    one = warc.read_records(index.where("page_id = 4"), scratch).collect()
    assert [r["url"] for r in one] == ["http://x/4%0A"]
    path = index.where("page_id = 4").first()["bundle"]
    with open(path, "rb") as f:  # Any Zstandard reader takes the whole bundle.
        assert b"WARC/1.1" in zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()
    empty = warc.write_archive(pages.limit(0), scratch, "2026-12-01T00:00:00Z")
    assert warc.read_records(empty, scratch, whole=True).count() == 0


def test_archive_finds_altered_payloads():
    record = warc.encode_record(1, "u", b"payload", None, "2026-12-01T00:00:00Z")[1]
    with pytest.raises(ValueError, match="does not match"):
        list(warc.decode_records(record.replace(b"payload\r\n\r\n", b"paYload\r\n\r\n")))


STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def cheapest(turns):
    """Cost, edits and text of the cheapest repair, by a plain search over all edits."""
    faults = [None if (core := re.sub(r"\s", "", x)) and core[-1] in ".!?" and (r, x) not in turns[:i]
              else "d" if not core or (r, x) in turns[:i] else "t" for i, (r, x) in enumerate(turns)]
    heap, seen = [(0, "", 0, 0, ())], set()
    while heap:
        cost, edits, i, state, out = heapq.heappop(heap)
        if i == len(turns) and state in (0, 3):
            return cost, edits, sha("\n".join(out))
        if (i, state) in seen:
            continue
        seen.add((i, state))
        who = "assistant" if state == 2 else "user"
        heapq.heappush(heap, (cost + 5, edits + "I", i, STEPS[state, who[0]], (*out, f"{who}:")))
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, state, out))
            if faults[i] != "d":
                extra = 5 * (faults[i] == "t")
                heapq.heappush(heap, (cost + 1 + extra, edits + "R", i + 1, STEPS[state, who[0]], (*out, f"{who}:{text}")))
                if after := STEPS.get((state, role[:1])):
                    heapq.heappush(heap, (cost + extra, edits + "K", i + 1, after, (*out, f"{role}:{text}")))


@pytest.mark.parametrize("bits", [(12, 10), (1, 1), (3, 2)])
def test_repair_equals_plain_search(spark, bits):
    # Chat turns made up for the test: random roles, texts that are blank, cut off or repeated.
    rng = random.Random(5)
    chats = {i: [(rng.choice(["user", "assistant", "assistant", "user", "system", "tool", ""]),
                  rng.choice(["", " \n", "Hm", "Yes.", "No!", *(f"Text {k}." for k in range(9))]))
                 for _ in range(rng.choice([1, 2, 5, 9, 60]))] for i in range(60)}
    rows = [(i, k, r, x, "clash") for i, turns in chats.items() for k, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, name string")
    repaired = conversations.repair(table, piece_bits=bits[0], fan_bits=bits[1])
    found = {r["conv_id"]: (r["cost"], r["audit"], r["repaired_sha256"]) for r in conversations.report(repaired, table).collect()}
    assert found == {i: cheapest(turns) for i, turns in chats.items()}


def test_insertions_follow_the_grammar():
    # With these weights deleting beats inserting, so the tables are asked for each way directly.
    assert conversations.turn_table("a")[conversations.START][conversations.ASSISTANT] == (5, "IK", "UK")
    assert conversations.turn_table("s")[conversations.USER][conversations.ASSISTANT] == (1, "R", "a")


def test_report_counts_faults_and_gaps(spark):
    # A made-up chat with a null turn number, a missing role, a gap and a repeated turn.
    rows = [(1, None, "system", "Be kind."), (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 6, None, None), (1, 7, "assistant", "So")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (2,), (None,)], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in conversations.report(conversations.repair(table), ids).collect()}
    assert found[1] == (3, 1, 1, 1, 3, 8, "RRDDD", sha("user:Be kind.\nassistant:Hi."))
    assert found[2] == found[None] == (0, 0, 0, 0, 0, 0, "", sha())
    assert conversations.repair(table.limit(0)).count() == 0
