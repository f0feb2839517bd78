"""Conversation repair against a search over all edits, on turns made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from tessera.llm.conversations import conversation_reports, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, part int"


def cheapest_edits(turns, dead, cut):
    """Cost and least letters, with the turns they leave: Dijkstra over (turns used, state), ordered by cost, then letters."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, letters, i, last, out = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, letters, out
        if (i, last) in done:
            continue
        done.add((i, last))
        may = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for role in ("user", "assistant"):
            if role[0] in may:
                heapq.heappush(queue, (cost + 3, letters + "I", i, role[0], (*out, (role, ""))))
                if i < len(turns) and not dead[i]:
                    heapq.heappush(queue, (cost + 3 + 3 * cut[i], letters + "R", i + 1, role[0], (*out, (role, turns[i][1]))))
        if i < len(turns):
            heapq.heappush(queue, (cost + 4, letters + "D", i + 1, last, out))
            role = turns[i][0]
            if not dead[i] and role[:1] and role[0] in may:
                heapq.heappush(queue, (cost + 3 * cut[i], letters + "K", i + 1, role[0], (*out, turns[i])))


def brute(rows):
    groups = {}
    for conv, turn, role, text, *_ in rows:
        groups.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    out = set()
    for conv, own in groups.items():
        own.sort()
        turns = [(role, text) for *_, role, text in own]
        blank = [not re.search(r"[^\x20\x09-\x0D]", t) for _, t in turns]
        double = [not blank[i] and turns[i] in turns[:i] for i in range(len(turns))]
        dead = [a or b for a, b in zip(blank, double)]
        cut = [not d and not re.search(r"[.!?][\x20\x09-\x0D]*\Z", t) for d, (_, t) in zip(dead, turns)]
        numbers = [t for known, t, *_ in own if known]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, letters, left = cheapest_edits(turns, dead, cut)
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
        out.add((conv, gaps, sum(blank), sum(double), sum(cut), illegal, cost, letters, digest))
    return out


def talk(seed, conversations, longest):
    rng = random.Random(seed)
    for conv in range(conversations):
        turn = rng.choice([0, 5, -3])
        for _ in range(rng.randint(1, longest)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "", "tool"])
            text = rng.choice([None, "", " \n", "Yes.", "Cut off", "é?\t", "a\nb!", f"Text {rng.random()}.", f"More {rng.random()}"])
            yield (conv if conv else None, None if rng.random() < 0.05 else turn, role, text, "clash", 7)
            turn += rng.choice([0, 1, 1, 1, 1, 4])


def reports(df, **named):
    return {tuple(r) for r in conversation_reports(repair_conversations(df, **named)).collect()}


def test_repairs_match_a_full_search(spark):
    rows = list(talk(1, 150, 12))
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert reports(df) == brute(rows)
    assert reports(df.limit(0)) == set()


def test_conversations_of_many_pieces(spark):
    """Pieces of three rows start from speculative costs and must still agree on the cheapest edits."""
    rows = [*talk(2, 6, 150), *talk(3, 30, 4)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert reports(df, piece_rows=3) == brute(rows)


def test_repaired_turns_alternate(spark):
    rows = list(talk(4, 60, 9))
    for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).where("whole").collect():
        assert re.fullmatch("(s?(ua)+)?", "".join(t.role[0] for t in r.turns))
