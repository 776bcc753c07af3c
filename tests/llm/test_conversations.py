import hashlib
import random
from collections import defaultdict
from functools import cache

from pyspark.sql import functions as F

from ledgerlake.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, Audit string"


def cheapest(rows):
    """Least (cost, letters, lines) of turning the turns into any sound row of roles."""
    seen, faults = set(), []
    for role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))

    def into(target):
        @cache
        def rest(i, j):
            found = [(0, "", ())] if i == len(rows) and j == len(target) else []
            if i < len(rows):
                found += [(c + 3, "D" + e, o) for c, e, o in rest(i + 1, j)]
            if j < len(target) and target[j] != "s":
                role = {"u": "user", "a": "assistant"}[target[j]]
                found += [(c + 2, "I" + e, ((role, ""), *o)) for c, e, o in rest(i, j + 1)]
                if i < len(rows) and faults[i] in ("", "truncated"):
                    found += [(c + 2 + bool(faults[i]), "R" + e, ((role, rows[i][1]), *o)) for c, e, o in rest(i + 1, j + 1)]
            if i < len(rows) and j < len(target) and rows[i][0][:1] == target[j] and faults[i] in ("", "truncated"):
                found += [(c + bool(faults[i]), "K" + e, (rows[i], *o)) for c, e, o in rest(i + 1, j + 1)]
            return [min(found)] if found else []

        return rest(0, 0)

    sound = ["", *[start + "ua" * n for start in ("", "s") for n in range(1, len(rows) + 2)]]
    return min(x for target in sound for x in into(target)), faults


def plain(rows):
    by_conv = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        by_conv[conv].append((turn is not None, turn or 0, role or " ", text if text is not None else " "))
    found = {}
    for conv, turns in by_conv.items():
        turns.sort()
        (cost, audit, lines), faults = cheapest([(role, text) for *_, role, text in turns])
        numbers = {turn for known, turn, *_ in turns if known}
        pairs = [a[2][:1] + b[2][:1] for a, b in zip(turns, turns[1:])]
        found[conv] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest(),
        )
    return found


def made_up_turns(rng, conversations, longest):
    """Chat turns made up for the test, with every kind of fault."""
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "Done. ", "é "]
    rows = []
    for conv in range(conversations):
        for i in range(rng.randint(1, longest)):
            turn = rng.choice([None, i, i, i, i + 3])
            rows.append((conv, turn, rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]), rng.choice([*texts, None, f"T{i}."]), "x"))
    return rows


def test_equals_trying_every_edit(spark):
    rows = made_up_turns(random.Random(3), 400, 7)
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == plain(rows)
    assert len(found) == 400


def test_lost_turns_and_empty_table(spark):
    table = spark.createDataFrame([(1, 0, "user", "Hi.", "x"), (2, 0, "user", "Hi.", "x"), (2, 1, "assistant", "Ho.", "x")], SCHEMA)
    found = {r[0]: tuple(r)[1:] for r in repair_conversations(table, F.col("conv_id") == 2).collect()}
    assert found[1] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found[2] == (0, 0, 0, 0, 0, 0, "KK", hashlib.sha256(b"user:Hi.\nassistant:Ho.").hexdigest())
    assert repair_conversations(table.limit(0)).collect() == []


def test_long_conversation_uses_files(spark):
    rows = [(1, i, ["user", "assistant"][i % 2], f"Turn {i}.", "x") for i in range(30_000)]
    table = spark.createDataFrame(rows, SCHEMA)
    text = "\n".join(f"{r[2]}:{r[3]}" for r in rows)
    found = repair_conversations(table, block_chars=50_000).first()
    assert found["audit"] == "K" * 30_000 and found["cost"] == 0
    assert found["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
