import itertools
import random

from apiary.llm.chat_repair import repaired_turns

LEGAL = {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}


def least_cost(roles):
    """Try every sequence of actions."""
    best = {None: 0}
    for role in roles:
        after = {}
        for last, cost in best.items():
            options = [(last, 1)] if role and last == role else []
            options += [(r, 0 if r == role else 2) for r in LEGAL[last]]
            options += [(role, 3) for r in LEGAL[last] if role in LEGAL[r]]
            for r, more in options:
                after[r] = min(after.get(r, 99999), cost + more)
        best = after
    return min(c for r, c in best.items() if r in ("user", "assistant"))


def check(rows, texts):
    """Roles and texts are invented for the test."""
    costs = {"keep": 0, "merge": 1, "relabel": 2, "insert": 3}
    convs = {}
    for r in sorted(rows, key=lambda r: r["turn"]):
        convs.setdefault(r["conv_id"], []).append(r)
    assert set(convs) == set(texts)
    for conv, turns in convs.items():
        roles = texts[conv]
        assert len(turns) == len(roles) and sum(costs[t["action"]] for t in turns) == least_cost(roles)
        rendered = "".join(t["rendered"] for t in turns)
        messages = [m.split("|>\n", 1) for m in rendered.split("<|end|>\n")]
        assert messages.pop() == [""]
        said = [m[0].removeprefix("<|") for m in messages]
        assert all(b in LEGAL[a] for a, b in zip([None, *said], said))
        assert "".join(m[1] for m in messages).replace("\n", "") == "".join(f"t{k};" for k in range(len(roles)))


def test_every_short_conversation_and_some_long_ones(spark):
    texts = {i: r for i, r in enumerate(itertools.chain.from_iterable(itertools.product(("system", "user", "assistant", None), repeat=n) for n in (1, 2, 3, 4)))}
    draw = random.Random(6)
    texts |= {1000 + i: draw.choices(("user", "assistant", "system", "tool"), (5, 5, 1, 1), k=n) for i, n in enumerate((63, 64, 65, 500, 9000))}
    rows = [(c, k, role, f"t{k};", "x") for c, roles in texts.items() for k, role in enumerate(roles)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block string").repartition(5)
    check(repaired_turns(turns.union(turns.limit(50))).collect(), texts)


def test_odd_rows(spark):
    kind = "conv_id long, turn long, role string, text string"
    rows = [(None, None, None, None), (1, None, "user", "b"), (1, 5, "assistant", None), (1, 5, "assistant", "c"), (1, -7, "system", "a")]
    assert repaired_turns(spark.createDataFrame(rows, kind)).count() == 5
    assert repaired_turns(spark.createDataFrame([], kind)).count() == 0


def test_equal_messages_without_numbers_all_stay(spark):
    """A made-up conversation in which both sides say the same thing twice."""
    rows = [(1, None, role, "ok") for role in ("user", "assistant") for _ in range(2)] + [(1, 3, "user", "bye")] * 2
    found = repaired_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(r["given_role"] for r in found if r["turn"] is None) == ["assistant", "assistant", "user", "user"]
    assert len(found) == 5 and "".join(r["rendered"] for r in found).count("ok") == 4
