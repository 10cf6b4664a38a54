import random

from apiary.llm.periodic_runs import periodic_runs, runs_of_texts


def runs_by_definition(words, shortest=12):
    """Every stretch is tried at every lag; a lag's stretch counts if no smaller lag gives it."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        at = 0
        while at + lag < len(words):
            end = at
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end > at and end + lag - at >= max(shortest, 2 * lag):
                found.setdefault((at, end + lag - at), lag)
            at = end + 1
    return sorted((start, length, lag) for (start, length), lag in found.items())


def made_up_texts(seed, count):
    """Random words with planted repetitions, some of them nested or broken by single changes."""
    draw = random.Random(seed)
    for _ in range(count):
        words = []
        while len(words) < draw.choice((0, 5, 30, 200)):
            part = [draw.choice("abc") for _ in range(draw.choice((1, 2, 3, 5, 8, 13, 40)))]
            part = (part * draw.choice((1, 2, 3, 9)))[: draw.randint(1, 120)]
            if draw.random() < 0.4:
                part[draw.randrange(len(part))] = "x"
            words += part
        yield words


def test_equal_to_definition():
    texts = [*made_up_texts(1, 300), ["a"] * 12, ["a"] * 11, ["a"] * 500, list("abcdef" * 2), list("abcde" * 2), list("ababaababa" * 3)]
    for some in (texts, *([t] for t in texts[-6:])):
        results = runs_of_texts([[w.encode() for w in t] for t in some])
        for words, (runs, left) in zip(some, results):
            expected = runs_by_definition(words)
            assert [(r["start"], r["length"], r["period"]) for r in runs] == expected
            dropped = {i for start, length, lag in expected for i in range(start + lag, start + length)}
            assert [w.decode() for w in left] == [w for i, w in enumerate(words) if i not in dropped]


def test_other_shortest_length():
    texts = list(made_up_texts(2, 60))
    for shortest in (2, 5, 40):
        for words, (runs, _) in zip(texts, runs_of_texts([[w.encode() for w in t] for t in texts], shortest)):
            assert [(r["start"], r["length"], r["period"]) for r in runs] == runs_by_definition(words, shortest)


def test_odd_rows(spark, odd_docs, no_docs):
    docs = odd_docs.union(spark.createDataFrame([(10, "go on  stop\n" * 50_000, "a", 1, "x", 2.0)], odd_docs.schema))
    rows = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert periodic_runs(docs).count() == docs.count()
    assert rows[3].runs == rows[4].runs == rows[5].runs == [] and rows[3].collapsed == rows[5].collapsed == ""
    assert rows[2].collapsed == "one two three four five six seven eight nine ten eleven"
    assert [tuple(r) for r in rows[8].runs] == [(0, 15, 5)] and rows[8].collapsed == "again and again we say"
    assert [tuple(r) for r in rows[10].runs] == [(0, 100_000, 2)] and rows[10].collapsed == "go on  stop"
    assert periodic_runs(no_docs).collect() == []
