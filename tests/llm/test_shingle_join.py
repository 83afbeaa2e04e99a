import random
import re

from loyalist.llm.shingle_join import near_duplicates
from tests.llm.rows import ODD_TEXTS, words


def brute(rows, size, percent):
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets.append({tuple(found[i:i + size]) for i in range(max(len(found) - size + 1, 1 if found else 0))})
    root = list(range(len(rows)))

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for a in range(len(rows)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {row[0]: (len(s), rows[find(k)][0]) for k, (row, s) in enumerate(zip(rows, sets))}


def test_components_match_brute_force(spark):
    rng, texts = random.Random(4), [*ODD_TEXTS, "one two", "ONE two"]
    for seed in range(12):
        base = words(seed, rng.choice([12, 60, 150])).split()
        texts.append(" ".join(base))
        for _ in range(8):  # near copies with more and more words changed, and exact ones
            base[rng.randrange(len(base))] = f"new{rng.randrange(10**6)}"
            texts += [" ".join(base)] * rng.choice([1, 1, 2])
    passage = words(99, 60)
    texts += [f"{words(200 + k, 40)} {passage} {words(300 + k, 30)}" for k in range(20)]
    rows = list(enumerate(texts))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for size, percent in ((4, 85), (5, 80)):
        found = {r[0]: (r[1], r[2]) for r in near_duplicates(spark, table, size=size, percent=percent).collect()}
        assert found == brute(rows, size, percent)


def test_no_rows_null_ids_and_repeated_rows(spark):
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, set_key string")
    assert near_duplicates(spark, table([])).count() == 0
    text = words(1, 30)
    found = near_duplicates(spark, table([(None, text, "a"), (7, text, "b"), (7, text, "b"), (3, words(2, 30), "c")]))
    assert sorted(found.collect(), key=str) == sorted([(None, 26, 7), (7, 26, 7), (7, 26, 7), (3, 26, 3)], key=str)
