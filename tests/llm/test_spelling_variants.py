import random

from loyalist.llm import spelling_variants as spelling
from tests.llm.rows import ODD_TEXTS


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) - 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def brute(counts):
    found = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        found[word] = (form, n, len(others), form and counts[form])
    def root(word):
        return root(found[word][0]) if found[word][0] else word
    return {w: (f, root(w), *rest) for w, (f, *rest) in found.items()}


def counted(seed, n):
    rng = random.Random(seed)
    words = {"".join(rng.choice("abÿ" if rng.random() < 0.5 else "ab") for _ in range(rng.randrange(5, 11))) for _ in range(n)}
    return {w: rng.choice([3, 4, 6, 7, 15, 40, 90, 200]) for w in words}


def check(spark, counts):
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling.spelling_variants(spark, rows).collect()
    assert len(found) == len(counts)
    assert {r["word"]: tuple(r[1:]) for r in found} == brute(counts)


def test_near_words_match_brute_force(spark):
    check(spark, counted(1, 700) | {"x" * 300: 5, "x" * 301: 20, "x" * 302: 60, "lonesome": 3, "aaaaa": 9, "aaaaaa": 20})


def test_files_split_over_tasks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PART_WORDS", 20)
    check(spark, counted(2, 500))


def test_words_of_odd_texts(spark):
    texts = [*ODD_TEXTS, "Hello hello, HELLO! Éclair éclair éclair éclair naïve_naïve naïve œuvre œuvre œuvre", "hello tiny tiny tiny"]
    found = spelling.word_counts(spark.createDataFrame([(t, 1) for t in texts], "text string, word int")).collect()
    assert {r["word"]: r["n"] for r in found} == {"hello": 4, "éclair": 3, "naïve": 3}


def test_no_words(spark):
    counts = spelling.word_counts(spark.createDataFrame([], "text string"))
    assert spelling.spelling_variants(spark, counts).count() == 0
