import re
from collections import Counter

from loyalist.llm.quality_rules import Rule, document_verdicts, judge, measure
from tests.llm.rows import ODD_TEXTS, folder, words


def counts(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    grams = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
    often = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(5)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_match_brute_force(spark):
    block = words(2, 7)
    texts = [*ODD_TEXTS, words(1, 80), f"{block} x {block}\n{block}\n{block}\n\n*|*", words(3, 300, 3)]
    found = {r["doc_id"]: r for r in document_verdicts(spark, folder(spark, documents=list(enumerate(texts)))).collect()}
    for k, text in enumerate(texts):
        expected = counts(text)
        assert found[k][1:6] == expected
        assert found[k]["base_failed"] == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (found[k]["base_failed"] and found[k]["kept"])


def test_rules_name_what_failed_and_keep_other_columns(spark):
    # a made-up text with corrupting signs
    rows = spark.createDataFrame([(1, words(5, 40), "a"), (2, " ".join(w + "***" for w in words(6, 40).split()), "b")], "doc_id long, text string, n_chars string")
    judged = judge(measure(rows), (Rule("symbols_per_word", high=0.3), Rule("mean_word_length", low=2))).orderBy("doc_id").collect()
    assert [(r["n_chars"], r["kept"], r["failed_rules"]) for r in judged] == [("a", True, []), ("b", False, ["symbols_per_word"])]


def test_no_rows(spark):
    assert document_verdicts(spark, folder(spark, documents=[])).count() == 0
