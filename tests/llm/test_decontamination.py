import hashlib
import re
import string
from collections import defaultdict

from loyalist.llm.decontamination import document_contamination, drop_contaminated
from tests.llm.rows import ODD_TEXTS, folder, words

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute(text, items):
    windows = defaultdict(set)
    for item, content in items:
        found = split(content)
        size = min(10, len(found))
        for k in range(len(found) - size + 1) if found else ():
            windows[tuple(found[k:k + size])].add(str(item))
    found, hit, named = split(text), set(), set()
    for size in {len(w) for w in windows}:
        for k in range(len(found) - size + 1):
            if tuple(found[k:k + size]) in windows:
                hit.update(range(k, k + size))
                named |= windows[tuple(found[k:k + size])]
    return len(found), len(hit), len(named), hashlib.sha256(",".join(sorted(named)).encode()).hexdigest(), bool(hit)


def test_every_shared_window_is_found(spark):
    item = words(1, 40).split()
    items = [(1, " ".join(item)), (2, None), (3, ""), (10, "Cat SAT"), (4, "a " * 12), (5, " ".join(item[5:30])), (6, "é b c d e f g h i j")]
    texts = [*ODD_TEXTS, "the cat, sat.", "É b c d e f g h i j", "é B c d e f g h i j k"]
    for size in (9, 10, 11, 25):
        texts.append(f"{words(7, 30)} {' '.join(item[3:3 + size]).upper()} {words(8, 12)} {' '.join(item[20:20 + size])}")
    base = folder(spark, documents=[*enumerate(texts), (len(texts) - 1, texts[-1])], benchmark=items)
    rows = document_contamination(spark, base).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert row[1:] == brute(texts[row["doc_id"]], items), texts[row["doc_id"]]


def test_dropping_keeps_clean_rows_and_columns(spark):
    item = words(1, 20)
    docs = spark.createDataFrame([(1, item, "x"), (2, words(2, 20), "y"), (None, None, None)], "doc_id long, text string, item string")
    kept = drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, None}
