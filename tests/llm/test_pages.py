import hashlib

from loyalist.llm import url_filter, warc_archive
from tests.llm.rows import folder, words


def test_archive_round_trip_with_revisits(spark):
    same, long = "é" * 500, words(1, 9000)  # 1000 bytes each, and one longer than a reader's piece of text
    pages = [(1, "http://a/", same), (5, "http://b/", same), (3, None, same), (7, "http://c/\r\nx", "short"), (8, "u", "short"), (9, "v", None), (2, "w", long * 20)]
    base = folder(spark, pages=pages)
    found = {r["page_id"]: r for r in warc_archive.archived_pages(spark, base).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        data = (html or "").encode()
        refers = 5 if page_id in (1, 3) else None
        assert found[page_id][1:5] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers else "response", refers)


def test_archives_are_equal_and_roll_by_size(spark, tmp_path):
    rows = [(k * k, f"http://h/{k}", words(k, 300)) for k in range(40)] + [(None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload string")
    first, second = ([tuple(r) for r in warc_archive.write_archive(spark, dealt, f"file://{tmp_path}/{k}", 4000, 20_000).orderBy("file").collect()]
                     for k, dealt in {"a": pages, "b": pages.orderBy("url").repartition(5)}.items())
    assert first == second and len(first) > 10 and sum(r[2] for r in first) == 41
    for name, size, _, sha1 in first:
        data = (tmp_path / "a" / name).read_bytes()
        assert (len(data), hashlib.sha1(data).hexdigest()) == (size, sha1) and data == (tmp_path / "b" / name).read_bytes()


def test_whole_archives_are_equal_and_read_by_many_tasks(spark, medium_dir, tmp_path):
    pages = spark.read.parquet(f"{medium_dir}/pages.parquet").withColumnRenamed("html", "payload")
    write = lambda rows, name: warc_archive.write_archive(spark, rows, f"file://{tmp_path}/{name}", 60_000, 400_000)
    first = write(pages, "a").collect()
    assert sorted(first) == sorted(write(pages.repartition(13), "b").collect()) and len(first) > 5
    manifest = spark.createDataFrame(first)
    read = warc_archive.read_archive(manifest, f"file://{tmp_path}/a")
    assert read.count() == pages.count() and read.rdd.getNumPartitions() == len(first)


def test_revisits_of_repeated_ids(spark):
    a, b = words(1, 400), words(2, 400)
    found = warc_archive.archived_pages(spark, folder(spark, pages=[(1, "u", a), (1, "v", b), (2, "w", a), (2, "x", a), (None, "y", b)])).collect()
    assert sorted((str(r["page_id"]), r["record_type"], r["refers_to"]) for r in found) == [
        ("1", "response", None), ("1", "revisit", 2), ("2", "response", None), ("2", "response", None), ("None", "revisit", 1)]


def test_hosts_paths_and_rules(spark):
    cases = [
        ("HTTP://News.Example.NET/en/1?q#f", "news.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://example.net/de/", "example.net", "/de/", "net/", "block"),
        ("https://example.com/de/x", "example.com", "/de/x", "example.com/de/", "block"),
        ("https://notexample.com/de/x", "notexample.com", "/de/x", None, "allow"),
        ("http://a.org/fr/", "a.org", "/fr/", "org/fr/", "allow"),
        ("http://a.net?x=/", "a.net", "", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("x://y://z/", "y:", "//z/", None, "allow"),
        ("http://spamfarm.example.com/", "spamfarm.example.com", "/", None, "block"),
    ]
    filler = [(100 + k, f"http://site{k}.example.com/en/", "the farm near the river") for k in range(30)]
    base = folder(spark, pages=[*((k, c[0], "the farm") for k, c in enumerate(cases)), *filler])
    found = {r["page_id"]: r for r in url_filter.page_verdicts(spark, base).collect()}
    for k, case in enumerate(cases):
        assert found[k][1:5] == case[1:], case
    assert found[9]["words"][:2] == ["spam", "farm"]


def test_no_pages(spark):
    base = folder(spark, pages=[])
    assert url_filter.page_verdicts(spark, base).count() == 0 and warc_archive.archived_pages(spark, base).count() == 0
