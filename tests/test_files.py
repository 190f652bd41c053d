from landlake.jobs import files as jobs
from landlake.sources.files import path_attributes, scan_corpus_lenient, scan_text_tree

ROOT = "/r/docs"


def _tree(spark):
    rows = [
        (f"{ROOT}/a/b/1.txt", b"one"),
        (f"{ROOT}/top.txt", b"top"),
        (f"{ROOT}/a/x y+z.txt", b"name"),
        (f"{ROOT}/a/bad.txt", b"a\xffb"),
        (f"{ROOT}/a/crlf.txt", b"l1\r\nl2\rl3"),
        (f"{ROOT}/a/n.md", b"md"),
        (f"{ROOT}/a/noext", b"none"),
        (f"{ROOT}/a/_x.txt", b""),
        (f"{ROOT}/a/.x.txt", b"\xef\xbb\xbfbom"),
        (f"{ROOT}/a/U.TXT", b"upper"),
        (f"{ROOT}/a/u.txt.bak", b"bak"),
        ("/elsewhere/z.txt", b"outside"),
    ]
    return spark.createDataFrame(rows, "path string, content binary")


def test_strict_scan(spark):
    got = {r.file_path: r for r in scan_text_tree(_tree(spark), ROOT).collect()}
    assert set(got) == {"a/b/1.txt", "top.txt", "a/x y+z.txt", "a/crlf.txt", "a/_x.txt", "a/.x.txt"}
    assert got["a/b/1.txt"].domain == "b"
    assert got["top.txt"].domain == "docs"
    assert got["a/crlf.txt"].content == "l1\nl2\nl3"
    assert got["a/.x.txt"].content == "﻿bom"
    assert got["a/_x.txt"].content == ""


def test_lenient_scan(spark):
    got = {r.file_path: r for r in scan_corpus_lenient(_tree(spark), ROOT).collect()}
    assert "a/noext" not in got and "a/n.md" in got and "a/U.TXT" in got
    assert got["a/bad.txt"].text == "ab"
    assert got["a/b/1.txt"].source == "1.txt"


def test_path_attributes(spark):
    got = {r.path: r for r in path_attributes(_tree(spark), ROOT).collect()}
    assert (got[f"{ROOT}/top.txt"].domain, got[f"{ROOT}/top.txt"].file_path) == ("docs", "top.txt")
    assert got[f"{ROOT}/a/x y+z.txt"].filename == "x y+z.txt"


def test_scans_match_python_on_table(spark, medium):
    raw = spark.read.parquet(f"{medium}/text_files.parquet").collect()
    expected = {}
    for r in raw:
        rel = r.path[len("/srv/listings/docs/"):]
        name = rel.rsplit("/", 1)[-1]
        if not name.endswith(".txt"):
            continue
        try:
            text = bytes(r.content).decode("utf-8")
        except UnicodeDecodeError:
            continue
        parts = rel.split("/")
        domain = parts[-2] if len(parts) > 1 else "docs"
        expected[rel] = (domain, name, text.replace("\r\n", "\n").replace("\r", "\n"))
    got = {r.file_path: (r.domain, r.filename, r.content)
           for r in jobs.scan_text_tree(spark, medium).collect()}
    assert got == expected
    keys = {r.file_path: bytes(r.key) for r in jobs.message_key(spark, medium).collect()}
    assert keys == {k: f"{d}_{n}".encode() for k, (d, n, _) in expected.items()}


def test_scan_of_a_real_folder(spark, scratch):
    import os
    import unicodedata

    from landlake.sources.files import read_file_tree
    root = os.path.join(scratch, "docs")
    os.makedirs(os.path.join(root, "a", "b"))
    os.makedirs(os.path.join(root, "quận 7"))
    files = {"a/b/1.txt": b"one", "a/x y+z.txt": b"x", "top.txt": b"top",
             "quận 7/crlf.txt": b"l1\r\nl2", unicodedata.normalize("NFD", "a/Đất.txt"): b"nfd",
             "a/n.md": b"md"}
    for rel, data in files.items():
        with open(os.path.join(root, rel), "wb") as handle:
            handle.write(data)
    tree = read_file_tree(spark, root)
    got = {r.file_path: (r.domain, r.content) for r in scan_text_tree(tree, root).collect()}
    assert got == {"a/b/1.txt": ("b", "one"), "a/x y+z.txt": ("a", "x"), "top.txt": ("docs", "top"),
                   "quận 7/crlf.txt": ("quận 7", "l1\nl2"),
                   unicodedata.normalize("NFD", "a/Đất.txt"): ("a", "nfd")}
    lenient = {r.file_path for r in scan_corpus_lenient(read_file_tree(spark, "file://" + root), root).collect()}
    assert "a/n.md" in lenient and len(lenient) == 6
    missing = read_file_tree(spark, os.path.join(scratch, "missing"))
    assert scan_text_tree(missing, os.path.join(scratch, "missing")).count() == 0
