import os

import pytest

from conftest import line_table
from textloom.plans import jobs
from textloom.plans.export import export_text_files, read_exported
from textloom.sinks import write_lines


def read_text(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return "".join(open(os.path.join(folder, p), encoding="utf-8").read() for p in parts)


def test_word_count_job_sorted_by_bytes_and_refuses_existing(spark, scratch):
    src = os.path.join(scratch, "lines")
    line_table(spark, {"f": ["b a é Z a", "zz"]}).write.parquet(src)
    out = os.path.join(scratch, "out")
    jobs.word_count(spark, src, out)
    assert read_text(out) == "Z\t1\na\t2\nb\t1\nzz\t1\né\t1\n"
    with pytest.raises(FileExistsError):
        jobs.word_count(spark, src, out)


def test_text_input(spark, scratch):
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("Le chien\r\nla niche\n")
    out = os.path.join(scratch, "out")
    jobs.word_count_normalized(spark, folder, out, fmt="text")
    assert sorted(read_text(out).splitlines()) == sorted(["1\tchien", "1\tla", "1\tle", "1\tniche"])


def test_strict_failure_leaves_no_output(spark, scratch):
    src = os.path.join(scratch, "census")
    line_table(spark, {"t": ["1;a;Acer;b;c;d;12.0"]}).write.parquet(src)
    out = os.path.join(scratch, "means")
    with pytest.raises(Exception):
        jobs.mean_height_per_species_strict(spark, src, out)
    assert not os.path.exists(out)
    assert [f for f in os.listdir(scratch) if "staging" in f] == []


def test_anagrams_as_counts_and_sets(spark, scratch):
    src = os.path.join(scratch, "lines")
    line_table(spark, {"f": ["chien niche niche chine"]}).write.parquet(src)
    jobs.anagram_word_counts(spark, src, os.path.join(scratch, "words"))
    assert read_text(os.path.join(scratch, "words")) == "cehin\tchien\t1\ncehin\tchine\t1\ncehin\tniche\t2\n"
    jobs.anagram_sets(spark, src, os.path.join(scratch, "sets"))
    assert read_text(os.path.join(scratch, "sets")) == "cehin\t{chien, chine, niche}\n"


def test_write_lines_tab_separated(spark, scratch):
    df = spark.createDataFrame([("k", "a\tb")], "key string, value string")
    write_lines(df, os.path.join(scratch, "kv"), "key", "value")
    assert read_text(os.path.join(scratch, "kv")) == "k\ta\tb\n"


def test_export_round_trip(spark, scratch):
    # Made-up files; one has CRLF endings, one an empty line, and a line is delivered twice.
    files = {"shelf/a.txt": ["first", "", "third é"], "b.txt": ["x\r", "y\r"]}
    table = line_table(spark, files)
    from textloom.sources.lines import distinct_lines
    lines = distinct_lines(table.unionByName(table.limit(1)))
    out = os.path.join(scratch, "files")
    stats = {r.file_name: (r.lines, r.bytes) for r in export_text_files(lines, out, os.path.join(scratch, "st")).collect()}
    assert stats == {"shelf/a.txt": (3, 16), "b.txt": (2, 6)}
    assert open(os.path.join(out, "shelf", "a.txt"), "rb").read() == "first\n\nthird é\n".encode()
    assert open(os.path.join(out, "b.txt"), "rb").read() == b"x\r\ny\r\n"
    back = sorted((r.file_name, r.line_no, r.line) for r in read_exported(spark, out).collect())
    assert back == sorted((f, i + 1, line) for f, ls in files.items() for i, line in enumerate(ls))


def test_text_sources_gzip_two_files_and_offsets(spark, scratch):
    import gzip
    from textloom.sources.lines import scan_line_table, scan_lines, scan_lines_with_offset
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "a.txt.gz"), "wt", encoding="utf-8", newline="") as fh:
        fh.write("é;1\r\nk;v\n")
    with open(os.path.join(folder, "b.txt"), "w", encoding="utf-8") as fh:
        fh.write("x\n\ny")
    with open(os.path.join(folder, "empty.txt"), "w", encoding="utf-8") as fh:
        fh.write("")
    table = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in scan_line_table(spark, folder).collect())
    assert table == [("a.txt.gz", 1, "é;1\r"), ("a.txt.gz", 2, "k;v"), ("b.txt", 1, "x"), ("b.txt", 2, ""),
                     ("b.txt", 3, "y")]
    offsets = sorted((os.path.basename(r.file_name), r.offset) for r in scan_lines_with_offset(spark, folder).collect())
    assert offsets == [("a.txt.gz", 0), ("a.txt.gz", 6), ("b.txt", 0), ("b.txt", 2), ("b.txt", 3)]
    assert sorted(r.line for r in scan_lines(spark, folder).collect()) == ["", "k;v", "x", "y", "é;1"]


def test_line_numbers_survive_small_splits(spark, scratch):
    from textloom.sources.lines import scan_line_table, scan_lines_with_offset
    folder = os.path.join(scratch, "split")
    os.makedirs(folder)
    # Made-up files long enough to be cut into many splits of 64 bytes.
    texts = {
        "long.txt": "".join(f"{'é' * (i % 5)}line {i}{chr(13) if i % 3 == 0 else ''}\n" + ("\n" if i % 7 == 0 else "")
                            for i in range(300)),
        "short.txt": "a\nb",
    }
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    want, offsets = [], []
    for name, text in texts.items():
        pieces = text.split("\n")
        if pieces[-1] == "":
            pieces.pop()
        pos = 0
        for i, line in enumerate(pieces, 1):
            want.append((name, i, line))
            offsets.append((name, i, pos))
            pos += len(line.encode("utf-8")) + 1
    key = "spark.sql.files.maxPartitionBytes"
    previous = spark.conf.get(key)
    spark.conf.set(key, "64")
    try:
        got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in scan_line_table(spark, folder).collect())
        located = scan_lines_with_offset(spark, folder).collect()
    finally:
        spark.conf.set(key, previous)
    assert got == sorted(want)
    line_of = {(f, n): line for f, n, line in want}
    got_offsets = sorted((os.path.basename(r.file_name), r.offset, r.line) for r in located)
    assert got_offsets == sorted((f, pos, line_of[(f, n)]) for f, n, pos in offsets)


@pytest.mark.parametrize("job, line, want", [
    ("district_tree_report", "1;a;Acer;b;North;d;7", ("North", 1, 1, "acer", 1, 7, 7)),
    ("word_collocations", "Le chien", ("le", "chien", 1, 1.0)),
    ("metadata_records", "title;A", ("A", *[None] * 7)),
])
def test_report_tables_from_text_files(spark, scratch, job, line, want):
    folder, out = os.path.join(scratch, "texts"), os.path.join(scratch, "out")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write(line + "\n")
    jobs.JOBS[job](spark, folder, out, fmt="text")
    assert [tuple(r) for r in spark.read.parquet(out).drop("file_name").collect()] == [want]
