"""Reading delivered text files: line numbers survive block splits and packed small files."""

import os
import tempfile

import pytest

from marquee.sources import text


@pytest.fixture
def small_blocks(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write("".join(lines))
    return path


def test_line_numbers_across_blocks(spark, small_blocks):
    folder = tempfile.mkdtemp(prefix="marquee-text-")
    # Invented delivery files: one long file split into many blocks, a tiny one, odd lines.
    big = [f"{i}\t{i % 7}\t{i % 5 + 1}\t{1000 + i}\n" for i in range(1, 400)]
    big[10] = "\n"
    big[20] = "user\titem\trating\tts\n"
    big[30] = "5\t6\t4\t100\r\n"
    _write(folder, "ratings-a.tsv", big)
    _write(folder, "ratings-b.tsv", ["7\t8\t2\t50\n", "9,9,9,9\n"])
    got = {(r.file_name, r.line_no): r.line for r in text.read_lines(spark, folder).collect()}
    expected = {("ratings-a.tsv", i + 1): line.rstrip("\n") for i, line in enumerate(big)}
    expected.update({("ratings-b.tsv", 1): "7\t8\t2\t50", ("ratings-b.tsv", 2): "9,9,9,9"})
    assert got == expected
    good, bad = text.read_rating_files(spark, folder)
    assert good.count() == 399 - 2 + 1
    assert {r.line for r in bad.collect()} == {"", "user\titem\trating\tts", "9,9,9,9"}


def test_ordered_read_follows_argument_order(spark, small_blocks):
    folder = tempfile.mkdtemp(prefix="marquee-ordered-")
    second = _write(folder, "a-second.txt", ["x1\n", "x2\n"])
    first = _write(folder, "z-first.txt", [f"y{i}\n" for i in range(50)])
    rows = text.read_ordered(spark, [first, second]).orderBy("row_id").collect()
    assert [r.line for r in rows] == [f"y{i}" for i in range(50)] + ["x1", "x2"]
    assert [r.row_id for r in rows] == list(range(1, 53))


def test_lookup_skips_blank_lines(spark):
    folder = tempfile.mkdtemp(prefix="marquee-lookup-")
    path = _write(folder, "genres.txt", ["unlisted|0\n", "action|1\n", "\n"])
    rows = text.read_lookup(spark, path, "|", ["genre", "genre_id"]).collect()
    assert sorted((r.genre, r.genre_id) for r in rows) == [("action", "1"), ("unlisted", "0")]


def test_purchase_log_keeps_exact_prices(spark):
    folder = tempfile.mkdtemp(prefix="marquee-purchases-")
    # Invented purchase lines, including a refund and a missing price.
    path = _write(folder, "log.csv", ["ana,Poster,12.30\n", " Ana ,Poster,-12.30\n", "bo,Mug,\n"])
    rows = text.read_purchase_log(spark, path).collect()
    assert [(r.user_name, str(r.price) if r.price is not None else None) for r in rows] == [
        ("ana", "12.30"), (" Ana ", "-12.30"), ("bo", None)]


def test_argument_order_holds_for_unusual_paths(spark, tmp_path):
    names = ["z one+two", "a b%20c"]
    for name in names:
        (tmp_path / name).write_text(name + "\n")
    rows = text.read_ordered(spark, [str(tmp_path / name) for name in names]).orderBy("row_id").collect()
    assert [r.line for r in rows] == names
