import random
import time

from marquee.llm import line_dedup
from marquee.llm.line_dedup import join_keys, remove_repeated_lines, within_edits


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rnd, line, times):
    for _ in range(times):
        at = rnd.randrange(len(line) + 1)
        line = line[:at] + rnd.choice(["", "a", "é", "xy"]) + line[at + rnd.randint(0, 1) :]
    return line


def test_edit_distance_and_keys():
    rnd = random.Random(2)
    for _ in range(3000):
        a = "".join(rnd.choice("ab") for _ in range(rnd.randint(0, 12)))
        b = changed(rnd, a, rnd.randint(0, 3)) if rnd.random() < 0.7 else "".join(rnd.choice("ab") for _ in range(rnd.randint(0, 12)))
        for distance in (1, 2, 3):
            assert within_edits(a, b, distance) == (edits(a, b) <= distance), (a, b, distance)
            if min(len(a), len(b)) > distance and edits(a, b) <= distance:
                keys, lines = join_keys([a, b], distance)
                assert set(keys[lines == 0]) & set(keys[lines == 1]), (a, b, distance)


def test_lines_match_brute_force(spark, monkeypatch):
    rnd = random.Random(4)
    pool = ["".join(rnd.choice("abcdé ") for _ in range(rnd.choice([3, 12, 25, 50]))) for _ in range(25)]
    rows = [(i, "\n".join(changed(rnd, rnd.choice(pool), rnd.choice([0, 0, 1, 2])) for _ in range(rnd.randint(0, 6)))) for i in range(50)]
    rows += [(60, None), (61, ""), (62, "\n\n"), rows[4], (None, rows[5][1])]
    order = lambda r: -1 if r[0] is None else r[0]
    seen, firsts = {}, {}
    for r in sorted(rows, key=order):
        for place, line in enumerate((r[1] or "").split("\n")):
            if len(line) >= 10 or line.strip():
                firsts.setdefault(line, (order(r), place))
    near = {a: [b for b in firsts if b != a and min(len(a), len(b)) >= 20 and edits(a, b) <= 2] for a in firsts}
    expected = []
    for r in rows:
        lines = (r[1] or "").split("\n")
        seen_before = [k for k, line in enumerate(lines) if line in firsts and firsts[line] < (order(r), k)]
        copies = [k for k in seen_before if len(lines[k]) >= 10]
        similar = [k for k, line in enumerate(lines) if k not in copies and any(firsts[b] < firsts[line] for b in near.get(line, ()))]
        if len(copies) + len(similar) == sum(len(line) >= 10 for line in lines):
            copies = seen_before
        links = sum(len(near.get(line, ())) for line in lines)
        gone = {*copies, *similar} | {k for k in copies}
        sources = {min([firsts[lines[k]], *(firsts[b] for b in near[lines[k]])])[0] for k in gone} - {-1}
        text = None if r[1] is None else "\n".join(line for k, line in enumerate(lines) if k not in gone)
        expected.append((r[0], 0 if r[1] is None else len(lines), len(copies), len(similar), links, sorted(sources), text))
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, place int").repartition(4)
    got = remove_repeated_lines(frame, distance=2, min_chars=10, similar_chars=20).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert sum(e[3] for e in expected) > 10
    # Segments shared by many lines are compared tile by tile, with the same result.
    monkeypatch.setattr(line_dedup, "BLOCK", 2)
    assert sorted(map(tuple, remove_repeated_lines(frame, distance=2, min_chars=10, similar_chars=20).collect()), key=str) == sorted(expected, key=str)
    assert remove_repeated_lines(frame.limit(0)).count() == 0


def test_time_grows_with_the_number_of_lines(spark):
    seconds = []
    for count in (40_000, 160_000):
        rows = [(1, "\n".join(f"The same line again, number {k % 3}." for k in range(count))), (2, "Another text.")]
        start = time.monotonic()
        (got,) = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).filter("doc_id = 1").collect()
        seconds.append(time.monotonic() - start)
        assert "\n" not in got.kept and got.n_copies + got.n_similar == count - 1
    assert seconds[1] < 5 * seconds[0] + 5


def test_copied_document_leaves_nothing(spark):
    text = "The first line of a letter.\nYes.\n\n\u00a0\nThe last line of a letter."
    rows = [(1, text), (2, text), (3, "Yes.\nA line that nobody wrote before.\nYes."), (4, "Yes."), (5, text + "\nNo.")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_copies, r.kept) for r in got} == {1: (0, text), 2: (4, ""), 3: (0, rows[2][1]), 4: (1, ""), 5: (4, "\nNo.")}


def test_short_sentences_with_a_changed_letter_go(spark):
    rows = [(1, "She came home late."), (2, "She came home, late."), (3, "Who came home early?"), (4, "Sixteen letters.\nSixteen, letters.")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_similar, r.kept) for r in got} == {1: (0, rows[0][1]), 2: (1, ""), 3: (0, rows[2][1]), 4: (1, "Sixteen letters.")}
