import random
import re

from marquee.llm.license_scan import PHRASES, TEMPLATES, scan_licenses


def in_order(a, b):
    """Most items of ``a`` that ``b`` has in the same order."""
    longest = {0: -1}  # for every number of items the earliest end in a
    for word in b:
        for size, end in sorted(longest.items(), reverse=True):
            at = next((k for k in range(end + 1, len(a)) if a[k] == word), None)
            if at is not None and at < longest.get(size + 1, len(a)):
                longest[size + 1] = at
    return max(longest)


def test_stricter_terms_win(spark):
    # Invented sentences.
    texts = {
        "Licensed under CC BY-SA 4.0": ["cc-by-sa"], "Licensed under CC BY-NC 4.0": ["cc-by-nc"], "Licensed under CC BY 4.0": ["cc-by"],
        "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
        "All code here is licensed. See under chapter 4 the CC by line, version 0": [],
        "Text licensed under CC BY 4.0, pictures licensed under CC BY-ND 4.0": ["cc-by", "cc-by-nd"],
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(rows).collect()} == dict(enumerate(texts.values()))


def test_matches_comparison_with_every_template(spark):
    rnd = random.Random(6)
    vocabulary = sorted({w for _, t in TEMPLATES for w in re.findall(r"\w+", t)}) + ["mat", "cat", "über"] * 20
    rows = []
    for i in range(150):
        words = [rnd.choice(vocabulary) for _ in range(rnd.choice([3, 30, 120]))]
        for _ in range(rnd.randint(0, 2)):
            notice = re.findall(r"\S+", rnd.choice([t for _, t in TEMPLATES] + list(PHRASES)))
            if rnd.random() < 0.4:
                notice[rnd.randrange(len(notice))] = "changed"
            at = rnd.randrange(len(words))
            words[at:at] = notice
        rows.append((i, rnd.choice([" ", "\n", ", "]).join(words)))
    rows += [(200, None), (201, ""), (202, "MIT-License mit license"), (None, "Apache License"), rows[0]]
    split = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    expected = []
    for i, text in rows:
        words, labels, best = split(text), set(), 0.0
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        found = set()
        for label, template in TEMPLATES:
            notice = split(template)
            wanted, half = set(notice), max(20, len(notice))
            for start in range(0, len(words), half):
                block = words[start : start + 2 * half]
                share = len(wanted & set(block)) / len(wanted)
                place = next(((a, a + size) for size in range(1, len(notice) * 3 // 2 + 1) for a in range(len(block) - size + 1)
                              if in_order(notice, block[a : a + size]) >= len(notice) - len(wanted) * 0.1), None) if share >= 0.9 else None
                if place:
                    found.add((start + place[0], start + place[1], frozenset(wanted), label, share))
        for a, b, wanted, label, share in found:
            if not any(wanted < other and a < d and c < b for c, d, other, _, _ in found):
                labels.add(label)
                best = max(best, share)
        base = sorted({label for _, label in places})
        starts = [k for k, _ in places]
        expected.append((i, len(words), len(places), min(starts, default=None), max(starts, default=None), base, sorted(labels | set(base)), 1.0 if places else best))
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, labels int").repartition(3)
    assert sorted(map(tuple, scan_licenses(frame).collect()), key=str) == sorted(expected, key=str)
    assert sum(len(e[6]) > len(e[5]) for e in expected) > 20
    assert scan_licenses(frame.limit(0)).count() == 0


def test_long_notices_are_found_wherever_they_start(spark):
    changed = dict(TEMPLATES)["gpl"].replace("General", "Common").replace("modify", "alter")
    own = " ".join(f"term{k}" for k in range(100))
    rows = [(k, "word " * k + notice + " word" * 50) for notice in (changed, own) for k in range(0, 110, 3 if notice == own else 1)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), [*TEMPLATES, ("own", own)]).collect()
    assert sorted((r.doc_id, *r.labels) for r in found) == sorted((k, "own" if "term1" in text else "gpl") for k, text in rows)
