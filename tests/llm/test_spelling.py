import random

from marquee.llm import spelling


def edited(word, letters):
    """All words one inserted, deleted or replaced letter away."""
    cuts = range(len(word) + 1)
    return ({word[:i] + word[i + 1 :] for i in cuts[:-1]} | {word[:i] + x + word[i:] for i in cuts for x in letters}
            | {word[:i] + x + word[i + 1 :] for i in cuts[:-1] for x in letters}) - {word}


def brute_force(counts, ratio):
    letters = {x for word in counts for x in word}
    found = {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in edited(word, letters) if w in counts)
        form = near[0][1] if near and -near[0][0] >= ratio * n else None
        found[word] = [n, len(near), form, counts[form] if form else None]
    for word in found:
        root = word
        while found[root][2]:
            root = found[root][2]
        found[word].append(root)
    return {word: tuple(row) for word, row in found.items()}


def made_up_words(size, seed=3):
    """Invented words over few letters, so that many are near each other."""
    rng = random.Random(seed)
    words = {"".join(rng.choice("abcdeé") for _ in range(rng.choice([3, 4, 5, 6, 7]))) for _ in range(size)}
    words |= {"", "a", "x" * 3000, "x" * 3001, "x" * 2999 + "y", "aabb", "abab", "bbaa", "àaaa", "aaaa", "âaaa"} - {""}
    return {word: int(10 ** rng.uniform(0.4, 4)) for word in words}


def test_all_near_words_and_roots(spark):
    counts = made_up_words(3000)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    for cell in (40, 1000, 100_000):
        near = {r.word: (r.n_near, r.other, r.other_n) for r in spelling.near_words(words, cell=cell).collect()}
        letters = {x for word in counts for x in word}
        expected = {}
        for word in counts:
            others = sorted((-counts[w], w) for w in edited(word, letters) if w in counts)
            if others:
                expected[word] = len(others), others[0][1], -others[0][0]
        assert near == expected


def test_texts(spark):
    # Invented words; the chain letterbox < letterbax < letterbux follows the counts.
    texts = ["letterbox " * 300 + "Letterbax, " * 30 + "LETTERBUX letterbux ", None, "", "été-Étéjours étéjours étéjours étéjourz étéjourz short once_only", "x" * 9000 + " " + "x" * 9000]
    documents = spark.createDataFrame([(i % 3, t, "b") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(documents).collect()}
    counts = {"letterbox": 300, "letterbax": 30, "letterbux": 2, "étéjours": 2, "étéjourz": 2, "x" * 9000: 2}
    assert got == brute_force(counts, 10)
    assert got["letterbux"][-1] == "letterbox"
    assert spelling.spelling_variants(documents.limit(0)).collect() == []


def test_roots_follow_long_chains(spark):
    forms = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(17)], "word string, form string")
    assert {r.root for r in spelling.last_forms(forms).collect()} == {"w17"}
