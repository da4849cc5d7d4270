"""Pairs of products over buyers with more products than a block holds."""

from collections import Counter
from itertools import combinations

from marquee.plans.purchases import pairs_by_buyer


def test_blocks_lose_and_repeat_no_pair(spark):
    baskets = {"ann": [f"p{i}" for i in range(23)], "bob": ["p1", "p2", "p30"], "cy": ["p5"]}
    bought = spark.createDataFrame([(b, p) for b, products in baskets.items() for p in products], "buyer string, product string")
    expected = Counter(pair for products in baskets.values() for pair in combinations(sorted(products), 2))
    for block in (3, 2000):
        assert Counter(tuple(r) for r in pairs_by_buyer(bought, block).collect()) == expected
