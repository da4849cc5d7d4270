"""Title search over a small invented catalogue."""

import pytest

from marquee.plans.search import search_titles, weighted_words


def test_titles_with_all_words_come_by_weight(spark):
    titles = [(1, "The Long Night (1994)"), (2, "the NIGHT"), (3, "Día, the: night night"), (4, None), (5, " - "), (6, "The Other")]
    index = weighted_words(spark.createDataFrame(titles, "item_id long, title string")).cache()
    found = [r.item_id for r in search_titles(index, "Night the!").collect()]
    assert set(found) == {1, 2, 3} and found[0] == 2 and found[-1] == 1
    assert [r.item_id for r in search_titles(index, "día").collect()] == [3]
    assert search_titles(index, "night missing").isEmpty() and search_titles(index, " ").isEmpty()
    assert all(r.s == pytest.approx(1) for r in index.selectExpr("item_id", "weight * weight as w").groupBy("item_id").sum("w").toDF("i", "s").collect())
