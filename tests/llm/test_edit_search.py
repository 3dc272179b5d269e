"""The search for edited passages against comparing every item with every text; all texts are made up."""

import os
import random

import numpy as np
import pytest

from stormcell.llm.decontaminate import Finder, drop_leaked, find_leaks
from stormcell.llm.edit_search import walks_for


def distance(item, text):
    """The fewest word edits between ``item`` and any stretch of ``text``."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j - 1] + (word != other), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        at, (removed, added) = draw.randrange(len(words)), draw.choice([(1, 1), (1, 0), (0, 1)])
        words[at: at + removed] = [f"e{draw.getrandbits(40)}"] * added
    return words


@pytest.mark.parametrize("recall", [0.9, 0.99])
@pytest.mark.parametrize("place", ["start", "middle", "end"])
def test_wanted_recall_is_reached_with_a_fifth_of_the_words_edited(recall, place):
    """Other passages and edits than those the number of walks was derived from."""
    draw = random.Random(place)
    word = lambda: f"w{draw.getrandbits(30)}"
    items = [[word() for _ in range(draw.randint(15, 59))] for _ in range(1000)]
    texts = []
    for item in items:
        before, after = ([word() for _ in range(20)] for _ in range(2))
        texts.append(before * (place != "start") + edited(draw, item, len(item) // 5) + after * (place != "end"))
    finder = Finder([(i, " ".join(w).encode()) for i, w in enumerate(items)], 0.2, walks_for(recall, 0.2))
    found = {(doc, item) for doc, item, *_ in finder.search([" ".join(t).encode() for t in texts])}
    assert found <= {(i, i) for i in range(1000)} and len(found) >= 1000 * recall - 5


def test_rows_equal_those_of_comparing_every_item_with_every_text():
    """Few different words, so that chance matches, repeated words and ties abound."""
    draw, expected, by_pieces, by_walks = random.Random(8), set(), set(), set()
    for trial in range(150):
        vocabulary = [f"v{i}" for i in range(draw.choice([3, 12, 60]))]
        items = [draw.choices(vocabulary, k=draw.randint(1, 25)) for _ in range(4)] + [[]]
        texts = [draw.choices(vocabulary, k=draw.randint(0, 40)) for _ in range(4)] + [edited(draw, items[0], len(items[0]) // 5)]
        expected |= {(trial, t, i, distance(item, text)) for t, text in enumerate(texts) for i, item in enumerate(items)
                     if item and text and distance(item, text) <= len(item) // 5}
        for walks, found in ((0, by_pieces), (walks_for(0.99, 0.2), by_walks)):
            finder = Finder([(i, " ".join(w).encode()) for i, w in enumerate(items)], 0.2, walks)
            found |= {(trial, *row[:3]) for row in finder.search([" ".join(t).encode() for t in texts])}
    assert by_pieces == expected
    # The walks may miss some, or see only a worse stretch of a text that holds an item twice.
    assert {r[:3] for r in by_walks} <= {r[:3] for r in expected}
    assert len(by_walks & expected) >= 0.97 * len(expected)
    assert {r[:3] for r in expected if r[3] == 0} <= {r[:3] for r in by_walks}


def test_items_of_any_size_and_odd_rows(spark):
    spark.sparkContext.environment.setdefault("PYTHONPATH", os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
    long = " ".join(f"x{i}" for i in range(3000))
    benchmark = spark.createDataFrame([(1, "Alpha", "a"), (2, "beta gamma delta", "b"), (2, "beta gamma delta", "b"), (3, "", "c"), (4, None, "d"), (5, long, "e"),
                                       (None, "omega", "f")], "item_id long, text string, doc_id string")
    docs = spark.createDataFrame([(1, "so ALPHA it is", 7), (2, "beta gamma\ndelta", 7), (2, "beta gamma delta", 7), (3, "beta delta gamma omega", 7),
                                  (4, None, 7), (5, "", 7), (None, f"before {long.replace('x100 ', '')} after", 7)], "doc_id long, text string, item_id int")
    for recall in (0.9, 1):
        assert sorted((r.doc_id or 0, r.item_id, r.distance, r.first_word, r.n_words) for r in find_leaks(docs, benchmark, recall=recall).collect()) == [
            (0, 5, 1, 1, 2999), (1, 1, 0, 1, 1), (2, 2, 0, 0, 3), (2, 2, 0, 0, 3)]
        left = drop_leaked(docs, benchmark, recall=recall)
        assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [3, 4, 5]
    assert find_leaks(docs, benchmark.limit(0)).count() == find_leaks(docs.limit(0), benchmark).count() == 0
    with pytest.raises(ValueError):
        find_leaks(docs, benchmark, recall=0)
