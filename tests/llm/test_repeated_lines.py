"""Dropping lines that many documents share, against a direct count over made-up texts."""

import random
from collections import Counter

import pytest

from stormcell.llm.repeated_lines import drop_repeated_lines

SCHEMA = "doc_id long, text string, key string, batch int, cuts string"  # three columns clash with names used inside


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))


def expected(rows, documents, length):
    count, last = Counter(), {}
    for i, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            count[k] += 1
            last[k] = i if last.get(k) is None else max(last[k], i if i is not None else last[k])
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(k := key(line)) < length or count[k] < documents or last[k] == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("batches,fan_in", [(1, 2), (5, 2), (4, 3)])
def test_lines_in_many_documents_stay_in_the_last(spark, batches, fan_in):
    draw = random.Random(batches)
    lines = [*(f"Line {n} café" for n in range(12)), "  LINE 1 café\t", "short", "", "ÉÉÉÉÉÉÉÉÉÉÉ", "éééééééééééé"]
    rows = [(i, "\n".join(draw.choices(lines, k=draw.randint(0, 8)))) for i in range(30)]
    rows += [(30, None), (31, ""), (31, "line 1 café"), (None, "line 1 café\nline 2 café"), (40, "\n".join(lines * 300)), (-7, "Line 3 café\r\nLine 3 café")]
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)
    got = drop_repeated_lines(docs, 5, 10, batches, fan_in).select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, 5, 10)


def test_length_counts_characters_and_no_rows_give_no_rows(spark):
    rows = [(i, "é" * 9 + "x" + "\n" + "é" * 9) for i in range(3)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), 3, 10).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(0, "é" * 9), (1, "é" * 9), (2, "é" * 9 + "x\n" + "é" * 9)]
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
