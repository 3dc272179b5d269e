"""Corpus operators against brute force, on small rows made up for these tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from stormcell.llm import (components, decontaminate, exact_dedup, near_duplicates, packing, personal_data, repeats,
                           token_counts, token_files, tokens, toxicity, warc)

SCHEMA = "doc_id long, text string, digest string, row long"  # two columns clash with names used inside


@pytest.fixture(scope="module", autouse=True)
def workers_find_the_library(spark):
    spark.sparkContext.environment.setdefault("PYTHONPATH", os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


@pytest.fixture(scope="module")
def texts():
    """Random words with copies, near copies, shared passages, a very long text, empty ones and a null."""
    draw = random.Random(7)
    word = lambda: "".join(draw.choice(["ka", "lo", "mi", "ré", "tu"]) for _ in range(draw.randint(1, 4)))
    base = [" ".join(word() for _ in range(draw.choice([3, 30, 80]))) for _ in range(40)]
    passage = " ".join(word() for _ in range(20))
    edited = base[1].split()
    edited[5] = "changed"
    return [*base, base[0], base[0], " ".join(edited), *(f"{b} {passage}\n{word()}." for b in base[2:9]), " ".join(word() for _ in range(30_000)),
            "", None, "one", "one", "  two\tlines\n\n here  ", "<|endoftext|> a\x1cb"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, texts, empty):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    for fan_in in (2, 16):
        got = exact_dedup.exact_duplicates(docs, fan_in).collect()
        assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got) == sorted(
            (i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(map(max, groups.values()))
    assert exact_dedup.exact_duplicates(empty).count() == exact_dedup.drop_exact_duplicates(empty).count() == 0


def test_exact_duplicates_with_repeated_and_null_ids(spark):
    rows = spark.createDataFrame([(5, "a"), (5, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    assert sorted((r.keep_id or 0, r.kept) for r in exact_dedup.exact_duplicates(rows).collect()) == [(0, True), (5, False), (5, False), (5, True)]
    assert sorted((r.doc_id or 0, r.text) for r in exact_dedup.drop_exact_duplicates(rows).collect()) == [(0, "b"), (5, "a")]


def test_token_files_and_packing_hold_every_token(docs, texts, empty):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokens.tokenizer_file())
    ids = [np.array(whole.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for t in texts]
    starts = np.cumsum([0] + [len(i) for i in ids]).tolist()
    got = token_files.read_token_files(token_files.write_token_files(docs)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(k, starts[k], len(i), zlib.crc32(i.tobytes())) for k, i in enumerate(ids)]
    found, windows = {}, {}
    for r in packing.pack_documents(docs).orderBy("doc_id", "start").collect():
        part = ids[r.doc_id][r.start: r.start + r.length]
        assert r.start == found.get(r.doc_id, 0) and zlib.crc32(part.tobytes()) == r.ids_crc32
        found[r.doc_id] = r.start + r.length
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length, r.context))
    assert found == {k: len(i) for k, i in enumerate(ids)}
    for pieces in windows.values():
        pieces.sort()
        assert [o for o, _, _ in pieces] == np.cumsum([0] + [n for _, n, _ in pieces[:-1]]).tolist()
        size = sum(n for _, n, _ in pieces)
        assert size == pieces[0][2] <= 1024 and size & (size - 1) == 0
    assert packing.pack_documents(empty).count() == token_files.read_token_files(token_files.write_token_files(empty)).count() == 0


def test_word_by_word_ids_equal_those_of_whole_texts():
    words = tokens.WordEncoder(tokens.tokenizer_file(), most=200)
    draw = random.Random(3)
    parts = ["a", "b'", "'s", "é.", "²", "9", "!?", ",", "x" * 70, "中", "\u3000", "\x1c", "\t", "\n", "<|endoftext|>", *"    "]
    for _ in range(5_000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        assert words.encode(text) == words.direct(text), repr(text)


def test_damaged_token_frame_is_noticed(tmp_path):
    path = tmp_path / "x.tokens"
    with path.open("wb") as out:
        writer = token_files.ShardWriter(out, frame_bytes=8)
        writer.add(1, b"\1\0\0\0\0\0\0\0")
        writer.add(None, b"\0\0\0\0")
        writer.close()
    data = bytearray(path.read_bytes())
    with path.open("rb") as source:
        assert list(token_files.ShardReader(source)) == [(1, b"\1\0\0\0\0\0\0\0"), (None, b"\0\0\0\0")]
    data[12] ^= 255
    path.write_bytes(data)
    with path.open("rb") as source, pytest.raises(Exception):
        token_files.ShardReader(source).frame(0)


def test_token_counts_equal_the_library(docs, texts):
    from tokenizers import Tokenizer, models, pre_tokenizers

    whole = Tokenizer(models.Unigram(token_counts.read_pieces(token_counts.vocabulary_file()), 0, True))
    whole.pre_tokenizer = pre_tokenizers.Metaspace()
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs).collect()} == {i: len(whole.encode(t or "").ids) for i, t in enumerate(texts)}


def test_repeated_passages(docs, texts, empty):
    words, first = [(t or "").encode().split() for t in texts], {}
    for i, w in enumerate(words):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k: k + 13]), i)
    expected = []
    for i, w in enumerate(words):
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k: k + 13])] < i for j in range(k, k + 13)}
        expected.append((i, len(w), len(gone), hashlib.sha256(b" ".join(x for j, x in enumerate(w) if j not in gone)).hexdigest()))
    assert [tuple(r) for r in repeats.remove_repeats(docs).orderBy("doc_id").collect()] == expected
    assert sum(e[2] for e in expected) > 100
    assert repeats.remove_repeats(empty).count() == 0


def test_near_duplicates(docs, texts, empty):
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append({tuple(w[k: k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    root = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    got = near_duplicates.near_duplicates(docs).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == [(len(s), r) for s, r in zip(sets, root)]
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(set(root))
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in components.connected_components(edges).collect()} == {**dict.fromkeys(range(51), 0), 100: 100, 101: 100}


def test_personal_data_equals_plain_search():
    kinds = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+){3}", r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]"]

    def valid(kind, found):
        digits = re.sub(r"\D", "", found)
        return [True, kind == 1 and all(int(p) <= 255 for p in found.split(".")), 12 <= len(digits) <= 19 and personal_data.passes_luhn(digits), 9 <= len(digits) <= 15][kind]

    cues, draw = personal_data.automaton(), random.Random(3)
    for _ in range(5000):  # made-up text that is dense with fragments of personal data
        text = "".join(draw.choice(["@", "+", ".", "-", " ", "1", "255", "a", "b.c", "(", "4111 1111 1111 1111", "7", "é"]) for _ in range(draw.randint(1, 25)))
        expected = sorted((m.start(), k, m.end()) for k, p in enumerate(kinds) for m in re.finditer(p, text) if valid(k, m[0]))
        assert [s for s in personal_data.find_spans(text, cues) if s[1] < 4] == expected


@pytest.mark.parametrize("number, after", [
    # Account numbers from public examples of the format, not of real accounts.
    ("DE89 3704 0044 0532 0130 00", " is it"), ("DE89 3704 0044 0532 0130 00", " BIC X1"), ("de89 37040044 0532013000", ""),
    ("GB82 WEST 1234 5698 7654 32", "."), ("NO93 8601 1117 947", "\n"), ("DE89370400440532013000", " and"),
])
def test_account_numbers_printed_in_groups(number, after):
    text = f"IBAN: {number}{after}"
    found = [text[start:end] for start, kind, end in personal_data.find_spans(text, personal_data.automaton()) if kind == 5]
    assert found == [number]
    wrong = text.replace("8", "7", 1)
    assert " " not in number or not [s for s in personal_data.find_spans(wrong, personal_data.automaton()) if s[1] == 5]


def test_archives_are_read_back(spark):
    long = "<p>é</p>" * 40
    pages = spark.createDataFrame([(3, "u\r\n3", long), (1, "u1", long), (2, None, "short"), (4, "", "short"), (5, "u5", None), (None, "n", long)], "page_id long, url string, html string")
    index = warc.write_archives(pages)
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to, r.payload_digest) for r in warc.read_records(index).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got == {1: (360, "response", None, digest(long)), 3: (360, "revisit", 1, digest(long)), None: (360, "response", None, digest(long)),
                   2: (5, "response", None, digest("short")), 4: (5, "response", None, digest("short")), 5: (0, "response", None, digest(""))}
    assert [r.page_id for r in warc.read_records(index.where("url = 'u1'")).collect()] == [1]


def test_edited_benchmark_items_are_found(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    items = [[word() for _ in range(30)] for _ in range(60)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(900, None), (901, "too short")], "item_id long, text string")
    rows = []
    for i, w in enumerate(items):
        edited = list(w)
        edited[draw.randrange(30)] = "other"
        del edited[draw.randrange(29)]
        rows.append((i, " ".join([word() for _ in range(40)] + edited + [word()])))
    docs = spark.createDataFrame(rows + [(500, " ".join(word() for _ in range(300))), (501, None), (502, "")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark, block_items=40).collect()}
    assert found <= {(i, i) for i in range(60)} and len(found) >= 54
    left = decontaminate.drop_leaked(docs, benchmark, block_items=40)
    assert {r.doc_id for r in left.collect()} == {*range(60), 500, 501, 502} - {i for i, _ in found}


@pytest.mark.parametrize("n_words", [5, 15, 30, 59])
def test_items_with_a_fifth_of_their_words_edited_are_found(spark, n_words):
    draw = random.Random(n_words)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(5))
    items, rows = [[word() for _ in range(n_words)] for _ in range(40)], []
    for i, w in enumerate(items):
        edited = list(w)
        for _ in range(n_words // 5):
            at, (removed, added) = draw.randrange(len(edited)), draw.choice([(1, 1), (1, 0), (0, 1)])
            edited[at: at + removed] = [word()] * added
        rows.append((i, " ".join([word() for _ in range(20)] + edited + [word() for _ in range(20)])))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(40)}


def test_items_cut_off_by_the_end_of_a_text_are_found(spark):
    """Texts shorter than the item itself, and items that end a longer text with words missing."""
    words = [f"w{i}" for i in range(59)]
    before = [f"v{i}" for i in range(30)]
    texts = [words[:48], words[11:], words[5:53], before + words[:48], words[11:] + before, words[:47]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    assert {r.doc_id: r.distance for r in decontaminate.find_leaks(docs, benchmark).collect()} == dict.fromkeys(range(5), 11)
    assert [r.doc_id for r in decontaminate.drop_leaked(docs, benchmark).collect()] == [5]


def test_severity_on_held_out_texts(spark):
    """Made-up words stand for insults; the model must learn them from labels alone."""
    draw = random.Random(11)
    word = lambda: "".join(draw.choice("klmnoprst") + draw.choice("aeiou") for _ in range(3))
    rows = [(i, [word() for _ in range(50)], i % 5 == 0) for i in range(1500)]
    for _, words, toxic in rows:
        for _ in range(draw.randint(1, 6) if toxic else 0):
            words.insert(0, draw.choice(["badword", "vileterm", "meanname"]))
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w, _ in rows] + [(9000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows if i < 1000] + [(1, None)], "doc_id long, toxic int")
    model = toxicity.fit_severity(docs, labels)
    assert model.thresholds == sorted(model.thresholds)
    held = {r.doc_id: r.toxic for r in toxicity.score_severity(docs, model).where("doc_id >= 1000").collect()}
    assert held == {**{i: t for i, _, t in rows if i >= 1000}, 9000: False}
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    assert not toxicity.fit_severity(docs, labels.where("toxic = 0")).weights


def test_severity_learns_insults_of_a_less_common_language(spark):
    """Made-up words stand for two languages; only five labelled texts insult in the second."""
    draw = random.Random(4)
    word = lambda letters: "".join(draw.choice(letters) + draw.choice("aeiou") for _ in range(4))
    rows = []
    for i in range(800):
        rare, toxic = i % 8 == 0, i % 8 == 1 or i % 80 == 0
        words = [word("bcdfg" if rare else "klmnp") for _ in range(40)]
        rows.append((i, " ".join(words + ["zorvik", "zumpel"] * (rare and toxic) + ["badword", "vileterm"] * (toxic and not rare)), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 400], "doc_id long, toxic int")
    scored = toxicity.score_severity(docs, toxicity.fit_severity(docs, labels)).where("doc_id >= 400").collect()
    found, toxic = {r.doc_id for r in scored if r.toxic}, {i for i, _, t in rows if i >= 400 and t}
    assert toxic <= found and len(found - toxic) <= 4  # a chance word may mislead in one of a hundred texts
