"""Token alignment against comparing the byte ranges of all tokens, on made-up texts."""

import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stormcell.llm.token_alignment import Aligner, align_tokens, byte_alphabet, piece_file, score_links
from stormcell.llm.tokens import tokenizer_file

PARTS = ["a", "b'", "'s", "é.", "²", "9", "!?", ",", "x" * 70, "中", "　", "\x1c", "\t", "\n", "\x00", "🙂", "the", "<|endoftext|>", "<s>", "<0x41>", "▁", *" " * 9]


@pytest.fixture(scope="module")
def brute():
    first, second = Tokenizer.from_file(tokenizer_file()), SentencePieceProcessor(model_file=piece_file())
    first.encode_special_tokens = True
    alphabet, vocabulary = byte_alphabet(), {i: p for p, i in first.get_vocab().items()}

    def spans(pieces):
        ends = [sum(map(len, pieces[:i + 1])) for i in range(len(pieces))]
        return list(zip([0, *ends], ends))

    def align(text):
        """Numbers of tokens, groups and links of a text, or None if it has no tokens."""
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        spelt = ([bytes(alphabet[c] for c in vocabulary[i]) for i in a],
                 [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b])
        if not text or any(b"".join(s) != (" " + text).encode() for s in spelt):
            return None
        at_a, at_b = map(spans, spelt)
        cuts = sorted({e for _, e in at_a} & {e for _, e in at_b})
        inside = lambda ids, at, s, e: ",".join(str(i) for i, (x, y) in zip(ids, at) if s <= x and y <= e)
        groups = [inside(a, at_a, s, e) + "|" + inside(b, at_b, s, e) for s, e in zip([0, *cuts], cuts)]
        return len(a), len(b), groups, Counter(i << 32 | j for i, (x, y) in zip(a, at_a) for j, (u, v) in zip(b, at_b) if x < v and u < y)

    return align


def texts(count, seed):
    draw = random.Random(seed)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 14))) for _ in range(count)]


def test_windows_give_the_alignment_of_whole_texts(brute):
    aligner = Aligner(tokenizer_file(), piece_file(), most=500)
    made = texts(4000, 1)
    for text, got in zip(made, aligner.rows(made)):
        want = brute(text)
        if want is None:
            assert got[:5] == (0, 0, 0, 0, ""), repr(text)
        else:
            assert got[:5] == (want[0], want[1], len(want[2]), want[3].total(), ";".join(want[2])), repr(text)
            assert dict(zip(got[5].tolist(), got[6].tolist())) == want[3]


def test_links_are_scored_over_the_whole_corpus(spark, brute):
    made = [*texts(80, 2), "the same words", "the same words", None, "", "word " * 20_000 + "end"]
    docs = spark.createDataFrame([(None if i == 3 else i // 2, t, "x", 1) for i, t in enumerate(made)], "doc_id long, text string, pairs string, row int")
    got = score_links(align_tokens(docs)).collect()
    found = [brute(t or "") if len(t or "") < 1000 else None for t in made]
    long = next(Aligner(tokenizer_file(), piece_file()).rows(made[-1:]))
    found[-1] = long[0], long[1], long[4].split(";"), Counter(dict(zip(long[5].tolist(), long[6].tolist())))
    total = sum((f[3] for f in found if f), Counter())
    best = Counter()
    for pair, n in total.items():
        best[pair & 0xFFFFFFFF] = max(n, best[pair & 0xFFFFFFFF])
    want = []
    for i, f in enumerate(found):
        links = f[3].items() if f else ()
        want.append((None if i == 3 else i // 2, *(f[:2] if f else (0, 0)), len(f[2]) if f else 0, sum(n for _, n in links), ";".join(f[2]) if f else "",
                     sum(n for p, n in links if total[p] == best[p & 0xFFFFFFFF]), sum(n * total[p] for p, n in links)))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert sorted((tuple(r[c] for c in columns) for r in got), key=str) == sorted(want, key=str)
    assert score_links(align_tokens(docs.limit(0))).count() == 0
