"""Vector codes, packing and turn repair against plain versions, on small made-up rows."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from basketry.llm import packing, turn_repair, vector_codes


def plain_codes(vectors):
    """Every vector with every entry, in Python integers."""
    data = {i: [int(np.floor(4096 * float(x))) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(data.values()))) // 8
    cut = {i: [v[p * width:(p + 1) * width] for p in range(8)] for i, v in data.items()}
    books = [[cut[i][p] for i in list(cut)[:16]] for p in range(8)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(entry, part)), k) for k, entry in enumerate(books[p]))

    for _ in range(6):
        for p in range(8):
            members = {}
            for parts in cut.values():
                members.setdefault(nearest(p, parts[p])[1], []).append(parts[p])
            for k, group in members.items():
                books[p][k] = [sum(column) // len(group) for column in zip(*group)]
    found = {i: [nearest(p, parts[p]) for p in range(8)] for i, parts in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in row), sum(d for d, _ in row)) for i, row in found.items()}, books


@pytest.mark.parametrize("levels", [2, 1000])
def test_vector_codes(spark, levels):
    rng = np.random.default_rng(levels)  # two levels give many ties
    vectors = {i: (rng.integers(-levels, levels, 24) / levels / 2).tolist() for i in range(120)}
    odd = [(200, None), (201, []), (202, [None] * 24), (203, [float("nan")] * 24), (204, [float("inf")] * 24), (205, [1.0])]
    rows = [(i, v, i % 3 or None, "x") for i, v in [*vectors.items(), *odd]]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string")
    coded, books = vector_codes.compress_vectors(docs)
    expected, expected_books = plain_codes(vectors)
    assert {r.id: (r.code, r.error) for r in coded.collect()} == expected
    assert books.tolist() == expected_books


def test_vector_codes_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert vector_codes.compress_vectors(spark.createDataFrame([], schema))[0].collect() == []
    few = spark.createDataFrame([(1, [0.5] * 5, 1), (1, [0.5] * 5, 1), (2, [0.1] * 5, None)], schema)
    assert sorted(tuple(r) for r in vector_codes.compress_vectors(few)[0].collect()) == [
        (1, 1, "00" * 8, 0), (1, 1, "00" * 8, 0), (2, None, "01" * 5 + "00" * 3, 0)]


def test_differencing_balances_windows():
    rng = random.Random(3)
    sizes = [rng.randrange(1, 4000) for _ in range(400)]
    windows = packing.difference(sizes, 40)
    sums = [sum(sizes[i] for i in items) for items in windows]
    assert sorted(i for items in windows for i in items) == list(range(400))
    assert sums == sorted(sums, reverse=True) and sums[0] - sums[-1] < 100


def test_vocabulary_gives_the_ids_of_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, vocabulary, rng = Tokenizer.from_file(path), packing.Vocabulary(path), random.Random(6)
    signs = [*"aAbBsS.,'!? \n\t-_12\u00e9e\u0301\u03a3\u0130\u00df\u4e2d<|>\u2026", "<|endoftext|>", "<|ENDOFTEXT|>", "'S", "'ll", "\x1c"]
    texts = ["".join(rng.choice(signs) for _ in range(50)) for _ in range(1500)]
    texts = pa.array([*texts, None, "", *texts]).slice(700, 1500)  # a slice, as batches are cut
    expected = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts.to_pylist()]
    assert [x.tolist() for x in vocabulary.encode(texts)] == expected


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(4)
    texts = [(i, " ".join(str(rng.randrange(1000)) + "Word" for _ in range(rng.choice([1, 30, 300, 3000])))) for i in range(150)]
    texts += [(200, None), (201, ""), (202, "<|endoftext|> a  b\n" * 40_000), (3, "again"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 5) for i, t in texts], "doc_id long, text string, start int").repartition(3)
    rows = packing.pack_documents(docs, path).collect()
    tokenizer, found, expected = Tokenizer.from_file(path), {}, []
    for r in sorted(rows, key=lambda r: (r.doc_id or -1, r.doc_tokens, r.start)):
        whole = found.setdefault((r.doc_id, r.doc_tokens), [])
        assert r.start == len(whole)
        whole += r.tokens
    for i, t in texts:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        expected.append(((i, len(ids)), ids))
    assert found == dict(expected)
    windows = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == windows.get(r.sequence_id, 0)
        windows[r.sequence_id] = r.offset + len(r.tokens)
    assert max(windows.values()) == 4096 and all(n & (n - 1) == 0 for n in windows.values())
    assert packing.pack_documents(docs.limit(0), path).collect() == []


def cheapest(turns):
    """All edit sequences with up to two insertions before each turn and at the end."""
    best = None
    states = turn_repair.ROLES + turn_repair.TRUNCATED + turn_repair.UNWANTED
    for edits in itertools.product(*([f"{'I' * n}{e}" for n in range(3) for e in "KRD"] for _ in turns), ["", "I", "II"]):
        letters, roles, cost, turn = "".join(edits), "", 0, iter(turns)
        for letter in letters:
            if letter == "I":
                roles, cost = roles + "?", cost + 3
                continue
            kind, role = divmod(states.index(next(turn)), 4)
            cost += {"K": 0, "R": 3, "D": 4}[letter] + (3 * kind if letter != "D" else 0) + (1000 if kind == 2 and letter != "D" else 0)
            roles += {"K": "suao"[role], "R": "?", "D": ""}[letter]
        fixed = [re.sub(r"\?", lambda m, first=first: "ua"[(m.start() - first) % 2], roles) for first in (0, 1)]
        if any(re.fullmatch("(s?(ua)+)?", r) for r in fixed) and (best is None or (cost, letters) < best):
            best = cost, letters
    return best


def solved(turns, size):
    blocks = [turn_repair.block_audits(turns[i:i + size]) for i in range(0, len(turns), size)]
    cost, entries, last = turn_repair._chosen([[e[0] for e in b] for b in blocks], [[e[1] for e in b] for b in blocks])
    return cost, "".join(b[e][2] for b, e in zip(blocks, entries)) + turn_repair.ENDING[last]


def test_audits_are_the_least_of_all_cheapest():
    rng = random.Random(5)
    for _ in range(60):
        turns = "".join(rng.choice("suauaoSUAUA1234") for _ in range(rng.randrange(1, 5)))
        assert solved(turns, 100) == cheapest(turns), turns
    for _ in range(100):
        turns = "".join(rng.choice("suauaoSUAUA1234") for _ in range(60))
        assert solved(turns, 100) == solved(turns, 7), turns


def test_repaired_turns(spark):
    # Made-up chat turns, some damaged on purpose.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello"),
        (2, None, "user", " "), (3, 0, "user", "A."), (3, 1, "user", "B."), (None, 1, "user", "C."), (4, 2, None, None),
    ] + [(5, i, "ua"[i % 2] + "x", f"{i}.") for i in range(5000)]
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn int, role string, text string, position int, fault string")
    found = {r.conv_id: r for r in turn_repair.repair_digests(turns).collect()}
    sha = {i: hashlib.sha256(t.encode()).hexdigest() for i, t in {
        1: "system:Be brief.\nuser:Hi!\nassistant:Hello", 2: "", 3: "user:A.\nassistant:B.", 4: "",
        5: "\n".join(f"{'ua'[i % 2]}x:{i}." for i in range(5000)),
    }.items()}
    assert {i: tuple(r)[1:] for i, r in found.items()} == {
        1: (2, 0, 1, 1, 1, 7, "KKDK", sha[1]), 2: (0, 1, 0, 0, 0, 4, "D", sha[2]), 3: (0, 0, 0, 0, 1, 3, "KR", sha[3]),
        4: (0, 1, 0, 0, 0, 4, "D", sha[4]), 5: (0, 0, 0, 0, 0, 0, "K" * 5000, sha[5]),
    }
    assert turn_repair.repair_digests(turns.limit(0)).collect() == []
