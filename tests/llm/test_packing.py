"""Packing: every piece is placed once, sequences have no gaps, and hardly any room is lost."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import packing
from tillroll.llm.tokens import SPACE_DROPS, SPACE_LEADS, WordCoder, tokenizer_file

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n  x \t y\x1cz 　w  \n a",
    "It's  <|endoftext|> we'll   see\r\n\r\n 12 345 !!",
    "é ́x ΟΔΟΣ ß İ 日本語 🙂🙂 \x01 a\x01b",
    "word " * 3000,
    "x" * 5000,
]


@pytest.mark.parametrize("name,spaces", [("byte_bpe_50k.json", SPACE_LEADS), ("word_bpe_49k.json", SPACE_DROPS)])
def test_remembered_words_give_the_tokenizers_ids(name, spaces):
    whole = Tokenizer.from_file(tokenizer_file(name))
    whole.encode_special_tokens = True
    rng = random.Random(5)
    texts = ODD_TEXTS + ["".join(rng.choices("ab' .,\n\t 1é\xa0\x85", k=60)) for _ in range(400)]
    coder = WordCoder(tokenizer_file(name), spaces, remember=20_000)
    for _ in range(2):
        got = [np.frombuffer(ids, "<u4").tolist() for ids in coder.encode(texts)]
        assert got == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def check_plan(counts, capacity):
    patterns = packing.plan_patterns(counts, capacity)
    used = {}
    for lengths, times in patterns:
        assert sum(lengths) <= capacity and times > 0
        for n in lengths:
            used[n] = used.get(n, 0) + times
    assert used == {n: c for n, c in counts.items() if c}
    return sum(times for _, times in patterns)


def test_exact_fills_of_two_three_and_four_pieces():
    assert check_plan({7: 3, 3: 3}, 10) == 3
    assert check_plan({6: 2, 3: 2, 1: 2}, 10) == 2
    assert check_plan({4: 5, 3: 5, 2: 5, 1: 5}, 10) == 5
    assert check_plan({5: 3}, 10) == 2
    assert check_plan({10: 4}, 10) == 4
    assert check_plan({}, 10) == 0


def first_fit_decreasing(counts, capacity):
    rooms = []
    for n in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        for i, room in enumerate(rooms):
            if room >= n:
                rooms[i] -= n
                break
        else:
            rooms.append(capacity - n)
    return len(rooms)


def test_plans_are_no_worse_than_first_fit_decreasing():
    rng = random.Random(1)
    ours = theirs = 0
    for _ in range(40):
        counts = {rng.randint(1, 200): rng.randint(1, 20) for _ in range(rng.randint(1, 150))}
        a, b = check_plan(counts, 200), first_fit_decreasing(counts, 200)
        assert a <= b * 1.02 + 1
        ours, theirs = ours + a, theirs + b
    assert ours <= theirs * 1.002


def test_varied_lengths_leave_almost_no_room():
    rng = random.Random(2)
    counts = {n: rng.randint(1, 50) for n in range(1, 1025)}
    total = sum(n * c for n, c in counts.items())
    assert check_plan(counts, 1024) <= -(-total // 1024) * 1.015


def test_documents_are_cut_and_placed_without_gaps(spark):
    texts = ODD_TEXTS + ["same words again"] * 300 + ["a b c " * n for n in range(1, 200)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "no key", 1), (3, "a repeated key", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(5)
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    got = packing.packed_documents(documents, tokenizer, capacity=64).collect()
    whole = Tokenizer.from_file(tokenizer)
    whole.encode_special_tokens = True
    want = {}
    for key, text, _ in rows:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        starts = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        for piece, (a, b) in enumerate(zip(starts, starts[1:])):
            row = (key, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
            want[row] = want.get(row, 0) + 1
    found = {}
    places = {}
    for r in got:
        found[tuple(r)[:5]] = found.get(tuple(r)[:5], 0) + 1
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == want
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 64
    assert len(places) <= -(-sum(r.length for r in got) // 64) * 1.02 + 2


def test_packed_ids_are_joined_in_order(spark):
    pieces = spark.createDataFrame(
        [(1, 0, 3, b"abc"), (2, 0, 2, b"de"), (3, 0, 5, b"fghij"), (4, 0, None, b"")],
        "doc_id int, piece int, length int, ids binary",
    )
    packed = packing.pack(pieces, ["doc_id", "piece"], capacity=5)
    joined = {bytes(r.ids) for r in packing.sequences(packed.where("sequence_id is not null")).collect()}
    assert b"fghij" in joined and joined - {b"fghij"} <= {b"abcde", b"deabc"} and len(joined) == 2


def test_a_piece_longer_than_a_sequence_is_an_error(spark):
    with pytest.raises(ValueError, match="longer than 5"):
        packing.pack(spark.createDataFrame([(1, 6)], "k int, length int"), ["k"], capacity=5)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed_documents(empty, tokenizer_file("byte_bpe_50k.json")).count() == 0
