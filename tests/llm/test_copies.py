"""Exact and near copies against brute force over small, odd rows."""

import hashlib
import random
import re

import numpy as np
import xxhash

from tillroll.llm import exact_copies as exact
from tillroll.llm import near_copies as near

SCHEMA = "doc_id long, text string, keep_id string, print string"


def rows_with(texts):
    return [(i * 3, t, "clash", "clash") for i, t in enumerate(texts)]


def test_exact_copies(spark):
    texts = [None, "", " ", "a  b", "a\t\nb", "a b", "a\xa0b", "A b", "x" * 200_000, "x" * 200_000] + ["hot"] * 400
    rows = rows_with(texts) + [(1, "a b", "", "")]
    random.Random(3).shuffle(rows)
    groups = {}
    for key, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(key)
    want = {
        (k, min(keys), len(keys), k == min(keys), hashlib.sha256(text.encode()).hexdigest())
        for text, keys in groups.items()
        for k in keys
    }
    got = exact.exact_copies(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == want
    assert exact.exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def slow_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, distance):
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if (a ^ b).bit_count() <= distance and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def test_near_copies(spark):
    rng = random.Random(4)
    base = [rng.choice(["ab", "Cd", "é", "x1", "İ", "zz."]) + str(rng.randint(0, 99)) for _ in range(300)]
    texts = [None, "", "\t ", "one", "One", "one two three", "ONE two\nthree", "a\xa0b", " ".join(base)]
    for n in range(60):
        words = list(base)
        for _ in range(n // 6):
            words[rng.randrange(300)] = "edit" + str(rng.random())
        texts.append("  ".join(words))
    texts += [" ".join(rng.choices(base, k=rng.randint(1, 9))) for _ in range(60)]
    rows = rows_with(texts)
    prints = [slow_simhash(t) for t in texts]
    labels = brute_components(prints, 4)
    want = {(r[0], f"{p:016x}", 3 * label) for r, p, label in zip(rows, prints, labels)}
    got = near.near_copies(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert {tuple(r) for r in got.collect()} == want
    assert near.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def near_groups(seed, size, clusters):
    rng = np.random.default_rng(seed)
    centres = rng.integers(0, 2**63, clusters, dtype="u8")
    flips = [np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, 3, dtype="u8")) for _ in range(size)]
    return np.unique(centres[rng.integers(0, clusters, size)] ^ np.array(flips, dtype="u8"))


def test_index_finds_every_component():
    for seed, clusters in ((1, 1), (2, 5), (3, 300)):
        prints = near_groups(seed, 700, clusters)
        group = (prints % np.uint64(3)).astype("i8") if clusters == 5 else np.zeros(len(prints), dtype="i8")
        order = np.lexsort((near.gray_rank(prints), group))
        group, prints = group[order], prints[order]
        want = np.arange(len(prints))
        for g in np.unique(group):
            own = np.flatnonzero(group == g)
            want[own] = own[brute_components(prints[own].tolist(), 4)]
        assert near.GrayIndex(group, prints).components(4).tolist() == want.tolist()


def test_crowded_blocks_are_compared_in_parts(spark):
    prints = near_groups(5, 400, 3)
    frame = spark.createDataFrame([(int(p),) for p in prints.view("i8")], "print long")
    label = dict(enumerate(range(len(prints))))
    place = {int(p): i for i, p in enumerate(prints.view("i8"))}
    for a, b in near.near_links(frame, together=20).collect():
        x, y = label[place[a]], label[place[b]]
        label = {i: min(x, y) if v in (x, y) else v for i, v in label.items()}
    assert list(label.values()) == brute_components(prints.tolist(), 4)
