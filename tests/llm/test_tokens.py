"""Stored ids and token totals against encoding each text directly."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import id_store, token_totals
from tillroll.llm.tokens import SPACE_DROPS, SPACE_LEADS, WordCoder, tokenizer_file
from tillroll.session import run_dir

TEXTS = [None, "", " \n", "Some words, some MORE words.", "long " * 40_000, "🙂 é"] + [f"text {i} " * i for i in range(90)]


def encoder(name):
    whole = Tokenizer.from_file(tokenizer_file(name))
    whole.encode_special_tokens = True
    return lambda text: whole.encode(text or "", add_special_tokens=False).ids


def test_every_document_comes_back_from_its_shard(spark):
    ids = encoder("word_bpe_49k.json")
    rows = [(5 * i - 40, t, i) for i, t in enumerate(TEXTS)] + [(10, "a repeated key", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(6)
    folder = run_dir(spark, "test-store")
    manifest = id_store.write_store(documents, tokenizer_file("word_bpe_49k.json"), folder)
    got = sorted(id_store.read_checksums(manifest).collect())
    assert [r.doc_id for r in got] == sorted(r[0] for r in rows)
    start = 0
    texts = {r[0]: r[1] for r in rows if r[0] != 10}
    for r in got:
        if r.doc_id != 10:
            want = ids(texts[r.doc_id]) + [2]
            assert (r.n_tokens, r.ids_crc32) == (len(want), zlib.crc32(np.array(want, "<u4").tobytes()))
        assert r.start == start
        start += r.n_tokens
    for row in manifest.collect():
        shard = id_store.Shard(row.path)
        for key in set(shard.keys.tolist()) - {10}:
            assert shard.get(key).tolist() == ids(texts[key]) + [2]
        assert shard.get(10**12) is None and shard.get(-1) is None


def test_perfect_hash_numbers_keys_without_gaps():
    rng = np.random.default_rng(2)
    for count in (0, 1, 2, 63, 5000):
        keys = np.unique(rng.integers(-(2**63), 2**63 - 1, count))
        hashed = id_store.PerfectHash.over(keys)
        assert sorted(hashed.slots(keys).tolist()) == list(range(len(keys)))


def test_stores_refuse_missing_keys_and_take_no_documents(spark):
    name = tokenizer_file("word_bpe_49k.json")
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert id_store.read_checksums(id_store.write_store(empty, name, run_dir(spark, "test-store"))).count() == 0
    with pytest.raises(Exception, match="has no doc_id"):
        id_store.write_store(spark.createDataFrame([(None, "x")], empty.schema), name, run_dir(spark, "test-store"))


def test_totals_follow_inserts_deletes_and_revisions(spark):
    ids = encoder("byte_bpe_50k.json")
    schema = "doc_id long, text string, source string, lang string, tokens string"
    rows = [(i, t, "hot" if i % 3 else None, ["en", None, "de"][i % 3], "clash") for i, t in enumerate(TEXTS)]
    path = tokenizer_file("byte_bpe_50k.json")
    counts = token_totals.token_counts(spark.createDataFrame(rows, schema), path, "v1")
    ledger = token_totals.TokenLedger(spark, run_dir(spark, "test-ledger"))
    assert ledger.totals(["first"]).count() == 0
    assert ledger.commit("first", token_totals.inserted(counts))
    assert not ledger.commit("first", token_totals.inserted(counts))
    assert ledger.commit("second", token_totals.deleted(counts.where("doc_id % 2 = 0")))
    moved = [(7, "moved and longer", "new", "en", "")]
    after = token_totals.token_counts(spark.createDataFrame(moved, schema), path, "v1")
    assert ledger.commit("third", token_totals.revised(counts.where("doc_id = 7"), after))
    want = {}
    for key, text, source, lang, _ in [r for r in rows if r[0] % 2 and r[0] != 7] + moved:
        documents, tokens = want.get((source, lang, "v1"), (0, 0))
        want[source, lang, "v1"] = documents + 1, tokens + len(ids(text))
    got = ledger.totals(["first", "second", "third", "second"]).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("name,spaces", [("byte_bpe_50k.json", SPACE_LEADS), ("word_bpe_49k.json", SPACE_DROPS)])
def test_remembered_words_have_the_ids_of_whole_texts(name, spaces):
    """Words of every kind of letter, with marks before, inside and after them, and in texts met before."""
    pick, ids = random.Random(7), encoder(name)
    letters = ["a", "Z", "é", "É", "ß", "ñ", "ÿ", "×", "ª", "µ", "é", "Ω", "ǆ", "字", "7", "'", "'s", "_", ",", ".", "$$$", "~", "`", "\xad", "<|endoftext|>"]
    gaps = [" ", " ", " ", "  ", "\n", " \n\n", "\t", "\xa0", " "]
    texts = ["".join("".join(pick.choices(letters, k=pick.randint(1, 6))) + pick.choice(gaps) for _ in range(30)) for _ in range(400)]
    coder = WordCoder(tokenizer_file(name), spaces, remember=100_000)
    for _ in range(2):
        for k in range(0, len(texts), 50):
            got = [np.frombuffer(raw, "<u4").tolist() for raw in coder.encode(texts[k : k + 50])]
            assert got == [ids(t) for t in texts[k : k + 50]]
