"""Archives: exact round trips, revisits, and errors on damaged records."""

import hashlib

import pytest
import zstandard

from tillroll.llm import warc
from tillroll.session import run_dir

SCHEMA = "page_id long, url string, html string, digest string"


def test_pages_come_back(spark):
    long = "<p>é 🙂</p>\r\n\r\n" * 20
    texts = [None, "", "short", "short", long, long, "x" * 300_000, long, "a" * 100, "a" * 100, "b" * 99, "b" * 99]
    texts += [f"<html>{i} some page text</html>" * 9 for i in range(200)]
    urls = [None, "http://a.example/\r\nWARC-Type: x", "http://b.example/é?q=1 2"]
    rows = [(7 + 2 * i, urls[i % 3], t, "clash") for i, t in enumerate(texts)] + [(None, None, "no id", "")]
    first = {}
    for key, _, text, _ in rows:
        if len((text or "").encode()) >= 100:
            first[text] = min(key, first.get(text, key))
    want = set()
    for key, _, text, _ in rows:
        raw = (text or "").encode()
        refers = first.get(text) if first.get(text) != key else None
        kind = "revisit" if refers else "response"
        want.add((key, kind, refers, len(raw), hashlib.sha256(raw).hexdigest(), b"" if refers else raw))
    archives = warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), run_dir(spark, "test-warc"))
    got = warc.read_archives(archives).collect()
    columns = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    assert len(got) == len(rows)
    assert {(*[r[c] for c in columns], bytes(r.payload)) for r in got} == want
    empty = warc.write_archives(spark.createDataFrame([], SCHEMA), run_dir(spark, "test-warc"))
    assert warc.read_archives(empty).count() == 0


def record(**change):
    row = {"page_id": 1, "url": "http://a.example/", "html": "hello", "bytes": 5, "refers_to": None}
    return warc._record(row | {"digest": hashlib.sha256(b"hello").hexdigest()} | change, "2020-01-01T00:00:00Z")


def test_damaged_records_are_errors(tmp_path):
    assert warc.parse_record(record())[2] == b"hello"
    for bad in (record()[:-1], record(bytes=6), record(digest="0"), record().replace(b"WARC-Date", b"Date"), b"x"):
        with pytest.raises(ValueError):
            warc.parse_record(bad)
    frame = zstandard.ZstdCompressor().compress(record())
    raw = b"".join(f"sample {i} of made-up text ".encode() * 3 for i in range(300))
    trained = zstandard.train_dictionary(1024, [raw[i : i + 90] for i in range(0, len(raw), 90)])
    packed = zstandard.ZstdCompressor().compress(trained.as_bytes())
    head = warc.DICTIONARY_FRAME + len(packed).to_bytes(4, "little") + packed
    with_dictionary = head + zstandard.ZstdCompressor(dict_data=trained).compress(record())
    for name, content, count in (("plain", frame * 3, 3), ("dictionary", with_dictionary, 1)):
        path = tmp_path / name
        path.write_bytes(content)
        assert list(warc.read_frames(str(path))) == [record()] * count
        path.write_bytes(content[:-3])
        with pytest.raises(ValueError, match="ends within"):
            list(warc.read_frames(str(path)))
