"""Archives give back what was written, and damage is noticed."""

import pytest

from tabulon.llm.warc import archive, digest, frames, parsed, read_archives, record, write_archives

ROWS = [(i, f"http://a.example/{i}", f"<p>page {i % 40}</p>" * 30) for i in range(120)]
ROWS += [(500, None, None), (501, "", ""), (502, "http://x.example/a b\r\n", "é\r\n\r\nWARC/1.1"), (503, "u", "long " * 300_000), (504, "u", "<p>page 1</p>" * 30), (504, "u", "<p>page 1</p>" * 30)]


@pytest.mark.parametrize("least", [0, 1])
def test_round_trip(spark, scratch, least):
    pages = spark.createDataFrame([(*r, "x") for r in ROWS], "page_id long, url string, html string, kind string").repartition(4)
    got = read_archives(write_archives(pages, scratch, least_bytes=least), scratch).collect()
    first = {}
    for i, _, html in ROWS:
        first[html or ""] = min(first.get(html or "", i), i)
    expected = []
    for i, _, html in ROWS:
        text = html or ""
        again = first[text] != i and len(text) >= least
        expected.append((str(i), "revisit" if again else "response", str(first[text]) if again else None, len(text.encode()), digest(text.encode()), None if again else text.encode()))
    assert sorted((tuple(r[c] for c in ("id", "kind", "refers_to", "bytes", "digest", "payload")) for r in got), key=str) == sorted(expected, key=str)


def test_no_pages(spark, scratch):
    assert read_archives(write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch), scratch).collect() == []


def test_damage_is_noticed():
    page = {"id": 1, "url": "u", "payload": b"hello", "kind": "response", "refers_to": None}
    data = record(page, "2024-01-01T00:00:00Z")
    whole = archive([data, data])
    assert list(frames(whole)) == [data, data]
    for broken in (whole[4:], whole[:-3]):
        with pytest.raises(ValueError):
            list(frames(broken))
    for broken in (data[:-1], data.replace(b"hello", b"jello"), data.replace(b"WARC/1.1", b"HTTP/1.1")):
        with pytest.raises(ValueError):
            parsed(broken)
