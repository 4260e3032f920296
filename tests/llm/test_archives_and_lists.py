from datetime import datetime, timedelta

import pytest

from syncledger.llm import url_lists
from syncledger.llm import web_archives as warc
from syncledger.session import new_work_dir

PAGES = "page_id long, url string, html string, digest string, copy int"


def test_archives_give_back_every_page(spark):
    # Made-up pages: blank lines inside, a forged record, long enough for segments, and repeats.
    html = {1: "<p>a</p>", 2: "x\r\n\r\n\r\n\r\ny\r\n\r\n", 3: "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", 4: "é\r\n" * 70_000, 5: None, 6: "", 7: "<p>a</p>", 0: "<p>a</p>", 8: "é\r\n" * 70_000}
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://h/{i}\r\nX: y", t, "z", 9) for i, t in html.items()] + [(None, "u", "", "z", 9), (7, "u", "<p>a</p>", "z", 9)], PAGES)
    folder = new_work_dir(spark, "test-archives")
    warc.write_archives(pages, folder)
    captures = warc.read_captures(spark, folder)
    rows = captures.collect()
    assert len(rows) == len(html) + 2
    page = lambda record_id: record_id.split(":")[2]
    payloads = {page(r.record_id): bytes(r.payload) for r in rows if r.record_type == "response"}
    assert payloads == {str(i): (html[i] or "").encode() for i in (0, 2, 3, 4, 5)}
    refers = sorted((page(r.record_id), page(r.refers_to)) for r in rows if r.record_type == "revisit")
    assert refers == [("", "5"), ("1", "0"), ("6", "5"), ("7", "0"), ("7", "0"), ("8", "4")]
    sizes = {page(r.record_id): r.payload_bytes for r in warc.payload_sizes(captures).collect()}
    assert sizes["8"] == sizes["4"] == len(html[4].encode()) and sizes["1"] == 8 and sizes[""] == 0


def test_blocks_may_end_in_line_ends(spark):
    blocks = [b"a\r\n", b"\r\n", b"", b"b\r\n\r\n", b"\r\n" * 3, b"c\r", b"d\n", b"\r\n\r", b"e", b"f\r\n"]
    for some in (blocks, blocks[:-1]):
        data = b"".join(b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(b), b) for b in some)
        pieces = data.split(warc.END)
        assert [r[-1] for r in warc.parse_records(("f", p) for p in (pieces if pieces[-1] else pieces[:-1]))] == some
    # The first segment of this page ends with the line end of a chunk.
    html = {1: "a" * 65_385, 2: "b\r\n" * 50_000}
    folder = new_work_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame([(i, "u", t, "z", 9) for i, t in html.items()], PAGES), folder)
    assert any(bytes(r.block).endswith(b"\r\n") for r in warc.read_records(spark, folder).filter("segment_number = 1").collect())
    assert sorted(bytes(r.payload).decode() for r in warc.read_captures(spark, folder).collect()) == sorted(html.values())


def test_no_pages_and_missing_segments(spark):
    folder = new_work_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame([], PAGES), folder)
    assert warc.read_captures(spark, folder).count() == 0
    records = spark.createDataFrame([("a", "response", None, None, None, None, 1, None, b"12"), ("c", "continuation", None, None, None, "a", 3, 6, b"56")], warc.RECORD_FIELDS)
    with pytest.raises(Exception, match="segments are missing"):
        warc.joined_segments(records).collect()


def test_chunked_framing():
    for payload in (b"", b"a", b"0\r\n\r\n" * 5000):
        assert warc.from_chunks(warc.to_chunks(payload)) == payload
    assert warc.from_chunks(b"3;name=value\r\nabc\r\n0\r\nTrailer: x\r\n\r\n") == b"abc"
    for cut_off in (b"5\r\nab", b"2\r\nabc\r\n0\r\n\r\n", b"2\r\nab\r\n"):
        with pytest.raises(ValueError):
            warc.from_chunks(cut_off)


def test_captures_meet_the_entries_of_their_time(spark):
    start = datetime(2024, 1, 1)
    entries = [("bad.example", "block", 10), ("bad.example", "remove", 70), ("bad.example", "block", 200), ("www.bad.example/ok/", "allow", 20),
               ("bad.example", "allow", 200), ("example", "remove", 0), (None, "block", 0)]
    entries = [(p, a, start + timedelta(d)) for p, a, d in entries]
    urls = ["http://bad.example/", "https://u@WWW.bad.example:80/ok/x?y#z", "http://www.bad.example/okay", "http://notbad.example/", "no url", None]
    captures = [(u, start + timedelta(d), "x") for u in urls for d in (0, 10, 30, 69, 70, 150, 200, 400)] + [(urls[0], None, "x")] * 2

    def blocked(url, at):
        if at is None or url not in urls[:3]:
            return False
        day = (at - start).days
        if url == urls[1] and day >= 20:
            return False
        return 10 <= day < 70 or day >= 200

    judged = url_lists.judge_captures(spark.createDataFrame(captures, "url string, fetched_at timestamp_ntz, pattern string"),
                                      spark.createDataFrame(entries, "pattern string, action string, listed_at timestamp_ntz"))
    rows = judged.collect()
    assert len(rows) == len(captures)
    assert all(r.blocked == blocked(r.row.url, r.row.fetched_at) for r in rows)


def test_paths_of_entries_keep_their_case(spark):
    start = datetime(2024, 1, 1)
    urls = {"http://Bad.example/Private/x": True, "http://bad.example/private/x": False, "http://bad.example/": False, "http://all.example/A": True}
    entries = spark.createDataFrame([("BAD.example/Private/", "block", start), ("All.Example", "block", start)], "pattern string, action string, listed_at timestamp_ntz")
    captures = spark.createDataFrame([(u, start) for u in urls], "url string, fetched_at timestamp_ntz")
    assert {r.row.url: r.blocked for r in url_lists.judge_captures(captures, entries).collect()} == urls


def test_far_fetch_times_and_top_domains(spark):
    """A capture centuries after the others meets the entries in force then, and a listed top-level domain covers its hosts."""
    times = {"http://a.example/": datetime(2024, 1, 5), "http://b.example/": datetime(9999, 12, 31), "http://a.test/": datetime(2024, 1, 5), "http://c.test/": datetime(1, 1, 1)}
    captures = spark.createDataFrame(list(times.items()), "url string, fetched_at timestamp_ntz")
    entries = spark.createDataFrame([("example", "block", datetime(2024, 1, 1)), ("c.test", "block", datetime(2024, 1, 1))], "pattern string, action string, listed_at timestamp_ntz")
    blocked = {r.row.url: r.blocked for r in url_lists.judge_captures(captures, entries).collect()}
    assert blocked == {"http://a.example/": True, "http://b.example/": True, "http://a.test/": False, "http://c.test/": False}
    assert url_lists.judge_captures(captures.limit(0), entries).count() == 0
