import hashlib
import io
import re

import zstandard
from pyarrow.fs import FileSystem

from carelens.llm import warc
from carelens.session import scratch_dir


def test_round_trip_and_random_access(spark, frame, monkeypatch):
    big, other = "<p>é</p>" * 400, "x" * 1000
    pages = [(1, "http://a/ 1%", big), (7, "http://b", big), (3, None, big), (4, "u", other), (5, "u", "x" * 999), (6, "u", "x" * 999),
             (8, "u", None), (9, "u", ""), (None, "n", other), (10, "u", "long \r\n\r\n" * 200_000), (7, "http://b", big)]
    df = frame([(*p, "clash") for p in pages], "page_id long, url string, html string, digest string")
    index = warc.write_archives(df, scratch_dir(spark, "warc-test"))
    got = warc.read_archives(index).collect()
    assert len(got) == len(pages)
    htmls = {p[0]: p[2] or "" for p in pages}
    urls = {p[0]: p[1] or "" for p in pages}
    for r in got:
        payload = htmls[r.page_id].encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        want = {1: 7, 3: 7, None: 4}.get(r.page_id)
        assert (r.record_type, r.refers_to, r.url) == ("revisit" if want else "response", want, urls[r.page_id])
        assert r.payload == (None if want else payload)
    for entry in index.collect():
        assert warc.read_record(entry.file, entry.frame, entry.offset, entry.length)[0] == entry.page_id
    fs, path = FileSystem.from_uri(index.first().file)
    with fs.open_input_stream(path, compression=None) as f:  # any Zstandard reader can read a bundle from front to end
        text = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(f.read()), read_across_frames=True).read()
    assert re.match(rb"WARC/1.1\r\nWARC-Type: re", text)


def test_empty_table(spark, frame):
    index = warc.write_archives(frame([], "page_id long, url string, html string"), scratch_dir(spark, "warc-empty"))
    assert index.count() == 0 and warc.read_archives(index).count() == 0
