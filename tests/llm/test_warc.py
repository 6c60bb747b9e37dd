import hashlib

import pyarrow as pa
from chartlake.llm import warc


def test_any_split_owns_the_records_that_start_in_it():
    # Made-up payloads; one holds the magic number itself.
    payloads = [b"a" * n + warc.MAGIC + bytes(range(256)) * (n % 5) for n in range(0, 400, 7)]
    data = b"".join(warc._member(warc._record([("WARC-Type", "response")], p)) for p in payloads)
    source = pa.BufferReader(data)
    whole = list(warc.members(source, 0, len(data)))
    assert [warc.parse_record(x)[1] for _, x in whole] == payloads
    for size in (1, 50, 333, 4096):
        parts = [m for start in range(0, len(data), size) for m in warc.members(source, start, start + size)]
        assert parts == whole


def test_archives_give_back_every_page(spark, tmp_path):
    big, other = "é" * 600, "b" * 1000
    pages = [(1, "u1", big), (5, None, big), (3, "u3\r\nX: y", big), (2, "u", "small"), (4, "u", "small"), (6, "u", None), (7, "u", other), (None, "u", other)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    archives = warc.write_archives(df.repartition(3), f"{tmp_path}/out")
    for split in (200, 1 << 26):
        got = {(r.record_id, r.warc_type, r.payload_bytes, r.payload_digest, r.refers_to) for r in warc.read_archives(spark, archives, split).collect()}
        refers = {1: 5, 3: 5}
        assert got == {
            (f"urn:page:{'' if i is None else i}", "revisit" if i in refers else "response", len((h or "").encode()),
             hashlib.sha1((h or "").encode()).hexdigest(), f"urn:page:{refers[i]}" if i in refers else None)
            for i, _, h in pages
        }
    assert warc.read_archives(spark, warc.write_archives(df.limit(0), f"{tmp_path}/none")).count() == 0
