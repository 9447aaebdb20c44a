"""Archives converted and read back. All captures are made up for the tests, some of them damaged on purpose."""

import pytest
from pyspark.sql import functions as F

from trafficlens.llm.archives import ArchiveFile, arc_records, convert_arc, digest_of, read_arc, read_warc

V1 = b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Note: a:b\r\n\r\n"


def arc(version, records):
    about, middle = (V1, b"") if version == 1 else (V2, b" 200 - - 0 a.arc")
    out = b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain%s %d\n%s\n" % (middle, len(about), about)
    for uri, date, block in records:
        out += b"%s 192.0.2.7 %s text/html%s %d\n%s\n" % (uri, date, middle, len(block), block)
    return out


def write(spark, folder, files):
    """Each file's bytes, less the line feed that Spark adds, as one compressed file."""
    rows = spark.createDataFrame([(bytearray(f.removesuffix(b"\n")),) for f in files], "value binary").repartition(len(files))
    rows.select(F.col("value").cast("string")).write.option("lineSep", "\n").option("compression", "gzip").text(folder)


def test_both_versions_become_warc(spark, tmp_path):
    odd = b"\xff\x00WARC/1.0\r\n\r\n\r\nhttp://x 1 2 3 4\n\n"
    first = arc(1, [(b"http://a.example/1", b"20010101000000", HEAD + b"same"), (b"http://a.example/with space", b"2001", HEAD + odd),
                    (b"http://a.example/3", b"20010101000003", HEAD), (b"dns:a.example", b"20010101000000", b"192.0.2.7")])
    second = arc(2, [(b"http://b.example/4", b"20010101000004", HEAD + b"same"), (b"http://b.example/5", b"20010101000005", b"no head"),
                     (b"http://b.example/6", b"20010101000006", HEAD + b"same"), (b"http://b.example/7", b"20010101000007", HEAD)])
    write(spark, f"{tmp_path}/arc", [first, second])
    convert_arc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc", least_bytes=1)
    found = {r.uri: r for r in read_warc(spark, f"{tmp_path}/warc").where("type != 'warcinfo'").collect()}
    expected = {"http://a.example/1": ("response", b"same", None), "http://a.example/with space": ("response", odd, None),
                "http://a.example/3": ("response", b"", None), "dns:a.example": ("resource", b"192.0.2.7", None),
                "http://b.example/4": ("revisit", None, "http://a.example/1"), "http://b.example/5": ("resource", b"no head", None),
                "http://b.example/6": ("revisit", None, "http://a.example/1"), "http://b.example/7": ("response", b"", None)}
    assert {u: (r.type, r.payload, r.refers_to_uri) for u, r in found.items()} == expected
    assert all(r.sound for r in found.values() if r.type != "revisit")
    assert found["http://b.example/4"].digest == digest_of(b"same") and found["http://b.example/4"].http_headers["x-note"] == "a:b"
    assert found["http://b.example/4"].refers_to == found["http://a.example/1"].id
    assert found["http://a.example/with space"].date == "2001-01-01T00:00:00Z"
    assert read_warc(spark, f"{tmp_path}/warc").where("type = 'warcinfo'").count() == 2


def test_order_decides_which_copy_keeps_the_payload(spark, tmp_path):
    captures = [(b"http://a.example/%d" % k, b"20010101000000", HEAD + b"copy") for k in range(300)]
    write(spark, f"{tmp_path}/arc", [arc(1, captures[:200]), arc(2, captures[200:])])
    number = F.regexp_extract("uri", "([0-9]+)$", 1).cast("long")
    convert_arc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc", order=-number)
    kept = read_warc(spark, f"{tmp_path}/warc").where("type = 'response'").collect()
    assert [r.uri for r in kept] == ["http://a.example/299"]
    assert read_warc(spark, f"{tmp_path}/warc").where("refers_to_uri = 'http://a.example/299'").count() == 299


def test_damaged_and_empty_archives(spark, tmp_path):
    whole = arc(1, [(b"http://a.example/1", b"bad date", b"x" * 50)])
    damaged = whole.replace(b"\nhttp", b"\nnot a header line\n\nhttp")[:-20]
    records = list(arc_records(ArchiveFile(iter(damaged.split(b"\n"))), "a"))
    assert [(r["type"], r["truncated"]) for r in records] == [("warcinfo", False), ("resource", True)]
    assert records[1]["date"] == "1970-01-01T00:00:00Z"
    write(spark, f"{tmp_path}/arc", [b""])
    convert_arc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc")
    assert read_warc(spark, f"{tmp_path}/warc").count() == read_arc(spark, f"{tmp_path}/arc").count() == 0


def test_archives_that_spark_splits_are_refused(spark, tmp_path):
    spark.createDataFrame([("x" * 1000,)] * 50, "value string").coalesce(1).write.text(f"{tmp_path}/arc")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        with pytest.raises(Exception, match="compress it with gzip"):
            read_arc(spark, f"{tmp_path}/arc").count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
