"""Archives read back exactly, also by a plain Zstandard reader."""

from __future__ import annotations

import glob
import random

import zstandard

from tierline.llm.warc_archive import payload_digest, read_archive, write_archive


def archive(spark, tmp_path, rows, **options):
    path = str(tmp_path / "archive")
    df = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3)
    write_archive(df, path, **options)
    return path


def test_round_trip(spark, tmp_path):
    rng = random.Random(9)
    texts = ["", None, "P*M\x18\0\0\0\0", "WARC/1.1\r\n\r\n", "é" * 90_000]
    texts += ["<html>" + " ".join(rng.choice(["<p>", "word", "the"]) for _ in range(200)) for _ in range(80)]
    rows = [(i, f"http://a/{i} b\n", t, "x") for i, t in enumerate(texts + texts[:20])] + [(3, None, texts[3], "x")]
    got = read_archive(spark, path := archive(spark, tmp_path, rows)).collect()
    payloads = {}
    for i, _, t, _ in rows:
        payloads.setdefault((t or "").encode(), i)
    expected = []
    for i, _, t, _ in rows:
        data = (t or "").encode()
        first = payloads[data]
        kind = ("response", None, data) if first == i else ("revisit", first, None)
        expected.append((i, payload_digest(data), len(data), *kind))
    seen = [(r.page_id, r.payload_digest, r.payload_bytes, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in got]
    key = lambda r: (r[0], r[1])
    clean = lambda rs: [(*r[:5], r[5] or None) for r in sorted(rs, key=key)]
    assert clean(seen) == clean(expected)
    files = [open(f, "rb").read() for f in glob.glob(path + "/part-*")]
    assert all(f[:4] == b"\x5d\x2a\x4d\x18" for f in files if f)
    size = int.from_bytes(files[0][4:8], "little")
    plain = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(files[0][8 : 8 + size]))
    assert plain.stream_reader(files[0], read_across_frames=True).read().startswith(b"WARC/1.1\r\n")


def test_small_payloads_and_empty_table(spark, tmp_path):
    rows = [(1, "u", "ab", ""), (2, "u", "ab", ""), (None, "u", "a longer text", ""), (4, "u", "a longer text", "")]
    got = read_archive(spark, archive(spark, tmp_path, rows, min_payload=3)).collect()
    assert sorted((r.page_id or 0, r.refers_to) for r in got) == [(0, 4), (1, None), (2, None), (4, None)]
    assert read_archive(spark, archive(spark, tmp_path / "none", [])).collect() == []


def test_archive_is_readable_where_files_are_limited_by_records(spark, tmp_path):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 2)
    try:
        path = archive(spark, tmp_path, [(i, None, f"page {i}", None) for i in range(20)])
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert sorted(r.page_id for r in read_archive(spark, path).collect()) == list(range(20))
