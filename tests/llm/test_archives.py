from __future__ import annotations

import hashlib
import io
import zipfile

from tessera.llm.archives import mark_revisits, read_archives, stored_members, write_archives
from tessera.session import run_dir


def test_records_come_back_whole_and_copies_as_revisits(spark):
    long_page = "é<p>" * 60
    html = {5: long_page, 3: long_page, 9: long_page, 1: "short", 2: "short", 4: "", 6: None, 7: "\r\n\r\n" * 40, 8: "x" * 10**6}
    rows = [(i, None if i == 4 else f"http://host/{i} a\r\nb", None if h is None else h.encode(), "own") for i, h in html.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload binary, digest string").drop("digest")
    pages = pages.na.fill("").selectExpr("page_id", "url", "coalesce(payload, X'') AS payload")
    packages = write_archives(pages, run_dir(spark, "archives"), package_bytes=200)
    records = {int(r.record_id): r for r in read_archives(packages).collect()}
    assert set(records) == set(html) and packages.count() > 1
    for page, text in html.items():
        raw, record = (text or "").encode(), records[page]
        assert (record.payload_bytes, record.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        if page in (5, 9):
            assert (record.record_type, record.refers_to, record.payload) == ("revisit", "3", None)
        else:
            assert (record.record_type, record.refers_to, bytes(record.payload)) == ("response", None, raw)


def test_no_pages_make_no_records(spark):
    pages = spark.createDataFrame([], "page_id long, url string, payload binary")
    assert mark_revisits(pages).count() == 0
    assert read_archives(write_archives(pages, run_dir(spark, "archives"))).count() == 0


def test_directory_with_64_bit_fields_comments_and_deflated_members():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        package.comment = b"made up" * 50
        with package.open(zipfile.ZipInfo("a"), "w", force_zip64=True) as member:
            member.write(b"stored")
        package.writestr("b", b"deflated", zipfile.ZIP_DEFLATED)
        for i in range(70_000):  # more members than 16 bits can count
            package.writestr(zipfile.ZipInfo(f"m{i}"), b"%d" % i)
    members = stored_members(data, len(data.getvalue()))
    read = lambda name: data.getvalue()[members[name][0] : sum(members[name])]
    assert read("a") == b"stored" and read("m69999") == b"69999" and "b" not in members
