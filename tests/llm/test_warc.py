"""WARC archives: round trips, revisits, and what a damaged archive still gives. All pages are made up for the test."""

from __future__ import annotations

import glob
import hashlib
import random

import pytest

from quarry.llm import warc

LONG = "<p>" + "same page " * 20


def pages():
    rng = random.Random(5)
    html = [None, "", "short", "short", LONG, LONG, LONG + "é\r\n\r\nWARC/1.1\r\n", "\x1f\x8b\x08" * 50, "x" * 3_000_000]
    html += ["".join(rng.choices("abc <>\r\né", k=rng.randrange(400))) for _ in range(60)]
    return [(100 - i, None if i == 1 else f"http://h/{i} a\n", h, "extra") for i, h in enumerate(html)]


@pytest.fixture
def frame(spark):
    return spark.createDataFrame(pages(), "page_id long, url string, html string, digest string")


def expected(rows):
    """One tuple per page by plain Python."""
    first = {}
    for key, _, html, _ in rows:
        data = (html or "").encode()
        if len(data) >= 100 and key is not None:
            first[data] = min(first.get(data, key), key)
    out = []
    for key, _, html, _ in rows:
        data = (html or "").encode()
        other = first.get(data, key) if key is not None else key
        out.append((key, len(data), hashlib.sha256(data).hexdigest(), "response" if other == key else "revisit",
                    None if other == key else other))
    return sorted(out, key=str)


@pytest.mark.parametrize("compress", [True, False])
def test_pages_survive_the_round_trip(spark, frame, tmp_path, compress):
    warc.write_archives(frame, f"{tmp_path}/a", compress=compress)
    found = warc.read_archives(spark, f"{tmp_path}/a")
    assert sorted(map(tuple, warc.page_records(found).collect()), key=str) == expected(pages())
    assert found.where("problem is not null").count() == 0
    urls = {r[0] for r in found.selectExpr("headers['warc-target-uri']").collect()}
    assert None in urls and "http://h/0%20a%0A" in urls


def test_odd_rows(spark, tmp_path):
    rows = [(None, "u", LONG, ""), (None, "u", LONG, ""), (3, "u", LONG, ""), (3, "u", LONG, ""), (4, None, LONG, "")]
    schema = "page_id long, url string, html string, refers_to string"
    warc.write_archives(spark.createDataFrame(rows, schema), f"{tmp_path}/a")
    found = warc.page_records(warc.read_archives(spark, f"{tmp_path}/a"))
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)
    warc.write_archives(spark.createDataFrame([], schema), f"{tmp_path}/b")
    assert warc.read_archives(spark, f"{tmp_path}/b").count() == 0


@pytest.mark.parametrize("compress", [True, False])
def test_damaged_archives_give_all_other_records_and_the_gaps(spark, tmp_path, compress):
    ends, parts = [0], []
    for i in range(40):
        data = warc.record(str(i), "http://h/", f"page {i} ".encode() * 50, "00", None, "2024-01-01T00:00:00Z") + b"\r\n\r\n"
        parts.append(warc.member(data) if compress else data)
        ends.append(ends[-1] + len(parts[-1]))
    whole = bytearray(b"".join(parts))
    for i in (3, 4, 20):  # bytes changed on purpose: inside two neighbouring records and another one
        at = ends[i] + len(parts[i]) - 30
        whole[at:at + 4] = bytes(b ^ 255 for b in whole[at:at + 4])
    at = ends[30]
    whole[at:at + 12] = b"\0" * 12  # the start of a record overwritten
    whole = whole[:ends[39] + 40]  # the last record cut off
    (tmp_path / "x.warc.gz").write_bytes(whole)
    (tmp_path / "y.other").write_bytes(b"not read")
    found = warc.read_archives(spark, str(tmp_path), ".warc.gz").collect()
    sound = [r for r in found if r.problem is None]
    lost = {3, 4, 20, 30, 39}
    assert [r.headers["warc-record-id"] for r in sound] == [f"<urn:page:{i}>" for i in range(40) if i not in lost]
    assert all(bytes(r.payload) == f"page {i} ".encode() * 50 for i, r in zip(sorted(set(range(40)) - lost), sound))
    gaps = [(r.start, r.start + r.length) for r in found if r.problem]
    assert gaps == [(ends[3], ends[5]), (ends[20], ends[21]), (ends[30], ends[31]), (ends[39], len(whole))]


def test_a_wrong_length_costs_one_record(spark, tmp_path):
    parts = [warc.record(str(i), None, b"text " * 30, "00", None, "2024-01-01T00:00:00Z") + b"\r\n\r\n" for i in range(5)]
    broken = parts[1].replace(b"\r\nContent-Length: ", b"\r\nContent-Length: 9", 1)
    (tmp_path / "x.warc").write_bytes(b"junk" + parts[0] + broken + b"".join(parts[2:]))
    found = warc.read_archives(spark, str(tmp_path), ".warc").collect()
    assert [r.headers["warc-record-id"][-2] for r in found if not r.problem] == ["0", "2", "3", "4"]
    assert [(r.start, r.length) for r in found if r.problem] == [(0, 4), (4 + len(parts[0]), len(broken))]


def test_files_are_kept_apart(spark, frame, tmp_path):
    warc.write_archives(frame.repartition(7), f"{tmp_path}/a")
    found = warc.read_archives(spark, f"{tmp_path}/a")
    assert found.select("file").distinct().count() == len(glob.glob(f"{tmp_path}/a/part-*"))
    assert found.count() == len(pages())
