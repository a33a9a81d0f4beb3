"""Fields of written records, and archives with damaged segments."""

import gzip
import hashlib
import io

import pytest

from paymart.llm import warc

PAGE = ("<p>" + "long page é " * 4000).encode()


def test_records_carry_the_standard_fields():
    digest = hashlib.sha1(PAGE).hexdigest()
    first, *rest = [f for part in warc.page_records(2, "http://a/2", PAGE, digest, None, None) for f, _ in warc.read_records(io.BytesIO(part))]
    assert first["content-type"] == "application/http;msgtype=response" and first["warc-segment-number"] == "1"
    assert {f["warc-segment-origin-id"] for f in rest} == {first["warc-record-id"]} and "warc-segment-total-length" in rest[-1]
    (revisit, block), = warc.read_records(io.BytesIO(b"".join(warc.page_records(1, "http://a/1", PAGE, digest, 2, "http://a/2"))))
    assert revisit["warc-profile"].endswith("identical-payload-digest") and block == b""
    assert (revisit["warc-refers-to-target-uri"], revisit["warc-refers-to-date"]) == ("http://a/2", first["warc-date"])


@pytest.mark.parametrize("damage", ["none", "missing segment", "missing end", "wrong length"])
def test_damaged_segments_fail(spark, tmp_path, damage):
    parts = list(warc.page_records(7, "u", PAGE, hashlib.sha1(PAGE).hexdigest(), None, None))
    assert len(parts) > 3
    if damage == "missing segment":
        del parts[1]
    elif damage == "missing end":
        del parts[-1]
    elif damage == "wrong length":
        parts[-1] = parts[-1].replace(b"Total-Length: ", b"Total-Length: 1")
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, reversed(parts))))
    archives = spark.createDataFrame([(f"{tmp_path}/a.warc.gz",)], "path string")
    found = warc.read_archives(archives, f"file://{tmp_path}")
    if damage == "none":
        assert [(r.page_id, r.payload) for r in found.collect()] == [(7, PAGE)]
    else:
        with pytest.raises(Exception, match="segments are not the whole record"):
            found.collect()


def test_repeated_pages_and_an_empty_table(spark, tmp_path):
    html = PAGE.decode()
    schema = "page_id long, url string, html string"
    for rows, folder in (([(1, "u", html)] * 2 + [(2, None, html)] * 2 + [(None, "u", html)], "some"), ([], "none")):
        place = f"file://{tmp_path}/{folder}"
        found = warc.read_archives(warc.write_archives(spark.createDataFrame(rows, schema), place), place).collect()
        assert sorted((str(r.page_id), r.record_type) for r in found) == sorted((str(i), "revisit" if i == 1 else "response") for i, _, _ in rows)
