"""Inputs that operators must get through: broken pages, keys of letters, archives of other writers, short texts."""

from __future__ import annotations

import gzip
import random
import string
import time

import pytest
from pyspark.sql import functions as F

from shoplens.llm import extraction, quality, secret_scan, warc, winnowing

MEGABYTE = {
    "open tags": "<a" * 500_000,
    "stray brackets": "< " * 500_000,
    "open quotes": '<a "' * 250_000,
    "brackets in quotes": '<b ">"' * 160_000,
    "open attributes": '<p class="x' * 90_000,
    "deep": "<div>x" * 160_000,
    "stray ends": "<div>" * 100_000 + "</x>" * 120_000,
    "many blocks": "<p>a" * 250_000,
}


@pytest.mark.parametrize("name", MEGABYTE)
def test_broken_pages_take_seconds(name):
    begin = time.process_time()
    extraction.main_text(MEGABYTE[name])
    assert time.process_time() - begin < 30


def test_tags_without_an_end_are_text():
    assert extraction.main_text("<p>one < two <b three") == "one < two <b three"
    assert extraction.main_text('<p title="a > b">one</p><p>two</p>') == "one two"


def test_pages_as_a_table(spark):
    rows = [(1, None, "x"), (2, "<p>text of a page</p>", "x"), (2, "<p>text of a page</p>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, main_text string")
    assert sorted(r.main_text for r in extraction.extract(pages).collect()) == ["", "text of a page", "text of a page"]
    assert extraction.extract(pages.limit(0)).count() == 0


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters])
def test_random_keys_of_letters_are_secrets(letters):
    """Keys drawn for this test."""
    draw, encoding = random.Random(3), secret_scan.vocabulary(secret_scan.default_ranks())
    keys = ["".join(draw.choices(letters, k=24)) for _ in range(200)]
    found = sum(bool(secret_scan.find_spans(f"see {key} there", encoding, 1.9)) for key in keys)
    assert found > 180
    for name in ("internationalization", "the-quick-brown-fox-jumps", "MAXIMUM_RETRY_COUNT_REACHED", "counterrevolutionaries"):
        assert not secret_scan.find_spans(name, encoding, 1.9)


def test_archive_of_another_writer(spark, tmp_path):
    page = b"<p>hello</p>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: 12\r\n\r\n" + page
    found = [
        ("warcinfo", "<urn:uuid:1>", b"software: made up for this test\r\n", {}),
        ("request", "<urn:uuid:2>", b"GET / HTTP/1.1\r\n\r\n", {}),
        ("response", "<urn:uuid:3>", http, {"WARC-Target-URI": "http://example.org/"}),
        ("resource", "<urn:uuid:4>", page, {"WARC-Payload-Digest": f"sha1:{warc.payload_digest(page)}"}),
        ("revisit", "<urn:uuid:5>", b"", {"WARC-Refers-To": "<urn:uuid:3>"}),
    ]
    path = f"{tmp_path}/other.warc.gz"
    with open(path, "wb") as out:
        for kind, name, block, more in found:
            out.write(warc.record({"WARC-Type": kind, "WARC-Record-ID": name, **more}, block))
    assert gzip.open(path).read(5) == b"WARC/"
    rows = {r.record: r for r in warc.read_pages(spark.createDataFrame([(path,)], "path string")).collect()}
    assert set(rows) == {"<urn:uuid:3>", "<urn:uuid:4>", "<urn:uuid:5>"}
    assert bytes(rows["<urn:uuid:3>"].payload) == bytes(rows["<urn:uuid:4>"].payload) == page
    assert rows["<urn:uuid:5>"].payload is None and {r.page_id for r in rows.values()} == {None}


def test_short_texts_resemble_their_edited_form():
    draw = random.Random(2)
    for size in range(60, 130, 5):
        text = "".join(draw.choices(string.ascii_lowercase + "  ", k=size))
        edited = text[: size - size // 3] + "".join(draw.choices(string.ascii_lowercase, k=size // 3))
        assert set(winnowing.winnow(text)[0].tolist()) & set(winnowing.winnow(edited)[0].tolist())


def test_stop_words_in_any_case_and_next_to_marks(spark):
    docs = spark.createDataFrame([("The, (and) «la» river. Of! theory",), ("река течёт в море",)], "text string")
    assert [r.n_stop_words for r in quality.judged(docs).collect()] == [4, 0]
    counted = quality.judged(docs, stop_words=["в"]).agg(F.sum("n_stop_words")).first()[0]
    assert counted == 1
