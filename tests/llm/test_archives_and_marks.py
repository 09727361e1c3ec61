"""Archives of other origin, and words with marks, on small made-up rows."""

import os
import zlib

from tokenizers import Tokenizer

import pyarrow as pa
from kestrel.llm import tokens, warc


def test_every_letter_before_a_mark_equals_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, tokenizer = tokens.TextEncoder(path), Tokenizer.from_file(path)
    texts = [f"ab{chr(c)}{mark} {chr(c)}{mark}" for c in range(0x41, 0x250) for mark in ".,"] + ["TARİHİ, BELLİ."]
    ids, bounds = own.encode(pa.array(texts))
    for k, text in enumerate(texts):
        assert ids[bounds[k] : bounds[k + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_archives_of_other_origin_keep_their_records(spark, tmp_path):
    page = b"<p>made-up page</p>"
    made = [("warcinfo", [("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-Date", "2020-01-01T00:00:00Z"), ("Content-Type", "application/warc-fields")], b"software: other\r\n"),
            ("response", [("WARC-Record-ID", "<urn:uuid:2>"), ("WARC-IP-Address", "192.0.2.1"), ("WARC-Concurrent-To", "<a>"), ("WARC-Concurrent-To", "<b>"),
                          ("Content-Type", "application/http; msgtype=response")], warc.HTTP + page),
            ("resource", [("Content-Type", "text/plain")], b"plain\r\n\r\ntext")]
    source = tmp_path / "other.warc.gz"
    source.write_bytes(zlib.compress(b"".join(warc.record(*r) for r in made), wbits=warc.GZIP))
    archives = spark.createDataFrame([(source.as_uri(), None)], "file string, revisits array<struct<place: long, refers_to: long>>")
    new = [r.file for r in warc.normalise(archives, (tmp_path / "new").as_uri()).collect()]
    for (kind, headers, block), (found, same) in zip(made, warc.records(warc.inflated(new[0])), strict=True):
        assert same == block and dict(found)["WARC-Type"] == kind and set(headers) <= set(found)
    read = warc.read_archives(spark.createDataFrame([(f,) for f in new], "file string")).collect()
    assert [(r.page_id, r.record_type, r.payload_bytes) for r in read] == [(None, "warcinfo", 17), (None, "response", len(page)), (None, "resource", 13)]


def test_records_have_the_mandatory_headers(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.example/x", "same"), (2, None, "same"), (3, "http://b.example/ y", None)], "page_id long, url string, html string")
    written = warc.write_archives(pages.coalesce(1), tmp_path.as_uri()).collect()
    rows = [(written[0].file, [(r.place, 1) for r in written if r.page_id == 2])]
    new = warc.normalise(spark.createDataFrame(rows, "file string, revisits array<struct<place: long, refers_to: long>>"), tmp_path.as_uri()).collect()
    found = [warc.lookup(headers) for headers, _ in warc.records(warc.inflated(new[0].file))]
    assert all({"warc-record-id", "warc-date", "warc-type", "content-length", "warc-target-uri"} <= set(f) for f in found)
    assert len({f["warc-record-id"] for f in found}) == 3
    assert found[1]["warc-type"] == "revisit" and found[1]["warc-refers-to"] == found[0]["warc-record-id"]
