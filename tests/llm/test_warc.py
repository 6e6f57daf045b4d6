"""Derived WARC records. All pages and responses here are made up for the tests, the damaged ones included."""

import base64
import gzip
import hashlib
import json
import random
import tracemalloc
import zlib
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithlex.llm import html_text, warc
from kithlex.llm.cli import main
from kithlex.llm.html_text import parse_page
from kithlex.llm.warc import build_derivatives, read_warc, stream_warc, write_warc
from kithlex.llm.warc_records import Record
from kithlex.sources.paths import literal
from tests.building import read_rows, write_files
from tests.llm.corpus import table, with_conflicting_columns

PAGE = """<!DOCTYPE html><title>Tea &amp; cake</title><meta name=author content="A>B"><script src=s.js>"</p>"</script>
<!-- <p>hidden --><h1>Caf&eacute;</h1><p>One <b>tw</b>o<br>1 < 2 <a HREF='/x?a=1&amp;b=2'>the <i>link</i></a>"""

GZIP_HTML_HEADERS = "Content-Type: text/html\r\nContent-Encoding: gzip"


def derive(raw: bytes) -> list[warc.DerivedRecord]:
    return list(warc.derive_records(raw))


def sha1(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def response(
    body: bytes,
    http: str = "Content-Type: text/html",
    number: int = 1,
    kind: str = "response",
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + body
    head = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{number}>\r\nWARC-Date: 2025-01-02T03:04:05Z\r\n"
        f"WARC-Target-URI: http://example.com/\r\nX-Note: one\r\n two\r\nX-Note: again\r\n"
        f"WARC-Block-Digest: {sha1(block)}\r\nWARC-Payload-Digest: {sha1(body)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return head.encode() + block


def test_derived_records_link_back_and_keep_headers_and_digests():
    rows = derive(response(PAGE.encode()))
    metadata, conversion = (Record.parse(row.record) for row in rows)
    for row, record in zip(rows, (metadata, conversion)):
        assert record.headers.get("WARC-Refers-To") == row.refers_to == "<urn:test:1>"
        assert record.headers.get("WARC-Date") == "2025-01-02T03:04:05Z"
        assert record.headers.get("WARC-Source-Payload-Digest") == sha1(PAGE.encode())
        assert (
            record.headers.get("WARC-Block-Digest") == sha1(record.block)
            and row.problem is None
        )
    assert (
        metadata.headers.get("WARC-Concurrent-To")
        == conversion.headers.get("WARC-Record-ID")
        != rows[0].record_id
    )
    assert conversion.block.decode() == "Tea & cake\nCafé\nOne two\n1 < 2 the link"
    facts = json.loads(metadata.block)
    assert facts["WARC-Headers"][4:6] == [["X-Note", "one two"], ["X-Note", "again"]]
    assert facts["HTTP"] == {
        "Status-Line": "HTTP/1.1 200 OK",
        "Headers": [["Content-Type", "text/html"]],
    }
    assert facts["HTML"] == {
        "Title": "Tea & cake",
        "Metas": [{"name": "author", "content": "A>B"}],
        "Links": [
            {"path": "SCRIPT@/src", "url": "s.js"},
            {"path": "A@/href", "url": "/x?a=1&b=2", "text": "the link"},
        ],
    }


@pytest.mark.parametrize(
    ("http", "body"),
    [
        ("Content-Type: text/plain; charset=ISO-8859-1", b"caf\xe9"),
        ("content-type: TEXT/HTML", b"<meta charset='latin-1'>caf\xe9"),
        ("Content-Type: text/html; charset=base64", "café".encode()),
        ("Content-Type: text/html; charset=latin-1", "café".encode("utf-16")),
        (
            "Content-Type: text/html\r\nContent-Encoding: gzip",
            gzip.compress("café".encode(), mtime=0),
        ),
        (
            "Content-Type: text/html\r\nTransfer-Encoding: chunked",
            b"4\r\ncaf\xc3\r\n1\r\n\xa9\r\n0\r\n\r\n",
        ),
        ("Content-Type: text/html\r\nTransfer-Encoding: chunked", "café\n".encode()),
    ],
)
def test_payloads_are_decoded(http, body):
    assert Record.parse(derive(response(body, http))[1].record).block.decode() == "café"


@pytest.mark.parametrize(
    ("coding", "window"), [("gzip", 31), ("deflate", 15), ("deflate", -15)]
)
def test_a_huge_compressed_page_is_converted_to_its_end(coding, window):
    filler = b"<p>line<!--" + b"x" * (1 << 20) + b"-->"
    page = b"<title>Long</title>" + filler * 129 + b"<p><a href=/end>last</a>"
    rows = derive(
        response(
            zlib.compress(page, 1, window),
            f"Content-Type: text/html\r\nContent-Encoding: {coding}",
        )
    )
    assert [(row.warc_type, row.problem) for row in rows] == [
        ("metadata", None),
        ("conversion", None),
    ]
    metadata, conversion = (Record.parse(row.record).block for row in rows)
    links = [{"path": "A@/href", "url": "/end", "text": "last"}]
    assert json.loads(metadata)["HTML"] == {
        "Title": "Long",
        "Metas": [],
        "Links": links,
    }
    assert conversion == b"Long\n" + b"line\n" * 129 + b"last"


@pytest.mark.parametrize("charset", ["utf-8", "utf-16", "shift_jis"])
@pytest.mark.parametrize("media_type", ["text/html", "text/plain"])
def test_records_do_not_depend_on_where_a_payload_is_cut(
    monkeypatch, media_type, charset
):
    body = gzip.compress(
        (f"{PAGE}日本語<img alt='> <p>' src=i.png>" * 20).encode(charset)
    )
    raw = response(
        body, f"Content-Type: {media_type}; charset={charset}\r\nContent-Encoding: gzip"
    )
    whole = derive(raw)
    assert Record.parse(whole[1].record).block.decode().count("日本語") == 20
    for size in (1, 7, 100):
        monkeypatch.setattr("kithlex.llm.warc_records._PIECE_BYTES", size)
        assert derive(raw) == whole


@pytest.mark.parametrize(
    ("raw", "kinds", "problem"),
    [
        (response(b"x", kind="request"), [], None),
        (response(b"\x89PNG", "Content-Type: image/png"), ["metadata"], None),
        (response(b""), ["metadata", "conversion"], None),
        (response(b"abc")[:-1], [None], "the block is cut off"),
        (b"\xff\xfe", [None], "no WARC headers"),
        (
            b"WARC/1.0\r\nContent-Length: many\r\n\r\n",
            [None],
            "no valid Content-Length",
        ),
        (
            response(b"x").replace(b"HTTP/", b"ICY /"),
            ["metadata"],
            "the block digest is wrong; no HTTP headers",
        ),
        (
            response(b"abc")[:-1] + b"d",
            ["metadata", "conversion"],
            "the block digest is wrong; the payload digest is wrong",
        ),
        (
            response(b"\xff\xff", "Content-Type: text/html\r\nContent-Encoding: gzip"),
            ["metadata"],
            "the compressed payload is damaged",
        ),
    ],
)
def test_damage_is_reported_instead_of_raised(raw, kinds, problem):
    assert [(row.warc_type, row.problem) for row in derive(raw)] == [
        (kind, problem) for kind in kinds
    ]


@pytest.mark.parametrize(
    "markup",
    ["<", "<a ", "<a b='", "<!--", "<script>", "<a href=x>", "&#9", "9", "<p =", "<i>"],
)
def test_unclosed_markup_takes_linear_time(markup):
    assert b"".join(parse_page(f"start &#{markup * 100_000}").text()).startswith(
        b"start"
    )


class ReferencePageParser(HTMLParser):
    """The text and the outline of a well-formed page, by the standard parser."""

    def __init__(self, html):
        super().__init__()
        self.lines = [""]
        self.title = None
        self.metas = []
        self.links = []
        self.anchor = None
        self.within = None
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.handle_endtag(tag)
        self.within, values = tag, {name: value or "" for name, value in attrs}
        if (name := html_text._LINK_ATTRIBUTES.get(tag)) in values:
            self.links.append({"path": f"{tag.upper()}@/{name}", "url": values[name]})
            self.anchor = (self.links[-1], []) if tag == "a" else self.anchor
        self.metas += [values] * (tag == "meta")

    def handle_endtag(self, tag):
        self.within = None
        self.lines += [""] * (tag in html_text._BLOCK_TAGS)
        self.lines[-1] += " " * (tag in ("td", "th"))
        if tag == "a" and self.anchor:
            self.anchor[0]["text"], self.anchor = (
                " ".join("".join(self.anchor[1]).split()),
                None,
            )

    def handle_data(self, data):
        if self.within == "title":
            self.title = " ".join(data.split())
        elif self.within not in ("script", "style"):
            self.lines[-1] += data
            if self.anchor:
                self.anchor[1].append(data)


def test_the_records_of_the_sample_pages_are_those_of_a_standard_parser(
    spark, medium_dir
):
    pages = {page_id: html for page_id, _, html in read_rows(medium_dir, "pages")} | {
        -1: PAGE
    }
    raws = [
        (page_id, response(html.encode(), number=page_id))
        for page_id, html in pages.items()
    ]
    found = build_derivatives(
        table(spark, "page_id bigint, record binary", raws), ["page_id"]
    ).collect()
    kinds = [
        (page_id, kind)
        for page_id in sorted(pages)
        for kind in ("conversion", "metadata")
    ]
    assert sorted(row[:2] for row in found) == kinds and len(
        {row.record_id for row in found}
    ) == len(found)
    for row in found:
        head, _, block = bytes(row.record).partition(b"\r\n\r\n")
        fields, html = (
            dict(line.split(": ") for line in head.decode().split("\r\n")[1:]),
            pages[row.page_id],
        )
        assert fields["WARC-Refers-To"] == f"<urn:test:{row.page_id}>" and fields[
            "Content-Length"
        ] == str(len(block))
        assert (fields["WARC-Block-Digest"], fields["WARC-Source-Payload-Digest"]) == (
            sha1(block),
            sha1(html.encode()),
        )
        page = ReferencePageParser(html)
        if row.warc_type == "metadata":
            assert json.loads(block)["HTML"] == {
                "Title": page.title,
                "Metas": page.metas,
                "Links": page.links,
            }
        else:
            lines = (" ".join(line.split()) for line in [page.title or "", *page.lines])
            assert block.decode() == "\n".join(filter(None, lines))


MARKUP_FRAGMENTS = [
    *"<>&;'\"=-# \nx",
    "amp",
    "&#x4",
    "1",
    "<!--",
    "-->",
    "<script>",
    "</script",
    "<title>",
    "</title>",
]
MARKUP_FRAGMENTS += ["<p>", "<td>", "<a href=", "<img src=i>", "</a>"]


@settings(max_examples=1_500, deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=25), st.integers(1, 9))
def test_any_markup_reads_the_same_in_pieces(fragments, size):
    html = "".join(fragments)
    whole = parse_page(html)
    with pytest.MonkeyPatch.context() as patch:
        for name in (
            "html_text._COLLAPSED_CHARS",
            "html_text._HELD_LINKS",
            "spool._OPEN_CHARS",
        ):
            patch.setattr(f"kithlex.llm.{name}", size // 3 + 1)
        cut = parse_page(html[at : at + size] for at in range(0, len(html), size))
    assert b"".join([*cut.text(), *cut.outline()]) == b"".join(
        [*whole.text(), *whole.outline()]
    )


def peak_memory_and_text_size(raw: bytes, segment_bytes: int) -> tuple[int, int]:
    tracemalloc.start()
    try:
        rows = (
            row
            for row in warc.derive_records(raw, segment_bytes)
            if row.warc_type != "metadata"
        )
        size = sum(len(row.record) - row.record.index(b"\r\n\r\n") - 4 for row in rows)
        return tracemalloc.get_traced_memory()[1], size
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    ("opening", "filler", "closing", "text_size"),
    [
        (b"", b"longer ", b"", 28_000_003),
        (b"", b" \n\t" * 3, b"", 3),
        (b"<!--", b"<p>a b - ", b"-->", 3),
        (b"<script>", b"a </b> < ", b"</script>", 3),
    ],
)
def test_memory_follows_the_segment_and_not_the_payload(
    opening, filler, closing, text_size
):
    raw = response(
        gzip.compress(opening + filler * 4_000_000 + closing + b"end", 1),
        GZIP_HTML_HEADERS,
    )
    peak, size = peak_memory_and_text_size(raw, 1 << 20)
    assert size == text_size and peak < 16 << 20


@pytest.mark.parametrize("segment_bytes", [5, 38, 39, 300])
def test_blocks_that_exceed_a_record_go_on_in_continuations(spark, segment_bytes):
    raw = response(PAGE.encode())
    found = build_derivatives(
        table(spark, "record binary", [(raw,)]), segment_bytes=segment_bytes
    ).collect()
    assert len({row.record_id for row in found}) == len(found) and {
        row.refers_to for row in found
    } == {"<urn:test:1>"}
    for whole in derive(raw):
        block = Record.parse(whole.record).block
        parts = [
            Record.parse(row.record)
            for row in found
            if whole.record_id in (row.record_id, row.segment_origin)
        ]
        assert b"".join(part.block for part in parts) == block and len(parts) == -(
            -len(block) // segment_bytes
        )
        assert all(
            part.headers.get("WARC-Block-Digest") == sha1(part.block) for part in parts
        )
        names = ("WARC-Type", "WARC-Segment-Number", "WARC-Segment-Total-Length")
        expected = [(whole.warc_type, "1" if len(parts) > 1 else None, None)]
        expected += [("continuation", str(n), None) for n in range(2, len(parts))]
        expected += [("continuation", str(len(parts)), str(len(block)))] * (
            len(parts) > 1
        )
        assert [tuple(map(part.headers.get, names)) for part in parts] == expected


def test_rows_keep_their_carried_columns(spark):
    rows = [
        (1, response(b"a")),
        (1, response(b"a")),
        (2, None),
        (3, response(b"", kind="request")),
        (None, b""),
    ]
    records = with_conflicting_columns(
        table(spark, "n bigint, record binary", rows)
    ).selectExpr("*", "0 AS problem")
    found = (
        build_derivatives(records, carry=["n", "problem"])
        .orderBy("n", "warc_type")
        .collect()
    )
    kinds = [(None, None), *[(1, "conversion")] * 2, *[(1, "metadata")] * 2, (2, None)]
    assert [(row.n, row.warc_type) for row in found] == kinds and found[1] == found[2]
    assert build_derivatives(records.limit(0)).count() == 0


def test_archives_are_read_and_written(spark, tmp_path):
    bodies = [b"WARC/1.0\r\n\r\n\xff", "é\n".encode() * 200_000, b"", b"last"]
    raws = [
        response(body, "Content-Type: text/plain", number)
        for number, body in enumerate(bodies)
    ]
    files = {
        "a.warc": raws[0] + b"\r\n\r\nstray\r\n" + raws[1] + b"\r\n\r\n",
        "b.warc.gz": b"".join(gzip.compress(raw + b"\r\n\r\n") for raw in raws[2:]),
        "c.warc.gz": b"\x1f\x8b cut off",
    }
    records = read_warc(spark, write_files(tmp_path / "in", files))
    assert sorted(row.record for row in records.collect()) == sorted(
        [*raws, b"stray\r\n", b""]
    )
    main(["derive-warc", f"{tmp_path}/in", f"{tmp_path}/out"])
    written = read_warc(spark, str(tmp_path / "out")).collect()
    assert sorted(row.record for row in written) == sorted(
        row.record for raw in raws for row in derive(raw)
    )


def test_each_written_record_is_a_gzip_member_of_its_own(spark, tmp_path):
    raws = [response(body) for body in (b"\x00\xff", b"x" * (17 << 20), b"")]
    records = table(
        spark,
        "warc_type string, record binary",
        [("response", raw) for raw in [*raws, None]],
    ).coalesce(1)
    for name, compress in (("zipped", True), ("plain", False)):
        write_warc(records, str(tmp_path / name), compress)
    (zipped,), (plain,) = (
        tmp_path.glob(f"{name}/*/part-*") for name in ("zipped", "plain")
    )
    members, rest = [], zipped.read_bytes()
    while rest:
        reader = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(reader.decompress(rest))
        assert reader.eof
        rest = reader.unused_data
    assert list(filter(None, members)) == [raw + b"\r\n\r\n" for raw in raws]
    assert plain.read_bytes() == b"".join(members)


def test_streamed_archives_give_the_same_records_as_held_ones(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        b"WARC/",
        b"WAR",
        b"W",
        b"\r\n",
        b"\r\n\r\n",
        b"\xff\x00",
        response(b"nested") + b"\r\n\r\n",
    ]
    bodies = [
        b"".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3_000)
    ] + [rng.randbytes(5 << 20)]
    raws = [response(body, number=number) for number, body in enumerate(bodies)]
    files = {
        "a b+%.warc.gz": b"".join(gzip.compress(raw + b"\r\n\r\n") for raw in raws[2:]),
        "b.warc.gz": gzip.compress(
            b"stray\r\n" + raws[0] + b"\r\n\r\n" + raws[1] + b"\r\n\r\n"
        ),
        "empty.warc.gz": gzip.compress(b""),
    }
    folder = write_files(tmp_path, files)
    streamed = sorted(stream_warc(spark, folder).collect())
    assert sorted(row.record for row in streamed) == sorted([*raws, b"stray\r\n"])
    assert streamed == sorted(read_warc(spark, folder).collect())


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("plain.warc", response(b"x")),
        ("cut.warc.gz", gzip.compress(response(b"x"), mtime=0)[:-20]),
    ],
    ids=["plain", "cut"],
)
def test_a_file_that_cannot_be_streamed_is_named_in_the_failure(
    spark, tmp_path, name, content
):
    with pytest.raises(Exception, match=name):
        stream_warc(spark, write_files(tmp_path, {name: content})).collect()


def test_written_archives_are_named_so_that_they_can_be_streamed(spark, tmp_path):
    raw = response(PAGE.encode())
    folder = write_files(
        tmp_path / "in", {"a.warc.gz": gzip.compress(raw + b"\r\n\r\n")}
    )
    main(["derive-warc", folder, f"{tmp_path}/out[1]", "--stream"])
    written = stream_warc(spark, literal(f"{tmp_path}/out[1]")).collect()
    assert sorted(row.record for row in written) == sorted(
        row.record for row in derive(raw)
    )
    assert all(row.file_path.endswith(".warc.gz") for row in written)
    main(["derive-warc", folder, f"{tmp_path}/kept", "--keep-names"])
    assert {file.suffix for file in tmp_path.glob("kept/*/part-*")} == {".txt"}


def test_an_absurd_length_in_a_compressed_archive_is_reported(spark, tmp_path):
    damaged = b"WARC/1.0\r\nContent-Length: %d\r\n\r\nshort" % 10**17
    folder = write_files(
        tmp_path,
        {"a.warc.gz": gzip.compress(response(b"fine") + b"\r\n\r\n" + damaged)},
    )
    problems = [
        row.problem
        for row in build_derivatives(read_warc(spark, folder))
        .orderBy("problem")
        .collect()
    ]
    assert problems == [None, None, "the block is cut off"]
