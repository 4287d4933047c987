"""Test WACZ round trips and interoperability with the standard library. All pages are synthetic."""

import base64
import gzip
import io
import json
import shutil
import zipfile
from hashlib import sha1, sha256
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from splitline.llm import jobs, warc, web_archive, zip_directory
from splitline.llm.web_archive import (
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
    write_archive,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    generate_text,
    stored,
    table,
)


def make_zip(files, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, (content, compression) in files.items():
            package.writestr(name, content, compression)
    return buffer.getvalue()


def make_external_package(compression=zipfile.ZIP_STORED):
    """Build a WACZ package with one plain WARC file, one gzipped WARC file and a multi-member gzip index."""
    files, index_lines = {}, [b"!meta 0 {}\n"]
    for name, encode in (("a.warc", bytes), ("b.warc.gz", gzip.compress)):
        content = b""
        for i, body in enumerate((b"first\r\n\r\nWARC/1.0", b"second")):
            url = f"http://example.org/{name}/{i}"
            block = b"HTTP/1.0 200 OK\r\n\r\n" + body
            header = f"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n <{url}>\r\nContent-Type: application/http"
            header += f"\r\nWARC-Payload-Digest: sha256:{sha256(body).hexdigest()}\r\nContent-Length: {len(block)}"
            record = encode(header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")
            entry = {
                "url": url,
                "filename": name,
                "offset": str(len(content)),
                "length": str(len(record)),
            }
            index_lines.append(
                f"org,example)/ 20200101000000 {json.dumps(entry)}\n".encode()
            )
            content += record
        files[f"archive/{name}"] = content, compression
    return make_zip(
        files
        | {
            "indexes/index.cdx.gz": (
                b"".join(map(gzip.compress, index_lines)),
                zipfile.ZIP_STORED,
            )
        }
    )


def test_sample_pages_round_trip(spark, sample_dir):
    payloads = {
        page["page_id"]: page["html"].encode() for page in stored(sample_dir, "pages")
    }
    actual = jobs.archive_pages(spark, sample_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (n, len(p), sha1(p).hexdigest()) for n, p in payloads.items()
    )


def test_edge_case_pages_and_cross_package_revisits_round_trip(
    spark, rng, out, nothing_is_small
):
    duplicated_html = generate_text(rng, 400)
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    rows = [(n, f"https://www.example.org/{n}", duplicated_html) for n in range(60)] + [
        (None, None, duplicated_html)
    ]
    rows += [
        (n, "u", html)
        for n, html in enumerate([at_threshold] * 2 + [below_threshold] * 2, 100)
    ]
    rows += [
        (n, None, html)
        for n, html in enumerate(
            [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n", "long " * 10**6], 200
        )
    ]
    rows += [rows[0], rows[59], (-1, "http://é/ a\r\nWARC-Type: revisit", "x")]
    conflicting_exprs = (
        f"'theirs' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "page", "payload")
    )
    write_archive(
        table(spark, "pages", rows).selectExpr("*", *conflicting_exprs),
        out,
        package_bytes=3000,
    )
    assert list_packages(spark, out).count() > 8

    def make_expected_row(page_id, url, html):
        original_id = (
            59
            if html == duplicated_html and page_id != 59
            else 101 if page_id == 100 else None
        )
        url = "http://%C3%A9/%20a%0D%0AWARC-Type:%20revisit" if page_id == -1 else url
        return (
            page_id,
            url,
            (html or "").encode(),
            "revisit" if original_id else "response",
            original_id,
        )

    records_df = resolve_revisits(
        read_records(read_index(list_packages(spark, out))), "payload"
    )
    actual = records_df.select(
        "page_id", "url", "payload", "record_type", "original_page_id"
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        make_expected_row(*row) for row in rows
    )
    with pytest.raises(FileExistsError):
        write_archive(table(spark, "pages", rows), out)


def test_package_is_readable_by_stdlib_and_orphaned_files_are_ignored(spark, out):
    write_archive(
        table(spark, "pages", [(1, "https://www.Example.org:81/A?b#c", "<p>é</p>")]),
        out,
    )
    [path] = Path(out).glob("packages/*.wacz")
    with zipfile.ZipFile(path) as package:
        assert package.testzip() is None
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{sha256(package.read(resource['path'])).hexdigest()}"
            )
        assert package.read("indexes/index.cdxj").startswith(b"org,example:81)/a?b 2")
        record = gzip.decompress(package.read("archive/data.warc.gz"))
    assert record.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and record.endswith("\n<p>é</p>\r\n\r\n".encode())
    shutil.copy(path, path.with_name("of-a-lost-executor.wacz"))
    assert jobs.list_archived_pages(spark, out).count() == 1


def test_reads_external_packages(spark, tmp_path):
    (tmp_path / "a crawl 100%.wacz").write_bytes(make_external_package())
    index_df = read_index(list_packages(spark, str(tmp_path)))
    payloads = sorted(row.payload for row in read_records(index_df).collect())
    assert payloads == [b"first\r\n\r\nWARC/1.0"] * 2 + [b"second"] * 2
    [record] = read_records(index_df.filter("url LIKE '%b.warc.gz/1'")).collect()
    assert (record.url, record.payload, record.page_id) == (
        "http://example.org/b.warc.gz/1",
        b"second",
        None,
    )

    (tmp_path / "squeezed.wacz").write_bytes(
        make_external_package(zipfile.ZIP_DEFLATED)
    )
    with pytest.raises(
        PythonException, match=r"squeezed\.wacz: a\.warc is missing, or is compressed"
    ):
        read_index(list_packages(spark, str(tmp_path)))


def test_restores_pages_and_isolates_corrupt_packages(
    spark, rng, out, tmp_path_factory
):
    rows = [
        (n, f"http://example.org/{n}", html)
        for n, html in enumerate([generate_text(rng, 300)] * 3 + ["é", ""])
    ]
    write_archive(table(spark, "pages", rows), out)
    packages_dir = shutil.copytree(
        f"{out}/packages", tmp_path_factory.mktemp("crawl") / "packages"
    )
    (packages_dir / "cut.wacz").write_bytes(make_external_package()[:-30])
    (packages_dir / "vague.wacz").write_bytes(
        make_zip({"index.cdxj": (b"key 2020 {}", zipfile.ZIP_DEFLATED)})
    )
    actual = jobs.restore_pages(spark, str(packages_dir)).collect()
    assert sorted(row[:3] for row in actual if not row.problem) == rows
    errors = sorted(row.problem.rpartition("/")[2] for row in actual if row.problem)
    assert errors == ["cut.wacz: not a complete ZIP file", "vague.wacz: 'filename'"]


def test_digest_only_revisit_resolves_to_earliest_capture(
    spark, tmp_path, nothing_is_small
):
    digest = sha1(b"shared").digest()
    field_prefix = "WARC-Payload-Digest: sha1:"
    hex_field = field_prefix + digest.hex()
    base32_field = field_prefix + base64.b32encode(digest).decode()
    captures = {
        2: ("response", hex_field, "shared"),
        1: ("response", hex_field, "shared"),
        3: ("revisit", base32_field, ""),
        4: ("revisit", f"WARC-Payload-Digest: sha1:{'0' * 40}", ""),
        5: ("revisit", "WARC-Refers-To: <urn:2>", ""),
        6: ("conversion", "WARC-Refers-To: <urn:2>", "its own"),
    }
    for page_id, (record_type, field, body) in captures.items():
        header = f"WARC/1.1\nWARC-Type: {record_type}\nWARC-Record-ID: <urn:{page_id}>\nWARC-Page-ID: {page_id}\n{field}\n"
        record = f"{header}WARC-Date: 202{page_id}\nContent-Length: {len(body)}\n\n{body}".replace(
            "\n", "\r\n"
        )
        index_line = "key 2020 " + json.dumps(
            {"filename": "a.warc", "offset": 0, "length": len(record)}
        )
        (tmp_path / f"{page_id}.wacz").write_bytes(
            make_zip({"a.warc": (record, 0), "index.cdxj": (index_line, 0)})
        )
    records_df = resolve_revisits(
        read_records(read_index(list_packages(spark, str(tmp_path)))), "payload"
    )
    actual = (
        records_df.orderBy("page_id").select("payload", "original_page_id").collect()
    )
    assert actual == [
        *[(b"shared", None)] * 2,
        (b"shared", 1),
        (None, None),
        (b"shared", 2),
        (b"its own", None),
    ]


def test_reads_records_at_offsets_beyond_4_gib(spark, tmp_path):
    # Seeking creates a sparse file, so the skipped bytes use no disk space.
    with open(tmp_path / "large.wacz", "wb") as sink, zipfile.ZipFile(
        io.BytesIO(make_external_package())
    ) as source_zip:
        sink.seek(1 << 32)
        with zipfile.ZipFile(sink, "w") as large_zip:
            for name in source_zip.namelist():
                large_zip.writestr(name, source_zip.read(name))
    index_df = read_index(list_packages(spark, str(tmp_path)))
    assert [row.offset >> 32 for row in index_df.collect()] == [1] * 4
    assert (
        sorted(row.payload[:5] for row in read_records(index_df).collect())
        == [b"first"] * 2 + [b"secon"] * 2
    )


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 100], ids=["plain", "zip64"])
def test_lenient_reader_tolerates_corruption_at_any_byte(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    data = make_external_package()
    corrupted = {
        str(i): data[:i] + bytes([data[i] ^ 0xF1]) + data[i + 1 :]
        for i in range(len(data))
    }
    monkeypatch.setattr(
        web_archive, "_open", lambda name: pa.BufferReader(corrupted[name])
    )
    index = pa.Table.from_batches(
        web_archive._read_indexes(
            [pa.record_batch({"package": [*corrupted]})], strict=False
        )
    )
    assert set(index["package"].to_pylist()) == set(corrupted)
    records = pa.Table.from_batches(
        web_archive._read_records_at_offsets(
            index.filter(index["problem"].is_null()).to_batches()
        )
    )
    assert len(records) == index["problem"].null_count


def test_decodes_chunked_and_gzipped_responses():
    def parse_response(http_headers, body):
        block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body
        header = f"WARC/1.0\r\nContent-Type: application/http\r\nWARC-Payload-Digest: sha1:{sha1(body).hexdigest()}"
        record = warc.parse_record(
            f"{header}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block
        )
        return record.problem or record.payload

    gzipped = gzip.compress(b"<p>page</p>")
    chunked = b"a;note\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:10],
        len(gzipped) - 10,
        gzipped[10:],
    )
    assert (
        parse_response("Transfer-Encoding: Chunked\r\nContent-Encoding: gzip", chunked)
        == b"<p>page</p>"
    )
    assert (
        parse_response("Content-Encoding: gzip", gzipped[:-9])
        == "the zipped payload is cut short or too large"
    )
    assert (
        parse_response("Content-Encoding: br", gzipped)
        == "the payload has the unknown encoding br"
    )
    assert parse_response("Transfer-Encoding: chunked", b"") == b""
    assert isinstance(parse_response("Transfer-Encoding: chunked", chunked[:20]), str)


def test_reads_only_requested_byte_ranges(spark, rng, out, monkeypatch):
    write_archive(
        table(
            spark, "pages", [(n, f"u{n}", generate_text(rng, 900)) for n in range(90)]
        ).coalesce(1),
        out,
    )
    index = (
        read_index(list_packages(spark, out))
        .toArrow()
        .sort_by("offset")
        .take([3, 4, 80])
    )
    read_sizes = []

    class ReadTrackingFile(io.FileIO):
        def read(self, size):
            read_sizes.append(size)
            return super().read(size)

    monkeypatch.setattr(
        web_archive,
        "_open",
        lambda uri: pa.PythonFile(ReadTrackingFile(uri.removeprefix("file:")), "r"),
    )
    records = pa.Table.from_batches(
        web_archive._read_records_at_offsets(index.to_batches())
    )
    first_len, second_len, third_len = index["length"].to_pylist()
    assert records["url"].to_pylist() == index["url"].to_pylist() and read_sizes == [
        first_len + second_len,
        third_len,
    ]


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 100], ids=["plain", "zip64"])
def test_zip_directory_matches_stdlib(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    files = {
        "é/small": (b"1", 0),
        "deflated": (b"ab" * 2_000_000, 8),
        "stored": (b"c" * 300, 0),
        "empty": (b"", 8),
    }
    data = make_zip(files, comment=b"PK\x05\x06 is what a directory ends with")
    assert (b"PK\x06\x06" in data) == (limit == 100)
    source = pa.BufferReader(data)
    members = zip_directory.read_members(source)
    assert {
        member.name: (b"".join(zip_directory.content(source, member)), member.method)
        for member in members
    } == files
    assert [member.size for member in members] == [
        len(content) for content, _ in files.values()
    ]

    with pytest.raises(ValueError, match="CRC"):
        list(
            zip_directory.content(
                pa.BufferReader(data.replace(b"ccc", b"ccd")), members[2]
            )
        )
    for invalid_zip in (b"", b"not a package", data[:-50]):
        with pytest.raises(ValueError):
            zip_directory.read_members(pa.BufferReader(invalid_zip))


def test_corrupt_records_report_descriptive_errors():
    with zipfile.ZipFile(io.BytesIO(make_external_package())) as package:
        record = package.read("archive/a.warc")
    assert warc.parse_record(record).problem is None
    truncated = record[: record.index(b"first")]
    cases = {
        "digest": record.replace(b"first", b"First"),
        "cut short": truncated,
        "not a WARC": record[1:],
    }
    for expected_error, corrupted in (
        cases | {"truncated": gzip.compress(record)[:-9]}
    ).items():
        assert (
            expected_error in warc.parse_record(corrupted).problem
            and warc.parse_record(corrupted).payload is None
        )
