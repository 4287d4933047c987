"""Write web pages as WARC records in WACZ-style ZIP packages, and read them without extraction.

A package stores its WARC files uncompressed under ``archive/``, and CDXJ indexes under ``indexes/``. Together, the
ZIP directories and the indexes give each record's byte range in the package. These locations are exposed as a
DataFrame, so they can be filtered before any record is read, and a large package can be read in parallel.

Packages must be in a folder that PyArrow can open.
"""

import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from posixpath import basename

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from splitline.llm import warc, zip_directory
from splitline.llm.batches import release_unused_memory, iter_slices
from splitline.llm.corpus import content_key, to_utf8_bytes
from splitline.llm.workspace import Workspace
from splitline.operators.hints import with_join_hint
from splitline.sources import files
from splitline.sources.scratch import staged

MIN_REVISIT_BYTES = 1000
PACKAGE_BYTES = 1 << 30

_WARC_FILE = "data.warc.gz"
# The index is sorted in memory, so a package is also closed once its index reaches this size.
_MAX_INDEX_BYTES = 32 << 20
_BYTES_PER_TASK = 32 << 20
_BYTES_PER_READ = 2 << 20
# Records separated by at most this many bytes are coalesced into one read.
_MAX_GAP_BYTES = 16 << 10
# Salt the join key to limit skew, since duplicates of one payload can make up a third of all pages.
_NUM_SALTS = 4096
_INDEX_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "url": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(warc.Record._fields, pa.string())
    | {"page_id": pa.int64(), "payload": pa.binary()}
)


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_bytes: int = PACKAGE_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (page_id, url, html) row to a new folder, dated ``captured_at`` (default: now).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the greatest (page_id, url)
    becomes the response and the others become revisits. Nulls sort lowest in both columns. Duplicate rows produce
    duplicate records. Null html is treated as empty, a null or empty url reads back as null, and characters that
    are invalid in a URI are percent-encoded. Pages are never split across records, extra columns are ignored, and
    an empty DataFrame produces no packages.

    Each task attempt writes uniquely named packages, and the manifest lists only those of the committed attempt.
    """
    spark = pages.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds an archive")
    page = F.struct(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8("url").alias("url"),
    )
    keyed_pages = pages.select(
        page.alias("page"), to_utf8_bytes("html").alias("payload")
    )
    keyed_pages = keyed_pages.withColumns(
        {"key": content_key("payload"), "salt": _salt("page")}
    )
    key_window = Window.partitionBy("key")
    originals = (
        keyed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("key", "salt")
        .agg(
            F.max(F.max("page")).over(key_window).alias("original"),
            F.sum(count("*")).over(key_window).alias("n"),
        )
        .where("n > 1")
    )
    write_partition = partial(
        _write_packages,
        folder=files.qualify_path(spark, folder),
        package_bytes=package_bytes,
        moment=(captured_at or datetime.now(UTC)).astimezone(UTC),
    )
    with Workspace(spark) as workspace:
        pages_with_originals = keyed_pages.join(
            workspace.lookup(originals.drop("n")), ["key", "salt"], "left"
        )
        pages_with_originals.mapInArrow(
            write_partition, "file string, n_records long"
        ).write.parquet(f"{folder}/manifest")


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``package`` URIs in the manifest, or all ``*.wacz`` files for an external archive without one."""
    if files.exists(spark, f"{folder}/manifest"):
        manifest = spark.read.parquet(f"{folder}/manifest")
        return manifest.select(
            concat(lit(f"{files.qualify_path(spark, folder)}/"), "file").alias(
                "package"
            )
        )
    listing = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return listing.select(col("_metadata.file_path").alias("package"))


def read_index(packages: DataFrame, strict: bool = True) -> DataFrame:
    """Return the package, url, offset and length of each indexed record, reading only ZIP directories and indexes.

    If a package is corrupt, has no index, or ZIP-compresses its WARC files, the job fails with an error naming it.
    With ``strict=False``, return the entries that could be read plus one row reporting the ``problem`` instead.
    """
    # Each row represents a whole index, so partition by row count rather than by input size.
    repartitioned = packages.repartition(max(packages.count(), 1))
    return staged(
        repartitioned.mapInArrow(
            partial(_read_indexes, strict=strict), from_arrow_schema(_INDEX_SCHEMA)
        )
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read a `warc.Record` per `read_index` row. Revisits have no payload, and corrupt records have a ``problem``."""
    n_bytes = index.agg(F.sum("length")).first()[0] or 0
    n_tasks = max(
        n_bytes // _BYTES_PER_TASK, index.sparkSession.sparkContext.defaultParallelism
    )
    locations = (
        index.select("package", "offset", "length")
        .dropna()
        .repartitionByRange(n_tasks, "package", "offset")
    )
    records = locations.sortWithinPartitions("package", "offset").mapInArrow(
        _read_records_at_offsets, from_arrow_schema(_RECORD_SCHEMA)
    )
    index_errors = index.where("problem IS NOT NULL").select(
        concat_ws(": ", "package", "problem").alias("problem")
    )
    return records.unionByName(index_errors, allowMissingColumns=True)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its original record, and add ``original_page_id``.

    This works for payloads, but filling columns derived from them is far cheaper. A revisit without ``refers_to``
    resolves to the earliest record with the same declared digest. Revisits whose original is missing are unchanged.
    """
    records = staged(records)
    join_keys = ["refers_to", "_salt"]
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = _resolve_references(
        records.where(is_revisit).withColumn("_salt", _salt("record_id")), records
    )
    candidates = records.select(
        col("record_id").alias("refers_to"),
        F.struct("page_id", *columns).alias("_original"),
    )
    originals = candidates.join(
        revisits.select(*join_keys).distinct(), "refers_to"
    ).dropDuplicates(join_keys)
    resolved = (
        revisits.join(with_join_hint(staged(originals)), join_keys, "left")
        .withColumns({name: coalesce(f"_original.{name}", name) for name in columns})
        .select(*records.columns, col("_original.page_id").alias("original_page_id"))
    )
    return resolved.unionByName(records.where(~is_revisit), allowMissingColumns=True)


def _resolve_references(revisits: DataFrame, records: DataFrame) -> DataFrame:
    unresolved = revisits.where("refers_to IS NULL").drop("refers_to")
    join_keys = ["declared_digest", "_salt"]
    if unresolved.isEmpty():
        return revisits
    earliest_id = F.min(F.struct("date", "record_id"))["record_id"].alias("refers_to")
    originals = (
        records.where("record_type IN ('response', 'resource')")
        .groupBy("declared_digest")
        .agg(earliest_id)
    )
    digest_lookup = with_join_hint(
        staged(
            originals.join(unresolved.select(*join_keys).distinct(), "declared_digest")
        )
    )
    return revisits.where("refers_to IS NOT NULL").unionByName(
        unresolved.join(digest_lookup, join_keys, "left")
    )


def _salt(column: str) -> Column:
    return pmod(xxhash64(column), lit(_NUM_SALTS))


def _iter_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[warc.Capture]:
    def make_record_id(page: dict, key: bytes) -> str:
        return uuid.uuid5(
            uuid.NAMESPACE_URL, json.dumps([*page.values(), key.hex()])
        ).urn

    for row in chain.from_iterable(
        batch.to_pylist() for batch in iter_slices(batches, "payload")
    ):
        page, original, key = row["page"], row["original"], row["key"]
        reference = (
            (None, None)
            if original in (None, page)
            else (make_record_id(original, key), original["url"])
        )
        yield warc.Capture(
            page["page_id"],
            page["url"],
            make_record_id(page, key),
            *reference,
            row["payload"],
        )


def _write_packages(
    batches: Iterator[pa.RecordBatch], folder: str, package_bytes: int, moment: datetime
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    captures = _iter_captures(batches)
    for first_capture in captures:
        file = f"packages/{uuid.uuid4().hex}.wacz"
        fs.create_dir(f"{path}/packages")
        with fs.open_output_stream(
            f"{path}/{file}", compression=None, buffer_size=1 << 20
        ) as sink:
            n_records = _write_package(
                sink, chain([first_capture], captures), package_bytes, moment
            )
        yield pa.record_batch({"file": [file], "n_records": [n_records]})


def _write_package(
    sink: pa.NativeFile,
    captures: Iterator[warc.Capture],
    max_bytes: int,
    moment: datetime,
) -> int:
    """Write captures until the package is full, and return the number of records written."""
    index_lines = []
    index_bytes = 0
    warc_bytes = 0
    warc_digest = hashlib.sha256()
    with zipfile.ZipFile(sink, "w") as package:
        with package.open(f"archive/{_WARC_FILE}", "w", force_zip64=True) as archive:
            for capture in captures:
                record, line = warc.serialize_capture(
                    capture, moment, _WARC_FILE, warc_bytes
                )
                warc_bytes += archive.write(record)
                warc_digest.update(record)
                index_bytes += len(line)
                index_lines.append(line)
                if warc_bytes >= max_bytes or index_bytes >= _MAX_INDEX_BYTES:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr("indexes/index.cdxj", index, zipfile.ZIP_DEFLATED)
        resources = [
            {
                "name": basename(member.filename),
                "path": member.filename,
                "bytes": member.file_size,
                "hash": f"sha256:{checksum}",
            }
            for member, checksum in zip(
                package.infolist(),
                (warc_digest.hexdigest(), hashlib.sha256(index).hexdigest()),
            )
        ]
        package.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    return len(index_lines)


def _open(package: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(package)
    return fs.open_input_file(path)


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*rows))), schema=schema)


def _read_indexes(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    def iter_index_rows(package: str) -> Iterator[tuple]:
        with _open(package) as source:
            try:
                yield from ((package, *location, None) for location in _places(source))
            except (
                ValueError,
                LookupError,
                TypeError,
                struct.error,
                zlib.error,
            ) as error:
                if strict:
                    raise ValueError(f"{package}: {error}") from error
                yield package, None, None, None, str(error)

    packages = chain.from_iterable(batch["package"].to_pylist() for batch in batches)
    for rows in batched(chain.from_iterable(map(iter_index_rows, packages)), 10_000):
        yield _to_record_batch(rows, _INDEX_SCHEMA)


def _places(source: pa.NativeFile) -> Iterator[tuple[str | None, int, int]]:
    members = zip_directory.read_members(source)
    archives = {
        basename(member.name): (
            zip_directory.read_data_offset(source, member),
            member.stored_size,
        )
        for member in members
        if member.name.endswith((".warc", ".warc.gz"))
        and member.method == zip_directory.STORED
    }
    indexes = [
        member
        for member in members
        if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    if not indexes:
        raise ValueError("there is no index")
    for line in chain.from_iterable(_lines(source, index) for index in indexes):
        if not line.strip() or line.startswith(b"!"):
            continue
        entry = json.loads(line.split(b" ", 2)[-1])
        name = basename(entry["filename"])
        offset = int(entry["offset"])
        length = int(entry["length"])
        if name not in archives:
            raise ValueError(
                f"{name} is missing, or is compressed and so can't be read by ranges"
            )
        start, size = archives[name]
        if not 0 <= offset <= offset + length <= size:
            raise ValueError(f"the index points beyond {name}")
        yield entry.get("url"), start + offset, length


def _lines(source: pa.NativeFile, member: zip_directory.Member) -> Iterator[bytes]:
    chunks = zip_directory.content(source, member)
    partial_line = b""
    for chunk in (
        zip_directory.decompress_chunks(chunks, warc.GZIP_WBITS)
        if member.name.endswith(".gz")
        else chunks
    ):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _read_records_at_offsets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    locations = chain.from_iterable(batch.to_pylist() for batch in batches)
    for package, package_locations in groupby(locations, itemgetter("package")):
        with _open(package) as source:
            for ranges in _group_nearby_ranges(
                (location["offset"], location["offset"] + location["length"])
                for location in package_locations
            ):
                read_start, read_stop = ranges[0][0], max(stop for _, stop in ranges)
                data = source.read_at(read_stop - read_start, read_start)
                yield _to_record_batch(
                    (
                        warc.parse_record(data[start - read_start : stop - read_start])
                        for start, stop in ranges
                    ),
                    _RECORD_SCHEMA,
                )
    release_unused_memory()


def _group_nearby_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted byte ranges that are close enough to fetch in a single read."""
    group: list[tuple[int, int]] = []
    for start, stop in ranges:
        if group and (
            start - group[-1][1] > _MAX_GAP_BYTES
            or stop - group[0][0] > _BYTES_PER_READ
        ):
            yield group
            group = []
        group.append((start, stop))
    yield group
