"""Tests for reading WARC files and locating corruption. All corruption here is synthetic."""

import gzip
import io
import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit

from sheetmill import cli
from sheetmill.jobs import discover_jobs
from sheetmill.llm import jobs
from sheetmill.llm.fixity import (
    build_merkle_trees,
    list_archives,
    locate_corruption,
    find_mismatched_records,
)
from sheetmill.llm.warc import ArchiveReader, build_resource_record, write_archives
from sheetmill.sinks.tables import read_table
from tests.llm.support import sort_rows
from tests.support import collect_sorted_rows


def record(record_id: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Record-ID: <{record_id}>\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


UNCOMPRESSED_RECORDS = [
    record(i, random.Random(i).randbytes(100 + i)) for i in range(100)
]
GZIP_MEMBERS = [gzip.compress(content, mtime=0) for content in UNCOMPRESSED_RECORDS]


@pytest.mark.parametrize(
    "records", [UNCOMPRESSED_RECORDS, GZIP_MEMBERS], ids=["plain", "compressed"]
)
@pytest.mark.parametrize("split_bytes", [1, 97, 10**6])
def test_records_and_gaps_are_independent_of_split_size(records, split_bytes):
    parts = [
        b"junk",
        *records[:3],
        flip_bit(records[3], 2),
        *records[4:7],
        records[7][:-9],
    ]
    content = b"".join(parts)
    reader = ArchiveReader(io.BytesIO(content), records is GZIP_MEMBERS)
    starts = range(0, len(content), split_bytes)
    spans = [
        span for start in starts for span in reader.spans(start, start + split_bytes)
    ]
    assert [content[span.offset :][: span.length] for span in spans] == parts
    assert [i for i, span in enumerate(spans) if not span.record_id] == [0, 4, 8]


def test_pages_round_trip_and_digests_detect_corruption(spark, out):
    rows = [
        (1, "http://a.example/\r\nX: y", "é\r\n\r\nWARC/1.0"),
        (2, "u", "x" * 10**6),
    ]
    rows += [(None, None, None)] * 2
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(1)
    record_col = build_resource_record(
        pages_df.page_id, pages_df.url, pages_df.html, lit("2025-01-01T00:00:00Z")
    )
    written = collect_sorted_rows(
        write_archives(pages_df.withColumn("record", record_col), out, max_bytes=1000)
    )
    assert len(written) == 2

    content = b"".join(
        gzip.decompress((out / name).read_bytes()) for name, _ in written
    )
    spans = list(ArchiveReader(io.BytesIO(content), False).spans(0, len(content)))
    raw_records = (content[span.offset :][: span.length - 4] for span in spans)
    blocks = [raw_record.partition(b"\r\n\r\n")[2] for raw_record in raw_records]
    assert blocks == [(html or "").encode() for *_, html in rows]
    corrupted_spans = ArchiveReader(io.BytesIO(flip_bit(content, 5000)), False).spans(
        0, len(content)
    )
    assert [bool(span.record_id) for span in corrupted_spans] == [
        True,
        False,
        True,
        True,
    ]


@pytest.fixture(scope="module")
def trees(spark, tmp_path_factory):
    baseline = {
        "sound.warc.gz": GZIP_MEMBERS,
        "_deep/rotten.warc.gz": GZIP_MEMBERS,
        "edited.warc": UNCOMPRESSED_RECORDS[:4],
        "lost.warc": UNCOMPRESSED_RECORDS[:1] * 2,
        "empty.warc": [],
        "alike.warc": [b"junk in every replica"],
    }
    overrides = {
        "a": {
            "_deep/rotten.warc.gz": [
                *GZIP_MEMBERS[:60],
                flip_bit(GZIP_MEMBERS[60], 50),
                *GZIP_MEMBERS[61:],
            ],
            "edited.warc": [
                *UNCOMPRESSED_RECORDS[:2],
                record(2, b"forged"),
                UNCOMPRESSED_RECORDS[3],
            ],
        },
        "b": {"_deep/rotten.warc.gz": GZIP_MEMBERS[:-1], "notes.txt": [b"no archive"]},
        "c": {"lost.warc": None, "edited.warc": [*UNCOMPRESSED_RECORDS[:4], b"tail"]},
    }
    replica_dirs = {replica: tmp_path_factory.mktemp(replica) for replica in overrides}
    for replica, replica_dir in replica_dirs.items():
        (replica_dir / "_deep").mkdir()
        for name, parts in (baseline | overrides[replica]).items():
            if parts is not None:
                (replica_dir / name).write_bytes(b"".join(parts))
    archives_df = list_archives(spark, replica_dirs)
    dirty_df = (
        archives_df.union(archives_df)
        .union(archives_df.replace("a", None))
        .withColumn("start", lit("mine"))
    )
    return build_merkle_trees(dirty_df, range_bytes=512, fanout=8, split_bytes=5000)


def test_reports_offset_and_replica_for_each_fault(trees):
    gzip_offsets, raw_offsets = (
        [0, *accumulate(map(len, records))]
        for records in (GZIP_MEMBERS, UNCOMPRESSED_RECORDS)
    )
    faults_df = locate_corruption(trees, ["a", "b", "c"]).drop("target_uri")
    assert collect_sorted_rows(faults_df) == sort_rows(
        [
            (
                "a",
                "_deep/rotten.warc.gz",
                gzip_offsets[60],
                len(GZIP_MEMBERS[60]),
                "damaged",
                "<60>",
                "b",
            ),
            (
                "b",
                "_deep/rotten.warc.gz",
                gzip_offsets[99],
                len(GZIP_MEMBERS[99]),
                "missing",
                "<99>",
                "a",
            ),
            (
                "a",
                "edited.warc",
                raw_offsets[2],
                len(UNCOMPRESSED_RECORDS[2]),
                "altered",
                "<2>",
                "b",
            ),
            (
                "a",
                "edited.warc",
                raw_offsets[3],
                len(UNCOMPRESSED_RECORDS[3]),
                "moved",
                "<3>",
                "b",
            ),
            ("c", "edited.warc", raw_offsets[4], 4, "stray", None, None),
            ("c", "lost.warc", 0, len(UNCOMPRESSED_RECORDS[0]), "missing", "<0>", "a"),
            (
                "c",
                "lost.warc",
                raw_offsets[1],
                len(UNCOMPRESSED_RECORDS[0]),
                "missing",
                "<0>",
                "a",
            ),
        ]
    )


def collect_replica_faults(
    spark, tmp_path, **replicas: dict[str, list[bytes]]
) -> list[tuple]:
    for replica, archives in replicas.items():
        (tmp_path / replica).mkdir()
        for name, parts in archives.items():
            (tmp_path / replica / name).write_bytes(b"".join(parts))
    archives_df = list_archives(
        spark, {replica: tmp_path / replica for replica in replicas}
    )
    faults_df = locate_corruption(
        build_merkle_trees(archives_df, range_bytes=2048), list(replicas)
    )
    return collect_sorted_rows(
        faults_df, "archive", "replica", "fault", "record_id", "repair_from"
    )


def test_offset_shift_is_reported_once_for_the_faulty_replica(spark, tmp_path):
    with_deletion = [*GZIP_MEMBERS[:10], *GZIP_MEMBERS[11:]]
    with_insertion, with_resize = (
        [
            *GZIP_MEMBERS[:10],
            gzip.compress(record(record_id, b"new")),
            *GZIP_MEMBERS[tail_start:],
        ]
        for record_id, tail_start in ((500, 10), (10, 11))
    )
    pairs = {
        "1.warc.gz": (with_deletion, GZIP_MEMBERS),
        "2.WARC.GZ": (GZIP_MEMBERS, with_deletion),
        "3.warc.gz": (with_insertion, GZIP_MEMBERS),
        "4.warc.gz": (GZIP_MEMBERS, with_resize),
        "5.warc.gz": ([*GZIP_MEMBERS[:10], b"junk", *GZIP_MEMBERS[10:]], GZIP_MEMBERS),
    }
    replica_a, replica_b = (
        {name: pair[side] for name, pair in pairs.items()} for side in (0, 1)
    )
    assert collect_replica_faults(spark, tmp_path, a=replica_a, b=replica_b) == [
        ("1.warc.gz", "a", "missing", "<10>", "b"),
        ("1.warc.gz", "a", "moved", "<11>", "b"),
        ("2.WARC.GZ", "b", "missing", "<10>", "a"),
        ("2.WARC.GZ", "b", "moved", "<11>", "a"),
        ("3.warc.gz", "b", "missing", "<500>", "a"),
        ("3.warc.gz", "b", "moved", "<10>", "a"),
        ("4.warc.gz", "b", "altered", "<10>", "a"),
        ("4.warc.gz", "b", "moved", "<11>", "a"),
        ("5.warc.gz", "a", "moved", "<10>", "b"),
        ("5.warc.gz", "a", "stray", None, None),
    ]


def test_audit_matches_record_by_record_comparison(spark, tmp_path):
    rng = random.Random(17)

    def maybe_corrupt(member: bytes) -> bytes:
        return flip_bit(member, len(member) // 2) if rng.random() < 0.05 else member

    baseline = {f"{i}.warc.gz": GZIP_MEMBERS for i in range(6)}
    mirror = {
        name: [maybe_corrupt(member) for member in GZIP_MEMBERS if rng.random() < 0.97]
        for name in baseline
    }
    faults = collect_replica_faults(spark, tmp_path, mirror=mirror, sound=baseline)
    assert {replica for _, replica, *_ in faults} == {"mirror"}
    assert {(row[0], row[3]) for row in faults if row[2] in ("missing", "damaged")} == {
        (name, f"<{record_id}>")
        for name in baseline
        for record_id, member in enumerate(GZIP_MEMBERS)
        if member not in mirror[name]
    }


def test_merkle_traversal_visits_only_mismatched_ranges(trees):
    counts_by_archive = dict(
        collect_sorted_rows(
            find_mismatched_records(trees, 3).groupBy("archive").count()
        )
    )
    assert set(counts_by_archive) == {
        "_deep/rotten.warc.gz",
        "edited.warc",
        "lost.warc",
    }
    assert counts_by_archive["_deep/rotten.warc.gz"] <= 15
    assert collect_sorted_rows(trees.levels[-1].select("node").distinct()) == [(0,)]


def test_reports_no_faults_without_archives(spark, tmp_path):
    archives_df = list_archives(spark, {"a": tmp_path})
    assert locate_corruption(build_merkle_trees(archives_df), ["a", "b"]).isEmpty()


def test_cli_reports_all_pages_missing_from_empty_mirror(
    spark, sample_dir, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    primary = tmp_path / "primary"
    mirror = tmp_path / "mirror"
    mirror.mkdir()
    commands = [
        [
            "archive_pages",
            sample_dir,
            f"--archive-dir={primary}",
            "--crawled-on=2025-03-08",
        ],
        ["audit_replicas", primary, f"--mirrors={mirror}", f"--output-dir={out}"],
    ]
    for job, data_dir, *options in commands:
        assert (
            cli.main([job, f"--data-dir={data_dir}", *options], discover_jobs(jobs))
            == 0
        )
    fault_counts_df = (
        read_table(spark, out / "audit_replicas").groupBy("replica", "fault").count()
    )
    n_pages = spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    assert collect_sorted_rows(fault_counts_df) == [(str(mirror), "missing", n_pages)]
