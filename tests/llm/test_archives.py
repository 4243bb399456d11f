"""Compressed archives: read in linear time, with damage skipped and reported."""

from __future__ import annotations

import gzip
import time

from paytrail.llm.warc import PIECE, read_records


def record(i: int, size: int) -> bytes:
    body = bytes(65 + (i * 31 + k * k) % 26 for k in range(size))
    head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:{i}>\r\nContent-Length: {size}\r\n\r\n"
    return gzip.compress(head.encode() + body + b"\r\n\r\n", 1)


def test_members_of_all_sizes_and_damage():
    members = [record(i, size) for i, size in enumerate([0, 1, 500, 5 * PIECE, PIECE, 80_000])]
    broken = bytearray(members[2])
    broken[40] ^= 255
    found = list(read_records(b"".join([members[0], members[1], bytes(broken), *members[3:]])))
    assert [r.fields["warc-record-id"] for r in found if not r.problem] == ["<urn:0>", "<urn:1>", "<urn:3>", "<urn:4>", "<urn:5>"]
    gap = next(r for r in found if r.problem)
    assert (gap.start, gap.end) == (len(members[0] + members[1]), len(members[0] + members[1] + members[2]))
    assert all(a.end == b.start for a, b in zip(found, found[1:]))


def test_time_grows_with_the_number_of_records():
    one = record(1, 3000) * 2000

    def seconds(archive):
        start = time.process_time()
        assert sum(1 for r in read_records(archive) if not r.problem) == archive.count(b"\x1f\x8b\x08")
        return time.process_time() - start

    seconds(one)
    assert seconds(one * 8) < 8 * 3 * max(seconds(one), 0.02)
