"""WARC archives and the URL filter on pages made up for the tests."""

import io
import random
import zlib

from recoflow.llm.url_filter import Rule, filter_urls
from recoflow.llm.warc import base32_sha1, read_archives, record_bytes, salvage, write_archives
from recoflow.sources.scratch import temporary_folder

DATE = "2024-01-01T00:00:00Z"


def member(number: int, payload: bytes) -> bytes:
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(record_bytes(str(number), f"http://a.example/{number}", payload, None, DATE)) + pack.flush()


def read(data: bytes):
    return list(salvage(io.BufferedReader(io.BytesIO(data)), len(data)))


def test_later_records_survive_damage():
    members = [member(i, f"payload {i} ".encode() * 50) for i in range(5)]
    damaged = bytearray(members[1])
    damaged[len(damaged) // 2] ^= 0xFF  # deliberately corrupted
    plain = record_bytes("9", None, b"plain \r\n\r\n text", None, DATE)
    data = members[0] + bytes(damaged) + members[2] + b"junk" + plain + members[3] + members[4][:-20]
    records = read(data)
    assert [r.fields.get("warc-record-id") for r in records if not r.problem] == [
        f"<urn:page:{i}>" for i in (0, 2, 9, 3)]
    gaps = [(r.offset, r.length) for r in records if r.problem]
    assert gaps[0] == (len(members[0]), len(damaged)) and gaps[1][1] == 4 and len(gaps) == 3
    assert sum(r.length for r in records) == len(data)
    assert read(b"") == [] and read(b"no archive")[0].length == 10


def test_a_member_may_hold_many_records():
    records = [record_bytes(str(i), None, f"payload {i}".encode(), None, DATE) for i in range(4)]
    records[2] = records[2].replace(b"payload 2", b"payload X")  # deliberately corrupted
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    whole = pack.compress(b"".join(records) + b"rest") + pack.flush()
    found = read(whole + member(9, b"next"))
    assert [r.problem or r.payload for r in found] == [
        b"payload 0", b"payload 1", "wrong payload digest", b"payload 3", "no record header", b"next"]
    assert {(r.offset, r.length) for r in found[:5]} == {(0, len(whole))} and found[5].offset == len(whole)


class CountingBytes(io.BytesIO):
    taken = 0

    def readinto(self, buffer):
        got = super().readinto(buffer)
        self.taken += got
        return got


def test_whole_records_before_a_cut_are_kept():
    chance = random.Random(1)
    payloads = [chance.randbytes(chance.randrange(1, 60_000)) for _ in range(50)]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    records = [record_bytes(str(i), None, payload, None, DATE) for i, payload in enumerate(payloads)]
    whole = pack.compress(b"".join(records)) + pack.flush()
    cut = whole[:len(whole) * 9 // 10]  # deliberately cut off
    unpacked = len(zlib.decompressobj(31).decompress(cut))
    complete = sum(sum(map(len, records[:i + 1])) <= unpacked for i in range(50))
    found = read(cut)
    assert [r.payload for r in found if not r.problem] == payloads[:complete] and complete > 40
    assert [r.problem for r in found[complete:]] == ["cut-off member"]
    # The member after it is found as well.
    assert [r.payload for r in read(cut + member(1, b"next")) if not r.problem][-1] == b"next"
    assert [r.payload for r in read(whole)] == payloads


def test_plain_records_are_read_once():
    data = b"".join(record_bytes(str(i), None, b"x" * 3000, None, DATE) for i in range(1000))
    source = CountingBytes(data)
    assert len(list(salvage(io.BufferedReader(source, 1 << 20), len(data)))) == 1000
    assert source.taken < 1.5 * len(data)


def test_archives_round_trip(spark):
    rows = [(3, "http://a/3", "same"), (1, None, "same"), (2, "http://a/2\r\nX: y", None), (None, "http://a/n", "same"),
            (2 ** 60 + 1, "http://a/big", "ünique\r\n\r\nWARC/1.1\r\n"), (5, "http://a/5", ""),
            (-4, "http://a/m", "minus")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    folder = temporary_folder(spark, "warc-test")
    read_back = {r.fields["warc-record-id"]: r for r in read_archives(write_archives(pages, folder, DATE), folder).collect()}
    kinds = {k[10:-1]: (r.fields["warc-type"], r.fields.get("warc-refers-to")) for k, r in read_back.items()}
    assert kinds == {"1": ("response", None), "3": ("revisit", "<urn:page:1>"), "": ("revisit", "<urn:page:1>"),
                     "2": ("response", None), "5": ("revisit", "<urn:page:2>"), "-4": ("response", None), str(2 ** 60 + 1): ("response", None)}
    big = read_back[f"<urn:page:{2 ** 60 + 1}>"]
    assert bytes(big.payload).decode() == rows[4][2]
    assert big.fields["warc-payload-digest"] == "sha1:" + base32_sha1(rows[4][2].encode())


def test_longest_rule_wins_and_models_judge_the_rest(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/x")]
    urls = ["http://Good.ORG/a?q", "http://sub.bad.org/xy", "http://notbad.org/x", "http://bad.org", None, "no scheme",
            "https://h.net/p#f", *[f"http://fine{i}.org/news" for i in range(60)], *[f"http://bad.org/x{i}" for i in range(60)]]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in filter_urls(pages, rules).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(7)] == [
        ("good.org", "/a", "org/"), ("sub.bad.org", "/xy", "bad.org/x"), ("notbad.org", "/x", "org/"), ("bad.org", "", None),
        ("", "", None), ("", "", None), ("h.net", "/p", None)]
    assert len(rows) == len(urls) and {r.verdict for r in rows.values()} == {"allow", "block"}
    assert filter_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in filter_urls(pages, []).collect()} == {"allow"}
