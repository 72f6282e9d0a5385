"""WARC archives: exact round trips and salvage of damaged files."""

import hashlib

from flowlens.llm.warc import read_archives, record, salvage, with_first_copies, write_archives


def test_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 30
    pages = [(5, "http://a/ b\r\n", long), (3, None, long), (9, "u", long), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (6, "u", "")]
    pages += [(7, "u", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 9), (None, "u", long), (8, "u", "\x00\x1f\x8b" * 70)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_archives(with_first_copies(df), str(tmp_path / "w"))
    rows = {r.headers["WARC-Record-ID"]: r for r in read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(rows) == len(pages)
    for page, _, html in pages:
        r, body = rows[f"<urn:page:{'' if page is None else page}>"], (html or "").encode()
        assert r.headers["WARC-Payload-Digest"] == "sha256:" + hashlib.sha256(body).hexdigest()
        assert int(r.headers["WARC-Payload-Length"]) == len(body)
        revisit = page in (5, 9)
        assert r.headers["WARC-Type"] == ("revisit" if revisit else "response")
        assert r.headers.get("WARC-Refers-To") == ("<urn:page:3>" if revisit else None)
        assert bytes(r.payload) == (b"" if revisit else body)
    write_archives(with_first_copies(df.limit(0)), str(tmp_path / "e"))
    assert read_archives(spark, str(tmp_path / "e")).count() == 0


def made(number, text=b"payload "):
    body = text * (number + 1)
    return record(number, "u", body, hashlib.sha256(body).hexdigest(), None, "2020-01-01T00:00:00Z")


def read(data):
    found = list(salvage(data))
    return [h["WARC-Record-ID"][10:-1] for _, _, h, _ in found if h], [(at, size) for at, size, h, _ in found if not h]


def test_salvage_skips_damage():
    """Deliberately damaged archives: the records around the damage come back."""
    import zlib

    members = [made(i, b"some text %d " % i) for i in range(6)]
    size = len(members[0])
    assert read(b"".join(members)) == (list("012345"), [])
    broken = bytearray(members[2])
    broken[len(broken) // 2] ^= 0x55
    data = b"".join([*members[:2], bytes(broken), *members[3:]])
    assert read(data) == (list("01345"), [(size + len(members[1]), len(members[2]))])
    assert read(members[0] + b"junk \x1f\x8b\x08 junk" + members[1][:40] + members[3]) == (list("03"), [(size, 53)])
    assert read(members[0] + members[1][:-9]) == (["0"], [(size, len(members[1]) - 9)])
    assert read(b"") == ([], []) and read(b"not an archive") == ([], [(0, 14)])
    plain = [zlib.decompress(m, 31) for m in members]
    assert read(b"".join(plain)) == (list("012345"), [])
    short = plain[1].replace(b"Content-Length: ", b"Content-Length: 9")
    assert read(plain[0] + short + plain[2]) == (list("02"), [(len(plain[0]), len(short))])
    assert read(plain[0] + plain[1].replace(b"text", b"tEXt") + plain[2])[0] == list("02")


def test_salvage_inside_a_shared_member():
    """Deliberately damaged archives whose records share one gzip member."""
    import random
    import zlib

    plain = [zlib.decompress(made(i, b"%d some text" % i * 40), 31) for i in range(6)]

    def member(*parts):
        pack = zlib.compressobj(wbits=31)
        return pack.compress(b"".join(parts)) + pack.flush()

    shared = member(*plain[:4])
    assert read(shared + member(plain[4], b"\r\n")) == (list("01234"), [])
    bad = plain[1].replace(b"some text", b"some tEXt", 1)
    assert read(member(plain[0], bad, plain[2]) + member(plain[3])) == (list("023"), [(0, len(bad.strip()))])
    wrong = plain[1].replace(b"WARC-Payload-Length: ", b"WARC-Payload-Length: 7")
    assert read(member(plain[0], wrong, plain[2])) == (list("02"), [(0, len(wrong.strip()))])
    noise = [record(i, "u", body := random.Random(i).randbytes(90_000), hashlib.sha256(body).hexdigest(), None, "x") for i in range(3)]
    one = bytearray(member(*(zlib.decompress(x, 31) for x in noise)))
    one[len(one) * 5 // 6] ^= 0x55
    names, gaps = read(bytes(one) + made(5))
    assert names[0] == "0" and names[-1] == "5" and "2" not in names and gaps == [(0, len(one))]
