"""Column functions against Python's own parsers and hand cases."""

from __future__ import annotations

import ipaddress
import random

from pyspark.sql import functions as F

from editscape.functions import parse_ip, parse_network, revision_time, size_pretty, wiki_name
from editscape.functions.text import drop_invalid_utf8, mysql_unescape
from editscape.operators.geoip import geoip_country


def _python_ip(text):
    try:
        a = ipaddress.ip_address(text)
    except (ValueError, TypeError):
        return (None, None)
    if a.version == 6 and a.ipv4_mapped:
        a = a.ipv4_mapped
    return (a.version, bin(int(a))[2:].zfill(a.max_prefixlen))


IP_TEXTS = [
    "192.0.2.255", "2001:DB8::1", "192.0.3.0", "junk", "::ffff:10.183.39.136", "::FFFF:10.0.0.1",
    "fd00::1d67:b86:51a1:3eb9", "1:2:3:4:5:6:7:8", "1::2::3", "::", "::1", "1:2:3:4:5:6:1.2.3.4",
    "010.1.1.1", "2001:0db8:0000:0000:0000:0000:0000:0001", ":::", "1:2:3:4:5:6:7::", "1:2:3:4:5:6:7::8",
    "::ffff:1.2.3.256", "64:ff9b::1.2.3.4", "1:2:3:4:5:6:7:8:9", "12345::1", "256.1.1.1", "", None,
]


def test_parse_ip_matches_python(spark):
    rng = random.Random(3)
    texts = list(IP_TEXTS)
    for _ in range(200):
        texts.append(str(ipaddress.IPv6Address(rng.getrandbits(128))))
        texts.append(ipaddress.IPv6Address(rng.getrandbits(128)).exploded.upper())
        texts.append(str(ipaddress.IPv4Address(rng.getrandbits(32))))
    df = spark.createDataFrame([(t,) for t in texts], "ip string").select("ip", parse_ip("ip").alias("p"))
    for r in df.collect():
        assert (r.p.family, r.p.bits) == _python_ip(r.ip), r.ip


def test_geoip_most_specific_block(spark):
    blocks = spark.createDataFrame(
        [("192.0.2.0/24", "NA"), ("192.0.0.0/16", "US"), ("192.0.2.128/25", None), ("2001:db8::/32", "DE")],
        "network string, iso2 string",
    )
    ips = spark.createDataFrame(
        [("192.0.2.1",), ("192.0.2.255",), ("192.0.9.9",), ("2001:DB8::1",), ("192.0.3.0",), ("junk",),
         ("::ffff:192.0.2.5",), ("10.0.0.1",)],
        "ip string",
    )
    got = {r.ip: (r.family, r.iso2) for r in geoip_country(ips, blocks).collect()}
    assert got == {
        "192.0.2.1": (4, "NA"),
        "192.0.2.255": (4, None),
        "192.0.9.9": (4, "US"),
        "2001:DB8::1": (6, "DE"),
        "192.0.3.0": (4, "US"),
        "junk": (None, None),
        "::ffff:192.0.2.5": (4, "NA"),
        "10.0.0.1": (4, None),
    }


def test_parse_network(spark):
    rows = spark.createDataFrame([("10.0.142.0/23",), ("bad/3",), ("10.0.0.0/33",)], "n string")
    got = [tuple(r.p) for r in rows.select(parse_network("n").alias("p")).collect()]
    assert got == [(4, 23, "00001010000000001000111"), (None, None, None), (None, None, None)]


def test_revision_time_and_names(spark):
    row = spark.range(1).select(
        revision_time(F.lit("2012-07-10T04:29:43Z")).cast("string").alias("ok"),
        revision_time(F.lit("2011-02-30T00:00:00Z")).alias("bad_day"),
        revision_time(F.lit("2012-07-10 04:29:43")).alias("bad_form"),
        wiki_name(F.lit("zh-min-nan")).alias("name"),
    ).first()
    assert row.ok == "2012-07-10 04:29:43" and row.bad_day is None and row.bad_form is None
    assert row.name == "zh_min_nanwiki"


def test_size_pretty(spark):
    values = [0, 10239, 10240, 10 * 1024 * 1024 - 1, 10240 * 1024, 123456789012]
    df = spark.createDataFrame([(v,) for v in values], "b bigint").select(size_pretty("b").alias("s"))
    assert [r.s for r in df.collect()] == ["0 bytes", "10239 bytes", "10 kB", "10240 kB", "10 MB", "115 GB"]


def test_drop_invalid_utf8_matches_python(spark):
    rng = random.Random(5)
    # made-up byte strings: valid text with random stray bytes inserted
    samples = [b"abc", "Пример ✓ 😀 �".encode(), b"a\xffb", b"\xe2\x82A", b"\xed\xa0\x80x", b"\xc0\x80", b"\xf4\x90\x80\x80"]
    for _ in range(200):
        base = bytearray(rng.choice(["héllo", "日本語", "😀x", "plain"]).encode())
        for _ in range(rng.randint(0, 4)):
            base.insert(rng.randint(0, len(base)), rng.randint(0x80, 0xFF))
        samples.append(bytes(base))
    df = spark.createDataFrame([(bytearray(s),) for s in samples], "b binary").select("b", drop_invalid_utf8("b").alias("t"))
    for r in df.collect():
        assert r.t == bytes(r.b).decode("utf-8", errors="ignore")


def test_mysql_unescape(spark):
    df = spark.createDataFrame([(r"O\'B\\n\n\t\Z\0\x",), ("plain",)], "s string")
    got = [r.u for r in df.select(mysql_unescape(F.col("s")).alias("u")).collect()]
    assert got == ["O'B\\n\n\t\x1a\x00x", "plain"]
