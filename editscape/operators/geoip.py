"""IP-to-country resolution as an equi-join on address prefixes.

Each distinct address is expanded over the prefix lengths that occur in the
block table (at most 33 for IPv4 and 129 for IPv6, so that list is bounded by
construction and is broadcast).  The expanded prefixes are equi-joined to the
blocks, and the longest matching block wins.  No range or nested-loop join is
needed, and the block table may be large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscape.functions.ip import parse_ip, parse_network


def block_prefixes(blocks: DataFrame) -> DataFrame:
    """family, prefix_len, prefix, iso2 for each valid CIDR block."""
    parsed = blocks.select(parse_network("network").alias("n"), "iso2")
    return parsed.select("n.family", "n.prefix_len", "n.prefix", "iso2").where(F.col("family").isNotNull())


def geoip_country(ips: DataFrame, blocks: DataFrame, ip_col: str = "ip") -> DataFrame:
    """ip, family, iso2 for each distinct non-null address text in ``ips``.

    iso2 is the code of the most specific containing block, NULL when no
    block contains the address or that block has no code.  Text that is not
    an address gives NULL family and iso2.

    Only the matching prefixes (a handful per address) reach the aggregation
    that picks the longest block; the addresses are joined back afterwards
    on ``ip``, by which both sides are already partitioned.
    """
    prefixes = block_prefixes(blocks)
    lengths = prefixes.select("family", "prefix_len").distinct()
    distinct_ips = ips.select(F.col(ip_col).alias("ip")).where(F.col("ip").isNotNull()).distinct()
    addrs = distinct_ips.select("ip", parse_ip("ip").alias("p")).select("ip", "p.family", "p.bits")
    candidates = addrs.join(F.broadcast(lengths), "family").select(
        "ip", "family", "prefix_len", F.expr("substring(bits, 1, prefix_len)").alias("prefix")
    )
    best = (
        candidates.join(prefixes, ["family", "prefix_len", "prefix"])
        .groupBy("ip")
        .agg(F.max_by("iso2", F.col("prefix_len")).alias("iso2"))
    )
    return addrs.select("ip", "family").join(best, "ip", "left")


def attach_countries(history: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add iso2 to history rows: the editor country of anonymous rows that carry an IP.

    Only anonymous rows with an address take part in the join, so the many
    registered rows (NULL address) never pile up in one join partition; a hot
    address is split by adaptive skew handling.
    """
    anon = F.col("contributor").isNull() & F.col("ip").isNotNull()
    with_ip = history.where(anon)
    countries = geoip_country(with_ip.select("ip"), blocks).select("ip", "iso2")
    located = with_ip.join(countries, "ip", "left")
    others = history.where(~anon).withColumn("iso2", F.lit(None).cast("string"))
    return located.unionByName(others)
