"""IPv4 and IPv6 text to fixed-width bit strings, for prefix matching by equi-join.

Spark has no 128-bit integer type, so addresses are compared as bit strings:
32 characters for IPv4, 128 for IPv6.  A network ``a/n`` matches an address
when the first ``n`` characters agree.

Intermediate values are bound once with ``let`` (a one-element ``transform``),
so the expressions stay linear in size even when the optimizer inlines them
into pushed-down filters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
#: Dotted IPv4 without leading zeros in an octet.
IPV4_PATTERN = rf"^({_OCTET}\.){{3}}{_OCTET}$"
#: IPv6 text ending in a dotted IPv4 part (``::ffff:1.2.3.4``).
IPV6_WITH_IPV4_TAIL = rf"^[0-9a-f:]*:({_OCTET}\.){{3}}{_OCTET}$"
#: First 96 bits of an IPv4-mapped IPv6 address (``::ffff:0:0/96``).
IPV4_MAPPED_PREFIX = "0" * 80 + "1" * 16


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _ipv4_bits(text: Column) -> Column:
    return F.array_join(F.transform(F.split(text, r"\."), lambda o: F.lpad(F.conv(o, 10, 2), 8, "0")), "")


def _hex_group(a: Column, b: Column) -> Column:
    return F.lower(F.conv((a.cast("int") * 256 + b.cast("int")).cast("string"), 10, 16))


def _without_ipv4_tail(low: Column) -> Column:
    """IPv6 text with a trailing dotted IPv4 part rewritten as two hex groups; NULL if that part is bad."""
    rewritten = let(
        F.split(F.regexp_extract(low, r"([^:]*)$", 1), r"\."),
        lambda t: F.concat(
            F.regexp_replace(low, r"[^:]*$", ""), _hex_group(t[0], t[1]), F.lit(":"), _hex_group(t[2], t[3])
        ),
    )
    return F.when(~low.contains("."), low).when(low.rlike(IPV6_WITH_IPV4_TAIL), rewritten)


def _expand(s: Column) -> Column:
    """Eight hex groups of IPv6 text without a dotted part, or NULL when invalid."""
    empty = F.array().cast("array<string>")

    def groups_of(part: Column) -> Column:
        return F.when(part == "", empty).otherwise(F.split(part, ":"))

    def from_halves(h: Column) -> Column:
        return let(
            F.struct(groups_of(h[0]).alias("l"), groups_of(h[1]).alias("r")),
            lambda lr: F.when(
                F.size(lr["l"]) + F.size(lr["r"]) <= 7,
                F.concat(lr["l"], F.array_repeat(F.lit("0"), 8 - F.size(lr["l"]) - F.size(lr["r"])), lr["r"]),
            ),
        )

    groups = let(
        F.split(s, "::"),
        lambda h: F.when(F.size(h) == 1, F.split(s, ":")).when(F.size(h) == 2, from_halves(h)),
    )
    return let(
        groups,
        lambda g: F.when((F.size(g) == 8) & F.forall(g, lambda x: x.rlike("^[0-9a-f]{1,4}$")), g),
    )


def ipv6_groups(text: Column) -> Column:
    """The eight hex groups (lower case) of IPv6 text, NULL when the text is not IPv6."""
    return let(_without_ipv4_tail(F.lower(text)), _expand)


def _ipv6_bits(groups: Column) -> Column:
    return F.array_join(F.transform(groups, lambda g: F.lpad(F.conv(g, 16, 2), 16, "0")), "")


def parse_ip(text: Column | str) -> Column:
    """struct<family int, bits string> for address text; both NULL when it is not an address.

    IPv6 is accepted in any valid form (case, compression, leading zeros,
    embedded dotted tail).  An IPv4-mapped IPv6 address (``::ffff:a.b.c.d``)
    is reported as the IPv4 address a.b.c.d.
    """
    c = F.col(text) if isinstance(text, str) else text
    null = F.struct(F.lit(None).cast("int").alias("family"), F.lit(None).cast("string").alias("bits"))

    def from_v6(bits6: Column) -> Column:
        mapped = bits6.startswith(IPV4_MAPPED_PREFIX)
        return F.when(bits6.isNull(), null).otherwise(
            F.struct(
                F.when(mapped, 4).otherwise(6).cast("int").alias("family"),
                F.when(mapped, F.substring(bits6, 97, 32)).otherwise(bits6).alias("bits"),
            )
        )

    v4 = F.struct(F.lit(4).cast("int").alias("family"), _ipv4_bits(c).alias("bits"))
    v6 = let(let(ipv6_groups(c), lambda g: F.when(g.isNotNull(), _ipv6_bits(g))), from_v6)
    return F.when(c.isNull(), null).when(c.rlike(IPV4_PATTERN), v4).otherwise(v6)


def parse_network(cidr: Column | str) -> Column:
    """struct<family int, prefix_len int, prefix string> for CIDR text, NULLs when invalid.

    The family follows the written form: IPv4 blocks match only IPv4
    addresses and IPv6 blocks only IPv6 addresses.
    """
    c = F.col(cidr) if isinstance(cidr, str) else cidr

    def build(n: Column) -> Column:
        addr, plen = n["addr"], n["plen"]
        is4 = addr.rlike(IPV4_PATTERN)
        return let(
            F.when(is4, _ipv4_bits(addr)).otherwise(let(ipv6_groups(addr), lambda g: F.when(g.isNotNull(), _ipv6_bits(g)))),
            lambda bits: let(
                F.when(is4, 4).when(bits.isNotNull(), 6),
                lambda fam: let(
                    fam.isNotNull() & plen.isNotNull() & (plen <= F.when(fam == 4, 32).otherwise(128)),
                    lambda ok: F.struct(
                        F.when(ok, fam).cast("int").alias("family"),
                        F.when(ok, plen).alias("prefix_len"),
                        F.when(ok, F.substring(bits, F.lit(1), plen)).alias("prefix"),
                    ),
                ),
            ),
        )

    parts = F.struct(
        F.regexp_extract(c, r"^([^/]+)/", 1).alias("addr"),
        F.regexp_extract(c, r"/([0-9]{1,3})$", 1).try_cast("int").alias("plen"),
    )
    return let(parts, build)
