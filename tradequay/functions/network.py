"""Column functions for IP addresses and shop URLs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradequay.functions.columns import ColumnOrName, as_column

# Prefixes of private, loopback, link-local, documentation and multicast addresses, which are excluded from lookups.
PRIVATE_PREFIXES = (
    "0.",
    "10.",
    *(f"100.{n}." for n in range(64, 128)),
    "127.",
    "169.254.",
    *(f"172.{n}." for n in range(16, 32)),
    "192.168.",
    "198.18.",
    "198.19.",
    "198.51.100.",
    "203.0.113.",
    "224.",
    "240.",
)

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"


def is_private_ip(address: ColumnOrName) -> Column:
    return as_column(address).rlike(
        rf"\A(?:::1\z|{'|'.join(map(re.escape, PRIVATE_PREFIXES))})"
    )


def ipv4_to_long(address: ColumnOrName) -> Column:
    """Convert a dotted IPv4 address to its unsigned 32-bit value. Invalid input returns null."""
    address = as_column(address)
    octets = F.split(address, r"\.").try_cast("array<bigint>")
    ip_value = sum(F.shiftleft(F.get(octets, n), 24 - 8 * n) for n in range(4))
    return F.when(address.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"), ip_value)


def to_base_url(domain: ColumnOrName) -> Column:
    """Convert a shop domain to a base URL with a scheme and no trailing slashes."""
    domain = F.rtrim(as_column(domain), F.lit("/"))
    return F.when(domain.ilike("http%"), domain).otherwise(
        F.concat(F.lit("https://"), domain)
    )


def strip_url_scheme(url: ColumnOrName) -> Column:
    """Lowercase a URL and remove every occurrence of ``https://`` and ``http://``."""
    return F.replace(
        F.replace(F.lower(as_column(url)), F.lit("https://")), F.lit("http://")
    )
