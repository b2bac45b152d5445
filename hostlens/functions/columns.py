"""Column expressions shared by the jobs.  All are built-in Spark SQL
functions, so they run in the JVM; those with lambdas are interpreted there."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"
_IPV6_CHARS = r"^[0-9a-f:]*(:[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})?$"
DOTTED_QUAD = r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}"


def _ipv4_value(text: Column) -> Column:
    """The 32-bit value of a dotted quad (validated by the caller)."""
    parts = F.split(text, r"\.")
    value = F.lit(0).cast("long")
    for i in range(4):
        value = value * 256 + F.get(parts, i).cast("long")
    return value


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def _quad_as_groups(a: Column) -> Column:
    """Rewrite an embedded dotted quad at the end as two hex groups."""
    quad = F.regexp_extract(a, r"([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})$", 1)
    digits = F.lower(F.lpad(F.hex(_ipv4_value(quad)), 8, "0"))
    return F.when(quad.rlike(IPV4_PATTERN), F.concat(
        F.regexp_replace(a, r"[0-9.]+$", ""),
        _let(digits, lambda d: F.concat(F.substring(d, 1, 4), F.lit(":"), F.substring(d, 5, 4))))).otherwise(a)


def _ipv6_hex(addr: Column) -> Column:
    """32 hex digits for an IPv6 text, NULL when it is not a valid address."""
    none = F.array().cast("array<string>")

    def groups(text: Column) -> Column:
        return F.when(text == "", none).otherwise(F.split(text, ":", -1))

    def joined(full: Column) -> Column:
        valid = (F.size(full) == 8) & F.forall(full, lambda g: F.length(g).between(1, 4))
        return F.when(valid, F.array_join(F.transform(full, lambda g: F.lpad(g, 4, "0")), ""))

    def filled(ends: Column) -> Column:
        missing = 8 - F.size(ends["head"]) - F.size(ends["tail"])
        return F.when(missing >= 1, F.concat(ends["head"], F.array_repeat(F.lit("0"), missing), ends["tail"]))

    def value(a: Column) -> Column:
        halves = F.split(a, "::", -1)
        ends = F.struct(groups(F.get(halves, 0)).alias("head"), groups(F.get(halves, 1)).alias("tail"))
        full = F.when(F.size(halves) == 1, groups(a)).when(F.size(halves) == 2, _let(ends, filled))
        return F.when(a.rlike(_IPV6_CHARS), _let(full, joined))

    return _let(F.lower(addr), lambda a: _let(_quad_as_groups(a), value))


def ip_sort_key(address: Column) -> Column:
    """Sort key that orders addresses the way network addresses sort:
    IPv4 numerically, then IPv6 by 128-bit value, then other text by binary
    order.  The key is a struct (kind, v4, v6, text); compare it directly.
    Materialise it as a column before sorting: a computed sort expression
    is re-evaluated by every comparison."""
    v4 = F.when(address.rlike(IPV4_PATTERN), _ipv4_value(address))
    v6 = F.when(address.contains(":"), _ipv6_hex(address))

    def key(k: Column) -> Column:
        kind = F.when(k["v4"].isNotNull(), 0).when(k["v6"].isNotNull(), 1).otherwise(2)
        return F.struct(kind.alias("kind"), F.coalesce(k["v4"], F.lit(0)).alias("v4"),
                        F.coalesce(k["v6"], F.lit("")).alias("v6"),
                        F.when(kind == 2, k["text"]).otherwise(F.lit("")).alias("text"))

    return _let(F.struct(v4.alias("v4"), v6.alias("v6"), address.alias("text")), key)


def extract_ipv4(text: Column) -> Column:
    """Every dotted quad in the text, left to right (no range check)."""
    return F.regexp_extract_all(text, F.lit(DOTTED_QUAD), 0)


def port_list(text: str | None) -> list[int]:
    """Parse a user port list: split on commas, trim, keep all-digit items.

    An empty result means the port filter is dropped.  This parses one
    request parameter on the driver, not table data.
    """
    if not text:
        return []
    items = [p.strip() for p in text.split(",")]
    return [int(p) for p in items if p and p.isascii() and p.isdigit()]


def plugin_ref(plugin_id: Column | int) -> Column:
    """Reference name of a scanner plugin: ``NSS-`` followed by its id."""
    pid = F.lit(plugin_id) if isinstance(plugin_id, int) else plugin_id
    return F.concat(F.lit("NSS-"), pid.cast("string"))


def display(col: Column, default: str = "-", width: int | None = 100,
            ellipsis: bool = True) -> Column:
    """Viewer rendering of a text value: NULL or '' shows ``default``;
    longer values are cut at ``width`` characters (plus '...')."""
    shown = F.coalesce(F.nullif(col, F.lit("")), F.lit(default))
    if width is None:
        return shown
    cut = F.substring(shown, 1, width)
    if ellipsis:
        cut = F.concat(cut, F.lit("..."))
    return F.when(F.length(shown) > width, cut).otherwise(shown)


def epoch_to_text(seconds: Column, fmt: str = "yyyy/MM/dd HH:mm:ss") -> Column:
    """Render epoch seconds in UTC regardless of the session time zone."""
    ntz = F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.date_format(ntz, fmt)


def duration_text(start: Column, end: Column) -> Column:
    """Whole minutes, ':', and the remaining seconds as two digits."""
    d = end - start
    return F.when(d.isNotNull(), F.format_string(
        "%d:%02d", F.floor(d / 60).cast("long"), F.pmod(d, F.lit(60)).cast("long")))


def url_ancestors(url: Column) -> Column:
    """Every prefix of ``url`` that ends just before a '/', with ASCII letters
    lower-cased, so a ``lower(url) LIKE lower(base) || '/%'`` test becomes an
    equi-join of ``lower(base)`` with one of these prefixes."""
    low = ascii_lower(url)
    positions = F.filter(
        F.sequence(F.lit(1), F.greatest(F.length(low), F.lit(1))),
        lambda i: F.substring(low, i, 1) == "/")
    return F.transform(positions, lambda i: F.substring(low, F.lit(1), i - 1))


def is_scheme_prefix(prefix: Column) -> Column:
    """True for prefixes every URL of a scheme shares (``''``, ``http:`` and
    ``http:/``); joins salt these keys so one key never holds every row."""
    return (prefix == "") | prefix.endswith(":") | prefix.endswith(":/")


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only, as SQLite's case-insensitive LIKE does."""
    return F.translate(col, _UPPER, _LOWER)
