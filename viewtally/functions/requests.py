"""Column functions over web request fields and raw log text.

All of them are built from Spark's own expressions, so they stay inside whole-stage code
generation and never ship rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address prefixes of the site's own servers and proxies. Compared as plain text prefixes.
INTERNAL_PREFIXES = (
    "10.128.0.",
    "208.80.152.",
    "208.80.153.",
    "208.80.154.",
    "208.80.155.",
    "91.198.174.",
)

# Requests for this path prefix are login redirects, not page views.
AUTO_LOGIN_PREFIX = "/wiki/Special:CentralAutoLogin/"

# Device families looked for, case-sensitively, in the user-agent text.
DEVICE_FAMILIES = ("Windows", "iPhone", "iPad", "Android", "Macintosh")

# Project name to short suffix, as used in the compact dump naming of the projects.
PROJECT_SHORT_NAMES = {
    "wikipedia": "",
    "wikibooks": ".b",
    "wiktionary": ".d",
    "wikimediafoundation": ".f",
    "wikimedia": ".m",
    "wikinews": ".n",
    "wikiquote": ".q",
    "wikisource": ".s",
    "wikiversity": ".v",
    "wikivoyage": ".voy",
    "mediawiki": ".w",
    "wikidata": ".wd",
}

# Exactly three dot-separated labels, the last one "org", with any number of trailing dots.
# \z rather than $ so that a trailing line break does not count as the end.
_HOST_PATTERN = r"^([^.]*)\.([^.]*)\.org\.*\z"

# yyyy-MM-dd, then optionally 'T' or a space and HH, then :mm, :ss and .SSS in turn.
_DT_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2})(?::(\d{2})(?::(\d{2})(?:\.(\d{3}))?)?)?)?\z"

_SITE_PATTERN = r"sitename=(.*?)&"
_USER_AGENT_PATTERN = r'"user_agent":(.*?)",'

_MS_PER_HOUR = 3_600_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def host_language_project(uri_host: Column | str) -> tuple[Column, Column]:
    """Language and project of a host ``<language>.<project>.org``; ``unknown`` twice otherwise.

    Trailing dots are ignored, case is kept, and every other shape (mobile hosts with four
    labels, ports, upper-case ``ORG``, two labels, the empty host) gives ``unknown``.
    """
    host = _col(uri_host)
    matches = host.rlike(_HOST_PATTERN)
    language = F.when(matches, F.regexp_extract(host, _HOST_PATTERN, 1)).otherwise(F.lit("unknown"))
    project = F.when(matches, F.regexp_extract(host, _HOST_PATTERN, 2)).otherwise(F.lit("unknown"))
    return language, project


def article_path(uri_path: Column | str) -> Column:
    """The path up to its first ``#`` when it starts with ``/wiki``; ``unknown`` otherwise."""
    path = _col(uri_path)
    return F.when(path.startswith("/wiki"), F.substring_index(path, "#", 1)).otherwise(
        F.lit("unknown")
    )


def valid_dt(dt: Column | str) -> Column:
    """True when ``dt`` has the accepted shape and names a real calendar time."""
    return hour_bucket(dt).isNotNull()


def hour_bucket(dt: Column | str) -> Column:
    """Whole hours since 1970-01-01 00:00 UTC of a ``dt`` text, null where ``epoch_millis`` is.

    Integral division truncates toward zero, so half an hour before the epoch is hour 0.
    """
    return (epoch_millis(dt) / F.lit(_MS_PER_HOUR)).cast("long")


def epoch_millis(dt: Column | str) -> Column:
    """Milliseconds since 1970-01-01 00:00 UTC of a ``dt`` text.

    The text is read field by field, so the session time zone plays no part. A text of another
    shape, an impossible date or time, or null gives null. One pattern test checks the shape;
    every accepted shape keeps its fields at fixed places, so they are cut out by position
    rather than by running the pattern again for each one.
    """
    text = _col(dt)
    shaped = text.rlike(_DT_PATTERN)
    size = F.length(text)

    def number(start: int, width: int) -> Column:
        # A field the text stops before is zero: "2024-01-02T05" has no minutes.
        present = size >= F.lit(start + width - 1)
        return F.when(present, F.substring(text, start, width).cast("int")).otherwise(F.lit(0))

    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    hh, mm, ss, ms = number(12, 2), number(15, 2), number(18, 2), number(21, 3)
    in_range = (hh < 24) & (mm < 60) & (ss < 60)
    millis = (
        F.datediff(day, F.lit("1970-01-01").cast("date")).cast("long") * F.lit(86_400_000)
        + hh.cast("long") * F.lit(_MS_PER_HOUR)
        + mm.cast("long") * F.lit(60_000)
        + ss.cast("long") * F.lit(1_000)
        + ms.cast("long")
    )
    return F.when(shaped & day.isNotNull() & in_range, millis)


def plain_number(text: Column | str) -> Column:
    """A decimal number, with or without exponent, as a double; null for any other text."""
    shaped = _col(text).rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z")
    return F.when(shaped, _col(text).try_cast("double"))


def whole_number(text: Column | str) -> Column:
    """A number of digits alone that fits 64 bits; null for any other text."""
    return F.when(_col(text).rlike(r"^[0-9]+\z"), _col(text).try_cast("long"))


def dir_hour(year: Column | str = "year", month: Column | str = "month",
             day: Column | str = "day", hour: Column | str = "hour") -> Column:
    """Hours since 1970-01-01 00:00 UTC of an hourly directory ``(year, month, day, hour)``."""
    date = F.make_date(_col(year), _col(month), _col(day))
    return F.datediff(date, F.lit("1970-01-01").cast("date")).cast("long") * F.lit(24) + _col(
        hour
    ).cast("long")


def is_internal_address(ip: Column | str) -> Column:
    """True when the address starts with one of the internal prefixes (plain text compare)."""
    address = _col(ip)
    test = F.lit(False)
    for prefix in INTERNAL_PREFIXES:
        test = test | address.startswith(prefix)
    return test


def is_external(ip: Column | str, x_forwarded_for: Column | str) -> Column:
    """False for an internal address that came with no forwarded-for header (``-``)."""
    return ~(is_internal_address(ip) & (_col(x_forwarded_for) == "-"))


def project_short_name(project: Column | str) -> Column:
    """Short suffix of a known project name; null for any name outside the fixed map."""
    pairs = []
    for name, short in PROJECT_SHORT_NAMES.items():
        pairs += [F.lit(name), F.lit(short)]
    return F.try_element_at(F.create_map(*pairs), _col(project))


def site_extract(value: Column | str) -> Column:
    """Whole first match of ``sitename=(.*?)&`` in the raw text, else ``no_sitename``."""
    match = F.regexp_extract(_col(value), _SITE_PATTERN, 0)
    return F.when(match == "", F.lit("no_sitename")).otherwise(match)


def user_agent_extract(value: Column | str) -> Column:
    """Whole first match of ``"user_agent":(.*?)",`` in the raw text, else ``no_ua``."""
    match = F.regexp_extract(_col(value), _USER_AGENT_PATTERN, 0)
    return F.when(match == "", F.lit("no_ua")).otherwise(match)


def percent_decoded(article: Column | str) -> Column:
    """The text with ``%XX`` escapes decoded as UTF-8 bytes; unchanged if it does not decode.

    ``+`` stays ``+``: it is protected before decoding, since URL decoding reads it as a space.
    A ``%`` not followed by two hex digits, or a run of escapes whose bytes are not UTF-8,
    leaves the text as it is. Each maximal run of escapes decodes on its own, so checking the
    runs one by one is the same as checking the decoded bytes.
    """
    text = _col(article)
    well_formed = ~text.rlike(r"%(?![0-9A-Fa-f]{2})")
    runs = F.regexp_extract_all(text, F.lit(r"((?:%[0-9A-Fa-f]{2})+)"), F.lit(1))
    utf8 = F.forall(runs, lambda run: F.is_valid_utf8(F.unhex(F.replace(run, F.lit("%"), F.lit("")))))
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(well_formed & utf8 & decoded.isNotNull(), decoded).otherwise(text)
