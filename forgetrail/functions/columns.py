"""Column expressions shared by every job.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp layouts found in the archive: ISO 8601 with an offset or "Z"
# (optional fraction), and the oldest generation's "2011/05/01 12:00:06 -0700".
ISO_OFFSET_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
SLASHED_OFFSET_FORMAT = "yyyy/MM/dd HH:mm:ss Z"
# ISO 8601 also allows leaving out the seconds, and any number of fraction digits.
LONG_FRACTION_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d+(Z|[+-]\d{2}:\d{2})$"
ISO_MINUTES_FORMAT = "yyyy-MM-dd'T'HH:mmXXX"

# Host prefixes removed from repository URLs in the flat extracts, tried in
# this order; only the first one that matches is removed.
EXTRACT_URL_PREFIXES = (
    "https://codehub.example/",
    "https://api.codehub.example/repos/",
    "https://api.codehub-dev.example/repos/",
    "https://api.codehub.example/",
)

# Web and API roots of the code host.
WEB_ROOT = "https://codehub.example/"
API_REPOS_ROOT = "https://api.codehub.example/repos/"

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str) -> Column:
    """Parse archive timestamp text into an instant; anything unrecognised is null.

    The fifth character tells the two layouts apart, so each value is parsed
    once; a failed parse is far costlier than the test.
    """
    c = _col(c)
    return F.when(F.substring(c, 5, 1) == "/", F.try_to_timestamp(c, F.lit(SLASHED_OFFSET_FORMAT))).otherwise(
        F.coalesce(
            F.try_to_timestamp(c, F.lit(ISO_OFFSET_FORMAT)),
            F.when(c.rlike(LONG_FRACTION_PATTERN), c.try_cast("timestamp")),
            F.try_to_timestamp(c, F.lit(ISO_MINUTES_FORMAT)),
        )
    )


def localize(c: Column | str, zone: str = "UTC") -> Column:
    """Read a naive wall-clock time as being in ``zone`` and return the UTC instant."""
    return F.to_utc_timestamp(_col(c), zone)


def unwrap_login(c: Column | str) -> Column:
    """A login given either as plain text or as a serialised user object."""
    c = _col(c)
    return F.when(c.startswith("{"), F.get_json_object(c, "$.login")).otherwise(c)


def repo_key(url: Column | str) -> Column:
    """``owner/name`` from the last two path segments of a URL or key; null if there are fewer. A host is no segment.

    Plain string functions, with a regular expression only for the rare value
    that ends in a slash: this runs on every candidate of every event.
    """
    u = _col(url)
    trimmed = F.when(u.endswith("/"), F.regexp_replace(u, "/+$", "")).otherwise(u)
    key = F.substring_index(trimmed, "/", -2)
    has_both = (F.instr(key, "/") > 1) & ~key.endswith("/") & ~trimmed.endswith(F.concat(F.lit("://"), key))
    return F.when(has_both, key)


def key_owner(key: Column | str) -> Column:
    return F.split_part(_col(key), F.lit("/"), F.lit(1))


def key_name(key: Column | str) -> Column:
    return F.split_part(_col(key), F.lit("/"), F.lit(2))


def web_url(key: Column | str) -> Column:
    return F.concat(F.lit(WEB_ROOT), _col(key))


def api_repo_url(key: Column | str) -> Column:
    return F.concat(F.lit(API_REPOS_ROOT), _col(key))


def compare_api_url(url: Column | str) -> Column:
    """API form of a web compare URL ``https://codehub.example/o/n/compare/a...b``; null otherwise."""
    url = _col(url)
    pattern = r"^https://codehub\.example/([^/]+/[^/]+/compare/[^/]+)$"
    return F.when(url.rlike(pattern), F.concat(F.lit(API_REPOS_ROOT), F.regexp_extract(url, pattern, 1)))


def strip_host(url: Column | str, prefixes: Sequence[str] = EXTRACT_URL_PREFIXES) -> Column:
    """Remove the first matching host prefix; other values are returned unchanged."""
    url = _col(url)
    out = None
    for p in prefixes:
        branch = F.substring(url, len(p) + 1, 1 << 30)
        out = F.when(url.startswith(p), branch) if out is None else out.when(url.startswith(p), branch)
    return out.otherwise(url)


def first_present(cands: Sequence[Column]) -> Column:
    return F.coalesce(*cands)


def disagree(cands: Sequence[Column]) -> Column:
    """True when the non-null candidates hold more than one distinct value."""
    return F.size(F.array_distinct(F.array_compact(F.array(*cands)))) > 1


def reconcile(cands: Sequence[Column]) -> tuple[Column, Column]:
    """First non-null candidate and whether the non-null candidates disagree."""
    return first_present(cands), disagree(cands)


def blank_to_null(c: Column | str) -> Column:
    """Null for values that flat exports use to mean missing: empty, blank or ``nan``."""
    c = _col(c)
    return F.when(c.isNull() | (F.trim(c) == "") | (c == "nan"), F.lit(None).cast("string")).otherwise(c)


def whole_number(c: Column | str) -> Column:
    """A count written as text (``12`` or ``12.0``) as a long; null unless it is a whole number."""
    d = _col(c).try_cast("double")
    return F.when(d.isNotNull() & (d == F.floor(d)) & (F.abs(d) < 9.2e18), d.cast("long"))


def file_extension(path: Column | str) -> Column:
    """Text after the last dot of the base name; empty for dotfiles and names without a dot."""
    return F.regexp_extract(_col(path), r"(?:^|/)\.*[^./][^/]*\.([^./]+)$", 1)


def peak_index(histogram: Column | str) -> Column:
    """Zero-based position of the first maximum of an array; null when empty or null."""
    h = _col(histogram)
    return F.when(F.size(h) > 0, (F.array_position(h, F.array_max(h)) - 1).cast("int"))


def epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts).cast("timestamp"))


def elapsed(start: Column | str, end: Column | str, unit: str) -> Column:
    """``end - start`` in minutes, hours or days, rounded half away from zero to 2 places.

    Whole units and the rest are rounded apart, on whole microseconds, so a
    value exactly half-way between two hundredths always rounds outward and no other does.
    """
    per_unit = {"minutes": 60, "hours": 3_600, "days": SECONDS_PER_DAY}[unit] * MICROS_PER_SECOND
    micros = epoch_micros(end) - epoch_micros(start)
    rest = F.abs(micros) % per_unit
    hundredths = F.round((F.abs(micros) - rest) / per_unit) * 100 + F.floor((rest * 200 + per_unit) / (2 * per_unit))
    return F.when(micros < 0, -hundredths).otherwise(hundredths) / 100


def days_between(start: Column | str, end: Column | str) -> Column:
    """Unrounded ``(end - start)`` in days: seconds divided by 86,400."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(float(MICROS_PER_SECOND * SECONDS_PER_DAY))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day 0-23 in UTC, independent of the session time zone."""
    return F.pmod(F.floor(epoch_micros(ts) / F.lit(3_600 * MICROS_PER_SECOND)), F.lit(24)).cast("int")


def to_flag(c: Column | str) -> Column:
    """1 for ``true``/``1``, 0 for ``false``/``0`` (any case, blanks trimmed), else null."""
    v = F.lower(F.trim(_col(c)))
    return F.when(v.isin("true", "1"), F.lit(1)).when(v.isin("false", "0"), F.lit(0)).otherwise(F.lit(None).cast("int"))


def has_any_label(labels: Column | str, wanted: Iterable[str]) -> Column:
    """True when any label equals a wanted one exactly (case and blanks count)."""
    return F.coalesce(F.arrays_overlap(F.array_compact(_col(labels)), F.array(*[F.lit(w) for w in wanted])), F.lit(False))


def event_id(file_name: Column | str, file_pos: Column | str) -> Column:
    """Stable event identity: source file name, '#', and the zero-padded position in that file."""
    return F.concat(_col(file_name), F.lit("#"), F.lpad(_col(file_pos).cast("string"), 10, "0"))
