"""Display labels: hours and minutes, minutes, day-first times, HTML-safe text.

All are native Column expressions, so they stay inside whole-stage codegen.
``compat=True`` reproduces the quirks of the original report text for users who
diff old and new output: NULL numbers print bare units, and exact hours of 19
and of 21 or more print one hour too many.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact hours, in seconds, that the original report spared the carry: 0 to 18
# hours and 20 hours.  Other exact hours printed one hour too many.
_SPARED_EXACT_HOURS = [h * 3600 for h in range(0, 19)] + [20 * 3600]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` as a long (negative if end is earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def round_half_up(x: Column | str) -> Column:
    """Rounds half away from zero to a long, as the original report's ROUND did."""
    return F.round(_col(x).cast("double"), 0).cast("long")


def minutes_up(seconds: Column | str) -> Column:
    """Seconds to whole minutes, rounded up."""
    return F.ceil(_col(seconds).cast("double") / F.lit(60.0)).cast("long")


def hours_minutes_label(seconds: Column | str, compat: bool = False) -> Column:
    """'<H>hh : <M>mi' with m = ceil(s / 60), H = m div 60 and M = m mod 60.

    Minutes never reach 60: 3541 and 3600 seconds both give '1hh : 0mi'.  The
    label takes fractional seconds too (an unrounded mean).  NULL gives NULL.
    """
    s = _col(seconds)
    m = minutes_up(s)
    hours = F.floor(m / F.lit(60)).cast("long")
    label = F.concat(hours.cast("string"), F.lit("hh : "), F.pmod(m, F.lit(60)).cast("string"), F.lit("mi"))
    if not compat:
        return label
    exact_hour = (s.cast("double") % F.lit(3600.0)) == F.lit(0.0)
    misprinted = exact_hour & ~s.cast("double").isin([float(v) for v in _SPARED_EXACT_HOURS])
    shifted = F.concat((hours + F.lit(1)).cast("string"), F.lit("hh : 0mi"))
    return F.when(s.isNull(), F.lit("hh : mi")).when(misprinted, shifted).otherwise(label)


def minutes_label(minutes: Column | str, compat: bool = False) -> Column:
    """'<N> mi'; NULL gives NULL (' mi' with ``compat``)."""
    n = _col(minutes)
    label = F.concat(n.cast("long").cast("string"), F.lit(" mi"))
    return F.coalesce(label, F.lit(" mi")) if compat else label


def time_label(ts: Column | str) -> Column:
    """Day-first time cut to the minute: 'dd-MM-yyyy HH:mm'."""
    return F.date_format(_col(ts), "dd-MM-yyyy HH:mm")


def day_label(ts: Column | str) -> Column:
    """Day-first date with dots: 'dd.MM.yyyy'."""
    return F.date_format(_col(ts), "dd.MM.yyyy")


def html_text(value: Column | str) -> Column:
    """Text safe inside an HTML element: & < > and double quote escaped; NULL gives ''."""
    v = _col(value).cast("string")
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        v = F.replace(v, F.lit(raw), F.lit(entity))
    return F.coalesce(v, F.lit(""))


def floor_minute(ts: Column | str) -> Column:
    """The timestamp cut to its minute, computed on wall-clock fields (no time-zone shift)."""
    t = _col(ts)
    return F.timestamp_add("SECOND", -F.second(t), t)


def floor_hour(ts: Column | str) -> Column:
    """The timestamp cut to its hour, computed on wall-clock fields (no time-zone shift)."""
    t = _col(ts)
    return F.timestamp_add("SECOND", -(F.minute(t) * 60 + F.second(t)), t)
