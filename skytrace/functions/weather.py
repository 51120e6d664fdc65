"""Numbers from the groups of an airport weather report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _group(pattern: str) -> str:
    """Matches a whole group of a report, whatever its case."""
    return rf"(?i)(?<!\S)(?:{pattern})(?!\S)"


def _whole(digits: Column) -> Column:
    """The number that digits give; null for anything else, also for an empty text."""
    return digits.try_cast("bigint")


WIND = r"(\d{3}|VRB)(\d{2,3})(?:G\d{2,3})?KT"
VISIBILITY = r"(?:(?:(\d)\s+)?(\d)/(\d)|(\d{1,2}))SM"
CEILING = r"(?:BKN|OVC)(\d{3})(?:CB|TCU)?"
TEMPERATURES = r"(M?\d\d)/(M?\d\d)"
PRESSURE = r"A(\d{4})"


def weather(report: Column) -> dict[str, Column]:
    """Wind, visibility, ceiling, temperatures and pressure of a report by name.

    Groups after RMK (remarks) are left out. Of several groups of a kind the first counts, but
    the lowest of the broken and overcast cloud layers. What has no well-formed group is null.
    """
    text = F.regexp_replace(report, r"(?is)(?<!\S)RMK(?!\S).*", "")

    def part(pattern: str, k: int) -> Column:
        return F.regexp_extract(text, _group(pattern), k)

    def celsius(k: int) -> Column:
        return _whole(F.regexp_replace(part(TEMPERATURES, k), "(?i)M", "-"))

    fraction = F.coalesce(_whole(part(VISIBILITY, 1)), F.lit(0)) + F.try_divide(_whole(part(VISIBILITY, 2)), _whole(part(VISIBILITY, 3)))
    layers = F.regexp_extract_all(text, F.lit(_group(CEILING)), 1)
    return {
        "wind_direction": _whole(part(WIND, 1)),
        "wind_speed": _whole(part(WIND, 2)),
        "visibility": F.coalesce(_whole(part(VISIBILITY, 4)).cast("double"), fraction),
        "ceiling": 100 * F.array_min(layers).cast("bigint"),
        "temperature": celsius(1),
        "dewpoint": celsius(2),
        "pressure": _whole(part(PRESSURE, 1)) / 100,
    }
