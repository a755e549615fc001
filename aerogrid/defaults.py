"""Default areas, countries and thresholds, used as default arguments by the jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Box:
    """A latitude/longitude bounding box in degrees. All bounds are inclusive."""

    south: float
    north: float
    west: float
    east: float

    def widened(self, margin: float) -> "Box":
        return Box(
            self.south - margin,
            self.north + margin,
            self.west - margin,
            self.east + margin,
        )


@dataclass(frozen=True)
class ReleaseThresholds:
    """Minimum species and row counts required to publish a forecast."""

    min_species: int = 6
    min_rows: int = 1000


FORECAST_AREA = Box(south=53.0, north=70.05, west=10.0, east=31.4)
EXPORT_AREA = Box(south=56.0, north=71.0, west=3.0, east=36.0)
GLOBAL_AREA = Box(south=-90.0, north=90.0, west=-180.0, east=180.0)

RELEASE_THRESHOLDS = ReleaseThresholds()

# Hours since the start of a run. A run has one field per species and lead hour.
LEAD_HOURS = range(0, 97)

# ISO 3166 codes of the countries whose places are loaded.
COUNTRIES = tuple(
    "AD AL AT AX BA BE BG BY CH CY CZ DE DK EE ES FI FO FR GB GG GI GR HR HU IE IM IS IT JE LI "
    "LT LU LV MC MD ME MK MT NL NO PL PT RO RS SE SI SK SM UA VA XK".split()
)
