"""The species catalog, with column lookups for labels and severity thresholds."""

import json
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

SEVERITY_LEVELS = ("Low", "Medium", "High", "Very High")

# Outer bounds of the lowest and highest severity bands on a chart, in grains/m³.
BAND_LOWER_BOUND = 0.1
BAND_UPPER_BOUND = 1e9


class Species(NamedTuple):
    code: str
    grib_code: int
    label: str
    low: float
    medium: float
    high: float

    def bands(self) -> list[tuple[str, float, float]]:
        """Return the level, lower bound and upper bound of each severity band, lowest first."""
        bounds = (BAND_LOWER_BOUND, self.low, self.medium, self.high, BAND_UPPER_BOUND)
        return list(zip(SEVERITY_LEVELS, bounds, bounds[1:]))


class SpeciesCatalog:
    """The species supported by the service.

    The catalog is a handful of configuration entries, so it is inlined into expressions.
    Labelling a forecast then needs no join, and the species filter is pushed down to the scan.
    """

    def __init__(self, species: Iterable[Species]):
        self.species = sorted(species)
        self.codes = [entry.code for entry in self.species]

    def lists(self, code: Column) -> Column:
        """Check whether a species is in the catalog."""
        return code.isin(self.codes)

    def code_of(self, grib_code: Column) -> Column:
        """Map a GRIB code to its species code, falling back to the GRIB code as a string."""
        codes = {str(entry.grib_code): entry.code for entry in self.species}
        grib_code_str = grib_code.cast("string")
        return F.coalesce(_map_lookup(codes, "string", grib_code_str), grib_code_str)

    def label(self, code: Column) -> Column:
        """Return the display label of a species, falling back to the code if it is unknown."""
        labels = {entry.code: entry.label for entry in self.species}
        return F.coalesce(_map_lookup(labels, "string", code), code)

    def threshold(self, code: Column, name: str) -> Column:
        """Return the ``low``, ``medium`` or ``high`` threshold; null for an unknown species."""
        thresholds = {entry.code: getattr(entry, name) for entry in self.species}
        return _map_lookup(thresholds, "double", code)

    def severity(self, code: Column, value: Column) -> Column:
        """Return a value's level index in :data:`SEVERITY_LEVELS`. Upper bounds are inclusive."""
        return (
            F.when(value <= self.threshold(code, "low"), 0)
            .when(value <= self.threshold(code, "medium"), 1)
            .otherwise(2 + (value > self.threshold(code, "high")).cast("int"))
        )

    def level(self, code: Column, value: Column) -> Column:
        """Return the severity level of a value; null for a null value or an unknown species."""
        return severity_name(self.severity(code, value))

    def bands(self, code: Column) -> Column:
        """Return the severity bands of a species as an array; empty for an unknown species."""
        fields = ("level", "lower_edge", "upper_edge")
        schema = "array<struct<level:string,lower_edge:double,upper_edge:double>>"
        bands = {
            entry.code: [dict(zip(fields, band)) for band in entry.bands()]
            for entry in self.species
        }
        return F.coalesce(_map_lookup(bands, schema, code), F.array().cast(schema))


def severity_name(severity: Column) -> Column:
    """Return the level name for an index from :meth:`SpeciesCatalog.severity`."""
    return F.get(F.array(*map(F.lit, SEVERITY_LEVELS)), severity)


def _map_lookup(entries: Mapping[str, object], value_type: str, key: Column) -> Column:
    """Look up ``key``; null if missing. The optimizer constant-folds the JSON into a typed map."""
    map_literal = F.from_json(F.lit(json.dumps(entries)), f"map<string,{value_type}>")
    return F.try_element_at(map_literal, key)


# The standard species: code, GRIB code, display label, and the upper bounds
# of the Low, Medium and High bands in grains/m³.
STANDARD_SPECIES = SpeciesCatalog(
    [
        Species("Alnus", 62100, "Alder / Leppä", 10.0, 100.0, 200.0),
        Species("Betula", 62101, "Birch / Koivu", 10.0, 100.0, 200.0),
        Species("Poaceae", 62300, "Grasses / Heinät", 3.0, 50.0, 100.0),
        Species("Ambrosia", 62200, "Ragweed / Tuoksukki", 3.0, 50.0, 100.0),
        Species("Artemisia", 62201, "Mugwort / Pujo", 10.0, 100.0, 200.0),
        Species("64002", 64002, "Olive / Oliivi", 10.0, 100.0, 200.0),
    ]
)
