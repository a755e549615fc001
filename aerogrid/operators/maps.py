"""Map views of the live forecast: downsampled grids, severity levels and connected regions."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogrid.functions.clock import MICROS_PER_HOUR, epoch_micros
from aerogrid.functions.geo import MICRO_PER_DEGREE
from aerogrid.functions.species import SpeciesCatalog, severity_name
from aerogrid.operators import lattice
from aerogrid.operators.forecast import deduplicate_hourly_values, with_valid_time
from aerogrid.operators.series import filter_above_threshold
from aerogrid.schemas import COORDINATE, POINT
from aerogrid.session import create_local_dataframe

# Cell sizes of the overview maps in degrees; each is a multiple of the first.
MAP_CELL_SIZES = (Decimal("0.5"), Decimal("1.0"), Decimal("2.0"))

# Column name for each standard species in the pivoted output.
SPECIES_COLUMNS = {
    "Alnus": "alder",
    "Betula": "birch",
    "Poaceae": "grasses",
    "Ambrosia": "ragweed",
    "Artemisia": "mugwort",
    "64002": "olive",
}


def build_map_pyramid(forecast: DataFrame) -> DataFrame:
    """Aggregate each species and hour at every map resolution, rolling up from the finest."""

    def snap_to_cell(lat: str, lon: str, size: Column) -> list[Column]:
        size = size.cast("double")
        edges = (
            F.floor(F.col(name).cast("double") / size) * size for name in (lat, lon)
        )
        return [edge.alias(name) for edge, name in zip(edges, ("south", "west"))]

    field_key = ["constituent_type", "valid_utc"]
    finest_cells = (
        deduplicate_hourly_values(forecast)
        .groupBy(*snap_to_cell(*POINT, F.lit(MAP_CELL_SIZES[0])), *field_key)
        .agg(
            F.count("*").alias("n"),
            F.sum("value").alias("total"),
            F.max("value").alias("peak"),
        )
    )
    cells = (
        finest_cells.withColumn("cell_size", F.explode(F.lit(list(MAP_CELL_SIZES))))
        .groupBy(
            "cell_size", *snap_to_cell("south", "west", F.col("cell_size")), *field_key
        )
        .agg(
            F.sum("n").alias("point_count"),
            (F.sum("total") / F.sum("n")).alias("mean_value"),
            F.max("peak").alias("peak"),
        )
    )
    return cells.withColumns(
        {edge: F.col(edge).cast(COORDINATE) for edge in ("south", "west")}
    )


def count_by_band(forecast: DataFrame, species: SpeciesCatalog) -> DataFrame:
    """Count the rows and distinct points in each severity band of each catalog species."""
    code = F.col("constituent_type")
    bands = create_local_dataframe(
        forecast.sparkSession,
        [(entry.code, *band) for entry in species.species for band in entry.bands()],
        "constituent_type string, level string, lower_edge double, upper_edge double",
    )
    counts = (
        forecast.filter(species.lists(code))
        .groupBy(code, species.level(code, F.col("constituent_value")).alias("level"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*POINT).alias("point_count"),
        )
    )
    return bands.join(counts, ["constituent_type", "level"], "left").fillna(0)


def find_worst_species(
    forecast: DataFrame,
    species: SpeciesCatalog,
    columns: Mapping[str, str] = SPECIES_COLUMNS,
) -> DataFrame:
    """Pivot the catalog species into columns and pick the most severe for each point and hour.

    Ties on severity are broken by the higher value, then the lower code.
    """
    code = F.col("constituent_type")
    value_cols = {
        key: f"value_{i}" for i, key in enumerate(sorted({*species.codes, *columns}))
    }
    pivoted = (
        with_valid_time(forecast.filter(species.lists(code)))
        .groupBy(*POINT, "valid_utc")
        .agg(
            *(
                F.max(F.when(code == key, F.col("value"))).alias(c)
                for key, c in value_cols.items()
            )
        )
    )
    candidates = (
        F.struct(
            species.severity(F.lit(key), F.col(value_col)).alias("severity"),
            F.col(value_col).alias("value"),
            F.lit(-rank).alias("precedence"),
            F.lit(key).alias("code"),
        )
        for rank, (key, value_col) in enumerate(value_cols.items())
    )
    return pivoted.withColumn("worst", F.array_max(F.array(*candidates))).select(
        *POINT,
        "valid_utc",
        *(F.col(value_cols[key]).alias(name) for key, name in columns.items()),
        severity_name(F.col("worst.severity")).alias("worst_level"),
        F.col("worst.code").alias("worst_species"),
    )


def find_hotspots(forecast: DataFrame, species: SpeciesCatalog) -> DataFrame:
    """Find the connected regions where a species is High or worse, for each hour.

    A region is identified by its southernmost point, with ties broken by the westernmost.
    """
    high_values = deduplicate_hourly_values(
        filter_above_threshold(forecast, species, "medium")
    )
    regions = _label_species_regions(high_values, (lattice.EAST, lattice.NORTH))
    hotspots = regions.groupBy(
        "region", "lattice", "constituent_type", "valid_utc"
    ).agg(
        *(F.min(F.struct(*POINT))[name].alias(name) for name in POINT),
        F.count("*").alias("point_count"),
        F.max("value").alias("peak"),
        F.max("latitude").alias("north"),
        F.min("longitude").alias("west"),
        F.max("longitude").alias("east"),
    )
    return hotspots.drop("region", "lattice")


def find_plumes(forecast: DataFrame, species: SpeciesCatalog) -> DataFrame:
    """Find Very High regions connected in space and time; any that merge or split are one plume."""
    cells = deduplicate_hourly_values(filter_above_threshold(forecast, species, "high"))
    plume_key = ["region", "lattice", "constituent_type"]
    point_stats = (
        _label_species_regions(cells, (lattice.EAST, lattice.NORTH, lattice.LATER))
        .groupBy(*plume_key, *POINT)
        .agg(
            F.min("valid_utc").alias("first_utc"),
            F.max("valid_utc").alias("last_utc"),
            F.count("*").alias("cell_count"),
            F.max("value").alias("peak"),
        )
    )
    origin_cols = ["first_utc", *POINT]
    plumes = point_stats.groupBy(*plume_key).agg(
        *(F.min(F.struct(*origin_cols))[name].alias(name) for name in origin_cols),
        F.max("last_utc").alias("last_utc"),
        F.sum("cell_count").alias("cell_count"),
        F.count("*").alias("point_count"),
        F.max("peak").alias("peak"),
    )
    return plumes.drop("region", "lattice")


def _label_species_regions(values: DataFrame, steps: Sequence[int]) -> DataFrame:
    """Label the connected regions of each species, using one lattice layer per hour."""
    micros = epoch_micros(F.col("valid_utc"))
    offset_micros = F.pmod(micros, F.lit(MICROS_PER_HOUR))
    epoch_hour = F.call_function("div", micros - offset_micros, F.lit(MICROS_PER_HOUR))
    keys = ["constituent_type", offset_micros.alias("past_the_hour")]
    lat, lon = ((F.col(name) * MICRO_PER_DEGREE).cast("int") for name in POINT)
    return lattice.label_regions(
        lattice.with_lattice_site(values, keys, epoch_hour, lat, lon), steps
    )
