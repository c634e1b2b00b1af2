"""Schemas for the eight input files of a case and the three entity kinds they describe."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

# Columns whose internal name is not simply the lowercased label.
_COLUMN_RENAMES = {"type": "cen_type", "cotaMínima": "cotaminima"}


class Field(NamedTuple):
    """One column of an input file. `label` is the column name used in exports and SQL views."""

    name: str
    label: str
    type: str


@dataclass(frozen=True)
class Layout:
    """The schema and column cleaning rules for one input file.

    `unspaced` columns have their spaces removed, and `decimal_comma` columns use a comma as the decimal separator.
    `optional` columns are excluded from loaded rows and exports, so invalid values in them never reject a row.
    Columns are matched by position unless `by_header` is set.
    """

    table: str
    file_name: str
    separator: str
    columns: str
    unspaced: tuple[str, ...] = ()
    decimal_comma: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    by_header: bool = False

    @cached_property
    def fields(self) -> tuple[Field, ...]:
        """All columns, in file order."""
        specs = (column.split() for column in self.columns.split(","))
        return tuple(
            Field(_COLUMN_RENAMES.get(label, label.lower()), label, sql_type)
            for label, sql_type in specs
        )

    @property
    def loaded_fields(self) -> tuple[Field, ...]:
        """The columns that are not optional."""
        return tuple(field for field in self.fields if field.name not in self.optional)

    @property
    def delivered_fields(self) -> tuple[Field, ...]:
        """All columns as stored in a case's tables, with decimal-comma numbers still typed as strings."""
        return tuple(
            f._replace(type="STRING") if f.name in self.decimal_comma else f
            for f in self.fields
        )

    @property
    def measures(self) -> tuple[str, ...]:
        """Names of the floating-point columns."""
        return tuple(field.name for field in self.fields if field.type == "DOUBLE")


# File names, separators and columns match what the study's tools write and downstream consumers expect.
BUS_RESULTS = Layout(
    table="bus_results",
    file_name="plpbar.csv",
    separator=",",
    columns="""Hidro STRING, time INT, TipoEtapa STRING, id BIGINT, BarName STRING, CMgBar DOUBLE, DemBarP DOUBLE,
        DemBarE DOUBLE, PerBarP DOUBLE, PerBarE DOUBLE, BarRetP DOUBLE, BarRetE DOUBLE""",
    unspaced=("hidro", "barname"),
)
PLANT_RESULTS = Layout(
    table="plant_results",
    file_name="plpcen.csv",
    separator=",",
    columns="""Hidro STRING, time INT, TipoEtapa STRING, id BIGINT, CenName STRING, tipo STRING, bus_id BIGINT,
        BarName STRING, CenQgen DOUBLE, CenPgen DOUBLE, CenEgen DOUBLE, CenInyP DOUBLE, CenInyE DOUBLE,
        CenRen DOUBLE, CenCVar DOUBLE, CenCostOp DOUBLE, CenPMax DOUBLE""",
    unspaced=("hidro", "cenname"),
    optional=("cenegen", "ceninyp", "ceninye", "cenren", "cencostop", "cenpmax"),
)
LINE_RESULTS = Layout(
    table="line_results",
    file_name="plplin.csv",
    separator=",",
    columns="""Hidro STRING, time INT, TipoEtapa STRING, id BIGINT, LinName STRING, bus_a BIGINT, bus_b BIGINT,
        LinFluP DOUBLE, LinFluE DOUBLE, capacity DOUBLE, LinUso DOUBLE, LinPerP DOUBLE, LinPerE DOUBLE,
        LinPer2P DOUBLE, LinPer2E DOUBLE, LinITP DOUBLE, LinITE DOUBLE""",
    unspaced=("hidro", "linname"),
)
BUS_LOCATIONS = Layout(
    table="bus_locations",
    file_name="ubibar.csv",
    separator=";",
    columns="id BIGINT, BarName STRING, latitud DOUBLE, longitud DOUBLE",
    unspaced=("barname",),
    decimal_comma=("latitud", "longitud"),
)
PLANT_INFO = Layout(
    table="plant_info",
    file_name="centralesinfo.csv",
    separator=";",
    columns="""id BIGINT, CenName STRING, type STRING, CVar DOUBLE, effinciency DOUBLE, bus_id BIGINT,
        serie_hidro_gen BIGINT, serie_hidro_ver BIGINT, min_power DOUBLE, max_power DOUBLE, VembIn DOUBLE,
        VembFin DOUBLE, VembMin DOUBLE, VembMax DOUBLE, cotaMínima DOUBLE""",
    unspaced=("cenname",),
    decimal_comma=(
        "cvar",
        "effinciency",
        "min_power",
        "max_power",
        "vembin",
        "vembfin",
        "vembmin",
        "vembmax",
        "cotaminima",
    ),
)
LINE_INFO = Layout(
    table="line_info",
    file_name="linesinfo.csv",
    separator=";",
    columns="""id BIGINT, LinName STRING, bus_a BIGINT, bus_b BIGINT, max_flow_a_b DOUBLE, max_flow_b_a DOUBLE,
        voltage DOUBLE, r DOUBLE, x DOUBLE, segments INT""",
    unspaced=("linname",),
    decimal_comma=("max_flow_a_b", "max_flow_b_a", "r", "x"),
)
PLANT_DIM = Layout(
    table="plant_dim",
    file_name="centrales.csv",
    separator=",",
    columns="cen_id BIGINT, cen_name STRING",
    by_header=True,
)
LINE_DIM = Layout(
    table="line_dim",
    file_name="lineas.csv",
    separator=",",
    columns="lin_id BIGINT, LinName STRING",
    by_header=True,
)

LAYOUTS = (
    BUS_RESULTS,
    PLANT_RESULTS,
    LINE_RESULTS,
    BUS_LOCATIONS,
    PLANT_INFO,
    LINE_INFO,
    PLANT_DIM,
    LINE_DIM,
)
SEMICOLON_FILES = [layout.file_name for layout in LAYOUTS if layout.separator == ";"]


@dataclass(frozen=True)
class EntityKind:
    """The results layout, dimension layout and export file naming for buses, plants or lines.

    `value` is the main measure and `links` are the foreign keys to buses.
    """

    name: str
    results: Layout
    name_column: str
    value: str
    links: tuple[str, ...]
    dimension: Layout
    folder: str
    file_prefix: str


BUS = EntityKind(
    "bus", BUS_RESULTS, "barname", "cmgbar", (), BUS_LOCATIONS, "Bus", "bus"
)
PLANT = EntityKind(
    "plant",
    PLANT_RESULTS,
    "cenname",
    "cenpgen",
    ("bus_id",),
    PLANT_DIM,
    "Centrals",
    "central",
)
LINE = EntityKind(
    "line",
    LINE_RESULTS,
    "linname",
    "linflup",
    ("bus_a", "bus_b"),
    LINE_DIM,
    "Lines",
    "line",
)

ENTITY_KINDS = (BUS, PLANT, LINE)
