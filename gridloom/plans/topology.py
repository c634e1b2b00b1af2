"""Export a case's electric and hydraulic networks as JSON Lines for map rendering."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions.geo import great_circle_km
from gridloom.operators.entities import (
    get_line_entries,
    get_bus_coordinates,
    join_line_endpoints,
)
from gridloom.operators.joins import skew_safe_join
from gridloom.operators.versions import latest
from gridloom.sinks.swap import replace_outputs
from gridloom.sources.case import CaseSource, open_case
from gridloom.sources.layouts import PLANT_INFO
from gridloom.storage import literal, materialize, output_folder


def _replace_json(rows: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    spark = rows.sparkSession
    root = output_folder(rows.sparkSession, output_dir)
    writer = rows.write.mode("append").option("ignoreNullFields", False)
    replace_outputs(spark, f"{root}/Topology", {name: writer.json}, root)
    return spark.read.schema(rows.schema).json(literal(f"{root}/Topology/{name}"))


def export_electric_topology(
    spark: SparkSession, source: CaseSource, output_dir: str | None = None
) -> DataFrame:
    """Write each catalogued line, with its voltage, the places of its ends and its length, to `Topology/Electric`."""
    case = open_case(spark, source)
    lines = latest(
        get_line_entries(case).where("id IS NOT NULL"),
        ["id"],
        ["name", "bus_a", "bus_b", "voltage"],
    )
    coord_columns = ["lat_a", "lon_a", "lat_b", "lon_b"]
    topology_df = join_line_endpoints(lines, get_bus_coordinates(case), "left").select(
        *lines.columns, *coord_columns
    )
    return _replace_json(
        topology_df.withColumn("length_km", great_circle_km(*coord_columns)),
        output_dir,
        "Electric",
    )


def export_hydric_topology(
    spark: SparkSession, source: CaseSource, output_dir: str | None = None
) -> DataFrame:
    """Write each plant that stores, passes on or receives water to `Topology/Hydric`.

    A row has the plants that get its turbined and its spilled water, its reservoir's limits if it has one,
    and the place of its bus. Links to plants that the catalogue lacks are null.
    """
    case = open_case(spark, source)
    plant_columns = [
        "cenname",
        "bus_id",
        "serie_hidro_gen",
        "serie_hidro_ver",
        "vembmin",
        "vembmax",
    ]
    plants = materialize(
        latest(case.cleaned(PLANT_INFO).where("id <> 0"), ["id"], plant_columns)
    )
    linked_df = plants
    for join_key, target in (
        ("serie_hidro_gen", "turbines_to"),
        ("serie_hidro_ver", "spills_to"),
    ):
        linked_df = skew_safe_join(
            linked_df,
            plants.selectExpr(f"id AS {join_key}", f"id AS {target}"),
            [join_key],
            "left",
        )
    downstream_ids = plants.selectExpr(
        "explode(array(serie_hidro_gen, serie_hidro_ver)) AS id", "true AS is_fed"
    ).distinct()
    is_hydro_plant = (
        "is_fed OR turbines_to IS NOT NULL OR spills_to IS NOT NULL OR vembmax > 0"
    )
    hydro_plants = linked_df.join(downstream_ids, "id", "left").where(is_hydro_plant)
    bus_coords = (
        get_bus_coordinates(case).where("id <> 0").withColumnRenamed("id", "bus_id")
    )
    topology_df = skew_safe_join(
        hydro_plants, bus_coords, ["bus_id"], "left"
    ).selectExpr(
        "id",
        "cenname AS name",
        "turbines_to",
        "spills_to",
        "vembmin AS min_volume",
        "vembmax AS max_volume",
        "bus_id",
        "lat",
        "lon",
    )
    return _replace_json(topology_df, output_dir, "Hydric")
