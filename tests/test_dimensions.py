"""Tests for extending dimensions and aggregating by their extra attributes, using hand-computed results."""

import pytest

from gridloom.errors import OutputExistsError
from gridloom.plans.dimensions import extend_dimensions, results_by_dimension_attribute
from gridloom.plans.ingest import import_case
from tests.cases import HANDWRITTEN_FILES, write_case, write_csv_case
from tests.compare import assert_same_rows, query

# Synthetic owners and codes, with one blank column header and one duplicate row.
PLANTS_CSV = """\
Dueño S.A.,cen_name,,cen_id
"Sur, Ltda",RíoAlto,007,201
"Sur, Ltda",SolUno,,202
"Sur, Ltda",SolUno,,202
"""


def test_assigns_sequential_ids_to_new_names_idempotently(spark, tmp_path):
    files = HANDWRITTEN_FILES | {
        "centrales.csv": "cen_id,cen_name,zona.n\n201,Sol Uno,N\n,Embalse,S\n"
    }
    case_dir = write_csv_case(tmp_path / "case", files)
    output_dir = tmp_path / "out"
    new_rows = [("bus", 104, "Sur110", True, 4), ("plant", 202, "RíoAlto", True, 4)]
    new_rows += [("plant", 203, "SolUno", True, 2), ("plant", 204, "Canal", True, 1)]
    for _ in range(2):
        assert_same_rows(
            extend_dimensions(spark, case_dir, output_dir).where("is_new"), new_rows
        )
    assert_same_rows(
        query(output_dir, 'SELECT cen_id, "zona.n" FROM plant_dim'),
        [(201, "N"), (None, "S"), (202, None), (203, None), (204, None)],
    )
    assert_same_rows(
        query(output_dir, "SELECT row_no, id, latitud FROM bus_locations"),
        [(2, 101, "-23,651234"), (3, 103, "-42,5"), (4, 104, None)],
    )
    assert (
        extend_dimensions(spark, write_csv_case(output_dir, files))
        .where("is_new")
        .isEmpty()
    )


def test_rejects_overwriting_source_dimensions(spark, tmp_path):
    with pytest.raises(OutputExistsError):
        extend_dimensions(spark, write_case(tmp_path), tmp_path)


def test_aggregates_by_csv_attributes_before_and_after_import(spark, tmp_path):
    case_dir = write_csv_case(
        tmp_path / "case", HANDWRITTEN_FILES | {"centrales.csv": PLANTS_CSV}
    )
    import_case(spark, case_dir, tmp_path / "tables")
    expected = [
        ("plant", 1, "Dueño S.A.", "Sur, Ltda", "Sim2", 1, 3, 2, 140.0),
        ("plant", 3, None, "007", "Sim2", 1, 1, 1, 80.0),
        ("plant", 3, None, None, "Sim2", 1, 2, 1, 60.0),
    ]
    for source_dir in (case_dir, str(tmp_path / "tables")):
        assert_same_rows(
            results_by_dimension_attribute(spark, source_dir).where(
                "hydro = 'Sim2' AND time = 1"
            ),
            expected,
        )
        assert_same_rows(
            spark.sql("SELECT DISTINCT `Dueño S.A.` FROM centrales"), [("Sur, Ltda",)]
        )
