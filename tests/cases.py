"""Small case datasets for the tests. All names, numbers and corrupt values are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gridloom.sources.case import stored_schema
from gridloom.sources.layouts import LAYOUTS, Layout
from gridloom.sources.lines import LINE_COLUMNS

NAN, INFINITY = float("nan"), float("inf")

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
}
_LINES_SCHEMA = "case_id BIGINT, file_name STRING, line_no BIGINT, line_text STRING"

# Two scenarios and two blocks, with padding, an empty measure, a block beyond the horizon, names missing from the
# dimension tables, unconnected plants, a plant absent from one scenario and a line catalogued with swapped endpoints.
HANDWRITTEN_FILES = {
    "plpbar.csv": """\
Hidro,time,TipoEtapa,id,BarName,CMgBar,DemBarP,DemBarE,PerBarP,PerBarE,BarRetP,BarRetE
Sim  2,1,B,1,Norte 220,50.5,100,200,0,0,99,198
Sim  2,2,B,1,Norte 220,51.5,110,220,0,0,109,218
Sim  2,3,B,1,Norte 220,52.5,120,240,0,0,119,238
Sim  2,1,B,2,Sur 110,40,10,20,0,0,9,18
Sim  2,2,B,2,Sur 110,,11,22,0,0,10,20
Sim 10,  1,B,  1,Norte 220,60.5,100,200,0,0,99,198
Sim 10,  2,B,  1,Norte 220,61.5,110,220,0,0,109,218
Sim 10,  1,B,  2,Sur 110,45,10,20,0,0,9,18
Sim 10,  2,B,  2,Sur 110,46,11,22,0,0,10,20
""",
    "plpcen.csv": """\
Hidro,time,Etapa,id,Nombre,tipo,bus_id,Barra,Qgen,Pgen,Egen,InyP,InyE,Ren,CVar,CostOp,PMax
Sim  2,1,B,1,Río Alto,H,1,Norte 220,8,80,0,0,0,0,1.5,0,100
Sim  2,2,B,1,Río Alto,H,1,Norte 220,9,90,0,0,0,0,,0,100
Sim  2,1,B,2,Sol Uno,S,2,Sur 110,0,30,0,0,0,0,0.5,0,40
Sim  2,2,B,2,Sol Uno,S,2,Sur 110,0,31,0,0,0,0,0.5,0,40
Sim  2,1,B,3,Embalse,H,0,,5,0,0,0,0,0,0,0,0
Sim  2,1,B,4,Canal,H,,,6,0,0,0,0,0,0,0,0
Sim 10,1,B,1,Río Alto,H,1,Norte 220,6,60,0,0,0,0,1.5,0,100
Sim 10,2,B,1,Río Alto,H,1,Norte 220,7,70,0,0,0,0,1.5,0,100
""",
    "plplin.csv": """\
Hidro,time,Etapa,id,Nombre,bus_a,bus_b,FluP,FluE,capacity,Uso,PerP,PerE,Per2P,Per2E,ITP,ITE
Sim  2,1,B,0,Tramo 1,1,2,20,40,150,0,0,0,0,0,0,0
Sim  2,2,B,0,Tramo 1,1,2,-5.5,-11,150,0,0,0,0,0,0,0
Sim 10,1,B,0,Tramo 1,1,2,10,20,140,0,0,0,0,0,0,0
Sim 10,2,B,0,Tramo 1,1,2,11,22,140,0,0,0,0,0,0,0
""",
    "ubibar.csv": "ID;NOMBRE;LATITUD;LONGITUD\n101;Norte 220;-23,651234;-70,401234\n103;Isla 66;-42,5;-73,75\n",
    "centralesinfo.csv": """\
id;Nombre;type;CVar;Rend;bus_id;gen;ver;min;max;VembIn;VembFin;VembMin;VembMax;cota
1;Río Alto;H;1,5;0,92;1;3;4;0;100,5;10,1;9,9;1,5;20,25;310,5
2;Sol Uno;S;0,5;1;2;;;0;40;;;;;
""",
    "linesinfo.csv": """\
id;LinName;bus_a;bus_b;max_flow_a_b;max_flow_b_a;voltage;r;x;segments
0;Tramo 1;2;1;150,5;150;220;0,01;0,1;3
1;Tramo 2;1;2;80;80;110;0,02;0,2;1
""",
    "centrales.csv": "cen_id,cen_name\n201,RíoAlto\n202,Sol Uno\n203,Embalse\n",
    "lineas.csv": "lin_id,LinName\n301,Tramo1\n",
}


def write_csv_case(
    folder: Path, files: dict[str, str] = HANDWRITTEN_FILES, encoding: str = "utf-8"
) -> str:
    """Write the given files to a case folder and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode(encoding))
    return str(folder)


def _arrow_schema(columns: str) -> pa.Schema:
    return pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, columns.split(","))
    )


def write_table(path: Path, layout: Layout, rows: list[dict]) -> None:
    """Write one table as a Parquet file. Omitted fields are null, and `row_no` follows input order unless provided."""
    path.parent.mkdir(parents=True, exist_ok=True)
    numbered = [{"row_no": 7 * index, **row} for index, row in enumerate(rows, 1)]
    pq.write_table(
        pa.Table.from_pylist(numbered, _arrow_schema(stored_schema(layout))),
        path,
        row_group_size=200,
    )


def _merge_cases(case_lines: list[dict]) -> pa.Table:
    """Merge the lines of all cases into one set of files with valid headers. Files with no lines are omitted."""
    headers = []
    for layout in LAYOUTS:
        labels = [field.label for field in layout.fields] + ["zona"] * layout.by_header
        if any(line["file_name"] == layout.file_name for line in case_lines):
            headers.append(
                {
                    "file_name": layout.file_name,
                    "line_text": layout.separator.join(labels),
                }
            )
    lines = [
        {"row_no": 3 * index - 50, **line}
        for index, line in enumerate([*headers, *case_lines])
    ]
    return pa.Table.from_pylist(
        lines, _arrow_schema("row_no BIGINT, file_name STRING, line_text STRING")
    )


def write_case(folder: Path, case_lines: list[dict] = (), **tables: list[dict]) -> str:
    """Write all Parquet tables of a case and return the folder path. Omitted tables are written empty."""
    for layout in LAYOUTS:
        write_table(
            folder / f"{layout.table}.parquet", layout, tables.get(layout.table, [])
        )
    pq.write_table(
        pa.Table.from_pylist(list(case_lines), _arrow_schema(_LINES_SCHEMA)),
        folder / "case_lines.parquet",
    )
    pq.write_table(_merge_cases(case_lines), folder / "large_case_lines.parquet")
    return str(folder)


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate unordered random tables from low-cardinality values, so that keys repeat and collide.

    They include nulls throughout, non-finite measures, dangling ids, and a hot key with a third of the results.
    """
    rng = random.Random(seed)
    ids = [None, 0, -1, 2**53 + 1, *range(1, 8), *range(1, 8)]
    names = [None, "", " ", "A 1", "A1", "a1", " B\t2", "Cañón", "Can\u0303o\u0301n"]
    names += ['D "4", x', "two\nlines", "E5", "E5 ", "F" * 1200]
    values_by_column = {
        "hidro": [
            None,
            "",
            "Sim 2",
            " Sim2",
            "sim2",
            "Sim 10",
            "Sim 10",
            "Año 'seco'",
            "Sim  2",
        ],
        "time_block": [None, -1, 0, *range(1, 7), *range(1, 7)],
        "tipo": [None, "H", "H", "H ", "T", "S"],
        "segments": [None, 1, 3],
        "latitud": [
            None,
            "NA",
            "95",
            "-33,45",
            " -33.46 ",
            "-3,347E+01",
            "-33,45",
            "89,99",
        ],
        "longitud": ["", "-70,65", "-70,66", "-70,65", "179,99", "-180"],
    }
    raw_decimals = [
        None,
        "",
        "NA",
        "s/i",
        "1.234,5",
        "0",
        "2,5",
        " 4 ",
        "7.",
        "-,5",
        "1e1",
        "1e999",
        "0x1p3",
        "3d",
        "\t5",
    ]
    measures = [
        None,
        NAN,
        INFINITY,
        -INFINITY,
        0.0,
        -0.0,
        5.0,
        5.0,
        900.0,
        *(step / 4 for step in range(-8, 40, 3)),
    ]

    def generate_value(layout: Layout, name: str, dtype: str):
        if name in values_by_column:
            return rng.choice(values_by_column[name])
        if name in layout.decimal_comma:
            return rng.choice(raw_decimals)
        return rng.choice(
            {
                "BIGINT": ids if name == "id" else [*ids, 99],
                "DOUBLE": measures,
                "STRING": names,
            }[dtype]
        )

    tables = {}
    for layout in LAYOUTS:
        columns = [column.split() for column in stored_schema(layout).split(",")]
        n_rows = 600 if "hidro" in layout.unspaced else 24
        rows = [
            {name: generate_value(layout, name, dtype) for name, dtype in columns}
            for _ in range(n_rows)
        ]
        for row, row_no in zip(rows, rng.sample(range(-n_rows, 10**11), n_rows)):
            row["row_no"] = row_no
            if "hidro" in row and rng.random() < 1 / 3:
                row.update(hidro="Sim 10", id=1, time_block=2)
        tables[layout.table] = rows
    tables["plant_results"][0].update(hidro="Sim 99", id=2, time_block=1)
    tables["bus_results"][0].update(hidro="Sim 10", id=2, time_block=9)
    return tables


def generate_dirty_case_lines(seed: int) -> list[dict]:
    """Generate random raw file lines for 12 cases, with invalid headers, malformed lines and numeric edge cases."""
    rng = random.Random(seed)
    valid_values = {
        "INT": ["1", " 2", "3 ", "2.9", "0.3E+01", "+1", "", "NA"],
        "BIGINT": ["1", " 2", "3.0", "-.5", "0", "9007199254740993", "NaN", "1e-9"],
        "DOUBLE": ["1.5", " -2.25 ", "7.", ".5", "1e3", "0", "", " NA ", "NaN"],
        "STRING": ["A 1", "A1", "", " ", '"B, ""2""; x"', '""', "a\\b\t", "#ñ"],
    }
    edge_values = [
        "*********",
        "1e999",
        "1e30",
        "3000000000",
        '"2,5"',
        '"1.234,5"',
        "0x10",
        "1d",
        "Infinity",
        "\t4",
        ".",
    ]
    lines = []
    for case_id in [*range(1, 12), 2**40]:
        for layout in LAYOUTS:
            fields = list(layout.fields)
            if layout.by_header:
                fields.append(
                    fields[1]._replace(
                        label=rng.choice(["zona", "zona", "", fields[1].label])
                    )
                )
                rng.shuffle(fields)
            header = layout.separator.join(
                rng.choice([str, str.upper])(field.label) for field in fields
            )
            invalid_headers = [
                header + layout.separator,
                header.replace(layout.separator, "|"),
                "",
            ]
            texts = [rng.choice([header] * 20 + invalid_headers)]
            for _ in range(rng.choice([0, 15, 15, 15, 15, 40])):
                cells = [
                    rng.choice(
                        edge_values if rng.random() < 0.02 else valid_values[field.type]
                    )
                    for field in fields
                ]
                full_line = layout.separator.join(cells)
                texts.append(
                    rng.choice(
                        [
                            *[full_line] * 20,
                            "",
                            header,
                            texts[-1],
                            layout.separator.join(cells[1:]),
                        ]
                    )
                )
            numbered = rng.choice(
                [*[enumerate(texts, 1)] * 25, enumerate(texts, 2), ()]
            )
            lines += [(case_id, layout.file_name, *line) for line in numbered]
    unknown_file_lines = [
        (50, "notas.txt", 1, "a note"),
        (1, "x.csv", 1, ""),
        (1, "x.csv", 2, ""),
        (1, "x.csv", 9, "4"),
    ]
    return [dict(zip(LINE_COLUMNS, line)) for line in lines + unknown_file_lines]
