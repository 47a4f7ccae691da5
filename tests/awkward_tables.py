"""Small synthetic tables covering the edge cases that the schemas allow."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from taxloom import schema
from taxloom.schema import AMOUNT_COLUMNS, CELL_COLUMNS, ErrorCode, TableSpec
from tests.support import create_arrow_table

LARGE_ID = 2**60

TAXPAYERS = [
    -7,
    0,
    1,
    2,
    3,
    9999999999,
    2**53 + 1,
    2**53 + 2,
    2**63 - 1,
    *range(100, 125),
]
YEARS = [-(2**31), 14, 2012, 2013, 2014, 2015, 2**31 - 1]
STATUSES = [
    *["Valido"] * 5,
    *["Invalido"] * 4,
    "Pendiente",
    "valido",
    "Valido ",
    "",
    None,
]
ERROR_CODES = [
    ErrorCode.PROFIT_GAP,
    ErrorCode.INCENTIVE_GAP,
    ErrorCode.UNEXPECTED,
    ErrorCode.NONE,
    ErrorCode.OTHER,
    "otro",
    None,
]
STORED_AMOUNTS = [
    None,
    None,
    0,
    0,
    100,
    100,
    40,
    60,
    7,
    "0.0001",
    "-0.5",
    "60.01",
    "60.0101",
]
EXTREME_AMOUNTS = ["9999999999999999.9999", "-9999999999999999.9999"]
TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 50),
    datetime(2015, 12, 31, 23, 59, 59, 999999),
    datetime(2016, 1, 1),
    datetime(2016, 4, 3, 2, 30),
    datetime(2016, 10, 30, 1, 15),
]

MALFORMED_CELLS = [
    "",
    " ",
    "NaN",
    "inf",
    "1d",
    "1_000",
    "1,200.50",
    "1,2",
    "$5",
    "-",
    ".",
    "e5",
    "１２",
    "\t5",
]
ZERO_CELLS = ["0", "0.0", "-0", "+0.000", ".0", "0e9", "1e-30", "0.00000000004"]
NUMERIC_CELLS = [
    "100",
    "40",
    "60",
    "60.01",
    "60.0100000001",
    "-5",
    "-0.5",
    "007",
    "5.",
    " 1.5E+1 ",
]
BOUNDARY_CELLS = [
    "0.00005",
    "-0.00004",
    "9999999999999999.9999",
    "9999999999999999.99994",
]
OVERFLOW_CELLS = ["9999999999999999.99995", "2e16", "-3.5E+17", "1" + "0" * 44]
TAXPAYER_CELLS = [
    "1.0",
    "+2",
    " 3 ",
    "1e2",
    "1.5",
    "9223372036854775808",
    "1e30",
    "x",
    "",
    None,
]
YEAR_CELLS = ["2014.0", "2.015E+3", "2013", "2014.7", "2147483648", "MMXIV", None]


def random_raw_row(rng: Random, year: int) -> dict[str, str | None]:
    """Generate a raw row that may have a duplicate key or violate any validation rule."""
    use_edge_taxpayer = rng.random() < 0.2
    use_edge_year = rng.random() < 0.2
    row = {
        "rfc_anon": rng.choice(
            TAXPAYER_CELLS if use_edge_taxpayer else list(map(str, TAXPAYERS))
        ),
        "ejercicio": rng.choice(YEAR_CELLS) if use_edge_year else str(year),
        "it_aa": "100",
        "td_aa": rng.choice(["40", "40", "0"]),
        "upaptu_c_aa": "60",
        "totes_c_aa": "0",
    }
    for column in rng.sample(
        [*AMOUNT_COLUMNS[:5], *AMOUNT_COLUMNS[14:18], AMOUNT_COLUMNS[-1]],
        rng.randrange(4),
    ):
        value_pools = [
            MALFORMED_CELLS,
            ZERO_CELLS,
            NUMERIC_CELLS,
            NUMERIC_CELLS,
            NUMERIC_CELLS,
            BOUNDARY_CELLS,
            OVERFLOW_CELLS,
        ]
        row[column] = rng.choice(rng.choice(value_pools))
    return row


def generate_edge_case_tables(seed: int = 0) -> dict[TableSpec, list[dict]]:
    rng = Random(seed)
    return {
        **_generate_raw_tables(rng),
        **_generate_csv_tables(rng),
        **_generate_staging_tables(rng),
        **_generate_star_schema(rng),
    }


def write_tables(output_dir: Path, tables: dict[TableSpec, list[dict]]) -> Path:
    """Write all eleven tables to Parquet with shuffled rows; omitted tables are written empty."""
    for spec in (*schema.LANDING_TABLES, *schema.TABLES):
        table = create_arrow_table(spec, tables.get(spec, []))
        row_order = Random(0).sample(range(len(table)), len(table))
        pq.write_table(
            table.take(row_order) if row_order else table,
            output_dir / f"{spec.name}.parquet",
        )
    return output_dir


def _ids(rng: Random, count: int) -> list[int]:
    return sorted(
        rng.sample([*range(-20, count), *range(LARGE_ID, LARGE_ID + count)], count)
    )


def _random_amounts(rng: Random) -> dict[str, object]:
    choices = STORED_AMOUNTS + EXTREME_AMOUNTS if rng.random() < 0.3 else STORED_AMOUNTS
    columns = [
        *AMOUNT_COLUMNS[:4],
        "pfe_c_aa",
        "pfea_aa",
        "isreje_c_aa",
        *rng.sample(AMOUNT_COLUMNS[:-1], 3),
    ]
    return (
        {column: rng.choice(choices) for column in columns}
        if rng.random() < 0.8
        else {}
    )


def _generate_raw_tables(rng: Random) -> dict[TableSpec, list[dict]]:
    year_by_delivery = {-3: 2014, 2: 2015, 5: 2016, LARGE_ID: 2014, 8: 2015}
    rows = []
    for row_id in _ids(rng, 400):
        delivery_id = rng.choice([-3, 2, 5, 5, LARGE_ID, 404])
        cells = random_raw_row(rng, year_by_delivery.get(delivery_id, 2014))
        extra_fields = {
            "sent_at": rng.choice(TIMESTAMPS),
            "nota": rng.choice([None, "", "sin dato"]),
        }
        rows.append(
            {"row_id": row_id, "delivery_id": delivery_id, **cells, **extra_fields}
        )
    deliveries = [
        {"delivery_id": delivery_id, "file_path": "lote/año.csv", "expected_year": year}
        for delivery_id, year in year_by_delivery.items()
    ]
    return {schema.DELIVERIES: deliveries, schema.RAW_FILINGS: rows}


def _generate_csv_tables(rng: Random) -> dict[TableSpec, list[dict]]:
    columns_by_file = {
        -1: CELL_COLUMNS,
        2: [
            "nota",
            "EJERCICIO",
            '"Rfc_Anon"',
            "it_aa",
            "it_aa",
            " td_aa",
            "upaptu_c_aa",
            "",
        ],
        3: CELL_COLUMNS[:5],
        4: CELL_COLUMNS[1:6],
        LARGE_ID: CELL_COLUMNS[::-1],
    }
    edge_case_lines = [
        "",
        " ",
        ",",
        '"1"2,"2016',
        '"a,""b""",2016',
        '1",2016',
        '"' + "x," * 6000 + '"',
    ]

    def random_csv_line(columns: list[str]) -> str:
        row = random_raw_row(rng, 2016)
        cells = [row.get(column.lower().strip('"')) or "" for column in columns]
        fields = [
            f'"{cell}"' if "," in cell or rng.random() < 0.02 else cell
            for cell in cells
        ]
        return ",".join(fields[: 3 if rng.random() < 0.1 else None])

    lines = [(3, "1,2016,,,,"), (5, "1,2016"), (7, "1,2016"), (404, "1,2016")]
    for file_id, columns in columns_by_file.items():
        file_lines = [
            *edge_case_lines,
            ",".join(columns),
            *(random_csv_line(columns) for _ in range(40)),
        ]
        lines += [(file_id, text) for text in file_lines]
    rng.shuffle(lines)
    headers = {
        file_id: ",".join(columns) for file_id, columns in columns_by_file.items()
    }
    return {
        schema.CSV_FILES: [
            {
                "file_id": file_id,
                "file_path": path,
                "expected_year": 2016,
                "header_line": header,
            }
            for file_id, header in {
                **headers,
                5: None,
                6: "rfc_anon",
                7: "",
                8: "",
            }.items()
            for path in [rng.choice(["", "a.csv", "/in/año 1%.csv", "in/"])]
        ],
        schema.CSV_LINES: [
            {"line_id": line_id, "file_id": file_id, "line_text": text}
            for line_id, (file_id, text) in zip(
                _ids(rng, len(lines)), lines, strict=True
            )
        ],
    }


def _generate_staging_tables(rng: Random) -> dict[TableSpec, list[dict]]:
    natural_keys = rng.sample(
        [(taxpayer, year) for taxpayer in TAXPAYERS for year in YEARS], 150
    )
    filing_ids = _ids(rng, 150)
    run_ids = [-1, 1, 2, 3, 5, 8, 9, 10, 11, 12, LARGE_ID]
    filings = [
        {
            "id_declaracion": filing_id,
            "rfc_anon": taxpayer,
            "ejercicio": year,
            "fechacarga": rng.choice(TIMESTAMPS),
            "estadovalidacion": rng.choice(STATUSES),
            **_random_amounts(rng),
        }
        for filing_id, (taxpayer, year) in zip(filing_ids, natural_keys, strict=True)
    ]
    runs = [
        {
            "logid": run_id,
            "fechahorainicio": rng.choice(TIMESTAMPS),
            "fechahorafin": rng.choice(TIMESTAMPS),
            "estadogeneral": rng.choice(
                ["Iniciado", "Fallido", "Completado", "iniciado", None]
            ),
            "totalregistrosarchivo": rng.choice([None, 90, 90]),
            "registrosprocesados": rng.choice([None, 0, 90, 90]),
            "registrosvalidoscargados": 50,
            "registrosinvalidos": rng.choice([None, 40, 40]),
            "mensaje": rng.choice([None, "{not json}", '{"key": 1}']),
        }
        for run_id in run_ids
    ]
    errors = [
        {
            "errorid": error_id,
            "id_declaracion_fk": rng.choice(
                [*[None] * 20, LARGE_ID + 999, *filing_ids[::2]]
            ),
            "logid_fk": rng.choice([None, 2, 404, LARGE_ID, *run_ids[:-3]]),
            "nombrecampo": rng.choice([None, "", "it_aa", "IT_AA", "ñ", "～", "😀"]),
            "valorcampoproblematico": rng.choice([None, "", "x" * 40_000]),
            "codigoerror": rng.choice(ERROR_CODES),
            "fechahoraerror": timestamp
            and timestamp + timedelta(minutes=rng.choice([0, 15, 50])),
        }
        for error_id in _ids(rng, 200)
        for timestamp in [rng.choice(TIMESTAMPS)]
    ]
    return {schema.FILINGS: filings, schema.RUNS: runs, schema.ERRORS: errors}


def _generate_star_schema(rng: Random) -> dict[TableSpec, list[dict]]:
    taxpayers = dict(zip(_ids(rng, 26), rng.sample([55, *TAXPAYERS], 26), strict=True))
    years = {-4: 2015, 1: 2**31 - 1, 7: 1999, 8: 2013, 9: -(2**31), LARGE_ID: 2014}
    quality_members = [
        *schema.QUALITY_MEMBERS[:2],
        ("Invalido", ErrorCode.OTHER),
        ("Pendiente", ErrorCode.OTHER),
    ]
    facts = [
        {
            "declaracion_key": fact_key,
            "contribuyente_key": rng.choice([LARGE_ID + 26, *taxpayers]),
            "tiempo_key": rng.choice(
                [-4, -4, 1, 8, 9, LARGE_ID, LARGE_ID, LARGE_ID + 1]
            ),
            "calidad_key": rng.choice([4, 4, 3, 2, 1, 404]),
            **_random_amounts(rng),
        }
        for fact_key in _ids(rng, 160)
    ]
    return {
        schema.DIM_TAXPAYER: [
            {"contribuyente_key": key, "rfc_anon": taxpayer}
            for key, taxpayer in taxpayers.items()
        ],
        schema.DIM_YEAR: [
            {"tiempo_key": key, "ejercicio": year} for key, year in years.items()
        ],
        schema.DIM_QUALITY: [
            {"estado_validacion": status, "codigo_error_principal": code}
            for status, code in reversed(quality_members)
        ],
        schema.FACTS: facts,
    }
