"""The data model: filing columns, statuses, error codes and table definitions.

Column names, statuses and codes are in Spanish because data providers and dashboards rely on them.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

# A filing's natural key is its anonymized taxpayer id and its fiscal year.
KEY_TYPES = {"rfc_anon": "bigint", "ejercicio": "int"}
KEY_COLUMNS = tuple(KEY_TYPES)

# Amount columns in the order they appear on the tax form, which is also the validation order.
AMOUNT_COLUMNS = (
    "it_aa",  # income
    "td_aa",  # deductions
    "upaptu_c_aa",  # profit or loss before profit sharing
    "ptu_aa",  # profit sharing paid to employees
    "ufe_c_aa",  # taxable profit
    "pfe_c_aa",  # tax loss
    "pfea_aa",  # prior-year losses applied
    "dafpe_aa",  # first-job deduction
    "rfis_c_aa",  # fiscal result
    "isreje_c_aa",  # income tax
    "cfdim_aa",  # reduction for export manufacturers
    "rpm_aa",  # credit for export manufacturers
    "orisr_aa",  # other reductions
    "impceje_c_aa",  # tax incurred
    "estec_aa",  # research incentive
    "escine_aa",  # film incentive
    "estea_aa",  # theatre incentive
    "otroes_aa",  # other incentives
    "totes_c_aa",  # total incentives
    "ppcon_aa",  # advance payments to the parent company
    "ppef_aa",  # advance payments to the federal government
    "imrc_aa",  # tax withheld
    "imape_aa",  # credit for foreign tax
    "imad_aa",  # credit for dividends
    "cfietu_aa",  # credit for the flat business tax
    "imccfc_aa",  # consolidation tax due
    "imccfe_aa",  # consolidation tax overpaid
    "occ_aa",  # other amounts due
    "ocf_aa",  # other amounts in the taxpayer's favour
    "difcar_c_aa",  # difference due
    "diffav_c_aa",  # difference in the taxpayer's favour
    "imide_aa",  # credit for the cash-deposit tax
    "impsun_aa",  # credit for the luxury tax
    "isrcareje_c_aa",  # tax due
    "isrpeimpac_aa",  # excess applied to the asset tax
    "isrfaveje_c_aa",  # tax overpaid
)
SIGNED_AMOUNT_COLUMNS = ("upaptu_c_aa", "ufe_c_aa", "rfis_c_aa")
INCENTIVE_COLUMNS = ("estec_aa", "escine_aa", "estea_aa", "otroes_aa")
CELL_COLUMNS = (*KEY_COLUMNS, *AMOUNT_COLUMNS)

AMOUNT_TYPE = "decimal(20,4)"
TOTAL_TYPE = "decimal(30,4)"
AMOUNT_TYPES = dict.fromkeys(AMOUNT_COLUMNS, AMOUNT_TYPE)


class ValidationStatus:
    """Values of a filing's ``estadovalidacion``."""

    VALID = "Valido"
    INVALID = "Invalido"
    PENDING = "Pendiente"


class RunStatus:
    """Values of a run's ``estadogeneral``."""

    OPEN = "Iniciado"
    COMPLETED = "Completado"
    COMPLETED_WITH_ERRORS = "CompletadoConErrores"
    FAILED = "Fallido"
    BROKEN = (OPEN, FAILED)


class ErrorCode:
    """Values of ``codigoerror``. ``NONE`` and ``OTHER`` are used only as primary error codes."""

    MISSING = "OBLIGATORIO_FALTANTE"
    WRONG_TYPE = "TIPO_DATO_INESPERADO"
    UNEXPECTED = "VALOR_INESPERADO"
    NEGATIVE = "NEGATIVO_NO_PERMITIDO"
    PROFIT_GAP = "INCONSISTENCIA_UPAPTU"
    INCENTIVE_GAP = "INCONSISTENCIA_TOTES"
    REFUSED = "ERROR_INSERCION_BD"
    REFUSED_INVALID = "ERROR_INSERCION_BD_INVALIDO"
    NONE = "NINGUNO"
    OTHER = "OTRO"


class ErrorField:
    """Values of ``nombrecampo`` for errors that span multiple columns."""

    PROFIT_GAP = "UPAPTU_C_AA_CROSSCHECK"
    INCENTIVE_GAP = "TOTES_C_AA_CROSSCHECK"
    REFUSED = "GENERAL_INSERT"
    REFUSED_INVALID = "GENERAL_INSERT_INVALID"


# Members of the quality dimension as (status, primary error code), in surrogate key order.
QUALITY_MEMBERS = (
    (ValidationStatus.VALID, ErrorCode.NONE),
    (ValidationStatus.INVALID, ErrorCode.PROFIT_GAP),
    (ValidationStatus.INVALID, ErrorCode.INCENTIVE_GAP),
    (ValidationStatus.INVALID, ErrorCode.OTHER),
)


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, key constraints and partitioning.

    ``defaults`` holds SQL expressions for columns that a writer omits. ``relational_name`` is the
    table's name in relational databases and in the SQL written for them. Rows are partitioned by
    ``partition``, an integer column or SQL expression, with one directory per value. If
    ``partition_count`` is set, valid partition values range from 0 to ``partition_count - 1``.
    """

    name: str
    columns: Mapping[str, str]
    natural_key: tuple[str, ...] = ()
    foreign_keys: Mapping[str, TableSpec] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    relational_name: str | None = None
    partition: str | None = None
    partition_count: int | None = None

    @property
    def partition_column(self) -> str | None:
        return self.partition if self.partition in (None, *self.columns) else "part"

    @property
    def partition_inputs(self) -> list[str]:
        """The columns referenced by the partition expression."""
        tokens = re.findall(r"\w+", self.partition or "")
        return [name for name in self.columns if name in tokens]

    @property
    def primary_key(self) -> str:
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


FILINGS = TableSpec(
    "filings",
    {
        "id_declaracion": "bigint",
        **KEY_TYPES,
        **AMOUNT_TYPES,
        "fechacarga": "timestamp_ntz",
        "estadovalidacion": "string",
    },
    natural_key=KEY_COLUMNS,
    defaults={
        "fechacarga": "localtimestamp()",
        "estadovalidacion": f"'{ValidationStatus.PENDING}'",
    },
    relational_name="declaraciones_pm_anuales",
    partition="ejercicio",
)

RUNS = TableSpec(
    "load_runs",
    {
        "logid": "bigint",
        "nombrearchivo": "string",
        "fechahorainicio": "timestamp_ntz",
        "fechahorafin": "timestamp_ntz",
        "estadogeneral": "string",
        "totalregistrosarchivo": "bigint",
        "registrosprocesados": "bigint",
        "registrosvalidoscargados": "bigint",
        "registrosinvalidos": "bigint",
        "mensaje": "string",
        "usuarioejecucion": "string",
    },
    defaults={
        "registrosprocesados": "0",
        "registrosvalidoscargados": "0",
        "registrosinvalidos": "0",
    },
    relational_name="procesamientologdeclaraciones",
    # Co-locate consecutive runs, and keep the partition count bounded even if ids are sparse.
    partition="pmod(logid div 10000, 16)",
    partition_count=16,
)

ERRORS = TableSpec(
    "validation_errors",
    {
        "errorid": "bigint",
        "id_declaracion_fk": "bigint",
        "rfc_anon_ref": "bigint",
        "ejercicio_ref": "int",
        "logid_fk": "bigint",
        "nombrecampo": "string",
        "valorcampoproblematico": "string",
        "codigoerror": "string",
        "descripcionerror": "string",
        "fechahoraerror": "timestamp_ntz",
    },
    foreign_keys={"id_declaracion_fk": FILINGS, "logid_fk": RUNS},
    defaults={"fechahoraerror": "localtimestamp()"},
    relational_name="erroresvalidaciondeclaraciones",
    # Runs grow without bound, so they share a fixed set of partitions. Each run maps to only one.
    partition="pmod(logid_fk, 16)",
)

# State recorded before a load starts, so that a restart assigns the same ids and timestamps.
TICKETS = TableSpec(
    "load_tickets",
    {
        "key": "string",
        "listing": "string",
        "started": "string",
        "last_run": "bigint",
        "last_filing": "bigint",
        "last_error": "bigint",
        "run_count": "bigint",
    },
)

# State recorded when a run ends: a digest of its input and the ids reserved for it.
RECEIPTS = TableSpec(
    "run_receipts",
    {
        "logid": "bigint",
        "digest": "bigint",
        "first_filing": "bigint",
        "last_filing": "bigint",
        "last_error": "bigint",
    },
)

DIM_TAXPAYER = TableSpec(
    "dim_taxpayer",
    {"contribuyente_key": "bigint", "rfc_anon": "bigint"},
    natural_key=("rfc_anon",),
    relational_name="dim_contribuyente",
)

DIM_YEAR = TableSpec(
    "dim_year",
    {"tiempo_key": "bigint", "ejercicio": "int"},
    natural_key=("ejercicio",),
    relational_name="dim_tiempo",
)

DIM_QUALITY = TableSpec(
    "dim_quality",
    {
        "calidad_key": "bigint",
        "estado_validacion": "string",
        "codigo_error_principal": "string",
    },
    natural_key=("estado_validacion", "codigo_error_principal"),
    relational_name="dim_calidad_dato",
)

FACTS = TableSpec(
    "fact_filings",
    {
        "declaracion_key": "bigint",
        "contribuyente_key": "bigint",
        "tiempo_key": "bigint",
        "calidad_key": "bigint",
        **AMOUNT_TYPES,
    },
    natural_key=("contribuyente_key", "tiempo_key"),
    foreign_keys={
        "contribuyente_key": DIM_TAXPAYER,
        "tiempo_key": DIM_YEAR,
        "calidad_key": DIM_QUALITY,
    },
    relational_name="fact_declaraciones",
    partition="tiempo_key",
)

# Landing tables for files awaiting load, stored as raw text lines or already split into columns.
CSV_FILES = TableSpec(
    "csv_files",
    {
        "file_id": "bigint",
        "file_path": "string",
        "expected_year": "int",
        "header_line": "string",
    },
)

CSV_LINES = TableSpec(
    "csv_lines",
    {"line_id": "bigint", "file_id": "bigint", "line_text": "string"},
)

DELIVERIES = TableSpec(
    "deliveries",
    {
        "delivery_id": "bigint",
        "file_path": "string",
        "expected_year": "int",
        "sent_by": "string",
    },
)

RAW_FILINGS = TableSpec(
    "raw_filings",
    {
        "row_id": "bigint",
        "delivery_id": "bigint",
        "sent_at": "timestamp_ntz",
        **dict.fromkeys([*CELL_COLUMNS, "nota"], "string"),
    },
)

LANDING_TABLES = (CSV_FILES, CSV_LINES, DELIVERIES, RAW_FILINGS)

# Parent tables come before the tables whose foreign keys reference them.
STAGING_TABLES = (FILINGS, RUNS, ERRORS)
DIMENSION_TABLES = (DIM_TAXPAYER, DIM_YEAR, DIM_QUALITY)
STAR_TABLES = (*DIMENSION_TABLES, FACTS)
TABLES = (*STAGING_TABLES, *STAR_TABLES)
JOURNAL_TABLES = (TICKETS, RECEIPTS)
