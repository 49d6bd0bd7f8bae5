"""Catalog of source tables, their schemas, and the workbooks they are loaded from."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Source or fact tables, keyed by name.
Tables = Mapping[str, DataFrame]

TEXT = StringType()
NUMBER = DoubleType()
TIME = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A column definition; ``header`` is its workbook header, or None if it does not appear in workbooks."""

    name: str
    data_type: DataType
    header: str | None = None


LINEAGE_FIELDS = (
    Field("src_file", TEXT),
    Field("src_row", LongType()),
    Field("received_at", TIME),
)
LINEAGE_COLUMNS = tuple(field.name for field in LINEAGE_FIELDS)


@dataclass(frozen=True)
class Source:
    """A source table definition; ``agent`` and ``date`` name its agent identifier and work date columns."""

    name: str
    fields: tuple[Field, ...]
    agent: str | None = None
    date: str | None = None
    lineage: tuple[Field, ...] = LINEAGE_FIELDS

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(field.name, field.data_type)
                for field in self.lineage + self.fields
            ]
        )

    @property
    def headed_fields(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.header)

    @property
    def sheet_schema(self) -> StructType:
        """The schema of the workbook columns, using their headers as field names."""
        return StructType(
            [StructField(field.header, field.data_type) for field in self.headed_fields]
        )

    @property
    def names_by_header(self) -> dict[str, str]:
        return {field.header: field.name for field in self.headed_fields}


@dataclass(frozen=True)
class Workbook:
    """A workbook in a delivery. ``constant`` is a (column, value) pair implied by the file name.

    Sources without headers are read as a grid from the active sheet; all others are read from the first sheet.
    """

    file_name: str
    source: Source
    constant: tuple[str, str] | None = None
    banner_rows: int = 0

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.source.headed_fields]

    def implied(self, column: str) -> str | None:
        """Return the constant value that the file name implies for ``column``, if any."""
        return (
            self.constant[1] if self.constant and self.constant[0] == column else None
        )


# Column names, types and sheet headers, as they appear in the system exports and manual sheets.
ROSTER = Source(
    "roster",
    (
        Field("equipe", TEXT, "EQUIPE"),
        Field("log_sf", TEXT, "Log SF"),
        Field("fiche_de_presence", TEXT, "Fiche de présence"),
    ),
)
ATTENDANCE = Source(
    "attendance",
    (
        Field("date_saisie", TEXT, "DATE"),
        Field("pseudos", TEXT, "PSEUDOS"),
        Field("h_prod_sc_fr", NUMBER, "H PROD SC FR"),
        Field("h_prod_sc_befr", NUMBER, "H PROD SC BEFR"),
        Field("rs_bo_pdd", NUMBER, "RS/BO/PDD"),
    ),
    agent="pseudos",
    date="date_saisie",
)
TALLY_BA = Source(
    "tally_ba",
    (
        Field("date_creation", TIME, "Demande de BA : Date de création"),
        Field("cree_par", TEXT, "Demande de BA : Créé par"),
        Field("motif", TEXT, "Motif"),
    ),
    agent="cree_par",
    date="date_creation",
)
TALLY_BO = Source(
    "tally_bo",
    (
        Field("date_saisie", TEXT, "DATE"),
        Field("agent", TEXT, "AGENT"),
        Field("sf", NUMBER, "SF"),
        Field("oe_justifiees", NUMBER, "OE Justifiées"),
        Field("oe_cloturees", NUMBER, "OE clôturées"),
        Field("oe_injustifiees", NUMBER, "OE injustifiées"),
        Field("relance", NUMBER, "Relance"),
        Field("etiquette", NUMBER, "ETIQUETTE"),
        Field("coupon", NUMBER, "COUPON"),
        Field("total_saisi", NUMBER, "TOTAL"),
    ),
    agent="agent",
    date="date_saisie",
)
TALLY_PDD = Source(
    "tally_pdd",
    (
        Field("date_saisie", TEXT, "Date"),
        Field("agent", TEXT, "Agent"),
        Field("numero_commande", TEXT, "Numéro de commande"),
    ),
    agent="agent",
    date="date_saisie",
)
TALLY_RS = Source(
    "tally_rs",
    (
        Field("date_saisie", TEXT, "Date de traitement"),
        Field("agent", TEXT, "Agent"),
        Field("numero_requete", TEXT, "N° requête"),
    ),
    agent="agent",
    date="date_saisie",
)
MAIL_MESSAGES = Source(
    "mail_messages",
    (
        Field("market", TEXT),
        Field("date_message", TIME, "Date du message"),
        Field("cree_par", TEXT, "Créé par: Nom complet"),
        Field("numero_requete", TEXT, "Numéro de la requête"),
    ),
    agent="cree_par",
    date="date_message",
)
CASE_CLOSURES = Source(
    "case_closures",
    (
        Field("feed", TEXT),
        Field("date_fermeture", TIME, "Date de fermeture"),
        Field("proprietaire", TEXT, "Propriétaire de la requête"),
        Field("statut", TEXT, "Statut"),
        Field("numero_requete", TEXT),
        Field("requete_parente", TEXT),
    ),
    agent="proprietaire",
    date="date_fermeture",
)
CSAT_SURVEYS = Source(
    "csat_surveys",
    (
        Field("date_enquete", TIME, "# Date"),
        Field("owner_lastname", TEXT, "Owner.LastName"),
        Field("origin", TEXT, "Origin"),
        Field("q3a_amabilite", NUMBER, "Q3a_Amabilite"),
        Field("q1_resolution", NUMBER, "Q1_Resolution"),
        Field("numero_requete", TEXT),
        Field("commentaire", TEXT),
    ),
    agent="owner_lastname",
    date="date_enquete",
)
EVALUATIONS = Source(
    "evaluations",
    (
        Field("date_evaluation", TIME, "Date de l'évaluation"),
        Field("agent", TEXT, "Agent"),
        Field("type_appel", TEXT, "Type d'appel"),
        Field("code_evaluation", TEXT, "Code évaluation"),
        Field("note", NUMBER, "Note"),
    ),
    agent="agent",
    date="date_evaluation",
)
CALL_REPORT_ROWS = Source(
    "call_report_rows",
    (Field("report_month", DateType()), Field("cells", ArrayType(TEXT))),
)
UPLOADS = Source(
    "workbooks",
    (Field("file_bytes", BinaryType()),),
    lineage=(Field("src_file", TEXT), Field("received_at", TIME)),
)

FLAT_SOURCES = (
    ROSTER,
    ATTENDANCE,
    TALLY_BA,
    TALLY_BO,
    TALLY_PDD,
    TALLY_RS,
    MAIL_MESSAGES,
    CASE_CLOSURES,
    CSAT_SURVEYS,
    EVALUATIONS,
)
MANUAL_SHEETS = (ATTENDANCE, TALLY_BO, TALLY_PDD, TALLY_RS)
SYSTEM_EXPORTS = (TALLY_BA, MAIL_MESSAGES, CASE_CLOSURES, CSAT_SURVEYS, EVALUATIONS)
NUMERIC_SOURCES = (ATTENDANCE, TALLY_BO, CSAT_SURVEYS, EVALUATIONS)
SCORECARD_SOURCES = (*FLAT_SOURCES, CALL_REPORT_ROWS)
SOURCES = {source.name: source for source in (*SCORECARD_SOURCES, UPLOADS)}

HOUR_COLUMNS = ("h_prod_sc_fr", "h_prod_sc_befr", "rs_bo_pdd")
BO_ACTIVITIES = (
    "sf",
    "oe_justifiees",
    "oe_cloturees",
    "oe_injustifiees",
    "relance",
    "etiquette",
    "coupon",
)

# The 13 workbooks in a complete delivery, with the file names that the sites use when uploading.
ROSTER_FILE = Workbook("NOMINATION.xlsx", ROSTER)
ATTENDANCE_FILE = Workbook("FDP JANV.xlsx", ATTENDANCE, banner_rows=1)
TALLY_FILES = (
    Workbook("BA JANVIER.xlsx", TALLY_BA),
    Workbook("BATONNAGE BO.xlsx", TALLY_BO),
    Workbook("BATONNAGE PDD.xlsx", TALLY_PDD),
    Workbook("BATONNAGE RS.xlsx", TALLY_RS),
)
MAIL_FILES = (
    Workbook("MAIL BEFR.xlsx", MAIL_MESSAGES, ("market", "BEFR")),
    Workbook("MAIL FR.xlsx", MAIL_MESSAGES, ("market", "FR")),
)
ARCHIVE_FILE = Workbook("MAILS ARCHIVES.xlsx", CASE_CLOSURES, ("feed", "archived"))
CSAT_FILE = Workbook("CSAT SRP.xlsx", CSAT_SURVEYS)
EVALUATION_FILE = Workbook("EVAL SRP.xlsx", EVALUATIONS)
CLOSED_CASE_FILE = Workbook("CLOSED CASE.xlsx", CASE_CLOSURES, ("feed", "closed"))
CALL_REPORT_FILE = Workbook("STAT APPEL GLOBAL FR BEFR.xlsx", CALL_REPORT_ROWS)
DELIVERY_WORKBOOKS = (
    ROSTER_FILE,
    ATTENDANCE_FILE,
    *TALLY_FILES,
    *MAIL_FILES,
    ARCHIVE_FILE,
    CSAT_FILE,
    EVALUATION_FILE,
    CLOSED_CASE_FILE,
    CALL_REPORT_FILE,
)
