"""Business labels and metric definitions for the scorecard. Override a field when an export changes its labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from tallyboard.functions.dates import MONTH_FIRST
from tallyboard.operators.aggregate import DailyCount

MARKETS = ("BEFR", "FR")
CLOSED_FEED, ARCHIVED_FEED = "closed", "archived"

# The shared login that sends acknowledgements, and the placeholder case number for emails without a case.
AUTOMATIC_LOGIN = "adt_auto"
PLACEHOLDER_CASE = "0000000000"

SENT_MAIL_COUNTS = (
    DailyCount(
        "mails_befr",
        "mail_messages",
        "date_message",
        "cree_par",
        "numero_requete",
        ("market", "BEFR"),
    ),
    DailyCount(
        "mails_fr",
        "mail_messages",
        "date_message",
        "cree_par",
        "numero_requete",
        ("market", "FR"),
    ),
)
SENT_MAIL_METRICS = tuple(count.metric for count in SENT_MAIL_COUNTS)
MAIL_COUNTS = (
    *SENT_MAIL_COUNTS,
    DailyCount(
        "mails_archives",
        "case_closures",
        "date_fermeture",
        "proprietaire",
        "statut",
        ("feed", ARCHIVED_FEED),
    ),
)
TALLY_COUNTS = (
    DailyCount("bat_ba", "tally_ba", "date_creation", "cree_par", "motif"),
    DailyCount("bat_pdd", "tally_pdd", "date_saisie", "agent", "numero_commande"),
    DailyCount("bat_rs", "tally_rs", "date_saisie", "agent", "numero_requete"),
)

# Metric -> status value in the case system.
CASE_STATUSES = {
    "fermee": "Fermée",
    "fear": "Fermée en attente retour client",
    "doublon": "Doublon",
    "spam": "Spam",
}

# Column -> header that BI tools expect in the published CSV.
CSV_LABELS = {
    "work_date": "Date",
    "agent": "Agent",
    "h_prod_sc_fr": "H PROD SC FR",
    "h_prod_sc_befr": "H PROD SC BEFR",
    "rs_bo_pdd": "RS/BO/PDD",
    "bat_ba": "BAT BA",
    "bat_bo": "BAT BO",
    "bat_pdd": "BAT PDD",
    "bat_rs": "BAT RS",
    "mails_befr": "Mails BEFR",
    "mails_fr": "Mails FR",
    "mails_archives": "Mails Archivés",
    "amabilite_telephone": "Amabilité_Telephone",
    "resolution_telephone": "Resolution_Telephone",
    "amabilite_mail": "Amabilité_Mail",
    "resolution_mail": "Resolution_Mail",
    "retour_mail": "Retour_MAIL",
    "eval_mail": "EVAL_MAIL",
    "retour_call": "Retour_CALL",
    "eval_call": "EVAL_CALL",
    "fermee": "Fermée",
    "fear": "FEAR",
    "doublon": "Doublon",
    "spam": "Spam",
    "total": "Total",
    "appels_traites": "Appels traités",
    "duree_moy_traitement": "Durée moy de traitement",
    "duree_moy_com": "Durée moy com",
    "appels_sortants": "Appels sortants",
    "equipe": "EQUIPE",
}


@dataclass(frozen=True)
class ScorecardConfig:
    """Settings that define which rows are counted and how the source systems label them."""

    mail_counts: Sequence[DailyCount] = MAIL_COUNTS
    tally_counts: Sequence[DailyCount] = TALLY_COUNTS
    case_statuses: Mapping[str, str] = field(default_factory=CASE_STATUSES.copy)
    phone_origin: str = "Téléphone"
    mail_origin: str = "E-mail"
    mail_evaluation: str = "Mail 2021"
    call_evaluation: str = "Call entrant 2021"
    handled_title: str = "Traités"
    handling_time_title: str = "Durée moy de traitement"
    talk_time_title: str = "Durée moy com"
    outgoing_title: str = "Sortants effectués"
    login_prefix: str = "adt_"
    csv_labels: Mapping[str, str] = field(default_factory=CSV_LABELS.copy)
    # Source -> date formats, for sources whose dates are not ISO or month-first.
    date_formats: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def formats_of(self, source: str) -> Sequence[str]:
        """Return the date formats for ``source``, defaulting to ``MONTH_FIRST``."""
        return self.date_formats.get(source, MONTH_FIRST)


DEFAULTS = ScorecardConfig()
