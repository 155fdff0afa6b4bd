"""Default business settings, which can be overridden through job parameters."""

from dataclasses import dataclass
from datetime import date

# Default run dates. ``as_of=None`` means today, as on the command line.
RUN_DATE = date(2025, 3, 14)
LAST_EXPORT_DATE = date(2025, 3, 17)
NEXT_PRICE_LIST_DATE = date(2025, 4, 1)

# Product name prefixes used by the feed.
RESTRICTED_PREFIX = "(RESTRITOS)"
UNMONITORED_PREFIX = "(NÃO MONITORADO)"

# Report titles, labels and sheet names.
PRICE_REPORT_TITLE = "Price monitoring"
RESTRICTED_REPORT_TITLE = "Restricted products"
REPRESENTATIVE_MARKER = "Representante:"
CLIENT_MARKER = "Cliente:"
UNKNOWN_REPRESENTATIVE = "Desconhecido"
SUMMARY_SHEET = "Resumo"
STREAK_SHEET = "DETALHADO"
LEDGER_SHEET = "Razão"

# Notification email defaults; {0} is the placeholder for the client name.
NOTICE_SENDER = "avisos@acme.example"
NOTICE_SUBJECT = "Restricted products"
NOTICE_TEMPLATE = "Hello, {0}!"

# Clients have 48 hours after a notification to correct their listings.
NOTICE_DEADLINE_DAYS = 2

# The feed skips days, so an offer that reappears within this many days counts as continuously active.
MAX_ABSENCE_DAYS = 3

# Prefix of the company header on each page of a printed ledger.
COMPANY_BANNER = "ACME"


@dataclass(frozen=True)
class ProductMarks:
    """Name prefixes that identify restricted and unmonitored products."""

    restricted_prefix: str = RESTRICTED_PREFIX
    unmonitored_prefix: str = UNMONITORED_PREFIX


DEFAULT_PRODUCT_PREFIXES = ProductMarks()
