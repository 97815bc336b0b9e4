"""Audit rules: eligibility filters, verdict labels and thresholds.

The defaults are the business rules of the audit.  ``AuditRules`` lets a
user run the same checks with their own word lists and codes.
"""

from __future__ import annotations

from dataclasses import dataclass

# Name fragments of test, dummy, sampling and internal accounts; matched as
# lower-case literal substrings of the lower-cased customer name.
DEFAULT_NAME_BLACKLIST = (
    "sampling",
    "сэмплинг",
    "самплинг",
    "семплинг",
    "dummy",
    "дамми",
    "внутреннее",
    "внп",
    "bf_",
    "test",
    "тест",
)

# Customer group of internal accounts.
DEFAULT_EXCLUDED_GROUPS = ("Z",)

# Order-block codes that block an account.
DEFAULT_BLOCKED_CODES = ("S", "PR")

# Placeholder tax numbers; any tax ID containing one is not audited.
DEFAULT_PLACEHOLDER_TAX = ("1111111111", "2222222222")

# Order-block code that marks a bill-to account.
BILL_TO_CODE = "M"

# More V6 rows than this in one folder suggests swapped block columns.
DEFAULT_V6_ALARM = 1000

# Verdict codes and their report labels, V1..V6, as analysts read them.
VERDICT_LABELS = {
    "V1": "Несоответствие BP-PY-ZY",
    "V2": "Несоответствие BP-PY-ZY; несоответствие ИНН Cust и BP",
    "V3": "Несоответствие ИНН Cust и BP",
    "V4": "BP помечен на удаление",
    "V5": "Bill-to прикреплён к другому Bill-to",
    "V6": "Ship-to прикреплён к BP без OB M",
}

# Account type labels.
BILL_TO = "Bill-to"
SHIP_TO = "Ship-to"

# Status of a suggested bill-to account, from its second block column.
STATUS_ACTIVE = "active"
STATUS_BLOCK = "block"
STATUS_BLOCK_ERROR = "Ошибка для OB"
STATUS_ORDER = (STATUS_ACTIVE, STATUS_BLOCK, STATUS_BLOCK_ERROR)

# Partner roles, in the order the audit joins them.
ROLES = ("BP", "PY", "ZY")


@dataclass(frozen=True)
class AuditRules:
    """Eligibility rules; empty tuples disable a rule."""

    name_blacklist: tuple[str, ...] = DEFAULT_NAME_BLACKLIST
    excluded_groups: tuple[str, ...] = DEFAULT_EXCLUDED_GROUPS
    blocked_codes: tuple[str, ...] = DEFAULT_BLOCKED_CODES
    placeholder_tax: tuple[str, ...] = DEFAULT_PLACEHOLDER_TAX
    v6_alarm: int = DEFAULT_V6_ALARM
