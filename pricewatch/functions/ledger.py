"""Field parsers for printed ledger entries.

Entries have the following layout::

    date description batch/posting/sequence origin establishment unit debit credit counter-account

Fields are not fixed-width, so each parser matches one pattern and returns the surrounding text for
further parsing. Unmatched patterns yield null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    rlike,
    substr,
    substring,
    when,
)

from pricewatch.functions import ColumnOrName
from pricewatch.functions.text import NON_SPACE, SPACE, stripped

# Regex patterns for printed dates, amounts and batch/posting/sequence numbers.
DATE_PATTERN = r"\d{2}/\d{2}/\d{4}"
AMOUNT_PATTERN = r"(?:\d{1,3}(?:\.\d{3})*,\d{2}|\d+,?\d*)"
BATCH_PATTERN = r"\d+/\d+/\d+"

_DATE_LENGTH = len("dd/mm/yyyy")


def is_record_start(line: ColumnOrName) -> Column:
    """Check whether the line starts with the date pattern, without validating the date."""
    return rlike(line, lit(rf"\A{DATE_PATTERN}"))


def parse_ledger_date(record: ColumnOrName) -> dict[str, Column]:
    """Split a record into ``entry_date_text`` (null unless followed by whitespace) and ``rest``."""
    has_date = rlike(record, lit(rf"\A{DATE_PATTERN}{SPACE}"))
    return {
        "entry_date_text": when(has_date, substring(record, 1, _DATE_LENGTH)),
        "rest": substr(record, lit(_DATE_LENGTH + 1)),
    }


def parse_ledger_amounts(rest: ColumnOrName) -> dict[str, Column]:
    """Extract the first two adjacent amounts, the preceding ``head`` and the trailing account."""
    number, separator = r"\d[\d.,]*+", f"{SPACE}++"
    # The lookahead is only an optimization: it rejects most positions without backtracking.
    lookahead = f"(?={number}{separator}{number}{SPACE})"
    amounts_pattern = f"{AMOUNT_PATTERN}{separator}{AMOUNT_PATTERN}{SPACE}"
    head, from_debit = _split_before_match(rest, lookahead + amounts_pattern)
    account_pattern = rf"(?s){number}{separator}{number}{separator}(.*{NON_SPACE}|)"
    return {
        "head": head,
        "debit_text": regexp_extract(from_debit, number, 0),
        "credit_text": regexp_extract(from_debit, f"{number}{separator}({number})", 1),
        "counter_account": regexp_extract(from_debit, account_pattern, 1),
    }


def parse_ledger_batch(head: ColumnOrName) -> dict[str, Column]:
    """Extract the first ``batch_ref``, the ``description`` before it and the ``tail`` after it."""
    description, from_batch = _split_before_match(head, BATCH_PATTERN)
    batch_ref = regexp_extract(from_batch, BATCH_PATTERN, 0)
    return {
        "description": stripped(description),
        "batch_ref": batch_ref,
        "tail": substr(from_batch, length(batch_ref) + 1),
    }


def parse_ledger_org_tokens(tail: ColumnOrName) -> dict[str, Column]:
    """Extract the first three tokens after the batch number, ignoring any others."""
    tokens = regexp_extract_all(tail, lit(f"{NON_SPACE}+"), 0)
    field_names = ("origin", "establishment", "business_unit")
    return {name: get(tokens, position) for position, name in enumerate(field_names)}


def ends_inside_word(head: ColumnOrName) -> Column:
    """Check whether the debit match starts mid-token, as in ``U1`` or ``-30,00``."""
    return substring(head, -1, 1).rlike(NON_SPACE)


def account_code(counter_account: ColumnOrName = "counter_account") -> Column:
    """Extract the account code up to the first whitespace, dropping any name or continuation."""
    return regexp_extract(counter_account, rf"\A{NON_SPACE}*", 0)


def _split_before_match(text: ColumnOrName, pattern: str) -> tuple[Column, Column]:
    """Split text at the start of the first match. Both parts are null if there is no match."""
    from_match = regexp_substr(text, lit(f"(?s){pattern}.*"))
    return left(text, length(text) - length(from_match)), from_match
