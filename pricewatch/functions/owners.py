"""Parse seller ownership from the feed's ``client-representative`` string."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    instr,
    lit,
    substr,
    substring_index,
    when,
)

from pricewatch.functions import ColumnOrName
from pricewatch.functions.text import null_if_empty, stripped
from pricewatch.settings import UNKNOWN_REPRESENTATIVE


def is_assigned(group: ColumnOrName = "seller_group") -> Column:
    """Check whether the group contains the hyphen delimiter. A null group yields null."""
    return contains(group, lit("-"))


def split_group_lenient(group: ColumnOrName = "seller_group") -> dict[str, Column]:
    """Split the group into untrimmed ``client`` and ``representative`` values.

    Without a hyphen, the client is the entire group and the representative is null.
    """
    after_hyphen = substr(group, instr(group, "-") + 1)
    return {
        "client": substring_index(group, "-", 1),
        "representative": when(is_assigned(group), after_hyphen),
    }


def split_group_strict(group: ColumnOrName = "seller_group") -> dict[str, Column]:
    """Split into untrimmed ``client`` and ``representative``; both are null without a hyphen."""
    fields = split_group_lenient(group)
    return {**fields, "client": when(is_assigned(group), fields["client"])}


def client_name(group: ColumnOrName = "seller_group") -> Column:
    """Return the client name used in notices: the trimmed text before the first hyphen, if any."""
    return stripped(substring_index(group, "-", 1))


def default_representative(
    representative: ColumnOrName = "representative", label: str = UNKNOWN_REPRESENTATIVE
) -> Column:
    """Return the representative, falling back to ``label`` if null or empty."""
    return coalesce(null_if_empty(representative), lit(label))
