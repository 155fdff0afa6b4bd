"""Column expressions for building client notices."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    lit,
    replace,
    substring_index,
)

from pricewatch.functions import ColumnOrName
from pricewatch.functions.text import escape_markup, is_blank, null_if_empty


def last_path_part(path: ColumnOrName = "attachment_path") -> Column:
    """Return the text after the last separator in a Windows or POSIX path."""
    return substring_index(substring_index(path, "/", -1), "\\", -1)


def attachment_name(path: ColumnOrName = "attachment_path") -> Column:
    """Extract the file name from a path, or null if absent."""
    return null_if_empty(last_path_part(path))


def render_notice(
    template: str, subject: str, client: ColumnOrName, as_of: date
) -> dict[str, Column]:
    """Render the dated ``subject`` and HTML ``body``. The body is null if the client is null."""
    return {
        "subject": lit(f"{subject} ({as_of:%d/%m/%Y})"),
        "body": replace(lit(template), lit("{0}"), escape_markup(client)),
    }


def build_envelope(
    address: ColumnOrName = "address", cc: ColumnOrName = "cc"
) -> dict[str, Column]:
    """Build the ``cc_header`` and ``envelope`` recipient list, dropping blank CC entries."""
    cc_list = F.filter(coalesce(cc, array()), lambda entry: ~is_blank(entry))
    return {
        "cc_header": array_join(cc_list, ", "),
        "envelope": concat(array(address), cc_list),
    }
