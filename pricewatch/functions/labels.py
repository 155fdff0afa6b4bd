"""Report titles, banners and file names."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    md5,
    octet_length,
    translate,
    when,
)

from pricewatch.functions import ColumnOrName
from pricewatch.functions.text import stripped, text_after
from pricewatch.settings import CLIENT_MARKER, REPRESENTATIVE_MARKER

# File names are limited to 255 bytes; leave room for a part number and an extension.
_MAX_KEY_BYTES = 230


def dated_title(title: str, as_of: date) -> Column:
    """Build the dated title for a report's first row."""
    return lit(f"{title} - {as_of:%d/%m/%Y}")


def report_labels(title: str, as_of: date) -> dict[str, Column]:
    """Build the title and the two section banners, keyed by sheet row type."""
    return {
        "title": dated_title(title, as_of),
        "representative": concat(lit(f"{REPRESENTATIVE_MARKER} "), "representative"),
        "client": concat(lit(f"{CLIENT_MARKER} "), "client"),
    }


def client_from_label(banner: ColumnOrName) -> Column:
    """Extract the client from a banner, or null if absent."""
    return text_after(banner, CLIENT_MARKER)


def representative_from_label(banner: ColumnOrName) -> Column:
    """Extract the representative from a banner, or null if absent."""
    return text_after(banner, REPRESENTATIVE_MARKER)


def client_slug(client: ColumnOrName) -> Column:
    """Trim the client name and replace slashes and spaces with underscores."""
    return translate(stripped(client), "/ ", "__")


def file_stem(report_key: str = "report_key", part: str = "part") -> Column:
    """Build the file stem for a report part: ``key``, ``key (2)`` and so on.

    Keys that are not valid file names are replaced by their MD5 hash.
    """
    key = col(report_key)
    is_invalid = (octet_length(key) > _MAX_KEY_BYTES) | key.rlike(r"[\p{Cc}\\]")
    suffix = when(col(part) > 1, format_string("(%d)", part))
    return concat_ws(" ", when(is_invalid, md5(key)).otherwise(key), suffix)
