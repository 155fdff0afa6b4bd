"""Render notices as complete MIME email messages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    base64,
    concat,
    concat_ws,
    encode,
    format_string,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    url_encode,
)

from pricewatch.functions import ColumnOrName
from pricewatch.functions.text import null_if_empty

# Both parts use base64, which has no underscore, so the boundary cannot occur in their content.
_BOUNDARY = "=_notice_part"

# A MIME encoded word is limited to 75 characters, enough for this many characters in any script.
_CHARACTERS_PER_WORD = 11


def mime_message(attachment: ColumnOrName) -> Column:
    """Build the MIME message for an outbox row, with an HTML body and the report bytes attached."""
    filename = replace(url_encode("attachment_name"), lit("+"), lit("%20"))
    lines = [
        _address_header("From", "sender"),
        _address_header("To", "address"),
        _address_header("Cc", null_if_empty("cc_header")),
        concat(lit("Subject: "), _encoded_words("subject")),
        "MIME-Version: 1.0",
        f'Content-Type: multipart/mixed; boundary="{_BOUNDARY}"',
        "",
        f"--{_BOUNDARY}",
        'Content-Type: text/html; charset="utf-8"',
        "Content-Transfer-Encoding: base64",
        "",
        base64(encode("body", "UTF-8")),
        f"--{_BOUNDARY}",
        "Content-Type: application/octet-stream",
        "Content-Transfer-Encoding: base64",
        concat(lit("Content-Disposition: attachment; filename*=utf-8''"), filename),
        "",
        base64(attachment),
        f"--{_BOUNDARY}--",
        "",
    ]
    return concat_ws("\r\n", *map(lit, lines))


def _address_header(name: str, addresses: ColumnOrName) -> Column:
    """Format one address per line, replacing input line breaks to prevent header injection."""
    sanitized = regexp_replace(addresses, r"\R", " ")
    return concat(lit(f"{name}: "), regexp_replace(sanitized, r",\s+", ",\r\n "))


def _encoded_words(text: ColumnOrName) -> Column:
    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHARACTERS_PER_WORD}}}"), 0)
    words = transform(
        chunks,
        lambda chunk: format_string("=?utf-8?b?%s?=", base64(encode(chunk, "UTF-8"))),
    )
    return array_join(words, "\r\n ")
