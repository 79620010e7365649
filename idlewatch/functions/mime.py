"""Column expressions for building MIME messages (RFC 2045 to 2047 and RFC 2387)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import base64, concat, concat_ws, format_string, lit, replace

from idlewatch.policy import BANNER_CID

_CRLF = "\r\n"
# Base64 output never contains an underscore, so content cannot collide with these boundaries.
_RELATED_BOUNDARY = "=_related"
_ALTERNATIVE_BOUNDARY = "=_alternative"


def fits_header(address: Column) -> Column:
    """Check that an address contains only visible ASCII, to prevent header injection."""
    return address.rlike(r"\A[!-~]+\z")


def build_mime_message(
    sender: Column, recipient: Column, subject: Column, body_html: Column, image: Column
) -> Column:
    """An ASCII ``multipart/related`` mail with an HTML body and, unless null, an ``image`` part."""
    lines = [
        "MIME-Version: 1.0",
        concat(lit("From: "), sender),
        concat(lit("To: "), recipient),
        concat(lit("Subject: =?utf-8?b?"), _unwrapped_base64(subject), lit("?=")),
        f'Content-Type: multipart/related; boundary="{_RELATED_BOUNDARY}";',
        ' type="multipart/alternative"',
        "",
        f"--{_RELATED_BOUNDARY}",
        f'Content-Type: multipart/alternative; boundary="{_ALTERNATIVE_BOUNDARY}"',
        "",
        f"--{_ALTERNATIVE_BOUNDARY}",
        'Content-Type: text/html; charset="utf-8"',
        "Content-Transfer-Encoding: base64",
        "",
        base64(body_html.cast("binary")),
        f"--{_ALTERNATIVE_BOUNDARY}--",
        image,
        f"--{_RELATED_BOUNDARY}--",
        "",
    ]
    return concat_ws(_CRLF, *map(lit, lines))


def build_banner_part(banner: DataFrame | None) -> Column:
    """Build the inline image part from a single-row DataFrame, or null if there is no banner.

    Uses a scalar subquery, so the image is encoded once and is not embedded in the query plan.
    """
    if banner is None:
        return lit(None).cast("string")
    lines = [
        f"--{_RELATED_BOUNDARY}",
        "Content-Type: image/png",
        "Content-Transfer-Encoding: base64",
        f"Content-ID: <{BANNER_CID}>",
        format_string('Content-Disposition: inline; filename="%s"', "file_name"),
        "",
        base64("file_bytes"),
    ]
    return banner.select(concat_ws(_CRLF, *map(lit, lines))).scalar()


def _unwrapped_base64(text: Column) -> Column:
    return replace(base64(text.cast("binary")), lit(_CRLF))
