"""Required roster columns, and header normalization and validation."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

from idlewatch.policy import MANAGER, USER

# Required columns for each roster kind.
REQUIRED_COLUMNS = {
    USER: ("id_usuario", "nombre", "correo", "ultimo_login", "id_jefatura"),
    MANAGER: ("id_jefatura", "nombre", "correo"),
}
ID_COLUMNS = ("id_usuario", "id_jefatura")


class InputError(ValueError):
    """Raised when an input is invalid and continuing would notify the wrong people."""


def clean_headers(headers: Sequence[str], required: Sequence[str]) -> list[str]:
    """Strip and lowercase headers, raising ``InputError`` on duplicate or missing columns."""
    names = [header.strip().lower() for header in headers]
    duplicates = sorted(
        name for name, count in Counter(names).items() if name and count > 1
    )
    if duplicates:
        raise InputError(f"colliding columns: {', '.join(duplicates)}")
    missing = sorted(set(required) - set(names))
    if missing:
        raise InputError(f"missing columns: {', '.join(missing)}")
    return [name or f"_c{index}" for index, name in enumerate(names)]


def normalize_headers(df: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Normalize and validate a DataFrame's column names with ``clean_headers``."""
    return df.toDF(*clean_headers(df.columns, required))
