"""Loaders for email templates and the banner image."""

from collections.abc import Sequence
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from idlewatch.policy import KINDS
from idlewatch.sources.headers import InputError
from idlewatch.sources.optional import load_if_present

BANNER_FILE = "banner.png"


def load_builtin_templates() -> dict[str, str]:
    """Load the templates bundled with the library, keyed by kind."""
    template_dir = resources.files("idlewatch") / "templates"
    return {
        kind: (template_dir / f"{kind}.html").read_text(encoding="utf-8")
        for kind in KINDS
    }


def read_template_file(spark: SparkSession, path: str) -> str:
    """Read a single HTML template file as a string."""
    rows = spark.read.text(path, wholetext=True).take(2)
    if len(rows) != 1:
        raise InputError(f"expected one template at {path}")
    return rows[0].value


def select_templates(df: DataFrame, kinds: Sequence[str] = KINDS) -> dict[str, str]:
    """Collect one template per requested kind from ``kind`` and ``template_html`` columns."""
    rows = df.filter(col("kind").isin(*kinds)).take(len(kinds) + 1)
    templates = {
        row.kind: row.template_html for row in rows if row.template_html is not None
    }
    if not len(templates) == len(rows) == len(kinds):
        raise InputError(f"expected one template for each of: {', '.join(kinds)}")
    return templates


def select_banner(assets: DataFrame) -> DataFrame | None:
    """Return the banner's ``file_name`` and ``file_bytes`` row, or ``None`` if it is missing."""
    banner = assets.filter(col("file_name") == BANNER_FILE).select(
        "file_name", "file_bytes"
    )
    return None if banner.isEmpty() else banner.limit(1)


def read_banner_file(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a PNG file as a single-row banner DataFrame, or return ``None`` if it is missing."""
    files = load_if_present(spark.read.format("binaryFile"), path)
    if files is None:
        return None
    return select_banner(
        files.select(lit(BANNER_FILE), "content").toDF("file_name", "file_bytes")
    )
