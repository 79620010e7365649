"""Column expressions for rendering HTML message bodies."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, when

from idlewatch.functions.text import has_text

_PLACEHOLDER = re.compile(r"\{\{ *([A-Za-z0-9_]+) *\}\}")


def render(template: str, values: Mapping[str, Column]) -> Column:
    """Substitute a template's ``{{NAME}}`` placeholders. Unknown names and nulls render as empty.

    The template compiles to a single concatenation, so a value that itself looks like a placeholder
    is never expanded.
    """
    fragments = []
    for index, part in enumerate(_PLACEHOLDER.split(template)):
        if index % 2 == 0:
            fragments.append(lit(part))
        elif part in values:
            fragments.append(values[part].cast("string"))
    return concat_ws("", *fragments)


def table_row(*cells: Column) -> Column:
    """Render an HTML table row. Nulls become empty cells."""
    texts = [coalesce(cell.cast("string"), lit("")) for cell in cells]
    return concat(lit("<tr><td>"), concat_ws("</td><td>", *texts), lit("</td></tr>"))


def manager_display_name(name: Column, manager_id: Column) -> Column:
    """Return the manager's name for a digest greeting, falling back to a label with their id."""
    fallback = concat(lit("Jefatura "), manager_id.cast("string"))
    return when(has_text(name), name).otherwise(fallback)
