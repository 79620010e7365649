"""Aggregate each manager's idle accounts into the HTML table of a digest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, isnotnull

from idlewatch.functions.html import table_row
from idlewatch.functions.text import escape_html
from idlewatch.operators.ordering import concat_in_order, number_rows, ordered_concat


def filter_team_members(candidates: DataFrame) -> DataFrame:
    """Return candidates with a non-null manager id, whether or not it is in the manager sheet."""
    return candidates.filter(isnotnull("id_jefatura"))


def count_team_members(
    candidates: DataFrame, keys: Sequence[str] = ("id_jefatura",)
) -> DataFrame:
    """Count the candidates in each team as ``n_usuarios``."""
    return (
        filter_team_members(candidates)
        .groupBy(*keys)
        .agg(count("*").alias("n_usuarios"))
    )


def format_roster_value(column: str, escape: bool) -> Column:
    """Cast a user-entered roster column to string, optionally escaping HTML."""
    text = col(column).cast("string")
    return escape_html(text) if escape else text


def render_member_row(escape: bool = False) -> Column:
    """Render a candidate's id, name, days idle and status as an HTML table row."""
    return table_row(
        format_roster_value("id_usuario", escape),
        format_roster_value("nombre", escape),
        col("dias_inactivo"),
        col("estado"),
    )


def aggregate_teams(
    candidates: DataFrame, keys: Sequence[str] = ("id_jefatura",), escape: bool = False
) -> DataFrame:
    """Return one row per team with ``n_usuarios`` and ``filas_html``, its rows in source order."""
    aggregated = ordered_concat(
        filter_team_members(candidates), keys, render_member_row(escape)
    )
    return aggregated.withColumnsRenamed(
        {"n_pieces": "n_usuarios", "text": "filas_html"}
    )


def aggregate_team_pages(
    candidates: DataFrame,
    page_size: int,
    keys: Sequence[str] = ("id_jefatura",),
    escape: bool = False,
) -> DataFrame:
    """Like ``aggregate_teams``, but paginated: no task or value holds over one page of a team."""
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    members = filter_team_members(candidates).select(
        *keys, "src_pos", render_member_row(escape).alias("row")
    )
    return (
        number_rows(members, ["src_pos"], within=keys)
        .groupBy(
            *keys,
            ceil(col("ordinal") / page_size).cast("int").alias("page_no"),
            ceil(col("n_total") / page_size).cast("int").alias("n_pages"),
            col("n_total").alias("n_usuarios"),
        )
        .agg(
            count("*").cast("int").alias("n_rows"),
            concat_in_order("row", "src_pos").alias("filas_html"),
        )
    )
