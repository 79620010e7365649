"""Transform routed candidates into one row per message."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_format,
    isnotnull,
    lit,
    when,
)

from idlewatch.functions.html import manager_display_name, render
from idlewatch.functions.mime import build_banner_part, fits_header, build_mime_message
from idlewatch.operators.accounts import attach_manager
from idlewatch.operators.digests import (
    count_team_members,
    aggregate_team_pages,
    aggregate_teams,
    format_roster_value,
)
from idlewatch.operators.ordering import number_rows
from idlewatch.operators.routing import DUE, UNROUTABLE
from idlewatch.policy import BANNER_CID, KINDS, MANAGER, SUBJECTS, USER, Policy
from idlewatch.session import materialize

# These columns uniquely identify a message within a run.
MESSAGE_KEY = ("kind", "entity_id")
ENVELOPE_COLUMNS = (*MESSAGE_KEY, "recipient")


def build_envelopes(
    candidates: DataFrame, managers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build one envelope (a message with a recipient but no body) per candidate and per team.

    Notices carry their account's ``src_pos``. Digests carry ``n_usuarios``, the number of
    candidates in the team whether or not they get a notice themselves. Teams are aggregated before
    the join to managers, so accounts are never shuffled by manager. If ``managers`` lacks a
    column of ``by``, rosters that differ only in that column share one manager sheet.
    """
    accounts = materialize(
        candidates.select(*by, "src_pos", "id_usuario", "correo", "id_jefatura")
    )
    manager_keys = [name for name in by if name in managers.columns]
    teams = attach_manager(
        count_team_members(accounts, [*by, "id_jefatura"]), managers, manager_keys
    )
    return _to_notice_envelopes(accounts, *by).unionByName(
        _to_digest_envelopes(teams, *by)
    )


def build_routed_envelopes(routed: DataFrame) -> DataFrame:
    """Build the same rows as ``build_envelopes``, plus ``route``, from routed candidates."""
    teams = count_team_members(
        routed, ["id_jefatura", "correo_jefatura", "digest_route"]
    )
    notices = _to_notice_envelopes(routed, col("notice_route").alias("route"))
    digests = _to_digest_envelopes(
        teams, coalesce("digest_route", lit(UNROUTABLE)).alias("route")
    )
    return notices.unionByName(digests)


def filter_due_messages(messages: DataFrame) -> DataFrame:
    """Return the routed messages that are due to be sent."""
    return messages.filter(col("route") == DUE).drop("route")


def with_single_page(messages: DataFrame) -> DataFrame:
    """Add ``page_no`` and ``n_pages`` to messages that are each sent as a single email."""
    return messages.withColumns({"page_no": lit(1), "n_pages": lit(1)})


def page_columns(policy: Policy) -> tuple[str, ...]:
    """Return the columns that identify a digest's pages, or none if pagination is disabled."""
    return ("page_no", "n_pages") if policy.page_size else ()


def render_notices(
    routed: DataFrame,
    template: str,
    policy: Policy,
    by: Sequence[str] = (),
    escape: bool = False,
) -> DataFrame:
    """Return the due notices, each with its rendered ``body_html``."""
    values = {
        "NOMBRE_USUARIO": format_roster_value("nombre", escape),
        "DIAS_INACTIVO": col("dias_inactivo"),
        "ESTADO": col("estado"),
        "FECHA_LIMITE": date_format(lit(policy.deadline), "dd/MM/yyyy"),
        "NOMBRE_JEFATURA": format_roster_value("nombre_jefatura", escape),
        "BANNER_CID": lit(BANNER_CID),
    }
    due = routed.filter(col("notice_route") == DUE)
    return with_single_page(
        _to_notice_envelopes(due, *by, render(template, values).alias("body_html"))
    )


def render_digest_body(template: str, escape: bool = False) -> Column:
    """Render the body for an aggregated team or team page that includes its manager's name."""
    values = {
        "NOMBRE_JEFATURA": manager_display_name(
            format_roster_value("nombre_jefatura", escape),
            format_roster_value("id_jefatura", escape),
        ),
        "N_ENVIADOS": col("n_usuarios"),
        "FILAS_TABLA": col("filas_html"),
        "BANNER_CID": lit(BANNER_CID),
    }
    return render(template, values)


def render_digests(
    routed: DataFrame,
    template: str,
    by: Sequence[str] = (),
    escape: bool = False,
    page_size: int | None = None,
) -> DataFrame:
    """Return the due digests, each with a ``body_html`` that lists all of the team's candidates.

    If ``page_size`` is set, there is one row per page and no task ever holds a whole team.
    """
    keys = [*by, "id_jefatura", "nombre_jefatura", "correo_jefatura"]
    due = routed.filter(col("digest_route") == DUE)
    if page_size is None:
        pages = with_single_page(aggregate_teams(due, keys, escape))
    else:
        pages = aggregate_team_pages(due, page_size, keys, escape)
    body = render_digest_body(template, escape).alias("body_html")
    return _to_digest_envelopes(pages, *by, body, "page_no", "n_pages")


def render_messages(
    routed: DataFrame,
    templates: Mapping[str, str],
    policy: Policy,
    *,
    by: Sequence[str] = (),
    kinds: Sequence[str] = KINDS,
    escape: bool = False,
) -> DataFrame:
    """Render the due messages of the given kinds. Set ``escape`` to HTML-escape names."""
    rendered_dfs = []
    if USER in kinds:
        rendered_dfs.append(render_notices(routed, templates[USER], policy, by, escape))
    if MANAGER in kinds:
        rendered_dfs.append(
            render_digests(routed, templates[MANAGER], by, escape, policy.page_size)
        )
    return reduce(DataFrame.unionByName, rendered_dfs)


def with_headers(
    messages: DataFrame, policy: Policy, has_banner: bool = False
) -> DataFrame:
    """Add ``message_id``, ``sender``, ``subject`` and ``asset_cid``.

    The id depends only on the run date and the message key, so it is stable across reruns. The
    pages of a digest count as one message and share the same id.
    """
    entity_id = col("entity_id").cast("string")
    subject = when(col("kind") == USER, SUBJECTS[USER]).otherwise(SUBJECTS[MANAGER])
    return messages.withColumns(
        {
            "message_id": concat_ws(
                "/", lit(policy.run_date.isoformat()), "kind", entity_id
            ),
            "sender": lit(policy.sender),
            "subject": subject,
            "asset_cid": lit(BANNER_CID if has_banner else None).cast("string"),
        }
    )


def pack_messages(messages: DataFrame, banner: DataFrame | None) -> DataFrame:
    """Add ``eml`` (the full MIME message), ``packed`` and ``has_banner`` to messages with headers.

    A message is left unpacked if its recipient address could cause header injection.
    """
    is_header_safe = fits_header(col("recipient"))
    has_banner = is_header_safe & isnotnull("asset_cid") & lit(banner is not None)
    banner_part = when(has_banner, build_banner_part(banner))
    eml = build_mime_message(
        *map(col, ("sender", "recipient", "subject", "body_html")), banner_part
    )
    return messages.withColumns(
        {
            "packed": is_header_safe,
            "has_banner": has_banner,
            "eml": when(is_header_safe, eml),
        }
    )


def with_dispatch_order(messages: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``seq``, ordering notices first by sheet position, then digests by ascending manager id.

    The ``within`` columns group the messages into queues, each numbered from 1.
    """
    with_sort_keys = messages.withColumns(
        {
            "_is_digest": col("kind") == MANAGER,
            "_place": coalesce("src_pos", col("entity_id").try_cast("bigint")),
        }
    )
    numbered = number_rows(
        with_sort_keys, ["_is_digest", "_place", "entity_id"], within
    )
    return numbered.select(col("ordinal").alias("seq"), *messages.columns)


def _to_notice_envelopes(accounts: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return accounts.select(
        lit(USER).alias("kind"),
        col("id_usuario").alias("entity_id"),
        col("correo").alias("recipient"),
        "src_pos",
        lit(None).cast("bigint").alias("n_usuarios"),
        *extra_cols,
    )


def _to_digest_envelopes(teams: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return teams.select(
        lit(MANAGER).alias("kind"),
        col("id_jefatura").alias("entity_id"),
        col("correo_jefatura").alias("recipient"),
        lit(None).cast("bigint").alias("src_pos"),
        "n_usuarios",
        *extra_cols,
    )
