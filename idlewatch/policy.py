"""Domain constants and per-run configuration."""

from dataclasses import dataclass, field
from datetime import date, timedelta

# Account statuses, as they appear in tables and emails.
ACTIVE = "Activo"
INACTIVE = "Inactivo"
DEACTIVATED = "Desactivado"
STATUSES = (ACTIVE, INACTIVE, DEACTIVATED)
# Placeholder status for an account that is missing from an export.
ABSENT = "Ausente"

# Recipient kinds. Each has its own roster, template and ledger.
USER = "user"
MANAGER = "manager"
KINDS = (USER, MANAGER)

# The subject line for each message kind, and the Content-ID of the inline banner image.
SUBJECTS = {
    USER: "Notificación de Inactividad",
    MANAGER: "Resumen de Cuentas Inactivas",
}
BANNER_CID = "bannerimage"

# Fallback page size for jobs that always paginate digests, used when the policy sets none.
DEFAULT_PAGE_SIZE = 50


@dataclass(frozen=True)
class Policy:
    """Inactivity thresholds and notification settings for a run.

    Attributes:
        run_date: Idle days are counted up to 00:00 on this date.
        inactive_days: Minimum idle days for an account to be classified as inactive.
        deactivated_days: Minimum idle days for an account to be classified as deactivated.
        grace_days: Days a notified user has to sign in.
        no_login_days: Idle days assumed when the last login is missing or unparseable.
        sender: The sender's email address.
        extra_login_formats: Spark datetime patterns for logins that match no built-in format.
        page_size: Maximum accounts per digest email. By default digests are not paginated.
        max_unreadable_share: Maximum fraction of rows with an unparseable login before the run
            fails. Such rows count as idle, so a new date format could notify every user.
        hold_days: Days after its run that a pending message suppresses new messages to the same
            address. By default suppression lasts until a receipt resolves the message.
    """

    run_date: date = field(default_factory=date.today)
    inactive_days: int = 90
    deactivated_days: int = 120
    grace_days: int = 14
    no_login_days: int = 999
    sender: str = "avisos@example.com"
    extra_login_formats: tuple[str, ...] = ()
    page_size: int | None = None
    max_unreadable_share: float | None = None
    hold_days: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.inactive_days <= self.deactivated_days:
            raise ValueError(
                "thresholds must satisfy 0 < inactive_days <= deactivated_days"
            )
        if min(self.grace_days, self.hold_days or 0) < 0:
            raise ValueError("grace_days and hold_days must not be negative")
        if self.page_size is not None and self.page_size < 1:
            raise ValueError("page_size must be at least 1")
        if not (self.sender and self.sender.isascii() and self.sender.isprintable()):
            raise ValueError(
                "sender must be printable ASCII, since it goes into a mail header"
            )

    @property
    def deadline(self) -> date:
        """The date by which the users notified in this run should sign in."""
        return self.run_date + timedelta(days=self.grace_days)


# Used when a job is given no policy. The date is fixed to keep results reproducible.
DEFAULT_POLICY = Policy(run_date=date(2025, 6, 30))
