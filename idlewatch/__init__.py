"""Find idle accounts, prepare emails to their owners and managers, and record who was notified."""

from idlewatch.policy import Policy
from idlewatch.runs import commit_receipts, pack_run, plan_run, report_run
from idlewatch.session import build_session
from idlewatch.sources.state import RunState

__all__ = [
    "Policy",
    "RunState",
    "build_session",
    "commit_receipts",
    "pack_run",
    "plan_run",
    "report_run",
]
