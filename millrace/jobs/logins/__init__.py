"""Jobs that analyze login attempts."""

from millrace.jobs.logins.failures import (
    login_failures,
    login_failures_first,
    login_failures_stream,
)
from millrace.jobs.logins.suspects import failed_login_rings, suspicious_users

__all__ = [
    "failed_login_rings",
    "login_failures",
    "login_failures_first",
    "login_failures_stream",
    "suspicious_users",
]
