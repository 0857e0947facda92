"""Jobs that analyze app store events."""

from millrace.jobs.marketing.channels import (
    downloads_by_channel,
    marketing_by_behavior,
    marketing_by_channel,
)
from millrace.jobs.marketing.retention import retention_by_channel

__all__ = [
    "downloads_by_channel",
    "marketing_by_behavior",
    "marketing_by_channel",
    "retention_by_channel",
]
