"""Refresh types and statuses supported by the service."""

REFRESH_TYPES = (
    "full",
    "automatic",
    "dataOnly",
    "calculate",
    "clearValues",
    "defragment",
)
DEFAULT_REFRESH_TYPE = "automatic"
FINAL_STATUSES = ("Completed", "Failed", "Cancelled")
