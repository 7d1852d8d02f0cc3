"""Product analytics and experimentation on feed and messenger event logs."""

from feedgauge.periods import Period
from feedgauge.session import build_session

__all__ = ["Period", "build_session"]
