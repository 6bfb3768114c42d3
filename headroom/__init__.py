"""Budget and bid-target opportunity analytics for advertising accounts, on Spark."""

from headroom.config import CustomRange, Period, RunConfig, Selection

__all__ = ["CustomRange", "Period", "RunConfig", "Selection"]
