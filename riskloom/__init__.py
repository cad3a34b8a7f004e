"""Portfolio exposure, industry allocation and card-customer risk analytics on Spark."""

from riskloom.period import Period
from riskloom.sources.feeds import Feeds
from riskloom.sources.panel_store import PanelStore
from riskloom.sources.store import Store

__all__ = ["Feeds", "PanelStore", "Period", "Store"]
