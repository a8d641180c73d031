"""Clickstream analytics and A/B experiment readouts on Spark."""

from splitmart.session import build_session
from splitmart.settings import DEFAULTS, Settings, load_settings

__all__ = ["DEFAULTS", "Settings", "build_session", "load_settings"]
