"""Starloom transforms hourly JSON activity event files into a validated star schema and serving tables."""

from starloom.session import build_session
from starloom.sources.landing import LandingZone
from starloom.sources.warehouse import Warehouse

__all__ = ["LandingZone", "Warehouse", "build_session"]
