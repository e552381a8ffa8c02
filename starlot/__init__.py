"""Starlot: a car-sales warehouse on Spark, from raw files through Bronze and Silver to a Gold star schema."""

from starlot.plans.star import read_star, run_star
from starlot.session import build_session
from starlot.storage.warehouse import Warehouse

__all__ = ["Warehouse", "build_session", "read_star", "run_star"]
