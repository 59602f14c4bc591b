"""Column expressions shared by the jobs. All are built-in Spark functions."""

from railhouse.functions.keys import surrogate_key
from railhouse.functions.routes import route_matches, route_string
from railhouse.functions.times import epoch_seconds, utc_date, zoneless

__all__ = ["surrogate_key", "route_matches", "route_string", "epoch_seconds", "utc_date", "zoneless"]
