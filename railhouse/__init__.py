"""railhouse: a Spark lakehouse for railway timetable and punctuality analytics.

The package turns daily train-run feeds (nested JSON or Parquet) into bronze,
silver and gold tables, checks each layer with declarative data-quality rules,
and serves punctuality reports, operational monitors and ad-hoc SQL. Every job
is a DataFrame plan that Catalyst optimises; Python runs on executors only
where a feed has to be fetched.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
