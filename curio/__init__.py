"""curio: a Spark warehouse for curriculum data.

Raw curriculum documents (paged and keyed API responses, JSON files) are
loaded into staging tables, normalised into detail tables, rolled up into
marts and summarised by dashboard reports.  Every job is a function from
DataFrames to a DataFrame, so a scheduler can compose and run them.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
