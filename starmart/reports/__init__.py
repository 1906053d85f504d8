"""Reports on the sales star schema.

In all reports, duplicate fact rows are counted, null amounts are treated as 0, and strings are
compared exactly. A fact row is excluded if it has no value for a dimension the report uses.
"""
