"""Reports for team leads and planners, built on the same cleaning rules as the scorecard.

Windows partitioned only by login or market run on rows already aggregated to daily or weekly grain, so
partition size is bounded by the date range rather than the data volume.
"""
