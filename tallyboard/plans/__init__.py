"""The scorecard pipeline: the roster, seven daily fact tables, their merge, and the staging and publishing jobs."""
