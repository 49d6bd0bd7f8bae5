"""DuckDB reference queries for testing the exact profiles, computed one column at a time."""

from itertools import combinations

from tallyboard.functions.sql import truncate_to_month, nan_as_null, union_all
from tallyboard.sources.catalog import (
    ATTENDANCE,
    FLAT_SOURCES,
    NUMBER,
    SYSTEM_EXPORTS,
    TEXT,
    TIME,
    Field,
    Source,
)

_TYPE_NAMES = {TEXT: "string", NUMBER: "double", TIME: "timestamp"}


def _value_sql(field: Field) -> str:
    return nan_as_null(field.name) if field.data_type == NUMBER else field.name


def content_columns_sql(source: Source) -> str:
    return ", ".join(map(_value_sql, source.fields))


def _per_column(sources: tuple[Source, ...], types: tuple, statement: str) -> str:
    """Build a query that runs ``statement`` for each column, exposing that column as ``v`` in the ``cells`` CTE."""
    return union_all(
        f"""WITH cells AS (SELECT {_value_sql(field)} AS v FROM {source.name})
        SELECT '{source.name}' AS source_table, '{field.name}' AS column_name, *
        FROM ({statement.format(position=position, type=_TYPE_NAMES[field.data_type])})"""
        for source in sources
        for position, field in enumerate(source.fields, start=1)
        if field.data_type in types
    )


def _has_null_sql(source: Source) -> str:
    return (
        "("
        + " OR ".join(f"{_value_sql(field)} IS NULL" for field in source.fields)
        + ")"
    )


def null_flags_sql(source: Source) -> str:
    null_columns = ", ".join(
        f"CASE WHEN {_value_sql(field)} IS NULL THEN '{field.name}' END"
        for field in source.fields
    )
    return f"""
    SELECT src_file, src_row, {_has_null_sql(source)} AS incomplete, concat_ws(',', {null_columns}) AS missing_columns
    FROM {source.name}
    """


SOURCE_PROFILES = union_all(
    f"""SELECT '{source.name}' AS source_table, count(DISTINCT src_file) AS file_count, count(*) AS row_count,
        {len(source.fields)} AS column_count, count(*) FILTER {_has_null_sql(source)} AS incomplete_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT {content_columns_sql(source)} FROM {source.name}))
            AS duplicate_rows
    FROM {source.name}"""
    for source in FLAT_SOURCES
)
SOURCE_SHAPES = f"SELECT source_table, row_count, column_count FROM ({SOURCE_PROFILES})"
DUPLICATE_ROW_COUNTS = f"SELECT source_table, row_count, incomplete_rows, duplicate_rows FROM ({SOURCE_PROFILES})"

COLUMN_PROFILES = _per_column(
    FLAT_SOURCES,
    (TEXT, NUMBER, TIME),
    """SELECT {position} AS column_position, '{type}' AS data_type, count(v) AS non_null,
        count(*) - count(v) AS null_count,
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT v FROM cells)) AS repeated_values
    FROM cells""",
)
NULL_COUNTS = f"SELECT source_table, column_name, null_count FROM ({COLUMN_PROFILES})"
DUPLICATE_VALUE_COUNTS = (
    f"SELECT source_table, column_name, repeated_values FROM ({COLUMN_PROFILES})"
)

INCOMPLETE_ATTENDANCE = null_flags_sql(ATTENDANCE)

NULL_PATTERNS = union_all(
    f"""SELECT '{source.name}' AS source_table, missing_columns, count(*) AS row_count,
        count(DISTINCT src_file) AS files
    FROM ({null_flags_sql(source)}) WHERE incomplete GROUP BY missing_columns"""
    for source in FLAT_SOURCES
)

NUMERIC_SUMMARY_STATS = _per_column(
    FLAT_SOURCES,
    (NUMBER,),
    """SELECT count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
        quantile_cont(v, 0.25) AS q1_value, quantile_cont(v, 0.5) AS median_value, quantile_cont(v, 0.75) AS q3_value,
        max(v) AS max_value
    FROM cells""",
)

_TIME_QUARTILES = ", ".join(
    f"""date_trunc('second', make_timestamp((
        sorted[(n - 1) * {quartile} // 4 + 1] * (4 - (n - 1) * {quartile} % 4)
        + coalesce(sorted[(n - 1) * {quartile} // 4 + 2], 0) * ((n - 1) * {quartile} % 4)) // 4)) AS {name}_at"""
    for quartile, name in enumerate(("q1", "median", "q3"), start=1)
)

TIMESTAMP_SUMMARY_STATS = _per_column(
    SYSTEM_EXPORTS,
    (TIME,),
    f"""SELECT n AS value_count,
        date_trunc('second', make_timestamp((list_sum(sorted) // nullif(n, 0))::BIGINT)) AS mean_at,
        date_trunc('second', make_timestamp(sorted[1])) AS min_at, {_TIME_QUARTILES},
        date_trunc('second', make_timestamp(sorted[n])) AS max_at
    FROM (SELECT count(*) AS n, list(epoch_us(v) ORDER BY v) AS sorted FROM cells WHERE v IS NOT NULL)""",
)

_VALUE_COUNTS = "SELECT v, count(*) AS n FROM cells WHERE v IS NOT NULL GROUP BY v"

TEXT_SUMMARY_STATS = _per_column(
    FLAT_SOURCES,
    (TEXT,),
    f"""SELECT coalesce(sum(n), 0)::BIGINT AS value_count, count(*) AS distinct_count,
        first(v ORDER BY n DESC, v) AS top_value, max(n) AS top_count,
        min(length(v))::INT AS min_length, max(length(v))::INT AS max_length
    FROM ({_VALUE_COUNTS})""",
)

SOURCE_SUMMARY_STATS = f"""
FROM ({NUMERIC_SUMMARY_STATS}) UNION ALL BY NAME FROM ({TIMESTAMP_SUMMARY_STATS})
UNION ALL BY NAME FROM ({TEXT_SUMMARY_STATS}) WHERE source_table IN ('roster', 'tally_pdd', 'tally_rs')
"""

TOP_VALUES = _per_column(
    SYSTEM_EXPORTS,
    (TEXT,),
    f"""SELECT row_number() OVER (ORDER BY n DESC, v)::INT AS value_rank, v AS value_text, n AS value_count,
        n / (SELECT count(*) FROM cells) AS row_share
    FROM ({_VALUE_COUNTS}) QUALIFY value_rank <= 10""",
)

HISTOGRAMS = _per_column(
    FLAT_SOURCES,
    (NUMBER,),
    """SELECT bin_no, low AS min_value, (high - low) / 50 AS bin_width, (
        SELECT count(v) FROM cells WHERE bin_no = CASE
            WHEN low = high THEN 0 WHEN v = high THEN 49 ELSE floor((v - low) * 50 / (high - low)) END
    ) AS value_count
    FROM (
        SELECT *, unnest(range(CASE WHEN low < high THEN 50 WHEN low = high THEN 1 END))::INT AS bin_no
        FROM (SELECT min(v) AS low, max(v) AS high FROM cells)
    )""",
)

CORRELATIONS = union_all(
    f"""SELECT '{source.name}' AS source_table, '{a.name}' AS column_a, '{b.name}' AS column_b, count(*) AS pair_count,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
    FROM (
        SELECT x, y, rank() OVER (ORDER BY x) + count(*) OVER (PARTITION BY x) / 2 AS x_rank,
            rank() OVER (ORDER BY y) + count(*) OVER (PARTITION BY y) / 2 AS y_rank
        FROM (SELECT {_value_sql(a)} AS x, {_value_sql(b)} AS y FROM {source.name}) WHERE x IS NOT NULL AND y IS NOT NULL
    )"""
    for source in FLAT_SOURCES
    for a, b in combinations(
        [field for field in source.fields if field.data_type == NUMBER], 2
    )
)

_ATTENDANCE_CARDINALITY = _per_column(
    (ATTENDANCE,),
    (TEXT, NUMBER),
    f"SELECT count(*) AS distinct_count, coalesce(max(n), 0) AS top_count FROM ({_VALUE_COUNTS})",
)
_ATTENDANCE_SIGN_COUNTS = _per_column(
    (ATTENDANCE,),
    (NUMBER,),
    "SELECT count(*) FILTER (v = 0) AS zero_count, count(*) FILTER (v < 0) AS negative_count FROM cells",
)

ATTENDANCE_REPORT = f"""
SELECT column_name, null_count, distinct_count, top_count, zero_count, negative_count,
    mean_value, std_value, min_value, median_value, max_value, row_count, incomplete_rows, duplicate_rows
FROM ({_ATTENDANCE_CARDINALITY})
JOIN ({NULL_COUNTS}) USING (source_table, column_name)
LEFT JOIN ({_ATTENDANCE_SIGN_COUNTS}) USING (source_table, column_name)
LEFT JOIN ({NUMERIC_SUMMARY_STATS}) USING (source_table, column_name)
JOIN ({SOURCE_PROFILES}) USING (source_table)
"""


def _drift_sql(distance: str) -> str:
    return f"""
    WITH months AS (SELECT month_start, count(*) AS n, count(v) AS filled FROM cells GROUP BY ALL),
    shifted AS (
        SELECT month_start, v, 1 AS now FROM cells
        UNION ALL SELECT (month_start + INTERVAL 1 MONTH)::DATE, v, 0 FROM cells
    ), counts AS (
        SELECT month_start, v, sum(now) AS now, sum(1 - now) AS earlier FROM shifted WHERE v IS NOT NULL GROUP BY ALL
    ), gaps AS (
        SELECT *, now / nullif(sum(now) OVER whole, 0) - earlier / nullif(sum(earlier) OVER whole, 0) AS gap
        FROM counts WINDOW whole AS (PARTITION BY month_start)
    ), compared AS (
        SELECT month_start, count(*) FILTER (earlier = 0) AS new_values, {distance} AS distance
        FROM (SELECT *, sum(gap) OVER (PARTITION BY month_start ORDER BY v) AS gap_so_far FROM gaps) GROUP BY ALL
    )
    SELECT a.month_start, 1 - a.filled / a.n AS null_share, 1 - b.filled / b.n AS previous_null_share,
        coalesce(new_values, 0) AS new_values, distance
    FROM months a JOIN months b ON b.month_start + INTERVAL 1 MONTH = a.month_start
    LEFT JOIN compared ON compared.month_start = a.month_start
    """


MONTHLY_DRIFT = union_all(
    f"""WITH cells AS (SELECT {_value_sql(field)} AS v, {truncate_to_month("received_at")} AS month_start FROM {source.name})
    SELECT '{source.name}' AS source_table, '{field.name}' AS column_name, *
    FROM ({_drift_sql("sum(abs(gap)) / 2" if field.data_type == TEXT else "max(abs(gap_so_far))")})"""
    for source in FLAT_SOURCES
    for field in source.fields
    if source.date and field.data_type != TIME
)


def _preview_sql(source: Source, field: Field) -> str:
    group_key = {"mail_messages": "market", "case_closures": "feed"}.get(
        source.name, "''"
    )
    tail_size = (
        "12"
        if source == ATTENDANCE
        else "if(source_part IN ('BEFR', 'archived'), 10, 5)"
    )
    casts = {
        TEXT: "VARCHAR AS text_value",
        NUMBER: "DOUBLE AS number_value",
        TIME: "TIMESTAMP AS time_value",
    }
    value_by_type = {field.data_type: _value_sql(field)}
    values = ", ".join(
        f"({value_by_type.get(dtype, 'NULL')})::{cast}" for dtype, cast in casts.items()
    )
    return f"""
    SELECT '{source.name}' AS source_table, source_part, source_end,
        (place - if(source_end = 'head', 0, greatest(size - {tail_size}, 0)))::INT AS line_no,
        '{field.name}' AS column_name, src_file, src_row, {values}
    FROM (
        SELECT *, count(*) OVER (PARTITION BY source_part) AS size,
            row_number() OVER (PARTITION BY source_part ORDER BY received_at, src_file, src_row) AS place
        FROM (SELECT *, {group_key} AS source_part FROM {source.name})
    ), (VALUES ('head'), ('tail')) ends(source_end)
    WHERE if(source_end = 'head', place <= 5, place > size - {tail_size})
    """


SOURCE_PREVIEWS = union_all(
    _preview_sql(source, field) for source in FLAT_SOURCES for field in source.fields
)
