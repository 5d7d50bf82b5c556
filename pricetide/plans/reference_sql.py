"""Reference SQL (DuckDB dialect) for the history and report jobs, used as tests.

Each constant answers the same question as the Spark job of the same name,
written independently as plain SQL over the tables registered as views
under their names. Metrics use integer arithmetic on ten-thousandths, since
DuckDB divides decimals as doubles. Columns whose values are open by design
(creation times) are not computed here, so those jobs have no entry.
"""

from __future__ import annotations

# White space Python's str.strip() removes, as an RE2 character class.
_WS = r"[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\pZ]"
_TRIM = r"'^" + _WS + "+|" + _WS + r"+$'"

_FIELDS = (
    "source",
    "source_series_id",
    "date",
    "year",
    "month",
    "value",
    "category",
    "region",
    "units",
    "normalized_series",
    "frequency",
    "ingested_at",
)
_REQUIRED = _FIELDS[:-1]

_EXTRACT = ",\n        ".join(
    f"CASE WHEN is_object THEN json_extract_string(payload, '$.{f}') END AS {f}" for f in _FIELDS
)
_MISSING = " OR ".join(f"{f} IS NULL" for f in _REQUIRED)


def _clean(col: str) -> str:
    return f"lower(regexp_replace({col}, {_TRIM}, '', 'g'))"


def _rr(n: str, d: str) -> str:
    """n / d rounded half away from zero, as an exact integer (null on a zero divisor)."""
    return (
        f"CASE WHEN ({d}) <> 0 THEN sign({n}) * sign({d}) * "
        f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END"
    )


def _dec(units: str) -> str:
    return f"CAST(CAST({units} AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(12,4))"


# Messages of the two topics, decoded and validated; one row per position.
EVENTS_CTE = f"""
msg AS (
    SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, payload, published_at
    FROM price_events
    WHERE topic IN ('prices.raw.bls', 'prices.raw.imf')
),
dec AS (
    SELECT *,
        {_EXTRACT}
    FROM (
        SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object
        FROM msg
    )
),
checked AS (
    SELECT *,
        CASE
            WHEN NOT is_object THEN 'bad_json'
            WHEN {_MISSING} THEN 'missing_field'
            WHEN source NOT IN ('bls', 'imf') THEN 'bad_source'
            WHEN NOT regexp_full_match(date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                 OR CAST(substr(date, 1, 4) AS INTEGER) < 1
                 OR try_strptime(date, '%Y-%m-%d') IS NULL THEN 'bad_date'
            WHEN NOT (regexp_full_match(year, '[+-]?[0-9]+') AND try_cast(year AS INTEGER) IS NOT NULL)
                 OR NOT (regexp_full_match(month, '[+-]?[0-9]+') AND try_cast(month AS INTEGER) IS NOT NULL)
                 OR NOT (regexp_full_match(value, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                         AND isfinite(try_cast(value AS DOUBLE))) THEN 'bad_number'
            WHEN abs(CAST(CAST(CAST(value AS DOUBLE) AS VARCHAR) AS DECIMAL(38,4))) >= 100000000 THEN 'out_of_range'
            WHEN length(category) > 100 THEN 'too_long'
        END AS reason
    FROM dec
),
norm AS (
    SELECT topic, kafka_partition, kafka_offset, source,
        regexp_replace(source_series_id, {_TRIM}, '', 'g') AS source_series_id,
        {_clean("normalized_series")} AS normalized_series,
        {_clean("category")} AS category,
        {_clean("region")} AS region,
        CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date,
        CAST(year AS INTEGER) AS year,
        CAST(month AS INTEGER) AS month,
        CAST(CAST(CAST(value AS DOUBLE) AS VARCHAR) AS DECIMAL(12,4)) AS value,
        CAST(value AS DOUBLE) AS value_double,
        {_clean("units")} AS units,
        {_clean("frequency")} AS frequency
    FROM checked
    WHERE reason IS NULL
),
hashed AS (
    SELECT *,
        sha256(concat_ws('|', source, source_series_id, normalized_series, strftime(date, '%Y-%m-%d'),
                         printf('%.6f', value_double))) AS record_hash,
        (SELECT coalesce(max(ingest_seq) + 1, 0) FROM observations_stored)
            + kafka_offset * 131072
            + CASE WHEN topic = 'prices.raw.imf' THEN 65536 ELSE 0 END
            + kafka_partition AS ingest_seq
    FROM norm
)"""

# The stored history merged with the events by record hash, then the latest version per point.
HISTORY_CTE = (
    EVENTS_CTE
    + """,
arrivals AS (
    SELECT ingest_seq, source, source_series_id, normalized_series, category, region, date, year, month,
           value, units, frequency, record_hash, CAST(created_at AS TIMESTAMP) AS created_at
    FROM observations_stored
    UNION ALL
    SELECT ingest_seq, source, source_series_id, normalized_series, category, region, date, year, month,
           value, units, frequency, record_hash, TIMESTAMP '9999-12-31 00:00:00' AS created_at
    FROM hashed
),
merged AS (
    SELECT record_hash,
        arg_min({'ingest_seq': ingest_seq, 'source': source, 'source_series_id': source_series_id,
                 'normalized_series': normalized_series, 'category': category, 'region': region,
                 'date': date, 'year': year, 'month': month, 'created_at': created_at}, ingest_seq) AS fst,
        arg_max({'value': value, 'units': units, 'frequency': frequency}, ingest_seq) AS lst
    FROM arrivals
    GROUP BY record_hash
),
obs AS (
    SELECT fst['ingest_seq'] AS ingest_seq, fst['source'] AS source, fst['source_series_id'] AS source_series_id,
           fst['normalized_series'] AS normalized_series, fst['category'] AS category, fst['region'] AS region,
           fst['date'] AS date, fst['year'] AS year, fst['month'] AS month, lst['value'] AS value,
           lst['units'] AS units, lst['frequency'] AS frequency, record_hash, fst['created_at'] AS created_at
    FROM merged
),
latest AS (
    SELECT source, source_series_id, normalized_series, category, region, date, year, month, value, units, frequency
    FROM obs
    QUALIFY row_number() OVER (PARTITION BY source, normalized_series, date
                               ORDER BY created_at DESC, ingest_seq DESC) = 1
)"""
)

METRICS_CTE = (
    HISTORY_CTE
    + f""",
units AS (
    SELECT date, normalized_series, source, CAST(value * 10000 AS HUGEINT) AS u
    FROM latest
),
lagged AS (
    SELECT date, normalized_series, source, u,
        lag(u, 1) OVER w AS u1,
        lag(u, 12) OVER w AS u12,
        sum(u) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
        count(*) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS c3
    FROM units
    WINDOW w AS (PARTITION BY normalized_series, source ORDER BY date)
),
derived AS (
    SELECT date, normalized_series, source,
        {_dec(_rr("(u - u1) * 1000000", "u1"))} AS pct_change_1m,
        {_dec(_rr("(u - u12) * 1000000", "u12"))} AS pct_change_12m,
        {_dec(_rr("s3", "c3"))} AS rolling_avg_3m
    FROM lagged
)"""
)

EVENT_QUARANTINE_SQL = (
    "WITH"
    + EVENTS_CTE
    + """
SELECT topic, kafka_partition, kafka_offset, reason, payload FROM checked WHERE reason IS NOT NULL"""
)

REJECT_REASON_SUMMARY_SQL = (
    "WITH"
    + EVENTS_CTE
    + """
SELECT topic, reason, count(*) AS rejected, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset
FROM checked WHERE reason IS NOT NULL GROUP BY topic, reason"""
)

NORMALIZE_EVENTS_SQL = (
    "WITH"
    + EVENTS_CTE
    + """
SELECT topic, kafka_partition, kafka_offset, source, source_series_id, normalized_series, category, region,
       date, year, month, value, value_double, units, frequency, record_hash
FROM hashed"""
)

LATEST_REVISION_SQL = "WITH" + HISTORY_CTE + "\nSELECT * FROM latest"

STORED_VERSION_COUNT_SQL = (
    "WITH"
    + HISTORY_CTE
    + """
SELECT source, normalized_series, sum(n) AS version_count, count(*) AS point_count,
       count(*) FILTER (WHERE n > 1) AS revised_points
FROM (SELECT source, normalized_series, date, count(*) AS n FROM obs GROUP BY ALL)
GROUP BY source, normalized_series"""
)

METRICS_REFRESH_SQL = "WITH" + METRICS_CTE + "\nSELECT * FROM derived"

SOURCE_SUMMARY_SQL = (
    "WITH"
    + HISTORY_CTE
    + f"""
SELECT normalized_series, source, count(*) AS record_count, min(value) AS min_value, max(value) AS max_value,
       {_dec(_rr("sum(CAST(value * 10000 AS HUGEINT))", "count(*)"))} AS avg_value
FROM latest
WHERE normalized_series IN (SELECT normalized_series FROM series_catalog)
GROUP BY normalized_series, source
ORDER BY normalized_series, source"""
)

INFLATION_REPORT_SQL = (
    "WITH"
    + METRICS_CTE
    + """
SELECT * FROM derived
WHERE normalized_series IN (SELECT normalized_series FROM series_catalog)
ORDER BY normalized_series, date DESC, source"""
)

_TOP = """,
top AS (
    SELECT * FROM derived
    WHERE normalized_series IN (SELECT normalized_series FROM series_catalog) AND pct_change_12m IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY normalized_series
                               ORDER BY pct_change_12m DESC, date DESC, source ASC) <= 10
)"""

TOP_YOY_PER_SERIES_SQL = (
    "WITH"
    + METRICS_CTE
    + _TOP
    + """
SELECT * FROM top ORDER BY normalized_series, pct_change_12m DESC, date DESC, source"""
)

_HEADLINE = "(SELECT normalized_series FROM series_catalog WHERE category = 'headline')"

TOP_YOY_ONE_SERIES_SQL = (
    "WITH"
    + METRICS_CTE
    + _TOP
    + f"""
SELECT date, source, pct_change_12m FROM top WHERE normalized_series IN {_HEADLINE}
ORDER BY pct_change_12m DESC, date DESC, source"""
)

TOP_YOY_BARS_SQL = (
    "WITH"
    + METRICS_CTE
    + _TOP
    + f"""
SELECT date, source, pct_change_12m, strftime(date, '%Y-%m') || ' | ' || upper(source) AS label
FROM top WHERE normalized_series IN {_HEADLINE}
ORDER BY pct_change_12m, date, source"""
)

INDEX_SERIES_SQL = (
    "WITH"
    + HISTORY_CTE
    + f"""
SELECT source, normalized_series, date, value FROM latest WHERE normalized_series IN {_HEADLINE}
ORDER BY source, date"""
)

YOY_SERIES_SQL = (
    "WITH"
    + METRICS_CTE
    + f"""
SELECT date, source, pct_change_12m FROM derived
WHERE normalized_series IN {_HEADLINE} AND pct_change_12m IS NOT NULL
ORDER BY date, source"""
)

CATALOG_COVERAGE_SQL = (
    "WITH"
    + HISTORY_CTE
    + """
SELECT c.category, c.source, c.source_series_id, coalesce(n.latest_points, 0) AS latest_points
FROM (
    SELECT category, normalized_series, 'bls' AS source, bls_series_id AS source_series_id FROM series_catalog
    UNION ALL
    SELECT category, normalized_series, 'imf', imf_series_id FROM series_catalog
) c
LEFT JOIN (SELECT normalized_series, source, count(*) AS latest_points FROM latest GROUP BY ALL) n
  ON n.normalized_series = c.normalized_series AND n.source = c.source"""
)

SERIES_CATALOG_LOOKUP_SQL = """
SELECT 'bls' AS source, bls_series_id AS source_series_id, category, label, normalized_series
FROM series_catalog WHERE bls_series_id IS NOT NULL
UNION ALL
SELECT 'imf', imf_series_id, category, label, normalized_series
FROM series_catalog WHERE imf_series_id IS NOT NULL"""

SOURCE_DETECT_SQL = """
SELECT file_name,
    CASE WHEN starts_with(file_name, 'cu.data') THEN 'bls'
         WHEN contains(file_name, 'IMF') AND ends_with(file_name, '.csv') THEN 'imf' END AS source,
    starts_with(file_name, 'cu.data') OR (contains(file_name, 'IMF') AND ends_with(file_name, '.csv')) AS supported
FROM landing_files"""

RAW_ARCHIVE_LOAD_SQL = (
    "WITH"
    + EVENTS_CTE
    + """,
raw AS (
    SELECT source, source_series_id, category, payload AS raw_payload_json,
           CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date,
           CAST(CAST(CAST(value AS DOUBLE) AS VARCHAR) AS DECIMAL(12,4)) AS value,
           kafka_offset,
           kafka_offset * 131072 + CASE WHEN topic = 'prices.raw.imf' THEN 65536 ELSE 0 END + kafka_partition AS seq
    FROM checked WHERE reason IS NULL
)
SELECT source, source_series_id, category, raw_payload_json, date, value, kafka_offset AS arrival_offset
FROM raw
QUALIFY row_number() OVER (PARTITION BY source, source_series_id, date, value ORDER BY seq) = 1"""
)

SOURCE_DIVERGENCE_SQL = (
    "WITH"
    + METRICS_CTE
    + """
SELECT b.normalized_series, b.date, b.pct_change_12m AS bls_pct_change_12m, i.pct_change_12m AS imf_pct_change_12m,
       CAST(i.pct_change_12m - b.pct_change_12m AS DECIMAL(13,4)) AS gap
FROM derived b JOIN derived i ON b.normalized_series = i.normalized_series AND b.date = i.date
WHERE b.source = 'bls' AND i.source = 'imf' AND b.pct_change_12m IS NOT NULL AND i.pct_change_12m IS NOT NULL"""
)

PCT_CHANGE_LAG_N_SQL = (
    "WITH"
    + HISTORY_CTE
    + f""",
units AS (SELECT date, normalized_series, source, CAST(value * 10000 AS HUGEINT) AS u FROM latest),
lagged AS (
    SELECT date, normalized_series, source, u, lag(u, 6) OVER w AS u6,
        sum(u) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS s6,
        count(*) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS c6
    FROM units WINDOW w AS (PARTITION BY normalized_series, source ORDER BY date)
)
SELECT date, normalized_series, source,
    {_dec(_rr("(u - u6) * 1000000", "u6"))} AS pct_change_n,
    {_dec(_rr("s6", "c6"))} AS rolling_avg_w
FROM lagged"""
)


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over views named after the tables."""
    return {
        "event_quarantine": EVENT_QUARANTINE_SQL,
        "reject_reason_summary": REJECT_REASON_SUMMARY_SQL,
        "normalize_events": NORMALIZE_EVENTS_SQL,
        "latest_revision": LATEST_REVISION_SQL,
        "stored_version_count": STORED_VERSION_COUNT_SQL,
        "metrics_refresh": METRICS_REFRESH_SQL,
        "source_summary": SOURCE_SUMMARY_SQL,
        "inflation_report": INFLATION_REPORT_SQL,
        "top_yoy_per_series": TOP_YOY_PER_SERIES_SQL,
        "end_to_end_top_yoy": TOP_YOY_PER_SERIES_SQL,
        "top_yoy_one_series": TOP_YOY_ONE_SERIES_SQL,
        "top_yoy_bars": TOP_YOY_BARS_SQL,
        "index_series": INDEX_SERIES_SQL,
        "yoy_series": YOY_SERIES_SQL,
        "catalog_coverage": CATALOG_COVERAGE_SQL,
        "series_catalog_lookup": SERIES_CATALOG_LOOKUP_SQL,
        "source_detect": SOURCE_DETECT_SQL,
        "raw_archive_load": RAW_ARCHIVE_LOAD_SQL,
        "source_divergence": SOURCE_DIVERGENCE_SQL,
        "pct_change_lag_n": PCT_CHANGE_LAG_N_SQL,
    }
