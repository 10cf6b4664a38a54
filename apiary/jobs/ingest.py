"""Ingestion jobs: raw CSV lines, backup fallback, type inference and scoring records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.config import RANGE_RULES, READING_COLUMNS
from apiary.session import new_run_dir, spread
from apiary.sources import csv_lines as csv
from apiary.sources.csv_lines import write_parsed
from apiary.sources.csv_records import read_csv_records
from apiary.sources.records import parse_records
from apiary.sources.tables import read_table


def ingest_csv(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Parse CSV lines and write typed readings and the quarantine under ``out_dir``.

    Returns the two table paths.  The quarantine keeps file, line number, reason and text.
    """
    return write_parsed(csv.parse_lines(spread(lines)), out_dir)


def csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings from every raw CSV file (backups included); bad lines quarantined."""
    out = new_run_dir(spark, "csv-ingest")
    readings_path, _ = ingest_csv(read_table(spark, tables_dir, "reading_lines"), out)
    return spark.read.parquet(readings_path)


def csv_multiline_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings from whole CSV files whose notes run over several lines; bad records quarantined."""
    parsed = csv.parse_files(spread(read_table(spark, tables_dir, "batch_files")))
    readings_path, _ = write_parsed(parsed, new_run_dir(spark, "csv-multiline-ingest"))
    return spark.read.parquet(readings_path).select("file_name", F.col("line_no").cast("long").alias("record_no"), *READING_COLUMNS)


def ingest_csv_file(spark: SparkSession, path: str, columns=READING_COLUMNS, types=None) -> DataFrame:
    """Typed readings from a CSV file of any size on storage; bad records are quarantined.

    Quoted cells may contain line breaks.  ``record_no`` counts from 1 after the header.
    """
    parsed = csv.type_cells(csv.split_cells(read_csv_records(spark, path)), columns, types)
    readings_path, _ = write_parsed(parsed, new_run_dir(spark, "csv-file-ingest"), columns)
    return spark.read.parquet(readings_path).select(F.col("line_no").alias("record_no"), *columns)


def csv_scan_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logical file read under its own name, or from its backup copy when absent."""
    accepted, rejected = csv.scan_with_fallback(spread(read_table(spark, tables_dir, "reading_lines")))
    rejected.write.parquet(new_run_dir(spark, "csv-fallback-quarantine"))
    return accepted


def csv_schema_infer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type and non-null cell count of every header column of every CSV file."""
    return csv.infer_types(spread(read_table(spark, tables_dir, "reading_lines")))


def quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per CSV file: data, accepted and rejected lines, null cells and range violations."""
    lines = spread(read_table(spark, tables_dir, "reading_lines"))
    return csv.quality_by_file(lines, csv.parse_lines(lines), READING_COLUMNS, RANGE_RULES)


def record_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scoring request parsed against the ten-field contract, accepted or rejected."""
    return parse_records(read_table(spark, tables_dir, "score_requests"), keep=("request_id", "received_at"))


# The CSV rules in DuckDB: header = line 1, cells by the same pattern (RE2 has no
# possessive quantifiers but matches the same way), unquoting, missing-value tokens,
# strict typing and rejection.  `p` holds every data line with its verdict.
_CSV_PARSED = r"""
l AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM reading_lines),
h AS (SELECT file_name, text AS header FROM l WHERE line_no = 1),
c AS (
  SELECT l.file_name, l.line_no, l.text, h.header,
         regexp_extract_all(',' || l.text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw,
         list_transform(regexp_extract_all(',' || h.header, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"')
                                  THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS hcells
  FROM l LEFT JOIN h ON l.file_name = h.file_name
  WHERE l.text <> '' AND l.text IS DISTINCT FROM h.header),
d AS (
  SELECT *,
         array_to_string(raw, ',') = text
           AND len(list_filter(raw, lambda x: contains(x, '"') AND NOT regexp_full_match(x, '"(?:[^"]|"")*"'))) = 0
           AS well_formed,
         list_transform(raw, lambda x: CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"')
                                       THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS uq
  FROM c),
e AS (
  SELECT *, list_transform(uq, lambda x: CASE WHEN x IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan',
         'None', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE x END) AS cells
  FROM d),
v AS (
  SELECT file_name, line_no, hcells, well_formed, cells,
         CASE WHEN coalesce(list_position(hcells, 'sensor_id'), 0) > 0 THEN cells[list_position(hcells, 'sensor_id')] END AS c_sensor_id,
         CASE WHEN coalesce(list_position(hcells, 'timestamp'), 0) > 0 THEN cells[list_position(hcells, 'timestamp')] END AS timestamp,
         CASE WHEN coalesce(list_position(hcells, 'temperature_sensor'), 0) > 0 THEN cells[list_position(hcells, 'temperature_sensor')] END AS c_ts,
         CASE WHEN coalesce(list_position(hcells, 'firmware_version_sensor'), 0) > 0 THEN cells[list_position(hcells, 'firmware_version_sensor')] END AS firmware_version_sensor,
         CASE WHEN coalesce(list_position(hcells, 'gateway_id'), 0) > 0 THEN cells[list_position(hcells, 'gateway_id')] END AS gateway_id,
         CASE WHEN coalesce(list_position(hcells, 'timestamp_gateway'), 0) > 0 THEN cells[list_position(hcells, 'timestamp_gateway')] END AS timestamp_gateway,
         CASE WHEN coalesce(list_position(hcells, 'ihs_to_gw_transmission_strength'), 0) > 0 THEN cells[list_position(hcells, 'ihs_to_gw_transmission_strength')] END AS c_sg,
         CASE WHEN coalesce(list_position(hcells, 'firmware_version_gateway'), 0) > 0 THEN cells[list_position(hcells, 'firmware_version_gateway')] END AS firmware_version_gateway,
         CASE WHEN coalesce(list_position(hcells, 'temperature_gateway'), 0) > 0 THEN cells[list_position(hcells, 'temperature_gateway')] END AS c_tg,
         CASE WHEN coalesce(list_position(hcells, 'experiment_point_id'), 0) > 0 THEN cells[list_position(hcells, 'experiment_point_id')] END AS experiment_point_id,
         CASE WHEN coalesce(list_position(hcells, 'size'), 0) > 0 THEN cells[list_position(hcells, 'size')] END AS size
  FROM e),
t AS (
  SELECT *,
         CASE WHEN regexp_full_match(c_sensor_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(c_sensor_id) AS BIGINT) END AS sensor_id,
         CASE WHEN regexp_full_match(c_ts, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(c_ts) AS DOUBLE) END AS temperature_sensor,
         CASE WHEN regexp_full_match(c_sg, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(c_sg) AS DOUBLE) END AS ihs_to_gw_transmission_strength,
         CASE WHEN regexp_full_match(c_tg, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(c_tg) AS DOUBLE) END AS temperature_gateway
  FROM v),
p AS (
  SELECT *,
         hcells IS NOT NULL AND well_formed AND len(cells) = len(hcells)
           AND (c_sensor_id IS NULL OR sensor_id IS NOT NULL)
           AND (c_ts IS NULL OR temperature_sensor IS NOT NULL)
           AND (c_sg IS NULL OR ihs_to_gw_transmission_strength IS NOT NULL)
           AND (c_tg IS NULL OR temperature_gateway IS NOT NULL) AS accepted
  FROM t)"""

CSV_INGEST_SQL = f"""WITH {_CSV_PARSED}
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, sensor_id, timestamp, temperature_sensor, firmware_version_sensor,
       gateway_id, timestamp_gateway, ihs_to_gw_transmission_strength, firmware_version_gateway, temperature_gateway,
       experiment_point_id, size
FROM p WHERE accepted"""

QUALITY_BY_FILE_SQL = f"""WITH {_CSV_PARSED}
SELECT file_name, count(line_no) AS data_lines, count(*) FILTER (WHERE accepted) AS accepted_lines,
       count(*) FILTER (WHERE NOT accepted) AS rejected_lines,
       coalesce(sum(CASE WHEN accepted THEN
         (sensor_id IS NULL)::BIGINT + (timestamp IS NULL)::BIGINT + (temperature_sensor IS NULL)::BIGINT
         + (firmware_version_sensor IS NULL)::BIGINT + (gateway_id IS NULL)::BIGINT + (timestamp_gateway IS NULL)::BIGINT
         + (ihs_to_gw_transmission_strength IS NULL)::BIGINT + (firmware_version_gateway IS NULL)::BIGINT
         + (temperature_gateway IS NULL)::BIGINT + (experiment_point_id IS NULL)::BIGINT + (size IS NULL)::BIGINT END), 0)
         AS null_cells,
       coalesce(sum(CASE WHEN accepted THEN
         coalesce(temperature_sensor < 0 OR temperature_sensor > 60, false)::BIGINT
         + coalesce(temperature_gateway < 0 OR temperature_gateway > 60, false)::BIGINT
         + coalesce(ihs_to_gw_transmission_strength < -150 OR ihs_to_gw_transmission_strength > 50, false)::BIGINT END), 0)
         AS range_violations
FROM p RIGHT JOIN (SELECT DISTINCT file_name FROM reading_lines) files USING (file_name) GROUP BY file_name"""

CSV_SCAN_FALLBACK_SQL = f"""WITH {_CSV_PARSED},
f AS (SELECT DISTINCT file_name, regexp_replace(file_name, '^backup_', '') AS logical_file FROM reading_lines),
ch AS (SELECT logical_file,
              CASE WHEN bool_or(file_name = logical_file) THEN logical_file ELSE 'backup_' || logical_file END AS source_file
       FROM f GROUP BY logical_file)
SELECT ch.logical_file, p.file_name AS source_file, CAST(p.line_no AS INTEGER) AS line_no, sensor_id, timestamp,
       temperature_sensor, firmware_version_sensor, gateway_id, timestamp_gateway, ihs_to_gw_transmission_strength,
       firmware_version_gateway, temperature_gateway, experiment_point_id, size
FROM p JOIN ch ON p.file_name = ch.source_file
WHERE accepted"""

CSV_SCHEMA_INFER_SQL = f"""WITH {_CSV_PARSED},
hp AS (
  SELECT file_name,
         list_transform(regexp_extract_all(',' || header, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"')
                                       THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS hc
  FROM h),
hcol AS (SELECT file_name, unnest(hc) AS column_name, generate_subscripts(hc, 1) AS pos FROM hp),
cell AS (
  SELECT file_name, unnest(cells) AS cell, generate_subscripts(cells, 1) AS pos
  FROM p WHERE hcells IS NOT NULL AND well_formed AND len(cells) = len(hcells)),
agg AS (
  SELECT file_name, pos, count(cell) AS non_null_cells,
         bool_and(CASE WHEN cell IS NOT NULL THEN regexp_full_match(cell, '\\s*[+-]?[0-9]+\\s*')
                       AND TRY_CAST(trim(cell) AS BIGINT) IS NOT NULL END) AS all_int,
         bool_and(CASE WHEN cell IS NOT NULL THEN
                       regexp_full_match(cell, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') END) AS all_num,
         bool_and(CASE WHEN cell IS NOT NULL THEN regexp_full_match(cell, '\\s*(?i:true|false)\\s*') END) AS all_bool
  FROM cell GROUP BY file_name, pos)
SELECT hcol.file_name, hcol.column_name,
       CASE WHEN coalesce(agg.non_null_cells, 0) = 0 THEN 'DOUBLE' WHEN all_int THEN 'BIGINT'
            WHEN all_num THEN 'DOUBLE' WHEN all_bool THEN 'BOOLEAN' ELSE 'STRING' END AS inferred_type,
       coalesce(agg.non_null_cells, 0) AS non_null_cells
FROM hcol LEFT JOIN agg ON hcol.file_name = agg.file_name AND hcol.pos = agg.pos"""

# Record rules in DuckDB's JSON functions.  Arrival times are given as UTC wall time.
# The reason text of a rejection is free, so only its presence is stated here.
RECORD_INGEST_SQL = r"""WITH b0 AS (
  SELECT request_id, timezone('UTC', received_at) AS received_at,
         CASE WHEN json_valid(body) THEN body END AS body
  FROM score_requests),
b AS (SELECT *, coalesce(json_type(body) = 'OBJECT', false) AS is_object FROM b0),
t AS (
  SELECT *,
         CASE WHEN is_object THEN json_type(body, '$.sensor_id') END AS k_sid,
         CASE WHEN is_object THEN json_extract_string(body, '$.sensor_id') END AS s_sid,
         CASE WHEN is_object THEN json_type(body, '$.timestamp') END AS k_ts,
         CASE WHEN is_object THEN json_type(body, '$.temperature_sensor') END AS k_t1,
         CASE WHEN is_object THEN json_extract_string(body, '$.temperature_sensor') END AS s_t1,
         CASE WHEN is_object THEN json_type(body, '$.ihs_to_gw_transmission_strength') END AS k_sg,
         CASE WHEN is_object THEN json_extract_string(body, '$.ihs_to_gw_transmission_strength') END AS s_sg,
         CASE WHEN is_object THEN json_type(body, '$.temperature_gateway') END AS k_t2,
         CASE WHEN is_object THEN json_extract_string(body, '$.temperature_gateway') END AS s_t2,
         CASE WHEN is_object THEN json_type(body, '$.firmware_version_sensor') END AS k_a,
         CASE WHEN is_object THEN json_type(body, '$.gateway_id') END AS k_b,
         CASE WHEN is_object THEN json_type(body, '$.timestamp_gateway') END AS k_c,
         CASE WHEN is_object THEN json_type(body, '$.firmware_version_gateway') END AS k_d,
         CASE WHEN is_object THEN json_type(body, '$.experiment_point_id') END AS k_e
  FROM b),
v AS (
  SELECT *,
         CASE WHEN k_sid IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND regexp_full_match(s_sid, '[+-]?[0-9]+(\.0+)?')
                THEN TRY_CAST(regexp_replace(s_sid, '\.0+$', '') AS BIGINT)
              WHEN k_sid = 'VARCHAR' AND regexp_full_match(s_sid, '[+-]?[0-9]+') THEN TRY_CAST(s_sid AS BIGINT) END AS sid,
         CASE WHEN k_t1 IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_t1 AS DOUBLE)
              WHEN k_t1 = 'VARCHAR' AND regexp_full_match(s_t1, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(s_t1) AS DOUBLE) END AS t1,
         CASE WHEN k_sg IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_sg AS DOUBLE)
              WHEN k_sg = 'VARCHAR' AND regexp_full_match(s_sg, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(s_sg) AS DOUBLE) END AS sg,
         CASE WHEN k_t2 IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_t2 AS DOUBLE)
              WHEN k_t2 = 'VARCHAR' AND regexp_full_match(s_t2, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(s_t2) AS DOUBLE) END AS t2
  FROM t),
o AS (
  SELECT *,
         coalesce(is_object AND sid IS NOT NULL AND k_ts = 'VARCHAR'
           AND (k_t1 IS NULL OR k_t1 = 'NULL' OR t1 IS NOT NULL)
           AND (k_sg IS NULL OR k_sg = 'NULL' OR sg IS NOT NULL)
           AND (k_t2 IS NULL OR k_t2 = 'NULL' OR t2 IS NOT NULL)
           AND coalesce(k_a, 'NULL') IN ('NULL', 'VARCHAR') AND coalesce(k_b, 'NULL') IN ('NULL', 'VARCHAR')
           AND coalesce(k_c, 'NULL') IN ('NULL', 'VARCHAR') AND coalesce(k_d, 'NULL') IN ('NULL', 'VARCHAR')
           AND coalesce(k_e, 'NULL') IN ('NULL', 'VARCHAR'), false) AS ok
  FROM v)
SELECT request_id, received_at, ok AS accepted, CASE WHEN ok THEN NULL ELSE 'rejected' END AS error,
       CASE WHEN ok THEN sid END AS sensor_id,
       CASE WHEN ok THEN json_extract_string(body, '$.timestamp') END AS timestamp,
       CASE WHEN ok THEN t1 END AS temperature_sensor,
       CASE WHEN ok THEN json_extract_string(body, '$.firmware_version_sensor') END AS firmware_version_sensor,
       CASE WHEN ok THEN json_extract_string(body, '$.gateway_id') END AS gateway_id,
       CASE WHEN ok THEN json_extract_string(body, '$.timestamp_gateway') END AS timestamp_gateway,
       CASE WHEN ok THEN sg END AS ihs_to_gw_transmission_strength,
       CASE WHEN ok THEN json_extract_string(body, '$.firmware_version_gateway') END AS firmware_version_gateway,
       CASE WHEN ok THEN t2 END AS temperature_gateway,
       CASE WHEN ok THEN json_extract_string(body, '$.experiment_point_id') END AS experiment_point_id
FROM o"""
