"""The text dumps of offline loggers: one unquoted ``id;datetime;temperature`` per line."""

from pyspark.sql import DataFrame, SparkSession

from tierfold.frames import with_columns
from tierfold.functions.text import matches

# Accepted field formats. Invalid calendar dates are caught when the timestamp is parsed.
FIELD_SEPARATOR = ";"
TIME_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?"
TEMPERATURE_PATTERN = "(-?[0-9]{1,9}([.][0-9]{1,9})?)?"

IS_VALID = "status = 'ok'"


def read_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the text files in ``folder``, returning each ``line`` with its ``file_name``."""
    lines = spark.read.text(folder, recursiveFileLookup=True)
    return lines.selectExpr("_metadata.file_name AS file_name", "value AS line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each ``line`` and parse the id, timestamp and temperature of ``ok`` lines.

    Other statuses identify the first failed check: ``empty``, ``field_count``, ``bad_id``,
    ``bad_datetime`` or ``bad_temperature``. Fields are not trimmed, an empty temperature becomes null,
    and malformed lines never fail the job. Supports batch and streaming DataFrames.
    """
    with_fields = with_columns(lines, _fields=f"split(line, '{FIELD_SEPARATOR}')")
    id_field, time_field, temperature_field = (
        f"get(_fields, {index})" for index in range(3)
    )
    with_timestamp = with_columns(
        with_fields,
        _time=f"IF({matches(time_field, TIME_PATTERN)}, try_cast({time_field} AS TIMESTAMP_NTZ), NULL)",
    )
    status_expr = f"""CASE
        WHEN line IS NULL OR line = '' THEN 'empty'
        WHEN size(_fields) <> 3 THEN 'field_count'
        WHEN {id_field} = '' THEN 'bad_id'
        WHEN _time IS NULL THEN 'bad_datetime'
        WHEN NOT {matches(temperature_field, TEMPERATURE_PATTERN)} THEN 'bad_temperature'
        ELSE 'ok' END"""
    return with_columns(with_timestamp, status=status_expr).selectExpr(
        "* EXCEPT (_fields, _time)",
        f"IF({IS_VALID}, {id_field}, NULL) AS id",
        f"IF({IS_VALID}, _time, NULL) AS datetime",
        f"IF({IS_VALID} AND {temperature_field} <> '', try_cast({temperature_field} AS DOUBLE), NULL) AS temperature",
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Return ``line_id``, ``id``, ``time_text`` and ``temperature`` for three-field lines, without further validation.

    The temperature is null unless it is a finite number.
    """
    with_fields = with_columns(
        lines, fields=f"split(line, '{FIELD_SEPARATOR}')"
    ).filter("size(fields) = 3")
    parsed_temperature = "try_cast(fields[2] AS DOUBLE)"
    finite_temperature = (
        f"IF(abs({parsed_temperature}) < double('inf'), {parsed_temperature}, NULL)"
    )
    return with_fields.selectExpr(
        "line_id",
        "fields[0] AS id",
        "fields[1] AS time_text",
        f"{finite_temperature} AS temperature",
    )


def get_valid_readings(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid lines as readings, using ``line_id`` as the ``reference``."""
    return parsed_lines.filter(IS_VALID).selectExpr(
        "line_id AS reference", "id", "datetime", "temperature"
    )


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text, source file and rejection reason."""
    return parsed_lines.filter(f"NOT ({IS_VALID})").select(
        "line_id", "file_name", "line", "status"
    )
