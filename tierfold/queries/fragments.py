"""DuckDB SQL fragments shared by the reference queries.

The reference queries implement the rules literally and are not optimised. They hard-code their
own constants, so that they do not inherit bugs from the code under test.
"""

from typing import NamedTuple


class TierSpec(NamedTuple):
    """A tier's type code, width and span in seconds, and minimum row count (``gate``)."""

    type: int
    width: int
    span: int
    gate: int


FIVE_MINUTE_TIER = TierSpec(1, 300, 295, 54)
HOURLY_TIER = TierSpec(2, 3600, 3300, 11)
DAILY_TIER = TierSpec(3, 86400, 82800, 22)

KEYS_NOT_NULL = "id IS NOT NULL AND datetime IS NOT NULL"
WIDTH_OF_TYPE = "to_seconds([300, 3600, 86400][type])"
LABEL_OF_TYPE = "['5 min', 'hour', 'day'][type]"


def half_up(value: str, decimals: int = 1) -> str:
    """Round to nine decimal places and then to ``decimals``, with ties away from zero."""
    return f"round(({value})::DECIMAL(38, 9), {decimals})::DOUBLE"


def snap_to_zero(value: str) -> str:
    """Replace ``value`` with 0 if its absolute value is below 0.00001."""
    return f"if(abs({value}) < 0.00001, 0, {value})::DOUBLE"


def floor_timestamp(timestamp: str, seconds: int) -> str:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch."""
    return f"time_bucket(to_seconds({seconds}), {timestamp}, TIMESTAMP '1970-01-01')"


def format_iso_timestamp(timestamp: str) -> str:
    """Format a timestamp as an ISO 8601 string with second precision."""
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%S')"


def cutoff(latest: str, tier: TierSpec = FIVE_MINUTE_TIER) -> str:
    """Compute the retention cutoff: the last window end at or before ``latest``."""
    return f"({floor_timestamp(f'{latest} - to_seconds({tier.span})', tier.width)} + to_seconds({tier.span}))"


def select_statistics(value: str) -> str:
    """Build a select list of the seven summary statistics of ``value``."""
    return f"""
        {half_up(f"avg({value})")} AS average,
        {half_up(f"var_samp({value})")} AS variance,
        min({value}) AS minimum,
        {half_up(f"quantile_cont({value}, 0.25)")} AS first_quartile,
        {half_up(f"quantile_cont({value}, 0.5)")} AS median,
        {half_up(f"quantile_cont({value}, 0.75)")} AS third_quartile,
        max({value}) AS maximum"""


TEMPERATURE_STATS = select_statistics("temperature")
MERGED_STATS = f"""
    {half_up("avg(average)")} AS average,
    {half_up("avg(variance)")} AS variance,
    min(minimum) AS minimum,
    {half_up("avg(first_quartile)")} AS first_quartile,
    {half_up("avg(median)")} AS median,
    {half_up("avg(third_quartile)")} AS third_quartile,
    max(maximum) AS maximum"""


def select_summaries_by_type(code: int) -> str:
    """Select the stored summaries with the given type code."""
    return f"(SELECT * FROM summaries WHERE type = {code})"


def select_windowed_rows(source: str, tier: TierSpec = FIVE_MINUTE_TIER) -> str:
    """Select rows with non-null keys, adding window bounds, window row count and the series' latest timestamp."""
    return f"""(
        SELECT *, window_end <= latest AS closed,
               count(*) FILTER (is_member) OVER (PARTITION BY id, window_start) AS members
        FROM (
            SELECT *, {floor_timestamp("datetime", tier.width)} AS window_start,
                   window_start + to_seconds({tier.span}) AS window_end,
                   datetime <= window_end AS is_member,
                   max(datetime) OVER (PARTITION BY id) AS latest
            FROM {source} WHERE {KEYS_NOT_NULL}))"""


def select_rollup(
    source: str, tier: TierSpec = FIVE_MINUTE_TIER, extra: str = ""
) -> str:
    """Aggregate the closed windows that meet the minimum row count into summaries."""
    return f"""(
        SELECT window_start AS datetime, id, {TEMPERATURE_STATS if tier.type == 1 else MERGED_STATS},
               {tier.type}::TINYINT AS type {extra}
        FROM {select_windowed_rows(source, tier)} WHERE is_member AND closed
        GROUP BY id, window_start HAVING count(*) >= {tier.gate})"""


def select_retained_rows(source: str, tier: TierSpec = FIVE_MINUTE_TIER) -> str:
    """Select the rows that a tier does not delete."""
    return f"""(
        SELECT * FROM {source}
        QUALIFY NOT ({KEYS_NOT_NULL}) OR datetime > {cutoff("max(datetime) OVER (PARTITION BY id)", tier)})"""


def select_window_audit(source: str, tier: TierSpec = FIVE_MINUTE_TIER) -> str:
    """Select every closed window of a tier with its outcome, including empty windows."""
    return f"""(
        SELECT w.id, {tier.type}::TINYINT AS type, window_start, window_end,
               count(*) FILTER (r.datetime >= window_start) AS n,
               if(n >= {tier.gate}, 'inserted', 'not_enough_data') AS status,
               count(r.datetime) AS deleted
        FROM (
            SELECT *, window_start + to_seconds({tier.span}) AS window_end
            FROM (
                SELECT id, max(datetime) AS latest, unnest(generate_series(
                    {floor_timestamp("min(datetime)", tier.width)}, max(datetime), to_seconds({tier.width}))) AS window_start
                FROM {source} WHERE {KEYS_NOT_NULL} GROUP BY id)
            WHERE window_end <= latest) w
        LEFT JOIN {source} r
          ON r.id = w.id AND r.datetime > window_end - to_seconds({tier.width}) AND r.datetime <= window_end
        GROUP BY w.id, window_start, window_end)"""


def select_latest_daily_summaries(required_column: str = "average") -> str:
    """Select the last written daily summary per series and day, dropping it if ``required_column`` is null."""
    return f"""(
        SELECT * FROM (
            SELECT *, datetime::DATE AS day FROM summaries WHERE type = 3
            QUALIFY row_number() OVER (PARTITION BY id, datetime::DATE ORDER BY reference DESC) = 1)
        WHERE {required_column} IS NOT NULL)"""


WINDOWED_READINGS = select_windowed_rows("readings")
DAILY_SUMMARIES = select_latest_daily_summaries()
FIRST_DELIVERIES = "(SELECT * FROM arrivals QUALIFY row_number() OVER (PARTITION BY reference ORDER BY poll) = 1)"

# CTEs for the inputs of a pass's second and third tiers. New summaries have a null ``reference``.
PASS_CTES = f"""
    WITH hour_inputs AS MATERIALIZED ({select_summaries_by_type(1)} UNION ALL BY NAME {select_rollup("readings")}),
         day_inputs AS MATERIALIZED ({select_summaries_by_type(2)} UNION ALL BY NAME {select_rollup("hour_inputs", HOURLY_TIER)})"""
PASS_TIERS = (
    ("readings", FIVE_MINUTE_TIER),
    ("hour_inputs", HOURLY_TIER),
    ("day_inputs", DAILY_TIER),
)

PARSED_LINES = """(
    SELECT line_id, file_name, status,
           if(status = 'ok', fields[1], NULL) AS id,
           if(status = 'ok', try_cast(fields[2] AS TIMESTAMP), NULL) AS datetime,
           if(status = 'ok', try_cast(fields[3] AS DOUBLE), NULL) AS temperature
    FROM (
        SELECT *, string_split(line, ';') AS fields, CASE
            WHEN coalesce(line, '') = '' THEN 'empty'
            WHEN len(fields) <> 3 THEN 'field_count'
            WHEN fields[1] = '' THEN 'bad_id'
            WHEN NOT regexp_full_match(fields[2], '[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-5][0-9]){2}([.][0-9]{1,6})?')
              OR fields[2][1:4] = '0000' OR fields[2][12:13] > '23'
              OR try_cast(fields[2] AS TIMESTAMP) IS NULL THEN 'bad_datetime'
            WHEN fields[3] <> '' AND NOT regexp_full_match(fields[3], '-?[0-9]{1,9}([.][0-9]{1,9})?')
                THEN 'bad_temperature'
            ELSE 'ok' END AS status
        FROM reading_lines))"""

THREE_FIELD_LINES = """(
    SELECT line_id, fields[1] AS id, fields[2] AS time_text
    FROM (SELECT line_id, string_split(line, ';') AS fields FROM reading_lines) WHERE len(fields) = 3)"""


def parse_timestamp_strict(text: str, fmt: str, padding: str = "") -> str:
    """Parse ``text`` plus ``padding`` with a ``strftime`` format, giving null unless it round-trips exactly."""
    parsed = f"try_strptime({text} || '{padding}', '{fmt}')"
    return f"if(strftime({parsed}, '{fmt}') = {text} || '{padding}' AND year({parsed}) > 0, {parsed}, NULL)"


TIME_IN_TENTHS = parse_timestamp_strict("time_text", "%Y-%m-%d %H:%M:%S.%g", "00")
