"""Shared SQL fragments for the DuckDB reference queries. They favour readability over performance."""

IS_VALID_TICK = "tick IS NOT NULL AND isfinite(close_price)"
IS_VALID_EPOCH = "epoch_s BETWEEN 0 AND 4102444799"
TICKS = f"(SELECT * FROM tick_bars WHERE {IS_VALID_TICK})"
POSITIVE_TICKS = f"(SELECT * FROM {TICKS} WHERE close_price > 0)"
FIRM_TICKS = f"(SELECT * FROM firm_ticks WHERE {IS_VALID_TICK})"
DAILY_BARS = (
    f"(SELECT * FROM daily_bars WHERE {IS_VALID_EPOCH} AND isfinite(close_price))"
)
BAR_DATE = "(DATE '1970-01-01' + CAST(epoch_s // 86400 AS INTEGER))"
PER_SYMBOL_BY_SEQ = "PARTITION BY symbol ORDER BY seq"
PER_SYMBOL_BY_LINE = "PARTITION BY symbol ORDER BY file_id, line_no"
PER_SYMBOL_BY_DATE = "PARTITION BY symbol ORDER BY bar_date"


def exceeds(left: str, right: str) -> str:
    """Build a predicate that checks whether `left` exceeds `right` beyond floating-point tolerance."""
    return f"({left} - {right} > 1e-9 * greatest(abs({left}), abs({right})))"


BUY = exceeds("ma_short", "ma_long")


def floor_to(time: str, step: int) -> str:
    """Round `time` down to a multiple of `step`."""
    return f"({time} - (({time}) % {step} + {step}) % {step})"


def rolling_mean(window_size: int, value: str = "close_price") -> str:
    """Average the last `window_size` rows of the named window `w`; null until the frame is full."""
    return f"CASE WHEN row_number() OVER w >= {window_size} THEN avg({value}) OVER (w ROWS {window_size - 1} PRECEDING) END"


def with_row_signal(source: str, window_spec: str, value: str = "close_price") -> str:
    """Add `row_no`, both moving averages and `buy` to every row of `source`."""
    return f"""(
    SELECT *, {BUY} AS buy FROM (
        SELECT *, row_number() OVER w AS row_no,
               {rolling_mean(20, value)} AS ma_short, {rolling_mean(50, value)} AS ma_long
        FROM {source} WINDOW w AS ({window_spec})))"""


def row_signals(source: str, window_spec: str = PER_SYMBOL_BY_SEQ) -> str:
    """Compute the row signal for `source`, keeping only rows with a full long window."""
    return f"(SELECT * FROM {with_row_signal(source, window_spec)} WHERE row_no >= 50)"


def last_closes(source: str, keys: str = "symbol") -> str:
    """Select the latest positive close by arrival order for each non-null symbol and day."""
    return f"""(
    SELECT {keys}, {BAR_DATE} AS bar_date, arg_max(close_price, seq) AS close_price
    FROM {source} WHERE symbol IS NOT NULL AND close_price > 0 GROUP BY ALL)"""


DAILY_CLOSES = last_closes(DAILY_BARS)
DAILY_SIGNALS = f"""(
    SELECT *, coalesce(buy <> lag(buy) OVER ({PER_SYMBOL_BY_DATE}), false) AS crossed
    FROM {row_signals(DAILY_CLOSES, PER_SYMBOL_BY_DATE)})"""


def assign_daily_windows(source: str) -> str:
    """Explode each row of `source` into its 50-day sliding windows, adding `end_s`, `result_date` and `in_short`."""
    return f"""(
    SELECT *, end_day * 86400 AS end_s, DATE '1970-01-01' + CAST(end_day AS INTEGER) AS result_date,
           epoch_s > (end_day - 21) * 86400 AS in_short
    FROM (SELECT *, {floor_to("epoch_s", 86400)} // 86400 + unnest(range(1, 51)) AS end_day FROM {source}))"""


def calendar_signals(windowed_source: str, extra_aggregates: str = "") -> str:
    """Compute the calendar signal from rows already assigned to windows."""
    return f"""(
    SELECT *, {BUY} AS buy FROM (
        SELECT symbol, result_date, avg(close_price) FILTER (in_short) AS ma_short,
               avg(close_price) AS ma_long {extra_aggregates}
        FROM {windowed_source} GROUP BY ALL))"""


CALENDAR_SIGNALS = calendar_signals(assign_daily_windows(DAILY_BARS))


def snapshots_per_tick(source: str, start: str = "tick", key: str = "symbol") -> str:
    """Compute the active bar count (50-tick lifetime), both averages and boundary flags per `symbol` and `at_tick`."""
    return f"""(
    SELECT *, {BUY} AS buy FROM (
        SELECT series AS symbol, start + age AS at_tick, count(*) FILTER (age < 50) AS n_alive,
               avg(close_price) FILTER (age < 20) AS ma_short, avg(close_price) FILTER (age < 50) AS ma_long,
               bool_or(age IN (0, 20, 50)) AS is_cut, bool_or(age IN (0, 50)) AS is_long_cut
        FROM (SELECT {key} AS series, {start} AS start, close_price, unnest(range(51)) AS age FROM {source})
        GROUP BY ALL))"""


def lifetime_signals(source: str, start: str = "tick", key: str = "symbol") -> str:
    """Compute the lifetime signal as intervals between consecutive lifetime boundaries."""
    return f"""(
    SELECT symbol, at_tick AS valid_from, lead(at_tick) OVER (PARTITION BY symbol ORDER BY at_tick) AS valid_to,
           ma_short, ma_long, buy
    FROM {snapshots_per_tick(source, start, key)} WHERE is_cut QUALIFY ma_short IS NOT NULL)"""


def _parse_integer_field(position: int) -> str:
    field = f"trim(fields[{position}], ' ')"
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN TRY_CAST({field} AS BIGINT) END"


def _parse_decimal_field(position: int) -> str:
    field = f"trim(fields[{position}], ' ')"
    is_decimal = f"regexp_full_match({field}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_decimal} AND isfinite(TRY_CAST({field} AS DOUBLE)) THEN TRY_CAST({field} AS DOUBLE) END"


BAR_FIELDS = "epoch_s, open_price, high_price, low_price, close_price, volume, symbol"
PARSED_LINES = f"""(
    SELECT file_id, line_no, line_text, len(fields) AS n_fields, {_parse_integer_field(1)} AS epoch_s,
           {_parse_decimal_field(2)} AS open_price, {_parse_decimal_field(3)} AS high_price,
           {_parse_decimal_field(4)} AS low_price, {_parse_decimal_field(5)} AS close_price,
           {_parse_integer_field(6)} AS volume, nullif(fields[7], '') AS symbol
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM bar_lines
          QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id)))"""
VALIDATED_LINES = f"""(
    SELECT *, CASE WHEN n_fields < 7 THEN 'fields'
                   WHEN epoch_s IS NULL THEN 'time'
                   WHEN open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL
                       THEN 'price'
                   WHEN volume IS NULL THEN 'volume'
                   WHEN symbol IS NULL THEN 'symbol' END AS reason
    FROM {PARSED_LINES})"""
ACCEPTED_LINES = f"(SELECT * FROM {VALIDATED_LINES} WHERE reason IS NULL)"
