"""Synthetic test data. All symbols, prices and malformed lines are fictional."""

import datetime
import math
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DAY = 86_400
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
HEADER = "Date,Open,High,Low,Close,Volume,Name"
BAR_SCHEMA = "open_price double, high_price double, low_price double, close_price double, volume long, symbol string"
TICK_CLOSES_SCHEMA = "seq long, symbol string, tick long, close_price double"
EPOCH_CLOSES_SCHEMA = "seq long, symbol string, epoch_s long, close_price double"
SCHEMAS = {
    "tick_bars": f"seq long, tick long, {BAR_SCHEMA}",
    "firm_ticks": f"seq long, tick long, {BAR_SCHEMA}",
    "daily_bars": f"seq long, delivery int, epoch_s long, {BAR_SCHEMA}",
    "dated_bars": f"date_text string, {BAR_SCHEMA.replace('volume long', 'volume double')}",
    "bar_lines": "file_id long, line_no long, line_text string",
    "watchlist": "symbol string",
    "unadjusted_bars": f"seq long, epoch_s long, {BAR_SCHEMA}",
    "corporate_actions": "action_id long, symbol string, effective_date date, split_ratio double, dividend double",
}
ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}
ARROW_TYPES["date"] = pa.date32()

EDGE_CASE_SYMBOLS = [
    None,
    "",
    " ",
    " HOT",
    "hot",
    'A, "B"',
    "two\nlines",
    "cr\rlf\r\n",
    "back\\",
    "É",
]
EDGE_CASE_SYMBOLS += [
    "E\N{COMBINING ACUTE ACCENT}",
    "Ｚ",
    "\U00020bb7",
    "null",
    "#1",
    'nul"\0',
]
EDGE_CASE_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5, 1e9]
EDGE_CASE_VOLUMES = [None, 0, -1, 2**40, 2**63 - 1]
EDGE_CASE_DATES = [
    None,
    "",
    "2011-02-30",
    "2011-1-5",
    " 2011-03-01",
    "20110301",
    "2011-03-01 09:30",
    "1899-12-31",
]
EDGE_CASE_DATES += [
    "1900-01-01",
    "2099-12-31",
    "2100-01-01",
    "3/7/2011",
    " 03/07/2011 ",
    "13/1/2011",
    "2011-03-01\n",
]
EDGE_CASE_FIELDS = [
    "",
    " ",
    "N/A",
    "NaN",
    "Infinity",
    "1e999",
    " 7 ",
    "+7",
    "7.",
    ".5",
    "1E3",
    "7d",
    "\t7",
    '"7"',
    "$7",
]
EDGE_CASE_FIELDS += ["0x10", "9223372036854775808", "٧"]
EDGE_CASE_LINES = [
    "",
    "   ",
    "\t",
    HEADER,
    "1;2;3;4;5;6;X",
    "1704067200,1,2",
    ",,,,,,",
    "86400,1,1,1,1,1,",
    "x" * 6000,
]


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a flat DDL schema."""
    arrow_schema = pa.schema(
        [
            (name, ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from tuples and a flat DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_tick_closes(closes: Iterable[float], symbol: str = "A") -> list[tuple]:
    """Build `TICK_CLOSES_SCHEMA` rows for one symbol, with `seq` and `tick` starting at 1."""
    return [(i, symbol, i, float(close)) for i, close in enumerate(closes, 1)]


def generate_skewed_closes(count: int, seed: int = 0) -> list[tuple]:
    """Generate `TICK_CLOSES_SCHEMA` rows in arrival order. About half share one symbol, and some arrive late."""
    rng = random.Random(seed)
    symbols = ["HOT", "HOT", "HOT", None, "", "B"]
    return [
        (
            3 * i,
            rng.choice(symbols),
            i // 2 - rng.choice([0, 0, 0, 7]),
            round(rng.uniform(5, 15), 2),
        )
        for i in range(count)
    ]


def write_tables(tables: Mapping[str, list[tuple]], data_dir: Path) -> str:
    """Write every table in `SCHEMAS` to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all tables in random row order, with symbol and tick skew, stale quotes and dirty data."""
    rng = random.Random(seed)
    tables = {
        "tick_bars": list(
            _generate_tick_rows(
                rng, 5_000, ["HOT"] * 24 + ["W1", "W2", "FLAT"] * 4 + EDGE_CASE_SYMBOLS
            )
        ),
        "firm_ticks": list(_generate_tick_rows(rng, 2_200, ["FIRM", "FIRM", None])),
        "daily_bars": list(_generate_daily_rows(rng)),
        "dated_bars": list(_generate_dated_rows(rng)),
        "bar_lines": list(_generate_line_rows(rng)),
        "watchlist": [
            ("HOT",),
            ("W1",),
            ("W2",),
            ("Ｚ",),
            ("\U00020bb7",),
            ("UNLISTED",),
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    tables["unadjusted_bars"] = [(seq, *bar) for seq, _, *bar in tables["daily_bars"]]
    tables["corporate_actions"] = list(_generate_corporate_action_rows(rng))
    return tables


class _MarketSimulator:
    """Simulate a random walk per symbol, injecting occasional edge-case values. FLAT has a constant base price."""

    def __init__(self, draw: random.Random):
        self._draw = draw
        self._levels: dict[str | None, float] = {}

    def bar(self, symbol: str | None) -> tuple:
        level = self._levels[symbol] = self._levels.get(symbol, 60.0) * math.exp(
            self._draw.gauss(0, 0.02)
        )
        prices = [
            62.58 if symbol == "FLAT" else round(level + self._draw.gauss(0, 0.3), 2)
            for _ in range(4)
        ]
        volume = self._spoil(self._draw.randrange(1, 9_000), EDGE_CASE_VOLUMES)
        return (
            *(self._spoil(price, EDGE_CASE_PRICES) for price in prices),
            0 if symbol == "W2" else volume,
            symbol,
        )

    def _spoil(self, value: float, edge_cases: list) -> float | None:
        return self._draw.choice(edge_cases) if self._draw.random() < 0.03 else value


def _generate_tick_rows(
    draw: random.Random, count: int, symbols: list
) -> Iterator[tuple]:
    market = _MarketSimulator(draw)
    current_tick = -130
    for i in range(count):
        is_hot_tick = count // 2 <= i < count // 2 + 150
        current_tick += (
            0
            if is_hot_tick
            else draw.choices(
                [0, 1, 19, 20, 21, 50, 51, 3_000], [200, 200, 1, 1, 1, 1, 1, 1]
            )[0]
        )
        tick = draw.choices(
            [current_tick, current_tick - draw.randrange(1, 400), None], [95, 4, 1]
        )[0]
        row = (i * 10 - 500, tick, *market.bar(draw.choice(symbols)))
        yield row
        if draw.random() < 0.02:
            yield row[0] + 1, *row[1:]
    yield -(2**63), -(2**61) - 1, 1.0, 1.0, 1.0, 1.0, 1, symbols[0]
    yield 2**63 - 1, 2**61 + 1, 1.0, 1.0, 1.0, 1.0, 1, symbols[0]


def _generate_daily_rows(draw: random.Random) -> Iterator[tuple]:
    market, first_day = _MarketSimulator(draw), 19_250
    symbols = ["HOT"] * 8 + ["FLAT", *EDGE_CASE_SYMBOLS]
    seq = 0
    for day in range(first_day, first_day + 400):
        if day % 7 in (2, 3):
            continue
        delivery = (day - first_day) // 100 * 10
        for i, symbol in enumerate(symbols):
            if (day + 13 * i) % 170 < 3 * (i - 8):
                continue
            offset = (
                draw.randrange(DAY)
                if 0 < i < 8
                else draw.choices([0, 1, -1], [96, 2, 2])[0]
            )
            event_day = day - draw.choices([0, 1, draw.randrange(300)], [94, 2, 4])[0]
            epoch_s = draw.choices(
                [event_day * DAY + offset, None, 0, -1, day * DAY * 1_000],
                [996, 1, 1, 1, 1],
            )[0]
            seq += draw.randrange(2, 9)
            row = (
                seq,
                draw.choices(
                    [delivery, 30 - delivery], [199, 1 if delivery < 20 else 0]
                )[0],
                epoch_s,
            )
            bar = market.bar(symbol)
            yield *row, *bar
            if draw.random() < 0.02:
                yield 10**9 + seq, 30, epoch_s, *bar
        for correlated_symbol, scale in (("TWIN1", 1), ("TWIN2", 2), ("TWIN3", 5)):
            seq += 1
            yield seq, delivery, day * DAY, *[
                scale * (50 + 9 * math.sin(day / 14))
            ] * 4, 100, correlated_symbol
    for i, epoch_s in enumerate([None, -(2**63), 4_102_444_800, 2**63 - 1], 1):
        yield seq + i, 15, epoch_s, *market.bar("ONLY_JUNK_IN_THIS_DELIVERY")


def _generate_corporate_action_rows(draw: random.Random) -> Iterator[tuple]:
    dates = [
        datetime.date(1970, 1, 1) + datetime.timedelta(day)
        for day in range(19_230, 19_680, 9)
    ]
    dates += [
        None,
        datetime.date(1, 1, 1),
        datetime.date(1970, 1, 1),
        datetime.date(9999, 12, 31),
    ]
    for action_id in range(0, 1_800, 3):
        ratio = draw.choice(
            [None, None, None, 1.0, 2.0, 0.5, 0.0, -2.0, math.nan, math.inf]
        )
        dividend = draw.choice(
            [None, 0.0, 0.25, 0.5, 1.5, -1.0, 1e6, math.nan, math.inf]
        )
        yield action_id, draw.choice(
            ["HOT", "FLAT", "UNLISTED", *EDGE_CASE_SYMBOLS]
        ), draw.choice(dates), ratio, dividend


def _generate_dated_rows(draw: random.Random) -> Iterator[tuple]:
    market = _MarketSimulator(draw)
    dates = [
        str(datetime.date(2011, 1, 1) + datetime.timedelta(days)) for days in range(90)
    ]
    for date_text in dates * 3 + EDGE_CASE_DATES * 2:
        *prices, volume, symbol = market.bar(
            draw.choice(["HOT"] * 9 + EDGE_CASE_SYMBOLS)
        )
        yield from [
            (date_text, *prices, None if volume is None else volume / 4, symbol)
        ] * draw.choice([1, 1, 1, 2])


def _generate_line_rows(draw: random.Random) -> Iterator[tuple]:
    market = _MarketSimulator(draw)
    symbols = ["HOT"] * 12 + ["FLAT", " HOT", '"Q"', " ", "É"]
    first_lines = {
        -4: HEADER,
        0: "",
        7: BYTE_ORDER_MARK + HEADER,
        8: "1704067200,1,1,1,1,1,HOT",
        90: HEADER.lower(),
    }
    for file_id, first_line in first_lines.items():
        line_no = draw.choice([1, 5])
        yield file_id, line_no, first_line
        for _ in range({7: 3_000, 90: 0}.get(file_id, 120)):
            epoch_s = (
                1_704_067_200
                + draw.randrange(120) * DAY
                + draw.choices([0, 1], [9, 1])[0]
            )
            fields = [
                "" if value is None else str(value)
                for value in (epoch_s, *market.bar(draw.choice(symbols)))
            ]
            if draw.random() < 0.1:
                fields[draw.randrange(6)] = draw.choice(EDGE_CASE_FIELDS)
            line_no += 10**12 if file_id == 8 else draw.choice([1, 1, 3])
            yield file_id, line_no, ",".join(fields) + draw.choice(
                ["", "", ",,,1/3/2024"]
            )
            if draw.random() < 0.03:
                line_no += 1
                yield file_id, line_no, draw.choice(EDGE_CASE_LINES)
