"""Synthetic input tables that satisfy their key constraints but are otherwise full of edge cases.

Timestamps cluster around minute, session and day boundaries, so ties and boundary values are
common. The data is skewed: one symbol has a third of the rows. Malformed lines are intentional.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.rows import INF, NAN, at, format_feed_line, write_inputs

SYMBOLS = ["a", "A", "A ", "", "É", "É", "Q,P", 'F"B"', "L\r\nM", "Ａ", "\U0001d400"]
BAD_PRICES = [None, NAN, INF, -INF, 0.0, -0.0, -3.5, 0.00001234, 123456789.0]
PRICE_TEXTS = [
    " 12 ",
    "+1.5",
    "1e1",
    "1.",
    ".5",
    "-4",
    "0",
    "12f",
    "NaN",
    "1e999",
    "",
    "1 2",
    "１２",
]
TIME_TEXTS = [
    "2024-03-09 09:30:00",
    "2024-03-09 09:30:00.",
    "2024-03-09 09:30:00.007417",
    "2024-03-09 09:30:00.1234567",
    "2024-03-09T09:30:00.7",
    "2024-03-09 09:30:00.7 ",
    "2024-03-09 09:30:00.7\n",
    "2024-03-09 24:00:00.0",
    "2024-03-09 09:30:60.0",
    "2024-3-9 09:30:00.7",
    "2023-02-29 09:30:00.7",
    "2024-02-29 09:30:00.07",
    "1969-12-31 23:59:59.999",
    "2099-01-01 00:00:00.0",
]
MALFORMED_LINES = [None, "", "#ping", ",,", "A,1", "A,1,2,3", "9" * 5_000]

_FIRST_DAY, _DAYS = at("2024-03-01"), 42
_BASE_TIME_OFFSETS = [timedelta(hours=hours) for hours in (0, 4, 9.5, 10, 13, 16.5)]
_JITTER_OFFSETS = [
    timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1, 1_000, -1_000, 7_000)
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all input tables to ``output_dir``."""
    generator = _EdgeCaseGenerator(random.Random(seed))
    ticks = generator.ticks()
    return write_inputs(
        output_dir,
        ticks=ticks,
        tick_loads=generator.loads(ticks),
        feed_lines=generator.feed_lines(),
        stored_bars=generator.stored_bars(),
        partial_bars=generator.partial_bars(),
        bar_csv_lines=generator.csv_lines(),
        unadjusted_bars=generator.day_bars(),
        corporate_actions=generator.notices(),
    )


class _EdgeCaseGenerator:
    def __init__(self, source: random.Random) -> None:
        self.source, self.pick = source, source.choice

    def sometimes(self, probability: float, choices: list, default: object) -> object:
        return self.pick(choices) if self.source.random() < probability else default

    def symbol(self) -> str:
        return self.sometimes(2 / 3, SYMBOLS, "HOT")

    def price(self, bad_price_rate: float = 0.06) -> float | None:
        valid_price = self.pick(
            [100.0, 100.0, 100.25, 100.5, 101.0, 99.0, 105.0, 120.0, 80.0]
        )
        return self.sometimes(bad_price_rate, BAD_PRICES, valid_price)

    def time(self, days: range = range(_DAYS), step: int = 10) -> datetime:
        day = _FIRST_DAY + timedelta(days=self.pick(days))
        return (
            day
            + self.pick(_BASE_TIME_OFFSETS)
            + timedelta(seconds=step * self.source.randint(-15, 15))
        )

    def ticks(self) -> list[tuple]:
        keys = {
            (self.symbol(), self.time() + self.pick(_JITTER_OFFSETS))
            for _ in range(3_000)
        }
        keys |= {("ONCE", self.time()), ("HOT", at("1969-12-31 23:59:59.9995"))}
        volumes = [None, 0, -5, 100, 4_000, 10_000, 2_000_000_000]
        notes = [None, "", " ", "buy", 'say "hi",\n', "\\N", "x" * 3_000]
        rows = [
            (*key, self.price(), self.pick(volumes), self.pick(notes))
            for key in sorted(keys)
        ]
        copied_rows = [
            (symbol, *row[1:])
            for symbol in ("TWIN", "twin")
            for row in rows
            if row[0] == "a"
        ]
        constant_price_rows = [
            ("FLAT", row[1], 0.1, 1, None) for row in rows if row[0] == "A"
        ]
        return self.shuffled(rows + copied_rows + constant_price_rows)

    def loads(self, ticks: list[tuple]) -> list[tuple]:
        keys = [row[:2] for row in ticks[:60]] + [
            (self.symbol(), self.time()) for _ in range(60)
        ]
        keys += [(None, self.time()), ("A", None), ("NEW", at("2024-06-01"))]
        sampled_keys = (self.pick(keys) for _ in range(300))
        rows = [
            (3 * n - 100, key[0], self.price(0.4), key[1])
            for n, key in enumerate(sampled_keys)
        ]
        return self.shuffled(rows + rows[::7])

    def feed_lines(self) -> list[tuple]:
        rows = []
        for line_no in self.shuffled(list(range(-200, 1_800))):
            event_time = self.time(range(8, 10))
            delay = timedelta(
                seconds=self.pick([0, 0, 0, 10, 30, -20, 130, 170, 180, 500])
            )
            price = self.sometimes(0.1, PRICE_TEXTS, self.price(0))
            text = format_feed_line(
                self.symbol(), price, event_time + self.pick(_JITTER_OFFSETS)
            )
            text = self.sometimes(
                0.08, [f"HOT,{price},{time}" for time in TIME_TEXTS], text
            )
            received_at = min(
                event_time + delay + self.pick(_JITTER_OFFSETS), at("2024-03-10 16:32")
            )
            rows.append(
                (line_no, received_at, self.sometimes(0.04, MALFORMED_LINES, text))
            )
        return rows

    def bar(self, days: range, null_rate: float) -> tuple:
        minute = self.time(days, step=60) + self.sometimes(
            0.05, _JITTER_OFFSETS, timedelta()
        )
        prices = (
            self.sometimes(0.03, BAD_PRICES[1:7], self.price(0)) for _ in range(4)
        )
        times = (
            minute + timedelta(seconds=self.pick([0, 0, 20, 59, 60, -1]))
            for _ in range(2)
        )
        values = (
            self.sometimes(null_rate, [None], value) for value in (*prices, *times)
        )
        return self.symbol(), minute, *values

    def stored_bars(self) -> list[tuple]:
        bars = [
            self.bar(days, 0.03)
            for days in (range(8, 10), range(_DAYS))
            for _ in range(700)
        ]
        constant_price_bars = [
            ("FLAT", bar[1], 0.1, 0.1, 0.1, 0.1, None, None) for bar in bars[::20]
        ]
        return list({bar[:2]: bar for bar in bars + constant_price_bars}.values())

    def partial_bars(self) -> list[tuple]:
        entries = (
            (self.source.randint(-2, 4), *self.bar(range(8, 10), 0))
            for _ in range(1_200)
        )
        rows = list({entry[:3]: entry for entry in entries}.values())
        return self.shuffled(rows + rows[::9])

    def csv_lines(self) -> list[tuple]:
        header = "symbol,batch_time,open,high,low,close,open_time,close_time"
        malformed_fields = [
            'a"b',
            '"a"b',
            '"1,5"',
            '""',
            " 1",
            "1,2",
            "2024-02-30 00:00:00.000+0000",
        ]
        rows = []
        for line_no in self.shuffled(list(range(600))):
            fields = (self.csv_field(value) for value in self.bar(range(8, 9), 0.05))
            text = ",".join(
                self.sometimes(0.02, malformed_fields, field) for field in fields
            )
            rows.append(
                (line_no, self.sometimes(0.08, [header, *MALFORMED_LINES], text))
            )
        return rows

    def day_bars(self) -> list[tuple]:
        keys = {
            (self.symbol(), _FIRST_DAY + timedelta(days=self.pick(range(30))))
            for _ in range(200)
        }
        return [(*key, *(self.price() for _ in range(4))) for key in sorted(keys)]

    def notices(self) -> list[tuple]:
        ratios = [2.0, 0.1, 1.0, 1.5, *BAD_PRICES[:7]]
        days = [None, *(self.time().date() for _ in range(12))]
        rows = [
            (n, self.symbol() or None, self.pick(days), self.pick(ratios))
            for n in range(300)
        ]
        return self.shuffled(rows + rows[::9])

    def csv_field(self, value: object) -> str:
        if isinstance(value, datetime):
            value = f"{value:%Y-%m-%d %H:%M:%S}.{value.microsecond // 1000:03d}+0000"
        text = "" if value is None else str(value)
        quoted = '"{}"'.format(text.replace('"', '""'))
        return quoted if {",", '"'} & set(text) else self.sometimes(0.1, [quoted], text)

    def shuffled(self, rows: list) -> list:
        self.source.shuffle(rows)
        return rows
