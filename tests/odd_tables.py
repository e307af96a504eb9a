"""Small input tables covering dirty data and edge cases. All values are synthetic."""

import random

from tests import plain_lstm
from tests.support import INF, NAN, day, timestamp_at_minute

SHARED_MODEL = plain_lstm.random_model(2, seed=1)
OWN_MODELS = {1: plain_lstm.random_model(1, 2), 2: plain_lstm.random_model(3, 3)}
OWN_MODELS[9] = plain_lstm.random_model(1, 4)

BAD_PRICES = [
    "N/A",
    "$3.10",
    "3,10",
    "inf",
    "1e999",
    "1.5d",
    "0x1p3",
    "\t4",
    "4\n",
    "٣",
    "1 2",
]
MISSING_PRICES = [None, "", "  ", "NaN", " nan"]
BAD_DATES = [
    "2020-02-30",
    "2020-01",
    "20200102",
    "2020-01-02 00:00",
    "0000-01-01",
    "date",
]


def build_tables():
    return {
        "price_rows": price_rows(),
        "price_files": price_files(),
        "price_bars": price_bars(),
        "bar_updates": bar_updates(),
        "open_quotes": open_quotes(),
        "index_ticks": index_ticks(),
        "model_windows": model_windows(),
        "shared_weights": plain_lstm.to_rows(SHARED_MODEL),
        "series_weights": series_weights(),
    }


def _generate_bars(seed):
    """Generate bars on a coarse price grid so tied opens, tied distances and flat days are common."""
    rng, bars = random.Random(seed), []
    for symbol, n_days, bars_per_day in [
        ("HOT", 130, 3),
        ("A", 70, 1),
        ("a ", 12, 1),
        ("", 2, 1),
    ]:
        for i in range(n_days):
            for _ in range(bars_per_day):
                prices = [(i + rng.randint(-9, 9)) / 10 for _ in range(4)]
                bars.append((symbol, day(7 * i), *prices))
    bars += [("FLAT", day(i), 5.0, 5.0, 5.0, 5.0) for i in range(20)]
    bars += [
        ("ONE", day(3), 1.0, 2.0, 0.0, -1.0),
        (None, day(1000), 1.0, 1.0, 1.0, 1.0),
    ]
    return bars + bars[:25]


def price_rows():
    rows = [
        (str(date), *map(str, prices), symbol)
        for symbol, date, *prices in _generate_bars(1)
    ]
    rows += [(" 2020-1-8 ", " +1.5", "2e0 ", ".5", "3.", "A")]
    rows += [("0001-1-1", "1", "1", "1", "1", "B")]
    rows += [
        (str(day(14)), text, "2", "1", text, "A")
        for text in BAD_PRICES + MISSING_PRICES
    ]
    rows += [(text, "1", "2", "0", "1", "HOT") for text in [*BAD_DATES, "", None]]
    rows += [
        (str(day(2000)), None, "2", "x", "1", symbol) for symbol in ("A", "A", None)
    ]
    rows += [
        (str(day(2001)), None, "2", "1", "1", "A"),
        (str(day(2001)), "1", "", "", "", None),
    ]
    return rows + [
        (str(day(2002)), "1", "2", "", "", "B"),
        (str(day(2002)), "", "", "1", "2", "B"),
    ]


def price_files():
    header = "date,open,high,low,close"
    file_specs = [
        (
            "a",
            f"{header},symbol\n2020-01-01,1,2,0,1,A\n2020-01-01,1,2,0,1,A\n2031-1-1,1,1,1,1, b",
        ),
        (
            "b",
            f"\ufeff \r\n\r\n{header}\r\n2020-01-08,3,4,2,3\r\n  \r\n2020-01-08,3\r\n,,,,\r\n",
        ),
        ("c", '"note","close","date","low","high","open","symbol","symbol"\n'),
        (
            "c",
            'note,close,date,low,high,open,symbol\n"x, ""y""","9","2020-1-1",7,"",8,"Q,""",z\n',
        ),
        (
            "d",
            f'{header}\n2020-13-01,1,2,0,1\n{header}\n2020-01-15,"3,10",N/A,NaN,1,surplus',
        ),
        ("e", f"{header}\n2020-02-30,1,2,0,1\n{day(2000)},4,,3,\n"),
        ("f", f"{header},close\n2020-01-01,1,2,0,1,1\n"),
        ("g", "Date, open,high,low\n2020-01-01,1,2,0\n"),
        ("h", ""),
        ("i", "\ufeff\n \n"),
        ("a", f"{header},symbol,symbol\n2020-01-01,5,6,4,5,A,B\n2032-1-1,1,1,1,1\n"),
        ("b", "date,open\n2020-01-08,1\n"),
        ("j", f'{header},note\n2033-1-1,1,2,0,1,"' + 'long, ""quoted"" ' * 5000 + '"'),
    ]
    files = [
        (i, name, timestamp_at_minute(i), content)
        for i, (name, content) in enumerate(file_specs)
    ]
    return files + [(99, "e", timestamp_at_minute(0), f"{header}\n2034-1-1,1,1,1,1")]


def price_bars():
    invalid_bars = [
        ("A", None, 1.0, 1.0, 1.0, 1.0),
        ("A", day(7), NAN, INF, None, 9.0),
        ("A", day(8), 1.0, 1.0, -INF, 1.0),
        ("GAP", day(8), None, None, None, None),
    ]
    bars = _generate_bars(2) + invalid_bars
    random.Random(3).shuffle(bars)
    return [(i - 5, *bar) for i, bar in enumerate(bars)]


def bar_updates():
    rng, updates = random.Random(4), []
    for update_id in rng.sample(range(150), 150):
        update_day = rng.randint(900, 905)
        symbol = rng.choice(["HOT", "HOT", "A", "NEW", "ONE", None])
        date = rng.choice(
            [
                *map(
                    day,
                    [update_day, update_day - 2, update_day - 3, rng.randint(0, 70)],
                ),
                None,
            ]
        )
        prices = [rng.choice([NAN, None, *range(-4, 40)]) for _ in range(4)]
        bar_id = rng.choice([rng.randint(0, 30), rng.randint(1000, 1040)])
        updates.append(
            (
                update_id,
                bar_id,
                timestamp_at_minute(update_day * 1440),
                rng.random() < 0.2,
                symbol,
                date,
                *prices,
            )
        )
    # Deleting these bars leaves the symbol with too few days to forecast.
    for bar_id, *bar in [bar for bar in price_bars() if bar[1] == "a "][:4]:
        updates.append(
            (1000 + bar_id, bar_id, timestamp_at_minute(910 * 1440), True, *bar)
        )
    return updates + updates[:30]


def open_quotes():
    opens = [0.0, 2.05, 5.0, -70.0, 1e6, NAN, None]
    quotes = [
        (symbol, price)
        for symbol in ("HOT", "FLAT", "ONE", "NEW", None)
        for price in opens
    ]
    return [
        (i, symbol, timestamp_at_minute(i), price)
        for i, (symbol, price) in enumerate(quotes)
    ]


def index_ticks():
    rng = random.Random(5)
    timestamps = [
        timestamp_at_minute(600 * rng.randint(0, 150)) for _ in range(100)
    ] + [timestamp_at_minute(30_000)] * 50
    ticks = [(ts, rng.randint(0, 50) / 4) for ts in timestamps]
    ticks += [
        (None, 1.0),
        (timestamp_at_minute(5), None),
        (timestamp_at_minute(5), NAN),
        (timestamp_at_minute(200_000), INF),
    ]
    rng.shuffle(ticks)
    return [(tick_id, *tick) for tick_id, tick in enumerate(ticks)]


def model_windows():
    rng, windows = random.Random(6), []
    for series_id, n_train, n_test in [
        (1, 140, 12),
        (2, 9, 3),
        (3, 4, 0),
        (4, 0, 2),
        (5, 2, 1),
    ]:
        values = [rng.randint(0, 4) / 4 for _ in range(n_train + n_test + 10)]
        for start in range(n_train + n_test):
            split = "train" if start < n_train else "test"
            *x, y = values[start : start + 11]
            windows.append((series_id, split, start, x, y))
    for split in ("train", "test"):
        invalid_inputs = [
            None,
            [],
            [0.5] * 9,
            [0.5] * 11,
            [0.5] * 9 + [None],
            [NAN] + [0.5] * 9,
        ]
        windows += [
            (series_id, split, 3, x, 0.5)
            for x in invalid_inputs
            for series_id in (2, 6)
        ]
        windows += [(2, split, 4, [0.25] * 10, y) for y in (None, NAN, INF)]
    windows += windows[:3]
    rng.shuffle(windows)
    return [(window_id, *window) for window_id, window in enumerate(windows)]


def series_weights():
    rows = [
        row
        for key, model in OWN_MODELS.items()
        for row in plain_lstm.to_rows(model, key)
    ]
    rows += plain_lstm.to_rows(SHARED_MODEL, 3)[1:]
    rows += plain_lstm.to_rows(SHARED_MODEL, 4)[1:] + [(4, "w_f", 2, 0, 0.1)]
    rows += plain_lstm.to_rows(SHARED_MODEL, 5)[1:] + [(5, "w_f", 0, 0, NAN)]
    invalid_keys = [
        ("W_F", 0, 0),
        ("", 0, 0),
        ("b_f", -1, 0),
        ("b_y", 0, 1),
        ("w_o", 2**31 - 1, 0),
    ]
    return (
        rows
        + [(7, "b_y", 0, 0, 0.1)]
        + [(8, *weight_key, INF) for weight_key in invalid_keys]
    )


def labelled_windows(split, series_id=None):
    """Return ``(x, y)`` for each valid, labelled window in chronological order."""
    sorted_windows = sorted(valid_windows(), key=lambda row: (row[3], row[0]))
    rows = [
        row for row in sorted_windows if row[2] == split and series_id in (None, row[1])
    ]
    return [(x, y) for *_, x, y in rows if is_number(y)]


def valid_windows():
    full_length_windows = [
        row for row in model_windows() if row[4] and len(row[4]) == 10
    ]
    return [row for row in full_length_windows if all(map(is_number, row[4]))]


def is_number(value):
    return value is not None and abs(value) < INF
