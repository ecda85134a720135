"""Small edge-case tables with many ties, nulls, duplicates, hot keys and special characters.

All values, including the malformed CSV fields, are synthetic test data.
"""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from reelstats.sources import tables as known
from tests.support import make_arrow_table

TABLES = {
    table.name: table
    for table in (
        known.MOVIES,
        known.MOVIE_FILES,
        known.MOVIE_LINES,
        known.MOVIE_UPDATES,
        known.WEB_REQUESTS,
        known.GENRE_SPELLINGS,
        known.STOP_WORDS,
    )
}

IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
NON_BMP_HAN = chr(0x20078)
# Clocks in New York skip the hour from 02:00 on this day, a Sunday.
DST_START_DAY = datetime(2025, 3, 9)

_TITLES = [
    None,
    "",
    " ",
    "NA",
    "0417",
    "Echo",
    " echo ",
    "ECHO",
    'say "hi", ok',
    "back\\",
    "#1",
    '\\"',
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    "\N{CLAPPER BOARD}",
    "a\0b,",
    chr(0xFFFF),
    '"',
    "\t",
]
_SCORES = [None, float("nan"), -1.0, 0.0, 6.1, 8.0, 8.245, 9.5, 10.0, 12.5]
_GENRES = [
    "剧情",
    "剧情",
    "喜剧",
    "Drama",
    " drama",
    f"喜剧{IDEOGRAPHIC_SPACE}",
    "未知",
    "",
    "NA",
    "a.b",
]
_WORDS = [
    "the",
    "The",
    "sea",
    "SEA,",
    "storm",
    "storm.",
    "e\N{COMBINING ACUTE ACCENT}t",
    "42",
    "it's",
    "海风",
    "海风吹",
    f"山{NON_BMP_HAN}海",
    "的",
    '"',
    "\\",
    "no\N{ZERO WIDTH SPACE}gap",
]
_SEPARATORS = [
    " ",
    " ",
    " ",
    "\n",
    "\r\n",
    "\r",
    "\t",
    "\x1f",
    "\x85",
    "\xa0",
    IDEOGRAPHIC_SPACE,
    "。",
    "\n\n",
]
_BAD_NUMBERS = [
    "NA",
    "NaN",
    "null",
    "1994年",
    "199?",
    "1994.5",
    "1,234",
    " 7 ",
    "-",
    "8d",
    " ",
]


def _make_delimited_list(rng, values):
    return (
        None
        if rng.random() < 0.1
        else "/".join(rng.choices(values, k=rng.randint(1, 3)))
    )


def _make_summary(rng):
    if rng.random() < 0.2:
        return rng.choice(
            [None, "", f" \n{IDEOGRAPHIC_SPACE}", "N/A", "ends with return\r"]
        )
    words = rng.choices(_WORDS, k=rng.randint(1, 9)) + [f"w{rng.randrange(40)}"]
    return "".join(word + rng.choice(_SEPARATORS) for word in words)


def make_movie(rng):
    """Generate a random movie row; about a third of the rows use the hot key ``movie_id`` 7."""
    large_id = 2**40 + rng.randrange(9)
    return {
        "movie_id": rng.choice([7, 7, None, large_id, *rng.sample(range(-5, 90), 2)]),
        "title": rng.choice(_TITLES),
        "original_title": rng.choice(
            [None, None, f"First {rng.randrange(30)}", "Echo"]
        ),
        "year": rng.choice(
            [None, None, -5, 0, 1888, 1988, 1989, 1990, 1991, 1993, 2100, 2999]
        ),
        "rating_score": rng.choice(_SCORES),
        "rating_count": rng.choice(
            [None, -1, 0, 1, 100, 101, 5000, 5001, 10000, 10001, 2**33]
        ),
        "genres": _make_delimited_list(rng, _GENRES),
        "countries": _make_delimited_list(rng, ["North", "South", " South", ""]),
        "directors": _make_delimited_list(
            rng, ["Studio", "Studio", "", *(f"D{n}" for n in range(9))]
        ),
        "runtime_minutes": rng.choice([None, 0, 90, 95, 5400]),
        "summary": _make_summary(rng),
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 8)
    rng.shuffle(rows)
    return rows


def make_csv_record(rng, columns, quote_all=False):
    """Generate a CSV record, occasionally with a malformed number or the wrong field count."""
    row, fields = make_movie(rng), []
    for column in columns:
        text = "" if row[column] is None else str(row[column])
        if isinstance(row[column], int | float) and rng.random() < 0.1:
            text = rng.choice([*_BAD_NUMBERS, f"{text}.0", f"+{text}", "9" * 7])
        fields.append(text)
    if rng.random() < 0.1:
        fields = (fields + ["surplus", "x,y"])[: rng.randint(2, len(fields) + 2)]
    return ",".join(
        (
            '"' + text.replace('"', '""') + '"'
            if quote_all or set(text) & set(',"\r\n')
            else text
        )
        for text in fields
    )


def csv_text(rng, record_count):
    """Generate the contents of a CSV file in a random dialect."""
    columns = known.MOVIES.schema.names
    quote_all = rng.random() < 0.3
    header = ",".join(f'"{column}"' if quote_all else column for column in columns)
    lines = [rng.choice(["", "\N{BYTE ORDER MARK}"]) + header]
    for _ in range(record_count):
        lines += [""] * (rng.random() < 0.05) + [
            make_csv_record(rng, columns, quote_all)
        ]
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choice(["", line_ending])


def _make_files(rng):
    texts = [csv_text(rng, count) for count in (0, 0, 1, 3, 20, 20, 30, 40, 150)]
    shared_metadata = {"file_name": "same.csv", "delivered_at": DST_START_DAY}
    return [
        {"file_id": index * 3 - 4, "csv_text": text, **shared_metadata}
        for index, text in enumerate([*texts, texts[4]])
    ]


def _make_lines(rng):
    header = ",".join(known.MAIN_COLUMNS)
    records = [make_csv_record(rng, known.MAIN_COLUMNS) for _ in range(80)]
    lines = [
        header,
        *_add_duplicates(rng, [*records, header, f"{header},", "", "  ", "\t", '""']),
    ]
    return [
        {"line_id": index, "file_name": f"{index // 60}.csv", "line_text": line}
        for index, line in enumerate(lines)
    ]


def _make_updates(rng):
    rows = []
    for update_id in rng.sample(range(1000), 400):
        days = rng.choice([0, 1, 2, 8, 22, 23])
        updated_at = DST_START_DAY + timedelta(days=days, hours=rng.randrange(5))
        row = {
            name: value
            for name, value in make_movie(rng).items()
            if name in known.MAIN_COLUMNS
        }
        row.update(
            update_id=update_id,
            updated_at=updated_at,
            received_at=updated_at + timedelta(days=rng.choice([0, 0, 0, 1, 21])),
            removed=rng.random() < 0.15,
            movie_id=(
                500 + rng.randrange(20) if row["movie_id"] is None else row["movie_id"]
            ),
        )
        rows.append(row)
    return _add_duplicates(rng, rows)


def _make_requests(rng):
    rows = []
    for request_id in rng.sample(range(2000), 600):
        requested_at = DST_START_DAY + timedelta(
            days=rng.choice([0, 0, 1, 6, 7, 20]),
            minutes=15 * rng.randrange(-8, 24),
            microseconds=rng.choice([0, 0, 1]),
        )
        rows.append(
            {
                "request_id": request_id,
                "requested_at": requested_at,
                "received_at": requested_at + timedelta(days=rng.choice([0, 0, 30])),
                "client_id": rng.choice([None, 1, 1, *rng.sample(range(2, 12), 3)]),
                "url_path": rng.choice(
                    [*["/api/count"] * 9, "/API/COUNT", "/api/count/", None]
                ),
                "http_status": rng.choice([200, 500, None]),
            }
        )
    return _add_duplicates(rng, rows)


def tables(seed=1):
    """Generate all tables as lists of row dictionaries, keyed by table name."""
    rng = random.Random(seed)
    spellings = {"剧情": "剧情", "drama": "剧情", "喜剧": "喜剧"}
    return {
        "movies": _add_duplicates(rng, [{}, *(make_movie(rng) for _ in range(400))]),
        "movie_files": _make_files(rng),
        "movie_lines": _make_lines(rng),
        "movie_updates": _make_updates(rng),
        "web_requests": _make_requests(rng),
        "genre_spellings": [
            {"spelling": key, "genre": genre} for key, genre in spellings.items()
        ],
        "stop_words": [{"word": word} for word in ("THE", "the", "的", "it")],
    }


def write_tables(rows_by_table, folder, n_files=3):
    """Write each table as a folder of ``n_files`` Parquet files and return the data folder."""
    for name, rows in rows_by_table.items():
        (folder / f"{name}.parquet").mkdir()
        for part in range(n_files):
            path = folder / f"{name}.parquet" / f"{part}.parquet"
            pq.write_table(make_arrow_table(rows[part::n_files], TABLES[name]), path)
    return str(folder)
