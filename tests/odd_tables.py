"""Small test tables of edge-case rows. All values, including the corrupt ones, are synthetic."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from logscope.schemas import REQUEST_LOG_FIELDS, WEB_LOG_FIELDS

WEB_LOG_ARROW_SCHEMA = pa.schema(
    [("log_id", pa.int64()), *((name, pa.string()) for name in WEB_LOG_FIELDS)]
)
UTC_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
FILES_ARROW_SCHEMA = pa.schema(
    {
        "file_id": "int64",
        "file_name": "string",
        "closed_at": UTC_TIMESTAMP_TYPE,
        "content": "string",
    }
)
CORRECTION_INT_FIELDS = dict.fromkeys(
    ["correction_id", "file_id", "line_number"], "int64"
)
SCHEMAS = {
    "web_logs": WEB_LOG_ARROW_SCHEMA,
    "new_web_logs": WEB_LOG_ARROW_SCHEMA,
    "request_logs": pa.schema([(name, pa.string()) for name in REQUEST_LOG_FIELDS]),
    "scored_requests": pa.schema(
        {
            "scorer": pa.string(),
            "log_id": pa.int64(),
            "status_code": pa.int32(),
            "score": "double",
        }
    ),
    "web_log_files": FILES_ARROW_SCHEMA,
    "request_log_files": FILES_ARROW_SCHEMA,
    "web_log_corrections": pa.schema(
        CORRECTION_INT_FIELDS | dict.fromkeys(WEB_LOG_FIELDS, "string")
    ),
}

EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "-",
        "2025-02-30T10:00:00",
        "2025-03-09T24:00:00",
        "2025-03-09T23:59:60",
    ),
    *(
        "2025-03-09 10:00:00",
        "2025-3-9T10:00:00",
        " 2025-03-09T10:00:00",
        "2025-03-09T10:00:00Z",
    ),
    *(
        "2025-03-09T10:00:00.5",
        "2025-03-09",
        "0000-01-01T00:00:00",
        "２０２５-03-09T10:00:00",
    ),
    *(
        "1969-12-31T23:59:59",
        "1970-01-01T00:00:00",
        "1582-10-10T12:00:00",
        "9999-12-30T23:59:59",
    ),
    *("2025-03-09T02:30:00", "2025-11-02T01:30:00", "2024-02-29T00:00:00"),
]
THIRD_PARTY_TIMESTAMPS = [
    f"{day}{time}{zone}"
    for day in (
        "2025-03-09",
        "\x0b1969-12-31",
        "1582-10-10",
        "2025-02-29",
        "0000-01-01",
    )
    for time in (
        "",
        " 02:30",
        "T23:59:59.9999999",
        " 00:00:01",
        "T24:00",
        "t10:00",
        "T10:00:60",
    )
    for zone in ("", "Z\t", "z", "-03:30", "+18:00", "+18:01", "+0900", "999", ".")
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "-",
        "+",
        "NaN",
        "5xx",
        "200.0",
        "1e2",
        "2 00",
        "--1",
        "٢٠٠",
        "\x01200",
    ),
    *(" 200 ", "\t404\x0b", "+500", "000087", "-1", "-0", "200\xa0"),
    *("2147483647", "-2147483648", "2147483648", "4294967295"),
]
EDGE_CASE_PATHS = [
    *(
        None,
        "",
        " ",
        "/HOME",
        "/home ",
        "/home/",
        "//catalog/7",
        "/catalogue",
        "17",
        "/1/2/x3/٣",
    ),
    *('/a,"b"', "/back\\slash", "/café", "/café", "/￮", "/😀", "/" + "x" * 4000),
]
PATHS = ["/home"] * 5 + [
    "/catalog",
    "/catalog/7",
    "/catalog/7/reviews",
    "/basket",
    "/pay",
] * 2
EDGE_CASE_SCORES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -1.0,
    -0.0,
    0.0,
    1.0,
    7.5,
    1e300,
]


def build_tables(seed: int = 7, size: int = 1200) -> dict[str, list[dict]]:
    """Generate rows for all tables, skewed on one path, user and timestamp, with an error burst."""
    rng = random.Random(seed)
    log_ids = rng.sample(range(-size, 50 * size), size + size // 4)
    logs = [{"log_id": log_id, **_make_request(rng)} for log_id in log_ids]
    existing_logs, new_logs = logs[:size], logs[size:]
    redelivered_logs = [
        {**row, "status_code": None} for row in existing_logs[:20]
    ] + existing_logs[20:40]
    incoming_batch = new_logs + redelivered_logs + new_logs[:30] + [new_logs[0]] * 100
    rng.shuffle(incoming_batch)
    request_logs = [_make_request(rng) for _ in range(size)]
    request_logs += (
        [request_logs[0]] * 50
        + [{}] * 3
        + [{"path": "/two\r\nlines\n", "method": "#\r"}]
    )
    request_logs.append({name: name for name in REQUEST_LOG_FIELDS})
    request_files = _files(rng, REQUEST_LOG_FIELDS)
    return {
        "web_logs": existing_logs,
        "new_web_logs": incoming_batch,
        "request_logs": request_logs,
        "scored_requests": _scores(rng, log_ids),
        "web_log_files": _files(rng, WEB_LOG_FIELDS),
        "request_log_files": request_files + request_files[::3],
        "web_log_corrections": _make_corrections(rng),
    }


def write(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as a directory of three Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            add_file(data_dir, name, tables.get(name, [])[part::3], schema)
    return str(data_dir)


def add_file(
    data_dir: Path, name: str, rows: list[dict], schema: pa.Schema | None = None
) -> None:
    """Append a Parquet part file to a table."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema or SCHEMAS[name]), path)


def _make_request(rng: random.Random) -> dict:
    def maybe_edge_case(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else value

    # The error burst spans midnight.
    midnight = datetime(2025, 3, 9)
    in_burst = rng.random() < 0.3
    offset_seconds = rng.choice(
        [7200, 1800 * rng.randrange(-90, 90), rng.randrange(-200_000, 200_000)]
    )
    timestamp = midnight + timedelta(
        seconds=rng.randrange(-900, 900) if in_burst else offset_seconds
    )
    is_error = rng.random() < (0.7 if in_burst else 0.1)
    response_time_ms = rng.choice(
        [0, 50, 51, 150, 151, 900, rng.randrange(2000 if is_error else 200)]
    )
    return {
        "timestamp": maybe_edge_case(timestamp.isoformat(), EDGE_CASE_TIMESTAMPS),
        "user_id": maybe_edge_case(
            rng.choice(["u1", f"u{rng.randrange(25)}"]), [None, "", "U1", "u1 "]
        ),
        "method": maybe_edge_case(
            rng.choice(["GET", "GET", "POST"]), [None, "", "get", "GET "]
        ),
        "path": maybe_edge_case(rng.choice(PATHS), EDGE_CASE_PATHS),
        "status_code": maybe_edge_case(
            str(rng.choice([400, 500] if is_error else [200, 399])), EDGE_CASE_NUMBERS
        ),
        "response_time_ms": maybe_edge_case(str(response_time_ms), EDGE_CASE_NUMBERS),
    }


def _make_corrections(rng: random.Random) -> list[dict]:
    requests = [_make_request(rng) for _ in range(600)]
    requests += [
        _make_request(rng) | {"timestamp": timestamp}
        for timestamp in THIRD_PARTY_TIMESTAMPS
    ]
    rows = [
        {
            **request,
            "correction_id": correction_id,
            "file_id": rng.choice([None, 0, 1, 2, 3, 10, 99]),
            "line_number": rng.choice([None, *range(40)]),
        }
        for correction_id, request in zip(
            rng.sample(range(len(requests)), len(requests)), requests
        )
    ]
    return rows + rows[::9]


def _scores(rng: random.Random, log_ids: list[int]) -> list[dict]:
    scorers = {
        "fine": rng.random,
        "percent": lambda: rng.randrange(101) / 100,
        "beside": lambda: math.nextafter(rng.randrange(101) / 100, rng.choice([-1, 2])),
        "Flat": lambda: 0.5,
        "flat": lambda: rng.choice(EDGE_CASE_SCORES),
        "": rng.random,
    }
    rows = [
        {
            "scorer": scorer,
            "log_id": rng.choice(
                [None, log_ids[0], rng.choice(log_ids), rng.choice(log_ids)]
            ),
            "status_code": rng.choice([None, 200, 399, 400, 500]),
            "score": sample_score(),
        }
        for scorer, sample_score in scorers.items()
        for _ in range(200)
    ]
    rows += [{"scorer": "no errors", "status_code": 200, "score": 0.0}] * 3
    rows += [{"scorer": "only errors", "status_code": 500, "score": 0.3}] * 3
    return [*rows, {"scorer": "no scores", "status_code": 500}]


def _files(rng: random.Random, fields: tuple[str, ...]) -> list[dict]:
    def format_csv_row(values, quoting=csv.QUOTE_MINIMAL):
        buffer = io.StringIO()
        line_ending = rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"])
        csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerow(values)
        return buffer.getvalue()

    def make_csv_body(header, num_rows):
        rows = [
            [_make_request(rng).get(name) for name in header] for _ in range(num_rows)
        ]
        rows += [rows[0], rows[1][:2], [*rows[2], "surplus"], header, [" "]]
        return "".join(
            format_csv_row(row, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
            for row in rows
        )

    headers = [
        fields,
        fields[::-1],
        ("extra", *fields),
        fields[1:],
        [n.upper() for n in fields],
    ]
    contents = [
        format_csv_row(header) + make_csv_body(header, 30) for header in headers
    ]
    contents += [None, "", "\r\n\n", ",".join(fields), make_csv_body(fields, 5)]
    contents.append(
        "\n\r\n"
        + format_csv_row(fields, csv.QUOTE_ALL)
        + make_csv_body(fields, 300).rstrip("\r\n")
    )
    contents.append(
        format_csv_row(fields)
        + format_csv_row(["2025-03-09T10:00:00", "x", "/home", "200", "5"])
    )
    # One file closes exactly at the previous day's deadline, and another just before it.
    deadline = datetime(2025, 3, 9, 1)
    close_times = [deadline - timedelta(microseconds=1), deadline]
    close_times += [deadline + timedelta(hours=7 * step) for step in range(-5, 5)]
    return [
        {
            "file_id": n,
            "file_name": f"node-{n}.csv",
            "closed_at": close_times[n],
            "content": content,
        }
        for n, content in enumerate(contents)
    ]
