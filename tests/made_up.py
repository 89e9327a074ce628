"""Builders for small input tables that cover edge cases. All texts, payloads and numbers are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from driftscope.sources.tables import SCHEMAS

START = datetime(2023, 3, 1, 22, 30, 5, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")
WORDS = [
    "alba",
    "brio",
    "café",
    "dune",
    "echo",
    "fjord",
    "gale",
    "häu",
    "iris",
    "жук",
    "ケモ",
    "x_9",
    "the",
    "of",
    "42",
]

_ARROW_TYPES = {
    "long": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def day(offset: float) -> datetime:
    return START + timedelta(seconds=round(offset * 86400))


def write_table(path: Path, name: str, rows: list[tuple]) -> str:
    """Write rows to a single Parquet file using the named input table's schema."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(","))
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )
    return str(path)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``folder``. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_vector_rows(
    days: list[float], vectors: np.ndarray, first_id: int = 0
) -> list[tuple]:
    return [
        (first_id + i, "wire", day(d), day(d), list(vector))
        for i, (d, vector) in enumerate(zip(days, vectors))
    ]


def make_score_row(
    feed: int,
    pair: int,
    wkcs: float | None,
    day_offset: float = 0,
    metric_value: float | None = 0.01,
) -> tuple:
    start = day(pair % 1000 * 0.7)
    return (
        feed,
        pair,
        start,
        start + timedelta(30),
        start + timedelta(15),
        metric_value,
        0.2,
        wkcs,
        metric_value,
        metric_value,
        day(day_offset),
    )


def make_record_row(
    offset: int,
    payload: dict | bytes | None,
    day_offset: float,
    topic: str = "news-stream",
    partition: int = 0,
) -> tuple:
    value = json.dumps(payload).encode() if isinstance(payload, dict) else payload
    return topic, partition, offset, day(day_offset), None, value


def payload(
    message_id: int, day_offset: float, text: str = "alba brio", per_second: int = 1
) -> dict:
    return {
        "id": message_id,
        "text": text,
        "date": str(day(day_offset).date()),
        "timestamp": int(day(day_offset).timestamp()) * per_second,
    }


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)
    articles, vectors, labels = _generate_corpus(rng)
    token_vectors = [(word, list(rng.normal(size=64))) for word in WORDS[:-2]]
    invalid_vectors = [
        ("short", [1.0] * 32),
        ("gap", [None] + [1.0] * 63),
        ("void", [NAN] * 64),
    ]
    return {
        "articles": articles,
        "article_vectors": vectors,
        "labeled_articles": labels,
        "news_messages": _generate_messages(rng),
        "score_log": _generate_scores(rng),
        "known_events": [
            *[
                (1, pair, day(pair * 0.7).date(), "noted")
                for pair in (3, 9, 9, 10, 21, 500)
            ],
            (2, 5, None, None),
            (2, None, date(2020, 1, 1), None),
            (3, 1, date(2030, 1, 1), "after every window"),
            (99, 1, date(2023, 3, 3), "a feed without scores"),
        ],
        "token_vectors": [
            *token_vectors,
            *invalid_vectors,
            ("up", [0.5] * 64),
            ("down", [-0.5] * 64),
        ],
        "polarity_lexicon": [
            *[
                ("alba", 0.9),
                ("alba", 0.9),
                ("alba", -0.3),
                ("alba", None),
                ("dune", -0.6),
                ("dune", NAN),
            ],
            *[
                ("жук", -0.2),
                ("echo", 0.0),
                ("iris", None),
                ("gale", INF),
                ("up", 0.05),
                ("down", -0.05),
            ],
        ],
        "stop_words": [("the",), ("of",), ("it's",)],
    }


def _generate_text(rng: np.random.Generator) -> str:
    words = rng.choice(WORDS, rng.integers(1, 14))
    return "".join(
        rng.choice([word, word.upper()]) + rng.choice([" ", ", ", "\n", " 🙂 ", " a "])
        for word in words
    )


def _generate_corpus(rng: np.random.Generator) -> tuple[list[tuple], ...]:
    sections = ["sport", "Sport", "local ", "économie", None]
    centroids = rng.normal(size=(len(sections), 64)) / 8
    boilerplate_vector = centroids[0] / 2

    def sample_vector(section: int) -> np.ndarray:
        vector = centroids[section] + rng.normal(size=64) * np.geomspace(0.2, 0.01, 64)
        vector[5] = boilerplate_vector[5]
        return vector

    # Regular windows come first, including a heavily duplicated article and rows on window boundaries. Next are
    # two identical windows, a sparse window, windows with one repeated vector, only zero vectors and three
    # distinct vectors, and an incomplete trailing window.
    periods = [
        ([0, 15, 30, 30, 45, *rng.uniform(0, 75, 150)], sample_vector),
        ([20] * 40, lambda _: boilerplate_vector),
        (rng.uniform(106, 119, 14), sample_vector),
        (rng.uniform(151, 164, 9), sample_vector),
        (rng.uniform(181, 194, 12), lambda _: boilerplate_vector),
        (rng.uniform(211, 224, 11), lambda _: np.zeros(64)),
        (rng.uniform(241, 254, 16), lambda section: centroids[section % 3]),
        ([*rng.uniform(270, 330, 70), 330, 330], sample_vector),
    ]
    articles, vectors, labels = [], [], []
    for index, (day_offset, vector_fn) in enumerate(
        (d, vector_fn) for days, vector_fn in periods for d in days
    ):
        article_id, section = 2**40 + index * 7919 % 1009, rng.choice(
            5, p=[0.4, 0.05, 0.25, 0.2, 0.1]
        )
        text = "Cookies notice" if day_offset == 20 else _generate_text(rng)
        date_str = day(day_offset).strftime(
            ["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d"][index % 3]
        )
        outlet = ["wire", "wire", "wire", "Wire", "post", None][index % 6]
        delay = 130 if index == 0 else rng.choice([0.1, 100], p=[0.8, 0.2])
        vectors.append(
            (
                article_id,
                outlet,
                day(day_offset),
                day(day_offset + delay),
                list(vector_fn(section)),
            )
        )
        if index % 37 != 5:
            articles.append(
                (
                    article_id,
                    outlet,
                    sections[section],
                    date_str,
                    None if index % 41 == 6 else text,
                )
            )
        labels += [
            (text, day(day_offset), int((section < 2) ^ (rng.random() < 0.15)))
            for _ in range(rng.integers(3))
        ]

    invalid_vectors = [
        None,
        [],
        [0.1] * 32,
        [0.1] * 65,
        *([value] + [0.1] * 63 for value in (None, NAN, INF, -INF)),
    ]
    vectors += [
        (i, "wire", day(-50 + 100 * i), day(0), vector)
        for i, vector in enumerate(invalid_vectors)
    ]
    vectors.append((-1, None, None, day(0), [0.1] * 64))
    dates = [
        None,
        "",
        "soon",
        "2023-02-30",
        "2023-04-20 24:00:00",
        "2023-04-20 23:59:60",
        " 2023-04-20",
        "2023-04-20\n",
    ]
    dates += [
        "0000-01-01",
        "2023-4-20",
        "2023-04-20 10:00",
        "2023-04-20T10:00:00Z",
        "２０２３-04-20",
    ]
    articles += [
        (100 + i, None, None, date_str, "alba alba") for i, date_str in enumerate(dates)
    ]
    texts = [
        "",
        " \t",
        "up down",
        "up",
        "short gap void",
        "x",
        '"quoted"\\ \n' + "🙂 dune " * 400,
        "café",
    ]
    articles += [
        (200 + i, "post", "sport", ["2023-04-16", "2023-05-16"][i % 2], text)
        for i, text in enumerate(texts)
    ]
    labels += [
        (None, day(3), 1),
        ("Cookies notice", None, 0),
        ("cookies notice", day(20), 1),
        ("Cookies notice", day(-1), 1),
    ]
    labels += [
        ("Cookies notice", day(20), 2),
        ("Cookies notice", day(44), 0),
        ("Cookies notice", day(45), 1),
    ]
    return articles, vectors, labels


def _generate_messages(rng: np.random.Generator) -> list[tuple]:
    records = []
    for topic, per_second, count in (
        ("news-stream", 1, 450),
        ("news-stream-live", 1000, 80),
        ("other", 1, 3),
    ):
        for index, day_offset in enumerate(np.sort(rng.uniform(0, 200, count)).round()):
            message = payload(
                index,
                day_offset - rng.choice([0.01, 50], p=[0.9, 0.1]),
                _generate_text(rng),
                per_second,
            )
            records.append(
                make_record_row(1000 + 3 * index, message, day_offset, topic, index % 2)
            )
    valid_payload = payload(1, 9)
    edge_cases = [
        None,
        b"",
        b"ping",
        b"null",
        b"[1, 2]",
        b"{}",
        b"\xff\xfe",
        b'{"id": 1, "text": "cut',
        b'{"id": 1} trailing',
    ]
    edge_cases += [
        b"{'id': 1}",
        b'[{"id": 1}]',
        b'{"id": 1}}',
        b'{"id": 1, "text": "\xff"}',
        b'"text"',
        b'{"id": 1},{"id": 2}',
    ]
    edge_cases += [
        valid_payload | {"id": value}
        for value in ("7", 1.0, True, None, 2**63, -(2**63), 2**70)
    ]
    edge_cases += [
        valid_payload | {"text": value}
        for value in (5, ["alba"], {"a": 1}, None, "", " 🙂\n" * 150)
    ]
    edge_cases += [
        valid_payload | {"date": value}
        for value in ("2023-02-30", "2023-3-1", "2023-03-01 ", 20230301, "0000-01-01")
    ]
    edge_cases += [
        valid_payload | {"timestamp": value}
        for value in (-1, 0, "1", 1.5, 1_680_000_000_000, 2**62)
    ]
    edge_cases.append({"meta": {"id": "relay"}, "ID": 3} | valid_payload)
    return records + [
        make_record_row(i, value, 10, topic)
        for topic in ("news-stream", "news-stream-live")
        for i, value in enumerate(edge_cases)
    ]


def _generate_scores(rng: np.random.Generator) -> list[tuple]:
    def make_random_row(feed: int, pair: int, day_offset: float) -> tuple:
        return make_score_row(
            feed,
            pair,
            rng.lognormal(-0.5, 0.9),
            day_offset,
            rng.choice([None, NAN, INF, *rng.random(9) / 9]),
        )

    rows = [
        make_random_row(1, pair, 12 * pair + rng.choice([0, 30], p=[0.8, 0.2]))
        for pair in range(1, 33)
        if pair % 7
    ]
    rows += [
        rows[2],
        rows[2],
        make_random_row(1, 4, 390),
        make_score_row(1, 5, NAN, 391),
        make_score_row(1, 6, None, 392),
    ]
    rows += [
        make_score_row(2, pair, wkcs) for pair, wkcs in enumerate([1, 1, 1, 1, 5, 5], 1)
    ]
    rows += [make_score_row(3, pair, 0.1, pair) for pair in range(1, 9)]
    rows += [
        make_score_row(4, 1, INF),
        make_score_row(4, 2, None),
        make_score_row(5, 1, 0.00005),
    ]
    sparse_pairs = [
        1,
        2,
        16383,
        16384,
        16385,
        40_000,
        90_000,
        200_000,
        200_001,
        2**33,
        2**34,
        2**62,
    ]
    return rows + [
        make_random_row(6, pair, day_offset)
        for day_offset, pair in enumerate(sparse_pairs)
    ]
