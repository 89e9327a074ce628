"""Small tables of edge-case rows. All texts, addresses and numbers here are synthetic test data."""

import math
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ID, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": _ID, "text": _TEXT, "lang": _TEXT, "source": _TEXT, "n_chars": _ID}
    ),
    "benchmark": pa.schema({"item_id": _ID, "text": _TEXT}),
    "pages": pa.schema({"page_id": _ID, "url": _TEXT, "html": _TEXT}),
    "conversations": pa.schema(
        {"conv_id": _ID, "turn": _ID, "role": _TEXT, "text": _TEXT}
    ),
    "embeddings": pa.schema({"vec_id": _ID, "embedding": pa.list_(pa.float32())}),
}
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "key",
    "listed",
    "row",
    "node",
    "count",
    "score",
    "rank",
    "tokens",
    "pii",
    "n_tokens",
    "payload",
    "part",
)
SYLLABLES = {
    "north": ["ka", "ku", "tik", "vak", "ssa", "ky", "rak", "tuu", "kää"],
    "south": ["lo", "mo", "bel", "don", "eño", "le", "mió", "bo", "nel"],
    "east": ["zhi", "xi", "qi", "fj", "ghi", "wi", "chi", "pi", "jiw"],
}


def generate_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    item = generate_text(rng, 90)
    base = generate_text(rng, 300)
    texts = [
        *(
            None,
            None,
            "",
            " \n\t ",
            "!!!",
            "12 345",
            "É",
            "\0a\0",
            "🙂 naïve 🙂 İß",
            "<|endoftext|> it's  a\n\n b",
        ),
        *(
            base,
            base,
            base.upper(),
            apply_random_edits(rng, base, 2),
            apply_random_edits(rng, base, 60),
        ),
        *(
            item,
            f"{generate_text(rng, 20)} {item[40:200].upper()}, {generate_text(rng, 9)} {item[300:]}",
        ),
        "say: Two, words! two words",
        "🙂 mail a.b@example.org or +1 (555) 010-9999,\nhost 192.0.2.1 not 192.0.2.256; card 4111 1111 1111 1111 "
        + generate_text(rng, 80),
        *(generate_text(rng, 120_000), "x" * 100_000, "7" * 20_000, "ka " * 3000),
    ]
    labelled = [(text, None) for text in texts] + [
        (generate_text(rng, 60, lang), lang) for lang in list(SYLLABLES) * 20
    ]
    documents = [
        (doc_id, text, lang, "web", text and len(text) or None)
        for doc_id, (text, lang) in enumerate(labelled)
    ]
    documents += [
        documents[10],
        documents[-1],
        (None, base, "north", None, 1),
        (30, generate_text(rng, 40), "north", None, 2),
    ]

    html = f"<p>{generate_text(rng, 400, 'south')}</p>"
    fake_warc_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    bodies = [
        html,
        html,
        None,
        "",
        "é" * 500,
        "é" * 500,
        "e" * 999,
        "e" * 999,
        fake_warc_header,
        "z" * 3_000_000,
        html,
    ]
    pages = [
        (page_id, f"http://example.org/{page_id}", body)
        for page_id, body in enumerate(bodies)
    ]
    pages += [
        pages[0],
        pages[-1],
        (None, None, html),
        (None, "", "y" * 1000),
        (3, "http://example.org/é \r\nX: 1", "<b>"),
    ]

    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "<|end|><|start|>assistant<|message|>🙂"),
    ]
    turns += [(1, 2, "assistant", None)]
    turns += [
        (1, 5, "assistant", r"<\/s> </s> [\\INST] 🙂 $1 \ <"),
        (1, None, None, "last"),
        (2, 0, "system", ""),
    ]
    turns += [(3, 0, "assistant", "same")] * 2 + [
        (None, 1, "a\n<|message|>", "x"),
        (None, 0, "assistant", "y" * 50_000),
    ]
    turns += [
        (4, turn, ("user", "assistant")[turn % 2], generate_text(rng, 9))
        for turn in range(1200)
    ]

    vectors = [
        (vec_id, [rng.gauss(0, 0.3) for _ in range(10)]) for vec_id in range(160)
    ]
    vectors += [(200 + i, vectors[0][1]) for i in range(8)] + [
        (250, [0.0] * 10),
        (300, None),
        (None, [1.0] * 10),
    ]
    vectors += [
        (350 + i, [invalid_value] + [1.0] * 9)
        for i, invalid_value in enumerate([None, math.nan, math.inf])
    ]
    return {
        "documents": documents,
        "benchmark": [
            (9, item),
            (10, item[:250]),
            (9, item),
            (2, "two WORDS"),
            (3, None),
            (4, "..."),
            (None, "naïve"),
        ],
        "pages": pages,
        "conversations": turns,
        "embeddings": vectors,
    }


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to Parquet with :data:`CONFLICTING_COLUMNS` appended, and return the directory path."""
    for name, rows in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
        )
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.array(["mine"] * len(rows), _TEXT))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def to_multiset(rows: list[dict], *columns: str) -> Counter:
    """Convert rows to a multiset over the given columns, or over all columns if none are given."""
    return Counter(tuple((name, row[name]) for name in columns or row) for row in rows)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
