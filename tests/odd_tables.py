"""Small edge-case tables that form a complete test data directory.

All messages, addresses and corrupted texts are synthetic.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from textscreen.sources.tables import SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}
NAN, INFINITY = float("nan"), float("inf")
START = datetime(2025, 3, 3, 22, 50, tzinfo=UTC)

TEXTS = [
    None,
    "",
    "   ",
    "\xa0\u3000",
    "\u200b",
    "q",
    "quit",
    "NULL",
    "#N/A N/A",
    "?!... --",
    "abcdef",
    "ab\x07cde",
    "\U0001f600" * 5,
    "\x00 win a prize now",
    "w\x01in the pri\x7fze",
    "  win a prize now \n",
    "win a prize now",
    "WIN A PRIZE NOW",
    "\x1c\x85lunch at noon\u2028",
    "lunch at noon",
    'a,b "quoted" \\ lunch\\',
    'nul \x00 in "quotes", too',
    "first line\r\nsecond line\rthird\nwin",
    "Caf\xe9 payment",
    "Cafe\u0301 payment",
    "\u041f\u0420\u0418\u0417 win\u5c9a\u821f x\xb2 \uff37in snake_case",
    "https://pay.example.com/win?prize=1",
    "x" * 101 + " pay",
    "lunch " * 254 + "prize " * 300,
    "zzz " * 253 + "prize prize",
    "noon " * 102 + "win prize " * 200,
]
LOGITS = [
    None,
    [],
    [1.0],
    [1.0, 2.0, 3.0],
    [None, 1.0],
    [NAN, 1.0],
    [0.0, INFINITY],
    [-INFINITY, 0.0],
    [0.0, 0.0],
    [0.0, -0.0],
    [0.0, 0.0001],
    [1000.0, -1000.0],
    [-1000.0, 1000.0],
    *([legit / 2, scam / 4] for legit in range(-3, 3) for scam in range(-4, 5, 2)),
]
CSV_FILES = [
    None,
    "",
    "text,label,category",
    "text,label,category\n\n\n",
    'text,label,category\nplain,1,sms\n"two\r\nlines, ""quoted""",0.0,email\n  padded ,1.5,\n',
    "text,label,category\nNULL,0.9,url\nnan,-0.5\nback\\slash\\,1e0,sms\n#comment,1,sms",
    'text,label,category\nextra,1,sms,\n"a,b",1,sms,,x\n"a,b,c,d",1\n,1,sms\n"",1,sms\nonly\n',
    "text,label,category\ntwo,2,sms\nword,spam,sms\nsuffix,1d,sms\nnone,,sms\nminus,-1,sms\n",
    "text,label,category\nnot a number,NaN,sms\nsame,1,sms\nsame,1,sms\nhuge,1e30,sms\n",
]
WORD_WEIGHTS = [
    ("[BIAS]", 0.25, 0.0),
    ("win", -0.5, 1.0),
    ("prize", -0.25, 0.75),
    ("lunch", 1.0, -0.5),
    ("noon", 0.125, 0.0),
    ("payment", 0.0, 0.25),
    ("caf\xe9", 0.5, 0.0),
    ("\u043f\u0440\u0438\u0437", 0.0, 2.0),
]
TOKENS = [
    *(
        "win",
        "[SEP]",
        "pay",
        "##ment",
        "[UNK]",
        "cafe",
        "[PAD]",
        "pri",
        "##ze",
        "[CLS]",
        "\u5c9a",
    ),
    *".,:/?!",
    *"abcdehlnoptuwx",
    *(f"##{letter}" for letter in "abcdehlnoptuwx"),
]

rng = random.Random(7)


def _make_text_rows():
    """Return three copies of each text, shuffled, with non-contiguous IDs that grow past 32 bits."""
    texts = rng.sample(TEXTS * 3, 3 * len(TEXTS))
    return [(i**5 - 3, text) for i, text in enumerate(texts)]


def _random_vector():
    return [rng.randint(-64, 64) / 64 for _ in range(16)]


def _make_message(message_id, text):
    received_at = START + timedelta(minutes=rng.randrange(4000))
    sent_at = rng.choice(
        [None, received_at, received_at - timedelta(days=2, microseconds=1)]
    )
    sender_id = rng.choice([None, 1, 1, 2])
    channel = rng.choice([None, "SMS", "email", "email"])
    return message_id, sender_id, channel, sent_at, received_at, text


def _generate_log_rows():
    epochs_by_run = {1: (1, 2, 3, 4), 2: (1, 3, 4), 3: (2,), 2**40: (1, 2, 3)}
    for run_id, epochs in epochs_by_run.items():
        for epoch in epochs:
            for i in rng.sample(range(100), 60):
                label = 1 if run_id == 3 else rng.choice([0, 0, 0, 1, 1, 1, None, 2])
                logits = (
                    [NAN, NAN] if (run_id, epoch) == (2**40, 2) else rng.choice(LOGITS)
                )
                yield run_id, epoch, i**5 - 3, label, logits, START + timedelta(hours=i)


def _with_duplicates(rows):
    rows = list(rows)
    return rows + rng.choices(rows, k=len(rows) // 2)


MODEL_TABLES = {
    "saved_model": WORD_WEIGHTS,
    "epoch_checkpoints": [
        (epoch, token, legit, scam - epoch / 8)
        for epoch in (1, 2, 3, 4)
        for token, legit, scam in WORD_WEIGHTS[: 9 - epoch]
    ],
    "token_vocab": [
        (2**33 - 7 * i, token, _random_vector()) for i, token in enumerate(TOKENS)
    ],
    "head_layers": [
        (layer, unit, _random_vector(), rng.randint(-8, 8) / 16)
        for layer, num_units in ((2, 2), (1, 16))
        for unit in reversed(range(num_units))
    ],
}
TABLES = {
    **MODEL_TABLES,
    "raw_sms": [
        (*row, rng.choice(["ham", "spam", "Spam", "1", None]))
        for row in _make_text_rows()
    ],
    "raw_emails": [
        (*row, rng.choice([0, 1, 1, -1, None])) for row in _make_text_rows()
    ],
    "raw_urls": [
        (*row, rng.choice(["legitimate", "phishing", "", None]))
        for row in _make_text_rows()
    ],
    "curated_examples": [
        (1, "lunch at noon", 1, "sms"),
        (2, " a curated prize ", 1, "email"),
    ],
    "corpus": [
        (
            *row,
            rng.choice([0, 0, 0, 1, 1, 1, 2, None]),
            rng.choice(["sms", "sms", "email", "email", "url", "SMS", "", None]),
        )
        for row in _make_text_rows()
    ],
    "corpus_files": [(2**35 + i, content) for i, content in enumerate(CSV_FILES)],
    "inbox": _with_duplicates(_make_message(*row) for row in _make_text_rows()),
    "eval_logits": _with_duplicates(_generate_log_rows()),
}


def write_rows(path: Path, table_name: str, rows) -> str:
    """Write tuples to a single Parquet file using the named table's schema."""
    fields = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[sql_type]) for name, sql_type in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_data_dir(data_dir: Path, tables: dict) -> str:
    """Write every table to a data directory; those missing from `tables` are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)
