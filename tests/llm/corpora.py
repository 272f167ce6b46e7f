"""Small test corpora. All text is synthetic, generated from made-up syllables."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SYLLABLES = "ba ke di mo lu ran sel tor vin zu pha gre wé ño ül cy ost jam".split()
# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    "row",
    "doc",
    "variant",
    "data",
    "count",
    "size",
    "group",
    "fingerprint",
    "_salt",
    "odd.name",
)


def generate_text(seed, n_words):
    """Generate random words. Different seeds are unlikely to share a long word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark, rows):
    """Create a multi-partition DataFrame from `(doc_id, text)` pairs."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(docs):
    return docs.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def assert_clashing_columns_preserved(rows):
    assert rows and all(row[name] == name for row in rows for name in CLASHING_NAMES)


def edge_case_rows():
    """Return rows covering nulls, blanks, a very long text, duplicate rows, duplicate ids and min/max int64 ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "Ünï\x00code   中文 😀 <|endoftext|>"),
        (9005, generate_text("long", 60_000)),
        (9006, generate_text("twice", 40)),
        (9006, generate_text("twice", 40)),
        (9007, generate_text("one of two", 40)),
        (9007, generate_text("other of two", 40)),
        (None, generate_text("no id", 40)),
        (None, generate_text("no id either", 40)),
        (None, None),
        (-(2**63), generate_text("lowest id", 40)),
        (2**63 - 1, generate_text("highest id", 40)),
    ]
