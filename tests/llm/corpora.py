"""Small test corpora. All text in this module is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courselake.crosscheck import get_expected_sql
from tests.support import create_df, rows_of

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "row",
        "rank",
        "count",
        "draw",
        "identity",
        "item",
        "host",
        "hashes",
        "weights",
        "part",
        "found",
        "prediction",
    ),
    *(
        "n_words",
        "kept",
        "score",
        "shard",
        "slot",
        "offset",
        "sequence_id",
        "ids",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "x",
    "  two  spaces , and\n\n breaks .\n",
    "It's 'quoted', we'll SAY: l'été; İstanbul ΟΔΟΣ straße",
    "e\u0301 \u0301 a\u00a0 b\u2003\nc\u3000 d\u0085 e\u2028, f\u1680 g\u180e h\x1c i",
    "漢字とかな、한국어 😀👩\u200d👩\u200d👧 𝔘𝔫𝔦 \U000e0001\ufffd",
    "nul\x00byte \x7f 1234567890 3.14, 1,000",
    "<|endoftext|> a<|endoftext|>b <|startoftext|>. <|ENDOFTEXT|> <|endoftext",
    "▁marked ▁▁twice <s> </s> <unk>",
    "a" * 3000,
    "ab" * 1500 + " " * 700 + "." * 500,
)


def generate_text(
    seed: object, num_words: int, syllables: str = "ka lo mi ne ru sa te vo wi zu ba de"
) -> str:
    """Generate random words of one to four syllables."""
    rng = random.Random(str(seed))
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples, optionally followed by ``lang`` and ``source``."""
    padded = [(*row, None, None)[:4] for row in rows]
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, None if row[1] is None else len(row[1])) for row in padded],
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("extra").alias(name) for name in CLASHING_COLUMNS])


def write_table(df: DataFrame, data_dir: Path, table: str = "documents") -> str:
    df.write.parquet(str(data_dir / f"{table}.parquet"))
    return str(data_dir)


def load_sample_texts(sample_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def to_string_array(texts: Iterable[str | None]) -> pa.StringArray:
    return pa.array([text or "" for text in texts], pa.string())


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / name))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_job_matches_sql(spark: SparkSession, job, data_dir: str, table: str) -> None:
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        expected = connection.sql(get_expected_sql(job)).to_arrow_table()
    actual = job(spark, data_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert rows_of(actual) == rows_of(expected)
