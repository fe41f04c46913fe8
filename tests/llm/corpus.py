"""Small test corpora. All texts, including the deliberately malformed ones, are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü".split()


def make_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed, count=80, line=40):
    """Generate text made of ten-word sentences, with ``line`` words per line."""
    words = make_words(seed, count)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    step = line // 10
    return "\n".join(
        " ".join(sentences[i : i + step]) for i in range(0, len(sentences), step)
    )


def menu(seed, count=80):
    return "\n".join(
        " | ".join(make_words(f"{seed}-{i}", 8)) for i in range(0, count, 8)
    )


def make_edge_case_rows():
    """Return (doc_id, text) rows with nulls, empty and very long texts, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "  Two  WORDS \n\n",
        "ÉCOLE école İstanbul ΟΔΟΣ 漢字 🙂\N{NO-BREAK SPACE}e\N{COMBINING ACUTE ACCENT} \x1c\x85",
        "nul\0byte ▁marked ▁▁ <s></s> <|endoftext|> it's 1,234",
        "x" * 50_000,
        "again " * 500,
        "Same line.\nSame line.\r\n \n \nSame line.\n#*$%&|<>",
        prose("long", 200_000),
    ]
    rows = list(enumerate(texts, start=1000))
    duplicate = (2000, prose("twice"))
    return [
        *rows,
        duplicate,
        duplicate,
        (2001, prose("a")),
        (2001, prose("b")),
        (None, prose("no id")),
    ]


def documents(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text, lang, source) rows, filling missing fields with null."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def add_conflicting_columns(df, *names):
    """Add columns whose names collide with output and intermediate columns."""
    internal_columns = (
        "row",
        "row_key",
        "node",
        "key",
        "size",
        "position",
        "block",
        "part",
        "_salt",
    )
    return df.withColumns(dict.fromkeys((*internal_columns, *names), lit("clash")))


def sort_rows(rows):
    """Return the rows of a DataFrame or iterable as tuples in a deterministic order."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return sorted(map(tuple, rows), key=repr)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_duckdb_query(data_dir, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        return connection.sql(query).to_arrow_table()
