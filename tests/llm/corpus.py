"""Small test corpora and helpers. All texts are synthetic."""

import base64
import random
import re
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken

from ledgerloom.llm import bpe
from ledgerloom.llm.documents import resolve_tokenizer_path

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "identity row whole node key owner size count kept score spans removed n_words ids component fingerprint length a.b"
).split()
_SYLLABLES = "ba ke lo mi nu pra sto ven tal ri é ßa".split()


def generate_text(num_words, seed):
    """Generate a text of random synthetic words with few repeats."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, generate_text(70, "repeated")),
    (4, generate_text(70, "repeated")),
    (5, generate_text(70, "repeated").replace("ba", "BA")),
    (None, generate_text(60, "no id")),
    (None, None),
    (6, generate_text(60_000, "long")),
    (7, "x" * 20_000),
    (8, "İstanbul ÄÖ 中文  😀\x00 <|endoftext|> it's 12.5%"),
    (-(2**62), "one"),
]


def frame(spark, rows, **extra_columns):
    """Build a documents DataFrame from ``(doc_id, text)`` pairs and any extra columns, coalesced to two partitions."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **extra_columns,
        }
    )
    return spark.createDataFrame(table).coalesce(2)


def make_edge_case_df(spark, rows=EDGE_CASE_ROWS):
    """Build a documents DataFrame with language, length and clashing columns, each containing some nulls."""
    filler = pa.array(
        [None if i % 3 == 0 else "xx" for i in range(len(rows))], pa.string()
    )
    lengths = pa.array([text and len(text) or None for _, text in rows], pa.int64())
    return frame(
        spark,
        rows,
        lang=filler,
        n_chars=lengths,
        **dict.fromkeys(CLASHING_COLUMNS, filler),
    )


def read_rows_by_doc_id(data_dir, table="documents"):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


def run_duckdb_query(sql, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.execute(sql).fetchall()


def write_data_dir(directory, rows):
    ids, texts = zip(*rows)
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), directory / "documents.parquet"
    )
    return str(directory)


def brute_force_components(nodes, are_linked):
    """Map each node to the smallest node in its connected component, using pairwise comparison."""
    components = {}
    for start in sorted(nodes):
        stack = [start] if components.setdefault(start, start) == start else []
        while stack:
            node = stack.pop()
            neighbors = [
                other
                for other in nodes
                if other not in components and are_linked(node, other)
            ]
            components |= dict.fromkeys(neighbors, start)
            stack += neighbors
    return components


@cache
def tiktoken_encoding():
    lines = (
        Path(resolve_tokenizer_path(bpe.MULTILINGUAL_RANKS)).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
