"""Small test corpora. All texts, hosts and conversations in this directory are synthetic."""

import hashlib
import random
import zlib
from collections.abc import Hashable, Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gantryflow.sources.frames import create_literal_df
from gantryflow.sources.tables import table_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block shard parcel bucket node pivot tile line line_no words word digest length host kept "
    "score spans ids leaf version term position start count n_words class_id label order features"
).split()


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate space-separated random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def perturb_words(text: str, *positions: int) -> str:
    """Append a letter to the words at the given positions."""
    return " ".join(
        word + "x" * (n in positions) for n, word in enumerate(text.split(" "))
    )


# Null, empty, blank, non-alphabetic, non-ASCII, very long and duplicate texts, and a duplicate row.
EDGE_CASE_ROWS = [
    (-900, None),
    (901, ""),
    (902, " \t\n\r\n"),
    (903, "12 34 ### \x00\x00"),
    (904, "Émile İstanbul ΣΟΦΟΣ\u00a0straße 岚山 🙂\u2028end"),
    (905, random_text("long", 30_000)),
    (906, random_text("tie", 40)),
    (907, random_text("tie", 40)),
    (2**62, random_text("twice", 40)),
    (2**62, random_text("twice", 40)),
]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a three-partition DataFrame, adding a null-id row and conflicting column names."""
    null_id_row = (None, random_text("tie", 40), *[None] * (schema.count(",") - 1))
    df = create_literal_df(spark, [*rows, null_id_row], schema).coalesce(3)
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def empty_documents_df(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the documents schema."""
    return create_literal_df(
        spark, [], "doc_id long, text string, lang string, source string"
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in ``data_dir`` as a list of row tuples."""
    table = pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    """Collect the rows into a dict keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def sha256(value: str | bytes) -> str:
    """Return the SHA-256 hex digest of the value, encoding strings as UTF-8."""
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def assign_fold(doc_id: int, num_folds: int) -> int:
    """Assign a document to a fold by hashing its id."""
    return zlib.crc32(str(doc_id).encode()) % num_folds


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
