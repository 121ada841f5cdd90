"""Small test corpora and related helpers. All texts are synthetic."""

import random

import duckdb
from pyspark.sql.functions import expr, lit

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = """row id key value hash count copies least slot bucket digest item size gram position offset start end kind
    votes features leader component wanted hits _given_0 _row_part _right_row a.b""".split()


def generate_words(seed, num_words):
    """Generate a deterministic list of random words. In practice, different seeds share no word trigrams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bdfgklmnprstaeiou", k=rng.randint(4, 9)))
        for _ in range(num_words)
    ]


def make_docs_df(spark, rows, num_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        num_partitions
    )


def make_edge_case_rows():
    """Return rows covering nulls, empty and very long texts, ties, duplicate rows and duplicate IDs."""
    duplicate_text = " ".join(generate_words("twin", 60))
    other_text = " ".join(generate_words("other", 50))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "one"),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, duplicate_text),
        (5, other_text),
        (None, other_text.replace(" ", "  ")),
        (None, None),
        (None, "only without an id"),
        (-7, "Ünï 😀 nul\x00byte\xa0joined ▁ 数据"),
        (8, " ".join(generate_words("long", 40_000) + generate_words("twin", 60))),
        (9, "x" * 20_000),
    ]


def with_conflicting_columns(docs):
    """Add a map column, a null column and the ``CONFLICTING_COLUMNS``, each of which holds its own name."""
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return docs.select(
        "*", expr("map('k', 1) AS tags"), expr("int(NULL) AS n"), *extra_columns
    )


def assert_columns_preserved(rows):
    """Assert that the columns added by :func:`with_conflicting_columns` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
    assert all(row["tags"] == {"k": 1} and row["n"] is None for row in rows)


def query_duckdb(data_dir, query):
    """Run a DuckDB query against the ``documents`` table in ``data_dir`` and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        return sorted(connection.sql(query).fetchall())
