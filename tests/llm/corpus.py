"""Small synthetic text corpora for tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "an ber co da el fin go ha il jo ka lu men no or pa que ri sol ta un vi wer zé".split()

# Edge cases every operator must handle: null, blank, single word, multibyte and special characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "Ünï cödé 😀   İΣ\x00 end",
    "<|endoftext|>\n\n",
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    key id size shard slot rank part group label counts spans secrets kept score piece length
    digest payload rejected survivor contaminated text_before weight
""".split()


def generate_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate random text in 12-word sentences with occasional line breaks."""
    words = generate_words(rng, n_words)
    sentences = (
        " ".join(words[i : i + 12]).capitalize() for i in range(0, n_words, 12)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, texts, ids=None, lang="en", source="web"):
    """Create a multi-partition documents DataFrame. IDs default to a sequence starting at 0."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (i, text, lang, source, len(text or ""))
        for i, text in zip(ids, texts, strict=True)
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA)


def table(spark, rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).coalesce(3)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_native_plan(df):
    """Assert that the physical plan has no Python UDFs, Cartesian products or nested loop joins."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|MapInArrow|CartesianProduct|NestedLoop", plan)
