"""Builders for small test corpora. All texts and vectors are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yardflow.operators.relational import create_literal_df

SYLLABLES = {
    "north": "ka ri to mu ne shi ya ko ra mi".split(),
    "south": "bel on ette oux ain é la que eur ois".split(),
    "east": "да ни ко ст про ль ве ри ож ен".split(),
}

# Names that operators use for their intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row node label count size lot offset pattern marks drawn_for identity fingerprint component_id score secrets "
    "word uses rare lang_pred offending group vector length point cell query floor block shard rank piece ids _salt"
).split()

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def generate_text(seed, words=80, language="north"):
    """Generate sentences of synthetic words, in which shorter words recur more often."""
    rng, sentences = random.Random(seed), []
    while words > 0:
        length = min(words, rng.randint(4, 12))
        sentence = (
            "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 2, 2, 3, 3])))
            for _ in range(length)
        )
        sentences.append(" ".join(sentence).capitalize() + ".")
        words -= length
    return " ".join(sentences)


def split_words(text):
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def compute_component_ids(ids, adjacency):
    """Return the minimum id in each node's connected component, given an adjacency matrix."""
    labels = np.array(ids)
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = next_labels
    return labels.tolist()


VERY_LONG_TEXT = generate_text("long", words=400_000)

# Null and duplicate ids; null, empty, whitespace-only, special-character and very long texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (
        9004,
        "É\xa0ß\x1c\x00\x01 \N{SHIP} İ ΟΔΟΣ J\N{COMBINING CARON} It's <|endoftext|>, a<|ENDOFTEXT|>.",
    ),
    *[(9005, generate_text("twice"))] * 2,
    (None, generate_text("unnamed")),
    (9006, VERY_LONG_TEXT),
    (9007, "x" * 20_000),
]


def with_conflicting_columns(df):
    """Add columns whose names collide with those used by operators, plus one whose name needs quoting."""
    return df.withColumns(
        {name: F.lit("other") for name in (*CONFLICTING_COLUMN_NAMES, "a.b c")}
    )


def documents(spark, rows, more_columns=""):
    """Build a multi-partition DataFrame from (doc_id, text, ...) rows and add the conflicting columns."""
    return with_conflicting_columns(
        create_literal_df(
            spark, rows, f"doc_id long, text string{more_columns}"
        ).repartition(3)
    )


def make_vectors_df(spark, rows, element_type="double", more_columns=""):
    """Build a DataFrame from (vec_id, embedding, ...) rows and add the conflicting columns."""
    return with_conflicting_columns(
        create_literal_df(
            spark, rows, f"vec_id long, embedding array<{element_type}>{more_columns}"
        )
    )


def write_tables(output_dir, **tables):
    """Write the corpus tables to Parquet from dict rows and return the directory path. Omitted tables are empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)
