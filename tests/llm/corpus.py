"""Builders for small test corpora. All texts, addresses and numbers are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from reliefledger.llm.batches import CHUNK_BYTES, arrow_schema
from reliefledger.llm.tables import TABLE_SCHEMAS

SYLLABLES = {
    "north": "ka ri to mu sha len dor vik ast om".split(),
    "south": "bé lo qui ña pe ció zu ga fi eh".split(),
    "east": "жи во да ны ко ле ст ра пу ми".split(),
}

# Names that collide with the operators' output and internal columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key draw rank SIZE quality tie shard slot curve_index fingerprint group component_id identity label weight "
    "copies epoch target spans redacted document score lang_pred kept n_words n_tokens start length offset held_out "
    "digest payload id vector cell _place _slice _salt a.b c`d"
).split()


def prose(seed, words=80, lang="north"):
    rng = random.Random(f"{lang} {seed}")
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "".join(
        token + rng.choice((" ",) * 12 + (", ", ". ", ".\n")) for token in tokens
    ).strip()


def junk(seed, words=60):
    return " ".join(
        f"{word.upper()}$$$ |" for word in prose(f"junk {seed}", words).split()
    )


def make_document(doc_id, text, lang="north", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_edge_case_texts():
    """Return null, blank, very short and unusual texts, plus two that exceed the chunk size."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "ÄB Cd eF",
        "12 + 34",
        "no break space\x1fand\x85more \x00 nul",
        "😀 é ́x İstanbul ΟΔΟΣ ﬁ 漢字 it's <|endoftext|>",
        "same line\nsame line\n \n \nsame line\r\n",
        "again " * 50,
        prose("long", CHUNK_BYTES // 6),
        "x" * (CHUNK_BYTES + 5),
    ]


def make_edge_case_documents():
    """Return regular and edge-case documents with unique ids, nulls in all other columns and duplicate texts."""
    langs = ("north", "south", "north", None)
    sources = ("web", "books", None, "", "Web", "é")
    texts = [
        *make_edge_case_texts(),
        *(prose(index % 50, 40 + index % 50, langs[index % 2]) for index in range(60)),
    ]
    texts += map(junk, range(10))
    return [
        make_document(index - 3, text, langs[index % 4], sources[index % 6])
        for index, text in enumerate(texts)
    ]


def make_documents_with_invalid_ids():
    """Return documents that include duplicate rows, duplicate ids and null ids."""
    rows = [make_document(index, prose(index)) for index in range(6)]
    null_id_rows = [
        make_document(None, prose("nameless")),
        make_document(None, prose(1)),
        make_document(None, None, None, None),
    ]
    return [
        *rows,
        rows[2],
        rows[2],
        make_document(3, prose("other")),
        *null_id_rows,
        null_id_rows[0],
    ]


def make_df(spark, rows, table="documents"):
    schema = TABLE_SCHEMAS[table]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, arrow_schema(schema)) if rows else [], schema
    )


def make_df_from_texts(spark, texts):
    return make_df(
        spark, [make_document(index, text) for index, text in enumerate(texts)]
    )


def with_conflicting_columns(df):
    existing_columns = {name.lower() for name in df.columns}
    extra_columns = [
        name.replace("`", "``")
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in existing_columns
    ]
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def collect_sorted(df, key="doc_id"):
    return sorted(df.collect(), key=lambda row: row[key])


def write_tables(data_dir, rows_by_table):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table="documents"):
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).fetchall()
